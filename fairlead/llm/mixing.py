"""Mix sources to target weights by sampling whole documents.

A source with a sampling rate of 1.4 includes each document once, and again with probability 0.4.
Independent sampling would deviate randomly from the target size. Pivotal sampling (Deville and
Tillé, 1998) instead shifts inclusion probability between two undecided documents until one is
selected or rejected, preserving each one's expectation and their combined expected size. Pairwise
steps run in small groups, and undecided candidates are tree-reduced until one per source remains.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fairlead.llm.documents import bind, document_key, word_count
from fairlead.operators.frames import union_all
from fairlead.operators.skew import lookup_join
from fairlead.storage.folders import checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a data mix.

    Attributes:
        budget: The size of the mix as a multiple of the corpus size.
        max_epochs: The maximum number of copies of a source, and therefore of any document.
        fan_in: The approximate number of documents per node of the reduction tree.
    """

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    fan_in: int = 64


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    weight = lit(default)
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), value).otherwise(weight)
    return weight


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(weights))[source_index % len(weights)]


def compute_source_targets(
    sources: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    The budget is allocated in proportion to weight. Any allocation above a source's ``max_epochs``
    cap is redistributed to the others by weight, or left unused if they are all capped. A null
    weight is treated as 0.
    """
    weighted = sources.withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "cap": col("source_size") * config.max_epochs,
        }
    )
    # Sources reach their caps in order of cap / weight. Assuming all preceding sources are capped
    # gives a lower bound on the share per unit weight, which is exact for the first uncapped one.
    cap_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "source")
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(full_window) * float(config.budget)
    share = try_divide(
        budget - zeroifnull(F.sum("cap").over(preceding_window)),
        F.sum("weight").over(full_window)
        - zeroifnull(F.sum("weight").over(preceding_window)),
    )
    target = zeroifnull(F.max("share").over(full_window)) * col("weight")
    return (
        weighted.withColumn("share", share)
        .withColumn("target", least(col("cap").cast("double"), target))
        .drop("weight", "cap", "share")
    )


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each (``doc_id``, ``text``, ``source``) row the mix includes.

    Each source's word count is within half a document of its target. The sample depends only on
    the rows and the seed, not on row order or partitioning.

    Args:
        weight: Evaluated for each ``source``; see ``weights_by_name`` and ``round_robin_weights``.

    Returns:
        One row per input row, with ``doc_id``, ``source``, ``size`` in words, ``source_size``,
        ``target`` and ``copies``. A null source is treated as a separate source. A null or empty
        text has size 0 and no copies. Duplicates on all three columns each count toward the size
        and share one sampling decision. Other columns are ignored. Empty input returns no rows.
    """
    unit_sizes = checkpoint(_compute_unit_sizes(docs))
    return unit_sizes.join(_allocate_copies(unit_sizes, weight, config), "unit").select(
        "unit.document.doc_id", "unit.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row, with all its columns, as many times as ``plan_mix`` specifies."""
    sampled_units = _allocate_copies(_compute_unit_sizes(docs), weight, config).filter(
        "copies > 0"
    )
    return (
        docs.select(_sampling_unit_key().alias("unit"), struct("*").alias("row"))
        .join(sampled_units, "unit")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _sampling_unit_key() -> Column:
    return struct("source", document_key().alias("document"))


def _compute_unit_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(_sampling_unit_key().alias("unit"), word_count().alias("size"))


def _allocate_copies(
    unit_sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Return one row per distinct ``unit``, with ``source_size``, ``target`` and ``copies``."""
    if config.fan_in < 2:
        raise ValueError("a duel takes two: fan_in must be at least 2")
    # Encode the nullable source as JSON to get a non-null join key.
    units = checkpoint(
        unit_sizes.groupBy("unit")
        .agg(F.sum("size").alias("mass"))
        .withColumn("tree", to_json(array("unit.source")))
    )
    sources = units.groupBy("tree", "unit.source").agg(
        F.sum("mass").alias("source_size"),
        ceil(count("*") / config.fan_in).alias("leaves"),
    )
    sources = checkpoint(compute_source_targets(sources, weight, config))
    rate = zeroifnull(try_divide("target", "source_size"))
    units = lookup_join(units, sources, ["tree"]).withColumn("rate", rate)

    candidates = units.filter("mass > 0 AND rate > floor(rate)").select(
        "tree",
        pmod(xxhash64("unit", lit(config.seed)), "leaves").alias("node"),
        _candidate_struct(
            col("mass"), col("unit"), expr("mass * (rate - floor(rate))")
        ),
    )
    selected = _run_pivotal_sampling(
        candidates, sources.agg(F.max("leaves")).first()[0] or 1, config
    )
    copies = expr("IF(mass = 0, 0, floor(rate) + nvl(won, 0))").cast("int")
    return checkpoint(
        units.join(selected.withColumn("won", lit(1)), "unit", "left").select(
            "unit", "source_size", "target", copies.alias("copies")
        )
    )


def _candidate_struct(mass: Column, unit: Column, allocated_mass: Column) -> Column:
    """Build an undecided unit whose probability of an extra copy is ``allocated_mass / mass``."""
    return struct(
        mass.alias("mass"), unit.alias("unit"), allocated_mass.alias("held")
    ).alias("entrant")


def _run_pivotal_sampling(
    candidates: DataFrame, num_nodes: int, config: MixConfig
) -> DataFrame:
    """Select the units that get an extra copy. ``num_nodes`` is the widest tree's leaf count."""
    selected_dfs = []
    while True:
        # Process the largest units first, since they take the most steps to resolve.
        sorted_candidates = sort_array(collect_list("entrant"), asc=False)
        level_results = checkpoint(
            candidates.groupBy("tree", "node")
            .agg(sorted_candidates.alias("field"))
            .select(
                "tree",
                "node",
                _sample_pairwise(col("field"), config.seed, len(selected_dfs)).alias(
                    "outcome"
                ),
            )
        )
        selected_dfs.append(level_results.select(explode("outcome.won").alias("unit")))
        candidates = level_results.selectExpr(
            "tree", f"node DIV {config.fan_in} AS node", "outcome.entrant"
        )
        if num_nodes == 1:
            rounded_up = candidates.filter("2 * entrant.held >= entrant.mass")
            return union_all([*selected_dfs, rounded_up.select("entrant.unit")])
        num_nodes = -(-num_nodes // config.fan_in)


def _sample_pairwise(candidates: Column, seed: int, level: int) -> Column:
    """Reduce candidates pairwise to the selected units (``won``) and one undecided ``entrant``."""

    def apply_pivotal_step(acc: Column, candidate: Column) -> Column:
        current = acc["entrant"]
        total_allocation = current["held"] + candidate["held"]
        upper_bound = least(total_allocation, current["mass"])
        lower_bound = greatest(total_allocation - candidate["mass"], lit(0.0))
        uniform_draw = (
            xxhash64(lit(seed), lit(level), candidate["unit"]) / 2.0**64 + 0.5
        )
        current_receives = (
            uniform_draw * (upper_bound - lower_bound) < current["held"] - lower_bound
        )

        def transfer_mass(pair: Column) -> Column:
            recipient, donor = pair[0], pair[1]
            recipient_selected = struct(
                array_append(acc["won"], recipient["unit"]).alias("won"),
                _candidate_struct(
                    donor["mass"], donor["unit"], total_allocation - recipient["mass"]
                ),
            )
            donor_rejected = acc.withField(
                "entrant",
                _candidate_struct(
                    recipient["mass"], recipient["unit"], total_allocation
                ),
            )
            return when(
                total_allocation >= recipient["mass"], recipient_selected
            ).otherwise(donor_rejected)

        pair = array(current, candidate)
        return bind(
            when(current_receives, pair).otherwise(reverse(pair)), transfer_mass
        )

    initial_state = struct(
        F.slice(candidates["unit"], 1, 0).alias("won"), candidates[0].alias("entrant")
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, apply_pivotal_step
    )
