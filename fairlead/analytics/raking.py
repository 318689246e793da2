"""Weight leads to represent all registrants using raking (iterative proportional fitting)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, expr

from fairlead.operators.skew import plan_lookup_join
from fairlead.storage.folders import checkpoint, columnar_checkpoint

RAKING_COLUMNS = ("region", "level_label", "acquisition_source")
NUM_ITERATIONS = 20


def compute_raking_weights(
    scored: DataFrame,
    dimensions: Sequence[str] = RAKING_COLUMNS,
    sweeps: int = NUM_ITERATIONS,
) -> DataFrame:
    """Weight leads so that each dimension's marginal distribution matches that of all profiles.

    A weight is the product of one factor per dimension value. Fitting reads a fixed contingency
    table with one row per combination of values and updates one dimension's factors at a time.
    Profiles with a value that no lead has cannot be represented and are excluded from the targets.
    """
    # Wrap values in arrays to make the join keys null-safe.
    join_keys = [array(dim).alias(dim) for dim in dimensions]
    profiles = checkpoint(scored.select("member_id", "eligible", *join_keys))
    cells = checkpoint(
        profiles.groupBy(*dimensions).agg(
            count("*").alias("profiles"), count_if("eligible").alias("leads")
        )
    )
    cells_with_leads = cells.filter("leads > 0")
    factors = {
        dim: checkpoint(
            cells_with_leads.selectExpr(dim, f"1D AS {dim}_factor").distinct()
        )
        for dim in dimensions
    }
    joins = {dim: plan_lookup_join(profiles, factors[dim], [dim]) for dim in dimensions}

    def with_weight(df: DataFrame, by: Sequence[str]) -> DataFrame:
        for dim in by:
            df = joins[dim](df, factors[dim])
        return df.selectExpr(
            "*", " * ".join(["1D", *(f"{d}_factor" for d in by)]) + " AS weight"
        )

    for dim in list(dimensions) * sweeps:
        factors[dim] = columnar_checkpoint(
            with_weight(cells, [other for other in dimensions if other != dim])
            .groupBy(dim)
            .agg(
                expr(f"try_divide(sum(profiles), sum(leads * weight)) AS {dim}_factor")
            )
            .dropna()
        )
    return with_weight(profiles.filter("eligible"), dimensions).select(
        "member_id", "weight"
    )
