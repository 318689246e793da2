"""Self-join a corpus on the Jaccard similarity of word n-grams.

1. Identical texts are deduplicated into one node, and MinHash band hashes are computed per node.
2. Nodes with the same hash in a band form an LSH bucket, identified by its smallest node (the hub).
3. Buckets with the same hub form a cell. Near duplicates collide in most bands but share few cells,
   so their texts are shuffled once or twice instead of once per band.
4. Each cell is split into size-bounded blocks, and each block pair (a tile) is verified by one task
   on the full n-gram sets. Output is per node rather than per pair: link count and component root.
5. In a multi-block cell, texts close to a common centre form a clique. They are known to be linked,
   so their blocks are not compared, and cost stays linear for large groups of very similar texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from fairlead.llm.cliques import verify_clique_members
from fairlead.llm.documents import WORD_PATTERN, deduplicate_documents, document_key
from fairlead.llm.groups import salted_left_join, with_group_totals
from fairlead.llm.shingles import (
    compute_band_hashes,
    find_component_roots,
    compute_jaccard_matrix,
)
from fairlead.llm.tokens import iter_text_batches
from fairlead.operators.components import connected_components
from fairlead.operators.skew import lookup_join
from fairlead.session import shuffle_partitions
from fairlead.storage.folders import checkpoint


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and tuning parameters for the similarity join.

    Attributes:
        ngram: Number of words per n-gram. A shorter text yields one n-gram of all its words.
        recall: Probability of finding a pair whose similarity is exactly the threshold. It is
            higher for more similar pairs.
        max_hashes: Maximum number of MinHash values per text.
        block_bytes, block_texts: Approximate block size limits. They do not affect the results.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_bytes: int = 2 * 2**20
    block_texts: int = 512

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that meet ``recall`` with the fewest false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )


def cluster_similar_documents(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link documents that meet the similarity threshold and cluster them by connected component.

    Returns:
        One row per input row, with ``doc_id``, ``class_id`` (the smallest id in its cluster) and
        ``n_links`` (the number of other rows directly linked to it, including exact duplicates).
        Null texts and texts without words have no links. Repeated rows count as exact duplicates.
        ``class_id`` is null only if every id in the cluster is null. Columns other than ``doc_id``
        and ``text`` are ignored, and empty input produces empty output.
    """
    return _assign_clusters(docs_df, similarity).select(
        "document.doc_id", col("first.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    carry: Sequence[str] = (),
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return one row per cluster: its first document's ``doc_id``, ``text`` and ``carry`` columns."""
    duplicates_df = checkpoint(
        _assign_clusters(docs_df, similarity)
        .filter("document != first")
        .select("document")
    )
    return (
        deduplicate_documents(docs_df, carry)
        .join(duplicates_df.distinct(), "document", "left_anti")
        .select(
            "document.doc_id",
            "row.text",
            *(col("row")[name].alias(name) for name in carry),
        )
    )


def _assign_clusters(docs_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``document`` key, its cluster's smallest key (``first``) and ``n_links``."""
    hashed_df = checkpoint(
        docs_df.select(
            document_key().alias("document"),
            when(col("text").rlike(WORD_PATTERN), unhex(sha2("text", 256))).alias(
                "digest"
            ),
            octet_length("text").alias("size"),
            _lsh_bands("text", similarity).alias("bands"),
        )
    )
    nodes_df = checkpoint(
        hashed_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("document").alias("document"),
            count("*").alias("copies"),
            *(any_value(name).alias(name) for name in ("size", "bands")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    matches_df = checkpoint(
        _verify_candidates(
            checkpoint(_find_candidates(nodes_df, similarity)), docs_df, similarity
        )
    )

    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = checkpoint(
        nodes_df.join(link_counts_df, "node", "left")
        .filter("copies > 1 OR links > 0")
        .join(connected_components(matches_df.select("node", "root")), "node", "left")
        .selectExpr(
            "digest",
            "document",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    clusters_df = with_group_totals(
        components_df, "component", "digest", {"first": (F.min, "document")}
    )
    return salted_left_join(
        hashed_df.select("document", "digest"),
        clusters_df.drop("document"),
        "digest",
        "document",
    ).selectExpr(
        "document", "coalesce(first, document) AS first", "nvl(n_links, 0) AS n_links"
    )


def _lsh_bands(text: str, similarity: SimilarityConfig) -> Column:
    num_bands, rows_per_band = similarity.banding()
    ngram = similarity.ngram

    @arrow_udf("array<long>")
    def hash_bands(texts: pa.Array) -> pa.Array:
        band_hashes = [
            compute_band_hashes(batch, ngram, num_bands, rows_per_band)
            for batch in iter_text_batches(texts)
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(band_hashes).ravel().view(np.int64)
        )

    return hash_bands(text)


def _find_candidates(nodes_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes that share an LSH bucket, with their per-band ``hubs`` and their ``cells``."""
    collisions_df = with_group_totals(
        nodes_df.select("node", posexplode("bands").alias("band", "bucket")),
        "bucket",
        "node",
        {"hub": (F.min, "node"), "last": (F.max, "node")},
        having="hub < last",
    )
    # A node is its own hub in any band where it has no collision.
    hubs = transform(
        sequence(lit(0), lit(similarity.banding()[0] - 1)),
        lambda band: coalesce(try_element_at("met", band), "node"),
    )
    cells = array_distinct(map_values("met"))
    return (
        collisions_df.groupBy("node")
        .agg(map_from_entries(collect_list(struct("band", "hub"))).alias("met"))
        .join(nodes_df, "node")
        .select(
            "node",
            "document",
            "copies",
            "size",
            hubs.alias("hubs"),
            cells.alias("cells"),
        )
    )


def _verify_candidates(
    candidates_df: DataFrame, docs_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified matches as rows of ``node``, connected ``root`` and partial ``links`` count."""
    texts_df = deduplicate_documents(docs_df).select("document", "row.text")
    texts_df = checkpoint(
        candidates_df.join(texts_df, "document").drop("document", "size")
    )

    # Texts are replicated to every block in their cell, so cap a long text's load at one block.
    min_load = math.ceil(similarity.block_bytes / similarity.block_texts)
    load = least(greatest("size", lit(min_load)), lit(similarity.block_bytes))
    members_df = candidates_df.select(
        "node", load.alias("load"), explode("cells").alias("hub")
    )
    is_oversized = f"cell_load > {similarity.block_bytes}"
    oversized_df = with_group_totals(
        members_df, "hub", "node", {"cell_load": (F.sum, "load")}, is_oversized
    )
    oversized_df = checkpoint(oversized_df)
    largest_cell_df = oversized_df.groupBy("node").agg(
        expr("max(struct(cell_load, hub)).hub AS clique")
    )
    clique_candidates_df = lookup_join(texts_df, largest_cell_df, ["node"])
    cliques_df = verify_clique_members(
        clique_candidates_df, similarity.threshold, similarity.ngram
    )
    cliques_df = checkpoint(cliques_df.select("node", "clique", "copies"))

    aggregates = {"root": (F.min, "node"), "together": (F.sum, "copies")}
    clique_totals_df = with_group_totals(cliques_df, "clique", "node", aggregates)
    labelled_df = lookup_join(texts_df, cliques_df.drop("copies"), ["node"], "left")
    tiles = _replicate_to_block_pairs(
        labelled_df,
        _plan_block_layouts(
            oversized_df.join(cliques_df, "node", "left"), similarity.block_bytes
        ),
    )
    return _verify(tiles, similarity).union(
        clique_totals_df.selectExpr("node", "root", "together - copies")
    )


def _plan_block_layouts(oversized_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return each cell's largest clique (``core``) and its core and non-core (rim) block counts."""
    return (
        oversized_df.groupBy("hub", "cell_load", "clique")
        .agg(expr("IF(clique IS NULL, 0, sum(load)) AS load"))
        .groupBy("hub", "cell_load")
        .agg(expr("max(struct(load, clique)) AS core"))
        .selectExpr(
            "hub",
            "core.clique AS core",
            f"ceil(core.load / {block_bytes}) AS core_blocks",
            f"ceil((cell_load - core.load) / {block_bytes}) AS rim_blocks",
        )
    )


def _replicate_to_block_pairs(texts_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Replicate each text to every block pair (``low``, ``high``) that includes its ``block``.

    Within a cell, rim blocks are numbered before core blocks. Two core blocks are never paired.
    """
    block_sql = """IF(clique = core, rim_blocks + pmod(xxhash64(node), core_blocks),
                                 pmod(xxhash64(node), rim_blocks))"""
    pair_count_sql = "rim_blocks + IF(clique = core, 0, core_blocks)"
    return (
        lookup_join(
            texts_df.withColumn("hub", explode("cells")), layouts_df, ["hub"], "left"
        )
        .fillna({"rim_blocks": 1, "core_blocks": 0})
        .filter(f"{pair_count_sql} > 0")
        .selectExpr(
            "*",
            f"{block_sql} AS block",
            f"explode(sequence(0, {pair_count_sql} - 1)) AS other",
        )
        .selectExpr(
            *(
                "hub",
                "least(block, other) AS low",
                "greatest(block, other) AS high",
                "block",
            ),
            *("node", "copies", "hubs", "nvl(clique, -1 - node) AS clique", "text"),
        )
    )


def _verify(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the matching row count (``links``) and component ``root`` per node and block pair."""
    threshold = similarity.threshold
    ngram = similarity.ngram

    def verify_tile(tile: pa.Table) -> pa.Table:
        hub, low, high = (tile[name][0].as_py() for name in ("hub", "low", "high"))
        node, block, copies, clique = (
            tile[name].to_numpy() for name in ("node", "block", "copies", "clique")
        )
        hubs = tile["hubs"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)

        # A pair may occur in several cells, so count it only in the cell of its first shared band.
        band_matches = hubs[left, None] == hubs[right]
        pair_mask = band_matches.any(axis=2) & (
            hubs[left[:, None], band_matches.argmax(axis=2)] == hub
        )
        pair_mask &= clique[left, None] != clique[right]
        if low == high:
            pair_mask = np.triu(pair_mask, 1)
        if pair_mask.any():
            texts = [
                text for batch in iter_text_batches(tile["text"]) for text in batch
            ]
            pair_mask &= compute_jaccard_matrix(texts, ngram, left, right) >= threshold

        left_idx, right_idx = np.nonzero(pair_mask)
        src = np.r_[left[left_idx], right[right_idx]]
        dst = np.r_[right[right_idx], left[left_idx]]
        link_counts = np.bincount(src, copies[dst], len(node)).astype(np.int64)
        roots = find_component_roots(node, src, dst)
        return pa.table({"node": node, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    # Range partitioning balances rows across tasks; hashing could put several full tiles in one.
    tile_keys = ["hub", "low", "high"]
    return (
        tiles.repartitionByRange(shuffle_partitions(tiles.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(verify_tile, "node long, root long, links long")
    )
