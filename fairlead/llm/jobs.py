"""Jobs that run the corpus operators on a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of the documents, and ``pages`` (page_id, url, html). Jobs that write
files take ``output_dir``, which defaults to a new temporary folder under ``spark.checkpoint.dir``
that exists for the lifetime of the application.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fairlead.llm.jaccard_join import cluster_similar_documents
from fairlead.llm.line_chunks import remove_repeated_chunks
from fairlead.llm.mixing import plan_mix, round_robin_weights
from fairlead.llm.packing import pack_sequences
from fairlead.llm.quality import METRIC_COLUMNS, fit_log_ratios, evaluate_quality
from fairlead.llm.sharding import read_directory, write_shards
from fairlead.llm.toxicity import score_toxicity, train_toxicity
from fairlead.llm.warc import read_captures, write_archive
from fairlead.operators.skew import lookup_join
from fairlead.storage.folders import child, glob_escape, create_temp_folder

SOURCE_WEIGHTS = (5, 2, 1)

#: DuckDB reference query that reproduces the result of ``run_page_archiving`` without an archive.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', latest, NULL) AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``input_dir``."""
    return spark.read.parquet(glob_escape(child(input_dir, f"{table_name}.parquet")))


def evaluate_quality_from_labels(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Evaluate the quality of all documents, using those with ``quality = 1`` as the trusted set."""
    trusted_ids_df = labels_df.filter("quality = 1").select("doc_id").distinct()
    trusted_df = lookup_join(
        docs_df.select("doc_id", "text"), trusted_ids_df, ["doc_id"], "left_semi"
    )
    return evaluate_quality(docs_df, fit_log_ratios(docs_df, trusted_df))


def run_quality_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs_df, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality_from_labels(docs_df, labels_df).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def run_document_sharding(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-bounded shards and return their shard assignments."""
    output_dir = output_dir or create_temp_folder(spark, "shards")
    written_df = write_shards(read_table(spark, input_dir, "documents"), output_dir)
    assignments_df = written_df.selectExpr(
        "doc_id", "shard", "bigint(nvl(octet_length(text), 0)) AS bytes"
    )
    shards_df = read_directory(spark, output_dir).selectExpr(
        "shard", "depth", "bytes AS shard_bytes", "oversized"
    )
    return lookup_join(assignments_df, shards_df, ["shard"]).select(
        *assignments_df.columns, *shards_df.columns[1:]
    )


def run_line_deduplication(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text with duplicate line chunks removed, keeping first occurrences."""
    return remove_repeated_chunks(read_table(spark, input_dir, "documents")).selectExpr(
        "doc_id",
        "text",
        "size(removed) AS chunks_removed",
        "aggregate(removed, 0, (lines, span) -> lines + span.stop - span.start) AS lines_removed",
    )


def run_toxicity_scoring(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's toxicity, with a quarter of the ids held out from training."""
    docs_df, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_toxicity(docs_df, labels_df.filter(~is_held_out))
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def run_similarity_clustering(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_similar_documents(read_table(spark, input_dir, "documents"))


def run_page_archiving(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages, look up each URL in the index and return the matching records' metadata."""
    output_dir = output_dir or create_temp_folder(spark, "archive")
    pages_df = read_table(spark, input_dir, "pages")
    write_archive(pages_df, output_dir, datetime.now(UTC))
    return read_captures(pages_df, output_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def run_source_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    plan_df = plan_mix(
        read_table(spark, input_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def run_sequence_packing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack the words of all documents into training sequences."""
    return pack_sequences(read_table(spark, input_dir, "documents"))
