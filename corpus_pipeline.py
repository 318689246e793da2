"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUT [--resume]

Each stage takes the SparkSession, the previous stage's output, and the input table directory.
Its output is checkpointed to Parquet and read back, so losing an executor only requires
recomputing part of one stage, and an interrupted run can resume after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from fairlead.llm.documents import WORD_PATTERN
from fairlead.llm.jaccard_join import drop_near_duplicates
from fairlead.llm.jobs import SOURCE_WEIGHTS, evaluate_quality_from_labels, read_table
from fairlead.llm.line_chunks import remove_repeated_chunks
from fairlead.llm.mixing import mix_sources, round_robin_weights
from fairlead.llm.packing import fill_pieces
from fairlead.session import build_session
from fairlead.storage.folders import (
    child,
    glob_escape,
    is_complete,
    create_temp_folder,
    materialize_parquet,
)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or dissimilar to the trusted set."""
    evaluated_df = evaluate_quality_from_labels(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return evaluated_df.filter("kept").select(*COLUMNS)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line chunks, duplicate rows, and documents left with no words as a result."""
    has_removed_chunks = size("removed") > 0
    return (
        remove_repeated_chunks(docs, carry=COLUMNS[2:])
        .filter(~has_removed_chunks | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            when(has_removed_chunks, length("text")).otherwise(col("n_chars")),
        )
        .select(*COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Documents with no words are never treated as near duplicates.
    """
    return drop_near_duplicates(docs, carry=COLUMNS[2:])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original ID."""
    return mix_sources(docs.select(*COLUMNS), round_robin_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the word tokens of every document copy into sequences, skipping texts with no words.

    Each row is one piece of a sequence with its ``tokens``. Rows are partitioned by
    ``sequence_id`` and sorted so that each sequence's pieces are contiguous and in order.
    """
    pieces_df = fill_pieces(docs).repartition("sequence_id")
    return pieces_df.sortWithinPartitions("sequence_id", "position")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("mixing", mix),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, out: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the sequence pieces with their tokens.

    Args:
        out: Output directory, with one subdirectory per stage. Defaults to a temporary directory
            that exists only for the lifetime of the application.
        resume: Reuse the checkpoints in ``out`` up to the first incomplete stage. They must come
            from a run on the same input tables.
    """
    out = out or create_temp_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = child(out, name)
        resume = resume and is_complete(spark, stage_dir)
        if resume:
            docs = spark.read.parquet(glob_escape(stage_dir))
        else:
            docs = materialize_parquet(stage(spark, docs, sf_dir), stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder for the result of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="go on with a run that was stopped"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.out, arguments.resume)
