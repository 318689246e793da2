"""Data quality checks on source tables: load counts, key variants and row-level issues."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    expr,
    when,
    zeroifnull,
)

from fairlead.functions.text import clean_key
from fairlead.functions.times import to_interval, instant
from fairlead.operators.frames import literal_frame, stack, union_all
from fairlead.operators.skew import count_row_occurrences
from fairlead.sources.readers import Tables
from fairlead.sources.schemas import DIMENSIONS, KEYED_TABLES, SCHEMAS, TIMESTAMP_TYPE

LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)

AUDIT_COUNTS = (
    "row_count",
    "repeated_rows",
    "missing_keys",
    "respelled_keys",
    "orphan_rows",
    "missing_times",
    "future_times",
    "late_rows",
)


def summarize_load(raw_tables: Tables, filtered_tables: Tables) -> DataFrame:
    """Count each table's rows before and after filtering, and its remaining distinct keys."""
    counts = {}
    for name, raw_df in raw_tables.items():
        if name == "campaigns":
            key = col("journey_id")
        else:
            key = clean_key("id" if name in DIMENSIONS else "member_id")
        counts[name] = (
            filtered_tables[name]
            .agg(
                count("*").alias("rows_kept"),
                count_distinct(key).alias("distinct_keys"),
            )
            .select(raw_df.agg(count("*")).scalar().alias("rows_read"), "*")
        )
    return stack(counts, "table_name")


def profile_text_columns(tables: Tables) -> DataFrame:
    """Count rows, nulls, distinct values and characters for each string column.

    Compare these metrics before and after a transfer to check that no text was lost or altered.
    """
    string_cols = {name: SCHEMAS[name].columns_of_type("string") for name in tables}

    def count_values(table: str) -> DataFrame:
        unpivoted = tables[table].unpivot(
            [], string_cols[table], "column_name", "value"
        )
        return unpivoted.groupBy("column_name", "value").agg(count("*").alias("rows"))

    value_counts = stack({table: count_values(table) for table in tables}, "table_name")
    expected_columns = literal_frame(
        value_counts.sparkSession,
        [(table, name) for table, names in string_cols.items() for name in names],
        "table_name string, column_name string",
    )
    return (
        union_all([value_counts, expected_columns])
        .groupBy("table_name", "column_name")
        .agg(
            expr("zeroifnull(sum(rows)) AS row_count"),
            expr("zeroifnull(sum(rows) FILTER (WHERE value IS NULL)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("zeroifnull(sum(rows * length(value))) AS total_chars"),
        )
    )


def count_key_variants(tables: Tables) -> DataFrame:
    """Return each raw member id in the keyed tables, with its normalized key and row count."""
    raw_ids = {
        name: tables[name].selectExpr("member_id AS raw_id") for name in KEYED_TABLES
    }
    return (
        stack(raw_ids, "table_name")
        .groupBy("table_name", "raw_id")
        .agg(clean_key("raw_id").alias("member_id"), count("*").alias("row_count"))
    )


def audit_sources(tables: Tables, as_of: datetime) -> DataFrame:
    """Count data quality issues in each keyed table.

    Covers duplicate rows; missing, unnormalized and orphaned keys; missing or future timestamps;
    and late-arriving rows. Rows are pre-aggregated by key so that hot keys do not skew the join.
    """
    key_counts = stack(
        {name: _audit_per_key(name, tables[name], as_of) for name in KEYED_TABLES},
        "table_name",
    )
    accounts = (
        tables["members"].select(clean_key("member_id").alias("account")).distinct()
    )
    audited = key_counts.join(
        accounts.hint("merge"), expr("key = account"), "left"
    ).withColumns(
        {
            "missing_keys": expr("IF(key IS NULL, row_count, 0)"),
            "orphan_rows": expr(
                "IF(key IS NOT NULL AND account IS NULL, row_count, 0)"
            ),
        }
    )
    table_names = literal_frame(
        key_counts.sparkSession, zip(KEYED_TABLES), "table_name string"
    )
    return (
        union_all([audited, table_names])
        .groupBy("table_name")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in AUDIT_COUNTS))
    )


def _audit_per_key(table: str, df: DataFrame, as_of: datetime) -> DataFrame:
    time_cols = [
        name
        for name in SCHEMAS[table].columns_of_type(TIMESTAMP_TYPE)
        if name != "loaded_at"
    ]
    event_time = col(time_cols[0])
    last_modified = array_max(array(*time_cols))
    checks = {
        "respelled_keys": col("key") != col("member_id"),
        "missing_times": event_time.isNull(),
        "future_times": event_time > instant(as_of),
        "late_rows": col("loaded_at") - last_modified
        > to_interval(LATE_ARRIVAL_THRESHOLD),
    }
    return (
        count_row_occurrences(df)
        .withColumn("key", clean_key("member_id"))
        .groupBy("key")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(copies - 1) AS repeated_rows"),
            *(
                F.sum(when(cond, col("copies"))).alias(name)
                for name, cond in checks.items()
            ),
        )
    )
