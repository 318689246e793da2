"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from fairlead.operators.frames import literal_frame
from fairlead.plans.statements import build_sql_query
from fairlead.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
}


class SimulatedInterruption(Exception):
    """Raised to simulate a job being interrupted mid-run."""


def make_arrow_table(table: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in SCHEMAS[table].types.items()
        }
    )
    return pa.Table.from_pylist(records, schema)


def make_source_df(spark: SparkSession, table: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records), SCHEMAS[table].ddl)


def make_hot_keys_df(spark: SparkSession, keys: list) -> DataFrame | None:
    """Build a DataFrame of hot keys with a broadcast hint, or return None if there are no keys."""
    return (
        spark.createDataFrame(pa.table({"key": keys})).hint("broadcast")
        if keys
        else None
    )


def write_tables(
    folder: Path, tables: Mapping[str, list[dict]], part_name: str = "part-0"
) -> str:
    """Write one Parquet part file per source table. Tables not in ``tables`` get an empty one."""
    for table in SCHEMAS:
        table_path = folder / f"{table}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            table_path / f"{part_name}.parquet",
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine decimal places."""
    records = collect_records(rows) if isinstance(rows, DataFrame) else rows
    values = (row.values() if isinstance(row, dict) else row for row in records)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in values
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> dict:
    """Evaluate an expression with ``values`` as column ``x`` and map each input to its result."""
    df = literal_frame(spark, zip(values), f"x {data_type}").repartition(1)
    return dict(df.select("x", expression).collect())


def run_reference_sql(name: str, folder: str) -> list[dict]:
    """Run a job's or step's reference SQL in DuckDB against a folder of Parquet tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            table_path = Path(folder, f"{table}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(build_sql_query(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def read_csv_records(folder: Path, encoding: str = "utf-8") -> list[dict]:
    """Read records from all CSV part files in filename order, without Spark."""
    records = []
    for file in sorted(folder.glob("part-*")):
        with file.open(encoding=encoding, newline="") as lines:
            records.extend(csv.DictReader(lines))
    return records


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages.extend(
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    )
