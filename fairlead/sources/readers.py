"""Load source tables from Parquet, CSV or a catalog and conform them to their declared schemas."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract

from fairlead.functions.text import split_entries
from fairlead.functions.times import parse_time
from fairlead.operators.frames import select_available, union_all
from fairlead.session import run_concurrently
from fairlead.sources import csv_files
from fairlead.sources.schemas import (
    ALL_ON_DEMAND_COLUMNS,
    SCHEMAS,
    TIMESTAMP_TYPE,
    WAREHOUSE_TABLES,
)
from fairlead.storage import folders

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


class SourceError(ValueError):
    """Raised when a source is missing tables or required columns. ``problems`` lists them all."""

    def __init__(self, problems: Sequence[str]) -> None:
        super().__init__("the source cannot be loaded:\n  " + "\n  ".join(problems))
        self.problems = list(problems)


@dataclass(frozen=True, kw_only=True)
class Source(ABC):
    """Base class for data sources.

    Attributes:
        table_names: Maps declared table names to source table names, where they differ.
        column_names: Per table, maps declared column names to source names, where they differ.
    """

    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @abstractmethod
    def open(self, spark: SparkSession, table: str) -> list[DataFrame]:
        """Return a table's DataFrames with the declared column names, or ``[]`` if it is missing."""

    def _name(self, table: str) -> str:
        return self.table_names.get(table, table)

    def _renamed(self, df: DataFrame, table: str) -> DataFrame:
        column_mapping = self.column_names.get(table)
        if not column_mapping:
            return df
        source_to_declared = {
            source: declared for declared, source in column_mapping.items()
        }
        return df.toDF(*(source_to_declared.get(name, name) for name in df.columns))


@dataclass(frozen=True)
class ParquetFolder(Source):
    """A folder with one ``<table>.parquet`` file or folder per table."""

    folder: str

    def open(self, spark: SparkSession, table: str) -> list[DataFrame]:
        location = folders.child(self.folder, f"{self._name(table)}.parquet")
        if not folders.exists(spark, location):
            return []
        return [self._renamed(spark.read.parquet(folders.glob_escape(location)), table)]


@dataclass(frozen=True)
class CsvFolder(Source):
    """A folder with one ``<table>.csv`` per table: a single file, or a folder of files to union.

    Columns are matched by header name, so files may differ in column order, line endings and BOM.
    """

    folder: str

    def open(self, spark: SparkSession, table: str) -> list[DataFrame]:
        location = folders.child(self.folder, f"{self._name(table)}.csv")
        if not folders.exists(spark, location):
            return []
        parts = []
        for layout, files in csv_files.group_files_by_layout(spark, location).items():
            raw_df = self._renamed(csv_files.read_raw_csv(spark, layout, files), table)
            raw_df = select_available(raw_df, SCHEMAS[table].types)
            cleaned_columns = {
                name: csv_files.null_if_missing(name) for name in raw_df.columns
            }
            parts.append(raw_df.withColumns(cleaned_columns))
        return parts


@dataclass(frozen=True)
class Catalog(Source):
    """Tables or views in a Spark catalog, under a namespace such as ``lake.crm``."""

    namespace: str = ""

    def open(self, spark: SparkSession, table: str) -> list[DataFrame]:
        name = ".".join(part for part in (self.namespace, self._name(table)) if part)
        return (
            [self._renamed(spark.table(name), table)]
            if spark.catalog.tableExists(name)
            else []
        )


def load_tables(
    spark: SparkSession,
    source: Source | str,
    names: Sequence[str] = WAREHOUSE_TABLES,
    needs: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Load tables with exactly their declared columns and types, without filtering any rows.

    Args:
        source: A source, or the path of a Parquet folder.
        needs: On-demand columns the caller requires. Use ``table.column`` for one table, or an
            unqualified name for every table that declares the column.

    Raises:
        SourceError: Lists all missing tables and required columns. Raised before any data is read.
    """
    data_source = source if isinstance(source, Source) else ParquetFolder(str(source))
    table_parts = dict(
        zip(
            names,
            run_concurrently(spark, lambda name: data_source.open(spark, name), names),
        )
    )
    errors = [
        error
        for name in names
        for error in find_schema_errors(name, table_parts[name], needs)
    ]
    if errors:
        raise SourceError(errors)
    return {
        name: union_all(conform_to_schema(part, name) for part in table_parts[name])
        for name in names
    }


def load_table(
    spark: SparkSession, source: Source | str, name: str, needs: Collection[str] = ()
) -> DataFrame:
    """Load a single table; see ``load_tables``."""
    return load_tables(spark, source, [name], needs)[name]


@contextmanager
def in_catalog(spark: SparkSession, source: Source | str) -> Iterator[Catalog]:
    """Yield the source as a catalog, using temporary views (dropped on exit) if it is not one."""
    if isinstance(source, Catalog):
        yield source
        return
    tables = load_tables(spark, source, needs=ALL_ON_DEMAND_COLUMNS)
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        yield Catalog(table_names=views)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a table's declared columns, filling missing ones with typed nulls."""
    target_types = SCHEMAS[table].types
    source_types = dict(df.dtypes)
    if list(source_types.items()) == list(target_types.items()):
        return df
    if missing_columns := [name for name in target_types if name not in source_types]:
        log.warning(
            "%s lacks %s; reading nulls instead", table, ", ".join(missing_columns)
        )
    return df.select(
        *(
            _cast_column(name, source_types.get(name), dtype).alias(name)
            for name, dtype in target_types.items()
        )
    )


def find_schema_errors(
    table: str, parts: list[DataFrame], needs: Collection[str] = ()
) -> list[str]:
    """Return error messages for a missing table or for required columns missing from any part."""
    if not parts:
        return [f"table {table} is missing"]
    common_columns = set.intersection(*(set(part.columns) for part in parts))
    required = SCHEMAS[table].required(
        [name.removeprefix(f"{table}.") for name in needs]
    )
    return [
        f"table {table} lacks column {name}"
        for name in required
        if name not in common_columns
    ]


def _cast_column(name: str, source_type: str | None, target_type: str) -> Column:
    if source_type is None:
        return lit(None).cast(target_type)
    column = col(name)
    if source_type == target_type:
        return column
    if source_type == "timestamp":
        # A plain cast would return local time in the session time zone instead of UTC.
        utc_expr = f"timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ '1970-01-01')"
        return expr(utc_expr).cast(target_type)
    if source_type == "string":
        if target_type in (TIMESTAMP_TYPE, "date"):
            return parse_time(column).cast(target_type)
        if target_type == "boolean":
            return column.try_cast(target_type)
        if target_type == "array<string>":
            return split_entries(column)
        return regexp_extract(column, r"^\s*([+-]?\d+)(\.0*)?\s*$", 1).try_cast(
            target_type
        )
    if source_type in ("float", "double") and name.split("_")[-1] == "id":
        # Cast via decimal, or Spark would format the ID 15943398.0 as 1.5943398E7.
        column = column.try_cast("decimal(38,0)")
    return column.try_cast(target_type)
