"""Ingest registration CSV files with varying headers, delivered as one row per raw record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from fairlead.functions.text import clean_key, parse_flag
from fairlead.functions.times import parse_time
from fairlead.operators.skew import lookup_join
from fairlead.session import run_concurrently
from fairlead.sources.csv_files import null_if_missing
from fairlead.storage import folders

COLUMNS = (
    "registration_id",
    "member_id",
    "season",
    "city",
    "event_code",
    "showed_up",
    "registered_at",
    "level",
    "group_level",
    "field_interests",
    "channel_interests",
)
OPTIONAL_COLUMNS = ("group_level",)
RECORD_KEY = ("file_name", "record_no")

_COLUMN_TYPES = {
    "showed_up": "boolean",
    "registered_at": "timestamp_ntz",
    "record_no": "bigint",
}
_LOADED_COLUMNS = (*RECORD_KEY, *COLUMNS)
_REJECTED_COLUMNS = (*RECORD_KEY, "outcome", "reason", "record_text")

# Matches one RFC 4180 field and its trailing comma, anchored to the end of the previous match.
# Spark's CSV reader silently repairs malformed quoting, so it can't identify records to reject.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each record into typed columns using its file's header (record 0).

    ``outcome`` is ``loaded``, ``bad_record`` or ``bad_file``. Rejected records have a ``reason``
    and nulls in all registration columns.
    """
    body_df = _with_fields(records_df.filter("record_no != 0"))
    joined_df = lookup_join(body_df, _parse_headers(records_df), ["file_name"], "left")

    file_error = when(isnull("has_header"), "no header").otherwise(col("header_fault"))
    record_error = when(~col("well_formed"), "broken quoting").when(
        size("fields") != col("width"),
        format_string("%d fields instead of %d", size("fields"), "width"),
    )
    outcome = (
        when(file_error.isNotNull(), "bad_file")
        .when(record_error.isNotNull(), "bad_record")
        .otherwise("loaded")
    )
    fields = when(col("outcome") == "loaded", col("fields"))
    return (
        joined_df.withColumns(
            {"outcome": outcome, "reason": coalesce(file_error, record_error)}
        )
        .withColumns({name: get(fields, f"places.{name}") for name in COLUMNS})
        .withColumns({name: null_if_missing(name) for name in COLUMNS})
        .withColumns(
            {
                "member_id": clean_key("member_id"),
                "showed_up": when(col("outcome") == "loaded", parse_flag("showed_up")),
                "registered_at": parse_time("registered_at"),
            }
        )
        .select(*_REJECTED_COLUMNS, *COLUMNS)
    )


class RegistrationIngestor:
    """Writes parsed registrations and rejected records to separate append-only Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def ingest(self, records_df: DataFrame) -> None:
        """Append only the records not already in either table, so that ingestion is idempotent."""
        parsed_df = parse_records(records_df)
        for table in ("loaded", "rejected"):
            if folders.exists(self.spark, folders.child(self.folder, table)):
                parsed_df = parsed_df.join(
                    self._read(table, RECORD_KEY), list(RECORD_KEY), "left_anti"
                )
        new_df = folders.checkpoint(parsed_df)
        new_records = {
            "loaded": new_df.filter("outcome = 'loaded'").select(*_LOADED_COLUMNS),
            "rejected": new_df.filter("outcome != 'loaded'").select(*_REJECTED_COLUMNS),
        }

        def append_to_table(table: str) -> None:
            new_records[table].write.parquet(
                folders.child(self.folder, table), mode="append"
            )

        run_concurrently(self.spark, append_to_table, new_records)

    def loaded(self) -> DataFrame:
        """Return the parsed registrations with their source file name and record number."""
        return self._read("loaded", _LOADED_COLUMNS)

    def rejected(self) -> DataFrame:
        """Return the rejected records with their raw text and rejection reason."""
        return self._read("rejected", _REJECTED_COLUMNS)

    def _read(self, table: str, columns: tuple[str, ...]) -> DataFrame:
        schema = ", ".join(
            f"{name} {_COLUMN_TYPES.get(name, 'string')}" for name in columns
        )
        location = folders.glob_escape(folders.child(self.folder, table))
        return self.spark.read.schema(schema).parquet(location)


def _parse_headers(records_df: DataFrame) -> DataFrame:
    """Return each file's field count, the positions of its known columns, and any header error."""
    without_bom = regexp_replace("record_text", r"^\x{FEFF}", "")
    headers_df = _with_fields(
        records_df.filter("record_no = 0").withColumn("record_text", without_bom)
    )
    required = [name for name in COLUMNS if name not in OPTIONAL_COLUMNS]
    missing = array_except(lit(required), "fields")
    header_error = (
        when(~col("well_formed"), "header has broken quoting")
        .when(size(array_distinct("fields")) < size("fields"), "header repeats a name")
        .when(
            size(missing) > 0, concat(lit("header lacks "), array_join(missing, ", "))
        )
    )
    positions = [
        expr(f"int(array_position(fields, '{name}')) - 1 AS {name}") for name in COLUMNS
    ]
    return headers_df.select(
        "file_name",
        lit(True).alias("has_header"),
        header_error.alias("header_fault"),
        size("fields").alias("width"),
        struct(*positions).alias("places"),
    )


def _with_fields(records_df: DataFrame) -> DataFrame:
    """Add the unquoted ``fields`` and a ``well_formed`` flag, true if the entire record parsed."""
    raw_fields = regexp_extract_all(
        concat("record_text", lit(",")), lit(_FIELD_PATTERN), 1
    )
    return records_df.withColumn("fields", raw_fields).withColumns(
        {
            "well_formed": array_join("fields", ",") == col("record_text"),
            "fields": transform("fields", _unquote),
        }
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
