"""Read and write UTF-8 CSV with headers, preserving commas, quotes, newlines and whitespace."""

from __future__ import annotations

import csv
import io
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from fairlead.operators.frames import limit_per_task
from fairlead.session import run_concurrently
from fairlead.storage import folders

# Strings that represent null in the source systems' CSV exports.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Multiline CSV files are not splittable, so keep them small.
RECORDS_PER_FILE = 1_000_000

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Spark's CSV parser requires a column limit, so allow this many fields beyond those in the header.
_MAX_EXTRA_FIELDS = 20_480

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which makes the reader drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvLayout(NamedTuple):
    """Header and line ending that files in one scan must share, as Spark maps columns by position."""

    header: tuple[str, ...]
    line_end: str


def null_if_missing(column: str) -> Column:
    """Replace values that match ``NULL_MARKERS`` with null."""
    markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return expr(f"IF(`{column}` IN ({markers_sql}), NULL, `{column}`)")


def write_csv(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    byte_order_mark: bool = False,
) -> None:
    """Overwrite ``folder`` with CSV output. Reading the part files in name order preserves row order.

    Args:
        byte_order_mark: Start each file with a BOM so that spreadsheet applications detect UTF-8.
    """
    if byte_order_mark:
        first_column = next(name for name in df.columns if name not in partition_by)
        df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    df.write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS,
        lineSep="\n",
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(folders.claim(df.sparkSession, folder), mode="overwrite")


def write_csv_folder(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table to ``<folder>/<name>.csv``, the layout that ``CsvFolder`` reads."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        lambda name: write_csv(tables[name], folders.child(folder, f"{name}.csv")),
        tables,
    )


def group_files_by_layout(spark: SparkSession, path: str) -> dict[CsvLayout, list[str]]:
    """Group the CSV files at ``path`` (a file or folder) by header and line ending.

    Tasks read only the first line of each file. If a header contains a quoted newline, that file
    is reread, doubling the line count each time, until the header is complete.
    """
    files_by_layout = defaultdict(list)
    pending_paths, line_count = [path], 1
    while pending_paths:
        headers = _read_headers(spark, pending_paths, line_count)
        pending_paths = headers.pop(None, [])
        line_count = 2 * line_count
        for layout, files in headers.items():
            files_by_layout[CsvLayout(*layout)] += files
    return {layout: sorted(files) for layout, files in sorted(files_by_layout.items())}


def read_raw_csv(
    spark: SparkSession, layout: CsvLayout, paths: Sequence[str]
) -> DataFrame:
    """Read files that share a layout as string columns named by the header. Empty fields are null.

    If column names are duplicated, the first keeps its name and the rest get an index suffix.
    """
    first_index_by_name = {
        name.lower(): index for index, name in reversed(list(enumerate(layout.header)))
    }
    column_names = tuple(
        (
            name
            if name and first_index_by_name[name.lower()] == index
            else f"{name}_{index}"
        )
        for index, name in enumerate(layout.header)
    )
    return (
        spark.read.schema(
            StructType([StructField(name, StringType()) for name in column_names])
        )
        .options(**_CSV_OPTIONS, multiLine=True, lineSep=layout.line_end)
        .option("maxColumns", len(column_names) + _MAX_EXTRA_FIELDS)
        .csv([folders.glob_escape(path) for path in paths])
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``write_csv`` output, selecting columns by name and casting them to the DDL ``schema``.

    All part files of an output share the same header, so only the first is inspected.
    """
    lines_df = spark.read.text(folders.glob_escape(path), recursiveFileLookup=True)
    if not (header_row := lines_df.first()):
        raise FileNotFoundError(f"no CSV file at {path}")
    layout = CsvLayout(tuple(next(csv.reader(header_row))), "\n")
    cast_exprs = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in StructType.fromDDL(schema)
    ]
    return read_raw_csv(spark, layout, [path]).selectExpr(*cast_exprs)


def _read_headers(
    spark: SparkSession, paths: Sequence[str], line_count: int
) -> dict[tuple | None, list[str]]:
    """Group files by header and line ending, or under None if the header exceeds ``line_count`` lines."""
    file_per_task_session = spark.newSession()
    for config_key in ("maxPartitionBytes", "openCostInBytes"):
        file_per_task_session.conf.set(f"spark.sql.files.{config_key}", "1t")
    # Ensure each task reads at most one file, even if the split size is set externally.
    file_per_task_session.conf.set("spark.sql.files.minPartitionNum", 2**31 - 1)
    lines_df = file_per_task_session.read.text(
        [folders.glob_escape(path) for path in paths],
        lineSep="\n",
        recursiveFileLookup=True,
    ).select("_metadata.file_path", "_metadata.file_block_start", "value")

    def read_header(partition: Iterable[Row]) -> Iterator[tuple[tuple | None, str]]:
        rows, line, is_truncated = list(partition), "", False

        def iter_lines() -> Iterator[str]:
            nonlocal line, is_truncated
            for row in rows:
                for line in io.StringIO(row.value + "\n", newline=""):
                    yield line
            is_truncated = len(rows) == line_count

        csv.field_size_limit(sys.maxsize)
        if column_names := next(csv.reader(iter_lines()), None):
            layout = tuple(column_names), line[len(line.rstrip("\r\n")) :]
            yield None if is_truncated else layout, unquote(rows[0].file_path)

    # Limit the scan itself: Spark keeps sending rows to a Python task that has already returned.
    first_lines_df = limit_per_task(lines_df, line_count).filter("file_block_start = 0")
    headers_rdd = first_lines_df.rdd.mapPartitions(read_header)
    return headers_rdd.groupByKey(numPartitions=1).mapValues(list).collectAsMap()
