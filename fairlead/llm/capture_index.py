"""A two-level index mapping URLs to capture locations.

The lower level has one CDXJ line per capture, sorted by URL key and compressed in blocks. The upper
level is a sparse index of each block's first and last key. A lookup binary-searches the sparse
index, range-reads the few matching blocks, and binary-searches those.

Each index file stores its part of the sparse index in a footer. Only the file manifest, with one
row per write task, is collected to the driver.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

from fairlead.llm.documents import bind
from fairlead.llm.gzip_members import (
    RANGE_DDL,
    RANGE_ARROW_TYPE,
    GzipMemberWriter,
    repartition_by_file_region,
    read_members,
)
from fairlead.session import shuffle_partitions
from fairlead.storage.folders import (
    child,
    glob_escape,
    create_output_folder,
    qualify_path,
    write_parquet,
)

BLOCK_LINES = 3000
MAX_INDEX_FILES = 10_000

# Matches scheme, user, host, port, path and query, all optional.
_URL_PATTERN = r"^(?:[a-z0-9+.-]+://)?(?:[^/?#]*@)?(\[[^/\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def escape_url(url: Column | str) -> Column:
    """Trim a URL and escape whitespace that would break a header or index line; null becomes empty."""
    escaped = trim(coalesce(url, lit("")))
    for character in " \t\r\n":
        escaped = replace(escaped, lit(character), lit(f"%{ord(character):02X}"))
    return escaped


def url_key(url: Column | str) -> Column:
    """Build a SURT-style (reversed-host) URL key, so pages of the same domain sort together.

    ``https://www.Example.org:443/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``: lowercased,
    with sorted query parameters and without scheme, user, ``www``, default port or fragment. Any
    string yields a key, and a null URL is treated as empty.
    """

    def build_key(normalized_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(normalized_url, _URL_PATTERN, group)
            for group in (1, 2, 3, 4)
        )
        labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        return concat(
            array_join(reverse(labels), ","),
            when(port.isin(":", ":80", ":443"), "").otherwise(port),
            lit(")"),
            when(path == "", "/").otherwise(path),
            when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
        )

    return bind(lower(escape_url(url)), build_key)


def write_index(
    entries: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index from rows with a non-null, space-free ``key`` and a single-line ``entry``.

    Rows are range-partitioned and sorted on both columns, so one URL's captures may span many files.
    """
    spark = entries.sparkSession
    blocks_folder = create_output_folder(spark, child(folder, "blocks"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        writer, sparse_index = None, []
        while block := list(islice(rows, block_lines)):
            writer = writer or GzipMemberWriter(blocks_folder)
            offset = writer.size
            writer.append("".join(f"{key} {entry}\n" for key, entry in block).encode())
            sparse_index.append(
                (block[0][0], block[-1][0], offset, writer.size - offset)
            )
        if writer:
            writer.append(json.dumps(sparse_index).encode())
            ranges = writer.publish(
                f"part-{TaskContext.get().partitionId():05}", ".cdxj.gz"
            )
            yield pa.record_batch(
                {
                    "first": [sparse_index[0][0]],
                    "last": [sparse_index[-1][1]],
                    "directory": ranges[-1:],
                }
            )

    manifest = (
        entries.select("key", "entry")
        .repartitionByRange(
            min(shuffle_partitions(spark), MAX_INDEX_FILES), "key", "entry"
        )
        .sortWithinPartitions("key", "entry")
        .mapInArrow(
            write_partition, f"first string, last string, directory {RANGE_DDL}"
        )
    )
    write_parquet(manifest, child(folder, "files"))


def search_index(keys: DataFrame, folder: str, prefixes: bool = False) -> DataFrame:
    """Return the ``key`` and ``entry`` of every index line that matches an input ``key``.

    Duplicate keys are looked up once. Null and unknown keys return no rows.

    Args:
        prefixes: Treat input keys as prefixes, such as ``org,example`` for a domain. A line is
            returned once per matching prefix.
    """
    spark = keys.sparkSession
    blocks_folder = qualify_path(spark, child(folder, "blocks"))
    manifest_rows = spark.read.parquet(glob_escape(child(folder, "files"))).collect()
    manifest = spark.sparkContext.broadcast(
        sorted((*row[:2], tuple(row[2])) for row in manifest_rows)
    )
    upper_bound_suffix = "\U0010ffff" if prefixes else ""

    def read_text(byte_range: tuple) -> str:
        return next(
            read_members(blocks_folder, pa.array([byte_range], RANGE_ARROW_TYPE))
        ).decode()

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_range, sparse_index = None, []
        for batch in batches:
            keys_by_block: dict[tuple, list[str]] = {}
            for key in batch["key"].to_pylist():
                for _, _, footer_range in _find_overlapping_ranges(
                    manifest.value, key, key + upper_bound_suffix
                ):
                    if footer_range != cached_range:
                        cached_range = footer_range
                        sparse_index = json.loads(read_text(footer_range))
                    for _, _, *block_span in _find_overlapping_ranges(
                        sparse_index, key, key + upper_bound_suffix
                    ):
                        keys_by_block.setdefault(
                            (footer_range[0], *block_span), []
                        ).append(key)
            if keys_by_block:
                blocks = pa.array(keys_by_block.keys(), RANGE_ARROW_TYPE)
                yield pa.record_batch(
                    {"block": blocks, "keys": list(keys_by_block.values())}
                )

    def find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lookup_keys, block in zip(
                batch["keys"], read_members(blocks_folder, batch["block"])
            ):
                pairs = (line.split(" ", 1) for line in block.decode().split("\n")[:-1])
                lines = [(key, key, entry) for key, entry in pairs]
                matches = [
                    {"key": key, "entry": entry}
                    for lookup_key in lookup_keys.as_py()
                    for key, _, entry in _find_overlapping_ranges(
                        lines, lookup_key, lookup_key + upper_bound_suffix
                    )
                ]
                if matches:
                    yield pa.RecordBatch.from_pylist(matches)

    # Sort the keys so each task reads only a few index files, once each.
    blocks = (
        keys.select("key")
        .dropna()
        .distinct()
        .orderBy("key")
        .mapInArrow(find_blocks, f"block {RANGE_DDL}, keys array<string>")
    )
    return repartition_by_file_region(blocks, "block").mapInArrow(
        find_lines, "key string, entry string"
    )


def _find_overlapping_ranges(
    ranges: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` rows for overlaps with ``[low, high]``."""
    start = bisect_left(ranges, low, key=itemgetter(1))
    return ranges[start : bisect_right(ranges, high, lo=start, key=itemgetter(0))]
