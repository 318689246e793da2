"""Archive web pages as WARC 1.1 files and read captures back through an index.

Each record is a separate gzip member, so a capture can be fetched with a single range read.
Duplicate payloads are stored once, and the other pages become revisit records that refer to them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    isnotnull,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

from fairlead.llm.capture_index import (
    BLOCK_LINES,
    escape_url,
    search_index,
    url_key,
    write_index,
)
from fairlead.llm.documents import encode_utf8
from fairlead.llm.gzip_members import (
    RANGE_DDL,
    REGION_BYTES,
    GzipMemberWriter,
    repartition_by_file_region,
    read_members,
)
from fairlead.operators.skew import lookup_join
from fairlead.storage.folders import (
    checkpoint,
    child,
    create_output_folder,
    qualify_path,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 10**9

_DOUBLE_CRLF = "\r\n\r\n"
_INDEX_ENTRY_SCHEMA = f"record {RANGE_DDL}, payload {RANGE_DDL}"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write and index one WARC record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    the response record and the others get revisit records. Null ids rank lowest, and the largest
    URL breaks ties. Duplicate rows produce identical records. Null HTML and URLs are treated as
    empty. Extra columns are ignored, and empty input produces a readable, empty archive.

    Records are written to ``records`` and the index to ``index``. The index is the source of
    truth: a failed task may leave an orphan file, but no lookup references it.

    Args:
        captured_at: The capture timestamp for all records, in UTC.
        file_bytes: The size at which a task rolls over to a new file.
    """
    records_folder = create_output_folder(pages.sparkSession, child(folder, "records"))
    payload = encode_utf8("html")
    page = struct(
        col("page_id").cast("long").alias("id"), escape_url("url").alias("url")
    )
    captures = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
        # SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
        when(length(payload) >= min_revisit_bytes, sha2(payload, 256)).alias("content"),
    )
    originals = (
        captures.dropna(subset="content")
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.min("page").alias("other"))
        .filter("original != other")
        .drop("other")
    )
    is_revisit = coalesce(col("page") != col("original"), lit(False))
    records = lookup_join(captures, originals, ["content"], "left").select(
        _build_record(is_revisit, captured_at).alias("bytes"),
        "page.url",
        when(isnotnull("original"), col("content")).alias("content"),
        is_revisit.alias("is_revisit"),
    )
    written_records = checkpoint(_write_records(records, records_folder, file_bytes))

    responses = written_records.filter("content IS NOT NULL AND NOT is_revisit")
    payload_ranges = responses.groupBy("content").agg(F.min("record").alias("payload"))
    entry_json = to_json(
        struct("url", "record", expr("IF(is_revisit, payload, NULL) AS payload"))
    )
    entries = lookup_join(written_records, payload_ranges, ["content"], "left").select(
        url_key("url").alias("key"),
        concat(lit(f"{captured_at:%Y%m%d%H%M%S} "), entry_json).alias("entry"),
    )
    write_index(checkpoint(entries), child(folder, "index"), block_lines)


def read_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Read all captures whose URL key matches an input ``url``, returning each capture once.

    Returns:
        ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id of a revisit's response)
        and the full ``payload``, which for a revisit is read from the referenced response.
    """
    keys = urls.select(url_key("url").alias("key"))
    return _read_records(search_index(keys, child(folder, "index")), folder)


def read_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Read all captures for each ``domain`` and its subdomains, in the ``read_captures`` schema."""
    host = substring_index(url_key("domain"), ")", 1)
    keys = domains.select(
        explode(array(*(concat(host, lit(delimiter)) for delimiter in "),:")))
    )
    entries = search_index(keys.toDF("key"), child(folder, "index"), prefixes=True)
    return _read_records(entries.distinct(), folder)


def _build_header(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(start_line), *lines), lit(_DOUBLE_CRLF)).cast(
        "binary"
    )


def _build_record(is_revisit: Column, captured_at: datetime) -> Column:
    warc_date = lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")

    def build_record_id(page_col: str) -> Column:
        hex_digest = md5(concat(to_json(page_col), "digest", warc_date))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id("original"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Refers-To-Page-ID": col("original.id"),
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("page.url"),
        "WARC-Page-ID": col("page.id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        _build_header("WARC/1.1", fields), http_header, body, lit(_DOUBLE_CRLF.encode())
    )


def _write_records(records: DataFrame, folder: str, file_bytes: int) -> DataFrame:
    """Write each row's ``bytes`` and return its other columns plus the ``record`` byte range."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_names = (
            f"part-{TaskContext.get().partitionId():05}-{file_index:03}"
            for file_index in count()
        )
        writer, pending_metadata = None, []

        def publish_file() -> list[pa.RecordBatch]:
            ranges = writer.publish(next(file_names), ".warc.gz")
            return (
                pa.Table.from_batches(pending_metadata)
                .append_column("record", ranges)
                .to_batches()
            )

        for batch in batches:
            metadata, start = batch.drop_columns("bytes"), 0
            for end, record in enumerate(batch["bytes"], 1):
                writer = writer or GzipMemberWriter(folder)
                writer.append(record.as_py())
                if writer.size >= file_bytes or end == len(batch):
                    # Copy the rows, since a slice would keep the batch's payloads in memory.
                    pending_metadata.append(metadata.take(list(range(start, end))))
                    start = end
                if writer.size >= file_bytes:
                    yield from publish_file()
                    writer, pending_metadata = None, []
        if writer:
            yield from publish_file()

    metadata_ddl = ", ".join(map(" ".join, records.drop("bytes").dtypes))
    return records.mapInArrow(write_partition, f"{metadata_ddl}, record {RANGE_DDL}")


def _read_records(entries: DataFrame, folder: str) -> DataFrame:
    records_folder = qualify_path(entries.sparkSession, child(folder, "records"))
    delimiter = _DOUBLE_CRLF.encode()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for batch in batches:
            responses = read_members(records_folder, batch["payload"].drop_null())
            records = read_members(records_folder, batch["record"])
            for record, is_revisit in zip(
                records, batch["payload"].is_valid().to_pylist()
            ):
                _, _, payload = (next(responses) if is_revisit else record).split(
                    delimiter, 2
                )
                header = record[: record.index(delimiter)]
                buffered_rows.append(
                    {"header": header, "payload": payload.removesuffix(delimiter)}
                )
                buffered_bytes += len(payload)
                if buffered_bytes >= REGION_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows)
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows)

    def extract_header_field(name: str) -> Column:
        return regexp_extract(col("header").cast("string"), f"\r\n{name}: ([^\r]*)", 1)

    locations = entries.select(
        from_json(split("entry", " ", 2)[1], _INDEX_ENTRY_SCHEMA).alias("places")
    )
    return (
        repartition_by_file_region(locations.select("places.*"), "record")
        .mapInArrow(read_partition, "header binary, payload binary")
        .select(
            extract_header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
            extract_header_field("WARC-Target-URI").alias("url"),
            extract_header_field("WARC-Type").alias("record_type"),
            extract_header_field("WARC-Refers-To-Page-ID")
            .try_cast("long")
            .alias("refers_to"),
            "payload",
        )
    )
