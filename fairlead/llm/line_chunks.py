"""Deduplicate runs of lines across a corpus, regardless of their position in a document.

A rolling hash is computed over the line hashes, with a chunk starting at every line. Because chunks
overlap, a repeated passage is fully covered by chunks that lie entirely within it, whatever the
surrounding text. Hashes only identify candidate duplicates, which are then compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fairlead.llm.documents import (
    WORD_PATTERN,
    bind,
    deduplicate_documents,
    document_key,
    word_count,
)
from fairlead.llm.groups import with_group_totals
from fairlead.storage.folders import checkpoint

# Longer lines count as paragraphs. Shorter ones, such as headings, can legitimately repeat alone.
SHORT_LINE_WORDS = 50


def line_chunks(text: Column | str, window_size: int = 2) -> Column:
    """Return an array of a text's chunks, with 0-based ``start`` and ``stop`` lines and a ``hash``.

    Every ``window_size`` consecutive non-blank lines form a chunk, as does any single line of more
    than ``SHORT_LINE_WORDS`` words. Blank lines (those without words) do not count towards the
    window, and belong to a chunk only if they fall inside it.

    Args:
        window_size: Number of lines covered by the rolling hash.
    """

    def build_line_metadata(line: Column, index: Column) -> Column:
        is_long = (word_count(line) > SHORT_LINE_WORDS).alias("is_long")
        return when(
            line.rlike(WORD_PATTERN),
            struct(index.alias("at"), xxhash64(line).alias("hash"), is_long),
        )

    line_metadata = transform(split(text, "\n"), build_line_metadata)

    def build_chunks(lines: Column) -> Column:
        def compute_rolling_hash(last: Column) -> Column:
            line_hashes = (
                get(lines, last - offset)["hash"] for offset in range(window_size)
            )
            rotated_hashes = (
                _rotate_left(line_hash, offset)
                for offset, line_hash in enumerate(line_hashes)
            )
            return reduce(Column.bitwiseXOR, rotated_hashes)

        def build_window_chunk(last: Column) -> Column:
            return _chunk_struct(
                lines[last - (window_size - 1)], lines[last], compute_rolling_hash(last)
            )

        num_lines = size(lines)
        window_ends = when(
            num_lines >= window_size, sequence(lit(window_size - 1), num_lines - 1)
        )
        paragraphs = F.filter(lines, lambda line: line["is_long"])
        return concat(
            coalesce(transform(window_ends, build_window_chunk), array()),
            transform(paragraphs, lambda line: _chunk_struct(line, line, line["hash"])),
        )

    return coalesce(bind(array_compact(line_metadata), build_chunks), array())


def remove_repeated_chunks(
    docs_df: DataFrame, carry: Sequence[str] = (), window_size: int = 2
) -> DataFrame:
    """Remove duplicate chunks, keeping the first occurrence by ``doc_id`` and then position.

    A repeated passage of at least ``window_size`` lines is removed entirely. A line that repeats on
    its own is removed if it has more than ``SHORT_LINE_WORDS`` words, and is otherwise kept, even if
    it is the whole text. Texts are shuffled once; only candidate chunks are shuffled again.

    Returns:
        ``doc_id``, the remaining ``text``, the ``carry`` columns and ``removed``: the ``start`` and
        ``stop`` lines of the removed spans, with overlapping or adjacent chunks merged. Other input
        columns are ignored. Texts with nothing to remove, including null and empty ones, are
        unchanged. An exact duplicate of a text with at least one chunk loses all its words. Rows
        with the same id and text are deduplicated, null ids sort last, and empty input produces
        empty output.
    """
    chunks_df = docs_df.select(
        document_key().alias("document"), inline(line_chunks("text", window_size))
    )
    chunks_df = checkpoint(
        chunks_df.select(struct("document", "start", "stop").alias("place"), "hash")
    )
    candidates_df = with_group_totals(
        chunks_df, "hash", "place", {"times": (F.sum, lit(1))}, having="times > 1"
    )
    candidates_df = checkpoint(candidates_df.select("place"))

    unique_docs_df = deduplicate_documents(docs_df, carry)
    spans = col("spans")
    chunk_contents = bind(
        split("row.text", "\n"),
        lambda lines: transform(
            spans, lambda span: _content_with_location(lines, span)
        ),
    )
    first_occurrences_df = (
        unique_docs_df.join(_group_spans_by_document(candidates_df), "document")
        .select(inline(chunk_contents))
        .groupBy("content")
        .agg(F.min("place").alias("place"))
    )
    duplicates_df = candidates_df.join(first_occurrences_df, "place", "left_anti")
    removed_spans_df = _group_spans_by_document(duplicates_df).withColumn(
        "spans", bind(spans, _merge_spans)
    )
    remaining_text = bind(
        split("row.text", "\n"), lambda lines: _remove_spans(lines, spans)
    )
    return unique_docs_df.join(removed_spans_df, "document", "left").select(
        "document.doc_id",
        when(spans.isNull(), col("row.text")).otherwise(remaining_text).alias("text"),
        *(col("row")[name].alias(name) for name in carry),
        coalesce(spans, array()).alias("removed"),
    )


def _chunk_struct(first: Column, last: Column, chunk_hash: Column) -> Column:
    start, stop = first["at"], last["at"] + 1
    return struct(start.alias("start"), stop.alias("stop"), chunk_hash.alias("hash"))


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _group_spans_by_document(locations_df: DataFrame) -> DataFrame:
    spans = sort_array(collect_list(struct("place.start", "place.stop")))
    return locations_df.groupBy("place.document").agg(spans.alias("spans"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be non-decreasing."""
    opening_spans = F.filter(
        spans, lambda span, index: _has_gap(get(spans, index - 1), span)
    )
    closing_spans = F.filter(
        spans, lambda span, index: _has_gap(span, get(spans, index + 1))
    )
    return zip_with(
        opening_spans,
        closing_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _has_gap(prev_span: Column, next_span: Column) -> Column:
    return coalesce(prev_span["stop"] < next_span["start"], lit(True))


def _content_with_location(lines: Column, span: Column) -> Column:
    start, stop = span["start"], span["stop"]
    # Index the lines directly, since a slice would copy all lines of the text for each chunk.
    chunk_lines = transform(sequence(start, stop - 1), lambda index: lines[index])
    return struct(
        struct("document", start.alias("start"), stop.alias("stop")).alias("place"),
        array_join(chunk_lines, "\n").cast("binary").alias("content"),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside ``spans``, which must be sorted."""
    remaining_segments = zip_with(
        array_prepend(spans["stop"], 0),
        array_append(spans["start"], size(lines)),
        lambda start, stop: F.slice(lines, start + 1, stop - start),
    )
    return array_join(flatten(remaining_segments), "\n")
