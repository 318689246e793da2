"""Word and document definitions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    isnull,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

#: A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words as a long, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null key that sorts documents by ``doc_id``, nulls last.

    The key includes a hash of the text, so rows with duplicate or null IDs remain distinct
    documents unless their texts also match.
    """
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("hash")
    )


def deduplicate_documents(
    docs: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``document`` key, with the passthrough columns and text in a ``row`` struct.

    Duplicates are combined map-side before the shuffle, keeping the smallest passthrough values.
    """
    row = struct(*(f"`{name}`" for name in passthrough_cols), "text")
    return docs.groupBy(document_key().alias("document")).agg(F.min(row).alias("row"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in an array loop."""
    return transform(array(value), lambda x: func(x))[0]
