"""Parse and normalize text, keys and flags from the source systems."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    isnotnull,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
    xxhash64,
)

from fairlead.functions.reuse import reusable

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders for missing values in upstream exports.
NULL_STRINGS = ("nan", "None")

# Placeholder for an unanswered form field.
UNANSWERED = "(Vide)"

# Delimited lists separate their entries with ";", and an entry from its detail with "¤".
ENTRY_SEPARATOR = ";"
DETAIL_SEPARATOR = "¤"

# The digits branch is only a fast path: numeric keys are the most common and cheapest to match.
_KEY_PATTERN = rf"(?Us)^\s*+(?:{'|'.join(NULL_STRINGS)}|([0-9]++|.*?))(?:\.0)?\s*+\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return null_if_empty(lower(strip(text)))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def clean_key(raw_id: Column | str) -> Column:
    """Normalize an ID by trimming it and removing one trailing ``.0``; return null if missing.

    Some upstream tools convert IDs to floats, so `` 42.0 `` maps to the key ``42``.
    """
    return null_if_empty(regexp_extract(raw_id, _KEY_PATTERN, 1))


@reusable
def has_key(column: str) -> Column:
    """Check whether an ID yields a non-null key. IDs that start with a digit skip the regex."""
    starts_with_digit = F.ascii(column).between(ord("0"), ord("9"))
    return isnotnull(column) & (starts_with_digit | clean_key(column).isNotNull())


def parse_flag(text: Column | str) -> Column:
    """Parse ``true`` case-insensitively. Anything else is false, including null and ``1``."""
    return lower(text).eqNullSafe("true")


def first_entry(delimited: Column | str) -> Column:
    """Return the first entry of a delimited list, including its detail."""
    return substring_index(delimited, ENTRY_SEPARATOR, 1)


def entry_label(entry: Column | str) -> Column:
    """Return the trimmed label of a list entry, without its detail."""
    return strip(substring_index(entry, DETAIL_SEPARATOR, 1))


def split_entries(delimited: Column | str) -> Column:
    """Split a delimited list into an array of entries."""
    return split(delimited, ENTRY_SEPARATOR)


def is_answered(label: Column | str) -> Column:
    """Check that a label is neither empty nor ``UNANSWERED``; return null for null input."""
    return ~as_column(label).isin("", UNANSWERED)


def contains_any_keyword(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the lowercased text contains any keyword. Matching is accent-sensitive."""
    return lower(text).rlike("|".join(map(re.escape, keywords)))


def to_folder_name(value: Column | str) -> Column:
    """Return the value if it is a safe folder name, otherwise a readable slug with a hash suffix.

    Spark's own partition folders conflate empty strings with null and fail on very long values.
    """
    text = as_column(value)
    slug = left(regexp_replace(text, "[^A-Za-z0-9-]+", "_"), lit(64))
    return when(text.rlike(r"^[\w-]{1,64}\z"), text).otherwise(
        concat(slug, lit("."), F.hex(xxhash64(text)))
    )
