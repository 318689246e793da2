"""Numeric parsing and deterministic rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    floor,
    greatest,
    least,
    lit,
    regexp_extract,
    rint,
    try_divide,
    when,
)

from fairlead.functions.text import as_column

_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal such as ``12``, ``-1.5`` or ``1.2e+01``; return 0 otherwise."""
    number = regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")
    return when(F.abs(number) < math.inf, number).otherwise(0.0)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double by scaling it, rounding half to even and scaling back.

    ``round`` and ``bround`` use the double's decimal string representation, so their results
    differ for values such as 1.015. Published scores use this implementation.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def clamp_score(value: Column) -> Column:
    """Clamp a non-null value to [0, 100] and round it to two decimals."""
    return round_half_even(least(greatest(value, lit(0.0)), lit(100.0)), 2)


def to_hundredths(score: Column | str) -> Column:
    """Convert a two-decimal score to integer hundredths, so sums don't depend on row order."""
    return rint(as_column(score) * 100).cast("bigint")


def mean_score(score: Column | str) -> Column:
    """Aggregate two-decimal scores into their exact mean, rounded to one decimal."""
    return rint(try_divide(F.sum(to_hundredths(score)), count(score) * 10)) / 10


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total`` as a percentage with one decimal, or null if the total is 0."""
    return round_half_even(try_divide(part, total) * 100, 1)


def whole_percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total`` as an integer percentage rounded half up, or 0 if the total is 0."""
    return coalesce(floor(try_divide(part, total) * 100 + 0.5), lit(0)).cast("int")
