"""Memoization of large column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def reusable(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds columns from hashable arguments, per Spark application.

    Each operator in an expression costs several JVM calls, which adds up to seconds for the
    scoring rules. Columns are immutable and not bound to a DataFrame, so a stream or a series of
    jobs can reuse them.
    """

    @lru_cache(maxsize=32)
    def build_cached(
        _spark_context: SparkContext, *args: Hashable, **kwargs: Hashable
    ) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> Built:
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
