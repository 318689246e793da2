"""Built-in jobs. Each takes a SparkSession and a source, and returns a DataFrame.

Jobs only orchestrate the rest of the library. Those that write output accept ``out``, which
defaults to a temporary folder under ``spark.checkpoint.dir`` kept until the application ends.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from fairlead.plans import (
    analysing,
    auditing,
    estimating,
    loading,
    maintaining,
    modelling,
    publishing,
    reporting,
    scoring,
    selecting,
    streams,
)

Job = Callable[..., DataFrame]

FAMILIES = (
    publishing,
    loading,
    scoring,
    reporting,
    selecting,
    maintaining,
    auditing,
    analysing,
    estimating,
    modelling,
    streams,
)


def jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs in the given modules, keyed by name. Defaults to all job modules."""
    return {
        name: member
        for module in modules or FAMILIES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
