"""The results of the exact jobs, stated a second time in plain DuckDB SQL.

``sql/<job>.sql`` says what a job returns with its default parameters, in the most direct way and
without regard to scale, and the tests compare the two. A line ``-- uses: a, b`` builds on other
jobs or on the shared steps in ``sql/steps``; ``a as b`` puts one step in the place of another.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files("fairlead.plans") / "sql"
_DEPENDENCY_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_sql_query(job: str) -> bool:
    """Whether the job's result is stated in SQL."""
    return (_SQL_FOLDER / f"{job}.sql").is_file()


def build_sql_query(name: str) -> str:
    """One self-contained query over the source tables for a job or a step."""
    steps: dict[str, str] = {}

    def include(step: str, alias: str | None = None) -> None:
        if (alias or step) in steps:
            return
        folder = _SQL_FOLDER if has_sql_query(step) else _SQL_FOLDER / "steps"
        text = (folder / f"{step}.sql").read_text(encoding="utf-8")
        for line in _DEPENDENCY_PATTERN.findall(text):
            for used in line.split(", "):
                include(*used.split(" as "))
        steps[alias or step] = text

    include(name)
    clauses = ",\n".join(f"{step} AS (\n{text})" for step, text in steps.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
