"""Command-line interface with one subcommand per built-in job and its options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime, timezone
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from fairlead import plans
from fairlead.config import ContactRules, ScoreRules, Settings, Weights, get_season
from fairlead.models.calibration import load_weights
from fairlead.reports.selections import Selection
from fairlead.scoring.classes import CLASSES
from fairlead.scoring.segments import RECENCY_BUCKETS
from fairlead.session import build_session
from fairlead.sources.demo import DemoData
from fairlead.sources.readers import (
    Catalog,
    CsvFolder,
    ParquetFolder,
    Source,
    SourceError,
)
from fairlead.sources.sampling import SampledSource, sample_members, sample_rows
from fairlead.sources.schemas import SCHEMAS

_SAMPLERS = {"rows": sample_rows, "members": sample_members}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or save its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fairlead").setLevel(logging.INFO)
    try:
        _run(SparkSession.getActiveSession() or build_session(), args)
    except (AnalysisException, FileExistsError, SourceError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = plans.jobs()[args.job]
    settings = _settings(spark, args)
    available = {
        **vars(args),
        "settings": settings,
        "selections": _build_selections(args),
    }
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: available[name] for name in parameters if available.get(name) is not None
    }
    result = job(spark, _resolve_source(args, settings), **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def folder(text: str) -> str:
    """Validate that a path or URI is not empty, as happens with an unset shell variable."""
    if not text:
        raise ValueError(text)
    return text


def utc_time(text: str) -> datetime:
    """An ISO date or time as UTC without a zone."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


# argparse option definitions, keyed by job parameter name.
_JOB_OPTIONS = {
    "out": {
        "required": True,
        "type": folder,
        "help": "where the job keeps its outputs",
    },
    "cap": {"type": positive, "help": "the most rows per large table"},
    "weeks": {"type": positive, "help": "the number of weekly rankings"},
    "days": {"type": positive, "help": "how far to look ahead"},
    "boundaries": {
        "type": utc_time,
        "nargs": "+",
        "help": "the load times that end each batch",
    },
    "training_season": {"help": "the season to learn from"},
    "train_before": {
        "type": utc_time,
        "help": "learn from the messages sent before this time",
    },
    "order_by": {
        "metavar": "COLUMN",
        "help": "the column that orders a member's registrations",
    },
    "notations": {"nargs": "+", "help": "the date notations to try, such as d.M.yyyy"},
    "byte_order_mark": {
        "action": argparse.BooleanOptionalAction,
        "help": "start CSV files with the mark by which spreadsheets know UTF-8",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fairlead", description="Lead scoring and audience analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in plans.jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        parameters = inspect.signature(job).parameters
        _add_source_options(subparser, streaming=name in plans.jobs(plans.streams))
        _add_rule_options(subparser, scoring="settings" in parameters)
        if "selections" in parameters:
            _add_facet_options(subparser)
        for parameter, option in _JOB_OPTIONS.items():
            if parameter in parameters:
                subparser.add_argument("--" + parameter.replace("_", "-"), **option)
        subparser.add_argument(
            "--rows", type=positive, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save", type=folder, help="a new folder for the whole result"
        )
    return parser


def _add_source_options(parser: argparse.ArgumentParser, streaming: bool) -> None:
    group = parser.add_argument_group("source")
    source_group = group.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--parquet", type=folder, help="a folder of <table>.parquet"
    )
    if streaming:
        return
    source_group.add_argument("--csv", type=folder, help="a folder of <table>.csv")
    source_group.add_argument(
        "--catalog", metavar="NAMESPACE", help="tables in a Spark catalog"
    )
    source_group.add_argument(
        "--demo", type=positive, metavar="MEMBERS", help="invented data"
    )
    group.add_argument(
        "--names", type=Path, help="a JSON file of table_names and column_names"
    )
    group.add_argument("--sample", choices=_SAMPLERS, help="run on a repeatable sample")


def _add_rule_options(parser: argparse.ArgumentParser, scoring: bool) -> None:
    group = parser.add_argument_group("rules")
    now = datetime.now(timezone.utc).isoformat(timespec="seconds")
    group.add_argument(
        "--as-of", type=utc_time, default=now, help="the clock (default: now)"
    )
    group.add_argument("--season", help="such as 25/26 (default: that of the clock)")
    parser.set_defaults(
        weights=None,
        require_age=False,
        require_status=False,
        birth_notations=ContactRules.birth_notations,
        first_values_by=Settings.first_values_by,
    )
    if not scoring:
        return
    group.add_argument(
        "--weights", type=folder, help="the --out of calibrated_score_weights"
    )
    group.add_argument(
        "--require-age", action="store_true", help="exclude unknown birth dates"
    )
    group.add_argument(
        "--require-status", action="store_true", help="exclude unknown statuses"
    )
    group.add_argument(
        "--birth-notations", nargs="+", help="how to read them, such as d.M.yyyy"
    )
    group.add_argument(
        "--first-values-by",
        choices=SCHEMAS["registrations"].required(),
        metavar="COLUMN",
        help="the column that says which registration is a member's first",
    )


def _add_facet_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("one selection in place of the saved views")
    group.add_argument("--lead-class", choices=CLASSES)
    group.add_argument("--region")
    group.add_argument("--level-label")
    group.add_argument("--recency-bucket", choices=RECENCY_BUCKETS)
    group.add_argument("--no-show", action="store_true", default=None)
    group.add_argument("--attended", action="store_false", default=None, dest="no_show")


def _settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    return Settings(
        as_of=args.as_of,
        season=args.season or get_season(args.as_of),
        scoring=ScoreRules(
            load_weights(spark, args.weights) if args.weights else Weights()
        ),
        contact=ContactRules(
            allow_unknown_age=not args.require_age,
            allow_unknown_status=not args.require_status,
            birth_notations=tuple(args.birth_notations),
        ),
        first_values_by=args.first_values_by,
    )


def _resolve_source(args: argparse.Namespace, settings: Settings) -> Source | str:
    if args.job in plans.jobs(plans.streams):
        return args.parquet
    name_mappings = (
        json.loads(args.names.read_text(encoding="utf-8")) if args.names else {}
    )
    if args.parquet:
        source = ParquetFolder(args.parquet, **name_mappings)
    elif args.csv:
        source = CsvFolder(args.csv, **name_mappings)
    elif args.demo:
        source = DemoData(settings, args.demo)
    else:
        source = Catalog(args.catalog, **name_mappings)
    return SampledSource(source, _SAMPLERS[args.sample]) if args.sample else source


def _build_selections(args: argparse.Namespace) -> dict[str, Selection] | None:
    selection = Selection(
        *(getattr(args, facet.name, None) for facet in fields(Selection))
    )
    return {"chosen": selection} if selection != Selection() else None
