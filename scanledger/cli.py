"""Command-line interface: `python -m scanledger JOB --data FOLDER [options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from scanledger.codes import SiteCodes
from scanledger.jobs import Job, discover_jobs
from scanledger.plans.marts import Outcome, exit_code
from scanledger.run import Run
from scanledger.session import build_session
from scanledger.sinks.database import Database


def _parse_utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def _parse_key_value_pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in text.split(",") if pair)


def _parse_days_by_mart(text: str) -> dict[str, int]:
    return {name: int(days) for name, days in _parse_key_value_pairs(text).items()}


def _load_site_codes(path: str) -> SiteCodes:
    try:
        return SiteCodes.from_json(Path(path).read_text("utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Maps a job parameter's type annotation to its `add_argument` kwargs. Parameters of other
# types, such as callables, can only be passed from Python.
ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int, "metavar": "N"},
    "float": {"type": float, "metavar": "X"},
    "str": {},
    "date": {"type": date.fromisoformat, "metavar": "DATE"},
    "datetime": {"type": _parse_utc_time, "metavar": "TIME"},
    "timedelta": {
        "type": lambda text: timedelta(seconds=float(text)),
        "metavar": "SECONDS",
    },
    "Period": {"type": date.fromisoformat, "nargs": 2, "metavar": ("FIRST", "LAST")},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "*", "metavar": "N"},
    "Sequence[datetime]": {"type": _parse_utc_time, "nargs": "*", "metavar": "TIME"},
    "Mapping[str, int]": {"type": _parse_days_by_mart, "metavar": "MART=N,..."},
    "Overrides": {"type": _parse_key_value_pairs, "metavar": "DEVICE=MODALITY,..."},
    "Menu": {"type": json.loads, "metavar": "JSON"},
    "Database": {"type": Database, "metavar": "JDBC_URL"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scanledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder of the source tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, in place of a preview"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        argparse_kwargs = ARGPARSE_KWARGS_BY_TYPE.get(
            parameter.annotation.removesuffix(" | None")
        )
        if name == "run":
            subparser.add_argument(
                "--as-of", type=_parse_utc_time, help="the run's time (default: now)"
            )
            subparser.add_argument(
                "--centre-id", type=int, help=f"default: {Run.centre_id}"
            )
            subparser.add_argument(
                "--site-codes",
                type=_load_site_codes,
                metavar="JSON_FILE",
                help="the site's code lists",
            )
            subparser.add_argument(
                "--ai-monitored-since",
                type=_parse_utc_time,
                metavar="TIME",
                help=f"default: {Run.ai_monitored_since}",
            )
            subparser.add_argument(
                "--utc-offset",
                type=lambda text: timedelta(hours=float(text)),
                metavar="HOURS",
                help=f"default: {Run.utc_offset}",
            )
        elif name == "target":
            subparser.add_argument(
                "--target", help="the folder of stored tables (default: a trial)"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY and argparse_kwargs is not None:
            option = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                option, help=f"default: {parameter.default}", **argparse_kwargs
            )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code: 0, or 1 or 2 if a refresh plan has failed loads."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data")
    output = options.pop("output", None)
    if "run" in inspect.signature(job).parameters:
        options.setdefault(
            "as_of", datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        )
        run_option_names = options.keys() & {field.name for field in fields(Run)}
        options["run"] = Run(**{name: options.pop(name) for name in run_option_names})

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scanledger").setLevel(logging.INFO)
    result = job(spark or build_session(), data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
    if tuple(result.columns) == Outcome._fields:
        return exit_code([load_result.succeeded for load_result in result.collect()])
    return 0
