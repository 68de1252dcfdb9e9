"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from hazeline import plans, streaming
from hazeline.folders import resolve_job_dir
from hazeline.operators.holidays import Period
from hazeline.rules import Limits
from hazeline.session import build_session
from hazeline.sources.exports import write_table
from hazeline.streaming.runtime import TriggerConfig


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    return {
        name: getattr(package, name)
        for package in (plans, streaming)
        for name in package.__all__
    }


def _parse_period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..")))


# Keyword arguments for `add_argument`, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Period: {"type": _parse_period, "metavar": "FIRST..LAST"},
    Limits: {"type": lambda text: Limits(**json.loads(text)), "metavar": "JSON"},
    TriggerConfig: {
        "type": lambda text: TriggerConfig(**json.loads(text)),
        "metavar": "JSON",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose subcommands, options and help are derived from job signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="hazeline", description="Clean, roll up and analyse station readings."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help=f"folder below which the job keeps its own, {name}",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output_dir":
                option = "--" + parameter.name.replace("_", "-")
                kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its output to `result` in the job directory, and show the first rows."""
    options = vars(build_parser().parse_args(argv))
    name, data_dir, output_dir = (options.pop(key) for key in ("job", "data", "output"))
    job = get_jobs()[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    spark = build_session()
    path = f"{resolve_job_dir(spark, output_dir, name)}/result"
    write_table(job(spark, data_dir, **options), path).show()
    print(f"The whole result is in {path}")
