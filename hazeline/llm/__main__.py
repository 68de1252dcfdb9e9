"""Run one corpus job and write its result as Parquet: `python -m hazeline.llm JOB --data in --output out`."""

import argparse
import inspect

from hazeline.folders import resolve_job_dir
from hazeline.llm import queries
from hazeline.session import build_session
from hazeline.sources.exports import write_table


def main() -> None:
    """Run the job selected by the subcommand and write its output to `<output>/<job>/result`."""
    parser = argparse.ArgumentParser(
        prog="hazeline.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=job.__doc__.splitlines()[0].replace("%", "%%")
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            subparser.add_argument(
                "--output",
                required=True,
                help="folder below which the job keeps its own",
            )
    args, spark = parser.parse_args(), build_session()
    result_df = getattr(queries, args.job)(spark, args.data)
    write_table(
        result_df, f"{resolve_job_dir(spark, args.output, args.job)}/result"
    ).show()


if __name__ == "__main__":
    main()
