"""Command-line interface for packages whose jobs each read a folder of tables."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadwright.session import get_cli_session

Job = Callable[[SparkSession, str], DataFrame]


def run_job(
    program: str, jobs: Mapping[str, Job], argv: Sequence[str] | None = None
) -> None:
    """Run the job named in `argv` and show or write its result. `--help` lists all jobs."""
    job_summaries = [
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run one of the jobs below on a folder of tables.",
        epilog="\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("tables", help="the folder that holds <table>.parquet")
    parser.add_argument(
        "--output", help="a new folder for the whole result; default: show a few"
    )
    args = parser.parse_args(argv)

    result = jobs[args.job](get_cli_session(args.job), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
