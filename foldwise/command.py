"""Command-line interface for running jobs."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from foldwise.plans.catalog import Job
from foldwise.session import build_session
from foldwise.sources.outputs import JobOutput


def run_command(
    package: str, jobs: Mapping[str, Job], argv: Sequence[str] | None = None
) -> None:
    """Parse the command-line arguments, run the selected job, and show the first rows of its result."""
    summaries = "\n".join(
        f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog=f"python -m {package}",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument(
        "--output-dir",
        help="where to write the job's files and, under `result`, its rows",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)

    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    job = jobs[args.job]
    job_kwargs = (
        {"output_dir": args.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output_dir:
        result_df = JobOutput(spark, args.output_dir, args.job).table(
            result_df, "result"
        )
    result_df.show()
