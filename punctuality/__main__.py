"""Run a job from the command line.

    python -m punctuality list
    python -m punctuality run route_otp_export --star /data/otp --month 2024-02 --into /reports
    python -m punctuality run monthly_otp_report_run --star /data/otp --as-of 2024-03-05 --into /reports
    python -m punctuality run stream_daily_route_counts --star /data/otp --into /tables/daily

``run`` loads the star from the folder, runs the named job of
``punctuality.jobs``, and either shows the first rows or writes the whole
result as Parquet to ``--out``. Run again with the same ``--into``, loads,
merges and streams go on where they stopped.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from punctuality import jobs


def available() -> dict:
    """The jobs: functions of ``punctuality.jobs`` taking (spark, folder, ...) and returning a DataFrame."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        signature = inspect.signature(fn)
        if (
            fn.__module__ == jobs.__name__
            and list(signature.parameters)[:2] == ["spark", "folder"]
            and signature.return_annotation in ("DataFrame", DataFrame)
        ):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m punctuality")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--star", required=True, help="folder holding <table>.parquet for the five tables")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--month", help="month to report on, as 2024-02")
    run.add_argument("--as-of", help="run date of jobs that report on the month before it, as 2024-03-05")
    run.add_argument("--into", help="folder for the files or tables that the job writes")
    args = parser.parse_args(argv)
    registry = available()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    options = {name: getattr(args, name) for name in ("month", "as_of", "into") if getattr(args, name) is not None}
    for name in options:
        if name not in inspect.signature(registry[args.job]).parameters:
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    spark = SparkSession.builder.appName(f"punctuality-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.star, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
