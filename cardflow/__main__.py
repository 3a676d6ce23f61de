"""Run a named job: ``python -m cardflow JOB DATA_DIR [--output FOLDER]``.

Without ``--output`` the first rows are shown; with it, the result is written
as Parquet to a folder that must not exist yet. ``python -m cardflow --list``
names every job.

Stream jobs take ``--work-dir`` (run again with the same folder to resume),
``--kafka NAME=VALUE`` for each connector option and ``--every INTERVAL`` to
keep running with one micro-batch per interval until stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cardflow.catalog import named_jobs


def stream_options(args: argparse.Namespace) -> dict:
    """Keyword arguments of a stream job for the options that were given."""
    options = {
        "work_dir": args.work_dir,
        "trigger": {"processingTime": args.every} if args.every else None,
        "kafka_options": dict(option.split("=", 1) for option in args.kafka),
    }
    return {name: value for name, value in options.items() if value}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--work-dir", help="folder for the checkpoints and tables of a stream job")
    parser.add_argument("--every", metavar="INTERVAL", help="keep a stream job running, e.g. '10 seconds'")
    parser.add_argument("--kafka", metavar="NAME=VALUE", action="append", default=[], help="Kafka option of a stream job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = named_jobs()
    if args.list or not args.job:
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:36} {summary}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = SparkSession.builder.appName(f"cardflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir, **stream_options(args))
    if args.every:
        spark.streams.awaitAnyTermination()
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
