"""Run one job over the tables in a folder and write its result to a new folder.

    python -m vitrine.cli <job> <tables folder> <output folder> [--format parquet|csv]
    python -m vitrine.cli --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from vitrine import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, value in vars(jobs).items()
        if callable(value) and getattr(value, "__module__", "") == "vitrine.jobs" and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to create for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in job_names():
        parser.error("give a job from --list, a tables folder and an output folder")
    spark = SparkSession.builder.appName(f"vitrine-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    writer = result.write.format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
