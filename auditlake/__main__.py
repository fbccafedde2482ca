"""Run one job: ``spark-submit -m auditlake JOB SOURCE_DIR [--output PATH] [--show N]``.

The job's result is written as Parquet to ``--output`` (a new folder), or its first rows
are printed with ``--show``.  ``--list`` prints the job names with their descriptions.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from auditlake.jobs import available_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="auditlake", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    spark = SparkSession.builder.appName(f"auditlake-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
