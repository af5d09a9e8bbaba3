"""Run one job: `python -m leadfunnel JOB TABLES_DIR OUTPUT [--format parquet|csv] [--master URL]`.

The job reads the source tables under TABLES_DIR and its result is written to
OUTPUT. `python -m leadfunnel --list` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from .jobs import JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leadfunnel", description="Run a lead-scoring job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output path")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
