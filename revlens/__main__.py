"""Run one job: python -m revlens JOB DATA_DIR [--out PATH] [--show N].

Without --out the first N rows are printed; with --out the whole result is
written as parquet. Use `python -m revlens list` to see the jobs.
"""

from __future__ import annotations

import argparse
import sys

from revlens.jobs import all_jobs


def main(argv=None) -> int:
    jobs = all_jobs()
    p = argparse.ArgumentParser(prog="python -m revlens")
    p.add_argument("job", help="job name, or 'list'")
    p.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    p.add_argument("--out", help="write the result here as parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = p.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        p.error(f"unknown job or missing data folder; jobs: {', '.join(sorted(jobs))}")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"revlens {args.job}").getOrCreate()
    df = jobs[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
