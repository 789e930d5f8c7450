"""Run one job from the command line.

    python -m starloom reports.top_categories /data/extracts --out /data/out/top
    spark-submit --py-files starloom.zip starloom/__main__.py analyses.cohort_retention /data/x

The job is ``starloom.jobs.<module>.<function>``, called with the session and
the folder of raw extracts. The result is written as Parquet to ``--out`` (a
folder that must not exist yet) or, without ``--out``, printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom", description="Run a starloom job.")
    parser.add_argument("job", help="module.function under starloom.jobs, e.g. reports.top_sellers")
    parser.add_argument("source_dir", help="folder holding <table>.parquet raw extracts")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"starloom.jobs.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"starloom {args.job}").getOrCreate()
    result = job(spark, args.source_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
