"""Run one job by name and write its result.

    python -m pathlight JOB TABLE_FOLDER OUTPUT [--format parquet] [--work-dir DIR]

TABLE_FOLDER holds the input tables (``<name>.parquet``).  Jobs that write
tables of their own use ``spark.checkpoint.dir``; ``--work-dir`` sets it only
when the session has none (on a cluster, point it at a shared folder).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pathlight.plans.catalog import JOBS


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pathlight")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--work-dir", default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pathlight-{args.job}").getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None) and args.work_dir:
        spark.conf.set("spark.checkpoint.dir", args.work_dir)
        spark.sparkContext.setCheckpointDir(f"{args.work_dir.rstrip('/')}/rdd")
    JOBS[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
