"""Run one packaged job and write its result as Parquet.

    spark-submit --py-files tablewright.zip tablewright/__main__.py plans.sales.run_sales_by_product /data/raw /data/out/sales_by_product
    python -m tablewright streaming.feeds.run_stock_levels_stream /data/raw /data/out/levels

The job is named by its module path under ``tablewright`` and its function;
the session comes from the submitting environment (master, memory,
``spark.checkpoint.dir``), so the same command runs locally and on a
cluster.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under tablewright, e.g. plans.sales.run_sales_by_product")
    parser.add_argument("source_dir", help="folder holding one Parquet dataset per raw table")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tablewright.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tablewright {args.job}").getOrCreate()
    job(spark, args.source_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
