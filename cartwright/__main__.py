"""Run one query of the library and store its result as Parquet.

    spark-submit --py-files cartwright.zip -m cartwright \\
        cartwright.plans.sales:daily_sales s3a://bucket/extracts s3a://bucket/out/daily_sales

The first argument names any function of ``(spark, root)`` as ``module:function``;
the result replaces whatever the output folder held. ``--partitions n`` spreads the
output evenly over ``n`` files.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from cartwright.sources.files import repartition_output


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartwright", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module:function taking (spark, root), e.g. cartwright.plans.sales:daily_sales")
    parser.add_argument("root", help="folder holding the source tables as <table>.parquet")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--partitions", type=int, default=None, help="number of balanced output files")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.query.partition(":")
    query = getattr(importlib.import_module(module_name), func_name)
    spark = SparkSession.builder.appName(f"cartwright {func_name}").getOrCreate()
    result = query(spark, args.root)
    if args.partitions:
        result = repartition_output(result, args.partitions)
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
