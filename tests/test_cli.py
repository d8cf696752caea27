"""The command line runs a named query and stores its result."""

from __future__ import annotations

from cartwright.__main__ import main
from cartwright.plans import sales


def test_cli_writes_query_result(spark, sf0001, scratch):
    out = f"{scratch}/daily"
    main(["cartwright.plans.sales:daily_sales", sf0001, out, "--partitions", "3"])
    back = spark.read.parquet(out)
    assert len(back.inputFiles()) == 3
    assert back.count() == sales.daily_sales(spark, sf0001).count()
