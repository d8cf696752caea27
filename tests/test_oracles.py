"""Each query against its SQL statement of the same result, run on DuckDB at sf0.01."""

from __future__ import annotations

import pytest
from cartwright.plans import  quality, sales
from cartwright.plans import sales_analytics as sa
from tests.conftest import assert_same_bag


def test_validation_splits_every_record(spark, sf001):
    from cartwright.plans import jobs

    valid = jobs.validate_sales_records(spark, sf001)
    assert_same_bag(valid, sf001, sa.VALID_SALES_RECORDS_SQL)
    quarantine = spark.table("sales_records_quarantine")
    total = spark.read.parquet(f"{sf001}/sales_records_csv.parquet").count()
    assert valid.count() + quarantine.count() == total
    rules = {r[0] for r in quarantine.select("failed_rule").distinct().collect()}
    assert rules <= {1, 2, 3, 4} and None not in rules
