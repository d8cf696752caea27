"""Exact ranks with ties and hot values, and the error of predicted order gaps."""

from __future__ import annotations

import os
import random
from bisect import bisect_left

import duckdb
import pytest

from cartwright.operators.order_timing import next_order_gap
from cartwright.operators.ranking import with_rows_below


def test_rows_below(spark):
    draw = random.Random(3)
    values = [5] * 300 + [draw.randrange(1000) for _ in range(500)] + [-7, 2000]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value long").repartition(6)
    got = with_rows_below(rows, "value", "below").collect()
    ordered = sorted(values)
    assert sorted((r.id, r.value, r.below) for r in got) == [(i, v, bisect_left(ordered, v)) for i, v in enumerate(values)]
    assert with_rows_below(rows.where("id < 0"), "value", "below").count() == 0


def test_gaps_without_users_to_learn_from(spark):
    schema = "order_id long, user_id long, eval_set string, order_number int, days_since_prior_order double"
    orders = [(1, 1, "prior", 1, None), (2, 1, "prior", 2, 8.0), (3, 1, "train", 3, 20.0), (4, 3, "test", 1, None), (5, 5, "prior", 1, None)]
    got = next_order_gap(spark.createDataFrame(orders, schema))
    assert sorted(map(tuple, got.collect())) == [(1, 8.0), (3, 0.0)]
    assert next_order_gap(spark.createDataFrame([], schema)).count() == 0
