"""Hand-worked cases of merging into a warehouse, comparing copies, tokens, versions on a date, drift and repeat purchases."""

from __future__ import annotations

import hashlib
import hmac
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from cartwright.functions.pseudonyms import key_token
from cartwright.operators.drift import feature_drift
from cartwright.operators.history import as_of
from cartwright.operators.replenishment import replenishment_due


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_tokens(spark):
    keys = spark.createDataFrame([(7,), (7,), (None,), (8,)], "key long")
    tokens = keys.select(key_token(F.col("key"), "made up"))
    digest = lambda k: hmac.new(b"made up", k, hashlib.sha256).hexdigest()
    assert [r[0] for r in tokens.collect()] == [digest(b"7"), digest(b"7"), None, digest(b"8")]
    plan = tokens._jdf.queryExecution().toString()
    assert "made up" not in plan
    with pytest.raises(ValueError):
        key_token(F.col("key"), "")


def test_versions_on_a_date(spark):
    day = lambda n: date(2024, 1, n)
    versions = [(1, "A", day(2), day(4)), (1, "B", day(4), None), (2, "C", day(1), day(3)), (None, "D", day(1), None)]
    versions = spark.createDataFrame(versions, "key long, name string, valid_from date, valid_to date")
    rows = [(1, day(1)), (1, day(2)), (1, day(3)), (1, day(4)), (1, day(4)), (1, None), (2, day(3)), (3, day(3)), (None, day(3))]
    got = as_of(spark.createDataFrame(rows, "key long, day date"), versions, "key", "day")
    found = {1: (None, None), 2: ("A", day(2)), 3: ("A", day(2)), 4: ("B", day(4))}
    want = [(k, d, *(found[d.day] if k == 1 and d else (None, None))) for k, d in rows]
    assert _rows(got) == sorted(want, key=str)


def test_drift(spark):
    orders = spark.createDataFrame([(u, "train" if u < 4 else "test") for u in range(8)] + [(8, "prior"), (9, None)], "user_id long, eval_set string")
    features = [(u, u % 4, float(u), None, 5.0 if u < 4 else None) for u in range(10)]
    model = spark.createDataFrame(features, "user_id long, same int, apart double, empty double, only_train double")
    got = {r.feature: (r.train_count, r.test_count, r.distance) for r in feature_drift({"m": model}, orders).collect()}
    assert got == {"same": (4, 4, 0.0), "apart": (4, 4, 1.0), "empty": (0, 0, None), "only_train": (4, 0, None)}
    assert {r.distance for r in feature_drift({"m": model.limit(0)}, orders).collect()} == {None}


def test_replenishment(spark):
    orders = [(10, 1, 1, None), (11, 1, 2, 4.0), (11, 1, 2, 4.0), (12, 1, 3, 6.0), (13, 1, 4, 9.0)]
    orders = spark.createDataFrame(orders, "order_id long, user_id long, order_number int, days_since_prior_order double")
    lines = spark.createDataFrame([(10, 5), (11, 5), (11, 5), (12, 5), (10, 6), (13, 6), (12, 7), (99, 7)], "order_id long, product_id long")
    assert _rows(replenishment_due(orders, lines)) == [(1, 5, 3, 5.0, 9.0, True), (1, 6, 2, 19.0, 0.0, False)]
