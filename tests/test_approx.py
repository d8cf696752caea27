"""Approximate queries against exact answers, within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cartwright.operators.basket_analytics import sample_users
from cartwright.plans import basket_analytics as ba
from cartwright.plans import sales_analytics as sa
from cartwright.plans.baskets import ORDER_PRODUCTS_PRIOR_SQL
from cartwright.plans.sales import LINKED_ORDERS_SQL
from tests.conftest import duck_rows


def test_distinct_users_per_product(spark, sf001):
    _, rows = duck_rows(
        sf001, f"SELECT product_id, count(DISTINCT user_id) FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o GROUP BY 1"
    )
    exact = dict(rows)
    got = {r[0]: r[1] for r in ba.approx_distinct_users_per_product(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 2


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    n = len(values)
    le = sum(1 for x in values if x <= v)
    ge = sum(1 for x in values if x >= v)
    return v in values and le >= (q - 0.01) * n and ge >= (1 - q - 0.01) * n


def test_days_since_prior_quantiles(spark, sf001):
    _, rows = duck_rows(
        sf001,
        "SELECT order_dow, list(days_since_prior_order) FROM grocery_orders "
        "WHERE days_since_prior_order IS NOT NULL GROUP BY 1",
    )
    groups = dict(rows)
    got = ba.approx_days_since_prior_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            assert _rank_ok(groups[r["order_dow"]], r[name], q)


def test_top_products(spark, sf001):
    _, rows = duck_rows(sf001, "SELECT product_id, count(*) FROM order_products__prior GROUP BY 1")
    total = sum(c for _, c in rows)
    got = {r[0]: r[1] for r in ba.approx_top_products(spark, sf001).collect()}
    for pid, c in rows:
        if c > 0.01 * total:
            assert pid in got and abs(got[pid] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert pid not in got


def test_sample_users(spark, sf001):
    first = ba.sample_users(spark, sf001)
    again = ba.sample_users(spark, sf001)
    chosen = {r[0] for r in first.select("user_id").distinct().collect()}
    assert chosen == {r[0] for r in again.select("user_id").distinct().collect()}
    users = spark.read.parquet(f"{sf001}/grocery_orders.parquet").select("user_id").distinct()
    u = users.count()
    picked = sample_users(users, fraction=0.1, seed=7)
    assert abs(picked.count() - 0.1 * u) <= 4 * math.sqrt(0.09 * u)
    assert chosen <= {r[0] for r in picked.collect()}
    ids = ",".join(str(x) for x in chosen)
    _, rows = duck_rows(sf001, f"SELECT count(*) FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o WHERE user_id IN ({ids})")
    assert first.count() == rows[0][0]


def test_customers_per_region_month(spark, sf001):
    _, rows = duck_rows(
        sf001,
        f"SELECT region, CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_key) "
        f"FROM ({LINKED_ORDERS_SQL}) j WHERE order_date IS NOT NULL GROUP BY 1, 2",
    )
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = {(r[0], r[1]): r[2] for r in sa.approx_customers_per_region_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 2


def test_median_order_value(spark, sf001):
    _, rows = duck_rows(
        sf001, f"SELECT country, list(CAST(total_price AS DOUBLE)) FROM ({LINKED_ORDERS_SQL}) j GROUP BY 1"
    )
    groups = dict(rows)
    got = sa.approx_median_order_value(spark, sf001).collect()
    assert {r["country"] for r in got} == set(groups)
    for r in got:
        assert _rank_ok(groups[r["country"]], r["median_total"], 0.5)
        assert _rank_ok(groups[r["country"]], r["p95_total"], 0.95)


def test_country_ship_delay_quantiles(spark, sf001):
    from cartwright.plans.sales import us_date_sql

    dated = f"(SELECT country, {us_date_sql('order_date')} AS od, {us_date_sql('ship_date')} AS sd FROM sales_records_csv)"
    _, rows = duck_rows(
        sf001,
        f"SELECT country, list(CAST(date_diff('day', od, sd) AS DOUBLE)) FROM {dated} d "
        "WHERE od IS NOT NULL AND sd IS NOT NULL GROUP BY 1",
    )
    groups = dict(rows)
    got = sa.country_ship_delay_quantiles(spark, sf001).collect()
    assert {r.country for r in got} == set(groups)
    for r in got:
        assert r.shipped_count == len(groups[r.country])
        assert _rank_ok(groups[r.country], r.median_ship_days, 0.5)
        assert _rank_ok(groups[r.country], r.p90_ship_days, 0.9)


def test_order_value_bands_partition_every_order(spark, sf001):
    bands = sa.order_value_bands(spark, sf001)
    _, rows = duck_rows(sf001, f"SELECT country, count(*), sum(total_price) FROM ({LINKED_ORDERS_SQL}) j GROUP BY 1")
    per_country = {r.country: r for r in bands.groupBy("country").agg(
        F.sum("orders").alias("n"), F.sum("revenue").alias("rev"), F.min("band").alias("lo"), F.max("band").alias("hi")
    ).collect()}
    assert set(per_country) == {r[0] for r in rows}
    for country, n, rev in rows:
        got = per_country[country]
        assert got.n == n and float(got.rev) == pytest.approx(float(rev))
        assert 1 <= got.lo <= got.hi <= 10
    # With exact-enough cut points, no band holds far more than a tenth of a large country's orders.
    big = bands.join(bands.groupBy("country").agg(F.sum("orders").alias("n")), "country").where("n >= 200")
    assert big.where(F.col("orders") > 0.2 * F.col("n")).count() == 0
