"""Physical plans: filters reach the scans, no cartesian products, no Python evaluation."""

from __future__ import annotations

import contextlib
import io

import pytest

from cartwright.plans import basket_analytics, baskets, primitives, quality, sales, sales_analytics

QUERIES = [
    baskets.order_products_prior,
    baskets.up_features,
    baskets.prd_features,
    baskets.purchase_sequence,
    sales.daily_sales,
    sales.orphan_orders,
    sales.quarterly_sales_rollup,
    basket_analytics.order_lines_with_products,
    basket_analytics.department_reorder_rates,
    basket_analytics.reorder_training_features,
    sales_analytics.segment_monthly_sales,
    sales_analytics.monthly_sales_trend,
    sales_analytics.approx_median_order_value,
    quality.check_suite,
    quality.profile_table,
    primitives.join_dimension_chain,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_python(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for node in FORBIDDEN:
        assert node not in text


def test_prior_filter_reaches_orders_scan(spark, sf001):
    text = plan_text(baskets.order_products_prior(spark, sf001))
    assert "EqualTo(eval_set,prior)" in text


def test_clean_order_filters_reach_scan(spark, sf001):
    text = plan_text(sales.clean_orders(spark, sf001))
    assert "IsNotNull(o_orderdate)" in text and "GreaterThan(o_totalprice,0.00)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(baskets.user_features_1(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("eval_set" not in s and "order_dow" not in s for s in schemas)
    text = plan_text(sales.daily_sales(spark, sf001))
    assert "o_comment" not in text and "c_phone" not in text


def test_bucketed_lines_aggregate_without_shuffle(spark, sf001, scratch):
    import uuid

    from cartwright.operators import baskets as b
    from cartwright.sources import catalog

    db = f"db_{uuid.uuid4().hex[:8]}"
    opp = baskets.order_products_prior(spark, sf001)
    stored = catalog.materialize_table(
        spark, opp, "opp", f"{scratch}/opp", db, bucket_by=["user_id", "product_id"], buckets=8
    )
    text = plan_text(b.user_product_stats(stored))
    assert "Exchange" not in text
    assert stored.count() == opp.count()


def test_hot_key_rows_meet_a_broadcast(spark):
    from cartwright.operators.joins import skew_split_join

    # Made-up rows: key 1 holds nearly all of the large side.
    big = spark.range(5000).selectExpr("CASE WHEN id < 4900 THEN 1 ELSE id END AS k", "id AS v")
    small = spark.range(6000).selectExpr("id AS k", "id * 2 AS w")
    joined = skew_split_join(big, small, "k", "inner", share=0.1)
    text = plan_text(joined)
    assert "Union" in text and "BroadcastHashJoin" in text
    assert joined.count() == 5000


def test_sorted_rows_come_in_order(spark, scratch):
    """NULLs first, then ascending by user, order number and order id; shuffled rows make a missing sort show."""
    keys = [(u, n, o) for u in (None, 2, 10) for n in (None, 1, 3) for o in (None, 5, 40)]
    rows = [(o, u, n) for u, n, o in sorted(keys, key=lambda k: hash(str(k)))]
    spark.createDataFrame(rows, "order_id long, user_id long, order_number int").repartition(4).write.parquet(f"{scratch}/grocery_orders.parquet")
    got = [(r.user_id, r.order_number, r.order_id) for r in primitives.sort_rows(spark, scratch).collect()]
    assert got == keys
