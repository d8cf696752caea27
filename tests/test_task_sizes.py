"""Joins of many rows get as many tasks as their rows need, however well the ids compress."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwright.operators import basket_analytics, baskets, itemsets, replenishment
from cartwright.operators.joins import TASK_ROWS
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up orders, and more lines than one task should get."""
    folder = tmp_path_factory.mktemp("tables")
    orders = "id AS order_id, id % 50 AS user_id, 'prior' AS eval_set, 1 AS order_number, 1 AS order_dow, 1 AS order_hour_of_day, 1D AS days_since_prior_order"
    lines = "id % 1000 AS order_id, id % 7 AS product_id, 1 AS add_to_cart_order, 0 AS reordered"
    spark.range(1000).selectExpr(*orders.split(", ")).write.parquet(f"{folder}/orders")
    spark.range(TASK_ROWS + 1000).selectExpr(*lines.split(", ")).write.parquet(f"{folder}/lines")
    return spark.read.parquet(f"{folder}/orders"), spark.read.parquet(f"{folder}/lines")


def test_lines_meet_orders_in_bounded_tasks(tables):
    orders, lines = tables
    joined = baskets.order_products_prior(orders, lines)
    assert "REPARTITION_BY_NUM" in plan_text(joined)
    assert joined.count() == TASK_ROWS + 1000
    assert "REPARTITION_BY_NUM" not in plan_text(baskets.order_products_prior(orders, lines.where(F.col("order_id") == 1)))


def test_purchases_meet_their_days_in_bounded_tasks(tables):
    assert "REPARTITION_BY_NUM" in plan_text(replenishment.replenishment_due(*tables))


def test_pairs_of_a_basket_are_formed_in_bounded_tasks(spark):
    """Few lines, but more pairs than one task should get."""
    per_basket = 100 * 99 // 2
    n = TASK_ROWS // per_basket + 1
    lines = spark.range(100 * n).selectExpr("id div 100 AS order_id", "id % 100 AS product_id")
    pairs = itemsets.basket_pairs(lines)
    assert "REPARTITION_BY_NUM" in plan_text(pairs)
    assert pairs.count() == n * per_basket


def test_groups_of_a_basket_meet_in_bounded_tasks(spark):
    lines = spark.range(TASK_ROWS + 1000).selectExpr("id div 2 AS order_id", "id % 2 AS product_id")
    products = spark.createDataFrame([(0, 10), (1, 11)], "product_id long, aisle_id long")
    affinity = itemsets.aisle_pair_affinity(lines, products)
    assert "REPARTITION_BY_NUM" in plan_text(affinity)
    assert [tuple(r) for r in affinity.collect()] == [(10, 11, TASK_ROWS // 2 + 500, 1.0, 1.0)]


def test_items_of_a_basket_are_not_shuffled_again(tables):
    """Lines lie together by order once they have met it, so their basket needs no further shuffle."""
    joined = baskets.order_products_prior(*tables)
    items = itemsets.basket_items(joined)
    assert plan_text(items).count("Exchange hashpartitioning") == plan_text(joined).count("Exchange hashpartitioning")
    assert items.selectExpr("count(*)", "sum(size(items))").first()[:] == (1000, 7000)


def test_labels_shuffle_lines_once(spark, tables, tmp_path):
    """Prior and train orders both meet their lines in one shuffle of these."""
    orders, lines = tables
    orders.withColumn("eval_set", F.when(F.col("order_id") < 50, "train").otherwise("prior")).write.parquet(f"{tmp_path}/orders")
    orders = spark.read.parquet(f"{tmp_path}/orders")
    labels = basket_analytics.reorder_labels(orders, lines, baskets.order_products_prior(orders, lines))
    assert labels.where("label = 1").count() == labels.count() == 350
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what is reused before it runs
    try:
        assert plan_text(labels.select("*")).count("/lines]") == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
