"""Intermediate results are stored compactly, and large inputs are read once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from cartwright.operators.baskets import order_products, order_products_prior
from cartwright.operators.staging import checkpoint_dir, stage
from cartwright.plans import basket_analytics

ORDERS = [(1, 7, "prior", 1, 0, 9, None), (2, 7, "prior", 2, 1, 9, 5.0), (3, 7, "train", 3, 2, 9, 6.0)]
ORDER_SCHEMA = "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, days_since_prior_order double"
LINE_SCHEMA = "order_id long, product_id long, add_to_cart_order int, reordered int"


def stored_bytes(folder: str) -> int:
    folder = folder.removeprefix("file:")
    return sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names)


def line_scans(df) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    outputs = [leaves.apply(i).output().mkString(",") for i in range(leaves.size())]
    return sum("order_id#" in o and "add_to_cart_order#" in o for o in outputs)


def basket_tables(spark, root) -> None:
    spark.createDataFrame(ORDERS, ORDER_SCHEMA).write.parquet(f"{root}/grocery_orders.parquet")
    prior = [(1, 10, 1, 0), (1, 11, 2, 0), (2, 10, 1, 1)]
    spark.createDataFrame(prior, LINE_SCHEMA).write.parquet(f"{root}/order_products__prior.parquet")
    spark.createDataFrame([(3, 10, 1, 1)], LINE_SCHEMA).write.parquet(f"{root}/order_products__train.parquet")
    for name, schema in (("products", "product_id long"), ("aisles", "aisle_id int"), ("departments", "department_id int")):
        spark.createDataFrame([(1,)], schema).write.parquet(f"{root}/{name}.parquet")


def test_staged_rows_take_little_space(spark):
    rows = spark.range(100_000).select("id", *[(F.col("id") % 3).alias(f"c{i}") for i in range(10)])
    before = stored_bytes(checkpoint_dir(rows))
    staged = stage(rows)
    assert stored_bytes(checkpoint_dir(rows)) - before < 20 * 100_000
    assert staged.exceptAll(rows).isEmpty() and staged.count() == 100_000


def test_training_features_read_the_lines_once(spark, tmp_path):
    basket_tables(spark, tmp_path)
    features = basket_analytics.reorder_training_features(spark, str(tmp_path))
    assert line_scans(features) <= 2  # one scan of either line table, for the labels
    found = {(r.product_id, r.label, r.total_number_orders, r.total_purchases, r.total_number_products) for r in features.collect()}
    assert found == {(10, 1, 2, 2, 3), (11, 0, 1, 1, 3)}
