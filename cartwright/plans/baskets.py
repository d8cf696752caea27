"""Basket queries over a folder of source tables, each a function of ``(spark, root)``.

Every function reads the Parquet datasets under ``root`` and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over tables
named as the sources; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import baskets as ops
from cartwright.sources.tables import BasketSource

ORDER_PRODUCTS_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS eval_set
FROM order_products__prior
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered, 'train' AS eval_set
FROM order_products__train
"""

ORDER_PRODUCTS_PRIOR_SQL = f"""
SELECT o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow,
       o.order_hour_of_day, o.days_since_prior_order,
       l.product_id, l.add_to_cart_order, l.reordered
FROM grocery_orders o
JOIN ({ORDER_PRODUCTS_SQL}) l ON o.order_id = l.order_id
WHERE o.eval_set = 'prior'
"""

USER_FEATURES_1_SQL = """
SELECT user_id,
       max(order_number) AS max_order_number,
       sum(days_since_prior_order) AS total_days_since_prior,
       avg(days_since_prior_order) AS avg_days_since_prior
FROM grocery_orders
GROUP BY user_id
"""

USER_FEATURES_2_SQL = f"""
WITH opp AS ({ORDER_PRODUCTS_PRIOR_SQL})
SELECT user_id,
       count(product_id) AS total_number_products,
       count(DISTINCT product_id) AS total_number_distinct_products,
       CAST(sum(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS DOUBLE)
         / NULLIF(sum(CASE WHEN order_number > 1 THEN 1 ELSE 0 END), 0) AS user_reorder_ratio
FROM opp
GROUP BY user_id
"""

UP_FEATURES_SQL = f"""
WITH opp AS ({ORDER_PRODUCTS_PRIOR_SQL})
SELECT user_id, product_id,
       count(order_id) AS total_number_orders,
       min(order_number) AS min_order_number,
       max(order_number) AS max_order_number,
       avg(add_to_cart_order) AS avg_add_to_cart_order
FROM opp
GROUP BY user_id, product_id
"""

PRD_FEATURES_SQL = f"""
SELECT product_id, CAST(sum(bought) AS BIGINT) AS total_purchases, CAST(sum(again) AS BIGINT) AS total_reorder,
       count(*) AS first_time_purchases, count(*) FILTER (WHERE bought > 1) AS second_time_purchases
FROM (
  SELECT user_id, product_id, count(*) AS bought, count(*) FILTER (WHERE reordered = 1) AS again
  FROM ({ORDER_PRODUCTS_PRIOR_SQL}) GROUP BY user_id, product_id
)
GROUP BY product_id
"""

PURCHASE_SEQUENCE_SQL = f"""
WITH opp AS ({ORDER_PRODUCTS_PRIOR_SQL})
SELECT user_id, product_id, order_id, order_number, add_to_cart_order,
       row_number() OVER (
         PARTITION BY user_id, product_id
         ORDER BY order_number, add_to_cart_order NULLS FIRST, order_id
       ) AS product_seq_time
FROM opp
"""


def _opp(src: BasketSource) -> DataFrame:
    return ops.order_products_prior(src.orders, ops.order_products(src.prior, src.train))


def order_products(spark: SparkSession, root: str) -> DataFrame:
    """Prior and train lines stacked, tagged with their file."""
    src = BasketSource.load(spark, root)
    return ops.order_products(src.prior, src.train)


def order_products_prior(spark: SparkSession, root: str) -> DataFrame:
    """Lines of prior orders with the order's attributes."""
    return _opp(BasketSource.load(spark, root))


def user_features_1(spark: SparkSession, root: str) -> DataFrame:
    """Per-user order cadence over all orders."""
    return ops.user_features_1(BasketSource.load(spark, root).orders)


def user_features_2(spark: SparkSession, root: str) -> DataFrame:
    """Per-user product counts and reorder ratio over prior lines."""
    return ops.user_features_2(_opp(BasketSource.load(spark, root)))


def up_features(spark: SparkSession, root: str) -> DataFrame:
    """Per user-product purchase counts, order-number range and mean cart position."""
    return ops.up_features(_opp(BasketSource.load(spark, root)))


def prd_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-product purchase, reorder, first-time and second-time counts."""
    return ops.prd_features(_opp(BasketSource.load(spark, root)))


def purchase_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each prior line numbered among the user's purchases of the product."""
    return ops.purchase_sequence(_opp(BasketSource.load(spark, root)))
