"""Grocery-basket datasets and reorder features.

Inputs follow the source schemas: ``orders`` (order_id, user_id, eval_set,
order_number, order_dow, order_hour_of_day, days_since_prior_order) and order-line
tables (order_id, product_id, add_to_cart_order, reordered).

Scale notes. The only wide join is orders with lines on ``order_id``, a key with no
hot values, so it runs as a shuffled sort-merge join whose number of tasks follows the
number of lines. All per-user, per-product and
per-pair features are derived from one aggregation of the prior lines by
``(user_id, product_id)`` (:func:`user_product_stats`); the per-user and per-product
features then aggregate that far smaller table again. The hot product (a tenth of
all lines) only meets partial aggregation, never a single task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.ratios import safe_ratio
from cartwright.operators.joins import deal_out

ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def order_products(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Stack prior and train lines, tagging each with the file it came from.

    Nothing is filtered: repeats, NULLs and orphan lines are all kept.
    """
    tagged_prior = prior.select(*LINE_COLUMNS, F.lit("prior").alias("eval_set"))
    tagged_train = train.select(*LINE_COLUMNS, F.lit("train").alias("eval_set"))
    return tagged_prior.unionByName(tagged_train)


def order_products_prior(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of orders whose ``eval_set`` is exactly ``'prior'``, with the order's columns.

    ``lines`` is :func:`order_products`; the line's own tag is ignored, so a train-file
    line of a prior order is kept. Inner join: orphan lines and empty orders drop out,
    repeated rows on either side multiply. The filter is pushed into the orders scan.
    """
    prior_orders, line_part = deal_out("order_id", orders.select(*ORDER_COLUMNS), lines.select(*LINE_COLUMNS))
    prior_orders = prior_orders.where(F.col("eval_set") == "prior")
    return prior_orders.join(line_part, "order_id", "inner").select(
        *ORDER_COLUMNS, "product_id", "add_to_cart_order", "reordered"
    )


def user_features_1(orders: DataFrame) -> DataFrame:
    """Order cadence per user over all orders, whatever their ``eval_set``.

    A user with no non-null gap gets NULL sum and mean, not 0.
    """
    gap = F.col("days_since_prior_order")
    return orders.groupBy("user_id").agg(
        F.max("order_number").alias("max_order_number"),
        F.sum(gap).alias("total_days_since_prior"),
        F.avg(gap).alias("avg_days_since_prior"),
    )


def user_product_stats(opp: DataFrame) -> DataFrame:
    """One row per (user_id, product_id) of the prior lines with every count the features need.

    ``lines`` counts rows, ``product_lines`` rows with a product, ``reorders`` rows with
    ``reordered = 1`` and ``later_lines`` rows with ``order_number > 1``.
    """
    return opp.groupBy("user_id", "product_id").agg(
        F.count("order_id").alias("total_number_orders"),
        F.min("order_number").alias("min_order_number"),
        F.max("order_number").alias("max_order_number"),
        F.avg("add_to_cart_order").alias("avg_add_to_cart_order"),
        F.count(F.lit(1)).alias("lines"),
        F.count("product_id").alias("product_lines"),
        F.count_if(F.col("reordered") == 1).alias("reorders"),
        F.count_if(F.col("order_number") > 1).alias("later_lines"),
    )


def user_features_2(opp: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Per user: product lines, distinct products and the reorder ratio over prior lines.

    The ratio divides lines with ``reordered = 1`` by lines with ``order_number > 1``
    (lines, not orders) and is NULL when that divisor is 0.
    """
    stats = user_product_stats(opp) if stats is None else stats
    return stats.groupBy("user_id").agg(
        F.sum("product_lines").cast("bigint").alias("total_number_products"),
        F.count("product_id").alias("total_number_distinct_products"),
        safe_ratio(F.sum("reorders"), F.sum("later_lines")).alias("user_reorder_ratio"),
    )


def up_features(opp: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Per user and product: times bought, first and last order number, mean cart position."""
    stats = user_product_stats(opp) if stats is None else stats
    return stats.select(
        "user_id",
        "product_id",
        "total_number_orders",
        "min_order_number",
        "max_order_number",
        "avg_add_to_cart_order",
    )


def prd_features(opp: DataFrame, stats: DataFrame | None = None, sort: bool = True) -> DataFrame:
    """Per product: purchases, reorders, first-time and second-time purchases, sorted by product.

    Numbering a user's purchases of a product 1, 2, ... gives exactly one row numbered
    1 per (user, product) pair and one numbered 2 per pair with at least two rows, so
    the counts come from the pair table without a window sort. ``sort=False`` skips
    the final range-partitioned sort when the result feeds another query.
    """
    stats = user_product_stats(opp) if stats is None else stats
    per_product = stats.groupBy("product_id").agg(
        F.sum("lines").cast("bigint").alias("total_purchases"),
        F.sum("reorders").cast("bigint").alias("total_reorder"),
        F.count(F.lit(1)).alias("first_time_purchases"),
        F.count_if(F.col("lines") >= 2).alias("second_time_purchases"),
    )
    return per_product.orderBy("product_id") if sort else per_product


def purchase_sequence(opp: DataFrame) -> DataFrame:
    """Number each user's purchases of a product 1..n by order number.

    Ties break by cart position (NULL first), then order id. The window partitions by
    (user_id, product_id), so no partition is larger than one user's history.
    """
    w = Window.partitionBy("user_id", "product_id").orderBy(
        F.col("order_number").asc(),
        F.col("add_to_cart_order").asc_nulls_first(),
        F.col("order_id").asc(),
    )
    return opp.select(
        "user_id",
        "product_id",
        "order_id",
        "order_number",
        "add_to_cart_order",
        F.row_number().over(w).alias("product_seq_time"),
    )
