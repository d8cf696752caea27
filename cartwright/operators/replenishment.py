"""Products that users buy again and again, and whether the next purchase is due."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.joins import deal_out


def order_days(orders: DataFrame) -> DataFrame:
    """(order_id, user_id, day, last_day): days from the user's first order to this one and to the last one.

    Orders follow each other by order_number, then order_id. An unknown gap counts as no days, and copies of an order
    count once. A window spans the orders of one user.
    """
    columns = ["user_id", "order_id", "order_number", "days_since_prior_order"]
    user = Window.partitionBy("user_id")
    so_far = user.orderBy("order_number", "order_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.coalesce("days_since_prior_order", F.lit(0.0))
    return orders.select(*columns).distinct().select("order_id", "user_id", F.sum(gap).over(so_far).alias("day"), F.sum(gap).over(user).alias("last_day"))


def replenishment_due(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user and product bought in at least two orders: mean days between purchases, days since the last one, and if it is due.

    ``lines`` are the order lines of any file. Repeated lines are removed after the join on order_id, where copies already
    lie in the same partition, so that this needs no shuffle of its own.
    """
    rows = max(lines.count(), orders.count())
    products, days = deal_out("order_id", lines.select("order_id", "product_id"), order_days(orders), rows=rows)
    bought = products.join(days, "order_id").distinct()
    pairs = bought.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.min("day").alias("first"), F.max("day").alias("last"), F.max("last_day").alias("last_day")
    )
    cycle, since = (F.col("last") - F.col("first")) / (F.col("purchase_count") - 1), F.col("last_day") - F.col("last")
    measured = pairs.where("purchase_count > 1").withColumns({"cycle_days": cycle, "days_since_last": since})
    due = F.col("days_since_last") >= F.col("cycle_days")
    return measured.select("user_id", "product_id", "purchase_count", "cycle_days", "days_since_last", due.alias("due"))
