"""Daily sales kept as signed changes, so that orders can be added, corrected and taken back.

Every batch of order changes becomes a few rows per region, country and date: what it adds to the
sales and to the number of orders. The totals are the sums over all batches. The number of orders
tells a group that has none left from one whose sales happen to be zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.sales import MONEY_SUM, customer_geography

GROUP = ["region", "country", "order_date"]


def daily_changes(removed: DataFrame, added: DataFrame, customers: DataFrame, countries: DataFrame, regions: DataFrame) -> DataFrame:
    """What each region, country and date gains when the clean orders ``removed`` go and ``added`` come.

    A corrected order is in both, as it was and as it is. As in daily sales, orders are summed per
    customer and day before they meet the customers.
    """
    orders = removed.withColumn("sign", F.lit(-1)).unionByName(added.withColumn("sign", F.lit(1)))
    per_customer_day = orders.groupBy("customer_key", "order_date").agg(
        F.sum(F.col("total_price") * F.col("sign")).alias("sales"), F.sum("sign").alias("orders")
    )
    geography = customer_geography(customers, countries, regions).select("customer_key", "region", "country")
    gains = _summed(per_customer_day.join(geography, "customer_key"))
    return gains.where("sales <> 0 OR orders <> 0")


def daily_totals(changes: DataFrame) -> DataFrame:
    """Sales per region, country and date over all ``changes``; a group without orders has no row."""
    return _summed(changes).where("orders <> 0").select(*GROUP, F.col("sales").cast(MONEY_SUM).alias("sales"))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(F.sum("sales").cast("decimal(38,2)").alias("sales"), F.sum("orders").alias("orders"))
