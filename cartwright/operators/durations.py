"""How long things last: shipments open per day, and the time until customers come back.

Both reduce the rows to counts per day first, so what the windows run over is bounded by the
calendar and not by the number of shipments or customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.dates import parse_us_date


def shipments_in_transit(records: DataFrame) -> DataFrame:
    """Shipments open on each day per country, from the order date to the day before the ship date.

    Each shipment adds one on its order date and takes one away on its ship date. A running sum over
    these days gives the level, which holds until the next day with a change.
    """
    dated = records.select("order_id", "country", parse_us_date("order_date").alias("begin"), parse_us_date("ship_date").alias("end"))
    shipments = dated.where("end > begin").dropDuplicates(["order_id"])
    change = lambda day, step: F.struct(F.col(day).alias("day"), F.lit(step).alias("step"))
    steps = F.inline(F.array(change("begin", 1), change("end", -1)))
    changes = shipments.select("country", steps).groupBy("country", "day").agg(F.sum("step").alias("step"))
    by_day = Window.partitionBy("country").orderBy("day")
    level = F.sum("step").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = changes.select("country", "day", level.alias("open_shipments"), F.lead("day").over(by_day).alias("next_day"))
    days = F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day")
    return levels.where("open_shipments > 0").select("country", days, "open_shipments")


def customer_return_curve(orders: DataFrame) -> DataFrame:
    """Share of customers not yet back after each number of days (Kaplan-Meier estimate).

    ``orders`` are clean orders. A customer who never came back counts as at risk for the days from
    their only order date to the latest order date of all.
    """
    dates = orders.where("customer_key IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_key")
    # At most one entry per calendar day, however many orders a customer has.
    dates = dates.agg(F.array_sort(F.collect_set("order_date")).alias("dates"))
    first, second = F.col("dates")[0], F.get("dates", F.lit(1))
    spans = dates.select(
        F.datediff(second, first).alias("days"), F.when(second.isNull(), first).alias("waits_since"), F.element_at("dates", -1).alias("last")
    )
    spans = spans.groupBy("days", "waits_since").agg(F.count(F.lit(1)).alias("customers"), F.max("last").alias("last"))

    # From here on there is at most one row per number of days and one per date.
    waited = F.datediff(F.max("last").over(Window.partitionBy()), "waits_since")
    spans = spans.select(F.coalesce("days", waited).alias("days"), "customers", F.when(F.col("days").isNotNull(), F.col("customers")).alias("back"))
    per_day = spans.groupBy("days").agg(F.sum("customers").alias("customers"), F.sum("back").alias("returned"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = per_day.withColumn("at_risk", F.sum("customers").over(longer)).where("returned > 0")
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter)
    return curve.select("days", "at_risk", "returned", share.alias("share_not_returned"))
