"""Approximate aggregates: distinct counts by HyperLogLog++, quantiles by Greenwald-Khanna sketches.

Both sketches merge partial results, so a hot group (one product in three quarters
of all baskets, one country with a tenth of all rows) never needs its raw rows in
one task; only fixed-size sketches meet in the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.dates import first_of_month
from cartwright.operators.joins import broadcast_if_small, skew_split_join
from cartwright.operators.staging import stage
from cartwright.operators.sales import customer_geography

# Relative standard deviation of the distinct-count sketches: about 1%, so a 5%
# error bound sits five deviations out.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketches: rank error of at most 1/10,000 of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_product(opp: DataFrame) -> DataFrame:
    """Estimated distinct users buying each product in the prior lines."""
    return opp.groupBy("product_id").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("approx_users")
    )


def approx_days_since_prior_quantiles(orders: DataFrame) -> DataFrame:
    """Quartiles and 90th percentile of the order gap per day of week."""
    qs = F.percentile_approx("days_since_prior_order", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return (
        orders.where(F.col("days_since_prior_order").isNotNull())
        .groupBy("order_dow")
        .agg(qs.alias("q"))
        .select(
            "order_dow",
            *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


def heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts.

    Counts are exact: partial aggregation makes them as cheap as a frequency sketch,
    and the total is a metadata-only row count of the Parquet scan.
    """
    total = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "product_id", F.col("n").cast("double").alias("approx_lines")
    )


def approx_customers_per_region_month(
    orders: DataFrame, customers: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Estimated distinct customers ordering per region and month over the linked clean orders.

    Orders are reduced to distinct (customer, month) before the geography join, which
    leaves the distinct count unchanged and collapses hot customers.
    """
    cm = (
        orders.where(F.col("order_date").isNotNull())
        .select("customer_key", first_of_month("order_date").alias("month"))
        .distinct()
    )
    geo = customer_geography(customers, countries, regions).select("customer_key", "region")
    return (
        cm.join(geo, "customer_key", "inner")
        .groupBy("region", "month")
        .agg(F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double").alias("approx_customers"))
    )


def approx_median_order_value(
    orders: DataFrame, customers: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Approximate median and 95th percentile of clean-order totals per country, over joined rows.

    Orders of hot customers meet a broadcast of their few geography rows instead of
    one shuffle partition (:func:`skew_split_join`).
    """
    geo = customer_geography(customers, countries, regions).select("customer_key", "country")
    qs = F.percentile_approx("total_price", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        skew_split_join(orders.select("customer_key", "total_price"), geo, "customer_key", "inner")
        .groupBy("country")
        .agg(qs.alias("q"))
        .select(
            "country",
            F.col("q")[0].cast("double").alias("median_total"),
            F.col("q")[1].cast("double").alias("p95_total"),
        )
    )



def order_value_bands(
    orders: DataFrame, customers: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Linked clean orders and revenue per country and decile band (1-10) of the country's order totals.

    Cut points are approximate deciles from one quantile sketch per country; the
    table of cut points has one row per country and is broadcast after a size check.
    An order falls in band 1 + the number of cut points below its total.
    """
    geo = customer_geography(customers, countries, regions).select("customer_key", "country")
    linked = skew_split_join(orders.select("customer_key", "total_price"), geo, "customer_key", "inner")
    cuts = linked.groupBy("country").agg(
        F.percentile_approx("total_price", [i / 10 for i in range(1, 10)], QUANTILE_ACCURACY).alias("cuts")
    )
    banded = linked.join(broadcast_if_small(stage(cuts)), "country", "inner").withColumn(
        "band",
        (F.lit(1) + F.size(F.filter("cuts", lambda c: c < F.col("total_price")))).cast("int"),
    )
    return banded.groupBy("country", "band").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").cast("decimal(28,2)").alias("revenue"),
    )
