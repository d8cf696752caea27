"""Sales mart: clean dimensions, clean orders, daily sales and the quarterly rollup.

Scale notes. Regions and nations have a fixed size and are broadcast after a size
check. Customers and orders grow with the data, and one customer can hold a large
share of all orders, so :func:`daily_sales` first sums the orders per
(customer_key, order_date) - partial aggregation collapses a hot customer to one row
per day - and only then joins the customer geography. Joining before or after that
sum gives the same totals, a customer key present k times still counting k times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions.dates import parse_iso_date, parse_us_date
from cartwright.operators.joins import broadcast_if_small, skew_split_join

MONEY_SUM = "decimal(28,2)"


def dim_region(regions: DataFrame) -> DataFrame:
    """Raw regions with key and name renamed; values unchanged."""
    return regions.select(
        F.col("r_regionkey").alias("region_key"),
        F.col("r_name").alias("region"),
    )


def dim_country(nations: DataFrame) -> DataFrame:
    """Raw nations with key, name and region key renamed; unknown regions stay."""
    return nations.select(
        F.col("n_nationkey").alias("country_key"),
        F.col("n_name").alias("country"),
        F.col("n_regionkey").alias("region_key"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Raw customers with key, name, country key and segment renamed; repeats stay."""
    return customers.select(
        F.col("c_custkey").alias("customer_key"),
        F.col("c_name").alias("customer"),
        F.col("c_nationkey").alias("country_key"),
        F.col("c_mktsegment").alias("market_segment"),
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with a positive total and a present raw date, typed and renamed.

    The NULL test is on the raw text, so an unparsable date survives as a NULL date.
    The price is made numeric before the comparison, so text prices compare as numbers.
    """
    price = F.col("o_totalprice").try_cast("decimal(18,2)")
    return raw_orders.where((price > 0) & F.col("o_orderdate").isNotNull()).select(
        F.col("o_orderkey").alias("order_key"),
        parse_iso_date("o_orderdate").alias("order_date"),
        F.col("o_custkey").alias("customer_key"),
        price.alias("total_price"),
    )


def customer_geography(customers: DataFrame, countries: DataFrame, regions: DataFrame) -> DataFrame:
    """customer_key with country and region names, over complete customer -> country -> region links.

    Inner joins: a missing link drops the customer row, a repeated key multiplies it.
    """
    return (
        customers.select("customer_key", "country_key", "market_segment")
        .join(broadcast_if_small(countries), "country_key", "inner")
        .join(broadcast_if_small(regions), "region_key", "inner")
        .select("customer_key", "market_segment", "country", "region")
    )


def daily_sales(
    orders: DataFrame, customers: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Sum of clean-order totals per region, country and order date (names, not keys).

    ``orders`` is :func:`clean_orders`; the three others are the dimensions. NULL
    dates form their own group.
    """
    per_customer_day = orders.groupBy("customer_key", "order_date").agg(
        F.sum("total_price").alias("sales")
    )
    geo = customer_geography(customers, countries, regions).select("customer_key", "country", "region")
    return (
        per_customer_day.join(geo, "customer_key", "inner")
        .groupBy("region", "country", "order_date")
        .agg(F.sum("sales").cast(MONEY_SUM).alias("sales"))
    )


def linked_orders(
    orders: DataFrame, customers: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Clean orders joined through customer and country to region, one row per complete chain."""
    geo = customer_geography(customers, countries, regions)
    return skew_split_join(orders, geo, "customer_key", "inner")


def orphan_orders(
    orders: DataFrame, customers: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Clean orders that no customer -> country -> region chain completes, with the first missing link.

    Each customer key gets the deepest link any of its rows reaches (1 customer,
    2 country, 3 region); orders then take that level with one left join on the
    customer key, which keeps every order row exactly once.
    """
    country_keys = broadcast_if_small(countries.select("country_key", "region_key"))
    region_keys = broadcast_if_small(regions.select("region_key").distinct())
    customer_level = (
        customers.select("customer_key", "country_key")
        .where(F.col("customer_key").isNotNull())
        .join(country_keys.withColumnRenamed("country_key", "ck"), F.col("country_key") == F.col("ck"), "left")
        .join(
            region_keys.withColumnRenamed("region_key", "rk"),
            F.col("region_key") == F.col("rk"),
            "left",
        )
        .groupBy("customer_key")
        .agg(
            F.max(
                F.when(F.col("rk").isNotNull(), 3).when(F.col("ck").isNotNull(), 2).otherwise(1)
            ).alias("level")
        )
    )
    return (
        skew_split_join(orders.select("order_key", "customer_key"), customer_level, "customer_key", "left")
        .where(F.col("level").isNull() | (F.col("level") < 3))
        .select(
            "order_key",
            "customer_key",
            F.when(F.col("level").isNull(), "customer")
            .when(F.col("level") == 1, "country")
            .otherwise("region")
            .alias("reason"),
        )
    )


def drop_null_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop the columns that are NULL in every row; keep all rows and partly filled columns.

    One aggregation counts the non-null values of every column; only those counts
    reach the driver. Empty strings are values. A table without rows comes back
    unchanged, and columns named in ``keep`` are never dropped.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)],
    ).first()
    if counts is None or counts["__rows"] == 0:
        return df
    empty = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] == 0 and c not in keep]
    return df.drop(*empty) if empty else df


AMOUNTS = ("total_revenue", "total_cost", "total_profit")


def quarterly_sales(records: DataFrame) -> DataFrame:
    """Revenue, cost and profit per region, country, year and quarter of the US order date.

    Empty columns are dropped before the dates are parsed, except the amounts, whose sums are
    then NULL; rows whose date does not
    parse form NULL year and quarter groups. Sorted by year and quarter (NULLs first),
    then region and country, which makes the order total.
    """
    cleaned = drop_null_columns(records, keep=("region", "country", "order_date", *AMOUNTS))
    dated = cleaned.withColumn("order_date", parse_us_date("order_date"))
    return (
        dated.groupBy(
            F.col("region").alias("Region"),
            F.col("country").alias("Country"),
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
        )
        .agg(
            F.sum("total_revenue").cast(MONEY_SUM).alias("Total_Revenue"),
            F.sum("total_cost").cast(MONEY_SUM).alias("Total_Cost"),
            F.sum("total_profit").cast(MONEY_SUM).alias("Total_Profit"),
        )
        .orderBy(
            F.col("year").asc_nulls_first(),
            F.col("quarter").asc_nulls_first(),
            "Region",
            "Country",
        )
    )


def parse_sales_dates(records: DataFrame) -> DataFrame:
    """Each sales record's raw order and ship date text beside the parsed dates."""
    return records.select(
        "order_id",
        F.col("order_date").alias("order_date_text"),
        F.col("ship_date").alias("ship_date_text"),
        parse_us_date("order_date").alias("order_date"),
        parse_us_date("ship_date").alias("ship_date"),
    )
