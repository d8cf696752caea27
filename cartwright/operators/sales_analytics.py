"""Sales-record and clean-order analytics: shipping, rollups, trends, rankings, validation.

Scale notes. Every query aggregates first; windows run only over aggregated rows
(months of one country, countries of one year), never over raw records. Queries on
the linked clean orders pre-aggregate per customer before joining the customer
geography, so a customer holding a large share of all orders becomes a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.dates import first_of_month, parse_us_date
from cartwright.functions.ratios import safe_ratio
from cartwright.operators.ranking import with_rows_below
from cartwright.operators.sales import MONEY_SUM, customer_geography
from cartwright.operators.staging import stage

RECORD_COLUMNS = [
    "region",
    "country",
    "item_type",
    "sales_channel",
    "order_priority",
    "order_date",
    "order_id",
    "ship_date",
    "units_sold",
    "unit_price",
    "unit_cost",
    "total_revenue",
    "total_cost",
    "total_profit",
]


def _dated(records: DataFrame) -> DataFrame:
    return records.withColumn("od", parse_us_date("order_date")).withColumn("sd", parse_us_date("ship_date"))


def shipping_delay_stats(records: DataFrame) -> DataFrame:
    """Per region, country and order year: records, shipped records and shipping days."""
    days = F.datediff("sd", "od")
    return (
        _dated(records)
        .where(F.col("od").isNotNull())
        .groupBy("region", "country", F.year("od").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count("sd").alias("shipped_count"),
            F.avg(days).alias("avg_ship_days"),
            F.max(days).cast("int").alias("max_ship_days"),
            F.count_if(F.col("sd") < F.col("od")).alias("early_ship_count"),
        )
    )


def sales_rollup_levels(records: DataFrame) -> DataFrame:
    """Revenue and profit per region-country-year, region-year, year and in total.

    One grouping-sets aggregation; ``grouping_id`` names the level, so a NULL year
    group stays apart from a subtotal row.
    """
    dated = _dated(records).withColumn("order_year", F.year("od"))
    agg = dated.groupingSets(
        [["region", "country", "order_year"], ["region", "order_year"], ["order_year"], []],
        "region",
        "country",
        "order_year",
    ).agg(
        F.grouping_id("region", "country", "order_year").alias("gid"),
        F.sum("total_revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("total_profit").cast(MONEY_SUM).alias("profit"),
    )
    level = (
        F.when(F.col("gid") == 0, "country")
        .when(F.col("gid") == 2, "region")
        .when(F.col("gid") == 6, "year")
        .otherwise("total")
    )
    return agg.select(level.alias("level"), "region", "country", "order_year", "revenue", "profit")


def monthly_sales_trend(records: DataFrame) -> DataFrame:
    """Monthly revenue per country, its running total within the year and the previous month's revenue."""
    monthly = (
        _dated(records)
        .where(F.col("od").isNotNull())
        .groupBy("country", F.year("od").alias("year"), F.month("od").alias("month"))
        .agg(F.sum("total_revenue").cast(MONEY_SUM).alias("revenue"))
        .withColumn("month_index", F.col("year") * 12 + F.col("month") - 1)
    )
    ytd = Window.partitionBy("country", "year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    by_month = Window.partitionBy("country").orderBy("month_index")
    prev_index = F.lag("month_index").over(by_month)
    prev_revenue = F.lag("revenue").over(by_month)
    return monthly.select(
        "country",
        "year",
        "month",
        "revenue",
        F.sum("revenue").over(ytd).cast("decimal(38,2)").alias("ytd_revenue"),
        F.when(prev_index == F.col("month_index") - 1, prev_revenue).cast(MONEY_SUM).alias("prev_month_revenue"),
    )


def top_countries_by_profit(records: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most profitable countries of each order year, ties by country in binary order."""
    profits = (
        _dated(records)
        .where(F.col("od").isNotNull())
        .groupBy(F.year("od").alias("order_year"), "country")
        .agg(F.sum("total_profit").cast(MONEY_SUM).alias("profit"))
    )
    w = Window.partitionBy("order_year").orderBy(F.col("profit").desc_nulls_last(), F.col("country").asc())
    return (
        profits.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("order_year", F.col("rank").cast("int").alias("rank"), "country", "profit")
    )


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer of :func:`clean_orders`: orders, total and mean spend, first and last date."""
    return orders.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_price").cast(MONEY_SUM).alias("total_spend"),
        safe_ratio(F.sum("total_price"), F.count(F.lit(1))).alias("avg_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_rfm_scores(summary: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and spend per customer of :func:`customer_order_summary`.

    A score is 1 plus the whole part of five times the share of customers with a strictly smaller value, so
    equal customers score alike. Customers without a key or a known order date are left out.
    """
    known = stage(summary.where("customer_key IS NOT NULL AND last_order_date IS NOT NULL"))
    n = known.count()
    measures = {"recency_score": "last_order_date", "frequency_score": "order_count", "monetary_score": "total_spend"}
    found = known.select("customer_key", *measures.values())
    for score, value in measures.items():
        found = with_rows_below(found, value, "below").withColumn(score, (1 + F.expr(f"5 * below DIV {max(n, 1)}")).cast("int")).drop("below")
    return found.select("customer_key", *measures)


def segment_monthly_sales(
    orders: DataFrame, customers: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Monthly sales and joined-row counts per region and market segment, dated orders only."""
    per_customer_month = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_key", first_of_month("order_date").alias("month"))
        .agg(F.sum("total_price").alias("sales"), F.count(F.lit(1)).alias("n"))
    )
    geo = customer_geography(customers, countries, regions).select("customer_key", "region", "market_segment")
    return (
        per_customer_month.join(geo, "customer_key", "inner")
        .groupBy("region", "market_segment", "month")
        .agg(F.sum("sales").cast(MONEY_SUM).alias("sales"), F.sum("n").cast("bigint").alias("order_count"))
    )


def profit_mismatch_rows(records: DataFrame) -> DataFrame:
    """Records whose stated profit differs from revenue minus cost, with the difference."""
    rev, cost, profit = F.col("total_revenue"), F.col("total_cost"), F.col("total_profit")
    return records.where(
        rev.isNotNull() & cost.isNotNull() & profit.isNotNull() & (profit != rev - cost)
    ).select(
        "order_id",
        "total_revenue",
        "total_cost",
        "total_profit",
        (profit - (rev - cost)).cast("decimal(20,2)").alias("difference"),
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, NULL equal to NULL, text compared exactly."""
    return df.distinct()


def item_type_margins(records: DataFrame) -> DataFrame:
    """Units, revenue, cost, profit and margin per item type and sales channel."""
    return records.groupBy("item_type", "sales_channel").agg(
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("total_revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("total_cost").cast(MONEY_SUM).alias("cost"),
        F.sum("total_profit").cast(MONEY_SUM).alias("profit"),
        safe_ratio(F.sum("total_profit"), F.sum("total_revenue")).alias("margin"),
    )


def tag_record_rules(records: DataFrame) -> DataFrame:
    """Each record with ``failed_rule``: the first validation rule it fails, NULL when valid.

    Rules: (1) the order date parses; (2) the ship date is NULL, or parses and is not
    before the order date; (3) revenue, cost and profit are present; (4) profit equals
    revenue minus cost exactly.
    """
    od, sd = parse_us_date("order_date"), parse_us_date("ship_date")
    rev, cost, profit = F.col("total_revenue"), F.col("total_cost"), F.col("total_profit")
    rule = (
        F.when(od.isNull(), 1)
        .when(F.col("ship_date").isNotNull() & (sd.isNull() | (sd < od)), 2)
        .when(rev.isNull() | cost.isNull() | profit.isNull(), 3)
        .when(profit != rev - cost, 4)
    )
    return records.withColumn("failed_rule", rule.cast("int"))


def validate_sales_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: typed valid records, and failing records unchanged with their rule."""
    tagged = tag_record_rules(records)
    valid = tagged.where(F.col("failed_rule").isNull()).select(
        *[
            parse_us_date(c).alias(c) if c in ("order_date", "ship_date") else F.col(c)
            for c in RECORD_COLUMNS
        ]
    )
    quarantine = tagged.where(F.col("failed_rule").isNotNull())
    return valid, quarantine


def ship_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of shipping days per country (raw text), shipped rows only.

    Quantile sketches merge across partitions, so the large country is never
    gathered into one task.
    """
    days = F.datediff("sd", "od")
    qs = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (
        _dated(records)
        .where(F.col("od").isNotNull() & F.col("sd").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("shipped_count"), qs.alias("q"))
        .select(
            "country",
            "shipped_count",
            F.col("q")[0].cast("double").alias("median_ship_days"),
            F.col("q")[1].cast("double").alias("p90_ship_days"),
        )
    )


def customer_repeat_interval(orders: DataFrame) -> DataFrame:
    """Per customer of :func:`clean_orders`: distinct order dates and the median and mean days between them.

    Orders are first reduced to distinct (customer, date) pairs, so even a customer
    holding a large share of all orders has at most one row per calendar day; the
    gaps between consecutive dates come from a lag over those rows.
    """
    days = orders.where(F.col("order_date").isNotNull()).select("customer_key", "order_date").distinct()
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.select(
        "customer_key", F.datediff("order_date", F.lag("order_date").over(w)).alias("gap")
    )
    return gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.median("gap").cast("double").alias("median_gap_days"),
        F.avg("gap").alias("avg_gap_days"),
    )


def segment_repeat_cohorts(orders: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Per market segment and month of the first clean order: customers, and those ordering again within ``days``.

    Each customer's distinct order dates (at most one per calendar day, so bounded by
    the date span however many orders a customer places) give the first and second
    order date in one aggregation. A customer key listed under several segments
    counts in each of them; NULL segments form their own group.
    """
    firsts = (
        orders.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .select("customer_key", "order_date")
        .distinct()
        .groupBy("customer_key")
        .agg(F.sort_array(F.collect_list("order_date")).alias("dates"))
        .select(
            "customer_key",
            F.col("dates")[0].alias("first_date"),
            F.get(F.col("dates"), 1).alias("second_date"),
        )
    )
    segments = customers.select("customer_key", "market_segment").distinct()
    repeat = F.col("second_date").isNotNull() & (F.datediff("second_date", "first_date") <= days)
    return (
        firsts.join(segments, "customer_key", "inner")
        .groupBy("market_segment", F.trunc("first_date", "month").alias("first_month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(repeat).alias("repeat_customers"),
        )
        .withColumn("repeat_share", safe_ratio("repeat_customers", "customers"))
    )


def quarantine_summary(records: DataFrame) -> DataFrame:
    """Failing sales records per first failed rule and raw order year (NULL when the date fails)."""
    tagged = tag_record_rules(records).where(F.col("failed_rule").isNotNull())
    return tagged.groupBy("failed_rule", F.year(parse_us_date("order_date")).alias("order_year")).agg(
        F.count(F.lit(1)).alias("records")
    )


def quarterly_revenue_forecast(quarterly: DataFrame) -> DataFrame:
    """Next-quarter revenue per region and country from a linear trend over past quarters.

    ``quarterly`` is the quarterly rollup. Each (Region, Country) history gets an
    ordinary least-squares line of revenue against the quarter index, fitted by the
    built-in ``regr_*`` aggregates, plus the mean deviation of the forecast quarter's
    season from that line. The forecast quarter is the one after the latest in ``quarterly``,
    the same for all. Rows with a NULL year or quarter are left out.
    """
    hist = quarterly.where(F.col("year").isNotNull() & F.col("quarter").isNotNull()).select(
        "Region",
        "Country",
        (F.col("year") * 4 + F.col("quarter") - 1).alias("t"),
        "quarter",
        F.col("Total_Revenue").cast("double").alias("y"),
    )
    fit = hist.groupBy("Region", "Country").agg(
        F.regr_slope("y", "t").alias("slope"),
        F.coalesce(F.regr_intercept("y", "t"), F.avg("y")).alias("intercept"),
        F.count(F.lit(1)).alias("quarters"),
    )
    resid = (
        hist.join(fit, ["Region", "Country"])
        .withColumn("resid", F.col("y") - (F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("t")))
        .groupBy("Region", "Country", "quarter")
        .agg(F.avg("resid").alias("season"))
    )
    latest = hist.agg(F.max("t")).first()[0]
    nxt = fit.withColumn("t_next", F.lit(latest).cast("int") + 1).withColumn(
        "next_quarter", (F.col("t_next") % 4 + 1).cast("int")
    )
    out = nxt.join(
        resid.withColumnRenamed("quarter", "next_quarter"), ["Region", "Country", "next_quarter"], "left"
    )
    trend = F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("t_next")
    return out.select(
        "Region",
        "Country",
        (F.floor(F.col("t_next") / 4)).cast("int").alias("year"),
        F.col("next_quarter").alias("quarter"),
        "quarters",
        F.greatest(trend + F.coalesce(F.col("season"), F.lit(0.0)), F.lit(0.0)).alias("forecast_revenue"),
        F.col("slope").alias("trend_per_quarter"),
    )


def consolidated_country_sales(daily: DataFrame, records: DataFrame) -> DataFrame:
    """Monthly sales per country from both sources side by side: :func:`daily_sales` and the flat sales records.

    Countries match in upper case without surrounding blanks. Rows without a date are left out, and a month that only one
    source has is NULL for the other. Both sources are summed in one aggregation, without a join.
    """

    def monthly(rows: DataFrame, day: Column, **amounts: Column) -> DataFrame:
        return rows.select(F.upper(F.trim("country")).alias("country"), first_of_month(day).alias("month"), *[v.alias(k) for k, v in amounts.items()])

    nothing = F.lit(None).cast("decimal(18,2)")
    orders = monthly(daily, F.col("order_date"), order_sales=F.col("sales"), record_revenue=nothing)
    flat = monthly(records, parse_us_date("order_date"), order_sales=nothing, record_revenue=F.col("total_revenue"))
    sums = [F.sum("order_sales").cast("decimal(38,2)").alias("order_sales"), F.sum("record_revenue").cast(MONEY_SUM).alias("record_revenue")]
    return orders.unionByName(flat).where("month IS NOT NULL").groupBy("country", "month").agg(*sums)
