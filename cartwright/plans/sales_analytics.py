"""Sales analytics queries over a folder of source tables, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import approx, durations
from cartwright.operators import sales as sops
from cartwright.operators import sales_analytics as ops
from cartwright.plans.sales import CLEAN_ORDERS_SQL, DAILY_SALES_SQL, LINKED_ORDERS_SQL, us_date_sql
from cartwright.sources.tables import SalesSource


def _mart(src: SalesSource) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        sops.clean_orders(src.orders),
        sops.dim_customer(src.customers),
        sops.dim_country(src.nations),
        sops.dim_region(src.regions),
    )


def shipping_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Shipping counts and days per region, country and order year."""
    return ops.shipping_delay_stats(SalesSource.load(spark, root).records)


def sales_rollup_levels(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and profit at four rollup levels."""
    return ops.sales_rollup_levels(SalesSource.load(spark, root).records)


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per country with year-to-date and previous-month figures."""
    return ops.monthly_sales_trend(SalesSource.load(spark, root).records)


def top_countries_by_profit(spark: SparkSession, root: str) -> DataFrame:
    """Three most profitable countries per order year."""
    return ops.top_countries_by_profit(SalesSource.load(spark, root).records)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer clean-order counts, spend and date range."""
    return ops.customer_order_summary(sops.clean_orders(SalesSource.load(spark, root).orders))


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend scores per ordering customer, to choose whom to address."""
    return ops.customer_rfm_scores(customer_order_summary(spark, root))


def segment_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per region and market segment."""
    return ops.segment_monthly_sales(*_mart(SalesSource.load(spark, root)))


def consolidated_country_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per country from the order extracts and the flat records, side by side."""
    src = SalesSource.load(spark, root)
    return ops.consolidated_country_sales(sops.daily_sales(*_mart(src)), src.records)


def profit_mismatch_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales records whose profit is not revenue minus cost."""
    return ops.profit_mismatch_rows(SalesSource.load(spark, root).records)


def dedupe_sales_records(spark: SparkSession, root: str) -> DataFrame:
    """Sales records with repeated rows removed."""
    return ops.dedupe_rows(SalesSource.load(spark, root).records)


def item_type_margins(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost, profit and margin per item type and channel."""
    return ops.item_type_margins(SalesSource.load(spark, root).records)


def shipments_in_transit(spark: SparkSession, root: str) -> DataFrame:
    """Shipments still open per country and day, to see backlogs build up and clear."""
    return durations.shipments_in_transit(SalesSource.load(spark, root).records)


def customer_return_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers who haven't ordered again after each number of days."""
    return durations.customer_return_curve(sops.clean_orders(SalesSource.load(spark, root).orders))


def customer_repeat_interval(spark: SparkSession, root: str) -> DataFrame:
    """Median and mean days between a customer's consecutive order dates."""
    return ops.customer_repeat_interval(sops.clean_orders(SalesSource.load(spark, root).orders))


def segment_repeat_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers ordering again within 90 days, per segment and first-order month."""
    src = SalesSource.load(spark, root)
    return ops.segment_repeat_cohorts(sops.clean_orders(src.orders), sops.dim_customer(src.customers))


def country_ship_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of shipping days per country."""
    return ops.ship_delay_quantiles(SalesSource.load(spark, root).records)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failing sales records per validation rule and order year."""
    return ops.quarantine_summary(SalesSource.load(spark, root).records)


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-quarter revenue forecast per region and country."""
    return ops.quarterly_revenue_forecast(sops.quarterly_sales(SalesSource.load(spark, root).records))


def approx_customers_per_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per region and month."""
    return approx.approx_customers_per_region_month(*_mart(SalesSource.load(spark, root)))


def order_value_bands(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per country and approximate decile band of order totals."""
    return approx.order_value_bands(*_mart(SalesSource.load(spark, root)))


def approx_median_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of order totals per country."""
    return approx.approx_median_order_value(*_mart(SalesSource.load(spark, root)))


_DATED = f"""(SELECT *, {us_date_sql("order_date")} AS od, {us_date_sql("ship_date")} AS sd
FROM sales_records_csv)"""

SHIPPING_DELAY_STATS_SQL = f"""
SELECT region, country, CAST(year(od) AS INTEGER) AS order_year, count(*) AS record_count,
       count(sd) AS shipped_count, avg(date_diff('day', od, sd)) AS avg_ship_days,
       CAST(max(date_diff('day', od, sd)) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sd < od) AS early_ship_count
FROM {_DATED} s
WHERE od IS NOT NULL
GROUP BY 1, 2, 3
"""

SALES_ROLLUP_LEVELS_SQL = f"""
WITH s AS (SELECT region, country, CAST(year(od) AS INTEGER) AS order_year, total_revenue, total_profit
           FROM {_DATED} d)
SELECT 'country' AS level, region, country, order_year,
       CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(total_profit) AS DECIMAL(28,2)) AS profit
FROM s GROUP BY region, country, order_year
UNION ALL
SELECT 'region', region, NULL, order_year, CAST(sum(total_revenue) AS DECIMAL(28,2)),
       CAST(sum(total_profit) AS DECIMAL(28,2))
FROM s GROUP BY region, order_year
UNION ALL
SELECT 'year', NULL, NULL, order_year, CAST(sum(total_revenue) AS DECIMAL(28,2)),
       CAST(sum(total_profit) AS DECIMAL(28,2))
FROM s GROUP BY order_year
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(sum(total_revenue) AS DECIMAL(28,2)),
       CAST(sum(total_profit) AS DECIMAL(28,2))
FROM s
"""

MONTHLY_SALES_TREND_SQL = f"""
WITH m AS (
  SELECT country, CAST(year(od) AS INTEGER) AS year, CAST(month(od) AS INTEGER) AS month,
         CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue
  FROM {_DATED} d WHERE od IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.country, a.year, a.month, a.revenue,
       CAST(sum(a.revenue) OVER (PARTITION BY a.country, a.year ORDER BY a.month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_revenue,
       p.revenue AS prev_month_revenue
FROM m a LEFT JOIN m p
  ON p.country = a.country AND p.year * 12 + p.month = a.year * 12 + a.month - 1
"""

TOP_COUNTRIES_BY_PROFIT_SQL = f"""
WITH p AS (
  SELECT CAST(year(od) AS INTEGER) AS order_year, country,
         CAST(sum(total_profit) AS DECIMAL(28,2)) AS profit
  FROM {_DATED} d WHERE od IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY profit DESC NULLS LAST,
                               country) AS rank
  FROM p
)
SELECT order_year, CAST(rank AS INTEGER) AS rank, country, profit FROM r WHERE rank <= 3
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customer_key, count(*) AS order_count, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_spend,
       CAST(sum(total_price) AS DOUBLE) / count(*) AS avg_spend,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ({CLEAN_ORDERS_SQL}) c
GROUP BY customer_key
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH s AS (SELECT * FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) x WHERE customer_key IS NOT NULL AND last_order_date IS NOT NULL)
SELECT customer_key,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM s
"""

SEGMENT_MONTHLY_SALES_SQL = f"""
SELECT region, market_segment, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS sales, count(*) AS order_count
FROM ({LINKED_ORDERS_SQL}) j
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
"""

PROFIT_MISMATCH_ROWS_SQL = """
SELECT order_id, total_revenue, total_cost, total_profit,
       CAST(total_profit - (total_revenue - total_cost) AS DECIMAL(20,2)) AS difference
FROM sales_records_csv
WHERE total_revenue IS NOT NULL AND total_cost IS NOT NULL AND total_profit IS NOT NULL
  AND total_profit <> total_revenue - total_cost
"""

DEDUPE_SALES_RECORDS_SQL = "SELECT DISTINCT * FROM sales_records_csv"

ITEM_TYPE_MARGINS_SQL = """
SELECT item_type, sales_channel, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(total_cost) AS DECIMAL(28,2)) AS cost,
       CAST(sum(total_profit) AS DECIMAL(28,2)) AS profit,
       CAST(sum(total_profit) AS DOUBLE) / NULLIF(CAST(sum(total_revenue) AS DOUBLE), 0) AS margin
FROM sales_records_csv
GROUP BY item_type, sales_channel
"""

VALID_SALES_RECORDS_SQL = f"""
SELECT region, country, item_type, sales_channel, order_priority, od AS order_date, order_id,
       sd AS ship_date, units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit
FROM {_DATED} d
WHERE od IS NOT NULL
  AND (ship_date IS NULL OR (sd IS NOT NULL AND sd >= od))
  AND total_revenue IS NOT NULL AND total_cost IS NOT NULL AND total_profit IS NOT NULL
  AND total_profit = total_revenue - total_cost
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN od IS NULL THEN 1
                 WHEN ship_date IS NOT NULL AND (sd IS NULL OR sd < od) THEN 2
                 WHEN total_revenue IS NULL OR total_cost IS NULL OR total_profit IS NULL THEN 3
                 WHEN total_profit <> total_revenue - total_cost THEN 4 END AS failed_rule
  FROM {_DATED} d
)
SELECT CAST(failed_rule AS INTEGER) AS failed_rule, CAST(year(od) AS INTEGER) AS order_year, count(*) AS records
FROM t WHERE failed_rule IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_REPEAT_INTERVAL_SQL = f"""
WITH d AS (SELECT DISTINCT customer_key, order_date FROM ({CLEAN_ORDERS_SQL}) c WHERE order_date IS NOT NULL),
g AS (SELECT customer_key,
             date_diff('day', lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date), order_date) AS gap
      FROM d)
SELECT customer_key, count(*) AS order_days, CAST(median(gap) AS DOUBLE) AS median_gap_days, avg(gap) AS avg_gap_days
FROM g GROUP BY customer_key
"""

SEGMENT_REPEAT_COHORTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT customer_key, order_date FROM ({CLEAN_ORDERS_SQL}) c
  WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), r AS (
  SELECT customer_key, order_date, row_number() OVER (PARTITION BY customer_key ORDER BY order_date) AS n FROM d
), f AS (
  SELECT customer_key, max(CASE WHEN n = 1 THEN order_date END) AS first_date,
         max(CASE WHEN n = 2 THEN order_date END) AS second_date
  FROM r GROUP BY customer_key
), s AS (SELECT DISTINCT c_custkey AS customer_key, c_mktsegment AS market_segment FROM customers_raw_csv)
SELECT s.market_segment, CAST(date_trunc('month', f.first_date) AS DATE) AS first_month, count(*) AS customers,
       count(*) FILTER (WHERE f.second_date IS NOT NULL AND date_diff('day', f.first_date, f.second_date) <= 90)
         AS repeat_customers,
       CAST(count(*) FILTER (WHERE f.second_date IS NOT NULL AND date_diff('day', f.first_date, f.second_date) <= 90)
         AS DOUBLE) / count(*) AS repeat_share
FROM f JOIN s ON f.customer_key = s.customer_key
GROUP BY 1, 2
"""

SHIPMENTS_IN_TRANSIT_SQL = f"""
WITH s AS (
  SELECT DISTINCT order_id, country, {us_date_sql("order_date")} AS od, {us_date_sql("ship_date")} AS sd FROM sales_records_csv
)
SELECT country, CAST(day AS DATE) AS day, count(*) AS open_shipments
FROM (SELECT country, unnest(range(od, sd, INTERVAL 1 DAY)) AS day FROM s WHERE sd > od) d
GROUP BY 1, 2
"""

CUSTOMER_RETURN_CURVE_SQL = f"""
WITH d AS (
  SELECT DISTINCT customer_key, order_date FROM ({CLEAN_ORDERS_SQL}) c
  WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), n AS (
  SELECT customer_key, order_date, lead(order_date) OVER w AS next_date, row_number() OVER w AS number
  FROM d WINDOW w AS (PARTITION BY customer_key ORDER BY order_date)
), s AS (
  SELECT next_date IS NOT NULL AS back, date_diff('day', order_date, coalesce(next_date, (SELECT max(order_date) FROM d))) AS days
  FROM n WHERE number = 1
), r AS (
  SELECT b.days, (SELECT count(*) FROM s WHERE s.days >= b.days) AS at_risk, b.returned
  FROM (SELECT days, count(*) AS returned FROM s WHERE back GROUP BY days) b
)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / CAST(at_risk AS DOUBLE)) OVER (ORDER BY days) AS share_not_returned
FROM r
"""

CONSOLIDATED_COUNTRY_SALES_SQL = f"""
WITH o AS (
  SELECT upper(trim(country)) AS country, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS order_sales
  FROM ({DAILY_SALES_SQL}) d WHERE order_date IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT upper(trim(country)) AS country, CAST(date_trunc('month', {us_date_sql("order_date")}) AS DATE) AS month, sum(total_revenue) AS record_revenue
  FROM sales_records_csv WHERE {us_date_sql("order_date")} IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(o.country, r.country) AS country, coalesce(o.month, r.month) AS month, order_sales, record_revenue
FROM o FULL JOIN r ON o.country IS NOT DISTINCT FROM r.country AND o.month = r.month
"""
