"""Sales-mart queries over a folder of source tables, each a function of ``(spark, root)``.

The ``*_SQL`` constants state the same results in plain SQL over tables named as
the sources; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import sales as ops
from cartwright.sources.tables import SalesSource


def iso_date_sql(column: str) -> str:
    """SQL for the ISO date rule of clean orders (blanks around, time after, else NULL)."""
    return (
        f"TRY_CAST(NULLIF(regexp_extract({column}, "
        r"'^\s*(\d{4}-\d{2}-\d{2})(?:[T ]|\s*$)', 1), '') AS DATE)"
    )


def us_date_sql(column: str) -> str:
    """SQL for the month/day/year rule of sales records (1-2 digit parts, 4-digit year)."""
    pattern = r"'^\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:\D|$)'"
    return (
        f"TRY_CAST(concat(regexp_extract({column}, {pattern}, 3), '-', "
        f"lpad(regexp_extract({column}, {pattern}, 1), 2, '0'), '-', "
        f"lpad(regexp_extract({column}, {pattern}, 2), 2, '0')) AS DATE)"
    )


DIM_REGION_SQL = "SELECT r_regionkey AS region_key, r_name AS region FROM regions_raw_csv"

DIM_COUNTRY_SQL = """
SELECT n_nationkey AS country_key, n_name AS country, n_regionkey AS region_key
FROM nations_raw_csv
"""

DIM_CUSTOMER_SQL = """
SELECT c_custkey AS customer_key, c_name AS customer, c_nationkey AS country_key,
       c_mktsegment AS market_segment
FROM customers_raw_csv
"""

CLEAN_ORDERS_SQL = f"""
SELECT o_orderkey AS order_key, {iso_date_sql("o_orderdate")} AS order_date,
       o_custkey AS customer_key, CAST(o_totalprice AS DECIMAL(18,2)) AS total_price
FROM orders_raw_csv
WHERE o_totalprice > 0 AND o_orderdate IS NOT NULL
"""

LINKED_ORDERS_SQL = f"""
SELECT c.order_key, c.order_date, c.customer_key, c.total_price,
       cu.c_mktsegment AS market_segment, n.n_name AS country, r.r_name AS region
FROM ({CLEAN_ORDERS_SQL}) c
JOIN customers_raw_csv cu ON c.customer_key = cu.c_custkey
JOIN nations_raw_csv n ON cu.c_nationkey = n.n_nationkey
JOIN regions_raw_csv r ON n.n_regionkey = r.r_regionkey
"""

DAILY_SALES_SQL = f"""
SELECT region, country, order_date, CAST(sum(total_price) AS DECIMAL(28,2)) AS sales
FROM ({LINKED_ORDERS_SQL}) j
GROUP BY region, country, order_date
"""

QUARTERLY_SALES_SQL = f"""
SELECT region AS Region, country AS Country,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(sum(total_revenue) AS DECIMAL(28,2)) AS Total_Revenue,
       CAST(sum(total_cost) AS DECIMAL(28,2)) AS Total_Cost,
       CAST(sum(total_profit) AS DECIMAL(28,2)) AS Total_Profit
FROM (SELECT *, {us_date_sql("order_date")} AS d FROM sales_records_csv) s
GROUP BY 1, 2, 3, 4
ORDER BY year NULLS FIRST, quarter NULLS FIRST, Region, Country
"""

PARSE_US_DATES_SQL = f"""
SELECT order_id, order_date AS order_date_text, ship_date AS ship_date_text,
       {us_date_sql("order_date")} AS order_date, {us_date_sql("ship_date")} AS ship_date
FROM sales_records_csv
"""

DROP_NULL_COLUMNS_SQL = """
SELECT region, country, item_type, sales_channel, order_priority, order_date, order_id,
       ship_date, units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit
FROM sales_records_csv
"""

ORPHAN_ORDERS_SQL = f"""
WITH clean AS ({CLEAN_ORDERS_SQL}),
lvl AS (
  SELECT cu.c_custkey AS customer_key,
         max(CASE WHEN r.r_regionkey IS NOT NULL THEN 3
                  WHEN n.n_nationkey IS NOT NULL THEN 2 ELSE 1 END) AS level
  FROM customers_raw_csv cu
  LEFT JOIN nations_raw_csv n ON cu.c_nationkey = n.n_nationkey
  LEFT JOIN regions_raw_csv r ON n.n_regionkey = r.r_regionkey
  WHERE cu.c_custkey IS NOT NULL
  GROUP BY cu.c_custkey
)
SELECT c.order_key, c.customer_key,
       CASE WHEN l.level IS NULL THEN 'customer' WHEN l.level = 1 THEN 'country'
            ELSE 'region' END AS reason
FROM clean c LEFT JOIN lvl l ON c.customer_key = l.customer_key
WHERE l.level IS NULL OR l.level < 3
"""


def dim_region(spark: SparkSession, root: str) -> DataFrame:
    """Region dimension."""
    return ops.dim_region(SalesSource.load(spark, root).regions)


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension."""
    return ops.dim_country(SalesSource.load(spark, root).nations)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension."""
    return ops.dim_customer(SalesSource.load(spark, root).customers)


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean, typed orders."""
    return ops.clean_orders(SalesSource.load(spark, root).orders)


def _mart(src: SalesSource) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        ops.clean_orders(src.orders),
        ops.dim_customer(src.customers),
        ops.dim_country(src.nations),
        ops.dim_region(src.regions),
    )


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales by region and country over the linked clean orders."""
    return ops.daily_sales(*_mart(SalesSource.load(spark, root)))


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders that daily sales drops, with the missing link."""
    return ops.orphan_orders(*_mart(SalesSource.load(spark, root)))


def quarterly_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly rollup of the sales records, without the warehouse load."""
    return ops.quarterly_sales(SalesSource.load(spark, root).records)


def parse_us_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sales-record order and ship dates, raw and parsed."""
    return ops.parse_sales_dates(SalesSource.load(spark, root).records)


def drop_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Sales records without their all-NULL columns."""
    return ops.drop_null_columns(SalesSource.load(spark, root).records)
