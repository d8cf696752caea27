"""The single-step operations the marts are built from, each as a query over the source tables.

Every function is one or two plain DataFrame calls on the real tables, exactly as the
mart queries use them (projections, renames, literal tags, filters, joins, the
aggregate forms, sorts, a preview, date functions, conditional values and ratios),
so each step can be run, timed and checked on its own. Each has a SQL statement of
the same result beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.dates import parse_iso_date, parse_us_date
from cartwright.functions.ratios import safe_ratio
from cartwright.operators import sales as sops
from cartwright.plans import baskets as basket_plans
from cartwright.plans.baskets import ORDER_PRODUCTS_PRIOR_SQL
from cartwright.plans.sales import LINKED_ORDERS_SQL, QUARTERLY_SALES_SQL, iso_date_sql, us_date_sql
from cartwright.sources.tables import BASKET_TABLES, SalesSource, read_table


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders projected to four renamed columns."""
    raw = read_table(spark, root, "orders_raw_csv")
    return raw.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_orderdate").alias("order_date"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_totalprice").alias("total_price"),
    )


PROJECT_ALIAS_SQL = """
SELECT o_orderkey AS order_key, o_orderdate AS order_date, o_custkey AS customer_key, o_totalprice AS total_price
FROM orders_raw_csv
"""


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Sales records with region, country and the three amounts renamed; other columns kept."""
    return read_table(spark, root, "sales_records_csv").withColumnsRenamed(
        {
            "region": "Region",
            "country": "Country",
            "total_revenue": "Total_Revenue",
            "total_cost": "Total_Cost",
            "total_profit": "Total_Profit",
        }
    )


RENAME_COLUMNS_SQL = """
SELECT region AS Region, country AS Country, item_type, sales_channel, order_priority, order_date, order_id,
       ship_date, units_sold, unit_price, unit_cost, total_revenue AS Total_Revenue, total_cost AS Total_Cost,
       total_profit AS Total_Profit, notes
FROM sales_records_csv
"""


def tag_literal(spark: SparkSession, root: str) -> DataFrame:
    """Prior lines with a constant column naming their origin."""
    return read_table(spark, root, "order_products__prior").select("*", F.lit("prior").alias("eval_set"))


TAG_LITERAL_SQL = "SELECT *, 'prior' AS eval_set FROM order_products__prior"


def project_star(spark: SparkSession, root: str) -> DataFrame:
    """Every order column plus three columns of the matching prior lines."""
    o = read_table(spark, root, "grocery_orders").alias("o")
    op = read_table(spark, root, "order_products__prior").alias("op")
    return o.join(op, F.col("o.order_id") == F.col("op.order_id"), "inner").select(
        "o.*", "op.product_id", "op.add_to_cart_order", "op.reordered"
    )


PROJECT_STAR_SQL = """
SELECT o.*, op.product_id, op.add_to_cart_order, op.reordered
FROM grocery_orders o JOIN order_products__prior op ON o.order_id = op.order_id
"""


def replace_column(spark: SparkSession, root: str) -> DataFrame:
    """Sales records whose order_date text is replaced by the parsed date, renamed Order_Date."""
    records = read_table(spark, root, "sales_records_csv")
    return records.withColumn("Order_Date", parse_us_date("order_date"))


REPLACE_COLUMN_SQL = f"""
SELECT region, country, item_type, sales_channel, order_priority, {us_date_sql("order_date")} AS Order_Date,
       order_id, ship_date, units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit, notes
FROM sales_records_csv
"""


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose eval_set is exactly 'prior' (NULL, 'Prior' and 'prior ' do not match)."""
    return read_table(spark, root, "grocery_orders").where(F.col("eval_set") == "prior")


FILTER_EQUALS_SQL = "SELECT * FROM grocery_orders WHERE eval_set = 'prior'"


def filter_valid(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders with a strictly positive total and a present date text."""
    raw = read_table(spark, root, "orders_raw_csv")
    return raw.where((F.col("o_totalprice") > 0) & F.col("o_orderdate").isNotNull())


FILTER_VALID_SQL = "SELECT * FROM orders_raw_csv WHERE o_totalprice > 0 AND o_orderdate IS NOT NULL"


def _numbered_purchases(opp: DataFrame) -> DataFrame:
    w = Window.partitionBy("user_id", "product_id").orderBy("order_number", "add_to_cart_order", "order_id")
    return opp.select("product_id", "reordered", F.row_number().over(w).alias("product_seq_time"))


def named_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Per product first-time and second-time purchases, through a named numbering step."""
    numbered = basket_plans.order_products_prior(spark, root).transform(_numbered_purchases)
    return numbered.groupBy("product_id").agg(
        F.count_if(F.col("product_seq_time") == 1).alias("first_time_purchases"),
        F.count_if(F.col("product_seq_time") == 2).alias("second_time_purchases"),
    )


NAMED_SUBQUERY_SQL = f"""
WITH numbered AS (
  SELECT product_id, row_number() OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS s
  FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o
)
SELECT product_id, count(*) FILTER (WHERE s = 1) AS first_time_purchases,
       count(*) FILTER (WHERE s = 2) AS second_time_purchases
FROM numbered GROUP BY product_id
"""


def join_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of all orders with their prior lines on order_id."""
    orders = read_table(spark, root, "grocery_orders")
    return orders.join(read_table(spark, root, "order_products__prior"), "order_id", "inner")


JOIN_ORDER_LINES_SQL = """
SELECT o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
       o.days_since_prior_order, l.product_id, l.add_to_cart_order, l.reordered
FROM grocery_orders o JOIN order_products__prior l ON o.order_id = l.order_id
"""


def join_dimension_chain(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders joined through customer and country to region (all three inner)."""
    src = SalesSource.load(spark, root)
    return sops.linked_orders(
        sops.clean_orders(src.orders), sops.dim_customer(src.customers), sops.dim_country(src.nations),
        sops.dim_region(src.regions),
    ).select("order_key", "order_date", "customer_key", "total_price", "market_segment", "country", "region")


JOIN_DIMENSION_CHAIN_SQL = LINKED_ORDERS_SQL


def group_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Sales records counted per region, country and parsed order year (an expression key)."""
    records = read_table(spark, root, "sales_records_csv")
    return records.groupBy("region", "country", F.year(parse_us_date("order_date")).alias("order_year")).agg(
        F.count(F.lit(1)).alias("records")
    )


GROUP_BY_KEYS_SQL = f"""
SELECT region, country, CAST(year({us_date_sql("order_date")}) AS INTEGER) AS order_year, count(*) AS records
FROM sales_records_csv GROUP BY 1, 2, 3
"""


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per region: the sum of non-null totals, NULL when a region has none."""
    records = read_table(spark, root, "sales_records_csv")
    return records.groupBy("region").agg(F.sum("total_revenue").alias("revenue"))


AGG_SUM_SQL = "SELECT region, sum(total_revenue) AS revenue FROM sales_records_csv GROUP BY region"


def agg_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest order number per user."""
    orders = read_table(spark, root, "grocery_orders")
    return orders.groupBy("user_id").agg(
        F.min("order_number").alias("min_order_number"), F.max("order_number").alias("max_order_number")
    )


AGG_MIN_MAX_SQL = """
SELECT user_id, min(order_number) AS min_order_number, max(order_number) AS max_order_number
FROM grocery_orders GROUP BY user_id
"""


def agg_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean cart position per product over prior lines (NULL positions ignored)."""
    prior = read_table(spark, root, "order_products__prior")
    return prior.groupBy("product_id").agg(F.avg("add_to_cart_order").alias("avg_add_to_cart_order"))


AGG_AVG_SQL = """
SELECT product_id, avg(add_to_cart_order) AS avg_add_to_cart_order FROM order_products__prior GROUP BY product_id
"""


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Per prior order: all lines, and lines with a reordered flag."""
    prior = read_table(spark, root, "order_products__prior")
    return prior.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("reordered").alias("flagged_lines")
    )


AGG_COUNT_SQL = """
SELECT order_id, count(*) AS lines, count(reordered) AS flagged_lines FROM order_products__prior GROUP BY order_id
"""


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Per user: prior-order lines and distinct products, side by side."""
    return basket_plans.order_products_prior(spark, root).groupBy("user_id").agg(
        F.count("product_id").alias("lines"), F.count_distinct("product_id").alias("distinct_products")
    )


AGG_COUNT_DISTINCT_SQL = f"""
SELECT user_id, count(product_id) AS lines, count(DISTINCT product_id) AS distinct_products
FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o GROUP BY user_id
"""


def agg_conditional_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per product: the sum of a 0/1 reorder indicator (a NULL flag adds 0)."""
    prior = read_table(spark, root, "order_products__prior")
    return prior.groupBy("product_id").agg(
        F.sum(F.when(F.col("reordered") == 1, 1).otherwise(0)).alias("reorders")
    )


AGG_CONDITIONAL_SUM_SQL = """
SELECT product_id, sum(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS reorders
FROM order_products__prior GROUP BY product_id
"""


def agg_conditional_count(spark: SparkSession, root: str) -> DataFrame:
    """Per user: orders after the first one."""
    orders = read_table(spark, root, "grocery_orders")
    return orders.groupBy("user_id").agg(F.count_if(F.col("order_number") > 1).alias("later_orders"))


AGG_CONDITIONAL_COUNT_SQL = """
SELECT user_id, count(CASE WHEN order_number > 1 THEN 1 ELSE NULL END) AS later_orders
FROM grocery_orders GROUP BY user_id
"""


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (region, country, order_date) of the linked clean orders.

    Orders are reduced to one row per customer and date before the join, so a customer with a large
    share of them brings a row per day at most.
    """
    src = SalesSource.load(spark, root)
    days = sops.clean_orders(src.orders).select("customer_key", "order_date").distinct()
    geo = sops.customer_geography(sops.dim_customer(src.customers), sops.dim_country(src.nations), sops.dim_region(src.regions))
    places = geo.select("customer_key", "region", "country").distinct()
    return days.join(places, "customer_key").select("region", "country", "order_date").distinct()


DISTINCT_ROWS_SQL = f"SELECT DISTINCT region, country, order_date FROM ({LINKED_ORDERS_SQL}) j"


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each basket source table (metadata-only counts on Parquet)."""
    parts = [
        read_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in BASKET_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in BASKET_TABLES
)


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Orders sorted by user, order number and order id, ascending with NULLs first."""
    return read_table(spark, root, "grocery_orders").orderBy("user_id", "order_number", "order_id")


SORT_ROWS_SQL = "SELECT * FROM grocery_orders ORDER BY user_id NULLS FIRST, order_number NULLS FIRST, order_id NULLS FIRST"


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of the quarterly rollup in its total sort order."""
    return sops.quarterly_sales(read_table(spark, root, "sales_records_csv")).limit(5)


PREVIEW_ROWS_SQL = f"SELECT * FROM ({QUARTERLY_SALES_SQL}) q ORDER BY year NULLS FIRST, quarter NULLS FIRST, Region, Country LIMIT 5"


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Prior and train lines concatenated by column name, duplicates kept."""
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    prior = read_table(spark, root, "order_products__prior").select(*cols)
    return prior.unionByName(read_table(spark, root, "order_products__train").select(*cols))


UNION_ALL_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products__prior
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products__train
"""


def cast_date(spark: SparkSession, root: str) -> DataFrame:
    """Raw order-date text beside its date, NULL for text that is not a real ISO date."""
    raw = read_table(spark, root, "orders_raw_csv")
    return raw.select("o_orderkey", "o_orderdate", parse_iso_date("o_orderdate").alias("order_date"))


CAST_DATE_SQL = f"SELECT o_orderkey, o_orderdate, {iso_date_sql('o_orderdate')} AS order_date FROM orders_raw_csv"


def date_year(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year of each sales record's parsed order date."""
    records = read_table(spark, root, "sales_records_csv")
    return records.select("order_id", F.year(parse_us_date("order_date")).alias("year"))


DATE_YEAR_SQL = f"SELECT order_id, CAST(year({us_date_sql('order_date')}) AS INTEGER) AS year FROM sales_records_csv"


def date_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Calendar quarter (1-4) of each sales record's parsed order date."""
    records = read_table(spark, root, "sales_records_csv")
    return records.select("order_id", F.quarter(parse_us_date("order_date")).alias("quarter"))


DATE_QUARTER_SQL = f"SELECT order_id, CAST(quarter({us_date_sql('order_date')}) AS INTEGER) AS quarter FROM sales_records_csv"


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """Per prior-order line: a reorder indicator (= test) and a later-order marker (> test)."""
    opp = basket_plans.order_products_prior(spark, root)
    return opp.select(
        "order_id",
        "product_id",
        F.when(F.col("reordered") == 1, 1).otherwise(0).alias("is_reorder"),
        F.when(F.col("order_number") > 1, 1).alias("after_first"),
    )


CASE_WHEN_SQL = f"""
SELECT order_id, product_id, CASE WHEN reordered = 1 THEN 1 ELSE 0 END AS is_reorder,
       CASE WHEN order_number > 1 THEN 1 ELSE NULL END AS after_first
FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o
"""


def safe_ratio_query(spark: SparkSession, root: str) -> DataFrame:
    """Per prior order: reordered lines / lines with a flag, NULL when no line has a flag."""
    prior = read_table(spark, root, "order_products__prior")
    per_order = prior.groupBy("order_id").agg(
        F.count_if(F.col("reordered") == 1).alias("reorders"), F.count("reordered").alias("flagged")
    )
    return per_order.select("order_id", safe_ratio("reorders", "flagged").alias("reorder_share"))


SAFE_RATIO_SQL = """
SELECT order_id,
       CAST(count(*) FILTER (WHERE reordered = 1) AS DOUBLE) / NULLIF(count(reordered), 0) AS reorder_share
FROM order_products__prior GROUP BY order_id
"""
