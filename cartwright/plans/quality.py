"""Data-quality queries: the declared column checks of the basket and sales models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import baskets as bops
from cartwright.operators import quality as q
from cartwright.operators import sales as sops
from cartwright.operators.quality import NON_NEGATIVE, NOT_NULL, UNIQUE, Check
from cartwright.operators.staging import stage
from cartwright.plans import baskets as b
from cartwright.plans.sales import CLEAN_ORDERS_SQL
from cartwright.sources.tables import BasketSource, SalesSource, read_table

# The checks declared on the six basket feature models, in declaration order.
BASKET_CHECKS = [
    Check("order_products", "order_id", NOT_NULL),
    Check("order_products", "product_id", NOT_NULL),
    Check("order_products_prior", "order_id", NOT_NULL),
    Check("order_products_prior", "user_id", NOT_NULL),
    Check("order_products_prior", "product_id", NOT_NULL),
    Check("order_products_prior", "order_id", UNIQUE),
    Check("user_features_1", "user_id", NOT_NULL),
    Check("user_features_1", "max_order_number", NOT_NULL),
    Check("user_features_1", "total_days_since_prior", NOT_NULL),
    Check("user_features_1", "avg_days_since_prior", NOT_NULL),
    Check("user_features_1", "user_id", UNIQUE),
    Check("user_features_2", "user_id", NOT_NULL),
    Check("user_features_2", "total_number_products", NOT_NULL),
    Check("user_features_2", "total_number_distinct_products", NOT_NULL),
    Check("user_features_2", "user_reorder_ratio", NOT_NULL),
    Check("user_features_2", "user_id", UNIQUE),
    Check("up_features", "user_id", NOT_NULL),
    Check("up_features", "product_id", NOT_NULL),
    Check("up_features", "total_number_orders", NOT_NULL),
    Check("up_features", "min_order_number", NOT_NULL),
    Check("up_features", "max_order_number", NOT_NULL),
    Check("up_features", "avg_add_to_cart_order", NOT_NULL),
    Check("prd_features", "product_id", NOT_NULL),
    Check("prd_features", "total_purchases", NOT_NULL),
    Check("prd_features", "total_reorder", NOT_NULL),
    Check("prd_features", "first_time_purchases", NOT_NULL),
    Check("prd_features", "second_time_purchases", NOT_NULL),
    Check("prd_features", "product_id", UNIQUE),
]

# The checks declared on the clean sales orders.
SALES_CHECKS = [
    Check("clean_orders", "order_date", NOT_NULL),
    Check("clean_orders", "total_price", NON_NEGATIVE),
]

ALL_CHECKS = BASKET_CHECKS + SALES_CHECKS

# Basket source columns covered by the not-null scan.
BASKET_SOURCE_TABLES = ("grocery_orders", "order_products__prior", "order_products__train")

# (table, column) pairs whose non-null values must be unique.
UNIQUE_INSTANCES = [
    ("grocery_orders", "order_id"),
    ("products", "product_id"),
    ("customers_raw_csv", "c_custkey"),
    ("orders_raw_csv", "o_orderkey"),
]

# (table, money column, row key) triples that must not go below zero.
NON_NEGATIVE_INSTANCES = [
    ("orders_raw_csv", "o_totalprice", "o_orderkey"),
    ("sales_records_csv", "total_revenue", "order_id"),
    ("sales_records_csv", "total_cost", "order_id"),
    ("sales_records_csv", "total_profit", "order_id"),
]

ACCEPTED_EVAL_SETS = ("prior", "train", "test")


def basket_models(src: BasketSource) -> dict[str, DataFrame]:
    """The six basket feature models, computed from the source tables.

    Whatever several models or checks read is staged, so it is computed once.
    """
    lines = bops.order_products(src.prior, src.train)
    opp = stage(bops.order_products_prior(src.orders, lines))
    stats = stage(bops.user_product_stats(opp))
    return {
        "order_products": lines,
        "order_products_prior": opp,
        "user_features_1": stage(bops.user_features_1(src.orders)),
        "user_features_2": stage(bops.user_features_2(opp, stats)),
        "up_features": bops.up_features(opp, stats),
        "prd_features": stage(bops.prd_features(opp, stats)),
    }


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts for every column of the basket source tables."""
    parts = [q.not_null_counts(t, read_table(spark, root, t)) for t in BASKET_SOURCE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated non-null key values of the tables whose first column should be a key."""
    parts = [q.duplicate_values(t, read_table(spark, root, t), c) for t, c in UNIQUE_INSTANCES]
    return reduce(DataFrame.unionByName, parts)


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a money amount below zero."""
    parts = [q.negative_rows(t, read_table(spark, root, t), c, k) for t, c, k in NON_NEGATIVE_INSTANCES]
    return reduce(DataFrame.unionByName, parts)


def check_accepted_eval_set(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose eval_set is not exactly prior, train or test, per value."""
    return q.unaccepted_values(BasketSource.load(spark, root).orders, "eval_set", ACCEPTED_EVAL_SETS)


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """All thirty declared checks of the basket and sales models."""
    models = basket_models(BasketSource.load(spark, root))
    models["clean_orders"] = sops.clean_orders(SalesSource.load(spark, root).orders)
    return q.run_checks(models, ALL_CHECKS)


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the raw orders extract."""
    return q.profile_table(SalesSource.load(spark, root).orders)


def _not_null_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {table}"
        for c in columns
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    [
        _not_null_sql(
            "grocery_orders",
            ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
             "days_since_prior_order"],
        ),
        _not_null_sql("order_products__prior", ["order_id", "product_id", "add_to_cart_order", "reordered"]),
        _not_null_sql("order_products__train", ["order_id", "product_id", "add_to_cart_order", "reordered"]),
    ]
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_INSTANCES
)

CHECK_NON_NEGATIVE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({k} AS BIGINT) AS row_key, "
    f"CAST({c} AS DECIMAL(18,2)) AS value FROM {t} WHERE {c} < 0"
    for t, c, k in NON_NEGATIVE_INSTANCES
)

CHECK_ACCEPTED_EVAL_SET_SQL = """
SELECT eval_set, count(*) AS row_count
FROM grocery_orders
WHERE eval_set IS NULL OR eval_set NOT IN ('prior', 'train', 'test')
GROUP BY eval_set
"""

def _checks_sql(checks: list[Check]) -> str:
    sources = {
        "order_products": b.ORDER_PRODUCTS_SQL,
        "order_products_prior": b.ORDER_PRODUCTS_PRIOR_SQL,
        "user_features_1": b.USER_FEATURES_1_SQL,
        "user_features_2": b.USER_FEATURES_2_SQL,
        "up_features": b.UP_FEATURES_SQL,
        "prd_features": b.PRD_FEATURES_SQL.replace("ORDER BY product_id\n", ""),
        "clean_orders": CLEAN_ORDERS_SQL,
    }
    parts = []
    for c in checks:
        src = f"({sources[c.model]})"
        if c.check == NOT_NULL:
            fail = f"SELECT count(*) FROM {src} m WHERE {c.column} IS NULL"
        elif c.check == NON_NEGATIVE:
            fail = f"SELECT count(*) FROM {src} m WHERE {c.column} < 0"
        else:
            fail = (
                f"SELECT count(*) FROM (SELECT {c.column} FROM {src} m WHERE {c.column} IS NOT NULL "
                f"GROUP BY {c.column} HAVING count(*) > 1) d"
            )
        parts.append(
            f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.check}' AS check_name, "
            f"CAST(({fail}) AS BIGINT) AS failures, ({fail}) = 0 AS passed"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_SUITE_SQL = _checks_sql(ALL_CHECKS)

BASKET_FEATURES_CHECKS_SQL = _checks_sql(BASKET_CHECKS)

PROFILE_ORDERS_RAW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value "
    f"FROM orders_raw_csv"
    for c, t in [
        ("o_orderkey", "bigint"),
        ("o_custkey", "bigint"),
        ("o_orderstatus", "string"),
        ("o_totalprice", "decimal(18,2)"),
        ("o_orderdate", "string"),
        ("o_orderpriority", "string"),
        ("o_comment", "string"),
    ]
)
