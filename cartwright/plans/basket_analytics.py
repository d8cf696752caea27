"""Basket analytics queries over a folder of source tables, each a function of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import approx
from cartwright.operators import basket_analytics as ops
from cartwright.operators import baskets as bops
from cartwright.operators import replenishment
from cartwright.operators.drift import feature_drift
from cartwright.operators.staging import stage
from cartwright.plans.baskets import ORDER_PRODUCTS_PRIOR_SQL, ORDER_PRODUCTS_SQL, PRD_FEATURES_SQL, UP_FEATURES_SQL
from cartwright.plans.baskets import USER_FEATURES_1_SQL, USER_FEATURES_2_SQL
from cartwright.sources.tables import BasketSource


def _lines_opp(src: BasketSource) -> tuple[DataFrame, DataFrame]:
    lines = bops.order_products(src.prior, src.train)
    return lines, bops.order_products_prior(src.orders, lines)


def order_lines_with_products(spark: SparkSession, root: str) -> DataFrame:
    """Both line files with product, aisle and department names."""
    src = BasketSource.load(spark, root)
    return ops.order_lines_with_products(
        bops.order_products(src.prior, src.train), src.products, src.aisles, src.departments
    )


def department_reorder_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-department prior lines, reorders and distinct products and users."""
    src = BasketSource.load(spark, root)
    return ops.department_reorder_rates(_lines_opp(src)[1], src.products, src.departments)


def replenishment_due(spark: SparkSession, root: str) -> DataFrame:
    """Products that a user buys repeatedly, how often, and whether they are due again."""
    src = BasketSource.load(spark, root)
    return replenishment.replenishment_due(src.orders, bops.order_products(src.prior, src.train))


def reorder_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance between train and test users per basket feature, to know if a reorder model will hold on the latter."""
    src = BasketSource.load(spark, root)
    opp = _lines_opp(src)[1]
    stats = stage(bops.user_product_stats(opp))
    models = {
        "user_features_1": bops.user_features_1(src.orders),
        "user_features_2": bops.user_features_2(opp, stats),
        "up_features": bops.up_features(opp, stats),
    }
    return feature_drift(models, src.orders)


def aisle_reorder_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-aisle prior lines, reorders and distinct products and users."""
    src = BasketSource.load(spark, root)
    return ops.aisle_reorder_rates(_lines_opp(src)[1], src.products, src.aisles)


def reorder_rate_by_cart_position(spark: SparkSession, root: str) -> DataFrame:
    """Reorder rate of prior lines per cart position."""
    return ops.reorder_rate_by_cart_position(_lines_opp(BasketSource.load(spark, root))[1])


def department_basket_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of prior baskets holding each department."""
    src = BasketSource.load(spark, root)
    return ops.department_basket_share(_lines_opp(src)[1], src.products, src.departments)


def weekly_reorder_trend(spark: SparkSession, root: str) -> DataFrame:
    """Reorder rate of prior lines per order day of week and hour."""
    return ops.weekly_reorder_trend(_lines_opp(BasketSource.load(spark, root))[1])


def user_order_gap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-user median, mean and largest gap between orders."""
    return ops.user_order_gap_profile(BasketSource.load(spark, root).orders)


def reordered_mismatch_lines(spark: SparkSession, root: str) -> DataFrame:
    """Prior lines whose reorder flag contradicts the purchase history, since reorder rates and labels rely on it."""
    src = BasketSource.load(spark, root)
    return ops.reordered_mismatch_lines(bops.order_products_prior(src.orders, bops.order_products(src.prior, src.train)))


def aisle_switching(spark: SparkSession, root: str) -> DataFrame:
    """How often each user's choice of products in an aisle changes from order to order."""
    src = BasketSource.load(spark, root)
    return ops.aisle_switching(_lines_opp(src)[1], src.products)


def aisle_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Five most bought products of every aisle."""
    src = BasketSource.load(spark, root)
    return ops.aisle_top_products(_lines_opp(src)[1], src.products)


def basket_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-user basket sizes over prior orders."""
    return ops.basket_size_stats(_lines_opp(BasketSource.load(spark, root))[1])


def order_time_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Orders and users per day of week and hour of day."""
    return ops.order_time_heatmap(BasketSource.load(spark, root).orders)


def product_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per-product buyers, first and last order numbers and one-time buyer share."""
    return ops.product_lifecycle(_lines_opp(BasketSource.load(spark, root))[1])


def product_reorder_probability(spark: SparkSession, root: str) -> DataFrame:
    """Per-product repeat-purchase ratios."""
    opp = _lines_opp(BasketSource.load(spark, root))[1]
    return ops.product_reorder_probability(bops.prd_features(opp))


def user_product_reorder_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per user-product order share and orders since the last purchase."""
    src = BasketSource.load(spark, root)
    return ops.user_product_reorder_rate(bops.up_features(_lines_opp(src)[1]), bops.user_features_1(src.orders))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose order or product is unknown."""
    src = BasketSource.load(spark, root)
    return ops.orphan_order_lines(bops.order_products(src.prior, src.train), src.orders, src.products)


def reorder_labels(spark: SparkSession, root: str) -> DataFrame:
    """Reorder labels of train users' prior products."""
    src = BasketSource.load(spark, root)
    lines, opp = _lines_opp(src)
    return ops.reorder_labels(src.orders, lines, opp)


def reorder_training_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled candidates with user, product and user-product features."""
    src = BasketSource.load(spark, root)
    lines, opp = _lines_opp(src)
    stats = stage(bops.user_product_stats(opp))
    return ops.reorder_training_features(
        ops.reorder_labels(src.orders, lines, stats),
        bops.user_features_1(src.orders),
        bops.user_features_2(opp, stats),
        bops.up_features(opp, stats),
        bops.prd_features(opp, stats, sort=False),
    )


def sample_users(spark: SparkSession, root: str) -> DataFrame:
    """Prior lines of a reproducible tenth of the users."""
    return ops.sample_users(_lines_opp(BasketSource.load(spark, root))[1], fraction=0.1, seed=7)


def approx_distinct_users_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per product."""
    return approx.approx_distinct_users_per_product(_lines_opp(BasketSource.load(spark, root))[1])


def approx_days_since_prior_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order-gap quantiles per day of week."""
    return approx.approx_days_since_prior_quantiles(BasketSource.load(spark, root).orders)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least one percent of all prior lines."""
    return approx.heavy_products(BasketSource.load(spark, root).prior, share=0.01)


ORDER_LINES_WITH_PRODUCTS_SQL = f"""
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, l.eval_set,
       p.product_name, a.aisle, d.department
FROM ({ORDER_PRODUCTS_SQL}) l
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
LEFT JOIN departments d ON p.department_id = d.department_id
"""

DEPARTMENT_REORDER_RATES_SQL = f"""
SELECT p.department_id, d.department,
       count(*) AS line_count,
       count(*) FILTER (WHERE o.reordered = 1) AS reorder_count,
       CAST(count(*) FILTER (WHERE o.reordered = 1) AS DOUBLE) / count(*) AS reorder_rate,
       count(DISTINCT o.product_id) AS distinct_products,
       count(DISTINCT o.user_id) AS distinct_users
FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o
JOIN products p ON o.product_id = p.product_id
LEFT JOIN departments d ON p.department_id = d.department_id
GROUP BY p.department_id, d.department
"""

AISLE_TOP_PRODUCTS_SQL = f"""
WITH c AS (
  SELECT p.aisle_id, o.product_id, p.product_name, count(*) AS line_count
  FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o JOIN products p ON o.product_id = p.product_id
  WHERE p.aisle_id IS NOT NULL
  GROUP BY p.aisle_id, o.product_id, p.product_name
), r AS (
  SELECT *, row_number() OVER (PARTITION BY aisle_id ORDER BY line_count DESC, product_id) AS rank
  FROM c
)
SELECT aisle_id, CAST(rank AS INTEGER) AS rank, product_id, product_name, line_count
FROM r WHERE rank <= 5
"""

BASKET_SIZE_STATS_SQL = f"""
WITH b AS (
  SELECT user_id, order_id, count(*) AS size FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o
  GROUP BY user_id, order_id
)
SELECT user_id, count(*) AS order_count, CAST(sum(size) AS DOUBLE) / count(*) AS avg_basket_size,
       max(size) AS max_basket_size
FROM b GROUP BY user_id
"""

ORDER_TIME_HEATMAP_SQL = """
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS user_count
FROM grocery_orders
GROUP BY order_dow, order_hour_of_day
"""

PRODUCT_REORDER_PROBABILITY_SQL = f"""
SELECT product_id,
       CAST(second_time_purchases AS DOUBLE) / NULLIF(first_time_purchases, 0) AS reorder_probability,
       CAST(total_purchases AS DOUBLE) / NULLIF(first_time_purchases, 0) AS reorder_times,
       CAST(total_reorder AS DOUBLE) / NULLIF(total_purchases, 0) AS reorder_ratio
FROM ({PRD_FEATURES_SQL}) f
"""

USER_PRODUCT_REORDER_RATE_SQL = f"""
SELECT up.user_id, up.product_id,
       CAST(up.total_number_orders AS DOUBLE) / NULLIF(u.max_order_number, 0) AS order_rate,
       CAST(u.max_order_number - up.max_order_number AS INTEGER) AS orders_since_last,
       CAST(up.total_number_orders AS DOUBLE)
         / NULLIF(u.max_order_number - up.min_order_number + 1, 0) AS order_rate_since_first
FROM ({UP_FEATURES_SQL}) up JOIN ({USER_FEATURES_1_SQL}) u ON up.user_id = u.user_id
"""

ORPHAN_ORDER_LINES_SQL = f"""
SELECT l.order_id, l.product_id, l.eval_set,
       CASE WHEN o.order_id IS NULL AND p.product_id IS NULL THEN 'both'
            WHEN o.order_id IS NULL THEN 'order' ELSE 'product' END AS reason
FROM ({ORDER_PRODUCTS_SQL}) l
LEFT JOIN (SELECT DISTINCT order_id FROM grocery_orders) o ON l.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON l.product_id = p.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL
"""

REORDER_LABELS_SQL = f"""
WITH t AS (SELECT DISTINCT order_id, user_id FROM grocery_orders WHERE eval_set = 'train'),
cand AS (
  SELECT DISTINCT o.user_id, o.product_id FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o
  WHERE o.user_id IN (SELECT user_id FROM t)
),
pos AS (
  SELECT DISTINCT t.user_id, l.product_id FROM ({ORDER_PRODUCTS_SQL}) l JOIN t ON l.order_id = t.order_id
)
SELECT c.user_id, c.product_id, CAST(CASE WHEN p.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
FROM cand c LEFT JOIN pos p ON c.user_id = p.user_id AND c.product_id = p.product_id
"""

REORDER_TRAINING_FEATURES_SQL = f"""
SELECT l.user_id, l.product_id, l.label, u1.max_order_number, u1.avg_days_since_prior,
       u2.total_number_products, u2.user_reorder_ratio, up.total_number_orders,
       up.max_order_number AS up_max_order_number, up.avg_add_to_cart_order,
       pf.total_purchases, pf.first_time_purchases, pf.second_time_purchases
FROM ({REORDER_LABELS_SQL}) l
LEFT JOIN ({USER_FEATURES_1_SQL}) u1 ON l.user_id = u1.user_id
LEFT JOIN ({USER_FEATURES_2_SQL}) u2 ON l.user_id = u2.user_id
LEFT JOIN ({UP_FEATURES_SQL}) up ON l.user_id = up.user_id AND l.product_id = up.product_id
LEFT JOIN ({PRD_FEATURES_SQL}) pf ON l.product_id = pf.product_id
"""

AISLE_REORDER_RATES_SQL = f"""
SELECT p.aisle_id, a.aisle,
       count(*) AS line_count,
       count(*) FILTER (WHERE o.reordered = 1) AS reorder_count,
       CAST(count(*) FILTER (WHERE o.reordered = 1) AS DOUBLE) / count(*) AS reorder_rate,
       count(DISTINCT o.product_id) AS distinct_products,
       count(DISTINCT o.user_id) AS distinct_users
FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o
JOIN products p ON o.product_id = p.product_id
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
GROUP BY p.aisle_id, a.aisle
"""

REORDER_RATE_BY_CART_POSITION_SQL = f"""
SELECT add_to_cart_order, count(*) AS line_count, count(*) FILTER (WHERE reordered = 1) AS reorder_count,
       CAST(count(*) FILTER (WHERE reordered = 1) AS DOUBLE) / count(*) AS reorder_rate
FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o GROUP BY add_to_cart_order
"""

USER_ORDER_GAP_PROFILE_SQL = """
SELECT user_id, count(days_since_prior_order) AS gaps, median(days_since_prior_order) AS median_days,
       avg(days_since_prior_order) AS avg_days, max(days_since_prior_order) AS max_days
FROM grocery_orders GROUP BY user_id
"""

AISLE_SWITCHING_SQL = f"""
WITH choices AS (
  SELECT o.user_id, p.aisle_id, o.order_id, min(o.order_number) AS order_number,
         list_sort(list(DISTINCT o.product_id)) AS choice
  FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o JOIN products p ON o.product_id = p.product_id
  WHERE p.aisle_id IS NOT NULL GROUP BY o.user_id, p.aisle_id, o.order_id
),
steps AS (
  SELECT user_id, aisle_id, choice,
         lag(choice) OVER (PARTITION BY user_id, aisle_id ORDER BY order_number, order_id) AS earlier
  FROM choices
)
SELECT user_id, aisle_id, count(*) - 1 AS comparisons, count(*) FILTER (WHERE choice <> earlier) AS switches,
       CAST(count(*) FILTER (WHERE choice <> earlier) AS DOUBLE) / nullif(count(*) - 1, 0) AS switch_rate
FROM steps GROUP BY user_id, aisle_id
"""

WEEKLY_REORDER_TREND_SQL = f"""
SELECT order_dow, order_hour_of_day, count(*) AS line_count,
       count(*) FILTER (WHERE reordered = 1) AS reorder_count,
       CAST(count(*) FILTER (WHERE reordered = 1) AS DOUBLE) / count(*) AS reorder_rate
FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o GROUP BY order_dow, order_hour_of_day
"""

DEPARTMENT_BASKET_SHARE_SQL = f"""
WITH o AS ({ORDER_PRODUCTS_PRIOR_SQL}),
n AS (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS n FROM o)
SELECT p.department_id, d.department, count(DISTINCT o.order_id) AS basket_count,
       count(DISTINCT o.order_id) / (SELECT n FROM n) AS basket_share
FROM o JOIN products p ON o.product_id = p.product_id
LEFT JOIN departments d ON p.department_id = d.department_id
GROUP BY p.department_id, d.department
"""

PRODUCT_LIFECYCLE_SQL = f"""
WITH p AS (
  SELECT user_id, product_id, count(*) AS lines, min(order_number) AS first_n, max(order_number) AS last_n
  FROM ({ORDER_PRODUCTS_PRIOR_SQL}) o GROUP BY user_id, product_id
)
SELECT product_id, count(*) AS users, avg(first_n) AS avg_first_order_number, avg(last_n) AS avg_last_order_number,
       count(*) FILTER (WHERE lines = 1) AS one_time_users,
       CAST(count(*) FILTER (WHERE lines = 1) AS DOUBLE) / count(*) AS one_time_share
FROM p GROUP BY product_id
"""

REORDERED_MISMATCH_LINES_SQL = f"""
WITH o AS ({ORDER_PRODUCTS_PRIOR_SQL}),
e AS (
  SELECT order_id, user_id, product_id, order_number, reordered,
         CASE WHEN order_number > min(order_number) OVER (PARTITION BY user_id, product_id) THEN 1 ELSE 0 END AS expected
  FROM o
)
SELECT * FROM e WHERE reordered IS DISTINCT FROM expected
"""

REPLENISHMENT_DUE_SQL = """
WITH o AS (
  SELECT order_id, user_id, sum(coalesce(days_since_prior_order, 0)) OVER (
    PARTITION BY user_id ORDER BY order_number, order_id ROWS UNBOUNDED PRECEDING) AS day
  FROM (SELECT DISTINCT * FROM grocery_orders) d
),
last AS (SELECT user_id, max(day) AS last_day FROM o GROUP BY user_id),
b AS (SELECT order_id, product_id FROM order_products__prior UNION SELECT order_id, product_id FROM order_products__train),
p AS (
  SELECT user_id, product_id, count(*) AS purchase_count, (max(day) - min(day)) / (count(*) - 1) AS cycle_days, max(day) AS latest
  FROM b JOIN o USING (order_id) GROUP BY user_id, product_id HAVING count(*) > 1
)
SELECT user_id, product_id, purchase_count, cycle_days, last_day - latest AS days_since_last, last_day - latest >= cycle_days AS due
FROM p JOIN last USING (user_id)
"""

_MODEL_FEATURES = {
    "user_features_1": (USER_FEATURES_1_SQL, ["max_order_number", "total_days_since_prior", "avg_days_since_prior"]),
    "user_features_2": (USER_FEATURES_2_SQL, ["total_number_products", "total_number_distinct_products", "user_reorder_ratio"]),
    "up_features": (UP_FEATURES_SQL, ["total_number_orders", "min_order_number", "max_order_number", "avg_add_to_cart_order"]),
}
_FEATURE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{feature}' AS feature, eval_set, CAST({feature} AS DOUBLE) AS value FROM ({sql}) m JOIN g USING (user_id)"
    for model, (sql, features) in _MODEL_FEATURES.items()
    for feature in features
)
REORDER_FEATURE_DRIFT_SQL = f"""
WITH g AS (SELECT DISTINCT user_id, eval_set FROM grocery_orders WHERE eval_set IN ('train', 'test')),
v AS (SELECT * FROM ({_FEATURE_VALUES_SQL}) x WHERE value IS NOT NULL),
n AS (
  SELECT model, feature, value, count(*) FILTER (WHERE eval_set = 'train') AS train, count(*) FILTER (WHERE eval_set = 'test') AS test
  FROM v GROUP BY ALL
),
c AS (
  SELECT model, feature, sum(train) OVER upto AS train, sum(test) OVER upto AS test, sum(train) OVER f AS trains, sum(test) OVER f AS tests
  FROM n WINDOW f AS (PARTITION BY model, feature), upto AS (PARTITION BY model, feature ORDER BY value ROWS UNBOUNDED PRECEDING)
)
SELECT model, feature, max(trains) AS train_count, max(tests) AS test_count,
       max(abs(train / nullif(trains, 0) - test / nullif(tests, 0))) AS distance
FROM c GROUP BY model, feature
"""
