"""Market-basket mining over prior orders: product pairs, association rules, frequent itemsets.

A basket is the set of distinct products of one order. Pair counting is pruned the
Apriori way: a pair can only reach ``min_orders`` baskets when both of its products
do, so only products at or above the threshold (a set bounded by the catalog, size
checked before it is broadcast) enter the self-join on ``order_id``. Pairs are formed
inside one basket only, so the work per order is bounded by that basket's distinct
products and no task ever holds a product's whole order list; a giant basket is cut
into blocks whose pairs are formed by separate tasks (:func:`basket_pairs`).

Itemsets of any size use Spark ML's parallel FP-growth, which splits baskets into
per-item conditional databases instead of enumerating candidate sets.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.joins import broadcast_if_small, deal_out
from cartwright.operators.staging import stage

# Baskets with more frequent products than this have their pairs formed in blocks.
BLOCK_ITEMS = 1000


def baskets(opp: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of the prior lines, staged: repeated lines count once.

    Every later step (item counts, N, both sides of the pair join) reads the staged rows.
    """
    return stage(opp.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct())


def basket_sizes(basket_rows: DataFrame) -> DataFrame:
    """(order_id, k): distinct products per basket, staged; its row count is N."""
    return stage(basket_rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("k")))


def pair_threshold(n_baskets: int) -> int:
    """``max(2, ceil(N / 1000))``: the fewest baskets a reported pair must share."""
    return max(2, math.ceil(n_baskets / 1000))


def item_basket_counts(basket_rows: DataFrame) -> DataFrame:
    """(product_id, orders): baskets holding each product."""
    return basket_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def product_pairs(opp: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Unordered product pairs found together in at least ``max(2, ceil(N/1000))`` baskets."""
    b = baskets(opp)
    sizes = basket_sizes(b)
    n = sizes.count()
    return _pairs(b, n, pair_threshold(n), sizes, block_items)


def basket_pairs(fb: DataFrame, block_items: int = BLOCK_ITEMS, sizes: DataFrame | None = None) -> DataFrame:
    """(order_id, product_a, product_b) with product_a < product_b, for every pair within a basket.

    Ordinary baskets join with themselves on order_id, in as many tasks as their pairs need. A basket holding more than
    ``block_items`` products is cut into hash blocks of about that size, and each pair
    of blocks is joined on (order_id, block_a, block_b): its pairs are spread over
    many tasks instead of one, whatever the size of the basket. ``sizes`` may give
    (order_id, k) with k at least the basket's size in ``fb``.
    """
    sizes = fb.groupBy("order_id").agg(F.count(F.lit(1)).alias("k")) if sizes is None else sizes
    big = broadcast_if_small(
        sizes.where(F.col("k") > block_items).select(
            "order_id", F.ceil(F.col("k") / F.lit(block_items)).cast("int").alias("blocks")
        )
    )
    pairs = sizes.where(F.col("k") <= block_items).agg(F.sum(F.col("k") * (F.col("k") - 1) / 2)).first()[0] or 0
    (small,) = deal_out("order_id", fb.join(big.select("order_id"), "order_id", "left_anti"), rows=pairs)
    left = small.select("order_id", F.col("product_id").alias("product_a"))
    right = small.select("order_id", F.col("product_id").alias("product_b"))
    plain = left.join(right, "order_id", "inner").where(F.col("product_a") < F.col("product_b"))

    hot = fb.join(big, "order_id", "inner").withColumn(
        "block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    )
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    hot_left = hot.select("order_id", F.col("block").alias("block_a"), every_block.alias("block_b"),
                          F.col("product_id").alias("product_a"))
    hot_right = hot.select("order_id", every_block.alias("block_a"), F.col("block").alias("block_b"),
                           F.col("product_id").alias("product_b"))
    blocked = (
        hot_left.join(hot_right, ["order_id", "block_a", "block_b"], "inner")
        .where(F.col("product_a") < F.col("product_b"))
        .select("order_id", "product_a", "product_b")
    )
    return plain.unionByName(blocked)


def _pairs(b: DataFrame, n: int, min_orders: int, sizes: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    frequent = item_basket_counts(b).where(F.col("orders") >= min_orders).select("product_id")
    fb = b.join(broadcast_if_small(frequent), "product_id", "left_semi")
    return (
        basket_pairs(fb, block_items, sizes)
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_orders)
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            (F.col("pair_orders") / F.lit(float(n))).alias("support"),
        )
    )


def association_rules(opp: DataFrame, min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent -> consequent from the kept pairs, with support, confidence and lift."""
    b = baskets(opp)
    sizes = basket_sizes(b)
    n = sizes.count()
    min_orders = pair_threshold(n)
    pairs = _pairs(b, n, min_orders, sizes)
    counts = broadcast_if_small(
        item_basket_counts(b).where(F.col("orders") >= min_orders)
    )
    both = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "pair_orders", "support"
    ).unionByName(
        pairs.select(
            F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "pair_orders", "support"
        )
    )
    ante = counts.select(F.col("product_id").alias("antecedent"), F.col("orders").alias("ante_orders"))
    cons = counts.select(F.col("product_id").alias("consequent"), F.col("orders").alias("cons_orders"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("pair_orders") / F.col("ante_orders")
    return (
        rules.select(
            "antecedent",
            "consequent",
            "support",
            confidence.alias("confidence"),
            (confidence / (F.col("cons_orders") / F.lit(float(n)))).alias("lift"),
        )
        .where(F.col("confidence") >= min_confidence)
    )


def basket_items(opp: DataFrame) -> DataFrame:
    """(order_id, items): the distinct products of each basket, put together where the lines met their order."""
    return opp.where(F.col("product_id").isNotNull()).groupBy("order_id").agg(F.collect_set("product_id").alias("items"))


def frequent_itemsets(opp: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set held by at least ``ceil(min_support * N)`` baskets, any size."""
    per_order = stage(basket_items(opp))
    n = per_order.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(per_order)
    return model.freqItemsets.select(
        F.array_sort("items").cast("array<bigint>").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("basket_count"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def aisle_pair_affinity(opp: DataFrame, products: DataFrame) -> DataFrame:
    """Per unordered aisle pair: prior baskets holding products of both, support and lift."""
    return catalog_pair_affinity(opp, products, "aisle_id", "aisle")


def department_pair_affinity(opp: DataFrame, products: DataFrame) -> DataFrame:
    """Per unordered department pair: prior baskets holding products of both, support and lift."""
    return catalog_pair_affinity(opp, products, "department_id", "department")


def catalog_pair_affinity(opp: DataFrame, products: DataFrame, key: str, label: str) -> DataFrame:
    """Per unordered pair of catalog groups ``key``: baskets holding both, support and lift.

    Baskets are reduced to their distinct groups (at most the size of the fixed
    catalog level, so the pairs per basket are bounded) before the self-join on
    order_id. lift = baskets(a, b) x N / (baskets(a) x baskets(b)). Lines of unknown
    products and products without the group do not count toward any group; N counts
    every basket. Output columns are ``<label>_a``, ``<label>_b``, pair_baskets, support, lift.
    """
    a_col, b_col = f"{label}_a", f"{label}_b"
    n = opp.select("order_id").distinct().count()
    groups = broadcast_if_small(products.select("product_id", key).where(F.col(key).isNotNull()))
    basket_groups = stage(
        opp.select("order_id", "product_id").join(groups, "product_id", "inner").select("order_id", key).distinct()
    )
    per_group = broadcast_if_small(basket_groups.groupBy(key).agg(F.count(F.lit(1)).alias("baskets")))
    (dealt,) = deal_out("order_id", basket_groups)
    left = dealt.select("order_id", F.col(key).alias(a_col))
    right = dealt.select("order_id", F.col(key).alias(b_col))
    pairs = (
        left.join(right, "order_id", "inner")
        .where(F.col(a_col) < F.col(b_col))
        .groupBy(a_col, b_col)
        .agg(F.count(F.lit(1)).alias("pair_baskets"))
    )
    a = per_group.select(F.col(key).alias(a_col), F.col("baskets").alias("baskets_a"))
    b = per_group.select(F.col(key).alias(b_col), F.col("baskets").alias("baskets_b"))
    return pairs.join(a, a_col).join(b, b_col).select(
        a_col,
        b_col,
        "pair_baskets",
        (F.col("pair_baskets") / F.lit(float(n))).alias("support"),
        (F.col("pair_baskets") * F.lit(float(n)) / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift"),
    )
