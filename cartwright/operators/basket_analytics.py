"""Basket analytics over the order lines: catalog enrichment, rates, rankings and labels.

Scale notes. The catalog tables (products, aisles, departments) have a fixed size
and are broadcast after a size check, so the large line tables never shuffle to meet
them. Per-department and per-aisle figures aggregate first and join names after.
Rankings keep a window only over already-aggregated rows (products of one aisle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.ratios import safe_ratio
from cartwright.operators.baskets import user_product_stats
from cartwright.operators.joins import broadcast_if_small, deal_out


def order_lines_with_products(
    lines: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Every line of :func:`order_products` with its product, aisle and department names.

    Left joins on unique catalog keys: unknown products or NULL / unknown aisles and
    departments keep NULL names, and no line is dropped or repeated.
    """
    catalog = (
        products.select("product_id", "product_name", "aisle_id", "department_id")
        .join(broadcast_if_small(aisles.select("aisle_id", "aisle")), "aisle_id", "left")
        .join(broadcast_if_small(departments.select("department_id", "department")), "department_id", "left")
        .select("product_id", "product_name", "aisle", "department")
    )
    return lines.join(broadcast_if_small(catalog), "product_id", "left").select(
        "order_id",
        "product_id",
        "add_to_cart_order",
        "reordered",
        "eval_set",
        "product_name",
        "aisle",
        "department",
    )


def department_reorder_rates(opp: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department of the product: lines, reorders, reorder rate, distinct products and users.

    The prior lines are first reduced to one row per (user, product); distinct counts
    then run over that smaller table. Lines of unknown products drop out.
    """
    return catalog_reorder_rates(opp, products, departments, "department_id", "department")


def aisle_reorder_rates(opp: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Per aisle of the product: lines, reorders, reorder rate, distinct products and users."""
    return catalog_reorder_rates(opp, products, aisles, "aisle_id", "aisle")


def catalog_reorder_rates(
    opp: DataFrame, products: DataFrame, names: DataFrame, key: str, name: str
) -> DataFrame:
    """Reorder figures per catalog level ``key`` of the product, with the level's ``name``."""
    pairs = user_product_stats(opp).select("user_id", "product_id", "lines", "reorders")
    prod = broadcast_if_small(products.select("product_id", key))
    per_level = (
        pairs.join(prod, "product_id", "inner")
        .groupBy(key)
        .agg(
            F.sum("lines").cast("bigint").alias("line_count"),
            F.sum("reorders").cast("bigint").alias("reorder_count"),
            F.count_distinct("product_id").alias("distinct_products"),
            F.count_distinct("user_id").alias("distinct_users"),
        )
    )
    level_names = broadcast_if_small(names.select(key, name))
    return per_level.join(level_names, key, "left").select(
        key,
        name,
        "line_count",
        "reorder_count",
        safe_ratio("reorder_count", "line_count").alias("reorder_rate"),
        "distinct_products",
        "distinct_users",
    )


def department_basket_share(opp: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: prior baskets holding at least one of its products, and their share of all baskets.

    Lines are reduced to distinct (department, order) pairs before counting; lines of
    unknown products count toward the basket total but toward no department.
    """
    total = opp.select("order_id").distinct().count()
    prod = broadcast_if_small(products.select("product_id", "department_id"))
    per_dept = (
        opp.select("order_id", "product_id")
        .join(prod, "product_id", "inner")
        .select("department_id", "order_id")
        .distinct()
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("basket_count"))
    )
    names = broadcast_if_small(departments.select("department_id", "department"))
    return per_dept.join(names, "department_id", "left").select(
        "department_id",
        "department",
        "basket_count",
        (F.col("basket_count") / F.lit(float(total))).alias("basket_share"),
    )


def reorder_rate_by_cart_position(opp: DataFrame) -> DataFrame:
    """Per cart position of the prior lines: lines, reorders and reorder rate (NULL position a group)."""
    counts = opp.groupBy("add_to_cart_order").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("reordered") == 1).alias("reorder_count"),
    )
    return counts.select(
        "add_to_cart_order",
        "line_count",
        "reorder_count",
        safe_ratio("reorder_count", "line_count").alias("reorder_rate"),
    )


def weekly_reorder_trend(opp: DataFrame) -> DataFrame:
    """Prior lines, reorders and reorder rate per order day of week and hour (NULL hour a group)."""
    counts = opp.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("reordered") == 1).alias("reorder_count"),
    )
    return counts.select(
        "order_dow",
        "order_hour_of_day",
        "line_count",
        "reorder_count",
        safe_ratio("reorder_count", "line_count").alias("reorder_rate"),
    )


def user_order_gap_profile(orders: DataFrame) -> DataFrame:
    """Per user: orders with a gap, exact median, mean and largest days between orders.

    The median comes from a per-user histogram of gap values (whole days), ranked by
    a running count: the middle rank(s) are found without ever holding a user's
    individual orders together, however long that user's history is. A user without a known
    gap has 0 gaps and NULL figures.
    """
    gap = F.col("days_since_prior_order")
    hist = orders.groupBy("user_id", gap.alias("gap")).agg(F.count(gap).alias("c"))
    running = Window.partitionBy("user_id").orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        "user_id",
        "gap",
        "c",
        F.sum("c").over(running).alias("cum"),
        F.sum("c").over(Window.partitionBy("user_id")).alias("n"),
    )
    lower = F.floor((F.col("n") + 1) / 2)
    upper = F.floor(F.col("n") / 2) + 1
    return ranked.groupBy("user_id").agg(
        F.first("n").cast("bigint").alias("gaps"),
        ((F.min(F.when(F.col("cum") >= lower, F.col("gap"))) + F.min(F.when(F.col("cum") >= upper, F.col("gap")))) / 2)
        .cast("double")
        .alias("median_days"),
        (F.sum(F.col("gap") * F.col("c")) / F.first("n")).cast("double").alias("avg_days"),
        F.max("gap").alias("max_days"),
    )


def aisle_switching(opp: DataFrame, products: DataFrame) -> DataFrame:
    """Per user and aisle: how often the choice of products changes between orders with that aisle.

    A choice is the set of distinct products of the aisle in one order. Orders without the
    aisle are passed over, and lines whose product or aisle is unknown are left out.
    """
    aisles = products.where(F.col("aisle_id").isNotNull()).select("product_id", "aisle_id").distinct()
    choices = (
        opp.join(broadcast_if_small(aisles), "product_id")
        .groupBy("user_id", "aisle_id", "order_id")
        .agg(F.min("order_number").alias("order_number"), F.sort_array(F.collect_set("product_id")).alias("choice"))
    )
    before = F.lag("choice").over(Window.partitionBy("user_id", "aisle_id").orderBy("order_number", "order_id"))
    switches = F.count_if(F.col("choice") != F.col("before"))
    comparisons = F.count(F.lit(1)) - 1
    return choices.withColumn("before", before).groupBy("user_id", "aisle_id").agg(
        comparisons.alias("comparisons"),
        switches.alias("switches"),
        F.try_divide(switches.cast("double"), comparisons).alias("switch_rate"),
    )


def product_line_counts(opp: DataFrame) -> DataFrame:
    """(product_id, line_count) over the prior lines; partial aggregation absorbs hot products."""
    return opp.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))


def aisle_top_products(opp: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most bought products of each aisle, ties broken by smaller product id."""
    counted = product_line_counts(opp).join(
        broadcast_if_small(products.select("product_id", "product_name", "aisle_id")), "product_id", "inner"
    ).where(F.col("aisle_id").isNotNull())
    w = Window.partitionBy("aisle_id").orderBy(F.col("line_count").desc(), F.col("product_id").asc())
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("aisle_id", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "line_count")
    )


def basket_size_stats(opp: DataFrame) -> DataFrame:
    """Per user: prior orders with lines, mean and largest basket (rows per order)."""
    baskets = opp.groupBy("user_id", "order_id").agg(F.count(F.lit(1)).alias("size"))
    return baskets.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        safe_ratio(F.sum("size"), F.count(F.lit(1))).alias("avg_basket_size"),
        F.max("size").alias("max_basket_size"),
    )


def order_time_heatmap(orders: DataFrame) -> DataFrame:
    """Distinct orders and users per day of week and hour of day, NULL hour a group of its own."""
    return orders.groupBy("order_dow", "order_hour_of_day").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def product_lifecycle(opp: DataFrame) -> DataFrame:
    """Per product: buying users, their mean first and last order number with it, and one-time buyers.

    Computed from the per-(user, product) counts, so the hot product only meets
    partial aggregation. one_time_share = users with a single purchase / users.
    """
    pairs = user_product_stats(opp)
    return pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("min_order_number").alias("avg_first_order_number"),
        F.avg("max_order_number").alias("avg_last_order_number"),
        F.count_if(F.col("lines") == 1).alias("one_time_users"),
    ).withColumn("one_time_share", safe_ratio("one_time_users", "users"))


def product_reorder_probability(prd: DataFrame) -> DataFrame:
    """Repeat-purchase ratios per product from :func:`prd_features` counts; NULL on a zero divisor."""
    return prd.select(
        "product_id",
        safe_ratio("second_time_purchases", "first_time_purchases").alias("reorder_probability"),
        safe_ratio("total_purchases", "first_time_purchases").alias("reorder_times"),
        safe_ratio("total_reorder", "total_purchases").alias("reorder_ratio"),
    )


def user_product_reorder_rate(up: DataFrame, uf1: DataFrame) -> DataFrame:
    """Share of the user's orders holding the product, and orders since it was last bought."""
    users = uf1.select("user_id", F.col("max_order_number").alias("user_max_order_number"))
    j = up.join(users, "user_id", "inner")
    return j.select(
        "user_id",
        "product_id",
        safe_ratio("total_number_orders", "user_max_order_number").alias("order_rate"),
        (F.col("user_max_order_number") - F.col("max_order_number")).cast("int").alias("orders_since_last"),
        safe_ratio(
            "total_number_orders", F.col("user_max_order_number") - F.col("min_order_number") + 1
        ).alias("order_rate_since_first"),
    )


def orphan_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of :func:`order_products` whose order or product is unknown, with the reason."""
    known_orders = orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    known_products = broadcast_if_small(
        products.select("product_id").distinct().withColumn("has_product", F.lit(True))
    )
    j = lines.select("order_id", "product_id", "eval_set").join(known_orders, "order_id", "left").join(
        known_products, "product_id", "left"
    )
    no_order = F.col("has_order").isNull()
    no_product = F.col("has_product").isNull()
    return j.where(no_order | no_product).select(
        "order_id",
        "product_id",
        "eval_set",
        F.when(no_order & no_product, "both").when(no_order, "order").otherwise("product").alias("reason"),
    )


def train_orders(orders: DataFrame) -> DataFrame:
    """(order_id, user_id) of the orders whose eval_set is exactly 'train'."""
    return orders.where(F.col("eval_set") == "train").select("order_id", "user_id").distinct()


def reorder_labels(orders: DataFrame, lines: DataFrame, opp: DataFrame) -> DataFrame:
    """For each train user and product of their prior history: 1 when it is in a train order.

    ``lines`` is :func:`order_products` (either file may hold a train order's line),
    ``opp`` is :func:`order_products_prior`, or its :func:`user_product_stats` where those are at hand.
    The lines are dealt out by order just as for ``opp``, so both joins read them from the same shuffle.
    """
    train_users = train_orders(orders).select("user_id").distinct()
    dealt_orders, dealt_lines = deal_out("order_id", orders, lines.select("order_id", "product_id"))
    in_train = dealt_lines.join(train_orders(dealt_orders), "order_id", "inner")
    bought = opp.select("user_id", "product_id", F.lit(0).alias("train")).unionByName(
        in_train.select("user_id", "product_id", F.lit(1).alias("train"))
    )
    pairs = bought.groupBy("user_id", "product_id").agg(F.min("train").alias("first"), F.max("train").alias("last"))
    label = F.when(F.col("product_id").isNotNull(), F.col("last")).otherwise(0)
    return pairs.where(F.col("first") == 0).join(train_users, "user_id", "left_semi").select(
        "user_id", "product_id", label.cast("int").alias("label")
    )


def reorder_training_features(
    labels: DataFrame, uf1: DataFrame, uf2: DataFrame, up: DataFrame, prd: DataFrame
) -> DataFrame:
    """One row per labelled candidate with user, product and user-product features by their own keys."""
    return (
        labels.join(
            up.select(
                "user_id",
                "product_id",
                "total_number_orders",
                F.col("max_order_number").alias("up_max_order_number"),
                "avg_add_to_cart_order",
            ),
            ["user_id", "product_id"],
            "left",
        )
        .join(uf1.select("user_id", "max_order_number", "avg_days_since_prior"), "user_id", "left")
        .join(uf2.select("user_id", "total_number_products", "user_reorder_ratio"), "user_id", "left")
        .join(
            broadcast_if_small(
                prd.select("product_id", "total_purchases", "first_time_purchases", "second_time_purchases")
            ),
            "product_id",
            "left",
        )
        .select(
            "user_id",
            "product_id",
            "label",
            "max_order_number",
            "avg_days_since_prior",
            "total_number_products",
            "user_reorder_ratio",
            "total_number_orders",
            "up_max_order_number",
            "avg_add_to_cart_order",
            "total_purchases",
            "first_time_purchases",
            "second_time_purchases",
        )
    )


def sample_users(opp: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Prior lines of a reproducible random sample of users.

    A user is chosen when a seeded 64-bit hash of its id falls below ``fraction`` of
    the hash range, so each user is in or out independently of the others, always
    the same way for the same seed, and all of a user's rows go together. The test is
    a plain filter on ``user_id``, pushed below the join into the orders scan.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("user_id")), F.lit(1 << 30))
    return opp.where(bucket < F.lit(int(fraction * (1 << 30))))


def reordered_mismatch_lines(prior_lines: DataFrame) -> DataFrame:
    """Prior lines whose reorder flag is missing or contradicts the user's earlier orders.

    A line is a reorder if the user has the product in an order with a lower order_number.
    """
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    expected = F.when(F.col("order_number") > first, 1).otherwise(0)
    lines = prior_lines.select("order_id", "user_id", "product_id", "order_number", "reordered", expected.alias("expected"))
    return lines.where(~F.col("reordered").eqNullSafe(F.col("expected")))
