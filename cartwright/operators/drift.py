"""How far the values of model features differ between two groups of users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions.ratios import safe_ratio
from cartwright.operators.staging import stage


def feature_drift(models: dict[str, DataFrame], orders: DataFrame) -> DataFrame:
    """Per feature of ``models`` the largest gap between its distributions over train and test users (Kolmogorov-Smirnov distance).

    A model has a ``user_id``; all its other columns but ``product_id`` are features. Users belong to a group by an order
    whose eval_set is exactly 'train' or 'test'. NULL values are left out, and the distance is NULL if a group has none.
    """
    groups = orders.select("user_id", "eval_set").where(F.col("eval_set").isin("train", "test")).distinct()
    values = reduce(DataFrame.unionByName, [_feature_values(name, df, groups) for name, df in models.items()])
    known = lambda group: F.count_if((F.col("eval_set") == group) & F.col("value").isNotNull()).alias(group)
    return _largest_gaps(values.groupBy("model", "feature", "value").agg(known("train"), known("test")))


def _feature_values(name: str, model: DataFrame, groups: DataFrame) -> DataFrame:
    """(model, feature, value, eval_set) for every value, and one row without a value so that each feature has a result."""
    features = [c for c in model.columns if c not in ("user_id", "product_id")]
    rows = model.join(groups, "user_id").select("eval_set", *[F.col(c).cast("double").alias(c) for c in features])
    nothing = model.sparkSession.createDataFrame([(None, f, None) for f in features], "eval_set string, feature string, value double")
    return rows.unpivot("eval_set", features, "feature", "value").unionByName(nothing).withColumn("model", F.lit(name))


def _largest_gaps(counts: DataFrame) -> DataFrame:
    """The distance per feature from the number of train and test values at each distinct value.

    A feature can have very many distinct values, so each is cut into ranges that are summed up by tasks of their own.
    The sums of whole ranges are then added to those of the ranges above.
    """
    feature, counts = ["model", "feature"], stage(counts)
    ranges = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = counts.groupBy(*feature).agg(F.percentile_approx("value", [i / ranges for i in range(1, ranges + 1)]).alias("cuts"))
    part = F.coalesce(F.size(F.filter(F.array_distinct("cuts"), lambda cut: cut < F.col("value"))), F.lit(0)).alias("part")
    counts = counts.join(cuts, feature).select(*feature, "value", "train", "test", part)

    within = Window.partitionBy(*feature, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower = Window.partitionBy(*feature).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy(*feature, "part").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    every = Window.partitionBy(*feature)
    offsets = totals.select(
        *feature,
        "part",
        *[F.coalesce(F.sum(g).over(lower), F.lit(0)).alias(f"{g}_below") for g in ("train", "test")],
        *[F.sum(g).over(every).alias(f"{g}_count") for g in ("train", "test")],
    )
    sums = counts.select(*feature, "part", *[F.sum(g).over(within).alias(g) for g in ("train", "test")]).join(offsets, [*feature, "part"])
    share = lambda g: safe_ratio(F.col(g) + F.col(f"{g}_below"), f"{g}_count")
    return sums.groupBy(*feature).agg(
        F.max("train_count").alias("train_count"), F.max("test_count").alias("test_count"), F.max(F.abs(share("train") - share("test"))).alias("distance")
    )
