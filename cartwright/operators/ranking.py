"""Exact ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.joins import skew_split_join
from cartwright.operators.staging import stage


def with_rows_below(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with the column ``name``: how many of its rows have a strictly smaller ``value``.

    Rows are first counted per value, which also settles ties. Cut points split the distinct values
    into ranges of about the same size. Each range is summed up by its own task, and only one
    total per range reaches the driver, where the totals of lower ranges become an offset.
    ``value`` must not be NULL.
    """
    counts = stage(df.groupBy(value).agg(F.count(F.lit(1)).alias("rows")))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    cuts = counts.agg(F.percentile_approx(value, shares)).first()[0] if shares else None
    part = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda c: c < F.col(value))) if cuts else F.lit(0)
    counts = counts.withColumn("part", part)

    offsets, total = [F.lit(0).cast("long")], 0
    sums = {r["part"]: r["total"] for r in counts.groupBy("part").agg(F.sum("rows").alias("total")).collect()}
    for i in range(max(sums, default=0)):
        total += sums.get(i, 0)
        offsets.append(F.lit(total).cast("long"))
    before = Window.partitionBy("part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.array(*offsets)[F.col("part")] + F.coalesce(F.sum("rows").over(before), F.lit(0))
    return skew_split_join(df, counts.select(value, below.alias(name)), value)
