"""Exact duplicates: texts that are the same once runs of white space count as one space.

Copies are found by a 128-bit hash of the normalised text. Before a group counts as
copies, its texts are compared byte by byte, so two texts that merely share a hash stay
apart. Everything is DataFrame operations.

Copies are merged where they are read, before the first shuffle, so a text that fills a
third of the table is a handful of rows afterwards. Members then learn their group in a
join of short rows, which adaptive execution splits where one group is very large.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.llm.staging import staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def content_hash(text: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(text))


def exact_groups(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the group of equal texts it is in.

    Returns doc_id, keep_id (the smallest doc_id of the group), group_size, kept and
    text_sha256. A null text is the empty text. Null ids come after all others: a group
    of null ids only has a null keep_id. If a whole row is repeated, one of its copies is
    kept. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("content"))
    texts = texts.select("doc_id", "content", hashed(F.col("content")).alias("hash"))
    merged = texts.groupBy("hash", "content").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = staged(merged.drop("content"), "text-groups")
    clashes = groups.groupBy("hash").count().where("count > 1").select("hash")

    rows = texts.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
    if clashes.isEmpty():
        found = rows.join(groups, "hash")
    else:
        apart = texts.join(clashes, "hash", "left_semi")
        found = rows.join(clashes, "hash", "left_anti").join(groups, "hash")
        found = found.unionByName(
            apart.join(merged, ["hash", "content"]).withColumn("text_sha256", F.sha2("content", 256)).drop("content")
        )
    same_id = Window.partitionBy("doc_id", "text_sha256").orderBy("hash")
    first = (F.row_number().over(same_id) == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", first.alias("kept"), "text_sha256")
