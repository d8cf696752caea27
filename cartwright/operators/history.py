"""Versioned rows: keep how a table's rows changed from one extract to the next.

A log holds what each extract changed: the versions it opened, and those it ended with the date of
their end. Nothing in it is ever rewritten but the entries of one extract, so applying an extract
again, also after a failure halfway, leaves the same log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.operators.joins import skew_split_join

#: Columns that a log has besides those of the extract.
VERSION_COLUMNS = "valid_from date, valid_to date"


def versions(log: DataFrame, key: str) -> DataFrame:
    """Every version in ``log``, with the end that a later entry gave it.

    A version is told by its ``key`` and valid_from. Its values are the same in both of its entries.
    """
    values = [c for c in log.columns if c not in (key, "valid_from", "valid_to", "extract_date")]
    found = log.groupBy(key, "valid_from").agg(*[F.first(c).alias(c) for c in values], F.max("valid_to").alias("valid_to"))
    return found.select(key, *values, "valid_from", "valid_to")


def version_changes(current: DataFrame, extract: DataFrame, key: str, extract_date: date) -> DataFrame:
    """The log entries that turn the open versions ``current`` into ``extract``, which has a row per ``key``.

    A version ends when a value differs (NULL equals NULL) or the key is absent. A key that is new, or
    whose version ended, opens one. Unchanged rows have no entry. NULL is a key like any other.
    """
    values = [c for c in extract.columns if c != key]
    row = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in values])
    old, new = current.withColumn("present", F.lit(True)).alias("old"), extract.withColumn("present", F.lit(True)).alias("new")
    both = old.join(new, F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full_outer")
    changed = both.where(~(F.col("old.present") & F.col("new.present") & row("old").eqNullSafe(row("new"))).eqNullSafe(True))

    def entry(side: str, begin: Column, end: Column) -> Column:
        parts = [F.col(f"{side}.{c}").alias(c) for c in (key, *values)]
        return F.when(F.col(f"{side}.present"), F.struct(*parts, begin.alias("valid_from"), end.alias("valid_to")))

    day = F.lit(extract_date)
    entries = F.array(entry("old", F.col("old.valid_from"), day), entry("new", day, F.lit(None).cast("date")))
    return changed.select(F.explode(F.array_compact(entries)).alias("entry")).select("entry.*")


def as_of(rows: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """``rows`` with the values and valid_from of the version of their ``key`` that was valid on ``day``, or NULLs.

    A key's versions, at most one per extract, are gathered into an array first. Each row then meets one partner at most,
    so it is never repeated or dropped, and a key that holds a large share of the rows is joined by broadcast.
    """
    values = [c for c in versions.columns if c != key]
    per_key = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_list(F.struct(*values)).alias("__versions"))
    on_day = lambda v: (v["valid_from"] <= F.col(day)) & (v["valid_to"].isNull() | (v["valid_to"] > F.col(day)))
    version = F.get(F.filter("__versions", on_day), F.lit(0))
    joined = skew_split_join(rows, per_key, key, "left").withColumn("__version", version)
    return joined.select(*rows.columns, *[F.col(f"__version.{c}").alias(c) for c in values if c != "valid_to"])
