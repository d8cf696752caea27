"""Join helpers: broadcast only a side whose size has been checked, and keep tasks of large joins small."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.staging import stage

# Largest dimension that is shipped to every task. The catalog tables this library
# broadcasts (regions, nations, departments, aisles, products) hold at most 50,000
# rows and do not grow with order volume; anything above the bound is joined by
# shuffle instead.
BROADCAST_ROW_LIMIT = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else return it as is.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the
    table turns out to be large; a large side then falls back to a shuffled join that
    adaptive execution may still convert at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Rows that one task of a large join gets. Sorting or hashing them takes a few hundred MB.
TASK_ROWS = 1_000_000


def deal_out(key: str, *tables: DataFrame, rows: float | None = None) -> tuple[DataFrame, ...]:
    """``tables`` to be joined or grouped by ``key``, partitioned by it into parts of about ``TASK_ROWS`` rows.

    Adaptive execution merges partitions by their compressed size. Ids compress so well that one task would then get
    tens of millions of rows, and its memory would grow with the tables. A given number of partitions is kept as it
    is; there are never fewer than the session's usual one. Unless ``rows`` gives the number to go by, the rows of
    each table are counted first, which for Parquet reads the file footers only. Tables that fit one task are returned
    unchanged.
    """
    rows = max(t.count() for t in tables) if rows is None else rows
    if rows <= TASK_ROWS:
        return tables
    usual = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tuple(t.repartition(max(usual, math.ceil(rows / TASK_ROWS)), key) for t in tables)


# A key holding more than this share of the large side's rows is joined by broadcast.
HOT_KEY_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Non-null values of ``key`` holding more than ``share`` of the rows of ``df``.

    One aggregation with map-side combining counts the rows per key (only the key
    column is read); at most ``1 / share`` keys can pass, so the list reaching the
    driver is bounded.
    """
    counts = stage(df.groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r[0] for r in counts.where(F.col(key).isNotNull() & (F.col("n") > share * total)).select(key).collect()]


def skew_split_join(
    big: DataFrame, small: DataFrame, key: str, how: str = "inner", share: float = HOT_KEY_SHARE
) -> DataFrame:
    """``big.join(small, key, how)`` that never sends a hot key's rows to a single task.

    Rows of ``big`` whose key is hot meet a broadcast of only the matching rows of
    ``small`` (a few rows per hot key); all other rows take the usual shuffled join.
    The union of both parts equals the plain join for inner and left joins.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_split_join supports inner and left joins")
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(broadcast_if_small(small.where(is_hot)), key, how)
    rest = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(rest)
