"""Column checks (not-null, unique, non-negative, accepted values) and table profiles.

A check selects offending rows; it passes when there are none. Every check over a
table is one aggregation pass (unique checks add one grouped aggregation per
column), and only counts reach the driver when a caller collects the report.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
NON_NEGATIVE = "non_negative"


def _q(name: str):
    return F.col(f"`{name}`")


def not_null_counts(table_name: str, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(table_name, column_name, failures, passed)``: rows where each column is NULL.

    One pass counts every column; an empty string or NaN is a value, not NULL.
    """
    columns = list(df.columns) if columns is None else columns
    counts = df.agg(*[F.count_if(_q(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures"))
                for i, c in enumerate(columns)
            ]
        )
    ).alias("r")
    return counts.select(rows).select(
        F.lit(table_name).alias("table_name"),
        F.col("r.column_name").alias("column_name"),
        F.col("r.failures").cast("bigint").alias("failures"),
        (F.col("r.failures") == 0).alias("passed"),
    )


def duplicate_values(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """``(table_name, column_name, value, occurrences)`` for non-null values held by several rows."""
    return (
        df.where(_q(column).isNotNull())
        .groupBy(_q(column).alias("v"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("v").cast("string").alias("value"),
            "occurrences",
        )
    )


def negative_rows(table_name: str, df: DataFrame, column: str, key: str) -> DataFrame:
    """``(table_name, column_name, row_key, value)`` for every row whose value is below 0."""
    return df.where(_q(column) < 0).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        _q(key).cast("bigint").alias("row_key"),
        _q(column).cast("decimal(18,2)").alias("value"),
    )


def unaccepted_values(df: DataFrame, column: str, accepted: tuple[str, ...]) -> DataFrame:
    """``(<column>, row_count)`` for each value outside ``accepted``, NULL included."""
    bad = df.where(_q(column).isNull() | ~_q(column).isin(*accepted))
    return bad.groupBy(_q(column).alias(column)).agg(F.count(F.lit(1)).alias("row_count"))


@dataclass(frozen=True)
class Check:
    """One declared check: a model, a column and a check name."""

    model: str
    column: str
    check: str


def run_checks(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """``(model, column_name, check_name, failures, passed)`` for each check, in declaration order.

    not_null failures are NULL rows, non_negative failures rows below 0 (0 and NULL
    pass), unique failures distinct non-null values held by more than one row.
    Per model, the not_null and non_negative counts share one aggregation.
    """
    parts: list[DataFrame] = []
    order = {c: i for i, c in enumerate(checks)}
    for model, df in models.items():
        row_checks = [c for c in checks if c.model == model and c.check in (NOT_NULL, NON_NEGATIVE)]
        if row_checks:
            aggs = []
            for c in row_checks:
                bad = _q(c.column).isNull() if c.check == NOT_NULL else (_q(c.column) < 0)
                aggs.append(F.count_if(bad).alias(f"k{order[c]}"))
            counts = df.agg(*aggs)
            structs = [
                F.struct(
                    F.lit(order[c]).alias("pos"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.check).alias("check_name"),
                    F.col(f"k{order[c]}").cast("bigint").alias("failures"),
                )
                for c in row_checks
            ]
            parts.append(counts.select(F.explode(F.array(*structs)).alias("r")).select(
                F.lit(model).alias("model"), "r.*"
            ))
        for c in checks:
            if c.model == model and c.check == UNIQUE:
                dup = (
                    df.where(_q(c.column).isNotNull())
                    .groupBy(_q(c.column))
                    .agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 1)
                    .agg(F.count(F.lit(1)).alias("failures"))
                )
                parts.append(dup.select(
                    F.lit(model).alias("model"),
                    F.lit(order[c]).alias("pos"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(UNIQUE).alias("check_name"),
                    F.col("failures").cast("bigint").alias("failures"),
                ))
    report = reduce(DataFrame.unionByName, parts)
    return report.orderBy("pos").select(
        "model", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, NULLs, distinct values and the smallest and largest value as text.

    Two aggregations: row, NULL, min and max figures in one pass with no grouping,
    and exact distinct counts in another, which Spark plans as a hash aggregation
    keeping min and max of long text out of it. Min and max use the column's own
    ordering (binary for text) and are rendered as text afterwards.
    """
    fields = list(enumerate(df.schema.fields))
    basic = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[agg for i, f in fields for agg in (
            F.count_if(_q(f.name).isNull()).alias(f"n{i}"),
            F.min(_q(f.name)).alias(f"lo{i}"),
            F.max(_q(f.name)).alias(f"hi{i}"),
        )],
    )
    basic_rows = basic.select(F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("row_count"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            F.col(f"lo{i}").cast("string").alias("min_value"),
            F.col(f"hi{i}").cast("string").alias("max_value"),
        )
        for i, f in fields
    ])).alias("r")).select("r.*")
    distinct = df.agg(*[F.count_distinct(_q(f.name)).alias(f"d{i}") for i, f in fields])
    distinct_rows = distinct.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.col(f"d{i}").cast("bigint").alias("distinct_count")) for i, _ in fields
    ])).alias("r")).select("r.*")
    return (
        basic_rows.join(distinct_rows, "pos")
        .orderBy("pos")
        .select("column_name", "data_type", "row_count", "null_count", "distinct_count", "min_value", "max_value")
    )
