"""File sources and sinks: CSV trees, Parquet datasets, balanced and partitioned writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwright.functions.casts import required_cast

# Options for headered CSV extracts. ``enforceSchema=False`` checks every file's
# header against the schema, so files whose columns are reordered fail instead of
# silently misaligning; ``escape='"'`` reads a doubled quote inside a quoted field
# as one quote. Empty fields read as NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
}


def read_csv_tree(
    spark: SparkSession, paths: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Every headered CSV file under ``paths``, at any depth, as one table.

    Without a ``schema`` every column is text, named by the header. Columns bind by
    header name; files whose headers disagree raise an error when read. Files are
    split across tasks as usual, so a large tree reads in parallel.

    A ``schema`` declares a type for each header name, in any order. A value that its type can't
    hold exactly makes the read fail with an error naming the column.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("recursiveFileLookup", "true")
    rows = reader.csv(paths if isinstance(paths, list) else [paths])
    if schema is None:
        return rows
    kinds = {f.name: f.dataType for f in (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields}
    if set(kinds) != set(rows.columns):
        raise ValueError(f"the files have the columns {rows.columns}, but types are declared for {list(kinds)}")
    return rows.select(*[required_cast(F.col(f"`{c}`"), kinds[c], c).alias(c) for c in rows.columns])


def open_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None where there is no such path."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet dataset at ``path``, or no rows of ``schema`` where nothing was written yet."""
    found = open_parquet(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", quote_all: bool = False) -> None:
    """Write ``df`` as headered CSV files; quotes inside fields are doubled.

    Fields are quoted when they need it, or always with ``quote_all``. Surrounding
    blanks are written as they are (Spark's CSV writer trims them by default).
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "true" if quote_all else "false")
        .csv(path)
    )


def sink_parquet(df: DataFrame, path: str) -> None:
    """Replace whatever ``path`` held with ``df`` as Parquet; writing twice leaves one copy."""
    df.write.mode("overwrite").parquet(path)


def repartition_output(df: DataFrame, n: int = 10) -> DataFrame:
    """Spread rows evenly over ``n`` partitions, so a write makes ``n`` balanced files.

    Row i goes to partition i mod n whatever its values, so a hot key cannot make one file
    large, and any table of at least ``n`` rows fills all files. Rows are numbered from the
    sizes of the input's partitions, which are counted first.
    """
    part = F.spark_partition_id().alias("part")
    sizes = {r["part"]: r["count"] for r in df.select(part).groupBy("part").count().collect()}
    starts, total = [], 0
    for i in range(max(sizes, default=0) + 1):
        starts.append(total % n)
        total += sizes.get(i, 0)
    number = F.monotonically_increasing_id()
    start = F.coalesce(F.get(F.lit(starts), F.shiftright(number, 33).cast("int")), F.lit(0))
    target = F.pmod(start + number.bitwiseAND((1 << 33) - 1), F.lit(n)).cast("int")
    return df.withColumn("__file", target).repartitionById(n, F.col("__file")).drop("__file")


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` present in ``df``; all others stay as they were.

    Dynamic partition overwrite is set on this write alone, not on the session.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length) of every file below ``root``, listed by Spark's own file index.

    Only file metadata is read, never contents; hidden files (``_``/``.`` prefixes)
    are skipped as in every Spark file source.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
