"""Catalog tables: read by name, discover datasets under a root, refresh changed schemas,
materialize results at chosen locations, publish views and overwrite in place.

Discovery is a Spark job, not a service: the files under a root are listed with
Spark's own file index, each direct child folder becomes one external table whose
schema Spark infers from the files, and registration goes through SQL DDL, so any
session catalog works. Only file paths, schemas and counts reach the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwright.sources.files import list_files

ROOT_PROPERTY = "discovery.root"
LOCATION_PROPERTY = "discovery.location"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scan_catalog(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The registered table ``database.table``; names match in any case, unknown names raise."""
    return spark.table(f"{_ident(database)}.{_ident(table)}")


def table_name_for(folder: str, prefix: str = "") -> str:
    """``prefix`` + the folder name in lower case, every character outside [a-z0-9_] made ``_``."""
    return prefix + re.sub(r"[^a-z0-9_]", "_", folder.lower())


@dataclass(frozen=True)
class Dataset:
    """A child folder of a discovery root holding one dataset."""

    folder: str
    location: str
    fmt: str
    partition_columns: tuple[str, ...] = ()


def child_datasets(spark: SparkSession, root: str) -> list[Dataset]:
    """Non-empty direct child folders of ``root`` with their file format (CSV or Parquet).

    Plain files directly under the root and folders without data files are skipped.
    A folder of Parquet files is Parquet; one of ``.csv`` files (or other text) is CSV.
    """
    base = root.rstrip("/")
    files = list_files(spark, base)
    rel = F.regexp_extract("path", r"^.*?" + re.escape(base.split("://")[-1]) + r"/(.*)$", 1)
    per_child = (
        files.where(F.col("length") > 0)
        .select(F.split(rel, "/").alias("parts"), "path", "length")
        .where(F.size("parts") >= 2)
        .select(
            F.filter("parts", lambda part: part.contains("=")).alias("partitions"),
            F.col("parts")[0].alias("folder"),
            F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1)).alias("ext"),
        )
        .groupBy("folder")
        .agg(
            F.count_if(F.col("ext") == "parquet").alias("parquet"),
            F.count(F.lit(1)).alias("files"),
            F.max("partitions").alias("partitions"),
        )
        .orderBy("folder")
        .collect()
    )
    return [
        Dataset(
            r["folder"],
            f"{base}/{r['folder']}",
            "parquet" if r["parquet"] > 0 else "csv",
            tuple(part.split("=")[0] for part in r["partitions"]),
        )
        for r in per_child
    ]


def infer_schema(spark: SparkSession, ds: Dataset) -> StructType:
    """The schema Spark infers for a dataset folder: Parquet footers, or CSV header and values.

    Parquet schemas come from the file footers only. CSV types are inferred from every
    value, so a single odd value is enough to make its column text.
    """
    if ds.fmt == "parquet":
        return spark.read.option("mergeSchema", "true").parquet(ds.location).schema
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("escape", '"')
        .option("recursiveFileLookup", str(not ds.partition_columns).lower())
        .csv(ds.location)
        .schema
    )


def _create_external(
    spark: SparkSession, database: str, name: str, ds: Dataset, root: str, schema: StructType
) -> None:
    """Register ``ds`` as an external table; CSV tables get the inferred schema spelled out.

    Reading a CSV table fails when a file's header differs from the table's columns.
    """
    if ds.fmt == "parquet":
        columns, options = "", "OPTIONS (mergeSchema 'true')"
    else:
        columns = "(" + ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ")"
        options = "OPTIONS (header 'true', escape '\"', enforceSchema 'false'"
        options += ")" if ds.partition_columns else ", recursiveFileLookup 'true')"
        if ds.partition_columns:
            options += " PARTITIONED BY (" + ", ".join(map(_ident, ds.partition_columns)) + ")"
    spark.sql(
        f"CREATE TABLE {_ident(database)}.{_ident(name)} {columns} USING {ds.fmt} {options} "
        f"LOCATION {_lit(ds.location)} "
        f"TBLPROPERTIES ({_lit(ROOT_PROPERTY)} = {_lit(root)}, {_lit(LOCATION_PROPERTY)} = {_lit(ds.location)})"
    )
    _load_partitions(spark, database, name, ds)


def _load_partitions(spark: SparkSession, database: str, name: str, ds: Dataset) -> None:
    """Make the catalog list the partitions that now lie in the dataset's folder."""
    if ds.partition_columns:
        spark.sql(f"MSCK REPAIR TABLE {_ident(database)}.{_ident(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(f"{_ident(database)}.{_ident(name)}")


def _require_owned(spark: SparkSession, database: str, name: str, root: str) -> None:
    """Raise unless ``database.name`` was registered from ``root``, so that others' tables are never replaced."""
    if _properties(spark, database, name).get(ROOT_PROPERTY) != root:
        raise ValueError(f"{database}.{name} exists and was not registered from {root}; rename the folder or use a prefix")


def _named(datasets: list[Dataset], prefix: str) -> dict[str, Dataset]:
    """Datasets by table name; two folders that lead to one name are an error."""
    named: dict[str, Dataset] = {}
    for ds in datasets:
        other = named.setdefault(table_name_for(ds.folder, prefix), ds)
        if other is not ds:
            raise ValueError(f"folders {other.folder!r} and {ds.folder!r} both lead to table {table_name_for(ds.folder, prefix)}")
    return named


def _count(table: DataFrame) -> int:
    """Rows of ``table``; all columns are read, so a CSV file with another header makes it fail."""
    return table.agg(F.count(F.lit(1)), F.max(F.hash("*"))).first()[0]


def _drop(spark: SparkSession, database: str, name: str) -> None:
    # External tables: dropping the definition never removes the dataset's files.
    spark.sql(f"DROP TABLE IF EXISTS {_ident(database)}.{_ident(name)}")


def _same_schema(a: StructType, b: StructType) -> bool:
    return [(f.name.lower(), f.dataType) for f in a.fields] == [(f.name.lower(), f.dataType) for f in b.fields]


def _properties(spark: SparkSession, database: str, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_ident(database)}.{_ident(name)}").collect()
    return {r[0]: r[1] for r in rows}


def _registered(spark: SparkSession, database: str, root: str) -> dict[str, dict[str, str]]:
    out = {}
    for t in spark.catalog.listTables(database):
        if t.isTemporary or t.tableType == "VIEW":
            continue
        props = _properties(spark, database, t.name)
        if props.get(ROOT_PROPERTY) == root:
            out[t.name] = props
    return out


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, location string, column_names array<string>, row_count bigint")


def discover_tables(spark: SparkSession, root: str, database: str, prefix: str = "") -> DataFrame:
    """Register one external table per dataset folder under ``root`` and report what is registered.

    Rerunning leaves the same tables: an existing table over the same folder with the
    same schema is kept; one whose schema differs is re-registered. A table of the same name
    that was not registered from ``root`` is an error and stays untouched.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
    rows = []
    for name, ds in _named(child_datasets(spark, root), prefix).items():
        schema = infer_schema(spark, ds)
        if spark.catalog.tableExists(name, database):
            _require_owned(spark, database, name, root)
            current = spark.table(f"{_ident(database)}.{_ident(name)}").schema
            props = _properties(spark, database, name)
            if not (_same_schema(current, schema) and props.get(LOCATION_PROPERTY) == ds.location):
                _drop(spark, database, name)
                _create_external(spark, database, name, ds, root, schema)
            else:
                _load_partitions(spark, database, name, ds)
        else:
            _create_external(spark, database, name, ds, root, schema)
        table = spark.table(f"{_ident(database)}.{_ident(name)}")
        rows.append((name, ds.location, table.columns, _count(table)))
    return _report(spark, rows)


def refresh_tables(spark: SparkSession, root: str, database: str, prefix: str = "") -> DataFrame:
    """Rescan ``root``: re-register changed schemas, add new folders, report vanished ones.

    ``change`` is 'unchanged', 'schema_updated', 'missing' (the folder is gone or empty;
    the table stays registered) or 'added'.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
    registered = _registered(spark, database, root)
    present = _named(child_datasets(spark, root), prefix)
    rows = []
    for name in sorted(registered):
        ds = present.get(name)
        if ds is None:
            rows.append((name, "missing"))
            continue
        schema = infer_schema(spark, ds)
        current = spark.table(f"{_ident(database)}.{_ident(name)}").schema
        if _same_schema(current, schema):
            _load_partitions(spark, database, name, ds)
            rows.append((name, "unchanged"))
        else:
            _drop(spark, database, name)
            _create_external(spark, database, name, ds, root, schema)
            rows.append((name, "schema_updated"))
    for name in sorted(set(present) - set(registered)):
        if spark.catalog.tableExists(name, database):
            _require_owned(spark, database, name, root)
        _create_external(spark, database, name, present[name], root, infer_schema(spark, present[name]))
        rows.append((name, "added"))
    return spark.createDataFrame(rows, "table_name string, change string")


def materialize_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    location: str,
    schema: str | None = None,
    bucket_by: list[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rebuild table ``name`` at ``location`` from ``df``, replacing any files already there.

    A given ``schema`` is used verbatim as the database name (created if needed),
    otherwise ``default``. With ``bucket_by`` the table is bucketed on those
    columns into ``buckets`` buckets (default: the session's shuffle width); rows are
    hash-partitioned the same way first, so every bucket is a single file and later
    aggregations or joins on those columns read it without a shuffle. Returns the
    table as read back by name.
    """
    database = schema or "default"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
    full = f"{_ident(database)}.{_ident(name)}"
    writer = df.write
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(n, *bucket_by).write.bucketBy(n, *bucket_by).sortBy(*bucket_by)
    writer.mode("overwrite").format("parquet").option("path", location).saveAsTable(full)
    spark.catalog.refreshTable(f"{database}.{name}")
    return spark.table(full)


def publish_view(spark: SparkSession, database: str, name: str, select_sql: str) -> DataFrame:
    """Create or replace the permanent view ``database.name`` as ``select_sql``.

    The view stores the query text, not its result, so it always reads the current
    contents of the tables it names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_ident(database)}.{_ident(name)} AS {select_sql}")
    return spark.table(f"{_ident(database)}.{_ident(name)}")


def insert_overwrite(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Replace every row of the existing ``table`` with ``df``, matching columns by name.

    The table keeps its name, location and column order; ``df`` may list its columns
    in any order.
    """
    target = spark.table(table)
    df.select(*[F.col(f"`{c}`") for c in target.columns]).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return spark.table(table)
