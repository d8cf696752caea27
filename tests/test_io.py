"""Sources, sinks, catalog and warehouse: round trips, reruns and failure handling on small inputs."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from cartwright.sources import catalog, files


def data_files(path: str) -> list[str]:
    return [f for f in os.listdir(path) if f.endswith(".parquet")]


def test_csv_tree_reads_all_depths_and_quotes(spark, scratch):
    # Made-up names holding a comma and doubled quotes.
    df = spark.createDataFrame([("1", 'x "y", z'), ("2", "Zoë")], "k string, name string")
    files.write_csv(df.where("k = '1'"), f"{scratch}/a")
    files.write_csv(df.where("k = '2'"), f"{scratch}/b/c/d")
    got = sorted(tuple(r) for r in files.read_csv_tree(spark, scratch).collect())
    assert got == [("1", 'x "y", z'), ("2", "Zoë")]


def test_csv_tree_rejects_disagreeing_headers(spark, scratch):
    df = spark.createDataFrame([("1", "2")], "a string, b string")
    files.write_csv(df, f"{scratch}/one")
    files.write_csv(df.select("b", "a"), f"{scratch}/two")
    with pytest.raises(Exception):
        files.read_csv_tree(spark, scratch).collect()


def test_parquet_sink_and_ten_balanced_files(spark, scratch):
    df = spark.range(1000).withColumn("hot", F.when(F.col("id") < 900, 1).otherwise(F.col("id")))
    path = f"{scratch}/out"
    files.sink_parquet(files.repartition_output(df, 10), path)
    files.sink_parquet(files.repartition_output(df, 10), path)
    assert spark.read.parquet(path).count() == 1000
    assert len(data_files(path)) == 10
    sizes = [r["n"] for r in spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]
    assert max(sizes) <= 2 * 1000 / 10


def test_materialize_table_replaces_older_build(spark, scratch):
    location = f"{scratch}/t"
    spark.range(5).write.parquet(location)
    db = f"db_{uuid.uuid4().hex[:8]}"
    catalog.materialize_table(spark, spark.range(3).withColumnRenamed("id", "x"), "t", location, db)
    back = catalog.materialize_table(spark, spark.range(3).withColumnRenamed("id", "x"), "t", location, db)
    assert sorted(r.x for r in back.collect()) == [0, 1, 2]
    assert spark.catalog.tableExists("t", db)


def test_view_follows_rebuilt_table(spark, scratch):
    db = f"db_{uuid.uuid4().hex[:8]}"
    catalog.materialize_table(spark, spark.range(2), "base", f"{scratch}/base", db)
    view = catalog.publish_view(spark, db, "v", f"SELECT id * 10 AS x FROM `{db}`.`base`")
    assert view.count() == 2
    catalog.materialize_table(spark, spark.range(5), "base", f"{scratch}/base", db)
    assert spark.table(f"{db}.v").count() == 5


def test_insert_overwrite_binds_by_name(spark, scratch):
    db = f"db_{uuid.uuid4().hex[:8]}"
    catalog.materialize_table(spark, spark.createDataFrame([(1, "a")], "k int, v string"), "t", f"{scratch}/t", db)
    out = catalog.insert_overwrite(spark, spark.createDataFrame([("b", 2)], "v string, k int"), f"{db}.t")
    assert out.columns == ["k", "v"] and [tuple(r) for r in out.collect()] == [(2, "b")]


def test_partition_overwrite_keeps_other_partitions(spark, scratch):
    path = f"{scratch}/p"
    spark.range(4).withColumn("part", F.col("id") % 2).write.partitionBy("part").parquet(path)
    files.overwrite_partitions(spark.createDataFrame([(10, 0)], "id bigint, part bigint"), path, ["part"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 3, 10]


def test_discover_then_refresh(spark, scratch):
    root = f"{scratch}/landing"
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(f"{root}/Keep-Me")
    files.write_csv(spark.createDataFrame([(1, 2.5)], "a int, c double"), f"{root}/moved.csv")
    db = f"db_{uuid.uuid4().hex[:8]}"
    first = {r.table_name: r for r in catalog.discover_tables(spark, root, db).collect()}
    assert set(first) == {"keep_me", "moved_csv"}
    assert first["moved_csv"].column_names == ["a", "c"] and first["moved_csv"].row_count == 1
    assert dict(spark.table(f"{db}.moved_csv").dtypes)["c"] == "double"
    again = {r.table_name for r in catalog.discover_tables(spark, root, db).collect()}
    assert again == set(first)
    spark.createDataFrame([(1, "x", 3)], "a int, b string, d int").write.mode("overwrite").parquet(f"{root}/Keep-Me")
    for f in os.listdir(f"{root}/moved.csv"):
        os.remove(f"{root}/moved.csv/{f}")
    spark.createDataFrame([(7,)], "z int").write.parquet(f"{root}/new")
    changes = {r.table_name: r.change for r in catalog.refresh_tables(spark, root, db).collect()}
    assert changes == {"keep_me": "schema_updated", "moved_csv": "missing", "new": "added"}
    assert spark.table(f"{db}.keep_me").columns == ["a", "b", "d"]
    assert spark.catalog.tableExists("moved_csv", db)


def test_scan_catalog_is_case_insensitive_and_strict(spark, scratch):
    db = f"db_{uuid.uuid4().hex[:8]}"
    catalog.materialize_table(spark, spark.range(3), "things", f"{scratch}/things", db)
    assert catalog.scan_catalog(spark, db.upper(), "THINGS").count() == 3
    with pytest.raises(Exception):
        catalog.scan_catalog(spark, db, "nothing_here")
