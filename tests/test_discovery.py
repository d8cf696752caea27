"""Discovery and balanced writes on small datasets made up for the test."""

from __future__ import annotations

import os
import uuid

import pytest

from cartwright.sources import catalog, files


def csv(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


@pytest.fixture()
def database(spark):
    name = "found_" + uuid.uuid4().hex[:8]
    yield name
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_one_odd_value_keeps_a_column_text(spark, scratch, database):
    csv(f"{scratch}/codes/a.csv", "code\n" + "\n".join(map(str, range(5000))) + "\nx7\n")
    catalog.discover_tables(spark, scratch, database)
    table = spark.table(f"{database}.codes")
    assert dict(table.dtypes)["code"] == "string" and table.where("code = 'x7'").count() == 1


def test_partitioned_dataset_keeps_all_rows_and_gains_new_ones(spark, scratch, database):
    spark.range(10).selectExpr("id", "id % 3 AS k").write.partitionBy("k").parquet(f"{scratch}/parts")
    assert catalog.discover_tables(spark, scratch, database).first().row_count == 10
    spark.range(4).selectExpr("id", "9 AS k").write.mode("append").partitionBy("k").parquet(f"{scratch}/parts")
    assert catalog.discover_tables(spark, scratch, database).first().row_count == 14
    spark.range(1).selectExpr("id", "11 AS k").write.mode("append").partitionBy("k").parquet(f"{scratch}/parts")
    assert catalog.refresh_tables(spark, scratch, database).first().change == "unchanged"
    assert spark.table(f"{database}.parts").count() == 15


def test_tables_of_others_are_never_replaced(spark, scratch, database):
    csv(f"{scratch}/mine/a.csv", "a\n1\n")
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.mine")
    for job in (catalog.discover_tables, catalog.refresh_tables):
        with pytest.raises(ValueError, match="not registered"):
            job(spark, scratch, database)
    assert spark.table(f"{database}.mine").count() == 3


def test_folders_that_share_a_table_name_are_an_error(spark, scratch, database):
    csv(f"{scratch}/A-b/a.csv", "a\n1\n")
    csv(f"{scratch}/a_b/a.csv", "a\n1\n")
    with pytest.raises(ValueError, match="A-b.*a_b"):
        catalog.discover_tables(spark, scratch, database)


def test_differing_headers_fail_and_deeper_files_are_read(spark, scratch, database):
    csv(f"{scratch}/deep/2024/a.csv", "a,b\n1,x\n")
    assert catalog.discover_tables(spark, scratch, database).first().row_count == 1
    csv(f"{scratch}/deep/2025/b.csv", "b,a\ny,2\n")
    with pytest.raises(Exception, match="header"):
        catalog.discover_tables(spark, scratch, database).collect()


@pytest.mark.parametrize("rows", [10, 11, 97])
def test_small_tables_fill_all_files(spark, scratch, rows):
    files.repartition_output(spark.range(0, rows, 1, 4), 10).write.parquet(f"{scratch}/out")
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/out").groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 10 and sum(sizes) == rows and max(sizes) - min(sizes) <= 1
