"""Staged tables leave nothing behind but themselves."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from cartwright.llm.staging import staged


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}


def test_shuffle_files_go_with_the_step_that_wrote_them(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = shuffle_files(spark), spark.conf.get(name, None)
    rows = staged(spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count(), "digits")
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(name, None) == setting
    assert sorted(map(tuple, rows.collect())) == [(digit, 100) for digit in range(10)]
