"""Write an intermediate table once, where every executor can read it again.

Staged tables are Parquet in the folder named by ``spark.checkpoint.dir``, so a lost
executor costs only the step that was running, later steps read just the columns they
need, and Spark knows the table's size when it plans a join. They stay there like other
checkpoints, because results that are still to be computed read them. The shuffle files of the
step that wrote a table are of no more use and go at once, so a job of many steps needs no more
disk than its largest one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_cleaned_up(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files when they end; the session's setting is put back."""
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new local one only where Spark itself is local."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to the shared folder and read back."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    with shuffles_cleaned_up(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
