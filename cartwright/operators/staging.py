"""Cut long lineages that several later steps read.

A staged DataFrame is written once as compressed Parquet into the session's checkpoint
directory (``spark.checkpoint.dir``, shared storage on a cluster), so every later use
reads just the columns it needs from those files instead of recomputing the plan, and a
lost executor does not send the whole lineage back to the source scans. Files of columns
take a small part of the space of a checkpoint, which stores whole rows uncompressed.
They stay there like other checkpoints, because results that are still to be computed
read them. Without a checkpoint directory the DataFrame is returned unchanged and simply
recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str | None:
    """The session's reliable checkpoint directory, or None when it has none."""
    session = df.sparkSession
    try:
        current = session.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext expose only the setting
        current = None
    return current or session.conf.get("spark.checkpoint.dir", None)


def stage(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint directory and read back, or ``df`` itself when there is none."""
    folder = checkpoint_dir(df)
    if not folder:
        return df
    path = f"{folder.rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
