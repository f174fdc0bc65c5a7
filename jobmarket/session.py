"""Where jobs write their intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_work_dir(spark: SparkSession) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Only a session running in
    local mode, where no other machine needs to read it, may lack the setting;
    it then gets a new folder in the local temporary directory.
    """
    base = spark.conf.get(CHECKPOINT_SETTING, None)
    if not base:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="jobmarket-")
    return f"{base.rstrip('/')}/jobmarket-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so it is computed once and outlives its executors."""
    path = shared_work_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, or the default parallelism when it is not a number."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except ValueError:
        return max(1, spark.sparkContext.defaultParallelism)
