"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobmarket.session import shared_work_dir


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What builds on the result starts from the files, so it is computed once
    and survives the loss of any executor.
    """
    path = shared_work_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
