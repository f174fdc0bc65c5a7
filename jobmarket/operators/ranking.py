"""Ranks over the first rows or over all rows of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.session import written


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with 1-based ranks.

    ``limit`` after ``orderBy`` becomes a per-partition top-n followed by one
    merge of n rows per partition, so only the kept rows are ranked.
    """
    kept = df.orderBy(*order).limit(n)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """1-based gap-free ranks over every row.

    The rows are dealt out by range of ``order`` and ranked within their range;
    the number of rows in the ranges before is then added.  Only these counts,
    one per range, meet in one task.  The ranges are written first, because
    a second evaluation could cut them elsewhere.
    """
    ranges = written(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
    offsets = counts.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranges.withColumn("_place", place).join(F.broadcast(offsets), "_range")
    return ranked.select(*df.columns, (F.col("_before") + F.col("_place")).cast("int").alias(rank_col))
