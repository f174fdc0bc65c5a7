"""Keyed upsert of postings and the counts of what it changed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.schemas import SILVER_COLUMNS

KEY = "job_id"
COMPARED_COLUMNS = [c for c in SILVER_COLUMNS if c not in (KEY, "_ingested_at")]


@dataclass(frozen=True)
class MergeMetrics:
    """Counts of one upsert: new keys, matched keys and matched keys whose content changed."""

    inserted: int
    updated: int
    modified: int

    @property
    def rows_changed(self) -> int:
        return self.inserted + self.updated

    @property
    def silver_rows_changed(self) -> bool:
        """Whether the run changed any stored content: gates the gold refresh."""
        return self.inserted + self.modified > 0

    @property
    def rows_changed_flag(self) -> bool:
        """The unconditional flag: true whenever any row was inserted or updated."""
        return self.rows_changed > 0


def rows_differ(new: str, old: str, columns: list[str] = COMPARED_COLUMNS) -> Column:
    """True when any column differs; null equals null, arrays compare element-wise."""
    return reduce(
        lambda a, b: a | b,
        [~F.col(f"{new}.{c}").eqNullSafe(F.col(f"{old}.{c}")) for c in columns],
    )


def merge_plan(target: DataFrame | None, source: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Full outer join of stored and new rows on job_id.

    Returns the merged 20 columns, the ``keep`` columns and ``_change``:
    'inserted', 'modified', 'unmodified' (updated with equal content) or 'kept'
    (stored only).  One shuffle of each side computes both the new table and
    the metrics.  A ``keep`` column that the stored table lacks is null there.
    """
    columns = [*SILVER_COLUMNS, *keep]
    new = source.select(*columns)
    if target is None:
        return new.withColumn("_change", F.lit("inserted"))
    missing = {c: F.lit(None).cast(source.schema[c].dataType) for c in keep if c not in target.columns}
    old = target.withColumns(missing).select(*columns) if missing else target.select(*columns)
    joined = old.alias("o").join(new.alias("n"), F.col(f"o.{KEY}") == F.col(f"n.{KEY}"), "full_outer")
    has_new = F.col(f"n.{KEY}").isNotNull()
    has_old = F.col(f"o.{KEY}").isNotNull()
    change = (
        F.when(~has_old, F.lit("inserted"))
        .when(~has_new, F.lit("kept"))
        .when(rows_differ("n", "o"), F.lit("modified"))
        .otherwise(F.lit("unmodified"))
    )
    merged = [F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in columns]
    return joined.select(*merged, change.alias("_change"))


def count_changes(target: DataFrame | None, source: DataFrame) -> MergeMetrics:
    """What merging ``source``, which holds each job_id once, changes in ``target``.

    Only stored rows with a new one are looked at.
    """
    if target is None:
        return MergeMetrics(source.count(), 0, 0)
    matched = target.select(*SILVER_COLUMNS).join(source.select(KEY), KEY, "left_semi")
    joined = source.alias("n").join(matched.alias("o"), F.col(f"n.{KEY}") == F.col(f"o.{KEY}"), "left")
    known = F.col(f"o.{KEY}").isNotNull()
    counts = joined.agg(F.count_if(~known), F.count_if(known), F.count_if(known & rows_differ("n", "o"))).first()
    return MergeMetrics(*map(int, counts))


def upsert(target: DataFrame | None, source: DataFrame) -> DataFrame:
    """Stored rows whose key is not in ``source`` unchanged, plus every source row.

    ``source`` must hold each job_id once.  A source row replaces the stored
    row in every column, nulls included; nothing is deleted.
    """
    return merge_plan(target, source).drop("_change")


def metrics_columns() -> list[Column]:
    """Aggregates over ``merge_plan`` output giving the merge metrics."""
    ch = F.col("_change")
    return [
        F.count_if(ch == "inserted").alias("inserted"),
        F.count_if(ch.isin("modified", "unmodified")).alias("updated"),
        F.count_if(ch == "modified").alias("modified"),
    ]


def metrics_frame(plan: DataFrame) -> DataFrame:
    """One row: inserted, updated, rows_changed, modified."""
    m = plan.agg(*metrics_columns())
    return m.select(
        "inserted", "updated", (F.col("inserted") + F.col("updated")).alias("rows_changed"), "modified"
    )


def metrics_row_frame(spark, metrics: MergeMetrics) -> DataFrame:
    """The metrics as one row: inserted, updated, rows_changed, modified."""
    return spark.createDataFrame(
        [(metrics.inserted, metrics.updated, metrics.rows_changed, metrics.modified)],
        "inserted bigint, updated bigint, rows_changed bigint, modified bigint",
    )


def change_flags_frame(spark, metrics: MergeMetrics) -> DataFrame:
    """The flags for the gold task as one row."""
    return spark.createDataFrame(
        [(metrics.silver_rows_changed, metrics.rows_changed_flag)],
        "silver_rows_changed boolean, rows_changed_flag boolean",
    )
