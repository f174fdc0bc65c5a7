"""Take a bad fetch batch back out of the stored postings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.enrich import enrich_postings
from jobmarket.operators.merge import MergeMetrics
from jobmarket.operators.postings import dedupe_postings, explode_jobs, flatten_elements
from jobmarket.plans.gold import run_silver_to_gold
from jobmarket.plans.refresh import gold_is_old
from jobmarket.plans.silver import SILVER, WITHDRAWN, append_to_run_log, without_withdrawn, withdrawn_batches
from jobmarket.schemas import ORDER_COLUMN, SILVER_COLUMNS, SOURCE_COLUMNS
from jobmarket.session import shuffle_partitions, written
from jobmarket.sources.responses import parse_envelopes, successful
from jobmarket.sources.tables import TableStore


def withdraw_batch(
    store: TableStore, responses: DataFrame, batch_id: str, first_rows: DataFrame, run_ts: datetime | None = None, silver: str = SILVER
) -> DataFrame:
    """Undo a fetch batch: its postings get back what it had replaced, or go.

    A posting whose stored copy came from ``batch_id`` gets its latest copy from
    the other batches of ``responses``, else its row of ``first_rows`` (the
    table as it was before the first batch), else it is removed.  Postings that
    a later batch replaced stay as they are.

    The batch is first put on the list of those that silver runs leave out, then
    the table switches to its complete new version, then gold is rebuilt.  A run
    that stops in between is made good by running it again.

    Returns a row per posting that the batch had set: job_id, ``outcome``
    ("restored" or "removed"), ``restored_from`` (the batch of the copy that is
    current again, null for a first row) and the 15 source columns.
    """
    spark = store.spark
    if batch_id not in withdrawn_batches(store):
        withdrawn, row = store.table(WITHDRAWN), spark.createDataFrame([(batch_id,)], "batch_id string")
        withdrawn.add(row, "batch_id") if withdrawn.exists() else withdrawn.write(row)
    table = store.table(silver)
    current = table.current()
    stored = table.read(current)
    from_batch = F.col(f"{ORDER_COLUMN}.batch_id") == batch_id if ORDER_COLUMN in stored.columns else F.lit(False)
    affected = written(stored.where(from_batch).select("job_id"))

    elements = flatten_elements(explode_jobs(parse_envelopes(successful(without_withdrawn(store, responses)))))
    copies = dedupe_postings(elements.join(affected, "job_id", "left_semi"), ORDER_COLUMN)
    fetched = enrich_postings(copies, run_ts, keep=(ORDER_COLUMN,))
    first = first_rows.select(*SILVER_COLUMNS).join(affected, "job_id", "left_semi").join(copies.select("job_id"), "job_id", "left_anti")
    back = written(fetched.unionByName(first, allowMissingColumns=True))
    outcome = affected.join(back.withColumn("found", F.lit(True)), "job_id", "left").select(
        "job_id", F.when(F.col("found"), "restored").otherwise("removed").alias("outcome"), F.col(f"{ORDER_COLUMN}.batch_id").alias("restored_from"), *SOURCE_COLUMNS
    )
    if count := affected.count():
        kept = stored.join(affected, "job_id", "left_anti")
        buckets = current.num_buckets or shuffle_partitions(spark)
        metrics = MergeMetrics(0, count, count)
        table.write(
            kept.unionByName(back), before_commit=lambda _path: append_to_run_log(store, current.version + 1, metrics), previous=current, buckets=("job_id", buckets)
        )
    if gold_is_old(store):
        run_silver_to_gold(store, silver)
    return outcome
