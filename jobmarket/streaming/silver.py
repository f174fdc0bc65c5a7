"""Keep the posting table continuously upserted from the response stream."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.enrich import enrich_postings
from jobmarket.operators.postings import postings_from_envelopes
from jobmarket.plans.silver import MOST_ADDITIONS, SILVER, fold_silver, without_withdrawn
from jobmarket.schemas import ORDER_COLUMN, SILVER_COLUMNS, SILVER_SCHEMA
from jobmarket.session import shuffle_partitions
from jobmarket.sources.responses import is_successful, parse_envelopes, quarantine_from_parsed
from jobmarket.sources.tables import TableStore, TableVersion
from jobmarket.streaming.responses import batch_tag

STREAM_QUARANTINE = "stream_quarantine"


def stored_with_order(store: TableStore, silver: str, version: TableVersion | None = None) -> DataFrame:
    """The stored table with its copy-order column (null for rows never fetched here)."""
    if version is None and not store.exists(silver):
        table = store.spark.createDataFrame([], SILVER_SCHEMA)
    else:
        table = store.table(silver).read(version)
    if ORDER_COLUMN in table.columns:
        return table
    order_type = "struct<batch_id:string,fetched_at:timestamp,response_id:bigint,position:int>"
    return table.withColumn(ORDER_COLUMN, F.lit(None).cast(order_type))


def upsert_micro_batch(store: TableStore, batch: DataFrame, tag: str, silver: str = SILVER) -> None:
    """Merge one micro-batch into the stored table, exactly once per tag; the table is created when missing.

    A fetched copy replaces the stored row only when its (batch_id,
    fetched_at, response_id, position) is greater than that of the copy
    merged before; rows never fetched here lose to any fetched copy.  So
    late-arriving older copies and logged copies change nothing.  A tag
    already committed (a replay after a restart) is skipped.  Only rows that win
    are written, as an addition to the table, which is folded now and then.
    """
    table = store.table(silver)
    if table.has_tag(tag):
        return
    ingested = datetime.now(timezone.utc)
    current = table.current()
    buckets = shuffle_partitions(batch.sparkSession)
    # The micro-batch is parsed once for both the merge and the quarantine.
    parsed = parse_envelopes(without_withdrawn(store, batch)).drop("body").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        source = postings_from_envelopes(parsed.where(is_successful(F.col("status"))), ORDER_COLUMN).repartition(buckets, "job_id")
        enriched = enrich_postings(source, ingested, keep=(ORDER_COLUMN,))
        known = stored_with_order(store, silver, current).select("job_id", F.col(ORDER_COLUMN).alias("merged"))
        newer = F.col("merged").isNull() | (F.col(ORDER_COLUMN) > F.col("merged"))
        winning = enriched.join(known, "job_id", "left").where(newer).select(*SILVER_COLUMNS, ORDER_COLUMN)
        quarantine_from_parsed(parsed).write.mode("overwrite").parquet(
            f"{store.root}/{STREAM_QUARANTINE}/{tag.replace(' ', '/')}"
        )
        if current is None:
            table.write(winning, tag=tag, buckets=("job_id", buckets))
        else:
            table.add(winning, "job_id", tag=tag, previous=current)
    finally:
        parsed.unpersist()
    fold_silver(store, silver, MOST_ADDITIONS)


def silver_view(store: TableStore, silver: str = SILVER) -> DataFrame:
    """The stored posting table's 20 columns."""
    return store.read(silver).select(*SILVER_COLUMNS)


def start_silver_stream(
    stream: DataFrame, store: TableStore, checkpoint: str, silver: str = SILVER, available_now: bool = True
):
    """Start the continuous upsert; progress is checkpointed in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: upsert_micro_batch(store, df, batch_tag(store.spark, checkpoint, bid), silver)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

