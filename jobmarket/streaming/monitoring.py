"""Running counts over the response stream, correct for copies and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobmarket.functions.dates import utc_date
from jobmarket.sources.responses import parse_envelopes, successful


def response_status_counts(stream: DataFrame) -> DataFrame:
    """Responses per (batch_id, status), each response_id counted once however late it arrives.

    The ids seen are kept as state for good, so a production stream should keep
    its state on disk (the RocksDB state store).
    """
    return stream.dropDuplicates(["response_id"]).groupBy("batch_id", "status").agg(F.count(F.lit(1)).alias("responses"))


def daily_posting_counts(stream: DataFrame) -> DataFrame:
    """Per UTC fetch date: distinct successful responses and distinct job_ids in them.

    Every response contributes one response key and one key per job element;
    a single stateful deduplication on (fetch_date, kind, key) feeds the
    count, and because the state is keyed by fetch date, a row arriving days
    late still updates its own date.
    """
    parsed = parse_envelopes(successful(stream))
    response_key = F.array(F.struct(F.lit("r").alias("kind"), F.col("response_id").cast("string").alias("key")))
    job_keys = F.transform(
        F.coalesce(F.col("jobs"), F.array()), lambda j: F.struct(F.lit("j").alias("kind"), j.getField("job_id").alias("key"))
    )
    keys = parsed.select(
        utc_date(F.col("fetched_at")).alias("fetch_date"), F.explode(F.concat(response_key, job_keys)).alias("k")
    ).select("fetch_date", "k.kind", "k.key").where(F.col("key").isNotNull())
    return (
        keys.dropDuplicates(["fetch_date", "kind", "key"])
        .groupBy("fetch_date")
        .agg(
            F.count_if(F.col("kind") == "r").alias("responses"),
            F.count_if(F.col("kind") == "j").alias("distinct_jobs"),
        )
    )


FIRST_SEEN_SCHEMA = "job_id string, first_received_at timestamp, first_batch string"


def first_seen_postings(responses: DataFrame, known: DataFrame) -> DataFrame:
    """Each job_id in a parsed element that ``known`` lacks, with the response that carried it first.

    The smallest (received_at, response_id) is first.
    """
    parsed = parse_envelopes(successful(responses))
    elements = parsed.select("received_at", "response_id", "batch_id", F.explode_outer("jobs.job_id").alias("job_id"))
    first = F.min_by(F.struct("received_at", "batch_id"), F.struct("received_at", "response_id")).alias("first")
    firsts = elements.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(first)
    return firsts.join(known.select("job_id"), "job_id", "left_anti").select(
        "job_id", F.col("first.received_at").alias("first_received_at"), F.col("first.batch_id").alias("first_batch")
    )


def start_first_seen_stream(
    stream: DataFrame, stored: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each posting that is neither in ``stored`` nor in the Parquet files of ``path`` to those files.

    The files are the memory of what was emitted, so a micro-batch that runs
    again after a stop appends only what its first run didn't.
    """

    def emit(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        # An empty append creates the folder on first use, so reading never fails.
        spark.createDataFrame([], FIRST_SEEN_SCHEMA).write.mode("append").parquet(path)
        emitted = spark.read.schema(FIRST_SEEN_SCHEMA).parquet(path)
        first_seen_postings(batch, stored.select("job_id").unionByName(emitted.select("job_id"))).write.mode("append").parquet(path)

    writer = stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
