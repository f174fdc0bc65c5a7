"""Streaming sources and run helpers."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmarket.schemas import RESPONSE_SCHEMA
from jobmarket.sources.tables import TableStore


def read_response_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw responses arriving as Parquet files in ``path``, oldest file first."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def batch_tag(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Names one micro-batch of one stream, by the id that Spark keeps with the stream's checkpoint."""
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"stream={stream} batch={batch_id}"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with an availableNow trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def start_table_sink(
    result: DataFrame, store: TableStore, name: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``name`` in ``store`` equal to a streaming aggregate (complete mode).

    Each micro-batch's full result becomes a new table version tagged with the
    stream and batch; a replayed batch that was already committed is skipped.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        table = store.table(name)
        tag = batch_tag(store.spark, checkpoint, batch_id)
        if not table.has_tag(tag):
            table.write(df, tag=tag)

    writer = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
