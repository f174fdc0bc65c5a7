"""Streams keep every response: out of order, from a second stream, and into an empty store."""

import json
from datetime import datetime, timedelta, timezone

from jobmarket.plans.silver import SILVER
from jobmarket.sources.tables import TableStore
from jobmarket.streaming.monitoring import response_status_counts, start_first_seen_stream
from jobmarket.streaming.responses import read_response_stream, run_until_caught_up, start_table_sink
from jobmarket.streaming.silver import start_silver_stream

START = datetime(2025, 1, 2, tzinfo=timezone.utc)
SCHEMA = "response_id long, batch_id string, search_query string, page int, fetched_at timestamp, received_at timestamp, status int, body string"


def arrive(spark, folder, response_id, hours, job="a", title="t"):
    body = json.dumps({"data": {"jobs": [{"job_id": job, "job_title": title}]}})
    at = START + timedelta(hours=hours)
    spark.createDataFrame([(response_id, "b", "q", 1, at, at, 200, body)], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_responses_are_counted(spark, scratch):
    store, log = TableStore(spark, f"{scratch}/store"), f"{scratch}/log"
    for response_id, hours in [(1, 50), (2, 49), (3, 1), (1, 50), (4, 0)]:
        arrive(spark, log, response_id, hours)
        stream = read_response_stream(spark, log)
        run_until_caught_up(start_table_sink(response_status_counts(stream), store, "counts", f"{scratch}/counts"))
    assert [r["responses"] for r in store.read("counts").collect()] == [4]


def test_second_stream_and_missing_table(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for k, job in enumerate(["a", "b"]):
        arrive(spark, f"{scratch}/log{k}", k, k, job)
        run_until_caught_up(start_silver_stream(read_response_stream(spark, f"{scratch}/log{k}"), store, f"{scratch}/checkpoint{k}"))
    assert sorted(r["job_id"] for r in store.read(SILVER).collect()) == ["a", "b"]


def test_postings_are_emitted_once(spark, scratch):
    """The second checkpoint reads all responses again, as a stream does that stopped before it noted its progress."""
    log, out = f"{scratch}/log", f"{scratch}/first"
    stored = spark.createDataFrame([("known",)], "job_id string")
    for response_id, hours, job in [(3, 2, "a"), (2, 2, "a"), (4, 1, "known"), (5, 3, None)]:
        arrive(spark, log, response_id, hours, job)
    for checkpoint in ("x", "x", "y"):
        run_until_caught_up(start_first_seen_stream(read_response_stream(spark, log), stored, out, f"{scratch}/{checkpoint}"))
        arrive(spark, log, 6, 4, "b")
    rows = spark.read.parquet(out).orderBy("job_id").collect()
    assert [(r["job_id"], r["first_received_at"].astimezone(timezone.utc)) for r in rows] == [
        ("a", START + timedelta(hours=2)),
        ("b", START + timedelta(hours=4)),
    ]
