"""Extracted columns brought up to date, and batch runs between stream runs."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from jobmarket.operators.ranking import rank_all
from jobmarket.plans.gold import gold_source_versions
from jobmarket.plans.refresh import run_reenrichment
from jobmarket.plans.silver import SILVER, run_bronze_to_silver
from jobmarket.schemas import SOURCE_COLUMNS
from jobmarket.sources.tables import TableStore
from jobmarket.streaming.silver import upsert_micro_batch
from tests.helpers import envelope, job, response, responses_frame

RUN = datetime(2025, 2, 1, tzinfo=timezone.utc)


def test_stored_postings_are_extracted_anew(spark, scratch):
    store = TableStore(spark, scratch)
    run_bronze_to_silver(store, responses_frame(spark, [response(1, 0, envelope([job("a", "Python, 3+ years"), job("b", None)]))]), RUN)
    stale = store.read(SILVER).withColumns({"skills": F.array(F.lit("Old")), "extracted_min_years_experience": F.lit(40.0)})
    store.write(SILVER, stale)
    before = {r["job_id"]: r for r in stale.collect()}

    first = run_reenrichment(store)
    after = {r["job_id"]: r for r in store.read(SILVER).collect()}
    assert {k: (r["skills"], r["extracted_min_years_experience"]) for k, r in after.items()} == {"a": (["Python"], 3.0), "b": ([], None)}
    assert all(after[k][c] == before[k][c] for k in before for c in [*SOURCE_COLUMNS, "_ingested_at"])
    assert (first.metrics.modified, first.gold_refreshed) == (2, True)

    second = run_reenrichment(store)
    assert (second.metrics.modified, second.gold_refreshed) == (0, False)
    assert set(gold_source_versions(store).values()) == {3}


def test_older_copy_loses_after_a_batch_run(spark, scratch):
    store = TableStore(spark, scratch)
    newer = responses_frame(spark, [response(2, 1, envelope([job("a", "new")]))])
    older = responses_frame(spark, [response(1, 0, envelope([job("a", "old")]))])
    run_bronze_to_silver(store, newer, RUN)
    upsert_micro_batch(store, older, "late")
    assert [r["job_description"] for r in store.read(SILVER).collect()] == ["new"]


def test_ranks_over_many_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("n"), "id")
    ranked = rank_all(rows, [F.desc("n"), F.asc("id")], "rank").collect()
    expected = sorted(((r["n"], r["id"]) for r in ranked), key=lambda r: (-r[0], r[1]))
    assert [(r["n"], r["id"]) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
