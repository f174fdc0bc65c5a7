"""Gold merged by its changes against gold rebuilt, and batches taken back against runs without them."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from jobmarket import reports
from jobmarket.operators.gold import GOLD_TABLES, gold_tables
from jobmarket.plans.gold import run_silver_to_gold
from jobmarket.plans.gold_changes import merge_gold_changes
from jobmarket.plans.silver import SILVER, fold_silver, run_bronze_to_silver
from jobmarket.plans.withdrawal import withdraw_batch
from jobmarket.schemas import SILVER_COLUMNS
from jobmarket.sources.tables import TableStore
from tests.helpers import envelope, job, response, responses_frame

AT = datetime(2025, 2, 1, tzinfo=timezone.utc)
CONTENT = [c for c in SILVER_COLUMNS if c != "_ingested_at"]


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def assert_gold_is_current(store):
    for name, df in gold_tables(store.read(SILVER)).items():
        assert rows(store.read(name)) == rows(df.select(store.read(name).columns))


def test_merged_gold_equals_rebuilt_gold(spark, scratch):
    """Made-up runs: first load, moved places and skills, a changed title only, a repeated run, and changes around a fold."""
    store = TableStore(spark, scratch)
    a, b = job("a", "Python. 3+ years", "Texas", "Austin", 10, 20, "YEAR"), job("b", "SQL", "Texas", "Austin", 30, 40, "YEAR")
    runs = [[a, b], [job("a", "Kafka", "Ohio", None, 10, 20, "YEAR"), job("c", "", "Utah", "Provo", 5, 5, "YEAR")], [b | {"job_title": "New"}], [b | {"job_title": "New"}], [a], [b]]
    moved = []
    for k, jobs in enumerate(runs):
        run_bronze_to_silver(store, responses_frame(spark, [response(k, k, envelope(jobs))]), AT)
        if k == 4:
            fold_silver(store)
        before = store.table(GOLD_TABLES[0]).current()
        moved.append({tuple(r) for r in merge_gold_changes(store).collect()})
        assert_gold_is_current(store)
        assert (store.table(GOLD_TABLES[0]).current() == before) == (k in (3,))
    assert ("skill_demand", "Python", None, None, 1, None, None, None, None) in moved[0] and len(moved[0]) == 5
    assert moved[1] == {
        ("skill_demand", "Python", None, 1, None, None, None, None, None), ("skill_demand", "Kafka", None, None, 1, None, None, None, None),
        ("experience_requirements", "3-5", None, 1, None, None, None, None, None), ("experience_requirements", "Not Found", None, 1, 3, None, None, None, None),
        ("location_salary_trend", "Texas", "Austin", 2, 1, 20.0, 30.0, 30.0, 40.0), ("location_salary_trend", "Utah", "Provo", None, 1, None, 5.0, None, 5.0),
    }
    assert moved[2] == moved[3] == moved[5] == set() and len(moved[4]) == 5


def test_merging_the_whole_log(spark, odd):
    store = reports.seeded_store(spark, odd)
    run_silver_to_gold(store)
    log = reports.responses_table(spark, odd)
    run_bronze_to_silver(store, log, AT)
    assert not merge_gold_changes(store).isEmpty()
    assert_gold_is_current(store)
    run_bronze_to_silver(store, log, AT)
    assert merge_gold_changes(store).isEmpty()


def test_withdrawn_batch_leaves_no_trace(spark, odd):
    log, first = reports.responses_table(spark, odd), reports.postings_table(spark, odd)
    batch = log.groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id").first()[0]
    store, other = reports.seeded_store(spark, odd), reports.seeded_store(spark, odd)
    run_bronze_to_silver(store, log, AT)
    from_batch = {r[0] for r in store.read(SILVER).where(F.col("_copy_order.batch_id") == batch).collect()}
    run_bronze_to_silver(other, log.where(F.col("batch_id") != batch), AT)
    outcome = withdraw_batch(store, log, batch, first, AT).collect()
    expected = rows(other.read(SILVER).select(CONTENT))
    assert rows(store.read(SILVER).select(CONTENT)) == expected
    assert_gold_is_current(store)
    assert {r["job_id"] for r in outcome} == from_batch and len(outcome) == len(from_batch)
    now = {r["job_id"]: r for r in store.read(SILVER).collect()}
    for r in outcome:
        assert (r["outcome"] == "removed") == (r["job_id"] not in now)
        assert r["job_title"] == (now[r["job_id"]]["job_title"] if r["job_id"] in now else None)
    run_bronze_to_silver(store, log, AT)
    assert rows(store.read(SILVER).select(CONTENT)) == expected
    assert withdraw_batch(store, log, batch, first, AT).isEmpty()


def test_outcomes_of_a_withdrawal(spark, scratch):
    """Made-up postings: one only in the bad batch, one fetched before, one fetched again later."""
    store = TableStore(spark, scratch)
    days = [[job("old", "Python", title="Right")], [job("old", "x", title="Wrong"), job("new", "x"), job("later", "x")], [job("later", "SQL")]]
    log = responses_frame(spark, [response(k, k, envelope(jobs)) for k, jobs in enumerate(days)])
    run_bronze_to_silver(store, log, AT)
    bad, good = "20250102T0600Z", "20250101T0600Z"
    found = withdraw_batch(store, log, bad, store.read(SILVER).limit(0), AT).select("job_id", "outcome", "restored_from", "job_title").collect()
    assert {tuple(r) for r in found} == {("old", "restored", good, "Right"), ("new", "removed", None, None)}
    assert {r["job_id"]: r["skills"] for r in store.read(SILVER).collect()} == {"old": ["Python"], "later": ["SQL"]}
