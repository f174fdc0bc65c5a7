"""The two-batch scenario: silver, gold, merge metrics, replay, gating and restart."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from jobmarket.operators.gold import gold_tables
from jobmarket.operators.insights import market_kpis
from jobmarket.plans.gold import run_silver_to_gold
from jobmarket.plans.refresh import run_refresh
from jobmarket.plans.silver import SILVER, fold_silver, run_bronze_to_silver
from jobmarket.sources.tables import TableStore, VersionedTable
from tests.helpers import envelope, job, response, responses_frame

T1 = datetime(2025, 2, 1, tzinfo=timezone.utc)
T2 = datetime(2025, 2, 2, tzinfo=timezone.utc)
T3 = datetime(2025, 2, 3, tzinfo=timezone.utc)

A = job("a", "Python and SQL. 3-5 years of experience. Bachelor's degree.", "Texas", "Austin", 100000, 120000, "YEAR")
B = job("b", "Python, Kafka. 8+ years. MBA.", "Texas", "Austin", 50, 60, "hour")
C1 = job("c", "Entry-level SQL role.")
NULL_ID = job(None, "Scala.", "Texas", "Austin", 1, 2, "YEAR")
C2 = job("c", "Entry-level SQL role.", "Colorado", "Denver", 8000, 10000, "MONTH")
D = job("d", "Python.", "Colorado", "Denver", 90000, None, "YEAR")


@pytest.fixture
def batches(spark):
    b1 = [response(1, 0, envelope([A, B, C1, NULL_ID]))]
    b2 = b1 + [response(2, 1, envelope([B, C2, D]))]
    return responses_frame(spark, b1), responses_frame(spark, b2)


def silver_rows(store):
    return {
        r["job_id"]: (r["skills"], r["extracted_min_years_experience"], r["extracted_education_level"])
        for r in store.read(SILVER).collect()
    }


def test_two_batches_then_replay(spark, scratch, batches):
    first, both = batches
    store = TableStore(spark, scratch)
    m1 = run_bronze_to_silver(store, first, T1).metrics
    assert (m1.inserted, m1.updated, m1.rows_changed, m1.modified) == (3, 0, 3, 0)
    m2 = run_bronze_to_silver(store, both, T2).metrics
    assert (m2.inserted, m2.updated, m2.rows_changed, m2.modified) == (1, 3, 4, 1)
    assert silver_rows(store) == {
        "a": (["Python", "SQL"], 3.0, "Bachelor's Degree"),
        "b": (["Python", "Kafka"], 8.0, "Master's Degree"),
        "c": (["SQL"], 0.0, None),
        "d": (["Python"], None, None),
    }
    silver = store.read(SILVER)
    g = gold_tables(silver)
    assert {r["skill"]: r["posting_count"] for r in g["skill_demand"].collect()} == {"Python": 3, "SQL": 2, "Kafka": 1}
    assert {r["experience_range"]: r["count"] for r in g["experience_requirements"].collect()} == {
        "0-2": 1, "3-5": 1, "5-8": 1, "Not Found": 1,
    }
    assert {tuple(r) for r in g["location_salary_trend"].collect()} == {
        ("Texas", "Austin", 2, 102000.0, 122400.0),
        ("Colorado", "Denver", 1, 96000.0, 120000.0),
    }
    assert tuple(market_kpis(g["skill_demand"], g["location_salary_trend"]).first()) == (3, "Python", 2)
    m3 = run_bronze_to_silver(store, both, T3).metrics
    assert (m3.inserted, m3.updated, m3.rows_changed, m3.modified) == (0, 4, 4, 0)
    assert not m3.silver_rows_changed and m3.rows_changed_flag
    ingested = {r[0] for r in store.read(SILVER).select("_ingested_at").distinct().collect()}
    assert len(ingested) == 1 and next(iter(ingested)).timestamp() == T3.timestamp()


def test_refresh_gates_gold(spark, scratch, batches):
    first, both = batches
    store = TableStore(spark, scratch)
    assert run_refresh(store, first, T1).gold_refreshed
    assert run_refresh(store, both, T2).gold_refreshed
    before = store.table("skill_demand").current().version
    replay = run_refresh(store, both, T3)
    assert not replay.gold_refreshed and store.table("skill_demand").current().version == before
    assert run_refresh(store, both, T3, gate_on_rows_changed=True).gold_refreshed


class Stop(RuntimeError):
    pass


def test_restart_after_stop(spark, scratch, batches):
    first, both = batches
    store = TableStore(spark, scratch)
    run_bronze_to_silver(store, first, T1)
    before = sorted(tuple(r) for r in store.read(SILVER).collect())

    def stop(path):
        assert spark.read.parquet(path).count() == 4
        assert sorted(tuple(r) for r in store.read(SILVER).collect()) == before
        raise Stop()

    with pytest.raises(Stop):
        run_bronze_to_silver(store, both, T2, before_commit=stop)
    assert sorted(tuple(r) for r in store.read(SILVER).collect()) == before
    run_bronze_to_silver(store, both, T2)
    other = TableStore(spark, scratch + "-clean")
    run_bronze_to_silver(other, first, T1)
    run_bronze_to_silver(other, both, T2)
    assert sorted(tuple(r) for r in store.read(SILVER).collect()) == sorted(
        tuple(r) for r in other.read(SILVER).collect()
    )
    assert store.read(SILVER).groupBy("job_id").count().where(F.col("count") > 1).count() == 0


def test_refresh_limited_to_chosen_batches(spark, scratch, batches):
    _, both = batches
    store = TableStore(spark, scratch)
    first_batch = both.select(F.min("batch_id")).first()[0]
    result = run_refresh(store, both, T1, batch_ids=[first_batch])
    assert (result.metrics.inserted, result.metrics.updated) == (3, 0) and result.gold_refreshed
    assert sorted(r["job_id"] for r in store.read(SILVER).collect()) == ["a", "b", "c"]


def test_silver_from_landed_bronze_equals_silver_from_raw(spark, scratch, batches):
    import os

    from jobmarket.sources.responses import land_responses

    _, both = batches
    landed = land_responses(both, os.path.join(scratch, "bronze")).landed
    from_raw = TableStore(spark, os.path.join(scratch, "raw"))
    from_bronze = TableStore(spark, os.path.join(scratch, "landed"))
    run_bronze_to_silver(from_raw, both, T1)
    run_bronze_to_silver(from_bronze, landed, T1)
    assert sorted(map(tuple, from_raw.read(SILVER).collect())) == sorted(map(tuple, from_bronze.read(SILVER).collect()))


def test_a_run_writes_only_its_own_rows(spark, scratch, batches):
    """Three runs of one row each leave the first version's files alone; readers see each posting once, folded or not."""
    store = TableStore(spark, scratch)
    run_bronze_to_silver(store, batches[0], T1)
    table = store.table(SILVER)
    for k, state in enumerate(("Ohio", "Utah", None)):
        changed = responses_frame(spark, [response(10 + k, 5 + k, envelope([job("b", "Scala", state)]))])
        run = run_bronze_to_silver(store, changed, T2)
        assert (run.metrics.inserted, run.metrics.updated, run.metrics.modified) == (0, 1, 1)
        assert spark.read.parquet(run.version.path).count() == 1
        rows = {r["job_id"]: r["state"] for r in store.read(SILVER).collect()}
        assert rows == {"a": "Texas", "b": state, "c": None} and store.read(SILVER).count() == 3
    assert len(table.additions(table.current())[1]) == 3
    assert {r["job_id"]: r["state"] for r in table.read(run.version).collect()} == rows
    before = sorted(map(str, store.read(SILVER).collect()))
    assert fold_silver(store, after=4).path == run.version.path
    assert fold_silver(store).added_by is None
    assert sorted(map(str, store.read(SILVER).collect())) == before


def test_gold_tables_switch_together(spark, scratch, batches, monkeypatch):
    store = TableStore(spark, scratch)
    run_refresh(store, batches[0], T1)
    names = list(gold_tables(store.read(SILVER)))
    before = {n: store.table(n).current() for n in names}
    run_bronze_to_silver(store, batches[1], T2)
    write, done = VersionedTable._write_files, []

    def stop_at_the_last(self, *args):
        if len(done) == 2:
            raise Stop()
        done.append(self.name)
        return write(self, *args)

    monkeypatch.setattr(VersionedTable, "_write_files", stop_at_the_last)
    with pytest.raises(Stop):
        run_silver_to_gold(store)
    assert {n: store.table(n).current() for n in names} == before
    monkeypatch.undo()
    run_silver_to_gold(store)
    assert {store.table(n).current().tag for n in names} == {"silver=v2"}
