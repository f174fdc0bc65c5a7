"""Bodies must be one JSON object, and fields follow the rules of their JSON type."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from jobmarket.operators.gold import location_salary_trend
from jobmarket.operators.postings import explode_jobs, flatten_elements
from jobmarket.plans.refresh import run_refresh
from jobmarket.plans.silver import SILVER
from jobmarket.sources.responses import parse_envelopes, quarantine_records
from jobmarket.sources.tables import TableStore

TIME = datetime(2025, 1, 2, tzinfo=timezone.utc)
SCHEMA = "response_id long, batch_id string, search_query string, page int, fetched_at timestamp, received_at timestamp, status int, body string"


def frame(spark, bodies):
    return spark.createDataFrame([(i, "b", "q", 1, TIME, TIME, 200, b) for i, b in enumerate(bodies)], SCHEMA)


def test_only_one_complete_object_is_parsed(spark):
    jobs = '{"data":{"jobs":[{"job_id":"a"}]}}'
    good = [jobs, f" {jobs}\n", "{}", '{"data":1}', '{"data":{"jobs":{"a":1}}}', '{"data":{"jobs":[1,{"job_id":"b"}]}}']
    bad = [jobs + " trailing", jobs + jobs, jobs + "," + jobs, "{'data':1}", '{"data":NaN}', jobs[:-1], "null", "", "[]", f"[{jobs}]", "1", None]
    rows = parse_envelopes(frame(spark, good + bad)).orderBy("response_id").collect()
    assert [r["parsed"] for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [r["job_count"] for r in rows[: len(good)]] == [1, 1, None, None, None, 2]
    reasons = {(r["response_id"], r["reason"]) for r in quarantine_records(frame(spark, good)).collect()}
    assert reasons == {(2, "no_jobs"), (3, "no_jobs"), (5, "null_job_id")}  # jobs of another type are not missing


def test_numbers_strings_and_booleans(spark):
    salaries = [("95000.5", 95000.5), ("9.5e4", 95000.0), ('"95000.5"', 95000.5), ('"+7"', 7.0), ('"9.5e4"', None), ('"95000\\n"', None), ('"95,000"', None), ("true", None), ("null", None)]
    times = [("1735689600", 1735689600), ("1735689600.0", 1735689600), ("1.7356896e9", 1735689600), ("-86400", -86400), ('"1735689600"', 1735689600), ('"1735689600.0"', None), ("1e300", None)]
    flags = [("true", True), ("false", False), ('"\\ttrue\\n"', True), ('"NO"', False), ("1", None), ('"2"', None), ("null", None)]
    jobs = [f'{{"job_min_salary":{x}}}' for x, _ in salaries] + [f'{{"job_posted_at_timestamp":{x}}}' for x, _ in times] + [f'{{"job_is_remote":{x}}}' for x, _ in flags]
    body = '{"data":{"jobs":[' + ",".join(jobs) + "]}}"
    rows = flatten_elements(explode_jobs(parse_envelopes(frame(spark, [body])))).withColumn("s", F.unix_seconds("posted_at")).orderBy("position").collect()
    a, b = len(salaries), len(salaries) + len(times)
    assert [r["min_salary"] for r in rows[:a]] == [v for _, v in salaries]
    assert [r["s"] for r in rows[a:b]] == [v for _, v in times]
    assert [r["is_remote"] for r in rows[b:]] == [v for _, v in flags]


def test_absurd_salaries_leave_other_groups_alone(spark):
    rows = [("CA", "A", 10.0, 20.0), ("CA", "A", 11.01, 21.0), ("CA", "B", float("nan"), 5.0), ("CA", "C", 1e20, 3e20), ("CA", "C", 1.0, 1.0)]
    silver = spark.createDataFrame([(*r, "YEAR") for r in rows], "state string, city string, min_salary double, max_salary double, salary_period string")
    got = {r["city"]: tuple(r)[2:] for r in location_salary_trend(silver).collect()}
    assert got["A"] == (2, 10.51, 20.5)
    assert got["B"][0] == 1 and got["B"][1] != got["B"][1] and got["B"][2] == 5.0
    assert got["C"] == (2, pytest.approx(5e19), pytest.approx(1.5e20))


def test_gold_follows_a_run_that_stopped_behind_the_silver_commit(spark, scratch, monkeypatch):
    from jobmarket.plans import silver

    body = lambda *ids: json.dumps({"data": {"jobs": [{"job_id": i, "job_description": "python"} for i in ids]}})
    store = TableStore(spark, scratch)
    run_refresh(store, frame(spark, [body("a")]))

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(silver, "quarantine_from_parsed", stop)  # the first step behind the commit
    with pytest.raises(KeyboardInterrupt):
        run_refresh(store, frame(spark, [body("a", "b")]))
    monkeypatch.undo()
    assert store.read(SILVER).count() == 2
    assert run_refresh(store, frame(spark, [body("a", "b")])).gold_refreshed
    assert [tuple(r) for r in store.read("skill_demand").where("skill = 'Python'").collect()] == [("Python", 2)]
