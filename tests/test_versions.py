"""Posting versions and skill demand over time against literal batch-by-batch loops, and mined skills."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobmarket import reports
from jobmarket.operators.suggestions import suggest_skills
from jobmarket.operators.versions import posting_history, skill_demand_history
from jobmarket.schemas import SILVER_SCHEMA, SOURCE_COLUMNS
from tests.helpers import envelope, job, response, responses_frame


@pytest.fixture(scope="module")
def log(spark):
    """A made-up log: edits, a return to earlier content, copies, and batches without usable postings."""
    days = [
        [job("a", "Python and SQL"), job("s", "Kafka", "Ohio")], [job("a", "Python and SQL")], [], [job("a", "SQL only"), job("b", None), job(None, "Java")],
        [job("a", "Python and SQL"), job("s", "Kafka", "Ohio"), job("s", "Python", "Ohio")], [job("b", "", lo=1), job("s", "Kafka", "Ohio")],
    ]
    rows = [response(k, k, envelope(jobs)) for k, jobs in enumerate(days, 1)]
    return responses_frame(spark, [*rows, rows[0], response(9, 8, "oops", status=500), response(10, 9, "no json")])


@pytest.fixture(scope="module")
def stored(spark):
    rows = [{"job_id": "s", "job_description": "Kafka", "skills": ["Old", "Kafka"]}, {"job_id": "t", "job_description": "Go", "skills": ["Old", None]}]
    return spark.createDataFrame([tuple(r.get(c) for c in SILVER_SCHEMA.names) for r in rows], SILVER_SCHEMA)


def test_history_equals_a_loop_over_batches(spark, log, stored):
    from jobmarket.operators.postings import dedupe_postings, flatten_postings

    state = {r["job_id"]: [(None, tuple(r[c] for c in SOURCE_COLUMNS))] for r in stored.collect()}
    for batch in sorted(r[0] for r in log.select("batch_id").distinct().collect()):
        for r in dedupe_postings(flatten_postings(log.where(F.col("batch_id") == batch))).collect():
            content, known = tuple(r[c] for c in SOURCE_COLUMNS), state.setdefault(r["job_id"], [])
            if not known or known[-1][1] != content:
                known.append((batch, content))
    expected = {
        (k, n, start, known[n][0] if n < len(known) else None, *content) for k, known in state.items() for n, (start, content) in enumerate(known, 1)
    }
    found = posting_history(log, stored).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert max(r["version"] for r in found if r["job_id"] == "a") == 3


def test_demand_history_equals_a_loop_over_batches(spark, log, stored):
    from jobmarket.operators.enrich import enrich_postings
    from jobmarket.operators.postings import dedupe_postings, flatten_postings

    state, expected = {r["job_id"]: r["skills"] for r in stored.collect()}, set()
    for batch in sorted(r[0] for r in log.select("batch_id").distinct().collect()):
        new = enrich_postings(dedupe_postings(flatten_postings(log.where(F.col("batch_id") == batch))))
        state.update({r["job_id"]: r["skills"] for r in new.collect()})
        expected |= {(batch, skill, n) for skill, n in Counter(s for skills in state.values() for s in skills).items()}
    found = skill_demand_history(log, stored).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_histories_end_in_the_current_tables(spark, odd):
    current = reports.posting_history(spark, odd).where("valid_to IS NULL").select("job_id", *SOURCE_COLUMNS)
    silver = reports.bronze_to_silver(spark, odd)
    assert sorted(map(repr, current.collect())) == sorted(map(repr, silver.select(*current.columns).collect()))
    demand = reports.skill_demand_history(spark, odd)
    last = reports.responses_table(spark, odd).agg(F.max("batch_id")).first()[0]
    ended = {tuple(r) for r in demand.where(F.col("batch_id") == last).select("skill", "posting_count").collect()}
    assert ended == {tuple(r) for r in silver.select(F.explode("skills").alias("skill")).groupBy("skill").count().collect()}


def test_listed_technologies_are_suggested(spark):
    """Made-up postings: two unknown tools in lists of known ones, a company named elsewhere, and common phrases."""
    text = "We are Yarhal, Inc.\nExperience with {}, Python and SQL.\nFamiliarity with {} or similar tools.\nBenefits: paid leave, free lunch."
    tools = [("Java", "Scala"), ("Quackbase", "Kafka"), ("Python", "Zed Flow"), ("Go", "Java"), ("Kafka", "Docker")]
    rows = [(k, text.format(*tools[k % 5])) for k in range(50)] + [(90, None), (91, ""), (92, "Experience with Onlyonce, Python and SQL.\n" * 5)]
    found = suggest_skills(spark.createDataFrame(rows, "job_id int, job_description string")).collect()
    assert {(r["phrase"], r["postings"]) for r in found if r["phrase"] != "go"} == {("quackbase", 10), ("zed flow", 10)}
    assert suggest_skills(spark.createDataFrame([], "job_description string")).isEmpty()
