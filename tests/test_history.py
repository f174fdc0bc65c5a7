"""Fetch-history reports against brute-force computations on small made-up logs."""

from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from jobmarket.operators import history
from jobmarket.operators.enrich import enrich_postings
from jobmarket.operators.merge import merge_plan, metrics_frame
from jobmarket.operators.postings import dedupe_postings, flatten_postings
from jobmarket.operators.reposts import repost_groups
from jobmarket.schemas import COPY_ORDER, SOURCE_COLUMNS
from tests.helpers import envelope, job, response, responses_frame

RUN = datetime(2025, 7, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def log(spark):
    """A made-up log: a hot posting fetched 40 times with edits, copies, null ids and late rows."""
    rows = []
    rid = 1
    for day in range(10):
        for page in range(4):
            title = "Data Engineer" if (day * 4 + page) % 7 else "Data Engineer II"
            jobs = [job("hot", f"Python {day // 3}", title=title), job(f"j{day}", "SQL"), job(None, "x")]
            if page == 1:
                jobs.append(job("hot", f"Python {day // 3}", title=title))
            rows.append(response(rid, day, envelope(jobs), late_hours=30 if rid % 11 == 0 else 0, page=page))
            if rid % 5 == 0:
                rows.append(rows[-1])
            rid += 1
    rows.append(response(rid, 3, "oops", status=500))
    return responses_frame(spark, rows)


def elements(log):
    rows = flatten_postings(log).where(F.col("job_id").isNotNull()).collect()
    return sorted(rows, key=lambda r: tuple(r[c] for c in COPY_ORDER))


def test_edit_counts_match_brute_force(spark, log):
    by_job = defaultdict(list)
    for r in elements(log):
        by_job[r["job_id"]].append(tuple(r[c] for c in SOURCE_COLUMNS))
    want = {j: (len(set(v)), sum(1 for a, b in zip(v, v[1:]) if a != b)) for j, v in by_job.items()}
    got = {r["job_id"]: (r["versions"], r["changes"]) for r in history.posting_edit_counts(log).collect()}
    assert got == want
    assert want["hot"][1] > 3


def test_lifetimes_and_new_postings(spark, log):
    rows = elements(log)
    got = {r["job_id"]: tuple(r)[1:] for r in history.posting_lifetimes(log).collect()}
    for j in {r["job_id"] for r in rows}:
        mine = [r for r in rows if r["job_id"] == j]
        batches = {r["batch_id"] for r in mine}
        assert got[j][:4] == (min(batches), max(batches), len(batches), len(mine))
    stored = spark.createDataFrame([("j3",)], "job_id string")
    new = {r["batch_id"]: (r["postings_seen"], r["new_postings"]) for r in history.new_postings_per_batch(log, stored).collect()}
    first_batch = min(new)
    assert new[first_batch] == (2, 2)
    assert all(v == (2, 1) for b, v in new.items() if b != first_batch and not b.endswith("0104T0600Z"))
    assert new["20250104T0600Z"] == (2, 0)


def test_batch_change_summary_equals_sequential_upserts(spark, log):
    seed = spark.createDataFrame(
        [("hot", "Stored title", "Python 0"), ("j4", None, "SQL")], "job_id string, job_title string, job_description string"
    )
    cols = [F.col(c) if c in ("job_title", "job_description") else F.lit(None).alias(c) for c in SOURCE_COLUMNS]
    typed = flatten_postings(log).select(*SOURCE_COLUMNS).schema
    seed = seed.select("job_id", *[c.cast(typed[name].dataType).alias(name) for c, name in zip(cols, SOURCE_COLUMNS)])
    stored = enrich_postings(seed, RUN)
    batches = sorted(r[0] for r in log.select("batch_id").distinct().collect())
    table = stored
    want = {}
    for b in batches:
        source = enrich_postings(dedupe_postings(flatten_postings(log.where(F.col("batch_id") == b), drop_copies=False)), RUN)
        if source.count() == 0:
            continue
        plan = merge_plan(table, source).cache()
        m = metrics_frame(plan).first()
        want[b] = (m["inserted"], m["updated"], m["modified"])
        table = spark.createDataFrame(plan.drop("_change").collect(), stored.schema)
        plan.unpersist()
    got = {r["batch_id"]: (r["inserted"], r["updated"], r["modified"]) for r in history.batch_change_summary(log, stored, RUN).collect()}
    assert got == want
    final = history.latest_by_batch_order(log)
    assert sorted(r["job_id"] for r in final.collect()) == sorted(r["job_id"] for r in table.collect())


def test_repost_groups_match_union_find(spark):
    long_text = "Build pipelines. " * 20
    postings = spark.createDataFrame(
        [
            ("a", "https://x/1", long_text),
            ("b", "https://x/1", "short"),
            ("c", "https://x/2", long_text),
            ("d", "https://x/3", "other " * 50),
            ("e", None, long_text[:150]),
            ("f", "https://x/4", "z"),
            ("g", "https://x/4", None),
            ("h", "https://x/5", "q"),
        ],
        "job_id string, apply_link string, job_description string",
    )
    got = {r["job_id"]: (r["group_id"], r["group_size"]) for r in repost_groups(postings).collect()}
    assert got == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3),
        "f": ("f", 2), "g": ("f", 2),
    }


def test_long_chain_of_reposts_is_one_group(spark):
    rows = [(f"{i:04d}", f"https://x/{i // 2}", f"{(i + 1) // 2:04d}" * 60) for i in range(300)]
    groups = repost_groups(spark.createDataFrame(rows, "job_id string, apply_link string, job_description string"))
    assert {(r["group_id"], r["group_size"]) for r in groups.collect()} == {("0000", 300)}
