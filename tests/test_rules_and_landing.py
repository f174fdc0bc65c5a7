"""Rule-table tagging, landing idempotency, stream merge order and partitioning independence."""

import os

from pyspark.sql import functions as F

from jobmarket.operators.gold import location_salary_trend, skill_demand
from jobmarket.operators.rule_tagging import skill_rule_hits, tag_with_rule_table
from jobmarket.sources.responses import land_responses
from jobmarket.sources.tables import TableStore
from jobmarket.streaming.silver import silver_view, upsert_micro_batch
from tests.helpers import envelope, job, response, responses_frame

RULES = [
    (10, "Langs", "Python", "python", "word"),
    (30, "Langs", "SQL", "sql", "word"),
    (20, "Langs", "C#", "c#", "substring"),
    (40, "Langs", "Java", "java(?!script)", "regex"),
    (5, "Cloud", "AWS", None, "word"),
    (50, "Cloud", "AWS", "aws", "word"),
    (60, "DB", "SQL Server", "Sql Server ", "word"),
    (61, "DB", "SQL Server", "sql server", "word"),
    (70, "Concepts", "Lakehouse", "bronze.{0,12}silver.{0,12}gold", "regex"),
]


def rules_frame(spark):
    return spark.createDataFrame(RULES, "rule_id bigint, category string, skill string, alias string, mode string")


def test_rule_table_modes_and_order(spark):
    texts = [
        ("1", "C# and PYTHON, no javascript"),
        ("2", "MySQL on AWS with SQL Server"),
        ("3", "bronze -> silver -> gold with java"),
        ("4", None),
        ("5", "pythonic c#sharp"),
    ]
    postings = spark.createDataFrame(texts, "job_id string, job_description string")
    got = {r["job_id"]: r["skills"] for r in tag_with_rule_table(postings, rules_frame(spark)).collect()}
    assert got == {
        "1": ["Python", "C#"],
        "2": ["SQL", "AWS", "SQL Server"],
        "3": ["Java", "Lakehouse"],
        "4": [],
        "5": ["C#"],
    }
    hits = {r["rule_id"]: r["hits"] for r in skill_rule_hits(postings, rules_frame(spark)).collect()}
    assert hits == {10: 1, 30: 1, 20: 2, 40: 1, 50: 1, 60: 1, 61: 1, 70: 1}


def test_landing_is_idempotent(spark, scratch):
    # Made-up responses: a logged copy, a failed call and a body that is not JSON.
    rows = [
        response(1, 0, envelope([job("a", "x")])),
        response(1, 0, envelope([job("a", "x")])),
        response(2, 0, "<html>", status=503),
        response(3, 1, "not json"),
    ]
    bronze = os.path.join(scratch, "bronze")
    first = land_responses(responses_frame(spark, rows), bronze)
    assert (first.newly_landed, first.rejected) == (2, 1)
    again = land_responses(responses_frame(spark, rows + [response(4, 1, envelope([]))]), bronze)
    assert again.newly_landed == 1
    landed = again.landed.orderBy("response_id").collect()
    assert [r["response_id"] for r in landed] == [1, 3, 4]
    assert landed[1]["body"] == "not json"


def test_stream_merge_keeps_latest_copy(spark, scratch):
    """A late-arriving older copy never replaces a newer one."""
    store = TableStore(spark, scratch)
    seed = spark.createDataFrame([("a",)], "job_id string")
    from jobmarket.operators.enrich import enrich_postings
    from jobmarket.schemas import SOURCE_COLUMNS, SILVER_SCHEMA

    typed = {f.name: f.dataType for f in SILVER_SCHEMA.fields}
    seed = seed.select("job_id", *[F.lit("stored").alias(c) if c == "job_description" else F.lit(None).cast(typed[c]).alias(c) for c in SOURCE_COLUMNS])
    store.table("job_postings").write(enrich_postings(seed))
    newer = responses_frame(spark, [response(2, 5, envelope([job("a", "new"), job("b", "b new")]))])
    older = responses_frame(spark, [response(1, 1, envelope([job("a", "old"), job("b", "b old"), job("c", "c")]))])
    upsert_micro_batch(store, newer, "0")
    upsert_micro_batch(store, older, "1")
    upsert_micro_batch(store, older, "1")
    got = {r["job_id"]: r["job_description"] for r in silver_view(store).collect()}
    assert got == {"a": "new", "b": "b new", "c": "c"}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    postings = spark.read.parquet(f"{sf001}/job_postings.parquet")
    one = postings.coalesce(1)
    many = postings.repartition(7)
    for f in (skill_demand, location_salary_trend):
        assert sorted(map(tuple, f(one).collect())) == sorted(map(tuple, f(many).collect()))
