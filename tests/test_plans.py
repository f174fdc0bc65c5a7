"""Physical plans: pruned scans, one parse per body, tagging inside code generation."""

from pyspark.sql import functions as F

from jobmarket import reports
from jobmarket.operators import gold
from jobmarket.plans.silver import build_silver_rows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_scans_skip_descriptions(spark, sf001):
    silver = reports.postings_table(spark, sf001)
    for df in gold.gold_tables(silver).values():
        text = plan_text(df)
        assert "job_description" not in text, text


def test_silver_build_parses_each_body_once_without_python(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = build_silver_rows(reports.responses_table(spark, sf001))
        text = plan_text(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("from_json(ArrayType(StructType(StructField(data,StructType") == 1
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(status), LessThan(status,400)]" in text


def test_tagging_projection_is_code_generated(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = reports.tag_skills(spark, sf001)
        text = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "*(1) Project" in text and "array_except" in text


def test_dedupe_combines_before_the_shuffle(spark, sf001):
    text = plan_text(reports.dedupe_postings_report(spark, sf001))
    assert "partial_max_by" in text


def test_report_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.remote_share_by_state(spark, sf001).where(F.col("state") == "TX"))
    assert "ReadSchema: struct<is_remote:boolean,state:string>" in text
    assert "EqualTo(state,TX)" in text


def test_merge_reads_bucketed_silver_without_shuffle(spark, sf001, scratch):
    from datetime import datetime, timezone

    from jobmarket.operators.merge import merge_plan
    from jobmarket.plans.silver import SILVER, enrich_parsed, fold_silver, run_bronze_to_silver
    from jobmarket.sources.responses import parse_envelopes, successful
    from jobmarket.sources.tables import TableStore

    store = TableStore(spark, scratch)
    store.table(SILVER).adopt(f"{sf001}/job_postings.parquet")
    responses = reports.responses_table(spark, sf001)
    run_bronze_to_silver(store, responses, datetime(2025, 7, 1, tzinfo=timezone.utc))
    version = fold_silver(store)
    assert version.path == store.table(SILVER).current().path
    assert (version.bucket_column, version.num_buckets) == ("job_id", 8)
    source = enrich_parsed(parse_envelopes(successful(responses)), None, None, version.num_buckets)
    text = plan_text(merge_plan(store.table(SILVER).read(version), source))
    assert text.count("Exchange hashpartitioning") == 1, text


def test_copies_are_dropped_without_moving_bodies(spark, sf001):
    from jobmarket.sources.responses import distinct_responses

    responses = reports.responses_table(spark, sf001)
    kept = distinct_responses(responses)
    assert "Exchange hashpartitioning" not in plan_text(kept) and "Exchange RoundRobin" not in plan_text(kept)
    assert sorted(r[0] for r in kept.select("response_id").collect()) == sorted(r[0] for r in responses.select("response_id").distinct().collect())
    assert kept.columns == responses.columns and kept.count() < responses.count()
