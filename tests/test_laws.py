"""Laws the silver jobs must keep, checked on the odd tables (nulls, copies, repeated keys)."""

from pyspark.sql import functions as F

from jobmarket import reports
from jobmarket.schemas import SILVER_COLUMNS

CONTENT = [c for c in SILVER_COLUMNS if c != "_ingested_at"]


def rows(df, cols=SILVER_COLUMNS):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_one_run_equals_batches_in_order_and_restart(spark, odd):
    once = rows(reports.bronze_to_silver(spark, odd))
    assert once == rows(reports.sequential_batches_silver(spark, odd))
    assert once == rows(reports.silver_restart_after_stop(spark, odd))
    keys = [r[0] for r in once]
    assert len(keys) == len(set(keys)) and None not in keys


def test_replay_modifies_nothing(spark, odd):
    m = reports.replay_batch_metrics(spark, odd).first()
    postings = reports.dedupe_postings_report(spark, odd).count()
    assert (m["inserted"], m["updated"], m["rows_changed"], m["modified"]) == (0, postings, postings, 0)


def test_upsert_keeps_unmatched_rows(spark, odd):
    stored = reports.postings_table(spark, odd)
    merged = reports.upsert_postings(spark, odd)
    batch = reports.responses_table(spark, odd).where(F.col("batch_id") == reports.LAST_BATCH)
    from jobmarket.operators.postings import postings_from_responses

    source_ids = {r[0] for r in postings_from_responses(batch).select("job_id").collect()}
    kept = stored.where(~F.col("job_id").isin(list(source_ids)) if source_ids else F.lit(True))
    assert rows(merged.where(~F.col("job_id").isin(list(source_ids)) if source_ids else F.lit(True))) == rows(kept)
    assert merged.count() == kept.count() + len(source_ids)
