"""The silver job: raw responses to the enriched, upserted posting table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobmarket.functions.skills import SkillRule
from jobmarket.operators.enrich import enrich_postings
from jobmarket.operators.merge import MergeMetrics, count_changes
from jobmarket.operators.postings import postings_from_envelopes
from jobmarket.schemas import DERIVED_COLUMNS, ORDER_COLUMN, SILVER_COLUMNS
from jobmarket.session import shuffle_partitions
from jobmarket.sources.responses import is_successful, parse_envelopes, quarantine_from_parsed, successful
from jobmarket.sources.tables import TableStore, TableVersion

SILVER = "job_postings"
QUARANTINE = "quarantine"
#: Runs that may add to the posting table before jobs that run again and again fold it.
MOST_ADDITIONS = 30
RUN_LOG = "silver_runs"
#: Fetch batches that were taken back and aren't applied again.
WITHDRAWN = "withdrawn_batches"
RUN_LOG_SCHEMA = "silver_version bigint, inserted bigint, updated bigint, modified bigint, silver_rows_changed boolean"


@dataclass(frozen=True)
class SilverRun:
    """Merge counts of a silver run and the version it wrote."""

    metrics: MergeMetrics
    version: TableVersion


def build_silver_rows(
    responses: DataFrame, run_ts: datetime | None = None, skill_rules: list[SkillRule] | None = None
) -> DataFrame:
    """Raw responses -> one enriched silver row per posting (latest copy wins).

    Postings are deduplicated before enrichment so each description is
    scanned once, however often it was fetched.  The deduplicated postings
    are then spread over the session's shuffle partitions by job_id: adaptive
    execution sizes the dedupe's output by bytes and may pack it into a few
    partitions, while the regex work that follows is CPU-bound.  The merge
    joins on job_id, so this partitioning is the one it needs.
    """
    return enrich_parsed(parse_envelopes(successful(responses)), run_ts, skill_rules).select(*SILVER_COLUMNS)


def enrich_parsed(
    parsed: DataFrame,
    run_ts: datetime | None = None,
    skill_rules: list[SkillRule] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``build_silver_rows`` over successful responses already parsed, with each copy's place in the order.

    ``partitions`` is the number of job_id hash partitions (the silver bucket
    count); by default the session's shuffle width.
    """
    postings = postings_from_envelopes(parsed, ORDER_COLUMN)
    postings = postings.repartition(partitions or shuffle_partitions(parsed.sparkSession), "job_id")
    return enrich_postings(postings, run_ts, skill_rules=skill_rules, keep=(ORDER_COLUMN,))


def withdrawn_batches(store: TableStore) -> list[str]:
    """The ids of all fetch batches that were taken back, a few at most."""
    return [r["batch_id"] for r in store.read(WITHDRAWN).collect()] if store.exists(WITHDRAWN) else []


def without_withdrawn(store: TableStore, responses: DataFrame) -> DataFrame:
    """``responses`` without those of batches that were taken back."""
    withdrawn = withdrawn_batches(store)
    return responses.where(~F.coalesce(F.col("batch_id").isin(withdrawn), F.lit(False))) if withdrawn else responses


def run_bronze_to_silver(
    store: TableStore,
    responses: DataFrame,
    run_ts: datetime | None = None,
    silver: str = SILVER,
    skill_rules: list[SkillRule] | None = None,
    before_commit: Callable[[str], None] | None = None,
    batch_ids: list[str] | None = None,
) -> SilverRun:
    """Build silver rows, upsert them into the stored table and switch to the result.

    Only the new rows are written: they are added to the table and replace
    stored rows with the same job_id for every reader, while all other rows
    stay where they are.  ``fold_silver`` puts the table together again from
    time to time.  The metrics are counted over the written rows, before
    readers switch to them.  The first run creates the table, bucketed by
    job_id.
    ``responses`` is the raw log, the landed bronze area (``read_bronze``) or a
    folder of response files (``read_response_files``).
    ``batch_ids`` limits the run to those fetch batches (a filter that reaches
    the scan, and partition pruning on a bronze area partitioned by batch);
    by default every batch is read, except withdrawn ones.  Unusable responses and elements go to
    the quarantine table; the run carries on past them.  The run's metrics
    and change flag are appended to the run log (an append-only Parquet
    folder) for the gold task.
    """
    if "status" not in responses.columns:
        # Landed bronze holds successful responses only and keeps no status.
        responses = responses.withColumn("status", F.lit(200))
    if batch_ids is not None:
        responses = responses.where(F.col("batch_id").isin(list(batch_ids)))
    responses = without_withdrawn(store, responses)
    table = store.table(silver)
    current = table.current()
    spark = responses.sparkSession
    buckets = shuffle_partitions(spark)
    # Bodies are parsed once per run: the parsed envelopes (without bodies)
    # feed both the silver rows and the quarantine.  Cached blocks that are
    # lost with an executor are recomputed from the scan.
    envelopes = parse_envelopes(responses).drop("body") if "body" in responses.columns else responses
    parsed = envelopes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        source = enrich_parsed(parsed.where(is_successful(F.col("status"))), run_ts, skill_rules, buckets)
        number = 1 if current is None else current.version + 1
        merged: list[MergeMetrics] = []

        def log_run(data_path: str) -> None:
            """Log the counts before the switch: after a stop right behind it, the next run still knows that gold is old."""
            metrics = count_changes(table.read(current) if current is not None else None, spark.read.parquet(data_path))
            merged.append(metrics)
            append_to_run_log(store, number, metrics)
            if before_commit is not None:
                before_commit(data_path)

        if current is None:
            version = table.write(source, before_commit=log_run, buckets=("job_id", buckets))
        else:
            version = table.add(source, "job_id", before_commit=log_run, previous=current)
        store.write(QUARANTINE, quarantine_from_parsed(parsed), tag=f"silver=v{version.version}")
    finally:
        parsed.unpersist()
    return SilverRun(merged[0], version)


def fold_silver(store: TableStore, silver: str = SILVER, after: int = 1) -> TableVersion:
    """Write the posting table as one complete version, bucketed by job_id, once ``after`` runs have added to it.

    Its content stays the same; reading it then takes no comparison of keys.
    """
    table = store.table(silver)
    current = table.current()
    complete, added = table.additions(current)
    if len(added) < after:
        return current
    return table.fold(("job_id", complete.num_buckets or shuffle_partitions(store.spark)))


def append_to_run_log(store: TableStore, version: int, metrics: MergeMetrics) -> None:
    """Record what the run that writes a silver version changes."""
    row = (version, metrics.inserted, metrics.updated, metrics.modified, metrics.silver_rows_changed)
    store.spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store.root}/{RUN_LOG}")


def reenrich_silver(store: TableStore, silver: str = SILVER, skill_rules: list[SkillRule] | None = None) -> SilverRun:
    """Extract skills, years and education of every stored posting anew, after a change of the rules.

    All other columns keep their values, ``_ingested_at`` included.  The
    postings whose extracted columns changed count as modified.
    """
    table = store.table(silver)
    current = table.current()
    if current is None:
        raise FileNotFoundError(f"no {silver} table to bring up to date")
    buckets = current.num_buckets or shuffle_partitions(store.spark)
    stored = table.read(current)
    kept = [c for c in stored.columns if c not in SILVER_COLUMNS]
    before = stored.select("*", F.struct(*DERIVED_COLUMNS).alias("_before"), F.col("_ingested_at").alias("_stored_at"))
    enriched = enrich_postings(before.repartition(buckets, "job_id"), skill_rules=skill_rules, keep=("_before", "_stored_at", *kept))
    observation = Observation("silver_reenrichment")
    changed = ~F.struct(*DERIVED_COLUMNS).eqNullSafe(F.col("_before"))
    observed = enriched.withColumn("_ingested_at", F.col("_stored_at")).observe(observation, F.count_if(changed).alias("modified"))
    metrics: list[MergeMetrics] = []

    def log_run(_path: str) -> None:
        modified = int(observation.get["modified"])
        metrics.append(MergeMetrics(0, modified, modified))
        append_to_run_log(store, current.version + 1, metrics[0])

    version = table.write(observed.select(*SILVER_COLUMNS, *kept), before_commit=log_run, previous=current, buckets=("job_id", buckets))
    return SilverRun(metrics[0], version)


def last_content_change(store: TableStore) -> int | None:
    """Silver version of the latest run that inserted or modified rows."""
    runs = store.spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{store.root}/{RUN_LOG}")
    return runs.where(F.col("silver_rows_changed")).agg(F.max("silver_version")).first()[0]
