"""From parsed responses to one typed row per job element, and to one row per posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.conversions import epoch_seconds_to_timestamp, lenient_boolean, plain_decimal
from jobmarket.schemas import COPY_ORDER, JOB_FIELD_TO_COLUMN, POSTING_COLUMNS, SOURCE_COLUMNS
from jobmarket.sources.responses import distinct_responses, parse_envelopes, response_elements_sql, successful

ELEMENT_META = ["response_id", "batch_id", "fetched_at"]

_CONVERSIONS = {
    "is_remote": lenient_boolean,
    "min_salary": plain_decimal,
    "max_salary": plain_decimal,
    "posted_at": epoch_seconds_to_timestamp,
}


def explode_jobs(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``jobs`` with its 0-based ``position``; null or
    empty arrays give none."""
    keep = ELEMENT_META if keep is None else keep
    # posexplode would make Catalyst infer a size(jobs) > 0 filter and push it
    # below the parse, evaluating from_json twice per body.  The outer form
    # infers nothing; its null row for a null or empty array is dropped here,
    # above the generator.
    exploded = parsed.select(*keep, F.posexplode_outer("jobs").alias("position", "job"))
    return exploded.where(F.col("position").isNotNull()).withColumn("position", F.col("position").cast("int"))


def flatten_elements(exploded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename the job fields to silver columns and type them leniently."""
    keep = ELEMENT_META if keep is None else keep
    cols = []
    for field, column in JOB_FIELD_TO_COLUMN:
        raw = F.col(f"job.{field}")
        cols.append((_CONVERSIONS[column](raw) if column in _CONVERSIONS else raw).alias(column))
    return exploded.select(*keep, "position", *cols)


def flatten_postings(responses: DataFrame, drop_copies: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Raw responses -> one typed row per job element of each successful, parsed body.

    ``drop_copies`` removes responses logged twice first.  Consumers that only
    keep the latest copy of each posting or count distinct keys can skip it,
    since copies are identical, and avoid shuffling bodies.
    """
    ok = successful(responses)
    if drop_copies:
        ok = distinct_responses(ok)
    return flatten_elements(explode_jobs(parse_envelopes(ok), keep), keep)


def dedupe_postings(elements: DataFrame, order_column: str | None = None) -> DataFrame:
    """Latest copy of each posting; elements without a job_id are dropped.

    The latest copy has the greatest (batch_id, fetched_at, response_id,
    position).  ``max_by`` aggregates partially before the shuffle, so a
    posting fetched many times (or a hot key) is reduced on the map side.
    ``order_column`` names a further column for that copy's place in the order.
    """
    order = F.struct(*[F.col(c) for c in COPY_ORDER])
    payload = F.struct(*[F.col(c) for c in SOURCE_COLUMNS])
    latest = (
        elements.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.max_by(payload, order).alias("latest"), *([F.max(order).alias(order_column)] if order_column else []))
    )
    return latest.select("job_id", *[F.col(f"latest.{c}").alias(c) for c in SOURCE_COLUMNS], *([order_column] if order_column else []))


def postings_from_envelopes(envelopes: DataFrame, order_column: str | None = None) -> DataFrame:
    """The latest copy of each posting from already parsed envelopes (for
    example ``read_bronze_json``), 16 columns and the order column if named."""
    return dedupe_postings(flatten_elements(explode_jobs(envelopes)), order_column)


def postings_from_responses(responses: DataFrame) -> DataFrame:
    """The cleaned, deduplicated postings (16 columns) of a raw response log."""
    return dedupe_postings(flatten_postings(responses, drop_copies=False)).select(*POSTING_COLUMNS)


# Reference SQL (DuckDB, over a view named api_responses).
_ELEMENT_COLUMNS = ", ".join(POSTING_COLUMNS)

FLATTEN_POSTINGS_SQL = f"""
WITH {response_elements_sql()}
SELECT response_id, batch_id, fetched_at, position, {_ELEMENT_COLUMNS} FROM e
"""

DEDUPE_POSTINGS_SQL = f"""
WITH {response_elements_sql()}
SELECT {_ELEMENT_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY batch_id DESC, fetched_at DESC, response_id DESC, position DESC) AS rn
  FROM e WHERE job_id IS NOT NULL
) WHERE rn = 1
"""
