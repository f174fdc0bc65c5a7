"""Reports over the fetch history: yields, lifetimes, new postings, edits and batch changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators.enrich import enrich_postings
from jobmarket.operators.merge import rows_differ
from jobmarket.operators.postings import dedupe_postings, flatten_postings
from jobmarket.schemas import COPY_ORDER, DERIVED_COLUMNS, SOURCE_COLUMNS
from jobmarket.sources.responses import parse_envelopes, response_elements_sql, successful


def materialize(df: DataFrame, work_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` under ``work_dir`` and read it back, so that a plan using it
    twice parses the responses once (and its lineage is cut); without a
    folder, ``df`` is returned as it is."""
    if work_dir is None:
        return df
    path = f"{work_dir.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def content_hash(columns: list[str] = SOURCE_COLUMNS) -> Column:
    """Two independent hashes of the columns plus a null mask, as one struct.

    Null values do not change Spark's column hashes, so the mask keeps
    ('a', null) and (null, 'a') apart.
    """
    mask = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    cols = [F.col(c) for c in columns]
    return F.struct(F.xxhash64(*cols, mask).alias("h1"), F.hash(*cols, mask).alias("h2"))


def count_postings(responses: DataFrame) -> DataFrame:
    """One row: postings, the distinct non-null job_ids of parsed successful responses."""
    elements = flatten_postings(responses, drop_copies=False)
    return elements.agg(F.count_distinct("job_id").alias("postings"))


def search_query_yield(responses: DataFrame) -> DataFrame:
    """Per search query: successful responses, their job elements and distinct postings.

    Bodies are parsed once, where they lie.  Each response becomes narrow
    (response, position, job_id) rows (one null-position row when it has no
    elements); logged copies are dropped on those rows, and a single
    aggregation per query counts responses, elements and distinct job_ids.
    """
    parsed = parse_envelopes(successful(responses))
    rows = parsed.select(
        "search_query",
        "response_id",
        F.coalesce(F.col("job_count"), F.lit(0)).alias("job_elements"),
        F.posexplode_outer(F.when(F.col("has_jobs"), F.col("jobs.job_id"))).alias("pos", "job_id"),
    ).dropDuplicates(["response_id", "pos"])
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.groupBy("search_query").agg(
        F.count_distinct("response_id").alias("responses"),
        F.sum(F.when(first_row, F.col("job_elements")).otherwise(F.lit(0))).cast("long").alias("job_elements"),
        F.count_distinct("job_id").alias("distinct_jobs"),
    )


def keyed_elements(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Job elements with a job_id, parsed where the bodies lie.  Elements of
    logged copies are still present; callers that count elements drop them on
    narrow (response_id, position) rows."""
    keep = ["response_id", "batch_id", "fetched_at"] if keep is None else keep
    elements = flatten_postings(responses, drop_copies=False, keep=keep).where(F.col("job_id").isNotNull())
    return elements


def posting_lifetimes(responses: DataFrame) -> DataFrame:
    """Per posting: first and last batch, batches seen, appearances, first fetch time."""
    elements = (
        keyed_elements(responses)
        .select("job_id", "batch_id", "fetched_at", "response_id", "position")
        .dropDuplicates(["response_id", "position"])
    )
    return elements.groupBy("job_id").agg(
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count_distinct("batch_id").alias("batches_seen"),
        F.count(F.lit(1)).alias("appearances"),
        F.min("fetched_at").alias("first_fetched_at"),
    )


def new_postings_per_batch(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch: distinct postings seen, and those neither stored nor seen in an
    earlier batch (string order of batch_id).

    One pass: the distinct (batch, posting) pairs are flagged with the
    posting's first batch by a window per posting (at most one row per batch)
    and with whether it is stored, then counted per batch.
    """
    seen = keyed_elements(responses).select("batch_id", "job_id").distinct()
    flagged = seen.join(stored.select("job_id").withColumn("__stored", F.lit(True)), "job_id", "left")
    first = F.min("batch_id").over(Window.partitionBy("job_id"))
    marked = flagged.withColumn("__fresh", (F.col("batch_id") == first) & F.col("__stored").isNull())
    return marked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("postings_seen"), F.count_if("__fresh").alias("new_postings")
    )


def posting_edit_counts(responses: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Per posting: distinct versions of its 15 source columns, and how often an
    element differs from the one before it in fetch order.

    Adjacent comparisons need the elements of a posting in order.  Instead of
    one window per posting (a re-fetched posting can be very hot), elements
    are range-partitioned on (job_id, fetch order), so a hot posting spans
    several partitions; changes are counted within each (posting, partition)
    segment and the few segment boundaries are stitched per posting.
    """
    order_cols = COPY_ORDER
    narrow = (
        keyed_elements(responses)
        .select("job_id", *order_cols, content_hash().alias("h"))
        .dropDuplicates(["response_id", "position"])
    )
    narrow = materialize(narrow, work_dir, "edit_hashes")
    versions = narrow.groupBy("job_id").agg(F.count_distinct("h").alias("versions"))
    ranged = narrow.repartitionByRange("job_id", *order_cols).withColumn("seg", F.spark_partition_id())
    order = F.struct(*[F.col(c) for c in order_cols])
    w = Window.partitionBy("job_id", "seg").orderBy(*order_cols)
    flagged = ranged.withColumn("prev", F.lag("h").over(w))
    segments = flagged.groupBy("job_id", "seg").agg(
        F.count_if(F.col("prev").isNotNull() & (F.col("prev") != F.col("h"))).alias("inner"),
        F.min_by("h", order).alias("first_h"),
        F.max_by("h", order).alias("last_h"),
        F.min(order).alias("first_order"),
    )
    w2 = Window.partitionBy("job_id").orderBy("first_order")
    stitched = segments.withColumn("prev_last", F.lag("last_h").over(w2)).groupBy("job_id").agg(
        (
            F.sum("inner")
            + F.count_if(F.col("prev_last").isNotNull() & (F.col("prev_last") != F.col("first_h")))
        ).alias("changes")
    )
    return versions.join(stitched, "job_id").select("job_id", "versions", F.col("changes").cast("long"))


def approx_distinct_employers_by_state(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: HyperLogLog++ estimate of distinct employer names over all job elements."""
    elements = flatten_postings(responses, drop_copies=False).where(
        F.col("state").isNotNull() & F.col("employer_name").isNotNull()
    )
    return elements.groupBy("state").agg(F.approx_count_distinct("employer_name", rsd).alias("employers_estimate"))


def approx_distinct_jobs_per_query(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per search query: HyperLogLog++ estimate of distinct job_ids returned."""
    elements = keyed_elements(responses, keep=["response_id", "batch_id", "fetched_at", "search_query"])
    return elements.groupBy("search_query").agg(F.approx_count_distinct("job_id", rsd).alias("jobs_estimate"))


def batch_change_summary(
    responses: DataFrame, stored: DataFrame, run_ts: datetime, work_dir: str | None = None
) -> DataFrame:
    """Per batch applied in order to ``stored``: inserted, updated and modified postings.

    Applying whole-row upserts batch by batch means each batch's copy of a
    posting is compared with the copy of the previous batch holding that
    posting, or with the stored row when there is none.  Both comparisons are
    made for all batches at once.  Each element is reduced to a content hash
    before any shuffle; the window over each posting's batch copies (at most
    one per batch) runs on those narrow rows.  Only first appearances of
    stored postings need their full row: they are fetched with a semi-join,
    enriched (derived columns depend only on the description) and compared
    column by column with the stored row.  With ``work_dir`` the typed
    elements are written once, so the responses are parsed once.
    """
    elements = flatten_postings(responses, drop_copies=False).where(F.col("job_id").isNotNull())
    elements = materialize(elements, work_dir, "typed_elements")
    order = F.struct(*[F.col(c) for c in COPY_ORDER])
    hashed = elements.select("batch_id", "job_id", order.alias("o"), content_hash().alias("h"))
    versions = hashed.groupBy("batch_id", "job_id").agg(F.max_by("h", "o").alias("h"), F.max("o").alias("o"))
    w = Window.partitionBy("job_id").orderBy("batch_id")
    seq = versions.withColumn("prev_h", F.lag("h").over(w))
    stored_keys = stored.select("job_id").withColumn("__stored", F.lit(True))
    first = seq.where(F.col("prev_h").isNull()).join(stored_keys, "job_id", "left")
    wanted = first.where(F.col("__stored")).select("job_id", "o")
    first_rows = (
        elements.withColumn("o", order)
        .join(wanted, ["job_id", "o"], "left_semi")
        .select("batch_id", "job_id", *SOURCE_COLUMNS)
        .dropDuplicates(["batch_id", "job_id"])
    )
    enriched = enrich_postings(first_rows, run_ts, keep=("batch_id",))
    compared = enriched.alias("n").join(stored.alias("o"), "job_id")
    cols = SOURCE_COLUMNS + DERIVED_COLUMNS
    first_modified = compared.select(F.col("n.batch_id").alias("batch_id"), rows_differ("n", "o", cols).alias("m"))
    first_counts = first.groupBy("batch_id").agg(
        F.count_if(F.col("__stored").isNull()).alias("inserted"),
        F.count_if(F.col("__stored").isNotNull()).alias("updated_first"),
    )
    first_mod = first_modified.groupBy("batch_id").agg(F.count_if("m").alias("modified_first"))
    later = seq.where(F.col("prev_h").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("updated_later"),
        F.count_if(F.col("prev_h") != F.col("h")).alias("modified_later"),
    )
    batches = versions.select("batch_id").distinct()
    out = (
        batches.join(first_counts, "batch_id", "left")
        .join(first_mod, "batch_id", "left")
        .join(later, "batch_id", "left")
    )

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    return out.select(
        "batch_id",
        z("inserted").cast("long").alias("inserted"),
        (z("updated_first") + z("updated_later")).cast("long").alias("updated"),
        (z("modified_first") + z("modified_later")).cast("long").alias("modified"),
    )


def latest_by_batch_order(responses: DataFrame) -> DataFrame:
    """The row each posting has after upserting all batches in batch order.

    Whole-row replacement in batch order leaves every posting with the copy
    from its last batch, taken as that batch's latest copy; that is exactly
    the latest copy overall, so the fold needs one keyed aggregation.
    """
    return dedupe_postings(flatten_postings(responses, drop_copies=False))


# Reference SQL (DuckDB, over views api_responses and job_postings).
COUNT_POSTINGS_SQL = f"""
WITH {response_elements_sql()}
SELECT count(DISTINCT job_id) AS postings FROM e
"""

SEARCH_QUERY_YIELD_SQL = f"""
WITH {response_elements_sql()},
resp AS (SELECT search_query, count(*) AS responses, sum(coalesce(json_array_length(jobs), 0)) AS job_elements
         FROM p WHERE status < 400 GROUP BY 1),
jobs AS (SELECT search_query, count(DISTINCT job_id) AS distinct_jobs FROM e GROUP BY 1)
SELECT search_query, responses, CAST(job_elements AS BIGINT) AS job_elements, coalesce(distinct_jobs, 0) AS distinct_jobs
FROM resp LEFT JOIN jobs USING (search_query)
"""

POSTING_LIFETIMES_SQL = f"""
WITH {response_elements_sql()}
SELECT job_id, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(DISTINCT batch_id) AS batches_seen,
       count(*) AS appearances, min(fetched_at) AS first_fetched_at
FROM e WHERE job_id IS NOT NULL GROUP BY job_id
"""

NEW_POSTINGS_PER_BATCH_SQL = f"""
WITH {response_elements_sql()},
seen AS (SELECT DISTINCT batch_id, job_id FROM e WHERE job_id IS NOT NULL),
firsts AS (SELECT job_id, min(batch_id) AS batch_id FROM seen GROUP BY 1),
fresh AS (SELECT batch_id, count(*) AS n FROM firsts WHERE job_id NOT IN (SELECT job_id FROM job_postings) GROUP BY 1)
SELECT s.batch_id, count(*) AS postings_seen, coalesce(max(f.n), 0) AS new_postings
FROM seen s LEFT JOIN fresh f USING (batch_id) GROUP BY s.batch_id
"""

POSTING_EDIT_COUNTS_SQL = f"""
WITH {response_elements_sql()},
v AS (
  SELECT job_id, batch_id, fetched_at, response_id, position,
         [job_title, employer_name, employer_logo, employment_type, CAST(is_remote AS VARCHAR), city, state, country,
          CAST(min_salary AS VARCHAR), CAST(max_salary AS VARCHAR), salary_period, job_description,
          CAST(epoch(posted_at) AS VARCHAR), publisher, apply_link] AS content
  FROM e WHERE job_id IS NOT NULL
),
w AS (
  SELECT *, lag(content) OVER (PARTITION BY job_id ORDER BY batch_id, fetched_at, response_id, position) AS prev FROM v
)
SELECT job_id, count(DISTINCT content) AS versions,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM content) AS changes
FROM w GROUP BY job_id
"""


def stale_postings(responses: DataFrame, stored: DataFrame, min_batches: int = 7) -> DataFrame:
    """Stored postings not fetched in the last ``min_batches`` fetch batches.

    job_id, last_seen_batch (null when never fetched) and batches_since, the
    number of batches after the last one that returned the posting (all
    batches when never fetched).  Batches are ranked once (their number is
    the number of fetch runs), so only equi-joins are needed.
    """
    seen = keyed_elements(responses).groupBy("job_id").agg(F.max("batch_id").alias("last_seen_batch"))
    batches = successful(responses).select("batch_id").distinct()
    ranked = batches.withColumn("batch_rank", F.row_number().over(Window.orderBy("batch_id")))
    total = batches.agg(F.count(F.lit(1))).scalar()
    out = (
        stored.select("job_id")
        .join(seen, "job_id", "left")
        .join(ranked.withColumnRenamed("batch_id", "last_seen_batch"), "last_seen_batch", "left")
        .select("job_id", "last_seen_batch", (total - F.coalesce(F.col("batch_rank"), F.lit(0))).alias("batches_since"))
    )
    return out.where(F.col("batches_since") >= min_batches).withColumn("batches_since", F.col("batches_since").cast("long"))


STALE_POSTINGS_SQL = f"""
WITH {response_elements_sql()},
seen AS (SELECT job_id, max(batch_id) AS last_seen_batch FROM e WHERE job_id IS NOT NULL GROUP BY 1),
b AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS batch_rank FROM (SELECT DISTINCT batch_id FROM r WHERE status < 400)),
t AS (SELECT count(*) AS total FROM b)
SELECT j.job_id, s.last_seen_batch, CAST(t.total - coalesce(b.batch_rank, 0) AS BIGINT) AS batches_since
FROM job_postings j LEFT JOIN seen s USING (job_id) LEFT JOIN b ON b.batch_id = s.last_seen_batch, t
WHERE t.total - coalesce(b.batch_rank, 0) >= 7
"""
