"""Groups of postings that are one job re-posted under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.components import connected_components
from jobmarket.sources.responses import response_elements_sql

MIN_SHARED_DESCRIPTION = 200


def link_keys(postings: DataFrame, min_description_chars: int = MIN_SHARED_DESCRIPTION) -> DataFrame:
    """(job_id, key) edges of the posting-to-shared-value graph.

    A key is a non-null apply link, or a description of at least
    ``min_description_chars`` characters represented by its SHA-256 and
    length so that long texts are not shuffled.  Only keys held by two or
    more postings can link anything.
    """
    link = postings.where(F.col("apply_link").isNotNull()).select(
        "job_id", F.concat(F.lit("L"), F.col("apply_link")).alias("key")
    )
    desc = postings.where(F.length("job_description") >= min_description_chars).select(
        "job_id",
        F.concat(
            F.lit("D"), F.length("job_description").cast("string"), F.lit(":"), F.sha2("job_description", 256)
        ).alias("key"),
    )
    edges = link.unionByName(desc).distinct()
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("key")
    return edges.join(shared, "key", "left_semi")


def posting_links(edges: DataFrame, id_column: str = "job_id") -> DataFrame:
    """Links (a, b) that join all postings of each key: every posting with the key's smallest."""
    smallest = edges.groupBy("key").agg(F.min(id_column).alias("b"))
    return edges.join(smallest, "key").select(F.col(id_column).alias("a"), "b").where("a != b").distinct()


def repost_groups(postings: DataFrame, min_description_chars: int = MIN_SHARED_DESCRIPTION) -> DataFrame:
    """job_id, group_id (smallest job_id of its group) and group_size, for groups of two or more."""
    edges = link_keys(postings.select("job_id", "apply_link", "job_description"), min_description_chars)
    groups = connected_components(posting_links(edges)).select(F.col("node").alias("job_id"), F.col("component").alias("group_id"))
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("job_id", "group_id", "group_size")


def employer_repost_rate(board_postings: DataFrame, min_description_chars: int = MIN_SHARED_DESCRIPTION) -> DataFrame:
    """Per employer: its postings, how many of them re-post another posting, and their share.

    The original of each group is its earliest posting; an unknown posting time
    counts as latest, and ties go to the smallest id.
    """
    postings = board_postings.select(F.col("posting_id").alias("job_id"), "employer_name", "posted_at", "apply_link", "job_description")
    groups = connected_components(posting_links(link_keys(postings, min_description_chars)))
    grouped = postings.select("job_id", "employer_name", "posted_at").join(groups.withColumnRenamed("node", "job_id"), "job_id", "left")
    age = F.struct(F.col("posted_at").isNull(), "posted_at", "job_id")
    originals = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min_by("job_id", age).alias("original"))
    return (
        grouped.join(originals, "component", "left")
        .where("employer_name IS NOT NULL")
        .groupBy("employer_name")
        .agg(F.count("*").alias("postings"), F.count_if(F.col("job_id") != F.col("original")).alias("reposts"))
        .withColumn("repost_rate", F.col("reposts") / F.col("postings"))
    )


EMPLOYER_REPOST_RATE_SQL = f"""
WITH RECURSIVE k AS (
  SELECT posting_id, 'L' || apply_link AS key FROM board_postings WHERE apply_link IS NOT NULL
  UNION
  SELECT posting_id, 'D' || job_description FROM board_postings WHERE length(job_description) >= {MIN_SHARED_DESCRIPTION}
),
firsts AS (SELECT key, min(posting_id) AS first FROM k GROUP BY key),
links AS (SELECT DISTINCT posting_id AS x, first AS y FROM k JOIN firsts USING (key) WHERE posting_id <> first),
both_ways AS (SELECT x, y FROM links UNION SELECT y, x FROM links),
reach(x, y) AS (SELECT x, x FROM both_ways UNION SELECT r.x, p.y FROM reach r JOIN both_ways p ON p.x = r.y),
groups AS (SELECT x AS posting_id, min(y) AS component FROM reach GROUP BY x),
placed AS (
  SELECT employer_name, component, row_number() OVER (PARTITION BY component ORDER BY posted_at NULLS LAST, posting_id) AS place
  FROM board_postings LEFT JOIN groups USING (posting_id)
)
SELECT employer_name, count(*) AS postings, count_if(component IS NOT NULL AND place > 1) AS reposts,
       count_if(component IS NOT NULL AND place > 1) / count(*) AS repost_rate
FROM placed WHERE employer_name IS NOT NULL GROUP BY employer_name
"""


# Reference SQL (DuckDB, over views api_responses and job_postings): the silver
# rows' keys rebuilt from the latest fetched copies and the stored rows, then
# components by a recursive closure over postings that share a key.
def _repost_groups_sql() -> str:
    return f"""
WITH RECURSIVE {response_elements_sql()},
latest AS (
  SELECT job_id, apply_link, job_description FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id
                                 ORDER BY batch_id DESC, fetched_at DESC, response_id DESC, position DESC) AS rn
    FROM e WHERE job_id IS NOT NULL) WHERE rn = 1
),
silver AS (
  SELECT * FROM latest
  UNION ALL
  SELECT job_id, apply_link, job_description FROM job_postings WHERE job_id NOT IN (SELECT job_id FROM latest)
),
k AS (
  SELECT job_id, 'L' || apply_link AS key FROM silver WHERE apply_link IS NOT NULL
  UNION
  SELECT job_id, 'D' || job_description FROM silver WHERE length(job_description) >= {MIN_SHARED_DESCRIPTION}
),
pairs AS (SELECT DISTINCT a.job_id AS x, b.job_id AS y FROM k a JOIN k b ON a.key = b.key AND a.job_id <> b.job_id),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON p.x = r.y),
groups AS (SELECT x AS job_id, least(x, min(y)) AS group_id FROM reach GROUP BY x)
SELECT job_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""


REPOST_GROUPS_SQL = _repost_groups_sql()
