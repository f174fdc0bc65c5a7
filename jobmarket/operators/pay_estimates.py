"""Expected yearly pay of postings, learned from those that publish it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.experience import experience_range
from jobmarket.functions.salary import add_annual_salary_columns
from jobmarket.operators.analytics import seniority_words
from jobmarket.session import written

#: Postings are dealt into this many parts; the pay of one part is estimated from the others.
PARTS = 5
#: A group's difference counts by n / (n + this), n being its postings with pay.
CAUTION = 8
#: Accuracy of medians: ranks are off by at most one in so many rows.
RANKS = 10_000


def actual_pay() -> Column:
    """Mean of both yearly pay bounds; null unless both are finite numbers."""
    finite = lambda c: F.abs(c) < F.lit(float("inf"))  # false for NaN, which Spark takes for larger than infinity
    low, high = F.col("min_salary_annual"), F.col("max_salary_annual")
    return F.when(finite(low) & finite(high), low / 2 + high / 2)


def estimate_pay(postings: DataFrame, parts: int = PARTS, caution: float = CAUTION) -> DataFrame:
    """``job_id``, ``actual_pay`` and ``estimated_pay`` of every posting.

    The estimate is the median pay, corrected in turn for the posting's state,
    experience range and seniority by the median difference in each group.
    Differences of small groups count less.  Medians keep mistyped amounts from
    mattering.

    A posting's own pay never enters its estimate: postings are dealt into
    parts by ``job_id``, and each part is estimated from the others.  If none of
    these publishes its pay, the estimate is that of one other posting, and null if there is none.
    """
    part = F.pmod(F.xxhash64("job_id"), F.lit(parts)).cast("int")
    known = add_annual_salary_columns(postings).select(
        "job_id",
        actual_pay().alias("actual_pay"),
        part.alias("part"),
        F.upper(F.trim(F.coalesce("state", F.lit("")))).alias("state"),
        experience_range(F.col("extracted_min_years_experience")).alias("experience"),
        F.array_join(seniority_words(F.col("job_title")), " ").alias("seniority"),
    )
    # Each posting with pay teaches all parts but its own, and is estimated in its own.
    every = F.array(*[F.lit(i) for i in range(parts)])
    known = written(known)
    rows = known.withColumn("estimated", F.explode(F.when(F.col("actual_pay").isNull(), F.array("part")).otherwise(every)))
    rows = rows.withColumn("lesson", F.when(F.col("estimated") != F.col("part"), F.col("actual_pay"))).withColumn("estimated_pay", F.lit(0.0))
    for group in ([], ["state"], ["experience"], ["seniority"]):
        difference = F.percentile_approx(F.col("lesson") - F.col("estimated_pay"), 0.5, RANKS)
        weight = F.count("lesson") / (F.count("lesson") + F.lit(caution if group else 0))
        learned = rows.where("lesson IS NOT NULL").groupBy("estimated", *group).agg((difference * weight).alias("difference"))
        correction = F.coalesce("difference", F.lit(0.0)) if group else F.col("difference")
        corrected = rows.join(learned, ["estimated", *group], "left").withColumn("estimated_pay", F.col("estimated_pay") + correction).drop("difference")
        rows = written(corrected)  # the next group reads it twice
    paid = known.where("actual_pay IS NOT NULL")
    ends = paid.agg(*[f(F.struct("job_id", "actual_pay")).alias(name) for f, name in ((F.min, "first"), (F.max, "last"))])
    other = F.when(F.col("first.job_id") != F.col("job_id"), F.col("first.actual_pay")).when(F.col("last.job_id") != F.col("job_id"), F.col("last.actual_pay"))
    # One row of two postings goes to every task.
    return rows.where("estimated = part").join(F.broadcast(ends)).select("job_id", "actual_pay", F.coalesce("estimated_pay", other).alias("estimated_pay"))
