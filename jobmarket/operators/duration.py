"""How long postings stay online, with those still open counted as far as seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.dates import utc_date
from jobmarket.functions.skills import SkillRule, add_skills_column
from jobmarket.operators.postings import flatten_postings
from jobmarket.schemas import COPY_ORDER
from jobmarket.session import written

#: A posting not fetched for this many days is closed.
CLOSED_AFTER_DAYS = 7


def median_duration(lengths: Column) -> Column:
    """Kaplan-Meier median of ``lengths``: an array of (days, closed, postings) structs with distinct, ascending days.

    The first length at which no more than half of the postings are expected to
    be open; null if they stay above it.
    """
    start = F.struct(F.lit(1.0).alias("share"), F.aggregate(lengths, F.lit(0).cast("long"), lambda n, x: n + x["postings"]).alias("open"), F.lit(None).cast("int").alias("median"))

    def step(state: Column, x: Column) -> Column:
        share = state["share"] * (1 - x["closed"] / state["open"])
        reached = (x["closed"] > 0) & (share <= 0.5 + 1e-9)
        return F.struct(share.alias("share"), (state["open"] - x["postings"]).alias("open"), F.coalesce(state["median"], F.when(reached, x["days"])).alias("median"))

    return F.aggregate(lengths, start, step, lambda state: state["median"])


def time_on_market_by_skill(
    responses: DataFrame, stored: DataFrame, closed_after_days: int = CLOSED_AFTER_DAYS, rules: list[SkillRule] | None = None
) -> DataFrame:
    """Per skill: postings, those still open, and the median number of days online.

    Postings in ``stored`` are left out, as they began before the log.  A
    posting runs from its first to its last fetch date, both counted.  It is
    open if it was fetched less than ``closed_after_days`` before the last date
    of the log.
    """
    elements = flatten_postings(responses, drop_copies=False).withColumn("day", utc_date(F.col("fetched_at")))
    latest = F.max_by(F.struct("job_description"), F.struct(*COPY_ORDER))
    # Elements without a job_id form one row: they only count for the last date of the log.
    seen = elements.groupBy("job_id").agg(F.min("day").alias("first"), F.max("day").alias("last"), F.when(F.col("job_id").isNotNull(), latest["job_description"]).alias("text"))
    earlier = stored.select("job_id", F.lit(True).alias("earlier")).distinct()
    counted = seen.join(earlier, "job_id", "left").withColumn("text", F.when(F.col("earlier").isNull(), F.col("text")))
    tagged = written(add_skills_column(counted, "text", "skills", rules).select("first", "last", "skills"))
    end = tagged.agg(F.max("last")).first()[0]
    closed = F.datediff(F.lit(end).cast("date"), "last") >= closed_after_days
    runs = tagged.select(F.explode("skills").alias("skill"), (F.datediff("last", "first") + 1).alias("days"), closed.alias("closed"))
    # At most one row per skill and number of days.
    lengths = runs.groupBy("skill", "days").agg(F.count_if("closed").alias("closed"), F.count(F.lit(1)).alias("postings"))
    by_skill = lengths.groupBy("skill").agg(
        F.sum("postings").alias("postings"), F.sum(F.col("postings") - F.col("closed")).alias("open_postings"), F.array_sort(F.collect_list(F.struct("days", "closed", "postings"))).alias("lengths")
    )
    return by_skill.select("skill", "postings", "open_postings", median_duration(F.col("lengths")).alias("median_days"))
