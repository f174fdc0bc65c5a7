"""What the stored posting table overwrites: earlier versions of postings, and earlier skill demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobmarket.functions.skills import SkillRule, add_skills_column
from jobmarket.operators.history import content_hash, keyed_elements
from jobmarket.schemas import COPY_ORDER, SOURCE_COLUMNS
from jobmarket.session import written


def _by_batch(key: str) -> WindowSpec:
    """Batches in order; what was stored before them all, without a batch, comes first."""
    return Window.partitionBy(key).orderBy(F.col("batch_id").asc_nulls_first())


def posting_history(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Every version of each posting's content, with the batches between which it was current.

    ``stored`` holds the first states.  In each fetch batch the latest copy of a
    posting counts; it makes a new version when one of the 15 source columns
    differs from the state before it.  ``valid_from`` is the batch that brought
    the version (null for a stored state), ``valid_to`` the one that replaced it
    (null for the current version).

    Versions are told apart on hashes of the content; only the rows of actual
    versions are then looked up in full.
    """
    order = F.struct(*COPY_ORDER)
    elements = written(keyed_elements(responses).withColumns({"place": order, "content": content_hash()}))
    fetched = elements.groupBy("job_id", "batch_id").agg(F.max_by("content", "place").alias("content"), F.max("place").alias("place"))
    first = stored.select("job_id", F.lit(None).cast("string").alias("batch_id"), content_hash().alias("content"), F.lit(None).cast(fetched.schema["place"].dataType).alias("place"))
    before = F.lag("content").over(_by_batch("job_id"))
    changed = first.unionByName(fetched).withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("content")))
    versions = written(
        changed.select(
            "job_id", F.row_number().over(_by_batch("job_id")).alias("version"), F.col("batch_id").alias("valid_from"), F.lead("batch_id").over(_by_batch("job_id")).alias("valid_to"), "place"
        )
    )
    columns = ["job_id", "version", "valid_from", "valid_to", *SOURCE_COLUMNS]
    from_stored = stored.select("job_id", *SOURCE_COLUMNS).join(versions.where("valid_from IS NULL"), "job_id").select(*columns)
    # Logged copies of a response are equal, so one row is left of them.
    from_fetched = elements.select("job_id", "place", *SOURCE_COLUMNS).join(versions, ["job_id", "place"]).dropDuplicates(["job_id", "version"]).select(*columns)
    return from_stored.unionByName(from_fetched)


def skill_demand_history(responses: DataFrame, stored: DataFrame, rules: list[SkillRule] | None = None) -> DataFrame:
    """The number of postings per skill after each fetch batch, had the batches been merged one at a time.

    A batch changes a count only through postings whose skills it changes: each
    gives -1 for the skills it had and +1 for those it gets.  These changes are
    summed up over the batches.  Every batch of the log has rows, also one
    without a usable posting.  Skills that no posting lists have none.
    """
    copies = keyed_elements(responses).groupBy("job_id", "batch_id").agg(F.max_by(F.struct("job_description"), F.struct(*COPY_ORDER)).alias("copy"))
    # The text decides the skills, so only changed texts are searched.  The first copy always counts, as stored skills may be out of date.
    changed = copies.withColumn("before", F.lag("copy").over(_by_batch("job_id"))).where(F.col("before").isNull() | ~F.col("copy").eqNullSafe(F.col("before")))
    tagged = add_skills_column(changed.select("job_id", "batch_id", F.col("copy.job_description").alias("text")), "text", "skills", rules)
    states = stored.select("job_id", F.lit(None).cast("string").alias("batch_id"), "skills").unionByName(tagged.drop("text"))
    moved = written(states.withColumn("lost", F.lag("skills").over(_by_batch("job_id"))))

    def signed(column: str, sign: int) -> DataFrame:
        return moved.select("batch_id", F.explode(column).alias("skill"), F.lit(sign).alias("change"))

    changes = signed("skills", 1).unionByName(signed("lost", -1)).groupBy("skill", "batch_id").agg(F.sum("change").alias("change"))
    # One id per fetch run; every skill gets a row for each.
    batches = sorted(r["batch_id"] for r in responses.select("batch_id").distinct().collect())
    every = changes.select("skill").distinct().select("skill", F.explode(F.lit(batches).cast("array<string>")).alias("batch_id"), F.lit(0).cast("long").alias("change"))
    summed = changes.unionByName(every).groupBy("skill", "batch_id").agg(F.sum("change").alias("change"))
    counted = summed.select("batch_id", "skill", F.sum("change").over(_by_batch("skill")).alias("posting_count"))
    return counted.where("batch_id IS NOT NULL AND posting_count > 0")
