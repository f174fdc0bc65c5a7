"""Candidates for new entries of the skill dictionary, mined from posting texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.skills import SkillRule, skills_array
from jobmarket.session import written

#: Where sentences end, and what stands between the items of one.
SENTENCE_END = r"[\r\n]+|[.!?;](?=\s|$)"
BETWEEN_ITEMS = r"\s*[,()•:]\s*|\s+/\s+|\s+(?:and|or|plus|with|in|using|on|is|are|of)\s+"
#: The longest phrase suggested.
MOST_WORDS = 3
#: Postings that must name a phrase.
LEAST_POSTINGS = 3
#: The share of known skills among all phrases in the same surroundings.
LEAST_FIT = 0.5


def suggest_skills(
    postings: DataFrame,
    text_column: str = "job_description",
    rules: list[SkillRule] | None = None,
    least_postings: int = LEAST_POSTINGS,
    least_fit: float = LEAST_FIT,
) -> DataFrame:
    """Phrases that stand where postings otherwise name known skills, but which no rule knows.

    Sentences are cut into items, such as those of a list.  The surroundings of
    an item are what separates it from its neighbours and these themselves, any
    known skill counting as the same neighbour.  Surroundings are as good as the
    share of known skills among all items in them.  So "Zig" in "experience with
    Python, Zig and SQL" fits, while "experience" and company names don't.

    Returns ``phrase`` (lower-case), ``postings`` that name it, and ``fit``, the
    mean share of known skills in its surroundings.  Null and empty texts have
    no items.
    """
    numbered = postings.select(F.monotonically_increasing_id().alias("posting"), text_column)
    sentences = numbered.select("posting", F.posexplode(F.split(F.lower(text_column), SENTENCE_END)).alias("sentence", "text"))
    trimmed = sentences.withColumn("text", F.regexp_replace("text", r"^[\s•*\-]+|\s+$", "")).where("text != ''")
    cut = trimmed.withColumn("between", F.regexp_extract_all("text", F.lit(BETWEEN_ITEMS), F.lit(0)))
    items = written(cut.select("posting", "sentence", "between", F.posexplode(F.split("text", BETWEEN_ITEMS)).alias("place", "item")))
    short = F.col("item").rlike(r"\p{L}") & (F.size(F.split("item", r"\s+")) <= MOST_WORDS)
    # Each distinct item is matched with the rules once.
    known = items.select("item").distinct().where(short).withColumn("known", F.size(skills_array(F.col("item"), rules)) > 0)
    parts = items.join(known, "item", "left").groupBy("posting", "sentence").agg(
        F.first("between").alias("between"), F.array_sort(F.collect_list(F.struct("place", "item", "known"))).alias("items")
    )

    def neighbour(place: Column) -> Column:
        found = F.when(place >= 0, F.get("items", place))
        return F.when(found["known"], F.lit("<skill>")).otherwise(F.coalesce(found["item"], F.lit("")))

    def placed(item: Column, i: Column) -> Column:
        separator = lambda k: F.trim(F.coalesce(F.when(k >= 0, F.get("between", k)), F.lit("")))
        return F.struct(item["item"].alias("item"), item["known"].alias("known"), F.array(neighbour(i - 1), separator(i - 1), separator(i), neighbour(i + 1)).alias("around"))

    found = written(parts.select("posting", F.explode(F.transform("items", placed)).alias("i")).select("posting", "i.*").where("known IS NOT NULL"))
    quality = found.groupBy("around").agg(F.avg(F.col("known").cast("double")).alias("share"))
    counted = found.where("NOT known").join(quality, "around").groupBy(F.col("item").alias("phrase")).agg(
        F.count_distinct("posting").alias("postings"), F.round(F.avg("share"), 3).alias("fit")
    )
    return counted.where((F.col("postings") >= least_postings) & (F.col("fit") >= least_fit))
