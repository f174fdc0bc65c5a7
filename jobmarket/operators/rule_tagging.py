"""Tagging with a rule table of any size: rules are rows to join with, not code.

A whole-word alias can only occur in a text that has its words.  So the words
of every text are joined with one word of each alias.  An alias that is a
single word has then been found; longer ones are looked for in the few texts
that have the word.  Only substrings, regular expressions and aliases without
a plain word are compiled into column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.matching import (
    ANY_CASE,
    ASCII_LOWER,
    ASCII_UPPER,
    NON_WORD_RUN,
    NOT_AFTER_WORD,
    NOT_BEFORE_WORD,
    WORD,
    any_pattern_matches,
)
from jobmarket.functions.skills import SKILLS_PER_PROJECTION, TableRule, compile_table_rule

#: Letters beyond ASCII that equal the letters s, k, i and i when case is ignored.
FOLDED = "ſKİı"


def folded_words(text: Column) -> Column:
    """The distinct words of a text, with every letter that equals an ASCII letter when case is ignored as that letter."""
    return F.array_distinct(F.split(F.translate(text, ASCII_UPPER + FOLDED, ASCII_LOWER + "skii"), NON_WORD_RUN))


def enabled_rules(rules: DataFrame) -> DataFrame:
    """Rules with an alias (rule_id, skill, mode, and alias without surrounding white space).

    ``anchor`` is the longest plain ASCII word of a whole-word alias, in lower
    case; null for other modes and for aliases without such a word.
    """
    trimmed = F.regexp_replace("alias", r"(?U)^\s+|\s+$", "")
    words = F.filter(F.split("alias", NON_WORD_RUN), lambda w: w.rlike("^[A-Za-z0-9_]+$"))
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w), F.lower(w).alias("word")))).getField("word")
    enabled = rules.where(F.col("alias").isNotNull()).select("rule_id", "skill", "mode", trimmed.alias("alias"))
    return enabled.withColumn("anchor", F.when(F.lower(F.trim("mode")) == WORD, longest))


def rule_matches(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Which of the ``enabled_rules`` match which text: distinct pairs of text_id and rule_id.

    ``texts`` has the columns text_id and text; equal texts share an id.
    """
    by_word = rules.where(F.col("anchor").isNotNull())
    single = F.lower("alias") == F.col("anchor")
    escaped = F.regexp_replace("alias", r"([\\()\[\]{}|.*+?^$])", r"\\$1")
    pattern = F.when(~single, F.concat(F.lit(ANY_CASE + NOT_AFTER_WORD), escaped, F.lit(NOT_BEFORE_WORD)))
    words = texts.select("text_id", F.explode(folded_words(F.col("text"))).alias("anchor"))
    met = words.join(by_word.select("anchor", "rule_id", pattern.alias("pattern")), "anchor").select("text_id", "rule_id", "pattern")
    found = [met.where(F.col("pattern").isNull()).select("text_id", "rule_id")]

    longer = met.where(F.col("pattern").isNotNull()).groupBy("text_id").agg(F.collect_set(F.struct("rule_id", "pattern")).alias("longer"))
    confirmed = F.filter("longer", lambda rule: F.regexp_like("text", rule.getField("pattern")))
    found.append(texts.join(longer, "text_id").select("text_id", F.explode(F.transform(confirmed, lambda rule: rule.getField("rule_id"))).alias("rule_id")))

    compiled = [TableRule(*row) for row in rules.where(F.col("anchor").isNull()).select("rule_id", "skill", "alias", "mode").orderBy("rule_id").collect()]
    text, lowered = F.col("text"), F.lower(F.translate("text", FOLDED, "skii"))
    for i in range(0, len(compiled), SKILLS_PER_PROJECTION):
        matches = [F.when(any_pattern_matches(text, lowered, [compile_table_rule(r)]), F.lit(r.rule_id)) for r in compiled[i : i + SKILLS_PER_PROJECTION]]
        ids = F.array_compact(F.array(*matches)).cast("array<bigint>")
        found.append(texts.select("text_id", F.explode(ids).alias("rule_id")))
    return reduce(DataFrame.unionByName, found).distinct()


def _with_text_id(postings: DataFrame, text_col: str) -> DataFrame:
    return postings.withColumn("text_id", F.unhex(F.sha2(F.col(text_col), 256)))


def tag_with_rule_table(
    postings: DataFrame, rules: DataFrame, text_col: str = "job_description", output_col: str = "skills"
) -> DataFrame:
    """job_id and the skills of ``rules`` (rule_id, skill, alias, mode) found in
    ``text_col``, ordered by each skill's smallest rule id.

    Rules without an alias are disabled.  A null text has no skills.
    """
    enabled = enabled_rules(rules)
    known = _with_text_id(postings.select("job_id", text_col), text_col)
    texts = known.where(F.col(text_col).isNotNull()).select("text_id", F.col(text_col).alias("text"))
    places = enabled.groupBy("skill").agg(F.min("rule_id").alias("place"))
    skills = enabled.select("rule_id", "skill").join(places, "skill")
    listed = F.transform(F.array_sort(F.collect_set(F.struct("place", "skill"))), lambda s: s.getField("skill"))
    tagged = rule_matches(texts, enabled).join(skills, "rule_id").groupBy("text_id").agg(listed.alias(output_col))
    return known.select("job_id", "text_id").join(tagged, "text_id", "left").select("job_id", F.coalesce(output_col, F.array().cast("array<string>")).alias(output_col))


def skill_rule_hits(postings: DataFrame, rules: DataFrame, text_col: str = "job_description") -> DataFrame:
    """Per enabled rule: rule_id, skill, mode and hits, the postings it matches.

    Postings are counted per text first, so a text that many share is matched
    and joined once.  Rules that match nothing get 0.
    """
    enabled = enabled_rules(rules)
    known = _with_text_id(postings.select(text_col), text_col).where(F.col(text_col).isNotNull())
    uses = known.groupBy("text_id").agg(F.count(F.lit(1)).alias("uses"))
    matches = rule_matches(known.select("text_id", F.col(text_col).alias("text")), enabled)
    hits = matches.join(uses, "text_id").groupBy("rule_id").agg(F.sum("uses").alias("hits"))
    return enabled.select("rule_id", "skill", "mode").join(hits, "rule_id", "left").select(
        "rule_id", "skill", "mode", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")
    )
