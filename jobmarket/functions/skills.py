"""Skill tagging: a posting text becomes an ordered array of canonical skill names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.matching import (
    CompiledPattern,
    any_pattern_matches,
    compile_alias,
    compile_dictionary_alias,
    token_set,
)
from jobmarket.functions.rules import SKILL_DICTIONARY

# Skills per projection.  Splitting a large rule set over several projections
# keeps each generated method small enough for whole-stage code generation.
SKILLS_PER_PROJECTION = 100


@dataclass(frozen=True)
class SkillRule:
    """One canonical skill and the compiled patterns of all its aliases."""

    skill: str
    patterns: tuple[CompiledPattern, ...]


def dictionary_rules(dictionary: dict[str, dict[str, list[str]]] = SKILL_DICTIONARY) -> list[SkillRule]:
    """Compile a category -> skill -> aliases dictionary, keeping its order."""
    return [
        SkillRule(skill, tuple(compile_dictionary_alias(a) for a in aliases))
        for skills in dictionary.values()
        for skill, aliases in skills.items()
    ]


DEFAULT_RULES: list[SkillRule] = dictionary_rules()


def skill_matches(text: Column, rules: list[SkillRule]) -> list[Column]:
    """One boolean column per rule, in rule order.

    The text's words are split once and intersected with the single-word
    aliases; those aliases are then decided by membership in that small
    array.  Other aliases use a guarded regex on the original text.
    """
    lowered = F.lower(text)
    tokens = token_set(text, [p for r in rules for p in r.patterns])
    return [any_pattern_matches(text, lowered, list(r.patterns), tokens) for r in rules]


def skills_array(text: Column, rules: list[SkillRule] | None = None) -> Column:
    """Array of the canonical names whose aliases occur in ``text``, in rule order.

    Each name appears once; null or empty text gives an empty array, never null.
    """
    rules = DEFAULT_RULES if rules is None else rules
    if not rules:
        return F.array().cast("array<string>")
    tags = [F.when(m, F.lit(r.skill)) for r, m in zip(rules, skill_matches(text, rules))]
    # array_except drops the nulls of unmatched rules without a lambda, so the
    # projection stays inside whole-stage code generation.
    return F.array_except(F.array(*tags), F.array(F.lit(None).cast("string")))


def add_skills_column(
    df: DataFrame,
    text_col: str = "job_description",
    output_col: str = "skills",
    rules: list[SkillRule] | None = None,
) -> DataFrame:
    """Add ``output_col``: the skills of ``rules`` (default dictionary) found in ``text_col``.

    Large rule sets are evaluated in several projections of at most
    ``SKILLS_PER_PROJECTION`` skills whose partial arrays are concatenated in
    order.
    """
    rules = DEFAULT_RULES if rules is None else rules
    chunks = [rules[i : i + SKILLS_PER_PROJECTION] for i in range(0, len(rules), SKILLS_PER_PROJECTION)]
    if len(chunks) <= 1:
        return df.withColumn(output_col, skills_array(F.col(text_col), rules))
    parts = [f"__skills_part_{i}" for i in range(len(chunks))]
    for name, chunk in zip(parts, chunks):
        df = df.withColumn(name, skills_array(F.col(text_col), chunk))
    return df.withColumn(output_col, F.concat(*[F.col(p) for p in parts])).drop(*parts)


@dataclass(frozen=True)
class TableRule:
    """One row of a tagging rule table; a null alias disables the rule."""

    rule_id: int
    skill: str
    alias: str | None
    mode: str


def compile_table_rule(rule: TableRule) -> CompiledPattern:
    """An enabled rule's pattern: the trimmed alias read in the rule's mode."""
    return compile_alias(rule.alias.strip(), rule.mode.strip().lower(), own_rules=False)
