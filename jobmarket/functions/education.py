"""Highest education level a posting text mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.matching import REGEX, any_pattern_matches, compile_alias, contains_any
from jobmarket.functions.rules import EDUCATION_GUARDS, EDUCATION_LEVELS


def education_level(text: Column) -> Column:
    """The first level, from the top, one of whose triggers occurs; else null."""
    lowered = F.lower(text)
    hits = [
        F.when(
            contains_any(lowered, EDUCATION_GUARDS[level]) & any_pattern_matches(text, lowered, [compile_alias(p, REGEX) for p in triggers]), F.lit(level)
        )
        for level, triggers in EDUCATION_LEVELS
    ]
    return F.coalesce(*hits)


def add_education_level_column(
    df: DataFrame,
    text_col: str = "job_description",
    output_col: str = "extracted_education_level",
) -> DataFrame:
    """Add the education level extracted from ``text_col``."""
    return df.withColumn(output_col, education_level(F.col(text_col)))
