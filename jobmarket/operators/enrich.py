"""Enrichment of postings with skills, minimum years and education level."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.education import education_level
from jobmarket.functions.experience import min_years
from jobmarket.functions.skills import SkillRule, add_skills_column
from jobmarket.schemas import SILVER_COLUMNS


def run_timestamp(run_ts: datetime | None) -> Column:
    """The run-wide ingestion time: a fixed instant when given, else now."""
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def enrich_postings(
    postings: DataFrame,
    run_ts: datetime | None = None,
    text_col: str = "job_description",
    skill_rules: list[SkillRule] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Add _ingested_at and the three derived columns; returns the 20 silver
    columns followed by the ``keep`` columns."""
    text = F.col(text_col)
    out = postings.withColumn("_ingested_at", run_timestamp(run_ts))
    out = add_skills_column(out, text_col, "skills", skill_rules)
    out = out.withColumns(
        {
            "extracted_min_years_experience": min_years(text),
            "extracted_education_level": education_level(text),
        }
    )
    return out.select(*SILVER_COLUMNS, *keep)
