"""Gold aggregates over the posting table: skill demand, experience ranges, pay by place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.experience import experience_range, experience_range_sql
from jobmarket.functions.salary import (
    add_annual_salary_columns,
    annual_bounds_sql,
    cents_mean,
    cents_mean_sql,
    cents_sum,
    is_exact,
    cents_sum_sql,
)

GOLD_TABLES = ("skill_demand", "experience_requirements", "location_salary_trend")
# Silver columns the gold aggregates read.
GOLD_INPUT_COLUMNS = [
    "skills", "extracted_min_years_experience", "state", "city", "min_salary", "max_salary", "salary_period",
]


def skill_demand(silver: DataFrame) -> DataFrame:
    """Array elements per skill value over all rows: skill, posting_count.

    A skill listed twice in one array counts twice; null elements form one
    null-skill row.  Partial aggregation absorbs hot skills before the shuffle.
    """
    return (
        silver.select(F.explode("skills").alias("skill"))
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("posting_count"))
    )


def with_experience_range(silver: DataFrame, years_col: str = "extracted_min_years_experience") -> DataFrame:
    """Add ``experience_range`` from the minimum years column."""
    return silver.withColumn("experience_range", experience_range(F.col(years_col)))


def experience_requirements(silver: DataFrame) -> DataFrame:
    """Rows per experience range: experience_range, count."""
    return with_experience_range(silver.select("extracted_min_years_experience")).groupBy(
        "experience_range"
    ).agg(F.count(F.lit(1)).alias("count"))


def usable_salaries(silver: DataFrame) -> DataFrame:
    """Rows whose two yearly bounds are both known, with those bounds added."""
    return add_annual_salary_columns(silver).where(
        F.col("min_salary_annual").isNotNull() & F.col("max_salary_annual").isNotNull()
    )


def mean_salaries_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """posting_count and the cent-exact means of both yearly bounds per key.

    Amounts are summed as whole cents, so the result does not depend on the
    order rows are added in, and rounded half up in integer arithmetic.  A group
    that holds an amount too large for that, or NaN, gets its floating-point mean.
    """
    low, high = F.col("min_salary_annual"), F.col("max_salary_annual")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posting_count"),
        cents_sum(F.col("min_salary_annual")).alias("__min_cents"),
        cents_sum(F.col("max_salary_annual")).alias("__max_cents"),
        F.every(is_exact(low)).alias("__min_exact"),
        F.every(is_exact(high)).alias("__max_exact"),
        F.round(F.avg(low), 2).alias("__min_mean"),
        F.round(F.avg(high), 2).alias("__max_mean"),
    )
    return agg.select(
        *keys,
        "posting_count",
        F.when(F.col("__min_exact"), cents_mean("__min_cents", "posting_count")).otherwise(F.col("__min_mean")).alias("avg_min_salary"),
        F.when(F.col("__max_exact"), cents_mean("__max_cents", "posting_count")).otherwise(F.col("__max_mean")).alias("avg_max_salary"),
    )


def location_salary_trend(silver: DataFrame) -> DataFrame:
    """Per (state, city) with both set: count and mean yearly bounds of usable salaries."""
    rows = silver.select("state", "city", "min_salary", "max_salary", "salary_period").where(
        F.col("state").isNotNull() & F.col("city").isNotNull()
    )
    return mean_salaries_by(usable_salaries(rows), ["state", "city"])


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The three gold aggregates of a silver table, by name."""
    return {
        "skill_demand": skill_demand(silver),
        "experience_requirements": experience_requirements(silver),
        "location_salary_trend": location_salary_trend(silver),
    }


# Reference SQL (DuckDB, over a view named job_postings) for each gold table.
SKILL_DEMAND_SQL = """
SELECT s.skill, count(*) AS posting_count
FROM job_postings p, unnest(p.skills) AS s(skill)
GROUP BY s.skill
"""

EXPERIENCE_REQUIREMENTS_SQL = f"""
SELECT {experience_range_sql()} AS experience_range, count(*) AS count
FROM job_postings GROUP BY 1
"""

LOCATION_SALARY_TREND_SQL = f"""
WITH a AS ({annual_bounds_sql()}),
g AS (
  SELECT state, city, count(*) AS n,
         {cents_sum_sql('min_salary_annual')} AS lo, {cents_sum_sql('max_salary_annual')} AS hi
  FROM a
  WHERE state IS NOT NULL AND city IS NOT NULL
    AND min_salary_annual IS NOT NULL AND max_salary_annual IS NOT NULL
  GROUP BY state, city
)
SELECT state, city, n AS posting_count,
       {cents_mean_sql('lo', 'n')} AS avg_min_salary, {cents_mean_sql('hi', 'n')} AS avg_max_salary
FROM g
"""
