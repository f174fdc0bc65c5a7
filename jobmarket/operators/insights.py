"""Dashboard figures computed from the gold aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.experience import chart_position
from jobmarket.operators.gold import EXPERIENCE_REQUIREMENTS_SQL, LOCATION_SALARY_TREND_SQL, SKILL_DEMAND_SQL
from jobmarket.operators.ranking import rank_all, top_n


def kpi_distinct_skills(skill_demand: DataFrame) -> DataFrame:
    """One row: distinct_skills, the rows of skill_demand (a null skill counts)."""
    return skill_demand.agg(F.count(F.lit(1)).alias("distinct_skills"))


def top_skill_value(skill_demand: DataFrame):
    """Scalar column: the non-null skill with most postings, ties to the smallest name."""
    return (
        skill_demand.where(F.col("skill").isNotNull())
        .agg(F.min_by(F.col("skill"), F.struct(-F.col("posting_count"), F.col("skill"))).alias("s"))
        .scalar()
    )


def kpi_top_skill(skill_demand: DataFrame) -> DataFrame:
    """One row: top_skill, null when no skill is known."""
    spark = skill_demand.sparkSession
    return spark.range(1).select(top_skill_value(skill_demand).alias("top_skill"))


def kpi_cities_hiring(location_salary: DataFrame) -> DataFrame:
    """One row: cities_hiring, the (state, city) pairs with a usable salary."""
    return location_salary.agg(F.count(F.lit(1)).alias("cities_hiring"))


def market_kpis(skill_demand: DataFrame, location_salary: DataFrame) -> DataFrame:
    """The headline strip as one row, from scalar subqueries (no join needed)."""
    spark = skill_demand.sparkSession
    return spark.range(1).select(
        skill_demand.agg(F.count(F.lit(1))).scalar().alias("distinct_skills"),
        top_skill_value(skill_demand).alias("top_skill"),
        location_salary.agg(F.count(F.lit(1))).scalar().alias("cities_hiring"),
    )


def top_skills(skill_demand: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` (5 to 40) most demanded non-null skills with ranks."""
    if not 5 <= n <= 40:
        raise ValueError("n must be between 5 and 40")
    known = skill_demand.where(F.col("skill").isNotNull())
    return top_n(known, [F.desc("posting_count"), F.asc("skill")], n).select("skill", "posting_count", "rank")


def experience_chart_order(experience: DataFrame) -> DataFrame:
    """Experience rows with their fixed chart position."""
    return experience.select("experience_range", "count", chart_position(F.col("experience_range")).alias("chart_position"))


def distinct_states(location_salary: DataFrame) -> DataFrame:
    """States of the location table in code-point order with 1-based positions."""
    states = location_salary.select("state").distinct()
    return rank_all(states, [F.asc("state")], "position")


def filter_states(location_salary: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Rows whose state is one of ``states``; an empty choice keeps every row."""
    if not states:
        return location_salary
    return location_salary.where(F.col("state").isin(list(states)))


def order_by_demand(location_salary: DataFrame) -> DataFrame:
    """Location rows ranked by posting_count descending, then state, then city."""
    ranked = rank_all(
        location_salary.select("state", "city", "posting_count"),
        [F.desc("posting_count"), F.asc("state"), F.asc("city")],
        "demand_rank",
    )
    return ranked


# Reference SQL (DuckDB, over a view named job_postings) for the figures above.
_SKILL_DEMAND = f"({SKILL_DEMAND_SQL})"
_LOCATIONS = f"({LOCATION_SALARY_TREND_SQL})"
_TOP_SKILL = f"""(SELECT skill FROM {_SKILL_DEMAND} WHERE skill IS NOT NULL
                 ORDER BY posting_count DESC, skill LIMIT 1)"""

KPI_DISTINCT_SKILLS_SQL = f"SELECT count(*) AS distinct_skills FROM {_SKILL_DEMAND}"
KPI_TOP_SKILL_SQL = f"SELECT {_TOP_SKILL} AS top_skill"
KPI_CITIES_HIRING_SQL = f"SELECT count(*) AS cities_hiring FROM {_LOCATIONS}"
MARKET_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM {_SKILL_DEMAND}) AS distinct_skills, {_TOP_SKILL} AS top_skill,
       (SELECT count(*) FROM {_LOCATIONS}) AS cities_hiring
"""
TOP_SKILLS_SQL = f"""
SELECT skill, posting_count, CAST(row_number() OVER (ORDER BY posting_count DESC, skill) AS INTEGER) AS rank
FROM {_SKILL_DEMAND} WHERE skill IS NOT NULL ORDER BY posting_count DESC, skill LIMIT 15
"""
EXPERIENCE_CHART_ORDER_SQL = f"""
SELECT experience_range, count,
       CAST(list_position(['0-2', '3-5', '5-8', '8+', 'Not Found'], experience_range) AS INTEGER) AS chart_position
FROM ({EXPERIENCE_REQUIREMENTS_SQL})
"""
DISTINCT_STATES_SQL = f"""
SELECT state, CAST(row_number() OVER (ORDER BY state) AS INTEGER) AS position
FROM (SELECT DISTINCT state FROM {_LOCATIONS})
"""
FILTER_STATES_SQL = f"SELECT * FROM {_LOCATIONS}"
ORDER_BY_DEMAND_SQL = f"""
SELECT state, city, posting_count,
       CAST(row_number() OVER (ORDER BY posting_count DESC, state, city) AS INTEGER) AS demand_rank
FROM {_LOCATIONS}
"""
