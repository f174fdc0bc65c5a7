"""The gold job: rebuild the aggregate tables from the stored posting table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobmarket.operators.gold import (
    EXPERIENCE_REQUIREMENTS_SQL,
    GOLD_INPUT_COLUMNS,
    GOLD_TABLES,
    LOCATION_SALARY_TREND_SQL,
    SKILL_DEMAND_SQL,
    gold_tables,
)
from jobmarket.plans.silver import SILVER
from jobmarket.sources.tables import TableStore


def run_silver_to_gold(store: TableStore, silver: str = SILVER) -> DataFrame:
    """Overwrite skill_demand, experience_requirements and location_salary_trend.

    Readers switch to the new versions of all three in one step, so they never
    see tables of different runs, also after a stop midway; row counts are
    observed during the writes.  Returns table_name and row_count per table.
    Every gold table records the silver version it was built from.
    """
    table = store.table(silver)
    version = table.current()
    if version is None:
        raise FileNotFoundError(f"no {silver} table to aggregate")
    # The three aggregates need seven narrow columns; one scan of silver feeds
    # all three through a persisted projection (descriptions never read).
    source = table.read(version).select(*GOLD_INPUT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = gold_tables(source)
        seen = {name: Observation(f"gold_{name}") for name in tables}
        observed = {name: df.observe(seen[name], F.count(F.lit(1)).alias("rows")) for name, df in tables.items()}
        store.write_together(observed, tag=f"silver=v{version.version}")
        counts = [(name, int(observation.get["rows"])) for name, observation in seen.items()]
    finally:
        source.unpersist()
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")


def gold_source_versions(store: TableStore) -> dict[str, int | None]:
    """The silver version each gold table was built from; None when missing."""
    out: dict[str, int | None] = {}
    for name in GOLD_TABLES:
        v = store.table(name).current()
        out[name] = int(v.tag.split("=v", 1)[1]) if v is not None and v.tag and "=v" in v.tag else None
    return out


# Reference SQL (DuckDB, over a view named job_postings): rows written per gold table.
SILVER_TO_GOLD_SQL = f"""
SELECT 'skill_demand' AS table_name, count(*) AS row_count FROM ({SKILL_DEMAND_SQL})
UNION ALL
SELECT 'experience_requirements', count(*) FROM ({EXPERIENCE_REQUIREMENTS_SQL})
UNION ALL
SELECT 'location_salary_trend', count(*) FROM ({LOCATION_SALARY_TREND_SQL})
"""
