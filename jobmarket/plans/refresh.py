"""The gated refresh: silver every run, gold only when it would change."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from jobmarket.functions.skills import SkillRule
from jobmarket.operators.merge import MergeMetrics
from jobmarket.plans.gold import gold_source_versions, run_silver_to_gold
from jobmarket.plans.silver import MOST_ADDITIONS, SILVER, fold_silver, last_content_change, reenrich_silver, run_bronze_to_silver
from jobmarket.sources.tables import TableStore


@dataclass(frozen=True)
class RefreshResult:
    """Merge counts of the silver run and whether gold was rebuilt."""

    metrics: MergeMetrics
    gold_refreshed: bool


def gold_is_old(store: TableStore) -> bool:
    """Whether a gold table is missing or was built before silver's content last changed."""
    built_from = gold_source_versions(store).values()
    latest_change = last_content_change(store)
    return None in built_from or (latest_change is not None and min(built_from) < latest_change)


def run_reenrichment(store: TableStore, silver: str = SILVER, skill_rules: list[SkillRule] | None = None) -> RefreshResult:
    """Apply the extraction rules to every stored posting anew, then rebuild gold if it is older than the result.

    A run stopped between the two is made good by the next one.
    """
    run = reenrich_silver(store, silver, skill_rules)
    refresh = gold_is_old(store)
    if refresh:
        run_silver_to_gold(store, silver)
    return RefreshResult(run.metrics, refresh)


def run_refresh(
    store: TableStore,
    responses: DataFrame,
    run_ts: datetime | None = None,
    silver: str = SILVER,
    gate_on_rows_changed: bool = False,
    batch_ids: list[str] | None = None,
) -> RefreshResult:
    """Run bronze to silver, then silver to gold when silver's content changed,
    a gold table is missing, or gold was built from an older content version.

    ``gate_on_rows_changed`` gates on rows_changed instead, which is true on
    every run that matched any row.
    """
    run = run_bronze_to_silver(store, responses, run_ts, silver, batch_ids=batch_ids)
    fold_silver(store, silver, MOST_ADDITIONS)
    changed = run.metrics.rows_changed_flag if gate_on_rows_changed else run.metrics.silver_rows_changed
    refresh = changed or gold_is_old(store)
    if refresh:
        run_silver_to_gold(store, silver)
    return RefreshResult(run.metrics, refresh)
