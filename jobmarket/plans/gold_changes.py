"""Bring the gold tables up to date by what changed in the posting table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.gold import GOLD_INPUT_COLUMNS, GOLD_TABLES, gold_tables, location_salary_trend
from jobmarket.plans.gold import gold_source_versions
from jobmarket.plans.refresh import gold_is_old
from jobmarket.plans.silver import SILVER
from jobmarket.session import written
from jobmarket.sources.tables import TableStore

#: Tables of counts, with their key and count columns.
COUNTED = {"skill_demand": ("skill", "posting_count"), "experience_requirements": ("experience_range", "count")}
LOCATIONS = "location_salary_trend"
PLACE = ["state", "city"]
FIGURES = ["count", "avg_min_salary", "avg_max_salary"]


def _changed_postings(store: TableStore, silver: str, since: int | None) -> tuple[DataFrame, DataFrame]:
    """The postings written after version ``since`` as they were then and as they are now.

    Right after a fold or without an earlier version these are all postings.
    """
    table = store.table(silver)
    current = table.current()
    now = table.read(current)
    if since is None:
        return now.limit(0), now
    then = table.read(table.at(since))
    complete, added = table.additions(current)
    if complete.version > since:
        return then, now
    paths = [a.path for a in added if a.version > since]
    if not paths:
        return then.limit(0), now.limit(0)
    ids = store.spark.read.schema("job_id string").parquet(*paths)
    return then.join(ids, "job_id", "left_semi"), now.join(ids, "job_id", "left_semi")


def _figures(tables: dict[str, DataFrame], when: str) -> DataFrame:
    """The rows of all gold tables in common columns, their figures in the column ``when``."""
    rows = []
    for name, df in tables.items():
        item, count = COUNTED.get(name, ("state", "posting_count"))
        place, means = ("city", FIGURES[1:]) if name == LOCATIONS else (None, [None, None])
        figures = [F.col(count), *(F.col(m) if m else F.lit(None).cast("double") for m in means)]
        city = F.col(place) if place else F.lit(None).cast("string")
        rows.append(df.select(F.lit(name).alias("table_name"), F.col(item).alias("item"), city.alias("city"), F.struct(*[c.alias(f) for c, f in zip(figures, FIGURES)]).alias(when)))
    return reduce(DataFrame.unionByName, rows)


def merge_gold_changes(store: TableStore, silver: str = SILVER) -> DataFrame:
    """Merge what changed in the posting table into the gold tables and return the gold rows that moved.

    Counts change by the postings written since gold was built: less what they
    counted then, plus what they count now.  Mean salaries are computed anew for
    the places of these postings alone.  Readers switch to all three tables in
    one step; if nothing moved, the tables stay as they are.

    Returns table_name, item (skill, experience range or state), city, and the
    old and new count and mean salaries; nulls stand for a missing row.
    """
    built = set(gold_source_versions(store).values())
    since = built.pop() if len(built) == 1 else None
    then, now = (df.select(*GOLD_INPUT_COLUMNS) for df in _changed_postings(store, silver, since))
    then, now = written(then), written(now)
    before, after = gold_tables(then), gold_tables(now)
    old = {name: store.read(name) if since is not None else before[name].limit(0) for name in GOLD_TABLES}
    new = {}
    for name, (key, count) in COUNTED.items():
        less = before[name].withColumn(count, -F.col(count))
        new[name] = old[name].unionByName(after[name]).unionByName(less).groupBy(key).agg(F.sum(count).alias(count)).where(F.col(count) > 0)
    places = then.select(*PLACE).unionByName(now.select(*PLACE)).distinct()
    again = location_salary_trend(store.read(silver).join(places, PLACE, "left_semi"))
    new[LOCATIONS] = old[LOCATIONS].join(places, PLACE, "left_anti").unionByName(again)
    new = {name: written(new[name]) for name in GOLD_TABLES}

    rows = _figures(old, "old").unionByName(_figures(new, "new"), allowMissingColumns=True)
    compared = rows.groupBy("table_name", "item", "city").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    columns = [F.col(f"{when}.{f}").alias(f"{when}_{f}") for f in FIGURES for when in ("old", "new")]
    moved = written(compared.where(~F.col("old").eqNullSafe(F.col("new"))).select("table_name", "item", "city", *columns))
    version = store.table(silver).current().version
    if since != version and (since is None or not moved.isEmpty() or gold_is_old(store)):
        store.write_together(new, tag=f"silver=v{version}")
    return moved
