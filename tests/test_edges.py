"""Edge cases of the headline figures, the state filter and the approximate reports."""

import math

import pytest
from pyspark.sql import functions as F

from jobmarket import reports
from jobmarket.operators import analytics, history, insights
from jobmarket.operators.gold import location_salary_trend, skill_demand
from jobmarket.operators.gold import usable_salaries
from jobmarket.operators.postings import flatten_postings


def test_headline_strip_on_empty_input(spark, sf001):
    empty = reports.postings_table(spark, sf001).limit(0)
    row = insights.market_kpis(skill_demand(empty), location_salary_trend(empty)).first()
    assert tuple(row) == (0, None, 0)
    assert insights.kpi_top_skill(skill_demand(empty)).first()["top_skill"] is None


def test_top_skill_ties_go_to_the_smaller_name(spark):
    demand = spark.createDataFrame([("b", 3), ("a", 3), (None, 9), ("c", 1)], "skill string, posting_count bigint")
    assert insights.kpi_top_skill(demand).first()["top_skill"] == "a"
    assert [r["skill"] for r in insights.top_skills(demand, 5).collect()] == ["a", "b", "c"]
    with pytest.raises(ValueError):
        insights.top_skills(demand, 41)


def test_filter_states(spark, sf001):
    loc = reports.location_salary_trend(spark, sf001)
    some = [r["state"] for r in loc.select("state").distinct().limit(2).collect()]
    picked = insights.filter_states(loc, some)
    assert {r["state"] for r in picked.collect()} == set(some)
    assert insights.filter_states(loc, []).count() == loc.count()


def test_approximate_reports_within_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.1"
    raw = reports.responses_table(spark, tables)
    elements = flatten_postings(raw, drop_copies=False)
    exact = {
        r["state"]: r["n"]
        for r in elements.where(F.col("state").isNotNull() & F.col("employer_name").isNotNull())
        .groupBy("state").agg(F.count_distinct("employer_name").alias("n")).collect()
    }
    approx = {r["state"]: r["employers_estimate"] for r in history.approx_distinct_employers_by_state(raw).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 20 else 0.05 * n), k
    postings = reports.postings_table(spark, tables)
    got = analytics.approx_salary_percentiles_by_state(postings).collect()
    rows = usable_salaries(postings.where(F.col("state").isNotNull()))
    values = {}
    for r in rows.select("state", "max_salary_annual").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in got:
        vals = sorted(values[r["state"]])
        n = len(vals)
        assert r["posting_count"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r["state"], name)


def test_range_counts_sum_to_rows(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        total = reports.postings_table(spark, tables).count()
        for fn in (reports.experience_requirements, reports.education_distribution, reports.education_by_experience):
            assert fn(spark, tables).agg(F.sum("count")).first()[0] == total
