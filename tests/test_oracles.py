"""Stored-table reports agree with their reference SQL on real and odd tables."""

import pytest

from jobmarket import reports
from jobmarket.operators import analytics, gold, insights, reposts
from jobmarket.plans import gold as gold_job
from tests.oracle import assert_same

CASES = {
    "skill_demand": (reports.skill_demand, gold.SKILL_DEMAND_SQL),
    "experience_requirements": (reports.experience_requirements, gold.EXPERIENCE_REQUIREMENTS_SQL),
    "location_salary_trend": (reports.location_salary_trend, gold.LOCATION_SALARY_TREND_SQL),
    "bucket_experience": (reports.bucket_experience, analytics.BUCKET_EXPERIENCE_SQL),
    "annualize_salary": (reports.annualize_salary, analytics.ANNUALIZE_SALARY_SQL),
    "salary_anomalies": (reports.salary_anomalies, analytics.SALARY_ANOMALIES_SQL),
    "skill_demand_by_state": (reports.skill_demand_by_state, analytics.SKILL_DEMAND_BY_STATE_SQL),
    "skill_demand_by_month": (reports.skill_demand_by_month, analytics.SKILL_DEMAND_BY_MONTH_SQL),
    "salary_by_skill": (reports.salary_by_skill, analytics.SALARY_BY_SKILL_SQL),
    "experience_by_skill": (reports.experience_by_skill, analytics.EXPERIENCE_BY_SKILL_SQL),
    "skill_cooccurrence": (reports.skill_cooccurrence, analytics.SKILL_COOCCURRENCE_SQL),
    "employer_skill_profile": (reports.employer_skill_profile, analytics.EMPLOYER_SKILL_PROFILE_SQL),
    "salary_by_state": (reports.salary_by_state, analytics.SALARY_BY_STATE_SQL),
    "salary_by_experience_bucket": (reports.salary_by_experience_bucket, analytics.SALARY_BY_EXPERIENCE_BUCKET_SQL),
    "education_distribution": (reports.education_distribution, analytics.EDUCATION_DISTRIBUTION_SQL),
    "education_by_experience": (reports.education_by_experience, analytics.EDUCATION_BY_EXPERIENCE_SQL),
    "remote_share_by_state": (reports.remote_share_by_state, analytics.REMOTE_SHARE_BY_STATE_SQL),
    "employment_type_mix": (reports.employment_type_mix, analytics.EMPLOYMENT_TYPE_MIX_SQL),
    "publisher_share": (reports.publisher_share, analytics.PUBLISHER_SHARE_SQL),
    "top_employers": (reports.top_employers, analytics.TOP_EMPLOYERS_SQL),
    "posting_volume_by_week": (reports.posting_volume_by_week, analytics.POSTING_VOLUME_BY_WEEK_SQL),
    "kpi_distinct_skills": (reports.kpi_distinct_skills, insights.KPI_DISTINCT_SKILLS_SQL),
    "kpi_top_skill": (reports.kpi_top_skill, insights.KPI_TOP_SKILL_SQL),
    "kpi_cities_hiring": (reports.kpi_cities_hiring, insights.KPI_CITIES_HIRING_SQL),
    "market_kpis": (reports.market_kpis, insights.MARKET_KPIS_SQL),
    "top_skills": (reports.top_skills, insights.TOP_SKILLS_SQL),
    "experience_chart_order": (reports.experience_chart_order, insights.EXPERIENCE_CHART_ORDER_SQL),
    "distinct_states": (reports.distinct_states, insights.DISTINCT_STATES_SQL),
    "filter_states": (reports.filter_states, insights.FILTER_STATES_SQL),
    "order_by_demand": (reports.order_by_demand, insights.ORDER_BY_DEMAND_SQL),
    "extract_min_years": (reports.extract_min_years, analytics.EXTRACT_MIN_YEARS_SQL),
    "salary_by_employment_type": (reports.salary_by_employment_type, analytics.SALARY_BY_EMPLOYMENT_TYPE_SQL),
    "skill_growth_by_month": (reports.skill_growth_by_month, analytics.SKILL_GROWTH_BY_MONTH_SQL),
    "silver_to_gold": (reports.silver_to_gold, gold_job.SILVER_TO_GOLD_SQL),
    "skill_demand_by_seniority": (reports.skill_demand_by_seniority, analytics.SKILL_DEMAND_BY_SENIORITY_SQL),
    "employer_repost_rate": (reports.employer_repost_rate, reposts.EMPLOYER_REPOST_RATE_SQL),
    "remote_salary_gap": (reports.remote_salary_gap, analytics.REMOTE_SALARY_GAP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    tables = f"{data_root}/{folder}"
    assert_same(fn(spark, tables), tables, sql)
