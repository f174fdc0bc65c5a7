"""Every report and job of the library as a function of (spark, tables_dir).

``tables_dir`` holds the input tables as Parquet: ``api_responses`` (the raw
response log), ``job_postings`` (the stored posting table) and
``skill_rules`` (a custom tagging rule set).  Jobs that write tables do so in
a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.operators import analytics, gold, history, insights, versions
from jobmarket.operators.bundles import skill_bundles as bundles_of
from jobmarket.operators.duration import time_on_market_by_skill as time_on_market
from jobmarket.operators.enrich import enrich_postings
from jobmarket.operators.merge import change_flags_frame, metrics_row_frame, upsert
from jobmarket.operators.pay_estimates import estimate_pay as pay_estimates_of
from jobmarket.operators.postings import dedupe_postings, flatten_postings
from jobmarket.operators.provider import raw_field_profile as field_profile
from jobmarket.operators.reposts import employer_repost_rate as repost_rates
from jobmarket.operators.reposts import repost_groups as repost_groups_of
from jobmarket.operators.rule_tagging import skill_rule_hits as rule_hits_of
from jobmarket.operators.rule_tagging import tag_with_rule_table
from jobmarket.operators.suggestions import suggest_skills
from jobmarket.plans.gold import run_silver_to_gold
from jobmarket.plans.gold_changes import merge_gold_changes as merge_into_gold
from jobmarket.plans.refresh import run_reenrichment, run_refresh
from jobmarket.plans.silver import SILVER, build_silver_rows, run_bronze_to_silver
from jobmarket.plans.withdrawal import withdraw_batch as withdraw
from jobmarket.schemas import SILVER_COLUMNS
from jobmarket.session import shared_work_dir
from jobmarket.sources.responses import envelope_report, land_responses, quarantine_records, read_response_files
from jobmarket.sources.responses import response_quality_report as quality_report_of
from jobmarket.sources.tables import TableStore

# Ingestion time stamped on rows by the report jobs, fixed so that repeated
# runs over the same tables give identical tables.
REPORT_RUN_TS = datetime(2025, 7, 1, 6, 0, tzinfo=timezone.utc)
REPLAY_RUN_TS = datetime(2025, 7, 2, 6, 0, tzinfo=timezone.utc)
LAST_BATCH = "20250630T0600Z"


def responses_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw response log of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/api_responses.parquet")


def postings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored posting table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/job_postings.parquet")


def rules_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The custom tagging rule table of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/skill_rules.parquet")


def seeded_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """A fresh table store whose posting table starts as the given job_postings."""
    store = TableStore(spark, shared_work_dir(spark))
    store.table(SILVER).adopt(f"{tables_dir}/job_postings.parquet", tag="seed")
    return store


# Stored-table reports ------------------------------------------------------------------


def skill_demand(spark, tables_dir):
    """Array elements per skill over the stored postings: skill, posting_count."""
    return gold.skill_demand(postings_table(spark, tables_dir))


def experience_requirements(spark, tables_dir):
    """Stored postings per experience range."""
    return gold.experience_requirements(postings_table(spark, tables_dir))


def location_salary_trend(spark, tables_dir):
    """Posting count and mean yearly pay per (state, city), over usable salaries."""
    return gold.location_salary_trend(postings_table(spark, tables_dir))


def skill_demand_by_state(spark, tables_dir):
    """Postings listing each skill, per state."""
    return analytics.skill_demand_by_state(postings_table(spark, tables_dir))


def skill_demand_by_month(spark, tables_dir):
    """Postings listing each skill, per UTC posting month."""
    return analytics.skill_demand_by_month(postings_table(spark, tables_dir))


def salary_by_skill(spark, tables_dir):
    """Mean yearly pay bounds per skill, over usable salaries."""
    return analytics.salary_by_skill(postings_table(spark, tables_dir))


def salary_by_experience_bucket(spark, tables_dir):
    """Mean yearly pay bounds per experience range, over usable salaries."""
    return analytics.salary_by_experience_bucket(postings_table(spark, tables_dir))


def salary_by_state(spark, tables_dir):
    """Mean yearly pay bounds per state, over usable salaries."""
    return analytics.salary_by_state(postings_table(spark, tables_dir))


def education_distribution(spark, tables_dir):
    """Postings per extracted education level ('Not Found' for none)."""
    return analytics.education_distribution(postings_table(spark, tables_dir))


def education_by_experience(spark, tables_dir):
    """Postings per (experience range, education level)."""
    return analytics.education_by_experience(postings_table(spark, tables_dir))


def remote_share_by_state(spark, tables_dir):
    """Postings, remote postings and remote share per state."""
    return analytics.remote_share_by_state(postings_table(spark, tables_dir))


def employment_type_mix(spark, tables_dir):
    """Postings per employment type as published."""
    return analytics.employment_type_mix(postings_table(spark, tables_dir))


def publisher_share(spark, tables_dir):
    """Postings and share of all postings per job board."""
    return analytics.publisher_share(postings_table(spark, tables_dir))


def top_employers(spark, tables_dir, n: int = 20):
    """The ``n`` employers with most postings, ranked."""
    return analytics.top_employers(postings_table(spark, tables_dir), n)


def skill_cooccurrence(spark, tables_dir):
    """Postings per unordered pair of skills asked for together."""
    return analytics.skill_cooccurrence(postings_table(spark, tables_dir))


def experience_by_skill(spark, tables_dir):
    """Per skill: postings, those stating years, and the mean minimum years."""
    return analytics.experience_by_skill(postings_table(spark, tables_dir))


def employer_skill_profile(spark, tables_dir, k: int = 5):
    """Each employer's ``k`` most requested skills, ranked."""
    return analytics.employer_skill_profile(postings_table(spark, tables_dir), k)


def salary_anomalies(spark, tables_dir):
    """(job_id, reason) for pay fields that cannot be annualised or contradict each other."""
    return analytics.salary_anomalies(postings_table(spark, tables_dir))


def posting_volume_by_week(spark, tables_dir):
    """Postings and remote postings per ISO week (Monday, UTC) of posting."""
    return analytics.posting_volume_by_week(postings_table(spark, tables_dir))


def approx_salary_percentiles_by_state(spark, tables_dir):
    """Per state: exact count and approximate 10th/50th/90th percentiles of yearly maximum pay."""
    return analytics.approx_salary_percentiles_by_state(postings_table(spark, tables_dir))


def skill_growth_by_month(spark, tables_dir):
    """Per skill and month: postings against the calendar month before."""
    return analytics.skill_growth_by_month(postings_table(spark, tables_dir))


def salary_by_employment_type(spark, tables_dir):
    """Mean yearly pay bounds per employment type, over usable salaries."""
    return analytics.salary_by_employment_type(postings_table(spark, tables_dir))


def remote_salary_gap(spark, tables_dir):
    """Per state: mean yearly pay bounds of remote against on-site postings."""
    return analytics.remote_salary_gap(postings_table(spark, tables_dir))


def tag_skills(spark, tables_dir):
    """job_id and the default dictionary's skills found in its description."""
    return analytics.tag_skills(postings_table(spark, tables_dir))


def extract_min_years(spark, tables_dir):
    """job_id and the minimum required years found in its description."""
    return analytics.extract_min_years(postings_table(spark, tables_dir))


def extract_education(spark, tables_dir):
    """job_id and the highest education level its description mentions."""
    return analytics.extract_education(postings_table(spark, tables_dir))


def bucket_experience(spark, tables_dir):
    """job_id and the experience range of its stored minimum years."""
    return analytics.bucket_experience(postings_table(spark, tables_dir))


def annualize_salary(spark, tables_dir):
    """job_id, pay-period multiplier and yearly pay bounds."""
    return analytics.annualize_salary(postings_table(spark, tables_dir))


def tag_skills_with_rules(spark, tables_dir):
    """job_id and the skills of the custom rule table found in its description."""
    return tag_with_rule_table(postings_table(spark, tables_dir), rules_table(spark, tables_dir))


def skill_rule_hits(spark, tables_dir):
    """Per enabled custom rule: the postings its alias matches, to find dead or noisy rules."""
    return rule_hits_of(postings_table(spark, tables_dir), rules_table(spark, tables_dir))


# Dashboard figures ---------------------------------------------------------------------


def kpi_distinct_skills(spark, tables_dir):
    """One row: skills seen at least once."""
    return insights.kpi_distinct_skills(skill_demand(spark, tables_dir))


def kpi_top_skill(spark, tables_dir):
    """One row: the most demanded skill."""
    return insights.kpi_top_skill(skill_demand(spark, tables_dir))


def kpi_cities_hiring(spark, tables_dir):
    """One row: (state, city) pairs with a usable salary."""
    return insights.kpi_cities_hiring(location_salary_trend(spark, tables_dir))


def market_kpis(spark, tables_dir):
    """One row: distinct skills, top skill and cities hiring."""
    return insights.market_kpis(skill_demand(spark, tables_dir), location_salary_trend(spark, tables_dir))


def top_skills(spark, tables_dir, n: int = 15):
    """The ``n`` most demanded skills, ranked, for the dashboard chart."""
    return insights.top_skills(skill_demand(spark, tables_dir), n)


def current_top_skills(spark, tables_dir, n: int = 15):
    """The ``n`` most demanded skills once every fetched response is merged into
    the stored postings: the whole chain as one lazy plan, writing nothing."""
    merged = upsert(postings_table(spark, tables_dir), build_silver_rows(responses_table(spark, tables_dir), REPORT_RUN_TS))
    return insights.top_skills(gold.skill_demand(merged), n)


def experience_chart_order(spark, tables_dir):
    """Experience ranges with their fixed chart position."""
    return insights.experience_chart_order(experience_requirements(spark, tables_dir))


def distinct_states(spark, tables_dir):
    """States offered by the dashboard filter, in code-point order."""
    return insights.distinct_states(location_salary_trend(spark, tables_dir))


def filter_states(spark, tables_dir, states: list[str] | None = None):
    """Location rows of the chosen states; no choice keeps all."""
    return insights.filter_states(location_salary_trend(spark, tables_dir), states)


def order_by_demand(spark, tables_dir):
    """Location rows ranked by posting count, then state and city."""
    return insights.order_by_demand(location_salary_trend(spark, tables_dir))


# Raw-response reports ------------------------------------------------------------------


def land_responses_report(spark, tables_dir):
    """Land every successful response once in a fresh bronze area and return it."""
    bronze = f"{shared_work_dir(spark)}/bronze"
    return land_responses(responses_table(spark, tables_dir), bronze).landed


def read_bronze_envelopes(spark, tables_dir):
    """Land the responses, then report per landed response whether its body parses and holds jobs."""
    bronze = f"{shared_work_dir(spark)}/bronze"
    landed = land_responses(responses_table(spark, tables_dir), bronze).landed
    return envelope_report(landed)


def flatten_postings_report(spark, tables_dir):
    """One typed row per job element of every successful, parsed response."""
    return flatten_postings(responses_table(spark, tables_dir))


def dedupe_postings_report(spark, tables_dir):
    """The latest fetched copy of each posting."""
    return dedupe_postings(flatten_postings(responses_table(spark, tables_dir), drop_copies=False))


def count_postings(spark, tables_dir):
    """One row: distinct postings of the raw responses."""
    return history.count_postings(responses_table(spark, tables_dir))


def quarantine_bad_records(spark, tables_dir):
    """Write and return every unusable response or job element with its reason."""
    store = TableStore(spark, shared_work_dir(spark))
    store.write("quarantine", quarantine_records(responses_table(spark, tables_dir)))
    return store.read("quarantine")


def response_quality_report(spark, tables_dir):
    """Per fetch batch: responses, copies, failures, unusable bodies, elements, missing keys, late rows."""
    return quality_report_of(responses_table(spark, tables_dir))


def search_query_yield(spark, tables_dir):
    """Per search query: successful responses, job elements and distinct postings."""
    return history.search_query_yield(responses_table(spark, tables_dir))


def posting_lifetimes(spark, tables_dir):
    """Per posting: first and last batch, batches seen, appearances, first fetch time."""
    return history.posting_lifetimes(responses_table(spark, tables_dir))


def new_postings_per_batch(spark, tables_dir):
    """Per batch: postings seen and those never stored or fetched before."""
    return history.new_postings_per_batch(responses_table(spark, tables_dir), postings_table(spark, tables_dir))


def posting_edit_counts(spark, tables_dir):
    """Per posting: distinct content versions fetched and how often it changed."""
    return history.posting_edit_counts(responses_table(spark, tables_dir), shared_work_dir(spark))


def approx_distinct_employers_by_state(spark, tables_dir):
    """Per state: estimated distinct employers over all job elements."""
    return history.approx_distinct_employers_by_state(responses_table(spark, tables_dir))


def approx_distinct_jobs_per_query(spark, tables_dir):
    """Per search query: estimated distinct postings returned."""
    return history.approx_distinct_jobs_per_query(responses_table(spark, tables_dir))


def stale_postings(spark, tables_dir, min_batches: int = 7):
    """Stored postings not returned by the last ``min_batches`` fetch batches."""
    return history.stale_postings(responses_table(spark, tables_dir), postings_table(spark, tables_dir), min_batches)


def batch_change_summary(spark, tables_dir):
    """Per batch applied in order: inserted, updated and modified postings."""
    return history.batch_change_summary(
        responses_table(spark, tables_dir), postings_table(spark, tables_dir), REPORT_RUN_TS, shared_work_dir(spark)
    )


# Jobs that write tables ----------------------------------------------------------------


def bronze_to_silver(spark, tables_dir):
    """Run the silver job over all responses into a copy of the stored table; return the table."""
    store = seeded_store(spark, tables_dir)
    run_bronze_to_silver(store, responses_table(spark, tables_dir), REPORT_RUN_TS)
    return store.read(SILVER).select(*SILVER_COLUMNS)


def files_to_silver(spark, tables_dir, files_dir):
    """Run the silver job over a folder of raw JSON response files into a copy of the stored table; return the table."""
    store = seeded_store(spark, tables_dir)
    run_bronze_to_silver(store, read_response_files(spark, files_dir), REPORT_RUN_TS)
    return store.read(SILVER).select(*SILVER_COLUMNS)


def merge_metrics(spark, tables_dir):
    """Run the silver job; return its inserted, updated, rows_changed and modified counts."""
    store = seeded_store(spark, tables_dir)
    run = run_bronze_to_silver(store, responses_table(spark, tables_dir), REPORT_RUN_TS)
    return metrics_row_frame(spark, run.metrics)


def change_flag(spark, tables_dir):
    """Run the silver job; return the flags handed to the gold task."""
    store = seeded_store(spark, tables_dir)
    run = run_bronze_to_silver(store, responses_table(spark, tables_dir), REPORT_RUN_TS)
    return change_flags_frame(spark, run.metrics)


def replay_batch_metrics(spark, tables_dir):
    """Run the silver job twice on the same input; return the second run's counts."""
    store = seeded_store(spark, tables_dir)
    responses = responses_table(spark, tables_dir)
    run_bronze_to_silver(store, responses, REPORT_RUN_TS)
    second = run_bronze_to_silver(store, responses, REPLAY_RUN_TS)
    return metrics_row_frame(spark, second.metrics)


def end_to_end_skill_demand(spark, tables_dir):
    """Run the silver job, then skill demand over the written table."""
    store = seeded_store(spark, tables_dir)
    run_bronze_to_silver(store, responses_table(spark, tables_dir), REPORT_RUN_TS)
    return gold.skill_demand(store.read(SILVER))


def silver_to_gold(spark, tables_dir):
    """Rebuild the three gold tables from the stored table; return their row counts."""
    return run_silver_to_gold(seeded_store(spark, tables_dir))


def refresh_run(spark, tables_dir):
    """Run silver, then gold when gated in; return the counts and whether gold was rebuilt."""
    store = seeded_store(spark, tables_dir)
    result = run_refresh(store, responses_table(spark, tables_dir), REPORT_RUN_TS)
    m = result.metrics
    return spark.createDataFrame(
        [(m.inserted, m.updated, m.rows_changed, m.modified, result.gold_refreshed)],
        "inserted bigint, updated bigint, rows_changed bigint, modified bigint, gold_refreshed boolean",
    )


def reenrich_stored_postings(spark, tables_dir):
    """Extract skills, years and education of all stored postings anew, rebuild gold, and return the table."""
    store = seeded_store(spark, tables_dir)
    run_reenrichment(store)
    return store.read(SILVER).select(*SILVER_COLUMNS)


class StopBeforeSwitch(RuntimeError):
    """Raised to stop a write after its data is written and before readers switch."""


def silver_restart_after_stop(spark, tables_dir):
    """Stop the silver job after it wrote its data, rerun it, and read the table."""
    store = seeded_store(spark, tables_dir)
    responses = responses_table(spark, tables_dir)

    def stop(_path: str) -> None:
        raise StopBeforeSwitch("stopped before the switch")

    try:
        run_bronze_to_silver(store, responses, REPORT_RUN_TS, before_commit=stop)
    except StopBeforeSwitch:
        pass
    run_bronze_to_silver(store, responses, REPORT_RUN_TS)
    return store.read(SILVER).select(*SILVER_COLUMNS)


def upsert_postings(spark, tables_dir, batch_id: str = LAST_BATCH):
    """Merge one batch's postings into the stored table and write it back."""
    store = seeded_store(spark, tables_dir)
    responses = responses_table(spark, tables_dir).where(F.col("batch_id") == batch_id)
    run_bronze_to_silver(store, responses, REPORT_RUN_TS)
    return store.read(SILVER).select(*SILVER_COLUMNS)


def sequential_batches_silver(spark, tables_dir):
    """The stored table after upserting every batch in batch order."""
    source = enrich_postings(history.latest_by_batch_order(responses_table(spark, tables_dir)), REPORT_RUN_TS)
    return upsert(postings_table(spark, tables_dir), source)


def repost_groups(spark, tables_dir):
    """Run the silver job, then group its postings that are re-posts of one job."""
    store = seeded_store(spark, tables_dir)
    run_bronze_to_silver(store, responses_table(spark, tables_dir), REPORT_RUN_TS)
    return repost_groups_of(store.read(SILVER))


def employer_repost_rate(spark, tables_dir):
    """Per employer, the share of its board postings that re-post another posting."""
    return repost_rates(spark.read.parquet(f"{tables_dir}/board_postings.parquet"))


def skill_demand_by_seniority(spark, tables_dir):
    """Postings per skill, split by the seniority words in their titles."""
    return analytics.skill_demand_by_seniority(postings_table(spark, tables_dir))


def posting_history(spark, tables_dir):
    """Every version of each posting's content, with the fetch batches between which it was current."""
    return versions.posting_history(responses_table(spark, tables_dir), postings_table(spark, tables_dir))


def skill_demand_history(spark, tables_dir):
    """Postings per skill as they stood after each fetch batch."""
    return versions.skill_demand_history(responses_table(spark, tables_dir), postings_table(spark, tables_dir))


def suggest_new_skills(spark, tables_dir):
    """Phrases that stored postings list beside known skills, but which the dictionary lacks."""
    return suggest_skills(postings_table(spark, tables_dir))


def time_on_market_by_skill(spark, tables_dir):
    """Per skill: postings, those still open, and the median number of days online."""
    return time_on_market(responses_table(spark, tables_dir), postings_table(spark, tables_dir))


def skill_bundles(spark, tables_dir, min_percent: float = 1):
    """Sets of skills that stored postings ask for together, with how many do and the lift."""
    return bundles_of(postings_table(spark, tables_dir), min_percent)


def estimate_pay(spark, tables_dir):
    """Published and expected yearly pay of every stored posting."""
    return pay_estimates_of(postings_table(spark, tables_dir))


def raw_field_profile(spark, tables_dir):
    """Every field path of the raw responses with its JSON types, how often and in which batches it occurs."""
    return field_profile(responses_table(spark, tables_dir))


def merge_gold_changes(spark, tables_dir):
    """Build gold, run the silver job, merge its changes into gold and return the figures that moved."""
    store = seeded_store(spark, tables_dir)
    run_silver_to_gold(store)
    run_bronze_to_silver(store, responses_table(spark, tables_dir), REPORT_RUN_TS)
    return merge_into_gold(store)


def withdraw_batch(spark, tables_dir, batch_id: str = LAST_BATCH):
    """Run the silver job, then take one fetch batch back; return the postings that it had set."""
    store = seeded_store(spark, tables_dir)
    responses = responses_table(spark, tables_dir)
    run_bronze_to_silver(store, responses, REPORT_RUN_TS)
    return withdraw(store, responses, batch_id, postings_table(spark, tables_dir), REPORT_RUN_TS)
