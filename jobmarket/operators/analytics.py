"""Reports over the stored posting table beyond the three gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions.dates import utc_iso_week_start, utc_month
from jobmarket.functions.education import education_level
from jobmarket.functions.experience import experience_range, experience_range_sql, min_years, min_years_sql
from jobmarket.functions.salary import (
    add_annual_salary_columns,
    annual_bounds_sql,
    cents_mean_sql,
    cents_sum_sql,
    period_multiplier,
)
from jobmarket.functions.skills import skills_array
from jobmarket.operators.gold import mean_salaries_by, usable_salaries, with_experience_range
from jobmarket.operators.ranking import top_n

NOT_FOUND = "Not Found"


def distinct_skills(skills: Column) -> Column:
    """A row's skills, each once, nulls dropped."""
    return F.array_distinct(F.array_compact(skills))


def explode_distinct_skills(df: DataFrame, *keep: str) -> DataFrame:
    """One row per (row, distinct non-null skill), keeping the ``keep`` columns."""
    return df.select(*keep, F.explode(distinct_skills(F.col("skills"))).alias("skill"))


# Per-posting extraction and conversion -------------------------------------------------


def tag_skills(postings: DataFrame, text_col: str = "job_description", rules=None) -> DataFrame:
    """job_id and the skills found in ``text_col`` (default dictionary unless ``rules``)."""
    return postings.select("job_id", skills_array(F.col(text_col), rules).alias("skills"))


def extract_min_years(postings: DataFrame, text_col: str = "job_description") -> DataFrame:
    """job_id and min_years extracted from ``text_col``."""
    return postings.select("job_id", min_years(F.col(text_col)).alias("min_years"))


def extract_education(postings: DataFrame, text_col: str = "job_description") -> DataFrame:
    """job_id and education_level extracted from ``text_col``."""
    return postings.select("job_id", education_level(F.col(text_col)).alias("education_level"))


def bucket_experience(postings: DataFrame) -> DataFrame:
    """job_id and the experience range of the stored minimum years."""
    return postings.select(
        "job_id", experience_range(F.col("extracted_min_years_experience")).alias("experience_range")
    )


def annualize_salary(postings: DataFrame) -> DataFrame:
    """job_id, multiplier and the yearly bounds."""
    return add_annual_salary_columns(postings).select(
        "job_id", "multiplier", "min_salary_annual", "max_salary_annual"
    )


def salary_anomalies(postings: DataFrame) -> DataFrame:
    """(job_id, reason) for unknown_period, min_above_max and one_bound_missing."""
    lo, hi = F.col("min_salary"), F.col("max_salary")
    m = period_multiplier(F.col("salary_period"))
    reasons = F.array(
        F.when((lo.isNotNull() | hi.isNotNull()) & m.isNull(), F.lit("unknown_period")),
        F.when(lo.isNotNull() & hi.isNotNull() & (lo > hi), F.lit("min_above_max")),
        F.when(lo.isNull() != hi.isNull(), F.lit("one_bound_missing")),
    )
    return postings.select("job_id", F.explode(F.array_compact(reasons)).alias("reason"))


# Skill reports ---------------------------------------------------------------------------


def skill_demand_by_state(postings: DataFrame) -> DataFrame:
    """Postings per (state, skill); null states left out, each skill once per row."""
    rows = explode_distinct_skills(postings.where(F.col("state").isNotNull()), "state")
    return rows.groupBy("state", "skill").agg(F.count(F.lit(1)).alias("posting_count"))


def skill_demand_by_month(postings: DataFrame) -> DataFrame:
    """Postings per (UTC month 'YYYY-MM', skill); rows without posting time left out."""
    dated = postings.where(F.col("posted_at").isNotNull()).withColumn("month", utc_month(F.col("posted_at")))
    rows = explode_distinct_skills(dated, "month")
    return rows.groupBy("month", "skill").agg(F.count(F.lit(1)).alias("posting_count"))


def salary_by_skill(postings: DataFrame) -> DataFrame:
    """Cent-exact mean yearly bounds per skill over rows with both bounds."""
    rows = usable_salaries(postings.select("skills", "min_salary", "max_salary", "salary_period"))
    return mean_salaries_by(
        explode_distinct_skills(rows, "min_salary_annual", "max_salary_annual"), ["skill"]
    )


def experience_by_skill(postings: DataFrame) -> DataFrame:
    """Per skill: postings, postings with years, mean minimum years."""
    years = F.col("extracted_min_years_experience")
    rows = explode_distinct_skills(postings, "extracted_min_years_experience")
    return rows.groupBy("skill").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(years).alias("with_years"),
        F.avg(years).alias("avg_min_years"),
    )


def skill_cooccurrence(postings: DataFrame) -> DataFrame:
    """Postings per unordered pair of different skills listed together.

    Identical skill sets are counted first, so pairs are generated once per
    distinct set rather than once per posting; the pairs of one set are
    bounded by the vocabulary, not by the data.
    """
    sets = (
        postings.select(F.array_sort(distinct_skills(F.col("skills"))).alias("s"))
        .where(F.size("s") >= 2)
        .groupBy("s")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    s = F.col("s")
    pairs = F.flatten(
        F.transform(
            s,
            lambda x, i: F.transform(
                F.slice(s, i + 2, F.size(s)), lambda y: F.struct(x.alias("skill_a"), y.alias("skill_b"))
            ),
        )
    )
    exploded = sets.select(F.explode(pairs).alias("p"), "w")
    return exploded.groupBy(F.col("p.skill_a").alias("skill_a"), F.col("p.skill_b").alias("skill_b")).agg(
        F.sum("w").alias("postings")
    )


def employer_skill_profile(postings: DataFrame, k: int = 5) -> DataFrame:
    """Each employer's ``k`` most requested skills, ties broken by skill name."""
    rows = explode_distinct_skills(postings.where(F.col("employer_name").isNotNull()), "employer_name")
    counts = rows.groupBy("employer_name", "skill").agg(F.count(F.lit(1)).alias("postings"))
    w = Window.partitionBy("employer_name").orderBy(F.desc("postings"), F.asc("skill"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("employer_name", "skill", "postings", "rank")
    )


# Salary reports --------------------------------------------------------------------------


def salary_by_state(postings: DataFrame) -> DataFrame:
    """Cent-exact mean yearly bounds per state over rows with both bounds."""
    rows = postings.select("state", "min_salary", "max_salary", "salary_period").where(F.col("state").isNotNull())
    return mean_salaries_by(usable_salaries(rows), ["state"])


def salary_by_experience_bucket(postings: DataFrame) -> DataFrame:
    """Cent-exact mean yearly bounds per experience range over rows with both bounds."""
    rows = with_experience_range(
        postings.select("extracted_min_years_experience", "min_salary", "max_salary", "salary_period")
    )
    return mean_salaries_by(usable_salaries(rows), ["experience_range"])


def approx_salary_percentiles_by_state(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state: exact count and approximate 10th, 50th and 90th percentiles of
    yearly maximum pay, from a mergeable quantile sketch."""
    rows = usable_salaries(
        postings.select("state", "min_salary", "max_salary", "salary_period").where(F.col("state").isNotNull())
    )
    agg = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("posting_count"),
        F.percentile_approx("max_salary_annual", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "state", "posting_count", *[F.col("q")[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])]
    )


# Other breakdowns ------------------------------------------------------------------------


def education_distribution(postings: DataFrame) -> DataFrame:
    """Rows per education level, null as 'Not Found'."""
    level = F.coalesce(F.col("extracted_education_level"), F.lit(NOT_FOUND)).alias("education_level")
    return postings.groupBy(level).agg(F.count(F.lit(1)).alias("count"))


def education_by_experience(postings: DataFrame) -> DataFrame:
    """Rows per (experience range, education level)."""
    level = F.coalesce(F.col("extracted_education_level"), F.lit(NOT_FOUND)).alias("education_level")
    rng = experience_range(F.col("extracted_min_years_experience")).alias("experience_range")
    return postings.groupBy(rng, level).agg(F.count(F.lit(1)).alias("count"))


def remote_share_by_state(postings: DataFrame) -> DataFrame:
    """Per non-null state: postings, remote postings (null counts as not remote), share."""
    agg = postings.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.coalesce(F.col("is_remote"), F.lit(False))).alias("remote_postings"),
    )
    return agg.withColumn("remote_share", F.col("remote_postings") / F.col("postings"))


def employment_type_mix(postings: DataFrame) -> DataFrame:
    """Rows per employment type value; null is one group."""
    return postings.groupBy("employment_type").agg(F.count(F.lit(1)).alias("postings"))


def publisher_share(postings: DataFrame) -> DataFrame:
    """Postings and share of all postings per publisher; the total is a scalar subquery."""
    total = postings.agg(F.count(F.lit(1))).scalar()
    counts = postings.groupBy("publisher").agg(F.count(F.lit(1)).alias("postings"))
    return counts.withColumn("share", F.col("postings") / total)


def top_employers(postings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` employers with most rows, ties by name, ranked 1 to n."""
    counts = (
        postings.where(F.col("employer_name").isNotNull())
        .groupBy("employer_name")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return top_n(counts, [F.desc("postings"), F.asc("employer_name")], n).select("employer_name", "postings", "rank")


def posting_volume_by_week(postings: DataFrame) -> DataFrame:
    """Rows and remote rows per ISO week start (Monday, UTC date)."""
    dated = postings.where(F.col("posted_at").isNotNull())
    return dated.groupBy(utc_iso_week_start(F.col("posted_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.coalesce(F.col("is_remote"), F.lit(False))).alias("remote_postings"),
    )


# Reference SQL (DuckDB, over a view named job_postings) for the reports above.
_DISTINCT_SKILLS = "unnest(list_distinct(p.skills)) AS s(skill)"
_USABLE = "min_salary_annual IS NOT NULL AND max_salary_annual IS NOT NULL"


def _mean_salaries_sql(keys: str, rows: str) -> str:
    return f"""
WITH r AS ({rows}),
g AS (SELECT {keys}, count(*) AS n, {cents_sum_sql('min_salary_annual')} AS lo,
             {cents_sum_sql('max_salary_annual')} AS hi FROM r GROUP BY {keys})
SELECT {keys}, n AS posting_count, {cents_mean_sql('lo', 'n')} AS avg_min_salary,
       {cents_mean_sql('hi', 'n')} AS avg_max_salary FROM g
"""


BUCKET_EXPERIENCE_SQL = f"SELECT job_id, {experience_range_sql()} AS experience_range FROM job_postings"

ANNUALIZE_SALARY_SQL = f"""
SELECT job_id, CAST(multiplier AS INTEGER) AS multiplier, min_salary_annual, max_salary_annual
FROM ({annual_bounds_sql()})
"""

SALARY_ANOMALIES_SQL = f"""
WITH a AS ({annual_bounds_sql()})
SELECT job_id, 'unknown_period' AS reason FROM a
WHERE (min_salary IS NOT NULL OR max_salary IS NOT NULL) AND multiplier IS NULL
UNION ALL
SELECT job_id, 'min_above_max' FROM a WHERE min_salary > max_salary
UNION ALL
SELECT job_id, 'one_bound_missing' FROM a WHERE (min_salary IS NULL) <> (max_salary IS NULL)
"""

SKILL_DEMAND_BY_STATE_SQL = f"""
SELECT p.state, s.skill, count(*) AS posting_count
FROM job_postings p, {_DISTINCT_SKILLS}
WHERE p.state IS NOT NULL GROUP BY p.state, s.skill
"""

SKILL_DEMAND_BY_MONTH_SQL = f"""
SELECT strftime(timezone('UTC', p.posted_at), '%Y-%m') AS month, s.skill, count(*) AS posting_count
FROM job_postings p, {_DISTINCT_SKILLS}
WHERE p.posted_at IS NOT NULL GROUP BY 1, 2
"""

SALARY_BY_SKILL_SQL = _mean_salaries_sql(
    "skill", f"SELECT s.skill, p.min_salary_annual, p.max_salary_annual FROM ({annual_bounds_sql()}) p, "
    f"{_DISTINCT_SKILLS} WHERE {_USABLE}"
)

EXPERIENCE_BY_SKILL_SQL = f"""
SELECT s.skill, count(*) AS postings, count(p.extracted_min_years_experience) AS with_years,
       avg(p.extracted_min_years_experience) AS avg_min_years
FROM job_postings p, {_DISTINCT_SKILLS} GROUP BY s.skill
"""

SKILL_COOCCURRENCE_SQL = f"""
WITH x AS (SELECT p.job_id, s.skill FROM job_postings p, {_DISTINCT_SKILLS})
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
FROM x a JOIN x b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY 1, 2
"""

EMPLOYER_SKILL_PROFILE_SQL = f"""
WITH c AS (
  SELECT p.employer_name, s.skill, count(*) AS postings
  FROM job_postings p, {_DISTINCT_SKILLS} WHERE p.employer_name IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY employer_name ORDER BY postings DESC, skill) AS INTEGER) AS rank FROM c
)
SELECT employer_name, skill, postings, rank FROM r WHERE rank <= 5
"""

SALARY_BY_STATE_SQL = _mean_salaries_sql(
    "state", f"SELECT * FROM ({annual_bounds_sql()}) WHERE state IS NOT NULL AND {_USABLE}"
)

SALARY_BY_EXPERIENCE_BUCKET_SQL = _mean_salaries_sql(
    "experience_range",
    f"SELECT {experience_range_sql()} AS experience_range, min_salary_annual, max_salary_annual "
    f"FROM ({annual_bounds_sql()}) WHERE {_USABLE}",
)

EDUCATION_DISTRIBUTION_SQL = """
SELECT coalesce(extracted_education_level, 'Not Found') AS education_level, count(*) AS count
FROM job_postings GROUP BY 1
"""

EDUCATION_BY_EXPERIENCE_SQL = f"""
SELECT {experience_range_sql()} AS experience_range,
       coalesce(extracted_education_level, 'Not Found') AS education_level, count(*) AS count
FROM job_postings GROUP BY 1, 2
"""

REMOTE_SHARE_BY_STATE_SQL = """
SELECT state, count(*) AS postings, count(*) FILTER (WHERE is_remote) AS remote_postings,
       (count(*) FILTER (WHERE is_remote)) / count(*) AS remote_share
FROM job_postings WHERE state IS NOT NULL GROUP BY state
"""

EMPLOYMENT_TYPE_MIX_SQL = "SELECT employment_type, count(*) AS postings FROM job_postings GROUP BY 1"

PUBLISHER_SHARE_SQL = """
SELECT publisher, count(*) AS postings, count(*) / (SELECT count(*) FROM job_postings) AS share
FROM job_postings GROUP BY 1
"""

TOP_EMPLOYERS_SQL = """
SELECT employer_name, postings, CAST(row_number() OVER (ORDER BY postings DESC, employer_name) AS INTEGER) AS rank
FROM (SELECT employer_name, count(*) AS postings FROM job_postings
      WHERE employer_name IS NOT NULL GROUP BY 1)
ORDER BY postings DESC, employer_name LIMIT 20
"""

POSTING_VOLUME_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', posted_at)) AS DATE) AS week_start, count(*) AS postings,
       count(*) FILTER (WHERE is_remote) AS remote_postings
FROM job_postings WHERE posted_at IS NOT NULL GROUP BY 1
"""

EXTRACT_MIN_YEARS_SQL = f"SELECT job_id, {min_years_sql()} AS min_years FROM job_postings"


def salary_by_employment_type(postings: DataFrame) -> DataFrame:
    """Posting count and cent-exact mean yearly pay bounds per employment type
    (as published; null is one group), over postings with a usable salary."""
    rows = postings.select("employment_type", "min_salary", "max_salary", "salary_period")
    return mean_salaries_by(usable_salaries(rows), ["employment_type"])


def remote_salary_gap(postings: DataFrame) -> DataFrame:
    """Per state: usable-salary postings and mean yearly bounds, remote against on-site.

    is_remote null counts as on-site.  One row per (state, remote) that has
    such postings.
    """
    rows = postings.where(F.col("state").isNotNull()).select(
        "state",
        F.coalesce(F.col("is_remote"), F.lit(False)).alias("remote"),
        "min_salary",
        "max_salary",
        "salary_period",
    )
    return mean_salaries_by(usable_salaries(rows), ["state", "remote"])


SALARY_BY_EMPLOYMENT_TYPE_SQL = _mean_salaries_sql(
    "employment_type", f"SELECT * FROM ({annual_bounds_sql()}) WHERE {_USABLE}"
)

REMOTE_SALARY_GAP_SQL = _mean_salaries_sql(
    "state, remote",
    f"SELECT *, coalesce(is_remote, false) AS remote FROM ({annual_bounds_sql()}) WHERE state IS NOT NULL AND {_USABLE}",
)


def skill_growth_by_month(postings: DataFrame) -> DataFrame:
    """Per skill and posting month with postings: postings, the postings of the
    calendar month before (0 when it had none) and the change.

    Months are UTC calendar months of the posting time.  The window runs per
    skill over its months, so it is bounded by the calendar, not the data.
    """
    monthly = skill_demand_by_month(postings)
    first_day = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    indexed = monthly.withColumn("m", F.year(first_day) * 12 + F.month(first_day))
    w = Window.partitionBy("skill").orderBy("m")
    previous = F.when(F.lag("m").over(w) == F.col("m") - 1, F.lag("posting_count").over(w)).otherwise(F.lit(0))
    out = indexed.withColumn("previous_count", previous.cast("long"))
    return out.select(
        "skill",
        "month",
        "posting_count",
        "previous_count",
        (F.col("posting_count") - F.col("previous_count")).alias("change"),
    )


SKILL_GROWTH_BY_MONTH_SQL = f"""
WITH monthly AS ({SKILL_DEMAND_BY_MONTH_SQL}),
indexed AS (
  SELECT *, year(CAST(month || '-01' AS DATE)) * 12 + month(CAST(month || '-01' AS DATE)) AS m FROM monthly
),
w AS (
  SELECT *, lag(m) OVER (PARTITION BY skill ORDER BY m) AS pm,
         lag(posting_count) OVER (PARTITION BY skill ORDER BY m) AS pc
  FROM indexed
)
SELECT skill, month, posting_count, CAST(CASE WHEN pm = m - 1 THEN pc ELSE 0 END AS BIGINT) AS previous_count,
       posting_count - CAST(CASE WHEN pm = m - 1 THEN pc ELSE 0 END AS BIGINT) AS change
FROM w
"""


SENIORITY_WORDS = ["junior", "senior", "lead", "principal"]


def seniority_words(title: Column) -> Column:
    """The seniority words in a title.

    A word must stand alone: no letter, digit or underscore of any script next to it.
    """
    alone = r"(?i)(?<![\p{L}\p{N}_])%s(?![\p{L}\p{N}_])"
    return F.array_compact(F.array(*[F.when(title.rlike(alone % w), F.lit(w)) for w in SENIORITY_WORDS]))


def skill_demand_by_seniority(postings: DataFrame) -> DataFrame:
    """Postings per skill and seniority word in the title; ``none`` without one.

    A title with several of the words counts under each.
    """
    words = seniority_words(F.col("job_title"))
    seniority = F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("none")))
    return (
        postings.select(F.explode(F.array_distinct("skills")).alias("skill"), seniority.alias("words"))
        .where("skill IS NOT NULL")
        .select("skill", F.explode("words").alias("seniority"))
        .groupBy("skill", "seniority")
        .agg(F.count("*").alias("posting_count"))
    )


SKILL_DEMAND_BY_SENIORITY_SQL = """
WITH words AS (
  SELECT job_id, word FROM job_postings, unnest(['junior', 'senior', 'lead', 'principal']) AS w(word)
  WHERE regexp_matches(job_title, '(?i)(^|[^\\p{L}\\p{N}_])' || word || '($|[^\\p{L}\\p{N}_])')
)
SELECT skill, coalesce(word, 'none') AS seniority, count(*) AS posting_count
FROM (SELECT DISTINCT job_id, unnest(skills) AS skill FROM job_postings) LEFT JOIN words USING (job_id)
WHERE skill IS NOT NULL GROUP BY ALL
"""
