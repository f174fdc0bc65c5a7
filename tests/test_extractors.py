"""Hand-derived cases for skill tagging, years of experience, education and pay."""

import pytest
from pyspark.sql import functions as F

from jobmarket.functions.education import education_level
from jobmarket.functions.experience import experience_range, min_years
from jobmarket.functions.salary import add_annual_salary_columns
from jobmarket.functions.skills import DEFAULT_RULES, SkillRule, skills_array
from jobmarket.functions.matching import compile_dictionary_alias

SKILL_CASES = [
    ("AWS, PySpark, SQL and python", ["Python", "SQL", "Apache Spark", "AWS"]),
    ("JavaScript only", []),
    ("Java and JavaScript", ["Java"]),
    ("Javanese speaker", ["Java"]),
    ("MySQL, NoSQL, PostgreSQL", ["PostgreSQL", "MySQL"]),
    ("SQL Server", ["SQL", "SQL Server"]),
    ("Go developer", ["Go"]),
    ("developer who knows Go", []),
    ("Go\ndeveloper", []),
    ("Go\rdeveloper", []),
    ("GitHub Actions", ["GitHub Actions", "GitHub"]),
    ("REST APIs and data lakes", []),
    ("PowerShell scripting", ["Bash/Shell"]),
    ("bronze, silver, gold", ["Medallion Architecture"]),
    ("you excel at ETL/ELT", ["ETL/ELT", "Excel"]),
    ("no Kafka needed", ["Kafka"]),
    ("ci/cd with k8s", ["Kubernetes", "CI/CD"]),
    (None, []),
    ("", []),
    ("écosystème Pythonique, python_3, éPython", []),
    ("café-python", ["Python"]),
    ("S3, s3bucket, EMR.", ["S3", "EMR"]),
    ("\u212a8s and \u0130python", []),
    ("PYTHON_3 or SQL_Server", []),
    ("PySpark\u2028Go developer", ["Go", "Apache Spark"]),
    ("Go\u2028developer", []),
]


@pytest.fixture(scope="module")
def texts(spark):
    def make(values):
        return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")

    return make


def test_skill_cases(spark, texts):
    df = texts([t for t, _ in SKILL_CASES]).select("i", skills_array(F.col("t")).alias("s"))
    got = {r["i"]: r["s"] for r in df.collect()}
    for i, (text, expected) in enumerate(SKILL_CASES):
        assert got[i] == expected, text


def test_dictionary_has_92_skills_in_order():
    names = [r.skill for r in DEFAULT_RULES]
    assert len(names) == 92 and len(set(names)) == 92
    assert names[:3] == ["Python", "SQL", "Java"] and names[-1] == "Agile/Scrum"


def test_guards_change_nothing(spark, sf001):
    """Guarded and unguarded tagging agree row by row on real descriptions."""
    unguarded = [
        SkillRule(r.skill, tuple(type(p)(p.regex, None) for p in r.patterns)) for r in DEFAULT_RULES
    ]
    docs = spark.read.parquet(f"{sf001}/job_postings.parquet")
    a = docs.select("job_id", skills_array(F.col("job_description")).alias("a"))
    b = docs.select("job_id", skills_array(F.col("job_description"), unguarded).alias("b"))
    assert a.join(b, "job_id").where(F.col("a") != F.col("b")).count() == 0


def test_every_alias_matches_itself(spark, texts):
    aliases = {
        "python": "Python", "golang": "Go", "hdfs": "Hadoop", "dataflow": "Beam", "adls": "Azure Data Lake",
        "pub/sub": "Pub/Sub", "mongo db": "MongoDB", "delta table": "Delta Lake", "k8s": "Kubernetes",
        "gitlab ci": "GitLab CI", "mdm": "Master Data Management", "cdc": "Change Data Capture",
        "powerbi": "Power BI", "restful api": "REST APIs", "scrum": "Agile/Scrum", "postgresql": "PostgreSQL",
        "containerization": "Docker", "data modelling": "Data Modeling", "data warehousing": "Data Warehousing",
    }
    df = texts(list(aliases)).select("i", skills_array(F.col("t")).alias("s"))
    got = {r["i"]: r["s"] for r in df.collect()}
    for i, (alias, skill) in enumerate(aliases.items()):
        assert skill in got[i], alias


YEAR_CASES = [
    ("3-5 years of experience", 3.0, "3-5"),
    ("2 to 4 years", 2.0, "0-2"),
    ("5+ years Python, 2+ years SQL", 5.0, "3-5"),
    ("minimum of 8 years", 8.0, "5-8"),
    ("at least 6 years; 9+ years preferred", 6.0, "5-8"),
    ("4 years of relevant experience", 4.0, "3-5"),
    ("7 years in a similar role", 7.0, "5-8"),
    ("10 years of experience", 10.0, "8+"),
    ("Entry-level", 0.0, "0-2"),
    ("entry level, 2+ years", 2.0, "0-2"),
    ("no prior experience required", 0.0, "0-2"),
    ("new graduates welcome", 0.0, "0-2"),
    ("3–5 years of experience", 5.0, "3-5"),
    ("1.5 years of experience", 5.0, "3-5"),
    ("founded 100+ years ago", 100.0, "8+"),
    ("three years of experience", None, "Not Found"),
    ("5 years of professional experience", None, "Not Found"),
    ("3+ yrs", None, "Not Found"),
    (None, None, "Not Found"),
    ("99999999999999999999+ years", 1e20, "8+"),
]


def test_year_cases(spark, texts):
    df = texts([t for t, _, _ in YEAR_CASES]).select("i", min_years(F.col("t")).alias("y"))
    df = df.withColumn("r", experience_range(F.col("y")))
    got = {r["i"]: (r["y"], r["r"]) for r in df.collect()}
    for i, (text, years, bucket) in enumerate(YEAR_CASES):
        assert got[i] == (years, bucket), text


def test_bucket_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 2.0, 2.5, 5.0, 5.01, 8.0, 8.01, float("nan"), None]], "y double")
    got = [r[0] for r in df.select(experience_range(F.col("y"))).collect()]
    assert got == ["0-2", "0-2", "3-5", "3-5", "5-8", "5-8", "8+", "8+", "Not Found"]


EDUCATION_CASES = [
    ("Ph.D. preferred", "PhD"),
    ("Bachelor's or Master's degree", "Master's Degree"),
    ("MBA", "Master's Degree"),
    ("bachelors in physics", "Bachelor's Degree"),
    ("B.S. degree", "Bachelor's Degree"),
    ("4-year degree", "Bachelor's Degree"),
    ("Associate's degree", "Associate's Degree"),
    ("high school diploma or GED", "High School Diploma"),
    ("GraphDB", "PhD"),
    ("MS Office and a bachelor's degree", "Master's Degree"),
    ("Bachelor’s degree", None),
    ("degree: BS", None),
    (None, None),
    ("MS\ndegree", None),
]


def test_education_cases(spark, texts):
    df = texts([t for t, _ in EDUCATION_CASES]).select("i", education_level(F.col("t")).alias("e"))
    got = {r["i"]: r["e"] for r in df.collect()}
    for i, (text, expected) in enumerate(EDUCATION_CASES):
        assert got[i] == expected, text


SALARY_CASES = [
    (100000.0, 120000.0, "YEAR", 100000.0, 120000.0),
    (8000.0, 10000.0, "month", 96000.0, 120000.0),
    (2000.0, 2500.0, "Week", 104000.0, 130000.0),
    (400.0, 500.0, "DAY", 104000.0, 130000.0),
    (50.5, 60.0, "HOUR", 105040.0, 124800.0),
    (90000.0, None, "YEAR", 90000.0, None),
    (4000.0, 5000.0, "BIWEEKLY", None, None),
    (90000.0, 95000.0, " YEAR", None, None),
    (90000.0, 95000.0, None, None, None),
    (1.005, 2.0, "YEAR", 1.01, 2.0),
]


def test_salary_cases(spark):
    df = spark.createDataFrame(
        [(i, lo, hi, p) for i, (lo, hi, p, _, _) in enumerate(SALARY_CASES)],
        "i int, min_salary double, max_salary double, salary_period string",
    )
    got = {r["i"]: (r["min_salary_annual"], r["max_salary_annual"]) for r in add_annual_salary_columns(df).collect()}
    for i, (_, _, _, lo, hi) in enumerate(SALARY_CASES):
        assert got[i] == (lo, hi), SALARY_CASES[i]


def test_dictionary_alias_modes():
    assert compile_dictionary_alias("ci/cd").guard == "ci/cd"
    assert compile_dictionary_alias("java(?!script)").guard == "java"
    assert compile_dictionary_alias(r"\bgo\b(?=.*(developer|engineer|language|programming))").guard == "go"
    assert compile_dictionary_alias("data model(l)?ing").guard == "data model"


FRAGMENTS = [
    "python", "Py", "SQL", " server", "java", "script", "go", " developer", "\n", "\r", "é", "_", "-", "/",
    "ci/cd", "k8s", "K8S", "bronze", ", silver", " gold", "GitHub", " Actions", "postgres", "QL", "MS", " degree",
    "3", "+", " years", "entry", "level", "ß", "İ", "K", " ", ".", "aws", "glue", " etl", "rest", " api",
]


def test_guards_never_drop_a_match(spark):
    """Property: on random fragment soups, guarded tagging equals unguarded tagging."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    unguarded = [SkillRule(r.skill, tuple(type(p)(p.regex, None) for p in r.patterns)) for r in DEFAULT_RULES]
    texts = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=60, max_size=60)

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
        out = df.select(
            "t", skills_array(F.col("t")).alias("a"), skills_array(F.col("t"), unguarded).alias("b"),
            min_years(F.col("t")).alias("y"),
        ).collect()
        for r in out:
            assert r["a"] == r["b"], r["t"]

    check()
