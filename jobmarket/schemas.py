"""Declared schemas and column lists of the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one job element that silver reads, paired with the silver column
# each becomes.  They are declared as strings, and those that become numbers,
# times or booleans as variants, so that no JSON type fails the parse; the typed
# columns are derived afterwards.
JOB_FIELD_TO_COLUMN: list[tuple[str, str]] = [
    ("job_id", "job_id"),
    ("job_title", "job_title"),
    ("employer_name", "employer_name"),
    ("employer_logo", "employer_logo"),
    ("job_employment_type", "employment_type"),
    ("job_is_remote", "is_remote"),
    ("job_city", "city"),
    ("job_state", "state"),
    ("job_country", "country"),
    ("job_min_salary", "min_salary"),
    ("job_max_salary", "max_salary"),
    ("job_salary_period", "salary_period"),
    ("job_description", "job_description"),
    ("job_posted_at_timestamp", "posted_at"),
    ("job_publisher", "publisher"),
    ("job_apply_link", "apply_link"),
]

TYPED_FIELDS = {"job_is_remote", "job_min_salary", "job_max_salary", "job_posted_at_timestamp"}

JOB_ELEMENT_SCHEMA = T.StructType(
    [T.StructField(field, T.VariantType() if field in TYPED_FIELDS else T.StringType(), True) for field, _ in JOB_FIELD_TO_COLUMN]
)

# The response envelope: {"data": {"jobs": [ {...}, ... ]}, ...}.  Other
# envelope fields (status, request_id, parameters) are not read.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType([T.StructField("jobs", T.ArrayType(JOB_ELEMENT_SCHEMA, True), True)]),
            True,
        ),
    ]
)

# For bodies without a usable array of jobs: whatever stands in ``data``.
OPEN_SCHEMA = T.StructType([T.StructField("data", T.VariantType(), True)])

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("search_query", T.StringType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType(), True),
        T.StructField("job_title", T.StringType(), True),
        T.StructField("employer_name", T.StringType(), True),
        T.StructField("employer_logo", T.StringType(), True),
        T.StructField("employment_type", T.StringType(), True),
        T.StructField("is_remote", T.BooleanType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("min_salary", T.DoubleType(), True),
        T.StructField("max_salary", T.DoubleType(), True),
        T.StructField("salary_period", T.StringType(), True),
        T.StructField("job_description", T.StringType(), True),
        T.StructField("posted_at", T.TimestampType(), True),
        T.StructField("publisher", T.StringType(), True),
        T.StructField("apply_link", T.StringType(), True),
        T.StructField("_ingested_at", T.TimestampType(), True),
        T.StructField("skills", T.ArrayType(T.StringType(), True), True),
        T.StructField("extracted_min_years_experience", T.DoubleType(), True),
        T.StructField("extracted_education_level", T.StringType(), True),
    ]
)

SILVER_COLUMNS: list[str] = [f.name for f in SILVER_SCHEMA.fields]
# The 15 columns copied from a job element besides its key.
SOURCE_COLUMNS: list[str] = SILVER_COLUMNS[1:16]
POSTING_COLUMNS: list[str] = SILVER_COLUMNS[:16]
DERIVED_COLUMNS: list[str] = SILVER_COLUMNS[17:]

# Order in which copies of one posting supersede each other: later batch,
# then later fetch, then larger response id, then later array position.
COPY_ORDER: list[str] = ["batch_id", "fetched_at", "response_id", "position"]
#: The silver column that holds these values of the copy a row came from.
ORDER_COLUMN = "_copy_order"
