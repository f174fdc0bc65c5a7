"""Raw search responses: landing, parsing against the declared envelope schema, quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from jobmarket.functions.conversions import is_given, plain_decimal
from jobmarket.schemas import (
    ENVELOPE_SCHEMA,
    JOB_ELEMENT_SCHEMA,
    OPEN_SCHEMA,
)
from jobmarket.session import shuffle_partitions, written

FAILED_STATUS = 400
#: Stands behind each body when it is parsed.
END_FIELD = "__end"
#: Rows to leave out that are sent to every task, about 100 bytes each.  More of them are joined by a shuffle.
BROADCAST_ROWS = 500_000
RESPONSE_META = ["response_id", "batch_id", "search_query", "page", "fetched_at", "received_at", "status"]
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw response log stored as Parquet."""
    return spark.read.parquet(path)


def is_successful(status: Column) -> Column:
    """A status below 400."""
    return status < F.lit(FAILED_STATUS)


def successful(responses: DataFrame) -> DataFrame:
    """Responses with a status below 400."""
    return responses.where(is_successful(F.col("status")))


def distinct_responses(responses: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """One row per response_id; logged copies are equal in every column.

    Rows read from files are told apart by file and row number.  The places of
    surplus rows are found on these narrow columns, so no body is moved to drop
    them.  ``landed`` (batch_id, response_id) names responses to leave out
    altogether.
    """
    keys = ["batch_id", "response_id"]
    try:
        placed = responses.select(*keys, F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    except AnalysisException:  # not read from files
        first = responses.dropDuplicates(["response_id"])
        return first if landed is None else first.join(landed, keys, "left_anti")
    place = F.struct("__file", "__row")
    repeated = placed.groupBy("response_id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("response_id", "first")
    surplus = written(placed.join(repeated, "response_id").where(place != F.col("first")).select("__file", "__row"))
    if landed is not None:
        again = placed.join(landed.select(*keys), keys, "left_semi").select("__file", "__row")
        surplus = written(surplus.unionByName(again).distinct())
    named = responses.withColumns({"__file": F.col("_metadata.file_path"), "__row": F.col("_metadata.row_index")})
    if surplus.count() <= BROADCAST_ROWS:
        surplus = F.broadcast(surplus)
    return named.join(surplus, ["__file", "__row"], "left_anti").drop("__file", "__row")


def parse_envelopes(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse each body against the declared envelope schema.

    Adds ``parsed`` (the body is one complete JSON object), ``has_jobs``
    (``data.jobs`` is a JSON array, even an empty one), ``no_jobs`` (parsed, but
    ``data.jobs`` is missing or null), ``job_count`` and ``jobs``.  A body is
    parsed as the first of two elements of an array; the second one only comes
    out right if the body is a single object with nothing behind it.
    Only bodies without an array of job objects are parsed again, with ``data``
    left open, to tell what is wrong with them.
    """
    listed = F.concat(F.lit("["), F.col(body_col), F.lit(f',{{"{END_FIELD}":true}}]'))

    def parse(field: T.StructField) -> Column:
        element = T.StructType([field, T.StructField(END_FIELD, T.BooleanType())])
        return F.from_json(listed, T.ArrayType(element), _STRICT)

    def only(column: str) -> Column:
        whole = (F.size(column) == 2) & F.get(column, F.lit(1)).getField(END_FIELD)
        return F.when(whole, F.get(column, F.lit(0)))

    typed = responses.withColumn("__list", parse(ENVELOPE_SCHEMA.fields[0]))
    typed = typed.withColumn("__typed", only("__list").getField("data").getField("jobs"))
    opened = typed.withColumn("__list", F.when(F.col("__typed").isNull(), parse(OPEN_SCHEMA.fields[0]))).withColumn("__open", only("__list"))
    found = F.try_variant_get("__open.data", "$.jobs", "variant")
    elements = F.try_variant_get("__open.data", "$.jobs", "array<variant>")
    odd_jobs = F.when(
        F.schema_of_variant(found).startswith("ARRAY"), F.transform(elements, lambda e: F.from_json(F.to_json(e), JOB_ELEMENT_SCHEMA))
    )
    out = opened.withColumns(
        {
            "parsed": F.col("__typed").isNotNull() | F.col("__open").isNotNull(),
            "no_jobs": F.col("__open").isNotNull() & ~F.coalesce(is_given(found), F.lit(False)),
            "jobs": F.coalesce("__typed", odd_jobs),
        }
    ).drop("__list", "__typed", "__open")
    has_jobs = F.col("jobs").isNotNull()
    return out.withColumns({"has_jobs": has_jobs, "job_count": F.when(has_jobs, F.size("jobs")).cast("int")})


def envelope_report(landed: DataFrame) -> DataFrame:
    """Per landed response: response_id, batch_id, parsed, has_jobs, job_count."""
    return parse_envelopes(landed).select("response_id", "batch_id", "parsed", "has_jobs", "job_count")


@dataclass
class LandingResult:
    """Outcome of one landing run."""

    landed: DataFrame
    rejected: int
    newly_landed: int


def land_responses(responses: DataFrame, bronze_path: str) -> LandingResult:
    """Append every successful response not landed before to the bronze area.

    The area is Parquet partitioned by ``batch_id`` and holds response_id,
    batch_id, fetched_at and the body byte for byte; nothing is parsed here.
    Failed responses are counted, not stored.  Responses already in the area
    (matched on batch_id and response_id, the only columns read of it) are
    skipped, which makes landing idempotent.
    Write errors propagate.
    """
    spark = responses.sparkSession
    rejected = (
        responses.where(~is_successful(F.col("status"))).select("response_id").distinct().count()
    )
    rows = successful(responses)
    new = distinct_responses(rows, _read_bronze_keys(spark, bronze_path)).select("response_id", "batch_id", "fetched_at", "body")
    observed = Observation("landing")
    new.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(
        "batch_id"
    ).parquet(bronze_path)
    count = int(observed.get.get("rows", 0) or 0)
    landed = read_bronze(spark, bronze_path)
    return LandingResult(landed=landed, rejected=rejected, newly_landed=count)


BRONZE_SCHEMA = "response_id bigint, fetched_at timestamp, body string, batch_id string"


def _read_bronze_keys(spark: SparkSession, bronze_path: str) -> DataFrame:
    # An empty append creates the area on first use, so reading never fails.
    spark.createDataFrame([], BRONZE_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(bronze_path)
    return read_bronze(spark, bronze_path).select("batch_id", "response_id")


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The landed responses, one row per response."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path).select("response_id", "batch_id", "fetched_at", "body")


def quarantine_records(responses: DataFrame) -> DataFrame:
    """Every response or job element silver cannot use, with a reason.

    Columns: response_id, position (null for response-level reasons), reason,
    batch_id.  Reasons: failed_status, unparsable_body, no_jobs, null_job_id,
    bad_salary.  Each response_id counts once: bodies are parsed where they
    lie and only the narrow reason rows are deduplicated, so logged copies
    never cause a shuffle of bodies.
    """
    return quarantine_from_parsed(parse_envelopes(responses))


def quarantine_from_parsed(parsed: DataFrame) -> DataFrame:
    """``quarantine_records`` over responses already run through ``parse_envelopes``.

    One pass: every response yields an array of (position, reason) entries,
    its own reason first and then two entries per job element; the array is
    exploded, empty entries dropped, and copies removed on the narrow rows.
    """
    ok = is_successful(F.col("status"))
    response_reason = (
        F.when(~ok, F.lit("failed_status"))
        .when(~F.col("parsed"), F.lit("unparsable_body"))
        .when(F.col("no_jobs"), F.lit("no_jobs"))
    )

    def bad(raw: Column) -> Column:
        return is_given(raw) & plain_decimal(raw).isNull()

    def element_reasons(job: Column, i: Column) -> Column:
        return F.array(
            F.struct(i.alias("position"), F.when(job.getField("job_id").isNull(), F.lit("null_job_id")).alias("reason")),
            F.struct(
                i.alias("position"),
                F.when(
                    bad(job.getField("job_min_salary")) | bad(job.getField("job_max_salary")), F.lit("bad_salary")
                ).alias("reason"),
            ),
        )

    own = F.array(F.struct(F.lit(None).cast("int").alias("position"), response_reason.alias("reason")))
    elements = F.when(
        ok & F.col("has_jobs"), F.flatten(F.transform(F.col("jobs"), element_reasons))
    ).otherwise(F.array().cast("array<struct<position:int,reason:string>>"))
    entries = parsed.select("response_id", "batch_id", F.explode(F.concat(own, elements)).alias("q"))
    return (
        entries.where(F.col("q.reason").isNotNull())
        .select("response_id", F.col("q.position").cast("int").alias("position"), F.col("q.reason").alias("reason"), "batch_id")
        .distinct()
    )


def response_facts(responses: DataFrame) -> DataFrame:
    """Narrow per-row facts of raw responses, computed before copies are removed.

    Copies are equal in every column, so the heavy body is parsed where it
    lies and only these narrow rows are deduplicated and shuffled.
    """
    parsed = parse_envelopes(responses)
    ok = is_successful(F.col("status"))
    good = ok & F.col("parsed")
    return parsed.select(
        *RESPONSE_META,
        ok.alias("successful"),
        (ok & ~F.col("parsed")).alias("unparsable"),
        (good & F.col("no_jobs")).alias("no_jobs"),
        F.when(good & F.col("has_jobs"), F.col("job_count")).otherwise(F.lit(0)).alias("job_elements"),
        F.when(
            good & F.col("has_jobs"),
            F.size(F.filter("jobs", lambda j: j.getField("job_id").isNull())),
        )
        .otherwise(F.lit(0))
        .alias("null_job_ids"),
    )


def response_quality_report(responses: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per fetch batch: responses, logged copies, failures, unusable bodies,
    job elements, missing keys and late rows."""
    facts = response_facts(responses)
    per_response = facts.groupBy("batch_id", "response_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("successful").alias("successful"),
        F.first("unparsable").alias("unparsable"),
        F.first("no_jobs").alias("no_jobs"),
        F.first("job_elements").alias("job_elements"),
        F.first("null_job_ids").alias("null_job_ids"),
        F.first(
            (F.unix_micros("received_at") - F.unix_micros("fetched_at")) > F.lit(late_after_seconds * 1_000_000)
        ).alias("late"),
    )

    def count_true(c: str) -> Column:
        return F.count_if(F.col(c)).alias(c)

    return per_response.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("responses"),
        (F.sum("rows") - F.count(F.lit(1))).alias("copies"),
        F.count_if(~F.col("successful")).alias("failed"),
        count_true("unparsable"),
        count_true("no_jobs"),
        F.sum("job_elements").cast("long").alias("job_elements"),
        F.sum("null_job_ids").cast("long").alias("null_job_ids"),
        count_true("late"),
    )


# Reference SQL (DuckDB, over a view named api_responses): an independent JSON
# parse with the same typing rules, used to check the queries above.
def _text(field: str) -> str:
    return f"json_extract_string(elem, '$.{field}')"


def response_elements_sql(distinct_rows: bool = True) -> str:
    """CTEs r (responses), p (parsed flags) and e (typed job elements)."""
    source = "SELECT DISTINCT * FROM api_responses" if distinct_rows else "SELECT * FROM api_responses"
    remote = _text("job_is_remote")
    salary = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) END"
    posted = _text("job_posted_at_timestamp")
    return f"""
r AS ({source}),
p AS (
  SELECT *, CASE WHEN parsed AND json_type(body, '$.data.jobs') = 'ARRAY' THEN json_extract(body, '$.data.jobs') END AS jobs
  FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS parsed FROM r)
),
e0 AS (
  SELECT p.response_id, p.batch_id, p.search_query, p.fetched_at, p.received_at, p.status,
         CAST(t.i AS INTEGER) AS position, json_extract(p.jobs, '$[' || t.i || ']') AS elem
  FROM p, range(CAST(json_array_length(p.jobs) AS BIGINT)) AS t(i)
  WHERE p.status < 400 AND p.jobs IS NOT NULL
),
e AS (
  SELECT response_id, batch_id, search_query, fetched_at, received_at, position,
    {_text('job_id')} AS job_id, {_text('job_title')} AS job_title, {_text('employer_name')} AS employer_name,
    {_text('employer_logo')} AS employer_logo, {_text('job_employment_type')} AS employment_type,
    CASE WHEN lower(trim({remote})) IN ('true', 't', 'yes', 'y', '1') THEN true
         WHEN lower(trim({remote})) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_remote,
    {_text('job_city')} AS city, {_text('job_state')} AS state, {_text('job_country')} AS country,
    {salary.format(x=_text('job_min_salary'))} AS min_salary, {salary.format(x=_text('job_max_salary'))} AS max_salary,
    {_text('job_salary_period')} AS salary_period, {_text('job_description')} AS job_description,
    CASE WHEN regexp_full_match({posted}, '[0-9]{{1,12}}(\\.0*)?')
         THEN to_timestamp(CAST(regexp_extract({posted}, '^([0-9]+)', 1) AS BIGINT)) END AS posted_at,
    {_text('job_publisher')} AS publisher, {_text('job_apply_link')} AS apply_link,
    {_text('job_min_salary')} AS raw_min_salary, {_text('job_max_salary')} AS raw_max_salary
  FROM e0
)"""


LAND_RESPONSES_SQL = """
SELECT DISTINCT response_id, batch_id, fetched_at, body FROM api_responses WHERE status < 400
"""

READ_BRONZE_ENVELOPES_SQL = f"""
WITH {response_elements_sql()}
SELECT response_id, batch_id, parsed, jobs IS NOT NULL AS has_jobs, CAST(json_array_length(jobs) AS INTEGER) AS job_count
FROM p WHERE status < 400
"""

QUARANTINE_BAD_RECORDS_SQL = f"""
WITH {response_elements_sql()}
SELECT response_id, CAST(NULL AS INTEGER) AS position,
       CASE WHEN status >= 400 THEN 'failed_status' WHEN NOT parsed THEN 'unparsable_body' ELSE 'no_jobs' END AS reason,
       batch_id
FROM p WHERE status >= 400 OR NOT parsed OR jobs IS NULL
UNION ALL
SELECT response_id, position, 'null_job_id', batch_id FROM e WHERE job_id IS NULL
UNION ALL
SELECT response_id, position, 'bad_salary', batch_id FROM e
WHERE (raw_min_salary IS NOT NULL AND min_salary IS NULL) OR (raw_max_salary IS NOT NULL AND max_salary IS NULL)
"""

RESPONSE_QUALITY_REPORT_SQL = f"""
WITH {response_elements_sql()},
counts AS (SELECT batch_id, count(*) AS rows_logged, count(DISTINCT response_id) AS responses FROM api_responses GROUP BY 1),
per AS (
  SELECT batch_id,
    count(*) FILTER (WHERE status >= 400) AS failed,
    count(*) FILTER (WHERE status < 400 AND NOT parsed) AS unparsable,
    count(*) FILTER (WHERE status < 400 AND parsed AND jobs IS NULL) AS no_jobs,
    count(*) FILTER (WHERE received_at > fetched_at + INTERVAL 1 HOUR) AS late
  FROM p GROUP BY 1
),
el AS (SELECT batch_id, count(*) AS job_elements, count(*) FILTER (WHERE job_id IS NULL) AS null_job_ids FROM e GROUP BY 1)
SELECT c.batch_id, c.responses, c.rows_logged - c.responses AS copies, per.failed, per.unparsable, per.no_jobs,
       coalesce(el.job_elements, 0) AS job_elements, coalesce(el.null_job_ids, 0) AS null_job_ids, per.late
FROM counts c JOIN per USING (batch_id) LEFT JOIN el USING (batch_id)
"""


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Successful responses from a folder of files whose whole content is a body.

    Folders named ``batch_id=...``, ``fetched_at=...`` (microseconds since 1970)
    and ``response_id=...`` around a file tell which response it is.  Without
    them its name stands for the batch, so names that sort in time order make
    the latest file win, its modification time for the fetch and a hash of its
    path for the id.  Spark doesn't list files without a single byte, so they
    give no row.

    Spark counts each file as 4 MB at least, so a task would get a few small ones
    only and take longer to start than to read them.  At most as many tasks as
    the session's shuffles have share the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).coalesce(shuffle_partitions(spark))

    def named(key: str) -> Column:
        return F.nullif(F.regexp_extract("path", rf"/{key}=([^/]+)/", 1), F.lit(""))

    return files.select(
        F.coalesce(named("response_id").cast("long"), F.xxhash64("path")).alias("response_id"),
        F.coalesce(named("batch_id"), F.element_at(F.split("path", "/"), -1)).alias("batch_id"),
        F.coalesce(F.timestamp_micros(named("fetched_at").cast("long")), F.col("modificationTime")).alias("fetched_at"),
        F.lit(200).alias("status"),
        F.decode("content", "UTF-8").alias("body"),
    )


def read_bronze_json(spark: SparkSession, path: str) -> DataFrame:
    """``parse_envelopes`` of ``read_response_files``, without the bodies."""
    return parse_envelopes(read_response_files(spark, path)).drop("body")
