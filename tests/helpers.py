"""Builders of small raw-response tables for tests; all rows are made up."""

import json
from datetime import datetime, timedelta, timezone

RESPONSE_DDL = (
    "response_id bigint, batch_id string, search_query string, page int, fetched_at timestamp, "
    "received_at timestamp, status int, body string"
)

BASE = datetime(2025, 1, 1, 6, 0, tzinfo=timezone.utc)


def job(job_id, description, state=None, city=None, lo=None, hi=None, period=None, **extra):
    out = {
        "job_id": job_id,
        "job_title": extra.pop("title", "Data Engineer"),
        "employer_name": extra.pop("employer", "Acme"),
        "job_employment_type": "Full-time",
        "job_is_remote": extra.pop("remote", False),
        "job_city": city,
        "job_state": state,
        "job_country": "US",
        "job_min_salary": lo,
        "job_max_salary": hi,
        "job_salary_period": period,
        "job_description": description,
        "job_posted_at_timestamp": extra.pop("posted", 1735689600),
        "job_publisher": "Board",
        "job_apply_link": extra.pop("link", f"https://apply.example/{job_id}"),
    }
    out.update(extra)
    return out


def envelope(jobs):
    return json.dumps({"status": "OK", "request_id": "x", "data": {"jobs": jobs}})


def response(response_id, batch_day, body, status=200, query="data engineer jobs", late_hours=0, page=1):
    fetched = BASE + timedelta(days=batch_day, seconds=response_id)
    batch = (BASE + timedelta(days=batch_day)).strftime("%Y%m%dT%H%MZ")
    received = fetched + timedelta(seconds=30, hours=late_hours)
    return (response_id, batch, query, page, fetched, received, status, body)


def responses_frame(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_DDL)
