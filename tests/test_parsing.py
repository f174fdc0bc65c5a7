"""Envelope parsing, flattening, quarantine and the response quality report."""

import json


from jobmarket.operators.postings import dedupe_postings, flatten_postings
from jobmarket.sources.responses import parse_envelopes, quarantine_records, response_quality_report
from tests.helpers import envelope, job, response, responses_frame

PRETTY = json.dumps({"data": {"jobs": [job("p1", "Python")]}, "extra": [1, 2]}, indent=2)
ESCAPED = json.dumps({"data": {"jobs": [job("e1", "Café in San José ✓")]}}, ensure_ascii=True)

# Made-up bodies for the test, some deliberately cut off or not JSON at all.
BODIES = [
    (1, PRETTY, True, True, 1),
    (2, envelope([]), True, True, 0),
    (3, '{"data": {"jobs": null}}', True, False, None),
    (4, '{"status": "OK"}', True, False, None),
    (5, envelope([job("t1", "x")])[:-20], False, False, None),
    (6, "<html><body>Bad gateway</body></html>", False, False, None),
    (7, '{"data": "not an object"}', True, False, None),
    (8, '{"data": {"jobs": [1, {"job_id": "z"}]}}', True, True, 2),
    (9, ESCAPED, True, True, 1),
    (10, "", False, False, None),
]


def test_envelope_flags(spark):
    rows = [response(i, 0, body) for i, body, *_ in BODIES]
    got = {
        r["response_id"]: (r["parsed"], r["has_jobs"], r["job_count"])
        for r in parse_envelopes(responses_frame(spark, rows)).collect()
    }
    for i, _, parsed, has_jobs, count in BODIES:
        assert got[i] == (parsed, has_jobs, count), i


def test_flatten_types_and_drift(spark):
    drift = job("d1", "text", lo="95000.0", hi="95,000", remote=" YES ", posted="1735689600")
    odd = job("d2", "text", lo=1.5e5, hi="-12.50", remote="maybe", posted="17x")
    body = envelope([drift, odd, job(None, "no id")])
    df = flatten_postings(responses_frame(spark, [response(1, 0, body), response(2, 0, ESCAPED)]))
    got = {r["job_id"]: r for r in df.collect()}
    assert got["d1"]["min_salary"] == 95000.0 and got["d1"]["max_salary"] is None
    assert got["d1"]["is_remote"] is True
    assert got["d1"]["posted_at"].timestamp() == 1735689600
    assert got["d2"]["min_salary"] == 150000.0 and got["d2"]["max_salary"] == -12.5
    assert got["d2"]["is_remote"] is None and got["d2"]["posted_at"] is None
    assert got["d2"]["employer_logo"] is None
    assert None in got and got[None]["position"] == 2
    assert got["e1"]["job_description"] == "Café in San José ✓"


def test_copies_and_latest_version(spark):
    first = envelope([job("a", "v1"), job("a", "v1 again")])
    later = envelope([job("a", "v2"), job("b", "b")])
    rows = [response(1, 0, first), response(1, 0, first), response(2, 1, later), response(3, 1, envelope([job("a", "v3")]))]
    df = responses_frame(spark, rows)
    flat = flatten_postings(df)
    assert flat.count() == 5
    latest = {r["job_id"]: r["job_description"] for r in dedupe_postings(flatten_postings(df, drop_copies=False)).collect()}
    assert latest == {"a": "v3", "b": "b"}


def test_quarantine_and_quality(spark):
    # Made-up responses, including a deliberately broken body and a failed call.
    rows = [
        response(1, 0, envelope([job(None, "x"), job("ok", "y", lo="95,000")])),
        response(1, 0, envelope([job(None, "x"), job("ok", "y", lo="95,000")])),
        response(2, 0, '{"message": "rate limited"}', status=429),
        response(3, 0, "<html>", late_hours=5),
        response(4, 0, '{"data": {}}'),
        response(5, 0, envelope([])),
    ]
    df = responses_frame(spark, rows)
    q = {(r["response_id"], r["position"], r["reason"]) for r in quarantine_records(df).collect()}
    assert q == {
        (1, 0, "null_job_id"),
        (1, 1, "bad_salary"),
        (2, None, "failed_status"),
        (3, None, "unparsable_body"),
        (4, None, "no_jobs"),
    }
    r = response_quality_report(df).collect()[0].asDict()
    assert r == {
        "batch_id": "20250101T0600Z", "responses": 5, "copies": 1, "failed": 1, "unparsable": 1,
        "no_jobs": 1, "job_elements": 2, "null_job_ids": 1, "late": 1,
    }


def test_json_file_bronze(spark, scratch):
    """A folder of raw JSON files (made-up bodies) gives the same postings."""
    import os

    from jobmarket.operators.postings import postings_from_envelopes
    from jobmarket.sources.responses import read_bronze_json

    files = {
        "20250101T0600Z.json": json.dumps({"data": {"jobs": [job("a", "old"), job("b", "b")]}}, indent=2),
        "20250102T0600Z.json": json.dumps({"data": {"jobs": [job("a", "new")]}}),
        "20250103T0600Z.json": '{"data": {"jobs": [',
        "20250104T0600Z.json": json.dumps({"data": {"jobs": []}}),
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    env = read_bronze_json(spark, scratch)
    flags = {r["batch_id"]: (r["parsed"], r["has_jobs"], r["job_count"]) for r in env.collect()}
    assert flags == {
        "20250101T0600Z.json": (True, True, 2),
        "20250102T0600Z.json": (True, True, 1),
        "20250103T0600Z.json": (False, False, None),
        "20250104T0600Z.json": (True, True, 0),
    }
    got = {r["job_id"]: r["job_description"] for r in postings_from_envelopes(env).collect()}
    assert got == {"a": "new", "b": "b"}


def test_silver_from_json_files(spark, scratch):
    """Made-up files: two days of postings and one that was cut off."""
    import os

    from jobmarket.plans.silver import QUARANTINE, SILVER, run_bronze_to_silver
    from jobmarket.sources.responses import read_bronze_json
    from jobmarket.sources.tables import TableStore

    os.mkdir(f"{scratch}/raw")
    for name, text in {
        "1.json": json.dumps({"data": {"jobs": [job("a", "Java"), job("b", "SQL")]}}, indent=2),
        "2.json": json.dumps({"data": {"jobs": [job("a", "Python")]}}),
        "3.json": '{"data": {"jobs": [',
    }.items():
        with open(f"{scratch}/raw/{name}", "w") as fh:
            fh.write(text)
    store = TableStore(spark, f"{scratch}/store")
    run = run_bronze_to_silver(store, read_bronze_json(spark, f"{scratch}/raw"))
    assert run.metrics.inserted == 2
    assert {r["job_id"]: r["job_description"] for r in store.read(SILVER).collect()} == {"a": "Python", "b": "SQL"}
    assert [(r["batch_id"], r["reason"]) for r in store.read(QUARANTINE).collect()] == [("3.json", "unparsable_body")]


def test_only_a_single_json_object_is_parsed(spark, scratch):
    """Made-up bodies, damaged on purpose, from a table and from files."""
    import os

    from jobmarket.sources.responses import parse_envelopes, read_bronze_json

    good = json.dumps({"data": {"jobs": [job("a", "SQL")]}})
    cases = {
        good: (True, 1), f" \n{good}\n": (True, 1), '{"data": {"jobs": {"job_id": "a"}}}': (True, None), '{"data": 5}': (True, None), "{}": (True, None),
        f"{good}]": (False, None), f"{good}] x": (False, None), f"{good} x": (False, None), f"{good},{good}": (False, None), f"{good}{good}": (False, None),
        f"[{good}]": (False, None), good.replace('"', "'"): (False, None), good[:-1]: (False, None), "": (False, None), "null": (False, None), "7": (False, None),
    }
    rows = [response(k, 0, body) for k, body in enumerate(cases)]
    table = parse_envelopes(responses_frame(spark, rows))
    assert {r["body"]: (r["parsed"], r["job_count"]) for r in table.collect()} == cases
    for k, body in enumerate(cases):
        os.makedirs(f"{scratch}/batch_id=b{k}/fetched_at={k}000000/response_id={k}")
        with open(f"{scratch}/batch_id=b{k}/fetched_at={k}000000/response_id={k}/body.json", "w") as file:
            file.write(body)
    found = {r["response_id"]: r for r in read_bronze_json(spark, scratch).collect()}
    assert {body: (found[k]["parsed"], found[k]["job_count"]) for k, body in enumerate(cases) if body} == {b: c for b, c in cases.items() if b}
    assert all(r["batch_id"] == f"b{k}" and r["fetched_at"].timestamp() == k for k, r in found.items())
