"""The field profile and the time on market against plain Python."""

import json
from collections import defaultdict
from datetime import timedelta, timezone

from jobmarket import reports
from jobmarket.operators.duration import time_on_market_by_skill
from jobmarket.operators.postings import dedupe_postings, flatten_postings
from jobmarket.operators.provider import raw_field_profile
from jobmarket.operators.enrich import enrich_postings
from jobmarket.sources.responses import envelope_report, successful
from tests.helpers import envelope, job, response, responses_frame


def test_fields_of_odd_bodies(spark):
    """Made-up bodies with empty names, repeated names, mixed arrays and huge numbers."""
    bodies = ['{"": {"a": 1}, "b": [1, "x", null, [true]], "B": 1.5e3}', '{"b": "95", "b": null, "n": ' + "9" * 900 + "}", "{}", "[1]", '{"a": 1} x', ""]
    rows = [response(k, k, body) for k, body in enumerate(bodies)]
    found = {tuple(r) for r in raw_field_profile(responses_frame(spark, [*rows, rows[0], response(8, 8, '{"z": 1}', status=500)])).collect()}
    first, second = rows[0][1], rows[1][1]
    once = [("", "object"), (".a", "number"), ("b", "array"), ("b[]", "number"), ("b[]", "string"), ("b[]", "null"), ("b[]", "array"), ("b[][]", "boolean"), ("B", "number")]
    assert found == {(*f, 1, 1, first, first) for f in once} | {(*f, 1, 1, second, second) for f in [("b", "string"), ("b", "null"), ("n", "number")]}


def test_fields_equal_a_recursive_walk(spark, odd):
    log = successful(reports.responses_table(spark, odd))
    parsed = {r["response_id"] for r in envelope_report(log).collect() if r["parsed"]}
    expected = defaultdict(lambda: [0, set(), set()])
    kinds = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}

    def walk(path, value, row):
        if path is not None:
            entry = expected[path, kinds[type(value)]]
            entry[0] += 1
            entry[1].add(row["response_id"])
            entry[2].add(row["batch_id"])
        for name, v in value.items() if isinstance(value, dict) else ():
            walk(name if path is None else f"{path}.{name}", v, row)
        for v in value if isinstance(value, list) else ():
            walk(f"{path}[]", v, row)

    for row in {r["response_id"]: r for r in log.collect() if r["response_id"] in parsed}.values():
        walk(None, json.loads(row["body"]), row)
    found = {tuple(r) for r in reports.raw_field_profile(spark, odd).collect()}
    assert found == {(*k, n, len(ids), min(batches), max(batches)) for k, (n, ids, batches) in expected.items()}


def durations(elements, latest, earlier):
    """The report by its definition, a loop over postings and lengths."""
    day = lambda e: e["fetched_at"].astimezone(timezone.utc).date()
    end = max(map(day, elements))
    days, runs = defaultdict(set), defaultdict(list)
    for e in elements:
        days[e["job_id"]].add(day(e))
    for row in latest:
        if row["job_id"] not in earlier:
            seen = days[row["job_id"]]
            for skill in row["skills"]:
                runs[skill].append(((max(seen) - min(seen)).days + 1, end - max(seen) >= timedelta(days=7)))
    for skill, known in runs.items():
        share, median = 1.0, None
        for d in sorted({d for d, closed in known if closed}):
            share *= 1 - sum(k == (d, True) for k in known) / sum(length >= d for length, _ in known)
            median = d if median is None and share <= 0.5 + 1e-9 else median
        yield skill, len(known), sum(not closed for _, closed in known), median


def test_time_on_market_equals_a_loop(spark, sf001, odd):
    made_up = [response(k, k, envelope([job(f"p{i}", "Python" if i % 2 else "Python, SQL") for i in range(k % 5, 12, 1 + k % 3)] + [job(None, "Go")])) for k in range(1, 12)]
    cases = [(responses_frame(spark, made_up + [response(99, 30, envelope([job(None, "x")]))]), spark.createDataFrame([("p3",)], "job_id string"))]
    cases += [(reports.responses_table(spark, d), reports.postings_table(spark, d)) for d in (sf001, odd)]
    for log, stored in cases:
        elements = flatten_postings(log)
        expected = set(durations(elements.select("job_id", "fetched_at").collect(), enrich_postings(dedupe_postings(elements)).collect(), {r[0] for r in stored.select("job_id").collect()}))
        found = time_on_market_by_skill(log, stored).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0
    assert time_on_market_by_skill(cases[0][0].limit(0), cases[0][1]).isEmpty()
