"""Raw-response reports agree with an independent DuckDB JSON parse."""

import pytest

from jobmarket import reports
from jobmarket.operators import history, postings, reposts
from jobmarket.sources import responses
from tests.oracle import assert_same

CASES = {
    "flatten_postings": (reports.flatten_postings_report, postings.FLATTEN_POSTINGS_SQL),
    "dedupe_postings": (reports.dedupe_postings_report, postings.DEDUPE_POSTINGS_SQL),
    "count_postings": (reports.count_postings, history.COUNT_POSTINGS_SQL),
    "search_query_yield": (reports.search_query_yield, history.SEARCH_QUERY_YIELD_SQL),
    "posting_lifetimes": (reports.posting_lifetimes, history.POSTING_LIFETIMES_SQL),
    "new_postings_per_batch": (reports.new_postings_per_batch, history.NEW_POSTINGS_PER_BATCH_SQL),
    "posting_edit_counts": (reports.posting_edit_counts, history.POSTING_EDIT_COUNTS_SQL),
    "land_responses": (reports.land_responses_report, responses.LAND_RESPONSES_SQL),
    "read_bronze_envelopes": (reports.read_bronze_envelopes, responses.READ_BRONZE_ENVELOPES_SQL),
    "quarantine_bad_records": (reports.quarantine_bad_records, responses.QUARANTINE_BAD_RECORDS_SQL),
    "response_quality_report": (reports.response_quality_report, responses.RESPONSE_QUALITY_REPORT_SQL),
    "stale_postings": (reports.stale_postings, history.STALE_POSTINGS_SQL),
    "repost_groups": (reports.repost_groups, reposts.REPOST_GROUPS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    tables = f"{data_root}/{folder}"
    assert_same(fn(spark, tables), tables, sql)
