import pytest

from conftest import assert_same_rows, duck_rows, table_folder
from rosterflow.plans import roster_queries as rq

CASES = [
    (rq.derive_route_keys, rq.DERIVE_ROUTE_KEYS_SQL),
    (rq.latest_profile_per_contact, rq.LATEST_PROFILE_PER_CONTACT_SQL),
    (rq.latest_grant_per_email, rq.LATEST_GRANT_PER_EMAIL_SQL),
    (rq.join_latest_profile, rq.JOIN_LATEST_PROFILE_SQL),
    (rq.join_latest_grant, rq.JOIN_LATEST_GRANT_SQL),
    (rq.enrich_enrollments, rq.ENRICH_ENROLLMENTS_SQL),
    (rq.route_to_workbook, rq.ROUTE_TO_WORKBOOK_SQL),
    (rq.route_to_sheet, rq.ROUTE_TO_SHEET_SQL),
    (rq.quarantine_rejects, rq.QUARANTINE_REJECTS_SQL),
    (rq.reject_summary, rq.REJECT_SUMMARY_SQL),
    (rq.missing_sheet_sessions, rq.MISSING_SHEET_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    path = table_folder(folder)
    assert_same_rows(query(spark, path), duck_rows(path, sql))
