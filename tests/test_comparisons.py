"""Comparison queries against their SQL, and the transcript against a plain loop over its sources."""

import pytest

from conftest import assert_same_rows, canon, duck_rows, table_folder
from rosterflow.plans import comparison_queries as cq
from rosterflow.plans.workbook_queries import roster_workbook_scan
from rosterflow.sources import tables as tb

STATED = [(cq.roster_reconciliation, cq.ROSTER_RECONCILIATION_SQL), (cq.enrollment_pace, cq.ENROLLMENT_PACE_SQL),
          (cq.outdated_roster_details, cq.OUTDATED_ROSTER_DETAILS_SQL), (cq.grant_reconciliation, cq.GRANT_RECONCILIATION_SQL)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", STATED, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, name, query, sql):
    folder = table_folder(name)
    assert_same_rows(query(spark, folder), duck_rows(folder, sql))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_transcript_lists_every_session_once(spark, name):
    folder = table_folder(name)
    programs = {p.program for p in tb.read_table(spark, folder, tb.PROGRAMS).collect()}
    found = {}

    def add(source, email, program, session, seq=0, status=None):
        words = (session or "").split()
        if email and "@" in email and program in programs and words:
            entry = found.setdefault((email.strip().lower(), program, " ".join(words[-2:])), {})
            entry[source] = max(entry.get(source, (0, None)), (seq, status), key=lambda x: x[0])

    for r in roster_workbook_scan(spark, folder).collect():
        add("archive", r.email, r.program, r.session)
    for r in tb.read_table(spark, folder, tb.ROSTER).collect():
        add("roster", r.email, r.program, r.session)
    for e in tb.read_table(spark, folder, tb.ENROLLMENTS).collect():
        add("enrollment", (e.student_name_1 or "").partition("|")[2], (e.account_name or "").split(" ")[0],
            e.product_name_0, e.seq, e.status)
    want = [(*key, "archive" in v, "roster" in v, "enrollment" in v, v.get("enrollment", (0, None))[1]) for key, v in found.items()]
    assert canon(cq.learner_transcript(spark, folder).collect()) == canon(want)
