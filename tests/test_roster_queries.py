import pytest

from conftest import assert_same_rows, duck_rows, table_folder
from rosterflow.plans import roster_queries as rq

CASES = ["conform_to_headers", "first_non_null_per_identity", "match_roster_by_email", "sheet_header_audit",
         "match_roster_by_name", "roster_free_slots"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_roster_query_matches_sql(spark, folder, name):
    path = table_folder(folder)
    assert_same_rows(getattr(rq, name)(spark, path), duck_rows(path, getattr(rq, name.upper() + "_SQL")))


def test_merge_summary_counts_records_without_looking_up_profiles(spark):
    summary = rq.roster_merge_summary(spark, table_folder("sf0.001"))
    assert not [f for f in summary.inputFiles() if "user_extracts" in f]


def test_created_rows_are_read_without_the_rest_of_the_roster(spark):
    rows = rq.merge_insert_new(spark, table_folder("sf0.001"))
    assert "FullOuter" not in rows._jdf.queryExecution().analyzed().toString()
