"""Whole runs: filters before the full run, weekly runs on one store, and a replay after sheets were added."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import canon, table_folder
from rosterflow.plans import distribute as ds
from rosterflow.plans import page_queries as pq
from rosterflow.plans import reports as rp
from rosterflow.plans import roster_queries as rq
from rosterflow.plans import store_queries as sq
from rosterflow.sources import stores as st
from rosterflow.sources import tables as tb


@pytest.fixture(scope="module")
def folder():
    return table_folder("sf0.001")


def test_replay_picks_up_rows_whose_sheet_came_later(spark, folder, tmp_path):
    sheets = tb.read_table(spark, folder, tb.SHEETS)
    early = sheets.where("session < '2025'")
    root = str(tmp_path)
    sq.replay_raw_store(spark, folder, root, early)
    store = ds.RosterStore(spark, root + "/rosters")
    first = {r.seq for r in ds.read_history(spark, store).collect()}
    rosters = sq.replay_raw_store(spark, folder, root)
    history = [r.seq for r in ds.read_history(spark, store).collect()]
    assert first and len(history) == len(set(history)) > len(first)
    raw = st.read_store(spark, root + "/raw_enrollments")
    routed = rq.rt.routed_rows(rq.rt.route_to_sheet(rq.with_route_keys(raw), tb.read_table(spark, folder, tb.PROGRAMS), sheets))
    assert set(history) == {r.seq for r in routed.select("seq").collect()}
    before = canon(rosters.collect())
    assert canon(sq.replay_raw_store(spark, folder, root).collect()) == before


def test_weekly_runs_go_on_with_one_store(spark, folder, tmp_path):
    root, day = str(tmp_path), dt.datetime(2025, 9, 8)
    weeks = [day, day + dt.timedelta(days=7)]
    for as_of in (weeks[0], weeks[1], weeks[1]):  # the last one has been applied already
        sq.weekly_window_distribute(spark, folder, as_of, root)
    store = ds.RosterStore(spark, root + "/rosters")
    assert store.runs_applied() == 2
    seen = sorted(r.seq for df in (ds.read_history(spark, store), ds.read_rejects(spark, store)) for r in df.collect())
    window = (F.col("enrolled_at") >= weeks[0] - dt.timedelta(days=7)) & (F.col("enrolled_at") < weeks[1])
    assert seen and seen == sorted(r.seq for r in tb.read_table(spark, folder, tb.ENROLLMENTS).where(window).collect())


def test_full_run_stores_and_distributes_only_what_passes_the_filters(spark, monkeypatch):
    batches, folder = [], table_folder("sf0.01")  # the smaller folder has no enrollment pages
    distribute = ds.distribute
    monkeypatch.setattr(ds, "distribute", lambda spark, rows, *a, **k: batches.append(rows) or distribute(spark, rows, *a, **k))
    sq.pages_to_rosters(spark, folder)
    everything = batches[0].collect()
    programs = {p.program for p in tb.read_table(spark, folder, tb.PROGRAMS).collect()}
    assert everything and all(r.account_name.split(" - ")[0] in programs for r in everything)
    code = everything[0].account_name.split(" - ")[0]
    sq.pages_to_rosters(spark, folder, codes=[code], statuses=["Active", "Dropped"], enrollment_filter="student_name_0 < 'M'")
    want = sorted(r.seq for r in everything if r.account_name.startswith(code + " - ") and r.student_name_0 < "M"
                  and (r.status or "").strip() in ("Active", "Dropped"))
    assert want and sorted(r.seq for r in batches[1].collect()) == want and len(want) < len(everything)


def test_reports_with_an_option(spark):
    folder = table_folder("sf0.01")
    pages = tb.read_table(spark, folder, tb.PAGES)
    option = rp.parsed_pages(pages.where("report_kind = 'enrollments'")).orderBy(F.desc("report_id")).first().p.option_texts[0]
    shown = {r.page_id for r in pq.filter_pages_with_option(spark, folder, option).where("has_option").collect()}
    enrollment_pages = pages.where("report_kind = 'enrollments'").select("page_id", "report_id").collect()
    reports = {r.report_id for r in enrollment_pages if r.page_id in shown}
    got = rp.report_extract(pages, "enrollments", option).select("run_id").distinct().collect()
    assert {r.run_id for r in got} == reports < {r.report_id for r in enrollment_pages}
    assert rp.report_extract(pages, "enrollments", "no such option").count() == 0


def test_pages_are_parsed_without_a_join(spark, folder):
    plan = pq.next_page_label(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
