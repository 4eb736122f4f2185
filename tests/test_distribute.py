"""Distribution runs write rosters, history and rejects consistently."""

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import canon, table_folder
from rosterflow.operators.merge import ROSTER_COLUMNS
from rosterflow.plans import distribute as ds
from rosterflow.plans import roster_queries as rq
from rosterflow.sources import tables as tb


@pytest.fixture(scope="module")
def run(spark):
    folder = table_folder("sf0.001")
    t = {n: tb.read_table(spark, folder, n) for n in
         [tb.ENROLLMENTS, tb.USERS, tb.GRANTS, tb.PROGRAMS, tb.SHEETS, tb.ROSTER]}
    root = tempfile.mkdtemp(prefix="rosterflow-dist-")
    store = ds.create_store(spark, root + "/s", t[tb.ROSTER])
    before = {tuple(e["values"]): e["path"] for e in store.entries(ds.ROSTER)}
    assert ds.distribute(spark, t[tb.ENROLLMENTS], t[tb.USERS], t[tb.GRANTS], t[tb.PROGRAMS],
                         t[tb.SHEETS], store, "run-1")
    after = {tuple(e["values"]): e["path"] for e in store.entries(ds.ROSTER)}
    return folder, t, store, before, after


def test_roster_equals_one_batch_merge(spark, run):
    folder, t, store, _, _ = run
    assert canon(ds.read_roster(spark, store).collect()) == canon(rq.roster_merge(spark, folder).collect())


def test_history_plus_rejects_are_the_input(spark, run):
    _, t, store, _, _ = run
    history = ds.read_history(spark, store).select("seq")
    rejects = ds.read_rejects(spark, store).select("seq")
    assert history.join(rejects, "seq").count() == 0
    assert sorted(r.seq for r in history.union(rejects).collect()) == sorted(
        r.seq for r in t[tb.ENROLLMENTS].select("seq").collect())


def test_only_changed_sheets_are_rewritten(spark, run):
    _, t, store, before, after = run
    old = {tuple(r[:3]): tuple(r) for r in t[tb.ROSTER].select(*ROSTER_COLUMNS).collect()}
    new = {tuple(r[:3]): tuple(r) for r in ds.read_roster(spark, store).collect()}
    changed = {k[:2] for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert changed and {k for k in after if before.get(k) != after[k]} == changed and before.keys() - changed


def test_a_publish_that_stops_half_way_leaves_the_old_tables(spark, run, tmp_path, monkeypatch):
    _, t, _, _, _ = run
    store = ds.create_store(spark, str(tmp_path / "s"), t[tb.ROSTER])
    before = canon(ds.read_roster(spark, store).collect())
    args = (spark, t[tb.ENROLLMENTS], t[tb.USERS], t[tb.GRANTS], t[tb.PROGRAMS], t[tb.SHEETS], store, "run-1")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(ds, "stage_rejects", stop)  # rosters and history are written by then
        with pytest.raises(KeyboardInterrupt):
            ds.distribute(*args)
    assert canon(ds.read_roster(spark, store).collect()) == before
    assert ds.read_history(spark, store).count() == 0 and not store.is_applied("run-1")
    assert ds.distribute(*args) and canon(ds.read_roster(spark, store).collect()) != before


def test_committed_run_is_not_applied_again(spark, run):
    _, t, store, _, _ = run
    rows = canon(ds.read_roster(spark, store).collect())
    assert not ds.distribute(spark, t[tb.ENROLLMENTS], t[tb.USERS], t[tb.GRANTS], t[tb.PROGRAMS],
                             t[tb.SHEETS], store, "run-1")
    assert canon(ds.read_roster(spark, store).collect()) == rows
    assert ds.read_history(spark, store).where(F.col("run_id") == "run-1").count() == \
        ds.read_history(spark, store).count()


def test_missing_column_fails_before_writing(spark, run, tmp_path):
    _, t, _, _, _ = run
    store = ds.create_store(spark, str(tmp_path / "s"), t[tb.ROSTER])
    with pytest.raises(ValueError):
        ds.distribute(spark, t[tb.ENROLLMENTS].drop("account_name"), t[tb.USERS], t[tb.GRANTS],
                      t[tb.PROGRAMS], t[tb.SHEETS], store, "run-x")
    assert not store.entries(ds.HISTORY)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_batch_summary_matches_sql(spark, name):
    from conftest import assert_same_rows, duck_rows
    from rosterflow.plans import store_queries as sq

    path = table_folder(name)
    assert_same_rows(sq.distribute_batch_summary(spark, path), duck_rows(path, sq.DISTRIBUTE_BATCH_SUMMARY_SQL))


def test_summary_keeps_runs_apart(spark, run):
    _, t, store, _, _ = run
    enrollments = t[tb.ENROLLMENTS]
    first_extract = enrollments.agg(F.min("run_id")).first()[0]
    again = enrollments.where(F.col("run_id") == first_extract)
    assert ds.distribute(spark, again, t[tb.USERS], t[tb.GRANTS], t[tb.PROGRAMS], t[tb.SHEETS], store, "run-2")
    summary = {(r.distribution_run_id, r.extract_run_id): r for r in
               ds.run_summary(spark, store, enrollments).collect()}
    assert {k[1] for k in summary if k[0] == "run-2"} == {first_extract}
    second = summary[("run-2", first_extract)]
    first = summary[("run-1", first_extract)]
    assert second.routed + second.missing_contact + second.unknown_program + second.missing_sheet == again.count()
    assert (second.routed, second.workbooks) == (first.routed, first.workbooks)


def test_run_ids_that_look_like_dates_stay_text(spark, run, tmp_path):
    store = ds.RosterStore(spark, str(tmp_path / "s"))
    store.commit({ds.HISTORY: ds.stage_history(store, ds.read_history(spark, run[2]).limit(1), "2025-09-07")})
    assert ds.read_history(spark, store).select("run_id").first()[0] == "2025-09-07"


def test_run_without_rejects_and_run_without_routed_rows_can_be_read(spark, run, tmp_path):
    _, t, store, _, _ = run
    routed = ds.read_history(spark, store).select("seq").limit(5)
    rejected = ds.read_rejects(spark, store).select("seq").limit(5)
    for name, seqs, counts in [("routed", routed, (5, 0)), ("rejected", rejected, (0, 5))]:
        fresh = ds.create_store(spark, str(tmp_path / name), t[tb.ROSTER])
        ds.distribute(spark, t[tb.ENROLLMENTS].join(seqs, "seq", "left_semi"), t[tb.USERS], t[tb.GRANTS],
                      t[tb.PROGRAMS], t[tb.SHEETS], fresh, name)
        assert (ds.read_history(spark, fresh).count(), ds.read_rejects(spark, fresh).count()) == counts
