"""The upkeep jobs against plain-Python models that go through the tables row by row."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import canon, table_folder
from rosterflow.operators.enrich import RECORD_FIELDS
from rosterflow.operators.merge import FIELD_HEADERS, ROSTER_COLUMNS
from rosterflow.plans import distribute as ds
from rosterflow.plans import upkeep as up
from rosterflow.plans import upkeep_queries as uq
from rosterflow.plans.batch import prepare_batch
from rosterflow.plans.workbook_queries import grant_workbook_rows
from rosterflow.sources import tables as tb
from test_merge_model import model_merge, norm

PROFILE = ["custom_fields_organization", "custom_fields_title", "custom_fields_phone_number", "custom_fields_mailing_address"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return table_folder(request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    names = [tb.ENROLLMENTS, tb.USERS, tb.GRANTS, tb.PROGRAMS, tb.SHEETS, tb.ROSTER]
    return {n: tb.read_table(spark, folder, n).collect() for n in names}


def records(rows, sheets, profile_counts=lambda user, enrollment: True):
    """Registration records of all enrollments that ``sheets`` (by program and session) can take."""
    users = {}
    for u in rows[tb.USERS]:
        users.setdefault(norm(u.student_name_1), []).append(u)
    grants = {norm(g.email): g for g in sorted(rows[tb.GRANTS], key=lambda g: g.row_no) if g.email is not None}
    programs = {p.program for p in rows[tb.PROGRAMS]}
    for e in rows[tb.ENROLLMENTS]:
        if None in (e.student_name_1, e.account_name, e.product_name_0):
            continue
        program, session = e.account_name.split(" ")[0], " ".join(e.product_name_0.split(" ")[-2:])
        if program not in programs or (program, session) not in sheets:
            continue
        email = (e.student_name_1.split(" ") + [None] * 3)[2]
        known = [u for u in users.get(norm(e.student_name_1), []) if profile_counts(u, e)]
        u, g = max(known, key=lambda u: u.seq, default=None), grants.get(norm(email)) if email is not None else None
        values = [e.student_name_0, email, *(u and u[c] for c in PROFILE), None, g and "Yes", g and g.grant_amount]
        if u:
            values[6] = "Yes" if norm(u.custom_fields_indigenous_self_declaration) in ("1", "1.0") else "No"
        kept = {f: v if FIELD_HEADERS[f] in sheets[program, session] else None for f, v in zip(RECORD_FIELDS, values)}
        yield {"seq": e.seq, "program": program, "session": session, "headers": sheets[program, session],
               "has_email": email is not None, "email_key": norm(email), "name_key": norm(e.student_name_0), **kept}


def test_backfill_gives_each_enrollment_the_profile_of_its_day(spark, folder, rows, tmp_path):
    sheets = {(s.program, s.session): s.headers for s in rows[tb.SHEETS]}
    by_day = records(rows, sheets, lambda u, e: u.extracted_at.date() <= e.extracted_at.date())
    want = canon(model_merge(rows[tb.ROSTER], list(by_day))[0])
    root = str(tmp_path)
    assert canon(uq.weekly_runs_backfill(spark, folder, root, weeks=220).select(*ROSTER_COLUMNS).collect()) == want
    store = ds.RosterStore(spark, root + "/rosters")
    manifest = store._latest()
    assert len(manifest[1]["runs"]) > 1
    uq.weekly_runs_backfill(spark, folder, root, weeks=220)  # every run has been applied
    assert store._latest() == manifest


def test_backfill_looks_rows_up_once_and_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    names = [tb.ENROLLMENTS, tb.USERS, tb.GRANTS, tb.PROGRAMS, tb.SHEETS, tb.ROSTER]
    *tables, roster = [tb.read_table(spark, table_folder("sf0.001"), n) for n in names]
    prepared = []
    for module in (up, ds):
        monkeypatch.setattr(module, "prepare_batch", lambda *a, **k: prepared.append(a) or prepare_batch(*a, **k))
    whole, stopped = [ds.open_store(spark, str(tmp_path / n), roster) for n in ("whole", "stopped")]
    up.backfill(spark, *tables, whole, weeks=220)
    assert whole.runs_applied() > 1 and len(prepared) == 1
    second = up.extract_periods(tables[0], 220)[1][1]
    up.backfill(spark, tables[0].where(F.col("seq") < second), *tables[1:], stopped, weeks=220)
    assert stopped.runs_applied() == 1
    up.backfill(spark, *tables, stopped, weeks=220)
    assert stopped.applied_runs() == whole.applied_runs()
    for read in (ds.read_roster, ds.read_history, ds.read_rejects):
        assert canon(read(spark, stopped).collect()) == canon(read(spark, whole).collect())


def test_released_rows_reach_their_new_sheets_once(spark, folder, rows, tmp_path):
    t = {n: tb.read_table(spark, folder, n) for n in rows}
    store = ds.create_store(spark, str(tmp_path / "s"), t[tb.ROSTER], t[tb.SHEETS])
    ds.set_aside(spark, t[tb.ENROLLMENTS], t[tb.PROGRAMS], t[tb.SHEETS], store, "first")
    new = up.missing_sheets(store).collect()
    known = {(s.program, s.session) for s in rows[tb.SHEETS]}
    sheets = {(s.program, s.session): s.headers for s in new}
    released = list(records(rows, sheets))
    assert released and not sheets.keys() & known
    held = ds.read_rejects(spark, store).count()
    new = spark.createDataFrame(new, t[tb.SHEETS].select("program", "session", "headers").schema)
    args = (t[tb.USERS], t[tb.GRANTS], t[tb.PROGRAMS])
    assert up.release_held_back(spark, store, new, *args, "release")
    old = [r for r in rows[tb.ROSTER] if (r.program, r.session) in sheets]
    got = ds.read_roster(spark, store).select(*ROSTER_COLUMNS).collect()
    assert canon(r for r in got if (r.program, r.session) in sheets) == canon(model_merge(old, released)[0])
    assert len(got) - sum((r.program, r.session) in sheets for r in got) == len(rows[tb.ROSTER]) - len(old)
    assert ds.read_rejects(spark, store).count() == held - len(released)
    assert sorted(r.seq for r in ds.read_history(spark, store).collect()) == sorted(r["seq"] for r in released)
    assert store.read(ds.SHEETS).count() == len(known) + len(sheets)
    assert not up.release_held_back(spark, store, new, *args, "release")
    assert up.release_held_back(spark, store, new, *args, "again")  # nothing waits any more
    assert canon(ds.read_roster(spark, store).select(*ROSTER_COLUMNS).collect()) == canon(got)


def people_of(rows):
    """Each contact's group of names, found by joining groups one contact at a time."""
    group = {}
    for r in [*rows[tb.ENROLLMENTS], *rows[tb.USERS]]:
        contact = r.student_name_1
        if contact is None:
            continue
        found = re.match(r"#([0-9]+)", contact.strip())
        email = contact.split("|", 1)[1] if "|" in contact else ""
        names = {("id", found[1])} if found else set()
        names |= {("email", norm(email))} if "@" in email else set()
        joined = set(names).union(*(group.get(n, ()) for n in names))
        for n in joined:
            group[n] = joined
    def person(contact):
        found = contact is not None and re.match(r"#([0-9]+)", contact.strip())
        email = contact.split("|", 1)[1] if contact and "|" in contact else ""
        name = ("id", found[1]) if found else ("email", norm(email))
        return min(group[name]) if name in group else None
    return group, person


def test_registry_lists_every_person_once(spark, folder, rows):
    group, person = people_of(rows)
    want, users_of, taken_by = [], {}, {}
    for u in rows[tb.USERS]:
        users_of.setdefault(person(u.student_name_1), []).append(u)
    for e in rows[tb.ENROLLMENTS]:
        taken_by.setdefault(person(e.student_name_1), []).append(e)
    for names in {id(g): g for g in group.values()}.values():
        key = min(names)
        ids, emails = (sorted(n for k, n in names if k == kind) for kind in ("id", "email"))
        users, taken = users_of.get(key, []), taken_by.get(key, [])
        u = max(users, key=lambda u: u.seq, default=None)
        name = u.student_name_0 if u else max(taken, key=lambda e: e.seq).student_name_0
        want.append(((ids + emails)[0], tuple(ids), tuple(emails), u and u.seq, name, *((u and u[c]) for c in PROFILE[:3]),
                     len({(e.account_name, e.product_name_0, e.product_name_1, e.enrolled_at) for e in taken}),
                     max((e.enrolled_at for e in taken if e.enrolled_at), default=None)))
    assert canon(uq.learner_registry(spark, folder).collect()) == canon(want)


def test_purge_removes_all_rows_of_expired_people(spark, folder, rows, tmp_path):
    group, person = people_of(rows)
    keep_from = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    last = {}
    for e in rows[tb.ENROLLMENTS]:
        made = e.enrolled_at or dt.datetime.max
        last[person(e.student_name_1)] = max(made, last.get(person(e.student_name_1), made))
    gone = {p for p, made in last.items() if p and made < keep_from.replace(tzinfo=None)}
    emails = {n for p in gone for k, n in group[p] if k == "email"}
    want = [("enrollment_extracts", None, None, e.seq) for e in rows[tb.ENROLLMENTS] if person(e.student_name_1) in gone]
    want += [("user_extracts", None, None, u.seq) for u in rows[tb.USERS] if person(u.student_name_1) in gone]
    want += [("grant_awards", None, None, g.row_no) for g in rows[tb.GRANTS] if norm(g.email) in emails]
    want += [("roster_rows", r.program, r.session, r.row_pos) for r in rows[tb.ROSTER] if norm(r.email) in emails]
    tables = up.OfficeTables(spark, str(tmp_path / "t"))
    tables.start(*[tb.read_table(spark, folder, n) for n in (tb.ENROLLMENTS, tb.USERS, tb.GRANTS, tb.ROSTER)])
    before = {n: tables.read(n).count() for n in tables.partitions}
    assert gone and canon(up.purge_expired(tables, keep_from).collect()) == canon(want)
    assert sum(before.values()) - sum(tables.read(n).count() for n in before) == len(want)
    assert up.purge_expired(tables, keep_from).count() == 0


def test_late_grants_fill_empty_cells_once(spark, folder, rows, tmp_path):
    grants = grant_workbook_rows(spark, folder)
    last = {}
    for g in sorted(grants.collect(), key=lambda g: (g.modified_at, g.file_id, g.row_pos)):
        last[norm(g.email)] = g
    want, seen = [], set()
    sheets = {(s.program, s.session): s.headers for s in rows[tb.SHEETS]}
    for r in sorted(rows[tb.ROSTER], key=lambda r: r.row_pos):
        headers, key = sheets.get((r.program, r.session), []), norm(r.email)
        if not key or key not in last or "Email Address" not in headers or (r.program, r.session, key) in seen:
            continue
        seen.add((r.program, r.session, key))
        g, flag, amount = last[key], r.received_grant, r.grant_amount
        flag = "Yes" if flag is None and "Received FSG?" in headers else flag
        amount = g.grant_amount if amount is None and "Grant Amount Received" in headers else amount
        if (flag, amount) != (r.received_grant, r.grant_amount):
            want.append((r.program, r.session, r.row_pos, flag, amount, g.file_id, g.row_pos))
    store = ds.create_store(spark, str(tmp_path / "s"), tb.read_table(spark, folder, tb.ROSTER))
    sheets = tb.read_table(spark, folder, tb.SHEETS)
    assert canon(up.apply_late_grants(store, grants, sheets, "one").collect()) == canon(want)
    after = {tuple(r[:3]): r for r in ds.read_roster(spark, store).collect()}
    assert len(after) == len(rows[tb.ROSTER]) and all(after[w[:3]].received_grant == w[3] for w in want)
    assert up.apply_late_grants(store, grants, sheets, "two").count() == 0
