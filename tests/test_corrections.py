"""Roster corrections against plain loops over the rows."""

import random

import pytest

from conftest import canon, table_folder
from rosterflow.operators.enrich import RECORD_FIELDS
from rosterflow.operators.merge import ROSTER_COLUMNS, ROSTER_VALUES
from rosterflow.plans import correction_queries as cq
from rosterflow.plans import corrections as co
from rosterflow.plans import distribute as ds
from rosterflow.sources import stores as st
from rosterflow.sources import tables as tb
from test_merge_model import model_merge, norm, random_case
from test_upkeep import people_of, records


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return table_folder(request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return {n: tb.read_table(spark, folder, n).collect() for n in cq.INPUTS}


def as_dicts(merged):
    return {tuple(r[:3]): dict(zip(ROSTER_VALUES, r[3:])) for r in merged}


def test_staff_edits_and_runs_both_stay(spark, tmp_path):
    # Made-up rosters: each row may be deleted, emptied in part or changed by staff, and rows are added at the end.
    rng, base, batch = random.Random(5), [], []
    for n in range(80):
        r, c = random_case(rng, f"P{n:03d}", n)
        base += r
        batch += c
    before = as_dicts([(r["program"], r["session"], r["row_pos"], *[r[f] for f in ROSTER_VALUES]) for r in base])
    runs = as_dicts(model_merge(base, batch)[0])
    staff = {}
    for key, row in before.items():
        if rng.random() < 0.7 or not any(row.values()):
            staff[key] = {f: rng.choice([v, v, v, None, "Chief" if f != "grant_amount" else 5.5]) if any(row.values()) else v
                          for f, v in row.items()}
    last = {}
    for p, s, pos in before:
        last[p, s] = max(pos, last.get((p, s), 0))
    for (p, s), pos in last.items():
        for step in (1, 2):
            staff[p, s, pos + step] = {f: "Walk-in" if f == "full_name" else None for f in ROSTER_VALUES}

    empty, want, moved, clashes = dict.fromkeys(ROSTER_VALUES), {}, [], []
    for key in sorted(before.keys() | runs.keys() | staff.keys()):
        b, r, s = (side.get(key, empty) for side in (before, runs, staff))
        has = [any(v is not None for v in side.values()) for side in (b, r, s)]
        both_added, deleted = not has[0] and has[1] and has[2], has[0] and key not in staff
        for f in ROSTER_VALUES:
            if s[f] != r[f] and r[f] != b[f] and (both_added or deleted or s[f] != b[f]):
                clashes.append((*key, f))
        if both_added:
            moved.append((key, r))
        if not deleted:
            want[key] = s if both_added else {f: s[f] if s[f] != b[f] else r[f] for f in ROSTER_VALUES}
    ends = {}
    for p, s, pos in before.keys() | runs.keys() | staff.keys():
        ends[p, s] = max(pos, ends.get((p, s), 0))
    for (p, s, _), r in moved:
        ends[p, s] += 1
        want[p, s, ends[p, s]] = r
    frames = [spark.createDataFrame([(*k, *v.values()) for k, v in side.items()], st.ROSTER_SCHEMA) for side in (before, runs, staff)]
    store = co.CorrectedRosters(spark, str(tmp_path / "s"))
    store.start(frames[1])
    store.correct(*co.merge_staff_edits(*frames))
    got = store.read(ds.ROSTER, st.ROSTER_SCHEMA)
    assert moved and canon(got.collect()) == canon((*k, *v.values()) for k, v in want.items())
    listed = store.read(co.CONFLICTS, co.CONFLICT_SCHEMA).collect()
    assert clashes and sorted(tuple(r)[:4] for r in listed) == sorted(clashes)
    unchanged, none = co.merge_staff_edits(frames[0], frames[1], frames[0])
    assert canon(unchanged.collect()) == canon(frames[1].collect()) and none.count() == 0


def test_people_on_several_rows_are_joined(spark, folder, rows):
    group, person = people_of(rows)
    sheets = {(s.program, s.session): s.headers for s in rows[tb.SHEETS]}
    merged, created = model_merge(rows[tb.ROSTER], list(records(rows, sheets)))
    contact = {e.seq: e.student_name_1 for e in rows[tb.ENROLLMENTS]}
    creator = {(p, s, pos): contact[seq] for p, s, seq, pos in created}
    of_email = {name: min(names) for names in group.values() for kind, name in names if kind == "email"}
    parts = {}
    for key, row in sorted(as_dicts(merged).items()):
        email = norm(row["email"])
        who = of_email.get(email) if email else person(creator.get(key))
        if who:
            parts.setdefault((*key[:2], who), []).append((key[2], row))
    want = []
    for (program, session, _), own in parts.items():
        if len(own) > 1:
            values = {f: [r[f] for _, r in own if r[f] is not None] for f in ROSTER_VALUES}
            differ = [f for f in RECORD_FIELDS if len({norm(v) if isinstance(v, str) else v for v in values[f]}) > 1]
            want.append((program, session, own[0][0], tuple(pos for pos, _ in own), tuple(differ),
                         *[next(iter(values[f]), None) for f in RECORD_FIELDS], "; ".join(dict.fromkeys(values["notes"])) or None))
    assert want and canon(cq.join_split_roster_people(spark, folder).collect()) == canon(want)


def test_sheets_known_to_change_are_written_without_comparing_rosters(spark, tmp_path):
    # Made-up rosters of two sheets, one of which loses a row.
    row = lambda program, pos: (program, "2025 Fall", pos, f"Name {pos}", *[None] * 9)
    before, after = [spark.createDataFrame([row("P1", 3), row("P2", 3), *more], st.ROSTER_SCHEMA) for more in ([row("P1", 4)], [])]
    store = co.CorrectedRosters(spark, str(tmp_path / "s"))
    store.start(before)
    path = lambda: {e["values"][0]: e["path"] for e in store.entries(ds.ROSTER)}
    first = path()
    store.correct(after, spark.createDataFrame([], co.CONFLICT_SCHEMA), changed=before.where("row_pos = 4"))
    assert canon(store.read(ds.ROSTER, st.ROSTER_SCHEMA).collect()) == canon(after.collect())
    assert path()["P2"] == first["P2"] and path()["P1"] != first["P1"]


def test_a_run_is_taken_back_once(spark, folder, rows, tmp_path):
    inputs = [tb.read_table(spark, folder, n) for n in cq.INPUTS]
    ledger = co.RunLedger(spark, str(tmp_path / "l"))
    ledger.start(*inputs, "all")
    run = max(sorted({e.run_id for e in rows[tb.ENROLLMENTS]}), key=[e.run_id for e in rows[tb.ENROLLMENTS]].count)
    run_of = {e.seq: e.run_id for e in rows[tb.ENROLLMENTS]}
    sheets = {(s.program, s.session): s.headers for s in rows[tb.SHEETS]}
    brought = {r["seq"]: r for r in records(rows, sheets)}
    want = {tuple(r[c] for c in ROSTER_COLUMNS[:3]): {f: r[f] for f in ROSTER_VALUES} for r in rows[tb.ROSTER]}
    for t in sorted(ledger.read(co.BROUGHT).collect(), key=lambda t: t.seq):
        values = {f: brought[t.seq][f] for f in RECORD_FIELDS}
        if run_of[t.seq] != run and any(v is not None for v in values.values()):
            row = want.setdefault((t.program, t.session, t.row_pos), dict.fromkeys(ROSTER_VALUES))
            row.update({f: v for f, v in values.items() if row[f] is None})
    before = {tuple(e["values"]): e["path"] for e in ledger.entries(ds.ROSTER)}
    kept = {n: ledger.read(n).select("seq").collect() for n in (ds.HISTORY, ds.REJECTS)}
    for _ in range(2):
        co.withdraw_run(ledger, run, inputs[0])
        assert canon(ledger.read(ds.ROSTER, st.ROSTER_SCHEMA).collect()) == canon((*k, *v.values()) for k, v in want.items())
        after = {tuple(e["values"]): e["path"] for e in ledger.entries(ds.ROSTER)}
        touched = {(t["program"], t["session"]) for seq, t in brought.items() if run_of[seq] == run}
        assert {k for k in before if after.get(k) != before[k]} <= touched
        for table, seqs in kept.items():
            left = ledger.read(table).select("seq").collect()
            assert sorted(r.seq for r in left) == sorted(r.seq for r in seqs if run_of[r.seq] != run)
        first = {}
        for e in sorted(rows[tb.ENROLLMENTS], key=lambda e: e.seq):
            if e.run_id != run:
                first.setdefault(tuple(e[c] for c in co.ENROLLMENT_DATA_COLUMNS), e.seq)
        assert sorted(r.seq for r in ledger.read(co.RAW).select("seq").collect()) == sorted(first.values())
        before = after
