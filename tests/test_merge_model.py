"""The set-based roster merge equals a record-by-record model of it."""

import random

import pytest
from pyspark.sql import types as T

from conftest import canon
from rosterflow.operators import merge as mg
from rosterflow.operators.enrich import RECORD_FIELDS

VALUES = mg.ROSTER_VALUES
FULL_HEADERS = list(mg.FIELD_HEADERS.values()) + ["Notes"]

RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("program", T.StringType()),
    T.StructField("session", T.StringType()), T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("has_email", T.BooleanType()), T.StructField("email_key", T.StringType()),
    T.StructField("name_key", T.StringType()),
    *[T.StructField(f, T.DoubleType() if f == "grant_amount" else T.StringType()) for f in RECORD_FIELDS],
])
ROSTER_SCHEMA = T.StructType([
    T.StructField("program", T.StringType()), T.StructField("session", T.StringType()),
    T.StructField("row_pos", T.LongType()),
    *[T.StructField(f, T.DoubleType() if f == "grant_amount" else T.StringType()) for f in VALUES],
])


def norm(s):
    return None if s is None else s.strip().lower()


def model_merge(roster, records):
    """Apply records one by one in seq order, exactly as the merge is defined."""
    sheets = {}
    for row in roster:
        sheets.setdefault((row["program"], row["session"]), {})[row["row_pos"]] = {f: row[f] for f in VALUES}
    created = []
    for rec in sorted(records, key=lambda r: r["seq"]):
        sheet = sheets.setdefault((rec["program"], rec["session"]), {})
        target = None
        if rec["has_email"]:
            key, column, header = rec["email_key"], "email", "Email Address"
        else:
            key, column, header = rec["name_key"], "full_name", "Full Name"
        if header in rec["headers"] and key not in (None, ""):
            hits = [p for p, r in sheet.items() if norm(r[column]) == key]
            target = min(hits) if hits else None
        if target is None:
            if all(rec[f] is None for f in RECORD_FIELDS):
                continue
            last = max(sheet) if sheet else 2
            free = [p for p in range(3, last + 1)
                    if p not in sheet or all(v is None for v in sheet[p].values())]
            target = free[0] if free else last + 1
            sheet[target] = {f: None for f in VALUES}
            created.append((rec["program"], rec["session"], rec["seq"], target))
        row = sheet[target]
        for f in RECORD_FIELDS:
            if row[f] is None and rec[f] is not None:
                row[f] = rec[f]
    merged = [(p, s, pos, *[r[f] for f in VALUES]) for (p, s), sh in sheets.items() for pos, r in sh.items()]
    return merged, created


NAMES = ["Ada", "ada ", "Bo", " bo", "Cy", None, "  "]
EMAILS = ["a@x.org", " A@X.org", "b@x.org", "c@x.org", "", None, None]
HEADER_SETS = [
    FULL_HEADERS,
    [h for h in FULL_HEADERS if h != "Email Address"],
    [h for h in FULL_HEADERS if h != "Full Name"],
    [h for h in FULL_HEADERS if h != "Title"] + ["Title "],
]


def random_case(rng, program, index):
    headers = rng.choice(HEADER_SETS)
    roster = []
    positions = sorted(rng.sample(range(3, 12), rng.randint(0, 6)))
    for pos in positions:
        kind = rng.random()
        row = {f: None for f in VALUES}
        if kind < 0.15:
            pass  # a wholly empty position
        elif kind < 0.25:
            row["notes"] = "call back"
        else:
            row["full_name"] = rng.choice(NAMES)
            row["email"] = rng.choice(EMAILS)
            row["title"] = rng.choice([None, "Lead", "0"])
        roster.append({"program": program, "session": "2025 Fall", "row_pos": pos, **row})
    records = []
    for i in range(rng.randint(1, 9)):
        name = rng.choice(NAMES)
        email = rng.choice(EMAILS)
        raw = {
            "full_name": name, "email": email,
            "organization": rng.choice([None, "Org A", "Org B"]), "title": rng.choice([None, "Chief"]),
            "phone": rng.choice([None, "0555"]), "mailing_address": None,
            "self_declared": rng.choice([None, "Yes", "No"]), "received_grant": rng.choice([None, "Yes"]),
            "grant_amount": rng.choice([None, 0.0, 250.0]),
        }
        conformed = {f: (v if mg.FIELD_HEADERS[f] in headers else None) for f, v in raw.items()}
        records.append({
            "seq": rng.randint(0, 10_000) * 100_000 + index * 100 + i, "program": program, "session": "2025 Fall",
            "headers": headers, "has_email": email is not None, "email_key": norm(email),
            "name_key": norm(name), **conformed,
        })
    return roster, records


def _frames(spark, roster, records):
    rdf = spark.createDataFrame([tuple(r[f.name] for f in ROSTER_SCHEMA.fields) for r in roster], ROSTER_SCHEMA)
    cdf = spark.createDataFrame([tuple(r[f.name] for f in RECORD_SCHEMA.fields) for r in records], RECORD_SCHEMA)
    return rdf, cdf


@pytest.mark.parametrize("bucket_width,partitions", [(2, 4), (3, 7)])
def test_merge_equals_sequential_model(spark, bucket_width, partitions):
    # Any bucket width and any number of shuffle partitions give the same rows.
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    rng = random.Random(7)
    roster, records = [], []
    for n in range(120):
        r, c = random_case(rng, f"P{n:03d}", n)
        roster += r
        records += c
    rdf, cdf = _frames(spark, roster, records)
    result = mg.roster_merge(cdf, rdf, bucket_width=bucket_width)
    want_rows, want_created = model_merge(roster, records)
    assert canon(result.merged.collect()) == canon(want_rows)
    got_created = result.created.select("program", "session", "created_seq", "row_pos").collect()
    assert canon(got_created) == canon(want_created)


def test_hand_cases(spark):
    # Email, then name only: one row.  Name only, then email: two rows.
    def rec(seq, program, name, email, title=None, headers=FULL_HEADERS):
        fields = {f: None for f in RECORD_FIELDS}
        fields.update(full_name=name, email=email if "Email Address" in headers else None, title=title)
        return {"seq": seq, "program": program, "session": "2025 Fall", "headers": headers,
                "has_email": email is not None, "email_key": norm(email), "name_key": norm(name), **fields}

    records = [rec(1, "A", "Bo", "b@x.org"), rec(2, "A", "bo", None, "Lead"),
               rec(3, "B", "bo", None, "Lead"), rec(4, "B", "Bo", "b@x.org")]
    rdf, cdf = _frames(spark, [], records)
    rows = {(r.program, r.row_pos): r for r in mg.roster_merge(cdf, rdf).merged.collect()}
    assert set(rows) == {("A", 3), ("B", 3), ("B", 4)}
    assert rows[("A", 3)].title == "Lead" and rows[("A", 3)].email == "b@x.org"
    assert rows[("B", 3)].email is None and rows[("B", 4)].title is None


def test_steps_hand_on_keys_and_only_names_that_are_sought(spark, monkeypatch):
    written = []
    monkeypatch.setattr(mg, "materialize", lambda df: written.append(df) or df)
    roster, records = random_case(random.Random(3), "P01", 0)
    # Invented for the test: nobody looks for these names, as every record has an email.
    records = [r | {"has_email": True, "email_key": f"{i}@x.org", "full_name": "Bo"} for i, r in enumerate(records)]
    rdf, cdf = _frames(spark, roster, records)
    assert mg.roster_merge(cdf, rdf, written=True).merged.count()
    assert not [df.columns for df in written if "organization" in df.columns]
    assert [df.count() for df in written if {"name_key", "since"} <= set(df.columns)] == [0]


def test_full_sheet_adds_one_row_to_the_ordered_step(spark):
    sheet = spark.range(3, 5003).selectExpr("'P01' AS program", "'2025 Fall' AS session", "id AS row_pos",
                                            "id != 4000 AS nonempty")
    got = sorted(tuple(r)[2:] for r in mg.occupied_by_gap(sheet, 512).collect())
    assert got == [(0, 3997), (1, 1002)]


def test_records_are_scanned_once_however_many_steps_look_for_names(spark, tmp_path, monkeypatch):
    roster, records = random_case(random.Random(3), "P01", 0)
    rdf, cdf = _frames(spark, roster, records)
    cdf.write.parquet(str(tmp_path / "records"))
    written = []
    real = mg.materialize
    monkeypatch.setattr(mg, "materialize", lambda df: written.append(df) or real(df))
    mg.plan_targets(spark.read.parquet(str(tmp_path / "records")), rdf)
    scans = [df for df in written if any("/records/" in f for f in df.inputFiles())]
    assert len(scans) == 2  # those that an email can place, and the others


def test_targets_keep_what_their_records_carry(spark):
    roster, records = random_case(random.Random(3), "P01", 0)
    rdf, cdf = _frames(spark, roster, records)
    result = mg.roster_merge(cdf.selectExpr("*", "concat('run-', seq) AS run_id"), rdf)
    targets = result.targets.collect()
    assert targets and all(t.run_id == f"run-{t.seq}" for t in targets)
    assert canon(mg.fold_records(result.targets).collect()) == canon(result.folded.collect())
