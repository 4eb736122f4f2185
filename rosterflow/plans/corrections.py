"""Jobs that correct rosters after runs: taking a run back, joining split people, merging staff's edits.

Each writes only the sheets that change, together with its other tables, in one step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.keys import decimal_text, normalize_key
from rosterflow.operators import merge as mg
from rosterflow.operators.enrich import RECORD_FIELDS
from rosterflow.operators.ranking import rank_within
from rosterflow.plans import distribute as ds
from rosterflow.plans.batch import ENROLLMENT_DATA_COLUMNS, prepare_batch, records_from
from rosterflow.session import materialize
from rosterflow.sources import stores as st
from rosterflow.sources.snapshots import Staged, TableSet

KEYS = [*mg.SHEET, "row_pos"]
CONFLICTS, ENTERED, BROUGHT, RAW = "conflicts", "entered", "brought", "raw"
CONFLICT_SCHEMA = T.StructType([
    *st.ROSTER_SCHEMA[:3], *[T.StructField(c, T.StringType()) for c in ("field", "kept_value", "other_value")]])


class CorrectedRosters(TableSet):
    """Rosters by sheet, and the values that corrections had to choose between."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {ds.ROSTER: mg.SHEET, CONFLICTS: []})

    def start(self, roster: DataFrame) -> None:
        self.commit({ds.ROSTER: self.stage(ds.ROSTER, st.clustered_by_sheet(roster))})

    def correct(self, after: DataFrame, conflicts: DataFrame, changed: DataFrame | None = None) -> None:
        """Make ``after`` the rosters and keep the list of conflicts; ``changed`` names the sheets that differ, where known."""
        self.commit({ds.ROSTER: stage_changed_sheets(self, self.read(ds.ROSTER, st.ROSTER_SCHEMA), after, changed=changed),
                     CONFLICTS: self.stage_anew(CONFLICTS, conflicts)})


def stage_changed_sheets(store: TableSet, before: DataFrame, after: DataFrame, run_id: str = "",
                         changed: DataFrame | None = None) -> Staged:
    """Write the sheets of ``after`` that differ from ``before``; sheets without rows afterwards go.

    Rows are compared to find these sheets unless they are known to be ``changed``.
    """
    before, after = [df.select(*KEYS, F.struct(*mg.ROSTER_VALUES).alias(side)) for df, side in ((before, "_b"), (after, "_a"))]
    if changed is None:
        changed = before.join(after, KEYS, "full_outer").where(~F.col("_b").eqNullSafe(F.col("_a")))
    changed = materialize(changed.select(*mg.SHEET).distinct())
    rows = after.join(changed, mg.SHEET, "left_semi").select(*KEYS, "_a.*")
    staged = store.stage(ds.ROSTER, st.clustered_by_sheet(rows), run_id)
    return Staged(staged.entries, [list(r) for r in changed.toLocalIterator()])  # no more than there are sheets


def _text(side: str, field: str) -> Column:
    value = F.col(f"{side}.{field}")
    return decimal_text(value) if field == "grant_amount" else value


def _has_value(side: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(f"{side}.{c}").isNotNull() for c in mg.ROSTER_VALUES])


# ---------------------------------------------------------------- edits by staff


def merge_staff_edits(base: DataFrame, runs: DataFrame, staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rosters, conflicts)`` of two versions, ``runs`` and ``staff``, that both grew out of ``base``.

    Cells that staff changed count, all others are those of ``runs``.  Rows
    with a value that staff deleted stay deleted.  Where both added a row at
    one position, staff's stays and the other moves behind the sheet's last
    row.  ``conflicts`` lists the cells that both sides changed to different values.
    """
    sides = {"base": base, "runs": runs, "staff": staff}
    tagged = reduce(DataFrame.unionByName, [df.select(*KEYS, F.lit(side).alias("side"), F.struct(*mg.ROSTER_VALUES).alias("cells"))
                                            for side, df in sides.items()])
    rows = materialize(tagged.groupBy(*KEYS).agg(*[F.max(F.when(F.col("side") == s, F.col("cells"))).alias(s) for s in sides]))
    both_added = ~_has_value("base") & _has_value("runs") & _has_value("staff")
    deleted = _has_value("base") & F.col("staff").isNull()
    edited = lambda side, c: ~F.col(f"{side}.{c}").eqNullSafe(F.col(f"base.{c}"))
    cells = [F.when(both_added | edited("staff", c), F.col(f"staff.{c}")).otherwise(F.col(f"runs.{c}")).alias(c)
             for c in mg.ROSTER_VALUES]
    last = rows.groupBy(*mg.SHEET).agg(F.max("row_pos").alias("last"))
    moved = (rank_within(rows.where(both_added).select(*KEYS, "runs"), mg.SHEET, "row_pos", "k").join(last, mg.SHEET)
             .select(*mg.SHEET, (F.col("last") + F.col("k")).alias("row_pos"), "runs.*"))
    differ = lambda c: (~F.col(f"staff.{c}").eqNullSafe(F.col(f"runs.{c}")) & edited("runs", c)
                        & (both_added | deleted | edited("staff", c)))
    found = F.array(*[F.when(differ(c), F.struct(F.lit(c).alias("field"), _text("staff", c).alias("kept_value"),
                                                 _text("runs", c).alias("other_value"))) for c in mg.ROSTER_VALUES])
    conflicts = rows.select(*KEYS, F.explode(F.array_compact(found)).alias("d")).select(*KEYS, "d.*")
    return rows.where(~deleted).select(*KEYS, *cells).unionByName(moved), conflicts


# ---------------------------------------------------------------- people on several rows


def join_split_people(roster: DataFrame, created: DataFrame, contacts: DataFrame,
                      names: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(joined, rosters, conflicts)``: one row for each person that a sheet lists more than once.

    A row belongs to the person with its email; one without an email to the
    person whose contact created it (``created``: sheet, ``row_pos``,
    ``contact``).  ``contacts`` and ``names`` are those of
    :func:`rosterflow.operators.people.contact_people`.  Joined rows stand at
    the lowest position, with the first value of each column and all notes.
    """
    email = normalize_key("email")
    rows = roster.select(*KEYS, *mg.ROSTER_VALUES, F.when(email != "", email).alias("_email"))
    by_email = rows.join(names.where("email IS NOT NULL").select(F.col("email").alias("_email"), "person"), "_email").drop("_email")
    by_contact = (rows.where("_email IS NULL").drop("_email").join(created.select(*KEYS, "contact"), KEYS)
                  .join(contacts, "contact").drop("contact"))
    owned = materialize(by_email.unionByName(by_contact))
    group = [*mg.SHEET, "person"]
    split = owned.groupBy(*group).agg(F.min("row_pos").alias("first_pos"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    parts = materialize(owned.join(split, group))

    one = [*mg.SHEET, "first_pos"]
    key = lambda c: F.col(c) if c == "grant_amount" else normalize_key(c)
    differs = [F.when(F.min(key(c)) != F.max(key(c)), F.lit(c)) for c in RECORD_FIELDS]
    notes = (parts.where("notes IS NOT NULL").groupBy(*one, "notes").agg(F.min("row_pos").alias("at")).groupBy(*one)
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "notes"))), lambda x: x["notes"]), "; ")
                  .alias("notes")))
    joined = materialize(
        parts.groupBy(*one).agg(F.array_sort(F.collect_list("row_pos")).alias("joined_rows"),
                                F.array_compact(F.array(*differs)).alias("conflicts"), *mg.first_non_null(RECORD_FIELDS, "row_pos"))
        .join(notes, one, "left")
        .select(*mg.SHEET, F.col("first_pos").alias("row_pos"), "joined_rows", "conflicts", *mg.ROSTER_VALUES))

    kept = joined.select(*mg.SHEET, F.col("row_pos").alias("first_pos"), F.struct(*RECORD_FIELDS).alias("kept"))
    lost = F.array(*[F.when(key(f"own.{c}") != key(f"kept.{c}"), F.struct(
        F.lit(c).alias("field"), _text("kept", c).alias("kept_value"), _text("own", c).alias("other_value"))) for c in RECORD_FIELDS])
    conflicts = (parts.select(*one, "row_pos", F.struct(*RECORD_FIELDS).alias("own")).join(kept, one)
                 .select(*KEYS, F.explode(F.array_compact(lost)).alias("d")).select(*KEYS, "d.*"))
    after = roster.select(*mg.ROSTER_COLUMNS).join(parts.select(*KEYS), KEYS, "left_anti").unionByName(
        joined.select(*mg.ROSTER_COLUMNS))
    return joined, after, conflicts


# ---------------------------------------------------------------- taking a run back


class RunLedger(TableSet):
    """Rosters that remember what staff entered and what each extract run brought to which row."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {ds.ROSTER: mg.SHEET, ENTERED: mg.SHEET, BROUGHT: ["run_id"], RAW: [],
                                       ds.HISTORY: ["run_id"], ds.REJECTS: [ds.REJECT_RUN]})

    def start(self, enrollments: DataFrame, users: DataFrame, grants: DataFrame, programs: DataFrame, sheets: DataFrame,
              roster: DataFrame, run_id: str) -> None:
        """Distribute all enrollments into the roster as one run, and keep where each record went."""
        batch = prepare_batch(enrollments, users, grants, programs, sheets, keep=("run_id",))
        incoming = materialize(batch.incoming)
        # Each record with its row, written once: for the ledger and for the rosters.
        brought = mg.roster_merge(records_from(incoming, keep=("run_id",)), roster, written=True).targets
        merged = mg.apply_fold(roster, mg.fold_records(brought))
        raw = enrollments.withColumn(st.ROW_KEY, st.row_fingerprint(enrollments, ENROLLMENT_DATA_COLUMNS))
        self.commit({
            ds.ROSTER: self.stage(ds.ROSTER, st.clustered_by_sheet(merged), run_id),
            ENTERED: self.stage(ENTERED, st.clustered_by_sheet(roster), run_id),
            BROUGHT: self.stage(BROUGHT, brought.select("seq", *RECORD_FIELDS, *KEYS, "run_id").repartitionByRange("run_id", "seq"), run_id),
            RAW: self.stage(RAW, st.dedup_keep_first(raw, [st.ROW_KEY]), run_id),
            ds.HISTORY: ds.stage_history(self, incoming, run_id),
            ds.REJECTS: ds.stage_rejects(self, batch.rejects, run_id)}, run_id)


def withdraw_run(ledger: RunLedger, run_id: str, extracts: DataFrame) -> None:
    """Take an extract run out of the rosters, the raw store, the history and the rejects in one step.

    Cells that only this run filled take the earliest value that another run
    brought to the row, or become empty; what staff entered stays, and no row
    moves.  Raw rows of the run are replaced by their earliest copy in another
    run of ``extracts``.  Taking a run out twice changes nothing more.
    """
    of_run = F.col("run_id") == F.lit(run_id)
    brought = ledger.read(BROUGHT)
    gone = materialize(brought.where(of_run).select("seq", *mg.SHEET))
    sheets = materialize(gone.select(*mg.SHEET).distinct())
    reached = [list(r) for r in sheets.toLocalIterator()]  # no more than there are sheets
    entered = ledger.read(ENTERED, st.ROSTER_SCHEMA, only=reached)
    folded = brought.where(~of_run).join(sheets, mg.SHEET, "left_semi").groupBy(*KEYS).agg(*mg.first_non_null(RECORD_FIELDS))
    folded = folded.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in RECORD_FIELDS]))
    raw = ledger.read(RAW)
    raw_gone = materialize(raw.where(of_run).select("seq", st.ROW_KEY))
    others = extracts.where(~of_run)
    copies = (others.withColumn(st.ROW_KEY, st.row_fingerprint(others, ENROLLMENT_DATA_COLUMNS))
              .join(raw_gone.select(st.ROW_KEY), st.ROW_KEY, "left_semi"))
    of_history = materialize(extracts.where(of_run).select("seq"))
    rejects = materialize(ledger.read(ds.REJECTS, ds.REJECT_SCHEMA).where(of_run).select("seq"))
    ledger.commit({
        ds.ROSTER: stage_changed_sheets(ledger, ledger.read(ds.ROSTER, st.ROSTER_SCHEMA, only=reached), mg.apply_fold(entered, folded)),
        BROUGHT: Staged([], [[run_id]]),
        RAW: [ledger.stage_without(RAW, raw_gone, ["seq"]),
              ledger.stage(RAW, st.dedup_keep_first(copies, [st.ROW_KEY]).select(*raw.columns))],
        ds.HISTORY: ledger.stage_without(ds.HISTORY, of_history, ["seq"]),
        ds.REJECTS: ledger.stage_without(ds.REJECTS, rejects, ["seq"])})
