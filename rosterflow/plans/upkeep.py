"""Jobs that correct and complete stored rosters after distribution.

Each changes all tables concerned in one step and can be run again: what has
been applied is not applied a second time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.keys import normalize_key, with_route_keys
from rosterflow.operators import merge as mg
from rosterflow.operators import people
from rosterflow.operators.joins import checked_broadcast
from rosterflow.operators.route import MISSING_SHEET, sheet_registry
from rosterflow.plans import distribute as ds
from rosterflow.plans.batch import prepare_batch, records_from
from rosterflow.session import materialize, release
from rosterflow.sources import stores as st
from rosterflow.sources.snapshots import TableSet

WEEK = 7 * 86400
PERIOD = "period_run"
NEW_SHEET_HEADERS = ["Full Name", "Email Address", "Organization", "Title", "Phone Number", "Received FSG?",
                     "Grant Amount Received", "Notes"]

# ---------------------------------------------------------------- past runs


def extract_periods(enrollments: DataFrame, weeks: int) -> list[tuple[str, int]]:
    """``(run id, first seq)`` of each period of ``weeks`` weeks with extracts, in store order."""
    period = F.floor(F.unix_timestamp("extracted_at") / (WEEK * weeks)).cast("long")
    starts = enrollments.groupBy(period.alias("period")).agg(F.min("seq").alias("seq")).orderBy(F.desc("period")).collect()
    out, low = [], None  # at most one row per week since the first extract
    for r in starts:
        low = r.seq if low is None else min(low, r.seq)  # a late period never starts before an earlier one
        day = dt.date(1970, 1, 1) + dt.timedelta(seconds=r.period * WEEK * weeks)
        out.append((f"extracts-from-{day}", low))
    return out[::-1]


def backfill(spark: SparkSession, enrollments: DataFrame, users: DataFrame, grants: DataFrame, programs: DataFrame,
             sheets: DataFrame, store: ds.RosterStore, weeks: int = 1) -> None:
    """Distribute past extracts period by period, each row with the profiles stored by its day.

    Every period is a run of its own with history and rejects.  A backfill that
    was stopped goes on after the last run that was applied.  The result does
    not depend on ``weeks``.

    What an enrollment brings depends on its day and not on the rosters, so the
    rows of all periods are routed and looked up together; only the merges
    follow one another.
    """
    ds.check_inputs(enrollments, users, grants, programs, sheets)
    periods, applied = extract_periods(enrollments, weeks), store.applied_runs()
    runs = [(run_id, first, end) for (run_id, first), (_, end) in zip(periods, [*periods[1:], (None, None)])
            if run_id not in applied]
    if not runs:
        return
    spans = F.broadcast(spark.createDataFrame(runs, f"{PERIOD} string, _first long, _end long"))
    rows = enrollments.join(spans, (F.col("seq") >= F.col("_first")) & (F.col("_end").isNull() | (F.col("seq") < F.col("_end"))))
    batch = prepare_batch(rows.drop("_first", "_end"), users, grants, programs, sheets, profiles_by_day=True, keep=(PERIOD,))
    incoming, rejects = materialize(batch.incoming, PERIOD), materialize(batch.rejects, PERIOD)
    for run_id, _, _ in runs:
        of_run = F.col(PERIOD) == run_id
        ds.distribute(spark, enrollments, users, grants, programs, sheets, store, run_id,
                      prepared=(incoming.where(of_run), rejects.where(of_run)))
    release(incoming, rejects)


# ---------------------------------------------------------------- rows set aside


def missing_sheets(store: ds.RosterStore) -> DataFrame:
    """A new sheet with the usual headers for every session that stored rejects wait for."""
    waiting = with_route_keys(ds.read_rejects(store.spark, store).where(F.col("reason") == MISSING_SHEET))
    return (waiting.where("session IS NOT NULL").select("program", "session").distinct()
            .withColumn("headers", F.array(*[F.lit(h) for h in NEW_SHEET_HEADERS])))


def release_held_back(spark: SparkSession, store: ds.RosterStore, new_sheets: DataFrame, users: DataFrame,
                      grants: DataFrame, programs: DataFrame, run_id: str) -> bool:
    """Distribute the stored rejects that waited for ``new_sheets`` (program, session, headers).

    In one step the sheets join the registry, the released rows go to their
    rosters and into the history, and they leave the stored rejects.  Returns
    False if ``run_id`` was already applied.
    """
    if store.is_applied(run_id):
        return False
    new_sheets = materialize(sheet_registry(new_sheets))
    held = with_route_keys(ds.read_rejects(spark, store).where(F.col("reason") == MISSING_SHEET))
    released = materialize(held.join(checked_broadcast(new_sheets.select("program", "session")), ["program", "session"],
                                     "left_semi").select("seq", ds.REJECT_RUN, *ds.REJECT_COLUMNS[1:-1]))
    # A replay may have distributed some of them since they were set aside.
    fresh = released.drop(ds.REJECT_RUN).dropDuplicates(["seq"]).join(ds.read_history(spark, store).select("seq"), "seq", "left_anti")
    batch = prepare_batch(fresh, users, grants, programs, new_sheets)
    incoming = materialize(batch.incoming)
    roster = ds.read_roster(spark, store).join(checked_broadcast(new_sheets.select("program", "session")),
                                               ["program", "session"], "left_semi")
    registered = store.read(ds.SHEETS, new_sheets.schema)
    store.commit({
        ds.ROSTER: ds.stage_merge(store, records_from(incoming), roster, run_id),
        ds.SHEETS: store.stage(ds.SHEETS, new_sheets.join(registered, ["program", "session"], "left_anti"), run_id),
        ds.HISTORY: ds.stage_history(store, incoming, run_id),
        ds.REJECTS: store.stage_without(ds.REJECTS, released, ["seq", ds.REJECT_RUN], run_id)}, run_id)
    return True


# ---------------------------------------------------------------- late grants


def fill_late_grants(grants: DataFrame, sheets: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster rows that gain a grant: both grant cells afterwards, and the file and row the grant came from.

    ``grants`` has ``email``, ``grant_amount``, ``modified_at``, ``file_id`` and
    ``row_pos``.  The last grant of an email counts, for the first row with that
    email on each sheet; only empty cells under an existing header are filled.
    """
    last = (grants.select(normalize_key("email").alias("email_key"),
                          F.struct("modified_at", "file_id", F.col("row_pos").alias("grant_row"), "grant_amount").alias("g"))
            .where("email_key != ''").groupBy("email_key").agg(F.max("g").alias("g")))
    has = lambda h: F.array_contains("headers", F.lit(h))
    registry = checked_broadcast(sheet_registry(sheets).where(has(mg.EMAIL_HEADER)).select(
        "program", "session", has(mg.FIELD_HEADERS["received_grant"]).alias("takes_flag"),
        has(mg.FIELD_HEADERS["grant_amount"]).alias("takes_amount")))
    first = mg.existing_email_rows(mg.roster_with_keys(roster)).join(last, "email_key").join(registry, mg.SHEET)
    cells = roster.select(*mg.SHEET, "row_pos", "received_grant", "grant_amount")
    found = first.withColumnRenamed("existing_pos", "row_pos").join(cells, [*mg.SHEET, "row_pos"])
    flag = F.col("received_grant").isNull() & F.col("takes_flag")
    amount = F.col("grant_amount").isNull() & F.col("takes_amount") & F.col("g.grant_amount").isNotNull()
    return found.where(flag | amount).select(
        *mg.SHEET, "row_pos", F.when(flag, F.lit("Yes")).otherwise(F.col("received_grant")).alias("received_grant"),
        F.when(amount, F.col("g.grant_amount")).otherwise(F.col("grant_amount")).alias("grant_amount"),
        F.col("g.file_id").alias("file_id"), F.col("g.grant_row").alias("grant_row"))


def apply_late_grants(store: ds.RosterStore, grants: DataFrame, sheets: DataFrame, run_id: str) -> DataFrame:
    """Fill late grants into the stored rosters, rewriting only the sheets that change; returns the changed rows."""
    roster = ds.read_roster(store.spark, store)
    filled = materialize(fill_late_grants(grants, sheets, roster))
    keys = [*mg.SHEET, "row_pos"]
    new = filled.select(*keys, F.lit(True).alias("_new"), *[F.col(c).alias(f"_{c}") for c in ("received_grant", "grant_amount")])
    touched = roster.join(filled.select(*mg.SHEET).distinct(), mg.SHEET, "left_semi").join(new, keys, "left")
    for c in ("received_grant", "grant_amount"):
        touched = touched.withColumn(c, F.when(F.col("_new"), F.col(f"_{c}")).otherwise(F.col(c)))
    store.commit({ds.ROSTER: store.stage(ds.ROSTER, st.clustered_by_sheet(touched), run_id)}, run_id)
    return filled


# ---------------------------------------------------------------- retention

ENROLLMENTS, USERS, GRANTS = "enrollments", "users", "grants"


class OfficeTables(TableSet):
    """The stored tables that name people: extracts by year, the grants sheet and the rosters."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {ENROLLMENTS: ["extract_year"], USERS: ["extract_year"], GRANTS: [],
                                       ds.ROSTER: mg.SHEET})

    def start(self, enrollments: DataFrame, users: DataFrame, grants: DataFrame, roster: DataFrame) -> None:
        year = F.year("extracted_at").cast("string")
        self.commit({
            ENROLLMENTS: self.stage(ENROLLMENTS, enrollments.withColumn("extract_year", year)),
            USERS: self.stage(USERS, users.withColumn("extract_year", year)),
            GRANTS: self.stage(GRANTS, grants),
            ds.ROSTER: self.stage(ds.ROSTER, st.clustered_by_sheet(roster))})


def purge_expired(tables: OfficeTables, keep_from: dt.datetime) -> DataFrame:
    """Take people whose last enrollment was before ``keep_from`` out of all four tables in one step.

    Returns the removed rows: ``table_name``, ``program``, ``session`` and ``row_id``.  Only partitions that
    hold such rows are written anew; other roster rows keep their positions.
    The folders of the old state stay on disk until they are deleted there.
    """
    enrollments, users = tables.read(ENROLLMENTS), tables.read(USERS)
    contacts, emails = people.expired_people(enrollments, users, keep_from)
    by_contact = lambda df: df.join(contacts, F.col("student_name_1") == F.col("contact"), "left_semi")
    by_email = lambda df: df.withColumn("_key", normalize_key("email")).join(
        emails.select(F.col("email").alias("_key")), "_key", "left_semi")
    doomed = {ENROLLMENTS: (by_contact(enrollments), ["seq"], "enrollment_extracts"),
              USERS: (by_contact(users), ["seq"], "user_extracts"),
              GRANTS: (by_email(tables.read(GRANTS)), ["row_no"], "grant_awards"),
              ds.ROSTER: (by_email(tables.read(ds.ROSTER)), [*mg.SHEET, "row_pos"], "roster_rows")}
    staged, removed = {}, None
    for table, (rows, keys, name) in doomed.items():
        rows = materialize(rows.select(*keys))
        staged[table] = tables.stage_without(table, rows, keys)
        where = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in mg.SHEET]
        part = rows.select(F.lit(name).alias("table_name"), *where, F.col(keys[-1]).cast("long").alias("row_id"))
        removed = part if removed is None else removed.unionByName(part)
    tables.commit(staged)
    return removed
