"""Named queries that write stores and read back what they wrote.

Each takes ``(spark, folder)``; outputs go to a fresh folder under the
session's checkpoint root (``spark.checkpoint.dir``), and the returned
DataFrame reads the published result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.keys import strip_outer
from rosterflow.operators.enrich import DECLARATION_COLUMN, PROFILE_FIELDS, RECORD_FIELDS
from rosterflow.operators.filters import filter_ad_hoc, filter_date_window, filter_programs, filter_status
from rosterflow.operators.schema import with_numeric_types
from rosterflow.plans import distribute as ds
from rosterflow.session import materialize, new_work_dir
from rosterflow.sources import stores as st
from rosterflow.sources import tables as tb

# Columns that describe where and when a row was extracted, not what it says.
EXTRACT_COLUMNS = ["seq", "run_id", "page_no", "row_no", "extracted_at"]


def data_columns(df: DataFrame) -> list[str]:
    """The columns that make two extracted rows the same row."""
    return [c for c in df.columns if c not in EXTRACT_COLUMNS]


def _inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = [tb.ENROLLMENTS, tb.USERS, tb.GRANTS, tb.PROGRAMS, tb.SHEETS, tb.ROSTER]
    return {n: tb.read_table(spark, folder, n) for n in names}


def run_distribution(spark: SparkSession, folder: str, job: str, enrollments: DataFrame | None = None,
                     run_id: str = "batch-all") -> tuple[ds.RosterStore, dict[str, DataFrame]]:
    """Distribute the enrollments (all extract rows by default) into a fresh store seeded with the roster."""
    t = _inputs(spark, folder)
    store = ds.create_store(spark, new_work_dir(spark, job), t[tb.ROSTER])
    ds.distribute(spark, t[tb.ENROLLMENTS] if enrollments is None else enrollments, t[tb.USERS],
                  t[tb.GRANTS], t[tb.PROGRAMS], t[tb.SHEETS], store, run_id)
    return store, t


# ---------------------------------------------------------------- raw stores


def store_extract_runs(spark: SparkSession, extracts: DataFrame, path: str) -> None:
    """Add extract rows to a raw store, keeping the earliest copy of each row."""
    st.append_to_store(spark, extracts, path, data_columns(extracts))


def raw_enrollment_store_append(spark: SparkSession, folder: str) -> DataFrame:
    """The raw enrollment store after adding every extract run."""
    path = new_work_dir(spark, "raw_enrollments") + "/store"
    store_extract_runs(spark, tb.read_table(spark, folder, tb.ENROLLMENTS), path)
    return st.read_store(spark, path)


def raw_user_store_append(spark: SparkSession, folder: str) -> DataFrame:
    """The raw user store after adding every user report run."""
    path = new_work_dir(spark, "raw_users") + "/store"
    store_extract_runs(spark, tb.read_table(spark, folder, tb.USERS), path)
    return st.read_store(spark, path)


# ---------------------------------------------------------------- distribution


def distribute_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Distribute all enrollment rows as one batch; returns the rosters after."""
    store, _ = run_distribution(spark, folder, "distribute")
    return ds.read_roster(spark, store)


def run_history_write(spark: SparkSession, folder: str, run_id: str = "history-run") -> DataFrame:
    """The history a distribution run writes: routed rows with their incoming values."""
    store, _ = run_distribution(spark, folder, "history", run_id=run_id)
    return ds.read_history(spark, store).select("run_id", "seq", *RECORD_FIELDS, "workbook")


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows, with the first reason that applies; routing alone decides, so nothing is merged for them."""
    t = _inputs(spark, folder)
    store = ds.RosterStore(spark, new_work_dir(spark, "rejects"))
    ds.set_aside(spark, t[tb.ENROLLMENTS], t[tb.PROGRAMS], t[tb.SHEETS], store, "rejects-run")
    return ds.read_rejects(spark, store).select(*ds.REJECT_COLUMNS)


def roster_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """The stored roster after a run: only changed sheets are rewritten."""
    store, _ = run_distribution(spark, folder, "roster_write")
    return ds.read_roster(spark, store)


SUMMARY_RUN = "summary-run"


def distribute_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What one distribution run did to each extract run it read: rows routed,
    rows set aside per reason and workbooks reached, from the written history
    and rejects."""
    store, t = run_distribution(spark, folder, "batch_summary", run_id=SUMMARY_RUN)
    return ds.run_summary(spark, store, t[tb.ENROLLMENTS])


def _summary_sql() -> str:
    from rosterflow.plans.roster_queries import REASON_SQL
    from rosterflow.plans.sql_text import PROGRAM_OF

    counts = ", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS {r}" for r in ds.REJECT_REASONS)
    return f"""
SELECT '{SUMMARY_RUN}' AS distribution_run_id, run_id AS extract_run_id,
       count(*) FILTER (WHERE reason IS NULL) AS routed, {counts},
       count(DISTINCT workbook) FILTER (WHERE reason IS NULL) AS workbooks
FROM (SELECT e.run_id, {REASON_SQL} AS reason,
             (SELECT c.workbook FROM program_catalog c WHERE c.program = {PROGRAM_OF('e.account_name')}) AS workbook
      FROM enrollment_extracts e)
GROUP BY run_id
"""


# Every extract run of the batch, with what the run did to its rows.
DISTRIBUTE_BATCH_SUMMARY_SQL = _summary_sql()


def replay_raw_store(spark: SparkSession, folder: str, root: str | None = None,
                     sheets: DataFrame | None = None) -> DataFrame:
    """Distribute every row of the raw enrollment store that no earlier run has routed.

    ``root`` names the stores of earlier replays to go on with: rows whose
    sheet (by default those of the folder) has been created since are picked
    up, rows that are on a roster already are not applied again.
    """
    t = _inputs(spark, folder)
    root = root or new_work_dir(spark, "replay")
    raw_path = root + "/raw_enrollments"
    store_extract_runs(spark, t[tb.ENROLLMENTS], raw_path)
    store = ds.open_store(spark, root + "/rosters", t[tb.ROSTER])
    waiting = st.read_store(spark, raw_path).join(ds.read_history(spark, store).select("seq"), "seq", "left_anti")
    ds.distribute(spark, waiting, t[tb.USERS], t[tb.GRANTS], t[tb.PROGRAMS], t[tb.SHEETS] if sheets is None else sheets,
                  store, f"replay-{store.runs_applied() + 1}")
    return ds.read_roster(spark, store)


def weekly_run_id(as_of: dt.datetime) -> str:
    return "week-" + as_of.strftime("%Y%m%dT%H%M%S")


def weekly_window_distribute(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                             root: str | None = None) -> DataFrame:
    """The scheduled run: enrollments of the week before ``as_of`` are stored and distributed.

    ``root`` names the stores that earlier weeks left.  The run's id is that of
    the week, so a run that was stopped starts again and one that was applied
    does nothing.  ``as_of`` defaults to the latest enrollment seen.
    """
    t = _inputs(spark, folder)
    enrollments = t[tb.ENROLLMENTS]
    if as_of is None:
        as_of = enrollments.agg(F.max("enrolled_at")).first()[0]
    week = filter_date_window(enrollments, as_of)
    root = root or new_work_dir(spark, "weekly")
    store_extract_runs(spark, week, root + "/raw_enrollments")
    store = ds.open_store(spark, root + "/rosters", t[tb.ROSTER])
    ds.distribute(spark, week, t[tb.USERS], t[tb.GRANTS], t[tb.PROGRAMS], t[tb.SHEETS], store,
                  weekly_run_id(as_of))
    return ds.read_roster(spark, store)


# ---------------------------------------------------------------- reports


def typed_report(extract: DataFrame) -> DataFrame:
    """Report rows with numeric columns as numbers.

    Stores hold report cells as text, as a column of numbers may bring text in
    a later report.  Phone numbers stay text to keep their leading zeros.
    """
    return with_numeric_types(extract, [c for c in data_columns(extract) if c != "custom_fields_phone_number"])


def _report_store(spark: SparkSession, folder: str, kind: str, job: str) -> DataFrame:
    from rosterflow.plans.reports import report_extract

    path = new_work_dir(spark, job) + "/store"
    store_extract_runs(spark, report_extract(tb.read_table(spark, folder, tb.PAGES), kind), path)
    return typed_report(st.read_store(spark, path))


def ingest_enrollment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored enrollment report pages -> typed rows -> the raw enrollment store."""
    return _report_store(spark, folder, "enrollments", "ingest_enrollments")


def ingest_user_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored user report pages -> typed profile rows -> the raw user store."""
    return _report_store(spark, folder, "users", "ingest_users")


# Columns that distribution needs, NULL where a report lacks them.  Report pages carry no enrollment time.
ENROLLMENT_COLUMNS = {"student_name_0": "string", "student_name_1": "string", "account_name": "string",
                      "product_name_0": "string", "product_name_1": "bigint", "status": "string", "enrolled_at": "timestamp"}
USER_COLUMNS = {c: "string" for c in [*PROFILE_FIELDS.values(), DECLARATION_COLUMN]}


def _with_columns(rows: DataFrame, wanted: dict[str, str]) -> DataFrame:
    return rows.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in wanted.items() if c not in rows.columns])


def pages_to_rosters(spark: SparkSession, folder: str, option: str | None = None, codes: list[str] | None = None,
                     statuses: list[str] | None = None, fetched: tuple[dt.datetime, dt.datetime] | None = None,
                     enrollment_filter: str | None = None, user_filter: str | None = None) -> DataFrame:
    """The full run: extract both reports from stored pages, store them, and
    distribute this batch of enrollments against every stored user.

    Only what passes the filters is stored and distributed: enrollment reports
    produced with ``option``, programs of the catalog or the chosen ``codes``,
    ``statuses``, reports ``fetched`` from one moment until before another, and
    SQL conditions on enrollment and user rows.
    """
    from rosterflow.plans.reports import report_extract

    t = _inputs(spark, folder)
    pages = tb.read_table(spark, folder, tb.PAGES)
    root = new_work_dir(spark, "pages_to_rosters")
    extract = report_extract(pages, "enrollments", option)
    chosen = filter_programs(_with_columns(extract, ENROLLMENT_COLUMNS), t[tb.PROGRAMS], codes)
    # Cells keep the white space around their text.
    chosen = filter_status(chosen.withColumn("_status", strip_outer("status")), statuses, "_status")
    if fetched is not None:
        chosen = filter_date_window(chosen, fetched[1], fetched[0], column="extracted_at")
    chosen = materialize(filter_ad_hoc(chosen, enrollment_filter).select(*extract.columns))
    store_extract_runs(spark, chosen, root + "/raw_enrollments")
    # Pages continue the stored user report: their store order follows it.
    base = t[tb.USERS].agg(F.max("seq")).first()[0] or 0
    users = report_extract(pages, "users").withColumn("seq", F.col("seq") + F.lit(base))
    store_extract_runs(spark, t[tb.USERS], root + "/raw_users")
    store_extract_runs(spark, filter_ad_hoc(_with_columns(users, USER_COLUMNS), user_filter), root + "/raw_users")
    store = ds.create_store(spark, root + "/rosters", t[tb.ROSTER])
    ds.distribute(spark, _with_columns(typed_report(chosen), ENROLLMENT_COLUMNS), st.read_store(spark, root + "/raw_users"),
                  t[tb.GRANTS], t[tb.PROGRAMS], t[tb.SHEETS], store, "pages-run")
    return ds.read_roster(spark, store)
