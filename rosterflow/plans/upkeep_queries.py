"""Named queries of the upkeep jobs: each starts stores from a folder's tables and runs one job on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators import people
from rosterflow.plans import distribute as ds
from rosterflow.plans import upkeep as up
from rosterflow.plans.workbook_queries import grant_workbook_rows
from rosterflow.session import new_work_dir
from rosterflow.sources import tables as tb


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [tb.read_table(spark, folder, n) for n in names]


def weekly_runs_backfill(spark: SparkSession, folder: str, root: str | None = None, weeks: int = 104) -> DataFrame:
    """The rosters as if every extract had been distributed on its day, with the profiles stored by then.

    ``root`` names the store of an earlier backfill to go on with.  Runs cover
    ``weeks`` weeks of extracts each, which does not change the result.
    """
    enrollments, users, grants, programs, sheets, roster = _read(
        spark, folder, tb.ENROLLMENTS, tb.USERS, tb.GRANTS, tb.PROGRAMS, tb.SHEETS, tb.ROSTER)
    store = ds.open_store(spark, (root or new_work_dir(spark, "backfill")) + "/rosters", roster)
    up.backfill(spark, enrollments, users, grants, programs, sheets, store, weeks)
    return ds.read_roster(spark, store)


def release_held_back_enrollments(spark: SparkSession, folder: str, new_sheets: DataFrame | None = None) -> DataFrame:
    """The new sheets' rosters once the enrollments that waited for them are distributed.

    ``new_sheets`` has program, session and headers; by default every session
    with enrollments but no sheet gets one.
    """
    enrollments, users, grants, programs, sheets, roster = _read(
        spark, folder, tb.ENROLLMENTS, tb.USERS, tb.GRANTS, tb.PROGRAMS, tb.SHEETS, tb.ROSTER)
    store = ds.create_store(spark, new_work_dir(spark, "release") + "/rosters", roster, sheets)
    ds.set_aside(spark, enrollments, programs, sheets, store, "first-run")
    new_sheets = up.missing_sheets(store) if new_sheets is None else new_sheets
    wanted = new_sheets.select("program", "session").distinct()
    up.release_held_back(spark, store, new_sheets, users, grants, programs, "release")
    return ds.read_roster(spark, store).join(wanted, ["program", "session"], "left_semi")


def late_grants_to_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows that gain a grant from workbooks delivered after distribution."""
    sheets, roster = _read(spark, folder, tb.SHEETS, tb.ROSTER)
    store = ds.create_store(spark, new_work_dir(spark, "late_grants") + "/rosters", roster)
    return up.apply_late_grants(store, grant_workbook_rows(spark, folder), sheets, "late-grants")


def learner_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One record per person across all user ids and emails they have used."""
    return people.learner_registry(*_read(spark, folder, tb.ENROLLMENTS, tb.USERS))


def retention_purge(spark: SparkSession, folder: str, keep_from: dt.datetime = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Every stored row removed because its person's last enrollment is older than ``keep_from``."""
    tables = up.OfficeTables(spark, new_work_dir(spark, "retention") + "/tables")
    tables.start(*_read(spark, folder, tb.ENROLLMENTS, tb.USERS, tb.GRANTS, tb.ROSTER))
    return up.purge_expired(tables, keep_from)
