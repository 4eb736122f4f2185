"""Routing an enrollment to its roster workbook and sheet, and rejects.

An enrollment goes to the workbook of its program code and to the sheet named
exactly as its session.  Sheets are never created: an enrollment whose sheet
does not exist is set aside with a reason, as is one without a contact or
with a code the catalog does not know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import checked_broadcast

MISSING_CONTACT = "missing_contact"
UNKNOWN_PROGRAM = "unknown_program"
MISSING_SHEET = "missing_sheet"


def sheet_registry(sheets: DataFrame) -> DataFrame:
    """One row per (program, session) that can take rows, with its headers."""
    return sheets.select("program", "session", "headers").dropDuplicates(["program", "session"])


def route_to_workbook(keyed: DataFrame, programs: DataFrame) -> DataFrame:
    """Add ``workbook``: the catalog workbook of the program code, or NULL."""
    catalog = programs.select(F.col("program").alias("_c_program"), "workbook")
    catalog = checked_broadcast(catalog)
    return (keyed.join(catalog, keyed["program"] == catalog["_c_program"], "left")
            .drop("_c_program"))


def route_to_sheet(keyed: DataFrame, programs: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add ``workbook``, ``headers``, ``routed`` and ``reason``.

    ``routed`` is true when the program is a catalog code and the exact
    (program, session) is a sheet.  ``reason`` gives the first rule that fails,
    in this order: no contact, unknown program, missing sheet.
    """
    with_book = route_to_workbook(keyed, programs)
    registry = checked_broadcast(sheet_registry(sheets).select(
        F.col("program").alias("_s_program"), F.col("session").alias("_s_session"), "headers"))
    joined = with_book.join(
        registry,
        (with_book["program"] == registry["_s_program"]) & (with_book["session"] == registry["_s_session"]),
        "left")
    has_book = F.col("workbook").isNotNull()
    has_sheet = F.col("_s_program").isNotNull()
    reason = (F.when(F.col("student_name_1").isNull(), F.lit(MISSING_CONTACT))
              .when(~has_book, F.lit(UNKNOWN_PROGRAM))
              .when(~has_sheet, F.lit(MISSING_SHEET)))
    return (joined
            .withColumn("routed", has_book & has_sheet)
            .withColumn("reason", reason)
            .drop("_s_program", "_s_session"))


def routed_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("reason").isNull())


def rejected_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("reason").isNotNull())
