"""Row filters of an extract: programs, statuses, a date window, ad hoc."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.keys import program_code
from rosterflow.operators.joins import checked_broadcast
from rosterflow.operators.validate import KNOWN_STATUSES, check_statuses


def unknown_codes(programs: DataFrame, codes: list[str]) -> list[str]:
    """The chosen codes that the catalog does not hold.

    Only the rows of the chosen codes are brought to the driver, so the
    check is bounded by the length of ``codes``, not by the catalog.
    """
    found = {r[0] for r in programs.where(F.col("program").isin(list(codes)))
             .select("program").distinct().collect()}
    return [c for c in codes if c not in found]


def filter_programs(enrollments: DataFrame, programs: DataFrame, codes: list[str] | None = None,
                    account: str = "account_name") -> DataFrame:
    """Rows of chosen programs: the label starts with '<CODE> - '.

    The default is every catalog code, applied as a semi-join with the
    catalog; an unknown chosen code is refused before any row is read.
    Course names and unknown codes do not pass.
    """
    label = F.col(account)
    code = program_code(label)
    labelled = label.startswith(F.concat(code, F.lit(" - ")))
    if codes is None:
        catalog = checked_broadcast(programs.select(F.col("program").alias("_f_code")).distinct())
        return (enrollments.join(catalog, code == F.col("_f_code"), "left_semi")
                .where(labelled))
    unknown = unknown_codes(programs, codes)
    if unknown:
        raise ValueError(f"unknown program codes: {unknown}")
    return enrollments.where(code.isin(list(codes)) & labelled)


def filter_status(enrollments: DataFrame, statuses=None, column: str = "status") -> DataFrame:
    """Rows with chosen statuses.  All four known statuses means no filter,
    so NULL and unknown statuses then pass too."""
    chosen = KNOWN_STATUSES if statuses is None else check_statuses(statuses)
    if set(chosen) == set(KNOWN_STATUSES):
        return enrollments
    return enrollments.where(F.col(column).isin(chosen))


def filter_date_window(enrollments: DataFrame, as_of: dt.datetime, start: dt.datetime | None = None,
                       end: dt.datetime | None = None, column: str = "enrolled_at") -> DataFrame:
    """Rows with ``start <= column < end``; by default the week before ``as_of``.

    Half-open windows tile: [a, b) and [b, c) give exactly [a, c).  The
    comparison is pushed down to the Parquet scan.
    """
    if as_of is None:
        raise ValueError("as_of is required")
    start = as_of - dt.timedelta(days=7) if start is None else start
    end = as_of if end is None else end
    c = F.col(column)
    return enrollments.where((c >= F.lit(start)) & (c < F.lit(end)))


def filter_ad_hoc(df: DataFrame, predicate: str | Column | None = None) -> DataFrame:
    """Rows for which a boolean SQL expression is true (NULL drops the row)."""
    if predicate is None:
        return df
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(cond)
