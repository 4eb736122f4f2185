"""From an enrollment batch to routed, enriched and conformed records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.keys import normalize_key, with_route_keys
from rosterflow.operators.enrich import RECORD_FIELDS, enrich, join_latest_profile, join_profile_of_day
from rosterflow.operators.joins import checked_broadcast
from rosterflow.operators.merge import conform_to_headers
from rosterflow.operators.route import rejected_rows, route_to_sheet, routed_rows, sheet_registry

ENROLLMENT_DATA_COLUMNS = [
    "student_name_0", "student_name_1", "account_name", "product_name_0",
    "product_name_1", "status", "enrolled_at",
]


@dataclass
class PreparedBatch:
    routed: DataFrame    # every input row with keys, workbook, headers, routed, reason
    incoming: DataFrame  # routed rows with the nine record fields as enriched (history)
    records: DataFrame   # the same, conformed to the sheet headers (merge input)
    rejects: DataFrame   # rejected rows with their reason


def prepare_batch(enrollments: DataFrame, users: DataFrame, grants: DataFrame,
                  programs: DataFrame, sheets: DataFrame, profiles_by_day: bool = False,
                  keep: tuple[str, ...] = ()) -> PreparedBatch:
    """Key, route, enrich and conform one batch of enrollment rows.

    With ``profiles_by_day`` a row gets the latest profile stored up to the day
    of its own extract instead of the latest of all.  ``keep`` names columns of
    the enrollments that the incoming records take along.
    """
    keyed = with_route_keys(enrollments)
    routed = route_to_sheet(keyed, programs, sheets)
    # What can be told from the row itself is added after the lookups, which move every row.
    ok = routed_rows(routed).select(
        "seq", "student_name_0", "contact_key", "email", "email_key", "program", "session", "workbook",
        *keep, *(["extracted_at"] if profiles_by_day else []))
    found = enrich(ok, users, grants, join_profile_of_day if profiles_by_day else join_latest_profile)
    headers = checked_broadcast(sheet_registry(sheets).select("program", "session", "headers"))
    incoming = (found.drop("student_name_0", "contact_key").join(headers, ["program", "session"])
                .withColumns({"has_email": F.col("email").isNotNull(), "name_key": normalize_key("full_name")}))
    return PreparedBatch(routed=routed, incoming=incoming, records=records_from(incoming),
                         rejects=rejected_rows(routed))


def records_from(incoming: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Merge input: incoming records conformed to their sheet's headers, with the columns ``keep``."""
    return conform_to_headers(incoming).select(
        "seq", "program", "session", "headers", "has_email", "email_key", "name_key", *keep, *RECORD_FIELDS)
