"""Checks made before any write: required columns and argument values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns distribution reads from each input table.
REQUIRED_COLUMNS = {
    "enrollment_extracts": ["student_name_0", "student_name_1", "account_name", "product_name_0"],
    "user_extracts": ["student_name_1", "custom_fields_organization", "custom_fields_title",
                      "custom_fields_phone_number", "custom_fields_mailing_address",
                      "custom_fields_indigenous_self_declaration"],
    "grant_awards": ["email", "grant_amount"],
    "program_catalog": ["program", "workbook"],
    "roster_sheets": ["program", "session", "headers"],
}

# The enrollment statuses the report can be filtered on.
KNOWN_STATUSES = ["Active", "Completed", "Concluded", "Dropped"]


class MissingColumnsError(ValueError):
    pass


def column_report(tables: dict[str, DataFrame]) -> list[tuple[str, str, bool]]:
    """(table, column, present) for every required column; names are case-sensitive."""
    out = []
    for table, columns in REQUIRED_COLUMNS.items():
        have = set(tables[table].columns) if table in tables else set()
        out.extend((table, c, c in have) for c in columns)
    return out


def require_columns(tables: dict[str, DataFrame]) -> None:
    """Raise before anything is written if a required column is missing."""
    missing = [f"{t}.{c}" for t, c, ok in column_report(tables) if not ok]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))


def column_report_frame(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("present", T.BooleanType())])
    return spark.createDataFrame(column_report(tables), schema)


def check_statuses(statuses) -> list[str]:
    """Refuse statuses outside the known four."""
    chosen = list(statuses)
    unknown = [s for s in chosen if s not in KNOWN_STATUSES]
    if unknown:
        raise ValueError(f"unknown statuses: {unknown}; choose from {KNOWN_STATUSES}")
    return chosen
