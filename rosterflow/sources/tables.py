"""Read the named Parquet tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENROLLMENTS = "enrollment_extracts"
USERS = "user_extracts"
GRANTS = "grant_awards"
PROGRAMS = "program_catalog"
SHEETS = "roster_sheets"
ROSTER = "roster_rows"
PAGES = "report_pages"
WORKBOOKS = "workbook_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` files or folders."""
    return spark.read.parquet(table_path(folder, name))
