"""Named queries over delivered workbooks, and the roster export."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rosterflow.functions.names import workbook_path_basename
from rosterflow.operators.enrich import RECORD_FIELDS
from rosterflow.operators.joins import checked_broadcast
from rosterflow.operators.merge import FIELD_HEADERS, ROSTER_VALUES
from rosterflow.operators.ranking import DEFAULT_BUCKET_WIDTH, rank_within
from rosterflow.operators.route import sheet_registry as roster_sheet_registry
from rosterflow.plans import distribute as ds
from rosterflow.plans.audit_queries import EXAMPLE_RUN_TS
from rosterflow.plans.store_queries import data_columns, run_distribution
from rosterflow.sources import tables as tb
from rosterflow.sources import stores as st
from rosterflow.sources import workbooks as wb

# Grants sheet headers, and the roster headers read back from archived sheets.
GRANT_HEADERS = {"email": "Email", "comments": "Comments"}
GRANT_AMOUNT_HEADER = "Grant amount to give"
ROSTER_TEXT_HEADERS = {
    "full_name": "Full Name", "email": "Email Address", "organization": "Organization", "title": "Title",
    "phone": "Phone Number", "received_grant": "Received FSG?", "notes": "Notes",
}
HEADER_OF = {**FIELD_HEADERS, "notes": "Notes"}


def _files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return tb.read_table(spark, folder, tb.WORKBOOKS).where(F.col("kind") == F.lit(kind))


def grant_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first sheet of each grants workbook with their file's id and time; header on row one."""
    files = _files(spark, folder, "grants")
    cells = wb.read_cells(files)
    table = wb.sheet_table(cells, 1, {**GRANT_HEADERS, "_amount_text": GRANT_AMOUNT_HEADER},
                           {"grant_amount": GRANT_AMOUNT_HEADER}, sheets=[1])
    # Text under the amount header is kept apart; a number gives grant_amount.
    amount_text = F.when(F.col("grant_amount").isNull(), F.col("_amount_text"))
    return (table.join(files.select("file_id", "modified_at"), "file_id")
            .select("file_id", "modified_at", "path", F.col("row").cast("long").alias("row_pos"), "email", "grant_amount",
                    amount_text.alias("grant_amount_text"), "comments"))


def workbook_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first sheet of each grants workbook, header on row one."""
    return grant_workbook_rows(spark, folder).drop("file_id", "modified_at")


def roster_workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every session sheet of archived roster workbooks (header row 2, data from row 3)."""
    cells = wb.read_cells(_files(spark, folder, "roster"))
    table = wb.sheet_table(cells, 2, ROSTER_TEXT_HEADERS, {"grant_amount": FIELD_HEADERS["grant_amount"]})
    programs = tb.read_table(spark, folder, tb.PROGRAMS).select("program", F.col("workbook").alias("_book"))
    with_program = table.join(checked_broadcast(programs), workbook_path_basename(F.col("path")) == F.col("_book"), "left")
    return with_program.select("path", F.col("sheet").alias("session"), F.col("row").alias("row_pos"), "program",
                               "full_name", "email", "organization", "title", "phone", "received_grant",
                               "grant_amount", "notes")


def roster_workbook_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """The sheet registry of archived roster workbooks: path, session, headers, empty sheets included."""
    return wb.sheet_registry(wb.read_cells(_files(spark, folder, "roster")), 2).drop("sheet_no")


# Rows of a roster sheet that one worksheet takes; one task renders them.
SHEET_ROWS = 200_000
# A file takes further worksheets until it holds this many rows.
BOOK_ROWS = 1_000_000
FIRST_ROW = 3
SHEET_XML = T.StructType([T.StructField("program", T.StringType()), T.StructField("session", T.StringType()),
                          T.StructField("part", T.LongType()), T.StructField("xml", T.BinaryType())])
WORKBOOK_FILE = T.StructType([T.StructField("program", T.StringType()), T.StructField("workbook", T.StringType()),
                              T.StructField("sheets", T.IntegerType()), T.StructField("content", T.BinaryType())])


def _render_sheet(pdf: pd.DataFrame) -> pd.DataFrame:
    program, session, part = pdf["program"].iloc[0], pdf["session"].iloc[0], pdf["part"].iloc[0]
    headers = list(pdf["headers"].iloc[0])
    fields = {h: f for f, h in HEADER_OF.items()}
    data = pdf[pdf["sheet_row"].notna()].sort_values("sheet_row")
    cells = [data[fields[h]] if h in fields else [None] * len(data) for h in headers]
    rows = zip(data["sheet_row"].astype(int), *cells)
    xml = wb.render_sheet_xml(headers, rows, title=f"{program} roster {session}")
    return pd.DataFrame({"program": [program], "session": [session], "part": [part], "xml": [xml]})


def continued_name(name: str, part: int, longest: int | None = None) -> str:
    """The name itself for part 0, else with its number from 2 before the extension, cut to ``longest`` characters."""
    if not part:
        return name
    stem, dot, extension = name.rpartition(".") if longest is None and "." in name else (name, "", "")
    number = f" ({part + 1})"
    return (stem[: longest - len(number)] if longest else stem) + number + dot + extension


def _pack(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["session", "part"])
    names = [continued_name(s, p, longest=31) for s, p in zip(pdf["session"], pdf["part"])]
    return pd.DataFrame({"program": [pdf["program"].iloc[0]],
                         "workbook": [continued_name(pdf["workbook"].iloc[0], pdf["volume"].iloc[0])],
                         "sheets": [len(pdf)], "content": [wb.pack_workbook(list(zip(names, pdf["xml"])))]})


def export_rosters(roster: DataFrame, sheets: DataFrame, programs: DataFrame, sheet_rows: int = SHEET_ROWS,
                   book_rows: int = BOOK_ROWS) -> DataFrame:
    """One workbook per program with one sheet per session (values only).

    A session's positions beyond ``sheet_rows`` rows go on in sheets named
    ``2025 Fall (2)`` and so on, again from row 3, and a program beyond
    ``book_rows`` in further files.  Each sheet is rendered by one task, each
    file packed by one.
    """
    registry = roster_sheet_registry(sheets)
    place = F.col("row_pos") - FIRST_ROW
    rows = roster.select("program", "session", F.floor(place / sheet_rows).alias("part"),
                         (F.pmod(place, F.lit(sheet_rows)) + FIRST_ROW).alias("sheet_row"), *ROSTER_VALUES)
    first = registry.select("program", "session", F.lit(0).cast("long").alias("part"))
    parts = (rows.groupBy("program", "session", "part").agg(F.count(F.lit(1)).alias("n"))
             .join(registry, ["program", "session"], "left_semi")
             .unionByName(first.withColumn("n", F.lit(0).cast("long")))
             .groupBy("program", "session", "part").agg(F.sum("n").alias("n")))
    # One row per sheet and part, so the running sum is over a short list.
    until = Window.partitionBy("program").orderBy("session", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("volume", F.floor(F.coalesce(F.sum("n").over(until), F.lit(0)) / book_rows)).drop("n")
    rendered = (parts.join(registry, ["program", "session"]).join(rows, ["program", "session", "part"], "left")
                .groupBy("program", "session", "part").applyInPandas(_render_sheet, SHEET_XML))
    books = rendered.join(parts, ["program", "session", "part"]).join(programs.select("program", "workbook"), "program")
    return books.groupBy("program", "volume").applyInPandas(_pack, WORKBOOK_FILE)


def workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """Roster workbooks as files: program, workbook name, sheet count, content."""
    return export_rosters(tb.read_table(spark, folder, tb.ROSTER), tb.read_table(spark, folder, tb.SHEETS),
                          tb.read_table(spark, folder, tb.PROGRAMS))


FLAT_FILE = T.StructType([T.StructField("name", T.StringType()), T.StructField("part", T.IntegerType()),
                          T.StructField("rows", T.IntegerType()), T.StructField("content", T.BinaryType())])

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def export_flat(table: DataFrame, name: str, order: str, rows_per_part: int = wb.MAX_SHEET_ROWS - 1,
                bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Deliver a table as flat workbooks: one sheet, header on row one, rows by ``order``.

    ``order`` is a unique numeric column (the store order).  Rows are
    numbered with a range-split running count, so no task sorts the whole
    table, and cut into parts of at most ``rows_per_part`` rows; each part
    is written row by row by one task into its own workbook
    ``<name>-<part>.xlsx`` (part numbers from 1).
    """
    if not 1 <= rows_per_part <= wb.MAX_SHEET_ROWS - 1:
        raise ValueError(f"a part holds 1 to {wb.MAX_SHEET_ROWS - 1} rows")
    columns = table.columns
    numbered = rank_within(table, [], order, "_rank", bucket_width)
    parted = numbered.select(
        *columns,
        (F.floor((F.col("_rank") - 1) / F.lit(rows_per_part)) + 1).cast("int").alias("_part"),
        ((F.col("_rank") - 1) % F.lit(rows_per_part) + 2).cast("long").alias("_row"))
    # Text and numbers only: other values are written as their text.
    texts = [F.col(c).cast("string").alias(c)
             if not isinstance(table.schema[c].dataType, (*_INTEGRAL, T.FloatType, T.DoubleType, T.StringType))
             else F.col(c) for c in columns]
    parted = parted.select("_part", "_row", *texts)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for part, own in groupby(rows, key=itemgetter(0)):
            n = count()
            content = wb.pack_workbook([(name[:31], wb.sheet_xml(columns, (row[1:] for row, _ in zip(own, n))))])
            yield pa.RecordBatch.from_pylist([{"name": f"{name}-{part:05d}.xlsx", "part": part, "rows": next(n),
                                               "content": content}], schema=to_arrow_schema(FLAT_FILE))

    # A number of tasks of its own keeps small parts from being put together in one task.
    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parted.repartition(tasks, "_part").sortWithinPartitions("_part", "_row").mapInArrow(render, FLAT_FILE)


def store_workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """The raw enrollment and user stores as flat workbooks, in store order."""
    parts = []
    for name, table in (("raw_enrollments", tb.ENROLLMENTS), ("raw_users", tb.USERS)):
        extracts = tb.read_table(spark, folder, table)
        store = st.dedup_keep_first(extracts, data_columns(extracts))
        parts.append(export_flat(store, name, "seq"))
    return parts[0].unionByName(parts[1])


# Columns of a delivered history workbook: the routed row, its incoming
# values and the workbook it went to.  Address and self-declaration are
# sensitive; pass a shorter list to leave them out.
HISTORY_COLUMNS = ["seq", *RECORD_FIELDS, "workbook"]


def export_history(history: DataFrame, run_ts: dt.datetime, columns: list[str] | None = None,
                   name: str = "history") -> DataFrame:
    """One distribution run's history as flat workbooks ``<name>_<yyyyMMdd_HHmmss>-<part>.xlsx``.

    ``history`` holds the rows of that run only; ``seq`` is unique within a
    run and gives the row order.
    """
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    return export_flat(history.select(*(columns or HISTORY_COLUMNS)), f"{name}_{stamp}", "seq")


def history_workbook_export(spark: SparkSession, folder: str, run_ts: dt.datetime = EXAMPLE_RUN_TS) -> DataFrame:
    """Distribute every enrollment row, then deliver that run's history as workbooks named with the run time."""
    run_id = "history-export"
    store, _ = run_distribution(spark, folder, "history_export", run_id=run_id)
    history = ds.read_history(spark, store).where(F.col("run_id") == F.lit(run_id))
    return export_history(history, run_ts)


def roster_sheet_registry_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets of archived roster workbooks: path, session and headers, empty sheets included."""
    return roster_workbook_sheets(spark, folder)
