"""Workbooks: what is written reads back the same."""

import datetime as dt
import io
import xml.etree.ElementTree as ET
import zipfile

import pytest
from conftest import table_folder
from pyspark.sql import functions as F

from rosterflow.operators.merge import ROSTER_VALUES
from rosterflow.plans.store_queries import data_columns, run_history_write
from rosterflow.plans.workbook_queries import (HISTORY_COLUMNS, export_flat, export_history, export_rosters,
                                               history_workbook_export, roster_sheet_registry_scan,
                                               roster_workbook_scan, store_workbook_export)
from rosterflow.sources import stores as st
from rosterflow.sources import tables as tb
from rosterflow.sources import workbooks as wb


def test_round_trip(spark):
    roster = spark.createDataFrame(
        [("P1", "2025 Fall", 3, "Ada", "a@x.org", None, None, "0555", None, None, "Yes", 250.0, "n"),
         ("P1", "2025 Fall", 5, "Bo & Co", None, "Org <1>", None, None, None, None, None, None, None),
         ("P1", "2024 Spring", 3, "Cy", "c@x.org", None, None, None, None, None, None, None, None)],
        "program string, session string, row_pos long, full_name string, email string, organization string, "
        "title string, phone string, mailing_address string, self_declared string, received_grant string, "
        "grant_amount double, notes string")
    headers = ["Full Name", "Email Address", "Organization", "Phone Number", "Received FSG?",
               "Grant Amount Received", "Notes"]
    sheets = spark.createDataFrame([("P1", "2025 Fall", headers), ("P1", "2024 Spring", headers),
                                    ("P1", "2026 Spring", headers)], "program string, session string, headers array<string>")
    programs = spark.createDataFrame([("P1", "Label", "P1 - Roster.xlsx")], "program string, label string, workbook string")
    files = export_rosters(roster, sheets, programs).collect()
    assert [(f.program, f.workbook, f.sheets) for f in files] == [("P1", "P1 - Roster.xlsx", 3)]
    content = spark.createDataFrame([(1, "x/P1 - Roster.xlsx", files[0].content)], "file_id long, path string, content binary")
    cells = wb.read_cells(content)
    table = wb.sheet_table(cells, 2, {"full_name": "Full Name", "email": "Email Address", "organization": "Organization",
                                      "phone": "Phone Number", "notes": "Notes"},
                           {"grant_amount": "Grant Amount Received"})
    got = sorted((r.sheet, r.row, r.full_name, r.email, r.organization, r.phone, r.grant_amount, r.notes)
                 for r in table.collect())
    assert got == [("2024 Spring", 3, "Cy", "c@x.org", None, None, None, None),
                   ("2025 Fall", 3, "Ada", "a@x.org", None, "0555", 250.0, "n"),
                   ("2025 Fall", 5, "Bo & Co", None, "Org <1>", None, None, None)]
    registry = wb.sheet_registry(cells, 2).collect()
    assert sorted(r.session for r in registry) == ["2024 Spring", "2025 Fall", "2026 Spring"]


def test_long_sheets_go_on_in_further_sheets_and_files(spark):
    headers = ["Full Name", "Title"]
    positions = {"2025 Fall": [3, 4, 6, 7, 8, 12], "2026 Fall": [5]}
    roster = spark.createDataFrame([("P1", s, p, f"{s} {p}") for s, ps in positions.items() for p in ps],
                                   "program string, session string, row_pos long, full_name string")
    for c in ROSTER_VALUES:
        if c != "full_name":
            roster = roster.withColumn(c, F.lit(None).cast("double" if c == "grant_amount" else "string"))
    sheets = spark.createDataFrame([("P1", s, headers) for s in ("2024 Fall", *positions)],
                                   "program string, session string, headers array<string>")
    programs = spark.createDataFrame([("P1", "P1 - Roster.xlsx")], "program string, workbook string")
    files = sorted(export_rosters(roster, sheets, programs, sheet_rows=4, book_rows=6).collect(), key=lambda f: -len(f.workbook))
    assert [(f.workbook, f.sheets) for f in files] == [("P1 - Roster (2).xlsx", 1), ("P1 - Roster.xlsx", 4)]
    assert _sheet_names(files[1].content) == ["2024 Fall", "2025 Fall", "2025 Fall (2)", "2025 Fall (3)"]
    content = spark.createDataFrame([(i, f.workbook, f.content) for i, f in enumerate(files)],
                                    "file_id long, path string, content binary")
    table = wb.sheet_table(wb.read_cells(content), 2, {"full_name": "Full Name"}).collect()
    back = sorted((r.sheet[:9], r.row + 4 * (int(r.sheet[11:-1]) - 1 if "(" in r.sheet else 0), r.full_name) for r in table)
    assert back == [(s, p, f"{s} {p}") for s, ps in positions.items() for p in ps]


def test_not_a_workbook_fails_clearly(spark):
    bad = spark.createDataFrame([(1, "notes.txt", b"plain text")], "file_id long, path string, content binary")
    with pytest.raises(Exception, match="not a workbook"):
        wb.read_cells(bad).collect()


def _cell_values(spark, files):
    """(file name, row, col) -> value of every cell of exported files."""
    content = spark.createDataFrame([(i, f.name, f.content) for i, f in enumerate(files)],
                                    "file_id long, path string, content binary")
    out = {}
    for c in wb.read_cells(content).where(F.col("row") > 0).collect():
        out[(c.path, c.row, c.col)] = c.text if c.is_text else c.number
    return out


def test_flat_export_parts_round_trip(spark):
    rows = [(1, "Ada", 7, 1.5, None), (2, None, None, None, "x"), (3, "a <b> & 'c'", 0, -2.25, "  spaced  "),
            (5, "", 12, None, None), (8, "last", 3, 0.0, "z")]
    table = spark.createDataFrame(rows, "seq long, name string, count int, amount double, note string")
    files = sorted(export_flat(table, "store", "seq", rows_per_part=2).collect(), key=lambda f: f.part)
    assert [(f.name, f.part, f.rows) for f in files] == [
        ("store-00001.xlsx", 1, 2), ("store-00002.xlsx", 2, 2), ("store-00003.xlsx", 3, 1)]
    cells = _cell_values(spark, files)
    for f in files:
        assert [cells.get((f.name, 1, i)) for i in range(1, 6)] == ["seq", "name", "count", "amount", "note"]
    got = []
    for f in files:
        for r in range(2, 2 + f.rows):
            got.append(tuple(cells.get((f.name, r, i)) for i in range(1, 6)))
    # Numbers come back as numbers; an empty string is written as an empty text cell.
    expected = [(float(s), n, None if c is None else float(c), a, t) for s, n, c, a, t in rows]
    assert got == expected


def test_flat_export_refuses_oversized_parts(spark):
    table = spark.createDataFrame([(1, "a")], "seq long, v string")
    with pytest.raises(ValueError):
        export_flat(table, "t", "seq", rows_per_part=wb.MAX_SHEET_ROWS)


def test_store_export_holds_each_stored_row_once(spark):
    folder = table_folder("sf0.001")
    files = store_workbook_export(spark, folder).collect()
    for name, table in (("raw_enrollments", tb.ENROLLMENTS), ("raw_users", tb.USERS)):
        extracts = tb.read_table(spark, folder, table)
        stored = st.dedup_keep_first(extracts, data_columns(extracts)).count()
        mine = [f for f in files if f.name.startswith(name + "-")]
        assert sum(f.rows for f in mine) == stored
        assert sorted(f.part for f in mine) == list(range(1, len(mine) + 1))


def test_history_export_names_files_by_run_time(spark):
    history = spark.createDataFrame(
        [("r1", 4, "Ada", "a@x.org", None, None, None, None, None, "Yes", 250.0, "P1 - Roster.xlsx"),
         ("r1", 2, None, None, "Org", "T", "0555", "1 Main St", "No", None, None, "P2 - Roster.xlsx")],
        "run_id string, seq long, full_name string, email string, organization string, title string, phone string, "
        "mailing_address string, self_declared string, received_grant string, grant_amount double, workbook string")
    files = export_history(history, dt.datetime(2025, 6, 7, 8, 9, 10), columns=["seq", "full_name", "workbook"]).collect()
    assert [(f.name, f.rows) for f in files] == [("history_20250607_080910-00001.xlsx", 2)]
    cells = _cell_values(spark, files)
    name = files[0].name
    got = [tuple(cells.get((name, r, i)) for i in range(1, 4)) for r in range(1, 4)]
    assert got == [("seq", "full_name", "workbook"), (2.0, None, "P2 - Roster.xlsx"), (4.0, "Ada", "P1 - Roster.xlsx")]


def test_history_export_holds_every_routed_row(spark):
    folder = table_folder("sf0.001")
    files = history_workbook_export(spark, folder, dt.datetime(2025, 1, 2, 3, 4, 5)).collect()
    assert files and all(f.name.startswith("history_20250102_030405-") for f in files)
    cells = _cell_values(spark, files)
    assert [cells.get((files[0].name, 1, i)) for i in range(1, len(HISTORY_COLUMNS) + 1)] == HISTORY_COLUMNS
    got = sorted(int(cells[(f.name, r, 1)]) for f in files for r in range(2, 2 + f.rows))
    expected = sorted(r.seq for r in run_history_write(spark, folder).select("seq").collect())
    assert got == expected


def _sheet_names(content: bytes) -> list[str]:
    book = ET.fromstring(zipfile.ZipFile(io.BytesIO(content)).read("xl/workbook.xml"))
    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    return [s.get("name") for s in book.find("m:sheets", ns)]


def test_sheet_registry_scan_lists_every_sheet(spark):
    folder = table_folder("sf0.001")
    files = tb.read_table(spark, folder, tb.WORKBOOKS).where(F.col("kind") == "roster").collect()
    expected = sorted((f.path, name) for f in files for name in _sheet_names(f.content))
    got = roster_sheet_registry_scan(spark, folder).collect()
    assert sorted((r.path, r.session) for r in got) == expected
    scanned = {(r.path, r.session) for r in roster_workbook_scan(spark, folder).collect()}
    # A sheet with data rows has a header row.
    assert all(r.headers for r in got if (r.path, r.session) in scanned)


def test_flat_export_writes_long_parts_row_by_row(spark):
    table = spark.range(25_000).select((F.col("id") * 3).alias("seq"), F.concat(F.lit("name "), "id").alias("name"))
    files = export_flat(table, "long", "seq", rows_per_part=12_000)
    assert "InPandas" not in files._jdf.queryExecution().executedPlan().toString()
    got = sorted(files.collect(), key=lambda f: f.part)
    assert [(f.name, f.rows) for f in got] == [("long-00001.xlsx", 12_000), ("long-00002.xlsx", 12_000), ("long-00003.xlsx", 1000)]
    last = [c for c in wb.workbook_cells("last", bytes(got[1].content)) if c[2] == 12_001]
    assert [c[4] or c[5] for c in last] == [23_999 * 3, "name 23999"]


def test_worksheet_given_piece_by_piece_is_the_same():
    rows = [(2, "a & b", 1.5), (3, None, 2)]
    whole = wb.render_sheet_xml(["text", "number"], rows)
    book = wb.pack_workbook([("s", wb.sheet_xml(["text", "number"], iter(rows)))])
    assert zipfile.ZipFile(io.BytesIO(book)).read("xl/worksheets/sheet1.xml") == whole
