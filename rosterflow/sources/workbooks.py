"""Workbook files (xlsx) in and out, one file per task on the executors.

Reading turns each workbook into cell rows ``(sheet_no, sheet, row, col,
text, number, is_text)``; headers and values are then matched with joins and
aggregations in Spark.  Writing renders each sheet in its own task and then
packs the sheets of one workbook into its file.  Only cell values are
handled: shared and inline strings, numbers and booleans.
"""

from __future__ import annotations

import io
import re
import shutil
import tempfile
import time
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.keys import decimal_text

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Excel's limit of rows per sheet.
MAX_SHEET_ROWS = 1_048_576

CELLS = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("sheet_no", T.IntegerType()), T.StructField("sheet", T.StringType()),
    T.StructField("row", T.LongType()), T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("number", T.DoubleType()),
    T.StructField("is_text", T.BooleanType()),
])


class NotAWorkbookError(ValueError):
    pass


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(path: str, content: bytes):
    """Yield (sheet_no, sheet, row, col, text, number, is_text) for every sheet, in sheet-list order.

    Sheets without cells still yield one row with ``row`` 0 so they are known.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        book = ET.fromstring(z.read("xl/workbook.xml"))
    except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
        raise NotAWorkbookError(f"{path} is not a workbook: {exc}") from exc
    rels = {}
    if "xl/_rels/workbook.xml.rels" in z.namelist():
        for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")):
            rels[rel.get("Id")] = rel.get("Target")
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
    sheets = book.find("m:sheets", _NS)
    for no, sheet in enumerate(sheets if sheets is not None else [], start=1):
        name = sheet.get("name")
        target = rels.get(sheet.get(f"{{{_NS['r']}}}id"), f"worksheets/sheet{no}.xml")
        target = target.lstrip("/")
        part = target if target.startswith("xl/") else "xl/" + target
        yield (no, name, 0, 0, None, None, None)
        root = ET.fromstring(z.read(part))
        for row in root.iter(f"{{{_NS['m']}}}row"):
            r = int(row.get("r"))
            for c in row.findall("m:c", _NS):
                col = _col_index(c.get("r"))
                kind = c.get("t")
                v = c.find("m:v", _NS)
                if kind == "s":
                    yield (no, name, r, col, shared[int(v.text)], None, True)
                elif kind == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    yield (no, name, r, col, _text_of(is_) if is_ is not None else "", None, True)
                elif kind == "str":
                    yield (no, name, r, col, v.text if v is not None else "", None, True)
                elif kind == "b":
                    yield (no, name, r, col, "TRUE" if v is not None and v.text == "1" else "FALSE", None, True)
                elif v is not None and v.text is not None:
                    yield (no, name, r, col, None, float(v.text), False)


def _cells_batches(batches):
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(CELLS)
    for batch in batches:
        for fid, path, content in zip(batch.column("file_id").to_pylist(), batch.column("path").to_pylist(),
                                      batch.column("content").to_pylist()):
            rows = [dict(zip(["sheet_no", "sheet", "row", "col", "text", "number", "is_text"], cell))
                    for cell in workbook_cells(path, content)]
            for r in rows:
                r["file_id"] = fid
                r["path"] = path
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_cells(files: DataFrame) -> DataFrame:
    """``(file_id, path, content)`` rows -> one row per cell.  Each file is read
    whole by one task; files are spread over all shuffle partitions, however few
    files the table itself is stored in."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.select("file_id", "path", "content").repartition(tasks, "file_id")
    return spread.mapInArrow(_cells_batches, CELLS)


def number_text(number) -> F.Column:
    """A numeric cell as text: integer digits when whole, else the shortest decimal."""
    whole = (number == F.floor(number)) & (F.abs(number) < F.lit(1e18))
    return F.when(whole, number.cast("long").cast("string")).otherwise(decimal_text(number))


def header_map(cells: DataFrame, header_row: int) -> DataFrame:
    """(file_id, sheet_no, col, header): of equal header texts the leftmost wins."""
    heads = cells.where((F.col("row") == header_row) & F.col("is_text") & (F.col("text") != F.lit("")))
    first = heads.groupBy("file_id", "sheet_no", F.col("text").alias("header")).agg(F.min("col").alias("col"))
    return first


def sheet_table(cells: DataFrame, header_row: int, wanted: dict[str, str], numbers: dict[str, str] | None = None,
                sheets: list[int] | None = None) -> DataFrame:
    """Rows below ``header_row`` with a column per wanted header.

    ``wanted`` maps output column -> header (text of the cell, numbers as
    text); ``numbers`` maps output column -> header whose numeric cells are
    kept as DOUBLE (text there gives NULL).  Rows with no non-empty cell are
    left out; missing headers give NULL columns.
    """
    numbers = numbers or {}
    data = cells.where(F.col("row") > header_row)
    if sheets is not None:
        data = data.where(F.col("sheet_no").isin(sheets))
    heads = header_map(cells, header_row)
    labelled = data.join(heads, ["file_id", "sheet_no", "col"], "left")
    value = F.when(F.col("is_text"), F.when(F.col("text") != F.lit(""), F.col("text"))).otherwise(number_text(F.col("number")))
    nonempty = value.isNotNull()
    aggs = [F.max(F.when(F.col("header") == F.lit(h), value)).alias(out) for out, h in wanted.items()]
    aggs += [F.max(F.when((F.col("header") == F.lit(h)) & ~F.col("is_text"), F.col("number"))).alias(out)
             for out, h in numbers.items()]
    aggs.append(F.max(nonempty.cast("int")).alias("_any"))
    grouped = labelled.groupBy("file_id", "path", "sheet_no", "sheet", "row").agg(*aggs)
    return grouped.where(F.col("_any") == 1).drop("_any")


def sheet_registry(cells: DataFrame, header_row: int) -> DataFrame:
    """(path, session, headers in column order) for every sheet, empty sheets included."""
    sheets = cells.select("file_id", "path", "sheet_no", "sheet").distinct()
    heads = (cells.where((F.col("row") == header_row) & F.col("is_text"))
             .groupBy("file_id", "sheet_no")
             .agg(F.sort_array(F.collect_list(F.struct("col", "text"))).alias("h")))
    return (sheets.join(heads, ["file_id", "sheet_no"], "left")
            .select("path", F.col("sheet").alias("session"), "sheet_no",
                    F.coalesce(F.transform("h", lambda x: x["text"]), F.array().cast("array<string>")).alias("headers")))


# ---------------------------------------------------------------- writing


def _cell_xml(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return ""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


def _col_letters(n: int) -> str:
    s = ""
    while n:
        n, rem = divmod(n - 1, 26)
        s = chr(65 + rem) + s
    return s


def sheet_xml(header: list[str], rows: Iterable[tuple], first_row: int = 1, title: str | None = None) -> Iterator[bytes]:
    """Worksheet XML, row by row: an optional title row, a header row and data rows, each with its row number first."""
    yield ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
           f'<worksheet xmlns="{_NS["m"]}"><sheetData>').encode()
    r = first_row
    if title is not None:
        yield f'<row r="{r}">{_cell_xml(f"A{r}", title)}</row>'.encode()
        r += 1
    yield (f'<row r="{r}">' + "".join(_cell_xml(f"{_col_letters(i)}{r}", h) for i, h in enumerate(header, 1)) + "</row>").encode()
    letters = [_col_letters(i) for i in range(1, len(header) + 1)]
    for row in rows:
        pos = row[0]
        if pos > MAX_SHEET_ROWS:
            raise ValueError(f"a sheet holds at most {MAX_SHEET_ROWS} rows")
        yield (f'<row r="{pos}">' + "".join(_cell_xml(f"{c}{pos}", v) for c, v in zip(letters, row[1:])) + "</row>").encode()
    yield b"</sheetData></worksheet>"


def render_sheet_xml(header: list[str], rows: Iterable[tuple], first_row: int = 1, title: str | None = None) -> bytes:
    """The whole of :func:`sheet_xml`."""
    return b"".join(sheet_xml(header, rows, first_row, title))


def pack_workbook(sheets: list[tuple[str, bytes | Iterable[bytes]]]) -> bytes:
    """An xlsx file from (sheet name, worksheet XML) pairs, in order.

    XML given piece by piece goes through a temporary file, so a long sheet is never whole in memory.
    """
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, len(sheets) + 1))
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                   '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                   '<Default Extension="xml" ContentType="application/xml"/>'
                   '<Override PartName="/xl/workbook.xml" '
                   'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                   f"{overrides}</Types>")
        z.writestr("_rels/.rels",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                   f'<Relationships xmlns="{_NS["p"]}"><Relationship Id="rId1" '
                   'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
                   'Target="xl/workbook.xml"/></Relationships>')
        entries = "".join(f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
                          for i, (name, _) in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                   f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" '
                       'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                       f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{_NS["p"]}">{rels}</Relationships>')
        for i, (_, xml) in enumerate(sheets, 1):
            name = f"xl/worksheets/sheet{i}.xml"
            if isinstance(xml, bytes):
                z.writestr(name, xml)
                continue
            with tempfile.TemporaryFile() as whole:
                whole.writelines(xml)
                entry = zipfile.ZipInfo(name, time.localtime()[:6])
                entry.compress_type, entry.file_size = zipfile.ZIP_DEFLATED, whole.tell()
                whole.seek(0)
                with z.open(entry, "w") as out:
                    shutil.copyfileobj(whole, out, 1 << 20)
    return buf.getvalue()
