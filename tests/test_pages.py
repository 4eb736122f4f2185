"""Report pages: parsing, cell splitting and page order, on hand-written HTML."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterflow.functions.cells import product_name_parts, student_name_parts
from rosterflow.plans import reports as rp
from rosterflow.sources.html import PAGES_AT_ONCE, parse_batches, parse_page

# A made-up report page for the tests (names and addresses are invented).
PAGE = """<div title="option">P01 - Certificate</div>
<table><thead><tr><th data-testid="head">Name</th></tr></thead><tbody>
<tr><th data-testid="student_name"><span>Ada Park</span><span>#12 | ada@example.org</span></th>
  <td data-testid="account_name">P01 - Certificate</td>
  <td data-testid="product_name"><span>Soil &amp; Water 2023 Fall</span><span>10452</span></td>
  <td>no label, so ignored</td><td data-testid="note">a</td><td data-testid="note">b</td>
</tr></tbody></table>
<div data-automation="Pagination"><ul>
  <li><button aria-current="page">1</button></li><li><button>2</button></li>
</ul></div>"""


def test_parse_page():
    p = parse_page(PAGE)
    assert p["has_table"] and p["has_tbody"]
    assert p["option_texts"] == ["P01 - Certificate"]
    assert p["next_label"] == "2"
    (row,) = p["rows"]
    assert [c["label"] for c in row["cells"]] == ["student_name", "account_name", "product_name", "note", "note"]
    assert row["cells"][2]["text"] == "Soil & Water 2023 Fall10452"


def test_pages_without_table_or_tbody_give_no_rows():
    assert parse_page("<p>session expired</p>")["rows"] == []
    assert parse_page("<table><tr><td data-testid='x'>1</td></tr></table>")["rows"] == []
    assert parse_page(PAGE.replace('aria-current="page">1', '>1').replace("<button>2", '<button aria-current="page">2'))["next_label"] is None


STUDENT = [
    ("Ada Park#12 | ada@example.org", [], "Ada Park", "#12 | ada@example.org"),
    ("Zoë O'Neil#7 | Z@Example.org", [], "Zoë O'Neil", "#7 | Z@Example.org"),
    ("Ada P...#12 | ada@exam...", ["Ada Park", "#12 | ada@example.org"], "Ada Park", "#12 | ada@example.org"),
    ("Ada Park#12", [], "Ada Park", "#12"),
    ("Ada Park#12 | a+b@example.org", [], "Ada Park", "#12 | a+b@example.org"),
    ("Park, Ada#12 | ada@example.org", [], "Park, Ada", "#12 | ada@example.org"),
    ("Ada Park#12 | ada@exam...", ["ada@example.org"], "Ada Park", "#12 | ada@example.org"),
]

PRODUCT = [
    ("Soil 2023 Fall10452", [], None, "Soil 2023 Fall", 10452),
    ("Soil...10452", ["Soil 2023 Fall"], None, "Soil 2023 Fall", 10452),
    ("Soil 2023 FallSoil...10452", [], "Soil 2023 Fall", "Soil 2023 Fall", 10452),
    ("Soil 2023 Fall2023", [], None, "Soil  Fall", 2023),
    ("Soil Fall 202310452", [], None, "Soil Fall ", 202310452),
    ("Soil 101", [], None, "Soil 101", None),
    ("Soil...", ["Soil 2023 Fall"], None, "Soil 2023 Fall", None),
]


def test_student_cells(spark):
    df = spark.createDataFrame([(t, a) for t, a, _, _ in STUDENT], "text string, aria array<string>")
    name, contact = student_name_parts(F.col("text"), F.col("aria"))
    got = [tuple(r) for r in df.select(name, contact).collect()]
    assert got == [(n, c) for _, _, n, c in STUDENT]


def test_product_cells(spark):
    df = spark.createDataFrame([(t, a, r) for t, a, r, _, _ in PRODUCT], "text string, aria array<string>, reader string")
    name, listing = product_name_parts(F.col("text"), F.col("aria"), F.col("reader"))
    got = [tuple(r) for r in df.select(name, listing).collect()]
    assert got == [(n, i) for _, _, _, n, i in PRODUCT]


def test_pages_are_kept_in_order_until_the_last(spark):
    def page(pid, report, no, nxt):
        pager = (f'<div data-automation="Pagination"><ul><li><button aria-current="page">{no}</button></li>'
                 + (f"<li><button>{nxt}</button></li>" if nxt else "") + "</ul></div>")
        return (pid, report, "users", no, pager)
    pages = spark.createDataFrame(
        [page(1, "r1", 1, "2"), page(2, "r1", 2, "3"), page(3, "r1", 2, "3"), page(4, "r1", 3, None),
         page(5, "r1", 4, None), page(6, "r2", 1, "2")],
        "page_id long, report_id string, report_kind string, page_no int, html string"
    ).withColumn("fetched_at", F.current_timestamp())
    kept = rp.kept_pages(rp.parsed_pages(pages)).collect()
    assert sorted((r.report_id, r.page_no, r.page_id, r.position) for r in kept) == [
        ("r1", 1, 1, 1), ("r1", 2, 2, 2), ("r1", 3, 4, 3), ("r2", 1, 6, 1)]


def test_student_and_product_cells_of_any_form(spark):
    from pyspark.sql import functions as F

    from rosterflow.functions.cells import product_name_parts, student_name_parts

    # Names and addresses made up for this test.
    cells = [("Doe, Jane#12 | jane@example.org", ("Doe, Jane", "#12 | jane@example.org")),
             ("Sean O’Neil#7", ("Sean O’Neil", "#7")), ("王小明#8 | w@example.org", ("王小明", "#8 | w@example.org")),
             ("No contact", ("No contact", None))]
    none = F.array().cast("array<string>")
    df = spark.createDataFrame([(t,) for t, _ in cells], "t string")
    name, contact = student_name_parts(F.col("t"), none)
    assert [tuple(r) for r in df.select(name, contact).collect()] == [want for _, want in cells]

    listings = spark.createDataFrame([("Soil 10452\n",), ("Soil " + "9" * 20,), ("Soil 10452",)], "t string")
    _, number = product_name_parts(F.col("t"), none, F.lit(None).cast("string"))
    assert [r[0] for r in listings.select(number).collect()] == [None, None, 10452]


def test_row_order_has_no_limit_on_rows_of_a_page(spark):
    pages = [("late", 1, 2), ("early", 1, 70_000), ("early", 2, 3), ("early", 70_000, 1)]
    rows = spark.createDataFrame(pages, "report_id string, position int, n int").select(
        "report_id", "position", F.explode(F.sequence(F.lit(1), "n")).alias("row_no"))
    runs = spark.createDataFrame([("early", 10), ("late", 20)], "report_id string, s long").select(
        "report_id", F.timestamp_seconds("s").alias("extracted_at"))
    got = (rp.number_rows(rows, runs).groupBy("report_id", "position")
           .agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).orderBy(F.min("seq")).collect())
    assert [tuple(r) for r in got] == [("early", 1, 1, 70_000, 70_000), ("early", 2, 70_001, 70_003, 3),
                                       ("early", 70_000, 70_004, 70_004, 1), ("late", 1, 70_005, 70_006, 2)]


def test_labels_with_one_column_name_share_a_column(spark):
    rows = spark.createDataFrame([(1, [("a-b", "x")]), (2, [("a_b", "y"), ("c", "z")])],
                                 "row_no int, cells array<struct<label:string,text:string>>")
    table = rp.rows_to_columns(rows, ["row_no"], ["a-b", "a_b", "c"])
    assert table.columns == ["row_no", "a_b", "c"]
    assert sorted(tuple(r) for r in table.collect()) == [(1, "x", None), (2, "y", "z")]


def test_many_pages_are_parsed_a_few_at_a_time():
    n = 3 * PAGES_AT_ONCE + 1
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "html": ["<table><tbody></tbody></table>", None] * (n // 2) + [""]})
    parts = list(parse_batches(iter([pages]), ["page_id"], pa.struct([("has_table", pa.bool_())])))
    assert max(p.num_rows for p in parts) == PAGES_AT_ONCE
    assert [i for p in parts for i in p.column("page_id").to_pylist()] == list(range(n))
    assert [x["has_table"] for p in parts for x in p.column("p").to_pylist()] == [True, False] * (n // 2) + [False]
