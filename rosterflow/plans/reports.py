"""From stored report pages to typed extract rows.

Steps: parse each page once, keep each report's pages in order up to the
last page, split the composite cells and turn labelled cells into columns.
Store order (``seq``) follows (report, page, row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.cells import product_name_parts, student_name_parts
from rosterflow.operators.ranking import prefix_aggregate, rank_within
from rosterflow.session import materialize
from rosterflow.sources.html import parse_pages

# Labels whose cells are split into a `_0` and a `_1` column.
COMPOSITE_LABELS = ["student_name", "product_name"]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Page metadata with each page's parsed struct (``p``).

    A job that reads it more than once writes it first, as parsing is the dear part.
    """
    return parse_pages(pages.select("page_id", "report_id", "report_kind", "page_no", "fetched_at", "html"))


def shows_option(option: str) -> Column:
    """Whether a parsed page names ``option`` in the text of a titled div (case-sensitive)."""
    return F.coalesce(F.exists("p.option_texts", lambda t: t.contains(F.lit(option))), F.lit(False))


def kept_pages(parsed: DataFrame) -> DataFrame:
    """Per report: one capture per page (lowest page_id), in page order, up
    to the first page without a next page."""
    captures = parsed.groupBy("report_id", "page_no").agg(
        F.min(F.struct("page_id", F.col("p.next_label").alias("next_label"))).alias("_c"))
    pages = captures.select("report_id", "page_no", F.col("_c.page_id").alias("page_id"),
                            F.col("_c.next_label").alias("next_label"))
    stops = pages.groupBy("report_id").agg(F.min(F.when(F.col("next_label").isNull(), F.col("page_no"))).alias("stop"))
    kept = pages.join(stops, "report_id").where(F.col("stop").isNull() | (F.col("page_no") <= F.col("stop")))
    # page_no is unique within a report here; the running count is split into
    # page ranges so a report with very many pages spans several tasks.
    numbered = rank_within(kept.select("report_id", "page_no", "page_id"), ["report_id"], "page_no",
                           "position", bucket_width=4096)
    return numbered.select("report_id", "page_no", "page_id", F.col("position").cast("int").alias("position"))


def table_rows(parsed: DataFrame) -> DataFrame:
    """One row per table row of each page: page_id, row_no, cells."""
    return parsed.select("page_id", F.explode("p.rows").alias("r")).select(
        "page_id", F.col("r.row_no").alias("row_no"), F.col("r.cells").alias("cells"))


def _last_cell(cells: str, label: str):
    return F.try_element_at(F.filter(F.col(cells), lambda c: c["label"] == F.lit(label)), F.lit(-1))


def split_composite_cells(rows: DataFrame) -> DataFrame:
    """Replace student and product cells by their `_0`/`_1` parts, as text cells."""
    student = _last_cell("cells", "student_name")
    product = _last_cell("cells", "product_name")
    s_name, s_contact = student_name_parts(student["text"], F.coalesce(student["aria_labels"], F.array()))
    p_name, p_id = product_name_parts(product["text"], F.coalesce(product["aria_labels"], F.array()),
                                      product["reader_text"])

    def cell(label, value):
        return F.struct(F.lit(label).alias("label"), value.cast("string").alias("text"))

    plain = F.transform(F.filter("cells", lambda c: ~c["label"].isin(*COMPOSITE_LABELS)),
                        lambda c: F.struct(c["label"].alias("label"), c["text"].alias("text")))
    extra = F.concat(
        F.when(student.isNotNull(), F.array(cell("student_name_0", s_name), cell("student_name_1", s_contact)))
        .otherwise(F.array().cast("array<struct<label:string,text:string>>")),
        F.when(product.isNotNull(), F.array(cell("product_name_0", p_name), cell("product_name_1", p_id)))
        .otherwise(F.array().cast("array<struct<label:string,text:string>>")))
    return rows.withColumn("cells", F.concat(extra, plain))


def label_order(rows: DataFrame, order: list[str]) -> list[str]:
    """Labels of all rows in first-seen order (a short list for the driver)."""
    cells = rows.select(*order, F.posexplode("cells").alias("pos", "c"))
    firsts = cells.groupBy(F.col("c.label").alias("label")).agg(F.min(F.struct(*order, "pos")).alias("first"))
    return [r.label for r in firsts.orderBy("first").collect()]


def column_name(label: str) -> str:
    """Column name of a cell label: '-' becomes '_' ('custom_fields_phone-number')."""
    return label.replace("-", "_")


def rows_to_columns(rows: DataFrame, keep: list[str], labels: list[str]) -> DataFrame:
    """One column per label (NULL where a row lacks it; a repeated label keeps its last value).

    Labels with the same column name share a column.
    """
    def last_value(name: str):
        same = [lab for lab in labels if column_name(lab) == name]
        return F.try_element_at(F.filter("cells", lambda c: c["label"].isin(*same)), F.lit(-1))["text"].alias(name)

    return rows.select(*keep, *[last_value(n) for n in dict.fromkeys(map(column_name, labels))])


def number_rows(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``seq``, the place of each row: reports by first fetch, then page position and row.

    ``rows`` has ``report_id``, ``position`` and ``row_no`` (1, 2, ... on each
    page), ``runs`` one ``extracted_at`` per ``report_id``.  Only row counts of
    pages and reports are added up, split into ranges, so many pages or reports
    never meet in a single task.
    """
    pages = rows.groupBy("report_id", "position").agg(F.count(F.lit(1)).alias("_rows"))
    pages = prefix_aggregate(pages, ["report_id"], "position", ["position"], "_rows", "_page_end", bucket_width=4096)
    totals = (pages.groupBy("report_id").agg(F.sum("_rows").alias("_total")).join(runs, "report_id")
              .withColumn("_fetch_s", F.coalesce(F.unix_seconds("extracted_at"), F.lit(0))))
    totals = prefix_aggregate(totals, [], "_fetch_s", [F.col("extracted_at"), F.col("report_id")], "_total",
                              "_report_end", bucket_width=86400)
    starts = (pages.join(totals.select("report_id", (F.col("_report_end") - F.col("_total")).alias("_report_start")),
                         "report_id")
              .select("report_id", "position",
                      (F.col("_report_start") + F.col("_page_end") - F.col("_rows")).alias("_start")))
    return (rows.join(starts, ["report_id", "position"])
            .withColumn("seq", F.col("_start") + F.col("row_no")).drop("_start"))


def report_extract(pages: DataFrame, kind: str, option: str | None = None) -> DataFrame:
    """Extract rows of all reports of ``kind`` (``enrollments`` or ``users``), cells as text.

    With ``option`` only reports count that were produced with this filter
    option, as at least one of their pages shows.

    Columns: seq, run_id (the report id), page_no, row_no, extracted_at (the
    report's first fetch), then one column per label.
    """
    parsed = materialize(parsed_pages(pages.where(F.col("report_kind") == F.lit(kind))))
    if option is not None:
        parsed = parsed.join(parsed.where(shows_option(option)).select("report_id").distinct(), "report_id", "left_semi")
    kept = kept_pages(parsed)
    runs = parsed.groupBy("report_id").agg(F.min("fetched_at").alias("extracted_at"))
    rows = (table_rows(parsed).join(kept, "page_id")
            .join(runs, "report_id")
            .transform(split_composite_cells))
    rows = materialize(rows)
    labels = label_order(rows, ["extracted_at", "report_id", "position", "row_no"])
    numbered = number_rows(rows, runs)
    return materialize(rows_to_columns(numbered.withColumn("run_id", F.col("report_id")),
                                       ["seq", "run_id", "page_no", "row_no", "extracted_at"], labels))
