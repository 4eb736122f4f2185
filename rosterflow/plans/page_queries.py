"""Named queries over stored report pages.

Each takes ``(spark, folder)``.  Pages are parsed once per query on the
executors (see :mod:`rosterflow.sources.html`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.cells import product_name_parts, student_name_parts
from rosterflow.plans import reports as rp
from rosterflow.session import materialize
from rosterflow.sources import tables as tb

# The option looked for by default: the busiest program's code, as shown in
# the filter box of a page.
DEFAULT_OPTION = "AQM"


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return rp.parsed_pages(tb.read_table(spark, folder, tb.PAGES))


def html_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled cells of every row of the first table body of each page."""
    rows = rp.table_rows(_parsed(spark, folder))
    cells = F.transform("cells", lambda c: F.struct(c["label"].alias("label"), c["text"].alias("text")))
    return rows.select("page_id", "row_no", cells.alias("cells"))


def next_page_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label of the pager button after the current page, NULL on the last page."""
    return _parsed(spark, folder).select("page_id", F.col("p.next_label").alias("next_label"))


def filter_pages_with_option(spark: SparkSession, folder: str, option: str = DEFAULT_OPTION) -> DataFrame:
    """Whether a page shows ``option`` in the text of a titled div (case-sensitive)."""
    return _parsed(spark, folder).select("page_id", rp.shows_option(option).alias("has_option"))


def paged_report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's pages in order, once each, up to the first page without a next page."""
    return rp.kept_pages(materialize(_parsed(spark, folder))).select("report_id", "page_no", "page_id", "position")


def page_capture_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per report: captures, distinct pages, repeats, last page, missing and empty pages."""
    parsed = materialize(_parsed(spark, folder))
    per_page = parsed.groupBy("report_id", "page_no").agg(
        F.min(F.struct("page_id", (F.size("p.rows") > 0).alias("has_rows"))).alias("_first"),
        F.count(F.lit(1)).alias("captures"))
    return (per_page.groupBy("report_id")
            .agg(F.sum("captures").alias("captures"), F.count(F.lit(1)).alias("pages"),
                 F.max("page_no").alias("last_page"),
                 F.sum(F.when(~F.col("_first.has_rows"), 1).otherwise(0)).cast("long").alias("empty_pages"),
                 F.sum(F.when((F.col("page_no") >= 1), 1).otherwise(0)).alias("_in_range"))
            .join(parsed.groupBy("report_id").agg(F.first("report_kind").alias("report_kind")), "report_id")
            .select("report_id", "report_kind", F.col("captures").cast("long").alias("captures"), "pages",
                    (F.col("captures") - F.col("pages")).cast("long").alias("repeated"), "last_page",
                    (F.col("last_page") - F.col("_in_range")).cast("long").alias("missing"), "empty_pages"))


def parse_product_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Listing name and trailing listing id of each row's product cell."""
    rows = rp.table_rows(_parsed(spark, folder))
    cell = F.try_element_at(F.filter("cells", lambda c: c["label"] == F.lit("product_name")), F.lit(-1))
    with_cell = rows.select("page_id", "row_no", cell.alias("c")).where(F.col("c").isNotNull())
    name, listing = product_name_parts(F.col("c.text"), F.col("c.aria_labels"), F.col("c.reader_text"))
    return with_cell.select("page_id", "row_no", name.alias("product_name_0"), listing.alias("product_name_1"))


def parse_student_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Full name and contact string of each row's student cell."""
    rows = rp.table_rows(_parsed(spark, folder))
    cell = F.try_element_at(F.filter("cells", lambda c: c["label"] == F.lit("student_name")), F.lit(-1))
    with_cell = rows.select("page_id", "row_no", cell.alias("c")).where(F.col("c").isNotNull())
    name, contact = student_name_parts(F.col("c.text"), F.col("c.aria_labels"))
    return with_cell.select("page_id", "row_no", name.alias("student_name_0"), contact.alias("student_name_1"))


def rows_to_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted rows of all reports as a table with one column per label."""
    rows = rp.split_composite_cells(rp.table_rows(materialize(_parsed(spark, folder))))
    labels = rp.label_order(rows, ["page_id", "row_no"])
    return rp.rows_to_columns(rows, ["page_id", "row_no"], labels)
