"""Stored report pages: one parse per page on the executors.

A page is parsed once with the standard library's ``html.parser`` (entities
decoded, no repair of missing ``tbody``) inside ``mapInArrow``; everything
after that is plain Spark over the parsed struct.  Per page it yields:

* ``has_table`` / ``has_tbody``: whether the first table and its first tbody exist;
* ``rows``: the ``tr`` elements of that tbody in document order, each with its
  ``th``/``td`` children that carry ``data-testid`` (label, descendant text,
  the ``aria-label`` values of descendant spans, and the text of the first
  span whose class mentions screen-reader content);
* ``option_texts``: the text of every ``div`` with a ``title`` attribute;
* ``next_label``: the pager button after the current page's, or NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CELL = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("aria_labels", T.ArrayType(T.StringType())),
    T.StructField("reader_text", T.StringType()),
])
ROW = T.StructType([T.StructField("row_no", T.IntegerType()), T.StructField("cells", T.ArrayType(CELL))])
PARSED = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("has_table", T.BooleanType()),
    T.StructField("has_tbody", T.BooleanType()),
    T.StructField("rows", T.ArrayType(ROW)),
    T.StructField("option_texts", T.ArrayType(T.StringType())),
    T.StructField("next_label", T.StringType()),
])

PAGES_AT_ONCE = 32

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    """A minimal element tree; an end tag closes the nearest open element of its name."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, dict(attrs), self.current)
        self.current.children.append(node)
        if tag not in _VOID:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(_Node(tag, dict(attrs), self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def _text(node) -> str:
    parts = []
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            parts.append(n)
        else:
            stack.extend(reversed(n.children))
    return "".join(parts)


def _elements(node):
    """Descendant elements in document order."""
    stack = list(reversed([c for c in node.children if not isinstance(c, str)]))
    while stack:
        n = stack.pop()
        yield n
        stack.extend(reversed([c for c in n.children if not isinstance(c, str)]))


def _first(node, pred):
    for n in _elements(node):
        if pred(n):
            return n
    return None


def _cell(el) -> dict:
    spans = [n for n in _elements(el) if n.tag == "span"]
    aria = [s.attrs["aria-label"] for s in spans if s.attrs.get("aria-label") is not None]
    reader = next((s for s in spans if "screenreadercontent" in (s.attrs.get("class") or "").lower()), None)
    return {"label": el.attrs["data-testid"], "text": _text(el), "aria_labels": aria,
            "reader_text": _text(reader) if reader is not None else None}


def parse_page(html: str) -> dict:
    """Parse one stored page into the struct described in the module doc."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    root = builder.root
    table = _first(root, lambda n: n.tag == "table")
    tbody = _first(table, lambda n: n.tag == "tbody") if table is not None else None
    rows = []
    if tbody is not None:
        trs = [n for n in _elements(tbody) if n.tag == "tr"]
        for i, tr in enumerate(trs, start=1):
            cells = [_cell(c) for c in tr.children
                     if not isinstance(c, str) and c.tag in ("td", "th") and "data-testid" in c.attrs]
            rows.append({"row_no": i, "cells": cells})
    options = [_text(n) for n in _elements(root) if n.tag == "div" and "title" in n.attrs]
    return {"has_table": table is not None, "has_tbody": tbody is not None, "rows": rows,
            "option_texts": options, "next_label": _next_label(root)}


def _next_label(root) -> str | None:
    pager = _first(root, lambda n: n.attrs.get("data-automation") == "Pagination")
    if pager is None:
        return None
    current = _first(pager, lambda n: n.tag == "button" and n.attrs.get("aria-current") == "page")
    if current is None:
        return None
    li = current.parent
    while li is not None and li.tag != "li":
        li = li.parent
    if li is None or li.parent is None:
        return None
    siblings = [c for c in li.parent.children if not isinstance(c, str)]
    after = siblings[siblings.index(li) + 1:]
    following = next((s for s in after if s.tag == "li"), None) if after else None
    if following is None or after[0] is not following:
        return None
    button = _first(following, lambda n: n.tag == "button")
    return _text(button) if button is not None else None


def parse_batches(batches: Iterator[pa.RecordBatch], kept: list[str], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Parse a few pages at a time: what a page holds takes many times the room of its text."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            few = batch.slice(start, PAGES_AT_ONCE)
            found = pa.array([parse_page(html.as_py()) for html in few.column("html")], type=kind)
            yield pa.RecordBatch.from_arrays([*[few.column(c) for c in kept], found], names=[*kept, "p"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """The pages with ``p``, what their ``html`` holds, in its place (see module doc); all other columns stay."""
    from pyspark.sql.pandas.types import to_arrow_type

    kept = [f for f in pages.schema if f.name != "html"]
    parsed = T.StructType([f for f in PARSED if f.name != "page_id"])
    kind = to_arrow_type(parsed)
    return pages.mapInArrow(lambda batches: parse_batches(batches, [f.name for f in kept], kind),
                            T.StructType([*kept, T.StructField("p", parsed)]))
