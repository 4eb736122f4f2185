"""Splitting the composite student and product cells of a report row.

Cells arrive as structs ``(label, text, aria_labels, reader_text)`` from
:mod:`rosterflow.sources.html`; the rules below are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A contact reads '#id | email'; whatever stands before its '#id' is the name.
NAME = r"[^#@|]+"
USER_ID = r"#[0-9]+"
SEPARATOR = r"\s\|\s"
EMAIL = r"[^\s@|]+@[^\s@|]{4,}"
STUDENT_CELL = f"(?sU)^(.+?)({USER_ID})({SEPARATOR})?({EMAIL})?"
BARE_EMAIL = f"(?U)^{EMAIL}$"


def _group(text: Column, n: int) -> Column:
    return F.regexp_extract(text, STUDENT_CELL, n)


def student_name_parts(text: Column, aria_labels: Column) -> tuple[Column, Column]:
    """(full name, contact) of a student cell.

    The visible text must read name, '#id', optional ' | ', optional email.
    Otherwise the name is the whole text and the contact NULL.  When it does,
    accessible labels win over the (possibly truncated) text: the last label
    that starts with name characters and holds no email gives the name, and
    the last label holding an email gives the contact (a bare email gets the
    id and separator in front).  The contact never contains absent parts.
    """
    matched = text.rlike(STUDENT_CELL)
    name_labels = F.filter(aria_labels, lambda a: a.rlike(f"(?iU)^{NAME}") & ~a.rlike(f"(?U){EMAIL}"))
    email_labels = F.filter(aria_labels, lambda a: a.rlike(f"(?U){EMAIL}"))
    name_label = F.try_element_at(name_labels, F.lit(-1))
    email_label = F.try_element_at(email_labels, F.lit(-1))
    label_name = F.regexp_extract(name_label, f"(?iU)^({NAME})", 1)
    user_id = _group(text, 2)
    separator = _group(text, 3)
    email = _group(text, 4)
    text_contact = F.when(email != F.lit(""), F.concat(user_id, separator, email)).otherwise(user_id)
    label_contact = F.when(email_label.rlike(BARE_EMAIL), F.concat(user_id, F.lit(" | "), email_label)) \
        .otherwise(email_label)
    name = F.when(~matched, text).when(name_label.isNotNull(), label_name).otherwise(_group(text, 1))
    contact = F.when(matched, F.coalesce(label_contact, text_contact))
    return name, contact


LISTING_ID = r"([0-9]{4,})\z"


def product_name_parts(text: Column, aria_labels: Column, reader_text: Column) -> tuple[Column, Column]:
    """(listing name, listing id) of a product cell.

    The id is the run of four or more digits ending the text.  The name is
    the first span label if any; else, with an id, the screen-reader span's
    text, or the text with every occurrence of the id removed; else the text.
    """
    found = text.rlike(LISTING_ID)
    listing_id = F.regexp_extract(text, LISTING_ID, 1)
    first_label = F.try_element_at(aria_labels, F.lit(1))
    name = (F.when(first_label.isNotNull(), first_label)
            .when(found & reader_text.isNotNull(), reader_text)
            .when(found, F.replace(text, listing_id, F.lit("")))
            .otherwise(text))
    return name, F.when(found, listing_id.try_cast("bigint"))
