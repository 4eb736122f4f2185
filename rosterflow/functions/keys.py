"""Comparison keys and small derived values, as JVM-side column expressions.

Every key used to join enrollments, profiles, grants and roster rows is built
here so that all steps compare the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace, plus the information separators
# U+001C..U+001F that Python's str.strip() also removes.  `trim` would only
# strip ASCII spaces.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def normalize_key(c: Column | str) -> Column:
    """Lower-case and strip outer Unicode whitespace (comparison only)."""
    return F.lower(strip_outer(c))


def email_from_contact(c: Column | str) -> Column:
    """Third token of a contact string split on single spaces, or NULL.

    ``'#12 | a@x.org'`` gives ``'a@x.org'``; ``'#12'`` gives NULL and a double
    space shifts the tokens (``'#1  | a@x.org'`` gives ``'|'``).  Not validated.
    """
    return F.get(F.split(_col(c), " "), 2)


def program_code(c: Column | str) -> Column:
    """Text before the first space of a program label (whole text if none)."""
    return F.substring_index(_col(c), " ", 1)


def session_label(c: Column | str) -> Column:
    """Last two single-space tokens of a listing name, or the whole text."""
    return F.substring_index(_col(c), " ", -2)


def session_words(c: Column | str) -> Column:
    """The last two words of a session or listing name joined by one space, however they are spaced; NULL without a word."""
    text = strip_outer(c)
    words = F.split(text, r"(?U)[\s\x1c-\x1f]+")
    return F.when(text != "", F.array_join(F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), 2), " "))


def declaration_flag(value: Column | str, matched: Column) -> Column:
    """'Yes' for a declaration of 1 (or 1.0), 'No' otherwise, NULL without profile."""
    v = normalize_key(_col(value).cast("string"))
    return F.when(matched, F.when(v.isin("1", "1.0"), F.lit("Yes")).otherwise(F.lit("No")))


def grant_flag(matched: Column) -> Column:
    """'Yes' when a grant row matched, else NULL (never 'No')."""
    return F.when(matched, F.lit("Yes"))


def decimal_text(number: Column | str) -> Column:
    """A number as its shortest decimal text, never with an exponent."""
    return F.call_function("format_number", _col(number).cast("double"), F.lit("0." + "#" * 340))


def blank_to_null(c: Column | str) -> Column:
    """An empty string is treated as a missing value."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def with_route_keys(df, contact: str = "student_name_1", name: str = "student_name_0",
                    account: str = "account_name", product: str = "product_name_0"):
    """Add contact_key, email, email_key, name_key, program and session."""
    email = email_from_contact(contact)
    return df.select(
        "*",
        normalize_key(contact).alias("contact_key"),
        email.alias("email"),
        normalize_key(email).alias("email_key"),
        normalize_key(name).alias("name_key"),
        program_code(account).alias("program"),
        session_label(product).alias("session"),
    )
