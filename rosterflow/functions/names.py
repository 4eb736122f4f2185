"""File names of run outputs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stamped_file_name(name: Column, run_ts: Column) -> Column:
    """Put ``_yyyyMMdd_HHmmss`` of ``run_ts`` before the extension of ``name``.

    The extension is the part from the last '.', unless that dot is the first
    character; a name without one gets the stamp at its end.
    """
    stamp = F.concat(F.lit("_"), F.date_format(run_ts, "yyyyMMdd_HHmmss"))
    has_ext = name.rlike(r"^[\s\S]+\.[^.]*$")
    base = F.regexp_extract(name, r"^([\s\S]+)\.[^.]*$", 1)
    ext = F.regexp_extract(name, r"(\.[^.]*)$", 1)
    return F.when(has_ext, F.concat(base, stamp, ext)).otherwise(F.concat(name, stamp))


def workbook_path_basename(path: Column) -> Column:
    """The part of a path after its last '/' (the whole path without one)."""
    return F.substring_index(path, "/", -1)
