"""Stored rows of the jobs: raw extract stores and the roster's layout.

All of them are tables of :mod:`rosterflow.sources.snapshots`: a batch is
written to new folders first and becomes part of its table in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.operators.merge import ROSTER_COLUMNS, ROSTER_VALUES
from rosterflow.sources.snapshots import TableSet, as_text, path_exists

ROSTER_SCHEMA = T.StructType([
    T.StructField("program", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("row_pos", T.LongType()),
    *[T.StructField(c, T.DoubleType() if c == "grant_amount" else T.StringType()) for c in ROSTER_VALUES],
])

# ---------------------------------------------------------------- dedup stores


def dedup_keep_first(df: DataFrame, data_columns: list[str], order: str = "seq") -> DataFrame:
    """One row per distinct combination of ``data_columns`` (NULL equals
    NULL), taken whole from the row with the lowest ``order``.

    An aggregation of ``min(struct(order, ...))`` keeps the choice exact
    (``dropDuplicates`` would keep an arbitrary copy) and lets map-side
    partial aggregation collapse repeated rows before the shuffle.
    """
    others = [c for c in df.columns if c not in data_columns and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    grouped = df.groupBy(*data_columns).agg(first)
    picked = {order: F.col(f"_first.{order}"), **{c: F.col(f"_first.{c}") for c in others}}
    return grouped.select(*[(picked[c] if c in picked else F.col(c)).alias(c) for c in df.columns])


ROWS = "rows"
ROW_KEY = "_row_key"


def row_fingerprint(df: DataFrame, data_columns: list[str]) -> Column:
    """128 bits that tell data rows apart, whatever columns and types their report had.

    NULLs leave no trace, so a row stays the same when a column is added or
    left out; numbers count as their decimal text.
    """
    kinds = {f.name: f.dataType for f in df.schema}
    texts = [as_text(F.col(c), kinds[c]).alias(c) for c in sorted(data_columns)]
    return F.unhex(F.md5(F.to_json(F.struct(*texts)).cast("binary")))


def raw_store(spark: SparkSession, path: str) -> TableSet:
    return TableSet(spark, path, {ROWS: []})


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw store, its columns brought together from all batches.

    Any error (a damaged or foreign folder) propagates: a store that cannot be
    read is never replaced.
    """
    return raw_store(spark, path).read(ROWS).drop(ROW_KEY)


def append_to_store(spark: SparkSession, batch: DataFrame, path: str, data_columns: list[str],
                    order: str = "seq") -> None:
    """Add the batch's rows that the store does not hold yet.

    Of equal rows in the batch the earliest by ``order`` counts; rows whose
    fingerprint the store has are left out, and the rest become a new part of
    the table.  Stored rows are compared by that one column only.  A batch may
    bring new columns, lack stored ones (NULL in its rows) or hold a column in
    another type, which the store then reads as text.  Batches must arrive in
    ``order`` so the store keeps the earliest copy of each row.
    """
    store = raw_store(spark, path)
    started = store.exists()
    if not started and path_exists(spark, path):
        raise ValueError(f"{path} is not a raw store")
    if not data_columns:  # such as a batch of pages without table rows
        if not started:
            store.commit({ROWS: store.stage(ROWS, batch.limit(0).withColumn(ROW_KEY, F.lit(None).cast("binary")))})
        return
    fresh = dedup_keep_first(batch.withColumn(ROW_KEY, row_fingerprint(batch, data_columns)), [ROW_KEY], order)
    if started:
        fresh = fresh.join(store.read(ROWS).select(ROW_KEY), ROW_KEY, "left_anti")
    store.commit({ROWS: store.stage(ROWS, fresh.select(*batch.columns, ROW_KEY))})


# ---------------------------------------------------------------- roster store


def clustered_by_sheet(roster: DataFrame) -> DataFrame:
    """Roster rows range-partitioned by (program, session, row_pos).

    A partitioned write opens one file per sheet in every task that holds
    rows of it; unclustered rows would give tasks x sheets small files.
    Ranges keep each sheet in one or a few tasks, and a sheet larger than a
    range is still split over several tasks.
    """
    return roster.select(*ROSTER_COLUMNS).repartitionByRange("program", "session", "row_pos")
