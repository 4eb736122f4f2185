"""Exact duplicates by a distributed sort of whole texts.

Splitters are sampled from a short sort key (the text's first characters and a
digest of all of it, then the id), so that they stay small however long texts
are, and one group of copies may span many partitions.  Each partition is
sorted by Spark, which spills to disk; equal texts are then neighbours and are
compared in full.  Groups that cross a border between partitions are put
together from one small row per border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.llm.words import lower_ascii, whole_text
from rosterflow.session import materialize, ship_package

HEAD_CHARS = 32
_RUN = "doc_id long, text_sha256 string, part int, keep_id long, first boolean, group_size long, edge boolean"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of equal neighbouring texts with the first row's id and their number.

    Of a run that is still open only ids and the first row are held back.
    ``row``, if there is one, is given back for the first row only.
    """
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    text, digest, ids, row, opening = None, None, [], None, True

    def closed(edge: bool) -> pa.RecordBatch:
        held = pa.concat_arrays(ids)
        n = len(held)
        first = np.zeros(n, dtype=bool)
        first[0] = True
        same = lambda value, kind: pa.repeat(pa.scalar(value, kind), n)
        columns = [
            held, same(digest, pa.string()), same(part, pa.int32()), same(held[0].as_py(), pa.int64()),
            pa.array(first), same(n, pa.int64()), same(edge, pa.bool_())]
        names = ["doc_id", "text_sha256", "part", "keep_id", "first", "group_size", "edge"]
        if row is not None:
            columns.append(pa.concat_arrays([row, pa.nulls(n - 1, row.type)]))
            names.append("row")
        return pa.RecordBatch.from_arrays(columns, names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        doc, norm, sha = batch.column("doc_id"), batch.column("norm"), batch.column("text_sha256")
        new = np.ones(len(norm), dtype=bool)
        new[1:] = pc.not_equal(norm[1:], norm[:-1]).to_numpy(zero_copy_only=False)
        new[0] = text is None or norm[0].as_py() != text
        starts = np.flatnonzero(new)
        done = []
        if text is not None and (not len(starts) or starts[0] > 0):
            ids.append(doc[: starts[0]] if len(starts) else doc)
        for i, start in enumerate(starts):
            if ids:
                done.append(closed(opening))
                opening = False
            ids = [doc[start: starts[i + 1]] if i + 1 < len(starts) else doc[start:]]
            digest = sha[start].as_py()
            row = batch.column("row")[start: start + 1] if "row" in batch.schema.names else None
        text = norm[-1].as_py()
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if ids:
        yield closed(True)


def _sorted_runs(docs: DataFrame, keep: str, with_rows: bool) -> DataFrame:
    """Every row with its group's ``keep_id``, ``group_size`` and digest, and whether it is ``kept``."""
    spark = docs.sparkSession
    ship_package(spark)
    row = [F.struct(*docs.columns).alias("row")] if with_rows else []
    keyed = (docs.select("doc_id", lower_ascii(whole_text(F.col("text"))).alias("norm"), *row)
             .withColumn("text_sha256", F.sha2(F.col("norm").cast("binary"), 256))
             .withColumn("head", F.substring("norm", 1, HEAD_CHARS)))
    rank = F.col("doc_id").desc_nulls_last() if keep == "largest" else F.col("doc_id").asc_nulls_last()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (keyed.repartitionByRange(parts, "head", "text_sha256", rank)
               .sortWithinPartitions("head", "text_sha256", "norm", rank).drop("head"))
    kind = StructType.fromDDL(_RUN)
    if with_rows:
        kind.add("row", keyed.schema["row"].dataType)
    runs = materialize(ordered.mapInArrow(_runs, kind))

    # At most two runs per partition touch a border, so this side stays small.
    # Ids are in order across partitions too: the first part has the row to keep.
    border = materialize(
        runs.where("edge AND first").groupBy("text_sha256")
        .agg(F.min(F.struct("part", "keep_id")).alias("best"), F.sum("group_size").alias("whole")))
    crossing = F.col("best").isNotNull()
    return (runs.join(border, "text_sha256", "left")
            .withColumn("keep_id", F.when(crossing, F.col("best.keep_id")).otherwise(F.col("keep_id")))
            .withColumn("group_size", F.when(crossing, F.col("whole")).otherwise(F.col("group_size")))
            .withColumn("kept", F.col("first") & (~crossing | (F.col("part") == F.col("best.part")))))


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are the same after lower-casing A-Z only; null
    counts as empty.  Of equal texts the row with the ``keep`` ("smallest" or
    "largest") id stays, and of rows that repeat this id just one.  Rows
    without id stay only if their group has no id at all.  Other columns of
    ``docs`` are ignored.
    """
    return _sorted_runs(docs, keep, False).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows that ``exact_duplicates`` keeps, with all their columns."""
    return _sorted_runs(docs, keep, True).where("kept").select("row.*")
