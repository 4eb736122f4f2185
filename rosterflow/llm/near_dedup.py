"""Near-duplicate documents by min-max hashing of word shingles.

1. Each document becomes a set of shingles (runs of a few words, A-Z in lower
   case).  Every hash function gives two signature values, the smallest and
   the largest hash of the set, so half as many functions are evaluated.
2. Equal sets are joined at once and go on as one.
3. Signatures are cut into bands.  Documents that share a band meet in a
   bucket; buckets with the same members count once.
4. In each bucket all sets are compared in full and only the links that are
   needed to connect its members are kept.  A large bucket is cut into blocks,
   each of which also gets the same few members of the bucket (pivots).  What
   is linked by then needs no more work: only the sets that are still apart
   from the bucket's largest group are compared across blocks.
5. Links become connected components; the smallest id names each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import hashed_words, mix, shingle_set
from rosterflow.operators.identity import connected_components
from rosterflow.session import materialize, release, ship_package

BAND_VALUES = 5
BLOCK_MEMBERS = 1000
PIVOTS = 4
BROADCAST_IDS = 1_000_000  # 8 MB; beyond it the ids are joined by a shuffle


def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    draw = lambda: rng.integers(0, 1 << 64, (n, 1), dtype=np.uint64)
    return draw(), draw() | np.uint64(1)


def band_keys(shingles: np.ndarray, flips: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key per band, from the smallest and largest value under each hash function."""
    low = np.full(len(flips), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(flips), dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        hashed = (shingles[None, i: i + 4096] ^ flips) * factors
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    values = np.concatenate([low, high]).reshape(-1, BAND_VALUES)
    keys = np.arange(len(values), dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = mix(keys + values[:, i])
    return keys.view(np.int64)


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, words, bounds in hashed_words(column):
        for i in range(len(bounds) - 1):
            yield shingle_set(words[bounds[i]: bounds[i + 1]], width)


def _signatures(width: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips, factors = _hash_functions(hashes)
        for batch in batches:
            sizes, same, bands = [], [], []
            for shingles in _sets(batch.column(1), width):
                sizes.append(len(shingles))
                total = [np.bitwise_xor.reduce(shingles), mix(shingles).sum(dtype=np.uint64)] if len(shingles) else [0, 0]
                same.append(np.array(total, np.uint64).tobytes())
                bands.append(band_keys(shingles, flips, factors) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "same", "bands"])
    return run


def _read_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in _sets(batch.column(1), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["doc_id", "shingles"])
    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether 100 * intersection >= percent * union, for all pairs of sets."""
    sizes = np.array([len(s) for s in sets])
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[codes] > 1
    rows, codes = rows[shared], (np.cumsum(counts > 1) - 1)[codes[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    step = max(1, 8_000_000 // len(sets))
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, step):
        lo, hi = np.searchsorted(codes, [first, first + step])
        holds = np.zeros((len(sets), min(step, int(codes[-1]) + 1 - first)), dtype=np.float32)
        holds[rows[lo:hi], codes[lo:hi] - first] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _connect(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["doc_id"].to_numpy()
        near = linked([np.frombuffer(s, np.uint64) for s in block["shingles"]], percent)
        np.fill_diagonal(near, True)
        label = np.arange(len(ids))
        while True:  # each document takes the smallest label among those it is linked with
            least = np.where(near, label[None, :], len(ids)).min(axis=1)
            least = least[least]
            if (least == label).all():
                break
            label = least
        other = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[other], "b": ids[label[other]]})
    return run


def _links(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what is similar among the ``members`` with the same band, key, x and y."""
    # Without this, every text would be shuffled to find the few that are needed.
    wanted = materialize(members.select("doc_id").distinct())
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = (texts.join(wanted, "doc_id", "left_semi").mapInArrow(_read_sets(width), "doc_id long, shingles binary")
            .dropDuplicates(["doc_id"]))
    return materialize(members.join(sets, "doc_id").groupBy("band", "key", "x", "y")
                       .applyInPandas(_connect(percent), "a long, b long"))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), links)


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("block")), blocks).cast("int")


def _with_pivots(placed: DataFrame) -> DataFrame:
    """Every member in its own block, and a few members of each large bucket in all of its blocks."""
    lowest = [F.min(F.struct(F.xxhash64("doc_id", F.lit(i)), "doc_id"))["doc_id"] for i in range(PIVOTS)]
    pivots = (placed.where("blocks > 1").groupBy("band", "key", "blocks").agg(F.array(*lowest).alias("ids"))
              .select("band", "key", "blocks", F.explode(F.array_distinct("ids")).alias("doc_id"))
              .select("doc_id", "band", "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x")))
    return placed.select("doc_id", "band", "key", F.col("own").alias("x")).unionByName(pivots).withColumn("y", F.col("x"))


def _still_apart(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks to compare: the members outside the largest group of their bucket, with each other and with that group.

    The blocks of the largest group have numbers below zero.
    """
    grouped = materialize(large.join(groups, F.col("doc_id") == F.col("node"), "left")
                          .select("doc_id", "band", "key", F.coalesce("component", "doc_id").alias("part")))
    blocks = lambda n: F.ceil(n / BLOCK_MEMBERS).cast("int")
    counts = (grouped.groupBy("band", "key", "part").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("band", "key").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("members"))
              .where("members > main.n")
              .select("band", "key", F.col("main.part").alias("main"), blocks(F.col("main.n")).alias("main_blocks"),
                      blocks(F.col("members") - F.col("main.n")).alias("rest_blocks")))
    placed = grouped.join(counts, ["band", "key"])
    rest = F.sequence(F.lit(0), F.col("rest_blocks") - 1)
    inside = (placed.where("part = main").withColumn("y", -1 - _block(F.col("main_blocks")))
              .select("doc_id", "band", "key", F.explode(rest).alias("x"), "y"))
    outside = (placed.where("part != main").withColumn("own", _block(F.col("rest_blocks")))
               .select("doc_id", "band", "key", "own", F.explode(F.concat(
                   rest, F.sequence(-F.col("main_blocks"), F.lit(-1)))).alias("other"))
               .select("doc_id", "band", "key", F.greatest("own", "other").alias("x"), F.least("own", "other").alias("y")))
    return materialize(inside.unionByName(outside))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, hashes: int = 60) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents
    are linked where 100 * intersection >= ``percent`` * union of their sets of
    ``width``-word shingles; a text with fewer words is one shingle.  Documents
    without words (null, empty, white space) are linked with nothing.
    ``component_id`` is the smallest id that links lead to and only its
    document is kept.  A row without id is never linked and always kept; rows
    that repeat an id share its component.

    With 60 hash functions (24 bands of 5 values) a pair at similarity 0.8 is
    missed once in 13,000 times, at 0.85 once in a million.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    signed = materialize(texts.mapInArrow(
        _signatures(width, hashes), "doc_id long, n_shingles long, same binary, bands array<long>"))

    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct = materialize(filled.groupBy("same", "n_shingles").agg(F.min(F.struct("doc_id", "bands")).alias("d"))
                           .select("same", "n_shingles", "d.doc_id", "d.bands"))
    banded = distinct.select("doc_id", F.posexplode("bands").alias("band", "key"))
    mark = F.xxhash64("doc_id")
    buckets = (banded.groupBy("band", "key")
               .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(mark).alias("who"), F.min("doc_id").alias("first"))
               .where("members > 1")
               .groupBy("members", "who", "first").agg(F.min(F.struct("band", "key")).alias("b"))
               .select("b.band", "b.key", F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int").alias("blocks")))
    placed = materialize(banded.join(buckets, ["band", "key"])
                         .select("doc_id", "band", "key", "blocks", _block(F.col("blocks")).alias("own")))
    links = _links(texts, _with_pivots(placed), width, percent)
    groups = _components(links)
    large = placed.where("blocks > 1")
    if not large.isEmpty():
        groups = _components(links.unionByName(_links(texts, _still_apart(large, groups), width, percent)))
    whole = (distinct.join(groups, F.col("doc_id") == F.col("node"), "left")
             .select("same", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
    release(placed)
    return (signed.join(whole, ["same", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, hashes: int = 60) -> DataFrame:
    """``docs`` with one document of each group that ``near_duplicates`` finds; rows that repeat its id all stay."""
    dropped = materialize(near_duplicates(docs, width, percent, hashes).where("NOT kept").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
