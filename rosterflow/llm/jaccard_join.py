"""Documents joined by the Jaccard similarity of their word shingles, with no pair missed.

Shingles are hashed into groups; a document is a point, its number of shingles
in each group.  Two documents share at most the sum of the smaller of their
counts, so a search of an R-tree over the points needs to look only at boxes
whose upper corner allows enough overlap.  What survives is compared in full.

Spark deals the documents to trees by stretches of the hash range.  Similar
documents differ in few shingles.  With more stretches than that, at least one
is the same in both, and its content is where they meet.

1. Equal sets go on as one.
2. Each document of a meeting place is compared with the smallest id there.
   This already connects large groups of copies, one comparison a member.
3. Where a meeting place still holds several components, its members go to
   R-trees, which look for links between components only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import hashed_words, mix, shingle_set
from rosterflow.operators.identity import connected_components
from rosterflow.operators.joins import checked_broadcast
from rosterflow.session import materialize, release, ship_package

GROUPS = 64
FINE = 16  # parts of each group, counted to compare the pairs that the tree finds once more
CLASS_RATIO = 1.4  # sizes within a class; documents meet class by class
BLOCK_MEMBERS = 1000
TREE_ROWS = 2000
FANOUT = 16
IDS_SENT = 1_000_000  # ids or pairs of ids that go to the texts or sets instead of shuffling these


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, words, bounds in hashed_words(column):
        for i in range(len(bounds) - 1):
            yield shingle_set(words[bounds[i]: bounds[i + 1]], width)


def _slots(shingles: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` equal stretches of the hash range each shingle lies in."""
    return ((shingles >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def size_classes(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """First and last size of each class in which a set of this size may have to meet a larger one or its like."""
    first = 1
    while first <= size * 100 // percent:
        last = max(first, int(first * CLASS_RATIO) - 1)
        if size <= last:
            yield first, last
        first = last + 1


def meeting_places(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one if 100 * intersection >= percent * union, unless the sets are equal.

    Of two such sets with at most ``last`` shingles, no more than ``apart``
    shingles are in one only, so all but ``apart`` stretches are the same in
    both.  Empty stretches count only for sets that have too many to be sure
    of another one.
    """
    keys = []
    for first, last in size_classes(len(shingles), percent):
        apart = 2 * last * (100 - percent) // (100 + percent)
        if not apart:  # sets this small are linked only if they are equal
            continue
        n = apart + 1 + (apart + 4) // 8
        slots = _slots(shingles, n)
        starts = np.flatnonzero(np.diff(slots, prepend=-1))
        content = np.zeros(n, np.uint64)
        content[slots[starts]] = np.add.reduceat(mix(shingles), starts)
        used = np.zeros(n, bool)
        used[slots[starts]] = True
        if n - len(starts) >= n - apart:
            used[:] = True
        keys.append(mix(content + mix(np.arange(n, dtype=np.uint64) + np.uint64(first << 32)))[used])
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def _summaries(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same = [], []
            for shingles in _sets(batch.column(1), width):
                sizes.append(len(shingles))
                same.append(np.array([np.bitwise_xor.reduce(shingles), mix(shingles).sum(dtype=np.uint64)], np.uint64)
                            .tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary())],
                                             names=["doc_id", "n_shingles", "same"])
    return run


def _places(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [meeting_places(s, percent) for s in _sets(batch.column(1), width)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])), pa.array(ids)],
                                             names=["place", "doc_id"])
    return run


def _points(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column(1), width))
            points = [np.bincount(_slots(s, GROUPS * FINE), minlength=GROUPS * FINE).astype(np.int32).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(points, pa.binary())],
                names=["doc_id", "shingles", "point"])
    return run


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(
                pa.array(linked, pa.bool_()))
    return run


def may_overlap(points: np.ndarray, size: np.ndarray, row: np.ndarray, corners: np.ndarray, sizes: np.ndarray,
                box: np.ndarray, percent: int) -> np.ndarray:
    """Of pairs of a point and a box, whether the smaller counts add up to enough."""
    good = np.zeros(len(row), bool)
    step = (1 << 22) // points.shape[1]
    for i in range(0, len(row), step):
        r, b = row[i: i + step], box[i: i + step]
        shared = np.minimum(points[r], corners[b]).sum(axis=1, dtype=np.int64)
        good[i: i + step] = (100 + percent) * shared >= percent * (size[r] + sizes[b])
    return good


class RTree:
    """Points packed into boxes, boxes into larger ones; of a box only the upper corner and smallest size matter."""

    def __init__(self, points: np.ndarray):
        self.order = np.lexsort([*points.T[:4], points.sum(axis=1)])
        corners, sizes = points[self.order], points.sum(axis=1)[self.order]
        self.levels = [(corners, sizes)]
        while len(corners) > FANOUT:
            starts = np.arange(0, len(corners), FANOUT)
            corners, sizes = np.maximum.reduceat(corners, starts), np.minimum.reduceat(sizes, starts)
            self.levels.append((corners, sizes))

    def search(self, points: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``points`` and a stored one that may share enough shingles."""
        size = points.sum(axis=1)
        row = np.repeat(np.arange(len(points)), len(self.levels[-1][0]))
        box = np.tile(np.arange(len(self.levels[-1][0])), len(points))
        for level in range(len(self.levels) - 1, -1, -1):
            corners, sizes = self.levels[level]
            good = may_overlap(points, size, row, corners, sizes, box, percent)
            row, box = row[good], box[good]
            if level:
                below = len(self.levels[level - 1][0])
                row = np.repeat(row, FANOUT)
                box = (box[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                row, box = row[box < below], box[box < below]
        return row, self.order[box]


def _candidates(percent: int):
    def run(members: pd.DataFrame) -> pd.DataFrame:
        members = members.drop_duplicates("doc_id")
        ids, part = members["doc_id"].to_numpy(), members["component"].to_numpy()
        fine = np.frombuffer(b"".join(members["point"]), np.int32).reshape(-1, GROUPS * FINE)
        points = fine.reshape(-1, GROUPS, FINE).sum(axis=2, dtype=np.int32)
        size = points.sum(axis=1)
        tree, found = RTree(points), []
        for at in range(0, len(ids), 256):
            a, b = tree.search(points[at: at + 256], percent)
            a += at
            wanted = (ids[a] < ids[b]) & (part[a] != part[b])
            a, b = a[wanted], b[wanted]
            close = may_overlap(fine, size, a, fine, size, b, percent)
            found.append(np.column_stack([ids[a[close]], ids[b[close]]]))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])
    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return materialize(checked_broadcast(pairs, IDS_SENT).join(first, "a").join(second, "b").select("a", "b", "x", "y")
                       .mapInArrow(_verify(percent), "a long, b long"))


def _between_components(members: DataFrame, groups: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs of one meeting place and different components that the R-trees find.

    A large meeting place is cut into blocks that meet two by two, those of the
    component of its smallest id apart from the others: blocks wholly in that
    component need not meet each other.
    """
    told = members.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "place", "doc_id", "least", F.coalesce("component", "doc_id").alias("component"))
    home = groups.select(F.col("node").alias("least"), F.col("component").alias("home"))
    told = materialize(told.join(home, "least", "left").select(
        "place", "doc_id", "component", (F.col("component") == F.coalesce("home", "least")).alias("main")))
    mixed = (told.groupBy("place").agg(F.count_if("main").alias("same"), F.count_if(~F.col("main")).alias("others"))
             .where("others > 0"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_MEMBERS).cast("int")
    placed = told.join(mixed.select("place", blocks("same").alias("same"), blocks("others").alias("others")), "place")
    # Blocks 0 .. others-1 hold the others, the rest the main component.
    own = F.when(F.col("main"), F.col("others") + F.pmod(F.xxhash64("doc_id"), "same")).otherwise(
        F.pmod(F.xxhash64("doc_id"), "others")).cast("int")
    last = F.when(F.col("main"), F.col("others")).otherwise(F.col("others") + F.col("same")) - 1
    met = (placed.withColumn("own", own)
           .select("place", "doc_id", "component", "own", F.explode(F.sequence(F.lit(0), last)).alias("other"))
           .select("doc_id", "component", F.xxhash64("place", F.least("own", "other"), F.greatest("own", "other"))
                   .alias("meeting")))
    met = materialize(met)
    trees = met.count() // TREE_ROWS + 1  # small meeting places share a tree
    pairs = (met.select("doc_id", "component", F.pmod("meeting", F.lit(trees)).alias("tree")).distinct()
             .join(points, "doc_id").groupBy("tree").applyInPandas(_candidates(percent), "a long, b long"))
    pairs = materialize(pairs.distinct())
    release(told, met)
    return pairs


def _texts_of(ids: DataFrame, texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """One text for each of ``ids``; up to ``IDS_SENT`` ids go to the texts, and only texts with a ``repeated`` id move."""
    found = texts.join(checked_broadcast(ids, IDS_SENT), "doc_id", "left_semi")
    return found.join(repeated, "doc_id", "left_anti").unionByName(
        found.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def jaccard_groups(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents
    are linked where 100 * intersection >= ``percent`` * union of their distinct
    runs of ``width`` words (A-Z in lower case); a text with fewer words is one
    run.  Documents without words (null, empty, white space) are linked with
    nothing.  A row without id is never linked; rows that repeat an id share a
    component.  Shingles are told apart by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    signed = materialize(texts.mapInArrow(_summaries(width), "doc_id long, n_shingles long, same binary"))
    distinct = materialize(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("same", "n_shingles")
                           .agg(F.min("doc_id").alias("doc_id")))

    repeated = materialize(signed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"))
    places = materialize(_texts_of(distinct.select("doc_id"), texts, repeated)
                         .mapInArrow(_places(width, percent), "place long, doc_id long"))
    # The join rules out null places.  As the counts do so too, both read one shuffle.
    met = places.where("place IS NOT NULL").repartition("place")
    # Meeting places with the same members count once.
    shared = (met.groupBy("place").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least"),
                                       F.bit_xor(F.xxhash64("doc_id")).alias("who"))
              .where("n > 1").groupBy("n", "least", "who").agg(F.min("place").alias("place")).select("place", "least"))
    members = materialize(met.join(shared, "place"))
    release(places)
    compared = materialize(members.select("doc_id").distinct())
    sets = materialize(_texts_of(compared, texts, repeated)
                       .mapInArrow(_points(width), "doc_id long, shingles binary, point binary"))
    release(compared, repeated)

    spokes = members.where("doc_id != least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _links(spokes, sets, percent)
    groups = materialize(_components(links))
    rest = _links(_between_components(members, groups, sets.select("doc_id", "point"), percent), sets, percent)
    groups = _components(links.unionByName(rest))
    release(members, sets)
    whole = (distinct.join(groups, F.col("doc_id") == F.col("node"), "left")
             .select("same", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
    return (signed.join(whole, ["same", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), links)
