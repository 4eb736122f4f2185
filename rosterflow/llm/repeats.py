"""Remove long byte strings that occur more than once, by a distributed sort of suffixes.

Equal windows of 200 bytes have the same 64-byte seed (the one with the
smallest hash) at the same place.  So only suffixes that start at seeds are
sorted, and of these only the ones whose seed occurs twice.  Equal stretches of
text around a seed are folded into one before they are sent.  Every task sorts
its suffixes into runs, stores of each one only what differs from the one
before, and sends the runs by seed.  A loser tree merges them and compares no
byte that is already known to be equal.

The common-prefix lengths of the merged order decide: a window that starts j
bytes before its seed is repeated if another suffix shares 200 - j bytes with
it and has the same j bytes before it.  A seed in very many different
surroundings would be too much for one task: there, windows are counted by hash.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import _FACTOR, _INVERSE, _powers, mix, text_bytes, whole_text
from rosterflow.session import materialize, release, ship_package

SEED = 64
BROADCAST_SEEDS = 1_000_000  # 8 MB; beyond it they are joined by a shuffle
MAX_SURROUNDINGS = 10_000  # of a seed, to be compared in one task
GROUP_SUFFIXES = 10_000  # merged at a time, on average
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACES = "key long, seed long, low int, high int, at int, whole long"


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every string of ``width`` bytes."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _powers(_FACTOR, len(data)), out=total[1:])
    return mix((total[width:] - total[:-width]) * _powers(_INVERSE, len(data) - width + 1))


def _stretch_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of each ``data[start:stop]``."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * _powers(_FACTOR, len(data)), out=total[1:])
    return mix((total[stop] - total[start]) * _powers(_INVERSE, len(data))[start])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima within blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1: n])


def seed_places(data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Per stretch of windows with the same seed at the same place: seed, first and last window, and the place.

    Where a window holds its seed more than once, the first place counts.
    """
    width = window - SEED + 1
    hashes = _hashes(data, SEED)
    least = _sliding_least(hashes, width)
    # A stretch ends where a smaller seed comes in, or where its own is the first thing in the window.
    ends = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1])
    low = np.flatnonzero(np.concatenate([[True], ends]))
    high = np.append(low[1:], len(least)) - 1
    at = np.empty_like(low)
    for i in range(0, len(low), 10_000):
        part = slice(i, i + 10_000)
        at[part] = low[part] + hashes[low[part, None] + np.arange(width)].argmin(axis=1)
    return least[low], low, high, at


def _find_seeds(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            out = []
            for key, i, j in zip(batch.column(0).to_numpy(), bounds, bounds[1:]):
                if j - i >= window:
                    seed, low, high, at = seed_places(data[i:j], window)
                    whole = _stretch_hashes(data[i:j], low, high + window).view(np.int64)
                    out.append((np.full(len(low), key), seed.view(np.int64), low, high, at, whole))
            if out:
                columns = [np.concatenate(c) for c in zip(*out)]
                kinds = [pa.int64()] * 2 + [pa.int32()] * 3 + [pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["key", "seed", "low", "high", "at", "whole"])
    return run


def front_coded(suffixes: list[bytes]) -> list[tuple[int, bytes]]:
    """Sorted strings, each as the length it shares with the one before and the rest."""
    out, before = [], b""
    for suffix in suffixes:
        shared = len(os.path.commonprefix([before, suffix]))
        out.append((shared, suffix[shared:]))
        before = suffix
    return out


def _sorted_runs(window: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 24
        for batch in batches:
            found = []
            for key, text, places in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "places"))):
                data = text.encode()
                for p in places:
                    found.append((data[p["at"]: p["high"] + window], data[p["low"]: p["at"]], key, p["low"], p["seed"] % parts))
            if not found:
                continue
            found.sort(key=lambda x: (x[4], x[0]))
            number += 1
            part = [x[4] for x in found]
            new = [i == 0 or part[i] != part[i - 1] for i in range(len(part))]
            coded = []
            for i in [i for i, first in enumerate(new) if first]:
                j = next((k for k in range(i + 1, len(new)) if new[k]), len(new))
                coded += front_coded([x[0] for x in found[i:j]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array([number] * len(found), pa.int64()),
                 pa.array(range(len(found)), pa.int32()), pa.array([c[0] for c in coded], pa.int32()),
                 pa.array([c[1] for c in coded], pa.binary()), pa.array([x[1] for x in found], pa.binary()),
                 pa.array([x[2] for x in found], pa.int64()), pa.array([x[3] for x in found], pa.int32())],
                names=["part", "run", "place", "shared", "rest", "left", "key", "low"])
    return run


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded sorted runs: shared length with the string before, run, and string.

    A loser tree: each inner node keeps the loser of its match and how much it
    shares with the winner.  Of two strings the one that shares more with the
    last output is smaller; only if both share the same are bytes compared,
    and only those after the shared ones.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    at, text, shared = [0] * size, [b""] * size, [0] * size
    done = [True] * size

    def advance(r: int) -> None:
        if r >= len(runs) or at[r] >= len(runs[r]):
            done[r] = True
            return
        keep, rest = runs[r][at[r]]
        text[r], shared[r], done[r] = text[r][:keep] + rest, keep, False
        at[r] += 1

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; afterwards the loser knows what it shares with the winner."""
        if done[a] or done[b]:
            return (b, a) if done[a] else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y, k = text[a], text[b], shared[a]
        most = min(len(x), len(y))
        while k < most and x[k: k + 16] == y[k: k + 16]:
            k += 16
        k = min(k, most)
        while k < most and x[k] == y[k]:
            k += 1
        won, lost = (a, b) if k == len(x) or (k < len(y) and x[k] < y[k]) else (b, a)
        shared[lost] = k
        return won, lost

    losers, winners = [0] * size, [0] * size + list(range(size))
    for r in range(size):
        advance(r)
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while not done[best]:
        yield shared[best], best, text[best]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = match(best, losers[node])
            node //= 2


def repeated_reach(shared: list[int], sizes: list[int], left: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """How far before its suffix the last and the first repeated window of each suffix start.

    The suffixes are sorted; ``shared`` is what each has in common with the one
    before, ``sizes`` their lengths and ``left`` the bytes before them.  Where
    no window is repeated, the second number is -1.
    """
    n, shared, sizes = len(left), np.array(shared), np.array(sizes)
    before = np.array([len(x) for x in left])
    back = [x[::-1] for x in left]
    order = sorted(range(n), key=back.__getitem__)
    same = np.array([k for k, _ in front_coded([back[i] for i in order])])
    last, first, left_group = np.full(n, window), np.full(n, -1), np.empty(n, np.int64)
    for j in range(window - SEED + 1):
        able = np.flatnonzero((before >= j) & (sizes >= window - j))
        # In sorted order, strings with the same start are neighbours.
        left_group[order] = np.cumsum(same < j)
        both = np.cumsum(shared < window - j) * (n + 1) + left_group
        _, which, count = np.unique(both[able], return_inverse=True, return_counts=True)
        hit = able[count[which] > 1]
        last[hit] = np.minimum(last[hit], j)
        first[hit] = j
    return last, first


def _repeated_windows(window: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("run", "ascending"), ("place", "ascending")])
        rows = {c: table[c].to_pylist() for c in ("run", "shared", "rest", "left")}
        cuts = [i for i in range(len(table)) if i == 0 or rows["run"][i] != rows["run"][i - 1]]
        runs = [list(zip(rows["shared"][i:j], rows["rest"][i:j])) for i, j in zip(cuts, cuts[1:] + [len(table)])]
        taken, order, shared, sizes = list(cuts), [], [], []
        for k, r, suffix in merge_runs(runs):
            order.append(taken[r])
            shared.append(k)
            sizes.append(len(suffix))
            taken[r] += 1
        left = [rows["left"][i] for i in order]
        last, first = repeated_reach(shared, sizes, left, window)
        hit, order = first >= 0, np.array(order)
        seed = table["low"].to_numpy()[order] + np.array([len(x) for x in left])
        # Windows around one seed overlap, so that they make up one span.
        return pa.table({"key": pa.array(table["key"].to_numpy()[order][hit], pa.int64()),
                         "start": pa.array((seed - first)[hit], pa.int32()),
                         "stop": pa.array((seed - last)[hit] + window, pa.int32())})
    return run


def _window_hashes(window: int):
    """Every window of the listed stretches: text, seed, start and hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, places in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "places"))):
                data = np.frombuffer(text.encode(), np.uint8)
                starts = np.concatenate([np.arange(p["low"], p["high"] + 1) for p in places])
                seeds = np.repeat([p["seed"] for p in places], [p["high"] - p["low"] + 1 for p in places])
                hashes = _hashes(data, window)[starts].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), key), pa.int64()), pa.array(seeds, pa.int64()),
                     pa.array(starts, pa.int32()), pa.array(hashes, pa.int64())], names=["key", "seed", "start", "hash"])
    return run


def _few(rows: DataFrame) -> DataFrame:
    """``rows``, written and marked for a broadcast if there are not too many."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_SEEDS else rows


def _joined(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, with those that overlap or touch made into one."""
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > stop[:-1]])) if len(start) else order
    return start[new], stop[np.append(new[1:], len(stop)) - 1] if len(stop) else stop


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        spans = batch.column("spans")
        places = spans.offsets.to_numpy()
        starts, stops = (spans.values.field(c).to_numpy(zero_copy_only=False) for c in ("start", "stop"))
        removed, count, digests = [], [], []
        for i, text_start in enumerate(bounds[:-1]):
            start, stop = _joined(starts[places[i]: places[i + 1]], stops[places[i]: places[i + 1]])
            kept = hashlib.sha256()
            for a, b in zip([0, *stop], [*start, bounds[i + 1] - text_start]):
                kept.update(data[text_start + a: text_start + b])
            removed.append(int((stop - start).sum()))
            count.append(len(start))
            digests.append(kept.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64()),
             pa.array(count, pa.int64()), pa.array(digests, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Every byte is removed that lies in a string of ``window`` bytes which also
    starts elsewhere, in the same or another text of ``docs`` (``doc_id``,
    ``text``), as they were before.  ``n_spans`` counts removed stretches, and
    ``kept_sha256`` is of all other bytes.  A null text is empty.  Rows that
    repeat an id, or have none, count as texts of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", whole_text(F.col("text")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    places = materialize(texts.select("key", "text").mapInArrow(_find_seeds(window), _PLACES))
    seeds = _few(places.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed"))
    repeated = materialize(places.join(seeds, "seed", "left_semi").withColumn("size", F.col("high") - F.col("low")))
    release(places)

    # Equal stretches are repeated as a whole; one of each kind goes on.
    same = ["seed", "whole", "size"]
    kinds = materialize(repeated.groupBy(*same).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "low", "high", "at")).alias("one")))
    copies = _few(kinds.where("n > 1").select(*same))
    found = repeated.join(copies, same, "left_semi").select(
        "key", F.col("low").alias("start"), (F.col("high") + window).alias("stop"))
    unlike = _few(kinds.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                  .select("seed", (F.col("n") > MAX_SURROUNDINGS).alias("crowded")))
    compared = materialize(kinds.select("seed", "one").join(unlike, "seed").select("seed", "crowded", "one.*"))

    sorted_out = compared.where("NOT crowded")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sorted_out.count() // GROUP_SUFFIXES))
    by_text = sorted_out.groupBy("key").agg(F.collect_list(F.struct("seed", "low", "high", "at")).alias("places"))
    found = found.unionByName(
        texts.select("key", "text").join(by_text, "key").mapInArrow(_sorted_runs(window, parts),
                             "part int, run long, place int, shared int, rest binary, left binary, key long, low int")
        .groupBy("part").applyInArrow(_repeated_windows(window), "key long, start int, stop int"))
    if not compared.where("crowded").isEmpty():
        by_text = (compared.where("crowded").groupBy("key")
                   .agg(F.collect_list(F.struct("seed", "low", "high")).alias("places")))
        windows = materialize(texts.select("key", "text").join(by_text, "key").mapInArrow(
            _window_hashes(window), "key long, seed long, start int, hash long"))
        again = _few(windows.groupBy("seed", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed", "hash"))
        found = found.unionByName(windows.join(again, ["seed", "hash"], "left_semi").select(
            "key", "start", (F.col("start") + window).alias("stop")))
    spans = materialize(found.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    release(repeated, kinds, compared)
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
