"""Spelling variants: words of a corpus that differ by one letter, and the usual form of each.

Letters fall into a few groups.  A word's vector is its length and how many of
its letters each group has.  Inserting a letter adds one to one count;
replacing one adds one to a count and takes one from another, or leaves all as
they are.  Vectors form a trie, one count per level, and a search walks down
it with at most one count too many and one too few.  Only words at the leaves
it reaches are compared letter by letter.

The upper levels deal the trie out to tasks: each word looks in the few
subtries that one change can lead to.  Every pair is found once, from the
shorter word or from the one whose first differing count is smaller.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import lower_ascii, mix, whole_text
from rosterflow.session import materialize, release, ship_package

# Letters by group, frequent ones apart; all others are dealt out by code point.
LETTERS = ["eh", "ad", "nv", "ik", "rb", "tj", "sz", "o", "l", "u", "c", "m", "pq", "gx", "fy", "w"]
ROUTED = 3  # counts that choose the task, besides the length
TASK_ROWS = 400_000
_BLOCK = 1 << 21

_GROUP = (np.arange(1 << 16) % len(LETTERS)).astype(np.uint8)
for _i, _letters in enumerate(LETTERS):
    _GROUP[[ord(c) for c in _letters]] = _i

# What a word may look for: one letter longer or not, a count with one more, a count with one less.
_BELOW = -1  # the change lies below the routed levels
ROUTES = [(1, _BELOW, _BELOW), *[(1, i, _BELOW) for i in range(ROUTED)],
          (0, _BELOW, _BELOW), *[(0, i, _BELOW) for i in range(ROUTED)],
          *[(0, i, j) for i in range(ROUTED) for j in range(i + 1, ROUTED)]]
STORED = len(ROUTES)  # the word's own place in the trie


def corpus_words(docs: DataFrame, typo: Column | None = None, shortest: int = 5, least: int = 3) -> DataFrame:
    """Every ``word`` of at least ``shortest`` letters and its ``n`` (``least`` or more) occurrences in whole texts.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case.
    ``typo``, if given, is applied to each occurrence; it may use the columns
    ``doc_id`` and ``word``.
    """
    runs = docs.select("doc_id", F.explode(F.split(lower_ascii(whole_text(F.col("text"))), "[^a-zÀ-ÿ]+"))
                       .alias("word")).where("word != ''")
    if typo is not None:
        runs = runs.select(typo.alias("word"))
    return (runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least))


def dropped_letter(every: int = 97) -> Column:
    """The word, without one letter in about one of ``every`` occurrences, chosen by document id and word."""
    h = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("word")).cast("binary"))
    at = (h % F.length("word")).cast("int")
    shorter = F.concat(F.substring(F.col("word"), F.lit(1), at), F.substring(F.col("word"), at + 2, F.length("word")))
    return F.when(h % every == 0, shorter).otherwise(F.col("word"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words end to end, and where each word starts and the last ends."""
    text = "".join(words.to_pylist())
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), np.concatenate([[0], np.cumsum(lengths)])


def _count_vectors(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row per word: its length, then its letters in each group."""
    n, width = len(starts) - 1, len(LETTERS)
    cell = np.repeat(np.arange(n) * width, np.diff(starts)) + _GROUP[letters & 0xFFFF]
    counts = np.bincount(cell, minlength=n * width).reshape(n, width)
    return np.column_stack([np.diff(starts), counts])


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word once as an entry of the trie and once for each subtrie in which it looks for near words."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _count_vectors(*_letters(batch.column(0)))[:, : ROUTED + 1]
        for route, (longer, more, less) in enumerate([*ROUTES, (0, _BELOW, _BELOW)]):
            target = vectors.copy()
            target[:, 0] += longer
            if more != _BELOW:
                target[:, 1 + more] += 1
            if less != _BELOW:
                target[:, 1 + less] -= 1
            place = np.zeros(len(target), np.uint64)
            for column in target.T:
                place = mix(place + column.astype(np.uint64) + np.uint64(1))
            real = (target >= 0).all(axis=1)
            out = batch.filter(pa.array(real))
            yield pa.RecordBatch.from_arrays(
                [pa.array(place[real].view(np.int64)), pa.array(np.full(out.num_rows, route, np.int8)), *out.columns],
                names=["place", "route", "word", "n"])


class Trie:
    """Distinct count vectors, one count per level; a node is a number, a leaf a range of words."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        vectors = vectors[self.order]
        node = np.zeros(len(vectors), np.int64)
        self.levels = []
        for column in vectors.T:
            key = node << 32 | column
            fresh = np.concatenate([[True], key[1:] != key[:-1]])
            self.levels.append(key[fresh])
            node = np.cumsum(fresh) - 1
        self.ends = np.append(np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]])), len(node))

    def step(self, level: int, node: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes have a child with this count, and the children."""
        keys = self.levels[level]
        wanted = node << 32 | count
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = (keys[at] == wanted) & (count >= 0)
        return found, at[found]

    def search(self, vectors: np.ndarray, routes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``vectors`` and a leaf within its route's budget."""
        longer, more, less = np.array([*ROUTES]).T
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for level in range(ROUTED + 1):  # these changes are given by the route
            count = vectors[row, level] + (longer[routes[row]] if level == 0 else 0)
            if level:
                count = count + (more[routes[row]] == level - 1) - (less[routes[row]] == level - 1)
            found, node = self.step(level, node, count)
            row = row[found]
        surplus = more[routes[row]] == _BELOW
        deficit = (longer[routes[row]] == 0) & (less[routes[row]] == _BELOW)
        for level in range(ROUTED + 1, len(self.levels)):
            count, parts = vectors[row, level], []
            for allowed, change in ((True, 0), (surplus, 1), (deficit & ~surplus, -1)):
                chosen = np.flatnonzero(allowed & np.ones(len(row), bool))
                found, child = self.step(level, node[chosen], count[chosen] + change)
                chosen = chosen[found]
                parts.append((row[chosen], child, surplus[chosen] & (change != 1), deficit[chosen] & (change != -1)))
            row, node, surplus, deficit = (np.concatenate(x) for x in zip(*parts))
        return row, node


def _near(a: np.ndarray, b: np.ndarray, same_counts: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one change: a letter more in ``b``, or another letter.

    Two words with the same counts both find each other; only the smaller one's pair counts.
    """
    if a.shape[1] == b.shape[1]:
        other = a != b
        at, rows = other.argmax(axis=1), np.arange(len(a))
        return (other.sum(axis=1) == 1) & (~same_counts | (a[rows, at] < b[rows, at]))
    same_start = np.cumprod(a == b[:, :-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    same_end = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return same_start + same_end >= a.shape[1]


def near_pairs(words: pa.Array, routes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of near words: one that looks, and one that is stored."""
    letters, starts = _letters(words)
    vectors = _count_vectors(letters, starts)
    stored, asking = np.flatnonzero(routes == STORED), np.flatnonzero(routes != STORED)
    if not len(stored) or not len(asking):
        return
    trie = Trie(vectors[stored])
    stored = stored[trie.order]
    for at in range(0, len(asking), 1 << 16):
        block = asking[at: at + (1 << 16)]
        row, leaf = trie.search(vectors[block], routes[block])
        sizes = trie.ends[leaf + 1] - trie.ends[leaf]
        ends = np.cumsum(sizes)
        first = 0
        while first < len(row):  # a bounded number of comparisons at a time
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _BLOCK // 8)))
            size = sizes[first:last]
            a = np.repeat(block[row[first:last]], size)
            b = stored[np.repeat(trie.ends[leaf[first:last]] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            length, longer = vectors[a, 0], vectors[b, 0] - vectors[a, 0]
            for n, more in np.unique(np.column_stack([length, longer]), axis=0):
                own = np.flatnonzero((length == n) & (longer == more))
                step = max(1, _BLOCK // int(n))
                for i in range(0, len(own), step):
                    x, y = a[own[i: i + step]], b[own[i: i + step]]
                    good = _near(letters[starts[x][:, None] + np.arange(n)], letters[starts[y][:, None] + np.arange(n + more)],
                                 (vectors[x] == vectors[y]).all(axis=1))
                    yield x[good], y[good]
            first = last


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    words, n = table.column("word").chunk(0), table.column("n").chunk(0)
    for a, b in near_pairs(words, table.column("route").to_numpy()):
        x, y = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
        yield pa.RecordBatch.from_arrays([words.take(x), words.take(y), n.take(y)], names=["word", "near", "near_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last; each round doubles the steps taken.

    A form is at least twice as frequent as its word, so chains are short and never close.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(roots.join(further, "root", "left")
                            .select("word", F.coalesce("further", "root").alias("root"),
                                    F.col("further").isNotNull().alias("moved")))
        release(roots)
        roots = moved.select("word", "root")
        roots.staged_path = moved.staged_path
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """One row per ``word`` of ``words`` (distinct ``word``, ``n``) with the usual form of its spelling.

    Two words are near if one inserted, deleted or replaced code point makes
    one the other; ``n_near`` counts a word's near words.  ``form`` is the near
    word with the largest ``n`` (``form_n``; of equals the first in code-point
    order) if that is at least twice the word's own, else null.  ``root`` is
    where forms lead to in the end, the word itself if it has none.
    """
    ship_package(words.sparkSession)
    words = materialize(words.select("word", "n"))
    tasks = words.count() * (len(ROUTES) + 1) // TASK_ROWS + 1
    near = (words.mapInArrow(_deal, "place long, route byte, word string, n long").repartition(tasks, "place")
            .mapInArrow(_search, "word string, near string, near_n long"))
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    has_form = -F.col("best.less") >= 2 * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(has_form, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
