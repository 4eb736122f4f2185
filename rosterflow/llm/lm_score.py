"""Score texts with a bigram model smoothed by deleted interpolation.

A word's probability after a context mixes its share among the words that
follow the context, its share of all words, and an equal share for every
word.  The mixture depends on how frequent the context is, and is fitted by
expectation-maximisation on documents that the counts leave out.

Counts are not joined word by word.  Each task turns its documents into
blocks of word numbers with a sorted list of the hashes it needs counts for.
The lists are cut by hash range, summed over all blocks range by range, and
the totals go back to the blocks in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import hashed_words, mix
from rosterflow.session import materialize, ship_package

BLOCK_TOKENS = 2_000_000
FOLDS = 10
TUNE_FOLD = 1
END = np.uint64(0x5851F42D4C957F2D)
PAIR_SHIFT = 16  # word pairs are told apart by 48 bits of their hash
LEVELS = 40  # context frequency classes: powers of two
STEPS = 4  # grid steps per power of two for held-out probabilities
GRID = 64 * STEPS

SLICE_TOKENS = 1 << 18  # tokens that are looked at together, in whole texts

_ROW = "block long, kind int, part int, tune boolean, a binary, b binary, c binary"
WORDS, PAIRS, TEXTS, SUMS = range(4)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 up in as few bytes as the largest needs, compressed."""
    kind = np.min_scalar_type(int(values.max())) if len(values) else np.dtype(np.uint8)
    data = values.astype(kind).tobytes()
    return bytes([kind.itemsize]) + len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[1:9], "little")
    raw = pa.decompress(data[9:], decompressed_size=size, codec="zstd", asbytes=True) if size else b""
    return np.frombuffer(raw, dtype=f"u{data[0]}")


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the 32-bit place of each value among them."""
    order = np.argsort(values)
    values = values[order]
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    at = np.empty(len(values), dtype=np.int32)
    at[order] = np.cumsum(fresh, dtype=np.int32) - np.int32(1)
    return values[fresh], at


def _contexts(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The word before each token; a text's first word follows the end of a text."""
    return np.concatenate([[np.searchsorted(words, END)], tokens[:-1]]).astype(np.int32)


def _pairs(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pair hashes, and each token's pair in this order."""
    pairs, at = _ranked(_contexts(words, tokens).astype(np.int64) * len(words) + tokens)
    keys = mix(words[pairs // len(words)] * np.uint64(0x9FB21C651E98DF25) + words[pairs % len(words)])
    del pairs
    keys &= ~np.uint64((1 << PAIR_SHIFT) - 1)
    order = np.argsort(keys, kind="stable")
    rank = np.empty(len(order), dtype=np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return keys[order], rank[at]


def _requests(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, tune: bool, parts: int) -> list[tuple]:
    lows = np.array([(p << 64) // parts for p in range(parts)], dtype=np.uint64)
    cuts = [*np.searchsorted(keys, lows), len(keys)]
    shift = np.uint64(PAIR_SHIFT if kind == PAIRS else 0)
    return [(block, kind, p, tune, pack(np.diff(keys[i:j] >> shift, prepend=np.uint64(0))), pack(counts[i:j]), None)
            for p, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["block", "kind", "part", "tune", "a", "b", "c"])


def _blocks(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        waiting: dict[bool, list] = {True: [], False: []}

        def block(tune: bool) -> pa.RecordBatch:
            nonlocal number
            hashes = np.concatenate([*(w.pop() for w in waiting[tune]), np.array([END])])
            ids, folds, lengths = (np.concatenate(x) for x in zip(*waiting[tune]))
            waiting[tune], number = [], number + 1
            words, tokens = _ranked(hashes)
            tokens = tokens[:-1]
            del hashes
            pa.default_memory_pool().release_unused()
            learnt = np.repeat(folds != 0, lengths)
            pairs, at = _pairs(words, tokens)
            count = lambda x, n: np.bincount(x[learnt], minlength=n)
            info = np.concatenate([lengths, folds])
            return _batch([
                (number, TEXTS, 0, tune, pack(np.diff(words, prepend=np.uint64(0))), pack(tokens), ids.tobytes() + pack(info) + len(ids).to_bytes(8, "little")),
                *_requests(number, WORDS, words, count(tokens, len(words)), tune, parts),
                *_requests(number, PAIRS, pairs, count(at, len(pairs)), tune, parts)])

        for batch in batches:
            ids, folds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, hashes, bounds in hashed_words(batch.column(2)):
                lengths = np.diff(bounds) + 1
                hashes = np.insert(hashes, bounds[1:], END)
                own = slice(first, first + len(lengths))
                for tune in (True, False):
                    chosen = (folds[own] == TUNE_FOLD) == tune
                    if chosen.any():
                        waiting[tune].append([ids[own][chosen], folds[own][chosen], lengths[chosen],
                                              hashes[np.repeat(chosen, lengths)]])
                        if sum(len(x[3]) for x in waiting[tune]) >= BLOCK_TOKENS:
                            yield block(tune)
        for tune in (True, False):
            if waiting[tune]:
                yield block(tune)
    return run


def _sum_part(table: pa.Table) -> pa.Table:
    """Add up the counts of one hash range and answer every block in the order it asked."""
    rows = table.to_pylist()
    keys = [np.cumsum(unpack(r["a"]), dtype=np.uint64) for r in rows]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = {True: np.zeros(len(distinct), np.int64), False: np.zeros(len(distinct), np.int64)}
    ends = np.cumsum([0, *map(len, keys)])
    for r, i, j in zip(rows, ends, ends[1:]):
        totals[r["tune"]][at[i:j]] += unpack(r["b"])
    out = [(r["block"], r["kind"], r["part"], r["tune"], pack(totals[False][at[i:j]]), pack(totals[True][at[i:j]]), None)
           for r, i, j in zip(rows, ends, ends[1:])]
    if rows[0]["kind"] == WORDS:
        sums = [totals[False].sum(), totals[True].sum(), (totals[False] > 0).sum(),
                (totals[False] + totals[True] > 0).sum()]
        out.append((0, SUMS, rows[0]["part"], False, np.array(sums, np.int64).tobytes(), None, None))
    return pa.Table.from_batches([_batch(out)])


def _counts(table: pa.Table) -> Iterator[tuple]:
    """A block's documents and, per token, the counts of its word, its context and the pair: learnt and tuned.

    Given in slices of whole texts, so that only counts and places are held for all tokens at once.
    """
    requests = {}
    for kind, part, a, b, c in zip(*(table.column(x) for x in ("kind", "part", "a", "b", "c"))):
        if kind.as_py() == TEXTS:
            words, tokens = np.cumsum(unpack(a.as_py()), dtype=np.uint64), unpack(b.as_py()).astype(np.int32)
            info = c.as_py()
        else:
            requests[kind.as_py(), part.as_py()] = unpack(a.as_py()), unpack(b.as_py())
    n = int.from_bytes(info[-8:], "little")
    ids, info = np.frombuffer(info[: 8 * n], np.int64), unpack(info[8 * n: -8]).astype(np.int64)
    lengths, folds = info[:n], info[n:]
    _, at = _pairs(words, tokens)
    before = _contexts(words, tokens)
    found = {(kind, x): np.concatenate([v[x] for (k, _), v in sorted(requests.items()) if k == kind])
             for kind in (WORDS, PAIRS) for x in (0, 1)}
    del requests
    pa.default_memory_pool().release_unused()
    ends = np.cumsum(lengths)
    first = 0
    while first < n:
        low = ends[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(ends, low + SLICE_TOKENS, side="right")))
        own, texts = slice(low, ends[last - 1]), slice(first, last)
        yield (ids[texts], lengths[texts], folds[texts],
               *[tuple(v.astype(np.int64) for v in (found[WORDS, x][tokens[own]], found[WORDS, x][before[own]],
                                                    found[PAIRS, x][at[own]])) for x in (0, 1)])
        first = last


def _levels(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the binary logarithm of its count."""
    return np.minimum(np.frexp(context.astype(float))[1], LEVELS - 1)


def _held_out_grid(total: int):
    """How often each combination of context level and probabilities occurs in the documents left out."""
    def cell(share: np.ndarray) -> np.ndarray:  # 0: never seen
        with np.errstate(divide="ignore"):
            return np.where(share > 0, np.clip(GRID - np.rint(-STEPS * np.log2(share)), 1, GRID), 0).astype(np.int64)

    def run(table: pa.Table) -> pa.Table:
        found = []
        for *_, (word, context, pair), _ in _counts(table):
            cells = (_levels(context) * (GRID + 1) + cell(pair / np.maximum(context, 1))) * (GRID + 1)
            found.append(np.unique(cells + cell(word / max(total, 1)), return_counts=True))
        cells, n = (np.concatenate(x) for x in zip(*found))
        return pa.table({"cell": cells, "n": n.astype(np.int64)})
    return run


def fit_mixture(cells: np.ndarray, n: np.ndarray, floor: float, rounds: int = 100) -> np.ndarray:
    """Per context level the weights of pair, word and equal shares, by expectation-maximisation."""
    share = lambda c: np.where(c > 0, 2.0 ** ((c - GRID) / STEPS), 0)
    level = cells // (GRID + 1) ** 2
    parts = np.stack([share(cells // (GRID + 1) % (GRID + 1)), share(cells % (GRID + 1)),
                      np.full(len(cells), floor)], axis=1)
    weights = np.full((LEVELS, 3), 1 / 3)
    for _ in range(rounds):
        owed = parts * weights[level]
        owed *= (n / owed.sum(axis=1))[:, None]
        fresh = np.full((LEVELS, 3), 1e-3)  # keeps every weight above zero
        np.add.at(fresh, level, owed)
        weights = fresh / fresh.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def _score(weights: np.ndarray, total: int, distinct: int):
    def score(ids, lengths, folds, learnt, tuned) -> pa.Table:
        word, context, pair = (x + y for x, y in zip(learnt, tuned))
        w = weights[_levels(context)]
        p = (w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(total, 1) + w[:, 2] / (distinct + 1))
        base = np.log10((word + 0.1) / (total + 0.1 * (distinct + 1)))
        starts = np.cumsum(lengths) - lengths
        per_text = lambda x: np.add.reduceat(x, starts)
        return pa.table({
            "doc_id": ids, "held_out": folds == 0, "n_tokens": lengths, "n_known": per_text((word > 0).astype(np.int64)),
            "train_tokens": np.full(len(ids), total), "base_score": per_text(base), "score": per_text(np.log10(p))})

    return lambda table: pa.concat_tables(score(*part) for part in _counts(table))


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with its log10 probability.

    Tokens are the words, A-Z in lower case, and an end after each text; a
    null text is an empty one.  Documents whose crc32 of the id is 0 modulo 10
    are ``held_out``: the model learns from all others.  ``base_score`` is the
    probability by word counts with 0.1 added, ``score`` that of the model;
    ``n_known`` counts tokens that occur in the training texts, of which there
    are ``train_tokens``.  Documents without id count as id 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc_id = F.coalesce("doc_id", F.lit(0)).cast("long")
    fold = (F.crc32(doc_id.cast("string").cast("binary")) % FOLDS).cast("long")
    blocks = materialize(docs.select(doc_id.alias("doc_id"), fold.alias("fold"), "text").mapInArrow(_blocks(parts), _ROW))
    answers = materialize(blocks.where(F.col("kind") != TEXTS).groupBy("kind", "part").applyInArrow(_sum_part, _ROW))

    sums = [np.frombuffer(r["a"], np.int64) for r in answers.where(F.col("kind") == SUMS).select("a").toLocalIterator()]
    learnt, tuned, known, distinct = (int(x) for x in np.sum([np.zeros(4, np.int64), *sums], axis=0))
    full = blocks.where(F.col("kind") == TEXTS).unionByName(answers.where(F.col("kind") != SUMS))
    grid = (full.where("tune").groupBy("block").applyInArrow(_held_out_grid(learnt), "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())  # no more rows than the grid has cells
    weights = fit_mixture(grid["cell"].to_numpy(np.int64), grid["n"].to_numpy(np.int64), 1 / (known + 1))
    return full.groupBy("block").applyInArrow(
        _score(weights, learnt + tuned, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
