"""Pack tokenised documents into sequences of fixed length by best fit in a tree.

Every task tokenises its documents, cuts those that are too long and packs the
pieces by best fit.  Sequences that are nearly full are finished.  The others
go on as items, with all they hold, and meet those of other tasks in fewer and
fewer tasks, where they are packed again as wholes.  A task never gets more
items than it can hold, so many items stay spread over several tasks, and meet
others at each level until that saves next to nothing.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import materialize, ship_package

FAN_IN = 8
LONG_SPACE = 250_000
OPEN_ITEMS = 50_000  # that a task packs at once
WORTH_A_LEVEL = 0.98  # another one follows if it leaves fewer of the open sequences than this
_ITEM = ("sequence_id long, length long, full boolean, "
         "pieces array<struct<doc_id:long, piece:int, start:long, length:long, ids_crc32:long, offset:long>>")
_PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("offset", pa.int64())])

# How a byte-level BPE file splits a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> Callable[[str], list[int]]:
    """The encoder of a byte-level BPE ``tokenizer.json``; special tokens count as ordinary text.

    The file's vocabulary runs in tiktoken, which gives the same ids as the
    tokenizers library several times faster.  It fails at about a million
    white-space characters in a row, so tokenizers encodes texts with very
    long runs of them.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    steady = Tokenizer.from_file(path)
    steady.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        # A run of twice the length fills one of these stretches wholly.
        if any(text[i: i + LONG_SPACE].isspace() for i in range(0, len(text), LONG_SPACE)):
            return steady.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)
    return encode


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item; longest items first, each into the fullest bin that has room."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin with r free places exists
    count = 0
    for i in order.tolist():
        need = int(lengths[i])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i] = chosen
        by_room[room - need].append(chosen)
        rooms |= 1 << (room - need)
    return bins


def _joined(items: list[list[dict]]) -> list[dict]:
    """The pieces of one sequence, end to end."""
    offset, out = 0, []
    for piece in (p for item in items for p in item):
        out.append(piece | {"offset": offset})
        offset += piece["length"]
    return out


def _packed(pieces: list[list[dict]], lengths: np.ndarray, capacity: int, slack: int,
            number: int) -> Iterator[pa.RecordBatch]:
    """Items in their bins.  Bins with ``slack`` room at most are full."""
    bins = best_fit(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    cuts = np.flatnonzero(np.diff(bins[order], prepend=-1, append=-1))
    used = np.add.reduceat(lengths[order], cuts[:-1]) if len(order) else np.zeros(0, np.int64)
    full = used >= capacity - slack
    for first in range(0, len(used), 5000):
        some = range(first, min(first + 5000, len(used)))
        held = [_joined([pieces[i] for i in order[cuts[b]: cuts[b + 1]]]) for b in some]
        yield pa.RecordBatch.from_arrays(
            [pa.array([number + b for b in some], pa.int64()), pa.array(used[first: first + 5000], pa.int64()),
             pa.array(full[first: first + 5000]), pa.array(held, pa.list_(_PIECE))],
            names=["sequence_id", "length", "full", "pieces"])


def _first_numbers(level: int) -> int:
    """Sequence numbers of a task: no two tasks of any level share one."""
    from pyspark import TaskContext

    return (level << 52) | (TaskContext.get().partitionId() << 32)


def _tokenise_and_pack(path: str, capacity: int, end_id: int, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(path)
        pieces, lengths = [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(text.as_py() or "") + [end_id], dtype="<u4")
                start, piece = 0, 0
                while start < len(ids):  # the first piece is the short one
                    stop = min(len(ids), start + ((len(ids) - 1) % capacity + 1 if not start else capacity))
                    pieces.append([{"doc_id": doc_id, "piece": piece, "start": start, "length": stop - start,
                                    "ids_crc32": zlib.crc32(ids[start:stop].tobytes())}])
                    lengths.append(stop - start)
                    start, piece = stop, piece + 1
        yield from _packed(pieces, np.array(lengths, np.int64), capacity, slack, _first_numbers(0))
    return run


def _pack_again(level: int, capacity: int, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, lengths = [], []
        for batch in batches:
            pieces += batch.column("pieces").to_pylist()
            lengths += batch.column("length").to_pylist()
        yield from _packed(pieces, np.array(lengths, np.int64), capacity, slack, _first_numbers(level))
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   slack: int = 8) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``offset``, ``sequence_id``.

    Each document of ``docs`` (``doc_id``, ``text``; null text is empty) is
    its token ids and ``end_id``.  Documents of at most ``capacity`` tokens
    stay whole; longer ones are cut so that only their first piece is
    shorter.  ``ids_crc32`` is over the piece's ids as little-endian unsigned
    32-bit numbers.  Pieces fill a sequence from offset 0 without gaps.
    Repeated rows and rows without id are packed like all others.
    """
    ship_package(docs.sparkSession)
    items = materialize(docs.select("doc_id", "text").mapInArrow(
        _tokenise_and_pack(tokenizer, capacity, end_id, slack), _ITEM))
    done = items.where("full")
    tasks, level = items.select(F.shiftright("sequence_id", 32)).distinct().count(), 0
    n_open = items.where("NOT full").count()
    while n_open:
        fewest, level = -(-n_open // OPEN_ITEMS), level + 1
        tasks = max(-(-tasks // FAN_IN), fewest)
        # In a fixed order, so that a task that runs again packs alike.
        rest = (items.where("NOT full").repartition(tasks, F.xxhash64("sequence_id"))
                .sortWithinPartitions(F.desc("length"), "sequence_id"))
        items = materialize(rest.mapInArrow(_pack_again(level, capacity, slack), _ITEM))
        done = done.unionByName(items.where("full"))
        before, n_open = n_open, items.where("NOT full").count()
        if tasks == 1 or (tasks == fewest and n_open > WORTH_A_LEVEL * before):
            break
    done = done.unionByName(items.where("NOT full"))
    return done.select("sequence_id", F.explode("pieces").alias("p")).select("p.*", "sequence_id")
