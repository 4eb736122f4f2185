"""The main text of web pages by a linear-chain conditional random field.

A page is a row of text blocks in page order.  What stands above a block (tags
and the words of their class and id) and how it reads (length, links, final
punctuation) speak for or against main text; neighbours tend to agree.  The
weights are learnt from labelled pages and the best labels found by Viterbi.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import ship_package

# Elements within a line of text, elements without content, and elements whose content is no text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = set("script style noscript template iframe svg math object canvas head title select textarea".split())
RAW = set("script style iframe textarea".split())  # without an end tag they take the rest of the page
LABEL = "data-main-text"

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\s|/)[^<>]*)?>|<[!?][^<>]*>", re.S)
_NESTED = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(RAW)})(?:[\s/][^<>]*)?>.*?(?:</\1\s*>|\Z)"
                     rf"|<(/?)({'|'.join(UNREAD - RAW)})((?:\s|/)[^<>]*)?>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    marks: set[str]
    main: bool


@dataclass
class _Open:
    tag: str
    marks: set[str]
    main: bool


@dataclass
class Labeller:
    """Weights of block features and of neighbouring labels (not main, main)."""

    weights: dict[str, float] = field(default_factory=dict)
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))


def _element_ends(page: str) -> dict[int, int]:
    """Where elements without text end, by the end of their start tag.

    Those left open, or closed in their own tag, are not listed.
    """
    ends: dict[int, int] = {}
    left_open: dict[str, list[int]] = {}
    for found in _NESTED.finditer(page):
        tag = (found[3] or "").lower()
        if found[2]:
            if left_open.get(tag):
                ends[left_open[tag].pop()] = found.end()
        elif tag and not (tag in ("svg", "math") and (found[4] or "").endswith("/")):
            left_open.setdefault(tag, []).append(found.end())
    return ends


def page_blocks(page: str) -> list[Block]:
    """The blocks of text of a page, whatever state its markup is in."""
    blocks: list[Block] = []
    above = [_Open("", set(), False)]
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0
    ends = _element_ends(page)

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, above[-1].marks | _text_marks(text, linked), above[-1].main))
        pieces.clear()
        linked = 0

    def read(until: int) -> None:
        nonlocal linked
        pieces.append(page[at:until])
        linked += (until - at) * in_link

    while found := _MARKUP.search(page, at):
        read(found.start())
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not found[1]
        if tag == "br":
            pieces.append(" ")
        elif tag in UNREAD and not found[1]:
            if tag in RAW:
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            else:  # not listed: the page goes on
                at = ends.get(at, at)
        elif tag not in INLINE:
            close_block()
            if found[1]:
                depth = next((i for i in range(len(above) - 1, 0, -1) if above[i].tag == tag), 0)
                del above[depth or len(above):]
            elif tag not in VOID:
                if above[-1].tag == "p" or above[-1].tag == tag == "li":
                    above.pop()
                rest = found[3] or ""
                names = {f".{w.removesuffix('s')}" for n in _NAMES.findall(rest) for w in _WORD.findall("".join(n).lower())}
                above.append(_Open(tag, above[-1].marks | names | {f"<{tag}"}, above[-1].main and f'{LABEL}="0"' not in rest
                                   or f'{LABEL}="1"' in rest))
    read(len(page))
    close_block()
    return blocks


def _text_marks(text: str, linked: int) -> set[str]:
    return {"any", f"length {min(int(math.log2(len(text))), 9)}", f"links {min(4 * linked // len(text), 4)}",
            f"ends {text[-1] in '.!?…\"”»:'}"} | ({"copyright"} if "©" in text else set())


def fit_labeller(pages: list[str], rounds: int = 200, decay: float = 1e-3) -> Labeller:
    """Learn from pages whose main text lies in elements with ``data-main-text="1"`` (parts of it out again with 0)."""
    read = [b for b in map(page_blocks, pages) if b]
    if not read:
        return Labeller()
    names = sorted({m for blocks in read for b in blocks for m in b.marks})
    number = {m: i for i, m in enumerate(names)}
    longest = max(map(len, read))
    spots, marks = zip(*[(p * longest + t, number[m]) for p, blocks in enumerate(read) for t, b in enumerate(blocks)
                         for m in b.marks])
    spots, marks = np.array(spots), np.array(marks)
    there = np.array([[t < len(blocks) for t in range(longest)] for blocks in read])
    truth = np.array([[t < len(blocks) and blocks[t].main for t in range(longest)] for blocks in read], dtype=int)
    both = there[:, 1:]
    seen = np.array([[((truth[:, :-1] == i) & (truth[:, 1:] == j) & both).sum() for j in (0, 1)] for i in (0, 1)])

    values = np.zeros(len(names) + 4)
    slow, fast = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        moves = values[-4:].reshape(2, 2)
        score = np.bincount(spots, weights=values[marks], minlength=there.size).reshape(there.shape)
        own = np.exp(np.clip(np.stack([np.zeros_like(score), score], axis=2), -30, 30))
        change = np.exp(moves)
        ahead, back = np.empty_like(own), np.ones_like(own)
        ahead[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            ahead[:, t] = (ahead[:, t - 1] @ change) * own[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(there[:, t + 1, None], (back[:, t + 1] * own[:, t + 1]) @ change.T, 1)
            back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
        likely = ahead * back
        likely = likely[:, :, 1] / likely.sum(axis=2)
        pair = ahead[:, :-1, :, None] * change * (own * back)[:, 1:, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        missing = ((truth - likely) * there).ravel()
        gradient = np.concatenate([np.bincount(marks, weights=missing[spots], minlength=len(names)),
                                   (seen - pair[both].sum(axis=0)).ravel()]) / len(read) - decay * values
        slow, fast = 0.9 * slow + 0.1 * gradient, 0.99 * fast + 0.01 * gradient**2
        values = values + 0.1 * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-8)
    return Labeller(dict(zip(names, values.tolist())), values[-4:].reshape(2, 2))


def main_blocks(blocks: list[Block], labeller: Labeller) -> list[Block]:
    """The blocks that the most likely labels call main text (Viterbi)."""
    (stay_out, enter), (leave, stay_in) = labeller.moves.tolist()
    out = inside = 0.0
    came: list[tuple[bool, bool]] = []  # whether the best way to either label came from main text
    for block in blocks:
        score = sum(labeller.weights.get(m, 0.0) for m in block.marks)
        came.append((inside + leave > out + stay_out, inside + stay_in > out + enter) if came else (False, False))
        if len(came) == 1:
            out, inside = 0.0, score
        else:
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + score
    chosen, label = [], inside > out
    for block, before in zip(reversed(blocks), reversed(came)):
        if label:
            chosen.append(block)
        label = before[label]
    return chosen[::-1]


def _extract(labeller: Labeller):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(b.text for b in main_blocks(page_blocks(page or ""), labeller))
                     for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return run


def extract_main_text(pages: DataFrame, labelled: DataFrame, max_labelled: int = 1000) -> DataFrame:
    """One row per page of ``pages`` (``page_id``, ``url``, ``html``) with its main ``text`` and ``n_chars``.

    ``labelled`` has ``html`` as ``fit_labeller`` reads it; at most
    ``max_labelled`` pages, in order of a hash, are learnt from.  White space
    within a block becomes one space, and so do the borders between blocks.
    Null and empty pages, and pages without main text, give an empty text.
    """
    ship_package(pages.sparkSession)
    sample = labelled.where("html IS NOT NULL").select("html").orderBy(F.xxhash64("html"), "html").limit(max_labelled)
    labeller = fit_labeller([r["html"] for r in sample.collect()])
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract(labeller), "page_id long, url string, text string, n_chars long")
