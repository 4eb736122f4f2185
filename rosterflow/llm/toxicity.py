"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

One weight per word and one threshold per grade: the probability of a grade of
at least k is the logistic function of the text's summed weights less the k-th
threshold.  All grades share the weights, so that rare severe texts profit
from what mild ones teach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import NOT_LETTERS, hashed_words
from rosterflow.session import ship_package


@dataclass(frozen=True)
class SeverityModel:
    words: np.ndarray  # hashes in order
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one less than there are grades

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Per text the probability of each grade from 1 up, or a higher one."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def distinct_words(column: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: their first index, then text and word of each distinct pair.

    With ``known``, only its words, given by their place in it.
    """
    for first, words, bounds in hashed_words(column, NOT_LETTERS):
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        if known is not None:
            at = np.searchsorted(known, words)
            hit = known[np.minimum(at, len(known) - 1)] == words if len(known) else np.zeros(len(words), bool)
            pairs = np.unique(text[hit] * len(known) + at[hit])
            yield first, *np.divmod(pairs, max(len(known), 1))
        else:
            order = np.lexsort((words, text))
            text, words = text[order], words[order]
            new = np.ones(len(words), dtype=bool)
            new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
            yield first, text[new], words[new]


def _telling_words(text: np.ndarray, words: np.ndarray, toxic: np.ndarray, min_texts: int) -> tuple[np.ndarray, ...]:
    """Words whose share of toxic texts is far from the usual one, and their log odds."""
    distinct, at, count = np.unique(words, return_inverse=True, return_counts=True)
    bad = np.bincount(at, weights=toxic[text], minlength=len(distinct))
    usual = toxic.mean()
    far = np.abs(bad - usual * count) > 4 * np.sqrt(count * usual * (1 - usual))
    odds = np.log((bad + usual) / (count - bad + 1 - usual)) - np.log(usual / (1 - usual))
    chosen = far & (count >= min_texts)
    return distinct[chosen], odds[chosen]


def fit_severity(column: pa.Array, toxic: np.ndarray, grades: int = 3, min_texts: int = 3, rounds: int = 400,
                 decay: float = 1e-4) -> SeverityModel:
    """Learn from labelled texts.  Toxic ones are graded by how many telling words they have."""
    if not len(toxic) or toxic.all() or not toxic.any():  # nothing to tell apart
        sure = 50.0 if not toxic.any() else -50.0
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(grades - 1, sure))
    found = [(first + text, words) for first, text, words in distinct_words(column)]
    words, odds = _telling_words(*map(np.concatenate, zip(*found)), toxic, min_texts)
    text, at = map(np.concatenate, zip(*[(first + t, w) for first, t, w in distinct_words(column, words)]))
    n = len(toxic)
    telling = np.bincount(text, weights=odds[at] > 2, minlength=n)
    grade = np.where(toxic, 1 + np.searchsorted(np.quantile(telling[toxic], np.arange(1, grades - 1) / (grades - 1)),
                                                telling), 0)

    # Adam on the log likelihood; thresholds stay in order as sums of positive steps.
    levels = np.arange(1, grades)
    weights, steps = np.zeros(len(words)), np.concatenate([[2.0], np.zeros(grades - 2)])
    values = np.concatenate([weights, steps])
    slow, fast = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, rounds + 1):
        weights, steps = values[: len(words)], values[len(words):]
        thresholds = np.cumsum(np.concatenate([steps[:1], np.exp(steps[1:])]))
        model = SeverityModel(words, weights, thresholds)
        above = model.at_least(np.bincount(text, weights=weights[at], minlength=n))
        edges = np.hstack([np.ones((n, 1)), above, np.zeros((n, 1))])
        chance = np.maximum(edges[np.arange(n), grade] - edges[np.arange(n), grade + 1], 1e-12)
        slope = above * (1 - above)  # of each boundary's probability by the score
        push = slope * ((grade[:, None] == levels).astype(float) - (grade[:, None] == levels - 1)) / chance[:, None]
        by_word = np.bincount(at, weights=push.sum(axis=1)[text], minlength=len(words)) / n - decay * weights
        by_threshold = -push.sum(axis=0) / n
        by_step = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1.0], np.exp(steps[1:])])
        gradient = np.concatenate([by_word, by_step])
        slow = 0.9 * slow + 0.1 * gradient
        fast = 0.99 * fast + 0.01 * gradient**2
        values = values + 0.1 * (slow / (1 - 0.9**i)) / (np.sqrt(fast / (1 - 0.99**i)) + 1e-8)
    return model


def _grade(model: SeverityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for first, text, at in distinct_words(batch.column(1), model.words):
                score += np.bincount(first + text, weights=model.weights[at], minlength=batch.num_rows)
            above = model.at_least(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above[:, 0] > 0.5), pa.array(above.sum(axis=1))],
                names=["doc_id", "toxic", "severity"])
    return run


def grade_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000) -> DataFrame:
    """One row per document: ``doc_id``, ``toxic`` and the expected ``severity`` from 0 to 2.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null rows are left out).
    The model is fitted on at most ``max_labelled`` labelled documents, chosen
    by a hash of their id, and then grades all of ``docs``.  Texts without
    words, null included, have the severity of a text without telling words.
    Repeated rows each keep theirs; an id with several labels counts as toxic
    if one of them says so.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").alias("is_toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .dropDuplicates(["doc_id"]).select("doc_id", "text", "is_toxic").toArrow().sort_by("doc_id"))
    model = fit_severity(sample["text"].combine_chunks(), sample["is_toxic"].to_numpy() > 0)
    return docs.select("doc_id", "text").mapInArrow(_grade(model), "doc_id long, toxic boolean, severity double")
