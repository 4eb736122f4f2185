"""The shingle join against comparing every pair of documents."""

import random
import re
from itertools import combinations

import numpy as np

from pyspark.sql import functions as F

from rosterflow.llm import jaccard_join
from rosterflow.llm.jaccard_join import RTree, jaccard_groups, meeting_places


def shingles(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i: i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def edited(rng, text, share):
    return " ".join(w if rng.random() > share else f"new{rng.randrange(99)}" for w in text.split())


def expected(texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 7)  # so that small groups are cut into blocks
    monkeypatch.setattr(jaccard_join, "TREE_ROWS", 50)
    rng = random.Random(6)
    some = lambda n: " ".join(f"{rng.choice('abcde')}{rng.randrange(60)}" for _ in range(n))
    passage = some(60)
    texts = [None, "", " \n", "one", "one two", "ONE two", "a b c d e f g h i j", "a b c d e f g h i j k"]
    for n in (9, 12, 20, 45, 100, 400, 3000):
        base = some(n)
        texts += [base, base.upper(), *(edited(rng, base, s) for s in (0.004, 0.01, 0.02, 0.03, 0.05) for _ in range(4))]
        texts += [" ".join(base.split()[k:]) for k in range(1, 8)]  # a chain: neighbours are linked, ends are not
    texts += [f"{some(40)} {passage} {some(20)}" for _ in range(40)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, place string, component int")
    for width, percent in ((4, 85), (2, 60)):
        assert {r[0]: tuple(r[1:]) for r in jaccard_groups(docs, width, percent).collect()} == expected(texts, width, percent)
    assert jaccard_groups(docs.limit(0)).collect() == []
    odd = docs.limit(30).unionByName(docs.limit(30)).unionByName(docs.limit(3).selectExpr("NULL AS doc_id", "text", "place", "component"))
    assert jaccard_groups(odd).count() == 63


def test_only_texts_with_repeated_ids_move(spark):
    texts = spark.range(0, 40, 1, 4).select((F.col("id") % 38).alias("doc_id"), F.col("id").cast("string").alias("text"))
    ids, repeated = spark.range(30), spark.range(2)
    at = F.spark_partition_id().alias("at")
    found = jaccard_join._texts_of(ids.toDF("doc_id"), texts, repeated.toDF("doc_id")).select("doc_id", at).collect()
    assert sorted(r.doc_id for r in found) == list(range(30))
    assert {r.doc_id: r["at"] for r in found if r.doc_id > 1} == {i: i // 10 for i in range(2, 30)}


def test_similar_sets_share_a_meeting_place():
    rng = np.random.default_rng(3)
    for _ in range(3000):
        n = int(rng.integers(1, 120))
        a = rng.integers(0, 1 << 64, n, dtype=np.uint64)
        drop, add = rng.integers(0, n // 10 + 2, 2)
        b = np.concatenate([a[drop:], rng.integers(0, 1 << 64, add, dtype=np.uint64)])
        shared = len(a) - min(drop, n)
        if len(b) and 100 * shared >= 85 * (len(a) + len(b) - shared) and (drop or add):
            assert set(meeting_places(np.sort(a), 85)) & set(meeting_places(np.sort(b), 85))


def test_tree_keeps_every_point_with_enough_overlap():
    rng = np.random.default_rng(4)
    points = rng.poisson(2, (900, jaccard_join.GROUPS))
    points[450:] = np.maximum(points[:450] + rng.integers(-1, 2, (450, jaccard_join.GROUPS)) * (rng.random((450, 1)) < 0.5), 0)
    shared = np.minimum(points[:, None], points[None]).sum(axis=2)
    size = points.sum(axis=1)
    want = set(zip(*np.nonzero(185 * shared >= 85 * (size[:, None] + size[None]))))
    assert set(zip(*RTree(points).search(points, 85))) == want
