"""Near duplicates in groups that are larger than a block."""

import random
from itertools import combinations

from rosterflow.llm import near_dedup


def _shingles(text):
    words = text.split()
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)}


def _components(texts, percent):
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_large_groups_are_found_whole_with_few_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(400)]

    def changed(words, n):
        places = set(rng.sample(range(len(words)), n))
        return " ".join(f"c{rng.randrange(10 ** 6)}" if i in places else w for i, w in enumerate(words))

    # Most are close to each other; the last ones are near the limit, so that some link only to a few others.
    texts = [changed(base, 1) for _ in range(300)] + [changed(base, n) for n in range(6, 14) for _ in range(3)]
    rows = []
    links = near_dedup._links
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 10)
    monkeypatch.setattr(near_dedup, "_links", lambda t, members, *a: rows.append(
        (members.count(), members.select("band", "key").distinct().count())) or links(t, members, *a))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == _components(texts, 80)
    # With all blocks against all, each of a bucket's members would be there 30 times.
    assert len(rows) == 2 and rows[0][0] <= 2 * rows[0][1] * len(texts)
    assert rows[1][0] <= 8 * rows[0][0]
