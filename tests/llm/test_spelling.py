"""Spelling variants against comparing every pair of words."""

import random
import re
import zlib
from collections import Counter

from rosterflow.llm.spelling import corpus_words, dropped_letter, spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(count):
    form = {}
    out = {}
    for w, n in count.items():
        others = sorted((-m, v) for v, m in count.items() if near(w, v))
        best = others[0] if others and -others[0][0] >= 2 * n else None
        form[w] = best and best[1]
        out[w] = [form[w], None, n, len(others), best and -best[0]]
    for w in out:
        root = w
        while form[root]:
            root = form[root]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


def test_every_near_pair_is_found(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abeé一q") for _ in range(rng.randrange(1, 7))) for _ in range(700)}
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499}
    count = {w: rng.choice([3, 3, 4, 9, 20, 100]) for w in words}
    rows = spelling_variants(spark.createDataFrame(list(count.items()), "word string, n long")).collect()
    assert {r["word"]: tuple(r[1:]) for r in rows} == expected(count) and len(rows) == len(count)


def test_corpus_words_with_dropped_letters(spark):
    rng = random.Random(4)
    texts = [None, "", " ,", *(" ".join(rng.choice(["Straße", "straße", "River", "Über", "ÜBER", "rivers", "a1b"])
                                        + rng.choice(["", ".", "1", "×"]) for _ in range(60)) for _ in range(80))]
    want = Counter()
    for i, t in enumerate(texts):
        for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
            h = zlib.crc32(f"{i}:{w}".encode())
            want[w if h % 7 else w[: h % len(w)] + w[h % len(w) + 1:]] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS word", "1 AS n")
    got = {r["word"]: r["n"] for r in corpus_words(docs, dropped_letter(7)).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    assert spelling_variants(corpus_words(docs.limit(0))).collect() == []
