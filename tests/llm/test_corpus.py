"""Corpus operators against plain-Python models on small tables with odd rows."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest

import corpus_pipeline
from rosterflow.llm import lm_score, packing
from rosterflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rosterflow.llm.mixing import draw_mix, mix_sources
from rosterflow.llm.near_dedup import near_duplicates
from rosterflow.llm.packing import byte_bpe, pack_documents
from rosterflow.llm.quality import judge_quality, keep_good_documents
from rosterflow.llm.toxicity import grade_toxicity


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["the", "of", "River", "stone", "a", "Über"]) + str(rng.randrange(40)) for _ in range(n))
    base = some(300)
    near = [" ".join(w if rng.random() > 0.01 else "new" for w in base.split()) for _ in range(12)]
    return [None, "", " \n\t", "one", "one two", "ONE two", base, base.upper(), *near, some(5000), "spam eggs ham " * 60,
            *[some(80) for _ in range(20)], "same line\nother\nsame line\n#*$ 5% <b> &|" + some(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["b", "a", None][i % 3], "en", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size string").cache()


def test_exact_duplicates(docs, texts):
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(fold(t), []).append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r[0]: tuple(r[1:4]) for r in exact_duplicates(docs, "largest").collect()} == want
    kept = drop_exact_duplicates(docs.unionByName(docs), "smallest")
    assert kept.columns == docs.columns and sorted(r[0] for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_near_duplicates(docs, texts):
    sets = []
    for t in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i: i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_mix_reaches_targets(docs, texts):
    rows = mix_sources(docs).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(words(t)) for i, t in enumerate(texts)}
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    assert sum(len(words(r["text"])) for r in draw_mix(docs).collect()) == sum(r["taken"] for r in rows)


def test_mix_targets_by_weight(spark):
    sizes = {"B": 4, "a": 900, "z": 50, "é": 300, None: 700}  # by code point, null last
    docs = spark.createDataFrame([(1, "word " * n, s) for s, n in sizes.items()], "doc_id long, text string, source string")
    weight = dict(zip(sizes, [5, 2, 1, 5, 2]))
    left, want = 1.5 * sum(sizes.values()), {}
    while True:
        part = {s: left * w / sum(v for k, v in weight.items() if k not in want) for s, w in weight.items() if s not in want}
        over = {s: 2 * sizes[s] for s, t in part.items() if t > 2 * sizes[s]}
        want |= over or part
        if not over:
            break
        left -= sum(over.values())
    rows = mix_sources(docs).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(want)


@pytest.mark.parametrize("open_items, spare", [(50_000, 2), (5, 6)])
def test_packing_holds_every_token_once(docs, texts, monkeypatch, open_items, spare):
    import numpy as np
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "OPEN_ITEMS", open_items)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = pack_documents(docs, path).collect()
    for i, t in enumerate(texts):
        ids, at = tokenizer.encode(t or "", add_special_tokens=False).ids + [0], 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"]):
            part = np.array(ids[at: at + r["length"]], "<u4")
            assert (r["start"], r["ids_crc32"]) == (at, zlib.crc32(part.tobytes()))
            at += r["length"]
        assert at == len(ids)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) // 2048 + spare


def test_encoder_takes_any_run_of_white_space():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for text in ("one" + " " * 1_200_000 + "two", "\n\t" * 600_000, "one <|endoftext|> two", " "):
        assert byte_bpe(path)(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_language_model_scores(docs, texts, monkeypatch):
    """Against counts kept in dictionaries, with the mixture that the operator has fitted."""
    fitted = []
    fit = lm_score.fit_mixture
    monkeypatch.setattr(lm_score, "fit_mixture", lambda *a: fitted.append(fit(*a)) or fitted[0])
    monkeypatch.setattr(lm_score, "BLOCK_TOKENS", 1500)  # the longest text has more
    monkeypatch.setattr(lm_score, "SLICE_TOKENS", 400)
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {i: [*words(fold(t)), None] for i, t in enumerate(texts)}
    learnt = [ws for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10]
    count = Counter(w for ws in learnt for w in ws)
    pairs = Counter(p for ws in learnt for p in zip([None, *ws], ws))
    total, distinct = sum(count.values()), len(count)
    rows = lm_score.score_documents(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own, base, score = tokens[r["doc_id"]], 0, 0
        for before, w in zip([None, *own], own):
            weights = fitted[0][min(count[before].bit_length(), lm_score.LEVELS - 1)]
            score += math.log10(weights[0] * pairs[before, w] / max(count[before], 1) + weights[1] * count[w] / total
                                + weights[2] / (distinct + 1))
            base += math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1)))
        assert (r["n_tokens"], r["train_tokens"], r["n_known"]) == (len(own), total, sum(count[w] > 0 for w in own))
        assert r["base_score"] == pytest.approx(base) and r["score"] == pytest.approx(score)


def test_quality_counts(docs, texts):
    rows = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    for i, t in enumerate(texts):
        w = words(t)
        seen = Counter(tuple(w[k: k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k: k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if words(x)]
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w))
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {i for i, r in rows.items() if r["kept"]}


def test_quality_verdict_from_fifty_words_on(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(["the", "of", "and", "to", f"river{rng.choice('abcdefgh')}", "stone", "walks",
                                           "under", "green", "trees"]) for _ in range(n))
    noise = lambda n: " ".join("".join(rng.choice("#*0123456789$%") for _ in range(6)) for _ in range(n))
    texts = [prose(rng.randrange(50, 400)) for _ in range(80)] + [noise(60), noise(99), noise(300)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = judge_quality(docs).where("NOT base_failed").collect()
    assert {r["doc_id"] for r in rows} >= {80, 81, 82}
    assert all(r["kept"] == (r["doc_id"] < 80) for r in rows)


def test_toxicity_on_held_out_texts(spark):
    """The texts and their insults are made up for the test."""
    rng = random.Random(3)
    calm = ["morning", "river", "people", "walk", "house", "green", "letter", "music", "table", "window"]
    harsh = ["idiotic", "filthy", "worthless", "scum"]
    toxic = [rng.random() < 0.3 for _ in range(600)]
    texts = [" ".join([rng.choice(calm) for _ in range(40)] + [rng.choice(harsh) for _ in range(6 * t)]) for t in toxic]
    docs = spark.createDataFrame([*enumerate(texts), (600, None), (601, ""), (None, texts[0]), (5, texts[5])],
                                 "doc_id long, text string").selectExpr("*", "'x' AS toxic", "'y' AS severity")
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(300)] + [(None, 1), (7, None), (9999, 1)],
                                   "doc_id long, toxic int")
    rows = grade_toxicity(docs, labels).collect()
    assert len(rows) == 604 and all(0 <= r["severity"] <= 2 for r in rows)
    unseen = [r for r in rows if r["doc_id"] is not None and 300 <= r["doc_id"] < 600]
    assert sum(r["toxic"] == toxic[r["doc_id"]] for r in unseen) >= 0.97 * len(unseen)
    assert not any(r["toxic"] for r in rows if r["doc_id"] in (600, 601))
    assert grade_toxicity(docs.limit(0), labels.limit(0)).collect() == []


def test_pipeline_packs_one_of_each_good_text(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choice(["the", "of", "and", "to"]) + " " + rng.choice(["w", "b", "k"]) + "o" * rng.randrange(9)
                             + rng.choice("abcdefghij") for _ in range(200))
    good = [prose() for _ in range(12)]
    near = good[0].rsplit(" ", 3)[0] + " one other end"
    texts = [*good, good[1].upper(), good[2], near, None, "", "too short", "spam eggs ham " * 90]
    docs = spark.createDataFrame([(i, t, "s", "en") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    taken = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    groups = [{0, 14}, {1, 12}, {2, 13}, *({i} for i in range(3, 12))]
    assert all(len(taken & g) == 1 for g in groups) and len(taken) == len(groups)
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []


def test_empty_tables(docs):
    none = docs.limit(0)
    assert pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect() == []
    for operator in (exact_duplicates, near_duplicates, mix_sources, lm_score.score_documents, judge_quality):
        assert operator(none).collect() == []
