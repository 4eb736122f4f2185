import hashlib
from collections import Counter

from rosterflow.llm import repeats
from rosterflow.llm.repeats import front_coded, merge_runs, remove_repeats


def model(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i: i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i: i + window]] > 1:
                gone[i: i + window] = [True] * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()


def test_merge_gives_all_strings_in_order():
    runs = [[b"a", b"ab", b"abc", b"b"], [], [b"ab", b"abd"], [b"", b"zz" * 40, b"zz" * 41]]
    merged = list(merge_runs([front_coded(r) for r in runs]))
    assert [s for _, _, s in merged] == sorted(s for r in runs for s in r)
    for (_, _, before), (shared, _, after) in zip(merged, merged[1:]):
        assert before[:shared] == after[:shared] and before[: shared + 1] != after[: shared + 1] or before == after


def test_removed_bytes_match_a_search_of_all_windows(spark):
    import random

    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, other = prose(70), prose(60)
    texts = [prose(90) + shared + prose(30), shared + prose(80) + shared, prose(20) + other[:230] + prose(9), other,
             None, "", "x" * 500, "ab" * 130, prose(100), "short", other[5:] + "!", prose(300)]
    texts += [texts[8]] * 3
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r[0]: tuple(r[1:]) for r in remove_repeats(docs, 200).collect()}
    assert [got[i] for i in range(len(texts))] == list(model(texts, 200))


def test_no_task_compares_all_copies_or_surroundings(spark, monkeypatch):
    import random

    compare = repeats._repeated_windows

    def limited(window):
        def run(table):
            if len(table) > 60:
                raise MemoryError(f"{len(table)} suffixes in one task")
            return compare(window)(table)
        return run

    monkeypatch.setattr(repeats, "_repeated_windows", limited)
    monkeypatch.setattr(repeats, "MAX_SURROUNDINGS", 10, raising=False)
    rng = random.Random(4)

    def prose(n):
        return "".join(rng.choice("abcde ") for _ in range(n))

    shared, copied = prose(400), prose(700)
    texts = [prose(150) + shared + prose(150) for _ in range(150)] + [copied] * 150 + [prose(90) + copied[100:500]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in remove_repeats(docs, 200).collect()}
    assert [got[i] for i in range(len(texts))] == list(model(texts, 200))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
