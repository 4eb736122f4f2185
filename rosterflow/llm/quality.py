"""Quality rules: repetition, and how far a text's make-up is from its language's.

Two histograms describe a text: the shares of its character classes, and how
often the most common words of its language occur.  The reference of a
language is the same histogram summed over all of its documents that are long
enough.  A document is rejected where the Jensen-Shannon distance from its
reference is too large for its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import SPACES, lower_ascii, whole_text, word_list
from rosterflow.session import materialize

# The most frequent function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "des"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "las"],
}
SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _with_rest(found: Column, n_words: Column) -> Column:
    """The counts of common words, and of all other words."""
    listed = F.aggregate(found, F.lit(0.0), lambda a, x: a + x)
    return F.concat(found, F.array(n_words - listed))


def text_features(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The ``carried`` columns of each row as ``row``, with the counts that the rules use and the two histograms.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words in 3-word windows that occur twice or more.
    """
    split = docs.select(
        F.struct(*carried).alias("row"), "lang", whole_text(F.col("text")).alias("text"),
        word_list(F.col("text")).alias("words"))
    # Each window is one number: its hash and, in the lowest bits, its place.
    # In order, windows with the same hash are neighbours.
    shift = lambda name, x: F.call_function(name, x, F.col("place_bits"))
    split = split.withColumn("place_bits", F.length(F.bin(F.size("words").cast("long"))))
    split = split.withColumn("windows", F.when(F.size("words") > 2, F.sort_array(F.transform(
        F.slice("words", F.lit(1), F.size("words") - 2),
        lambda w, i: shift("shiftleft", F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))).bitwiseOR(
            i.cast("long"))))))

    def place(window: Column) -> Column:
        return window.bitwiseAND(shift("shiftleft", F.lit(1).cast("long")) - 1).cast("int")

    def same(window: Column, k: Column) -> Column:
        other = F.get("windows", k)
        equal = shift("shiftrightunsigned", window.bitwiseXOR(other)) == 0
        for i in range(3):  # long texts leave few bits to the hash
            equal &= F.get("words", place(window) + i) == F.get("words", place(other) + i)
        return equal

    places = F.transform(F.filter("windows", lambda w, k: same(w, k + 1) | same(w, k - 1)), place)
    in_repeats = F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2))))

    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    word_text = _without(F.col("text"), SPACES)
    split = (split.withColumn("lines", lines).withColumn("word_text", word_text)
             .withColumn("no_lower", F.regexp_replace("word_text", r"\p{Ll}+", ""))
             .withColumn("no_letters", F.regexp_replace("no_lower", r"\p{L}+", ""))
             .withColumn("no_digits", F.regexp_replace("no_letters", r"\p{N}+", ""))
             .withColumn("symbols_only", F.regexp_replace("no_digits", r"[\p{P}&&[^#*%&]]+", "")))
    length = lambda c: F.length(c).cast("double")
    classes = F.array(length("text") - length("word_text"), length("word_text") - length("no_lower"),
                      length("no_lower") - length("no_letters"), length("no_letters") - length("no_digits"),
                      length("no_digits") - length("symbols_only"), length("symbols_only"))

    listed = F.lit(None).cast("array<string>")
    for lang, common in COMMON_WORDS.items():
        listed = F.when(F.col("lang") == lang, F.array(*map(F.lit, common))).otherwise(listed)
    # All common words of the text in one string, to count each by what its removal leaves.
    longest = max(len(w) for common in COMMON_WORDS.values() for w in common)
    split = split.withColumn("listed", listed).withColumn("short", F.split(lower_ascii(F.array_join(
        F.filter("words", lambda w: F.length(w) <= longest), " ")), " "))
    split = split.withColumn("common", F.array_join(F.filter(
        "short", lambda w: F.array_contains(F.col("listed"), w)), "  ", ))
    split = split.withColumn("common", F.concat(F.lit(" "), "common", F.lit(" ")))
    found = F.transform("listed", lambda w: (length("common") - length(F.replace(
        F.col("common"), F.concat(F.lit(" "), w, F.lit(" "))))) / (F.length(w) + 2))
    n_words = F.size("words").cast("long")
    return split.select(
        "row", "lang", n_words.alias("n_words"), F.length("word_text").cast("long").alias("word_chars"),
        (F.length("no_digits") - F.length(_without(F.col("no_digits"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(in_repeats), F.lit(0)).cast("long").alias("n_repeat_words"),
        classes.alias("classes"), _with_rest(found, n_words).alias("found"))


def _distance(counts: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance (root of the divergence in bits) between two histograms."""
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, x: a + x)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    both = F.zip_with(F.transform(counts, lambda x: F.try_divide(x, total(counts))), reference,
                      lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _judged(features: DataFrame, min_words: int, max_repeat_percent: int, min_usual_words: int,
            max_class_distance: float, max_word_distance: float) -> DataFrame:
    sums = lambda name, n: F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(n)])
    share = lambda c: F.transform(c, lambda x: F.try_divide(x, F.aggregate(c, F.lit(0.0), lambda a, y: a + y)))
    n_bins = max(map(len, COMMON_WORDS.values())) + 1
    # Written first: Spark then knows that it is one short row per language.
    reference = materialize(
        features.where(F.col("n_words") >= min_usual_words).groupBy("lang")
        .agg(sums("classes", 6).alias("classes"), sums("found", n_bins).alias("found"))
        .select(F.col("lang").alias("of"), share(F.col("classes")).alias("usual_classes"),
                share(F.col("found")).alias("usual_words")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    # Few words scatter widely around any reference.
    n_words = F.greatest("n_words", F.lit(1))
    class_limit = max_class_distance * F.sqrt(F.greatest(min_usual_words / n_words, F.lit(1.0)))
    far = (F.coalesce(F.col("class_distance") > class_limit, F.lit(False))
           | F.coalesce(F.col("word_distance") > max_word_distance + 1 / F.sqrt(n_words), F.lit(False)))
    return (features.join(reference, F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumn("class_distance", _distance(F.col("classes"), F.col("usual_classes")))
            .withColumn("word_distance", _distance(F.col("found"), F.col("usual_words")))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~far))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, min_usual_words: int = 100,
                  max_class_distance: float = 0.2, max_word_distance: float = 0.2) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and the two distances.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent``
    of them in repeated 3-word windows.  All others are held against their
    language, whose usual make-up is that of its texts of ``min_usual_words``
    or more; the limits are wider for shorter texts.  Languages without a word list, and null, are judged by
    character classes only, and a distance that does not exist rejects
    nothing.  A null text has no words and fails.
    """
    features = materialize(text_features(docs, ["doc_id"]))
    judged = _judged(features, min_words, max_repeat_percent, min_usual_words, max_class_distance, max_word_distance)
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "class_distance", "word_distance")


def keep_good_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                        min_usual_words: int = 100, max_class_distance: float = 0.2,
                        max_word_distance: float = 0.2) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    features = materialize(text_features(docs, docs.columns))
    judged = _judged(features, min_words, max_repeat_percent, min_usual_words, max_class_distance, max_word_distance)
    return judged.where("kept").select("row.*")
