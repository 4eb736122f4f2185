"""Judge URLs by a rule list and by combinations of URL tokens that labels show to be bad.

FP-growth mines the combinations from labelled URLs.  Those that are frequent
and reliable enough become rules, kept in an index by their rarest token, so
that each URL is only held against rules that it may fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.words import lower_ascii
from rosterflow.session import materialize

BAD = "is bad"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (from the first ``://`` to ``/``, ``?`` or ``#``) and path (to ``?`` or ``#``).

    Both are empty for null and where there is no ``://``.
    """
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits.

    A rule is a host and the start of a path, such as ``example.org/en/``; it
    fits subdomains too.  The list is a short, hand-kept one.
    """
    rule = verdict = F.lit(None).cast("string")
    for name, says in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"))):
        of, start = name.split("/", 1)
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """Each part of the host, and each word of the path marked as such; digits count for nothing."""
    parts = F.split(host, r"\.")
    words = F.transform(F.split(path, r"[^\p{L}]+"), lambda w: F.when(w != "", F.concat(F.lit("/"), w)))
    return F.array_sort(F.array_distinct(F.filter(F.concat(parts, words), lambda t: t.isNotNull() & (t != ""))))


def bad_combinations(labelled: DataFrame, min_urls: int, min_confidence: float) -> DataFrame:
    """Rules (``tokens``, ``confidence``) for bad URLs, without those that a shorter rule already covers.

    ``labelled`` has ``tokens`` and ``bad``.  A rule needs ``min_urls`` bad
    URLs behind it, however many are labelled.
    """
    # No rule has a token that fewer bad URLs hold.  Written first: Spark then knows that they are few.
    telling = materialize(labelled.where("bad").select(F.explode("tokens").alias("token")).groupBy("token")
                          .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_urls).select("token"))
    tokens = (labelled.select(F.monotonically_increasing_id().alias("url_no"), "bad", F.explode("tokens").alias("token"))
              .join(telling, "token").groupBy("url_no", "bad").agg(F.collect_set("token").alias("tokens")))
    items = materialize(tokens.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD))))
                                      .otherwise(F.col("tokens")).alias("items")))
    # FP-growth rounds the share up to a whole number of URLs.
    support = min(1.0, (min_urls - 0.5) / max(items.count(), 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    rules = materialize(model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD)))
                        .select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    shorter = rules.select(F.col("tokens").alias("part"), F.col("part")[0].alias("token"))
    covered = (rules.select("tokens", F.explode("tokens").alias("token")).join(shorter, "token")
               .where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0))
               .select("tokens").distinct())
    return rules.join(covered, "tokens", "left_anti")


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]], min_urls: int = 20,
                min_confidence: float = 0.6) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A listed rule decides.  Other URLs are blocked if they have all tokens of
    a mined combination, and allowed if not.  ``labelled`` has ``url`` and
    ``bad``; rows with null in either are left out, and without any nothing is
    mined.  Repeated and null URLs each keep their row.  Other columns are
    ignored.
    """
    host, path = url_parts(F.col("url"))
    known = (labelled.where("url IS NOT NULL AND bad IS NOT NULL")
             .select(url_tokens(*url_parts(F.col("url"))).alias("tokens"), "bad"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    split = split.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    kinds = split.groupBy("tokens").agg(F.count(F.lit(1)).alias("urls"))
    combined = bad_combinations(known, min_urls, min_confidence)

    # Every URL kind that fits a combination has its rarest token: look there only.
    frequency = kinds.select(F.explode("tokens").alias("token"), "urls").groupBy("token").agg(F.sum("urls").alias("n"))
    index = materialize(
        combined.select("tokens", F.explode("tokens").alias("token")).join(frequency, "token")
        .groupBy("tokens").agg(F.min(F.struct("n", "token")).alias("rarest"))
        .select(F.col("rarest.token").alias("token"), F.col("tokens").alias("needed")))
    blocked = (kinds.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .where(F.size(F.array_except("needed", "tokens")) == 0)
               .select("tokens", F.lit("block").alias("mined")).distinct())
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    return (split.join(blocked, "tokens", "left")
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, "mined", F.lit("allow")).alias("verdict")))
