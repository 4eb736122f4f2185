"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.exact_dedup import exact_duplicates
from rosterflow.llm.jaccard_join import jaccard_groups
from rosterflow.llm.lm_score import score_documents
from rosterflow.llm.mixing import mix_sources
from rosterflow.llm.near_dedup import near_duplicates
from rosterflow.llm.packing import pack_documents
from rosterflow.llm.quality import judge_quality
from rosterflow.llm.repeats import remove_repeats
from rosterflow.llm.spelling import corpus_words, dropped_letter, spelling_variants
from rosterflow.llm.toxicity import grade_toxicity
from rosterflow.llm.url_filter import filter_urls
from rosterflow.llm.whitening import whiten
from rosterflow.sources.tables import read_table

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("com/de/", "block")]


def tokenizer_path() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return judge_quality(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mix_sources(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for A-Z; the largest id stays."""
    return exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 3-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of every document, learnt from the labelled ones."""
    return grade_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, by a rule list or by what labels say of similar URLs.

    A page counts as bad if the label with its id says toxic or of low quality.
    """
    pages, labels = read_table(spark, folder, "pages"), read_table(spark, folder, "labels")
    bad = labels.select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return filter_urls(pages, pages.join(bad, F.col("page_id") == F.col("doc_id")).select("url", "bad"), URL_RULES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model learnt from nine tenths of them."""
    return score_documents(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return remove_repeats(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 components with most variance, in standard deviations."""
    return whiten(read_table(spark, folder, "embeddings"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word of the corpus, after one occurrence in 97 has lost a letter."""
    return spelling_variants(corpus_words(read_table(spark, folder, "documents"), dropped_letter()))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85 percent of their 4-word shingles."""
    return jaccard_groups(read_table(spark, folder, "documents"))
