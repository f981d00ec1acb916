"""The corpus operators as jobs over the tables ``{root}/{name}.parquet``."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.llm import benchmark_overlap, curriculum, language, licences, packing, site_quality, toxicity
from quotaline.llm.filter_audit import filter_interactions
from quotaline.llm.host_rules import host_verdicts
from quotaline.llm.near_duplicates import near_duplicates
from quotaline.llm.pseudonyms import pseudonymised
from quotaline.sources.publish import kept
from quotaline.llm.text import word_count

#: Documents marked as toxic that the classifier learns from, at most (expected number).
TOXIC_EXAMPLES = 6000


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def pseudonym_key() -> str:
    """The secret that decides the pseudonyms, from the environment."""
    if "PSEUDONYM_KEY" not in os.environ:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can undo pseudonyms made with the default key", stacklevel=2)
    return os.environ.get("PSEUDONYM_KEY", "corpus")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate group at 85% shared five-word shingles; one document of each is kept."""
    found = near_duplicates(_table(spark, root, "documents"), percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def _fold(folds: int) -> Column:
    """A document's fold by its id, for holding documents out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def tokenizer_path() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model(docs: DataFrame) -> language.LanguageModel:
    """A language model of the documents outside the held-out quarter."""
    return language.train(docs.where(_fold(4) != 2).select("text", F.col("lang").alias("label")))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, root, "documents")
    found = language.with_language(docs.select("doc_id", "text"), language_model(docs))
    return found.select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("identified.language").alias("lang_pred"),
        "identified.score", "identified.rejected",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack(_table(spark, root, "documents"), tokenizer_path()).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a training run takes so that sources meet their weights, in training order."""
    docs = _table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = kept(docs, "sizes")
    mixed = curriculum.mix(docs, curriculum.source_sizes(docs)).drop("source")
    return mixed.orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")


def pseudonymised_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with e-mail addresses, numbers and dates of persons replaced by linked pseudonyms."""
    return pseudonymised(_table(spark, root, "documents").select("doc_id", "text"), pseudonym_key())


def host_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, by their own text and by how their source does."""
    return host_verdicts(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, learnt from the marked ones of four fifths of the documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    open_docs = docs.where(_fold(5) != 0)
    labels = _table(spark, root, "labels").where(_fold(5) != 0).where("toxic is not null").select("doc_id", "toxic")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    # A bounded draw of the marked ids is small enough to broadcast, so no text is shuffled.
    marked = labels.where("toxic = 1")
    rate = min(1.0, TOXIC_EXAMPLES / max(1, marked.count()))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(rate * (1 << 20))).select("doc_id")
    toxic = open_docs.join(F.broadcast(marked), "doc_id", "left_semi").select("text")
    model = toxicity.train(toxic, open_docs.select("text"), prior)
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality from its text, its source and the source's section in its language."""
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return site_quality.site_quality(_table(spark, root, "documents"), labels)


def licence_families(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states."""
    docs = _table(spark, root, "documents")
    return licences.licence_notices(docs, licences.train(docs.select("text")))


def filter_steps(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes from each source at each step of every order."""
    return filter_interactions(_table(spark, root, "documents"), _table(spark, root, "labels"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = benchmark_overlap.benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "passages",
    )
