"""The corpus pipeline: from raw documents to packed training sequences.

:data:`STAGES` lists the stages in order. Each takes the documents its
predecessor kept and returns those it keeps, with the same columns; the last
one returns the packed sequences instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.llm import curriculum, language, packing
from quotaline.llm.near_duplicates import near_duplicates
from quotaline.llm.pseudonyms import pseudonymised
from quotaline.llm.queries import language_model, pseudonym_key, tokenizer_path
from quotaline.llm.storage import with_place
from quotaline.sources.publish import kept


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters or of no known language go."""
    # The document travels as one value, so that columns which a step adds meet none of its own.
    found = language.with_language(docs.select(F.struct("*").alias("doc"), "text"), language_model(docs))
    return found.where(~F.col("identified.rejected")).select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    copies = near_duplicates(docs).where(~F.col("kept")).select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms and ``n_chars`` counted anew."""
    done = pseudonymised(docs.select(F.struct("*").alias("doc"), "text"), pseudonym_key())
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return done.select(*[fresh.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training stream: documents in training order, repeated or left out so that sources meet their weights."""
    return curriculum.curriculum(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every piece of every document of the stream and its place in a training sequence; sequences follow the stream."""
    return packing.pack(with_place(docs, "_place"), tokenizer_path(), place_column="_place").withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``{root}/documents.parquet``, each written and read back before the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
