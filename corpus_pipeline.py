"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns the packed pieces. A document is
known by its doc_id: rows that repeat the id of a kept document stay with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark.llm.common import written
from evalspark.llm.exact_dedup import halves, mark_copies
from evalspark.llm.language_id import UNDETERMINED, language, train_languages
from evalspark.llm.near_dedup import near_copies
from evalspark.llm.packing import pack_documents


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``kept``; null counts as an id."""
    return docs.join(kept.select("doc_id"), docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, and name the language of those that lack it.

    A document without a text or without any letter is in no language. Where no
    document names its language nothing can be learned, and ``lang`` stays null.
    """
    model = train_languages(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = docs.withColumn("lang", F.struct("lang", language(docs["text"], model)["lang"].alias("found")))
    return found.where(found["lang.found"] != UNDETERMINED).withColumn("lang", F.coalesce("lang.lang", "lang.found"))


def one_of_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that differs in white space at most."""
    return only(docs, mark_copies(docs, halves()).where("kept"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return only(docs, near_copies(docs).where("kept"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_exact_copies),
    ("near copies", one_of_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
