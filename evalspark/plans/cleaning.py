"""Correct misspelled models and categories, so that statistics stop splitting them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark import config, schemas
from evalspark.plans.evaluation import EVAL_COLUMNS, items, scores, suggest_model_names
from evalspark.sources import sinks
from evalspark.sources.tables import read_table

# English category names and the stored ones that they stand for.
CATEGORY_NAMES = {"factual": "事实", "reasoning": "推理", "safety": "安全", "code": "代码", "math": "数学"}


def without_outer_space(text: Column) -> Column:
    """The text without white space, of any Unicode kind, at its ends."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def clean_category(category: Column) -> Column:
    """The category without outer white space, English names in any case turned into the stored ones."""
    name = without_outer_space(category)
    stored = F.create_map(*[F.lit(text) for pair in CATEGORY_NAMES.items() for text in pair])
    return F.coalesce(F.try_element_at(stored, F.lower(name)), name)


def corrections(spark: SparkSession, folder: str) -> DataFrame:
    """``model`` and ``listed``: unlisted names with the one listed name that each stands for.

    Where several listed names are alike to it, only the one that equals the name
    without its outer white space is meant; without such a one there is no row.
    """
    name = without_outer_space(F.col("model"))
    alike = F.col("suggestions")
    meant = F.when(F.size(alike) == 1, alike[0]).when(F.array_contains(alike, name), name)
    return suggest_model_names(spark, folder).select("model", meant.alias("listed")).where("listed IS NOT NULL")


def clean_eval_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole cleaning job: corrected items, and those of unknown models set aside for review.

    Writes ``items`` (every item once) and ``review`` (items whose model is null
    or still not listed; they stay among the items too), each replacing an
    earlier one, and returns the items. Corrections are worked out once per
    distinct name. Cleaning the result again changes nothing.
    """
    path = out or config.work_path(spark, "clean_eval_scores", folder)
    found = items(scores(spark, folder), EVAL_COLUMNS).join(corrections(spark, folder), "model", "left")
    cleaned = found.withColumn("model", F.coalesce("listed", "model")).withColumn("category", clean_category(F.col("category")))
    sinks.write_report(cleaned.select(*EVAL_COLUMNS), f"{path}/items")
    written = spark.read.schema(schemas.EVAL_SCORES).parquet(f"{path}/items").select(*EVAL_COLUMNS)
    listed = read_table(spark, folder, "model_meta").select("model")
    sinks.write_report(written.join(listed, "model", "left_anti").select(*EVAL_COLUMNS), f"{path}/review")
    return written
