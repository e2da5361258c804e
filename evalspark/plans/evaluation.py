"""Evaluation analytics over scored items (``eval_scores``) and model metadata.

Stored copies of an item share its ``row_id`` and are identical, so every job
that counts items keeps one row per ``row_id``. Jobs filter and project
*before* removing copies: the filter then reaches the Parquet scan and the
copy-removing shuffle moves only the rows and columns the answer needs.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evalspark import config, schemas
from evalspark.functions.text import contains_text, replace_text
from evalspark.operators import relational as R
from evalspark.operators import stats as S
from evalspark.sources import sinks
from evalspark.sources.tables import read_table, read_table_if_exists, scan_csv, stored_table

EVAL_COLUMNS = schemas.EVAL_SCORES.fieldNames()
ITEM_COLUMNS = ["row_id", "model", "category", "score", "passed", "tokens"]


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eval_scores")


def items(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``row_id`` with ``columns`` (``row_id`` is always kept)."""
    cols = ["row_id", *[c for c in columns if c != "row_id"]]
    return R.one_per_key(df.select(*cols), ["row_id"])


# ---------------------------------------------------------------- projections and filters


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Model, category and score of every item."""
    return items(scores(spark, folder), ["model", "category", "score"])


def replace_column(spark: SparkSession, folder: str, old: str = "vela", new: str = "Vela") -> DataFrame:
    """Items with the literal ``old`` replaced by ``new`` in the model name; the source is untouched."""
    return R.replace_column(items(scores(spark, folder), EVAL_COLUMNS), "model", replace_text(F.col("model"), old, new))


def predicate_column(spark: SparkSession, folder: str, threshold: int = 80) -> DataFrame:
    """Each item with ``high``: score at least ``threshold``; null score gives false."""
    base = items(scores(spark, folder), ["score"])
    return R.predicate_column(base, "high", F.col("score") >= F.lit(threshold))


def filter_threshold(spark: SparkSession, folder: str, threshold: int = 80) -> DataFrame:
    """Items scoring at least ``threshold``."""
    kept = R.filter_threshold(scores(spark, folder), "score", threshold)
    return items(kept, ITEM_COLUMNS)


def filter_equals(spark: SparkSession, folder: str, model: str = "vela-turbo") -> DataFrame:
    """Items of one model, by exact equality of the name."""
    kept = R.filter_equals(scores(spark, folder), "model", model)
    return items(kept, ["run_id", "model", "category", "score", "passed", "tokens"])


def filter_high_pass(spark: SparkSession, folder: str, threshold: int = 80) -> DataFrame:
    """Items that scored at least ``threshold`` and were marked passed."""
    return items(R.filter_high_pass(scores(spark, folder), threshold), ITEM_COLUMNS)


def filter_expression(spark: SparkSession, folder: str, predicate: str = "score >= 80 and passed == True") -> DataFrame:
    """Items for which a SQL predicate string over column names is true."""
    return items(R.filter_expression(scores(spark, folder), predicate), ITEM_COLUMNS)


def str_contains(spark: SparkSession, folder: str, text: str = "turbo") -> DataFrame:
    """Items whose model name contains ``text`` as a literal, case-sensitive substring."""
    kept = scores(spark, folder).where(contains_text(F.col("model"), text))
    return items(kept, ["model"])


def head(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` items in arrival order (``ingested_at``, then ``row_id``).

    A distributed top-k over the stored rows: each partition keeps its first
    ``k`` rows and only those are merged, so the table is never shuffled.
    Copies share their sort key, so ``k`` grows (doubling) until the
    candidates hold ``n`` distinct items or the whole table.
    """
    df = scores(spark, folder)
    order = [F.col("ingested_at").asc(), F.col("row_id").asc()]
    k = 2 * n
    while True:
        candidates = df.orderBy(*order).limit(k)
        got = candidates.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("row_id").alias("ids")).first()
        if got["ids"] >= n or got["rows"] < k:
            return R.one_per_key(candidates, ["row_id"]).orderBy(*order).limit(n)
        k *= 2


# ---------------------------------------------------------------- counts and sums


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows (copies included) and columns of the evaluation table."""
    return S.table_shape(scores(spark, folder))


def count_where(spark: SparkSession, folder: str, threshold: int = 80) -> DataFrame:
    """Number of distinct items that scored at least ``threshold`` and passed."""
    kept = R.filter_high_pass(scores(spark, folder), threshold).select("row_id")
    return kept.agg(F.count_distinct("row_id").alias("n"))


def total_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total tokens over all items; 0 when there are none."""
    base = items(scores(spark, folder).where(F.col("tokens").isNotNull()), ["tokens"])
    return S.total_sum(base, "tokens", "tokens_sum")


def duplicate_eval_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Items stored more than once, with the number of stored copies."""
    counts = scores(spark, folder).groupBy("row_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


# ---------------------------------------------------------------- grouped statistics


def _with_key(spark: SparkSession, folder: str, key: str, columns: list[str]) -> DataFrame:
    return items(scores(spark, folder).where(F.col(key).isNotNull()), [key, *columns])


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per exact category value, null category dropped."""
    return S.group_mean(_with_key(spark, folder, "category", ["score"]), "category", "score").orderBy("category")


def group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, max, min and non-null count of scores per category."""
    return S.group_stats(_with_key(spark, folder, "category", ["score"]), "category", "score").orderBy("category")


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: score mean, max and min, and the number of items passed."""
    return S.category_stats(_with_key(spark, folder, "category", ["score", "passed"])).orderBy("category")


def model_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact model name: mean score and total tokens."""
    return S.model_stats(_with_key(spark, folder, "model", ["score", "tokens"])).orderBy("model")


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Model statistics with provider and context limit; unlisted models keep nulls.

    Statistics are aggregated first, so the metadata join sees one row per
    model instead of one per item.
    """
    stats = S.model_stats(_with_key(spark, folder, "model", ["score", "tokens"]))
    return R.join_left(stats, read_table(spark, folder, "model_meta"))


def provider_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: models with items, items, and their mean score.

    Items are first reduced to one row of partial sums per model; only those
    rows meet the distinct (model, provider) pairs, so an item counts once
    for every provider paired with its model.
    """
    per_model = (
        _with_key(spark, folder, "model", ["score"])
        .groupBy("model")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum("score").alias("score_sum"),
            F.count("score").alias("score_n"),
        )
    )
    pairs = read_table(spark, folder, "model_meta").where(F.col("provider").isNotNull()).select("model", "provider").distinct()
    joined = per_model.join(pairs, "model")
    return joined.groupBy("provider").agg(
        F.count(F.lit(1)).alias("n_models"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_n").cast("double")).alias("score_mean"),
    )


def model_head_to_head(spark: SparkSession, folder: str, model_a: str = "vela-turbo", model_b: str = "korin-7b") -> DataFrame:
    """Per task, mean score of model A against model B; only tasks both were scored on."""
    df = scores(spark, folder).where(
        F.col("model").isin(model_a, model_b) & F.col("task").isNotNull() & F.col("score").isNotNull()
    )
    per_task = items(df, ["model", "task", "score"]).groupBy("task").agg(
        F.avg(F.when(F.col("model") == F.lit(model_a), F.col("score"))).alias("score_a"),
        F.avg(F.when(F.col("model") == F.lit(model_b), F.col("score"))).alias("score_b"),
    )
    both = per_task.where(F.col("score_a").isNotNull() & F.col("score_b").isNotNull())
    return both.withColumn("a_ahead", F.col("score_a") > F.col("score_b"))


def model_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact model and category: items, mean score and pass rate.

    One hash aggregation on the two keys after removing copies; null model
    or category rows belong to no cell. The pass rate counts passed items
    over items with a non-null verdict (null when there are none).
    """
    base = items(
        scores(spark, folder).where(F.col("model").isNotNull() & F.col("category").isNotNull()),
        ["model", "category", "score", "passed"],
    )
    return base.groupBy("model", "category").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.avg("score").alias("score_mean"),
        F.try_divide(F.count_if(F.col("passed") == F.lit(True)).cast("double"), F.count("passed").cast("double")).alias(
            "pass_rate"
        ),
    )


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def daily_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and UTC day of scoring: items, mean score, pass rate."""
    base = _with_key(spark, folder, "model", ["scored_at", "score", "passed"])
    return base.groupBy("model", utc_day("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.avg("score").alias("score_mean"),
        F.try_divide(F.count_if(F.col("passed") == F.lit(True)).cast("double"), F.count("passed").cast("double")).alias(
            "pass_rate"
        ),
    )


def top_failing_tasks(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` tasks with the most failed items, ties by task name.

    Failures per task are one hash aggregation; the top ``k`` is a
    distributed top-k, and ranks are numbered over those ``k`` rows only.
    """
    failed = scores(spark, folder).where(F.col("task").isNotNull() & (F.col("passed") == F.lit(False)))
    counts = items(failed, ["task"]).groupBy("task").agg(F.count(F.lit(1)).alias("failures"))
    top = counts.orderBy(F.desc("failures"), F.asc("task")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("failures"), F.asc("task"))).cast("bigint").alias("rank"),
        "task",
        "failures",
    )


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each model name occurs among items, most frequent first."""
    return S.value_counts(_with_key(spark, folder, "model", []), "model")


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct model names (null included) by first appearance in arrival order."""
    return S.distinct_values(scores(spark, folder), "model", ["ingested_at", "row_id"])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-null count of each stored column."""
    return S.column_profile(stored_table(spark, folder, "eval_scores"))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of score and tokens."""
    return S.describe_numeric(items(scores(spark, folder), ["score", "tokens"]), ["score", "tokens"])


def approx_distinct_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct tasks per model (copies never matter)."""
    return S.approx_distinct(scores(spark, folder).select("model", "task"), "model", "task", "n_tasks_approx")


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per model."""
    base = _with_key(spark, folder, "model", ["score"]).where(F.col("score").isNotNull())
    return S.approx_quantiles(base, "model", "score", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


# ---------------------------------------------------------------- joins


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Items paired with each metadata row of their exact model; unlisted models drop out."""
    base = items(scores(spark, folder).where(F.col("model").isNotNull()), ITEM_COLUMNS)
    return R.join_inner(base, read_table(spark, folder, "model_meta"))


def join_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Items paired with metadata rows that name a provider."""
    base = items(scores(spark, folder).where(F.col("model").isNotNull()), ITEM_COLUMNS)
    return R.join_matched(base, read_table(spark, folder, "model_meta"))


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every queued prompt with provider and context limit of its model, when listed."""
    prompts = read_table(spark, folder, "prompts").select("prompt_id", "model", "question", "stream")
    return R.join_left(prompts, read_table(spark, folder, "model_meta"))


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows that name a provider, repeated rows kept."""
    return R.filter_not_null(read_table(spark, folder, "model_meta"), "provider")


# ---------------------------------------------------------------- written reports


def group_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each category's items as its own group, written as one folder per category.

    The write is partitioned by category: every task writes its own file into
    each category folder it holds, so a category with most of the rows is
    still written in parallel. The exact category also stays a data column,
    because folder names cannot tell an empty text from a missing one and
    would re-type a category such as ``123``. Returns the written rows.
    """
    path = out or config.work_path(spark, "group_rows", folder)
    rows = S.group_rows(_with_key(spark, folder, "category", ["model", "score"]), "category", ["row_id", "model", "score"])
    rows.withColumn("category_folder", F.col("category")).write.mode("overwrite").partitionBy("category_folder").parquet(path)
    written = spark.read.schema("category string, row_id bigint, model string, score bigint, category_folder string").parquet(path)
    return written.select("category", "row_id", "model", "score")


def safety_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mean score per model within the safety category, written as a keyed report."""
    path = out or config.work_path(spark, "safety_report", folder)
    safety = R.filter_equals(scores(spark, folder), "category", schemas.SAFETY_CATEGORY).where(F.col("model").isNotNull())
    report = S.group_mean(items(safety, ["model", "score"]), "model", "score")
    sinks.write_keyed_report(report, "model", path)
    return spark.read.parquet(path).orderBy("model")


def eval_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole evaluation job.

    1. Read all scored items and keep one row per item, written once as
       ``items`` (this cuts the lineage: the copy-removing shuffle runs once
       for the report and every side output, and survives lost executors).
    2. Add provider and context limit when the metadata table exists; a
       model listed twice gives two rows; without metadata the report keeps
       the item columns only.
    3. Write the report as Parquet and as a spreadsheet CSV copy.
    4. Write the side outputs next to it: high-and-passed count, category
       statistics and model statistics.

    Returns the written report.
    """
    path = out or config.work_path(spark, "eval_report", folder)
    sinks.write_report(items(scores(spark, folder), EVAL_COLUMNS), f"{path}/items")
    unique = spark.read.schema(schemas.EVAL_SCORES).parquet(f"{path}/items")
    meta = read_table_if_exists(spark, folder, "model_meta")
    report = R.enrich_optional(unique, meta)
    sinks.write_report(report, f"{path}/report")
    written = spark.read.parquet(f"{path}/report")
    sinks.write_spreadsheet_csv(written, f"{path}/report_csv")
    sinks.write_report(S.count_where(unique, (F.col("score") >= 80) & (F.col("passed") == F.lit(True))), f"{path}/high_pass_count")
    sinks.write_report(S.category_stats(unique.where(F.col("category").isNotNull())).orderBy("category"), f"{path}/category_stats")
    sinks.write_report(S.model_stats(unique.where(F.col("model").isNotNull())).orderBy("model"), f"{path}/model_stats")
    return written


def csv_eval_report(spark: SparkSession, scores_path: str, meta_path: str, out: str) -> DataFrame:
    """The evaluation report from CSV files of items and of model metadata.

    Every record counts, also equal ones, and a model listed twice gives two rows.
    Without a metadata file the metadata columns are null. The report is written
    as a typed dataset and as CSV for spreadsheets, each replacing an earlier one.
    """
    fields = [schemas.EVAL_SCORES[c] for c in ("model", "category", "score", "passed", "tokens")]
    records = scan_csv(spark, scores_path, T.StructType(fields))
    meta_type = T.StructType([schemas.MODEL_META[c] for c in ("model", "provider", "max_tokens")])
    try:
        meta = scan_csv(spark, meta_path, meta_type)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        meta = spark.createDataFrame([], meta_type)
    sinks.write_report(records.join(meta, "model", "left"), f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    sinks.write_spreadsheet_csv(report, f"{out}/report_csv")
    return report


def run_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's mean score per category and run, beside the run before that has one.

    Runs are in order of their first scored item. Windows see one row per model,
    category and run, never single items.
    """
    rows = items(scores(spark, folder), ["run_id", "scored_at", "model", "category", "score"])
    groups = rows.groupBy("run_id", "model", "category").agg(F.avg("score").alias("score_mean"), F.min("scored_at").alias("first"))
    started = groups.groupBy("run_id").agg(F.min("first").alias("started"))
    complete = groups.where("model IS NOT NULL AND category IS NOT NULL AND score_mean IS NOT NULL")
    before = Window.partitionBy("model", "category").orderBy("started", "run_id")
    beside = complete.join(started, "run_id").select(
        "model",
        "category",
        "run_id",
        "score_mean",
        F.lag("run_id").over(before).alias("prev_run_id"),
        F.lag("score_mean").over(before).alias("prev_score_mean"),
    )
    return beside.withColumn("dropped", F.col("score_mean") < F.col("prev_score_mean"))


def suggest_model_names(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluated model names that have no metadata, with the listed names they are alike to.

    Names are alike if they differ only in Unicode compatibility forms, case, ``_``
    for ``-`` and outer white space. Each distinct name is normalised once.
    """
    config.ship_code()

    @F.arrow_udf("string")
    def plain(names: pa.Array) -> pa.Array:
        form = lambda n: unicodedata.normalize("NFKC", n).lower().replace("_", "-").strip()
        return pa.array([None if n is None else form(n) for n in names.to_pylist()], pa.string())

    counted = items(scores(spark, folder), ["model"]).where("model IS NOT NULL").groupBy("model").agg(F.count("*").alias("n_items"))
    listed = read_table(spark, folder, "model_meta").select("model").distinct()
    alike = listed.groupBy(plain("model").alias("form")).agg(F.array_sort(F.collect_set("model")).alias("suggestions"))
    unlisted = counted.join(listed, "model", "left_anti").withColumn("form", plain("model"))
    none = F.array().cast("array<string>")
    return unlisted.join(alike, "form", "left").select("model", "n_items", F.coalesce("suggestions", none).alias("suggestions"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own
# names. Each states what the job of the same name returns; tests compare
# the two. Copies of an item are identical, so ``SELECT DISTINCT`` over the
# item's columns keeps one row per ``row_id``.

SELECT_COLUMNS_SQL = "SELECT DISTINCT row_id, model, category, score FROM eval_scores"

REPLACE_COLUMN_SQL = """
SELECT DISTINCT row_id, run_id, replace(model, 'vela', 'Vela') AS model, category, task, score,
       passed, tokens, scored_at, ingested_at
FROM eval_scores
"""

PREDICATE_COLUMN_SQL = "SELECT DISTINCT row_id, score, coalesce(score >= 80, false) AS high FROM eval_scores"

FILTER_THRESHOLD_SQL = """
SELECT DISTINCT row_id, model, category, score, passed, tokens FROM eval_scores WHERE score >= 80
"""

FILTER_EQUALS_SQL = """
SELECT DISTINCT row_id, run_id, model, category, score, passed, tokens
FROM eval_scores WHERE model = 'vela-turbo'
"""

FILTER_HIGH_PASS_SQL = """
SELECT DISTINCT row_id, model, category, score, passed, tokens
FROM eval_scores WHERE score >= 80 AND passed
"""

FILTER_EXPRESSION_SQL = FILTER_HIGH_PASS_SQL

STR_CONTAINS_SQL = "SELECT DISTINCT row_id, model FROM eval_scores WHERE strpos(model, 'turbo') > 0"

HEAD_SQL = "SELECT DISTINCT * FROM eval_scores ORDER BY ingested_at, row_id LIMIT 5"

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(10 AS BIGINT) AS n_columns FROM eval_scores"

COUNT_WHERE_SQL = "SELECT count(DISTINCT row_id) AS n FROM eval_scores WHERE score >= 80 AND passed"

TOTAL_SUM_SQL = """
SELECT CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens_sum
FROM (SELECT DISTINCT row_id, tokens FROM eval_scores)
"""

DUPLICATE_EVAL_ROWS_SQL = """
SELECT row_id, count(*) AS copies FROM eval_scores GROUP BY row_id HAVING count(*) >= 2
"""

GROUP_MEAN_SQL = """
SELECT category, avg(score) AS score_mean
FROM (SELECT DISTINCT row_id, category, score FROM eval_scores)
WHERE category IS NOT NULL GROUP BY category ORDER BY category
"""

GROUP_STATS_SQL = """
SELECT category, avg(score) AS score_mean, max(score) AS score_max, min(score) AS score_min,
       count(score) AS score_count
FROM (SELECT DISTINCT row_id, category, score FROM eval_scores)
WHERE category IS NOT NULL GROUP BY category ORDER BY category
"""

CATEGORY_STATS_SQL = """
SELECT category, avg(score) AS score_mean, max(score) AS score_max, min(score) AS score_min,
       count(*) FILTER (WHERE passed) AS passed_sum
FROM (SELECT DISTINCT row_id, category, score, passed FROM eval_scores)
WHERE category IS NOT NULL GROUP BY category ORDER BY category
"""

MODEL_STATS_SQL = """
SELECT model, avg(score) AS score_mean, CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens_sum
FROM (SELECT DISTINCT row_id, model, score, tokens FROM eval_scores)
WHERE model IS NOT NULL GROUP BY model ORDER BY model
"""

MODEL_SUMMARY_SQL = """
SELECT s.model, s.score_mean, s.tokens_sum, m.provider, m.max_tokens
FROM (SELECT model, avg(score) AS score_mean, CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens_sum
      FROM (SELECT DISTINCT row_id, model, score, tokens FROM eval_scores)
      WHERE model IS NOT NULL GROUP BY model) s
LEFT JOIN model_meta m ON m.model = s.model
"""

PROVIDER_STATS_SQL = """
WITH items AS (SELECT DISTINCT row_id, model, score FROM eval_scores WHERE model IS NOT NULL),
     pairs AS (SELECT DISTINCT model, provider FROM model_meta WHERE provider IS NOT NULL)
SELECT p.provider, count(DISTINCT i.model) AS n_models, count(*) AS n_items, avg(i.score) AS score_mean
FROM items i JOIN pairs p ON p.model = i.model
GROUP BY p.provider
"""

MODEL_HEAD_TO_HEAD_SQL = """
WITH i AS (SELECT DISTINCT row_id, model, task, score FROM eval_scores
           WHERE task IS NOT NULL AND score IS NOT NULL),
     a AS (SELECT task, avg(score) AS s FROM i WHERE model = 'vela-turbo' GROUP BY task),
     b AS (SELECT task, avg(score) AS s FROM i WHERE model = 'korin-7b' GROUP BY task)
SELECT a.task, a.s AS score_a, b.s AS score_b, a.s > b.s AS a_ahead
FROM a JOIN b ON a.task = b.task
"""

DAILY_MODEL_SCORES_SQL = """
SELECT model, CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS n_items,
       avg(score) AS score_mean,
       CAST(count(*) FILTER (WHERE passed) AS DOUBLE) / nullif(count(passed), 0) AS pass_rate
FROM (SELECT DISTINCT row_id, model, scored_at, score, passed FROM eval_scores WHERE model IS NOT NULL)
GROUP BY model, day
"""

MODEL_CATEGORY_STATS_SQL = """
SELECT model, category, count(*) AS n_items, avg(score) AS score_mean,
       CAST(count(*) FILTER (WHERE passed) AS DOUBLE) / nullif(count(passed), 0) AS pass_rate
FROM (SELECT DISTINCT row_id, model, category, score, passed FROM eval_scores
      WHERE model IS NOT NULL AND category IS NOT NULL)
GROUP BY model, category
"""

TOP_FAILING_TASKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY failures DESC, task) AS BIGINT) AS rank, task, failures
FROM (SELECT task, count(*) AS failures
      FROM (SELECT DISTINCT row_id, task, passed FROM eval_scores)
      WHERE task IS NOT NULL AND passed = false GROUP BY task)
ORDER BY rank LIMIT 20
"""

VALUE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, model) AS BIGINT) AS rank, model, n
FROM (SELECT model, count(*) AS n FROM (SELECT DISTINCT row_id, model FROM eval_scores)
      WHERE model IS NOT NULL GROUP BY model)
"""

DISTINCT_VALUES_SQL = """
WITH firsts AS (
  SELECT model, ingested_at, row_id
  FROM (SELECT model, ingested_at, row_id,
               row_number() OVER (PARTITION BY model ORDER BY ingested_at, row_id) AS rn
        FROM eval_scores)
  WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY ingested_at, row_id) AS BIGINT) AS rank, model FROM firsts
"""

COLUMN_PROFILE_SQL = """
SELECT * FROM (
  SELECT 1::BIGINT AS position, 'row_id' AS column_name, 'bigint' AS data_type, count(row_id) AS non_null FROM eval_scores
  UNION ALL SELECT 2, 'run_id', 'bigint', count(run_id) FROM eval_scores
  UNION ALL SELECT 3, 'model', 'string', count(model) FROM eval_scores
  UNION ALL SELECT 4, 'category', 'string', count(category) FROM eval_scores
  UNION ALL SELECT 5, 'task', 'string', count(task) FROM eval_scores
  UNION ALL SELECT 6, 'score', 'bigint', count(score) FROM eval_scores
  UNION ALL SELECT 7, 'passed', 'boolean', count(passed) FROM eval_scores
  UNION ALL SELECT 8, 'tokens', 'bigint', count(tokens) FROM eval_scores
  UNION ALL SELECT 9, 'scored_at', 'timestamp', count(scored_at) FROM eval_scores
  UNION ALL SELECT 10, 'ingested_at', 'timestamp', count(ingested_at) FROM eval_scores)
ORDER BY position
"""

DESCRIBE_NUMERIC_SQL = """
WITH i AS (SELECT DISTINCT row_id, score, tokens FROM eval_scores)
SELECT 'count' AS summary, CAST(count(score) AS DOUBLE) AS score, CAST(count(tokens) AS DOUBLE) AS tokens FROM i
UNION ALL SELECT 'mean', avg(score), avg(tokens) FROM i
UNION ALL SELECT 'std', stddev_samp(score), stddev_samp(tokens) FROM i
UNION ALL SELECT 'min', CAST(min(score) AS DOUBLE), CAST(min(tokens) AS DOUBLE) FROM i
UNION ALL SELECT '25%', quantile_cont(score, 0.25), quantile_cont(tokens, 0.25) FROM i
UNION ALL SELECT '50%', quantile_cont(score, 0.5), quantile_cont(tokens, 0.5) FROM i
UNION ALL SELECT '75%', quantile_cont(score, 0.75), quantile_cont(tokens, 0.75) FROM i
UNION ALL SELECT 'max', CAST(max(score) AS DOUBLE), CAST(max(tokens) AS DOUBLE) FROM i
"""

JOIN_INNER_SQL = """
SELECT i.row_id, i.model, i.category, i.score, i.passed, i.tokens, m.provider, m.max_tokens
FROM (SELECT DISTINCT row_id, model, category, score, passed, tokens FROM eval_scores) i
JOIN model_meta m ON m.model = i.model
"""

JOIN_MATCHED_SQL = """
SELECT i.row_id, i.model, i.category, i.score, i.passed, i.tokens, m.provider, m.max_tokens
FROM (SELECT DISTINCT row_id, model, category, score, passed, tokens FROM eval_scores) i
LEFT JOIN model_meta m ON m.model = i.model
WHERE m.provider IS NOT NULL
"""

JOIN_LEFT_SQL = """
SELECT p.prompt_id, p.model, p.question, p.stream, m.provider, m.max_tokens
FROM prompts p LEFT JOIN model_meta m ON m.model = p.model
"""

FILTER_NOT_NULL_SQL = "SELECT model, provider, max_tokens FROM model_meta WHERE provider IS NOT NULL"

GROUP_ROWS_SQL = "SELECT DISTINCT category, row_id, model, score FROM eval_scores WHERE category IS NOT NULL"

SAFETY_REPORT_SQL = """
SELECT model, avg(score) AS score_mean
FROM (SELECT DISTINCT row_id, model, score FROM eval_scores WHERE category = '安全' AND model IS NOT NULL)
GROUP BY model ORDER BY model
"""

EVAL_REPORT_SQL = """
SELECT e.row_id, e.run_id, e.model, e.category, e.task, e.score, e.passed, e.tokens, e.scored_at,
       e.ingested_at, m.provider, m.max_tokens
FROM (SELECT DISTINCT * FROM eval_scores) e LEFT JOIN model_meta m ON m.model = e.model
"""

RUN_REGRESSIONS_SQL = """
WITH items AS (SELECT DISTINCT row_id, run_id, model, category, score, scored_at FROM eval_scores),
     runs AS (SELECT run_id, min(scored_at) AS started FROM items GROUP BY run_id),
     means AS (SELECT model, category, run_id, avg(score) AS score_mean FROM items
               WHERE model IS NOT NULL AND category IS NOT NULL AND score IS NOT NULL GROUP BY ALL),
     beside AS (SELECT means.*, lag(run_id) OVER w AS prev_run_id, lag(score_mean) OVER w AS prev_score_mean
                FROM means JOIN runs USING (run_id)
                WINDOW w AS (PARTITION BY model, category ORDER BY started, run_id))
SELECT *, score_mean < prev_score_mean AS dropped FROM beside
"""
