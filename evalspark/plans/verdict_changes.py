"""Verdicts that change over time: tasks that flip, and questions that broke or were fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evalspark import schemas
from evalspark.operators.inference import is_totals_row
from evalspark.plans.evaluation import items, scores, utc_day
from evalspark.sources.tables import read_table


def flaky_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks that a model both passed and failed, and how often its verdict flipped.

    One flip and ``passes_now`` false is a task that broke and stayed broken; many
    flips are a flaky one. Items are in order of scoring, then of ``row_id``.
    Flips are counted within each day first and then between days, so a task
    evaluated very often is spread over as many tasks of the job as it has days.
    """
    judged = scores(spark, folder).where("model IS NOT NULL AND task IS NOT NULL AND passed IS NOT NULL")
    verdicts = items(judged, ["model", "task", "passed", "scored_at"]).withColumn("day", utc_day("scored_at"))
    in_day = Window.partitionBy("model", "task", "day").orderBy("scored_at", "row_id")
    beside = verdicts.select(
        "model", "task", "day", "passed", F.lag("passed").over(in_day).alias("before"), F.lead("passed").over(in_day).alias("after")
    )
    days = beside.groupBy("model", "task", "day").agg(
        F.count("*").alias("n_items"),
        F.count_if(~F.col("passed")).alias("n_failed"),
        F.count_if(F.col("before") != F.col("passed")).alias("flips"),
        F.max(F.when(F.col("before").isNull(), F.col("passed"))).alias("first"),
        F.max(F.when(F.col("after").isNull(), F.col("passed"))).alias("last"),
    )
    by_day = Window.partitionBy("model", "task").orderBy("day")
    turned = (F.lag("last").over(by_day) != F.col("first")).alias("turned")
    newest = F.lead("day").over(by_day).isNull().alias("newest")
    counts = days.select("*", turned, newest).groupBy("model", "task").agg(
        F.sum("n_items").alias("n_items"),
        F.sum("n_failed").alias("n_failed"),
        (F.sum("flips") + F.count_if("turned")).alias("flips"),
        F.max(F.when(F.col("newest"), F.col("last"))).alias("passes_now"),
    )
    return counts.where("n_failed BETWEEN 1 AND n_items - 1")


def question_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions that broke or were fixed since the last run report that asked them.

    A question works in a report when all its rows there are successes. Rows are
    reduced to one per report and question before reports are put in order.
    """
    asked = read_table(spark, folder, "run_results").where(
        F.col("question").isNotNull() & ~is_totals_row(F.col("question"), F.col("status"))
    )
    works = F.bool_and(F.col("status").eqNullSafe(F.lit(schemas.SUCCESS)))
    answers = asked.groupBy("run_id", "question").agg(works.alias("works"), F.min("written_at").alias("written"))
    order = answers.groupBy("run_id").agg(F.min("written").alias("started"))
    before = Window.partitionBy("question").orderBy("started", "run_id")
    beside = answers.join(order, "run_id").select(
        "run_id", "question", "works", F.lag("run_id").over(before).alias("prev_run_id"), F.lag("works").over(before).alias("worked")
    )
    change = F.when(F.col("works"), F.lit("fixed")).otherwise(F.lit("broke")).alias("change")
    return beside.where("works != worked").select("run_id", "question", "prev_run_id", change)


# Reference SQL: what the job of the same name returns, over the tables as views.

FLAKY_TASKS_SQL = """
WITH items AS (SELECT DISTINCT row_id, model, task, passed, scored_at FROM eval_scores
               WHERE model IS NOT NULL AND task IS NOT NULL AND passed IS NOT NULL),
     beside AS (SELECT *, lag(passed) OVER w AS before FROM items
                WINDOW w AS (PARTITION BY model, task ORDER BY scored_at, row_id))
SELECT model, task, count(*) AS n_items, count(*) FILTER (NOT passed) AS n_failed,
       count(*) FILTER (before != passed) AS flips, arg_max(passed, (scored_at, row_id)) AS passes_now
FROM beside GROUP BY model, task HAVING bool_or(passed) AND NOT bool_and(passed)
"""

QUESTION_REGRESSIONS_SQL = """
WITH asked AS (SELECT * FROM run_results WHERE question IS NOT NULL
               AND NOT (question = '【统计】' AND coalesce(status, '') = '')),
     runs AS (SELECT run_id, min(written_at) AS started FROM asked GROUP BY run_id),
     answers AS (SELECT run_id, question, bool_and(coalesce(status = 'success', false)) AS works
                 FROM asked GROUP BY run_id, question),
     beside AS (SELECT answers.*, lag(run_id) OVER w AS prev_run_id, lag(works) OVER w AS worked
                FROM answers JOIN runs USING (run_id)
                WINDOW w AS (PARTITION BY question ORDER BY started, run_id))
SELECT run_id, question, prev_run_id, CASE WHEN works THEN 'fixed' ELSE 'broke' END AS change
FROM beside WHERE works != worked
"""
