"""Fair comparison of models that were evaluated on different tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark import config
from evalspark.plans.evaluation import items, scores


def shared_tasks(models: list[str]):
    """A ``mapInPandas`` function: how much each model's tasks are shared with each other model.

    Takes one row per task with its models, their item counts and the mean score
    of the task, and returns, per part of the tasks, one row of sums per model.
    """
    place = {model: k for k, model in enumerate(models)}

    def add_up(tasks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared, expected = np.zeros((len(models), len(models))), np.zeros(len(models))
        for frame in tasks:
            for cells, mean in zip(frame["cells"], frame["task_mean"]):
                at = [place[c["model"]] for c in cells]
                counts = np.array([c["n"] for c in cells], dtype=float)
                shared[np.ix_(at, at)] += np.outer(counts, counts) / counts.sum()
                expected[at] += counts * mean
        yield pd.DataFrame({"model": models, "shared": list(shared), "expected": expected})

    return add_up


def connected(shared: np.ndarray) -> list[np.ndarray]:
    """Groups of models that share tasks, directly or through others."""
    group = np.arange(len(shared))
    while True:
        lowest = np.where(shared > 0, group, len(group)).min(axis=1, initial=len(group))
        if (lowest == group).all():
            return [np.flatnonzero(group == g) for g in np.unique(group)]
        group = lowest


def adjusted_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's mean score, and the score to expect from it on the average item of its group.

    A score is taken as the model's own level plus the ease of the task, fitted by
    least squares over all items. Models that share no task, not even through other
    models, are in different groups and cannot be compared. ``group_model`` is the
    group's first model by name.

    The eases cancel out of the equations, which leaves one equation per model.
    Spark adds them up from item counts per model and task; only that square
    table, as wide as there are model names, is solved on the driver.
    """
    config.ship_code()
    scored = scores(spark, folder).where("model IS NOT NULL AND task IS NOT NULL AND score IS NOT NULL")
    cells = items(scored, ["model", "task", "score"]).groupBy("model", "task").agg(F.count("*").alias("n"), F.sum("score").alias("total"))
    totals = cells.groupBy("model").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("model").toPandas()
    models = totals["model"].tolist()
    tasks = cells.groupBy("task").agg(
        F.collect_list(F.struct("model", "n")).alias("cells"), (F.sum("total") / F.sum("n")).alias("task_mean")
    )
    parts = tasks.select("cells", "task_mean").mapInPandas(shared_tasks(models), "model string, shared array<double>, expected double")
    sums = parts.select("model", "expected", F.posexplode("shared").alias("other", "n")).groupBy("model", "other").agg(
        F.sum("n").alias("n"), F.sum("expected").alias("expected")
    )
    table = sums.toPandas().sort_values(["model", "other"], key=lambda c: c.map(models.index) if c.name == "model" else c)
    shared = table["n"].to_numpy(float).reshape(len(models), len(models))
    counts, sum_of = totals["n"].to_numpy(float), totals["total"].to_numpy(float)
    surplus = sum_of - table["expected"].to_numpy(float).reshape(shared.shape)[:, :1].ravel()
    rows = []
    for group in connected(shared):
        n = counts[group]
        level = np.linalg.lstsq(np.diag(n) - shared[np.ix_(group, group)], surplus[group], rcond=None)[0]
        level += (sum_of[group].sum() - n @ level) / n.sum()
        first = min(models[k] for k in group)
        rows += [(models[k], first, float(sum_of[k] / counts[k]), float(x)) for k, x in zip(group, level)]
    return spark.createDataFrame(rows, "model string, group_model string, score_mean double, adjusted_score double")
