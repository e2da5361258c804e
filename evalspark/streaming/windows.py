"""Hourly item counts and mean scores per model over the evaluation log as a stream.

Items that arrive more than a day after they were scored are late and left
out. How late an item may come is a property of the item alone, so no watermark
decides about it: log files may be read in any order. Each micro-batch finds the
days its items were scored on and computes the windows of those days again from
the log, which is read for those days only. The windows of a day replace the
earlier ones in one commit, so a window is stored once, and a batch replayed after a
crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark import config
from evalspark.operators.relational import one_per_key
from evalspark.sources.sinks import write_report
from evalspark.sources.tables import read_table, stream_table
from evalspark.streaming.runner import run_available_now

LATENESS = "24 hours"
DAY_SECONDS = 86_400
WINDOWS = "model string, window_start timestamp, window_end timestamp, n_items long, score_mean double, day long"

# Layout of the state and outputs; a new value starts new default folders,
# so a changed job never resumes from an incompatible checkpoint.
LAYOUT = "v2"


def kept(df: DataFrame) -> DataFrame:
    """Items with a model that arrived at most a day after scoring."""
    on_time = F.col("ingested_at") <= F.col("scored_at") + F.expr(f"INTERVAL {LATENESS}")
    return df.where(F.col("model").isNotNull() & on_time).select("row_id", "model", "score", "scored_at")


def hourly(df: DataFrame) -> DataFrame:
    w = F.window("scored_at", "1 hour")
    agg = df.groupBy(w.alias("w"), "model").agg(F.count(F.lit(1)).alias("n_items"), F.avg("score").alias("score_mean"))
    return agg.select(
        "model", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_items", "score_mean"
    )


def utc_day(ts: Column) -> Column:
    """Days since 1970 in UTC, whatever the session time zone."""
    return F.floor(F.unix_seconds(ts) / F.lit(DAY_SECONDS)).cast("long")


def replace_days(folder: str, path: str):
    """A ``foreachBatch`` function computing the windows of each day a micro-batch touches."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        # One number per calendar day, however many items there are.
        days = sorted(r.day for r in kept(batch).select(utc_day(F.col("scored_at")).alias("day")).distinct().collect())
        if not days:
            return
        log = kept(read_table(batch.sparkSession, folder, "eval_scores")).where(
            F.col("scored_at").between(
                F.timestamp_seconds(F.lit(days[0] * DAY_SECONDS)), F.timestamp_seconds(F.lit((days[-1] + 1) * DAY_SECONDS))
            )
            & utc_day(F.col("scored_at")).isin(days)
        )
        windows = hourly(one_per_key(log, ["row_id"])).withColumn("day", utc_day(F.col("window_start")))
        write_report(windows.repartition("day"), path, partition_by=["day"])

    return merge


def windowed_scores_stream(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the hourly aggregation over the log in ``folder``; return all windows.

    Running it again takes up the log where the last run stopped.
    """
    base = out or config.work_path(spark, "windowed_scores_stream", folder, LAYOUT)
    path = f"{base}/windows"
    # The table exists from here on, also when the log holds nothing to keep.
    spark.createDataFrame([], WINDOWS).write.mode("append").partitionBy("day").parquet(path)
    query = (
        stream_table(spark, folder, "eval_scores", max_files_per_trigger)
        .writeStream.foreachBatch(replace_days(folder, path))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available_now(query)
    return spark.read.schema(WINDOWS).parquet(path).drop("day")
