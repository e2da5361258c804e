"""Success rate of the endpoint per model in five-minute windows, while replies arrive.

Every micro-batch stores what counts about its attempts, without their bodies, in
a folder of its own, so a batch replayed after a crash replaces itself. The
windows of the days it touches are then computed again from these records. A
window is shown from its first attempt on, and late attempts correct it, in
whatever order they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark import config, schemas
from evalspark.functions.json import allow_repeated_keys
from evalspark.operators.inference import classify_replies
from evalspark.sources.sinks import write_report
from evalspark.sources.tables import read_table, stream_table
from evalspark.streaming.runner import run_available_now
from evalspark.streaming.windows import utc_day

WINDOW_SECONDS = 300
LEAST_RATE = 0.75
ATTEMPTS = "reply_id long, prompt_id long, window_start timestamp, success boolean, day long, batch long"
WINDOWS = "model string, window_start timestamp, n_attempts long, success_rate double, alarm boolean, day long"


def attempt_records(replies: DataFrame) -> DataFrame:
    """Id, prompt, window, success and day of each attempt."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / WINDOW_SECONDS) * WINDOW_SECONDS)
    return classify_replies(replies, keep=("received_at",)).select(
        "reply_id",
        "prompt_id",
        start.alias("window_start"),
        (F.col("status") == F.lit(schemas.SUCCESS)).alias("success"),
        utc_day(F.col("received_at")).alias("day"),
    )


def health(attempts: DataFrame, prompts: DataFrame, least: float = LEAST_RATE) -> DataFrame:
    """Attempts, success rate and alarm per model and window; an attempt stored twice counts once."""
    once = attempts.select("reply_id", "prompt_id", "window_start", "success", "day").distinct()
    rate = F.count_if("success") / F.count(F.lit(1))
    return (
        once.join(prompts.select("prompt_id", "model"), "prompt_id")
        .groupBy("model", "window_start", "day")
        .agg(F.count(F.lit(1)).alias("n_attempts"), rate.alias("success_rate"))
        .select("model", "window_start", "n_attempts", "success_rate", (F.col("success_rate") < F.lit(least)).alias("alarm"), "day")
    )


def update_windows(folder: str, base: str):
    """A ``foreachBatch`` function that stores a micro-batch's attempts and corrects their windows."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = attempt_records(batch).withColumn("batch", F.lit(batch_id).cast("long"))
        write_report(records.hint("rebalance", "day"), f"{base}/attempts", partition_by=["batch", "day"])
        stored = spark.read.schema(ATTEMPTS).parquet(f"{base}/attempts")
        # One number per calendar day, however many attempts there are.
        days = [r.day for r in stored.where(F.col("batch") == F.lit(batch_id)).select("day").distinct().collect()]
        if days:
            windows = health(stored.where(F.col("day").isin(days)), read_table(spark, folder, "prompts"))
            write_report(windows.hint("rebalance", "day"), f"{base}/windows", partition_by=["day"])

    return merge


def endpoint_health_stream(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Follow the raw replies in ``folder``; return all windows. A later run takes up where this one stops."""
    base = out or config.work_path(spark, "endpoint_health_stream", folder)
    allow_repeated_keys(spark)
    # The table exists from here on, also before any attempt.
    spark.createDataFrame([], WINDOWS).write.mode("append").partitionBy("day").parquet(f"{base}/windows")
    query = (
        stream_table(spark, folder, "raw_replies", max_files_per_trigger)
        .writeStream.foreachBatch(update_windows(folder, base))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available_now(query)
    return spark.read.schema(WINDOWS).parquet(f"{base}/windows").drop("day")
