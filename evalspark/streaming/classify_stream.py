"""Classification of reply attempts as they arrive.

Classification is a stateless projection of each attempt, so each
micro-batch is classified on its own and merged into the result table by
``reply_id`` (insert if absent). A reply delivered twice is stored once, and
a batch replayed after a crash adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evalspark import config, schemas
from evalspark.functions.json import allow_repeated_keys
from evalspark.operators.inference import classify_replies
from evalspark.sources import sinks
from evalspark.sources.tables import stream_table
from evalspark.streaming.ingest import upsert_batches
from evalspark.streaming.runner import run_available_now

# Layout of the state and outputs; a new value starts new default folders,
# so a changed job never resumes from an incompatible checkpoint.
LAYOUT = "v1"


def classify_replies_stream(
    spark: SparkSession, folder: str, table: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Classify the raw replies in ``folder`` as a stream into the result table; return the table."""
    base = config.work_path(spark, "classify_replies_stream", folder, LAYOUT)
    path = table or f"{base}/results"
    allow_repeated_keys(spark)
    query = (
        stream_table(spark, folder, "raw_replies", max_files_per_trigger)
        .writeStream.foreachBatch(upsert_batches(path, ["reply_id"], prepare=classify_replies))
        .option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available_now(query)
    return sinks.read_store(spark, path, schemas.CLASSIFIED_REPLY).select(*schemas.CLASSIFIED_REPLY.fieldNames())
