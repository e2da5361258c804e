"""Continuous merge of the evaluation log into a curated table keyed by ``row_id``.

Each micro-batch drops repeated deliveries within itself and appends only the
rows whose ``row_id`` the curated table lacks (:func:`evalspark.sources.sinks.insert_new_rows`).
That merge is idempotent, so a batch replayed after a crash, or a replay of
the whole log, leaves the table unchanged. Late rows are kept whatever their
arrival time: no watermark limits how late a copy may come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evalspark import config, schemas
from evalspark.sources import sinks
from evalspark.sources.tables import stream_table
from evalspark.streaming.runner import run_available_now

# Layout of the state and outputs; a new value starts new default folders,
# so a changed job never resumes from an incompatible checkpoint.
LAYOUT = "v1"


def upsert_batches(path: str, keys: list[str], prepare=None):
    """A ``foreachBatch`` function merging each micro-batch into ``path`` by ``keys``.

    Rows with equal keys are identical copies in every log this is used for.
    ``prepare`` transforms the batch first (for example, classifies it).
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        sinks.insert_new_rows(rows, path, keys, identical_copies=True)

    return merge


def eval_scores_ingest_stream(
    spark: SparkSession, folder: str, table: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the evaluation log in ``folder`` into the curated table and return the table.

    The stream's checkpoint lives inside the table folder (``_checkpoint``,
    which table readers skip), so a table and its progress move together.
    """
    base = config.work_path(spark, "eval_scores_ingest_stream", folder, LAYOUT)
    path = table or f"{base}/curated"
    query = (
        stream_table(spark, folder, "eval_scores", max_files_per_trigger)
        .writeStream.foreachBatch(upsert_batches(path, ["row_id"]))
        .option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available_now(query)
    return sinks.read_store(spark, path, schemas.EVAL_SCORES).select(*schemas.EVAL_SCORES.fieldNames())
