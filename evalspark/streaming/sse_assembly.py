"""Incremental assembly of streamed replies from the live log of SSE lines.

Lines of a reply arrive as separate rows, out of order and sometimes twice.
A stateful operator (``applyInPandasWithState``) keeps, per ``reply_id``, the
lines seen so far. A reply is emitted once its end marker and every earlier
line have arrived; from then on only a mark that it was emitted is kept, for good, so
a line that comes again, however late, never emits it again. Replies without an
end marker stay in the state, and are folded from the log when a run ends. No
time limit decides about any reply. The emitted lines are folded by the same JVM expressions
as the batch fold (:mod:`evalspark.functions.sse`), so both give identical
rows. Output goes to a Parquet file sink, whose commit log together with the
checkpoint makes a restart neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from evalspark import config
from evalspark.functions import sse
from evalspark.functions.json import allow_repeated_keys
from evalspark.plans.inference import sse_lines_folded
from evalspark.sources.tables import read_table, stream_table
from evalspark.streaming.runner import run_available_now

LINES_OUT = T.StructType(
    [T.StructField("reply_id", T.LongType()), T.StructField("lines", T.ArrayType(T.StringType()))]
)
STATE = T.StructType(
    [
        T.StructField("emitted", T.BooleanType()),
        T.StructField("seqs", T.ArrayType(T.IntegerType())),
        T.StructField("lines", T.ArrayType(T.StringType())),
    ]
)

# Layout of the state and outputs; a new value starts new default folders,
# so a changed job never resumes from an incompatible checkpoint.
LAYOUT = "v2"


def _is_end_marker(line: str) -> bool:
    return line.startswith("data: ") and line[6:].strip() == "[DONE]"


def _complete_prefix(buffer: dict[int, str]) -> int | None:
    """Position of the first end marker when every earlier line is present."""
    for seq in sorted(buffer):
        if _is_end_marker(buffer[seq]):
            return seq if all(i in buffer for i in range(seq)) else None
    return None


def assemble_lines(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The per-reply state function: buffer lines, emit a complete reply once."""
    emitted, seqs, lines = state.get if state.exists else (False, [], [])
    if emitted:
        return
    buffer = dict(zip(seqs, lines))
    for pdf in batches:
        for seq, line in zip(pdf["seq"], pdf["line"]):
            buffer.setdefault(int(seq), line)
    end = _complete_prefix(buffer)
    if end is None:
        ordered = sorted(buffer)
        state.update((False, ordered, [buffer[s] for s in ordered]))
        return
    state.update((True, [], []))
    yield pd.DataFrame({"reply_id": [int(key[0])], "lines": [[buffer[i] for i in range(end + 1)]]})


def fold_log(lines: DataFrame) -> DataFrame:
    """Streaming fold of a stream of ``(reply_id, seq, line)`` rows."""
    config.ship_code()
    allow_repeated_keys(lines.sparkSession)
    gathered = lines.select("reply_id", "seq", "line").groupBy("reply_id").applyInPandasWithState(
        assemble_lines, LINES_OUT, STATE, "append", GroupStateTimeout.NoTimeout
    )
    folded = sse.with_fold(gathered, F.col("lines"), "fold_")
    return folded.select("reply_id", "fold_.ok", "fold_.answer", "fold_.tokens")


def assemble_stream_incremental(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the incremental fold over the live log in ``folder``; return every reply's row.

    Rows the stream has emitted are final. When the log is exhausted, replies
    still waiting (no end marker yet, or lines missing) are folded in batch
    from their logged lines and returned as provisional rows; they are
    recomputed on every run and never overlap the emitted ones. Running it
    again resumes from the checkpoint.
    """
    base = out or config.work_path(spark, "assemble_stream_incremental", folder, LAYOUT)
    result, provisional = f"{base}/result", f"{base}/provisional"
    query = (
        fold_log(stream_table(spark, folder, "sse_lines", max_files_per_trigger))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(result)
    )
    run_available_now(query)
    emitted = spark.read.schema(RESULT).parquet(result)
    lines = read_table(spark, folder, "sse_lines")
    waiting = lines.join(emitted.select("reply_id"), "reply_id", "left_anti")
    sse_lines_folded(waiting).write.mode("overwrite").parquet(provisional)
    return emitted.unionByName(spark.read.schema(RESULT).parquet(provisional))


RESULT = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("answer", T.StringType()),
        T.StructField("tokens", T.LongType()),
    ]
)
