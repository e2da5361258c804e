"""Declared schemas of the tables the jobs read, and fixed texts of result rows.

Reading with a declared schema skips schema inference (no extra job over file
footers) and pins the types every job relies on.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVAL_SCORES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("tokens", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MODEL_META = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("max_tokens", T.LongType()),
    ]
)

PROMPTS = T.StructType(
    [
        T.StructField("prompt_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("question", T.StringType()),
        T.StructField("stream", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RAW_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("prompt_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("stream", T.BooleanType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("failure", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SSE_LINES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

RUN_RESULTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("question", T.StringType()),
        T.StructField("answer", T.StringType()),
        T.StructField("tokens", T.LongType()),
        T.StructField("stream", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

EVAL_UPLOADS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

TABLES = {
    "eval_scores": EVAL_SCORES,
    "model_meta": MODEL_META,
    "prompts": PROMPTS,
    "raw_replies": RAW_REPLIES,
    "sse_lines": SSE_LINES,
    "run_results": RUN_RESULTS,
    "eval_uploads": EVAL_UPLOADS,
}

# The six columns of a result row, in the order a report writes them.
RESULT_COLUMNS = ("question", "answer", "tokens", "stream", "status", "http_status")

# Columns a stored run report carries besides the six result columns.
REPORT_BOOKKEEPING_COLUMNS = ("run_id", "row_id", "written_at")

# Columns of one uniform classified reply row.
CLASSIFIED_REPLY = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("prompt_id", T.LongType()),
        T.StructField("stream", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("answer", T.StringType()),
        T.StructField("tokens", T.LongType()),
    ]
)

# Values of the status column.
SUCCESS = "success"
ERROR = "error"

# Question text that marks the totals row of a run report ("statistics").
TOTALS_MARKER = "【统计】"

# Answer of the totals row: "N rows, S successes, total tokens: T".
TOTALS_ANSWER_FORMAT = "共%d条, 成功%d条, 总Token: %d"

# Answer texts of error rows, as result tables spell them:
# read timeout (the text names 30 s for every limit), network failure,
# unknown error (a detail follows), non-200 status (the code follows),
# and an exception that escaped a call (a detail follows).
TIMEOUT_ANSWER = "请求超时（30秒）"
CONNECTION_ANSWER = "网络连接错误"
UNKNOWN_ERROR_PREFIX = "未知错误: "
NON_200_PREFIX = "API返回非200状态码: "
ESCAPED_ERROR_PREFIX = "外部异常: "

# Labels of the two reply modes: streamed, plain.
STREAMED_LABEL = "流式"
PLAIN_LABEL = "普通"

# Category value of safety evaluation items.
SAFETY_CATEGORY = "安全"
