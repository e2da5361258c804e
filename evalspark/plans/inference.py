"""Batch-inference jobs over queued prompts, raw replies and streamed lines.

Raw replies are the only record of what the endpoint said. Every job here
derives its rows from them (or from the prompts), never by calling the
endpoint again; :func:`batch_call` is the one job that calls it, and it
stores each attempt once.

Stored copies of a reply share its ``reply_id`` and are identical, so jobs
classify first (a map-only step) and remove copies afterwards: the shuffle
then moves the small classified rows instead of the reply bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evalspark import config, schemas
from evalspark.functions import sse
from evalspark.functions.json import allow_repeated_keys
from evalspark.functions.text import (
    is_end_marker,
    mode_label as mode_label_of,
    preview,
    render_template as render_template_of,
    replace_text,
    sse_payload,
)
from evalspark.operators import inference as I
from evalspark.operators import relational as R
from evalspark.sources import sinks
from evalspark.sources.tables import read_table

RAW_REPLY_COLUMNS = schemas.RAW_REPLIES.fieldNames()


def prompts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prompts")


def replies(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Reply attempts of the table, followed by those in ``store`` when one is given."""
    allow_repeated_keys(spark)
    table = read_table(spark, folder, "raw_replies")
    return table if store is None else table.select(*RAW_REPLY_COLUMNS).unionByName(stored_replies(spark, store))


def stored_replies(spark: SparkSession, store: str) -> DataFrame:
    """Reply attempts stored by :func:`batch_call` or :func:`raw_reply_store`."""
    return spark.read.schema(schemas.RAW_REPLIES).parquet(store).select(*RAW_REPLY_COLUMNS)


def prompt_table(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts to send: id (which also orders them), batch, model, question and
    each prompt's own stream flag."""
    return prompts(spark, folder).select("prompt_id", "batch_id", "model", "question", "stream")


# ---------------------------------------------------------------- prompts


def filter_null_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts whose question is null or empty; white space alone is not empty."""
    return R.filter_null_or_empty(prompts(spark, folder), "question").select("prompt_id", "batch_id", "question")


def str_replace(spark: SparkSession, folder: str, old: str = "？", new: str = "?") -> DataFrame:
    """Questions with every full-width question mark replaced by an ASCII one."""
    return prompts(spark, folder).select("prompt_id", replace_text(F.col("question"), old, new).alias("question"))


def str_preview(spark: SparkSession, folder: str, length: int = 30) -> DataFrame:
    """First ``length`` code points of each question followed by ``...``."""
    return prompts(spark, folder).select("prompt_id", preview(F.col("question"), length).alias("preview"))


def mode_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each prompt labelled streamed or plain."""
    return prompts(spark, folder).select("prompt_id", mode_label_of(F.col("stream")).alias("mode"))


def render_template(spark: SparkSession, folder: str, service: str | None = None) -> DataFrame:
    """Greeting and context templates filled from each question."""
    args = {} if service is None else {"service": service}
    return prompts(spark, folder).select("prompt_id", render_template_of(F.col("question"), **args).alias("text"))


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Chat-completions request body of every queued prompt."""
    return I.build_requests(prompts(spark, folder))


def repeated_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Question texts held by two or more prompts, compared exactly."""
    counts = prompts(spark, folder).where(F.col("question").isNotNull()).groupBy("question").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.where(F.col("n") >= 2)


def resume_pending_prompts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Prompts with no stored attempt at all: the ones a restarted run must still send."""
    sent = replies(spark, folder, store).select("prompt_id")
    return prompt_table(spark, folder).join(sent, "prompt_id", "left_anti")


# ---------------------------------------------------------------- parsing stored replies


def classified(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every stored attempt classified, copies removed (one row per ``reply_id``)."""
    rows = I.classify_replies(replies(spark, folder), keep=keep)
    return R.one_per_key(rows, ["reply_id"])


def classify_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Uniform result row of every reply attempt."""
    return classified(spark, folder)


def parse_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Answer and tokens of each plain 200 reply that came with a response."""
    plain = replies(spark, folder).where(
        (F.col("stream") == F.lit(False)) & (F.col("http_status") == F.lit(200)) & F.col("failure").isNull()
    )
    return R.one_per_key(I.parse_completions(plain.select("reply_id", "body")), ["reply_id"])


def assemble_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Answer and tokens of each streamed 200 reply, folded from its SSE body."""
    streamed = replies(spark, folder).where(
        (F.col("stream") == F.lit(True)) & (F.col("http_status") == F.lit(200)) & F.col("failure").isNull()
    )
    return R.one_per_key(I.assemble_streams(streamed.select("reply_id", "body")), ["reply_id"])


def json_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Model, finish reason and total tokens read from plain 200 bodies, tolerating bad JSON."""
    plain = replies(spark, folder).where((F.col("stream") == F.lit(False)) & (F.col("http_status") == F.lit(200)))
    return R.one_per_key(I.extract_reply_fields(plain.select("reply_id", "body")), ["reply_id"])


def filter_not_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts whose status code is not 200, a missing code included."""
    kept = R.filter_not_equals(replies(spark, folder), "http_status", 200)
    return R.one_per_key(kept.select("reply_id", "prompt_id", "attempt", "http_status", "failure"), ["reply_id"])


def strip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Payload of each ``data: `` line of the live log, with an end-marker flag."""
    lines = read_table(spark, folder, "sse_lines").where(F.col("line").startswith("data: "))
    unique = R.one_per_key(lines.select("reply_id", "seq", "line"), ["reply_id", "seq"])
    payload = sse_payload(F.col("line"))
    return unique.select("reply_id", "seq", payload.alias("payload"), is_end_marker(payload).alias("is_done"))


# ---------------------------------------------------------------- reply statistics


def reply_outcome_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per model, reply mode, status and status code."""
    rows = I.classify_replies(replies(spark, folder)).select("reply_id", "prompt_id", "stream", "status", "http_status")
    outcomes = R.one_per_key(rows, ["reply_id"])
    models = prompts(spark, folder).select("prompt_id", "model")
    return outcomes.join(models, "prompt_id").groupBy("model", "stream", "status", "http_status").agg(
        F.count(F.lit(1)).alias("n")
    )


def retry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts per number of attempts, and how many of them finally succeeded."""
    rows = I.classify_replies(replies(spark, folder), keep=("attempt",)).select("reply_id", "prompt_id", "attempt", "status")
    last = I.final_attempts(rows, ["status"])
    return last.groupBy("n_attempts").agg(
        F.count(F.lit(1)).alias("prompts"),
        F.count_if(F.col("status") == F.lit(schemas.SUCCESS)).alias("final_successes"),
    )


def reply_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from queueing to a 200 reply, per prompt model and reply mode."""
    ok = replies(spark, folder).where(F.col("http_status") == F.lit(200)).select("reply_id", "prompt_id", "stream", "received_at")
    unique = R.one_per_key(ok, ["reply_id"])
    queued = prompts(spark, folder).select("prompt_id", "model", "created_at")
    latency = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("created_at"))) / F.lit(1_000_000.0)
    return (
        unique.join(queued, "prompt_id")
        .groupBy("model", "stream")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(latency).alias("latency_mean_s"),
            F.max(latency).alias("latency_max_s"),
        )
    )


def answer_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Answer length in code points and tokens of successful attempts, per model and mode.

    The success condition is applied inside the aggregates rather than as a
    filter: a filter on classified columns would be pushed below the
    classification and repeat the whole body parse inside the predicate.
    """
    rows = R.one_per_key(
        I.classify_replies(replies(spark, folder)).select(
            "reply_id", "prompt_id", "stream", "status", F.char_length("answer").alias("n_chars"), "tokens"
        ),
        ["reply_id"],
    )
    ok = (F.col("status") == F.lit(schemas.SUCCESS)) & F.col("n_chars").isNotNull()
    models = prompts(spark, folder).select("prompt_id", "model")
    stats = (
        rows.join(models, "prompt_id")
        .groupBy("model", "stream")
        .agg(
            F.count_if(ok).alias("n"),
            F.avg(F.when(ok, F.col("n_chars"))).alias("chars_mean"),
            F.avg(F.when(ok, F.col("tokens"))).alias("tokens_mean"),
        )
    )
    return stats.where(F.col("n") > F.lit(0))


def retry_queue(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Prompts whose last attempt failed in a way worth retrying, with the next attempt number.

    Retryable: a read timeout, a lost connection, status 429 or any 5xx
    status. Other errors (a 4xx or 201 status, a body that does not parse)
    would fail the same way again and are left out. The result feeds the
    next sending round: ``prompt_id, batch_id, model, question, stream``
    from the prompt, ``attempt`` the number to send it under, and ``reason``
    the last attempt's error text. Attempts in ``store`` count as well.
    """
    rows = _classified_with_raw_code(spark, folder, store)
    last = I.final_attempts(rows, ["status", "answer", "failure", "raw_code"])
    failure, code = F.col("failure"), F.col("raw_code")
    retryable = (F.col("status") == F.lit(schemas.ERROR)) & (
        failure.startswith("ReadTimeout")
        | failure.startswith("ConnectionError")
        | (failure.isNull() & ((code == F.lit(429)) | (code >= F.lit(500))))
    )
    due = last.where(F.coalesce(retryable, F.lit(False))).select(
        "prompt_id", (F.col("attempt") + F.lit(1)).cast("int").alias("attempt"), F.col("answer").alias("reason")
    )
    return prompt_table(spark, folder).join(due, "prompt_id").select(
        "prompt_id", "batch_id", "model", "question", "stream", "attempt", "reason"
    )


def _classified_with_raw_code(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    raw = replies(spark, folder, store).withColumn("raw_code", F.col("http_status"))
    return I.classify_replies(raw, keep=("attempt", "failure", "raw_code")).select(
        "reply_id", "prompt_id", "attempt", "status", "answer", "failure", "raw_code"
    )


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: prompts, attempted, pending, and finally successful prompts."""
    rows = I.classify_replies(replies(spark, folder), keep=("attempt",)).select("reply_id", "prompt_id", "attempt", "status")
    last = I.final_attempts(rows, ["status"]).select("prompt_id", "status")
    joined = prompts(spark, folder).select("prompt_id", "batch_id").join(last, "prompt_id", "left")
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("prompts"),
        F.count_if(F.col("status").isNotNull()).alias("attempted"),
        F.count_if(F.col("status").isNull()).alias("pending"),
        F.count_if(F.col("status") == F.lit(schemas.SUCCESS)).alias("succeeded"),
    )


# ---------------------------------------------------------------- whole jobs


def inference_result_rows(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Data rows and one totals row per batch, from the stored replies.

    Each prompt with attempts gives one data row from its last attempt; each
    batch with data rows gets a totals row computed before it is appended.
    """
    rows = I.classify_replies(replies(spark, folder, store), keep=("attempt",))
    last = I.final_attempts(rows, ["stream", "status", "http_status", "answer", "tokens"])
    data = prompts(spark, folder).select("prompt_id", "batch_id", "question").join(last, "prompt_id")
    data = data.select("batch_id", "prompt_id", "question", "answer", "tokens", "stream", "status", "http_status")
    totals = I.totals_rows(data, "batch_id").select(
        "batch_id",
        F.lit(None).cast("bigint").alias("prompt_id"),
        "question",
        "answer",
        "tokens",
        F.lit(None).cast("boolean").alias("stream"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("http_status"),
    )
    return data.unionByName(totals)


def inference_report(spark: SparkSession, folder: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """The whole inference job after the calls.

    Turns stored replies into one result row per prompt plus one totals row
    per batch, writes the report partitioned by batch (replacing earlier
    reports of the same batches) and returns the written report. The
    per-batch success count, error count and token total are in
    :func:`batch_summary` (or :func:`summarize_batches` of the written report).
    With ``store``, replies that :func:`batch_call` stored there count as well.
    """
    path = out or config.work_path(spark, "inference_report", folder)
    rows = inference_result_rows(spark, folder, store)
    sinks.write_report(rows.hint("rebalance", "batch_id"), path, partition_by=["batch_id"])
    written = spark.read.schema(rows.schema).parquet(path)
    return written.select("batch_id", "prompt_id", "question", "answer", "tokens", "stream", "status", "http_status")


def summarize_batches(report: DataFrame) -> DataFrame:
    """Success count, error count and token total per batch of an inference report."""
    data = report.where(F.col("prompt_id").isNotNull())
    return data.groupBy("batch_id").agg(
        F.count_if(F.col("status") == F.lit(schemas.SUCCESS)).alias("successes"),
        F.count_if(F.col("status") == F.lit(schemas.ERROR)).alias("errors"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens_total"),
    )


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Success count, error count and token total of each inference batch.

    The numbers an inference run reports per batch, derived from the stored
    replies (one row per prompt, its last attempt) without writing anything.
    """
    return summarize_batches(inference_result_rows(spark, folder))


def raw_reply_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge raw replies into the reply store, one row per ``reply_id``.

    The merge appends only attempts the store lacks, so re-running it adds
    nothing. Later parsing reads the store. Returns the store.
    """
    path = store or config.work_path(spark, "raw_reply_store", folder)
    sinks.insert_new_rows(replies(spark, folder), path, ["reply_id"], identical_copies=True)
    return sinks.read_store(spark, path, schemas.RAW_REPLIES).select(*RAW_REPLY_COLUMNS)


def batch_call(
    spark: SparkSession,
    folder: str,
    endpoint: I.Endpoint | None = None,
    transport: I.Transport | None = None,
    parallelism: int | None = None,
    store: str | None = None,
    retry: bool = False,
    round_size: int = 50_000,
) -> DataFrame:
    """Send every pending prompt to the endpoint once and store each raw reply.

    Pending prompts are those without an attempt in the reply table or in the
    store, so a restarted run never re-sends a stored prompt. With ``retry``
    the prompts sent are those of :func:`retry_queue`, under their next attempt
    number, instead of the never-sent ones.

    Prompts are sent in rounds of about ``round_size``, each spread over
    ``parallelism`` tasks (default: the cluster's default parallelism). The
    calling stage itself appends a round's replies to the store, so an
    interrupted run loses, and sends again, one round at most. Without an
    endpoint URL (argument or the ``spark.evalspark.endpoint.url`` setting)
    nothing is sent or stored, and the prompts stay pending. Returns the store,
    which :func:`inference_report` can read.
    """
    path = store or config.work_path(spark, "batch_call", folder)
    endpoint = endpoint or I.Endpoint(url=spark.conf.get("spark.evalspark.endpoint.url", None))
    # The store exists from here on, also when nothing is sent.
    spark.createDataFrame([], schemas.RAW_REPLIES).write.mode("append").parquet(path)
    if endpoint.url or transport is not None:
        queued = retry_queue(spark, folder, path) if retry else resume_pending_prompts(spark, folder, path)
        queued = queued.select("prompt_id", "model", "question", "stream", *(["attempt"] if retry else []))
        rounds = -(-queued.count() // round_size)
        for turn in range(rounds):
            due = queued.where(F.pmod(F.xxhash64("prompt_id"), F.lit(rounds)) == F.lit(turn))
            attempts = I.call_endpoint(due, endpoint, transport, parallelism or spark.sparkContext.defaultParallelism)
            I.with_reply_ids(attempts).select(*RAW_REPLY_COLUMNS).write.mode("append").parquet(path)
    return stored_replies(spark, path)


def send_and_report(
    spark: SparkSession,
    folder: str,
    endpoint: I.Endpoint | None = None,
    transport: I.Transport | None = None,
    store: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """The whole inference run: send what has no reply yet, then report on all replies.

    Each new reply is stored before anything is parsed, and the report reads it
    from the store, so a second run sends nothing and returns the same rows.
    Without an endpoint the run is a rehearsal: :func:`~evalspark.operators.inference.echo_transport`
    answers every prompt with its own question inside the job.
    """
    path = store or config.work_path(spark, "send_and_report", folder, "replies")
    if endpoint is None and transport is None:
        endpoint, transport = I.Endpoint(url="echo:", pause_s=0.0), I.echo_transport
    batch_call(spark, folder, endpoint, transport, store=path)
    return inference_report(spark, folder, out or config.work_path(spark, "send_and_report", folder, "report"), store=path)


def _successful(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    """Classified attempts once each, their answers and tokens null unless they succeeded.

    Not filtered: a filter would repeat the parse of the body inside itself.
    """
    rows = I.classify_replies(replies(spark, folder), keep=keep)
    ok = F.col("status") == F.lit(schemas.SUCCESS)
    kept = rows.select("reply_id", "prompt_id", "stream", ok.alias("ok"), F.when(ok, F.col("answer")).alias("answer"), F.when(ok, F.col("tokens")).alias("tokens"), *keep)
    return kept


def reuse_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting prompts that a stored reply answers: the same question to the same model.

    Of all replies that fit, the latest one is taken. Replies are reduced to one
    per model and question before they meet the waiting prompts.
    """
    questions = prompts(spark, folder).where(F.col("question").isNotNull()).select("prompt_id", "model", "question")
    waiting = questions.join(replies(spark, folder).select("prompt_id"), "prompt_id", "left_anti")
    usable = F.when(F.col("answer") != F.lit(""), F.struct("received_at", "reply_id", "answer", "tokens"))
    latest = (
        _successful(spark, folder, "received_at")
        .join(questions, "prompt_id")
        .groupBy("model", "question")
        .agg(F.max(usable).alias("reply"))
        .where(F.col("reply").isNotNull())
    )
    return waiting.join(latest, ["model", "question"]).select("prompt_id", "reply.reply_id", "reply.answer", "reply.tokens")


def stream_vs_plain_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tokens of streamed and of plain successful replies, side by side for each model."""
    rows = R.one_per_key(_successful(spark, folder).drop("answer"), ["reply_id"])
    models = prompts(spark, folder).select("prompt_id", "model")
    tokens = F.col("tokens")
    stats = rows.join(models, "prompt_id").groupBy("model").agg(
        F.avg(F.when(F.col("stream"), tokens)).alias("streamed_tokens_mean"),
        F.avg(F.when(~F.col("stream"), tokens)).alias("plain_tokens_mean"),
        F.count_if("ok").alias("n"),
    )
    return stats.where(F.col("n") > F.lit(0)).drop("n")


def sse_lines_folded(lines: DataFrame) -> DataFrame:
    """Fold the live-log lines of each reply (copies removed, in ``seq`` order).

    The lines of one reply are one reply body, so gathering them into one
    array per reply is bounded by the size of a single reply.
    """
    allow_repeated_keys(lines.sparkSession)
    unique = R.one_per_key(lines.select("reply_id", "seq", "line"), ["reply_id", "seq"])
    gathered = unique.groupBy("reply_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "line"))), lambda s: s["line"]).alias("lines")
    )
    folded = sse.with_fold(gathered, F.col("lines"), "fold_")
    return folded.select("reply_id", "fold_.ok", "fold_.answer", "fold_.tokens")


def pending_token_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, its waiting prompts and the tokens that they will probably use.

    A prompt is expected to use the mean of earlier successful attempts of its
    model and reply mode, or of all of them where there are none.
    """
    attempts = R.one_per_key(_successful(spark, folder).drop("answer"), ["reply_id"])
    used = F.when(F.col("tokens") > F.lit(0), F.col("tokens"))
    past = attempts.join(prompts(spark, folder).select("prompt_id", "model"), "prompt_id").groupBy("model", "stream").agg(
        F.sum(used).alias("total"), F.count(used).alias("n")
    )
    overall = past.agg(F.try_divide(F.sum("total"), F.sum("n")).alias("mean")).scalar()
    means = past.select("model", "stream", F.try_divide("total", "n").alias("mean"))
    waiting = resume_pending_prompts(spark, folder).select("batch_id", "model", F.coalesce("stream", F.lit(False)).alias("stream"))
    groups = waiting.groupBy("batch_id", "model", "stream").agg(F.count("*").alias("n"))
    expected = groups.join(means, ["model", "stream"], "left").withColumn("mean", F.coalesce("mean", overall))
    return expected.groupBy("batch_id").agg(F.sum("n").alias("n_waiting"), F.sum(F.col("n") * F.col("mean")).alias("tokens_expected"))


def stream_stalls(spark: SparkSession, folder: str) -> DataFrame:
    """When the text of each streamed answer could be read, and the longest wait within it.

    A line can be read once it and all lines before it have arrived. Only lines
    that add text count, and only replies that fold into a non-empty answer.
    """
    log = read_table(spark, folder, "sse_lines")
    lines = R.one_per_key(log.select("reply_id", "seq", "line", "arrived_at"), ["reply_id", "seq"])
    so_far = Window.partitionBy("reply_id").orderBy("seq")
    texts = (
        lines.withColumn("chunks", sse.chunks(F.array("line")))
        .select(
            "reply_id",
            "seq",
            F.unix_micros(F.max("arrived_at").over(so_far)).alias("at"),
            F.max(F.col("line").startswith("data: ") & is_end_marker(sse_payload(F.col("line")))).over(so_far).alias("ended"),
            F.char_length(sse.parts(F.col("chunks"))["text"]).alias("n_chars"),
        )
        .where("NOT ended AND n_chars > 0")
        .select("reply_id", "at", (F.col("at") - F.lag("at").over(so_far)).alias("wait"))
    )
    # Taken as an aggregate: a plain filter on ok would parse every reply twice.
    timed = texts.join(sse_lines_folded(log).select("reply_id", "ok"), "reply_id").groupBy("reply_id").agg(
        F.count("*").alias("text_lines"),
        F.timestamp_micros(F.min("at")).alias("first_text_at"),
        ((F.max("at") - F.min("at")) / F.lit(1_000_000)).alias("reading_s"),
        (F.coalesce(F.max("wait"), F.lit(0)) / F.lit(1_000_000)).alias("longest_stall_s"),
        F.bool_and("ok").alias("ok"),
    )
    return timed.where("ok").drop("ok")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own
# names; tests compare each with the job of the same name.

FILTER_NULL_OR_EMPTY_SQL = "SELECT prompt_id, batch_id, question FROM prompts WHERE question IS NULL OR question = ''"

STR_REPLACE_SQL = "SELECT prompt_id, replace(question, '？', '?') AS question FROM prompts"

STR_PREVIEW_SQL = "SELECT prompt_id, substring(question, 1, 30) || '...' AS preview FROM prompts"

MODE_LABEL_SQL = "SELECT prompt_id, CASE WHEN stream THEN '流式' ELSE '普通' END AS mode FROM prompts"

RENDER_TEMPLATE_SQL = """
SELECT prompt_id,
       'Hello, ' || question || '! Welcome to LangSmith.' || chr(10) || '相关知识：' || question
       || ' 是 AI 测试中的重要概念。' AS text
FROM prompts
"""

BUILD_REQUESTS_SQL = """
SELECT prompt_id,
       CAST(CASE WHEN stream
            THEN json_object('model', model,
                             'messages', json_array(json_object('role', 'user', 'content', question)),
                             'stream', true, 'stream_options', json_object('include_usage', true))
            ELSE json_object('model', model,
                             'messages', json_array(json_object('role', 'user', 'content', question)))
            END AS VARCHAR) AS request
FROM prompts
"""

REPEATED_QUESTIONS_SQL = """
SELECT question, count(*) AS n FROM prompts WHERE question IS NOT NULL
GROUP BY question HAVING count(*) >= 2
"""

RESUME_PENDING_PROMPTS_SQL = """
SELECT prompt_id, batch_id, model, question, stream FROM prompts p
WHERE NOT EXISTS (SELECT 1 FROM raw_replies r WHERE r.prompt_id = p.prompt_id)
"""

FILTER_NOT_EQUALS_SQL = """
SELECT DISTINCT reply_id, prompt_id, attempt, http_status, failure
FROM raw_replies WHERE http_status IS DISTINCT FROM 200
"""

REPLY_LATENCY_STATS_SQL = """
SELECT p.model, r.stream, count(*) AS n,
       avg((epoch_us(r.received_at) - epoch_us(p.created_at)) / 1e6) AS latency_mean_s,
       max((epoch_us(r.received_at) - epoch_us(p.created_at)) / 1e6) AS latency_max_s
FROM (SELECT DISTINCT reply_id, prompt_id, stream, received_at FROM raw_replies WHERE http_status = 200) r
JOIN prompts p ON p.prompt_id = r.prompt_id
GROUP BY p.model, r.stream
"""

STRIP_PREFIX_SQL = """
SELECT DISTINCT reply_id, seq, substr(line, 7) AS payload,
       regexp_replace(substr(line, 7), '^\\s+|\\s+$', '', 'g') = '[DONE]' AS is_done
FROM sse_lines WHERE starts_with(line, 'data: ')
"""

PARSE_COMPLETION_SQL = """
WITH r AS (SELECT DISTINCT reply_id, body FROM raw_replies
           WHERE stream = false AND http_status = 200 AND failure IS NULL),
     v AS (SELECT reply_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM r),
     c AS (SELECT reply_id, j,
                  coalesce(json_type(j) = 'OBJECT'
                           AND json_type(j, '$.choices[0].message') = 'OBJECT'
                           AND json_exists(j, '$.choices[0].message.content')
                           AND (NOT json_exists(j, '$.usage') OR json_type(j, '$.usage') = 'OBJECT'),
                           false) AS ok
           FROM v)
SELECT reply_id, ok,
       CASE WHEN ok THEN json_extract_string(j, '$.choices[0].message.content') END AS answer,
       CASE WHEN NOT ok THEN 0
            WHEN NOT json_exists(j, '$.usage.total_tokens') THEN 0
            ELSE CAST(json_extract(j, '$.usage.total_tokens') AS BIGINT) END AS tokens
FROM c
"""

JSON_EXTRACT_SQL = """
WITH r AS (SELECT DISTINCT reply_id, body FROM raw_replies WHERE stream = false AND http_status = 200),
     v AS (SELECT reply_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM r),
     c AS (SELECT reply_id, j, coalesce(json_type(j) = 'OBJECT', false) AS is_json FROM v)
SELECT reply_id, is_json,
       CASE WHEN is_json THEN json_extract_string(j, '$.model') END AS model,
       CASE WHEN is_json THEN json_extract_string(j, '$.choices[0].finish_reason') END AS finish_reason,
       CASE WHEN is_json THEN coalesce(CAST(json_extract(j, '$.usage.total_tokens') AS BIGINT), 0) END
         AS total_tokens
FROM c
"""
