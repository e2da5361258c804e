"""Batch inference: request bodies, the distributed endpoint call, and the
classification of stored replies into uniform result rows.

Only :func:`call_endpoint` runs Python (one HTTP call per prompt inside
``mapInPandas``). Everything after the call reads the stored raw replies and
runs as JVM expressions, so parsing can be repeated or changed without ever
sending a prompt again.
"""

from __future__ import annotations

import json
import os
import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evalspark import config, schemas
from evalspark.functions import json as J
from evalspark.functions import sse
from evalspark.functions.text import null_or_empty

# ---------------------------------------------------------------- requests


def request_body(model: Column, question: Column, stream: Column) -> Column:
    """Chat-completions request JSON for one prompt.

    One user message holds the question character for character (JSON null
    when the question is null). A streamed prompt also asks for
    ``stream: true`` and usage in the last chunk; a plain one (false or null
    flag) carries neither key.
    """
    messages = F.array(F.struct(F.lit("user").alias("role"), question.alias("content")))
    keep_nulls = {"ignoreNullFields": "false"}
    plain = F.to_json(F.struct(model.alias("model"), messages.alias("messages")), keep_nulls)
    streamed = F.to_json(
        F.struct(
            model.alias("model"),
            messages.alias("messages"),
            F.lit(True).alias("stream"),
            F.struct(F.lit(True).alias("include_usage")).alias("stream_options"),
        ),
        keep_nulls,
    )
    return F.when(F.coalesce(stream, F.lit(False)), streamed).otherwise(plain)


def build_requests(prompts: DataFrame) -> DataFrame:
    """``(prompt_id, request)`` for every prompt; no credential is ever a column."""
    return prompts.select("prompt_id", request_body(F.col("model"), F.col("question"), F.col("stream")).alias("request"))


# ---------------------------------------------------------------- the call

RAW_ATTEMPT = T.StructType(
    [
        T.StructField("prompt_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("stream", T.BooleanType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("failure", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


class EndpointTimeout(Exception):
    """The endpoint did not answer within the time limit."""


class EndpointUnreachable(Exception):
    """No connection to the endpoint could be made or kept."""


# A transport sends one request body and returns (status code, body text).
Transport = Callable[[str, bytes, dict, bool, float], tuple[int, str]]


def urllib_transport(url: str, body: bytes, headers: dict, stream: bool, timeout: float) -> tuple[int, str]:
    """Send one POST with the standard library; the whole reply body is returned as text."""
    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")
    except (socket.timeout, TimeoutError) as exc:
        raise EndpointTimeout(str(exc)) from exc
    except (urllib.error.URLError, ConnectionError, OSError) as exc:
        if isinstance(getattr(exc, "reason", None), TimeoutError):  # the connection itself timed out
            raise EndpointTimeout(str(exc)) from exc
        raise EndpointUnreachable(str(exc)) from exc


def unconfigured_transport(url: str, body: bytes, headers: dict, stream: bool, timeout: float) -> tuple[int, str]:
    """Transport used when no endpoint is configured: every call fails to connect."""
    raise EndpointUnreachable("no endpoint configured")


def echo_transport(url: str, body: bytes, headers: dict, stream: bool, timeout: float) -> tuple[int, str]:
    """Transport for rehearsals: answers with the question itself and sends nothing.

    The reply comes in the requested mode and counts one token per character; a
    question that is null is refused with status 400.
    """
    content = json.loads(body)["messages"][0]["content"]
    if content is None:
        return 400, json.dumps({"error": {"message": "content is null"}})
    usage = {"total_tokens": len(content)}
    if not stream:
        return 200, json.dumps({"choices": [{"message": {"role": "assistant", "content": content}}], "usage": usage})
    chunks = [{"choices": [{"delta": {"content": content}}]}, {"choices": [], "usage": usage}]
    return 200, "".join(f"data: {json.dumps(c)}\n\n" for c in chunks) + "data: [DONE]\n\n"


@dataclass(frozen=True)
class Endpoint:
    """Where and how to call the chat-completions endpoint.

    The API key is read on the executor from the environment variable named
    ``key_env``; it never enters a DataFrame, a plan or a log.
    """

    url: str | None = None
    key_env: str = "CHAT_API_KEY"
    plain_timeout_s: float = 30.0
    stream_timeout_s: float = 60.0
    pause_s: float = 0.5


def _attempt_rows(endpoint: Endpoint, transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def call_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = os.environ.get(endpoint.key_env, "")
        headers = {"Authorization": f"Bearer {key}", "Content-Type": "application/json"}
        url = endpoint.url or ""
        for pdf in batches:
            out = []
            for prompt_id, attempt, stream, request in zip(pdf["prompt_id"], pdf["attempt"], pdf["stream"], pdf["request"]):
                streamed = bool(stream) if stream is not None and not pd.isna(stream) else False
                timeout = endpoint.stream_timeout_s if streamed else endpoint.plain_timeout_s
                status, body, failure, sent = None, None, None, True
                try:
                    status, body = transport(url, str(request).encode("utf-8"), headers, streamed, timeout)
                except EndpointTimeout as exc:
                    failure = f"ReadTimeout: {exc} (limit {timeout:g}s)"
                except EndpointUnreachable as exc:
                    failure = f"ConnectionError: {exc}"
                    sent = endpoint.url is not None
                except Exception as exc:  # one bad call must never fail the task
                    failure = f"{type(exc).__name__}: {exc}"
                out.append((prompt_id, attempt, streamed, status, body, failure, pd.Timestamp.now(tz="UTC")))
                if sent and endpoint.pause_s > 0:
                    time.sleep(endpoint.pause_s)
            frame = pd.DataFrame(out, columns=RAW_ATTEMPT.fieldNames())
            frame["http_status"] = frame["http_status"].astype("Int32")
            frame["attempt"] = frame["attempt"].astype("int32")
            yield frame

    return call_partition


def call_endpoint(
    pending: DataFrame,
    endpoint: Endpoint,
    transport: Transport | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """One attempt per input prompt: ``(prompt_id, attempt, stream, http_status, body, failure, received_at)``.

    ``pending`` holds ``prompt_id, model, question, stream`` and optionally
    ``attempt`` (default 1). Request bodies are built in the JVM; rows are
    spread over ``parallelism`` tasks, each calling the endpoint one prompt at
    a time with a pause after each call, so the request rate stays below
    ``parallelism / pause``. Every input row yields exactly one output row,
    also when the call fails. Filter prompts before this step: no filter can
    pass through the Python stage.
    """
    config.ship_code()
    transport = transport or (urllib_transport if endpoint.url else unconfigured_transport)
    attempt = F.col("attempt").cast("int") if "attempt" in pending.columns else F.lit(1)
    requests = pending.select(
        "prompt_id",
        attempt.alias("attempt"),
        F.coalesce(F.col("stream"), F.lit(False)).alias("stream"),
        request_body(F.col("model"), F.col("question"), F.col("stream")).alias("request"),
    )
    if parallelism:
        requests = requests.repartition(parallelism)
    return requests.mapInPandas(_attempt_rows(endpoint, transport), RAW_ATTEMPT)


def with_reply_ids(attempts: DataFrame) -> DataFrame:
    """Give each attempt a stable id derived from ``(prompt_id, attempt)``."""
    return attempts.select(F.xxhash64("prompt_id", "attempt").alias("reply_id"), *attempts.columns)


# ---------------------------------------------------------------- parsing


def parse_completions(replies: DataFrame) -> DataFrame:
    """``reply_id, ok, answer, tokens`` of plain chat-completion bodies."""
    parsed = replies.withColumn("reply_v_", J.parse(F.col("body"))).withColumn(
        "completion_", J.completion_fields(F.col("reply_v_"))
    )
    return parsed.select("reply_id", "completion_.ok", "completion_.answer", "completion_.tokens")


def assemble_streams(replies: DataFrame) -> DataFrame:
    """``reply_id, ok, answer, tokens`` of streamed bodies, each folded in its own row."""
    folded = sse.with_body_fold(replies, F.col("body"), "fold_")
    return folded.select("reply_id", "fold_.ok", "fold_.answer", "fold_.tokens")


def extract_reply_fields(replies: DataFrame) -> DataFrame:
    """``reply_id, is_json, model, finish_reason, total_tokens`` of plain bodies."""
    parsed = replies.withColumn("reply_v_", J.parse(F.col("body"))).withColumn(
        "fields_", J.extract_fields(F.col("reply_v_"))
    )
    return parsed.select("reply_id", "fields_.*")


def classify_replies(replies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map every reply attempt to the uniform result row.

    Columns: ``reply_id, prompt_id, stream, status, http_status, answer,
    tokens`` plus ``keep``. The first rule that applies wins: a read timeout,
    a connection failure, any other failure, a missing or non-200 code (201
    included), then the body parsed by reply mode; a body that does not parse
    is an unknown error with a null code. Errors carry their message as the
    answer and 0 tokens. Bodies are parsed only for rows that reach that step.
    """
    failure = F.col("failure")
    code = F.col("http_status")
    streamed = F.coalesce(F.col("stream"), F.lit(False))
    parse_body = failure.isNull() & (code == F.lit(200))
    staged = (
        replies.withColumn("reply_v_", F.when(parse_body & ~streamed, J.parse(F.col("body"))))
        .withColumn("sse_chunks_", F.when(parse_body & streamed, sse.payload_chunks(sse.body_payloads(F.col("body")))))
        .withColumn("sse_parts_", sse.parts(F.col("sse_chunks_")))
        .withColumn(
            "parsed_",
            F.when(streamed, sse.result(F.col("sse_parts_"))).otherwise(J.completion_fields(F.col("reply_v_"))),
        )
    )
    parsed = F.col("parsed_")
    success = F.coalesce(parse_body & parsed["ok"], F.lit(False))
    answer = (
        F.when(failure.startswith("ReadTimeout"), F.lit(schemas.TIMEOUT_ANSWER))
        .when(failure.startswith("ConnectionError"), F.lit(schemas.CONNECTION_ANSWER))
        .when(failure.isNotNull(), F.concat(F.lit(schemas.UNKNOWN_ERROR_PREFIX), failure))
        .when(code.isNull(), F.lit(schemas.UNKNOWN_ERROR_PREFIX + "no status code and no failure recorded"))
        .when(code != F.lit(200), F.concat(F.lit(schemas.NON_200_PREFIX), code.cast("string")))
        .when(parsed["ok"], parsed["answer"])
        .otherwise(F.concat(F.lit(schemas.UNKNOWN_ERROR_PREFIX), parsed["problem"]))
    )
    return staged.select(
        "reply_id",
        "prompt_id",
        F.col("stream"),
        F.when(success, F.lit(schemas.SUCCESS)).otherwise(F.lit(schemas.ERROR)).alias("status"),
        F.when(success, F.lit(200))
        .when(failure.isNull() & code.isNotNull() & (code != F.lit(200)), code)
        .cast("int")
        .alias("http_status"),
        answer.alias("answer"),
        F.when(success, parsed["tokens"]).otherwise(F.lit(0)).cast("bigint").alias("tokens"),
        *keep,
    )


def final_attempts(classified: DataFrame, payload: Sequence[str]) -> DataFrame:
    """One row per prompt: its attempt count, last attempt number and that attempt's ``payload``.

    The last attempt has the highest attempt number, ties broken by the
    larger reply id. Stored copies of an attempt are identical and count
    once (a hash de-duplication). Picking the last attempt is ``max`` of a
    struct led by ``(attempt, reply_id)``: a hash aggregation with partial
    results per partition, so even a prompt with a huge number of attempts
    sends one row per partition through the shuffle, and nothing is sorted.
    """
    unique = classified.select("prompt_id", "attempt", "reply_id", *payload).distinct()
    last = F.max(F.struct(F.col("attempt"), F.col("reply_id"), *[F.col(c) for c in payload]))
    return unique.groupBy("prompt_id").agg(F.count(F.lit(1)).alias("n_attempts"), last.alias("last_")).select(
        "prompt_id",
        "n_attempts",
        F.col("last_")["attempt"].alias("attempt"),
        *[F.col("last_")[c].alias(c) for c in payload],
    )


# ---------------------------------------------------------------- totals rows


def totals_answer(n_rows: Column, n_success: Column, tokens: Column) -> Column:
    """Answer text of a totals row, numbers in plain decimal."""
    return F.format_string(schemas.TOTALS_ANSWER_FORMAT, n_rows, n_success, tokens)


def totals_rows(data_rows: DataFrame, key: str) -> DataFrame:
    """One totals row per ``key`` from its data rows, taken before it is appended.

    Columns: ``key, n_rows, n_success, tokens, question, answer``. Null
    tokens count as 0. One hash aggregation with partial sums per partition.
    """
    agg = data_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status") == F.lit(schemas.SUCCESS)).alias("n_success"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
    )
    return agg.select(
        key,
        "n_rows",
        "n_success",
        "tokens",
        F.lit(schemas.TOTALS_MARKER).alias("question"),
        totals_answer(F.col("n_rows"), F.col("n_success"), F.col("tokens")).alias("answer"),
    )


def is_totals_row(question: Column, status: Column) -> Column:
    """The totals row: marker question and a null or empty status."""
    return F.coalesce((question == F.lit(schemas.TOTALS_MARKER)) & null_or_empty(status), F.lit(False))
