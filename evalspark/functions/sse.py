"""Fold of server-sent-event (SSE) lines into one streamed answer.

The fold works on an ordered array of lines, so a whole reply body is folded
inside its own row with higher-order functions: no explode, no shuffle, and
the work stays in the JVM. Lines of a reply that arrive as separate rows are
first gathered in order and then folded by the same expressions, so both
paths give identical results.

Rules, in order:

1. Keep lines that start with exactly ``data: `` (space included); the rest
   of the line is the payload. Blank, comment and ``event:`` lines drop out.
2. Stop at the first payload that trims to ``[DONE]``; later lines never count.
3. Skip payloads that are not valid JSON; the others are the parsed chunks.
4. The answer joins ``choices[0].delta.content`` of every chunk whose
   ``choices`` is a non-empty array, when that content is a non-empty string.
5. Tokens come from ``usage.total_tokens`` of the last parsed chunk only, 0 if
   it has no usage or no total; they are never summed.
6. A chunk, first choice or delta that is null or not an object, choices that
   are neither blank nor an array, content that is neither blank nor text, or a
   last chunk whose usage is null or not an object makes the reply not ok:
   answer null, tokens 0. Blank is null, false, 0 or empty. No end marker, or no chunks at all, is still ok.

The fold is split into three stages (:func:`chunks`, :func:`parts`,
:func:`result`) that callers materialise as separate columns, so each parse
and each array pass runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalspark.functions import json as J
from evalspark.functions.text import is_end_marker, sse_payload

LINE_BREAK = r"\r\n|\r|\n"


def body_lines(body: Column) -> Column:
    """Lines of an SSE body, split at any line break; a null body has no lines."""
    return F.split(F.coalesce(body, F.lit("")), LINE_BREAK)


# A data line of a body: ``data: `` at the start of the body or right after a
# line break; the payload runs to the end of that line.
_BODY_DATA_LINE = r"(?:^|(?<=[\r\n]))data: ([^\r\n]*)"


def body_payloads(body: Column) -> Column:
    """Payloads of the data lines of a whole body, in order, in one regex pass.

    Equal to splitting the body at line breaks and keeping the text after
    ``data: `` of the lines that start with it, without building the lines.
    """
    return F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(_BODY_DATA_LINE), 1)


def line_payloads(lines: Column) -> Column:
    """Payloads of the data lines among an ordered array of lines."""
    return F.transform(F.filter(lines, lambda l: l.startswith("data: ")), sse_payload)


def chunks(lines: Column) -> Column:
    """Stage 1: parsed JSON chunks before the end marker, as ``array<variant>``."""
    return payload_chunks(line_payloads(lines))


def payload_chunks(payloads: Column) -> Column:
    """Stage 1 from payloads: parsed chunks before the first end marker."""
    done_at = F.array_position(F.transform(payloads, is_end_marker), F.lit(True))
    kept = F.when(done_at > 0, F.slice(payloads, F.lit(1), done_at - 1)).otherwise(payloads)
    return F.filter(F.transform(kept, J.parse), lambda c: c.isNotNull())


def _chunk_problem(chunk: Column) -> Column:
    first = J.get(chunk, "$.choices[0]")
    delta = J.get(chunk, "$.choices[0].delta")
    content = J.get(chunk, "$.choices[0].delta.content")
    return (
        F.when(~J.is_object(chunk), F.lit("chunk is not a JSON object"))
        .when(first.isNull() & ~J.is_blank(J.get(chunk, "$.choices")), F.lit("choices is not an array"))
        .when(first.isNotNull() & ~J.is_object(first), F.lit("choices[0] is not an object"))
        .when(delta.isNotNull() & ~J.is_object(delta), F.lit("delta is null or not an object"))
        .when(content.isNotNull() & (F.schema_of_variant(content) != "STRING") & ~J.is_blank(content), F.lit("content is not text"))
    )


def _chunk_text(chunk: Column) -> Column:
    content = J.get(chunk, "$.choices[0].delta.content")
    return F.when(F.schema_of_variant(content) == "STRING", content.cast("string")).otherwise(F.lit(""))


def parts(chunk_array: Column) -> Column:
    """Stage 2: joined text, usage of the last chunk, and the first chunk problem."""
    return F.struct(
        F.array_join(F.transform(chunk_array, _chunk_text), "").alias("text"),
        J.get(F.try_element_at(chunk_array, F.lit(-1)), "$.usage").alias("usage"),
        F.try_element_at(
            F.filter(F.transform(chunk_array, _chunk_problem), lambda p: p.isNotNull()), F.lit(1)
        ).alias("chunk_problem"),
    )


def result(fold_parts: Column) -> Column:
    """Stage 3: ``struct(ok, answer, tokens, problem)`` of the fold."""
    usage = fold_parts["usage"]
    total = J.get(usage, "$.total_tokens")
    problem = F.coalesce(
        fold_parts["chunk_problem"],
        F.when(usage.isNotNull() & ~J.is_object(usage), F.lit("usage of the last chunk is null or not an object")),
    )
    tokens = F.when(usage.isNull() | total.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.try_variant_get(usage, "$.total_tokens", "bigint")
    )
    ok = problem.isNull()
    return F.struct(
        ok.alias("ok"),
        F.when(ok, fold_parts["text"]).alias("answer"),
        F.when(ok, tokens).otherwise(F.lit(0).cast("bigint")).alias("tokens"),
        problem.alias("problem"),
    )


def with_fold(df: DataFrame, lines: Column, out: str) -> DataFrame:
    """Add column ``out`` = fold of the ordered ``lines`` array, in three stages."""
    return _staged(df, chunks(lines), out)


def with_body_fold(df: DataFrame, body: Column, out: str) -> DataFrame:
    """Add column ``out`` = fold of a whole SSE body, in three stages."""
    return _staged(df, payload_chunks(body_payloads(body)), out)


def _staged(df: DataFrame, chunk_array: Column, out: str) -> DataFrame:
    return (
        df.withColumn("sse_chunks_", chunk_array)
        .withColumn("sse_parts_", parts(F.col("sse_chunks_")))
        .withColumn(out, result(F.col("sse_parts_")))
        .drop("sse_chunks_", "sse_parts_")
    )
