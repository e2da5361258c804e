"""Text and label expressions over columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evalspark import schemas

# Default name of the tracing service the greeting template welcomes to.
DEFAULT_SERVICE = "LangSmith"

_SSE_DATA_PREFIX = "data: "
_SSE_END_MARKER = "[DONE]"


def contains_text(col: Column, text: str) -> Column:
    """Case-sensitive literal substring test; null stays null."""
    return F.contains(col, F.lit(text))


def matches_pattern(col: Column, pattern: str) -> Column:
    """Case-sensitive regular-expression search anywhere in the text."""
    return col.rlike(pattern)


def replace_text(col: Column, old: str, new: str) -> Column:
    """Replace every occurrence of the literal ``old`` (not a pattern)."""
    return F.replace(col, F.lit(old), F.lit(new))


def preview(col: Column, length: int = 30, suffix: str = "...") -> Column:
    """First ``length`` code points followed by ``suffix``, added even to short text."""
    return F.concat(F.substring(col, 1, length), F.lit(suffix))


def mode_label(stream: Column) -> Column:
    """Label the reply mode: streamed when the flag is true, plain otherwise."""
    return F.when(F.coalesce(stream, F.lit(False)), F.lit(schemas.STREAMED_LABEL)).otherwise(
        F.lit(schemas.PLAIN_LABEL)
    )


def render_template(question: Column, service: str = DEFAULT_SERVICE) -> Column:
    """Greeting line, newline, then a context sentence around the question.

    The question is inserted unchanged; a null question gives null.
    """
    return F.concat(
        F.lit("Hello, "),
        question,
        F.lit(f"! Welcome to {service}.\n相关知识："),
        question,
        F.lit(" 是 AI 测试中的重要概念。"),
    )


def format_percent(ratio: Column, decimals: int = 1) -> Column:
    """Ratio as a percentage text, rounded half to even: 1/16 gives ``6.2%``.

    ``format_number`` rounds the exact double half to even, as a ``.1%``
    format spec does; rates never reach a thousands separator.
    """
    return F.concat(F.format_number(ratio * F.lit(100.0), decimals), F.lit("%"))


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def null_or_empty(col: Column) -> Column:
    """True when the text is null or the empty string; white space is not empty."""
    return F.coalesce(col, F.lit("")) == F.lit("")


def sse_payload(line: Column) -> Column:
    """Text after ``data: `` (space included); null for any other line."""
    return F.when(line.startswith(_SSE_DATA_PREFIX), F.substring(line, len(_SSE_DATA_PREFIX) + 1, 1 << 30))


def is_end_marker(payload: Column) -> Column:
    """True when the payload trims to the end-of-stream marker."""
    trimmed = F.when(payload.contains(_SSE_END_MARKER), strip_white_space(payload) == F.lit(_SSE_END_MARKER))
    return F.coalesce(trimmed, F.lit(False))
