"""JSON path expressions over reply bodies.

Bodies are parsed once into Spark's ``VARIANT`` type (``try_parse_json``),
which keeps the difference between a missing key (SQL ``NULL``) and a key
holding JSON ``null`` (a variant null). Invalid JSON becomes ``NULL`` instead
of failing the task. Parse into its own column first and pass that column
to the readers below, so each body is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects with a repeated key parse, the last value winning; Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


END_OF_TEXT = "\u2404 end of text"


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; invalid text, also after a complete value, gives ``NULL``.

    Spark's parser ignores what follows the first value. So the text is parsed as
    the first element of an array whose second and last element marks its end. The
    parsed array is bound to a lambda variable, so that it is parsed once.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_OF_TEXT}"]')))
    whole = lambda v: F.when(get(v, "$[1]", "string") == F.lit(END_OF_TEXT), get(v, "$[0]"))
    return F.get(F.transform(F.array(array), whole), 0)


def get(v: Column, path: str, type_name: str = "variant") -> Column:
    """Value at ``path`` cast to ``type_name``; ``NULL`` when absent or not castable."""
    return F.try_variant_get(v, path, type_name)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object; false for null, arrays and scalars.

    Only an object casts to a struct; a one-field struct of type variant
    never fails on the field, and the cast looks up one key instead of
    copying every field.
    """
    return F.coalesce(F.try_variant_get(v, "$", "struct<probe: variant>").isNotNull(), F.lit(False))


def is_blank(v: Column) -> Column:
    """True when the variant is missing, null, false, 0 or empty."""
    kind = F.schema_of_variant(v)
    number = kind.startswith("BIGINT") | kind.startswith("DECIMAL") | kind.startswith("DOUBLE") | kind.startswith("FLOAT")
    return (
        F.when(v.isNull() | (kind == F.lit("VOID")), F.lit(True))
        .when(number, F.coalesce(get(v, "$", "double") == F.lit(0.0), F.lit(False)))
        .otherwise(F.to_json(v).isin("false", '""', "[]", "{}"))
    )


def has_key(v: Column, path: str) -> Column:
    """True when ``path`` exists, even if it holds JSON null."""
    return get(v, path).isNotNull()


def completion_fields(v: Column) -> Column:
    """Answer and token count of a parsed plain chat-completion reply.

    Returns ``struct(ok, answer, tokens, problem)``. ``ok`` needs an object
    whose ``choices[0].message`` is an object with a ``content`` key; the
    answer is that content (null when JSON null). ``usage`` may be absent
    (tokens 0) or an object (its ``total_tokens``: 0 when absent, null when
    null); ``usage`` holding null or a non-object makes the reply not ok.
    When not ok, answer is null, tokens 0, and ``problem`` says why.
    """
    message = get(v, "$.choices[0].message")
    usage = get(v, "$.usage")
    total = get(usage, "$.total_tokens")
    problem = (
        F.when(v.isNull(), F.lit("body is not valid JSON"))
        .when(~is_object(v), F.lit("body is not a JSON object"))
        .when(~is_object(message), F.lit("no choices[0].message object"))
        .when(~has_key(message, "$.content"), F.lit("no choices[0].message.content"))
        .when(usage.isNotNull() & ~is_object(usage), F.lit("usage is null or not an object"))
    )
    ok = problem.isNull()
    tokens = F.when(usage.isNull() | total.isNull(), F.lit(0).cast("bigint")).otherwise(
        F.try_variant_get(usage, "$.total_tokens", "bigint")
    )
    return F.struct(
        ok.alias("ok"),
        F.when(ok, get(message, "$.content", "string")).alias("answer"),
        F.when(ok, tokens).otherwise(F.lit(0).cast("bigint")).alias("tokens"),
        problem.alias("problem"),
    )


def extract_fields(v: Column) -> Column:
    """Top-level ``model``, ``choices[0].finish_reason`` and ``usage.total_tokens``.

    Returns ``struct(is_json, model, finish_reason, total_tokens)``: a missing
    or null step gives null for the texts and 0 for the token count; when the
    value is not a JSON object every field but ``is_json`` is null.
    """
    obj = is_object(v)
    return F.struct(
        obj.alias("is_json"),
        F.when(obj, get(v, "$.model", "string")).alias("model"),
        F.when(obj, get(v, "$.choices[0].finish_reason", "string")).alias("finish_reason"),
        F.when(obj, F.coalesce(get(v, "$.usage.total_tokens", "bigint"), F.lit(0).cast("bigint"))).alias(
            "total_tokens"
        ),
    )
