"""Projections, filters, joins, set operations and ordered previews.

Predicates are ``Column`` expressions, so Catalyst pushes them into the
Parquet scan and keeps them inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evalspark.functions.text import null_or_empty

META_COLUMNS = ("provider", "max_tokens")


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows with equal keys are identical copies.

    Because copies agree in every column, removing exact duplicate rows keeps
    exactly one row per key. That is planned as a hash aggregation on the
    projected columns, with partial de-duplication inside each partition
    before the single shuffle; a ``dropDuplicates(keys)`` would keep
    ``first()`` of string columns, which forces a sort-based aggregation.
    Project the needed columns (including ``keys``) first, so the shuffle
    moves only those.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not among {df.columns}")
    return df.distinct()


def select_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns)


def replace_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """A new DataFrame with ``name`` replaced; the source is never modified."""
    return df.withColumn(name, value)


def predicate_column(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Add a boolean column that is false, never null, where the predicate is unknown."""
    return df.withColumn(name, F.coalesce(predicate, F.lit(False)))


def filter_threshold(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows whose ``column`` is at least ``threshold``; nulls drop out."""
    return df.where(F.col(column) >= F.lit(threshold))


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` differs from ``value``, a null counting as different."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def filter_high_pass(df: DataFrame, threshold: float = 80, score: str = "score", passed: str = "passed") -> DataFrame:
    """Rows that scored at least ``threshold`` and were marked passed."""
    return df.where((F.col(score) >= F.lit(threshold)) & (F.col(passed) == F.lit(True)))


def filter_null_or_empty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text is null or empty; white space alone is not empty."""
    return df.where(null_or_empty(F.col(column)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def filter_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Filter by a SQL predicate string such as ``score >= 80 and passed == True``.

    A comparison with null is not true, so such rows drop out. Column names
    outside ASCII need backticks.
    """
    return df.where(F.expr(predicate))


def _meta_join(df: DataFrame, meta: DataFrame, how: str, key: str, meta_columns: Sequence[str]) -> DataFrame:
    # Join on an explicit condition so the key is compared exactly (null never
    # matches) and the left columns keep their order. The metadata side is
    # small; the planner broadcasts it when its measured size allows and
    # shuffles both sides otherwise.
    right = meta.select(F.col(key).alias("meta_key"), *meta_columns)
    joined = df.join(right, df[key] == right["meta_key"], how)
    return joined.select(*[df[c] for c in df.columns], *[right[c] for c in meta_columns])


def join_left(df: DataFrame, meta: DataFrame, key: str = "model", meta_columns: Sequence[str] = META_COLUMNS) -> DataFrame:
    """Every left row, once per matching metadata row; no match gives nulls."""
    return _meta_join(df, meta, "left", key, meta_columns)


def join_inner(df: DataFrame, meta: DataFrame, key: str = "model", meta_columns: Sequence[str] = META_COLUMNS) -> DataFrame:
    """Left rows paired with each matching metadata row; unmatched rows drop out."""
    return _meta_join(df, meta, "inner", key, meta_columns)


def join_matched(df: DataFrame, meta: DataFrame, key: str = "model", meta_columns: Sequence[str] = META_COLUMNS) -> DataFrame:
    """:func:`join_left`, then only the pairs that name a provider."""
    return join_left(df, meta, key, meta_columns).where(F.col("provider").isNotNull())


def enrich_optional(df: DataFrame, meta: DataFrame | None, key: str = "model", meta_columns: Sequence[str] = META_COLUMNS) -> DataFrame:
    """:func:`join_left` when metadata exists, otherwise the input unchanged."""
    if meta is None:
        return df
    return join_left(df, meta, key, meta_columns)


def head(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """First ``n`` rows in the given order.

    Planned as a distributed top-k: each partition keeps its own first ``n``,
    and only those reach the final merge.
    """
    return df.orderBy(*order_by).limit(n)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Append rows by column name, keeping duplicates; missing columns are null."""
    return a.unionByName(b, allowMissingColumns=True)
