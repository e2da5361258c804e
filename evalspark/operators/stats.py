"""Aggregations: counts, sums, grouped statistics, profiles and quantiles.

Every grouped statistic is one hash aggregation: partial aggregates are
combined inside each partition before the shuffle, so a key holding a large
share of the rows sends one small row per partition, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("bigint").alias("n_columns"))


def count_where(df: DataFrame, predicate: Column, name: str = "n") -> DataFrame:
    """Number of rows where the predicate is true; 0 on an empty table."""
    return df.agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias(name))


def total_sum(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Sum of non-null values; 0, not null, when there are none."""
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name or f"{column}_sum"))


def _groups(df: DataFrame, key: str, dropna: bool) -> DataFrame:
    return df.where(F.col(key).isNotNull()) if dropna else df


def group_mean(df: DataFrame, key: str, column: str, dropna: bool = True) -> DataFrame:
    """Mean of non-null values per key; null keys dropped unless ``dropna`` is false."""
    return _groups(df, key, dropna).groupBy(key).agg(F.avg(column).alias(f"{column}_mean"))


def group_stats(df: DataFrame, key: str, column: str, dropna: bool = True) -> DataFrame:
    """Mean, max, min and non-null count of ``column`` per key."""
    c = F.col(column)
    return (
        _groups(df, key, dropna)
        .groupBy(key)
        .agg(
            F.avg(c).alias(f"{column}_mean"),
            F.max(c).alias(f"{column}_max"),
            F.min(c).alias(f"{column}_min"),
            F.count(c).alias(f"{column}_count"),
        )
    )


def category_stats(df: DataFrame, key: str = "category") -> DataFrame:
    """Per category: score mean, max and min, and the number of items passed."""
    return (
        _groups(df, key, True)
        .groupBy(key)
        .agg(
            F.avg("score").alias("score_mean"),
            F.max("score").alias("score_max"),
            F.min("score").alias("score_min"),
            F.count_if(F.col("passed") == F.lit(True)).alias("passed_sum"),
        )
    )


def model_stats(df: DataFrame, key: str = "model") -> DataFrame:
    """Per model: mean score and total tokens (0 when none)."""
    return (
        _groups(df, key, True)
        .groupBy(key)
        .agg(
            F.avg("score").alias("score_mean"),
            F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("tokens_sum"),
        )
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value with its rank, most frequent first.

    Ties rank by value in code-point order. The rank window runs over the
    aggregated rows, one per distinct value, never over the input rows.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc(column))
    return counts.select(F.row_number().over(order).cast("bigint").alias("rank"), column, "n")


def distinct_values(df: DataFrame, column: str, order_by: Sequence[str]) -> DataFrame:
    """Distinct values (null included) ranked by first appearance.

    First appearance is the smallest ``order_by`` tuple. Its columns are settled
    one after another: a hash aggregation finds each value's smallest first
    column, and only the rows that hold it take part in the next step, so the
    input is never sorted. The rank window runs over one row per distinct value.
    """
    rows = df.select(column, *order_by)
    for name in order_by[:-1]:
        least = rows.groupBy(F.col(column).alias("value_")).agg(F.min(name).alias("least_"))
        same = F.col(column).eqNullSafe(F.col("value_")) & F.col(name).eqNullSafe(F.col("least_"))
        rows = rows.join(least, same, "left_semi")
    firsts = rows.groupBy(column).agg(*[F.min(name).alias(name) for name in order_by])
    order = Window.orderBy(*[F.asc(name) for name in order_by])
    return firsts.select(F.row_number().over(order).cast("bigint").alias("rank"), column)


def group_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows of each non-null key as one group.

    Groups may be large, so they are never gathered into one row or task:
    the result is the keyed rows, and :func:`write_groups` lays them out as
    one folder per key.
    """
    return df.where(F.col(key).isNotNull()).select(key, *columns)


def success_rate(success: Column, total: Column) -> Column:
    """Ratio of two counts; 0 when the total is 0."""
    return F.coalesce(F.try_divide(success.cast("double"), total.cast("double")), F.lit(0.0))


def column_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of every column.

    All non-null counts come from one aggregation (one scan), unpivoted into
    one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("bigint").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(_type_name(f.dataType)).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def _type_name(data_type: T.DataType) -> str:
    if isinstance(data_type, T.LongType):
        return "bigint"
    if isinstance(data_type, T.IntegerType):
        return "int"
    if isinstance(data_type, T.TimestampType):
        return "timestamp"
    return data_type.simpleString().lower()


DESCRIBE_SUMMARIES = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column.

    Quartiles interpolate linearly between the neighbouring sorted values, as
    an exact ``percentile`` does. Spark's exact percentile keeps a count per
    distinct value, not every value, so its state stays small for columns
    with few distinct values such as scores and token counts. All statistics
    come from one aggregation.
    """
    aggs = []
    for c in columns:
        col = F.col(c).cast("double")
        aggs += [
            F.count(col).cast("double").alias(f"{c}__count"),
            F.avg(col).alias(f"{c}__mean"),
            F.stddev_samp(col).alias(f"{c}__std"),
            F.min(col).alias(f"{c}__min"),
            F.percentile(col, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
            F.max(col).alias(f"{c}__max"),
        ]
    stats = df.agg(*aggs)

    def pick(c: str, summary: str) -> Column:
        if summary in ("25%", "50%", "75%"):
            return F.try_element_at(F.col(f"{c}__q"), F.lit(("25%", "50%", "75%").index(summary) + 1))
        return F.col(f"{c}__{summary}")

    rows = F.array(
        *[
            F.struct(F.lit(s).alias("summary"), *[pick(c, s).alias(c) for c in columns])
            for s in DESCRIBE_SUMMARIES
        ]
    )
    return stats.select(F.inline(rows))


def approx_quantiles(
    df: DataFrame, key: str, column: str, quantiles: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per key, each a value present in the group.

    A mergeable sketch per key: the rank error is at most ``1/accuracy`` of
    the group size, and memory per key is bounded by ``accuracy``.
    """
    q = F.percentile_approx(F.col(column), list(quantiles), accuracy)
    grouped = df.where(F.col(key).isNotNull() & F.col(column).isNotNull()).groupBy(key)
    out = grouped.agg(F.count(F.col(column)).alias("n"), q.alias("q"))
    return out.select(key, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct(df: DataFrame, key: str, column: str, name: str, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct non-null values per key (HyperLogLog++).

    Repeated rows never change a distinct count, so no de-duplication is
    needed. The default relative standard deviation of 2% keeps every
    estimate well within 10% of the exact count, with a sketch of a few
    kilobytes per key that merges across partitions.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.approx_count_distinct(F.col(column), rsd).alias(name))
    )
