"""Report writers and the keyed insert-if-absent merge used by stores.

Every writer is a plain DataFrame write, so the work stays on the executors
and output is a folder of part files. A single output file is opt-in because
it funnels all rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTE_ORDER_MARK = "\ufeff"
KEY_BUCKET = "key_bucket"


def write_report(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a typed columnar report, replacing an earlier one at ``path``.

    With ``partition_by`` only the partitions present in ``df`` are replaced,
    so reports of other partitions (for example other batches) stay.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_keyed_report(df: DataFrame, key: str, path: str) -> None:
    """Write an aggregate with its group key as first column, ordered by that key."""
    rest = [c for c in df.columns if c != key]
    write_report(df.select(key, *rest).orderBy(key), path)


def spreadsheet_columns(df: DataFrame, byte_order_mark: bool = True) -> DataFrame:
    """Cast a table to the text a spreadsheet user expects.

    Booleans read ``True``/``False``, timestamps ``yyyy-MM-dd HH:mm:ss.ffffff+00:00`` (session zone offset),
    and the first header name starts with a byte-order mark, so each part file
    opens as UTF-8.
    """
    cols = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(field.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
        name = BYTE_ORDER_MARK + field.name if i == 0 and byte_order_mark else field.name
        cols.append(c.alias(name))
    return df.select(*cols)


def write_spreadsheet_csv(df: DataFrame, path: str, single_file: bool = False, byte_order_mark: bool = True) -> None:
    """Write CSV with header, byte-order mark, ``True``/``False`` and no index column.

    Quotes inside fields are doubled and white space is kept as it is. The
    output replaces an earlier one at ``path``.
    """
    out = spreadsheet_columns(df, byte_order_mark)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_existing(df: DataFrame, path: str) -> DataFrame | None:
    try:
        return df.sparkSession.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def store_buckets(spark, path: str, default: int) -> int:
    """Bucket count a store was created with (kept in its ``_layout`` marker)."""
    try:
        return int(spark.read.json(f"{path}/_layout").first()["buckets"])
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return default
        raise


def within_range(stored: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``stored`` whose keys are between the lowest and the highest of ``df``; Parquet skips the others unread."""
    ends = df.agg(*[end(k) for k in keys for end in (F.min, F.max)]).first()
    for k, low, high in zip(keys, ends[::2], ends[1::2]):
        stored = stored.where(F.col(k).between(F.lit(low), F.lit(high)))
    return stored


def insert_new_rows(
    df: DataFrame, path: str, keys: Sequence[str], buckets: int = 32, identical_copies: bool = False
) -> None:
    """Append the rows of ``df`` whose key is not yet stored at ``path``.

    The store is partitioned by a hash bucket of the key. Each merge reads only
    the key columns of the store, and of them only the row groups whose range
    of keys meets that of ``df``: with ids that grow over time, the latest ones. Adaptive execution sizes
    the write tasks by the data: a large bucket is written by several tasks, and
    small ones share a task. Rows repeated within ``df`` are written once. Running
    the same input again appends nothing, which makes the merge safe to
    retry after a crash. ``buckets`` applies when the store is created; its
    count is recorded in the store (``_layout``) and reused by every later
    merge, so a store is never split two ways. Choose it so that one bucket
    of the grown store stays a few hundred megabytes. With
    ``identical_copies`` (rows with equal keys are equal in every column)
    repeated rows are removed by a hash aggregation instead of keeping the
    first row per key.
    """
    spark = df.sparkSession
    keys = list(keys)
    existing = read_existing(df, path)
    count = store_buckets(spark, path, buckets) if existing is not None else buckets
    unique = df.distinct() if identical_copies else df.dropDuplicates(keys)
    fresh = unique.withColumn(KEY_BUCKET, F.pmod(F.xxhash64(*keys), F.lit(count)))
    if existing is not None:
        seen = within_range(existing, df, keys).select(KEY_BUCKET, *keys).withColumn("already_stored", F.lit(True))
        fresh = (
            fresh.join(seen, [KEY_BUCKET, *keys], "left")
            .where(F.col("already_stored").isNull())
            .drop("already_stored")
        )
    fresh = fresh.select(*df.columns, KEY_BUCKET).hint("rebalance", KEY_BUCKET)
    fresh.write.mode("append").partitionBy(KEY_BUCKET).option("compression", "zstd").parquet(path)
    if existing is None:
        spark.range(1).select(F.lit(count).alias("buckets")).write.mode("overwrite").json(f"{path}/_layout")


def read_store(df_or_spark, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a store written by :func:`insert_new_rows`, without its bucket column."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(KEY_BUCKET, T.LongType())]))
    return reader.parquet(path).drop(KEY_BUCKET)
