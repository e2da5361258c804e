"""Typed readers of the evaluation and inference tables, and of CSV files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from evalspark import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` with its declared schema.

    The declared schema means no inference job, and Catalyst still pushes
    filters and column selections into the Parquet scan.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` with the columns and types it is stored with, declared or not."""
    return spark.read.parquet(table_path(folder, name))


def read_table_if_exists(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Like :func:`read_table`, but ``None`` when the table is absent."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return None
        raise


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of its files.

    A table stored as one file or as a folder of files both work: the path is
    matched as a pattern, so new files that land in a folder are picked up.
    """
    schema = schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    # A one-character class turns the path into a pattern that matches a single
    # file as well as a folder; the file stream source needs a pattern for files.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _is_missing_path(exc: AnalysisException) -> bool:
    condition = exc.getCondition() if hasattr(exc, "getCondition") else None
    return condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read headed UTF-8 CSV files, with or without a byte-order mark.

    With ``schema`` the columns are typed as declared; without it types are
    inferred and 32-bit integers are widened to 64 bits. ``True``/``False``
    read as booleans, doubled quotes as one quote, and quoted fields may span
    lines. Line breaks in them stay as they are, unless the records themselves
    end in CR LF: then a CR LF inside a field is read as LF.
    """
    reader = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", True)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", True).csv(path)
    return df.select(
        *[
            df[f.name].cast(T.LongType()).alias(f.name) if isinstance(f.dataType, T.IntegerType) else df[f.name]
            for f in df.schema.fields
        ]
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: T.StructType
) -> DataFrame:
    """Build a table from row dictionaries; ``schema`` fixes column order and types."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence[object]], schema: T.StructType
) -> DataFrame:
    """Build a table from equally long column lists."""
    names = schema.fieldNames()
    lengths = {len(columns[n]) for n in names}
    if len(lengths) > 1:
        raise ValueError(f"columns differ in length: {sorted(lengths)}")
    return spark.createDataFrame(list(zip(*(columns[n] for n in names))), schema)


def scan_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a written report; a missing report raises ``FileNotFoundError``."""
    try:
        if fmt == "csv":
            return scan_csv(spark, path)
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if _is_missing_path(exc):
            raise FileNotFoundError(f"no report at {path}; write the report first") from exc
        raise
