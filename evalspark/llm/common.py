"""Reading of corpus tables, tables written between the steps of a job, and Python work on Arrow batches."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import evalspark
from evalspark.config import work_root

_shipped: set[str] = set()


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder of this run below the shared work folder."""
    return f"{work_root(spark)}/evalspark/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, which need not be installed on them.

    As an imported module it keeps its word caches from one task to the next.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        source = Path(evalspark.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/evalspark", "zip", source.parent, source.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def map_batches(
    df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)
