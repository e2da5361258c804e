"""Shards of nearly equal bytes in the order of a key, by histogram sort.

Rows are ordered by id, and by their place in the table where ids are equal, so
even one id that holds much of the table can be split. To find where one shard
ends and the next begins, every task counts the bytes and rows between a few
hundred candidate keys. The totals narrow the range in which each boundary must
lie, and candidates inside these ranges are counted next, until the bytes below
each boundary are as wanted. Only then do the rows move, once.

Large shards are cut into pieces in the same way, so that no task receives more
than a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, map_batches, written

SHARDS = 8
TOLERANCE = 0.001
PIECE_BYTES = 16 << 20
MOST_PIECES = 100_000
PROBES = 4096


def _sort_keys(ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Ids and places as strings of 16 bytes in the same order."""
    both = np.empty((len(ids), 2), ">u8")
    both[:, 0] = ids.astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    both[:, 1] = places
    return both.view("S16").ravel()


def _as_keys(numbers: list[int]) -> np.ndarray:
    return np.array([n.to_bytes(16, "big") for n in numbers], "S16")


def count_between(rows: DataFrame, probes: list[int]) -> np.ndarray:
    """Bytes and rows below each of the ascending ``probes``, over all of ``rows`` (id, place, size)."""
    keys = _as_keys(probes)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(keys) + 1, 2), np.int64)
        for batch in batches:
            ids, places, sizes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            np.add.at(total, np.searchsorted(keys, _sort_keys(ids, places), side="right"), np.stack([sizes, np.ones_like(sizes)], 1))
        used = np.flatnonzero(total[:, 1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["bin", "size", "n"])

    bins = map_batches(rows.select("id", "place", "size"), histogram, "bin long, size long, n long")
    counts = np.zeros((len(keys) + 1, 2), np.int64)
    for r in bins.groupBy("bin").agg(F.sum("size"), F.sum("n")).collect():
        counts[r[0]] = r[1:]
    return np.cumsum(counts, axis=0)[:-1]


def find_boundaries(rows: DataFrame, wanted: list[tuple[float, float]], total: tuple[int, int]) -> list[tuple[int, int]]:
    """For each ``(bytes, tolerance)`` a key with so many bytes below it, and the rows below it.

    ``total`` is the number of bytes and rows in all. A boundary is settled when
    its bytes are within the tolerance or when a single row is left between the
    nearest keys counted.
    """
    known = {0: (0, 0), 1 << 128: total}
    least, most = rows.agg(F.min("id"), F.max("id")).first()
    probes = {(least + (1 << 63)) << 64, (most + 1 + (1 << 63)) << 64} - known.keys()
    while True:
        ordered = sorted(probes)
        known |= zip(ordered, map(tuple, count_between(rows, ordered).tolist()))
        keys = sorted(known)
        below = np.array([known[k][0] for k in keys])
        found, open_ranges = [], set()
        for size, tolerance in wanted:
            high = int(np.clip(np.searchsorted(below, size), 1, len(keys) - 1))
            low = high - 1
            nearest = min(low, high, key=lambda k: abs(below[k] - size))
            found.append((keys[nearest], known[keys[nearest]][1]))
            if abs(below[nearest] - size) > tolerance and known[keys[high]][1] - known[keys[low]][1] > 1:
                open_ranges.add((keys[low], keys[high]))
        if not open_ranges:
            return found
        each = max(1, PROBES // len(open_ranges))
        probes = {low + (high - low) * k // (each + 1) for low, high in open_ranges for k in range(1, each + 1)} - known.keys()


def shard_by_bytes(
    docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text", piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """All rows of ``docs`` with their ``shard`` (from 0) and ``slot`` in it (from 0, without gaps).

    A row's size is the bytes of its text in UTF-8 plus 1. Ids ascend over the
    shards, which differ in size by about a row or a thousandth of a shard. Rows
    without an id come first, a null text counts as empty, and rows that repeat
    an id keep the order of the table, which must be a stored one as it is read
    twice. Columns of ``docs`` named like the new ones are replaced. An empty
    table gives an empty result.
    """
    docs = docs.drop("shard", "slot").withColumn("_place", F.monotonically_increasing_id())
    first_id = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    size = F.coalesce(F.octet_length(F.col(text_column)), F.lit(0)).cast("long") + 1
    rows = written(docs.select(first_id.alias("id"), F.col("_place").alias("place"), size.alias("size")), "sizes")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    pieces = max(1, min(MOST_PIECES, total[0] // piece_bytes) // shards)
    share = total[0] / (shards * pieces)
    wanted = [(k * share, share * (0.1 if k % pieces else TOLERANCE * pieces)) for k in range(1, shards * pieces)]
    boundaries = find_boundaries(rows, wanted, tuple(total)) if total[1] and wanted else []
    keys = _as_keys([key for key, _ in boundaries])
    before = np.array([0] + [n for _, n in boundaries])
    in_shard = before - before[np.arange(len(before)) // pieces * pieces]

    @F.pandas_udf("piece int, shard int, before long")
    def placed(ids: pd.Series, places: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(keys, _sort_keys(ids.to_numpy(np.int64), places.to_numpy(np.int64)), side="right")
        return pd.DataFrame({"piece": piece, "shard": piece // pieces, "before": in_shard[piece]})

    within = Window.partitionBy("_to.shard", "_to.piece").orderBy(first_id, "_place")
    return (
        docs.withColumn("_to", placed(first_id, "_place"))
        .withColumn("slot", F.col("_to.before") + F.row_number().over(within) - 1)
        .withColumn("shard", F.col("_to.shard"))
        .drop("_to", "_place")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``law`` says what the shards have in common, their ``bytes``. Boundaries
    follow the data, so ``grown_shard``, the place with one shard more, is null.
    """
    text = F.coalesce("text", F.lit(""))
    return shard_by_bytes(corpus_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
