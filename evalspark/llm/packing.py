"""Packing of documents into training sequences of a fixed size.

What fits together depends on lengths alone, and there are no more distinct
lengths than a sequence has tokens. So the plan is made on the Spark driver
from one count per length, however many documents there are, and says for each
combination of lengths how many sequences it fills. Executors then number the
pieces of each length and look up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, map_batches, written
from evalspark.llm.words import as_texts, slices, tokenizer_definition, word_tokenizer

SEQUENCE_TOKENS = 2048
ENCODED_BYTES = 2_000_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass
class Combination:
    """``times`` sequences that each hold pieces of these lengths."""

    lengths: list[int]
    times: int


def _times(counts: np.ndarray, lengths: list[int]) -> int:
    """How often the combination can be taken from the counts."""
    return int(min(counts[x] // lengths.count(x) for x in lengths))


def _exact_fill(counts: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths whose sum is ``gap``, longest first."""
    if counts[gap]:
        return [gap]

    def pair(total: int, most: int) -> list[int] | None:
        longer = np.arange(min(total - 1, most), (total + 1) // 2 - 1, -1)
        shorter = total - longer
        fits = (counts[longer] > 0) & (counts[shorter] > (longer == shorter))
        return [int(longer[k]), int(shorter[k])] if len(longer) and fits[k := int(np.argmax(fits))] else None

    if found := pair(gap, gap):
        return found
    for longest in np.flatnonzero(counts[:gap])[::-1]:
        if 3 * longest < gap:
            return None
        counts[longest] -= 1
        found = pair(gap - int(longest), int(longest))
        counts[longest] += 1
        if found:
            return [int(longest), *found]
    return None


def plan_sequences(counts: np.ndarray, size: int) -> list[Combination]:
    """Combinations that use up ``counts`` (pieces by length, 0 to ``size``).

    From the longest piece down, its gap is filled exactly by one, two or three
    available lengths, as often as all of them last. What has no exact
    complement is then placed by best fit: longest first, each into the
    fullest sequence that still has room.
    """
    counts = counts.astype(np.int64).copy()
    plan = [Combination([size], int(counts[size]))] if counts[size] else []
    counts[size] = 0
    rest = np.zeros_like(counts)
    for length in range(size - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1
            found = _exact_fill(counts, size - length)
            counts[length] += 1
            if not found:
                rest[length], counts[length] = counts[length], 0
                break
            lengths = [length, *found]
            times = _times(counts, lengths)
            for x in lengths:
                counts[x] -= times
            plan.append(Combination(lengths, times))

    open_by_gap: dict[int, list[Combination]] = {}
    for length in np.flatnonzero(rest)[::-1]:
        length, left = int(length), int(rest[length])
        for gap in sorted(g for g in open_by_gap if g >= length):
            while left and gap >= length and open_by_gap.get(gap):
                target = open_by_gap[gap].pop()
                room = gap // length
                filled = min(target.times, left // room)
                grown = [(filled, room)] if filled else [(1, left)]
                used = sum(t for t, _ in grown)
                if target.times > used:
                    open_by_gap[gap].append(Combination(target.lengths, target.times - used))
                for times, many in grown:
                    open_by_gap.setdefault(gap - many * length, []).append(
                        Combination(target.lengths + [length] * many, times)
                    )
                    left -= times * many
        room = size // length
        for times, many in ((left // room, room), (1, left % room)):
            if times and many:
                open_by_gap.setdefault(size - many * length, []).append(Combination([length] * many, times))
    return plan + [c for group in open_by_gap.values() for c in group]


def _places(plan: list[Combination]) -> pd.DataFrame:
    """Where the pieces of a length go: from its piece number ``first`` on, one sequence after another."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for c in plan:
        offset = 0
        for length in c.lengths:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + c.times
            offset += length
        sequence += c.times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` has a column ``length`` (0 to ``size``) and any others but
    those two. Sequences are filled without gaps. Pieces without tokens share
    sequence 0 at offset 0. An empty table gives an empty result.
    """
    numbered = written(pieces.withColumn("_task", F.spark_partition_id()), "pieces")
    by_task = numbered.groupBy("_task", "length").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    counts = np.zeros(size + 1, np.int64)
    for row in numbered.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = _places(plan_sequences(counts, size))
    key = (places["length"].to_numpy(np.int64) << 44) + places["first"].to_numpy(np.int64)
    first, sequence, offset = (places[c].to_numpy(np.int64) for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        if not len(key):
            return pd.DataFrame({"sequence_id": 0 * number, "offset": 0 * number})
        at = np.maximum(np.searchsorted(key, (length << 44) + number, side="right") - 1, 0)
        return pd.DataFrame(
            {
                "sequence_id": np.where(length > 0, sequence[at] + number - first[at], 0),
                "offset": np.where(length > 0, offset[at], 0),
            }
        )

    within = Window.partitionBy("_task", "length").orderBy(*[F.col(c) for c in pieces.columns if c != "length"][:2])
    return (
        numbered.join(before, ["_task", "length"])
        .withColumn("_number", F.col("_before") + F.row_number().over(within) - 1)
        .withColumn("_place", place("length", "_number"))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def token_pieces(
    docs: DataFrame,
    definition: str,
    end_id: int,
    size: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut what is longer than ``size``.

    Only a document's first piece can be shorter than ``size``. Per piece:
    doc_id, piece, start, length, and ids_crc32 of its ids as little-endian
    unsigned 32-bit integers. A null text is empty and gives a piece of the end
    id alone; rows that repeat an id are documents of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            texts = as_texts(batch.column(1))
            for begin, end in slices(texts, ENCODED_BYTES):
                ids, offsets = tokenizer.encode(texts[begin:end])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                offsets = offsets + np.arange(len(offsets))
                totals = np.diff(offsets)
                n_pieces = -(-totals // size)
                row = np.repeat(np.arange(len(totals)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                short = totals[row] - (n_pieces[row] - 1) * size
                start = np.where(piece == 0, 0, short + (piece - 1) * size)
                length = np.where(piece == 0, short, size)
                at = offsets[row] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at + length)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[begin:end].take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return map_batches(rows, cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) with the byte-level vocabulary and end id 0; one row per piece."""
    return pack(token_pieces(docs, tokenizer_definition("byte_bpe_50k.json", tokenizer), 0, size), size)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack_documents(corpus_table(spark, folder, "documents"))
