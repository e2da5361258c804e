"""Token ids of a corpus as Parquet files that can be read in part.

One row per document, in ascending order of its id over all files:

* ``doc_id``, ``n_tokens`` and ``part_start`` (ids before it in its part) are
  delta-encoded;
* ``token_ids`` is a list column with a dictionary, which stores an id of a
  vocabulary of 2^16 entries in two bytes;
* row groups and pages are small enough that a reader with a condition on
  ``doc_id`` skips the others by the page index, and a reader of the metadata
  never touches the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, map_batches, scratch_path
from evalspark.llm.words import as_texts, slices, tokenizer_definition, word_tokenizer

STORED = "part int, doc_id long, part_start long, n_tokens long, token_ids array<int>"

FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
    "compression": "zstd",
}


def write_token_files(
    docs: DataFrame, path: str, definition: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the files to ``path``.

    ``definition`` is the text of a tokenizer's JSON file. A null text is
    empty and so holds the end id alone. Rows with a null id come first; rows
    with equal ids are ordered by text, so repeated runs give equal files.
    Other columns of ``docs`` are left out, and an empty table gives files
    without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = word_tokenizer(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = as_texts(batch.column(1))
            for begin, end in slices(texts):
                ids, offsets = tokenizer.encode(texts[begin:end])
                ids = np.insert(ids, offsets[1:], end_id).astype(np.int32)
                offsets = offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(end - begin, part, np.int32)),
                        batch.column(0)[begin:end],
                        pa.array(start + offsets[:-1]),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                    ],
                    ["part", "doc_id", "part_start", "n_tokens", "token_ids"],
                )
                start += int(offsets[-1])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, encode, STORED).write.options(**FILE_OPTIONS).parquet(path)


def with_starts(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Replace ``part`` and ``part_start`` by ``start``, the ids of all documents before a document.

    They are those in earlier parts, from one total per part of ``stored``, and
    those before it in its own part.
    """
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("before"))
    others = [c for c in documents.columns if c not in ("part", "doc_id", "part_start")]
    return documents.join(starts, "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), *others)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written files: doc_id, start, n_tokens and token_ids."""
    stored = spark.read.schema(STORED).parquet(path)
    return with_starts(stored, stored)


def with_checksum(stored: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            ids, offsets = lists.flatten().to_numpy().astype("<u4"), lists.offsets.to_numpy()
            offsets = offsets - offsets[0]
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(crc, pa.int64())], ["part", "doc_id", "part_start", "n_tokens", "ids_crc32"]
            )

    return map_batches(stored, checksums, "part int, doc_id long, part_start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents and report what they hold.

    One row per document: doc_id, start, n_tokens and ids_crc32, all read back
    from the files; only these numbers are joined with the totals of the parts.
    ``tokenizer`` is a JSON file; by default the word-end vocabulary of
    ``$TOKENIZER_DIR``.
    """
    path = scratch_path(spark, "token-files")
    write_token_files(corpus_table(spark, folder, "documents"), path, tokenizer_definition("word_bpe_49k.json", tokenizer), 2)
    stored = spark.read.schema(STORED).parquet(path)
    return with_starts(with_checksum(stored), stored)
