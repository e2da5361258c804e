"""How the tokens of two tokenizers cover the same texts, and how often each pair of tokens meets.

A byte-level BPE and a SentencePiece vocabulary cut the same bytes in different
places. Where both end a token, a group ends; tokens whose bytes overlap are
linked. Words, each with the space before it, begin and end groups in both, so
each distinct word is aligned once.

A first pass counts for each pair of token ids the documents that link it. The
distinct pairs get numbers from a minimal perfect hash. Every task adds its counts
to a dense vector under these numbers, and the vectors are summed in a tree. The
second pass aligns the documents again and looks their links up, and the pair kept
under a number confirms that it is the one asked for.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, map_batches, ship_package, written
from evalspark.llm.minimal_hash import MinimalHash, bucket_of, place_keys
from evalspark.llm.words import CACHED_WORDS, as_texts, bounds, distinct_words, ragged, slices, text_bytes, tokenizer_definition, word_tokenizer

ID_BITS = 20
GATHERED = 4_000_000
BUCKET_KEYS = 500_000
CHUNK = 1 << 14
BRANCHES = 32
LOOKED_UP = 2048 * CHUNK
"""Most pairs whose counts are sent to the executors at once, 16 bytes each; more take further passes."""

VECTOR = "chunk long, branch long, pairs array<long>, documents array<long>"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible characters of Latin-1 stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}


def _table(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens one after another, each token's begin and its length."""
    lengths = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


class Aligner:
    """Alignments of words, kept from one slice of texts to the next."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self.a = word_tokenizer(definition)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte = byte_characters()
        names = [self.a.tokenizer.id_to_token(k) or "" for k in range(self.a.tokenizer.get_vocab_size())]
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.tables = (
            _table([bytes(byte[c] for c in n) if all(c in byte for c in n) else b"" for n in names]),
            _table([bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]),
        )
        self.written = [
            [np.array([f"{k}{end}" for k in range(n)], object) for end in ends] for n, ends in ((len(names), ",|"), (len(pieces), ",;"))
        ]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.same = np.zeros(0, bool)
        self.pairs = np.zeros(0, np.int64)
        self.offsets = np.zeros(1, np.int64)

    def _tokens(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and their number per word, of both tokenizers. The second one adds the word's space by itself."""
        ids = self.b.encode([w[1:] for w in words], num_threads=1)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return [self.a.encode_whole(words), (np.fromiter(chain.from_iterable(ids), np.int64, int(lengths.sum())), lengths)]

    def _learn(self, words: list[str]) -> None:
        raw, ends = text_bytes(pa.array(words, pa.large_string()))
        tokens, same = self._tokens(words), np.ones(len(words), bool)
        for (ids, n), (blob, begin, length) in zip(tokens, self.tables):
            size = np.diff(bounds(length[ids])[bounds(n)])
            same &= size == np.diff(ends)
            whole = np.repeat(same, n)
            mine = blob[ragged(begin[ids[whole]], length[ids[whole]])]
            wrong = mine != raw[ragged(ends[:-1][same], np.diff(ends)[same])]
            same[np.repeat(np.flatnonzero(same), np.diff(ends)[same])[wrong]] = False
        (a, n_a), (b, n_b) = ((ids[np.repeat(same, n)].astype(np.int64), n * same) for ids, n in tokens)
        end_a, end_b = (np.cumsum(t[2][ids]) for t, ids in zip(self.tables, (a, b)))
        word_end = np.cumsum(np.diff(ends) * same)
        ending = np.zeros((2, int(word_end.max(initial=0)) + 1), bool)
        ending[0, end_a] = ending[1, end_b] = True
        either, both = np.flatnonzero(ending.any(axis=0)), np.flatnonzero(ending.all(axis=0))
        links = (a[np.searchsorted(end_a, either)] << ID_BITS) + b[np.searchsorted(end_b, either)]
        n_links, n_groups = (np.diff(np.searchsorted(x, word_end, side="right"), prepend=0) for x in (either, both))

        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        ids = np.empty(len(a) + len(b), object)
        for of_side, group, ids_, other, side in ((self.written[0], group_a, a, group_b, "left"), (self.written[1], group_b, b, group_a, "right")):
            last = np.diff(group, append=-1) != 0
            ids[np.arange(len(ids_)) + np.searchsorted(other, group, side=side)] = np.where(last, of_side[1][ids_], of_side[0][ids_])
        ids, first = ids.tolist(), bounds(n_a + n_b).tolist()
        self.groups += ["".join(ids[i:j])[:-1] for i, j in zip(first[:-1], first[1:])]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_links], 1)])
        self.same = np.append(self.same, same)
        self.pairs = np.append(self.pairs, links)
        self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(n_links))

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The known word at each place of the texts, the offsets of the texts in the places, and whether all of a text is aligned."""
        spaced = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type)))
        words, codes, first = distinct_words(*text_bytes(spaced), False)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            self._learn(new)
        places = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[codes]
        return places, first, np.diff(bounds(~self.same[places])[first]) == 0


_aligners: dict[str, Aligner] = {}


def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two vocabularies, made once per process."""
    key = hashlib.sha1(definition.encode() + model).hexdigest()
    if key not in _aligners:
        _aligners[key] = Aligner(definition, model)
    return _aligners[key]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order, by a sort."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their summed counts."""
    known, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(known), np.int64)
    np.add.at(total, which, np.concatenate(counts))
    return known, total


def linked_pairs(texts: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Rows ``(pair, documents)``: how many texts of a task link the two ids of ``pair``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, keys, counts = aligner(definition, model), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            column = as_texts(batch.column(0))
            for begin, end in slices(column):
                places, first, whole = align.words(column[begin:end])
                text = np.repeat(np.arange(end - begin), np.diff(first))
                both = _distinct((text * len(align.known) + places)[whole[text]])
                text, place = both // max(1, len(align.known)), both % max(1, len(align.known))
                n = align.offsets[place + 1] - align.offsets[place]
                linked = _distinct((np.repeat(text, n) << 2 * ID_BITS) + align.pairs[ragged(align.offsets[place], n)])
                pairs, documents = np.unique(linked & ((1 << 2 * ID_BITS) - 1), return_counts=True)
                keys.append(pairs)
                counts.append(documents)
                if sum(map(len, keys)) > GATHERED:
                    known, total = _added(keys, counts)
                    keys, counts = [known], [total]
        known, total = _added(keys, counts)
        for k in range(0, len(known), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(known[k : k + 100_000]), pa.array(total[k : k + 100_000])], ["pair", "documents"])

    return map_batches(texts.select("text"), count, "pair long, documents long")


def hash_pairs(pairs: DataFrame) -> MinimalHash:
    """Minimal perfect hash of the distinct values of column ``pair``, each bucket built in a task."""
    distinct = written(pairs.select("pair").distinct(), "distinct-pairs")
    buckets = -(-distinct.count() // BUCKET_KEYS)

    @F.arrow_udf("long")
    def bucket(keys: pa.Array) -> pa.Array:
        return pa.array(bucket_of(keys.to_numpy(), buckets))

    def build(keys: pa.Table) -> pa.Table:
        rows = place_keys(keys["pair"].to_numpy())
        return pa.table({"bucket": keys["bucket"][:1], "rows": pa.array([rows], pa.list_(pa.binary()))})

    built = distinct.withColumn("bucket", bucket("pair")).groupBy("bucket").applyInArrow(build, "bucket long, rows array<binary>")
    rows = {r["bucket"]: [bytes(x) for x in r["rows"]] for r in built.collect()}
    return MinimalHash([rows.get(k, []) for k in range(buckets)])


def summed_vector(pairs: DataFrame, number: MinimalHash) -> DataFrame:
    """The pairs and their documents in order of their numbers, in chunks of a dense vector.

    Each task fills a vector of its own; up to 32 are summed at a time.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        size = -(-number.size // CHUNK) * CHUNK
        keys, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            pair, documents = (c.to_numpy() for c in batch.columns)
            at = number(pair)
            keys[at] = pair
            np.add.at(total, at, documents)
        for k in np.flatnonzero(total.reshape(-1, CHUNK).any(axis=1)).tolist():
            part = slice(k * CHUNK, (k + 1) * CHUNK)
            columns = [[k], [TaskContext.get().partitionId() // BRANCHES], [keys[part]], [total[part]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "branch", "pairs", "documents"])

    def add(parts: pa.Table) -> pa.Table:
        keys, total = (np.stack(parts[c].combine_chunks().flatten().to_numpy().reshape(-1, CHUNK)) for c in ("pairs", "documents"))
        columns = [parts["chunk"][:1], pa.array([parts["branch"][0].as_py() // BRANCHES]), pa.array([keys.max(axis=0)]), pa.array([total.sum(axis=0)])]
        return pa.table(columns, names=["chunk", "branch", "pairs", "documents"])

    vectors = map_batches(pairs.select("pair", "documents"), fill, VECTOR)
    tasks = (pairs.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0] or 0) + 1
    while tasks > BRANCHES:
        vectors = vectors.groupBy("chunk", "branch").applyInArrow(add, VECTOR)
        tasks = -(-tasks // BRANCHES)
    return vectors.groupBy("chunk").applyInArrow(add, VECTOR)


def most_documents(vector: DataFrame) -> np.ndarray:
    """For each id of the first tokenizer the highest count of its pairs."""

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(1 << ID_BITS, np.int64)
        for batch in batches:
            pairs, documents = (batch.column(c).flatten().to_numpy() for c in (0, 1))
            np.maximum.at(best, pairs >> ID_BITS, documents)
        ids = np.flatnonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(best[ids])], ["a", "documents"])

    best = np.zeros(1 << ID_BITS, np.int64)
    found = map_batches(vector.select("pairs", "documents"), highest, "a long, documents long")
    for r in found.groupBy("a").agg(F.max("documents")).collect():
        best[r[0]] = r[1]
    return best


def _look_up(definition: str, model: bytes, number: MinimalHash, start: int, pairs: np.ndarray, documents: np.ndarray, best: np.ndarray, last: bool) -> Callable:
    """Work on batches that aligns texts and adds the counts of the pairs numbered from ``start`` on."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(definition, model)
        for batch in batches:
            column = as_texts(batch.column(1))
            for begin, end in slices(column):
                places, first, whole = align.words(column[begin:end])
                used, codes = np.unique(places, return_inverse=True)
                n = align.offsets[used + 1] - align.offsets[used]
                asked = align.pairs[ragged(align.offsets[used], n)]
                at = number(asked) - start
                inside = (at >= 0) & (at < len(pairs))
                inside[inside] = pairs[at[inside]] == asked[inside]
                count = np.zeros(len(asked), np.int64)
                count[inside] = documents[at[inside]]
                is_best = inside & (count == best[asked >> ID_BITS])
                by_word = np.stack([np.diff(bounds(x)[bounds(n)]) for x in (is_best, count)], 1)
                by_place = np.concatenate([align.counts[places], by_word[codes]], axis=1)
                total = np.zeros((len(places) + 1, 6), np.int64)
                np.cumsum(by_place, axis=0, out=total[1:])
                total = np.diff(total[first], axis=0) * whole[:, None]
                total[:, 4:] += np.stack([c[begin:end].to_numpy() for c in batch.columns[2:4]], 1)
                arrays = [batch.column(0)[begin:end], *map(pa.array, total.T)]
                if last:
                    groups, ends = np.array(align.groups, object)[places].tolist(), first.tolist()
                    joined = [";".join(groups[i:j]) if ok else "" for i, j, ok in zip(ends[:-1], ends[1:], whole)]
                    arrays.append(pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in joined]))
                    yield pa.RecordBatch.from_arrays(arrays, COUNTED.replace(" long", "").replace(" string", "").split(", "))
                else:
                    yield pa.RecordBatch.from_arrays([arrays[0], batch.column(1)[begin:end], *arrays[5:7]], ["doc_id", "text", "n_best", "count_sum"])

    return work


def align_tokens(docs: DataFrame, definition: str, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token counts, groups and links of every text, with how common its links are.

    ``definition`` is the text of a byte-level tokenizer's JSON file (A), ``model``
    a SentencePiece model (B). Both read a text with a space before it. Per row of
    ``docs``: doc_id, the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links; ``n_best``, the links whose pair is in as many documents as any of its A
    id; ``count_sum``, the documents of all links' pairs; and ``groups_sha256``, a
    digest of the ids by group. Null and empty texts, and texts that either
    tokenizer changes, have no tokens: zeros and an empty digest. Rows that repeat
    an id are documents of their own, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    pairs = written(linked_pairs(rows, definition, model), "pairs")
    number = hash_pairs(pairs)
    vector = written(summed_vector(pairs, number), "vector")
    best = most_documents(vector)
    best = best[: int(np.flatnonzero(best).max(initial=0)) + 1]
    rows = rows.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for start in range(0, max(1, number.size), LOOKED_UP):
        part = vector.where(F.col("chunk").between(start // CHUNK, (start + LOOKED_UP) // CHUNK - 1)).orderBy("chunk").toArrow()
        keys, documents = (part[c].combine_chunks().flatten().to_numpy() for c in ("pairs", "documents"))
        last = start + LOOKED_UP >= number.size
        work = _look_up(definition, model, number, start, keys, documents, best, last)
        rows = map_batches(rows, work, COUNTED if last else "doc_id long, text string, n_best long, count_sum long")
        rows = rows if last else written(rows, "looked-up")
    return rows


def aligned_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Align the byte-level and the SentencePiece vocabulary over all documents.

    ``tokenizer`` and ``model`` are paths; by default files of ``$TOKENIZER_DIR``.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return align_tokens(corpus_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json", tokenizer), pieces)
