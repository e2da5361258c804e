"""Sampled segmentations of texts into SentencePiece pieces, and lossless decoding.

A word can be cut into pieces in many ways. They form a lattice; running sums of
path weights from its start let a segmentation be drawn from its end, piece by
piece, with exactly its probability. Each draw uses a hash of the row's key and
the place in the text, so a key always gives the same pieces, whatever the
partitioning. The lattice of a word is built once for all its occurrences in a
batch, and all of them are drawn together with numpy.

Piece weights follow from the order of the vocabulary, by Zipf's law: the piece
of rank r weighs ``(r + 2) ** -sharpness``. A higher sharpness gives fewer and
longer pieces.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, map_batches, written
from evalspark.llm.words import MULTIPLIER, as_texts, bounds, mixed, ragged, row_ranges, slices

SPACE = "▁"
SHARPNESS = 1.5
SLICE_BYTES = 4_000_000
SCREEN_BITS = 18
CHARACTERS = 30_000
DECODED_PIECES = 300_000
LONGEST_WORD = 32
UNKNOWN_WEIGHT = 1e-6
# Stands for a written space sign inside words; as half of a surrogate pair it occurs in no text.
WRITTEN_SIGN = "\ud800"


def _points(text: str) -> np.ndarray:
    """Code points of a string."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class PieceSampler:
    """Draws segmentations over the pieces of a SentencePiece model with byte fallback.

    A word begins at each space. Words of more than 32 characters are cut
    there, so a text without spaces costs no more than another. A character
    without a piece, and the sign that stands for a space, become byte pieces.
    """

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        self.weights: dict[str, tuple[int, float]] = {}
        self.byte_ids = np.zeros(256, np.int64)
        spelled, rank = [], 0
        for k in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(k)
            if vocabulary.is_byte(k):
                self.byte_ids[int(piece[3:5], 16)] = k
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif vocabulary.is_control(k) or vocabulary.is_unknown(k) or vocabulary.is_unused(k):
                spelled.append(b"")
            else:
                self.weights[piece] = (k, (rank + 2.0) ** -sharpness)
                spelled.append(piece.replace(SPACE, " ").encode("utf-8"))
                rank += 1
        by_length: dict[int, list[tuple[int, int, float]]] = {}
        for piece, (k, weight) in self.weights.items():
            (name,) = self._names(_points(piece), len(piece))[-1:]
            by_length.setdefault(len(piece), []).append((int(name), k, weight))
        self.pieces = {}
        self.screen = np.zeros(1 << SCREEN_BITS, bool)
        for length, rows in sorted(by_length.items()):
            names, ids, weights = zip(*sorted(rows))
            self.pieces[length] = np.array(names, np.uint64), np.array(ids), np.array(weights)
            self.screen[self._screened(self.pieces[length][0])] = True
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelling_at = bounds(np.array([len(x) for x in spelled]))

    @staticmethod
    def _names(points: np.ndarray, length: int, shorter: np.ndarray | None = None) -> np.ndarray:
        """Hash of the ``length`` characters that end at each place, from that of one fewer."""
        if shorter is None:
            shorter = PieceSampler._names(points, length - 1) if length > 1 else np.zeros(len(points), np.uint64)
        names = shorter.copy()
        names[length - 1 :] += (points[: max(0, len(points) - length + 1)] + np.uint64(1)) * np.uint64(pow(MULTIPLIER, length, 1 << 64))
        return names

    @staticmethod
    def _screened(names: np.ndarray) -> np.ndarray:
        return (names >> np.uint64(64 - SCREEN_BITS)).astype(np.int64)

    def lattice(self, points: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces that can end at each character, and how likely each is to be the last up to there.

        ``points`` are the code points of all words in a row, and ``begin`` is
        the place of the first character of each one's word. Returns the first
        piece of each character, and for each piece its id, its length and the
        running sum of probabilities, which grows by 1 with each character. A
        character that no piece ends with has ``-1`` minus its code point as id.
        """
        place = np.arange(len(points))
        room = place - begin + 1
        names, found = None, []
        for length in range(1, max(self.pieces) + 1):
            names = self._names(points, length, names if length > 1 else np.zeros(len(points), np.uint64))
            known, ids, weights = self.pieces.get(length, (np.zeros(0, np.uint64),) * 3)
            maybe = np.flatnonzero(self.screen[self._screened(names)] & (room >= length)) if len(known) else place[:0]
            at = np.minimum(np.searchsorted(known, names[maybe]), max(len(known) - 1, 0))
            hit = known[at] == names[maybe] if len(maybe) else np.zeros(0, bool)
            if hit.any():
                found.append((maybe[hit], np.full(int(hit.sum()), length), ids[at[hit]], weights[at[hit]]))
        covered = np.zeros(len(points), bool)
        for end, *_ in found:
            covered[end] = True
        bare = np.flatnonzero(~covered)
        found.append((bare, np.ones(len(bare), np.int64), -1 - points[bare].astype(np.int64), np.full(len(bare), UNKNOWN_WEIGHT)))
        end, length, ids, weight = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end, kind="stable")
        end, length, ids, weight = end[order], length[order], ids[order], weight[order]

        forward, column = np.zeros(len(points)), room[end]
        by_column = np.argsort(column.astype(np.int16), kind="stable")
        for part in np.split(by_column, np.cumsum(np.bincount(column))[:-1]):
            before = end[part] - length[part]
            opens = before < begin[end[part]]
            weight[part] *= np.where(opens, 1.0, forward[np.maximum(before, 0)])
            np.add.at(forward, end[part], weight[part])
        return np.searchsorted(end, np.arange(len(points) + 1)), ids, length, np.cumsum(weight / forward[end])

    def sample(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts one after another, and the offsets of the texts in them."""
        split = pc.split_pattern(texts, " ")
        n_words = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        words = [w.replace(SPACE, WRITTEN_SIGN) for w in coded.dictionary.to_pylist()]
        opening = np.cumsum(n_words) - n_words
        leading, which = np.unique(codes[opening], return_inverse=True)
        codes[opening] = len(words) + which
        forms = [SPACE + w for w in words] + [words[k] for k in leading]

        points, sizes = _points("".join(forms)), np.fromiter(map(len, forms), np.int64, len(forms))
        n_parts = -(-sizes // LONGEST_WORD)
        part = np.arange(int(n_parts.sum())) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts)
        start = np.repeat(np.cumsum(sizes) - sizes, n_parts) + part * LONGEST_WORD
        length = np.diff(np.append(start, len(points)))
        at = ragged(bounds(n_parts)[codes], n_parts[codes])
        in_text = np.diff(bounds(n_parts[codes])[bounds(n_words)])
        place = np.arange(len(at)) - np.repeat(np.cumsum(in_text) - in_text, in_text)
        seed = mixed(np.repeat(keys, in_text) + mixed(place.astype(np.uint64)))

        # A few words at a time, with all their occurrences, so that the arrays stay in the processor's cache.
        draws, drawn = np.zeros(len(at), np.int64), []
        by_part = np.argsort(at, kind="stable")
        cuts = np.unique(np.append(np.searchsorted(start, np.arange(0, len(points), CHARACTERS)), len(start)))
        rows = np.searchsorted(at[by_part], cuts)
        for a, b, who in zip(cuts[:-1], cuts[1:], np.split(by_part, rows[1:-1])):
            origin, end = start[a], start[b - 1] + length[b - 1]
            for turn, (which, found) in enumerate(
                self._draw(points[origin:end], start[a:b] - origin, length[a:b], at[who] - a, seed[who])
            ):
                draws[who[which]] += 1
                drawn.append((who[which], turn, found))
        ends = np.cumsum(draws)
        pieces = np.zeros(int(draws.sum()), np.int64)
        for who, turn, found in drawn:
            pieces[ends[who] - 1 - turn] = found
        return self._with_bytes(pieces, bounds(draws)[bounds(in_text)])

    def _draw(
        self, points: np.ndarray, start: np.ndarray, length: np.ndarray, word: np.ndarray, seed: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Draw the last piece of every occurrence, then the one before, and so on: who still draws, and what."""
        first, ids, steps, reach = self.lattice(points, np.repeat(start, length))
        stop, active, turn = start[word], np.arange(len(word)), 0
        node = stop + length[word] - 1
        while len(active):
            turn += 1
            luck = (mixed(seed[active] + np.uint64(turn)) >> np.uint64(12)).astype(np.float64) * 2.0**-52
            here = node[active]
            piece = np.clip(np.searchsorted(reach, here + luck, side="right"), first[here], first[here + 1] - 1)
            yield active, ids[piece]
            node[active] = here - steps[piece]
            active = active[node[active] >= stop[active]]

    def _with_bytes(self, pieces: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters without a piece in byte pieces."""
        rare = np.flatnonzero(pieces < 0)
        if not len(rare):
            return pieces, offsets
        characters = [chr(-int(pieces[k]) - 1).replace(WRITTEN_SIGN, SPACE) for k in rare]
        spelled = [self.byte_ids[list(c.encode("utf-8"))] for c in characters]
        lengths = np.ones(len(pieces), np.int64)
        lengths[rare] = [len(x) for x in spelled]
        out = np.repeat(pieces, lengths)
        out[out < 0] = np.concatenate(spelled)
        return out, bounds(lengths)[offsets]

    def decode(self, pieces: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that gave these pieces."""
        start = self.spelling_at[pieces]
        lengths = self.spelling_at[pieces + 1] - start
        data = self.spelling[ragged(start, lengths)]
        ends = bounds(lengths)[offsets]
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes()))


_samplers: dict[tuple[str, float], PieceSampler] = {}


def piece_sampler(model: bytes, sharpness: float = SHARPNESS) -> PieceSampler:
    """The sampler of a model file's content, made once per process."""
    key = hashlib.sha1(model).hexdigest(), sharpness
    if key not in _samplers:
        _samplers[key] = PieceSampler(model, sharpness)
    return _samplers[key]


def model_content(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file: ``path``, or the 32,000-piece one of ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def sample_pieces(
    docs: DataFrame,
    model: bytes,
    seed: int = 0,
    sharpness: float = SHARPNESS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One sampled segmentation of each text: doc_id and pieces.

    The same id, text and seed always give the same pieces; another seed gives
    another sample. A null or empty text has no pieces, and rows that repeat an
    id draw alike. Other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model, sharpness)
        for batch in batches:
            texts, keys = as_texts(batch.column(1)), batch.column(2).to_numpy().view(np.uint64)
            for begin, end in slices(texts, SLICE_BYTES):
                pieces, offsets = sampler.sample(texts[begin:end], keys[begin:end])
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(pieces.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], lists], ["doc_id", "pieces"])

    key = F.xxhash64(F.col(id_column), F.lit(seed)).alias("key")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"), key)
    return map_batches(rows, encode, "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (doc_id, pieces) with the ``text`` of the pieces."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model)
        for batch in batches:
            ends = batch.column(1).offsets.to_numpy().astype(np.int64)[1:]
            for a, b in row_ranges(ends - batch.column(1).offsets[0].as_py(), DECODED_PIECES):
                part = batch[a:b]
                pieces, offsets = part.column(1).flatten().to_numpy(zero_copy_only=False), part.column(1).offsets.to_numpy()
                text = sampler.decode(pieces, (offsets - offsets[0]).astype(np.int64)).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], ["doc_id", "pieces", "text"])

    return map_batches(encoded.select("doc_id", "pieces"), decode, "doc_id long, pieces array<int>, text string")


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every document, decoded again: doc_id, pieces, n_pieces and text_sha256 of the decoded text."""
    model = model_content()
    encoded = written(sample_pieces(corpus_table(spark, folder, "documents"), model), "pieces")
    decoded = decode_pieces(encoded, model)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha2("text", 256).alias("text_sha256"))
