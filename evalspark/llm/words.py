"""Whole texts as arrays of word codes and token ids, for work on Arrow batches.

Corpora repeat their words, so each distinct word of a batch is looked at once
and the result is gathered for all its occurrences with numpy.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6_000_000
CACHED_WORDS = 600_000
JOINED_WORDS = 256
ENCODED_TEXTS = 2_000
HASHED_BYTES = 4_000_000


def as_texts(column: pa.Array) -> pa.Array:
    """A string column with null as the empty text."""
    return column.cast(pa.large_string()).fill_null("")


def row_ranges(ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges ``(begin, end)`` that hold about ``size``, one row at least; ``ends`` is the running total of the rows' sizes."""
    begin = 0
    while begin < len(ends):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield begin, end
        begin = end


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text."""
    return row_ranges(np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)), size)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``starts[i] .. starts[i] + lengths[i]``."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs: 0, then the running total."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets of the texts in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def _blank_after(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that starts at each place is white space or a control character, in ASCII or beyond."""
    first, second = raw[at], raw[np.minimum(at + 1, len(raw) - 1)]
    wide = (first == 0xC2) & ((second == 0x85) | (second == 0xA0)) | (first == 0xE1) & (second == 0x9A)
    wide |= (first == 0xE2) & ((second == 0x80) | (second == 0x81)) | (first == 0xE3) & (second == 0x80)
    return (first <= 0x20) | (first == 0x7F) | wide


def _blank_before(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The same for the character that ends before each place."""
    two, three = np.maximum(at - 2, 0), np.maximum(at - 3, 0)
    ascii_blank = (raw[at - 1] <= 0x20) | (raw[at - 1] == 0x7F)
    return ascii_blank | (raw[at - 1] >= 0x80) & (_blank_after(raw, two) | _blank_after(raw, three))


def word_cuts(raw: np.ndarray, offsets: np.ndarray, marks: bool) -> np.ndarray:
    """Places that cut texts into words, each with the space before it; all offsets of the texts are among them.

    A text is cut before a space that stands between two characters that are not
    white space. With ``marks`` it is also cut at a line feed that stands so, on
    both sides, and between an ASCII letter or digit and one of ``.,;:!?``.
    """
    cut = np.zeros(len(raw) + 1, bool)
    inner = np.zeros(len(raw) + 1, bool)
    inner[1 : len(raw) - 1] = True
    inner[offsets] = False
    inner[np.maximum(offsets - 1, 0)] = False
    for code in (0x20, 0x0A) if marks else (0x20,):
        at = np.flatnonzero((raw == code) & inner[:-1])
        at = at[~_blank_before(raw, at) & ~_blank_after(raw, at + 1)]
        cut[at] = True
        if code == 0x0A:
            cut[at + 1] = True
    if marks:
        kind = np.zeros(256, np.uint8)
        kind[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
        kind[list(b".,;:!?")] = 2
        kinds = kind[raw]
        cut[1:-1] |= (kinds[:-1] == 1) & (kinds[1:] == 2)
    cut[offsets] = True
    return np.flatnonzero(cut)


class WordTokenizer:
    """Token ids of whole texts from a tokenizer of the ``tokenizers`` library.

    The supported vocabularies split a text by kinds of characters before they
    look for tokens, and none of their tokens spans a cut of ``word_cuts``. So a
    text's ids are those of its words, and each distinct word is encoded once.
    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.lower_case = '"Lowercase"' in json.dumps(json.loads(definition).get("normalizer"))
        ids, lengths = self.encode_whole([" ", "|"])
        self.mark = ids[0] if lengths.tolist() == [0, 1] else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)

    def encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and each text's number of them.

        The library's results take far more memory than the ids, so a few texts
        at a time are encoded.
        """
        found, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(texts), ENCODED_TEXTS):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts[k : k + ENCODED_TEXTS], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            found.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes[-1].sum())))
        return np.concatenate(found), np.concatenate(sizes)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words.

        A vocabulary that drops spaces takes many words in one string, which is
        faster, each closed by a mark that none of the words holds.
        """
        if self.mark is None:
            return self.encode_whole(words)
        ids, _ = self.encode_whole([" | ".join(words[k : k + JOINED_WORDS]) + " |" for k in range(0, len(words), JOINED_WORDS)])
        is_mark = ids == self.mark
        return ids[~is_mark], np.diff(np.flatnonzero(is_mark), prepend=-1) - 1

    def _places(self, words: list[str], repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words one after another, their offsets by word, and the place of each of ``words`` among them.

        Only ``repeated`` words are remembered. Most distinct words of a large
        corpus hardly ever come again and would only take memory.
        """
        if len(self.known) > CACHED_WORDS:
            self._forget()
        ids, offsets = self.ids, self.offsets
        places = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        marked = np.fromiter(("|" in w for w in words), bool, len(words)) & (self.mark is not None)
        for lasting in (True, False):
            for encode, fits in ((self._encode_words, ~marked), (self.encode_whole, marked)):
                at = np.flatnonzero((places < 0) & (repeated == lasting) & fits)
                if len(at):
                    new = [words[k] for k in at.tolist()]
                    found, lengths = encode(new)
                    places[at] = len(offsets) - 1 + np.arange(len(at))
                    ids, offsets = np.concatenate([ids, found]), np.concatenate([offsets, offsets[-1] + np.cumsum(lengths)])
                    if lasting:
                        self.known.update(zip(new, places[at].tolist()))
            if lasting:
                self.ids, self.offsets = ids, offsets
        return ids, offsets, places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the offsets of the texts in them."""
        raw, ends = text_bytes(texts)
        if self.lower_case:
            raw = LOWER_ASCII[raw]
        words, codes, first = distinct_words(raw, ends, True)
        ids, starts, places = self._places(words, np.bincount(codes, minlength=len(words)) > 1)
        places = places[codes]
        lengths = starts[places + 1] - starts[places]
        return ids[ragged(starts[places], lengths)], bounds(lengths)[first]


LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32


def distinct_words(raw: np.ndarray, offsets: np.ndarray, marks: bool) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of texts cut by ``word_cuts``, the word at each place, and the offsets of the texts in the places."""
    at = word_cuts(raw, offsets, marks)
    words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(raw)))
    coded = words.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.searchsorted(at, offsets)


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition (the text of its JSON file), made once per process."""
    key = hashlib.sha1(definition.encode("utf-8")).hexdigest()
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def tokenizer_definition(name: str, path: str | None = None) -> str:
    """Text of a tokenizer's JSON file: ``path``, or ``name`` in ``$TOKENIZER_DIR``.

    The Spark driver reads it and ships it with the job, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
BLANK_BYTES = [0x20, *range(0x09, 0x0E)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(30))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_known_powers.get(base, ())) < n:
        out = np.full(2 * n, base, np.uint64)
        out[:1] = 1
        _known_powers[base] = np.cumprod(out, dtype=np.uint64)
    return _known_powers[base][:n]


def word_hashes(
    texts: pa.Array, lower_ascii: bool = False, apart: Sequence[int] = BLANK_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash of every word of the texts, one after another, each text's number of words, and each word's last bytes.

    Words are runs without the ASCII characters ``apart``, by default white
    space. A word's hash is a polynomial in its bytes, read off running sums
    over a few megabytes at a time, so no word becomes a Python object.
    """
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64), np.zeros(0, np.int64)
    codes = np.arange(256, dtype=np.uint64) + np.uint64(1)
    if lower_ascii:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    between = np.zeros(256, bool)
    between[list(apart)] = True
    solid = ~between[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid & (np.append(True, ~solid[:-1]) | first[:-1]))
    ends = np.flatnonzero(solid & (np.append(~solid[1:], True) | first[1:])) + 1
    hashes = np.zeros(len(starts), np.uint64)
    for a, b in row_ranges(ends, HASHED_BYTES):
        base = starts[a]
        part = codes[raw[base : ends[b - 1]]]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _powers(MULTIPLIER, len(part)), dtype=np.uint64)])
        begin, end = starts[a:b] - base, ends[a:b] - base
        hashes[a:b] = mixed((total[end] - total[begin]) * _powers(INVERSE, len(part))[begin])
    counts = np.diff(np.searchsorted(starts, offsets))
    last = codes[raw[ends - 1]] * np.uint64(256) + codes[raw[np.maximum(ends - 2, starts)]]
    return hashes, counts, last.astype(np.int64)
