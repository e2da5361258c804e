"""Tokens, packing, pieces, languages and scores, against plain versions over small tables."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from evalspark.llm import class_lm, language_id, packing, piece_sampling, token_files
from evalspark.llm.common import scratch_path
from evalspark.llm.words import WordTokenizer, tokenizer_definition, word_tokenizer

# Made-up texts with odd spacing, a written space sign, a special token's name and one very long text.
TEXTS = [
    None, "", " ", "  two  spaces   three ", "a\n\nb \n c", "▁x ▁▁", "<|endoftext|> plain", "日本語 テキスト 😀",
    "word " * 5000, "x" * 3000, "Same text here", "Same text here", "it's 42, isn't it?\t",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "other") for k, t in enumerate(TEXTS)] + [(None, "no id", "other")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def plain_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def plain_batch(name: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_ids_of_whole_texts(name):
    texts = [t or "" for t in TEXTS] + ["a \u00a0 \u00a0 b"]
    ids, offsets = word_tokenizer(tokenizer_definition(name)).encode(pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [plain_ids(name, t) for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_mix_of_characters_gives_the_ids_of_whole_texts(name):
    # Made-up texts of letters, marks, and white space of all kinds in any order.
    parts = ["a", "B", "é", "Σ", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\u2003", "\u0085", ".", ",", "'s", "|", "3", "¿", "。", "\u0301", "<|endoftext|>", "-"]
    choose = np.random.default_rng(7)
    texts = ["".join(choose.choice(parts, choose.integers(0, 12))) for _ in range(3000)]
    ids, offsets = word_tokenizer(tokenizer_definition(name)).encode(pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == plain_batch(name, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_only_repeated_words_take_memory(name):
    # Made-up words: two that come again and again, one of them with a bar, among thousands that do not.
    texts = [f"again a|b rare{k}x r|{k}y" for k in range(3000)]
    tokenizer = WordTokenizer(tokenizer_definition(name))
    for _ in range(2):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.large_string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == plain_batch(name, texts)
        assert len(tokenizer.known) == len(tokenizer.offsets) - 1 < 10


def test_token_files_round_trip(spark, docs):
    path = scratch_path(spark, "test")
    token_files.write_token_files(docs, path, tokenizer_definition("word_bpe_49k.json"), 2)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(len(TEXTS))]
    assert [r.token_ids for r in rows] == [plain_ids("word_bpe_49k.json", t) + [2] for t in ["no id", *TEXTS]]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    stored = spark.read.schema(token_files.STORED).parquet(path)
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksum(stored).collect()}
    assert sums == {r.doc_id: zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) for r in rows}


def test_packed_pieces_cover_every_document(docs):
    rows = packing.pack_documents(docs).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for k, text in enumerate(TEXTS):
        ids = np.array(plain_ids("byte_bpe_50k.json", text) + [0], "<u4")
        pieces = sorted(by_doc[k], key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 2048 for r in pieces[1:])
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces]
    for held in by_sequence.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == np.cumsum([0] + [r.length for r in held])[:-1].tolist()
        assert sum(r.length for r in held) <= 2048
    assert packing.pack_documents(docs.where("false")).collect() == []


def test_plan_uses_all_pieces_in_nearly_the_fewest_sequences():
    lengths = np.minimum(np.exp(np.random.default_rng(5).normal(6, 1, 20_000)).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    used, sequences = np.zeros(2049, int), 0
    for c in packing.plan_sequences(counts, 2048):
        assert sum(c.lengths) <= 2048 and c.times > 0
        np.add.at(used, c.lengths, c.times)
        sequences += c.times
    assert (used == counts).all() and sequences <= 1.002 * lengths.sum() / 2048 + 1


def test_sampled_pieces_decode_to_the_text_and_depend_on_key_and_seed_alone(docs):
    model = piece_sampling.model_content()
    one = piece_sampling.sample_pieces(docs, model)
    decoded = {r.doc_id: r for r in piece_sampling.decode_pieces(one, model).collect()}
    assert [decoded[k].text for k in range(len(TEXTS))] == [t or "" for t in TEXTS]
    again = {r.doc_id: r.pieces for r in piece_sampling.sample_pieces(docs.repartition(5), model).collect()}
    other = {r.doc_id: r.pieces for r in piece_sampling.sample_pieces(docs, model, seed=1).collect()}
    assert again == {k: r.pieces for k, r in decoded.items()} and again != other


def test_segmentations_are_drawn_by_their_weight():
    sampler = piece_sampling.PieceSampler(piece_sampling.model_content(), sharpness=0.3)

    def cuts(word):
        for k in range(1, len(word) + 1):
            if word[:k] in sampler.weights:
                piece, weight = sampler.weights[word[:k]]
                yield from (((piece, *rest), weight * w) for rest, w in cuts(word[k:]))
        if not word:
            yield (), 1.0

    n, wanted = 50_000, dict(cuts("then"))
    ids, offsets = sampler.sample(pa.array(["then"] * n, pa.large_string()), np.arange(n).astype(np.uint64))
    found = Counter(tuple(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:]))
    assert set(found) <= set(wanted)
    assert all(abs(found[c] / n - w / sum(wanted.values())) < 0.01 for c, w in wanted.items())


def test_languages_of_held_out_texts(spark, sf001):
    rows = language_id.document_languages(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    pairs = rows.join(labels, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in pairs) >= 0.97 * len(pairs) > 0
    assert all(0 <= r.score <= 1 for r in pairs)


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 %", None), (5, "the dog", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_languages(table)
    found = {r.doc_id: r.found for r in table.select("doc_id", language_id.language(table.text, model).alias("found")).collect()}
    assert found[3].lang == found[4].lang == "und" and found[5].lang == "en" and found[3].score == 0
    nothing = language_id.train_languages(table.where("false"))
    assert table.select(language_id.language(table.text, nothing)["lang"].alias("x")).distinct().collect()[0].x == "und"


@pytest.mark.parametrize("held_words", [0, 200, 1_000_000])
def test_scores_against_plain_counts(spark, sf001, monkeypatch, held_words):
    monkeypatch.setattr(class_lm, "HELD_WORDS", held_words)
    found = {r.doc_id: r for r in class_lm.document_scores(spark, sf001).collect()}
    words = {
        r.doc_id: re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + ["\n"]
        for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()
    }
    counts = Counter(w for k, ws in words.items() if not found[k].held_out for w in ws)
    total = sum(counts.values())
    for k, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (found[k].n_tokens, found[k].n_known) == (len(ws), sum(w in counts for w in ws))
        assert found[k].base_score == pytest.approx(base) and found[k].train_tokens == total
    held = [r for r in found.values() if r.held_out]
    if held_words:
        assert sum(r.score for r in held) > sum(r.base_score for r in held)
