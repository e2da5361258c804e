"""Alignment of two tokenizers against a plain version that compares byte ranges token by token."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from evalspark.llm import token_links
from evalspark.llm.minimal_hash import MinimalHash, bucket_of, place_keys
from evalspark.llm.words import tokenizer_definition

FOLDER = os.environ["TOKENIZER_DIR"]

# Made-up texts: nulls, runs of white space, a written space sign, special tokens' names, control characters, one very long word.
ODD = [
    None, "", " ", "  ", "a", "a b", "a  b", " lead and trail ", "line\nbreak\n\n x", "▁x", "naïve café 日本語 😀", "<|endoftext|> <s> </s>",
    "tab\tand space   x", "x\x00y", "ＡＢＣ ﬁ é", "word " * 3000, "ab" * 4000, "a b", "unhappiness, tokenization!", "ends with space ",
]


def plain_alignment(docs):
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    byte = token_links.byte_characters()
    rows, pairs = [], Counter()
    for doc_id, text in docs:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        tokens_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        tokens_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        if not text or not b"".join(tokens_a) == b"".join(tokens_b) == (" " + text).encode():
            rows.append((doc_id, [], [], [], ""))
            continue
        ends_a, ends_b = np.cumsum([len(t) for t in tokens_a]).tolist(), np.cumsum([len(t) for t in tokens_b]).tolist()
        links, groups, i, j, begin = [], [], 0, 0, (0, 0)
        while i < len(ids_a):
            links.append((ids_a[i], ids_b[j]))
            end_a, end_b = ends_a[i], ends_b[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append(",".join(map(str, ids_a[begin[0] : i])) + "|" + ",".join(map(str, ids_b[begin[1] : j])))
                begin = i, j
        pairs.update(set(links))
        rows.append((doc_id, ids_a, ids_b, links, ";".join(groups)))
    best = Counter()
    for (x, _), n in pairs.items():
        best[x] = max(best[x], n)
    return sorted(
        (d, len(x), len(y), g.count(";") + 1 if g else 0, len(l), sum(pairs[p] == best[p[0]] for p in l), sum(pairs[p] for p in l),
         hashlib.sha256(g.encode()).hexdigest() if g else "")
        for d, x, y, l, g in rows
    )


def align(docs):
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        return token_links.align_tokens(docs, tokenizer_definition("byte_bpe_50k.json"), f.read())


def test_odd_texts_align_as_in_the_plain_version(spark):
    docs = list(enumerate(ODD))
    found = align(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect())) == plain_alignment(docs)


def test_all_documents_in_several_passes(spark, sf0001, monkeypatch):
    monkeypatch.setattr(token_links, "CHUNK", 1024)
    monkeypatch.setattr(token_links, "LOOKED_UP", 4096)
    monkeypatch.setattr(token_links, "BRANCHES", 2)
    monkeypatch.setattr(token_links, "BUCKET_KEYS", 3000)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    assert sorted(map(tuple, align(docs.repartition(5)).collect())) == plain_alignment([tuple(r) for r in docs.collect()])


def test_no_documents(spark):
    assert align(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("n, buckets", [(0, 1), (1, 1), (50_000, 7)])
def test_every_key_gets_a_number_of_its_own(n, buckets):
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 62, n))
    of = bucket_of(keys, buckets)
    number = MinimalHash([place_keys(keys[of == k]) for k in range(buckets)])
    assert sorted(number(keys)) == list(range(len(keys))) and number.size == len(keys)
    assert sum(len(r) for rows in number.buckets for r in rows) <= 0.6 * n + 100
