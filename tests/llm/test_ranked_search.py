"""Ranked search against a plain version that scores every document for every item."""

import math
import re
from collections import Counter

import pytest

from evalspark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(items, docs):
    bags = {d: Counter(terms(t)) for d, t in docs}
    sizes = {d: sum(b.values()) for d, b in bags.items()}
    n, words = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for b in bags.values() for t in b)
    out = []
    for item, text in items:
        scores = []
        for d, bag in bags.items():
            m = 100 - 90 + 90 * sizes[d] * n // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in set(terms(text)) if t in bag
            )
            scores += [(-score, d)] if score > 0 else []
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:10])]
    return sorted(out)


# Made-up texts: nulls, empty ones, equal texts, letters beyond ASCII, and one very long text.
ODD = [None, "", " .,-", "Año-nuevo ÉCOLE école", "a b c d", "a b c d", "A,B;C", "日本語 テキスト", "x" * 20000, "a " * 20000 + "rare"]


def test_odd_texts_rank_as_in_the_plain_version(spark):
    docs = [(k, t) for k, t in enumerate(ODD * 3)]
    items = [(1, "a RARE b"), (2, "École año"), (3, None), (4, "missing"), (5, "日本語"), (6, "x" * 20000)]
    found = ranked_search.rank_documents(
        spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    )
    assert sorted(map(tuple, found.collect())) == plain_ranking(items, docs)


@pytest.mark.parametrize("owners, filtered", [((4000, 1500, 0), 10**6), ((0,), 10**6), ((6000, 3000, 500, 0), 0)])
def test_all_owners_and_blocks_rank_as_in_the_plain_version(spark, sf0001, monkeypatch, owners, filtered):
    monkeypatch.setattr(ranked_search, "OWNERS", owners)
    monkeypatch.setattr(ranked_search, "FILTERED_TERMS", filtered)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 20)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select(key, "text").collect()]
    found = ranked_search.benchmark_matches(spark, sf0001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(read("benchmark", "item_id"), read("documents", "doc_id"))


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], "item_id long, doc_id long, text string")
    for items, docs in ((none, none), (some, none), (none, some)):
        assert ranked_search.rank_documents(items, docs).collect() == []
