"""Copies, near copies, vectors, archives and url verdicts, against brute force over small tables."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from evalspark.llm import embedding_dedup, exact_dedup, near_dedup, url_filter, warc
from evalspark.llm.bag_minhash import signatures
from evalspark.llm.common import scratch_path
from evalspark.llm.components import connected_components
from evalspark.llm.fuse_filter import build_filter, may_contain
from evalspark.llm.vector_graph import smallest_reachable


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_fuse_filter_misses_nothing(n):
    rng = np.random.default_rng(n)
    keys, others = rng.integers(-(2**63), 2**63 - 1, n), rng.integers(-(2**63), 2**63 - 1, 20_000)
    stored = build_filter(np.repeat(keys, 2))
    assert may_contain(stored, keys).all() and may_contain(stored, others).mean() < 0.01


def test_exact_copies(spark):
    rows = [(5, "a b"), (3, "ab"), (9, "a  b"), (2, None), (7, " \t"), (4, "x"), (None, "ab"), (11, "é ü" * 4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    found = {r.doc_id: r for r in exact_dedup.mark_copies(table, exact_dedup.halves()).collect()}
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in found.items()} == {
        5: (9, 4, False), 3: (9, 4, False), 9: (9, 4, True), None: (9, 4, False),
        2: (7, 2, False), 7: (7, 2, True), 4: (4, 1, True), 11: (11, 1, True),
    }
    assert found[5].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    assert exact_dedup.mark_copies(table.where("false"), exact_dedup.halves()).collect() == []


def test_signatures_agree_like_weighted_jaccard():
    element = np.random.default_rng(1).integers(0, 2**63, 60).astype(np.uint64)
    a, b = np.arange(60) % 9, (np.arange(60) * 7) % 9
    owner = np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()])
    rows = signatures(owner, np.concatenate([element[a > 0], element[b > 0]]), np.concatenate([a[a > 0], b[b > 0]]), 2, 5000)
    assert (rows[0] == rows[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_near_copies(spark):
    # Made-up words: a text, copies of it with one word changed, and unrelated texts.
    draw = random.Random(4)
    text = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    base = text(200)
    rows = [(100 + k, " ".join([*base[: 10 * k], f"new{k}", *base[10 * k + 1 :]])) for k in range(12)]
    rows += [(k, " ".join(text(150))) for k in range(20)] + [(50, None), (51, ""), (60, "short text"), (61, "short  text")]
    found = {r.doc_id: r for r in near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wanted = {k: k for k, _ in rows} | {k: 100 for k in range(100, 112)} | {51: 50, 61: 60}
    assert {k: r.class_id for k, r in found.items()} == wanted
    assert all(r.kept == (k == r.class_id) for k, r in found.items())


def test_near_copies_in_a_band_of_many_classes(spark):
    # Pairs of near copies that all share one band and a passage, but no more with other pairs.
    passage = list(range(60))
    bag = lambda k: passage + [1000 * (k // 2 + 1) + x for x in range(38)] + [1000 * (k // 2 + 1) + 500 + k % 2] * 2
    nodes = spark.createDataFrame([(k, [7], bag(k)) for k in range(60)], "node long, bands array<long>, shingles array<int>")
    found = {r.node: r["class"] for r in near_dedup.similar_texts(nodes).collect()}
    assert found == {k: k - k % 2 for k in range(60)}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).selectExpr("id a", "id + 1 b").union(spark.createDataFrame([(90, 80), (80, 80), (None, 3)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {80: 80, 90: 80}


def links_by_brute_force(rows):
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    return unit @ unit.T >= 0.95


def vector_links(spark, rows, odd=()):
    table = [(k, [float(x) for x in v]) for k, v in enumerate(rows)]
    vectors = spark.createDataFrame(table + list(odd), "vec_id long, embedding array<float>")
    return {r.vec_id: r for r in embedding_dedup.near_vectors(vectors).collect()}


def test_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAST_BLOCK_ROWS", 60)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    rows = (centres[rng.integers(0, 60, 500)] + 0.12 * rng.normal(size=(500, 16))).astype(np.float32)
    rows[400:440] = rows[7]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15)]
    found = vector_links(spark, rows, odd)
    linked = links_by_brute_force(rows)
    assert [found[k].n_links for k in range(500)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in range(500)] == smallest_reachable(np.argwhere(linked), 500).tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in odd)


def test_a_group_larger_than_a_block_keeps_all_its_links(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(5000, 16)).astype(np.float32)
    rows[:4000] = rows[0] + 0.1 * rows[:4000]
    found = vector_links(spark, rows)
    linked = links_by_brute_force(rows)
    assert [found[k].n_links for k in range(5000)] == (linked.sum(axis=1) - 1).tolist()


def test_groups_far_from_each_other_keep_their_links(spark):
    rng = np.random.default_rng(5)
    rows = np.repeat(rng.normal(size=(15, 16)), 80, axis=0)
    rows = (rows + 0.05 * rng.normal(size=rows.shape)).astype(np.float32)
    found = vector_links(spark, rows)
    assert [found[k].n_links for k in range(len(rows))] == (links_by_brute_force(rows).sum(axis=1) - 1).tolist()
    assert sum(r.kept for r in found.values()) == 15


def test_archives_round_trip(spark):
    # Made-up pages: some hold text that looks like a record, and some repeat.
    record = "\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "u", None), (2, "u\nv", "é" * 50_000), (3, None, "é" * 50_000), (4, "x", record * 9000), (4, "x", record * 9000),
            (6, "z", "a" * 999), (7, "z", "a" * 999), (8, "z", "b" * 1000), (9, "z", "b" * 1000)]
    path = scratch_path(spark, "test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    stored = warc.read_pages(spark, path)
    found = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0) for r in warc.archive_index(stored).collect())
    refers = {2: 3, 8: 9}
    assert found == sorted(
        (k, len(b := (t or "").encode()), hashlib.sha1(b).hexdigest(), "revisit" if k in refers else "response", refers.get(k, 0))
        for k, _, t in rows
    )
    profiles = spark.read.text(path).where("value LIKE 'WARC-Profile: %'").collect()
    assert [r.value.strip() for r in profiles] == [f"WARC-Profile: {warc.SAME_PAYLOAD}"] * len(refers)


def test_a_missing_segment_is_noticed(spark):
    path = scratch_path(spark, "test")
    warc.write_archives(spark.createDataFrame([(1, "u", "x" * 100_000)], "page_id long, url string, html string"), path)
    records = warc.read_records(spark, path)
    assert records.count() == 4
    (row,) = warc.reassembled(records.where("segment != 2")).collect()
    assert not row.complete and row.block is None


def test_url_verdicts(spark):
    urls = {
        1: "http://A.Example.net/en/x?q", 2: "http://b.net/", 3: "http://b.net", 4: "https://example.com/de/#a", 5: "http://notnet/",
        6: None, 7: "no scheme", 8: "http://www.listed.info/p/", 9: "http://listed.info/p?x=1", 10: "http://listed.info/q",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    listed = spark.createDataFrame([("listed.info/p",), ("listed.info/p",), (None,)], "canonical_url string")
    found = {r.page_id: (r.host, r.path, r["rule"], r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert found[1] == ("a.example.net", "/en/x", "example.net/en/", "allow") and found[2] == ("b.net", "/", "net/", "block")
    assert found[3] == ("b.net", "", None, "allow") and found[4][2:] == ("example.com/de/", "block")
    assert found[5][2:] == (None, "allow") and found[6] == found[7] == ("", "", None, "allow")
    assert [found[k][3] for k in (8, 9, 10)] == ["block", "block", "allow"]
