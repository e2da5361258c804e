"""Near copies against a comparison of all pairs, and the work done where many texts share a passage."""

import random
from collections import Counter

import pytest

from evalspark.llm import near_dedup
from evalspark.llm.common import written


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def plain_classes(docs):
    bags = {d: bag(t) for d, t in docs}
    root = {d: d for d in bags}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(bags)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = bags[a], bags[b]
            if (x | y).total() == 0 or (x & y).total() >= 0.8 * (x | y).total():
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {d: find(d) for d in ids}


def words(choose, n):
    return [f"w{choose.randrange(10**6)}" for _ in range(n)]


def around_passages(choose):
    """Made-up texts around two passages: unlike ones, ones that are little more than a passage, and near copies."""
    first, second = words(choose, 164), words(choose, 120)
    texts = [first + words(choose, 40) for _ in range(150)]
    texts += [first + words(choose, n) for n in (3, 5, 9, 14, 20, 25, 30, 36)]
    texts += [first[k:] + words(choose, 10) for k in range(8)] + [second + words(choose, 12) for _ in range(20)]
    for k in range(0, 60, 6):
        copy = list(texts[k])
        copy[choose.randrange(165, 200)] = "changed"
        texts.append(copy)
    return [(k, " ".join(t)) for k, t in enumerate(texts)]


def test_classes_are_those_of_all_pairs(spark):
    docs = around_passages(random.Random(4)) + [(1000, None), (1001, ""), (1002, " \n"), (1003, "one two"), (1004, "two  one"), (1005, "one\ttwo")]
    found = near_dedup.near_copies(spark.createDataFrame(docs, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.class_id for r in found.collect()} == plain_classes(docs)


@pytest.mark.parametrize("n", [200, 400])
def test_unlike_texts_around_a_passage_are_not_paired(spark, n):
    choose = random.Random(n)
    passage = list(range(160))
    rows = [(k, passage + [choose.randrange(1 << 30) for _ in range(40)]) for k in range(n)]
    near = rows[5][1][:-4] + [choose.randrange(1 << 30) for _ in range(4)]
    bags = written(spark.createDataFrame([*rows, (n, near)], "node long, shingles array<int>"), "bags")
    classes = bags.selectExpr("node", "node as class")
    pairs = {tuple(r) for r in near_dedup.untested_pairs(bags, classes).collect()}
    assert (5, n) in pairs and len(pairs) <= 2 * n


def test_groups_around_a_passage_are_not_paired(spark):
    choose = random.Random(9)
    rows = []
    for group in range(10):
        start = [choose.randrange(1 << 30) for _ in range(20)]
        rows += [(len(rows) + k, 20 * group, list(range(164)) + start + [choose.randrange(1 << 30) for _ in range(16)]) for k in range(20)]
    near = rows[5][2][:-4] + [choose.randrange(1 << 30) for _ in range(4)]
    table = written(spark.createDataFrame([*rows, (200, 200, near)], "node long, class long, shingles array<int>"), "bags")
    pairs = {tuple(r) for r in near_dedup.untested_pairs(table.select("node", "shingles"), table.select("node", "class")).collect()}
    assert (5, 200) in pairs and len(pairs) <= 40


def test_versions_of_a_text_are_not_all_paired(spark):
    choose = random.Random(3)
    rows = [(0, list(range(146)))]
    for node in range(1, 300):
        bag = list(range(146))
        for start in choose.sample(range(0, 140, 5), 3):
            bag[start : start + 5] = [choose.randrange(1 << 30) for _ in range(5)]
        rows.append((node, bag))
    table = written(spark.createDataFrame(rows, "node long, shingles array<int>"), "bags")
    classes = table.selectExpr("node", "node as class")
    rarest = written(near_dedup.rare_shingles(table, 0.8), "rarest")
    assert {tuple(r) for r in near_dedup.with_plainest(rarest, classes).collect()} == {(0, node) for node in range(1, 300)}

    bags = {node: Counter(bag) for node, bag in rows[1:]}
    alike = {(a, b) for a in bags for b in bags if a < b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()}
    versions = table.where("node > 0")
    pairs = written(near_dedup.untested_pairs(versions, classes), "pairs")
    assert pairs.count() <= len(alike) + 2 * len(rows)
    expected = near_dedup.joined_classes(classes, spark.createDataFrame(sorted(alike), "a long, b long"))
    found = near_dedup.joined_classes(classes, near_dedup.verified(pairs, table))
    assert sorted(found.collect()) == sorted(expected.collect())


def test_no_documents(spark):
    assert near_dedup.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
