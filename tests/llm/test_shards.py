"""Shards by bytes: whole, in order, without gaps and nearly equal."""

import pytest

from evalspark.llm import shards


def rows_by_shard(found):
    by_shard = {}
    for r in found.orderBy("shard", "slot").collect():
        by_shard.setdefault(r.shard, []).append(r)
    for rows in by_shard.values():
        assert [r.slot for r in rows] == list(range(len(rows)))
    return by_shard


def bytes_of(rows):
    return sum(len((r.text or "").encode()) + 1 for r in rows)


@pytest.mark.parametrize("piece_bytes", [1 << 24, 3000])
def test_shards_are_whole_ordered_and_nearly_equal(spark, sf0001, piece_bytes):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    by_shard = rows_by_shard(shards.shard_by_bytes(docs, 5, piece_bytes=piece_bytes))
    rows = [r for k in sorted(by_shard) for r in by_shard[k]]
    assert [(r.doc_id, r.text) for r in rows] == [tuple(r) for r in docs.orderBy("doc_id").collect()]
    longest = max(bytes_of([r]) for r in rows)
    assert len(by_shard) == 5 and all(abs(bytes_of(r) - bytes_of(rows) / 5) <= longest for r in by_shard.values())


def test_an_id_that_holds_most_rows_is_split(spark):
    # Made-up rows: one id and one text repeat, some ids are at the ends of their range or missing, one text is very long.
    rows = [(7, "same", "x")] * 900 + [(None, None, "x"), (None, "", "x"), (-(1 << 63), "low", "x"), ((1 << 63) - 1, "high", "x"), (9, "é" * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = shards.shard_by_bytes(docs, 4)
    by_shard = rows_by_shard(found)
    assert sorted(found.columns) == ["doc_id", "shard", "slot", "text"] and sum(map(len, by_shard.values())) == len(rows)
    assert max(len(r) for r in by_shard.values()) <= 730 and by_shard[0][0].doc_id is None
    total = sum(map(bytes_of, by_shard.values()))
    assert abs(bytes_of(by_shard[0]) - total / 4) <= 6


def test_few_rows_and_none(spark):
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert len(rows_by_shard(shards.shard_by_bytes(one))) == 1
    assert shards.shard_by_bytes(one.where("false")).collect() == []
