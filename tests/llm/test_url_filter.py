"""The screen before the exact join loses no listed url and lets few others pass, however long the list is."""

import pytest

from evalspark.llm.url_filter import filter_blocks, listed_urls, screened


@pytest.mark.parametrize("n", [0, 1, 300_000])
def test_screen_keeps_its_precision(spark, n):
    listed = spark.range(n).selectExpr("concat('example.org/', id) AS canonical_url")
    urls = spark.range(n // 2, n // 2 + 200_000).selectExpr("id", "concat('example.org/', id) AS canonical_url")
    counts = screened(urls, listed, filter_blocks(n)).selectExpr(
        f"count_if(id < {n} AND NOT possible)", f"count_if(id >= {n} AND possible)", f"count_if(id >= {n})"
    )
    lost, false_hits, others = counts.first()
    assert lost == 0 and false_hits <= 0.01 * others


def test_repeated_and_null_urls(spark):
    listed = spark.createDataFrame([("a.org/x",), ("a.org/x",), (None,)], "canonical_url string")
    urls = spark.createDataFrame([(1, "a.org/x"), (2, None), (3, ""), (4, "a.org/x"), (5, "a.org/y")], "id long, canonical_url string")
    assert {(r.id, r.listed) for r in listed_urls(urls, listed).collect()} == {(1, True), (2, False), (3, False), (4, True), (5, False)}
