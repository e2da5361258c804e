"""Operators on a small evaluation sample, with hand-worked expected values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evalspark.functions.text import contains_text, replace_text
from evalspark.operators import relational as R
from evalspark.operators import stats as S
from evalspark.sources import sinks
from evalspark.sources.tables import from_columns, from_records, scan_csv

EVAL = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("tokens", T.LongType()),
    ]
)
META = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("max_tokens", T.LongType()),
    ]
)

# Scores and tokens made up for the test: four items per model.
SCORES = {
    "alba": ([64, 91, 80, 57], [40, 310, 75, 22]),
    "brio": ([99, 45, 70, 88], [61, 205, 33, 140]),
    "cora": ([80, 83, 79, 12], [18, 90, 300, 57]),
}
CATEGORIES = ["代码", "数学", "安全", "代码"]


@pytest.fixture(scope="module")
def items(spark):
    rows = []
    for model, (scores, tokens) in SCORES.items():
        for cat, score, tok in zip(CATEGORIES, scores, tokens):
            rows.append({"row_id": len(rows), "model": model, "category": cat, "score": score, "passed": score >= 80, "tokens": tok})
    return from_records(spark, rows, EVAL)


@pytest.fixture(scope="module")
def meta(spark):
    return from_columns(
        spark,
        {"model": ["alba", "brio", "cora"], "provider": ["North", "East", "South"], "max_tokens": [1000, 3000, 5000]},
        META,
    )


def test_category_stats(items):
    got = {r.category: tuple(r)[1:] for r in S.category_stats(items).collect()}
    assert got["代码"][1:] == (99, 12, 3) and got["代码"][0] == pytest.approx(400 / 6)
    assert got["安全"][1:] == (80, 70, 1) and got["安全"][0] == pytest.approx(229 / 3)
    assert got["数学"] == (73.0, 91, 45, 2)
    assert [r.category for r in S.category_stats(items).orderBy("category").collect()] == ["代码", "安全", "数学"]


def test_model_stats_and_safety_means(items):
    got = {r.model: (r.score_mean, r.tokens_sum) for r in S.model_stats(items).collect()}
    assert got == {"alba": (73.0, 447), "brio": (75.5, 439), "cora": (63.5, 465)}
    safety = R.filter_equals(items, "category", "安全")
    means = {r.model: r.score_mean for r in S.group_mean(safety, "model", "score").collect()}
    assert means == {"alba": 80.0, "brio": 70.0, "cora": 79.0}


def test_filters(items):
    assert R.filter_threshold(items, "score", 80).count() == 6
    assert R.filter_high_pass(items).count() == 6
    assert R.filter_expression(items, "score >= 80 and passed == True").count() == 6
    assert R.filter_expression(items, "model == 'alba'").count() == 4
    assert items.where(contains_text(F.col("model"), "ri")).count() == 4
    assert items.where(contains_text(F.col("category"), "代")).count() == 6


def test_replace_then_distinct_in_order(items):
    renamed = R.replace_column(items, "model", replace_text(F.col("model"), "alba", "Alba"))
    got = S.distinct_values(renamed, "model", ["row_id"]).orderBy("rank").collect()
    assert [r.model for r in got] == ["Alba", "brio", "cora"]
    assert items.where(F.col("model") == "alba").count() == 4


def test_joins_with_partial_metadata(items, meta):
    partial = meta.where(F.col("model") != "cora")
    assert R.join_inner(items, partial).count() == 8
    left = R.join_left(items, partial)
    assert left.count() == 12 and left.where(F.col("provider").isNull()).count() == 4
    assert R.join_matched(items, meta).count() == 12
    assert left.columns == items.columns + ["provider", "max_tokens"]


# Edge rows the sample lacks: a high score that failed, a low score that
# passed, null scores and keys, repeated metadata keys, a null provider.
def test_edge_rows(spark):
    rows = [
        (1, "a", "x", 95, False, 10),
        (2, "a", "x", 10, True, None),
        (3, None, None, None, None, None),
        (4, "b", "y", None, True, 0),
        (5, "c", "y", 80, True, 5),
    ]
    df = spark.createDataFrame(rows, EVAL)
    meta = spark.createDataFrame([("a", "P", 1), ("a", "P", 1), ("b", None, 2)], META)
    assert R.filter_high_pass(df).count() == 1
    assert R.filter_threshold(df, "score", 80).count() == 2
    assert R.join_inner(df, meta).count() == 5
    assert R.join_left(df, meta).count() == 7
    assert R.join_matched(df, meta).count() == 4
    stats = {r.model: r for r in S.model_stats(df).collect()}
    assert set(stats) == {"a", "b", "c"} and stats["b"].score_mean is None and stats["b"].tokens_sum == 0
    assert S.total_sum(df.where("false"), "tokens").first()[0] == 0
    assert S.count_where(df.where("false"), F.col("passed")).first()[0] == 0
    vc = S.value_counts(df, "model").orderBy("rank").collect()
    assert [(r.rank, r.model, r.n) for r in vc] == [(1, "a", 2), (2, "b", 1), (3, "c", 1)]
    high = R.predicate_column(df, "high", F.col("score") >= 80).orderBy("row_id").collect()
    assert [r.high for r in high] == [True, False, False, False, True]


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, None)], "score bigint, tokens bigint")
    got = {r.summary: (r.score, r.tokens) for r in S.describe_numeric(df, ["score", "tokens"]).collect()}
    assert got["count"] == (4.0, 3.0)
    assert got["25%"] == (1.75, 1.5) and got["50%"] == (2.5, 2.0) and got["75%"] == (3.25, 2.5)
    assert got["std"][1] == pytest.approx(1.0)
    empty = {r.summary: r.score for r in S.describe_numeric(df.where("false"), ["score"]).collect()}
    assert empty["count"] == 0.0 and empty["mean"] is None and empty["std"] is None


def test_csv_round_trip(spark, items, tmp_path):
    out = str(tmp_path / "report")
    sinks.write_spreadsheet_csv(items.orderBy("row_id"), out, single_file=True)
    back = scan_csv(spark, out)
    assert back.dtypes == [("row_id", "bigint"), ("model", "string"), ("category", "string"), ("score", "bigint"), ("passed", "boolean"), ("tokens", "bigint")]
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in items.collect())


def test_keyed_report_puts_key_first(spark, items, tmp_path):
    out = str(tmp_path / "keyed")
    sinks.write_keyed_report(S.group_mean(items, "model", "score").select("score_mean", "model"), "model", out)
    back = spark.read.parquet(out)
    assert back.columns[0] == "model"
    assert back.count() == 3
