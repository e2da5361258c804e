"""Column expressions on small rows built here, odd ones included."""

import pytest
from pyspark.sql import functions as F

from evalspark.functions import text as X
from evalspark.sources.tables import scan_report


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("ratio,text", [(0.75, "75.0%"), (1 / 16, "6.2%"), (1.0, "100.0%"), (0.0, "0.0%"), (3 / 16, "18.8%")])
def test_format_percent_rounds_half_to_even(spark, ratio, text):
    assert one(spark, X.format_percent(F.col("v")), ratio, "v double") == text


def test_preview_counts_code_points(spark):
    decomposed = "e\u0301" * 20  # 40 code points: letter plus combining accent
    assert one(spark, X.preview(F.col("v")), decomposed) == decomposed[:30] + "..."
    assert one(spark, X.preview(F.col("v")), "") == "..."
    assert one(spark, X.preview(F.col("v")), None) is None


def test_null_or_empty_keeps_white_space(spark):
    values = [(None,), ("",), (" ",), ("\t",), ("　",), ("\n",), ("x",)]
    got = [r.out for r in spark.createDataFrame(values, "v string").select(X.null_or_empty(F.col("v")).alias("out")).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_replace_and_contains_are_literal(spark):
    assert one(spark, X.replace_text(F.col("v"), "a.b", "X"), "a.b axb") == "X axb"
    assert one(spark, X.replace_text(F.col("v"), "？", "?"), "为什么？？") == "为什么??"
    assert one(spark, X.contains_text(F.col("v"), "o.5"), "turbo-5") is False
    assert one(spark, X.contains_text(F.col("v"), "turbo"), "ｖｅｌａ-turbo ") is True
    assert one(spark, X.contains_text(F.col("v"), "turbo"), "VELA-TURBO") is False


def test_mode_label_and_template(spark):
    assert one(spark, X.mode_label(F.col("v")), None, "v boolean") == "普通"
    assert one(spark, X.mode_label(F.col("v")), True, "v boolean") == "流式"
    text = one(spark, X.render_template(F.col("v"), "Tracer"), " q ")
    assert text == "Hello,  q ! Welcome to Tracer.\n相关知识： q  是 AI 测试中的重要概念。"
    assert one(spark, X.render_template(F.col("v")), None) is None


def test_end_marker_and_payload(spark):
    rows = [("data: [DONE]",), ("data:  [DONE] \t",), ("data:[DONE]",), ("event: x",), ("data: {}",)]
    df = spark.createDataFrame(rows, "line string")
    got = [(r.p, r.d) for r in df.select(X.sse_payload(F.col("line")).alias("p"), X.is_end_marker(X.sse_payload(F.col("line"))).alias("d")).collect()]
    assert got == [("[DONE]", True), (" [DONE] \t", True), (None, False), (None, False), ("{}", False)]


def test_missing_report_is_a_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_report(spark, str(tmp_path / "nothing"))


def test_command_line_runner_writes_a_job_result(spark, tmp_path):
    from evalspark.__main__ import job_table, main

    from .conftest import data_dir

    assert {"model_summary", "validate_report", "windowed_scores_stream"} <= set(job_table())
    out = str(tmp_path / "shape")
    assert main(["table_shape", str(data_dir() / "odd"), "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.n_columns == 10 and row.n_rows > 0
