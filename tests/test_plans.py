"""Physical plans: filters reach the scan, relational jobs stay in the JVM,
metadata joins broadcast, and validation reads the reports once."""

import random

import pytest
from pyspark.sql import functions as F

from evalspark.functions import sse
from evalspark.plans import evaluation as E
from evalspark.plans import inference as I
from evalspark.plans import reports as R

from .conftest import data_dir

PYTHON_NODES = ("PythonUDF", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [E.model_summary, E.category_stats, E.join_inner, E.provider_stats, I.classify_outcome, I.assemble_stream, R.check_violations],
)
def test_relational_jobs_run_no_python(spark, job):
    text = plan(job(spark, str(data_dir() / "sf0.01")))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize(
    "job,pushed",
    [
        (E.filter_equals, "EqualTo(model,vela-turbo)"),
        (E.filter_high_pass, "GreaterThanOrEqual(score,80)"),
        (E.filter_threshold, "GreaterThanOrEqual(score,80)"),
        (I.parse_completion, "EqualTo(http_status,200)"),
    ],
)
def test_filters_reach_the_scan(spark, job, pushed):
    text = plan(job(spark, str(data_dir() / "sf0.01")))
    assert pushed in text


def test_projection_is_pruned_at_the_scan(spark):
    text = plan(E.model_stats(spark, str(data_dir() / "sf0.01")))
    assert "ReadSchema: struct<row_id:bigint,model:string,score:bigint,tokens:bigint>" in text


def test_metadata_join_is_broadcast(spark):
    assert "BroadcastHashJoin" in plan(E.join_inner(spark, str(data_dir() / "sf0.01")))


def test_report_rules_scan_once(spark):
    facts = R.facts(spark, str(data_dir() / "sf0.01"))
    from evalspark.operators import checks as C

    verdicts = C.validation_verdicts(facts)
    assert plan(verdicts).count("FileScan parquet") == 1


def test_results_do_not_depend_on_partitioning(spark):
    folder = str(data_dir() / "odd")
    base = sorted(tuple(r) for r in E.category_stats(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in E.category_stats(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_any_chunking_reassembles_the_text(spark):
    """Texts (made up for the test) cut into random pieces fold back to themselves."""
    import json

    rng = random.Random(7)
    alphabet = "ab 测试é́\"\\\n\t{}[]:,"
    rows = []
    for i in range(200):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))
        pieces, at = [], 0
        while at < len(text):
            step = rng.randint(1, 7)
            pieces.append(text[at : at + step])
            at += step
        lines = [f"data: {json.dumps({'choices': [{'delta': {'content': p}}]}, ensure_ascii=rng.random() < 0.5)}" for p in pieces]
        lines.append("data: " + json.dumps({"choices": [], "usage": {"total_tokens": len(text)}}))
        lines.append("data: [DONE]")
        rows.append((i, "\n\n".join(lines), text))
    df = spark.createDataFrame(rows, "id int, body string, text string")
    folded = sse.with_fold(df, sse.body_lines(F.col("body")), "f")
    for r in folded.select("id", "text", "f.*").collect():
        assert (r.ok, r.answer, r.tokens) == (True, r.text, len(r.text))


def test_reply_classes_do_not_depend_on_partitioning(spark):
    folder = str(data_dir() / "odd")
    base = sorted((repr(tuple(r)) for r in I.reply_outcome_breakdown(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted((repr(tuple(r)) for r in I.reply_outcome_breakdown(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
