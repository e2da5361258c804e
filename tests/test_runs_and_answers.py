"""Whole runs from prompts or files to reports, endpoint health, and reuse of answers, against plain versions."""

import unicodedata
from collections import defaultdict
from datetime import timezone

import duckdb
import pytest
from pyspark.sql import types as T

from evalspark.plans import evaluation as E
from evalspark.plans import inference as I
from evalspark.sources import sinks, tables
from evalspark.streaming import endpoint_health

from . import brute
from .conftest import data_dir


def table(folder, name, columns):
    return duckdb.sql(f"SELECT DISTINCT {columns} FROM '{folder}/{name}.parquet'").fetchall()


def outcomes(folder):
    """reply_id: (prompt_id, stream, received_at, status, answer, tokens) of every attempt."""
    rows = table(folder, "raw_replies", "reply_id, prompt_id, stream, received_at, http_status, body, failure")
    found = {}
    for reply_id, prompt_id, stream, at, code, body, failure in rows:
        status, _, answer, tokens = brute.classify(stream, code, body, failure)
        found[reply_id] = (prompt_id, stream, at, status, answer, tokens)
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return str(data_dir() / request.param)


def test_a_run_sends_what_waits_and_a_second_one_nothing(spark, folder, tmp_path):
    run = lambda: I.send_and_report(spark, folder, store=str(tmp_path / "replies"), out=str(tmp_path / "report"))
    rows = [tuple(r) for r in run().collect()]
    new = I.stored_replies(spark, str(tmp_path / "replies")).count()
    prompts = {p: (b, q, s) for p, b, q, s in table(folder, "prompts", "prompt_id, batch_id, question, stream")}
    sent = set(prompts) - {p for (p,) in table(folder, "raw_replies", "prompt_id")}
    data = {r[1]: r for r in rows if r[1] is not None}
    assert len(rows) == len(prompts) + len({b for b, _, _ in prompts.values()}) and set(data) == set(prompts) and new == len(sent) > 0
    for p in sent:
        batch, question, stream = prompts[p]
        if question is None:
            assert data[p] == (batch, p, None, "API返回非200状态码: 400", 0, bool(stream), "error", 400)
        else:
            assert data[p] == (batch, p, question, question, len(question), bool(stream), "success", 200)
    before = {tuple(r) for r in I.inference_result_rows(spark, folder).where("prompt_id IS NOT NULL").collect()}
    assert before == {r for p, r in data.items() if p not in sent}
    assert sorted(map(str, run().collect())) == sorted(str(r) for r in run().collect())
    assert {tuple(r) for r in run().collect()} == set(rows) and I.stored_replies(spark, str(tmp_path / "replies")).count() == new


def test_answers_are_reused_for_equal_questions(spark, folder):
    prompts = {p: (m, q) for p, m, q in table(folder, "prompts", "prompt_id, model, question")}
    latest = {}
    for reply_id, (p, _, at, status, answer, tokens) in outcomes(folder).items():
        if status == "success" and answer and prompts.get(p, (0, None))[1] is not None:
            latest[prompts[p]] = max(latest.get(prompts[p], (at, reply_id)), (at, reply_id, answer, tokens))
    sent = {p for (p,) in table(folder, "raw_replies", "prompt_id")}
    expected = {(p, *latest[key][1:]) for p, key in prompts.items() if p not in sent and key in latest}
    assert {tuple(r) for r in I.reuse_answers(spark, folder).collect()} == expected


def test_tokens_of_both_modes_side_by_side(spark, folder):
    models, tokens = dict(table(folder, "prompts", "prompt_id, model")), defaultdict(lambda: ([], []))
    for p, stream, _, status, _, n in outcomes(folder).values():
        if status == "success" and p in models:
            tokens[models[p]][not stream].append(n)
    mean = lambda ns: sum(x for x in ns if x is not None) / len([x for x in ns if x is not None]) if any(x is not None for x in ns) else None
    found = {r.model: (r.streamed_tokens_mean, r.plain_tokens_mean) for r in I.stream_vs_plain_tokens(spark, folder).collect()}
    assert found == {m: (pytest.approx(mean(s)), pytest.approx(mean(p))) for m, (s, p) in tokens.items()}


def test_health_windows_in_any_order_of_delivery(spark, folder, tmp_path):
    models, windows = dict(table(folder, "prompts", "prompt_id, model")), defaultdict(list)
    for p, _, at, status, _, _ in outcomes(folder).values():
        if p in models:
            second = int(at.replace(tzinfo=timezone.utc).timestamp()) if at.tzinfo is None else int(at.timestamp())
            windows[models[p], second // 300 * 300].append(status == "success")
    expected = {k: (len(v), sum(v) / len(v), sum(v) / len(v) < 0.75) for k, v in windows.items()}

    # The log in parts, newest first, each read by a run of its own; the first part is delivered twice.
    log = tmp_path / "log"
    (log / "raw_replies.parquet").mkdir(parents=True)
    (log / "prompts.parquet").symlink_to(f"{folder}/prompts.parquet")
    rows = f"(SELECT *, ntile(3) OVER (ORDER BY received_at DESC) AS part FROM '{folder}/raw_replies.parquet')"
    for k, part in enumerate((1, 2, 1, 3)):
        duckdb.sql(f"COPY (SELECT * EXCLUDE part FROM {rows} WHERE part = {part}) TO '{log}/raw_replies.parquet/{k}.parquet' (FORMAT parquet)")
        found = endpoint_health.endpoint_health_stream(spark, str(log), out=str(tmp_path / "out"))
        assert found.count() > 0
    stamped = found.selectExpr("model", "unix_seconds(window_start) AS at", "n_attempts", "success_rate", "alarm").collect()
    assert {(r.model, r.at): (r.n_attempts, r.success_rate, r.alarm) for r in stamped} == expected and len(stamped) == len(expected)


def test_names_without_metadata_get_suggestions(spark, folder):
    plain = lambda n: unicodedata.normalize("NFKC", n).lower().replace("_", "-").strip()
    listed, counts = {m for (m,) in table(folder, "model_meta", "model")}, defaultdict(int)
    for _, model in table(folder, "eval_scores", "row_id, model"):
        if model is not None and model not in listed:
            counts[model] += 1
    expected = {m: (n, sorted(x for x in listed if plain(x) == plain(m))) for m, n in counts.items()}
    assert {r.model: (r.n_items, r.suggestions) for r in E.suggest_model_names(spark, folder).collect()} == expected


def test_report_from_csv_files(spark, tmp_path):
    # Made-up records with line breaks, quotes, outer spaces, NA and empty fields.
    (tmp_path / "scores.csv").write_bytes(
        '﻿model,category,score,passed,tokens\na,"x, ""y""\r\nz",80,True,5\n" a\t",NA,,False,\n,"one\ntwo",7,,0\na,"",1,True,2\na,"",1,True,2\n'.encode()
    )
    (tmp_path / "meta.csv").write_bytes(b"model,provider,max_tokens\na,P,100\na,P,100\nb,Q,\n")
    run = lambda meta: E.csv_eval_report(spark, str(tmp_path / "scores.csv"), str(tmp_path / meta), str(tmp_path / "out"))
    a = ("a", 'x, "y"\r\nz', 80, True, 5, "P", 100)
    expected = [a, a, (" a\t", "NA", None, False, None, None, None), (None, "one\ntwo", 7, None, 0, None, None)] + [("a", None, 1, True, 2, "P", 100)] * 4
    assert sorted(map(tuple, run("meta.csv").collect()), key=str) == sorted(expected, key=str)
    part = next(p for p in (tmp_path / "out" / "report_csv").glob("part-*") if p.suffix == ".csv").read_bytes()
    assert part.startswith("﻿model,category,score,passed,tokens,provider,max_tokens\n".encode()) and b",True," in part
    assert {(r.provider, r.max_tokens) for r in run("missing.csv").collect()} == {(None, None)}


def test_written_text_is_read_back_as_it_was(spark, tmp_path):
    # Made-up fields that a careless writer or reader would change.
    texts = ["a\rb", "a\r\nb\n", "\r", "\n", " x ", "\t", ",", '"', 'a""b', "\\", '\\"', "#x", "NA", "null", "é　全角", "'", "True"]
    rows = [(t, k) for k, t in enumerate(texts)]
    sinks.write_spreadsheet_csv(spark.createDataFrame(rows, "t string, k long"), str(tmp_path / "csv"))
    found = tables.scan_csv(spark, str(tmp_path / "csv"), T.StructType([T.StructField("t", T.StringType()), T.StructField("k", T.LongType())]))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == rows
