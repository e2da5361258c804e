"""Writers, stores, the endpoint call, approximate statistics and streaming jobs."""

import duckdb
import pytest
from pyspark.sql import functions as F

from evalspark import schemas
from evalspark.operators import inference as I
from evalspark.plans import evaluation as E
from evalspark.plans import inference as P
from evalspark.plans import reports as R
from evalspark.sources import sinks
from evalspark.streaming import ingest, windows

from .compare import assert_same, duckdb_rows
from .conftest import data_dir


def test_spreadsheet_csv_has_bom_and_python_booleans(spark, tmp_path):
    df = spark.createDataFrame([("qwen", True, 1), ("glm", False, None), ('a "q", b', None, 3)], "model string, passed boolean, n bigint")
    out = tmp_path / "csv"
    sinks.write_spreadsheet_csv(df, str(out), single_file=True)
    text = next(out.glob("*.csv")).read_text(encoding="utf-8")
    assert text.startswith("\ufeffmodel,passed,n\n")
    assert "qwen,True,1" in text and "glm,False," in text and '"a ""q"", b",,3' in text


def test_insert_new_rows_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "store")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k bigint, v string")
    sinks.insert_new_rows(df, path, ["k"])
    assert sinks.read_store(spark, path).count() == 2
    sinks.insert_new_rows(df, path, ["k"])
    more = spark.createDataFrame([(2, "b"), (3, "c")], "k bigint, v string")
    sinks.insert_new_rows(more, path, ["k"])
    assert sorted(tuple(r) for r in sinks.read_store(spark, path).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_store_keeps_its_bucket_count(spark, tmp_path):
    path = str(tmp_path / "store")
    sinks.insert_new_rows(spark.range(100).withColumnRenamed("id", "k"), path, ["k"], buckets=4)
    sinks.insert_new_rows(spark.range(150).withColumnRenamed("id", "k"), path, ["k"], buckets=64)
    stored = spark.read.parquet(path)
    assert stored.count() == 150
    assert stored.select("key_bucket").distinct().count() == 4


def test_eval_report_without_metadata_keeps_item_columns(spark, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    src = data_dir() / "odd" / "eval_scores.parquet"
    (folder / "eval_scores.parquet").write_bytes(src.read_bytes())
    report = E.eval_report(spark, str(folder), out=str(tmp_path / "out"))
    assert report.columns == schemas.EVAL_SCORES.fieldNames()
    assert report.count() == report.select("row_id").distinct().count()
    assert (tmp_path / "out" / "model_stats").exists() and (tmp_path / "out" / "report_csv").exists()


def test_eval_report_side_outputs(spark, tmp_path):
    folder = str(data_dir() / "odd")
    E.eval_report(spark, folder, out=str(tmp_path / "out"))
    assert_same(spark.read.parquet(str(tmp_path / "out" / "category_stats")), folder, E.CATEGORY_STATS_SQL)
    assert_same(spark.read.parquet(str(tmp_path / "out" / "model_stats")), folder, E.MODEL_STATS_SQL)
    assert_same(spark.read.parquet(str(tmp_path / "out" / "high_pass_count")), folder, E.COUNT_WHERE_SQL)


def test_validate_report_fails_clearly_without_reports(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        R.validate_report(spark, str(tmp_path), out=str(tmp_path / "out"))


def test_inference_report_matches_brute_force(spark, tmp_path):
    from . import brute

    folder = str(data_dir() / "odd")
    con = duckdb.connect()
    replies = con.execute(f"SELECT DISTINCT reply_id, prompt_id, attempt, stream, http_status, body, failure FROM '{folder}/raw_replies.parquet'").fetchall()
    prompts = {r[0]: r for r in con.execute(f"SELECT prompt_id, batch_id, question FROM '{folder}/prompts.parquet'").fetchall()}
    last = {}
    for reply_id, prompt_id, attempt, stream, code, body, failure in replies:
        if prompt_id not in last or (attempt, reply_id) > last[prompt_id][0]:
            last[prompt_id] = ((attempt, reply_id), stream, brute.classify(stream, code, body, failure))
    report = P.inference_report(spark, folder, out=str(tmp_path / "report"))
    rows = report.collect()
    data = [r for r in rows if r.prompt_id is not None]
    assert {r.prompt_id for r in data} == {p for p in last if p in prompts}
    for r in data:
        _, stream, (status, code, answer, tokens) = last[r.prompt_id]
        assert (r.batch_id, r.question) == prompts[r.prompt_id][1:]
        assert (r.stream, r.status, r.http_status, r.tokens) == (stream, status, code, tokens)
    totals = [r for r in rows if r.prompt_id is None]
    for t in totals:
        mine = [r for r in data if r.batch_id == t.batch_id]
        n, s, tk = len(mine), sum(r.status == "success" for r in mine), sum(r.tokens or 0 for r in mine)
        assert (t.question, t.answer, t.tokens) == ("【统计】", f"共{n}条, 成功{s}条, 总Token: {tk}", tk)
    assert len(totals) == len({r.batch_id for r in data})
    summary = {r.batch_id: r for r in P.summarize_batches(report).collect()}
    assert set(summary) == {t.batch_id for t in totals}
    for t in totals:
        s = summary[t.batch_id]
        assert t.answer == f"共{s.successes + s.errors}条, 成功{s.successes}条, 总Token: {s.tokens_total}"
    assert sorted(tuple(r) for r in P.batch_summary(spark, folder).collect()) == sorted(tuple(r) for r in summary.values())


def test_batch_progress_and_retry_profile_agree(spark):
    folder = str(data_dir() / "odd")
    progress = P.batch_progress(spark, folder).agg(F.sum("prompts"), F.sum("attempted"), F.sum("succeeded")).first()
    retry = P.retry_profile(spark, folder).agg(F.sum("prompts"), F.sum("final_successes")).first()
    assert progress[1] == retry[0] and progress[2] == retry[1]
    pending = P.resume_pending_prompts(spark, folder).count()
    assert progress[0] - progress[1] == pending


class FakeEndpoint:
    """In-process stand-in for the chat endpoint: answers every request (made up for the test)."""

    def __call__(self, url, body, headers, stream, timeout):
        import json

        request = json.loads(body)
        assert headers["Authorization"].startswith("Bearer ")
        text = f"echo {request['messages'][0]['content']}"
        if stream:
            chunk = json.dumps({"choices": [{"delta": {"content": text}}]})
            usage = json.dumps({"choices": [], "usage": {"total_tokens": 5}})
            return 200, f"data: {chunk}\n\ndata: {usage}\n\ndata: [DONE]\n\n"
        return 200, json.dumps({"choices": [{"message": {"content": text}}], "usage": {"total_tokens": 5}})


def test_batch_call_sends_each_pending_prompt_once(spark, tmp_path):
    folder = str(data_dir() / "sf0.001")
    store = str(tmp_path / "store")
    endpoint = I.Endpoint(url="http://endpoint.invalid/v1/chat/completions", pause_s=0)
    stored = P.batch_call(spark, folder, endpoint=endpoint, transport=FakeEndpoint(), parallelism=4, store=store)
    pending = P.resume_pending_prompts(spark, folder)
    assert stored.count() == pending.count()
    assert {r.prompt_id for r in stored.collect()} == {r.prompt_id for r in pending.collect()}
    again = P.batch_call(spark, folder, endpoint=endpoint, transport=FakeEndpoint(), parallelism=4, store=store)
    assert again.count() == stored.count()
    classified = I.classify_replies(stored).collect()
    assert all(r.status == "success" and r.tokens == 5 for r in classified)


def test_batch_call_without_endpoint_leaves_prompts_pending(spark, tmp_path):
    folder, store = str(data_dir() / "sf0.001"), str(tmp_path / "store")
    assert P.batch_call(spark, folder, store=store).collect() == []
    endpoint = I.Endpoint(url="http://endpoint.invalid/v1/chat/completions", pause_s=0)
    sent = P.batch_call(spark, folder, endpoint=endpoint, transport=FakeEndpoint(), store=store)
    assert sent.count() == P.resume_pending_prompts(spark, folder).count() > 0


def test_column_check_reads_the_stored_columns(spark, tmp_path):
    from evalspark.plans import reports

    table = spark.read.parquet(str(data_dir() / "sf0.001" / "run_results.parquet"))
    table.drop("http_status").withColumn("note", F.lit("x")).write.parquet(str(tmp_path / "run_results.parquet"))
    row = reports.check_required_columns(spark, str(tmp_path)).first()
    assert (row.missing, row.extra, row.passed) == (["http_status"], ["note"], False)
    with pytest.raises(ValueError, match="http_status"):
        reports.validate_report(spark, str(tmp_path), out=str(tmp_path / "out"))


def test_approximate_statistics_are_within_bounds(spark):
    folder = str(data_dir() / "sf0.01")
    _, exact = duckdb_rows(folder, "SELECT model, count(DISTINCT task) FROM eval_scores WHERE model IS NOT NULL GROUP BY model")
    approx = {r.model: r.n_tasks_approx for r in E.approx_distinct_tasks(spark, folder).collect()}
    for model, n in exact:
        assert abs(approx[model] - n) <= 0.1 * n
    _, scores = duckdb_rows(
        folder, "SELECT model, list(score) FROM (SELECT DISTINCT row_id, model, score FROM eval_scores) WHERE model IS NOT NULL AND score IS NOT NULL GROUP BY model"
    )
    got = {r.model: r for r in E.approx_score_quantiles(spark, folder).collect()}
    for model, values in scores:
        n = len(values)
        assert got[model].n == n
        for q, v in ((0.5, got[model].p50), (0.9, got[model].p90), (0.99, got[model].p99)):
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_ingest_stream_keeps_one_row_per_item_and_replays(spark, tmp_path):
    folder = str(data_dir() / "odd")
    table = str(tmp_path / "curated")
    first = ingest.eval_scores_ingest_stream(spark, folder, table=table)
    assert_same(first, folder, "SELECT DISTINCT * FROM eval_scores")
    again = ingest.eval_scores_ingest_stream(spark, folder, table=table)
    assert again.count() == first.count()
    # Replaying the whole log (its progress forgotten) leaves the table unchanged.
    from evalspark.sources import sinks as S

    S.insert_new_rows(spark.read.parquet(f"{folder}/eval_scores.parquet"), table, ["row_id"])
    assert S.read_store(spark, table).count() == first.count()


def test_windowed_scores_match_batch_sql(spark, tmp_path):
    folder = str(data_dir() / "odd")
    got = windows.windowed_scores_stream(spark, folder, out=str(tmp_path / "w"))
    sql = """
    SELECT model, time_bucket(INTERVAL 1 hour, scored_at) AS window_start,
           time_bucket(INTERVAL 1 hour, scored_at) + INTERVAL 1 hour AS window_end,
           count(*) AS n_items, avg(score) AS score_mean
    FROM (SELECT DISTINCT * FROM eval_scores)
    WHERE model IS NOT NULL AND ingested_at <= scored_at + INTERVAL 24 hour
    GROUP BY ALL
    """
    assert_same(got, folder, sql)
    # A second run finds no new input; it must return the same windows once each.
    assert_same(windows.windowed_scores_stream(spark, folder, out=str(tmp_path / "w")), folder, sql)


def test_windowed_scores_resume_after_more_log_arrives(spark, tmp_path):
    """Run over the first half of the log, then again after the rest lands."""
    import pyarrow.parquet as pq

    folder = str(data_dir() / "odd")
    table = pq.read_table(f"{folder}/eval_scores.parquet").sort_by("ingested_at")
    log = tmp_path / "log" / "eval_scores.parquet"
    log.mkdir(parents=True)
    step = -(-table.num_rows // 4)
    out = str(tmp_path / "w")
    sql = """
    SELECT model, time_bucket(INTERVAL 1 hour, scored_at) AS window_start,
           time_bucket(INTERVAL 1 hour, scored_at) + INTERVAL 1 hour AS window_end,
           count(*) AS n_items, avg(score) AS score_mean
    FROM (SELECT DISTINCT * FROM eval_scores)
    WHERE model IS NOT NULL AND ingested_at <= scored_at + INTERVAL 24 hour
    GROUP BY ALL
    """
    for i in range(2):
        pq.write_table(table.slice(i * step, step), str(log / f"{i:03d}.parquet"))
    half = windows.windowed_scores_stream(spark, str(tmp_path / "log"), out=out, max_files_per_trigger=1)
    assert_same(half, str(tmp_path / "log"), sql)
    for i in range(2, 4):
        pq.write_table(table.slice(i * step, step), str(log / f"{i:03d}.parquet"))
    whole = windows.windowed_scores_stream(spark, str(tmp_path / "log"), out=out, max_files_per_trigger=1)
    assert_same(whole, folder, sql)


def test_ingest_stream_resumes_when_more_log_arrives(spark, tmp_path):
    import pyarrow.parquet as pq

    folder = str(data_dir() / "odd")
    table = pq.read_table(f"{folder}/eval_scores.parquet").sort_by("ingested_at")
    log = tmp_path / "log" / "eval_scores.parquet"
    log.mkdir(parents=True)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(log / "000.parquet"))
    curated = str(tmp_path / "curated")
    ingest.eval_scores_ingest_stream(spark, str(tmp_path / "log"), table=curated)
    pq.write_table(table.slice(half), str(log / "001.parquet"))
    # The second file repeats part of the first, as a replayed delivery would.
    pq.write_table(table.slice(half - 50, 100), str(log / "002.parquet"))
    whole = ingest.eval_scores_ingest_stream(spark, str(tmp_path / "log"), table=curated, max_files_per_trigger=1)
    assert_same(whole, folder, "SELECT DISTINCT * FROM eval_scores")


def test_retry_queue_matches_brute_force(spark):
    from . import brute

    folder = str(data_dir() / "odd")
    con = duckdb.connect()
    replies = con.execute(
        f"SELECT DISTINCT reply_id, prompt_id, attempt, stream, http_status, body, failure FROM '{folder}/raw_replies.parquet'"
    ).fetchall()
    prompts = {r[0] for r in con.execute(f"SELECT prompt_id FROM '{folder}/prompts.parquet'").fetchall()}
    last = {}
    for reply_id, prompt_id, attempt, stream, code, body, failure in replies:
        if prompt_id not in last or (attempt, reply_id) > last[prompt_id][:2]:
            last[prompt_id] = (attempt, reply_id, stream, code, body, failure)
    expected = set()
    for prompt_id, (attempt, _, stream, code, body, failure) in last.items():
        status = brute.classify(stream, code, body, failure)[0]
        timeout_or_lost = failure is not None and failure.startswith(("ReadTimeout", "ConnectionError"))
        busy = failure is None and code is not None and (code == 429 or code >= 500)
        if status == "error" and (timeout_or_lost or busy) and prompt_id in prompts:
            expected.add((prompt_id, attempt + 1))
    got = {(r.prompt_id, r.attempt) for r in P.retry_queue(spark, folder).collect()}
    assert got == expected and expected


def test_batch_call_retries_under_the_next_attempt(spark, tmp_path):
    folder = str(data_dir() / "odd")
    store = str(tmp_path / "store")
    endpoint = I.Endpoint(url="http://endpoint.invalid/v1/chat/completions", pause_s=0)
    queue = {(r.prompt_id, r.attempt) for r in P.retry_queue(spark, folder).collect()}
    stored = P.batch_call(spark, folder, endpoint=endpoint, transport=FakeEndpoint(), store=store, retry=True)
    assert {(r.prompt_id, r.attempt) for r in stored.collect()} == queue
    again = P.batch_call(spark, folder, endpoint=endpoint, transport=FakeEndpoint(), store=store, retry=True)
    assert again.count() == len(queue)


def test_windows_do_not_depend_on_the_order_of_log_files(spark, tmp_path):
    import pyarrow.parquet as pq

    folder = str(data_dir() / "odd")
    table = pq.read_table(f"{folder}/eval_scores.parquet").sort_by([("ingested_at", "descending")])
    log = tmp_path / "log" / "eval_scores.parquet"
    log.mkdir(parents=True)
    step = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * step, step), str(log / f"{i:03d}.parquet"))
    got = windows.windowed_scores_stream(spark, str(tmp_path / "log"), out=str(tmp_path / "w"), max_files_per_trigger=1)
    whole = windows.windowed_scores_stream(spark, folder, out=str(tmp_path / "whole"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, whole.collect())) != []


def test_late_and_repeated_lines_never_repeat_a_reply(spark, tmp_path):
    """Lines of made-up replies arrive hours apart, out of order and again after their reply was emitted."""
    import datetime as dt

    from evalspark.streaming.sse_assembly import assemble_stream_incremental

    def line(text):
        return f'data: {{"choices": [{{"delta": {{"content": "{text}"}}}}]}}'

    end = "data: [DONE]"
    log, out = str(tmp_path / "sse_lines.parquet"), str(tmp_path / "out")
    steps = [
        [(1, 0, line("a"), 0), (2, 0, line("x"), 0), (2, 1, end, 0)],
        [(3, 1, end, 5), (2, 0, line("x"), 5)],
        [(1, 1, line("b"), 9), (1, 2, end, 9), (3, 0, line("y"), 9), (2, 0, line("x"), 99), (2, 1, end, 99)],
    ]
    answers = [{1: "a", 2: "x"}, {1: "a", 2: "x", 3: ""}, {1: "ab", 2: "x", 3: "y"}]
    for rows, expected in zip(steps, answers):
        stamped = [(r, s, text, dt.datetime(2026, 3, 2) + dt.timedelta(hours=h)) for r, s, text, h in rows]
        spark.createDataFrame(stamped, schemas.SSE_LINES).coalesce(1).write.mode("append").parquet(log)
        got = assemble_stream_incremental(spark, str(tmp_path), out=out).collect()
        assert len(got) == len(expected) and {r.reply_id: r.answer for r in got} == expected


def test_stored_replies_reach_the_report_and_failures_are_sent_again(spark, tmp_path):
    folder, store = str(data_dir() / "sf0.001"), str(tmp_path / "store")
    endpoint = I.Endpoint(url="http://endpoint.invalid/v1/chat/completions", pause_s=0)

    def unreachable(url, body, headers, stream, timeout):
        raise I.EndpointUnreachable("made up for the test")

    pending = {r.prompt_id for r in P.resume_pending_prompts(spark, folder).collect()}
    P.batch_call(spark, folder, endpoint=endpoint, transport=unreachable, store=store, round_size=len(pending) // 2 + 1)
    assert P.resume_pending_prompts(spark, folder, store).isEmpty()
    assert pending <= {r.prompt_id for r in P.retry_queue(spark, folder, store).collect()}
    P.batch_call(spark, folder, endpoint=endpoint, transport=FakeEndpoint(), store=store, retry=True)
    report = P.inference_report(spark, folder, out=str(tmp_path / "report"), store=store)
    assert {r.prompt_id for r in report.where("status = 'success'").collect()} >= pending


def test_a_merge_reads_only_the_range_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "store")
    sinks.insert_new_rows(spark.range(1000).withColumnRenamed("id", "k"), path, ["k"], buckets=2)
    near = spark.range(990, 1010).withColumnRenamed("id", "k")
    plan = sinks.within_range(sinks.read_existing(near, path), near, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(k,990)" in plan and "LessThanOrEqual(k,1009)" in plan
    sinks.insert_new_rows(near, path, ["k"])
    assert sorted(r.k for r in sinks.read_store(spark, path).collect()) == list(range(1010))
    sinks.insert_new_rows(near.where("false"), path, ["k"])
    assert sinks.read_store(spark, path).count() == 1010
