"""Reply parsing, classification and SSE folding against brute-force references."""

import duckdb
import pytest
from pyspark.sql import functions as F

from evalspark import schemas
from evalspark.operators import inference as I
from evalspark.plans import inference as P
from evalspark.streaming import classify_stream, sse_assembly

from . import brute
from .conftest import data_dir


def raw_rows(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT reply_id, prompt_id, stream, http_status, body, failure FROM '{folder}/raw_replies.parquet'"
    ).fetchall()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_assemble_stream_matches_python_fold(spark, name):
    folder = str(data_dir() / name)
    expected = {
        r[0]: brute.fold_body(r[4]) for r in raw_rows(folder) if r[2] and r[3] == 200 and r[5] is None
    }
    got = {r.reply_id: (r.ok, r.answer, r.tokens) for r in P.assemble_stream(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_parse_completion_matches_python(spark, name):
    folder = str(data_dir() / name)
    expected = {
        r[0]: brute.parse_completion(r[4])
        for r in raw_rows(folder)
        if r[2] is False and r[3] == 200 and r[5] is None
    }
    got = {r.reply_id: (r.ok, r.answer, r.tokens) for r in P.parse_completion(spark, folder).collect()}
    assert got == expected


def _check_classified(rows, folder):
    expected = {r[0]: (r[1], r[2]) + brute.classify(r[2], r[3], r[4], r[5]) for r in raw_rows(folder)}
    assert len(rows) == len(expected)
    for r in rows:
        prompt_id, stream, status, code, answer, tokens = expected[r.reply_id]
        assert (r.prompt_id, r.stream, r.status, r.http_status, r.tokens) == (prompt_id, stream, status, code, tokens)
        if answer is None and status == "error":
            assert r.answer.startswith("未知错误: ")
        else:
            assert r.answer == answer


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_classify_outcome_matches_python(spark, name):
    folder = str(data_dir() / name)
    _check_classified(P.classify_outcome(spark, folder).collect(), folder)


def test_classify_replies_stream_equals_batch(spark, tmp_path):
    folder = str(data_dir() / "odd")
    table = str(tmp_path / "results")
    first = classify_stream.classify_replies_stream(spark, folder, table=table)
    _check_classified(first.collect(), folder)
    again = classify_stream.classify_replies_stream(spark, folder, table=table)
    assert again.count() == first.count()


def _lines(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT reply_id, seq, line FROM '{folder}/sse_lines.parquet'").fetchall()
    by_reply = {}
    for reply_id, seq, line in rows:
        by_reply.setdefault(reply_id, {})[seq] = line
    return {k: [v[s] for s in sorted(v)] for k, v in by_reply.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_incremental_fold_equals_batch_fold(spark, tmp_path, name):
    folder = str(data_dir() / name)
    got = {r.reply_id: (r.ok, r.answer, r.tokens) for r in sse_assembly.assemble_stream_incremental(spark, folder, out=str(tmp_path / "a")).collect()}
    expected = {k: brute.fold_sse(v) for k, v in _lines(folder).items()}
    assert got == expected


def test_incremental_fold_over_many_batches_and_restart(spark, tmp_path):
    """The log arrives as four consecutive files (lines out of seq order and
    repeated, as logged); a restart neither loses nor repeats a reply."""
    import pyarrow.parquet as pq

    folder = str(data_dir() / "odd")
    table = pq.read_table(f"{folder}/sse_lines.parquet").sort_by("arrived_at")
    flat = tmp_path / "flat" / "sse_lines.parquet"
    flat.mkdir(parents=True)
    step = -(-table.num_rows // 4)
    for i in range(4):
        pq.write_table(table.slice(i * step, step), str(flat / f"{i:03d}.parquet"))
    out = str(tmp_path / "out")
    expected = sorted((k,) + brute.fold_sse(v) for k, v in _lines(folder).items())
    first = sse_assembly.assemble_stream_incremental(spark, str(tmp_path / "flat"), out=out, max_files_per_trigger=1)
    assert sorted((r.reply_id, r.ok, r.answer, r.tokens) for r in first.collect()) == expected
    second = sse_assembly.assemble_stream_incremental(spark, str(tmp_path / "flat"), out=out, max_files_per_trigger=1)
    assert sorted((r.reply_id, r.ok, r.answer, r.tokens) for r in second.collect()) == expected


# Reply bodies below are made up for the test, following the wire format.
def chunk(text=None, tokens=None, delta=True):
    import json

    obj = {"choices": []}
    if text is not None:
        obj["choices"] = [{"delta": {"content": text}} if delta else {"delta": None}]
    if tokens is not None:
        obj["usage"] = {"total_tokens": tokens}
    return "data: " + json.dumps(obj)


WIRE_CASES = [
    ("plain", False, 200, '{"choices":[{"message":{"content":"a"}}],"usage":{"total_tokens":7}}', None, ("success", 200, "a", 7)),
    ("no usage", False, 200, '{"choices":[{"message":{"content":"a"}}]}', None, ("success", 200, "a", 0)),
    ("null content", False, 200, '{"choices":[{"message":{"content":null}}],"usage":{"total_tokens":7}}', None, ("success", 200, None, 7)),
    ("bad json", False, 200, '{"choices":[', None, ("error", None, None, 0)),
    ("empty choices", False, 200, '{"choices":[]}', None, ("error", None, None, 0)),
    ("usage null", False, 200, '{"choices":[{"message":{"content":"a"}}],"usage":null}', None, ("error", None, None, 0)),
    ("201", False, 201, "{}", None, ("error", 201, "API返回非200状态码: 201", 0)),
    ("429", True, 429, "busy", None, ("error", 429, "API返回非200状态码: 429", 0)),
    ("timeout", True, None, None, "ReadTimeout: read timed out after 60s", ("error", None, "请求超时（30秒）", 0)),
    ("no connection", False, None, None, "ConnectionError: refused", ("error", None, "网络连接错误", 0)),
    ("other failure", False, None, None, "SSLError: bad handshake", ("error", None, None, 0)),
    ("stream", True, 200, "\n\n".join([chunk("a"), chunk("b"), chunk(tokens=9), "data: [DONE]"]), None, ("success", 200, "ab", 9)),
    (
        "stream with noise",
        True,
        200,
        "\n".join([": comment", "event: x", chunk("a"), "", "data:{}", "data: {oops", chunk("b"), chunk(tokens=9), "data:  [DONE] "]),
        None,
        ("success", 200, "ab", 9),
    ),
    ("text after end", True, 200, "\n".join([chunk("a"), "data: [DONE]", chunk("b")]), None, ("success", 200, "a", 0)),
    ("usage first", True, 200, "\n".join([chunk(tokens=4), chunk("a")]), None, ("success", 200, "a", 0)),
    ("empty stream", True, 200, "", None, ("success", 200, "", 0)),
    ("null delta", True, 200, "\n".join([chunk("a"), chunk("x", delta=False)]), None, ("error", None, None, 0)),
    ("last usage null", True, 200, "\n".join([chunk("a"), 'data: {"choices":[],"usage":null}']), None, ("error", None, None, 0)),
    ("crlf", True, 200, "\r\n".join([chunk("a"), chunk("b", tokens=3)]), None, ("success", 200, "ab", 3)),
]


def test_wire_cases(spark):
    rows = [(i, 100 + i, 1, s, code, body, fail, None) for i, (_, s, code, body, fail, _) in enumerate(WIRE_CASES)]
    df = spark.createDataFrame(rows, schemas.RAW_REPLIES)
    got = {r.reply_id: (r.status, r.http_status, r.answer, r.tokens) for r in I.classify_replies(df).collect()}
    for i, (name, *_, expected) in enumerate(WIRE_CASES):
        status, code, answer, tokens = got[i]
        assert (status, code, tokens) == (expected[0], expected[1], expected[3]), name
        if expected[2] is None and status == "error":
            assert answer.startswith("未知错误: "), name
        else:
            assert answer == expected[2], name


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_live_log_fold_equals_body_fold(spark, name):
    """Folding a reply's logged lines gives the same row as folding its stored body
    (replies whose stored body is missing are left out)."""
    folder = str(data_dir() / name)
    with_body = {r[0] for r in raw_rows(folder) if r[4] is not None}
    from_log = {r.reply_id: tuple(r)[1:] for r in P.sse_lines_folded(spark.read.parquet(f"{folder}/sse_lines.parquet")).collect()}
    from_body = {r.reply_id: tuple(r)[1:] for r in P.assemble_stream(spark, folder).collect()}
    shared = set(from_log) & set(from_body) & with_body
    assert shared and len(shared) >= 0.9 * len(from_log)
    assert {k: from_log[k] for k in shared} == {k: from_body[k] for k in shared}


def test_json_with_repeated_keys(spark):
    from pyspark.sql import functions as F

    from evalspark.functions import json as J

    # Odd texts made up for the test.
    cases = {
        '{"a": 1}': '{"a":1}',
        ' {"a": 1} \n': '{"a":1}',
        '{"a": 1, "a": 2}': '{"a":2}',
        "null": "null",
        "": None,
        '{"a": ': None,
        '{"a": 1} junk': None,
        '{"a": 1} {"a": 1}': None,
    }
    J.allow_repeated_keys(spark)
    rows = spark.createDataFrame([(t,) for t in cases] + [(None,)], "text string")
    got = {r.text: r.json for r in rows.select("text", F.to_json(J.parse(F.col("text"))).alias("json")).collect()}
    assert got == cases | {None: None}


ODD_CHUNKS = [
    'null', '5', '[]', '{}', '{"choices": null}', '{"choices": false}', '{"choices": {}}', '{"choices": {"a": 1}}', '{"choices": "x"}', '{"choices": ""}',
    '{"choices": 0}', '{"choices": 0.0}', '{"choices": 7}', '{"choices": [null]}', '{"choices": [{}]}', '{"choices": [{"delta": null}]}', '{"choices": [{"delta": {}}]}',
    *(f'{{"choices": [{{"delta": {{"content": {c}}}}}]}}' for c in ("5", "0", "0.0", "true", "false", "null", "[]", "[1]", "{}", '"0"', '""', '"x"')),
    '{"usage": null}', '{"usage": {"total_tokens": null}}', '{"usage": 3}', '{"a": 1} junk', '{"a": 1}, {"b": 2}', '{"a": 1}] x', '{"usage": {"total_tokens": 4}} ',
]


def test_every_odd_chunk_folds_as_in_the_plain_version(spark):
    """Made-up streams of a good chunk beside an odd one, in both orders."""
    from pyspark.sql import functions as F

    from evalspark.functions import sse

    good = 'data: {"choices": [{"delta": {"content": "ok"}}], "usage": {"total_tokens": 2}}'
    bodies = [b for c in ODD_CHUNKS for b in (f"{good}\n\ndata: {c}\n\n", f"data: {c}\n\n{good}\n\ndata: [DONE]\n\n")]
    rows = sse.with_body_fold(spark.createDataFrame([(b,) for b in bodies], "body string"), F.col("body"), "f").select("body", "f.*")
    assert {r.body: (r.ok, r.answer, r.tokens) for r in rows.collect()} == {b: brute.fold_body(b) for b in bodies}
