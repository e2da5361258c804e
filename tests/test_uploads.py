"""Parsing of uploaded evaluation CSV lines, against Python's csv module."""

import duckdb
import pytest

from evalspark.plans import uploads as U

from . import brute
from .conftest import data_dir


def expected_rows(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_id, line_no, line FROM '{folder}/eval_uploads.parquet'").fetchall()
    files = {}
    for file_id, line_no, line in rows:
        files.setdefault(file_id, []).append((line_no, line))
    good, bad = set(), set()
    for file_id, lines in files.items():
        g, b = brute.parse_upload_file(lines)
        good |= {(file_id, *r) for r in g}
        bad |= {(file_id, n) for n in b}
    return good, bad


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_parsed_uploads_match_csv_module(spark, name):
    folder = str(data_dir() / name)
    good, bad = expected_rows(folder)
    got = {tuple(r) for r in U.parsed_uploads(spark, folder).collect()}
    assert got == good
    classified = U.classify_upload_lines(U.uploads(spark, folder))
    assert {(r.file_id, r.line_no) for r in classified.where("bad").collect()} == bad


def test_ingest_is_idempotent_and_quarantines(spark, tmp_path):
    folder = str(data_dir() / "odd")
    target, quarantine = str(tmp_path / "rows"), str(tmp_path / "bad")
    first = U.ingest_eval_uploads(spark, folder, target=target, quarantine=quarantine)
    good, bad = expected_rows(folder)
    assert {tuple(r) for r in first.collect()} == good
    U.ingest_eval_uploads(spark, folder, target=target, quarantine=quarantine)
    stored = spark.read.parquet(target)
    assert stored.count() == len(good)
    assert spark.read.parquet(quarantine).count() == len(bad)


# Lines below are made up for the test.
def test_quoted_fields_and_odd_lines(spark):
    from evalspark.schemas import EVAL_UPLOADS

    lines = [
        (1, "f", 1, "\ufeffcategory,model,score,tokens,passed\r", None),
        (1, "f", 2, 'x,"a, ""b""",1,2,TRUE\r', None),
        (1, "f", 3, "x,m,,,\r", None),
        (1, "f", 4, "x,m,1.5,2,true", None),
        (1, "f", 5, "x,m,1,2,yes", None),
        (1, "f", 6, "x,m,1,2", None),
        (1, "f", 7, "", None),
        (1, "f", 8, "x,m,-3,+4,False", None),
    ]
    df = spark.createDataFrame(lines, EVAL_UPLOADS)
    rows = {r.line_no: r for r in U.classify_upload_lines(df).collect()}
    assert not rows[2].bad and rows[2].model == 'a, "b"' and rows[2].passed is True
    assert not rows[3].bad and rows[3].score is None and rows[3].passed is None
    assert rows[4].bad and rows[5].bad and rows[6].bad
    assert 7 not in rows
    assert not rows[8].bad and (rows[8].score, rows[8].tokens, rows[8].passed) == (-3, 4, False)


def test_union_all_keeps_every_row(spark):
    folder = str(data_dir() / "odd")
    stored = spark.read.parquet(f"{folder}/eval_scores.parquet").count()
    good, _ = expected_rows(folder)
    merged = U.union_all(spark, folder)
    assert merged.count() == stored + len(good)
    assert merged.where("file_id IS NULL").count() == stored


def test_reuploaded_files_on_built_uploads(spark, tmp_path):
    """Files made up for the test: copies, a tie on upload time, a near copy."""
    import datetime as dt

    import pandas as pd

    from .compare import assert_same

    def t(hour):
        return dt.datetime(2026, 4, 1, hour, tzinfo=dt.timezone.utc)

    files = {
        10: (t(3), ["model,category,score,passed,tokens", "a,x,1,true,2", "b,y,3,false,4"]),
        11: (t(1), ["model,category,score,passed,tokens", "a,x,1,true,2", "b,y,3,false,4"]),
        12: (t(1), ["model,category,score,passed,tokens", "a,x,1,true,2", "b,y,3,false,4"]),
        13: (t(0), ["model,category,score,passed,tokens", "a,x,1,true,2", "b,y,3,false,5"]),
        14: (t(5), ["model,category,score,passed,tokens", "b,y,3,false,4", "a,x,1,true,2"]),
        15: (t(6), ["model,category,score,passed,tokens", "b,y,3,false,4", "a,x,1,true,2"]),
    }
    rows = [
        {"file_id": fid, "file_name": f"f{fid}.csv", "line_no": i + 1, "line": line, "uploaded_at": up}
        for fid, (up, lines) in files.items()
        for i, line in enumerate(lines)
    ]
    folder = tmp_path / "tables"
    folder.mkdir()
    pd.DataFrame(rows).to_parquet(folder / "eval_uploads.parquet", coerce_timestamps="us")
    got = U.reuploaded_files(spark, str(folder))
    assert sorted(tuple(r) for r in got.collect()) == [(10, 11), (12, 11), (15, 14)]
    assert_same(got, str(folder), U.REUPLOADED_FILES_SQL)


def test_odd_line_ends_and_quotes(spark):
    from evalspark.plans.uploads import classify_upload_lines

    # Upload lines made up for the test.
    lines = [
        "model,category,score,passed,tokens",
        "m,c,1,true,5\r",
        "m,c,1,true,5\r\r",
        've"la,c,1,true,5',
        '"a b",c,1,true,5',
    ]
    rows = spark.createDataFrame([(1, n, line) for n, line in enumerate(lines, 1)], "file_id long, line_no long, line string")
    got = {r.line_no: (r.bad, r.model) for r in classify_upload_lines(rows).collect()}
    assert [got[n][0] for n in (2, 3, 4, 5)] == [False, True, True, False]
    assert got[5][1] == "a b"


def test_a_line_of_many_quotes_parses(spark):
    # Made-up lines: one field of 40,000 quotes, and the same with one quote too few.
    long = '"' + '""' * 20_000 + '"'
    lines = [(1, 1, "model,category,score,passed,tokens"), (1, 2, f"{long},c,1,true,2"), (1, 3, f"{long[1:]},c,1,true,2")]
    rows = U.classify_upload_lines(spark.createDataFrame(lines, "file_id long, line_no long, line string")).orderBy("line_no").collect()
    assert [(r.line_no, r.bad) for r in rows] == [(2, False), (3, True)] and rows[0].model == '"' * 20_000
