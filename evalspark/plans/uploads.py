"""Uploaded evaluation CSV files, stored as raw lines (``eval_uploads``).

Each ``file_id`` is one CSV file whose lines are rows ordered by ``line_no``.
Parsing runs on the lines as Spark rows: a file is never gathered into one
task, so a file holding a large share of all lines is still parsed in
parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evalspark import config
from evalspark.operators import relational as R
from evalspark.sources import sinks
from evalspark.sources.tables import read_table

# Columns an evaluation CSV file holds, in any order.
UPLOAD_FIELDS = ("model", "category", "score", "passed", "tokens")

# Stands for the commas between fields; two code points that no text may hold.
_SEPARATOR = "\ufdd0\ufdd1"
_INTEGER = r"^[+-]?[0-9]+\z"

PARSED_UPLOAD = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("tokens", T.LongType()),
    ]
)


def uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eval_uploads")


def _split_fields(text: Column) -> Column:
    """Fields of a line, split at commas outside double quotes, in one pass over the line."""
    mark = lambda part, at: F.when(at % F.lit(2) == F.lit(0), F.replace(part, F.lit(","), F.lit(_SEPARATOR))).otherwise(part)
    return F.split(F.array_join(F.transform(F.split(text, '"', -1), mark), '"'), _SEPARATOR, -1)


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"(.*)"\z', 1)
    text = F.when(field.rlike(r'(?s)^".*"\z'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(text != F.lit(""), text)


def _field(fields: Column, header: Column, name: str) -> Column:
    at = F.array_position(header, F.lit(name))
    return F.when(at > 0, F.try_element_at(fields, at.cast("int")))


def classify_upload_lines(lines: DataFrame) -> DataFrame:
    """Parse every data line; ``bad`` marks lines that do not convert.

    Columns: ``file_id, line_no, line, bad`` and the five typed fields. One
    trailing carriage return is removed from each line and a byte-order mark
    from line 1, which names the fields in the file's order. Empty lines are
    skipped. Fields split at commas outside double quotes; a quoted field
    loses its outer quotes and doubled quotes become one; an empty field is
    null. Scores and tokens must be optionally signed integers, ``passed``
    true or false in any case; a line also needs exactly five fields and an
    even number of quotes.

    The header of each file is joined to its lines on ``file_id`` (broadcast
    when the measured size allows, otherwise a skew-aware shuffle join).
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    cleaned = lines.select("file_id", "line_no", "line", text.alias("text"))
    headers = cleaned.where(F.col("line_no") == F.lit(1)).select(
        "file_id", F.split(F.regexp_replace(F.col("text"), r"^\x{FEFF}", ""), ",").alias("header")
    )
    data = cleaned.where((F.col("line_no") > F.lit(1)) & (F.col("text") != F.lit("")))
    split = data.join(headers, "file_id", "left").withColumn(
        "fields", F.transform(_split_fields(F.col("text")), _unquote)
    )
    fields, header = F.col("fields"), F.col("header")
    raw = {name: _field(fields, header, name) for name in UPLOAD_FIELDS}
    header_ok = F.coalesce(
        (F.size(header) == F.lit(len(UPLOAD_FIELDS)))
        & F.forall(F.array(*[F.array_contains(header, F.lit(n)) for n in UPLOAD_FIELDS]), lambda x: x),
        F.lit(False),
    )
    score_ok = raw["score"].isNull() | raw["score"].rlike(_INTEGER)
    tokens_ok = raw["tokens"].isNull() | raw["tokens"].rlike(_INTEGER)
    passed_ok = raw["passed"].isNull() | F.lower(raw["passed"]).isin("true", "false")
    score = raw["score"].try_cast("bigint")
    tokens = raw["tokens"].try_cast("bigint")
    fits = (raw["score"].isNull() | score.isNotNull()) & (raw["tokens"].isNull() | tokens.isNotNull())
    quotes = F.char_length("text") - F.char_length(F.replace(F.col("text"), F.lit('"'), F.lit("")))
    good = header_ok & (quotes % F.lit(2) == F.lit(0)) & (F.size(fields) == F.lit(len(UPLOAD_FIELDS))) & score_ok & tokens_ok & passed_ok & fits
    return split.select(
        "file_id",
        "line_no",
        "line",
        (~F.coalesce(good, F.lit(False))).alias("bad"),
        raw["model"].alias("model"),
        raw["category"].alias("category"),
        score.alias("score"),
        (F.lower(raw["passed"]) == F.lit("true")).alias("passed"),
        tokens.alias("tokens"),
    )


def good_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of the lines that parse.

    Kept with a generator (zero or one row per line) instead of a filter:
    a filter on ``bad`` would be pushed below the parsing projection and
    parse every line a second time inside the predicate.
    """
    names = PARSED_UPLOAD.fieldNames()
    keep = F.when(~F.col("bad"), F.array(F.struct(*names))).otherwise(F.array())
    return classified.select(F.inline(keep))


def parsed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed evaluation rows of every line that parses (no writes)."""
    return good_rows(classify_upload_lines(uploads(spark, folder)))


def ingest_eval_uploads(
    spark: SparkSession, folder: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Parse uploaded files into the evaluation table and quarantine bad lines.

    Lines are parsed once into a staging table of this run; parsed rows are then merged
    into ``target`` and bad lines (``file_id, line_no, line``) into
    ``quarantine``, both keyed by ``(file_id, line_no)``, so running again
    over the same files adds nothing twice. A re-uploaded file is ingested
    under its own ``file_id``. Returns the parsed rows of this input.
    """
    base = config.work_path(spark, "ingest_eval_uploads", folder)
    target = target or f"{base}/eval_rows"
    quarantine = quarantine or f"{base}/quarantine"
    staging = f"{base}/staging-{uuid.uuid4().hex}"
    sinks.write_report(classify_upload_lines(uploads(spark, folder)), staging)
    staged = spark.read.parquet(staging)
    good = staged.where(~F.col("bad")).select(*PARSED_UPLOAD.fieldNames())
    sinks.insert_new_rows(good, target, ["file_id", "line_no"])
    sinks.insert_new_rows(staged.where(F.col("bad")).select("file_id", "line_no", "line"), quarantine, ["file_id", "line_no"])
    return good


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Stored evaluation rows (copies kept) followed by parsed uploaded rows, by column name."""
    stored = read_table(spark, folder, "eval_scores").select("row_id", "model", "category", "score", "passed", "tokens")
    merged = R.union_all(stored, parsed_uploads(spark, folder))
    return merged.select("row_id", "file_id", "line_no", "model", "category", "score", "passed", "tokens")


def _fingerprint_parts(line_no: Column, line: Column) -> list[Column]:
    # Two independent 64-bit hashes of (position, text), each split into two
    # 32-bit halves so per-file sums cannot overflow.
    parts = []
    for h in (F.xxhash64(line_no, line), F.xxhash64(line, line_no, F.lit("second"))):
        parts.append(h.bitwiseAND(F.lit(0xFFFFFFFF)))
        parts.append(F.shiftright(h, 32).bitwiseAND(F.lit(0xFFFFFFFF)))
    return parts


def reuploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that repeat an earlier upload line for line, with the original's id.

    1. Each file gets a fingerprint: its line count and sums of two 64-bit
       hashes of every (line_no, line) pair -- one hash aggregation, no file
       is gathered into one row.
    2. Files with equal fingerprints form a group; its original is the
       earliest upload (ties: smaller ``file_id``).
    3. Each other member is verified against its original line by line with
       an equi-join on ``(original, line_no)``, so a hash collision can never
       report a false copy. Members are paired with the original only, never
       with each other.
    """
    lines = uploads(spark, folder).select("file_id", "line_no", "line", "uploaded_at")
    parts = _fingerprint_parts(F.col("line_no"), F.col("line"))
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("uploaded_at").alias("uploaded_at"),
        *[F.sum(p).alias(f"h{i}") for i, p in enumerate(parts)],
    )
    key = ["n_lines", *[f"h{i}" for i in range(len(parts))]]
    originals = per_file.groupBy(*key).agg(
        F.min(F.struct("uploaded_at", "file_id"))["file_id"].alias("original_file_id"),
        F.count(F.lit(1)).alias("members"),
    ).where(F.col("members") >= 2)
    candidates = per_file.join(originals, key).where(F.col("file_id") != F.col("original_file_id")).select(
        "file_id", "original_file_id", "n_lines"
    )
    member_lines = lines.select("file_id", "line_no", "line").join(candidates, "file_id")
    # Only the lines of files that are some group's original take part; a
    # semi-join with those (few) file ids drops every other line before the
    # line-by-line join shuffles anything.
    original_ids = candidates.select(F.col("original_file_id").alias("file_id")).distinct()
    original_lines = lines.join(original_ids, "file_id", "left_semi").select(
        F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("original_line")
    )
    matched = member_lines.join(original_lines, ["original_file_id", "line_no"]).where(
        F.col("line") == F.col("original_line")
    )
    verified = matched.groupBy("file_id", "original_file_id", "n_lines").agg(F.count(F.lit(1)).alias("same"))
    return verified.where(F.col("same") == F.col("n_lines")).select("file_id", "original_file_id")


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over ``eval_uploads`` registered as a view: whole files
# compared as one text each (fine for a check, not for large files).

REUPLOADED_FILES_SQL = """
WITH f AS (SELECT file_id, min(uploaded_at) AS up,
                  list(line ORDER BY line_no) AS body
           FROM eval_uploads GROUP BY file_id),
     g AS (SELECT file_id, body, up,
                  first_value(file_id) OVER (PARTITION BY body ORDER BY up, file_id) AS original_file_id
           FROM f)
SELECT file_id, original_file_id FROM g WHERE file_id <> original_file_id
"""
