"""Validation of written run reports (``run_results``), one report per ``run_id``.

Every per-report rule is read off one aggregation of the reports
(:func:`evalspark.operators.checks.report_facts`), so asking for all rules
costs one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark import config, schemas
from evalspark.functions.text import format_percent as percent_text
from evalspark.operators import checks as C
from evalspark.operators import inference as I
from evalspark.operators.stats import success_rate as ratio
from evalspark.sources import sinks
from evalspark.sources.tables import read_table, stored_table, table_path


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_results")


def facts(spark: SparkSession, folder: str) -> DataFrame:
    return C.report_facts(reports(spark, folder))


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact data-row, success, streamed and plain counts per report (20, 20, 5, 15)."""
    return C.check_row_counts(facts(spark, folder))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the report table has exactly the six result columns; reads no rows."""
    return C.required_columns_verdict(spark, stored_table(spark, folder, "run_results").columns)


def check_success_http_200(spark: SparkSession, folder: str) -> DataFrame:
    """Successful data rows whose status code is not 200 (or missing), per report."""
    return C.zero_count_check(facts(spark, folder), "n_not_200")


def check_answers_present(spark: SparkSession, folder: str) -> DataFrame:
    """Successful rows with a null or empty answer, per report."""
    return C.zero_count_check(facts(spark, folder), "n_empty_answer")


def check_tokens_nonzero(spark: SparkSession, folder: str) -> DataFrame:
    """Successful rows that used zero tokens, per report."""
    return C.zero_count_check(facts(spark, folder), "n_zero_tokens")


def check_total_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each report used some tokens in total, totals row included."""
    return C.check_total_tokens(facts(spark, folder))


def check_success_rate(spark: SparkSession, folder: str, threshold: float = 0.75) -> DataFrame:
    """Whether successes make up at least ``threshold`` of all rows, totals row included."""
    return C.check_success_rate(facts(spark, folder), threshold)


def check_totals_row(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each report has exactly one totals row that agrees with its data rows."""
    return C.check_totals_row(facts(spark, folder))


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Successful data rows breaking the status-code, answer or token rule, one row per rule."""
    return C.violations(reports(spark, folder))


def success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of successful data rows per report, totals row left out; 0 for none."""
    f = facts(spark, folder)
    return f.select("run_id", ratio(F.col("n_success"), F.col("n_rows")).alias("success_rate"))


def format_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's success rate (totals row included) as a one-decimal percentage."""
    f = facts(spark, folder)
    rate = C.rate_with_totals(f)
    return f.select("run_id", rate.alias("success_rate"), percent_text(rate).alias("rate_text"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Successes, errors and token total of each report's data rows."""
    f = facts(spark, folder)
    return f.select("run_id", F.col("n_success").alias("successes"), F.col("n_errors").alias("errors"), F.col("tokens_data").alias("tokens_total"))


def append_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's data rows followed by a rebuilt totals row.

    Old totals rows are dropped; the new one has ``row_id`` = number of data
    rows and is computed from the data rows before it is appended.
    """
    data = C.data_rows(reports(spark, folder)).select("run_id", "row_id", *schemas.RESULT_COLUMNS)
    totals = I.totals_rows(data, "run_id").select(
        "run_id",
        F.col("n_rows").alias("row_id"),
        "question",
        "answer",
        "tokens",
        F.lit(None).cast("boolean").alias("stream"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("http_status"),
    )
    return data.unionByName(totals)


def validate_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole validation job.

    Fails with ``FileNotFoundError`` when the report table is missing, checks
    once that the columns are exactly the six result columns (besides
    ``run_id``, ``row_id`` and ``written_at``), writes the nine verdict rows
    per report and the violating rows, and returns the written verdicts.
    """
    path = out or config.work_path(spark, "validate_report", folder)
    try:
        columns = stored_table(spark, folder, "run_results").columns
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(f"no run reports at {table_path(folder, 'run_results')}") from exc
        raise
    missing, extra = C.column_differences(columns)
    if missing or extra:
        raise ValueError(f"report columns differ: missing {missing}, extra {extra}")
    table = reports(spark, folder)
    sinks.write_report(C.validation_verdicts(C.report_facts(table)), f"{path}/verdicts")
    sinks.write_report(C.violations(table), f"{path}/violations")
    return spark.read.parquet(f"{path}/verdicts")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over ``run_results`` registered as a view; tests compare
# each with the job of the same name. ``facts`` marks the totals row.

_FACTS = """
WITH t AS (SELECT *, (question = '【统计】' AND coalesce(status, '') = '') IS TRUE AS is_totals,
                  status = 'success' IS TRUE AS ok
           FROM run_results),
facts AS (
  SELECT run_id,
         count(*) AS n_all,
         count(*) FILTER (WHERE NOT is_totals) AS n_rows,
         count(*) FILTER (WHERE NOT is_totals AND ok) AS n_success,
         count(*) FILTER (WHERE ok) AS n_success_all,
         count(*) FILTER (WHERE NOT is_totals AND status = 'error') AS n_errors,
         count(*) FILTER (WHERE stream) AS n_streamed,
         count(*) FILTER (WHERE stream = false) AS n_plain,
         count(*) FILTER (WHERE ok AND question IS DISTINCT FROM '【统计】' AND http_status IS DISTINCT FROM 200) AS n_not_200,
         count(*) FILTER (WHERE ok AND NOT is_totals AND http_status IS DISTINCT FROM 200) AS n_data_not_200,
         count(*) FILTER (WHERE NOT is_totals AND ok AND coalesce(answer, '') = '') AS n_empty_answer,
         count(*) FILTER (WHERE NOT is_totals AND ok AND tokens = 0) AS n_zero_tokens,
         CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tokens_all,
         CAST(coalesce(sum(tokens) FILTER (WHERE NOT is_totals), 0) AS BIGINT) AS tokens_data,
         count(*) FILTER (WHERE is_totals) AS n_totals,
         max(answer) FILTER (WHERE is_totals) AS totals_answer,
         max(tokens) FILTER (WHERE is_totals) AS totals_tokens
  FROM t GROUP BY run_id)
"""

CHECK_ROW_COUNTS_SQL = _FACTS + """
SELECT run_id, 'rows' AS "check", n_rows AS observed, 20::BIGINT AS expected, n_rows = 20 AS passed FROM facts
UNION ALL SELECT run_id, 'successes', n_success, 20, n_success = 20 FROM facts
UNION ALL SELECT run_id, 'streamed', n_streamed, 5, n_streamed = 5 FROM facts
UNION ALL SELECT run_id, 'plain', n_plain, 15, n_plain = 15 FROM facts
"""

CHECK_SUCCESS_HTTP_200_SQL = _FACTS + "SELECT run_id, n_not_200 AS observed, n_not_200 = 0 AS passed FROM facts"

CHECK_ANSWERS_PRESENT_SQL = _FACTS + "SELECT run_id, n_empty_answer AS observed, n_empty_answer = 0 AS passed FROM facts"

CHECK_TOKENS_NONZERO_SQL = _FACTS + "SELECT run_id, n_zero_tokens AS observed, n_zero_tokens = 0 AS passed FROM facts"

CHECK_TOTAL_TOKENS_SQL = _FACTS + "SELECT run_id, tokens_all AS observed, tokens_all > 0 AS passed FROM facts"

CHECK_SUCCESS_RATE_SQL = _FACTS + """
SELECT run_id, CAST(n_success_all AS DOUBLE) / n_all AS observed,
       CAST(n_success_all AS DOUBLE) / n_all >= 0.75 AS passed
FROM facts
"""

CHECK_TOTALS_ROW_SQL = _FACTS + """
SELECT run_id, n_totals = 1 AS has_totals, n_rows, n_success, tokens_data AS tokens_sum,
       coalesce(n_totals = 1
                AND totals_answer = '共' || n_rows || '条, 成功' || n_success || '条, 总Token: ' || tokens_data
                AND totals_tokens = tokens_data, false) AS consistent
FROM facts
"""

SUCCESS_RATE_SQL = _FACTS + """
SELECT run_id, coalesce(CAST(n_success AS DOUBLE) / nullif(n_rows, 0), 0.0) AS success_rate FROM facts
"""

RUN_SUMMARY_SQL = _FACTS + """
SELECT run_id, n_success AS successes, n_errors AS errors, tokens_data AS tokens_total FROM facts
"""

CHECK_VIOLATIONS_SQL = """
WITH s AS (SELECT * FROM run_results
           WHERE status = 'success' AND NOT ((question = '【统计】' AND coalesce(status, '') = '') IS TRUE))
SELECT run_id, row_id, 'http_200' AS rule, question FROM s WHERE http_status IS DISTINCT FROM 200
UNION ALL SELECT run_id, row_id, 'answer_present', question FROM s WHERE coalesce(answer, '') = ''
UNION ALL SELECT run_id, row_id, 'tokens_nonzero', question FROM s WHERE tokens = 0
"""

APPEND_SUMMARY_SQL = """
WITH d AS (SELECT run_id, row_id, question, answer, tokens, stream, status, http_status FROM run_results
           WHERE NOT ((question = '【统计】' AND coalesce(status, '') = '') IS TRUE)),
     t AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE status = 'success') AS s,
                  CAST(coalesce(sum(tokens), 0) AS BIGINT) AS tk
           FROM d GROUP BY run_id)
SELECT * FROM d
UNION ALL
SELECT run_id, n, '【统计】', '共' || n || '条, 成功' || s || '条, 总Token: ' || tk, tk,
       NULL::BOOLEAN, NULL::VARCHAR, NULL::INTEGER
FROM t
"""

VALIDATE_REPORT_SQL = _FACTS + """
SELECT run_id, 'rows' AS "check", CAST(n_rows AS DOUBLE) AS observed, 20.0 AS expected, n_rows = 20 AS passed FROM facts
UNION ALL SELECT run_id, 'successes', n_success, 20, n_success = 20 FROM facts
UNION ALL SELECT run_id, 'streamed', n_streamed, 5, n_streamed = 5 FROM facts
UNION ALL SELECT run_id, 'plain', n_plain, 15, n_plain = 15 FROM facts
UNION ALL SELECT run_id, 'success_http_200', n_data_not_200, 0, n_data_not_200 = 0 FROM facts
UNION ALL SELECT run_id, 'answers_present', n_empty_answer, 0, n_empty_answer = 0 FROM facts
UNION ALL SELECT run_id, 'tokens_nonzero', n_zero_tokens, 0, n_zero_tokens = 0 FROM facts
UNION ALL SELECT run_id, 'total_tokens', tokens_all, 0, tokens_all > 0 FROM facts
UNION ALL SELECT run_id, 'success_rate', CAST(n_success_all AS DOUBLE) / n_all, 0.75,
                 CAST(n_success_all AS DOUBLE) / n_all >= 0.75 FROM facts
"""

FORMAT_PERCENT_SQL = _FACTS + """
SELECT run_id, CAST(n_success_all AS DOUBLE) / n_all AS success_rate,
       printf('%.1f', CAST(n_success_all AS DOUBLE) / n_all * 100) || '%' AS rate_text
FROM facts
"""
