"""Data-quality rules over written run reports.

Each report is one ``run_id``. Every per-report rule is derived from one
aggregation (:func:`report_facts`): one scan and one shuffle of small partial
counts, however many rules are asked for. Violating rows come from a
map-only pass that needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evalspark import schemas
from evalspark.functions.text import null_or_empty
from evalspark.operators.inference import is_totals_row, totals_answer
from evalspark.operators.stats import success_rate


def _success() -> Column:
    return F.coalesce(F.col("status") == F.lit(schemas.SUCCESS), F.lit(False))


def _totals() -> Column:
    return is_totals_row(F.col("question"), F.col("status"))


def report_facts(reports: DataFrame) -> DataFrame:
    """Counts and sums per ``run_id`` that every report rule reads."""
    data = ~_totals()
    ok = _success()
    data_ok = data & ok
    marked = F.col("question").eqNullSafe(F.lit(schemas.TOTALS_MARKER))
    tokens = F.col("tokens")
    return reports.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(data).alias("n_rows"),
        F.count_if(data_ok).alias("n_success"),
        F.count_if(ok).alias("n_success_all"),
        F.count_if(data & (F.col("status") == F.lit(schemas.ERROR))).alias("n_errors"),
        F.count_if(F.col("stream") == F.lit(True)).alias("n_streamed"),
        F.count_if(F.col("stream") == F.lit(False)).alias("n_plain"),
        F.count_if(ok & ~marked & ~F.col("http_status").eqNullSafe(F.lit(200))).alias("n_not_200"),
        F.count_if(data_ok & ~F.col("http_status").eqNullSafe(F.lit(200))).alias("n_data_not_200"),
        F.count_if(data_ok & null_or_empty(F.col("answer"))).alias("n_empty_answer"),
        F.count_if(data_ok & (tokens == F.lit(0))).alias("n_zero_tokens"),
        F.coalesce(F.sum(tokens), F.lit(0)).cast("bigint").alias("tokens_all"),
        F.coalesce(F.sum(F.when(data, tokens)), F.lit(0)).cast("bigint").alias("tokens_data"),
        F.count_if(~data).alias("n_totals"),
        F.max(F.when(~data, F.col("answer"))).alias("totals_answer"),
        F.max(F.when(~data, tokens)).alias("totals_tokens"),
    )


def _observed_rows(facts: DataFrame, checks: Sequence[tuple[str, Column, Column, Column]], observed_type: str) -> DataFrame:
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                observed.cast(observed_type).alias("observed"),
                expected.cast(observed_type).alias("expected"),
                passed.alias("passed"),
            )
            for name, observed, expected, passed in checks
        ]
    )
    return facts.select("run_id", F.inline(rows))


def check_row_counts(facts: DataFrame, rows: int = 20, successes: int = 20, streamed: int = 5, plain: int = 15) -> DataFrame:
    """Exact counts per report: data rows, data successes, streamed and plain rows."""
    checks = []
    for name, col, expected in (
        ("rows", "n_rows", rows),
        ("successes", "n_success", successes),
        ("streamed", "n_streamed", streamed),
        ("plain", "n_plain", plain),
    ):
        checks.append((name, F.col(col), F.lit(expected), F.col(col) == F.lit(expected)))
    return _observed_rows(facts, checks, "bigint")


def zero_count_check(facts: DataFrame, column: str) -> DataFrame:
    """``run_id, observed, passed`` where the rule passes when the count is 0."""
    return facts.select("run_id", F.col(column).alias("observed"), (F.col(column) == F.lit(0)).alias("passed"))


def check_total_tokens(facts: DataFrame) -> DataFrame:
    """Tokens over all rows, totals row included, must be above 0."""
    return facts.select("run_id", F.col("tokens_all").alias("observed"), (F.col("tokens_all") > F.lit(0)).alias("passed"))


def rate_with_totals(facts: DataFrame) -> Column:
    """Successes over all rows of the report, totals row included; 0 for none."""
    return success_rate(F.col("n_success_all"), F.col("n_all"))


def check_success_rate(facts: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Share of successes over all rows (totals row included) at least ``threshold``."""
    rate = rate_with_totals(facts)
    return facts.select("run_id", rate.alias("observed"), (rate >= F.lit(threshold)).alias("passed"))


def check_totals_row(facts: DataFrame) -> DataFrame:
    """Whether exactly one totals row exists and agrees with the data rows."""
    has = F.col("n_totals") == F.lit(1)
    expected_answer = totals_answer(F.col("n_rows"), F.col("n_success"), F.col("tokens_data"))
    consistent = has & F.coalesce(
        (F.col("totals_answer") == expected_answer) & (F.col("totals_tokens") == F.col("tokens_data")), F.lit(False)
    )
    return facts.select(
        "run_id",
        has.alias("has_totals"),
        "n_rows",
        "n_success",
        F.col("tokens_data").alias("tokens_sum"),
        consistent.alias("consistent"),
    )


def validation_verdicts(
    facts: DataFrame,
    rows: int = 20,
    successes: int = 20,
    streamed: int = 5,
    plain: int = 15,
    threshold: float = 0.75,
) -> DataFrame:
    """Nine verdict rows per report: ``run_id, check, observed, expected, passed``."""
    rate = rate_with_totals(facts)
    checks = [
        ("rows", F.col("n_rows"), F.lit(rows), F.col("n_rows") == F.lit(rows)),
        ("successes", F.col("n_success"), F.lit(successes), F.col("n_success") == F.lit(successes)),
        ("streamed", F.col("n_streamed"), F.lit(streamed), F.col("n_streamed") == F.lit(streamed)),
        ("plain", F.col("n_plain"), F.lit(plain), F.col("n_plain") == F.lit(plain)),
        ("success_http_200", F.col("n_data_not_200"), F.lit(0), F.col("n_data_not_200") == F.lit(0)),
        ("answers_present", F.col("n_empty_answer"), F.lit(0), F.col("n_empty_answer") == F.lit(0)),
        ("tokens_nonzero", F.col("n_zero_tokens"), F.lit(0), F.col("n_zero_tokens") == F.lit(0)),
        ("total_tokens", F.col("tokens_all"), F.lit(0), F.col("tokens_all") > F.lit(0)),
        ("success_rate", rate, F.lit(threshold), rate >= F.lit(threshold)),
    ]
    return _observed_rows(facts, checks, "double")


def violations(reports: DataFrame) -> DataFrame:
    """One row per rule a successful data row breaks: ``run_id, row_id, rule, question``.

    Rules: ``http_200`` (code not 200 or null), ``answer_present`` (null or
    empty answer), ``tokens_nonzero`` (0 tokens). Map-only: no shuffle.
    """
    rules = F.array(
        F.when(~F.col("http_status").eqNullSafe(F.lit(200)), F.lit("http_200")),
        F.when(null_or_empty(F.col("answer")), F.lit("answer_present")),
        F.when(F.col("tokens") == F.lit(0), F.lit("tokens_nonzero")),
    )
    broken = F.filter(rules, lambda r: r.isNotNull())
    return (
        reports.where(_success() & ~_totals())
        .select("run_id", "row_id", "question", F.explode(broken).alias("rule"))
        .select("run_id", "row_id", "rule", "question")
    )


REQUIRED_RESULT_COLUMNS = schemas.RESULT_COLUMNS


def column_differences(
    columns: Sequence[str],
    required: Sequence[str] = REQUIRED_RESULT_COLUMNS,
    ignore: Sequence[str] = schemas.REPORT_BOOKKEEPING_COLUMNS,
) -> tuple[list[str], list[str]]:
    """Required names that are absent, and other names present, each sorted."""
    present = [c for c in columns if c not in ignore]
    return sorted(set(required) - set(present)), sorted(set(present) - set(required))


def required_columns_verdict(
    spark: SparkSession,
    columns: Sequence[str],
    required: Sequence[str] = REQUIRED_RESULT_COLUMNS,
    ignore: Sequence[str] = schemas.REPORT_BOOKKEEPING_COLUMNS,
) -> DataFrame:
    """``missing, extra, passed`` for a table's column names; reads no data.

    The one-row verdict is built from literals in the JVM, so no Python
    worker is started for it.
    """
    missing, extra = column_differences(columns, required, ignore)

    def names(values: list[str]):
        return F.array(*[F.lit(v) for v in values]).cast(T.ArrayType(T.StringType()))

    return spark.range(1).select(
        names(missing).alias("missing"),
        names(extra).alias("extra"),
        F.lit(not missing and not extra).alias("passed"),
    )


def data_rows(reports: DataFrame) -> DataFrame:
    """Rows of the reports other than totals rows."""
    return reports.where(~_totals())
