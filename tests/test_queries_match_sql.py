"""Every job that has reference SQL returns the same rows as DuckDB does."""

import pytest

from evalspark.plans import evaluation as E
from evalspark.plans import inference as I
from evalspark.plans import reports as R
from evalspark.plans import uploads as U
from evalspark.plans import verdict_changes as V

from .compare import assert_same

CASES = [
    (E.select_columns, E.SELECT_COLUMNS_SQL, ()),
    (E.replace_column, E.REPLACE_COLUMN_SQL, ()),
    (E.predicate_column, E.PREDICATE_COLUMN_SQL, ()),
    (E.filter_threshold, E.FILTER_THRESHOLD_SQL, ()),
    (E.filter_equals, E.FILTER_EQUALS_SQL, ()),
    (E.filter_high_pass, E.FILTER_HIGH_PASS_SQL, ()),
    (E.filter_expression, E.FILTER_EXPRESSION_SQL, ()),
    (E.str_contains, E.STR_CONTAINS_SQL, ()),
    (E.head, E.HEAD_SQL, ()),
    (E.table_shape, E.TABLE_SHAPE_SQL, ()),
    (E.count_where, E.COUNT_WHERE_SQL, ()),
    (E.total_sum, E.TOTAL_SUM_SQL, ()),
    (E.duplicate_eval_rows, E.DUPLICATE_EVAL_ROWS_SQL, ()),
    (E.group_mean, E.GROUP_MEAN_SQL, ()),
    (E.group_stats, E.GROUP_STATS_SQL, ()),
    (E.category_stats, E.CATEGORY_STATS_SQL, ()),
    (E.model_stats, E.MODEL_STATS_SQL, ()),
    (E.model_summary, E.MODEL_SUMMARY_SQL, ()),
    (E.provider_stats, E.PROVIDER_STATS_SQL, ()),
    (E.model_head_to_head, E.MODEL_HEAD_TO_HEAD_SQL, ()),
    (E.daily_model_scores, E.DAILY_MODEL_SCORES_SQL, ()),
    (E.top_failing_tasks, E.TOP_FAILING_TASKS_SQL, ()),
    (E.model_category_stats, E.MODEL_CATEGORY_STATS_SQL, ()),
    (E.value_counts, E.VALUE_COUNTS_SQL, ()),
    (E.distinct_values, E.DISTINCT_VALUES_SQL, ()),
    (E.column_profile, E.COLUMN_PROFILE_SQL, ()),
    (E.describe_numeric, E.DESCRIBE_NUMERIC_SQL, ()),
    (E.join_inner, E.JOIN_INNER_SQL, ()),
    (E.join_matched, E.JOIN_MATCHED_SQL, ()),
    (E.join_left, E.JOIN_LEFT_SQL, ()),
    (E.run_regressions, E.RUN_REGRESSIONS_SQL, ()),
    (E.filter_not_null, E.FILTER_NOT_NULL_SQL, ()),
    (I.filter_null_or_empty, I.FILTER_NULL_OR_EMPTY_SQL, ()),
    (I.str_replace, I.STR_REPLACE_SQL, ()),
    (I.str_preview, I.STR_PREVIEW_SQL, ()),
    (I.mode_label, I.MODE_LABEL_SQL, ()),
    (I.render_template, I.RENDER_TEMPLATE_SQL, ()),
    (I.build_requests, I.BUILD_REQUESTS_SQL, ("request",)),
    (I.repeated_questions, I.REPEATED_QUESTIONS_SQL, ()),
    (I.resume_pending_prompts, I.RESUME_PENDING_PROMPTS_SQL, ()),
    (I.filter_not_equals, I.FILTER_NOT_EQUALS_SQL, ()),
    (I.reply_latency_stats, I.REPLY_LATENCY_STATS_SQL, ()),
    (I.strip_prefix, I.STRIP_PREFIX_SQL, ()),
    (I.parse_completion, I.PARSE_COMPLETION_SQL, ()),
    (I.json_extract, I.JSON_EXTRACT_SQL, ()),
    (R.check_row_counts, R.CHECK_ROW_COUNTS_SQL, ()),
    (R.check_success_http_200, R.CHECK_SUCCESS_HTTP_200_SQL, ()),
    (R.check_answers_present, R.CHECK_ANSWERS_PRESENT_SQL, ()),
    (R.check_tokens_nonzero, R.CHECK_TOKENS_NONZERO_SQL, ()),
    (R.check_total_tokens, R.CHECK_TOTAL_TOKENS_SQL, ()),
    (R.check_success_rate, R.CHECK_SUCCESS_RATE_SQL, ()),
    (R.check_totals_row, R.CHECK_TOTALS_ROW_SQL, ()),
    (R.success_rate, R.SUCCESS_RATE_SQL, ()),
    (R.run_summary, R.RUN_SUMMARY_SQL, ()),
    (R.check_violations, R.CHECK_VIOLATIONS_SQL, ()),
    (R.append_summary, R.APPEND_SUMMARY_SQL, ()),
    (R.format_percent, R.FORMAT_PERCENT_SQL, ()),
    (U.reuploaded_files, U.REUPLOADED_FILES_SQL, ()),
    (V.flaky_tasks, V.FLAKY_TASKS_SQL, ()),
    (V.question_regressions, V.QUESTION_REGRESSIONS_SQL, ()),
]

WRITING = [
    (E.group_rows, E.GROUP_ROWS_SQL),
    (E.safety_report, E.SAFETY_REPORT_SQL),
    (E.eval_report, E.EVAL_REPORT_SQL),
    (R.validate_report, R.VALIDATE_REPORT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,json_columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder_name, job, sql, json_columns):
    from .conftest import data_dir

    folder = str(data_dir() / folder_name)
    assert_same(job(spark, folder), folder, sql, json_columns)


@pytest.mark.parametrize("job,sql", WRITING, ids=[c[0].__name__ for c in WRITING])
def test_writing_job_matches_sql(spark, tmp_path, job, sql):
    from .conftest import data_dir

    folder = str(data_dir() / "odd")
    assert_same(job(spark, folder, out=str(tmp_path / "out")), folder, sql)
