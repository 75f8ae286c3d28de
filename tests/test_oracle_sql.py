"""Spark jobs against SQL statements of the same results, run by DuckDB over the same tables."""

import math
from decimal import Decimal

import duckdb
import pytest

from tallyspark import jobs
from tallyspark.operators import dedup, merge, metrics, profile, quality, runlog, typed
from tallyspark.plans import replay, staging

from tests.conftest import data_dir

TABLES = ["invoice_raw", "fact_snapshot", "staged_batch", "run_log"]

CHECKS = {
    "revenue_by_branch_month": metrics.REVENUE_BY_BRANCH_MONTH_SQL,
    "product_line_summary": metrics.PRODUCT_LINE_SUMMARY_SQL,
    "payment_mix_by_branch": metrics.PAYMENT_MIX_BY_BRANCH_SQL,
    "hourly_sales_profile": metrics.HOURLY_SALES_PROFILE_SQL,
    "daily_revenue_running_total": metrics.DAILY_REVENUE_RUNNING_TOTAL_SQL,
    "customer_type_summary": metrics.CUSTOMER_TYPE_SUMMARY_SQL,
    "total_revenue": metrics.TOTAL_REVENUE_SQL,
    "run_summary": metrics.RUN_SUMMARY_SQL,
    "fact_rows_not_adding_up": metrics.FACT_ROWS_NOT_ADDING_UP_SQL,
    "layer_counts": metrics.LAYER_COUNTS_SQL,
    "run_outcomes": runlog.RUN_OUTCOMES_SQL,
    "validate_counts_from_log": runlog.VALIDATE_COUNTS_FROM_LOG_SQL,
    "daily_run_health": runlog.DAILY_RUN_HEALTH_SQL,
    "failure_messages_by_type": runlog.FAILURE_MESSAGES_BY_TYPE_SQL,
    "payment_text_values": profile.PAYMENT_TEXT_VALUES_SQL,
    "branch_code_values": profile.BRANCH_CODE_VALUES_SQL,
    "near_duplicate_keys": profile.NEAR_DUPLICATE_KEYS_SQL,
    "corrections_across_batches": profile.CORRECTIONS_ACROSS_BATCHES_SQL,
    "top_repeated_invoices": profile.TOP_REPEATED_INVOICES_SQL,
    "exact_repeat_rows": profile.EXACT_REPEAT_ROWS_SQL,
    "latest_row_per_invoice": dedup.LATEST_ROW_PER_INVOICE_SQL,
    "duplicate_fact_keys": quality.DUPLICATE_FACT_KEYS_SQL,
    "constraint_violations": quality.CONSTRAINT_VIOLATIONS_SQL,
    "merge_preview_changes": merge.MERGE_PREVIEW_CHANGES_SQL,
    "ignored_kept_column_changes": merge.IGNORED_KEPT_COLUMN_CHANGES_SQL,
    "parse_typed_rows": typed.PARSE_TYPED_ROWS_SQL,
    "batch_gate_report": staging.BATCH_GATE_REPORT_SQL,
    "stage_all_batches_rows": staging.STAGE_ALL_BATCHES_SQL,
    "rejected_latest_rows": staging.REJECTED_LATEST_ROWS_SQL,
    "reject_reason_counts": staging.REJECT_REASON_COUNTS_SQL,
    "failed_batch_quarantine_rows": staging.FAILED_BATCH_QUARANTINE_SQL,
    "replayed_fact": replay.TRANSFORM_LOAD_BATCHES_SQL,
    "batch_replay_summary": replay.BATCH_REPLAY_SUMMARY_SQL,
    "branch_city_conflicts": replay.BRANCH_CITY_CONFLICTS_SQL,
    "fact_lineage": replay.FACT_LINEAGE_SQL,
    "batch_merge_stats": replay.BATCH_MERGE_STATS_SQL,
    "replay_change_summary": replay.REPLAY_CHANGE_SUMMARY_SQL,
    "conversion_violations": typed.CONVERSION_VIOLATIONS_SQL,
    "date_shape_counts": typed.DATE_SHAPE_COUNTS_SQL,
    "late_rows_per_batch": typed.LATE_ROWS_PER_BATCH_SQL,
    "length_violations": staging.LENGTH_VIOLATIONS_SQL,
    "raw_column_profile": profile.RAW_COLUMN_PROFILE_SQL,
}


def _value(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_sql(spark, tables, name):
    d, con = tables
    got = getattr(jobs, name)(spark, d)
    cur = con.execute(CHECKS[name])
    assert [c[0] for c in cur.description] == got.columns
    assert _rows(got.collect()) == _rows(cur.fetchall())
