"""Jobs over a folder of input tables, one function per job.

Every function takes a ``SparkSession`` and the folder holding the input
tables (``invoice_raw``, ``fact_snapshot``, ``staged_batch``, ``run_log``,
``feed_lines``, ...) and returns the job's result as a DataFrame. Jobs that
publish tables write them under the session's checkpoint folder
(``spark.checkpoint.dir``), in a fresh warehouse per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import approx as A
from tallyspark.operators import dedup as D
from tallyspark.operators import merge as M
from tallyspark.operators import metrics as X
from tallyspark.operators import profile as P
from tallyspark.operators import quality as Q
from tallyspark.operators import runlog as L
from tallyspark.operators import typed as TY
from tallyspark.plans import replay as R
from tallyspark.plans import staging as S
from tallyspark.sources.tables import read_table


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "invoice_raw")


def _fact(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "fact_snapshot")


def _staged(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "staged_batch")


def _log(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "run_log")


# --- warehouse reports over the fact -------------------------------------

def revenue_by_branch_month(spark: SparkSession, d: str) -> DataFrame:
    """Revenue, invoices and units per branch and month of sale."""
    return X.revenue_by_branch_month(_fact(spark, d))


def product_line_summary(spark: SparkSession, d: str) -> DataFrame:
    """Invoices, units, revenue and gross income per product line."""
    return X.product_line_summary(_fact(spark, d))


def payment_mix_by_branch(spark: SparkSession, d: str) -> DataFrame:
    """Per branch and payment: invoices, revenue and share of the branch's revenue."""
    return X.payment_mix_by_branch(_fact(spark, d))


def hourly_sales_profile(spark: SparkSession, d: str) -> DataFrame:
    """Invoices and revenue by hour of the sale time."""
    return X.hourly_sales_profile(_fact(spark, d))


def daily_revenue_running_total(spark: SparkSession, d: str) -> DataFrame:
    """Revenue per sale date and the running total through each date."""
    return X.daily_revenue_running_total(_fact(spark, d))


def customer_type_summary(spark: SparkSession, d: str) -> DataFrame:
    """Invoices, units and revenue per customer type and gender."""
    return X.customer_type_summary(_fact(spark, d))


def total_revenue(spark: SparkSession, d: str) -> DataFrame:
    """Exact total revenue of the fact."""
    return X.total_revenue(_fact(spark, d))


def run_summary(spark: SparkSession, d: str) -> DataFrame:
    """Raw row count, fact row count and exact revenue, as the post-run check prints."""
    return X.run_summary(_raw(spark, d), _fact(spark, d))


def duplicate_fact_keys(spark: SparkSession, d: str) -> DataFrame:
    """Fact keys stored more than once; any row blocks publishing."""
    return Q.duplicate_keys(_fact(spark, d))


def fact_rows_not_adding_up(spark: SparkSession, d: str) -> DataFrame:
    """Fact rows whose total differs from cogs plus tax."""
    return X.fact_rows_not_adding_up(_fact(spark, d))


def approx_total_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice totals."""
    return X.approx_total_quantiles(_fact(spark, d))


# --- staged batch against the fact ---------------------------------------

def constraint_violations(spark: SparkSession, d: str) -> DataFrame:
    """Violations of the staging table's constraints in a staged batch."""
    return Q.constraint_violations(_staged(spark, d))


def layer_counts(spark: SparkSession, d: str) -> DataFrame:
    """Staging rows and fact rows after merging the staged batch, as the load logs them.

    The merged fact's size is the number of distinct keys over both
    tables, counted without building the merged rows.
    """
    staged = _staged(spark, d)
    return X.layer_counts_from(staged, X.distinct_key_count(staged, _fact(spark, d)))


def merge_preview_changes(spark: SparkSession, d: str) -> DataFrame:
    """Updatable columns that merging the staged batch would change, per existing key."""
    return M.merge_preview_changes(_staged(spark, d), _fact(spark, d))


def ignored_kept_column_changes(spark: SparkSession, d: str) -> DataFrame:
    """Incoming values of kept columns that the partial update discards."""
    return M.ignored_kept_column_changes(_staged(spark, d), _fact(spark, d))


# --- raw batches -----------------------------------------------------------

def parse_typed_rows(spark: SparkSession, d: str) -> DataFrame:
    """Every raw row typed by the field rules."""
    return TY.parse_typed_rows(_raw(spark, d))


def latest_row_per_invoice(spark: SparkSession, d: str) -> DataFrame:
    """Winning raw row and rows seen per batch and invoice id, before validation."""
    return D.latest_row_per_invoice(_raw(spark, d))


def conversion_violations(spark: SparkSession, d: str) -> DataFrame:
    """Well-shaped values that cannot be converted, per keyed raw row and column."""
    return Q.conversion_violations(_raw(spark, d))


def length_violations(spark: SparkSession, d: str) -> DataFrame:
    """Surviving staged values longer than their column."""
    return S.length_violations(_raw(spark, d))


def batch_gate_report(spark: SparkSession, d: str) -> DataFrame:
    """Per batch: counts through staging and the failed gate."""
    return S.batch_gate_report(_raw(spark, d))


def rejected_latest_rows(spark: SparkSession, d: str) -> DataFrame:
    """Latest rows dropped by the validity filter, with the first broken rule."""
    return S.rejected_latest_rows(_raw(spark, d))


def reject_reason_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per batch and rule, latest rows dropped by the validity filter."""
    return S.reject_reason_counts(_raw(spark, d))


def stage_all_batches_rows(spark: SparkSession, d: str) -> DataFrame:
    """Staged rows of every successful batch (no tables written)."""
    return S.stage_all_batches(_raw(spark, d))


def failed_batch_quarantine_rows(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows of failed batches with the failing check (no tables written)."""
    return S.failed_batch_quarantine(_raw(spark, d))


def payment_text_values(spark: SparkSession, d: str) -> DataFrame:
    """Raw payment texts, their trimmed form and whether it is allowed."""
    return P.payment_text_values(_raw(spark, d))


def branch_code_values(spark: SparkSession, d: str) -> DataFrame:
    """Raw branch texts and the codes they normalise to."""
    return P.branch_code_values(_raw(spark, d))


def date_shape_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per batch: date shapes and unconvertible dates."""
    return P.date_shape_counts(_raw(spark, d))


def raw_column_profile(spark: SparkSession, d: str) -> DataFrame:
    """Per raw column: blanks, NULLs after typing, unconvertible values."""
    return P.raw_column_profile(_raw(spark, d))


def near_duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    """Invoice ids that differ only by surrounding spaces."""
    return P.near_duplicate_keys(_raw(spark, d))


def top_repeated_invoices(spark: SparkSession, d: str) -> DataFrame:
    """The 20 invoice ids with the most raw rows."""
    return P.top_repeated_invoices(_raw(spark, d))


def exact_repeat_rows(spark: SparkSession, d: str) -> DataFrame:
    """Per batch: rows repeating another row in all 17 texts."""
    return P.exact_repeat_rows(_raw(spark, d))


def corrections_across_batches(spark: SparkSession, d: str) -> DataFrame:
    """Invoice ids that arrive again in later batches."""
    return P.corrections_across_batches(_raw(spark, d))


def late_rows_per_batch(spark: SparkSession, d: str) -> DataFrame:
    """Per batch: rows dated well before landing and the largest lag."""
    return P.late_rows_per_batch(_raw(spark, d))


def approx_distinct_invoices_per_batch(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct invoice ids per batch."""
    return A.approx_distinct_invoices_per_batch(_raw(spark, d))


def approx_hot_invoices(spark: SparkSession, d: str) -> DataFrame:
    """Invoice ids holding more than 1% of the raw rows."""
    return A.approx_hot_invoices(_raw(spark, d))


# --- replay of all batches (set-based, nothing written) ------------------

def replayed_fact(spark: SparkSession, d: str) -> DataFrame:
    """The fact after replaying all raw batches over the snapshot (no tables written)."""
    return R.replay_fact(_raw(spark, d), _fact(spark, d))


def batch_replay_summary(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows, final fact rows and final fact revenue after the replay."""
    return X.run_summary(_raw(spark, d), replayed_fact(spark, d))


def batch_merge_stats(spark: SparkSession, d: str) -> DataFrame:
    """Per published batch: inserted and updated keys, fact rows and revenue after it."""
    return R.batch_merge_stats(_raw(spark, d), _fact(spark, d))


def fact_lineage(spark: SparkSession, d: str) -> DataFrame:
    """Per replayed invoice: the batch and raw row that last wrote it."""
    return R.fact_lineage(_raw(spark, d), _fact(spark, d))


def branch_city_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Branch codes mapped to more than one city in the replayed fact."""
    return X.branch_city_conflicts(replayed_fact(spark, d))


def replay_change_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per fact column: pre-existing invoices the replay changed."""
    return M.column_change_counts(_fact(spark, d), replayed_fact(spark, d))


# --- audit log ---------------------------------------------------------------

def run_outcomes(spark: SparkSession, d: str) -> DataFrame:
    """One line per logged job attempt: job, outcome, rows and time span."""
    return L.run_outcomes(_log(spark, d))


def validate_counts_from_log(spark: SparkSession, d: str) -> DataFrame:
    """Staging and warehouse counts recovered from validation messages."""
    return L.validate_counts_from_log(_log(spark, d))


def daily_run_health(spark: SparkSession, d: str) -> DataFrame:
    """Per day: ingest and transform-load attempts and failures."""
    return L.daily_run_health(_log(spark, d))


def failure_messages_by_type(spark: SparkSession, d: str) -> DataFrame:
    """Failures grouped by step and first message line."""
    return L.failure_messages_by_type(_log(spark, d))


# --- publishing jobs -----------------------------------------------------------

def transform_load_batches(spark: SparkSession, d: str) -> DataFrame:
    """Replay every raw batch into a fresh warehouse; return the published fact."""
    from tallyspark.plans.load import replay_batches
    from tallyspark.sources.store import fresh_warehouse_root
    root = fresh_warehouse_root(spark, "transform_load_batches")
    return replay_batches(spark, _raw(spark, d), _fact(spark, d), root)


def audit_log_for_replay(spark: SparkSession, d: str) -> DataFrame:
    """Replay every raw batch into a fresh warehouse; return its audit log."""
    from tallyspark.plans.load import replay_batches
    from tallyspark.sources.store import Warehouse, fresh_warehouse_root
    root = fresh_warehouse_root(spark, "audit_log_for_replay")
    replay_batches(spark, _raw(spark, d), _fact(spark, d), root)
    return Warehouse(spark, root).audit_log()


# --- till export feeds -----------------------------------------------------------

def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "feed_lines")


def feed_header_check(spark: SparkSession, d: str) -> DataFrame:
    """Each export's header against the 17 required sales headers."""
    from tallyspark.sources.csv_feed import feed_header_check as check
    return check(_lines(spark, d))


def feed_missing_token_counts(spark: SparkSession, d: str) -> DataFrame:
    """Missing-value tokens per sales column of the accepted exports."""
    from tallyspark.sources.csv_feed import feed_missing_token_counts as counts
    return counts(_lines(spark, d))


def folder_arrival_order(spark: SparkSession, d: str) -> DataFrame:
    """Dense arrival numbering of all records of a folder of exports."""
    from tallyspark.plans.feed import folder_arrival_order as order
    return order(_lines(spark, d))


def ingest_feed_files(spark: SparkSession, d: str) -> DataFrame:
    """Land each export as raw text rows into a fresh warehouse, with audit rows."""
    from tallyspark.plans.feed import ingest_files
    from tallyspark.sources.store import fresh_warehouse_root
    return ingest_files(spark, _lines(spark, d), fresh_warehouse_root(spark, "ingest_feed_files"))


def feed_end_to_end_runs(spark: SparkSession, d: str) -> DataFrame:
    """Ingest, transform-load and summarise each export in turn, in a fresh warehouse."""
    from tallyspark.plans.feed import feed_end_to_end
    from tallyspark.sources.store import fresh_warehouse_root
    return feed_end_to_end(spark, _lines(spark, d), _fact(spark, d),
                           fresh_warehouse_root(spark, "feed_end_to_end_runs"))


def stage_all_batches(spark: SparkSession, d: str) -> DataFrame:
    """Stage every raw batch into a fresh warehouse; return the staged rows."""
    from tallyspark.plans.load import stage_batches_job
    from tallyspark.schema import TYPED_COLUMNS
    from tallyspark.sources.store import fresh_warehouse_root
    staged, _ = stage_batches_job(spark, _raw(spark, d), fresh_warehouse_root(spark, "stage_all_batches"))
    return staged.select("batch_no", *TYPED_COLUMNS)


def failed_batch_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Quarantine the raw rows of failed batches into a fresh warehouse."""
    from tallyspark.plans.load import quarantine_failed_batches
    from tallyspark.sources.store import fresh_warehouse_root
    from tallyspark.schema import RAW_TEXT_COLUMNS
    q = quarantine_failed_batches(spark, _raw(spark, d), fresh_warehouse_root(spark, "failed_batch_quarantine"))
    return q.select("raw_id", "batch_no", "failed_check", *RAW_TEXT_COLUMNS)


def rejected_latest_rows_job(spark: SparkSession, d: str) -> DataFrame:
    """Write rejected latest rows with raw text into a fresh warehouse; return them."""
    from tallyspark.plans.load import write_rejected_rows
    from tallyspark.sources.store import fresh_warehouse_root
    r = write_rejected_rows(spark, _raw(spark, d), fresh_warehouse_root(spark, "rejected_latest_rows"))
    return r.select("batch_no", "invoice_id", "raw_id", "reason")


def upsert_staged_into_fact(spark: SparkSession, d: str) -> DataFrame:
    """Merge the staged batch into the snapshot fact in a fresh warehouse, at the current time."""
    from tallyspark.plans.load import upsert_batch
    from tallyspark.sources.store import fresh_warehouse_root
    return upsert_batch(spark, _staged(spark, d), _fact(spark, d),
                        fresh_warehouse_root(spark, "upsert_staged_into_fact"))


# --- streams ---------------------------------------------------------------------------

def stream_run_failure_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Stream the audit log table into hourly failure counts, in a fresh warehouse.

    A file stream watches a folder; the pattern ``run_log.parque[t]``
    makes the table's own file the only member of the watched set.
    """
    import os
    from tallyspark.streaming.alerts import run_failure_alerts
    from tallyspark.sources.store import fresh_warehouse_root
    schema = _log(spark, d).schema
    return run_failure_alerts(spark, os.path.join(d, "run_log.parque[t]"), schema,
                              fresh_warehouse_root(spark, "stream_run_failure_alerts"))


def invoice_version_history(spark: SparkSession, d: str) -> DataFrame:
    """Every version of every invoice the batch replay wrote, with what changed."""
    return R.invoice_version_history(_raw(spark, d), _fact(spark, d))


def kept_column_drift(spark: SparkSession, d: str) -> DataFrame:
    """Per batch and kept column: incoming values the partial update discarded."""
    return R.kept_column_drift(_raw(spark, d), _fact(spark, d))


def feed_duplicate_files(spark: SparkSession, d: str) -> DataFrame:
    """Accepted exports whose records exactly repeat another export's."""
    from tallyspark.plans.feed import feed_duplicate_files as duplicates
    return duplicates(_lines(spark, d))


def raw_archive_restore(spark: SparkSession, d: str) -> DataFrame:
    """Archive every raw batch as CSV exports and read its rows back from the files."""
    from tallyspark.sources.csv_files import archive_raw_rows, restore_raw_rows
    from tallyspark.sources.store import fresh_warehouse_root
    path = fresh_warehouse_root(spark, "raw_archive") + "/exports"
    archive_raw_rows(_raw(spark, d), path)
    return restore_raw_rows(spark, path)


def fact_bucket_layout(spark: SparkSession, d: str) -> DataFrame:
    """Store the fact in 64 buckets by invoice id, merge the staged batch, and show each row's bucket."""
    from tallyspark.plans.load import stored_buckets, upsert_batch
    from tallyspark.schema import KEY, NON_KEY_COLUMNS
    from tallyspark.sources.store import Warehouse, fresh_warehouse_root
    root = fresh_warehouse_root(spark, "fact_bucket_layout")
    upsert_batch(spark, _staged(spark, d), _fact(spark, d), root, buckets=64)
    return stored_buckets(Warehouse(spark, root)).select(KEY, "bucket", *NON_KEY_COLUMNS, "loaded_at")


def raw_row_fate(spark: SparkSession, d: str) -> DataFrame:
    """Each raw row's end after the replay, and the row that replaced it."""
    from tallyspark.plans.tracing import raw_row_fate as fate
    return fate(_raw(spark, d))


def revenue_restatements(spark: SparkSession, d: str) -> DataFrame:
    """Per published batch and sales month: new, restated and resulting revenue."""
    from tallyspark.plans.tracing import revenue_restatements as restatements
    return restatements(_raw(spark, d), _fact(spark, d))


# --- corrections -------------------------------------------------------------------------

def resubmit_failed_batches(spark: SparkSession, d: str) -> DataFrame:
    """Replay all batches, then load the failed ones again without the rows that broke them."""
    from tallyspark.plans.corrections import resubmit_failed_batches as resubmit
    from tallyspark.plans.load import replay_batches
    from tallyspark.sources.store import fresh_warehouse_root
    root = fresh_warehouse_root(spark, "resubmit_failed_batches")
    replay_batches(spark, _raw(spark, d), _fact(spark, d), root)
    return resubmit(spark, _raw(spark, d), root)


def withdraw_published_batches(spark: SparkSession, d: str, batches: tuple[int, ...] = (30, 90, 150)) -> DataFrame:
    """Replay all batches, then take ``batches`` back out of the fact."""
    from tallyspark.plans.corrections import withdraw_batches
    from tallyspark.plans.load import replay_batches
    from tallyspark.sources.store import fresh_warehouse_root
    root = fresh_warehouse_root(spark, "withdraw_published_batches")
    replay_batches(spark, _raw(spark, d), _fact(spark, d), root, keep_start=True)
    return withdraw_batches(spark, root, list(batches))


def rebuild_with_repaired_ids(spark: SparkSession, d: str) -> DataFrame:
    """Replay all batches with repaired invoice ids."""
    from tallyspark.plans.corrections import rebuild_with_repaired_ids as rebuild
    from tallyspark.sources.store import fresh_warehouse_root
    return rebuild(spark, _raw(spark, d), _fact(spark, d), fresh_warehouse_root(spark, "rebuild_with_repaired_ids"))


def salvage_rejected_exports(spark: SparkSession, d: str) -> DataFrame:
    """Land the records of the exports that ingest rejects, as far as they can be placed."""
    from tallyspark.plans.feed import salvage_rejected_files
    from tallyspark.sources.store import fresh_warehouse_root
    return salvage_rejected_files(spark, _lines(spark, d), fresh_warehouse_root(spark, "salvage_rejected_exports"))
