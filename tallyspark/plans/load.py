"""Publishing jobs: staging of batches, batch replay into the fact, single merges.

These jobs write versioned tables into a ``Warehouse`` and publish them
with a commit row, so a failed or interrupted run exposes nothing. Gates
run as small actions (one row per batch) before anything is written.

The batch replay applies batches in ascending ``batch_no``. Batches are
grouped into commits (``batches_per_commit``, all pending batches by
default); one commit merges its whole group into the fact with a single
full outer join (see ``tallyspark.plans.replay``) and publishes fact, staging
and the audit rows of its batches together. The starting fact
is checked for repeated keys before anything is written; staged rows are
unique per key by construction, so no merged fact can repeat a key. A rerun resumes after the last
published batch and reaches the same final fact.
"""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.merge import run_time_literal, upsert_partial
from tallyspark.operators.ordering import running_totals
from tallyspark.operators.quality import (
    GateError,
    cut_to_limits,
    over_limit,
)
from tallyspark.plans.replay import net_changes, staged_history
from tallyspark.plans.staging import BATCH, gate_report, latest_rows, surviving_rows
from tallyspark.schema import KEY, TYPED_COLUMNS
from tallyspark.sources.store import Warehouse, checkpoint_root, utc_now

# Audit sequence of a successful transform-load run: (step, status, message).
SUCCESS_STEPS = (
    ("PIPELINE", "START", "batch taken up"),
    ("TRANSFORM", "START", "typing raw rows and picking the latest per invoice"),
    ("TRANSFORM", "SUCCESS", "all gates passed"),
    ("LOAD", "START", "merging staged rows by invoice_id"),
    ("LOAD", "SUCCESS", "merged rows written"),
    ("VALIDATE", "START", "counting staged and fact rows"),
    ("VALIDATE", "SUCCESS", None),
    ("PIPELINE", "SUCCESS", "batch published"),
)

FAIL_MESSAGES = {
    "conversion": "well-shaped value cannot be converted to its column type",
    "length": "value too long for its column",
    "empty": "no row passed the validity rules",
    "duplicate": "an invoice_id occurs more than once",
}


@dataclass
class StagedBatches:
    """Result of staging a set of raw batches."""

    report: DataFrame                 # one row per batch (checkpointed)
    outcomes: list[tuple[int, bool]]  # (batch_no, passed) ascending, to cut commit groups
    staged: DataFrame                 # staged rows of successful batches, with batch_no
    staging_path: str | None          # staged rows of all batches, sorted by batch_no


def stage_and_write(wh: Warehouse, raw: DataFrame, commit_no: int) -> StagedBatches:
    """Stage all batches of ``raw``, run the gates and write the staged rows once.

    The per-key table (one row per batch and invoice) and the gate report
    (one row per batch) are checkpointed into the shared checkpoint folder,
    so the gates and the staged rows read them instead of scanning and
    shuffling the raw table again. Only batch numbers and pass flags reach
    the driver.
    """
    checkpoint_root(wh.spark)
    latest = latest_rows(raw).checkpoint(eager=True)
    # One row per batch, read several times; its lineage starts at the
    # checkpoint above, so caching it is enough.
    report = gate_report(latest).persist()
    outcomes = [(r[0], r[1]) for r in report.select(BATCH, F.col("status") == "SUCCESS")
                .orderBy(BATCH).collect()]
    ok = report.filter(F.col("status") == "SUCCESS").select(BATCH)
    staged = cut_to_limits(
        surviving_rows(latest).join(ok, BATCH, "left_semi")
        .select(BATCH, "raw_id", "landed_at", *TYPED_COLUMNS)
    )
    if not any(passed for _, passed in outcomes):
        return StagedBatches(report, outcomes, staged.limit(0), None)
    # The rows are already dealt by batch and invoice, so they stay in their
    # tasks. Each file is sorted: a batch is found by min/max statistics.
    path = wh.write_version("staging", staged.sortWithinPartitions(BATCH, KEY), commit_no)
    return StagedBatches(report, outcomes, wh.read(path), path)


def checked_fact_totals(fact: DataFrame) -> tuple[int, object]:
    """Row count and revenue of a starting fact; refuses a fact that repeats a key.

    One aggregation by key (a partial aggregation, then a small final one)
    gives the totals and the largest key multiplicity together.
    """
    per_key = fact.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("t"))
    rows, revenue, top = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("t"), F.lit(0)), F.max("n")).collect()[0]
    if top is not None and top > 1:
        raise GateError("duplicate", FAIL_MESSAGES["duplicate"])
    return int(rows), revenue


def _group_stats(staged_group: DataFrame, fact_before: DataFrame) -> DataFrame:
    """Per batch of a group: staged rows, inserted keys and revenue change (one row per batch, cached)."""
    return (
        staged_history(staged_group, fact_before).groupBy(BATCH)
        .agg(F.count(F.lit(1)).alias("staged"),
             F.count_if("inserted").alias("inserted_keys"),
             F.sum("revenue_delta").alias("revenue_delta"))
        .persist()
    )


def run_id_column(base: int) -> Column:
    """'RUN_' plus 8 hex digits, distinct per batch_no within one job."""
    return F.concat(F.lit("RUN_"), F.lpad(F.lower(F.hex((F.coalesce(BATCH, F.lit(0)) + F.lit(base)) % F.lit(1 << 32))), 8, "0"))


def audit_rows(report: DataFrame, stats: DataFrame | None, fact_rows_before: int,
               log_time: dt.datetime) -> DataFrame:
    """Audit rows of a group of batches, built as a distributed DataFrame.

    The fact size after a batch is the size before the group plus the keys
    inserted up to that batch, a running sum in batch order.
    """
    per = report.select(BATCH, "status", "staged_rows", "failed_check")
    if stats is None:
        per = per.withColumn("inserted_keys", F.lit(0).cast("bigint"))
    else:
        per = per.join(stats.select(BATCH, "inserted_keys"), BATCH, "left").withColumn(
            "inserted_keys", F.coalesce(F.col("inserted_keys"), F.lit(0)).cast("bigint"))
    per = running_totals(per, BATCH, ["inserted_keys"])
    dw = (F.lit(fact_rows_before) + F.col("inserted_keys_before") + F.col("inserted_keys")).cast("bigint")
    return _run_rows(per.withColumn("_fact_rows", dw), log_time)


def _run_rows(runs: DataFrame, log_time: dt.datetime) -> DataFrame:
    """Audit rows of transform-load runs, one run per row of ``runs``.

    A successful run gets the eight-row success sequence, its VALIDATE
    row carrying the staged count and the fact size after it; a failed one
    gets one PIPELINE FAIL row.
    """
    dw = F.col("_fact_rows")
    validate_msg = F.concat(F.lit("staging_cnt="), F.col("staged_rows").cast("string"),
                            F.lit(", dw_cnt="), dw.cast("string"))
    steps = []
    for seq, (step, status, msg) in enumerate(SUCCESS_STEPS, start=1):
        validated = (step, status) == ("VALIDATE", "SUCCESS")
        steps.append(F.struct(
            F.lit(seq).alias("seq"), F.lit(step).alias("step_name"), F.lit(status).alias("status"),
            (F.col("staged_rows") if validated else F.lit(None).cast("bigint")).alias("staging_cnt"),
            (dw if validated else F.lit(None).cast("bigint")).alias("dw_cnt"),
            (validate_msg if validated else F.lit(msg)).alias("message"),
        ))
    reason = F.lit(None).cast("string")
    for check, text in FAIL_MESSAGES.items():
        reason = F.when(F.col("failed_check") == check, F.lit(text)).otherwise(reason)
    fail = F.array(F.struct(
        F.lit(1).alias("seq"), F.lit("PIPELINE").alias("step_name"), F.lit("FAIL").alias("status"),
        F.lit(None).cast("bigint").alias("staging_cnt"), F.lit(None).cast("bigint").alias("dw_cnt"),
        F.concat(F.col("failed_check"), F.lit(": "), reason, F.lit(" (batch "),
                 F.col(BATCH).cast("string"), F.lit(")")).alias("message"),
    ))
    rows = runs.select(BATCH, run_id_column(random.getrandbits(32)).alias("run_id"),
                       F.inline(F.when(F.col("status") == "SUCCESS", F.array(*steps)).otherwise(fail)))
    return rows.select(
        F.col(BATCH).cast("bigint"), F.col("seq").cast("int"), "run_id", "step_name", "status",
        "staging_cnt", "dw_cnt", "message", run_time_literal(log_time).alias("log_time"),
    )


def replay_batches(spark: SparkSession, raw: DataFrame, snapshot: DataFrame, warehouse_root: str,
                   batches_per_commit: int | None = None, epoch: int | None = None,
                   keep_start: bool = False, buckets: int | None = None) -> DataFrame:
    """Replay all raw batches not yet published into the fact; return the published fact.

    A stream names the ``epoch`` of each micro-batch. An epoch that is run
    again after a restart goes on where it stopped; a new one that brings rows
    for a published batch raises ValueError, because they would be lost. With
    ``keep_start`` the starting fact is stored too, which withdrawing a batch
    needs (see ``tallyspark.plans.corrections``). With ``buckets`` a fact that
    is not published yet is first stored in that many buckets by invoice_id, so
    that each of many commits moves only its staged rows.
    """
    wh = Warehouse(spark, warehouse_root)
    with wh.logged_run("PIPELINE"):
        last = wh.last_commit("replay")
        if last is None:
            if keep_start:
                commit_no = wh.next_commit_no()
                wh.publish("start", {"fact_start": wh.write_version("fact_start", snapshot, commit_no)}, commit_no)
                snapshot = wh.current("fact_start")
            totals = checked_fact_totals(snapshot)
            if buckets and wh.commit_of("fact") is None:
                publish_fact(wh, snapshot, buckets)
                snapshot = wh.current("fact")
            return merge_batches(wh, raw, snapshot, *totals, batches_per_commit, epoch)
        published = F.col(BATCH) <= F.lit(last["last_batch"])
        if epoch is not None and last["tables"].get("epoch") != str(epoch) and not raw.filter(published).isEmpty():
            raise ValueError(f"rows arrived for a batch up to {last['last_batch']}, which is already published")
        newest = wh.commit_of("fact")
        return merge_batches(wh, raw.filter(~published), wh.current("fact"), newest["fact_rows"], newest["fact_revenue"],
                             batches_per_commit, epoch)


def merge_batches(wh: Warehouse, raw: DataFrame, fact: DataFrame, fact_rows: int, revenue, batches_per_commit: int | None = None,
                  epoch: int | None = None, kind: str = "replay", also: dict[str, str] | None = None) -> DataFrame:
    """Stage the batches of ``raw`` and merge them into ``fact``, publishing commits of ``kind``.

    ``fact_rows`` and ``revenue`` are the totals of ``fact``. The first commit
    also publishes the table versions ``also``.
    """
    commit_no = wh.next_commit_no()
    stg = stage_and_write(wh, raw, commit_no)
    size = batches_per_commit or max(len(stg.outcomes), 1)
    for start in range(0, len(stg.outcomes), size):
        group = stg.outcomes[start:start + size]
        lo, hi = group[0][0], group[-1][0]
        passed = [b for b, ok in group if ok]
        report_g = stg.report.filter(F.col(BATCH).between(lo, hi))
        stats, rows_before, tables = None, fact_rows, dict(also or {})
        also = None
        if passed:
            staged_g = stg.staged.filter(F.col(BATCH).between(lo, hi))
            stats = _group_stats(staged_g, fact)
            stored = (wh.commit_of("fact") or {"tables": {}})["tables"].get("fact_buckets")
            # Dealt like the fact's buckets, the staged rows move only once.
            dealt = staged_g.repartition(int(stored), KEY) if stored else staged_g
            new_fact = upsert_partial(fact, net_changes(dealt), run_time=None)
            versions, fact = write_fact(wh, new_fact, commit_no)
            tables |= versions
            # The staging table of this commit: the last passed batch's rows.
            tables |= {"staging": stg.staging_path, "staging_batch": str(passed[-1])}
            inserted, delta = stats.agg(F.coalesce(F.sum("inserted_keys"), F.lit(0)),
                                        F.coalesce(F.sum("revenue_delta"), F.lit(0))).collect()[0]
            fact_rows, revenue = fact_rows + int(inserted), revenue + delta
        elif wh.commit_of("fact") is None:
            versions, fact = write_fact(wh, fact, commit_no)
            tables |= versions
        if epoch is not None:
            tables["epoch"] = str(epoch)
        wh.publish(kind, tables, commit_no, last_batch=hi, fact_rows=fact_rows, fact_revenue=revenue,
                   audit=audit_rows(report_g, stats, rows_before, utc_now()))
        commit_no += 1
    return fact


def _checked_staging(staged: DataFrame) -> tuple[DataFrame, int]:
    """A staging batch cut to the column limits, and its rows; refuses one that breaks a gate."""
    cut = cut_to_limits(staged.select(*TYPED_COLUMNS, over_limit().alias("_long")))
    per_key = cut.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.max("_long").alias("long"))
    rows, too_long, most, missing = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.max("long"), F.max("n"), F.count_if(F.col(KEY).isNull())).first()
    if missing:
        raise GateError("missing", "a staged row has no invoice_id")
    for check, broken in (("length", too_long), ("empty", not rows), ("duplicate", rows and most > 1)):
        if broken:
            raise GateError(check, FAIL_MESSAGES[check])
    return cut.drop("_long"), rows


def upsert_batch(spark: SparkSession, staged: DataFrame, start_fact: DataFrame, warehouse_root: str,
                 run_time: dt.datetime | None = None, buckets: int | None = None,
                 accept: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Merge one staging batch into the published fact (or ``start_fact``) and log the run.

    Text is cut to the column limits first. The run fails if text is too long,
    no row is staged, or an invoice_id is missing or repeated, in the staging
    batch or the merged fact. ``accept`` gets the merged fact before it is
    published and may raise to refuse it. A failed run leaves one FAIL row and
    the fact as it was.

    With ``buckets`` a fact that is not published yet is first stored in that
    many buckets by invoice_id. Merging into a bucketed fact moves only the
    staged rows.
    """
    wh = Warehouse(spark, warehouse_root)
    with wh.logged_run("PIPELINE"):
        if buckets and wh.commit_of("fact") is None:
            publish_fact(wh, start_fact, buckets)
        staged, staged_rows = _checked_staging(staged)
        fact = wh.current("fact")
        fact = start_fact if fact is None else fact
        merged = upsert_partial(fact, staged, run_time=run_time_literal(run_time or utc_now()))
        commit_no = wh.next_commit_no()
        tables, written = write_fact(wh, merged, commit_no)
        fact_rows, revenue = checked_fact_totals(written)
        if accept is not None:
            accept(written)
        run = spark.range(1).select(
            F.lit(None).cast("bigint").alias(BATCH), F.lit("SUCCESS").alias("status"), F.lit(None).cast("string").alias("failed_check"),
            F.lit(staged_rows).cast("bigint").alias("staged_rows"), F.lit(fact_rows).cast("bigint").alias("_fact_rows"))
        wh.publish("merge", tables, commit_no, fact_rows=fact_rows, fact_revenue=revenue, audit=_run_rows(run, utc_now()))
        return written


def write_fact(wh: Warehouse, fact: DataFrame, commit_no: int) -> tuple[dict[str, str], DataFrame]:
    """Write a new version of the fact, in buckets if the published one has them.

    Returns the version's entries for the commit, and the written rows.
    """
    newest = wh.commit_of("fact")
    if newest is None or "fact_buckets" not in newest["tables"]:
        path = wh.write_version("fact", fact, commit_no)
        return {"fact": path}, wh.read(path)
    buckets = int(newest["tables"]["fact_buckets"])
    tables = wh.write_bucketed("fact", fact, commit_no, KEY, buckets)
    return tables, wh.read_bucketed(tables["fact"], KEY, buckets)


def publish_fact(wh: Warehouse, fact: DataFrame, buckets: int | None = None) -> None:
    """Publish a starting fact as it is, in ``buckets`` by invoice_id if given."""
    commit_no = wh.next_commit_no()
    if buckets:
        tables = wh.write_bucketed("fact", fact.repartition(buckets, KEY), commit_no, KEY, buckets)
    else:
        tables = {"fact": wh.write_version("fact", fact, commit_no)}
    wh.publish("start", tables, commit_no)


def stored_buckets(wh: Warehouse) -> DataFrame:
    """The rows of a bucketed fact with the number of the bucket that holds each."""
    buckets = int(wh.commit_of("fact")["tables"]["fact_buckets"])
    return wh.current("fact").withColumn("bucket", F.pmod(F.hash(KEY), F.lit(buckets)).cast("int"))


def stage_batches_job(spark: SparkSession, raw: DataFrame, warehouse_root: str) -> tuple[DataFrame, DataFrame]:
    """Stage every batch, write the staged rows and publish the newest staging table.

    Each successful batch's staging table is its rows of the staged table
    (sorted by batch); the published staging table is the last successful
    batch's, as if each batch had replaced the previous one in turn. Returns the staged
    rows of all batches (with batch_no) and the per-batch gate report,
    which names the failed gate of every failed batch; the report is
    published with the staging.
    """
    wh = Warehouse(spark, warehouse_root)
    commit_no = wh.next_commit_no()
    stg = stage_and_write(wh, raw, commit_no)
    report_path = wh.write_version("gate_report", stg.report, commit_no)
    tables = {"gate_report": report_path}
    passed = [b for b, ok in stg.outcomes if ok]
    if stg.staging_path:
        tables["staging"], tables["staging_batch"] = stg.staging_path, str(passed[-1])
    wh.publish("staging", tables, commit_no, last_batch=stg.outcomes[-1][0] if stg.outcomes else None)
    return stg.staged, wh.read(report_path)


def quarantine_failed_batches(spark: SparkSession, raw: DataFrame, warehouse_root: str) -> DataFrame:
    """Write the raw rows of every gate-failed batch to a folder per batch.

    Staging and fact are not touched. Returns the quarantined rows.
    """
    from tallyspark.plans.staging import failed_batch_rows
    wh = Warehouse(spark, warehouse_root)
    checkpoint_root(spark)
    latest = latest_rows(raw).checkpoint(eager=True)
    report = gate_report(latest).persist()
    commit_no = wh.next_commit_no()
    failed = failed_batch_rows(raw, report)
    path = wh.write_version("quarantine", failed, commit_no, partition_by=[BATCH])
    wh.publish("quarantine", {"quarantine": path}, commit_no)
    return wh.read_partitioned(path, BATCH, failed.schema)


def write_rejected_rows(spark: SparkSession, raw: DataFrame, warehouse_root: str) -> DataFrame:
    """Write rejected latest rows with their raw text to a reject table per batch."""
    from tallyspark.plans.staging import rejected_latest_rows
    wh = Warehouse(spark, warehouse_root)
    commit_no = wh.next_commit_no()
    rejected = rejected_latest_rows(raw, carry_raw_text=True).select(
        BATCH, KEY, "raw_id", "reason", "raw_text.*")
    path = wh.write_version("rejects", rejected, commit_no, partition_by=[BATCH])
    wh.publish("rejects", {"rejects": path}, commit_no)
    return wh.read_partitioned(path, BATCH, rejected.schema)
