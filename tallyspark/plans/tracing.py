"""What became of raw rows, and what each batch did to revenue already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.metrics import REVENUE
from tallyspark.operators.quality import cut_to_limits
from tallyspark.operators.validate import is_valid
from tallyspark.plans.staging import BATCH, GATE_COLUMNS, gate_report, latest_rows, stage_batches
from tallyspark.schema import KEY, LENGTH_LIMITS
from tallyspark.sources.store import checkpoint_root


def raw_row_fate(raw: DataFrame) -> DataFrame:
    """Each raw row's end after the batch replay, and the row that replaced it.

    fate is the first that applies: batch_failed, no_id, superseded (by a later
    row of its batch), rejected (by the validity rules), updated_later (by a
    later batch) or current. next_raw_id names the successor of superseded and
    updated rows.

    One row per batch and invoice decides for all its raw rows. They meet by
    batch and invoice id, so an id that repeats in every batch is spread over
    the tasks; successors across batches are found among one row per batch.
    """
    checkpoint_root(raw.sparkSession)
    latest = latest_rows(raw, columns=GATE_COLUMNS).checkpoint()
    status = gate_report(latest).select(BATCH, (F.col("status") == "FAIL").alias("_failed"))
    winners = latest.join(status, BATCH).select(
        BATCH, KEY, F.col("raw_id").alias("_winner"), "_failed", is_valid().alias("_valid"))
    staged = cut_to_limits(winners.filter(F.col(KEY).isNotNull() & ~F.col("_failed") & F.col("_valid")), {KEY: LENGTH_LIMITS[KEY]})
    next_batch = F.lead("_winner").over(Window.partitionBy(KEY).orderBy(BATCH))
    later = staged.select(F.col("_winner"), next_batch.alias("_next"))
    decided = winners.join(later, "_winner", "left").withColumn("_id", F.coalesce(KEY, F.lit(""))).drop(KEY)
    rows = raw.select("raw_id", BATCH, F.col("invoice_id_text").alias("_id")).join(decided, [BATCH, "_id"])
    lost = F.col("raw_id") != F.col("_winner")
    fate = (
        F.when(F.col("_failed"), "batch_failed").when(F.col("_id") == "", "no_id").when(lost, "superseded")
        .when(~F.coalesce("_valid", F.lit(False)), "rejected").when(F.col("_next").isNotNull(), "updated_later").otherwise("current")
    )
    return rows.select("raw_id", BATCH, fate.alias("fate"), "_winner", "_next").select(
        "raw_id", BATCH, "fate",
        F.when(F.col("fate") == "superseded", F.col("_winner")).when(F.col("fate") == "updated_later", F.col("_next")).alias("next_raw_id"))


def revenue_restatements(raw: DataFrame, snapshot: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Per published batch and sales month: new revenue, restated revenue and the month's revenue afterwards.

    An invoice counts in the month of the date that the fact keeps: the
    snapshot's, or that of the batch which inserted it. Histories hold one row
    per batch and invoice, running sums one row per batch and month.
    """
    staged = stage_batches(raw).staged if staged is None else staged
    month = F.trunc("date", "month")
    snap = snapshot.select(KEY, F.col("total").alias("_snap_total"), month.alias("_snap_month"), F.lit(True).alias("_in_snap"))
    by_invoice = Window.partitionBy(KEY).orderBy(BATCH)
    first = F.row_number().over(by_invoice) == 1
    before = F.when(first, F.col("_snap_total")).otherwise(F.lag("total").over(by_invoice))
    kept_month = F.when(F.col("_in_snap"), F.col("_snap_month")).otherwise(F.first(month).over(by_invoice))
    history = staged.select(BATCH, KEY, "total", "date").join(snap, KEY, "left").select(
        BATCH, kept_month.alias("month"), "total", (first & F.col("_in_snap").isNull()).alias("_new"),
        (F.coalesce("total", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("_change"))

    def revenue(rows, amount: str):
        return F.coalesce(F.sum(F.when(rows, F.col(amount))), F.lit(0)).cast(REVENUE)

    changes = history.groupBy(BATCH, "month").agg(
        F.count_if("_new").alias("inserted_keys"), F.count_if(~F.col("_new")).alias("updated_keys"),
        revenue(F.col("_new"), "total").alias("new_revenue"), revenue(~F.col("_new"), "_change").alias("restated_revenue"))
    start = snapshot.groupBy(month.alias("month")).agg(F.coalesce(F.sum("total"), F.lit(0)).cast(REVENUE).alias("_start"))
    so_far = F.sum(F.col("new_revenue") + F.col("restated_revenue")).over(
        Window.partitionBy("month").orderBy(BATCH).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        changes.withColumn("_so_far", so_far)
        .join(start.withColumnRenamed("month", "_month"), F.col("month").eqNullSafe(F.col("_month")), "left")
        .select(BATCH, "month", "inserted_keys", "updated_keys", "new_revenue", "restated_revenue",
                (F.col("_so_far") + F.coalesce("_start", F.lit(0))).cast(REVENUE).alias("revenue_after"))
    )
