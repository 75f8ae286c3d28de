"""Replay of all raw batches into the warehouse fact, as one set-based plan.

Applying batches one after another with the partial upsert composes: after
any sequence of successful batches, an invoice's row holds

* the kept columns of the fact row it already had or, for a new invoice,
  of the first batch that staged it;
* the updated columns and the load time of the last batch that staged it.

So the replay of N batches is one aggregation of the staged rows by
invoice_id (first and last batch per key) and one merge into the starting
fact, instead of N merges that each rewrite the whole fact. Per-batch
figures (keys inserted, fact size and revenue after each batch) follow
from per-key histories, which hold at most one row per batch and key, and
from running sums over the per-batch table, one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.merge import upsert_partial
from tallyspark.operators.metrics import REVENUE
from tallyspark.plans.staging import BATCH, stage_batches
from tallyspark.schema import KEPT_COLUMNS, KEY, LOADED_AT, UPDATED_COLUMNS


def net_changes(staged: DataFrame) -> DataFrame:
    """One source row per staged invoice, standing for all its batches.

    Columns: invoice_id, the 16 typed columns (kept ones from the first
    batch, updated ones from the last), loaded_at (landed_at of the last
    batch), first_batch, last_batch, last_raw_id and writes. Batches count in
    the order of their numbers or, where ``staged`` has a run_no, of their runs.
    """
    # run_no and batch_no lead both structs and are unique per key, so min and
    # max pick the first and the last batch's row.
    runs = ["run_no"] if "run_no" in staged.columns else []
    first = F.struct(*[F.col(c).alias("first_run") for c in runs], F.col(BATCH).alias("first_batch"), *KEPT_COLUMNS)
    last = F.struct(*[F.col(c).alias("last_run") for c in runs], F.col(BATCH).alias("last_batch"), *UPDATED_COLUMNS,
                    F.col("landed_at").alias(LOADED_AT), F.col("raw_id").alias("last_raw_id"))
    g = staged.groupBy(KEY).agg(
        F.min(first).alias("_first"),
        F.max(last).alias("_last"),
        F.count(F.lit(1)).alias("writes"),
    )
    return g.select(KEY, "_first.*", "_last.*", "writes")


def replay_fact(raw: DataFrame, snapshot: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """The fact after replaying every batch of ``raw`` over ``snapshot``."""
    staged = stage_batches(raw).staged if staged is None else staged
    return upsert_partial(snapshot, net_changes(staged), run_time=None)


def staged_history(staged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each staged (batch, key) with the key's state just before that batch.

    Columns: batch_no, invoice_id, raw_id, total, inserted (the key was not
    in the fact before this batch) and revenue_delta (change of the fact's
    revenue by this key in this batch). The window runs per invoice over at
    most one row per batch, so a hot key cannot overload it; the left join
    already partitions the rows by invoice_id, so the window adds no
    shuffle.
    """
    snap = snapshot.select(KEY, F.col("total").alias("_snap_total"), F.lit(True).alias("_in_snap"))
    h = staged.select(BATCH, KEY, "raw_id", "total").join(snap, KEY, "left")
    w = Window.partitionBy(KEY).orderBy(BATCH)
    prev = F.lag("total").over(w)
    first = F.row_number().over(w) == 1
    before = F.when(first, F.col("_snap_total")).otherwise(prev)
    return h.select(
        BATCH, KEY, "raw_id", "total",
        (first & F.col("_in_snap").isNull()).alias("inserted"),
        (F.coalesce(F.col("total"), F.lit(0)) - F.coalesce(before, F.lit(0))).alias("revenue_delta"),
    )


def batch_merge_stats(raw: DataFrame, snapshot: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Per successful batch: staged, inserted and updated keys, fact rows and revenue after it.

    The snapshot's count and revenue enter as a row with a NULL batch_no
    that sorts first in the running sums and is dropped afterwards; the
    running window sees one row per batch.
    """
    staged = stage_batches(raw).staged if staged is None else staged
    per_batch = staged_history(staged, snapshot).groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if("inserted").alias("inserted_keys"),
        F.sum("revenue_delta").cast(T.DecimalType(38, 4)).alias("_delta"),
    )
    base = snapshot.agg(
        F.lit(None).cast("bigint").alias(BATCH),
        F.lit(0).cast("bigint").alias("staged_rows"),
        F.count(F.lit(1)).alias("inserted_keys"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(T.DecimalType(38, 4)).alias("_delta"),
    )
    w = Window.orderBy(F.col(BATCH).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        per_batch.unionByName(base)
        .select(
            BATCH, "staged_rows", "inserted_keys",
            (F.col("staged_rows") - F.col("inserted_keys")).alias("updated_keys"),
            F.sum("inserted_keys").over(w).cast("bigint").alias("fact_rows"),
            F.sum("_delta").over(w).cast(REVENUE).alias("revenue"),
        )
        .filter(F.col(BATCH).isNotNull())
    )


def fact_lineage(raw: DataFrame, snapshot: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Per staged invoice: last successful batch, its raw row, insert or update, writes."""
    staged = stage_batches(raw).staged if staged is None else staged
    net = net_changes(staged).select(KEY, "first_batch", "last_batch", "last_raw_id", "writes")
    snap = snapshot.select(KEY, F.lit(True).alias("_in_snap"))
    j = net.join(snap, KEY, "left")
    inserted = F.col("_in_snap").isNull() & (F.col("writes") == 1)
    return j.select(
        KEY,
        F.col("last_batch").alias("last_batch_no"),
        F.col("last_raw_id").alias("raw_id"),
        F.when(inserted, F.lit("insert")).otherwise(F.lit("update")).alias("last_action"),
        "writes",
    )


def invoice_version_history(raw: DataFrame, snapshot: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Every version of every invoice that the replay wrote, in batch order.

    One row per staged (invoice, successful batch): version (1, 2, ... per
    invoice), the raw row that was staged, insert or update, the load time,
    and the updatable columns whose value changed against the fact row just
    before that batch (NULL for an insert). The window runs per invoice over
    at most one row per batch, joined to the snapshot row of the same key.
    """
    staged = stage_batches(raw).staged if staged is None else staged
    snap = snapshot.select(KEY, F.struct(*UPDATED_COLUMNS).alias("_snap"), F.lit(True).alias("_in_snap"))
    h = staged.select(BATCH, KEY, "raw_id", "landed_at", F.struct(*UPDATED_COLUMNS).alias("_now")).join(
        snap, KEY, "left")
    w = Window.partitionBy(KEY).orderBy(BATCH)
    version = F.row_number().over(w)
    before = F.when(version == 1, F.col("_snap")).otherwise(F.lag("_now").over(w))
    inserted = (version == 1) & F.col("_in_snap").isNull()
    names = sorted(UPDATED_COLUMNS)
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in names]),
        lambda x: x.isNotNull())
    return (
        h.select(KEY, BATCH, "raw_id", "landed_at", version.alias("version"),
                 inserted.alias("_inserted"), "_now", before.alias("_before"))
        .select(KEY, BATCH, "raw_id", F.col("version").cast(T.IntegerType()),
                F.when(F.col("_inserted"), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
                F.col("landed_at").alias(LOADED_AT),
                F.when(~F.col("_inserted"), changed).alias("changed_columns"))
    )


def kept_column_drift(raw: DataFrame, snapshot: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Per batch and kept column: updated invoices whose incoming value the merge discarded.

    An update keeps gender, tax, date, time, cogs, margin and gross income
    as the fact already has them: the snapshot's values, or those of the
    batch that first inserted the invoice. One row per (batch_no,
    column_name) with at least one such key: discarded, the keys whose
    staged value differs (NULL against a value counts). Windows run per
    invoice over at most one row per batch.
    """
    staged = stage_batches(raw).staged if staged is None else staged
    snap = snapshot.select(KEY, F.struct(*KEPT_COLUMNS).alias("_snap"), F.lit(True).alias("_in_snap"))
    h = staged.select(BATCH, KEY, F.struct(*KEPT_COLUMNS).alias("_now")).join(snap, KEY, "left")
    w = Window.partitionBy(KEY).orderBy(BATCH)
    first = F.first("_now").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = F.when(F.col("_in_snap"), F.col("_snap")).otherwise(first)
    updates = h.select(BATCH, "_now", kept.alias("_kept"),
                       (F.col("_in_snap").isNotNull() | (F.row_number().over(w) > 1)).alias("_update"))
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (~F.col(f"_now.{c}").eqNullSafe(F.col(f"_kept.{c}"))).alias("_differs"))
        for c in KEPT_COLUMNS
    ])
    return (
        updates.filter("_update").select(BATCH, F.inline(pairs))
        .filter("_differs")
        .groupBy(BATCH, "column_name").agg(F.count(F.lit(1)).alias("discarded"))
    )


# SQL for DuckDB stating the same result of the replay, built on the staged rows of all batches.
def _staged_sql() -> str:
    from tallyspark.plans.staging import STAGED_ROWS_SQL
    return STAGED_ROWS_SQL


def _replayed_fact_sql() -> str:
    from tallyspark.schema import NON_KEY_COLUMNS
    first = ", ".join(f"{c} := {c}" for c in KEPT_COLUMNS)
    last = ", ".join(f"{c} := {c}" for c in UPDATED_COLUMNS)
    cols = []
    for c in NON_KEY_COLUMNS:
        if c in UPDATED_COLUMNS:
            cols.append(f"CASE WHEN n.invoice_id IS NOT NULL THEN n.l.{c} ELSE t.{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN t.invoice_id IS NOT NULL THEN t.{c} ELSE n.f.{c} END AS {c}")
    return f"""
WITH staged AS ({_staged_sql()}),
net AS (
  SELECT invoice_id,
         arg_min(struct_pack({first}), batch_no) AS f,
         arg_max(struct_pack({last}, loaded_at := landed_at), batch_no) AS l
  FROM staged GROUP BY invoice_id)
SELECT coalesce(n.invoice_id, t.invoice_id) AS invoice_id, {", ".join(cols)},
       CASE WHEN n.invoice_id IS NOT NULL THEN n.l.loaded_at ELSE t.loaded_at END AS loaded_at
FROM fact_snapshot t FULL OUTER JOIN net n ON t.invoice_id = n.invoice_id
"""


TRANSFORM_LOAD_BATCHES_SQL = _replayed_fact_sql()

BATCH_REPLAY_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM invoice_raw) AS raw_cnt, count(*) AS dw_cnt,
       coalesce(sum(total), 0) AS total_revenue
FROM ({TRANSFORM_LOAD_BATCHES_SQL})
"""

BRANCH_CITY_CONFLICTS_SQL = f"""
SELECT branch, list_sort(list(DISTINCT city)) AS cities, count(*) AS rows
FROM ({TRANSFORM_LOAD_BATCHES_SQL}) WHERE city IS NOT NULL
GROUP BY branch HAVING count(DISTINCT city) > 1
"""

FACT_LINEAGE_SQL = f"""
WITH staged AS ({_staged_sql()})
SELECT s.invoice_id, max(s.batch_no) AS last_batch_no, arg_max(s.raw_id, s.batch_no) AS raw_id,
       CASE WHEN count(*) = 1 AND NOT EXISTS (SELECT 1 FROM fact_snapshot t WHERE t.invoice_id = s.invoice_id)
            THEN 'insert' ELSE 'update' END AS last_action,
       count(*) AS writes
FROM staged s GROUP BY s.invoice_id
"""

BATCH_MERGE_STATS_SQL = f"""
WITH staged AS ({_staged_sql()}),
h AS (
  SELECT s.batch_no, s.invoice_id, s.total,
         row_number() OVER w = 1 AND t.invoice_id IS NULL AS inserted,
         coalesce(s.total, 0) - coalesce(CASE WHEN row_number() OVER w = 1 THEN t.total
                                              ELSE lag(s.total) OVER w END, 0) AS delta
  FROM staged s LEFT JOIN fact_snapshot t ON s.invoice_id = t.invoice_id
  WINDOW w AS (PARTITION BY s.invoice_id ORDER BY s.batch_no)),
b AS (SELECT batch_no, count(*) AS staged_rows, count(*) FILTER (WHERE inserted) AS inserted_keys,
             sum(delta) AS delta FROM h GROUP BY batch_no)
SELECT batch_no, staged_rows, inserted_keys, staged_rows - inserted_keys AS updated_keys,
       (SELECT count(*) FROM fact_snapshot) + sum(inserted_keys) OVER o AS fact_rows,
       (SELECT coalesce(sum(total), 0) FROM fact_snapshot) + sum(delta) OVER o AS revenue
FROM b WINDOW o AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REPLAY_CHANGE_SUMMARY_SQL = f"""
WITH f AS ({TRANSFORM_LOAD_BATCHES_SQL})
SELECT column_name, changed_keys FROM (
  SELECT {", ".join(
      f"count(*) FILTER (WHERE s.{c} IS DISTINCT FROM f.{c}) AS {c}"
      for c in ("branch", "city", "customer_type", "gender", "product_line", "unit_price", "quantity",
                "tax_5_percent", "total", "date", "time", "payment", "cogs", "gross_margin_percentage",
                "gross_income", "rating", "loaded_at"))}
  FROM fact_snapshot s LEFT JOIN f ON s.invoice_id = f.invoice_id)
UNPIVOT (changed_keys FOR column_name IN (branch, city, customer_type, gender, product_line, unit_price,
         quantity, tax_5_percent, total, date, time, payment, cogs, gross_margin_percentage, gross_income,
         rating, loaded_at))
"""
