"""Staging of every raw batch at once.

Each ``batch_no`` of the raw table is an independent transform run:
type every row, drop rows without an invoice id, keep the last-arriving
row per invoice, drop invalid latest rows, and gate the batch. A batch
fails, in this order of checks, when

* ``conversion`` -- a keyed row (superseded ones included) holds a
  well-shaped value that cannot be converted;
* ``length`` -- a surviving value is longer than its column, beyond
  trailing spaces (values too long only by trailing spaces are cut);
* ``duplicate`` -- two surviving invoice ids are equal once they are cut;
* ``empty`` -- no row survives.

The plan scans the raw table once and shuffles it once, on
(batch_no, invoice_id). One aggregation gives, per key, the winning row
(the largest struct led by raw_id), the number of rows and whether any of them was
unconvertible; the partial aggregation runs before the shuffle, so a hot
invoice id costs one row per map task. Rows without an id form one group
per batch, which is what the raw and keyed row counts of the batch report
need. The gates are a second aggregation over that per-key table, one row
per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.quality import cut_to_limits, length_violations_of, over_limit
from tallyspark.operators.typed import UNCONVERTIBLE, typed_projection
from tallyspark.operators.validate import REJECT_REASONS, is_valid, reject_reason
from tallyspark.schema import KEY, LENGTH_LIMITS, NON_KEY_COLUMNS, RAW_TEXT_COLUMNS, TYPED_COLUMNS

BATCH = "batch_no"


# Typed columns the gates and the validity filter look at: the report-only
# plans carry just these through the shuffle.
GATE_COLUMNS = ("branch", "city", "customer_type", "gender", "product_line", "unit_price",
                "quantity", "total", "date", "payment")


def latest_rows(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Per (batch_no, invoice_id), the winning typed row.

    Columns: batch_no, invoice_id (NULL for the group of keyless rows),
    raw_id and landed_at of the winner, the 16 typed non-key columns (or
    just ``columns``), rows_seen and ``_unconvertible`` (any row of the
    group, whatever ``columns`` holds).
    """
    parsed = typed_projection(raw, keep=("raw_id", BATCH, "landed_at"), with_flag=True)
    winner = ["raw_id", "landed_at", *(NON_KEY_COLUMNS if columns is None else columns)]
    # raw_id leads the struct and is unique, so the largest struct is the
    # last-arriving row; a plain max buffers less than max_by.
    grouped = parsed.groupBy(BATCH, KEY).agg(
        F.max(F.struct(*winner)).alias("_w"),
        F.count(F.lit(1)).alias("rows_seen"),
        F.max(UNCONVERTIBLE).alias(UNCONVERTIBLE),
    )
    return grouped.select(BATCH, KEY, "_w.*", "rows_seen", UNCONVERTIBLE)


def _keyed() -> Column:
    return F.col(KEY).isNotNull()


def gate_report(latest: DataFrame) -> DataFrame:
    """One row per batch: counts through staging and the failed gate, if any."""
    keyed = _keyed()
    survives = keyed & is_valid()
    # Only ids that fill their column can become equal by cutting.
    limit = LENGTH_LIMITS[KEY]
    fills = survives & (F.length(KEY) >= limit)
    agg = latest.groupBy(BATCH).agg(
        F.sum("rows_seen").cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(keyed, F.col("rows_seen"))), F.lit(0)).cast("bigint").alias("keyed_rows"),
        F.count_if(keyed).alias("distinct_keys"),
        F.coalesce(F.max(F.when(keyed, F.col(UNCONVERTIBLE))), F.lit(False)).alias("_conv"),
        F.count_if(survives & over_limit()).alias("_long"),
        F.count_if(survives).alias("_survivors"),
        (F.count_if(fills) - F.count_distinct(F.when(fills, F.substring(KEY, 1, limit)))).alias("_clashes"),
    )
    failed = (
        F.when(F.col("_conv"), F.lit("conversion"))
        .when(F.col("_long") > 0, F.lit("length"))
        .when(F.col("_clashes") > 0, F.lit("duplicate"))
        .when(F.col("_survivors") == 0, F.lit("empty"))
    )
    return agg.select(
        BATCH, "raw_rows", "keyed_rows", "distinct_keys",
        F.when(failed.isNull(), F.col("_survivors")).otherwise(F.lit(0)).cast("bigint").alias("staged_rows"),
        F.when(failed.isNull(), F.lit("SUCCESS")).otherwise(F.lit("FAIL")).alias("status"),
        failed.alias("failed_check"),
    )


def batch_gate_report(raw: DataFrame) -> DataFrame:
    return gate_report(latest_rows(raw, columns=GATE_COLUMNS))


def surviving_rows(latest: DataFrame) -> DataFrame:
    """Latest keyed rows that pass the validity filter, gates not applied."""
    return latest.filter(_keyed() & is_valid())


@dataclass
class Staging:
    """Staging of all batches of a raw table (lazy DataFrames)."""

    latest: DataFrame
    report: DataFrame
    staged: DataFrame


def stage_batches(raw: DataFrame, report: DataFrame | None = None) -> Staging:
    """Stage every batch; only batches that pass all gates keep rows.

    ``staged`` has batch_no, raw_id, landed_at and the 17 typed columns.
    The batch status table joined to it holds one row per batch_no; with
    adaptive execution its measured size decides at run time whether it is
    broadcast or joined by a shuffle. A caller that already has the report
    may pass it in to reuse it.
    """
    latest = latest_rows(raw)
    report = batch_gate_report(raw) if report is None else report
    ok = report.filter(F.col("status") == "SUCCESS").select(BATCH)
    staged = (
        surviving_rows(latest)
        .join(ok, BATCH, "left_semi")
        .select(BATCH, "raw_id", "landed_at", *TYPED_COLUMNS)
    )
    return Staging(latest, report, cut_to_limits(staged))


def stage_all_batches(raw: DataFrame) -> DataFrame:
    """Staged rows of every successful batch, keyed by (batch_no, invoice_id)."""
    return stage_batches(raw).staged.select(BATCH, *TYPED_COLUMNS)


def length_violations(raw: DataFrame) -> DataFrame:
    """Surviving values over their column limit, per batch, key and column."""
    return length_violations_of(surviving_rows(latest_rows(raw, columns=GATE_COLUMNS)), [BATCH, KEY])


def rejected_latest_rows(raw: DataFrame, carry_raw_text: bool = False) -> DataFrame:
    """Winning rows per batch and key that the validity filter drops, with the first broken rule.

    Winners are picked by numbers alone, so no task sorts or keeps texts. With
    ``carry_raw_text`` the 17 raw texts of the rejected rows are then looked up
    by raw_id, past a table of the rejected ids.
    """
    rules = F.array(*[F.lit(rule) for rule in REJECT_REASONS])
    typed = typed_projection(raw).filter(_keyed()).select(BATCH, KEY, "raw_id", F.array_position(rules, reject_reason()).alias("_rule"))
    rejected = (
        typed.groupBy(BATCH, KEY).agg(F.max("raw_id").alias("raw_id"), F.max_by("_rule", "raw_id").alias("_rule"))
        .filter(F.col("_rule").isNotNull())
        .select(BATCH, KEY, "raw_id", F.get(rules, F.col("_rule").cast("int") - 1).alias("reason"))
    )
    if not carry_raw_text:
        return rejected
    texts = raw.select("raw_id", F.struct(*RAW_TEXT_COLUMNS).alias("raw_text"))
    return texts.join(rejected.hint("shuffle_hash"), "raw_id").select(BATCH, KEY, "raw_id", "reason", "raw_text")


def reject_reason_counts(raw: DataFrame) -> DataFrame:
    return (
        rejected_latest_rows(raw)
        .groupBy(BATCH, "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def failed_batch_rows(raw: DataFrame, report: DataFrame) -> DataFrame:
    """Raw rows of every failed batch, tagged with the failing check.

    ``report`` has one row per batch; adaptive execution broadcasts it to
    the raw scan when its measured size allows.
    """
    failed = report.filter(F.col("status") == "FAIL").select(BATCH, "failed_check")
    return raw.join(failed, BATCH, "inner").select(
        "raw_id", BATCH, "failed_check", *RAW_TEXT_COLUMNS)


def failed_batch_quarantine(raw: DataFrame) -> DataFrame:
    return failed_batch_rows(raw, batch_gate_report(raw))


# SQL for DuckDB stating the same result of batch staging, built on the typed rows.
def _typed_sql() -> str:
    from tallyspark.operators.typed import TYPED_ROWS_WITH_FLAG_SQL
    return TYPED_ROWS_WITH_FLAG_SQL


_VALID_SQL = ("(date IS NOT NULL AND quantity > 0 AND unit_price >= 0 AND total >= 0 "
              "AND payment IN ('Cash', 'Credit card', 'Ewallet'))")
_LIMITS_SQL = {"invoice_id": 50, "branch": 1, "city": 100, "customer_type": 50, "gender": 10,
               "product_line": 100, "payment": 50}
_LONG_SQL = " OR ".join(f"coalesce(length(rtrim({c}, ' ')) > {n}, false)" for c, n in _LIMITS_SQL.items())

LATEST_TYPED_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_no, invoice_id ORDER BY raw_id DESC) AS rn,
         bool_or(unconvertible) OVER (PARTITION BY batch_no, invoice_id) AS key_unconvertible,
         count(*) OVER (PARTITION BY batch_no, invoice_id) AS rows_seen
  FROM ({_typed_sql()}) WHERE invoice_id IS NOT NULL)
WHERE rn = 1
"""

BATCH_GATE_REPORT_SQL = f"""
WITH raw_counts AS (
  SELECT batch_no, count(*) AS raw_rows, count(*) FILTER (WHERE invoice_id_text <> '') AS keyed_rows
  FROM invoice_raw GROUP BY batch_no),
latest AS ({LATEST_TYPED_SQL}),
per_batch AS (
  SELECT batch_no, count(*) AS distinct_keys, bool_or(key_unconvertible) AS conv,
         count(*) FILTER (WHERE {_VALID_SQL} AND ({_LONG_SQL})) AS long_rows,
         count(*) FILTER (WHERE {_VALID_SQL}) AS survivors,
         count(*) FILTER (WHERE {_VALID_SQL} AND length(invoice_id) >= 50)
           - count(DISTINCT substr(invoice_id, 1, 50)) FILTER (WHERE {_VALID_SQL} AND length(invoice_id) >= 50) AS clashes
  FROM latest GROUP BY batch_no),
j AS (
  SELECT r.batch_no, r.raw_rows, r.keyed_rows, coalesce(p.distinct_keys, 0) AS distinct_keys,
         CASE WHEN coalesce(p.conv, false) THEN 'conversion' WHEN coalesce(p.long_rows, 0) > 0 THEN 'length'
              WHEN coalesce(p.clashes, 0) > 0 THEN 'duplicate'
              WHEN coalesce(p.survivors, 0) = 0 THEN 'empty' END AS failed_check,
         coalesce(p.survivors, 0) AS survivors
  FROM raw_counts r LEFT JOIN per_batch p ON r.batch_no = p.batch_no)
SELECT batch_no, raw_rows, keyed_rows, distinct_keys,
       CASE WHEN failed_check IS NULL THEN survivors ELSE 0 END AS staged_rows,
       CASE WHEN failed_check IS NULL THEN 'SUCCESS' ELSE 'FAIL' END AS status, failed_check
FROM j
"""

_CUT = {c: f"CASE WHEN length({c}) > {n} THEN substr({c}, 1, {n}) ELSE {c} END" for c, n in _LIMITS_SQL.items()}

STAGED_ROWS_SQL = f"""
SELECT l.batch_no, l.raw_id, l.landed_at,
       {", ".join(f"{_CUT[c]} AS {c}" if c in _CUT else c for c in TYPED_COLUMNS)}
FROM ({LATEST_TYPED_SQL}) l
JOIN ({BATCH_GATE_REPORT_SQL}) g ON l.batch_no = g.batch_no AND g.status = 'SUCCESS'
WHERE l.date IS NOT NULL AND l.quantity > 0 AND l.unit_price >= 0 AND l.total >= 0
  AND l.payment IN ('Cash', 'Credit card', 'Ewallet')
"""

STAGE_ALL_BATCHES_SQL = f"SELECT batch_no, {', '.join(TYPED_COLUMNS)} FROM ({STAGED_ROWS_SQL})"

REJECTED_LATEST_ROWS_SQL = f"""
SELECT * FROM (
  SELECT batch_no, invoice_id, raw_id,
         CASE WHEN date IS NULL THEN 'date' WHEN NOT coalesce(quantity > 0, false) THEN 'quantity'
              WHEN NOT coalesce(unit_price >= 0, false) THEN 'unit_price'
              WHEN NOT coalesce(total >= 0, false) THEN 'total'
              WHEN NOT coalesce(payment IN ('Cash', 'Credit card', 'Ewallet'), false) THEN 'payment' END AS reason
  FROM ({LATEST_TYPED_SQL}))
WHERE reason IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = f"""
SELECT batch_no, reason, count(*) AS rejected FROM ({REJECTED_LATEST_ROWS_SQL}) GROUP BY 1, 2
"""

FAILED_BATCH_QUARANTINE_SQL = f"""
SELECT r.raw_id, r.batch_no, g.failed_check, {", ".join("r." + c for c in RAW_TEXT_COLUMNS)}
FROM invoice_raw r JOIN ({BATCH_GATE_REPORT_SQL}) g ON r.batch_no = g.batch_no AND g.status = 'FAIL'
"""

LENGTH_VIOLATIONS_SQL = f"""
WITH s AS (SELECT * FROM ({LATEST_TYPED_SQL}) WHERE {_VALID_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT batch_no, invoice_id, '{c}' AS column_name, CAST(length(rtrim({c}, ' ')) AS INTEGER) AS value_length "
    f"FROM s WHERE length(rtrim({c}, ' ')) > {n}"
    for c, n in _LIMITS_SQL.items()
)
