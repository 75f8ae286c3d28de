"""Profiles of the landed raw text: shapes, repeats, hot keys and late rows.

All of them are aggregations over the raw table with partial aggregation
before the shuffle, so a hot invoice id or a dominant text value costs one
row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.parse import date_shape, normalize_code, parse_date, trim_spaces
from tallyspark.operators.typed import parsed_fields
from tallyspark.schema import ALLOWED_PAYMENTS, RAW_TEXT_COLUMNS

ID_TEXT = "invoice_id_text"


def _keyed():
    return F.col(ID_TEXT) != F.lit("")


def payment_text_values(raw: DataFrame) -> DataFrame:
    """Rows per exact payment text, the trimmed payment and whether it is allowed."""
    g = raw.groupBy("payment_text").agg(F.count(F.lit(1)).alias("rows"))
    payment = trim_spaces(F.col("payment_text"))
    return g.select("payment_text", payment.alias("payment"),
                    payment.isin(*ALLOWED_PAYMENTS).alias("allowed"), "rows")


def branch_code_values(raw: DataFrame) -> DataFrame:
    """Rows per exact branch text and the code it normalises to."""
    g = raw.groupBy("branch_text").agg(F.count(F.lit(1)).alias("rows"))
    return g.select("branch_text", normalize_code(F.col("branch_text")).alias("code"), "rows")


def date_shape_counts(raw: DataFrame) -> DataFrame:
    """Per batch and date shape: rows and well-shaped dates that cannot be converted."""
    bad = parse_date(F.col("date_text")).unconvertible
    return (
        raw.groupBy("batch_no", date_shape(F.col("date_text")).alias("shape"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("unconvertible"))
    )


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: blank texts, values NULL after typing, unconvertible texts.

    One aggregation computes all 51 counters in a single pass.
    """
    aggs = []
    for f, p in parsed_fields():
        c = F.col(f.raw)
        aggs += [
            F.count_if(c == F.lit("")).alias(f"{f.raw}__blank"),
            F.count_if(p.value.isNull()).alias(f"{f.raw}__null"),
            F.count_if(p.unconvertible).alias(f"{f.raw}__bad"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(r).alias("column_name"),
                 F.col(f"{r}__blank").alias("blank_rows"),
                 F.col(f"{r}__null").alias("null_after_parse"),
                 F.col(f"{r}__bad").alias("unconvertible_rows"))
        for r in RAW_TEXT_COLUMNS
    ])
    return wide.select(F.inline(rows))


def near_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Trimmed invoice ids reached by more than one distinct raw text.

    Rows are first counted per exact text, so the second grouping sees
    one row per distinct id text.
    """
    per_text = raw.filter(_keyed()).groupBy(ID_TEXT).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_text.groupBy(trim_spaces(F.col(ID_TEXT)).alias("trimmed_id"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("raw_rows"))
        .filter(F.col("variants") > 1)
    )


def invoice_batch_counts(raw: DataFrame) -> DataFrame:
    """Rows per (invoice id text, batch), the first step of per-id reports."""
    return (
        raw.filter(_keyed())
        .groupBy(F.col(ID_TEXT).alias("invoice_id"), "batch_no")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def corrections_across_batches(raw: DataFrame) -> DataFrame:
    """Invoice ids seen in more than one batch, with their batch span and rows."""
    return (
        invoice_batch_counts(raw)
        .groupBy("invoice_id")
        .agg(F.count(F.lit(1)).alias("batches"),
             F.min("batch_no").alias("first_batch"),
             F.max("batch_no").alias("last_batch"),
             F.sum("n").cast("bigint").alias("raw_rows"))
        .filter(F.col("batches") > 1)
    )


def top_repeated_invoices(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k invoice ids with the most raw rows, ties by id; a top-k report.

    Per-id totals come from a partial aggregation; the global order is a
    take-ordered top-k (each task keeps its k best, then k of those).
    """
    per_id = (
        invoice_batch_counts(raw)
        .groupBy("invoice_id")
        .agg(F.sum("n").cast("bigint").alias("raw_rows"), F.count(F.lit(1)).alias("batches"))
    )
    top = per_id.orderBy(F.col("raw_rows").desc(), F.col("invoice_id").asc()).limit(k)
    w = Window.orderBy(F.col("raw_rows").desc(), F.col("invoice_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))


def exact_repeat_rows(raw: DataFrame) -> DataFrame:
    """Per batch: groups of rows equal in all 17 texts, and the rows beyond the first."""
    groups = (
        raw.groupBy("batch_no", *RAW_TEXT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )
    return groups.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("repeat_groups"),
        F.sum(F.col("n") - 1).cast("bigint").alias("surplus_rows"),
    )


def late_rows_per_batch(raw: DataFrame, late_days: int = 7) -> DataFrame:
    """Per batch: dated rows, rows dated more than ``late_days`` before landing, largest lag."""
    d = parse_date(F.col("date_text")).value
    lag = F.datediff(F.to_date(F.col("landed_at")), d)
    return raw.groupBy("batch_no").agg(
        F.count(d).alias("dated_rows"),
        F.count_if(lag > late_days).alias("late_rows"),
        F.max(lag).cast(T.IntegerType()).alias("max_lag_days"),
    )


# SQL for DuckDB stating the same result of the raw-feed profiles.
PAYMENT_TEXT_VALUES_SQL = """
SELECT payment_text, trim(payment_text, ' ') AS payment,
       trim(payment_text, ' ') IN ('Cash', 'Credit card', 'Ewallet') AS allowed, count(*) AS rows
FROM invoice_raw GROUP BY payment_text
"""

BRANCH_CODE_VALUES_SQL = """
SELECT branch_text, upper(trim(branch_text, ' ')) AS code, count(*) AS rows
FROM invoice_raw GROUP BY branch_text
"""

NEAR_DUPLICATE_KEYS_SQL = """
WITH t AS (SELECT invoice_id_text, count(*) AS n FROM invoice_raw WHERE invoice_id_text <> ''
           GROUP BY invoice_id_text)
SELECT trim(invoice_id_text, ' ') AS trimmed_id, count(*) AS variants, sum(n) AS raw_rows
FROM t GROUP BY 1 HAVING count(*) > 1
"""

CORRECTIONS_ACROSS_BATCHES_SQL = """
SELECT invoice_id_text AS invoice_id, count(DISTINCT batch_no) AS batches, min(batch_no) AS first_batch,
       max(batch_no) AS last_batch, count(*) AS raw_rows
FROM invoice_raw WHERE invoice_id_text <> ''
GROUP BY invoice_id_text HAVING count(DISTINCT batch_no) > 1
"""

TOP_REPEATED_INVOICES_SQL = """
SELECT invoice_id_text AS invoice_id, count(*) AS raw_rows, count(DISTINCT batch_no) AS batches,
       CAST(row_number() OVER (ORDER BY count(*) DESC, invoice_id_text) AS INTEGER) AS rank
FROM invoice_raw WHERE invoice_id_text <> ''
GROUP BY invoice_id_text ORDER BY raw_rows DESC, invoice_id LIMIT 20
"""

EXACT_REPEAT_ROWS_SQL = """
WITH g AS (SELECT batch_no, count(*) AS n FROM invoice_raw
           GROUP BY batch_no, invoice_id_text, branch_text, city_text, customer_type_text, gender_text,
                    product_line_text, unit_price_text, quantity_text, tax_text, total_text, date_text,
                    time_text, payment_text, cogs_text, gross_margin_text, gross_income_text, rating_text
           HAVING count(*) > 1)
SELECT batch_no, count(*) AS repeat_groups, sum(n - 1) AS surplus_rows FROM g GROUP BY batch_no
"""


def _raw_column_profile_sql() -> str:
    from tallyspark.operators.typed import _BAD_SQL, TYPED_ROWS_WITH_FLAG_SQL
    from tallyspark.schema import FIELDS
    parts = []
    for f in FIELDS:
        bad = _BAD_SQL.get(f.raw, "false").replace(f.raw, f"r.{f.raw}")
        parts.append(
            f"SELECT '{f.raw}' AS column_name, count(*) FILTER (WHERE r.{f.raw} = '') AS blank_rows, "
            f"count(*) FILTER (WHERE t.{f.name} IS NULL) AS null_after_parse, "
            f"count(*) FILTER (WHERE {bad}) AS unconvertible_rows "
            f"FROM invoice_raw r JOIN ({TYPED_ROWS_WITH_FLAG_SQL}) t ON r.raw_id = t.raw_id")
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = _raw_column_profile_sql()
