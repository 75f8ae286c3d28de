"""Latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Whole row with the largest ``order_col`` in each key group.

    row_number() = 1 is planned as a partial group limit before the shuffle
    and a final one after it, so a hot key sends at most one row per input
    partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_row_per_invoice(raw: DataFrame) -> DataFrame:
    """Per batch and non-empty invoice id text: winning raw_id and rows seen.

    A plain hash aggregate: partial counts and maxima are combined before
    the shuffle, so a hot invoice id costs one row per map task.
    """
    return (
        raw.filter(F.col("invoice_id_text") != F.lit(""))
        .groupBy("batch_no", F.col("invoice_id_text").alias("invoice_id"))
        .agg(F.max("raw_id").alias("raw_id"), F.count(F.lit(1)).alias("rows_seen"))
    )


# SQL for DuckDB stating the same result of the latest row per batch and invoice id.
LATEST_ROW_PER_INVOICE_SQL = """
SELECT batch_no, invoice_id_text AS invoice_id, max(raw_id) AS raw_id, count(*) AS rows_seen
FROM invoice_raw WHERE invoice_id_text <> '' GROUP BY batch_no, invoice_id_text
"""
