"""Data-quality checks: conversion, length, constraints and duplicate keys.

Checks return the violating rows or counts; ``GateError`` is raised by the
jobs when a gate fails, before anything is published.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.typed import parsed_fields
from tallyspark.schema import ALLOWED_PAYMENTS, KEY, LENGTH_LIMITS


class GateError(RuntimeError):
    """A batch failed a data-quality gate; nothing of it is published."""

    def __init__(self, check: str, message: str):
        super().__init__(f"{check}: {message}")
        self.check = check


def trimmed_length(c: Column) -> Column:
    """Characters without trailing spaces (U+0020)."""
    return F.length(F.rtrim(c))


def over_limit(limits: dict[str, int] = LENGTH_LIMITS) -> Column:
    """True when a text column is too long even without trailing spaces."""
    return F.coalesce(
        reduce(or_, [trimmed_length(F.col(c)) > n for c, n in limits.items()]),
        F.lit(False),
    )


def cut_to_limits(df: DataFrame, limits: dict[str, int] = LENGTH_LIMITS) -> DataFrame:
    """Cut values that are too long only by trailing spaces to their limit."""
    return df.withColumns({
        c: F.when(F.length(F.col(c)) > n, F.substring(F.col(c), 1, n)).otherwise(F.col(c))
        for c, n in limits.items()
    })


def length_violations_of(rows: DataFrame, keys: list[str],
                         limits: dict[str, int] = LENGTH_LIMITS) -> DataFrame:
    """One row per (keys, column) whose value is over its limit."""
    names = list(limits)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), trimmed_length(F.col(c)).alias("value_length"),
                 F.lit(limits[c]).alias("limit"))
        for c in names
    ])
    return (
        rows.filter(over_limit(limits))
        .select(*keys, F.inline(pairs))
        .filter(F.col("value_length") > F.col("limit"))
        .select(*keys, "column_name", F.col("value_length").cast(T.IntegerType()))
    )


def conversion_violations(raw: DataFrame) -> DataFrame:
    """Well-shaped text that cannot be converted, per keyed raw row and column.

    Superseded duplicates are included: in the warehouse such a value aborts
    the whole batch whichever row wins.
    """
    checks = [(f.raw, p.unconvertible) for f, p in parsed_fields()
              if f.kind in ("decimal", "int", "date", "time")]
    any_bad = reduce(or_, [flag for _, flag in checks])
    pairs = F.array(*[
        F.struct(F.lit(raw_col).alias("column_name"), F.col(raw_col).alias("text"),
                 flag.alias("bad"))
        for raw_col, flag in checks
    ])
    return (
        raw.filter((F.col("invoice_id_text") != F.lit("")) & any_bad)
        .select("raw_id", "batch_no", F.inline(pairs))
        .filter(F.col("bad"))
        .drop("bad")
    )


CONSTRAINT_NAMES = (
    "invoice_id_not_null", "invoice_id_unique", "unit_price_not_null",
    "unit_price_non_negative", "quantity_not_null", "quantity_positive",
    "total_not_null", "total_non_negative", "date_not_null", "payment_allowed",
)


def constraint_violations(staged: DataFrame) -> DataFrame:
    """Violations of the staging table's key, NOT NULL and CHECK constraints.

    Always one row per constraint. A NULL never violates a CHECK. Key
    uniqueness counts every occurrence of a repeated non-NULL key; it is
    computed from per-key counts, so the pass is one partial aggregation.
    """
    per_key = staged.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("unit_price").isNull()).alias("unit_price_not_null"),
        F.count_if(F.col("unit_price") < 0).alias("unit_price_non_negative"),
        F.count_if(F.col("quantity").isNull()).alias("quantity_not_null"),
        F.count_if(F.col("quantity") <= 0).alias("quantity_positive"),
        F.count_if(F.col("total").isNull()).alias("total_not_null"),
        F.count_if(F.col("total") < 0).alias("total_non_negative"),
        F.count_if(F.col("date").isNull()).alias("date_not_null"),
        F.count_if(F.col("payment").isNotNull()
                   & ~F.col("payment").isin(*ALLOWED_PAYMENTS)).alias("payment_allowed"),
    )
    sums = per_key.agg(
        F.coalesce(F.sum(F.when(F.col(KEY).isNull(), F.col("n"))), F.lit(0)).alias("invoice_id_not_null"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNotNull() & (F.col("n") > 1), F.col("n"))),
                   F.lit(0)).alias("invoice_id_unique"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CONSTRAINT_NAMES[2:]],
    )
    stacked = F.array(*[
        F.struct(F.lit(c).alias("constraint_name"), F.col(c).cast("bigint").alias("violations"))
        for c in CONSTRAINT_NAMES
    ])
    return sums.select(F.inline(stacked))


def duplicate_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keys stored more than once, with their row count; NULL is one group."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


# SQL for DuckDB stating the same result of the quality checks.
DUPLICATE_FACT_KEYS_SQL = """
SELECT invoice_id, count(*) AS cnt FROM fact_snapshot GROUP BY invoice_id HAVING count(*) > 1
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'invoice_id_not_null' AS constraint_name, count(*) FILTER (WHERE invoice_id IS NULL) AS violations
FROM staged_batch
UNION ALL
SELECT 'invoice_id_unique', coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM staged_batch WHERE invoice_id IS NOT NULL
      GROUP BY invoice_id HAVING count(*) > 1)
UNION ALL SELECT 'unit_price_not_null', count(*) FILTER (WHERE unit_price IS NULL) FROM staged_batch
UNION ALL SELECT 'unit_price_non_negative', count(*) FILTER (WHERE unit_price < 0) FROM staged_batch
UNION ALL SELECT 'quantity_not_null', count(*) FILTER (WHERE quantity IS NULL) FROM staged_batch
UNION ALL SELECT 'quantity_positive', count(*) FILTER (WHERE quantity <= 0) FROM staged_batch
UNION ALL SELECT 'total_not_null', count(*) FILTER (WHERE total IS NULL) FROM staged_batch
UNION ALL SELECT 'total_non_negative', count(*) FILTER (WHERE total < 0) FROM staged_batch
UNION ALL SELECT 'date_not_null', count(*) FILTER (WHERE date IS NULL) FROM staged_batch
UNION ALL SELECT 'payment_allowed',
       count(*) FILTER (WHERE payment IS NOT NULL AND payment NOT IN ('Cash', 'Credit card', 'Ewallet'))
FROM staged_batch
"""
