"""Partial-column upsert of a staged batch into the warehouse fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.schema import (
    FACT_COLUMNS,
    KEPT_COLUMNS,
    KEY,
    LOADED_AT,
    NON_KEY_COLUMNS,
    UPDATED_COLUMNS,
)


def run_time_literal(ts: dt.datetime | str) -> Column:
    """A naive UTC run time as a timestamp_ntz literal, whatever the session zone."""
    text = ts.isoformat(sep=" ") if isinstance(ts, dt.datetime) else ts
    return F.lit(text).cast(T.TimestampNTZType())


def upsert_partial(target: DataFrame, source: DataFrame,
                   run_time: Column | None = None,
                   update_columns: tuple[str, ...] = UPDATED_COLUMNS,
                   key: str = KEY) -> DataFrame:
    """Merge ``source`` (unique keys) into ``target`` by ``key``.

    * key only in the target: the row is unchanged;
    * key only in the source: the source row, loaded at the run time;
    * key in both: ``update_columns`` come from the source even when NULL,
      all other columns stay as the target has them, even when NULL, and
      loaded_at becomes the run time.

    The run time is ``run_time`` or, when it is None, the source's own
    ``loaded_at`` column (used when one source row stands for several
    batches). Keys compare as exact text. One sort-merge full outer join:
    the fact is shuffled once and written once.
    """
    src_cols = [F.col(c) for c in source.columns if c in NON_KEY_COLUMNS]
    if run_time is None:
        src_loaded = F.col(LOADED_AT)
    else:
        src_loaded = run_time
    s = source.select(F.col(key).alias("_sk"), F.struct(*src_cols, src_loaded.alias(LOADED_AT)).alias("_s"))
    t = target.select(F.col(key).alias("_tk"), F.struct(*[F.col(c) for c in NON_KEY_COLUMNS],
                                                         F.col(LOADED_AT)).alias("_t"))
    j = t.join(s, F.col("_tk") == F.col("_sk"), "full_outer")
    in_s = F.col("_sk").isNotNull()
    in_t = F.col("_tk").isNotNull()
    out = [F.coalesce(F.col("_sk"), F.col("_tk")).alias(key)]
    for c in NON_KEY_COLUMNS:
        if c in update_columns:
            out.append(F.when(in_s, F.col(f"_s.{c}")).otherwise(F.col(f"_t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"_t.{c}")).otherwise(F.col(f"_s.{c}")).alias(c))
    out.append(F.when(in_s, F.col(f"_s.{LOADED_AT}")).otherwise(F.col(f"_t.{LOADED_AT}")).alias(LOADED_AT))
    return j.select(*out).select(*FACT_COLUMNS)


def _changed(a: Column, b: Column) -> Column:
    """NULL against a value differs, NULL against NULL does not."""
    return ~a.eqNullSafe(b)


def _changed_names(columns: tuple[str, ...]) -> Column:
    names = sorted(columns)
    arr = F.array(*[F.when(_changed(F.col(f"s.{c}"), F.col(f"t.{c}")), F.lit(c)) for c in names])
    return F.filter(arr, lambda x: x.isNotNull())


def merge_preview_changes(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """For staged keys already in the fact: updatable columns that would change."""
    j = staged.alias("s").join(fact.alias("t"), F.col(f"s.{KEY}") == F.col(f"t.{KEY}"), "inner")
    return (
        j.select(F.col(f"s.{KEY}").alias(KEY), _changed_names(UPDATED_COLUMNS).alias("changed_columns"))
        .withColumn("n_changed", F.size("changed_columns").cast(T.IntegerType()))
    )


def ignored_kept_column_changes(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """For staged keys already in the fact: incoming kept-column values the merge discards."""
    j = staged.alias("s").join(fact.alias("t"), F.col(f"s.{KEY}") == F.col(f"t.{KEY}"), "inner")
    return (
        j.select(F.col(f"s.{KEY}").alias(KEY), _changed_names(KEPT_COLUMNS).alias("kept_changes"))
        .withColumn("n_kept_changes", F.size("kept_changes").cast(T.IntegerType()))
        .filter(F.col("n_kept_changes") > 0)
    )


def column_change_counts(before: DataFrame, after: DataFrame,
                         columns: tuple[str, ...] = NON_KEY_COLUMNS + (LOADED_AT,)) -> DataFrame:
    """Per column, keys of ``before`` whose value differs in ``after``."""
    j = before.alias("b").join(after.alias("a"), F.col(f"b.{KEY}") == F.col(f"a.{KEY}"), "left")
    counts = j.agg(*[
        F.count_if(_changed(F.col(f"b.{c}"), F.col(f"a.{c}"))).alias(c) for c in columns
    ])
    stacked = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changed_keys")) for c in columns
    ])
    return counts.select(F.inline(stacked))


def _changed_list_sql(columns: tuple[str, ...]) -> str:
    items = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in sorted(columns))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


# SQL for DuckDB stating the same result of the merge previews.
MERGE_PREVIEW_CHANGES_SQL = f"""
SELECT s.invoice_id, {_changed_list_sql(UPDATED_COLUMNS)} AS changed_columns,
       CAST(len({_changed_list_sql(UPDATED_COLUMNS)}) AS INTEGER) AS n_changed
FROM staged_batch s JOIN fact_snapshot t ON s.invoice_id = t.invoice_id
"""

IGNORED_KEPT_COLUMN_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT s.invoice_id, {_changed_list_sql(KEPT_COLUMNS)} AS kept_changes,
         CAST(len({_changed_list_sql(KEPT_COLUMNS)}) AS INTEGER) AS n_kept_changes
  FROM staged_batch s JOIN fact_snapshot t ON s.invoice_id = t.invoice_id)
WHERE n_kept_changes > 0
"""

UPSERT_STAGED_INTO_FACT_SQL = f"""
SELECT coalesce(s.invoice_id, t.invoice_id) AS invoice_id,
       {", ".join(
           f"CASE WHEN s.invoice_id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" if c in UPDATED_COLUMNS
           else f"CASE WHEN t.invoice_id IS NOT NULL THEN t.{c} ELSE s.{c} END AS {c}"
           for c in NON_KEY_COLUMNS)},
       CASE WHEN s.invoice_id IS NOT NULL THEN NULL ELSE t.loaded_at END AS loaded_at
FROM fact_snapshot t FULL OUTER JOIN staged_batch s ON t.invoice_id = s.invoice_id
"""
