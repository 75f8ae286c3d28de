"""Cheap sketches for sizing: distinct ids per batch and hot invoice ids."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The task-side summariser ships with its code, so executors need only
# pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ID_TEXT = "invoice_id_text"


def approx_distinct_invoices_per_batch(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty invoice ids per batch.

    With a relative standard deviation of 1% every estimate stays well
    inside 5% of the exact count; batches without keyed rows estimate 0.
    """
    return raw.groupBy("batch_no").agg(
        F.approx_count_distinct(F.when(F.col(ID_TEXT) != F.lit(""), F.col(ID_TEXT)), rsd)
        .alias("approx_invoices")
    )


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries step: keep k counters, lowered by the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    top = counts.nlargest(k + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:k] - cut
    return kept[kept > 0]


def _summarise(k: int):
    """Per task: a Misra-Gries summary of the ids, plus the task's row count.

    The summary under-counts an id by at most rows / (k + 1); the task's
    row count is sent under a NULL id.
    """

    def run(batches):
        counts = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            ids = pdf["invoice_id_text"]
            vc = ids[ids != ""].value_counts()
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > 4 * k:
                counts = _prune(counts, k)
        counts = _prune(counts, k)
        out = pd.DataFrame({"invoice_id": counts.index.astype(object), "n": counts.values})
        total = pd.DataFrame({"invoice_id": [None], "n": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def approx_hot_invoices(raw: DataFrame, share: float = 0.01, tolerance: float = 0.001) -> DataFrame:
    """Invoice ids holding more than ``share`` of all raw rows, with estimated counts.

    Mergeable Misra-Gries summaries: each task keeps k = ceil(1 / tolerance)
    counters, the summaries are added per id (at most k rows per task cross
    the shuffle) and lowered once more by the (k+1)-th largest sum. Every
    estimate is below the true count by less than ``tolerance`` of all
    rows, so reporting estimates above (share - tolerance) of the rows
    finds every id above ``share`` and none below share - tolerance.
    """
    k = math.ceil(1.0 / tolerance)
    spark = raw.sparkSession
    summaries = raw.select(ID_TEXT).mapInPandas(_summarise(k), "invoice_id string, n long")
    merged = summaries.groupBy("invoice_id").agg(F.sum("n").alias("n"))
    # One bounded action: the total row count (NULL id, sorted first) and
    # the k + 1 largest merged counters. Only ids among the k largest can
    # stay above the final cut, so they are the whole answer.
    head = merged.orderBy(F.col("invoice_id").isNull().desc(), F.col("n").desc()).limit(k + 2).collect()
    total = sum(r["n"] for r in head if r["invoice_id"] is None)
    ids = [(r["invoice_id"], r["n"]) for r in head if r["invoice_id"] is not None]
    cut = ids[k][1] if len(ids) > k else 0
    threshold = (share - tolerance) * total
    hot = [(i, n - cut) for i, n in ids[:k] if n - cut > threshold]
    return spark.createDataFrame(hot, "invoice_id string, approx_rows long")
