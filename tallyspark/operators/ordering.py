"""Running totals in a global order without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], parts: int | None = None) -> DataFrame:
    """Add ``<col>_before``: the sum of ``col`` over all rows earlier in ``order_col`` order.

    Two levels: rows are range-partitioned by ``order_col`` and summed
    within each range; the per-range totals (one row per range) get their
    own running sums, which are broadcast back as offsets. No task holds
    more than one range. ``order_col`` must be unique.

    The ranges are drawn from a sample, so they are stored before use: both
    sums must see the same ones.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, order_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    inner = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(c).over(inner), F.lit(0)).alias(f"_local_{c}") for c in value_cols])
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    outer = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_tot_{c}").over(outer), F.lit(0)).alias(f"_off_{c}") for c in value_cols])
    out = local.join(F.broadcast(offsets), "_range")
    return out.select(
        *df.columns,
        *[(F.col(f"_local_{c}") + F.col(f"_off_{c}")).alias(f"{c}_before") for c in value_cols])
