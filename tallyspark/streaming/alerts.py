"""Failure alerts: audit-log FAIL rows per hour of log time, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.store import Warehouse


def failed_runs(log: DataFrame, width: str = "1 hour") -> DataFrame:
    """FAIL rows and their steps per event-time window and run id, of a batch or a stream.

    One small row per failed run, so a window with very many of them is
    spread over the tasks that keep the state.
    """
    return log.filter(F.col("status") == "FAIL").groupBy(F.window("log_time", width).alias("w"), "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set("step_name").alias("steps"))


def failure_windows(runs: DataFrame) -> DataFrame:
    """``failed_runs`` summed up per window: failures, distinct runs, sorted steps."""
    by_step = runs.select("w", "run_id", "rows", F.explode("steps").alias("step")).groupBy("w", "step").agg(F.lit(1))
    steps = by_step.groupBy("w").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    return runs.groupBy("w").agg(F.sum("rows").alias("failures"), F.count(F.lit(1)).alias("failed_runs")).join(steps, "w").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures", "failed_runs", "steps")


def run_failure_alerts(spark: SparkSession, log_source: str, schema: T.StructType, warehouse_root: str,
                       available_now: bool = True) -> DataFrame:
    """Stream the audit log in ``log_source`` into per-hour failure counts.

    No watermark: every row counts however late it arrives, so the output
    mode is complete and the state holds one entry per failed run. Each micro-batch's complete result is written as a new version and
    published with its epoch; window state lives in the query's
    checkpoint, so a restart neither loses nor double-counts rows. Returns
    the newest published result.
    """
    wh = Warehouse(spark, warehouse_root)

    def publish(batch: DataFrame, epoch: int) -> None:
        path = wh.write_version("failure_alerts", failure_windows(batch), epoch)
        wh.publish("failure_alerts", {"failure_alerts": path}, wh.next_commit_no(), last_batch=epoch)

    stream = spark.readStream.schema(schema).parquet(log_source)
    writer = (failed_runs(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", wh.path("_stream_checkpoints", "failure_alerts"))
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()
    result = wh.current("failure_alerts")
    if result is None:
        return spark.createDataFrame([], failure_windows(failed_runs(spark.createDataFrame([], schema))).schema)
    return result
