"""Raw batches applied to the fact as they land, one micro-batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.plans.load import replay_batches
from tallyspark.sources.store import Warehouse

#: Buckets of the fact, which every micro-batch merges into.
FACT_BUCKETS = 64


def stream_upsert(spark: SparkSession, raw_source: str, raw_schema: T.StructType, start_fact: DataFrame,
                  warehouse_root: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> DataFrame:
    """Stage, gate and merge each arriving raw batch into the fact; return the published fact.

    Every micro-batch runs the batch replay on the rows that arrived; the
    replay skips batches up to the last published one, so a micro-batch
    replayed after a restart applies nothing twice, and each batch's fact,
    staging and audit rows are published atomically by its commit. All files of
    a batch must arrive in one micro-batch: rows for a published batch stop the
    stream with an error.
    """
    wh = Warehouse(spark, warehouse_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        replay_batches(spark, batch, start_fact, warehouse_root, epoch=epoch, buckets=FACT_BUCKETS)

    stream = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (stream.parquet(raw_source).writeStream
              .option("checkpointLocation", wh.path("_stream_checkpoints", "upsert"))
              .foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()
    fact = wh.current("fact")
    return start_fact if fact is None else fact
