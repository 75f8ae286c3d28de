"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_folder(df: DataFrame) -> str:
    """The checkpoint folder of the session; raises where none is set."""
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table written once to the shared folder and read back.

    Cuts the lineage like ``checkpoint()``, but computes ``df`` only once, so
    a lost executor costs a reread and not the work before it.
    """
    path = f"{shared_folder(df)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` written with a distinct number for every row, and the name of that column.

    It tells rows apart whose own id is missing or repeated.
    """
    key = "_key"
    while key in df.columns:
        key += "_"
    return written(df.withColumn(key, F.monotonically_increasing_id())), key
