"""The warehouse fact in a relational database, written in batches, read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.schema import FIELDS, LOADED_AT, fact_schema


def fact_column_types() -> str:
    """Database column types of the fact, for the table created when absent."""
    parts = []
    for f in FIELDS:
        if f.limit is not None:
            parts.append(f"{f.name} VARCHAR({f.limit})")
        elif f.kind == "time":
            parts.append(f"{f.name} VARCHAR(8)")
    return ", ".join(parts)


def fact_spark_schema_ddl() -> str:
    """Spark types the fact is read back as, so decimals keep their scale."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fact_schema().fields)


def write_fact(fact: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10_000) -> None:
    """Replace the rows of ``table`` (created if absent) with ``fact``, in insert batches.

    Each task inserts its partition in batches of ``batch_size`` rows; the
    table is truncated rather than dropped, so an existing definition stays.
    """
    (fact.write.mode("overwrite")
     .option("truncate", "true")
     .option("batchsize", batch_size)
     .option("createTableColumnTypes", fact_column_types())
     .jdbc(url, table, properties=properties))


def read_fact(spark: SparkSession, url: str, table: str, properties: dict, column: str,
              lower: int, upper: int, partitions: int) -> DataFrame:
    """Read ``table`` back with ``partitions`` parallel range queries on a numeric column."""
    props = dict(properties, customSchema=fact_spark_schema_ddl(), preferTimestampNTZ="true")
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def fact_roundtrip(spark: SparkSession, fact: DataFrame, url: str, table: str, properties: dict,
                   partitions: int = 8, split_column: str = "quantity") -> DataFrame:
    """Write the fact and read it back split by ranges of ``split_column``."""
    lo, hi = fact.agg(F.min(split_column), F.max(split_column)).collect()[0]
    write_fact(fact, url, table, properties)
    back = read_fact(spark, url, table, properties, split_column, int(lo or 0), int(hi or 0) + 1, partitions)
    return back.select(*[f.name for f in fact_schema().fields if f.name != LOADED_AT], LOADED_AT)
