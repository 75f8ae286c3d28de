"""Versioned warehouse tables with an append-only commit log.

Layout under a warehouse root folder::

    <table>/v<commit>-<tag>/   one immutable version of a table (Parquet)
    _commits/                  one row per published commit (append-only)
    audit_log/entry=<tag>/     audit rows of one commit (append-only)

A job writes new table versions and its audit rows first and publishes them
by appending one commit row that names all of them. Readers take, per table,
the version named by the newest commit, and all audit rows that a commit
names; what no commit names (a failed or interrupted run) is never read, so a
rerun repeats nothing. Versions are never overwritten or removed. This assumes
one writer per warehouse at a time.

A table may be stored in buckets by one column. The commit then names the
column and the number of buckets beside the version, so that readers join and
look up by that column without moving or scanning the other rows.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.schema import audit_schema

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_no", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("tables", T.MapType(T.StringType(), T.StringType()), False),
    T.StructField("last_batch", T.LongType(), True),
    T.StructField("fact_rows", T.LongType(), True),
    T.StructField("fact_revenue", T.DecimalType(38, 4), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``; raises where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root


def fresh_warehouse_root(spark: SparkSession, name: str) -> str:
    """A new warehouse folder for one run of ``name`` under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "warehouse", f"{name}-{uuid.uuid4().hex[:12]}")


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class Warehouse:
    """Tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    # --- commits ---------------------------------------------------------

    def commits(self) -> DataFrame | None:
        return _read_or_none(self.spark, self.path("_commits"), COMMIT_SCHEMA)

    def last_commit(self, kind: str | None = None) -> dict | None:
        """Newest commit (of ``kind``), or None; the log has one row per commit."""
        c = self.commits()
        if c is None:
            return None
        if kind is not None:
            c = c.filter(F.col("kind") == kind)
        rows = c.orderBy(F.col("commit_no").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def next_commit_no(self) -> int:
        c = self.commits()
        if c is None:
            return 1
        top = c.agg(F.max("commit_no")).collect()[0][0]
        return 1 if top is None else top + 1

    def publish(self, kind: str, tables: dict[str, str], commit_no: int,
                last_batch: int | None = None, fact_rows: int | None = None,
                fact_revenue=None, audit: DataFrame | None = None) -> None:
        """Write the ``audit`` rows, then append the commit row that makes them and ``tables`` current."""
        if audit is not None:
            tables = {**tables, "audit_entry": self._write_audit(audit, commit_no)}
        row = (commit_no, kind, tables, last_batch, fact_rows, fact_revenue, utc_now())
        (self.spark.createDataFrame([row], COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.path("_commits")))

    # --- table versions ----------------------------------------------------

    def new_version_path(self, table: str, commit_no: int) -> str:
        return self.path(table, f"v{commit_no:08d}-{uuid.uuid4().hex[:8]}")

    def write_version(self, table: str, df: DataFrame, commit_no: int,
                      partition_by: list[str] | None = None) -> str:
        path = self.new_version_path(table, commit_no)
        w = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def read_partitioned(self, path: str, column: str, schema: T.StructType) -> DataFrame:
        """A version of ``schema`` written with partitionBy(column); ``column`` comes back last, as bigint.

        The schema is given because a version without rows has no file to take it from.
        """
        fields = [field for field in schema if field.name != column]
        return self.spark.read.schema(T.StructType([*fields, T.StructField(column, T.LongType())])).parquet(path)

    def commit_of(self, table: str) -> dict | None:
        """The newest commit that names a version of ``table``."""
        c = self.commits()
        rows = [] if c is None else (c.filter(F.col("tables").getItem(table).isNotNull())
                                     .orderBy(F.col("commit_no").desc()).limit(1).collect())
        return rows[0].asDict() if rows else None

    def current(self, table: str) -> DataFrame | None:
        """The version of ``table`` named by the newest commit that has it.

        A commit may name a batch with the version (``<table>_batch``): the
        table is then that batch's rows of a table sorted by batch_no.
        """
        commit = self.commit_of(table)
        if commit is None:
            return None
        tables = commit["tables"]
        if f"{table}_buckets" in tables:
            return self.read_bucketed(tables[table], tables[f"{table}_bucket_column"], int(tables[f"{table}_buckets"]))
        df = self.read(tables[table])
        batch = tables.get(f"{table}_batch")
        if batch is not None:
            df = df.filter(F.col("batch_no") == F.lit(int(batch))).drop("batch_no")
        return df

    # --- buckets -------------------------------------------------------------

    def write_bucketed(self, table: str, df: DataFrame, commit_no: int, column: str, buckets: int) -> dict[str, str]:
        """Write a version in ``buckets`` by ``column``; return its entries for the commit.

        A row's bucket follows from its value and the number of buckets alone.
        Rows that are already dealt out that way, as after a join with a
        bucketed table, are written where they are.
        """
        path = self.new_version_path(table, commit_no)
        (df.write.mode("errorifexists").format("parquet").bucketBy(buckets, column).sortBy(column)
         .options(path=path, compression="zstd").saveAsTable(_catalog_name(path)))
        return {table: path, f"{table}_bucket_column": column, f"{table}_buckets": str(buckets)}

    def read_bucketed(self, path: str, column: str, buckets: int) -> DataFrame:
        """A bucketed version as a table whose buckets Spark knows; the session's catalog gets an entry for it."""
        name = _catalog_name(path)
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.read(path).schema)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{column}`) "
                           f"SORTED BY (`{column}`) INTO {buckets} BUCKETS LOCATION '{path}'")
        return self.spark.table(name)

    # --- audit log -----------------------------------------------------------

    def ensure_audit_log(self) -> None:
        """Create the audit log table if absent, keeping existing rows."""
        if _read_or_none(self.spark, self.path("audit_log"), audit_schema()) is None:
            self.spark.createDataFrame([], audit_schema()).write.mode("append").parquet(self.path("audit_log", "entry=none"))

    def _write_audit(self, rows: DataFrame, commit_no: int) -> str:
        entry = f"c{commit_no:08d}-{uuid.uuid4().hex[:8]}"
        rows.select(*audit_schema().fieldNames()).write.mode("errorifexists").parquet(self.path("audit_log", f"entry={entry}"))
        return entry

    def audit_log(self) -> DataFrame:
        """Audit rows of all published commits."""
        schema = T.StructType([*audit_schema(), T.StructField("entry", T.StringType())])
        rows = _read_or_none(self.spark, self.path("audit_log"), schema)
        commits = self.commits()
        if rows is None or commits is None:
            return self.spark.createDataFrame([], audit_schema())
        named = commits.select(F.col("tables").getItem("audit_entry").alias("entry"))
        return rows.join(named, "entry", "left_semi").drop("entry")

    @contextmanager
    def logged_run(self, step: str) -> Iterator[None]:
        """Leave exactly one FAIL row for ``step``, naming the error, if the enclosed run raises.

        Nothing else of the run since its last commit becomes visible.
        """
        self.ensure_audit_log()
        try:
            yield
        except Exception as error:
            cause = str(error).strip().split("\n")[0] or type(error).__name__
            row = (None, 1, f"RUN_{random.getrandbits(32):08x}", step, "FAIL", None, None, cause, utc_now())
            self.publish("failure", {}, self.next_commit_no(), audit=self.spark.createDataFrame([row], audit_schema()))
            raise


def _catalog_name(path: str) -> str:
    return f"version_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
