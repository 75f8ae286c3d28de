"""The fact stored in buckets by invoice id: merges and lookups leave other rows where they are."""

import contextlib
import datetime as dt
import io
import re

import duckdb
from pyspark.sql import functions as F

from tallyspark.operators.merge import UPSERT_STAGED_INTO_FACT_SQL, upsert_partial
from tallyspark.plans.load import stored_buckets, upsert_batch
from tallyspark.schema import FACT_COLUMNS
from tallyspark.sources.store import Warehouse

from tests.conftest import data_dir

T = dt.datetime(2024, 7, 1)


def plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_merge_moves_only_staged_rows(spark, scratch_dir):
    d = data_dir("sf0.001")
    fact, staged = spark.read.parquet(f"{d}/fact_snapshot.parquet"), spark.read.parquet(f"{d}/staged_batch.parquet")
    merged = upsert_batch(spark, staged, fact, scratch_dir, run_time=T, buckets=16)
    plain = upsert_batch(spark, staged, fact, f"{scratch_dir}/plain", run_time=T)
    assert sorted(map(tuple, merged.select(*FACT_COLUMNS).collect())) == sorted(map(tuple, plain.select(*FACT_COLUMNS).collect()))

    con = duckdb.connect()
    for name in ("fact_snapshot", "staged_batch"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{d}/{name}.parquet')")
    want = [(*row[:-1], row[-1] or T) for row in con.execute(UPSERT_STAGED_INTO_FACT_SQL).fetchall()]
    assert sorted(map(tuple, plain.select(*FACT_COLUMNS).collect())) == sorted(want)

    wh = Warehouse(spark, scratch_dir)
    assert wh.commit_of("fact")["tables"]["fact_buckets"] == "16"
    again = plan(upsert_partial(wh.current("fact"), staged, run_time=F.lit(T)))
    assert len(re.findall(r"^\(\d+\) Exchange", again, re.M)) == 1

    buckets = {r.invoice_id: r.bucket for r in stored_buckets(wh).collect()}
    assert set(buckets.values()) == set(range(16))
    one = min(buckets)
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # the plan then names the buckets read
    found = stored_buckets(wh).filter(F.col("invoice_id") == one)
    assert "SelectedBucketsCount: 1 out of 16" in plan(found)
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert [r.bucket for r in found.collect()] == [buckets[one]]

    upsert_batch(spark, staged.limit(3), fact, scratch_dir, run_time=T)
    for table in spark.catalog.listTables(pattern="version_*"):  # a new session knows no tables; their files stay
        spark.sql(f"DROP TABLE {table.name}")
    assert {r.invoice_id: r.bucket for r in stored_buckets(wh).collect()} == buckets
