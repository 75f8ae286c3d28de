"""Approximate answers against exact counts."""

import math

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.approx import approx_distinct_invoices_per_batch, approx_hot_invoices
from tallyspark.operators.metrics import approx_total_quantiles

from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark):
    return spark.read.parquet(f"{data_dir(request.param)}/invoice_raw.parquet")


def test_distinct_invoices_within_five_percent(raw):
    exact = {r.batch_no: r.n for r in raw.groupBy("batch_no").agg(
        F.count_distinct(F.when(F.col("invoice_id_text") != "", F.col("invoice_id_text"))).alias("n")).collect()}
    got = {r.batch_no: r.approx_invoices for r in approx_distinct_invoices_per_batch(raw).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n


def test_hot_invoices_bounds(raw):
    n_all = raw.count()
    exact = {r.invoice_id_text: r["count"] for r in
             raw.filter(F.col("invoice_id_text") != "").groupBy("invoice_id_text").count().collect()}
    got = {r.invoice_id: r.approx_rows for r in approx_hot_invoices(raw).collect()}
    for k, c in exact.items():
        if c > 0.01 * n_all:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.009 * n_all
        assert abs(est - exact[k]) <= 0.001 * n_all


def test_hot_invoices_on_skewed_made_up_ids(spark):
    # made-up ids: one id holds a third of the rows, a few hold ~2%, the rest are unique
    rows = [("HOT",)] * 3000 + [(f"W{i}",) for i in range(5) for _ in range(200)] + [(f"U{i}",) for i in range(5000)]
    df = spark.createDataFrame(rows, "invoice_id_text string").repartition(7)
    got = {r.invoice_id: r.approx_rows for r in approx_hot_invoices(df).collect()}
    assert set(got) == {"HOT", "W0", "W1", "W2", "W3", "W4"}
    assert abs(got["HOT"] - 3000) <= 9


def test_total_quantiles_rank_error(spark):
    fact = spark.read.parquet(f"{data_dir('sf0.01')}/fact_snapshot.parquet")
    totals = sorted(r.total for r in fact.filter("total is not null").select("total").collect())
    n = len(totals)
    for r in approx_total_quantiles(fact).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.total_quantile]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
