"""Publishing jobs: gates before writes, partial updates, reruns and refusals."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.metrics import total_revenue
from tallyspark.operators.quality import GateError
from tallyspark.operators.ordering import running_totals
from tallyspark.plans.load import quarantine_failed_batches, replay_batches, upsert_batch, write_rejected_rows
from tallyspark.plans.staging import batch_gate_report
from tallyspark.schema import KEPT_COLUMNS, UPDATED_COLUMNS, fact_schema
from tallyspark.sources.store import Warehouse

from tests.helpers import raw_df, raw_row

T1 = dt.datetime(2024, 1, 2, 2, 0)
T2 = dt.datetime(2024, 1, 3, 2, 0)


def _empty_fact(spark):
    return spark.createDataFrame([], fact_schema())


def _fact(df):
    return {r.invoice_id: r.asDict() for r in df.collect()}


def test_second_batch_changes_only_updated_columns(spark, scratch_dir):
    first = raw_row(1, 1, T1, invoice_id_text="K")
    second = raw_row(2, 2, T2, invoice_id_text="K", branch_text="c", city_text="", customer_type_text="Normal",
                     gender_text="Male", product_line_text="Toys", unit_price_text="1.00", quantity_text="9",
                     tax_text="9.9", total_text="10", date_text="2/2/2020", time_text="10:10",
                     payment_text="Ewallet", cogs_text="1", gross_margin_text="1", gross_income_text="1",
                     rating_text="5")
    fact = _fact(replay_batches(spark, raw_df(spark, [first, second]), _empty_fact(spark), scratch_dir))
    row = fact["K"]
    assert row["branch"] == "C" and row["city"] is None and row["quantity"] == 9
    assert row["total"] == Decimal("10.0000") and row["payment"] == "Ewallet" and row["rating"] == Decimal("5.0")
    assert row["gender"] == "Female" and row["date"] == dt.date(2019, 1, 5) and row["time"] == "13:08:00"
    assert row["tax_5_percent"] == Decimal("2.5000") and row["cogs"] == Decimal("50.00")
    assert row["loaded_at"] == T2
    assert set(UPDATED_COLUMNS) | set(KEPT_COLUMNS) | {"invoice_id", "loaded_at"} == set(row)


def test_failed_batch_leaves_fact_and_logs_one_fail(spark, scratch_dir):
    good = raw_row(1, 1, T1, invoice_id_text="A1")
    bad = raw_row(2, 2, T2, invoice_id_text="A1", total_text="2", date_text="2/30/2024")
    fact = _fact(replay_batches(spark, raw_df(spark, [good, bad]), _empty_fact(spark), scratch_dir))
    assert fact["A1"]["total"] == Decimal("52.5000") and fact["A1"]["loaded_at"] == T1
    audit = Warehouse(spark, scratch_dir).audit_log().filter("batch_no = 2").collect()
    assert [(r.step_name, r.status) for r in audit] == [("PIPELINE", "FAIL")]
    assert "conversion" in audit[0].message


def test_latest_invalid_row_hides_older_valid_row(spark, scratch_dir):
    rows = [raw_row(1, 1, T1, invoice_id_text="Z"), raw_row(1, 2, T1, invoice_id_text="Z", quantity_text="0"),
            raw_row(1, 3, T1, invoice_id_text="Y")]
    fact = _fact(replay_batches(spark, raw_df(spark, rows), _empty_fact(spark), scratch_dir))
    assert set(fact) == {"Y"}


def test_all_batches_failing_still_creates_the_fact(spark, scratch_dir):
    rows = [raw_row(1, 1, T1, invoice_id_text="Q", payment_text="cash")]
    fact = replay_batches(spark, raw_df(spark, rows), _empty_fact(spark), scratch_dir)
    assert fact.count() == 0
    wh = Warehouse(spark, scratch_dir)
    assert wh.current("fact") is not None
    assert [r.message.split(":")[0] for r in wh.audit_log().collect()] == ["empty"]


def test_rerun_publishes_nothing_new(spark, scratch_dir):
    rows = [raw_row(1, 1, T1, invoice_id_text="R")]
    replay_batches(spark, raw_df(spark, rows), _empty_fact(spark), scratch_dir)
    before = Warehouse(spark, scratch_dir).commits().count()
    again = replay_batches(spark, raw_df(spark, rows), _empty_fact(spark), scratch_dir)
    assert Warehouse(spark, scratch_dir).commits().count() == before
    assert _fact(again)["R"]["loaded_at"] == T1


def test_upsert_refuses_repeated_or_null_keys(spark, scratch_dir):
    fact = _empty_fact(spark)
    staged = fact.drop("loaded_at")
    one = spark.createDataFrame([("K", "A", None, None, None, None, Decimal("1.00"), 1, None, Decimal("1.0000"),
                                  dt.date(2024, 1, 1), None, "Cash", None, None, None, None)], staged.schema)
    with pytest.raises(GateError):
        upsert_batch(spark, one.unionByName(one), fact, scratch_dir)
    with pytest.raises(GateError):
        upsert_batch(spark, one.withColumn("invoice_id", F.lit(None).cast("string")), fact, scratch_dir)
    wh = Warehouse(spark, scratch_dir)
    assert wh.current("fact") is None
    assert [r.message.split(":")[0] for r in wh.audit_log().orderBy("log_time").collect()] == ["duplicate", "missing"]
    merged = upsert_batch(spark, one, fact, scratch_dir, run_time=T1)
    assert _fact(merged)["K"]["loaded_at"] == T1


def test_same_batch_twice_moves_only_load_time(spark, scratch_dir):
    staged_rows = [raw_row(1, 1, T1, invoice_id_text="S")]
    fact = replay_batches(spark, raw_df(spark, staged_rows), _empty_fact(spark), scratch_dir)
    staged = fact.drop("loaded_at")
    again = _fact(upsert_batch(spark, staged, fact, scratch_dir, run_time=T2))["S"]
    once = _fact(fact)["S"]
    assert {k: v for k, v in again.items() if k != "loaded_at"} == {k: v for k, v in once.items() if k != "loaded_at"}
    assert again["loaded_at"] == T2


def test_revenue_of_empty_fact_is_zero(spark):
    assert total_revenue(_empty_fact(spark)).collect()[0][0] == Decimal("0")


def test_nothing_rejected_publishes_no_rows(spark, scratch_dir):
    raw = raw_df(spark, [raw_row(1, 1, dt.datetime(2024, 1, 2), invoice_id_text="A")])
    assert write_rejected_rows(spark, raw, scratch_dir).count() == 0
    assert quarantine_failed_batches(spark, raw, scratch_dir).count() == 0


def test_late_rows_of_a_published_batch_stop_the_stream(spark, scratch_dir):
    first = raw_df(spark, [raw_row(1, 1, dt.datetime(2024, 1, 2), invoice_id_text="A")])
    late = raw_df(spark, [raw_row(1, 2, dt.datetime(2024, 1, 2), invoice_id_text="B")])
    replay_batches(spark, first, _empty_fact(spark), scratch_dir, epoch=0)
    assert replay_batches(spark, first, _empty_fact(spark), scratch_dir, epoch=0).count() == 1
    with pytest.raises(ValueError, match="already published"):
        replay_batches(spark, late, _empty_fact(spark), scratch_dir, epoch=1)


def test_running_totals_of_many_rows(spark):
    names = spark.range(24_000).select(F.format_string("%05d", "id").alias("name"), F.lit(1).alias("one"), F.lit("x").alias("other"))
    ranked = running_totals(names.repartition(7), "name", ["one"])
    assert ranked.where(F.col("name").cast("long") != F.col("one_before")).count() == 0


def test_ids_that_become_equal_when_cut_fail_their_batch(spark, scratch_dir):
    long_id = "I" * 50
    raw = raw_df(spark, [raw_row(1, 1, T1), raw_row(2, 2, T2, invoice_id_text=long_id + " "), raw_row(2, 3, invoice_id_text=long_id + "  "),
                         raw_row(3, 4, invoice_id_text=long_id + " ")])
    report = {r.batch_no: r.failed_check for r in batch_gate_report(raw).collect()}
    assert report == {1: None, 2: "duplicate", 3: None}
    fact = replay_batches(spark, raw.filter("batch_no < 3"), _empty_fact(spark), scratch_dir)
    assert [r.invoice_id for r in fact.collect()] == ["INV-1"]


def test_staged_rows_are_written_in_their_tasks(spark, scratch_dir, monkeypatch):
    plans, write = {}, Warehouse.write_version

    def noted(self, table, df, *rest, **named):
        plans[table] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, table, df, *rest, **named)

    monkeypatch.setattr(Warehouse, "write_version", noted)
    raw = raw_df(spark, [raw_row(b, 10 * b + n, invoice_id_text=f"A{n}") for b in (1, 2) for n in range(4)])
    assert replay_batches(spark, raw, spark.createDataFrame([], fact_schema()), f"{scratch_dir}/wh").count() == 4
    assert "Repartition" not in plans["staging"]


def test_replay_into_buckets_gives_the_same_fact(spark, scratch_dir):
    raw = raw_df(spark, [raw_row(b, 10 * b + n, invoice_id_text=f"A{n * b}") for b in (1, 2, 3) for n in range(4)])
    start = spark.createDataFrame([], fact_schema())
    plain = replay_batches(spark, raw, start, f"{scratch_dir}/plain", batches_per_commit=1)
    dealt = replay_batches(spark, raw, start, f"{scratch_dir}/dealt", batches_per_commit=1, buckets=4)
    assert set(plain.collect()) == set(dealt.collect()) and dealt.count() == plain.count()
    assert Warehouse(spark, f"{scratch_dir}/dealt").commit_of("fact")["tables"]["fact_buckets"] == "4"
