"""Resubmitted, withdrawn and repaired batches, row fates and restatements, against row-by-row versions."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyspark.plans.corrections import rebuild_with_repaired_ids, resubmit_failed_batches, with_repaired_ids, withdraw_batches
from tallyspark.plans.load import replay_batches
from tallyspark.plans.staging import rejected_latest_rows
from tallyspark.plans.tracing import raw_row_fate, revenue_restatements
from tallyspark.schema import FACT_COLUMNS, RAW_TEXT_COLUMNS, fact_schema
from tallyspark.sources.store import Warehouse

from tests import bruteforce
from tests.conftest import data_dir
from tests.helpers import raw_df, raw_row

LATER = dt.datetime(2030, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    d = data_dir(request.param)
    raw, snap = spark.read.parquet(f"{d}/invoice_raw.parquet"), spark.read.parquet(f"{d}/fact_snapshot.parquet")
    return raw, snap, [r.asDict() for r in raw.collect()], [r.asDict() for r in snap.collect()]


def by_id(df):
    rows = df.collect()
    found = {r.invoice_id: {c: r[c] for c in FACT_COLUMNS} for r in rows}
    assert len(found) == len(rows)
    return found


def batches_of(rows):
    found = {}
    for row in sorted(rows, key=lambda r: (r["batch_no"], r["raw_id"])):
        found.setdefault(row["batch_no"], []).append(row)
    return found


def breaks(row):
    typed, unconvertible = bruteforce.parse(row)
    return row["invoice_id_text"] != "" and (
        unconvertible or any(typed[c] is not None and len(typed[c].rstrip(" ")) > n for c, n in bruteforce.LIMITS.items()))


def test_resubmitted_batches_overwrite_the_fact(spark, tables, scratch_dir):
    raw, snap, rows, fact_rows = tables
    fact, published, _ = bruteforce.replay(rows, fact_rows)
    failed = {b: own for b, own in batches_of(rows).items() if b not in published}
    rest = [dict(r, landed_at=LATER) for own in failed.values() for r in own if not breaks(r)]
    want, again, _ = bruteforce.replay(rest, fact.values())
    replay_batches(spark, raw, snap, scratch_dir)
    assert by_id(resubmit_failed_batches(spark, raw, scratch_dir, run_time=LATER)) == want
    wh = Warehouse(spark, scratch_dir)
    if failed:
        assert {r.raw_id for r in wh.current("set_aside").collect()} == {r["raw_id"] for own in failed.values() for r in own if breaks(r)}
    runs = wh.audit_log().filter("step_name = 'PIPELINE' and status != 'START'").groupBy("batch_no").count().collect()
    assert {r["batch_no"]: r["count"] for r in runs} == {b: 2 if b in failed else 1 for b in batches_of(rows)}


def test_withdrawn_batches_leave_no_trace(spark, tables, scratch_dir):
    raw, snap, rows, fact_rows = tables
    replay_batches(spark, raw, snap, scratch_dir, batches_per_commit=70, keep_start=True)
    before = by_id(Warehouse(spark, scratch_dir).current("fact"))
    withdraw_batches(spark, scratch_dir, [90, 999])
    found = by_id(withdraw_batches(spark, scratch_dir, [150, 30, 90]))
    assert found == bruteforce.replay([r for r in rows if r["batch_no"] not in (30, 90, 150)], fact_rows)[0]
    wh = Warehouse(spark, scratch_dir)
    commits = wh.commits().count()
    assert by_id(withdraw_batches(spark, scratch_dir, [30])) == found and wh.commits().count() == commits
    gone = {r.invoice_id for r in wh.current("withdrawals").filter("outcome = 'removed'").collect()}
    assert gone <= before.keys() and not gone & found.keys()


def test_rebuild_with_repaired_ids(spark, tables, scratch_dir):
    raw, snap, rows, fact_rows = tables
    repaired, dropped = [], set()
    for own in batches_of(rows).values():
        sales = {}
        for row in own:
            sales.setdefault(tuple(row[c] for c in RAW_TEXT_COLUMNS[1:]), []).append(row)
        named = lambda row: row["invoice_id_text"].strip(" ") not in ("", "000-00-0000000")
        for copies in sales.values():
            for row in copies:
                if named(row):
                    repaired.append(dict(row, invoice_id_text=row["invoice_id_text"].strip(" ")))
                elif any(map(named, copies)) or row is not copies[-1]:
                    dropped.add(row["raw_id"])
                else:
                    repaired.append(dict(row, invoice_id_text=f"R-{row['raw_id']}"))
    assert by_id(rebuild_with_repaired_ids(spark, raw, snap, scratch_dir)) == bruteforce.replay(repaired, fact_rows)[0]
    wh = Warehouse(spark, scratch_dir)
    assert {r.raw_id for r in wh.current("dropped_resends").collect()} == dropped
    old = {r["raw_id"]: r["invoice_id_text"] for r in rows}
    changed = {(r["raw_id"], old[r["raw_id"]], r["invoice_id_text"]) for r in repaired if old[r["raw_id"]] != r["invoice_id_text"]}
    assert {(r.raw_id, r.old_id, r.new_id) for r in wh.current("repaired_ids").collect()} == changed


def test_fate_of_every_raw_row(tables):
    raw, _, rows, _ = tables
    fates, waiting = {}, {}  # waiting: the staged row that an invoice had last
    for batch, own in sorted(batches_of(rows).items()):
        failed, staged = bruteforce.stage(own)
        latest = {row["invoice_id_text"]: row["raw_id"] for row in own}
        kept = {row["raw_id"]: row["invoice_id"] for row in staged}
        for row in own:
            last = latest[row["invoice_id_text"]]
            if failed:
                fate = "batch_failed", None
            elif row["invoice_id_text"] == "":
                fate = "no_id", None
            elif row["raw_id"] != last:
                fate = "superseded", last
            elif last not in kept:
                fate = "rejected", None
            else:
                fate = "current", None
                earlier = waiting.get(kept[last])
                if earlier:
                    fates[earlier] = fates[earlier][0], "updated_later", last
                waiting[kept[last]] = last
            fates[row["raw_id"]] = batch, *fate
    assert {r.raw_id: tuple(r)[1:] for r in raw_row_fate(raw).collect()} == fates


def test_revenue_restatements(tables):
    raw, snap, rows, fact_rows = tables
    want, fact = {}, {r["invoice_id"]: r for r in fact_rows}
    for batch, own in sorted(batches_of(rows).items()):
        before = fact
        fact, published, lineage = bruteforce.replay(own, fact.values())
        months = {}
        for key in lineage:
            months.setdefault(fact[key]["date"].replace(day=1), []).append(key)
        for month, keys in months.items():
            new = [fact[k]["total"] for k in keys if k not in before]
            change = [fact[k]["total"] - before[k]["total"] for k in keys if k in before]
            after = sum(r["total"] for r in fact.values() if r["date"].replace(day=1) == month)
            want[batch, month] = len(new), len(change), sum(new), sum(change), after
    assert {(r.batch_no, r.month): tuple(r)[2:] for r in revenue_restatements(raw, snap).collect()} == want


def test_one_bad_value_costs_one_row(spark, scratch_dir):
    raw = raw_df(spark, [
        raw_row(1, 1, invoice_id_text="A", total_text="5"), raw_row(1, 2, invoice_id_text="A", rating_text="99.95"),
        raw_row(2, 3, invoice_id_text="A", total_text="7"), raw_row(3, 4, invoice_id_text="B", branch_text="AB"),
    ])
    replay_batches(spark, raw, spark.createDataFrame([], fact_schema()), scratch_dir)
    fact = by_id(resubmit_failed_batches(spark, raw, scratch_dir))
    assert {k: r["total"] for k, r in fact.items()} == {"A": Decimal(5)}
    wh = Warehouse(spark, scratch_dir)
    problems = {r.raw_id: r.problems for r in wh.current("set_aside").collect()}
    assert problems == {2: ["rating_text: cannot be converted"], 4: ["branch_text: longer than 1"]}
    last = wh.audit_log().filter("batch_no = 3").orderBy("log_time").collect()[-1]
    assert last.status == "FAIL" and last.message.startswith("empty")


def test_repaired_rows_keep_their_old_id_and_sales_are_compared_once(spark, capsys):
    raw = raw_df(spark, [raw_row(1, 1, invoice_id_text=" A "), raw_row(1, 2, invoice_id_text=""), raw_row(1, 3, invoice_id_text="", city_text="X")])
    repaired, dropped = with_repaired_ids(raw)
    assert sorted(map(tuple, repaired.select("raw_id", "old_id", "invoice_id_text").collect())) == [(1, " A ", "A"), (3, "", "R-3")]
    assert [row["raw_id"] for row in dropped.collect()] == [2]
    capsys.readouterr()
    for table in (repaired, dropped):
        table.explain()
        assert "InMemoryTableScan" in capsys.readouterr().out  # the kept ids of nameless sales


def test_rejected_rows_are_picked_without_sorting_texts(spark, capsys):
    raw = raw_df(spark, [raw_row(1, 1, invoice_id_text="A", payment_text="IOU"), raw_row(1, 2, invoice_id_text="A", quantity_text="0"),
                         raw_row(1, 3, invoice_id_text="B", date_text=""), raw_row(1, 4, invoice_id_text="B"),
                         raw_row(2, 5, invoice_id_text="", total_text=""), raw_row(2, 6, invoice_id_text="C", payment_text="IOU", city_text=" x\n")])
    rejected = rejected_latest_rows(raw, carry_raw_text=True)
    found = rejected.select("batch_no", "invoice_id", "raw_id", "reason", "raw_text.city_text").collect()
    assert sorted(map(tuple, found)) == [(1, "A", 2, "quantity", "Northton"), (2, "C", 6, "payment", " x\n")]
    capsys.readouterr()
    rejected.explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan
