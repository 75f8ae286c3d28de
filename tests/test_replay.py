"""The set-based replay against a row-by-row sequential replay."""

from decimal import Decimal

import pytest

from tallyspark.plans.load import replay_batches
from tallyspark.plans.replay import (
    batch_merge_stats,
    fact_lineage,
    invoice_version_history,
    kept_column_drift,
    replay_fact,
)
from tallyspark.schema import FACT_COLUMNS
from tallyspark.sources.store import Warehouse

from tests import bruteforce
from tests.conftest import data_dir


def _norm(v):
    return v.normalize() if isinstance(v, Decimal) else v


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    d = data_dir(request.param)
    raw = spark.read.parquet(f"{d}/invoice_raw.parquet")
    snap = spark.read.parquet(f"{d}/fact_snapshot.parquet")
    expected = bruteforce.replay(_rows(raw), _rows(snap))
    return raw, snap, expected, (list(bruteforce.replay.history), dict(bruteforce.replay.drift))


def test_final_fact(case):
    raw, snap, (fact, _, _), _ = case
    got = {tuple(_norm(r[c]) for c in FACT_COLUMNS) for r in replay_fact(raw, snap).collect()}
    want = {tuple(_norm(r[c]) for c in FACT_COLUMNS) for r in fact.values()}
    assert got == want


def test_merge_stats(case):
    raw, snap, (_, stats, _), _ = case
    got = {r.batch_no: (r.staged_rows, r.inserted_keys, r.updated_keys, r.fact_rows, r.revenue)
           for r in batch_merge_stats(raw, snap).collect()}
    assert got == stats


def test_lineage(case):
    raw, snap, (_, _, lineage), _ = case
    got = {r.invoice_id: (r.last_batch_no, r.raw_id, r.last_action, r.writes)
           for r in fact_lineage(raw, snap).collect()}
    assert got == lineage


def test_publishing_replay_with_resume(spark, case, scratch_dir):
    raw, snap, (fact, stats, _), _ = case
    root = f"{scratch_dir}/wh"
    first_batches = sorted(stats)[: len(stats) // 3]
    replay_batches(spark, raw.filter(raw.batch_no <= first_batches[-1]), snap, root, batches_per_commit=7)
    final = replay_batches(spark, raw, snap, root, batches_per_commit=40)
    got = {tuple(_norm(r[c]) for c in FACT_COLUMNS) for r in final.collect()}
    assert got == {tuple(_norm(r[c]) for c in FACT_COLUMNS) for r in fact.values()}
    audit = Warehouse(spark, root).audit_log()
    validated = {r.batch_no: (r.staging_cnt, r.dw_cnt) for r in
                 audit.filter("step_name = 'VALIDATE' and status = 'SUCCESS'").collect()}
    assert validated == {b: (s[0], s[3]) for b, s in stats.items()}
    per_batch = {}
    for r in audit.collect():
        per_batch.setdefault(r.batch_no, []).append((r.seq, r.step_name, r.status, r.run_id))
    for b, entries in per_batch.items():
        assert len({e[3] for e in entries}) == 1
        if b in stats:
            assert [e[:3] for e in sorted(entries)][0] == (1, "PIPELINE", "START")
            assert len(entries) == 8
        else:
            assert [e[1:3] for e in entries] == [("PIPELINE", "FAIL")]
    run_ids = [entries[0][3] for entries in per_batch.values()]
    assert len(set(run_ids)) == len(run_ids)


def test_version_history(case):
    raw, snap, _, (history, _) = case
    got = sorted((r.invoice_id, r.batch_no, r.raw_id, r.version, r.action, r.loaded_at, r.changed_columns)
                 for r in invoice_version_history(raw, snap).collect())
    assert got == sorted(history)


def test_kept_column_drift(case):
    raw, snap, _, (_, drift) = case
    got = {(r.batch_no, r.column_name): r.discarded for r in kept_column_drift(raw, snap).collect()}
    assert got == drift
