"""Streaming jobs against their batch counterparts, across restarts."""

import datetime as dt
import os
import time

from tallyspark.plans.replay import replay_fact
from tallyspark.schema import fact_schema
from tallyspark.streaming.alerts import failed_runs, failure_windows, run_failure_alerts
from tallyspark.streaming.batch_stream import stream_upsert

from tests.conftest import data_dir
from tests.helpers import csv_lines, raw_df, raw_row


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_failure_alerts_survive_a_restart(spark, scratch_dir):
    log = spark.read.parquet(f"{data_dir('odd')}/run_log.parquet")
    landing = os.path.join(scratch_dir, "log")
    early, late = log.randomSplit([0.5, 0.5], seed=7)
    early.write.parquet(os.path.join(landing, "part1"))
    root = os.path.join(scratch_dir, "wh")
    run_failure_alerts(spark, os.path.join(landing, "*"), log.schema, root)
    late.write.parquet(os.path.join(landing, "part2"))
    got = run_failure_alerts(spark, os.path.join(landing, "*"), log.schema, root)
    assert _rows(got) == _rows(failure_windows(failed_runs(log)))


def _write_export(landing, name, rows, stamp):
    path = os.path.join(landing, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(csv_lines(rows)) + "\n")
    os.utime(path, (stamp, stamp))
    return [(name, i, line) for i, line in enumerate(csv_lines(rows), start=1)]


def test_stream_upsert_matches_replay(spark, scratch_dir):
    rows = [raw_row(1, 1, dt.datetime(2024, 1, 2), invoice_id_text="A"),
            raw_row(1, 2, dt.datetime(2024, 1, 2), invoice_id_text="B"),
            raw_row(2, 3, dt.datetime(2024, 1, 3), invoice_id_text="A", total_text="7"),
            raw_row(3, 4, dt.datetime(2024, 1, 4), invoice_id_text="C", date_text="2/30/2024"),
            raw_row(4, 5, dt.datetime(2024, 1, 5), invoice_id_text="B", city_text="")]
    raw = raw_df(spark, rows)
    landing = os.path.join(scratch_dir, "raw")
    stamp = time.time() - 1000
    for b in (1, 2, 3, 4):
        raw.filter(f"batch_no = {b}").coalesce(1).write.parquet(os.path.join(landing, f"b{b}"))
        for f in os.listdir(os.path.join(landing, f"b{b}")):
            os.utime(os.path.join(landing, f"b{b}", f), (stamp + b, stamp + b))
    start = spark.createDataFrame([], fact_schema())
    got = stream_upsert(spark, os.path.join(landing, "*"), raw.schema, start, os.path.join(scratch_dir, "wh"),
                        max_files_per_trigger=1)
    assert _rows(got) == _rows(replay_fact(raw, start))
