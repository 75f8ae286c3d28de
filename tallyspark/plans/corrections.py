"""Corrections to a replayed warehouse: resubmitted, withdrawn and repaired batches."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.merge import run_time_literal, upsert_partial
from tallyspark.operators.quality import trimmed_length
from tallyspark.operators.typed import parsed_fields
from tallyspark.plans.load import checked_fact_totals, merge_batches, replay_batches, write_fact
from tallyspark.plans.replay import net_changes
from tallyspark.plans.staging import BATCH
from tallyspark.schema import KEY, RAW_TEXT_COLUMNS, audit_schema
from tallyspark.sources.store import Warehouse, utc_now

#: The id that a misconfigured till stamps on every invoice.
FALLBACK_ID = "000-00-0000000"


def batch_breaking_values(raw: DataFrame) -> DataFrame:
    """``raw`` with ``problems``: what in a row would fail its whole batch, one text per value.

    These are well-shaped texts that cannot be converted, and texts over the
    limit of their column without trailing spaces. Rows without an invoice id
    break nothing.
    """
    checks = []
    for field, parsed in parsed_fields():
        checks.append(F.when(parsed.unconvertible, F.lit(f"{field.raw}: cannot be converted")))
        if field.limit is not None:
            checks.append(F.when(trimmed_length(parsed.value) > field.limit, F.lit(f"{field.raw}: longer than {field.limit}")))
    keyed = F.col("invoice_id_text") != ""
    return raw.withColumn("problems", F.when(keyed, F.array_compact(F.array(*checks))).otherwise(F.array().cast("array<string>")))


def resubmit_failed_batches(spark: SparkSession, raw: DataFrame, warehouse_root: str,
                            run_time: dt.datetime | None = None) -> DataFrame:
    """Load every batch that failed last time again, without the rows that broke it; return the fact.

    The batches come after all that was published before, in ascending order,
    so their values overwrite the fact's. Each is staged and gated like any
    batch; one that fails again changes nothing. The rows set aside are
    published with their raw texts and problems as the table ``set_aside``.
    """
    wh = Warehouse(spark, warehouse_root)
    with wh.logged_run("PIPELINE"):
        ended = F.col("step_name").isin("PIPELINE") & F.col("status").isin("SUCCESS", "FAIL") & F.col(BATCH).isNotNull()
        failed = wh.audit_log().filter(ended).groupBy(BATCH).agg(F.max_by("status", "log_time").alias("status")).filter("status = 'FAIL'")
        rows = batch_breaking_values(raw.join(failed.select(BATCH), BATCH, "left_semi"))
        broken = F.size("problems") > 0
        set_aside = wh.write_version("set_aside", rows.filter(broken).select("raw_id", BATCH, *RAW_TEXT_COLUMNS, "problems"), wh.next_commit_no())
        # Without an id a row is not staged, but its batch still gets its outcome.
        rest = rows.withColumns({
            "invoice_id_text": F.when(broken, F.lit("")).otherwise(F.col("invoice_id_text")),
            "landed_at": run_time_literal(run_time or utc_now()),
        }).drop("problems")
        newest = wh.commit_of("fact")
        return merge_batches(wh, rest, wh.current("fact"), newest["fact_rows"], newest["fact_revenue"],
                             kind="resubmit", also={"set_aside": set_aside})


def _published_changes(wh: Warehouse) -> DataFrame:
    """Staged rows of all published batches, with the number of the run that merged them."""
    named = (wh.commits().filter(F.col("tables").getItem("staging").isNotNull() & F.col("kind").isin("replay", "resubmit"))
             .groupBy(F.col("tables").getItem("staging").alias("path"))
             .agg(F.min("commit_no").alias("run_no"), F.max("last_batch").alias("_last")))
    paths = [row["path"] for row in named.select("path").collect()]  # one per run
    version = F.regexp_extract(F.col("_metadata.file_path"), r"/(v[0-9]+-[0-9a-f]+)/[^/]*$", 1)
    rows = wh.spark.read.parquet(*paths).withColumn("_version", version)
    return rows.join(named.select(F.element_at(F.split("path", "/"), -1).alias("_version"), "run_no", "_last"), "_version").filter(
        F.col(BATCH) <= F.col("_last")).drop("_version", "_last")


def withdraw_batches(spark: SparkSession, warehouse_root: str, batches: list[int]) -> DataFrame:
    """Take published batches back out of the fact, as if they had never arrived; return the fact.

    Works on a warehouse replayed with ``keep_start``, from the starting fact
    and the staged rows that every merge left, not from the raw rows. Only
    invoices that the withdrawn batches staged are worked out anew. Failed,
    unknown and already withdrawn batches change nothing. The table
    ``withdrawals`` lists the invoices that left the fact or changed.
    """
    wh = Warehouse(spark, warehouse_root)
    with wh.logged_run("PIPELINE"):
        earlier = wh.commit_of("withdrawn")
        gone = {int(b) for b in earlier["tables"]["withdrawn"].split(",")} if earlier else set()
        new = sorted(set(batches) - gone)
        fact = wh.current("fact")
        changes = _published_changes(wh).filter(~F.col(BATCH).isin(*gone)) if gone else _published_changes(wh)
        touched = changes.filter(F.col(BATCH).isin(*new)).select(KEY).distinct().persist()
        if touched.isEmpty():
            return fact
        left = changes.filter(~F.col(BATCH).isin(*new)).join(touched, KEY, "left_semi")
        anew = upsert_partial(wh.current("fact_start").join(touched, KEY, "left_semi"), net_changes(left)).persist()
        commit_no = wh.next_commit_no()
        tables, written = write_fact(wh, fact.join(touched, KEY, "left_anti").unionByName(anew), commit_no)
        outcome = F.when(F.col("_stays"), "changed").otherwise("removed")
        listed = touched.join(anew.select(KEY, F.lit(True).alias("_stays")), KEY, "left").select(KEY, outcome.alias("outcome"))
        tables |= {"withdrawals": wh.write_version("withdrawals", listed, commit_no), "withdrawn": ",".join(map(str, sorted(gone | set(new))))}
        fact_rows, revenue = checked_fact_totals(written)
        run = f"RUN_{random.getrandbits(32):08x}"
        steps = [("START", f"withdrawing batches {', '.join(map(str, new))}"), ("SUCCESS", f"{touched.count()} invoices restored or removed")]
        audit = [(None, seq, run, "PIPELINE", status, None, None, message, utc_now()) for seq, (status, message) in enumerate(steps, 1)]
        wh.publish("withdrawal", tables, commit_no, fact_rows=fact_rows, fact_revenue=revenue,
                   audit=spark.createDataFrame(audit, audit_schema()))
        return written


def with_repaired_ids(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``raw`` with sound invoice ids and each row's ``old_id``, and the resends that were dropped.

    Spaces around an id go. A row whose id is then empty or the fallback id is
    a sale of its own, named by its raw_id, unless another row of its batch
    repeats it in all other texts and has an id of its own or came later.
    The ids of such sales are worked out once and kept.
    """
    others = [c for c in RAW_TEXT_COLUMNS if c != "invoice_id_text"]
    plain = F.trim("invoice_id_text")
    named = ~plain.isin("", FALLBACK_ID)
    # One row per distinct sale: copies are counted before they are shuffled.
    alone = raw.groupBy(BATCH, *others).agg(F.max(named).alias("_named"), F.max("raw_id").alias("raw_id")).filter("not _named").select(
        "raw_id").persist()
    nameless = raw.filter(~named)
    own_id = F.concat(F.lit("R-"), F.col("raw_id").cast("string"))
    with_old = [*raw.columns, F.col("invoice_id_text").alias("old_id")]
    repaired = raw.filter(named).select(*with_old).withColumn("invoice_id_text", plain).unionByName(
        nameless.join(alone, "raw_id", "left_semi").select(*with_old).withColumn("invoice_id_text", own_id))
    return repaired, nameless.join(alone, "raw_id", "left_anti")


def rebuild_with_repaired_ids(spark: SparkSession, raw: DataFrame, snapshot: DataFrame, warehouse_root: str) -> DataFrame:
    """Replay all batches with repaired invoice ids into a fresh warehouse; return the fact.

    The fact appears whole, with one commit. Before it, the tables
    ``repaired_ids`` (raw_id, old and new id) and ``dropped_resends`` are published.
    """
    wh = Warehouse(spark, warehouse_root)
    repaired, dropped = with_repaired_ids(raw)
    commit_no = wh.next_commit_no()
    renamed = repaired.select("raw_id", BATCH, "old_id", F.col("invoice_id_text").alias("new_id")).filter("old_id != new_id")
    wh.publish("repairs", {
        "repaired_ids": wh.write_version("repaired_ids", renamed, commit_no),
        "dropped_resends": wh.write_version("dropped_resends", dropped, commit_no),
    }, commit_no)
    return replay_batches(spark, repaired.drop("old_id"), snapshot, warehouse_root)
