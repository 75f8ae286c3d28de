"""Reports over the audit log of ingest and transform-load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole VALIDATE SUCCESS message of a load: its staging and warehouse counts.
VALIDATE_MESSAGE = r"\Astaging_cnt=([0-9]+), dw_cnt=([0-9]+)\z"


def run_outcomes(log: DataFrame) -> DataFrame:
    """One row per run_id: job, outcome (SUCCESS, FAIL, INCOMPLETE), rows and time span."""
    step, status = F.col("step_name"), F.col("status")
    g = log.groupBy("run_id").agg(
        F.max(step == F.lit("INGEST")).alias("_ingest"),
        F.max(status == F.lit("FAIL")).alias("_fail"),
        F.max((status == F.lit("SUCCESS")) & step.isin("INGEST", "PIPELINE")).alias("_ok"),
        F.count(F.lit(1)).alias("log_rows"),
        F.min("log_time").alias("first_log_time"),
        F.max("log_time").alias("last_log_time"),
    )
    return g.select(
        "run_id",
        F.when(F.col("_ingest"), F.lit("INGEST")).otherwise(F.lit("TRANSFORM_LOAD")).alias("job"),
        F.when(F.col("_fail"), F.lit("FAIL")).when(F.col("_ok"), F.lit("SUCCESS"))
        .otherwise(F.lit("INCOMPLETE")).alias("outcome"),
        "log_rows", "first_log_time", "last_log_time",
    )


def validate_counts_from_log(log: DataFrame) -> DataFrame:
    """Staging and warehouse counts parsed from successful VALIDATE messages."""
    m = F.col("message")
    ok = ((F.col("step_name") == "VALIDATE") & (F.col("status") == "SUCCESS")
          & m.rlike(VALIDATE_MESSAGE))
    return log.filter(ok).select(
        "run_id", "log_time",
        F.regexp_extract(m, VALIDATE_MESSAGE, 1).try_cast("bigint").alias("staging_cnt"),
        F.regexp_extract(m, VALIDATE_MESSAGE, 2).try_cast("bigint").alias("dw_cnt"),
    )


def daily_run_health(log: DataFrame) -> DataFrame:
    """Per calendar day of an attempt's first row: attempts and failures by job."""
    runs = run_outcomes(log)
    ingest = F.col("job") == "INGEST"
    fail = F.col("outcome") == "FAIL"
    return runs.groupBy(F.to_date("first_log_time").alias("day")).agg(
        F.count_if(ingest).alias("ingest_runs"),
        F.count_if(ingest & fail).alias("ingest_failures"),
        F.count_if(~ingest).alias("load_runs"),
        F.count_if(~ingest & fail).alias("load_failures"),
    )


def message_head(c):
    """Message up to its first line feed, without surrounding spaces, tabs and CRs."""
    first = F.substring_index(c, "\n", 1)
    return F.regexp_replace(first, r"\A[ \t\r]+|[ \t\r]+\z", "")


def failure_messages_by_type(log: DataFrame) -> DataFrame:
    """FAIL rows grouped by step and first message line."""
    return (
        log.filter(F.col("status") == "FAIL")
        .groupBy("step_name", message_head(F.col("message")).alias("message_head"))
        .agg(F.count(F.lit(1)).alias("failures"),
             F.count_distinct("run_id").alias("runs"),
             F.max("log_time").alias("last_seen"))
    )


# SQL for DuckDB stating the same result of the audit-log reports.
RUN_OUTCOMES_SQL = """
SELECT run_id,
       CASE WHEN bool_or(step_name = 'INGEST') THEN 'INGEST' ELSE 'TRANSFORM_LOAD' END AS job,
       CASE WHEN bool_or(status = 'FAIL') THEN 'FAIL'
            WHEN bool_or(status = 'SUCCESS' AND step_name IN ('INGEST', 'PIPELINE')) THEN 'SUCCESS'
            ELSE 'INCOMPLETE' END AS outcome,
       count(*) AS log_rows, min(log_time) AS first_log_time, max(log_time) AS last_log_time
FROM run_log GROUP BY run_id
"""

VALIDATE_COUNTS_FROM_LOG_SQL = """
SELECT run_id, log_time,
       CAST(regexp_extract(message, '^staging_cnt=([0-9]+), dw_cnt=([0-9]+)$', 1) AS BIGINT) AS staging_cnt,
       CAST(regexp_extract(message, '^staging_cnt=([0-9]+), dw_cnt=([0-9]+)$', 2) AS BIGINT) AS dw_cnt
FROM run_log
WHERE step_name = 'VALIDATE' AND status = 'SUCCESS'
  AND regexp_full_match(message, 'staging_cnt=[0-9]+, dw_cnt=[0-9]+')
"""

DAILY_RUN_HEALTH_SQL = f"""
WITH runs AS ({RUN_OUTCOMES_SQL})
SELECT CAST(first_log_time AS DATE) AS day,
       count(*) FILTER (WHERE job = 'INGEST') AS ingest_runs,
       count(*) FILTER (WHERE job = 'INGEST' AND outcome = 'FAIL') AS ingest_failures,
       count(*) FILTER (WHERE job <> 'INGEST') AS load_runs,
       count(*) FILTER (WHERE job <> 'INGEST' AND outcome = 'FAIL') AS load_failures
FROM runs GROUP BY 1
"""

FAILURE_MESSAGES_BY_TYPE_SQL = """
SELECT step_name, trim(split_part(message, chr(10), 1), ' ' || chr(9) || chr(13)) AS message_head,
       count(*) AS failures, count(DISTINCT run_id) AS runs, max(log_time) AS last_seen
FROM run_log WHERE status = 'FAIL' GROUP BY 1, 2
"""
