"""Counts, exact revenue and warehouse sales reports.

Money stays decimal end to end: sums of decimal(10,4) totals are
decimal(20,4) and never pass through a double (only shares are doubles).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.schema import KEY

REVENUE = T.DecimalType(20, 4)


def exact_sum(c: Column | str, dtype: T.DecimalType = REVENUE) -> Column:
    """Exact decimal sum, NULLs ignored, 0 (not NULL) when nothing is summed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def row_count(df: DataFrame, name: str = "cnt") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def total_revenue(fact: DataFrame) -> DataFrame:
    """One row: exact sum of ``total`` over the whole fact."""
    return fact.agg(exact_sum("total").alias("total_revenue"))


def run_summary(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """raw_cnt, dw_cnt and total_revenue in one row, as the post-run check prints.

    Both sides are partial-then-final aggregates to a single row; the two
    rows are put side by side with a union and a second one-row aggregate,
    so no join is planned.
    """
    r = raw.agg(F.count(F.lit(1)).alias("raw_cnt")).select(
        "raw_cnt", F.lit(None).cast("bigint").alias("dw_cnt"), F.lit(None).cast(REVENUE).alias("rev"))
    f = fact.agg(F.count(F.lit(1)).alias("dw_cnt"), exact_sum("total").alias("rev")).select(
        F.lit(None).cast("bigint").alias("raw_cnt"), "dw_cnt", "rev")
    return r.unionByName(f).agg(
        F.max("raw_cnt").alias("raw_cnt"),
        F.max("dw_cnt").alias("dw_cnt"),
        F.max("rev").cast(REVENUE).alias("total_revenue"),
    )


def layer_counts(staged: DataFrame, fact_after: DataFrame) -> DataFrame:
    """staging_cnt and dw_cnt in one row, as the load job logs them."""
    s = staged.agg(F.count(F.lit(1)).alias("staging_cnt")).select(
        "staging_cnt", F.lit(None).cast("bigint").alias("dw_cnt"))
    d = fact_after.agg(F.count(F.lit(1)).alias("dw_cnt")).select(
        F.lit(None).cast("bigint").alias("staging_cnt"), "dw_cnt")
    return s.unionByName(d).agg(F.max("staging_cnt").alias("staging_cnt"), F.max("dw_cnt").alias("dw_cnt"))


def layer_counts_from(staged: DataFrame, dw_count: DataFrame) -> DataFrame:
    """staging_cnt from the staged rows and dw_cnt from a one-row count."""
    s = staged.agg(F.count(F.lit(1)).alias("staging_cnt"),
                   F.lit(None).cast("bigint").alias("dw_cnt"))
    d = dw_count.select(F.lit(None).cast("bigint").alias("staging_cnt"), "dw_cnt")
    return s.unionByName(d).agg(F.max("staging_cnt").alias("staging_cnt"), F.max("dw_cnt").alias("dw_cnt"))


def distinct_key_count(a: DataFrame, b: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct keys over two tables: the row count of their merge."""
    return (
        a.select(key).unionByName(b.select(key)).distinct()
        .agg(F.count(F.lit(1)).alias("dw_cnt"))
    )


def revenue_by_branch_month(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("branch", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("invoices"),
             F.sum("quantity").cast("bigint").alias("quantity"),
             exact_sum("total").alias("revenue"))
    )


def product_line_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("product_line")
        .agg(F.count(F.lit(1)).alias("invoices"),
             F.sum("quantity").cast("bigint").alias("quantity"),
             exact_sum("total").alias("revenue"),
             exact_sum("gross_income").alias("gross_income"))
    )


def payment_mix_by_branch(fact: DataFrame) -> DataFrame:
    """Revenue by branch and payment, with each payment's share of the branch.

    The branch total is a window over the small grouped result, which is
    already partitioned by branch after a second (tiny) exchange.
    """
    g = fact.groupBy("branch", "payment").agg(
        F.count(F.lit(1)).alias("invoices"), exact_sum("total").alias("revenue"))
    branch_rev = F.sum("revenue").over(Window.partitionBy("branch"))
    return g.withColumn(
        "revenue_share",
        F.when(branch_rev != 0, F.col("revenue").cast("double") / branch_rev.cast("double")),
    )


def hourly_sales_profile(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(F.substring("time", 1, 2).cast(T.IntegerType()).alias("hour"))
        .agg(F.count(F.lit(1)).alias("invoices"), exact_sum("total").alias("revenue"))
    )


def daily_revenue_running_total(fact: DataFrame) -> DataFrame:
    """Revenue per date and the running total through each date.

    The per-date table has one row per calendar day, so the running sum is
    a window over a small, bounded table.
    """
    daily = (
        fact.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("invoices"), exact_sum("total").alias("revenue"))
    )
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w).cast(T.DecimalType(30, 4)))


def customer_type_summary(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("customer_type", "gender")
        .agg(F.count(F.lit(1)).alias("invoices"),
             F.sum("quantity").cast("bigint").alias("quantity"),
             exact_sum("total").alias("revenue"))
    )


def fact_rows_not_adding_up(fact: DataFrame) -> DataFrame:
    """Rows whose total differs from cogs + tax, compared as exact decimals."""
    diff = (F.col("total") - (F.col("cogs") + F.col("tax_5_percent"))).cast(T.DecimalType(12, 4))
    return (
        fact.filter(F.col("total").isNotNull() & F.col("cogs").isNotNull()
                    & F.col("tax_5_percent").isNotNull()
                    & (F.col("total") != F.col("cogs") + F.col("tax_5_percent")))
        .select(KEY, "total", "cogs", "tax_5_percent", diff.alias("difference"))
    )


def branch_city_conflicts(fact: DataFrame) -> DataFrame:
    """Branch codes that map to more than one exact city text.

    Grouping by (branch, city) first bounds the set collected per branch by
    the number of distinct cities, not by the rows of a busy branch.
    """
    per_city = (
        fact.filter(F.col("city").isNotNull())
        .groupBy("branch", "city").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_city.groupBy("branch")
        .agg(F.array_sort(F.collect_list("city")).alias("cities"),
             F.sum("n").cast("bigint").alias("rows"))
        .filter(F.size("cities") > 1)
    )


def approx_total_quantiles(fact: DataFrame, probabilities=(0.5, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``total`` by the Greenwald-Khanna sketch.

    percentile_approx returns a value present in the data; with
    ``accuracy`` = 10000 its rank error is at most n / 10000.
    """
    q = fact.agg(F.percentile_approx("total", list(probabilities), accuracy).alias("q"))
    rows = F.array(*[
        F.struct(F.lit(float(p)).alias("p"),
                 F.col("q")[i].cast(T.DecimalType(10, 4)).alias("total_quantile"))
        for i, p in enumerate(probabilities)
    ])
    return q.select(F.inline(rows))


# SQL for DuckDB stating the same result of the fact reports, over a view per input table.
REVENUE_BY_BRANCH_MONTH_SQL = """
SELECT branch, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS invoices,
       sum(quantity) AS quantity, coalesce(sum(total), 0) AS revenue
FROM fact_snapshot GROUP BY 1, 2
"""

PRODUCT_LINE_SUMMARY_SQL = """
SELECT product_line, count(*) AS invoices, sum(quantity) AS quantity,
       coalesce(sum(total), 0) AS revenue, coalesce(sum(gross_income), 0) AS gross_income
FROM fact_snapshot GROUP BY 1
"""

PAYMENT_MIX_BY_BRANCH_SQL = """
WITH g AS (SELECT branch, payment, count(*) AS invoices, coalesce(sum(total), 0) AS revenue
           FROM fact_snapshot GROUP BY 1, 2)
SELECT branch, payment, invoices, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY branch) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY branch) AS DOUBLE) END
         AS revenue_share
FROM g
"""

HOURLY_SALES_PROFILE_SQL = """
SELECT CAST(substr(time, 1, 2) AS INTEGER) AS hour, count(*) AS invoices, coalesce(sum(total), 0) AS revenue
FROM fact_snapshot GROUP BY 1
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT date, count(*) AS invoices, coalesce(sum(total), 0) AS revenue
           FROM fact_snapshot WHERE date IS NOT NULL GROUP BY 1)
SELECT date, invoices, revenue,
       sum(revenue) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM d
"""

CUSTOMER_TYPE_SUMMARY_SQL = """
SELECT customer_type, gender, count(*) AS invoices, sum(quantity) AS quantity,
       coalesce(sum(total), 0) AS revenue
FROM fact_snapshot GROUP BY 1, 2
"""

TOTAL_REVENUE_SQL = "SELECT coalesce(sum(total), 0) AS total_revenue FROM fact_snapshot"

RUN_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM invoice_raw) AS raw_cnt,
       (SELECT count(*) FROM fact_snapshot) AS dw_cnt,
       (SELECT coalesce(sum(total), 0) FROM fact_snapshot) AS total_revenue
"""

FACT_ROWS_NOT_ADDING_UP_SQL = """
SELECT invoice_id, total, cogs, tax_5_percent, total - (cogs + tax_5_percent) AS difference
FROM fact_snapshot
WHERE total IS NOT NULL AND cogs IS NOT NULL AND tax_5_percent IS NOT NULL
  AND total <> cogs + tax_5_percent
"""

LAYER_COUNTS_SQL = """
SELECT (SELECT count(*) FROM staged_batch) AS staging_cnt,
       (SELECT count(*) FROM (SELECT invoice_id FROM staged_batch UNION SELECT invoice_id FROM fact_snapshot))
         AS dw_cnt
"""
