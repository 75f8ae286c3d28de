"""Typed projection of raw sales rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.parse import Parsed, parse_field
from tallyspark.schema import FIELDS, Field

UNCONVERTIBLE = "_unconvertible"


def parsed_fields() -> list[tuple[Field, Parsed]]:
    """Typed value and unconvertible flag of every sales field."""
    return [(f, parse_field(f)) for f in FIELDS]


def any_unconvertible() -> Column:
    """True when any field of the row is well-shaped but unconvertible."""
    return reduce(or_, [p.unconvertible for _, p in parsed_fields()])


def typed_projection(raw: DataFrame, keep: tuple[str, ...] = ("raw_id", "batch_no"),
                     with_flag: bool = False) -> DataFrame:
    """Raw text rows to ``keep`` columns plus the 17 typed sales columns.

    With ``with_flag`` a boolean ``_unconvertible`` column marks rows that
    hold a well-shaped value that cannot be converted.
    """
    cols = [F.col(c) for c in keep]
    cols += [p.value.alias(f.name) for f, p in parsed_fields()]
    if with_flag:
        cols.append(any_unconvertible().alias(UNCONVERTIBLE))
    return raw.select(*cols)


def parse_typed_rows(raw: DataFrame) -> DataFrame:
    """One typed row per raw row: raw_id, batch_no and the 17 typed columns."""
    return typed_projection(raw)


def _dec_sql(col: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]*\\.?[0-9]+') THEN TRY_CAST({col} AS DECIMAL({p},{s})) END"


def _dec_bad_sql(col: str, p: int, s: int) -> str:
    return (f"(regexp_full_match({col}, '[0-9]*\\.?[0-9]+') "
            f"AND TRY_CAST({col} AS DECIMAL({p},{s})) IS NULL)")


_US = "regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')"
_ISO = "regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
_DATE_SQL = (
    f"CASE WHEN {_US} AND TRY_CAST(split_part(date_text, '/', 3) AS INTEGER) >= 1 THEN "
    "TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(split_part(date_text, '/', 3) AS INTEGER), "
    "TRY_CAST(split_part(date_text, '/', 1) AS INTEGER), TRY_CAST(split_part(date_text, '/', 2) AS INTEGER)) AS DATE) "
    f"WHEN {_ISO} AND substr(date_text, 1, 4) <> '0000' THEN TRY_CAST(date_text AS DATE) END"
)
_TIME_OK = ("((TRY_CAST(substr(time_text, 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(time_text, 4, 2) AS INTEGER) <= 59)"
            " OR time_text = '24:00')")
_TIME_SHAPE = "regexp_full_match(time_text, '[0-9]{2}:[0-9]{2}')"

# SQL for DuckDB stating the same result: every raw row typed, plus an unconvertible flag.
TYPED_ROWS_WITH_FLAG_SQL = f"""
SELECT raw_id, batch_no, landed_at,
       nullif(invoice_id_text, '') AS invoice_id,
       upper(trim(branch_text, ' ')) AS branch,
       nullif(city_text, '') AS city,
       nullif(customer_type_text, '') AS customer_type,
       nullif(gender_text, '') AS gender,
       nullif(product_line_text, '') AS product_line,
       {_dec_sql('unit_price_text', 10, 2)} AS unit_price,
       CASE WHEN regexp_full_match(quantity_text, '[0-9]+') THEN TRY_CAST(quantity_text AS INTEGER) END AS quantity,
       {_dec_sql('tax_text', 10, 4)} AS tax_5_percent,
       {_dec_sql('total_text', 10, 4)} AS total,
       {_DATE_SQL} AS date,
       CASE WHEN {_TIME_SHAPE} AND {_TIME_OK} THEN time_text || ':00' END AS time,
       trim(payment_text, ' ') AS payment,
       {_dec_sql('cogs_text', 10, 2)} AS cogs,
       {_dec_sql('gross_margin_text', 10, 6)} AS gross_margin_percentage,
       {_dec_sql('gross_income_text', 10, 4)} AS gross_income,
       {_dec_sql('rating_text', 3, 1)} AS rating,
       ({_dec_bad_sql('unit_price_text', 10, 2)} OR {_dec_bad_sql('tax_text', 10, 4)}
        OR {_dec_bad_sql('total_text', 10, 4)} OR {_dec_bad_sql('cogs_text', 10, 2)}
        OR {_dec_bad_sql('gross_margin_text', 10, 6)} OR {_dec_bad_sql('gross_income_text', 10, 4)}
        OR {_dec_bad_sql('rating_text', 3, 1)}
        OR (regexp_full_match(quantity_text, '[0-9]+') AND TRY_CAST(quantity_text AS INTEGER) IS NULL)
        OR (({_US} OR {_ISO}) AND ({_DATE_SQL}) IS NULL)
        OR ({_TIME_SHAPE} AND NOT {_TIME_OK})) AS unconvertible
FROM invoice_raw
"""

PARSE_TYPED_ROWS_SQL = f"""
SELECT raw_id, batch_no, invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity,
       tax_5_percent, total, date, time, payment, cogs, gross_margin_percentage, gross_income, rating
FROM ({TYPED_ROWS_WITH_FLAG_SQL})
"""

_BAD_SQL = {
    "unit_price_text": _dec_bad_sql("unit_price_text", 10, 2),
    "quantity_text": "(regexp_full_match(quantity_text, '[0-9]+') AND TRY_CAST(quantity_text AS INTEGER) IS NULL)",
    "tax_text": _dec_bad_sql("tax_text", 10, 4),
    "total_text": _dec_bad_sql("total_text", 10, 4),
    "date_text": f"(({_US} OR {_ISO}) AND ({_DATE_SQL}) IS NULL)",
    "time_text": f"({_TIME_SHAPE} AND NOT {_TIME_OK})",
    "cogs_text": _dec_bad_sql("cogs_text", 10, 2),
    "gross_margin_text": _dec_bad_sql("gross_margin_text", 10, 6),
    "gross_income_text": _dec_bad_sql("gross_income_text", 10, 4),
    "rating_text": _dec_bad_sql("rating_text", 3, 1),
}

CONVERSION_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT raw_id, batch_no, '{col}' AS column_name, {col} AS text FROM invoice_raw "
    f"WHERE invoice_id_text <> '' AND {bad}"
    for col, bad in _BAD_SQL.items()
)

DATE_SHAPE_COUNTS_SQL = f"""
SELECT batch_no,
       CASE WHEN {_US} THEN 'us' WHEN {_ISO} THEN 'iso' WHEN date_text = '' THEN 'empty' ELSE 'other' END AS shape,
       count(*) AS rows, count(*) FILTER (WHERE {_BAD_SQL['date_text']}) AS unconvertible
FROM invoice_raw GROUP BY 1, 2
"""

LATE_ROWS_PER_BATCH_SQL = f"""
WITH t AS (SELECT batch_no, CAST(landed_at AS DATE) - ({_DATE_SQL}) AS lag FROM invoice_raw)
SELECT batch_no, count(lag) AS dated_rows, count(*) FILTER (WHERE lag > 7) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM t GROUP BY batch_no
"""
