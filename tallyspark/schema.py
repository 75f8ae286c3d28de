"""The sales record: raw text columns, typed columns and the merge policy.

Only this module knows the shape of a sales row; every operator takes
column names from here or as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# CSV header of each sales field and the all-text raw column it lands in,
# in the order of the till export.
CSV_HEADER_TO_RAW = (
    ("Invoice ID", "invoice_id_text"),
    ("Branch", "branch_text"),
    ("City", "city_text"),
    ("Customer type", "customer_type_text"),
    ("Gender", "gender_text"),
    ("Product line", "product_line_text"),
    ("Unit price", "unit_price_text"),
    ("Quantity", "quantity_text"),
    ("Tax 5%", "tax_text"),
    ("Total", "total_text"),
    ("Date", "date_text"),
    ("Time", "time_text"),
    ("Payment", "payment_text"),
    ("cogs", "cogs_text"),
    ("gross margin percentage", "gross_margin_text"),
    ("gross income", "gross_income_text"),
    ("Rating", "rating_text"),
)

REQUIRED_HEADERS = tuple(h for h, _ in CSV_HEADER_TO_RAW)
RAW_TEXT_COLUMNS = tuple(r for _, r in CSV_HEADER_TO_RAW)

# Field texts that the CSV reader treats as missing and lands as ''
# (the empty string included), matched on the whole field.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Payment names the staging table accepts, compared exactly.
ALLOWED_PAYMENTS = ("Cash", "Credit card", "Ewallet")


@dataclass(frozen=True)
class Field:
    """One typed sales column.

    kind is one of: key, text (blank becomes NULL), code (trimmed and
    upper-cased), trimmed (spaces trimmed), decimal, int, date, time.
    limit is the character limit of the staging column, if any.
    """

    name: str
    raw: str
    kind: str
    dtype: T.DataType
    limit: int | None = None

    @property
    def precision(self) -> int:
        return self.dtype.precision if isinstance(self.dtype, T.DecimalType) else 0

    @property
    def scale(self) -> int:
        return self.dtype.scale if isinstance(self.dtype, T.DecimalType) else 0


FIELDS = (
    Field("invoice_id", "invoice_id_text", "key", T.StringType(), 50),
    Field("branch", "branch_text", "code", T.StringType(), 1),
    Field("city", "city_text", "text", T.StringType(), 100),
    Field("customer_type", "customer_type_text", "text", T.StringType(), 50),
    Field("gender", "gender_text", "text", T.StringType(), 10),
    Field("product_line", "product_line_text", "text", T.StringType(), 100),
    Field("unit_price", "unit_price_text", "decimal", T.DecimalType(10, 2)),
    Field("quantity", "quantity_text", "int", T.IntegerType()),
    Field("tax_5_percent", "tax_text", "decimal", T.DecimalType(10, 4)),
    Field("total", "total_text", "decimal", T.DecimalType(10, 4)),
    Field("date", "date_text", "date", T.DateType()),
    Field("time", "time_text", "time", T.StringType()),
    Field("payment", "payment_text", "trimmed", T.StringType(), 50),
    Field("cogs", "cogs_text", "decimal", T.DecimalType(10, 2)),
    Field("gross_margin_percentage", "gross_margin_text", "decimal", T.DecimalType(10, 6)),
    Field("gross_income", "gross_income_text", "decimal", T.DecimalType(10, 4)),
    Field("rating", "rating_text", "decimal", T.DecimalType(3, 1)),
)

FIELD_BY_NAME = {f.name: f for f in FIELDS}
KEY = "invoice_id"
TYPED_COLUMNS = tuple(f.name for f in FIELDS)
NON_KEY_COLUMNS = tuple(f.name for f in FIELDS if f.name != KEY)

# Columns a merge overwrites from the incoming batch when the invoice is
# already in the fact; every other column keeps its first-loaded value.
UPDATED_COLUMNS = (
    "branch", "city", "customer_type", "product_line", "unit_price",
    "quantity", "total", "payment", "rating",
)
KEPT_COLUMNS = tuple(c for c in NON_KEY_COLUMNS if c not in UPDATED_COLUMNS)

# Character limits of the staging text columns.
LENGTH_LIMITS = {f.name: f.limit for f in FIELDS if f.limit is not None}

LOADED_AT = "loaded_at"
FACT_COLUMNS = TYPED_COLUMNS + (LOADED_AT,)


def typed_schema() -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dtype, True) for f in FIELDS])


def fact_schema() -> T.StructType:
    return T.StructType(
        typed_schema().fields + [T.StructField(LOADED_AT, T.TimestampNTZType(), True)]
    )


def raw_schema() -> T.StructType:
    """Landed raw rows of one ingest: arrival number plus 17 text columns."""
    return T.StructType(
        [T.StructField("raw_id", T.LongType(), False)]
        + [T.StructField(c, T.StringType(), False) for c in RAW_TEXT_COLUMNS]
    )


def audit_schema() -> T.StructType:
    return T.StructType([
        T.StructField("batch_no", T.LongType(), True),
        T.StructField("seq", T.IntegerType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("step_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("staging_cnt", T.LongType(), True),
        T.StructField("dw_cnt", T.LongType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("log_time", T.TimestampNTZType(), False),
    ])
