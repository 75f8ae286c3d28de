"""Constraint and key checks on made-up tables that break every rule."""

import datetime as dt
from decimal import Decimal

from tallyspark.operators.quality import constraint_violations, duplicate_keys
from tallyspark.schema import typed_schema

SOUND = {"invoice_id": "A", "branch": "A", "unit_price": Decimal("1.00"), "quantity": 1, "total": Decimal("1.0000"),
         "date": dt.date(2024, 1, 1), "payment": "Cash"}


def staged(spark, *changes):
    names = typed_schema().fieldNames()
    return spark.createDataFrame([tuple({**SOUND, **change}.get(c) for c in names) for change in changes], typed_schema())


def test_every_broken_constraint_is_counted(spark):
    rows = staged(
        spark, {}, {"invoice_id": "B"}, {"invoice_id": "B"}, {"invoice_id": "B"}, {"invoice_id": None}, {"invoice_id": None},
        {"invoice_id": "C", "unit_price": None, "quantity": None, "total": None, "date": None, "payment": None},
        {"invoice_id": "D", "unit_price": Decimal("-0.01"), "quantity": 0, "total": Decimal("-1"), "payment": "cash"},
        {"invoice_id": "E", "quantity": -3, "payment": "Cash "},
    )
    assert {r.constraint_name: r.violations for r in constraint_violations(rows).collect()} == {
        "invoice_id_not_null": 2, "invoice_id_unique": 3, "unit_price_not_null": 1, "unit_price_non_negative": 1,
        "quantity_not_null": 1, "quantity_positive": 2, "total_not_null": 1, "total_non_negative": 1,
        "date_not_null": 1, "payment_allowed": 2,
    }
    assert {r.violations for r in constraint_violations(rows.limit(0)).collect()} == {0}


def test_repeated_keys_are_listed_with_their_rows(spark):
    rows = staged(spark, {}, {"invoice_id": "B"}, {"invoice_id": "B"}, {"invoice_id": "B "}, {"invoice_id": None}, {"invoice_id": None})
    assert {(r.invoice_id, r.cnt) for r in duplicate_keys(rows).collect()} == {("B", 2), (None, 2)}
