"""Typing rules for raw sales text.

Each parser returns a ``Parsed`` pair: the typed value, and a flag that is
true when the text has the right shape but cannot be converted (a value
that overflows its decimal, a 30th of February, 25:00). Text of the wrong
shape is simply NULL; a well-shaped unconvertible value is NULL too, but the
flag lets the batch gate fail the whole batch, as the warehouse would.

All expressions are built-in Spark functions, safe under ANSI mode: casts
are ``try_cast`` and ``make_date`` is only reached for valid parts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.schema import Field

# Whole-text shapes. \A and \z anchor at the very ends: '$' would also
# accept a trailing newline.
DECIMAL_SHAPE = r"\A[0-9]*\.?[0-9]+\z"
INT_SHAPE = r"\A[0-9]+\z"
US_DATE_SHAPE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
ISO_DATE_SHAPE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
TIME_SHAPE = r"\A([0-9]{2}):([0-9]{2})\z"


class Parsed(NamedTuple):
    value: Column
    unconvertible: Column


def _false() -> Column:
    return F.lit(False)


def blank_to_null(c: Column) -> Column:
    """'' becomes NULL; nothing is trimmed."""
    return F.nullif(c, F.lit(""))


def normalize_code(c: Column) -> Column:
    """Code columns: spaces trimmed at both ends, upper-cased."""
    return F.upper(F.trim(c))


def trim_spaces(c: Column) -> Column:
    """Spaces (U+0020) trimmed at both ends; tabs and case are kept."""
    return F.trim(c)


def parse_decimal(c: Column, precision: int, scale: int) -> Parsed:
    """Unsigned plain decimal, rounded half away from zero to ``scale``."""
    shaped = c.rlike(DECIMAL_SHAPE)
    value = F.when(shaped, c.try_cast(T.DecimalType(precision, scale)))
    return Parsed(value, shaped & value.isNull())


def parse_int(c: Column) -> Parsed:
    """Digits only; '007' is 7; above 2147483647 cannot be converted."""
    shaped = c.rlike(INT_SHAPE)
    value = F.when(shaped, c.try_cast(T.IntegerType()))
    return Parsed(value, shaped & value.isNull())


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def parse_date(c: Column) -> Parsed:
    """M/D/YYYY (1- or 2-digit month and day) or YYYY-MM-DD.

    ISO text is first rewritten as M/D/Y, so one shape test and one split
    serve both forms.
    """
    norm = F.regexp_replace(c, ISO_DATE_SHAPE, "$2/$3/$1")
    shaped = norm.rlike(US_DATE_SHAPE)
    parts = F.split(norm, "/")
    m = F.get(parts, 0).try_cast(T.IntegerType())
    d = F.get(parts, 1).try_cast(T.IntegerType())
    y = F.get(parts, 2).try_cast(T.IntegerType())
    valid = (y >= 1) & m.between(1, 12) & (d >= 1) & (d <= _days_in_month(y, m))
    value = F.when(shaped & valid, F.make_date(y, m, d))
    return Parsed(value, shaped & ~valid)


def parse_time(c: Column) -> Parsed:
    """Exactly HH:MM, 00:00 to 23:59 or 24:00; output as HH:MM:00."""
    shaped = c.rlike(TIME_SHAPE)
    h = F.substring(c, 1, 2).try_cast(T.IntegerType())
    mi = F.substring(c, 4, 2).try_cast(T.IntegerType())
    valid = ((h <= 23) & (mi <= 59)) | (c == F.lit("24:00"))
    value = F.when(shaped & valid, F.concat(c, F.lit(":00")))
    return Parsed(value, shaped & ~valid)


def parse_field(field: Field, c: Column | None = None) -> Parsed:
    """Typed value and unconvertible flag of one sales field."""
    c = F.col(field.raw) if c is None else c
    if field.kind in ("key", "text"):
        return Parsed(blank_to_null(c), _false())
    if field.kind == "code":
        return Parsed(normalize_code(c), _false())
    if field.kind == "trimmed":
        return Parsed(trim_spaces(c), _false())
    if field.kind == "decimal":
        return parse_decimal(c, field.precision, field.scale)
    if field.kind == "int":
        return parse_int(c)
    if field.kind == "date":
        return parse_date(c)
    if field.kind == "time":
        return parse_time(c)
    raise ValueError(f"unknown field kind {field.kind!r}")


def date_shape(c: Column) -> Column:
    """'us', 'iso', 'empty' or 'other', judged on the whole text."""
    return (
        F.when(c.rlike(US_DATE_SHAPE), F.lit("us"))
        .when(c.rlike(ISO_DATE_SHAPE), F.lit("iso"))
        .when(c == F.lit(""), F.lit("empty"))
        .otherwise(F.lit("other"))
    )
