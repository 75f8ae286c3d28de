"""Column-level rules: every function takes and returns ``Column``."""

from tallyspark.functions.parse import (
    blank_to_null,
    normalize_code,
    parse_date,
    parse_decimal,
    parse_int,
    parse_time,
    parse_field,
    trim_spaces,
)
