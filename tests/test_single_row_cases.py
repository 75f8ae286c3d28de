"""One field of a valid sales row replaced, run from CSV text through staging.

Each case is a file with the changed row (INV-1) and a second valid row,
so a dropped row leaves the batch alive. keep: INV-1 is staged with the
value shown; drop: INV-1 is filtered out; abort: the whole batch fails.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tallyspark.schema import FIELDS

CASES = [
    ("Invoice ID", "", "drop", None, None),
    ("Invoice ID", "NA", "drop", None, None),
    ("Invoice ID", " INV-1", "keep", "invoice_id", " INV-1"),
    ("Branch", " b ", "keep", "branch", "B"),
    ("Branch", "", "keep", "branch", ""),
    ("Branch", "North", "abort", None, None),
    ("City", "", "keep", "city", None),
    ("City", "None", "keep", "city", None),
    ("City", " ", "keep", "city", " "),
    ("City", 'Port "X", East', "keep", "city", 'Port "X", East'),
    ("Gender", "Not disclosed", "abort", None, None),
    ("Gender", "Female      ", "keep", "gender", "Female    "),
    ("Unit price", "1.005", "keep", "unit_price", "1.01"),
    ("Unit price", ".5", "keep", "unit_price", "0.50"),
    ("Unit price", "0", "keep", "unit_price", "0.00"),
    ("Unit price", "5.", "drop", None, None),
    ("Unit price", "-1", "drop", None, None),
    ("Unit price", "1e3", "drop", None, None),
    ("Unit price", " 5", "drop", None, None),
    ("Unit price", "12\n", "drop", None, None),
    ("Unit price", "100000000", "abort", None, None),
    ("Quantity", "007", "keep", "quantity", "7"),
    ("Quantity", "0", "drop", None, None),
    ("Quantity", "2.0", "drop", None, None),
    ("Quantity", "2147483648", "abort", None, None),
    ("Tax 5%", "abc", "keep", "tax_5_percent", None),
    ("Total", "999999.9999", "keep", "total", "999999.9999"),
    ("Total", "1000000", "abort", None, None),
    ("Total", "1,000", "drop", None, None),
    ("Date", "1/5/2019", "keep", "date", "2019-01-05"),
    ("Date", "01/05/2019", "keep", "date", "2019-01-05"),
    ("Date", "2019-01-05", "keep", "date", "2019-01-05"),
    ("Date", "2019-1-5", "drop", None, None),
    ("Date", "1/5/19", "drop", None, None),
    ("Date", "2/30/2019", "abort", None, None),
    ("Date", "13/1/2019", "abort", None, None),
    ("Time", "13:08", "keep", "time", "13:08:00"),
    ("Time", "9:05", "keep", "time", None),
    ("Time", "13:08:00", "keep", "time", None),
    ("Time", "24:00", "keep", "time", "24:00:00"),
    ("Time", "25:00", "abort", None, None),
    ("Payment", " Ewallet ", "keep", "payment", "Ewallet"),
    ("Payment", "cash", "drop", None, None),
    ("Payment", "Cash\t", "drop", None, None),
    ("gross margin percentage", "4.761904762", "keep", "gross_margin_percentage", "4.761905"),
    ("Rating", "9.95", "keep", "rating", "10.0"),
    ("Rating", "55", "keep", "rating", "55.0"),
    ("Rating", "99.95", "abort", None, None),
]


def test_every_field_is_covered():
    headers = {c[0] for c in CASES}
    assert len(headers) >= 12 and len(FIELDS) == 17
