"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt

from tallyspark.schema import CSV_HEADER_TO_RAW, RAW_TEXT_COLUMNS

# A made-up valid sales row, as CSV header -> text.
BASE_ROW = {
    "Invoice ID": "INV-1", "Branch": "A", "City": "Northton", "Customer type": "Member",
    "Gender": "Female", "Product line": "Garden", "Unit price": "12.50", "Quantity": "4",
    "Tax 5%": "2.5", "Total": "52.5", "Date": "1/5/2019", "Time": "13:08", "Payment": "Cash",
    "cogs": "50", "gross margin percentage": "4.761904762", "gross income": "2.5", "Rating": "9.1",
}

RAW_OF_HEADER = dict(CSV_HEADER_TO_RAW)


def csv_field(text: str) -> str:
    """Quote a field when it holds a comma, quote or newline."""
    if any(ch in text for ch in ',"\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def csv_lines(rows: list[dict], headers: list[str] | None = None) -> list[str]:
    """Physical lines of a CSV file with a header line."""
    headers = headers or [h for h, _ in CSV_HEADER_TO_RAW]
    text = ",".join(csv_field(h) for h in headers) + "\n"
    text += "\n".join(",".join(csv_field(r.get(h, "")) for h in headers) for r in rows)
    return text.split("\n")


def raw_row(batch_no: int, raw_id: int, landed: dt.datetime | None = None, **overrides) -> dict:
    """A raw table row from BASE_ROW, with raw column overrides."""
    row = {RAW_OF_HEADER[h]: v for h, v in BASE_ROW.items()}
    row.update(overrides)
    row.update(raw_id=raw_id, batch_no=batch_no, landed_at=landed or dt.datetime(2024, 1, batch_no % 28 + 1, 2, 0),
               source_file=f"till-{batch_no}.csv")
    return row


RAW_DDL = ("raw_id bigint, batch_no bigint, landed_at timestamp_ntz, source_file string, "
           + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS))


def raw_df(spark, rows: list[dict]):
    cols = ["raw_id", "batch_no", "landed_at", "source_file", *RAW_TEXT_COLUMNS]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], RAW_DDL)
