"""Unoptimized, row-by-row reference implementations of the feed parser and loader."""

import csv
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

from tests.helpers import read, table, to_sorted_tuples

NULL_FIELDS = (None,) * 8


def parse_record(payload: str | None) -> tuple:
    """Parse a payload into a status and eight fields. Python's CSV reader accepts quotes inside unquoted fields."""
    try:
        [fields] = csv.reader([payload or ""], strict=True)
    except csv.Error:
        return "bad_record", *NULL_FIELDS
    if len(fields) != 8:
        return "bad_record", *NULL_FIELDS
    try:
        parsers = (
            str,
            str,
            str,
            _parse_int,
            _parse_timestamp,
            lambda text: float(_parse_decimal(text)),
            str,
            str,
        )
        return "ok", *(
            parse(text) if text else None for parse, text in zip(parsers, fields)
        )
    except ValueError:
        return "bad_value", *NULL_FIELDS


def feed_to_sheets(source: str) -> dict[str, pa.Table]:
    """Convert the feed's well-formed lines to sheet tables so the sheet SQL definitions can run on them."""
    parsed = map(parse_record, read(source, "line_feed")["payload"].to_pylist())
    return to_sheets([fields for status, *fields in parsed if status == "ok"])


def to_sheets(rows) -> dict[str, pa.Table]:
    return {
        "sheet_year_one": table("sheet_year_one", rows),
        "sheet_year_two": table("sheet_year_two", []),
    }


def to_loaded_line(clean_line: tuple) -> tuple | None:
    """Convert a cleaned line to its stored form, or return None if it exceeds the schema's limits."""
    (
        invoice,
        stock_code,
        description,
        quantity,
        timestamp,
        price,
        distributor_id,
        country,
    ) = clean_line
    if (
        price > 1e9
        or any(len(text or "") > 20 for text in (invoice, stock_code, distributor_id))
        or len(country or "") > 100
    ):
        return None
    unit_price = Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if unit_price >= 10**8 or unit_price * quantity >= 10**10:
        return None
    return (
        invoice,
        distributor_id,
        stock_code,
        description,
        quantity,
        timestamp,
        unit_price,
        unit_price * quantity,
        country,
    )


def to_order_lines(loaded_lines: list[tuple]) -> pa.Table:
    return table(
        "order_lines",
        [(line_id, *line[:7], line[8]) for line_id, line in enumerate(loaded_lines)],
    )


def _parse_decimal(text: str) -> Decimal:
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        raise ValueError(text)
    return Decimal(text)


def _parse_int(text: str) -> int:
    if not -(2**31) <= int(_parse_decimal(text)) < 2**31:
        raise ValueError(text)
    return int(_parse_decimal(text))


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if str(parsed) != text:
        raise ValueError(text)
    return parsed
