"""Helpers for cleaning and parsing string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

# Every code point with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

_LEDGER_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. A plain `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def parse_ledger_timestamp(text: Column) -> Column:
    """Parse text formatted exactly like '2011-12-31 14:05:00' as `timestamp_ntz`; null if malformed or invalid."""
    return when(text.rlike(_LEDGER_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
