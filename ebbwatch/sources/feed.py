"""Strict parsing of the line feed, where every record is one CSV line.

`from_csv` tolerates stray quotes, pads short records and trims numbers, so malformed records would pass as
valid. Fields are matched against the RFC 4180 grammar instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    when,
)

from ebbwatch.functions.columns import with_columns_no_inline
from ebbwatch.functions.text import parse_ledger_timestamp
from ebbwatch.schemas import RAW_LINE

# Matches one field and its trailing comma. Possessive quantifiers keep matching linear on very long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_feed(records_df: DataFrame) -> DataFrame:
    """Parse `payload`, adding `status` and the eight line columns. Also supports streaming DataFrames.

    The status is 'bad_record' unless the payload has eight correctly quoted fields, 'bad_value' if a number or
    the timestamp fails to parse, and otherwise 'ok'. The line columns are null unless the status is 'ok'.
    """
    tokenized_df = with_columns_no_inline(
        records_df,
        fields=regexp_extract_all(concat("payload", lit(",")), lit(_FIELD_PATTERN), 1),
    )
    unquoted_df = tokenized_df.withColumns(
        {name: _unquote(get("fields", index)) for index, name in enumerate(RAW_LINE)}
    )

    quantity = col("quantity")
    price = col("unit_price")
    typed_columns = {
        "quantity": when(
            quantity.rlike(_NUMBER_PATTERN),
            substring_index(quantity, ".", 1).try_cast("int"),
        ),
        "invoice_date": parse_ledger_timestamp(col("invoice_date")),
        "unit_price": when(price.rlike(_NUMBER_PATTERN), price.try_cast("double")),
    }
    line = struct(
        *(typed_columns.get(name, col(name)).alias(name) for name in RAW_LINE)
    )
    typed_df = with_columns_no_inline(unquoted_df, line=line)

    is_well_formed = expr(
        f"size(fields) = {len(RAW_LINE)} AND array_join(fields, ',') = payload"
    )
    has_invalid_value = expr(
        " OR ".join(
            f"({name} IS NOT NULL AND line.{name} IS NULL)" for name in typed_columns
        )
    )
    status = when(
        is_well_formed, when(has_invalid_value, "bad_value").otherwise("ok")
    ).otherwise("bad_record")
    value_exprs = (
        f"IF(status = 'ok', line.{name}, NULL) AS {name}" for name in RAW_LINE
    )
    return with_columns_no_inline(typed_df, status=status).selectExpr(
        *records_df.columns, "status", *value_exprs
    )


def select_well_formed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw line columns of successfully parsed records."""
    return parsed_df.filter("status = 'ok'").select(*RAW_LINE)


def malformed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their payload and status."""
    return parsed_df.filter("status != 'ok'").drop(*RAW_LINE)


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
