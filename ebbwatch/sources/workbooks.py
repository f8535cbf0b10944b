"""Read ledger workbooks into raw lines in parallel, with each task processing one file at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, get, when
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.functions.text import parse_ledger_timestamp
from ebbwatch.runtime import ship_package, spread
from ebbwatch.schemas import RAW_LINE
from ebbwatch.sources import files, xlsx
from ebbwatch.sources.tables import read_table

# Expected ledger sheet names, and column headers in `RAW_LINE` order.
SHEET_NAMES = ("Year 2009-2010", "Year 2010-2011")
HEADERS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

# Excel serial dates count days from this epoch. The valid range covers the years 1 to 9999.
_SERIAL_EPOCH = "TIMESTAMP_NTZ '1899-12-30 00:00:00'"
_SERIAL_SECONDS = (-693_593 * 86_400, 2_958_466 * 86_400 - 1)

_ROWS_PER_BATCH = 10_000

_UNPACKED_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "skip_reason": pa.string(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.struct({"text": pa.string(), "is_number": pa.bool_()})),
    }
)


def read_workbooks(spark: SparkSession, source: str) -> DataFrame:
    """Read the source's `workbooks` table, falling back to all .xlsx files under the source folder."""
    if files.exists(spark, files.table_path(source, "workbooks")):
        return read_table(spark, source, "workbooks")
    files_df = spark.read.load(
        source, format="binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "xxhash64(path) AS workbook_id", "path AS file_name", "content AS file_bytes"
    )


def scan_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Return one typed row per sheet row, plus one row with a `skip_reason` per unreadable file."""
    ship_package(workbooks_df.sparkSession)
    unpacked_df = spread(workbooks_df).mapInArrow(
        _unpack_workbooks, from_arrow_schema(_UNPACKED_SCHEMA)
    )
    converters = {
        "string": _parse_text,
        "int": _parse_int,
        "double": _parse_double,
        "timestamp_ntz": _parse_timestamp,
    }
    typed_columns = {
        name: converters[dtype](get("cells", index))
        for index, (name, dtype) in enumerate(RAW_LINE.items())
    }
    return unpacked_df.withColumns(typed_columns).drop("cells")


def select_scanned_lines(scanned_df: DataFrame) -> DataFrame:
    """Return the scanned raw lines with their source workbook, sheet and row number."""
    return scanned_df.where("skip_reason IS NULL").select(
        "workbook_id", "sheet_name", "row_no", *RAW_LINE
    )


def select_skipped_files(scanned_df: DataFrame) -> DataFrame:
    """Return the files that could not be read, with the reason for each."""
    skipped_df = scanned_df.where("skip_reason IS NOT NULL")
    return skipped_df.selectExpr("workbook_id", "file_name", "skip_reason AS reason")


def _unpack_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook in batch.to_struct_array():
            yield from _read_workbook_batches(**workbook.as_py())


def _read_workbook_batches(
    workbook_id: int, file_name: str, file_bytes: bytes | None
) -> list[pa.RecordBatch]:
    """Buffer a workbook as Arrow batches so it is never partially loaded. A sheet has at most 1,048,576 rows."""
    try:
        rows = xlsx.read_rows(file_bytes, SHEET_NAMES, HEADERS)
        return [
            _to_record_batch(workbook_id, *zip(*chunk))
            for chunk in batched(rows, _ROWS_PER_BATCH)
        ]
    except xlsx.UnreadableWorkbookError as error:
        return [
            pa.record_batch(
                [[workbook_id], [file_name], [str(error)], [None], [None], [None]],
                schema=_UNPACKED_SCHEMA,
            )
        ]


def _to_record_batch(
    workbook_id: int, sheet_names: Sequence, row_nos: Sequence, cells: Sequence
) -> pa.RecordBatch:
    nulls = pa.nulls(len(cells), pa.string())
    return pa.record_batch(
        [[workbook_id] * len(cells), nulls, nulls, sheet_names, row_nos, cells],
        schema=_UNPACKED_SCHEMA,
    )


def _parse_double(cell: Column) -> Column:
    return when(cell.is_number, cell.text.try_cast("double"))


def _parse_int(cell: Column) -> Column:
    return _parse_double(cell).try_cast("int")


def _parse_text(cell: Column) -> Column:
    """Return cell text with whole numbers as plain digits, since IDs are often stored as '17850.0' or '1.785E4'."""
    digits = when(
        _parse_double(cell) % 1 == 0, cell.text.try_cast("decimal(38,0)").cast("string")
    )
    return coalesce(digits, cell.text)


def _parse_timestamp(cell: Column) -> Column:
    seconds = F.round(_parse_double(cell) * 86_400)
    serial_timestamp = expr(_SERIAL_EPOCH) + expr(
        "INTERVAL 1 SECOND"
    ) * seconds.try_cast("bigint")
    return when(seconds.between(*_SERIAL_SECONDS), serial_timestamp).otherwise(
        parse_ledger_timestamp(cell.text)
    )
