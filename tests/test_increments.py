from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from ebbwatch.plans.increments import (
    append_feed_lines,
    distributor_upsert,
    incremental_feature_refresh,
)
from ebbwatch.sources.batches import BatchTables
from tests import odd_tables
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    run_reference_query,
    read,
    sql,
    inject_crash,
    to_sorted_tuples,
    write,
)


def test_distributor_upsert_is_atomic_and_idempotent(spark, odd, target, monkeypatch):
    inject_crash(monkeypatch, BatchTables, "replace", "distributors", skip=1)
    with pytest.raises(SimulatedCrash):
        distributor_upsert(spark, odd, target)
    assert_same_rows(
        BatchTables(spark, target).read("distributors"), read(odd, "distributors")
    )

    distributor_upsert(spark, odd, target)
    assert_same_rows(
        distributor_upsert(spark, odd, target),
        run_reference_query("distributor_upsert", odd),
    )


def sale(invoice_no: int, day: str = "2011-12-31") -> tuple:
    return (
        invoice_no,
        datetime(2012, 1, 1),
        f"new {invoice_no},P,Pen,1,{day} 14:05:00,5.00,7001,X",
    )


def test_incremental_feed_appends_each_record_exactly_once(spark, tmp_path, target):
    source = tmp_path / "100% new"
    write(source, "order_lines", odd_tables.make_line_rows())
    write(source, "distributors", odd_tables.make_distributor_rows())

    def ingest_and_list_invoices(file_name: str, *invoice_nos: int) -> list[str]:
        lines_df = append_feed_lines(
            spark,
            write(source, "line_feed", list(map(sale, invoice_nos)), file_name),
            target,
        )
        return [
            line.invoice_no
            for line in lines_df.filter("is_new").orderBy("id").collect()
        ]

    assert ingest_and_list_invoices("empty") == []
    assert ingest_and_list_invoices("first", 1) == ["new 1"]
    assert ingest_and_list_invoices("second", 2) == ["new 1", "new 2"]
    assert ingest_and_list_invoices("first again", 1) == ["new 1", "new 2"]
    assert ingest_and_list_invoices("second", 2, 3) == ["new 1", "new 2", "new 3"]
    assert ingest_and_list_invoices("first", 4) == ["new 1", "new 2", "new 3", "new 4"]


def test_distinct_batches_with_equal_totals_are_both_applied(spark, source, target):
    write(source, "distributors", [])
    write(source, "sheet_year_two", [])
    for invoice_no in "121":
        write(
            source,
            "sheet_year_one",
            [(invoice_no, "P", "Pen", 1, datetime(2011, 5, 5), 5.0, "D", "X")],
        )
        [row] = distributor_upsert(spark, source, target).collect()
    assert (row.total_orders, row.total_revenue) == (2, Decimal("10.00"))
