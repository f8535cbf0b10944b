from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ebbwatch.plans.features import distributor_features
from ebbwatch.sources import files
from ebbwatch.sources.batches import BatchTables
from ebbwatch.streaming import arrivals, jobs
from tests import by_hand, odd_tables
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    read,
    inject_crash,
    to_sorted_tuples,
    write,
)


def add_source_files(
    source: str, table_name: str, rows: list[tuple], *parts: int
) -> None:
    """Add files to a streaming source table, each with a third of the rows. Duplicates land in different files."""
    for part in parts:
        write(
            source,
            table_name,
            rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3],
            f"part-{part}",
        )


def run_with_crash_recovery(job, spark, source, target, monkeypatch, table_name, rows):
    """Crash the job after it writes its first batch but before Spark commits, then add more rows and restart it."""
    add_source_files(source, table_name, rows, 1, 2)
    inject_crash(monkeypatch, files, "write_json", "-batch-0")
    with pytest.raises(StreamingQueryException):
        job(spark, source, target)
    add_source_files(source, table_name, rows, 0)
    return job(spark, source, target)


def test_single_file_source_allows_redelivery_but_rejects_changes(
    spark, source, target
):
    lines = odd_tables.make_line_rows()
    first = to_sorted_tuples(
        jobs.stream_order_summary(
            spark, write(source, "order_lines", lines[:2]), target
        )
    )
    assert (
        to_sorted_tuples(
            jobs.stream_order_summary(
                spark, write(source, "order_lines", lines[1::-1]), target
            )
        )
        == first
    )
    with pytest.raises(ValueError, match="has changed"):
        jobs.stream_order_summary(
            spark, write(source, "order_lines", lines[:5]), target
        )


def test_order_summary_aggregates_orders_across_batches(
    spark, odd, source, target, monkeypatch
):
    lines = odd_tables.make_line_rows()
    summary_df = run_with_crash_recovery(
        jobs.stream_order_summary,
        spark,
        source,
        target,
        monkeypatch,
        "order_lines",
        lines,
    )
    assert_same_rows(summary_df, run_reference_query("order_summary", odd))


def test_streaming_distributor_upsert_matches_batch_upsert(
    spark, odd, source, target, monkeypatch
):
    write(source, "distributors", odd_tables.make_distributor_rows())
    records = odd_tables.make_feed_rows()
    merged_df = run_with_crash_recovery(
        jobs.stream_distributor_upsert,
        spark,
        source,
        target,
        monkeypatch,
        "line_feed",
        records,
    )

    raw_rows = to_sorted_tuples(by_hand.feed_to_sheets(odd)["sheet_year_one"])
    valid_rows = [
        row for row in raw_rows if row[3] and row[5] and by_hand.to_loaded_line(row)
    ]
    expected = run_reference_query(
        "distributor_upsert", odd, **by_hand.to_sheets(valid_rows)
    )
    assert_same_rows(merged_df, expected.drop(["created_at", "change_kind"]))


def test_upsert_preserves_created_at_when_new_distributor_orders_again(
    spark, source, target
):
    def upsert_and_read(invoice_no: int):
        csv_line = f"{invoice_no},P,Pen,1,2011-12-31 14:05:00,2.5,newcomer,X"
        write(
            source,
            "line_feed",
            [(invoice_no, datetime(2012, 1, 1), csv_line)],
            f"part-{invoice_no}",
        )
        jobs.stream_distributor_upsert(spark, source, target)
        return (
            BatchTables(spark, target)
            .read("distributors")
            .filter("distributor_id = 'newcomer'")
            .first()
        )

    write(source, "distributors", odd_tables.make_distributor_rows())
    inserted = upsert_and_read(1)
    updated = upsert_and_read(2)
    assert (updated.total_orders, updated.created_at) == (2, inserted.created_at)


def test_alerts_are_raised_closed_corrected_and_withdrawn(spark, source, target):
    def process_sales(*sales: tuple[str, str]) -> list[tuple]:
        rows = [
            (0, "1", buyer, "P", "", 1, datetime.fromisoformat(day), Decimal(1), None)
            for buyer, day in sales
        ]
        alerts_df = jobs.stream_lapse_alerts(
            spark, write(source, "order_lines", rows, sales[0][1]), target
        )
        assert_same_rows(
            alerts_df,
            run_reference_query(
                "stream_lapse_alerts", order_lines=read(source, "order_lines")
            ),
        )
        tables = BatchTables(spark, target)
        events = tables.latest("alert_events").collect()
        assert tables.latest("lapse_alerts").count() == len(events)
        return sorted(
            (row.distributor_id, str(row.last_order_date), row.event) for row in events
        )

    assert process_sales(("A", "2011-01-01"), ("B", "2011-05-01")) == [
        ("A", "2011-01-01", "raised")
    ]
    assert process_sales(("A", "2011-06-01")) == [("A", "2011-01-01", "closed")]
    assert process_sales(("A", "2011-04-02")) == [("A", "2011-01-01", "corrected")]
    assert process_sales(("A", "2011-04-01")) == [("A", "2011-01-01", "withdrawn")]
    # C's orders advance the snapshot date to B's inactivity threshold, one day past it, and then further.
    assert process_sales(("C", "2011-07-29")) == []
    assert process_sales(("C", "2011-07-30")) == [("B", "2011-05-01", "raised")]
    assert process_sales(("C", "2011-08-15")) == []


def test_order_summary_caps_backlog_batch_count_and_is_stateless(
    spark, odd, source, target, monkeypatch
):
    monkeypatch.setattr(arrivals, "core_count", lambda _: 1)
    for part in range(15):
        write(
            source, "order_lines", odd_tables.make_line_rows()[part::15], f"part-{part}"
        )
    assert_same_rows(
        jobs.stream_order_summary(spark, source, target),
        run_reference_query("order_summary", odd),
    )
    checkpoint_dir = Path(target, "checkpoints", "order_summary")
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) == arrivals.BACKLOG_BATCHES
    assert not list(checkpoint_dir.glob("state/*"))


def test_order_summary_rejects_incompatible_target(spark, odd, target):
    tables = BatchTables(spark, target)
    with tables.batch("elsewhere"):
        tables.replace("order_summary", spark.range(1))
    with pytest.raises(ValueError, match="new target"):
        jobs.stream_order_summary(spark, odd, target)
