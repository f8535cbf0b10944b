from datetime import datetime

import pytest
from ebbwatch.plans.reports import sheets_to_segment_report
from ebbwatch.schemas import DISTRIBUTOR
from ebbwatch.sources.database import Database
from ebbwatch.sources.tables import read_table
from tests.helpers import assert_same_rows, read, sql, table, to_sorted_tuples, write

NOON = datetime(2011, 1, 1, 12)


def write_sheets(source: str, rows: list[tuple]) -> str:
    write(source, "sheet_year_one", rows)
    return write(source, "sheet_year_two", [])


def test_database_supports_overwrite_append_and_partitioned_read(spark, odd):
    database = Database.configured(spark, connections=3)
    distributors_df = read_table(spark, odd, "distributors")
    for mode in ("overwrite", "overwrite", "append"):
        database.write("distributors", distributors_df, mode)
    stored_df = database.read("distributors", DISTRIBUTOR, split_by="total_orders")
    assert stored_df.rdd.getNumPartitions() == 3
    assert_same_rows(stored_df, distributors_df.union(distributors_df))


def test_copy_retries_after_duplicate_inserts(spark, odd, monkeypatch):
    original_write = Database.write
    writes_per_attempt = [2, 1]

    def write_with_duplicates(database, table_name, df):
        for mode in ("overwrite", "append")[: writes_per_attempt.pop(0)]:
            original_write(database, table_name, df, mode)

    monkeypatch.setattr(Database, "write", write_with_duplicates)
    distributors_df = read_table(spark, odd, "distributors")
    assert_same_rows(
        Database.configured(spark).copy(
            "distributors", distributors_df, split_by="total_orders"
        ),
        distributors_df,
    )


def test_copy_round_trips_empty_table(spark, odd):
    empty_df = read_table(spark, odd, "distributors").limit(0)
    assert (
        Database.configured(spark)
        .copy("distributors", empty_df, split_by="total_orders")
        .isEmpty()
    )
