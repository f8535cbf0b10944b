"""Jobs that incrementally load new transactions into stored tables.

On its first run against a target, each job copies or derives its initial state from the source. Each batch is
committed atomically and skipped if already processed, so runs are idempotent and the feed may grow between them.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit, year, zeroifnull

from ebbwatch.catalog import job
from ebbwatch.operators import cleaning, dimension, orders, running_totals
from ebbwatch.operators.features import PERIOD_DAYS
from ebbwatch.operators.ranking import with_sequential_ids
from ebbwatch.plans.loading import clean_transactions
from ebbwatch.runtime import run_in_parallel, materialize, spread
from ebbwatch.schemas import DISTRIBUTOR, ID, LABEL
from ebbwatch.sources import feed
from ebbwatch.sources.batches import INITIAL_BATCH, BatchTables, fingerprint
from ebbwatch.sources.deliveries import ingest_new_records
from ebbwatch.sources.tables import Target, read_table

# Exclusive end of the period covered by the yearly sheets.
LEDGER_CUTOFF = datetime(2011, 12, 1, tzinfo=UTC)

MONTH = "order_month"


@job
def append_feed_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append cleaned feed lines to `order_lines`, continuing its ID sequence and inserting missing distributors.

    Returns the full table, with `is_new` flagging the lines that came from the feed.
    """
    tables = Target(spark, target).batch_tables()
    _init_distributor_dimension(spark, source, tables)
    if "order_lines" not in tables:
        with tables.batch(INITIAL_BATCH):
            lines = cleaning.with_line_revenue(read_table(spark, source, "order_lines"))
            tables.replace("order_lines", lines.withColumn("is_new", lit(False)))
            _save_last_line_id(tables, or_else=0)
    ingest_new_records(spark, source, tables, "lines", partial(_append_records, tables))
    return tables.read("order_lines")


@job
def distributor_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = LEDGER_CUTOFF,
) -> DataFrame:
    """Upsert the distributor dimension, adding the sheets' transaction totals and recording each row's change type.

    Batches are identified by a fingerprint of their cleaned lines, so different lines with equal totals still load.
    """
    tables = Target(spark, target).batch_tables()
    _init_distributor_dimension(spark, source, tables)
    lines = clean_transactions(spark, source)
    batch_id = f"trade-{fingerprint(lines)}"
    if not tables.has_taken(batch_id):
        with tables.batch(batch_id):
            existing_df = tables.read("distributors").select(*DISTRIBUTOR)
            tables.replace(
                "distributors",
                dimension.upsert_dimension(
                    existing_df, dimension.build_dimension(lines), load_time
                ),
            )
    return tables.read("distributors")


@job
def incremental_feature_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the order summary and features from the feed, without rescanning historical lines.

    A batch of any size reads the orders in its own months and the last 180 days, plus one row per distributor, and
    looks up its invoices and products. Returns the features, with the prior label as `previous_churned`.
    """
    tables = Target(spark, target).batch_tables()
    if "distributor_features" not in tables:
        with tables.batch(INITIAL_BATCH):
            _add_sales(
                tables, orders.to_sales(read_table(spark, source, "order_lines"))
            )

    def process_batch(records: DataFrame) -> None:
        raw_lines = feed.select_well_formed_lines(feed.parse_feed(spread(records)))
        _add_sales(tables, orders.to_sales(cleaning.loadable_lines(raw_lines)))

    ingest_new_records(spark, source, tables, "features", process_batch)
    return tables.read("distributor_features")


def append_order_lines(tables: BatchTables, lines: DataFrame) -> None:
    """Append to `order_lines`, continuing its gapless ID sequence without scanning the table."""
    last_id = tables.read("last_line_id").first().id if "last_line_id" in tables else 0
    tables.append("order_lines", with_sequential_ids(lines, "id", last_id + 1))
    _save_last_line_id(tables, or_else=last_id)


def append_to_orders(
    tables: BatchTables, table: str, df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Append sales or items by month. Return the written rows and their orders' prior rows (None for a new table).

    Existing orders that gain rows are looked up in `order_summary` and written to `extended_orders`. This gives Spark
    an accurate size estimate, so it can select their rows without shuffling the rest.
    """
    existing_df = tables.read(table) if table in tables else None
    tables.append(table, _with_order_month(df), MONTH)
    appended_df = tables.latest(table)
    if existing_df is None:
        return appended_df, None
    # Safe to collect: there is at most one row per calendar month.
    month_filter = col(MONTH).isin(
        [month for (month,) in appended_df.select(MONTH).distinct().collect()]
    )
    existing_orders = tables.written("order_summary").filter(month_filter)
    tables.replace(
        "extended_orders",
        orders.filter_by_orders(
            appended_df.select(*orders.ORDER_KEY).distinct(), existing_orders
        ),
    )
    return appended_df, orders.filter_by_orders(
        existing_df.filter(month_filter), tables.read("extended_orders")
    )


def upsert_orders(tables: BatchTables, changed_orders: DataFrame) -> None:
    """Upsert new and changed orders into `order_summary`, which is partitioned by month."""
    tables.upsert(
        "order_summary", _with_order_month(changed_orders), orders.ORDER_KEY, MONTH
    )


def _save_last_line_id(tables: BatchTables, or_else: int) -> None:
    max_id = coalesce(F.max("id"), lit(or_else))
    tables.replace("last_line_id", tables.latest("order_lines").agg(max_id.alias("id")))


def _init_distributor_dimension(
    spark: SparkSession, source: str, tables: BatchTables
) -> None:
    if "distributors" not in tables:
        with tables.batch(INITIAL_BATCH):
            tables.replace("distributors", read_table(spark, source, "distributors"))


def _append_records(tables: BatchTables, records: DataFrame) -> None:
    parsed_df = materialize(feed.parse_feed(spread(records)))
    cleaned_df = materialize(
        cleaning.clean_lines(feed.select_well_formed_lines(parsed_df))
    )
    lines = cleaning.priced_lines(cleaning.fitting_lines(cleaned_df))
    new_distributors = dimension.infer_missing_distributors(
        lines, tables.read("distributors"), datetime.now(UTC)
    )
    run_in_parallel(
        records.sparkSession,
        lambda: tables.append("malformed_records", feed.malformed_records(parsed_df)),
        lambda: tables.append("misfit_lines", cleaning.misfit_lines(cleaned_df)),
        lambda: tables.append("distributors", new_distributors),
    )
    append_order_lines(tables, lines.withColumn("is_new", lit(True)))


def _add_sales(tables: BatchTables, sales: DataFrame) -> None:
    """Update the items, orders and running totals, then refresh the features. Also handles the initial load."""

    def exclude_existing(incoming_df: DataFrame, table: str) -> DataFrame:
        return (
            running_totals.exclude_stored_rows(incoming_df, tables.read(table))
            if table in tables
            else incoming_df
        )

    items, existing_items = append_to_orders(
        tables, "order_items", orders.order_items(sales)
    )
    upsert_orders(tables, orders.summarize_changed_orders(items, existing_items))
    new_orders = exclude_existing(
        tables.latest("order_summary").select(*orders.ORDER_KEY), "extended_orders"
    )
    tables.append(
        "counted_values",
        exclude_existing(
            running_totals.counted_values(items, new_orders), "counted_values"
        ),
    )

    totals = tables.read("running_totals") if "running_totals" in tables else None
    totals = running_totals.update_totals(
        totals, items, new_orders, tables.latest("counted_values")
    )
    tables.replace("running_totals", totals)
    _refresh_features(tables)


def _refresh_features(tables: BatchTables) -> None:
    totals = tables.read("running_totals")
    snapshot_date = running_totals.latest_snapshot(totals)
    recent_orders = tables.read(
        "order_summary",
        col(MONTH) >= _month_key(date_sub(snapshot_date, 2 * PERIOD_DAYS)),
    )
    refreshed_df = running_totals.totals_to_features(
        totals, recent_orders, snapshot_date
    )
    previous_df = (
        tables.read("distributor_features")
        if "distributor_features" in tables
        else refreshed_df.limit(0)
    )
    previous_labels = previous_df.select(ID, col(LABEL).alias("previous_churned"))
    tables.replace(
        "distributor_features", refreshed_df.join(previous_labels, ID, "left")
    )


def _month_key(date_col: Column) -> Column:
    """Return the month as a yyyyMM integer (e.g. 201112), or 0 for a null date."""
    return zeroifnull(year(date_col) * 100 + F.month(date_col))


def _with_order_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, _month_key(col("order_date")))
