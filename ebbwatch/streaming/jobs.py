"""Streaming jobs. Each job processes all available files and returns the table it maintains.

Rerunning a job with the same target resumes from its checkpoint. Set `every` to a trigger interval to keep it running.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ebbwatch.catalog import job
from ebbwatch.learning.risk_model import RiskModel
from ebbwatch.learning.settings import CONFIDENT_ACTIVE, CONFIDENT_CHURN
from ebbwatch.operators import cleaning, dimension, orders
from ebbwatch.operators.features import (
    day,
    get_snapshot_date_column,
    get_snapshot_date_iso,
)
from ebbwatch.operators.splits import filter_train_rows
from ebbwatch.plans.increments import (
    MONTH,
    append_order_lines,
    append_to_orders,
    upsert_orders,
)
from ebbwatch.runtime import cached, materialize
from ebbwatch.schemas import DISTRIBUTOR, DISTRIBUTOR_ACTIVITY, ID
from ebbwatch.sources import feed
from ebbwatch.sources.batches import INITIAL_BATCH, BatchTables
from ebbwatch.sources.tables import Target, read_table
from ebbwatch.streaming import lapses
from ebbwatch.streaming.arrivals import read_table_stream, run_stream


@job
def stream_feed_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse, clean and deduplicate the incoming feed into an order line table, quarantining invalid records.

    Lines are assigned IDs and stored as `order_lines`, so the target can be used as a source for the feature jobs.
    """
    output = Target(spark, target)
    parsed = feed.parse_feed(read_table_stream(source, "line_feed", output))
    cleaned = cleaning.clean_lines(feed.select_well_formed_lines(parsed)).withColumn(
        "status", lit("ok")
    )
    records = feed.malformed_records(parsed).unionByName(
        cleaned, allowMissingColumns=True
    )
    return (
        run_stream("feed_load", records, output, _write_feed_batch, every)
        .read("order_lines")
        .drop("id")
    )


@job
def stream_order_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the order summary from incoming lines, including late-arriving ones.

    Exact product counts require all previous lines of an order. These are stored in the target, partitioned by
    month, because the state store would otherwise need one entry per line.
    """
    output = Target(spark, target)
    tables = output.batch_tables()
    if "order_summary" in tables and "order_sales" not in tables:
        raise ValueError(
            f"{output.folder} holds an order summary without its sales; start over in a new target"
        )
    sales = orders.to_sales(
        read_table_stream(source, "order_lines", output, limits_batches=False)
    )
    return (
        run_stream("order_summary", sales, output, _write_orders_batch, every)
        .read("order_summary")
        .drop(MONTH)
    )


@job
def stream_distributor_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert changes from the incoming feed into a copy of the distributor dimension."""
    output = Target(spark, target)
    tables = output.batch_tables()
    if "opening_balances" not in tables:
        with tables.batch(INITIAL_BATCH):
            tables.replace(
                "opening_balances", read_table(spark, source, "distributors")
            )
            tables.replace("distributors", tables.read("opening_balances"))

    raw_lines = feed.select_well_formed_lines(
        feed.parse_feed(read_table_stream(source, "line_feed", output))
    )
    # Duplicate lines cannot change the set of invoices, so skip deduplication to avoid a second per-line state store.
    invoices = cleaning.fitting_lines(
        cleaning.tidy_text(cleaning.keep_sales(raw_lines))
    )
    country_totals = dimension.trade_by_country(
        cleaning.fitting_lines(cleaning.clean_lines(raw_lines)), invoices
    )
    tables = run_stream(
        "distributors", country_totals, output, _write_distributors_batch, every
    )
    return tables.read("distributors").select(*DISTRIBUTOR_ACTIVITY)


@job
def stream_lapse_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain an alert for each gap of more than 90 days in a distributor's orders, and log every change."""
    output = Target(spark, target)
    histories = lapses.order_histories(
        orders.to_sales(read_table_stream(source, "order_lines", output))
    )
    return read_current_alerts(
        run_stream("lapse_alerts", histories, output, _write_alerts_batch, every)
    )


def read_current_alerts(tables: BatchTables) -> DataFrame:
    """Read the non-withdrawn alerts from a stream's target, computing `silent_days` as of the latest snapshot."""
    current_alerts = tables.read("lapse_alerts").filter("event != 'withdrawn'")
    return lapses.with_durations(
        current_alerts, get_snapshot_date_column(tables.read("latest_order"))
    )


@job
def stream_risk_flags(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag churn risk for incoming distributor profiles using a naive Bayes model fitted once and then reloaded."""
    output = Target(spark, target)
    if output.load_document("risk_model") is None:
        fitted_model = RiskModel.fit(
            filter_train_rows(read_table(spark, source, "model_inputs"))
        )
        output.save_document("risk_model", fitted_model.to_document())

    model = RiskModel.from_document(output.load_document("risk_model"))
    score = col("score")
    flag = when(score >= CONFIDENT_CHURN, "high").when(score <= CONFIDENT_ACTIVE, "low")
    flag = flag.when(score.isNull(), "unscored").otherwise("uncertain")
    flags = model.with_score(read_table_stream(source, "model_inputs", output)).select(
        ID, score, flag.alias("risk_flag")
    )
    return run_stream("risk_flags", flags, output, _write_risk_flags_batch, every).read(
        "risk_flags"
    )


def _write_feed_batch(records: DataFrame, tables: BatchTables) -> None:
    well_formed = feed.select_well_formed_lines(records)
    with cached(records):
        append_order_lines(
            tables, cleaning.priced_lines(cleaning.fitting_lines(well_formed))
        )
        tables.append("misfit_lines", cleaning.misfit_lines(well_formed))
        tables.append("malformed_records", feed.malformed_records(records))


def _write_orders_batch(sales: DataFrame, tables: BatchTables) -> None:
    upsert_orders(
        tables,
        orders.summarize_streamed_orders(
            *append_to_orders(tables, "order_sales", sales)
        ),
    )


def _write_distributors_batch(changed: DataFrame, tables: BatchTables) -> None:
    """Upsert changed distributors, recomputed from opening balances and all sales so totals are rounded only once."""
    tables.upsert("trade_by_country", changed, [ID, "country"])
    changed_ids = tables.latest("trade_by_country").select(ID)
    totals = dimension.roll_up_country_totals(
        tables.read("trade_by_country").join(changed_ids, ID, "semi")
    )
    merged = dimension.upsert_dimension(
        tables.read("opening_balances").join(changed_ids, ID, "semi"),
        totals,
        datetime.now(UTC),
    )
    # New distributors have no opening balance, so preserve `created_at` from the batch that inserted them.
    insert_times = (
        tables.read("distributors")
        .join(changed_ids, ID, "semi")
        .selectExpr(ID, "created_at AS inserted_at")
    )
    updates = merged.join(insert_times, ID, "left").withColumn(
        "created_at", coalesce("inserted_at", "created_at")
    )
    tables.upsert("distributors", updates.select(*DISTRIBUTOR), [ID])


def _write_alerts_batch(changed: DataFrame, tables: BatchTables) -> None:
    """Update alerts for the only distributors that can be affected: those with new lines and those newly lapsed."""
    changed = affected = materialize(changed)
    previous_latest = (
        tables.read("latest_order")
        if "latest_order" in tables
        else changed.select("order_date").limit(0)
    )
    latest = previous_latest.union(changed.select("order_date")).agg(
        F.max("order_date").alias("order_date")
    )
    tables.replace("latest_order", latest)
    previous_snapshot = get_snapshot_date_iso(previous_latest)
    snapshot = get_snapshot_date_iso(tables.read("latest_order"))
    if previous_snapshot not in (None, snapshot):
        newly_lapsed = lapses.filter_newly_lapsed(
            tables.read("order_histories"), day(previous_snapshot), day(snapshot)
        )
        affected = changed.unionByName(newly_lapsed.join(changed, ID, "anti"))

    alerts = lapses.lapse_alerts(affected, day(snapshot))
    previous_alerts = (
        read_current_alerts(tables).join(affected, ID, "semi")
        if "lapse_alerts" in tables
        else alerts.limit(0)
    )
    tables.append("alert_events", lapses.alert_events(previous_alerts, alerts))
    tables.upsert("lapse_alerts", tables.latest("alert_events"), lapses.ALERT_KEY)
    tables.upsert("order_histories", changed, [ID])


def _write_risk_flags_batch(flags: DataFrame, tables: BatchTables) -> None:
    tables.upsert("risk_flags", flags, [ID])
