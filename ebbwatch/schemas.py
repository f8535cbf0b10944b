"""Schemas for every table that the jobs read or write, as mappings from column name to data type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

ID = "distributor_id"
LABEL = "churned"
SPLIT = "split_name"
FOLD = "fold_no"
MODEL = "model_name"

RAW_LINE = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "double",
    "distributor_id": "string",
    "country": "string",
}

SHEET = {
    "invoice": "string",
    "stockcode": "string",
    "description": "string",
    "quantity": "int",
    "invoicedate": "timestamp_ntz",
    "price": "double",
    "customer_id": "string",
    "country": "string",
}

WORKBOOK = {"workbook_id": "bigint", "file_name": "string", "file_bytes": "binary"}

FEED_RECORD = {"record_id": "bigint", "received_at": "timestamp", "payload": "string"}

LOADED_LINE = {
    "invoice_no": "string",
    "distributor_id": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(10,2)",
    "line_revenue": "decimal(12,2)",
    "country": "string",
}

# `line_revenue` is derived on read, so order line tables do not need to store it.
ORDER_LINE = {"id": "bigint"} | {
    name: dtype for name, dtype in LOADED_LINE.items() if name != "line_revenue"
}

# Maximum lengths of string columns, in code points.
TEXT_WIDTHS = {
    "invoice_no": 20,
    "distributor_id": 20,
    "stock_code": 20,
    "description": 255,
    "country": 100,
    "rfm_segment": 20,
}

DISTRIBUTOR_ACTIVITY = {
    "distributor_id": "string",
    "country": "string",
    "first_seen_date": "date",
    "last_seen_date": "date",
    "total_orders": "bigint",
    "total_revenue": "decimal(18,2)",
}

DISTRIBUTOR = DISTRIBUTOR_ACTIVITY | {"created_at": "timestamp"}

ORDER_SUMMARY = {
    "distributor_id": "string",
    "invoice_no": "string",
    "order_date": "date",
    "line_items": "bigint",
    "total_qty": "bigint",
    "order_value": "decimal(18,2)",
    "unique_products": "bigint",
}

FEATURES = {
    "distributor_id": "string",
    "recency_days": "int",
    "frequency": "bigint",
    "monetary": "decimal(18,2)",
    "avg_order_value": "decimal(18,2)",
    "order_gap_std": "double",
    "avg_order_gap_days": "decimal(18,2)",
    "unique_skus": "bigint",
    "product_categories": "bigint",
    "spend_last_90d": "decimal(18,2)",
    "spend_prev_90d": "decimal(18,2)",
    "spend_trend_pct": "decimal(18,4)",
    "first_order_date": "date",
    "last_order_date": "date",
    "customer_lifespan_days": "int",
    "churned": "int",
}

FEATURE_STORE = {
    name: dtype for name, dtype in FEATURES.items() if dtype != "date" and name != LABEL
} | {
    "r_score": "int",
    "f_score": "int",
    "m_score": "int",
    "rfm_total_score": "int",
    "rfm_segment": "string",
    "churned": "int",
}

# Ordered input features for every model. Recency and scores derived from it are excluded to prevent label leakage.
MODEL_FEATURES = (
    "frequency",
    "monetary",
    "avg_order_value",
    "order_gap_std",
    "avg_order_gap_days",
    "unique_skus",
    "product_categories",
    "spend_trend_pct",
    "customer_lifespan_days",
    "f_score",
    "m_score",
)

MODEL_INPUT = {
    ID: "string",
    SPLIT: "string",
    **dict.fromkeys(MODEL_FEATURES, "double"),
    LABEL: "int",
}

PREPARED_ROW = {
    ID: "string",
    **dict.fromkeys(MODEL_FEATURES, "double"),
    LABEL: "int",
    "rfm_segment_encoded": "int",
    SPLIT: "string",
}

SCORED_ROW = {
    "model_name": "string",
    "distributor_id": "string",
    "fold_no": "int",
    "churned": "int",
    "score": "double",
    "prediction": "int",
}

SAVED_TREE = {
    "tree_no": "bigint",
    "split_feature": "array<int>",
    "split_value": "array<double>",
    "leaf_value": "array<double>",
    "leaf_rows": "array<bigint>",
}

TABLES = {
    "sheet_year_one": SHEET,
    "sheet_year_two": SHEET,
    "workbooks": WORKBOOK,
    "line_feed": FEED_RECORD,
    "order_lines": ORDER_LINE,
    "distributors": DISTRIBUTOR,
    "order_summary": ORDER_SUMMARY,
    "distributor_features": FEATURES,
    "feature_store": FEATURE_STORE,
    "model_inputs": MODEL_INPUT,
    "scored_rows": SCORED_ROW,
    "saved_trees": SAVED_TREE,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(actual_columns: Iterable[str], schema: Schema, table: str) -> None:
    if missing := schema.keys() - {column.lower() for column in actual_columns}:
        raise ValueError(f"{table} lacks the columns {sorted(missing)}")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame of settings or fitted parameters via Arrow, so reading it needs no Python worker."""
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
