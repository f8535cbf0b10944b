"""Incremental feed ingestion that tracks which files and records each job has already processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, replace, when

from ebbwatch.schemas import FEED_RECORD, conform_to_schema, create_small_df
from ebbwatch.sources import files
from ebbwatch.sources.batches import BatchTables, fingerprint_where

_FILE_LISTING_SCHEMA = {"path": "string", "version": "string"}
_INGESTED_FILE_SCHEMA = _FILE_LISTING_SCHEMA | {
    "content": "string",
    "row_count": "bigint",
    "skipped": "bigint",
}


def ingest_new_records(
    spark: SparkSession,
    source: str,
    tables: BatchTables,
    consumer: str,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Process new feed records and add their files to the `consumer`'s manifest in a single batch.

    Files with a recorded path, size and modification time are not reread. Others are deduplicated by content
    fingerprint: a redelivered file adds nothing, and a file that was only appended to adds just its new records.
    """
    manifest_table = f"{consumer}_feed_files"
    paths = spark.read.parquet(files.table_path(source, "line_feed")).inputFiles()
    listing_df = create_small_df(
        spark,
        ((path, files.version(spark, files.from_uri(path))) for path in paths),
        _FILE_LISTING_SCHEMA,
    )
    manifest_df = (
        tables.read(manifest_table)
        if manifest_table in tables
        else create_small_df(spark, [], _INGESTED_FILE_SCHEMA)
    )
    # Safe to collect: one row per new or changed file, and Spark already holds the listing on the driver.
    new_files = dict(
        listing_df.join(manifest_df, "version", "left_anti")
        .select(*_FILE_LISTING_SCHEMA)
        .collect()
    )
    if not new_files:
        return

    raw_df = spark.read.parquet(*map(files.from_uri, new_files))
    records_df = raw_df.select(
        "*",
        _normalize_uri(col("_metadata.file_path")).alias("path"),
        "_metadata.row_index",
    )
    new_files_df = create_small_df(
        spark, new_files.items(), _FILE_LISTING_SCHEMA
    ).withColumn("path", _normalize_uri(col("path")))
    file_stats_df = create_small_df(
        spark,
        _with_file_stats(new_files_df, records_df, manifest_df).collect(),
        _INGESTED_FILE_SCHEMA,
    )
    with tables.batch(manifest_table):
        if not file_stats_df.filter("skipped < row_count").isEmpty():
            new_records_df = records_df.join(
                broadcast(file_stats_df.select("path", "skipped")), "path"
            ).filter("row_index >= skipped")
            process_batch(conform_to_schema(new_records_df, FEED_RECORD))
        tables.append(manifest_table, file_stats_df)


def _normalize_uri(uri: Column) -> Column:
    """Normalize URIs without a host, which Spark reports as either `file:/a` or `file:///a`."""
    return replace(uri, lit(":///"), lit(":/"))


def _with_file_stats(
    new_files_df: DataFrame, records_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Add each file's `content` fingerprint, `row_count` and number of already ingested leading rows (`skipped`)."""
    prior_counts_df = manifest_df.groupBy("path").agg(
        F.max("row_count").alias("earlier_count")
    )
    joined_df = records_df.join(
        broadcast(prior_counts_df.join(new_files_df, "path", "semi")), "path", "left"
    )
    file_stats_df = joined_df.groupBy("path", "earlier_count").agg(
        fingerprint_where(FEED_RECORD, lit(True)).alias("content"),
        fingerprint_where(FEED_RECORD, col("row_index") < col("earlier_count")).alias(
            "beginning"
        ),
        count("*").alias("row_count"),
    )
    known_fingerprints_df = manifest_df.select("content")
    skip_count = when(col("content").isin(known_fingerprints_df), col("row_count"))
    skip_count = skip_count.when(
        col("beginning").isin(known_fingerprints_df), col("earlier_count")
    ).otherwise(0)
    return conform_to_schema(
        new_files_df.join(
            file_stats_df.withColumn("skipped", skip_count), "path", "left"
        ),
        _INGESTED_FILE_SCHEMA,
    )
