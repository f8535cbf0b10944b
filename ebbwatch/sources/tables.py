"""Read and write folders of Parquet tables. The shared layout lets one job's target be the next job's source."""

from __future__ import annotations

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ebbwatch import schemas
from ebbwatch.runtime import run_in_parallel, new_scratch_path
from ebbwatch.sources import files
from ebbwatch.sources.batches import BatchTables

log = logging.getLogger(__name__)

SHEET_TABLES = ("sheet_year_one", "sheet_year_two")

_TIME_TYPES = ("date", "timestamp", "timestamp_ntz")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a plain or batch-partitioned table and conform it to its declared schema.

    The stored columns are validated first, because Spark would silently fill a missing one with nulls.
    """
    schema = schemas.TABLES[name]
    batch_tables = BatchTables(spark, folder)
    stored_df = (
        batch_tables.read(name)
        if name in batch_tables
        else spark.read.parquet(files.table_path(folder, name))
    )
    schemas.require_columns(stored_df.columns, schema, f"table {name} in {folder}")
    return schemas.conform_to_schema(stored_df, schema)


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Union both yearly sheets by column name and rename the columns to match `RAW_LINE`."""
    year_one_df, year_two_df = (
        read_table(spark, folder, name) for name in SHEET_TABLES
    )
    return year_one_df.unionByName(year_two_df).withColumnsRenamed(
        dict(zip(schemas.SHEET, schemas.RAW_LINE))
    )


class Target:
    """A job's output folder. Defaults to a new path in the scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark)).rstrip("/")

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the whole table and read it back."""
        return self._write(name, df, partition_by, "static")

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` and read the whole table back."""
        return self._write(name, df, partition_by, "dynamic")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(files.table_path(self.folder, name))

    def publish_view(self, name: str, view: str) -> None:
        """Create or replace a view over a table: permanent if `view` is schema-qualified, otherwise temporary."""
        schema = view.rpartition(".")[0]
        if not schema:
            self.read(name).createOrReplaceTempView(view)
            return
        path = files.qualify_path(self.spark, files.table_path(self.folder, name))
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)", {"schema": schema}
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER(:view) AS SELECT * FROM parquet.`{path}`",
            {"view": view},
        )

    def batch_tables(self) -> BatchTables:
        return BatchTables(self.spark, self.folder)

    def export_csv(self, name: str, report_df: DataFrame, order_by: str) -> None:
        """Write a small report as a single sorted CSV file with a header."""
        sorted_df = report_df.repartition(1).sortWithinPartitions(order_by)
        sorted_df.write.csv(f"{self.folder}/{name}.csv", mode="overwrite", header=True)

    def save_document(self, name: str, document: Any) -> None:
        files.write_json(self.spark, f"{self.folder}/{name}.json", document)

    def load_document(self, name: str) -> Any | None:
        return files.read_json(self.spark, f"{self.folder}/{name}.json")

    def report(self, job: str, **metrics: Any) -> dict[str, Any]:
        """Log a job's metrics, save them alongside its tables and return them.

        Each metric is a plain value or a small summary DataFrame, which is collected into a list of dictionaries.
        """
        summaries = {
            name: value
            for name, value in metrics.items()
            if isinstance(value, DataFrame)
        }
        collected = run_in_parallel(
            self.spark,
            *(partial(_collect_records, summary) for summary in summaries.values()),
        )
        metrics.update(zip(summaries, collected))
        for name, value in metrics.items():
            log.info("%s: %s = %s", job, name, value)
        self.save_document(f"run_reports/{job}", metrics)
        return metrics

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, overwrite_mode: str
    ) -> DataFrame:
        if name in self.batch_tables():
            raise ValueError(
                f"{self.folder} keeps {name} in batches; replace it in a target of its own"
            )
        path = files.table_path(self.folder, name)
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(path, mode="overwrite", partitionBy=partition_by)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return stored_df.selectExpr(*df.columns) if partition_by else stored_df


def _collect_records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dicts. Dates and timestamps become strings to avoid Python's time zone and year limits."""
    string_casts = {
        name: summary[name].cast("string")
        for name, dtype in summary.dtypes
        if dtype in _TIME_TYPES
    }
    return [row.asDict() for row in summary.withColumns(string_casts).collect()]
