"""Parallel JDBC reads and writes for SQL database tables and views."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, encode, greatest, isnull, lit, octet_length, when

from ebbwatch.runtime import is_local_mode, new_scratch_path, spread
from ebbwatch.schemas import (
    TEXT_WIDTHS,
    Schema,
    conform_to_schema,
    to_ddl,
    require_columns,
)
from ebbwatch.sources import files

# Spark config keys under this prefix, such as `url`, `user` and `password`, become JDBC options.
SETTINGS_PREFIX = "spark.ebbwatch.jdbc."

ROWS_PER_INSERT = 10_000
COPY_ATTEMPTS = 3
# Largest VARCHAR width that all common databases support. Wider columns fall back to CLOB/TEXT.
MAX_VARCHAR_WIDTH = 4000


@dataclass(frozen=True)
class Database:
    """A JDBC database client with a limit on concurrent connections."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def configured(
        cls, spark: SparkSession, url: str | None = None, connections: int = 8
    ) -> Database:
        """Create a client from the given URL or the session config.

        In local mode with no URL, fall back to a new embedded database, which is sufficient for a trial run.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if url:
            options["url"] = url
        if "url" not in options:
            options["url"] = _embedded_derby_url(spark)
        return cls(spark, options, connections)

    @property
    def url(self) -> str:
        return self.options["url"]

    def write(self, table: str, df: DataFrame, mode: str = "overwrite") -> None:
        """Overwrite or append to a table, using one transaction per partition."""
        widths = _compute_varchar_widths(df)
        null_sentinel = uuid.uuid4().hex[: min(TEXT_WIDTHS.values())]
        # Spark binds null strings as CLOB, which Derby rejects for VARCHAR. Write a sentinel, then update it to NULL.
        fill_columns = list(widths) if self.url.startswith("jdbc:derby:") else []
        filled_df = df.withColumns(
            {
                name: when(isnull(name), null_sentinel).otherwise(col(name))
                for name in fill_columns
            }
        )
        writer = filled_df.write.format("jdbc").options(**self.options, dbtable=table)
        if widths:
            writer.option(
                "createTableColumnTypes",
                to_ddl({name: f"VARCHAR({width})" for name, width in widths.items()}),
            )
        writer.options(batchsize=ROWS_PER_INSERT, numPartitions=self.connections).save(
            mode=mode
        )
        for column in map(self._quoted, fill_columns):
            self._execute(
                f"UPDATE {table} SET {column} = NULL WHERE {column} = '{null_sentinel}'"
            )

    def copy(self, table: str, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Overwrite a table and read it back.

        A task lost just after its commit inserts duplicates when rerun, so a row count mismatch triggers a rewrite.
        """
        row_count = df.count()
        for _ in range(COPY_ATTEMPTS):
            self.write(table, spread(df))
            if self._summary(table, "COUNT(*)") == [row_count]:
                return self.read(table, dict(df.dtypes), split_by)
        raise RuntimeError(
            f"after {COPY_ATTEMPTS} attempts, table {table} still does not hold every row once"
        )

    def publish(self, view: str, df: DataFrame, table: str) -> None:
        """Overwrite a table and recreate the view that analysts query."""
        self._drop_view(view)
        self.copy(table, df)
        self._execute(f"CREATE VIEW {view} AS SELECT * FROM {table}")

    def read(
        self, table: str, schema: Schema, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table or view, using all connections if `split_by` names an integer partition column."""
        reader = self._reader().options(
            dbtable=table, fetchsize=ROWS_PER_INSERT, preferTimestampNTZ=True
        )
        columns_by_lower_name = {name.lower(): name for name in reader.load().columns}
        require_columns(columns_by_lower_name, schema, f"{table} in the database")
        if split_by:
            column = self._quoted(columns_by_lower_name[split_by.lower()])
            lower_bound, upper_bound = self._summary(
                table, f"MIN({column})", f"MAX({column})"
            )
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=lower_bound or 0,
                upperBound=upper_bound or 0,
            )
        return conform_to_schema(reader.load(numPartitions=self.connections), schema)

    def _drop_view(self, view: str) -> None:
        """Drop the view if it exists. Databases differ in DROP VIEW IF EXISTS support and identifier case."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            namespace = (connection.getCatalog(), connection.getSchema())
            exists = any(
                metadata.getTables(*namespace, name, None).next()
                for name in (view, view.upper())
            )
        if exists:
            self._execute(f"DROP VIEW {view}")

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    def _connection(self) -> closing:
        """Open a raw JDBC connection for statements that Spark's writer does not support."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options)

    def _summary(self, table: str, *aggregates: str) -> list:
        """Push aggregates down to the database. Spark would otherwise fetch every row over a single connection."""
        select_list = ", ".join(
            f"{aggregate} AS figure_{index}"
            for index, aggregate in enumerate(aggregates)
        )
        return list(
            self._reader().load(query=f"SELECT {select_list} FROM {table}").first()
        )

    def _quoted(self, column: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
        return f"{quote}{column}{quote}"


def _compute_varchar_widths(df: DataFrame) -> dict[str, int]:
    """Return VARCHAR widths for the text columns, so they can be used as keys without truncation.

    Each declared width grows to fit the longest value, measured in UTF-16 code units as some databases do.
    """
    width_exprs = [
        greatest(F.max(octet_length(encode(name, "UTF-16BE")) / 2), lit(width))
        .cast("int")
        .alias(name)
        for name, width in TEXT_WIDTHS.items()
        if name in df.columns
    ]
    required_widths = df.agg(*width_exprs).first().asDict() if width_exprs else {}
    return {
        name: width
        for name, width in required_widths.items()
        if width <= MAX_VARCHAR_WIDTH
    }


def _embedded_derby_url(spark: SparkSession) -> str:
    """Return a Derby URL in the scratch folder. An in-memory database would hold whole tables on Spark's heap."""
    folder = (
        files.qualify_path(spark, new_scratch_path(spark))
        if is_local_mode(spark)
        else ""
    )
    if not folder.startswith("file:"):
        raise ValueError(f"pass a JDBC URL or set {SETTINGS_PREFIX}url")
    return f"jdbc:derby:{folder.removeprefix('file:')};create=true"
