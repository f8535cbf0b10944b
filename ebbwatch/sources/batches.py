"""Incrementally updated tables with atomic, exactly-once batch commits.

Every table is Parquet partitioned by `batch_no`. A batch writes its own partition of any number of tables,
then writes a commit marker listing the active partitions. Readers use the latest marker, so an interrupted
batch is never visible, and the retry overwrites its partial output. Each folder supports only one writer at
a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    desc,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from ebbwatch.runtime import materialize
from ebbwatch.schemas import to_ddl
from ebbwatch.sources import files

BATCH_NO = "batch_no"

# Name of the batch that stores a job's initial state.
INITIAL_BATCH = "opening"

# After this many change partitions, an upsert compacts the table with a full rewrite to keep reads fast.
CHANGES_PER_COPY = 20

_BATCH_NO_WIDTH = 10


def fingerprint(df: DataFrame) -> str:
    """Return a content hash for use as a batch name, independent of row order and file layout."""
    return df.agg(fingerprint_where(df.columns, lit(True))).first()[0]


def fingerprint_where(columns: Iterable[str], counts: Column) -> Column:
    """Build the `fingerprint` aggregate expression over rows matching the `counts` predicate."""
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")
    return concat_ws("_", lit("rows"), count_if(counts), F.sum(when(counts, row_hash)))


class BatchTables:
    """The batch-partitioned tables in one folder. Reads inside `batch` include its uncommitted writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        latest_marker = self._newest_marker("*")
        self._tables = latest_marker["tables"] if latest_marker else {}
        self._batch_no = latest_marker[BATCH_NO] + 1 if latest_marker else 0

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def has_taken(self, batch_name: str) -> bool:
        return (
            self._newest_marker(f"{'?' * _BATCH_NO_WIDTH}-{quote(batch_name, safe='')}")
            is not None
        )

    @contextmanager
    def batch(self, batch_name: str) -> Iterator[None]:
        """Group the enclosed writes, one per table, into a batch that commits only if all succeed."""
        snapshot = dict(self._tables)
        marker_path = f"{self._folder}/_batches/{self._batch_no:0{_BATCH_NO_WIDTH}d}-{quote(batch_name, safe='')}"
        try:
            yield
            files.write_json(
                self._spark,
                marker_path,
                {BATCH_NO: self._batch_no, "tables": self._tables},
            )
        except BaseException:
            self._tables = snapshot
            raise
        self._batch_no += 1

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        self._write(table, df, [], (), partition_by)

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        self._write(table, df, self._runs(table), (), partition_by)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        """Insert or update rows using null-safe key matching. Expects one row per key."""
        if len(self._partitions(table)) > CHANGES_PER_COPY:
            self.replace(
                table,
                _apply_upserts(self.read(table), materialize(df), key),
                partition_by,
            )
        else:
            self._write(table, df, self._runs(table), key, partition_by)

    def read(self, table: str, where: Column | str = "true") -> DataFrame:
        """Return a table's current rows. The `where` predicate prunes files and must depend only on the key."""
        history_df = self.written(table).filter(where)
        key = self._tables[table]["key"]
        base_batch_no, *change_batch_nos = self._partitions(table)
        if not (key and change_batch_nos):
            return history_df.drop(BATCH_NO)
        recency_rank = row_number().over(
            Window.partitionBy(*key).orderBy(desc(BATCH_NO))
        )
        changes_df = (
            history_df.filter(col(BATCH_NO) > base_batch_no)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age")
        )
        return _apply_upserts(
            history_df.filter(col(BATCH_NO) == base_batch_no), changes_df, key
        ).drop(BATCH_NO)

    def written(self, table: str) -> DataFrame:
        """Return all rows in the active partitions with their `batch_no`, including superseded versions."""
        return self._read_partitions(table, self._partitions(table))

    def latest(self, table: str) -> DataFrame:
        """Return the rows from the most recent batch that wrote to the table."""
        return self._read_partitions(table, self._partitions(table)[-1:]).drop(BATCH_NO)

    def _read_partitions(self, table: str, batch_nos: Sequence[int]) -> DataFrame:
        if table not in self:
            raise LookupError(f"no batch has written {table} in {self._folder} yet")
        columns = self._tables[table]["columns"] | {BATCH_NO: "int"}
        reader = self._spark.read.schema(to_ddl(columns)).option(
            "basePath", files.table_path(self._folder, table)
        )
        return reader.parquet(
            *(self._partition_path(table, batch_no) for batch_no in batch_nos)
        ).select(*columns)

    def _write(
        self,
        table: str,
        df: DataFrame,
        runs: list,
        key: Sequence[str],
        partition_by: str | None,
    ) -> None:
        """Write this batch's partition. `runs` tracks active partitions as ranges, so streaming markers do not grow."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self._partition_path(table, self._batch_no),
            mode="overwrite",
            partitionBy=partition_by,
        )
        runs = list(runs)
        run_start = (
            runs.pop()[0] if runs and runs[-1][1] == self._batch_no else self._batch_no
        )
        runs.append([run_start, self._batch_no + 1])
        self._tables[table] = {
            "columns": dict(df.dtypes),
            "key": list(key),
            "runs": runs,
        }

    def _runs(self, table: str) -> list[list[int]]:
        return self._tables[table]["runs"] if table in self else []

    def _partitions(self, table: str) -> list[int]:
        return [
            batch_no
            for start, end in self._runs(table)
            for batch_no in range(start, end)
        ]

    def _partition_path(self, table: str, batch_no: int) -> str:
        return f"{files.table_path(self._folder, table)}/{BATCH_NO}={batch_no}"

    def _newest_marker(self, pattern: str) -> dict | None:
        """Return the latest commit marker matching the pattern, skipping partially written ones."""
        folder = f"{self._folder}/_batches"
        names = reversed(files.list_names(self._spark, folder, pattern))
        return next(
            filter(
                None,
                (files.read_json(self._spark, f"{folder}/{name}") for name in names),
            ),
            None,
        )


def _apply_upserts(
    base_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    changed_keys_df = changes_df.select(struct(*key).alias("_key"))
    return base_df.join(
        changed_keys_df, struct(*key) == col("_key"), "left_anti"
    ).unionByName(changes_df)
