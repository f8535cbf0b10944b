"""DataFrame helpers shared by the operators, all safe under heavy key skew."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from ebbwatch.runtime import new_scratch_path, get_shared_folder
from ebbwatch.sources import files

Materializer = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_KEYS = 1_000_000
MIN_SALTS = 64


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize the rows as Parquet in the shared folder, so they survive executor loss, and read them back."""
    spark = rows.sparkSession
    path = files.table_path(folder or new_scratch_path(spark), uuid.uuid4().hex)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `store` function whose tables are deleted when the context exits."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield partial(store, folder=folder)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width keys if it is small; larger tables are shuffled."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def sample_by_lowest_hash(
    rows: DataFrame, count: int, tiebreak_columns: Sequence[str] = ()
) -> DataFrame:
    """Sample up to `count` distinct rows with the lowest `draw`, a 64-bit hash.

    A plain limit would send `count` rows from every partition to one task. To avoid that, a hash threshold based on
    the approximate distinct count first filters the input down to a small multiple of `count`.
    """
    distinct_count = rows.agg(approx_count_distinct("draw")).first()[0]
    sample_fraction = (2 * count + 100) / max(distinct_count, 1)
    return (
        rows.filter(col("draw") / 2.0**64 + 0.5 <= sample_fraction)
        .distinct()
        .orderBy("draw", *tiebreak_columns)
        .limit(count)
    )


def compute_salt_count(row_count: int) -> int:
    """Return the number of salts per key. The square root keeps both the rows per salt and the salt count small."""
    return max(MIN_SALTS, math.isqrt(row_count))


def salted_join(
    rows: DataFrame,
    values: DataFrame,
    key: str,
    salt_by: str,
    salt_count: int,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the join key to handle skew in `rows`.

    Rows of `values` are replicated only for the salts that occur with their key. The merge hints prevent a runtime
    switch to a broadcast join: both sides are shuffled anyway, so it would only pin a memory page on every executor.
    """
    salted_df = rows.withColumn("salt", salt([salt_by], salt_count))
    replicated_df = (
        salted_df.select(key, "salt").distinct().join(values.hint("merge"), key)
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"], how).drop("salt")


def with_group_row_number(
    rows: DataFrame,
    group_column: str,
    id_columns: Sequence[str],
    output_column: str,
    salt_count: int,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, in an order determined only by `id_columns`."""
    salted_df = rows.withColumn("salt", salt(id_columns, salt_count))
    running_total = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("salt")
    )
    offsets_df = (
        salted_df.groupBy(group_column, "salt")
        .count()
        .select(
            group_column, "salt", (running_total - col("count")).alias(output_column)
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(group_column, "salt").orderBy(*id_columns)
    )
    return (
        salted_df.join(offsets_df, [group_column, "salt"])
        .withColumn(output_column, col(output_column) + local_row_number - 1)
        .drop("salt")
    )


def repeated(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by the value of `count_column`, exploding in chunks to avoid building one large array."""
    chunk_size = 1024
    chunks_df = rows.withColumn(
        "run", explode(sequence(lit(0), col(count_column) - 1, lit(chunk_size)))
    )
    length = least(col(count_column) - col("run"), lit(chunk_size))
    return chunks_df.withColumn("run", explode(sequence(lit(1), length))).drop(
        "run", count_column
    )


def salt(columns: Sequence[str], salt_count: int) -> Column:
    return pmod(xxhash64(*columns), lit(salt_count))
