"""Helpers to normalize input documents and apply Python functions to their text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.llm.arrays import run_starts
from ebbwatch.runtime import ship_package, spread

# Intermediate arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 2**20

# Spark's default batch sizes suit short rows. With long texts, an executor would hold hundreds of megabytes at once.
TEXT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}

Batches = Iterator[pa.RecordBatch]


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce("text", lit("")))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield lists of columns in schema order."""
    spark = df.sparkSession
    _configure_session(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Run `map_batches` across all cores, splitting the input batches with `chunk_batches`."""
    return map_batches(spread(df), lambda batches: func(chunk_batches(batches)), schema)


def map_text_column(
    spark: SparkSession, func: Callable[[pa.Array], Sequence], return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF that returns one value per text. Other columns never leave the JVM."""
    _configure_session(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([pa.array(func(chunk["text"])) for chunk in chunks])

    return arrow_udf(apply_in_chunks, return_type)(sanitized_text())


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into chunks of about `CHUNK_BYTES` of text, without splitting individual texts."""
    for batch in batches:
        yield from split_batch(batch, pc.binary_length(batch["text"]).to_numpy())


def split_batch(batch: pa.RecordBatch, row_bytes: np.ndarray) -> Batches:
    """Split a batch into slices of about `CHUNK_BYTES`."""
    byte_offsets = np.cumsum(row_bytes, dtype=np.int64) - row_bytes
    for start, end in pairwise([*run_starts(byte_offsets // CHUNK_BYTES), len(batch)]):
        yield batch.slice(start, end - start)


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to the executors and apply any `TEXT_SPARK_CONF` settings that are not already set."""
    ship_package(spark)
    for key, value in TEXT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
