"""Deduplication for skewed data, where duplicates of one row may make up much of the input."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, treating nulls as equal. Supports streaming.

    Batch queries deduplicate map-side before the shuffle. Streaming queries do not, so they are first
    deduplicated per Arrow batch to avoid sending every duplicate to one task.
    """
    return (deduplicate_within_batches(df) if df.isStreaming else df).dropDuplicates()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle or state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())
