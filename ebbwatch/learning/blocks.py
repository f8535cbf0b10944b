"""Columnar blocks cached on the executors, for iterative algorithms that make hundreds of aggregation passes.

This is the only module that uses RDDs: a pass over cached blocks needs no query planning, which for a
DataFrame would take longer than the pass itself.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ebbwatch.operators.splits import SEED, draw
from ebbwatch.runtime import core_count, materialize, ship_package
from ebbwatch.schemas import FOLD, ID, LABEL

ROWS_PER_BLOCK = 100_000

# Training folds are numbered from 0. Rows in the test fold are never used for fitting.
TEST_FOLD = -1

MAX_ROWS_PER_TASK = 4_000_000
RESULTS_PER_MERGE = 32
UPDATES_PER_CHECKPOINT = 10

_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Python workers run GC after every task, and traversing imported modules takes three times as long as a small pass.
# When this setting is true, passes exclude those modules from GC for the rest of the worker's lifetime.
FREEZE_IMPORTS_CONF = "spark.ebbwatch.freezeWorkerImports"


@dataclass(frozen=True)
class Block:
    """A columnar batch of rows. `values` has shape (n_features, n_samples), and `keys` seed per-row sampling."""

    ids: pa.Array
    keys: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)

    def is_fitted(self, held_out_fold: int) -> np.ndarray:
        return (self.folds != held_out_fold) & (self.folds != TEST_FOLD)

    def without_ids(self) -> Block:
        """Drop the ids for aggregation-only passes, reducing the block size by a third."""
        return replace(self, ids=pa.nulls(len(self)))

    def without_keys(self) -> Block:
        """Drop the random keys for passes that do not sample rows."""
        return replace(self, keys=self.keys[:0])

    def with_lines(self, feature_slice: slice) -> Block:
        return replace(self, values=self.values[feature_slice])

    def take(self, indices: np.ndarray) -> Block:
        columns = self.keys, self.labels, self.folds, self.values
        return Block(
            self.ids.take(indices),
            *(column.take(indices, axis=-1) for column in columns),
        )

    @classmethod
    def concatenate(cls, blocks: Sequence[Block]) -> Block:
        columns = zip(
            *((block.keys, block.labels, block.folds, block.values) for block in blocks)
        )
        concatenated = (
            np.ascontiguousarray(np.concatenate(parts, axis=-1)) for parts in columns
        )
        return cls(pa.concat_arrays([block.ids for block in blocks]), *concatenated)


class Blocks:
    """Context manager that caches a DataFrame as blocks until exit. Lost blocks are recomputed from lineage."""

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        overhead_rows: float,
        encode: Callable[[np.ndarray], np.ndarray] = np.asarray,
        seed: int = SEED,
        block_rows: int = ROWS_PER_BLOCK,
    ):
        """Set up partitioning and encoding. `encode` converts the feature matrix to `Block.values`.

        `overhead_rows` is the number of rows a pass processes in the time it takes to launch a task. More tasks
        mean less work per task but more launch overhead; the square root below minimizes the combined cost.
        """
        self.spark = df.sparkSession
        ship_package(self.spark)
        self.row_count = df.count()
        optimal_tasks = min(
            core_count(self.spark), math.ceil(math.sqrt(self.row_count / overhead_rows))
        )
        self._tasks = num_partitions = max(
            2, optimal_tasks, math.ceil(self.row_count / MAX_ROWS_PER_TASK)
        )
        self._freezes = self.spark.conf.get(FREEZE_IMPORTS_CONF, "false") == "true"

        fold = col(FOLD) if FOLD in df.columns else lit(0)
        columns = (
            ID,
            draw("rows", seed).alias("key"),
            col(LABEL).cast("tinyint"),
            fold.cast("tinyint").alias(FOLD),
        )
        self._rows = df.select(*columns, *features).repartition(num_partitions, "key")
        self._read = partial(_read_blocks, features, encode, block_rows)
        self._cached: list[RDD] = []
        self._updates = 0

    def __enter__(self) -> Self:
        self._cached.append(
            self._packed()
            .rdd.map(lambda row: pickle.loads(row.block))
            .persist(_STORAGE)
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)

    def store(self) -> None:
        """Materialize the blocks to shared storage so that later `map` calls skip the shuffle and encoding."""
        self._rows, self._read = materialize(self._packed()), _deserialize_blocks

    def total(self, summarize: Callable[[Any], np.ndarray]) -> np.ndarray:
        """Sum `summarize` over all blocks, using a tree reduction on the executors if there are many partitions."""
        return self.total_of_tasks(partial(_sum_block_summaries, summarize))

    def total_of_tasks(self, summarize: Callable[[Iterable], np.ndarray]) -> np.ndarray:
        """Like `total`, but call `summarize` once per partition with an iterable of its blocks."""
        blocks_rdd = self._cached[-1]
        partition_func = partial(_summarize_partition, summarize, self._freezes)
        if self._tasks <= RESULTS_PER_MERGE:
            total = sum(
                map(
                    _deserialize_summary,
                    blocks_rdd.context.runJob(
                        blocks_rdd, partition_func, range(self._tasks)
                    ),
                )
            )
        else:
            depth = math.ceil(math.log(self._tasks, RESULTS_PER_MERGE))
            total = (
                blocks_rdd.mapPartitions(partition_func)
                .map(_deserialize_summary)
                .treeReduce(operator.add, depth)
            )
        self._release(keep=1)
        return total

    def update(self, transform: Callable[[Any], Any]) -> None:
        """Replace each cached block with the result of `transform`, evaluated lazily on the next pass.

        Periodic checkpoints keep the lineage short regardless of the number of updates.
        """
        self._cached.append(self._cached[-1].map(transform).persist(_STORAGE))
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()
        self._updates += 1

    def map(
        self, transform: Callable[[Block], Iterable[pa.Table]], schema: str
    ) -> DataFrame:
        """Apply `transform` to each original block and return the results as one DataFrame."""
        read_blocks = self._read

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in read_blocks(batches):
                for table in transform(block):
                    yield from table.to_batches()

        return self._rows.mapInArrow(transform_partition, schema)

    def map_groups(
        self,
        assign_groups: Callable[[Block], Iterable[tuple[int, Block]]],
        transform: Callable[[int, Block], pa.Table],
        schema: str,
        num_partitions: int,
    ) -> DataFrame:
        """Shuffle sub-blocks by group id, then concatenate each group and apply `transform` to it."""

        def split_and_serialize(block: Block) -> Iterator[pa.Table]:
            for group_id, part in assign_groups(block):
                yield pa.table(
                    {"group_no": np.int32([group_id]), "part": [pickle.dumps(part)]}
                )

        def transform_group(group: pa.Table) -> pa.Table:
            block = Block.concatenate(
                [pickle.loads(part.as_buffer()) for part in group["part"]]
            )
            return transform(group["group_no"][0].as_py(), block)

        parts_df = self.map(
            split_and_serialize, "group_no int, part binary"
        ).repartitionById(num_partitions, "group_no")
        return parts_df.groupBy("group_no").applyInArrow(transform_group, schema)

    def _packed(self) -> DataFrame:
        return self.map(
            lambda block: [pa.table({"block": [pickle.dumps(block)]})], "block binary"
        )

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


def columns_to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack double columns into a matrix of shape (n_columns, n_samples). Nulls become NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def splitmix64(keys: np.ndarray, salt: int) -> np.ndarray:
    """Hash row keys to pseudorandom 64-bit values with SplitMix64, so sampling is independent of partitioning."""
    mixed = keys + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def either(
    condition: np.ndarray, if_true: np.ndarray, if_false: np.ndarray
) -> np.ndarray:
    """Like `np.where` for unsigned integers of the same dtype, but branchless and therefore many times faster."""
    result = condition.view(np.uint8) * (if_true ^ if_false)
    result ^= if_false
    return result


def quantize(values: np.ndarray, bits: int) -> np.ndarray:
    """Round values to `bits` fractional bits so that their sums are exact and order-independent."""
    return np.rint(values * 2.0**bits) * 2.0**-bits


def _sum_block_summaries(summarize: Callable, blocks: Iterable) -> np.ndarray:
    return sum(map(summarize, blocks))


def _summarize_partition(
    summarize: Callable, freezes: bool, blocks: Iterable
) -> Iterator[tuple[bytes, int]]:
    """Yield one partition's summary, compressed because histograms are sparse."""
    if freezes:
        _freeze_imports(len(sys.modules))
    serialized = pickle.dumps(summarize(blocks))
    yield pa.compress(serialized, "zstd", asbytes=True), len(serialized)


def _deserialize_summary(compressed: tuple[bytes, int]) -> np.ndarray:
    return pickle.loads(pa.decompress(*compressed, codec="zstd"))


@cache
def _freeze_imports(_module_count: int) -> None:
    gc.collect()
    gc.freeze()


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        pickle.loads(serialized.as_buffer())
        for batch in batches
        for serialized in batch["block"]
    )


def _read_blocks(
    features: Sequence[str],
    encode: Callable,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Block]:
    parts = []
    for batch in batches:
        keys, labels, folds = (batch[name].to_numpy() for name in ("key", LABEL, FOLD))
        values = encode(columns_to_matrix(batch[name] for name in features))
        parts.append(Block(batch[ID], keys.astype(np.uint32), labels, folds, values))
        if sum(map(len, parts)) >= block_rows:
            yield Block.concatenate(parts)
            parts = []
    if parts:
        yield Block.concatenate(parts)
