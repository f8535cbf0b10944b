"""Distributed exchange clustering (Kneser and Ney 1993; Uszkoreit and Brants 2008).

Units (integer word ids) are reassigned to the class that most increases the likelihood of a class-bigram model.
Unit bigram counts stay on the executors. Each iteration broadcasts the class assignments and class-bigram counts,
reassigns a random fraction of the units, and recomputes the counts. Because units move simultaneously, an
iteration can lower the likelihood; it is then rolled back and the fraction is halved. Assignments too large to
broadcast are kept in a DataFrame and joined instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, inline, struct, when

from ebbwatch.llm.arrays import pack_binary_array, run_starts, unpack_binary_array
from ebbwatch.llm.frames import salted_join, compute_salt_count, store, temporary_tables
from ebbwatch.llm.texts import Batches, map_batches, split_batch

# Unit id marking the start and end of every text. The class with the same id is reserved for it.
BOUNDARY = 0
UNITS_PER_BLOCK = 64
_BLOCKS_PER_EXCHANGE = 16
_BATCHES_PER_PACKING = 64
_BYTE_MAX = 255


def cluster(
    bigrams_df: DataFrame,
    unit_count: int,
    class_count: int,
    iterations: int,
    seed: int = 42,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class-bigram counts, given distinct rows of `first`, `second` and `count`.

    Unit ids should be in descending order of frequency, so that round-robin initialization gives balanced classes.
    """
    rng = np.random.default_rng(seed)
    sample_fraction = 0.5
    classes = np.append(BOUNDARY, np.arange(unit_count - 1) % (class_count - 1) + 1)
    with temporary_tables(bigrams_df.sparkSession) as materialize:
        blocks_df = materialize(_build_unit_blocks(bigrams_df, unit_count))
        counts = _count_class_bigrams(blocks_df, classes, class_count)
        for _ in range(iterations):
            is_sampled = (rng.random(unit_count) < sample_fraction) & (
                classes != BOUNDARY
            )
            new_classes = _run_exchange_step(blocks_df, classes, counts, is_sampled)
            if (new_classes == classes).all():
                continue
            new_counts = _count_class_bigrams(blocks_df, new_classes, class_count)
            if log_likelihood(new_counts) > log_likelihood(counts):
                classes, counts = new_classes, new_counts
            else:
                sample_fraction /= 2
    return classes, counts


def cluster_with_joins(
    bigrams_df: DataFrame,
    unit_count: int,
    class_count: int,
    iterations: int,
    seed: int = 42,
) -> tuple[DataFrame, np.ndarray]:
    """Compute the same result as `cluster`, returning the assignments as a DataFrame of `unit` and `class`.

    No single process holds all units, or all contexts of one unit, in memory.
    """
    spark = bigrams_df.sparkSession
    sample_fraction = 0.5
    units_df = spark.range(unit_count).toDF("unit")
    initial_class = when(col("unit") == BOUNDARY, BOUNDARY).otherwise(
        (col("unit") - 1) % (class_count - 1) + 1
    )
    with temporary_tables(spark) as materialize:
        entries_df = materialize(_build_context_entries(bigrams_df, unit_count))
        profiles_df = materialize(
            _build_profiles_with_joins(
                entries_df,
                units_df.withColumn("class", initial_class),
                unit_count,
                class_count,
            )
        )
        counts = _count_class_bigrams_from_profiles(profiles_df, class_count)
        for iteration in range(iterations):
            profiles_with_draws_df = profiles_df.join(
                _generate_random_draws(units_df, seed, iteration * unit_count), "unit"
            )
            new_classes_df = materialize(
                _run_distributed_exchange_step(
                    profiles_with_draws_df, counts, sample_fraction
                )
            )
            new_profiles_df = materialize(
                _build_profiles_with_joins(
                    entries_df, new_classes_df, unit_count, class_count
                )
            )
            new_counts = _count_class_bigrams_from_profiles(
                new_profiles_df, class_count
            )
            if log_likelihood(new_counts) > log_likelihood(counts):
                profiles_df, counts = new_profiles_df, new_counts
            elif not new_classes_df.filter("changed").isEmpty():
                sample_fraction /= 2
        return store(profiles_df.select("unit", "class")), counts


def log_likelihood(counts: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _n_log_n(counts).sum() - 2 * _n_log_n(counts.sum(axis=1)).sum()


def gains(
    counts: np.ndarray,
    current_classes: np.ndarray | int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: np.ndarray | float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a unit to each class after removing it from its current class.

    `next_counts` and `prev_counts` count the unit's successors and predecessors by class, excluding the
    `self_loops` in which it follows itself. For multiple units, the result has one row per unit.
    """
    shape, current_classes, self_loops = (
        next_counts.shape,
        np.atleast_1d(current_classes),
        np.reshape(self_loops, (-1, 1)),
    )
    next_counts, prev_counts = np.atleast_2d(next_counts, prev_counts)
    is_current = np.arange(len(counts)) == current_classes[:, None]
    neighbour_counts = next_counts + prev_counts + self_loops
    unit_totals = next_counts.sum(axis=1, keepdims=True) + self_loops
    diagonal = counts.diagonal() - is_current * neighbour_counts
    class_totals = counts.sum(axis=1) - is_current * unit_totals

    def compute_directional_gain(
        matrix: np.ndarray, added_counts: np.ndarray, reverse_counts: np.ndarray
    ) -> np.ndarray:
        # Removing a unit changes only its class's row and column, so elsewhere equal counts can share one delta.
        units, columns = np.nonzero(added_counts * ~is_current)
        unique_keys, inverse = np.unique(
            added_counts[units, columns].astype(np.int64) * len(matrix) + columns,
            return_inverse=True,
        )
        increments, columns = np.divmod(unique_keys, len(matrix))
        total = _n_log_n_delta(
            matrix.T[current_classes] - reverse_counts,
            added_counts[is_current][:, None],
        )
        starts = run_starts(units)
        total[units[starts]] += np.add.reduceat(
            _n_log_n_delta(matrix.T[columns], increments[:, None])[inverse], starts
        )
        total[is_current] = _n_log_n_delta(
            np.where(is_current, diagonal, matrix[current_classes] - added_counts),
            added_counts,
        ).sum(axis=1)
        return total

    return (
        compute_directional_gain(counts, next_counts, prev_counts)
        + compute_directional_gain(counts.T, prev_counts, next_counts)
        + (
            _n_log_n_delta(diagonal, neighbour_counts)
            - _n_log_n_delta(diagonal, next_counts)
            - _n_log_n_delta(diagonal, prev_counts)
        )
        - 2 * _n_log_n_delta(class_totals, unit_totals)
    ).reshape(shape)


def _n_log_n_delta(base: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _n_log_n(base + increment) - _n_log_n(base)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _best_classes(
    class_bigrams: np.ndarray, current_classes: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Return the class with the highest gain for each unit, keeping the current class on ties.

    A profile holds successor counts by class, then predecessor counts by class (both excluding self-loops), then
    twice the self-loop count.
    """
    gain = gains(
        class_bigrams,
        current_classes,
        *np.hsplit(profiles[:, :-1], 2),
        profiles[:, -1] / 2,
    )
    gain[:, BOUNDARY] = -np.inf
    return np.where(
        gain.max(axis=1) > gain[np.arange(len(gain)), current_classes],
        gain.argmax(axis=1),
        current_classes,
    )


def _build_context_entries(bigrams_df: DataFrame, unit_count: int) -> DataFrame:
    """Explode each bigram into two rows, one per `unit`.

    `context` is the successor's id, or the predecessor's id offset by `unit_count`.
    """
    entries = array(
        struct(col("first").alias("unit"), col("second").alias("context")),
        struct(
            col("second").alias("unit"), (col("first") + unit_count).alias("context")
        ),
    )
    return bigrams_df.select(inline(entries), "count")


def _build_unit_blocks(bigrams_df: DataFrame, unit_count: int) -> DataFrame:
    """Build one row per block of units, where `bounds` holds each unit's offsets into `contexts` and `counts`.

    A unit has at most `2 * unit_count` contexts. For the shuffle, each is packed into about five bytes: a combined
    unit and context key, and a one-byte count. Counts that overflow the byte are stored separately.
    """
    block_count = -(-unit_count // UNITS_PER_BLOCK)
    context_count = 2 * unit_count
    key_count = UNITS_PER_BLOCK * context_count
    key_type = np.min_scalar_type(key_count)

    def pack_partial_blocks(batches: tuple[pa.RecordBatch, ...]) -> list:
        table = pa.Table.from_batches(batches)
        first, second, counts = (
            table[name].to_numpy().astype(np.int64)
            for name in ("first", "second", "count")
        )
        local_indices, block_ids = np.divmod(
            np.concatenate([first, second]), block_count
        )
        keys = (
            local_indices * context_count + np.concatenate([second, first + unit_count])
        ).astype(key_type)
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(block_count)), kind="stable"
        )
        block_ids = block_ids[order]
        counts = np.tile(counts, 2)[order]
        bounds = np.append(run_starts(block_ids), len(block_ids))
        overflow_indices = np.flatnonzero(counts >= _BYTE_MAX)
        return [
            block_ids[bounds[:-1]],
            pack_binary_array(keys[order], bounds),
            pack_binary_array(np.minimum(counts, _BYTE_MAX).astype(np.uint8), bounds),
            pack_binary_array(
                counts[overflow_indices], np.searchsorted(overflow_indices, bounds)
            ),
        ]

    def merge_partial_blocks(table: pa.Table) -> pa.Table:
        keys, capped_counts, overflow_counts = (
            unpack_binary_array(table[name].combine_chunks())[0]
            for name in ("keys", "small", "large")
        )
        keys = keys.view(key_type).astype(np.int64)
        counts = capped_counts.astype(np.int64)
        counts[capped_counts == _BYTE_MAX] = overflow_counts.view(np.int64)
        local_indices, contexts = np.divmod(keys, context_count)
        order = np.argsort(local_indices.astype(np.uint8), kind="stable")
        starts = run_starts(local_indices[order])
        return pa.table(
            {
                "units": [
                    local_indices[order[starts]] * block_count
                    + table["block"][0].as_py()
                ],
                "bounds": [np.append(starts, len(keys))],
                "contexts": [contexts[order].astype(np.int32).tobytes()],
                "counts": [
                    counts[order].astype(np.min_scalar_type(counts.max())).tobytes()
                ],
            }
        )

    schema = "block long, keys binary, small binary, large binary"
    packed_df = map_batches(
        bigrams_df,
        lambda batches: map(
            pack_partial_blocks, batched(batches, _BATCHES_PER_PACKING)
        ),
        schema,
    )
    by_block = packed_df.groupBy("block")
    return by_block.applyInArrow(
        merge_partial_blocks,
        "units array<long>, bounds array<long>, contexts binary, counts binary",
    )


def _iter_block_profiles(
    batches: Batches, classes: np.ndarray, class_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the unit ids and profiles of each block."""
    width = 2 * class_count + 1
    slot_by_context = np.concatenate([classes, classes + class_count]).astype(
        np.min_scalar_type(width)
    )
    for batch in batches:
        for units, bounds, contexts, counts in zip(*batch.columns):
            units = units.values.to_numpy()
            lengths = np.diff(bounds.values.to_numpy())
            contexts = np.frombuffer(contexts.as_buffer(), np.int32)
            counts = np.frombuffer(
                counts.as_buffer(), f"u{counts.as_buffer().size // len(contexts)}"
            )
            slots = slot_by_context[contexts]
            id_deltas = contexts - np.repeat(units.astype(np.int32), lengths)
            slots[(id_deltas == 0) | (id_deltas == len(classes))] = width - 1
            flat_indices = np.repeat(np.arange(len(units)) * width, lengths) + slots
            yield units, np.bincount(flat_indices, counts, len(units) * width).reshape(
                -1, width
            )


def _count_class_bigrams(
    blocks_df: DataFrame, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Compute the class-bigram count matrix by summing partial counts on the driver.

    Each non-empty task returns one matrix, so the number of matrices collected is at most the number of blocks.
    """

    def count_partition(batches: Batches) -> Iterator[list]:
        total = np.zeros((class_count, class_count))
        for units, profiles in _iter_block_profiles(batches, classes, class_count):
            np.add.at(total, classes[units], profiles[:, :class_count])
            np.add.at(total, (classes[units], classes[units]), profiles[:, -1] / 2)
        if total.any():
            yield [[total.tobytes()]]

    partial_counts = (
        np.frombuffer(row.counts)
        for row in map_batches(blocks_df, count_partition, "counts binary").collect()
    )
    return sum(partial_counts, np.zeros(class_count**2)).reshape(
        class_count, class_count
    )


def _run_exchange_step(
    blocks_df: DataFrame,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    is_sampled: np.ndarray,
) -> np.ndarray:
    """Return the class assignments after moving each sampled unit to its best class."""

    def find_moves(batches: Batches) -> Iterator[list]:
        for block_group in batched(
            _iter_block_profiles(batches, classes, len(class_bigrams)),
            _BLOCKS_PER_EXCHANGE,
        ):
            units, profiles = map(np.concatenate, zip(*block_group))
            units, profiles = units[is_sampled[units]], profiles[is_sampled[units]]
            targets = _best_classes(class_bigrams, classes[units], profiles)
            changed = targets != classes[units]
            yield [units[changed], targets[changed]]

    moves = map_batches(blocks_df, find_moves, "unit long, target long").toArrow()
    new_classes = classes.copy()
    new_classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
    return new_classes


def _build_profiles_with_joins(
    entries_df: DataFrame, classes_df: DataFrame, unit_count: int, class_count: int
) -> DataFrame:
    """Return each `unit` with its `class` and the non-zero `cells` of its profile, summed by partial aggregation."""
    neighbour_classes_df = classes_df.select(col("unit").alias("neighbour"), "class")
    keyed_entries_df = entries_df.withColumn("neighbour", col("context") % unit_count)
    class_slot = col("class") + (col("context") >= unit_count).cast("int") * class_count
    slot = when(col("neighbour") == col("unit"), 2 * class_count).otherwise(class_slot)
    cells_df = (
        salted_join(
            keyed_entries_df,
            neighbour_classes_df,
            "neighbour",
            "unit",
            compute_salt_count(unit_count),
        )
        .groupBy("unit", slot.alias("slot"))
        .agg(F.sum("count").alias("count"))
        .groupBy("unit")
        .agg(collect_list(struct("slot", "count")).alias("cells"))
    )
    return classes_df.select("unit", "class").join(cells_df, "unit", "left")


def _count_class_bigrams_from_profiles(
    profiles_df: DataFrame, class_count: int
) -> np.ndarray:
    total = np.zeros((class_count, 2 * class_count + 1))
    cells_df = profiles_df.select("class", inline("cells"))
    for class_id, slot, count in (
        cells_df.groupBy("class", "slot").sum("count").collect()
    ):
        total[class_id, slot] = count
    return total[:, :class_count] + np.diag(total[:, -1] / 2)


def _generate_random_draws(
    units_df: DataFrame, seed: int, stream_offset: int
) -> DataFrame:
    """Assign a `draw` to each unit in a contiguous range, from one random stream advanced by `stream_offset`."""

    def generate_batch_draws(batch: pa.RecordBatch) -> list:
        bit_generator = np.random.PCG64(seed).advance(
            stream_offset + batch["unit"][0].as_py()
        )
        return [batch["unit"], np.random.Generator(bit_generator).random(len(batch))]

    return map_batches(
        units_df,
        lambda batches: map(generate_batch_draws, filter(len, batches)),
        "unit long, draw double",
    )


def _run_distributed_exchange_step(
    profiles_with_draws_df: DataFrame, class_bigrams: np.ndarray, sample_fraction: float
) -> DataFrame:
    """Reassign units whose `draw` is below `sample_fraction`; return `unit`, `class` and `changed` for all units."""
    width = 2 * len(class_bigrams) + 1

    def reassign_batch(batch: pa.RecordBatch) -> list:
        current_classes = batch["class"].to_numpy()
        profiles = np.zeros((len(batch), width))
        slots, counts = (
            field.to_numpy() for field in batch["cells"].flatten().flatten()
        )
        profiles[batch["cells"].value_parent_indices().to_numpy(), slots] = counts
        new_classes = current_classes.copy()
        is_sampled = (batch["draw"].to_numpy() < sample_fraction) & (
            current_classes != BOUNDARY
        )
        new_classes[is_sampled] = _best_classes(
            class_bigrams, current_classes[is_sampled], profiles[is_sampled]
        )
        return [batch["unit"], new_classes, new_classes != current_classes]

    def reassign_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield from map(
                reassign_batch, split_batch(batch, np.full(len(batch), 8 * width))
            )

    return map_batches(
        profiles_with_draws_df,
        reassign_partition,
        "unit long, class long, changed boolean",
    )
