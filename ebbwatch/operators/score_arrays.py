"""Concordant pair counts for rows with an array of scores, such as a booster's margin after each round.

Scores are shuffled as sorted lists, one per score range, rather than as one row per score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ebbwatch.operators.ranking import PARTITION_ID
from ebbwatch.runtime import core_count, ship_package
from ebbwatch.schemas import LABEL

# A task processes one score range of one array position at a time. Tied scores fall in the same range, but are
# pre-aggregated before the shuffle.
ROWS_PER_RANGE = 500_000

_SAMPLES_PER_RANGE = 50
_SCORE_LISTS_SCHEMA = f"position int, {PARTITION_ID} int, {LABEL} int, scores array<double>, copies array<int>"
_PAIR_COUNTS_SCHEMA = f"position int, {PARTITION_ID} int, churned_rows bigint, active_rows bigint, unscored_rows bigint, half_wins decimal(38,0)"


def count_pairs_within_ranges(scored_df: DataFrame) -> DataFrame:
    """Compute row counts and `half_wins` per array `position` and score range.

    The `score` arrays must have equal length. `half_wins` counts 2 per concordant churned/active pair and 1 per tie.
    Range boundaries are estimated from a sample, which only affects load balancing: every row is counted.
    """
    spark = scored_df.sparkSession
    df = scored_df.selectExpr(LABEL, "CAST(score AS array<double>) AS score")
    ship_package(spark)
    row_count = df.count()
    range_count = max(core_count(spark), math.ceil(row_count / ROWS_PER_RANGE))
    sample_fraction = min(range_count * _SAMPLES_PER_RANGE / max(row_count, 1), 1.0)
    sample = np.sort(
        _to_position_matrix(
            df.sample(fraction=sample_fraction, seed=0).toArrow()["score"]
        )
    )
    bounds = (
        sample[:, np.arange(1, range_count) * sample.shape[1] // range_count]
        if sample.size
        else sample
    )

    lists = df.mapInArrow(
        partial(_build_sorted_score_lists, bounds), _SCORE_LISTS_SCHEMA
    ).repartitionById(range_count, PARTITION_ID)
    return lists.groupBy(PARTITION_ID, "position").applyInArrow(
        _count_pairs, _PAIR_COUNTS_SCHEMA
    )


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def _to_position_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert score arrays to a matrix with one row per array position. Nulls become NaN."""
    return (
        _flatten_to_numpy(arrays).reshape(len(arrays), -1).T
        if len(arrays)
        else np.empty((0, 0))
    )


def _build_sorted_score_lists(
    bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for position, scores in enumerate(
                _to_position_matrix(
                    batch["score"].filter(pc.equal(batch[LABEL], label))
                )
            ):
                unique_scores, counts = np.unique(scores, return_counts=True)
                edges = np.int32(
                    [
                        0,
                        *unique_scores.searchsorted(bounds[position]),
                        len(unique_scores),
                    ]
                )
                partition_ids = np.flatnonzero(np.diff(edges)).astype(np.int32)
                offsets = np.unique(edges)
                yield pa.record_batch(
                    {
                        "position": np.full_like(partition_ids, position),
                        PARTITION_ID: partition_ids,
                        LABEL: np.full_like(partition_ids, label),
                        "scores": pa.ListArray.from_arrays(offsets, unique_scores),
                        "copies": pa.ListArray.from_arrays(
                            offsets, counts.astype(np.int32)
                        ),
                    }
                )


def _count_pairs(lists: pa.Table) -> pa.Table:
    scores_by_label, unscored_count = [], 0
    for label in (0, 1):
        label_lists = lists.filter(pc.equal(lists[LABEL], label))
        scores = _flatten_to_numpy(label_lists["scores"])
        counts = _flatten_to_numpy(label_lists["copies"]).astype(np.int64)
        is_scored = ~np.isnan(scores)
        unscored_count += int(counts[~is_scored].sum())
        scores_by_label.append((scores[is_scored], counts[is_scored]))
    (active_scores, active_counts), (churned_scores, churned_counts) = scores_by_label

    sort_order = active_scores.argsort()
    active_scores = active_scores[sort_order]
    cum_counts = np.append(0, active_counts[sort_order].cumsum())
    concordance = (
        cum_counts[active_scores.searchsorted(churned_scores, "left")]
        + cum_counts[active_scores.searchsorted(churned_scores, "right")]
    )
    # Sum the high and low bits separately to avoid int64 overflow with billions of tied scores.
    half_wins = (int(churned_counts @ (concordance >> 20)) << 20) + int(
        churned_counts @ (concordance & 2**20 - 1)
    )
    return pa.table(
        {
            "position": lists["position"][:1],
            PARTITION_ID: lists[PARTITION_ID][:1],
            "churned_rows": [int(churned_counts.sum())],
            "active_rows": [int(cum_counts[-1])],
            "unscored_rows": [unscored_count],
            "half_wins": pa.array([Decimal(half_wins)], pa.decimal128(38, 0)),
        }
    )
