"""Distributed top-k vector search using per-segment indexes, for a corpus and query set of any size.

Vectors are partitioned into segments and queries into batches; a task searches one segment's index for one batch.
Segments are searched in waves that grow eightfold. Each query's k-th best score so far becomes its threshold in
the next wave, so later segments prune against a near-final threshold and return few rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ebbwatch.llm.frames import store, temporary_tables
from ebbwatch.runtime import core_count, run_in_parallel, ship_package

# Target number of vector components per segment or query batch (16 MB of doubles).
TILE_COMPONENTS = 2**21
# Number of consecutive ids assigned to the same segment, which keeps neighbouring documents in the same blocks.
ID_RANGE = 64
WAVE_GROWTH = 8


class SegmentIndex(Protocol):
    def search(self, query: np.ndarray, top_k: TopK) -> None:
        """Pass candidate matches for `query` to the `top_k` collector."""


class TopK:
    """Top-k collector for one query. Excludes `own_id` and scores below `floor`, and breaks ties by smaller id."""

    def __init__(self, k: int, own_id: int, min_score: float | None = None):
        self._k, self._own_id = k, own_id
        self.floor = min_score
        self.ids = self.scores = np.zeros(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates, which must be new, and raise `floor` to the k-th score once there are k results."""
        is_eligible = ids != self._own_id
        if self.floor is not None:
            is_eligible &= scores >= self.floor
        if is_eligible.any():
            ids = np.concatenate([self.ids, ids[is_eligible]])
            scores = np.concatenate([self.scores, scores[is_eligible]])
            order = np.lexsort((ids, -scores))[: self._k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self._k:
                self.floor = self.scores[-1]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, dropping rows where either is null or a component is null or non-finite.

    Floats are cast to doubles only inside a task, which halves storage and shuffle size.
    """
    vectors = df.select(col("vec_id").cast("long"), "embedding")
    return vectors.filter(
        col("vec_id").isNotNull() & forall("embedding", lambda x: F.abs(x) < math.inf)
    )


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    build_index: Callable[[np.ndarray, np.ndarray], SegmentIndex],
    score_type: str,
    tile_components: int,
) -> DataFrame:
    """Return each query's top k as (`query_id`, `rank`, `vec_id`, `score`). `build_index` takes sorted ids and vectors."""
    spark = vectors.sparkSession
    ship_package(spark)

    def search_tile(segment: pa.Table, batch: pa.Table) -> pa.Table:
        return _search_segment(
            segment,
            batch,
            k,
            build_index,
            pa.int64() if score_type == "long" else pa.float64(),
        )

    with temporary_tables(spark) as materialize:

        def prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
            deduplicated_df = materialize(
                df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
            )
            num_components = deduplicated_df.agg(
                count("*") * F.max(size("embedding"))
            ).first()[0]
            return deduplicated_df, math.ceil((num_components or 1) / tile_components)

        (corpus, num_segments), (unique_queries, num_batches) = run_in_parallel(
            spark, lambda: prepare_vectors(vectors), lambda: prepare_vectors(queries)
        )
        corpus = corpus.withColumn(
            "segment", _hash_bucket(expr(f"vec_id DIV {ID_RANGE}"), num_segments)
        )
        top_hits = None
        for wave in _iter_segment_waves(num_segments):
            batch_ids = range(max(num_batches, core_count(spark) // len(wave)))
            wave_vectors = corpus.filter(
                col("segment").between(wave[0], wave[-1])
            ).withColumn("batch", _explode_range(batch_ids))
            wave_queries = _with_score_thresholds(
                unique_queries, top_hits, k
            ).withColumn("batch", _hash_bucket(col("vec_id"), len(batch_ids)))
            wave_queries = wave_queries.withColumn("segment", _explode_range(wave))
            tiles = wave_vectors.groupBy("segment", "batch").cogroup(
                wave_queries.groupBy("segment", "batch")
            )
            hits = tiles.applyInArrow(
                search_tile, f"query_id long, vec_id long, score {score_type}"
            )
            ranked_hits = _rank_top_k(
                hits if top_hits is None else hits.unionByName(top_hits.drop("rank")), k
            )
            top_hits = (
                materialize(ranked_hits)
                if wave.stop < num_segments
                else store(ranked_hits)
            )
    return top_hits


def _iter_segment_waves(num_segments: int) -> Iterator[range]:
    start = 0
    while start < num_segments:
        wave = range(start, min(max(start * WAVE_GROWTH, 1), num_segments))
        yield wave
        start = wave.stop


def _hash_bucket(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _with_score_thresholds(
    queries: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    if top_hits is None:
        return queries.withColumn("floor", lit(None).cast("long"))
    thresholds = top_hits.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    return queries.join(thresholds, "vec_id", "left")


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_segment(
    segment: pa.Table,
    batch: pa.Table,
    k: int,
    build_index: Callable,
    score_type: pa.DataType,
) -> pa.Table:
    query_ids, vec_ids, scores = [], [], []
    if len(segment) and len(batch):
        segment = segment.sort_by("vec_id")
        dim = max(
            1,
            *(
                pc.max(pc.list_value_length(table["embedding"])).as_py()
                for table in (segment, batch)
            ),
        )
        index = build_index(
            segment["vec_id"].to_numpy(), _to_embedding_matrix(segment, dim)
        )
        for query_id, min_score, query in zip(
            batch["vec_id"].to_pylist(),
            batch["floor"].to_pylist(),
            _to_embedding_matrix(batch, dim),
        ):
            top_k = TopK(k, query_id, min_score)
            index.search(query, top_k)
            query_ids += [query_id] * len(top_k.ids)
            vec_ids += top_k.ids.tolist()
            scores += top_k.scores.tolist()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    return pa.table([query_ids, vec_ids, scores], schema=schema)


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Return the embeddings as a matrix, zero-padded to `dim` columns."""
    matrix = np.zeros((len(table), dim))
    mask = np.arange(dim) < pc.list_value_length(table["embedding"]).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(table["embedding"]).to_numpy()
    return matrix
