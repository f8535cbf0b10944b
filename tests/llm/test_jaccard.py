from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbwatch.llm import frames, jaccard, queries
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.shingles import Banding, ShingleSetIndex, shingle_hashes
from tests.helpers import read, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose


def brute_force_clusters(rows) -> list[tuple]:
    """Return each row's document ID, cluster ID and neighbor count using an all-pairs comparison."""
    word_lists = [(text or "").lower().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    overlaps = np.array(
        [[len(left & right) for right in shingles] for left in shingles]
    ).reshape(len(shingles), len(shingles))
    reachable = adjacency = 9 * overlaps >= 4 * np.add.outer(
        overlaps.diagonal(), overlaps.diagonal()
    )
    for _ in range(len(rows).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable > 0
    member_ids = [
        [rows[i][0] for i in np.flatnonzero(mask) if rows[i][0] is not None]
        for mask in reachable
    ]
    return [
        (row[0], min(ids, default=None), int(degree) - 1)
        for row, ids, degree in zip(rows, member_ids, adjacency.sum(axis=1))
    ]


def make_near_duplicates(count: int, length: int = 150) -> list[str]:
    rng, variants = Random(5), []
    for i in range(count):
        words = prose("original", length).split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(length)] = f"edit{i}"
        variants.append(" ".join(words))
    return variants


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == (31, 6) and Banding(30, 6).recall(0.8) < 0.9999 <= banding.recall(
        0.8
    )
    assert Banding.for_recall(1.0, 0.99, 16) == (1, 16)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    word_lists = [prose(seed, 104).split() for seed in range(400)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:-10], words[10:])
    ]
    bands = Banding(31, 6).band_hashes(*shingle_hashes(pa.array(texts), 5), seed=1)
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(0.8**6, abs=0.02)
    assert not np.isin(bands[0], bands[2:]).any()


@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=9))
def test_shingle_index_returns_exact_jaccard_similarities(shingle_sets):
    probe, *indexed_sets = (
        np.array(sorted(shingles), np.uint64) for shingles in shingle_sets
    )
    expected = [
        len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        for other in shingle_sets[1:]
    ]
    assert ShingleSetIndex(indexed_sets).similarities(probe).tolist() == expected


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    with frames.temporary_tables(spark) as materialize:
        actual = dict(
            to_sorted_tuples(
                connected_components(
                    spark.createDataFrame(edges, "node long, partner long"),
                    8,
                    materialize,
                )
            )
        )
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        range(1001, 2001), 1000
    )


def test_clusters_and_neighbor_counts_match_brute_force(spark, medium):
    rows = to_sorted_tuples(read(medium, "documents").select(["doc_id", "text"]))
    assert to_sorted_tuples(
        queries.near_duplicate_classes(spark, medium).drop("n_copies")
    ) == to_sorted_tuples(brute_force_clusters(rows))


@pytest.mark.parametrize(
    ("block_shingles", "broadcast_keys"), [(2**20, 10**6), (3000, 0)]
)
def test_splitting_skewed_groups_preserves_all_edges(
    spark, monkeypatch, block_shingles, broadcast_keys
):
    words = prose("drift", 400).split()
    at_threshold = [" ".join(words[start : start + 94]) for start in (0, 10, 20, 31)]
    texts = [
        *make_near_duplicates(300),
        *make_near_duplicates(3) * 100,
        *map(prose, range(200)),
        *at_threshold,
    ]
    rows = list(enumerate(Random(1).sample(texts, len(texts))))
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    original_verify = jaccard._verified
    tile_sizes = []

    def verify_spy(candidates, settings):
        tile_sizes.extend(
            count for _, count in candidates.groupBy("tile").count().collect()
        )
        return original_verify(candidates, settings)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    actual = jaccard.similarity_classes(
        make_documents_df(spark, rows), jaccard.Settings(block_shingles=block_shingles)
    )
    assert to_sorted_tuples(actual.drop("n_copies")) == to_sorted_tuples(
        brute_force_clusters(rows)
    )
    assert max(tile_sizes) * 146 < 1.5 * (1 + jaccard.PROBE_BLOCKS) * block_shingles


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_clusters_edge_case_rows(spark, rows):
    actual = jaccard.similarity_classes(make_documents_df(spark, rows, clashing=True))
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, row[2]) for row in brute_force_clusters(rows)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    variants = [
        (9, "ONE"),
        (10, EDGE_CASE_ROWS[11][1] + " end"),
        (None, prose("no id") + " end"),
    ]
    deduplicated = jaccard.drop_near_duplicates(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *variants], clashing=True)
    )
    expected = make_documents_df(
        spark, [EDGE_CASE_ROWS[i] for i in (0, 3, 6, 8, 10, 11, 12)], clashing=True
    )
    assert deduplicated.columns == expected.columns
    assert to_sorted_tuples(
        deduplicated.filter("doc_id IS NOT NULL")
    ) == to_sorted_tuples(expected)
    assert deduplicated.filter("doc_id IS NULL").count() == 1
