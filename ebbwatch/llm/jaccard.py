"""Self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Compute each text's fingerprint and band hashes in one pass. Exact duplicates collapse into one node.
2. Shuffle nodes by band hash. Nodes that share no bucket need no further comparison.
3. Group the remaining nodes into blocks of bounded size, co-locating nodes that share a bucket. Each node is a
   resident of its home block and is replicated as a `visitor` to the higher-numbered blocks it shares a bucket
   with, so each candidate pair is compared exactly once, however many bands match.
4. Verify each tile (a block plus a bounded subset of its visitors) on the full n-gram sets. A tile emits a link
   count per node and a spanning forest rather than the matching pairs.
5. Take the connected components of the forests as the similarity classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, compress, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ebbwatch.llm.arrays import unique_counts
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.frames import (
    Materializer,
    broadcast_if_small,
    salt,
    salted_join,
    compute_salt_count,
    store,
    temporary_tables,
)
from ebbwatch.llm.shingles import Banding, ShingleSetIndex, shingle_hashes
from ebbwatch.llm.texts import (
    Batches,
    chunk_batches,
    map_batches,
    map_texts,
    sanitized_text,
)

# Size limit for a tile's visitors, as a multiple of the block size.
PROBE_BLOCKS = 4

_RESULTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Settings:
    """Settings for near-duplicate detection.

    `recall` is the probability that a pair exactly at the threshold is compared; it rises steeply with similarity.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_shingles: int = 2**20
    seed: int = 42


def similarity_classes(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links` and `n_copies` for each input row.

    Two rows are linked if the Jaccard similarity of their lowercase word n-gram sets meets the threshold.
    `n_links` counts a row's links, and `n_copies` counts the subset that are exact duplicates (identical words). A
    class is a connected component of rows, identified by its smallest `doc_id`.

    A text shorter than an n-gram is treated as a single n-gram, so it links only to its exact duplicates. Null,
    empty and blank texts are duplicates of each other. Every row counts as a document, even if its id is null or
    duplicated, and a class containing only null ids has a null id. Other columns are ignored, and empty input
    produces an empty result.
    """
    return _assign_similarity_classes(documents, settings).select(
        "key.doc_id", col("keeper.doc_id").alias("class_id"), "n_links", "n_copies"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Keep the row with the smallest id in each class, with all its columns. Ties are broken arbitrarily."""
    key_counts_df = (
        _assign_similarity_classes(documents, settings)
        .groupBy("key", (col("key") == col("keeper")).alias("stays"))
        .count()
    )
    duplicate_keys_df = store(
        key_counts_df.filter("NOT stays OR count > 1").drop("count")
    )
    keyed_df = documents.select(_key(), struct("*").alias("row"))
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df), "key", "left_anti"
    )
    tied_keys_df = duplicate_keys_df.filter("stays")
    if not tied_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(tied_keys_df), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped_df.select("row.*")


def _key() -> Column:
    """Build a composite key that distinguishes texts even with null or duplicate ids. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_key"),
    )
    return struct(*fields).alias("key")


def _assign_similarity_classes(documents: DataFrame, settings: Settings) -> DataFrame:
    """Return each row's `key`, `keeper` (the key of its class's canonical row), `n_links` and `n_copies`."""
    texts_df = documents.select(_key(), sanitized_text().alias("text"))
    with temporary_tables(documents.sparkSession) as materialize:
        signatures_df = materialize(_compute_signatures(texts_df, settings))
        salt_count = compute_salt_count(signatures_df.count())
        nodes_df = materialize(_build_nodes(signatures_df))
        assignments_df = materialize(
            _split_skewed_blocks(
                _assign_blocks(
                    nodes_df, settings.block_shingles, salt_count, materialize
                ),
                settings.block_shingles,
                salt_count,
            )
        )
        tile_texts_df = (
            texts_df.join(broadcast_if_small(assignments_df), "key")
            .drop("key")
            .dropDuplicates(["tile", "node"])
        )
        matches_df = materialize(_verified(tile_texts_df, settings))

        linked_df = (
            matches_df.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(nodes_df.select("node", "key"), "node")
        )
        linked_df = linked_df.join(
            connected_components(matches_df, salt_count, materialize), "node", "left"
        )
        linked_df = materialize(linked_df.withColumn("root", coalesce("root", "node")))
        canonical_keys_df = linked_df.groupBy("root").agg(F.min("key").alias("keeper"))
        node_classes_df = nodes_df.join(
            salted_join(
                linked_df.drop("key"), canonical_keys_df, "root", "node", salt_count
            ),
            "node",
            "left",
        ).select(
            "fingerprint",
            coalesce("keeper", "key").alias("keeper"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            (col("copies") - 1).alias("n_copies"),
        )
        members_df = salted_join(
            signatures_df.select("key", "fingerprint"),
            node_classes_df,
            "fingerprint",
            "key",
            salt_count,
        )
        return store(members_df.drop("fingerprint"))


def _compute_signatures(texts_df: DataFrame, settings: Settings) -> DataFrame:
    banding = Banding.for_recall(
        settings.threshold, settings.recall, settings.max_hashes
    )

    def hash_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            shingles, bounds = shingle_hashes(batch["text"], settings.width)
            fingerprints = [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, bounds[1:-1])
            ]
            bands = banding.band_hashes(shingles, bounds, settings.seed)
            buckets = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * banding.bands, bands.ravel()
            )
            yield [batch["key"], fingerprints, np.diff(bounds), buckets]

    key_type = texts_df.schema["key"].dataType.simpleString()
    return map_texts(
        texts_df,
        hash_batches,
        f"key {key_type}, fingerprint binary, size long, buckets array<long>",
    )


def _build_nodes(signatures_df: DataFrame) -> DataFrame:
    """Deduplicate texts by fingerprint, keeping the smallest key. `node` ids are stable only once materialized."""
    signature_aggs = (first(name).alias(name) for name in ("size", "buckets"))
    distinct_df = signatures_df.groupBy("fingerprint").agg(
        F.min("key").alias("key"), count("*").alias("copies"), *signature_aggs
    )
    return distinct_df.withColumn("node", monotonically_increasing_id())


def _bucket_members(nodes_df: DataFrame, salt_count: int) -> DataFrame:
    """Return the members of every `bucket` with multiple nodes, with the bucket's smallest node id as `leader`."""
    entries_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    salted_buckets_df = entries_df.groupBy("bucket", salt(["node"], salt_count)).agg(
        collect_set("node").alias("part")
    )
    bucket_window = Window.partitionBy("bucket")
    bucket_stats = {
        "leader": F.min(array_min("part")).over(bucket_window),
        "mates": F.sum(size("part")).over(bucket_window),
    }
    return (
        salted_buckets_df.withColumns(bucket_stats)
        .filter("mates > 1")
        .select("bucket", "leader", explode("part").alias("node"))
    )


def _assign_blocks(
    nodes_df: DataFrame, block_shingles: int, salt_count: int, keep: Materializer
) -> DataFrame:
    """Assign each node that shares a bucket to its home `block`, and as a `visitor` to every other block it probes."""
    members_df = keep(_bucket_members(nodes_df, salt_count))
    node_leaders_df = members_df.groupBy("node").agg(F.min("leader").alias("leader"))
    node_leaders_df = keep(
        node_leaders_df.join(nodes_df.select("node", "key", "copies", "size"), "node")
    )
    split_counts_df = node_leaders_df.groupBy("leader").agg(
        ceil(F.sum("size") / block_shingles).alias("splits")
    )
    home_block = xxhash64("leader", pmod(xxhash64("node"), col("splits")))
    home_blocks_df = keep(
        salted_join(
            node_leaders_df, split_counts_df, "leader", "node", salt_count
        ).withColumn("home", home_block)
    )

    member_blocks_df = members_df.join(home_blocks_df.select("node", "home"), "node")
    bucket_blocks_df = member_blocks_df.select(
        "bucket", col("home").alias("block")
    ).distinct()
    probe_blocks_df = (
        salted_join(member_blocks_df, bucket_blocks_df, "bucket", "node", salt_count)
        .filter("block > home")
        .select("node", "block")
    )
    assignments_df = home_blocks_df.join(
        probe_blocks_df.distinct(), "node"
    ).unionByName(home_blocks_df.withColumn("block", col("home")))
    return keep(
        assignments_df.select(
            "key",
            "node",
            "copies",
            "size",
            "block",
            expr("block != home").alias("visitor"),
        )
    )


def _split_skewed_blocks(
    assignments_df: DataFrame, block_shingles: int, salt_count: int
) -> DataFrame:
    """Split blocks with a high visitor load into tiles.

    Residents are replicated to every `tile` of their block, but each node `probes` only one tile per block.
    """
    probe_load = F.sum(when(col("visitor"), col("size"))) / (
        PROBE_BLOCKS * block_shingles
    )
    tile_counts_df = assignments_df.groupBy("block").agg(
        greatest(ceil(probe_load), lit(1)).alias("tiles")
    )
    return (
        salted_join(assignments_df, tile_counts_df, "block", "node", salt_count)
        .selectExpr("*", "pmod(hash(node), tiles) AS own")
        .selectExpr(
            "*", "explode(IF(visitor, array(own), sequence(0L, tiles - 1))) AS turn"
        )
        .selectExpr(
            "key",
            "node",
            "copies",
            "visitor",
            "xxhash64(block, turn) AS tile",
            "turn = own AS probes",
        )
    )


class _TileEntry(NamedTuple):
    tile: int
    visitor: bool
    probes: bool
    node: int
    copies: int
    shingles: np.ndarray


def _verified(sent: DataFrame, settings: Settings) -> DataFrame:
    """Verify the candidate pairs in each tile using exact Jaccard similarity.

    Each output row has a `node`, a partial count of its `links`, and a `partner` node in the same class.
    """

    def iter_tile_entries(batches: Batches) -> Iterator[_TileEntry]:
        for batch in chunk_batches(batches):
            shingles, bounds = shingle_hashes(batch["text"], settings.width)
            shingle_sets = (
                unique_counts(doc_shingles)[0]
                for doc_shingles in np.split(shingles, bounds[1:-1])
            )
            yield from map(
                _TileEntry,
                *(batch[name].to_pylist() for name in _TileEntry._fields[:-1]),
                shingle_sets,
            )

    def verify_partition(batches: Batches) -> Iterator[list]:
        tiles = groupby(iter_tile_entries(batches), attrgetter("tile"))
        results = (
            result
            for _, tile in tiles
            for result in _find_similar_pairs_in_tile(tile, settings.threshold)
        )
        for rows in batched(results, _RESULTS_PER_BATCH):
            yield list(np.array(rows, np.int64).T)

    sorted_df = sent.repartition("tile").sortWithinPartitions("tile", "visitor", "node")
    return map_batches(
        sorted_df, verify_partition, "node long, links long, partner long"
    )


def _find_similar_pairs_in_tile(
    entries: Iterable[_TileEntry], threshold: float
) -> Iterator[tuple[int, int, int]]:
    """Yield (node, link count, partner) tuples for one tile.

    Residents (the build side) must come first and are indexed in memory. Visitors are streamed against the index.
    """
    sides = (side for _, side in groupby(entries, attrgetter("visitor")))
    build_entries = list(next(sides))
    *_, is_probe, nodes, copy_counts, shingle_sets = zip(*build_entries)
    index = ShingleSetIndex(shingle_sets)
    copy_counts = np.array(copy_counts)
    roots = np.array(nodes)
    # Start negative to cancel the self-match of each build-side entry that also probes.
    link_counts = -copy_counts * is_probe
    for probe in chain(compress(build_entries, is_probe), chain.from_iterable(sides)):
        is_match = index.similarities(probe.shingles) >= threshold
        if not is_match.any():
            continue
        link_counts[is_match] += probe.copies
        matched_roots = roots[is_match]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
        if probe.visitor:
            yield probe.node, copy_counts[is_match].sum(), matched_roots.min()
    yield from compress(
        zip(nodes, link_counts, roots), (link_counts > 0) | (roots != nodes)
    )
