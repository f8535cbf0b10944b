"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ebbwatch.llm.frames import Materializer, salted_join


def connected_components(
    edges: DataFrame, salt_count: int, materialize: Materializer
) -> DataFrame:
    """Given (`node`, `partner`) edges, map each non-root `node` to `root`, the smallest node in its component.

    Edges are redirected to smaller nodes until they form a star forest. The edge count never grows, and a long chain
    converges in a logarithmic number of iterations, each stored with `materialize`.
    """
    non_loop_edges = edges.filter(col("node") != col("partner"))
    edges = non_loop_edges.select(
        greatest("node", "partner").alias("node"),
        least("node", "partner").alias("root"),
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges), salt_count))
    return edges


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
    return edges.join(_find_parents(edges), "node").select(
        node.alias("node"), col("parent").alias("root")
    )


def _large_star(edges: DataFrame, salt_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = salted_join(
        edges,
        _find_parents(edges).withColumnRenamed("node", "root"),
        "root",
        "node",
        salt_count,
        "left",
    )
    return joined.select("node", coalesce("parent", "root").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").count() == 0
