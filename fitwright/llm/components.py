"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so adjacency lists are never collected. Partial aggregation reduces the edges
of high-degree nodes before the shuffle, and both sides of each join are checkpointed so that adaptive query execution
can split skewed partitions.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from fitwright.storage import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs_df`` must have two non-null columns of the same orderable type. Edge order, direction, duplicates and
    self-loops do not affect the result.
    """
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    while True:
        edges_df = checkpoint(edges_df.where(col("high") != col("low")).distinct())
        parents_df = _parents(edges_df)
        large_star_df = edges_df.join(
            parents_df.withColumnRenamed("high", "low"), "low", "left"
        )
        edges_df = checkpoint(
            large_star_df.select(
                "high", coalesce("parent", "low").alias("low"), "parent"
            )
        )
        if (
            edges_df.where(col("parent").isNotNull()).isEmpty()
            and parents_df.where(col("choices") > 1).isEmpty()
        ):
            return edges_df.select(col("high").alias("node"), col("low").alias("root"))
        small_star_df = edges_df.drop("parent").join(_parents(edges_df), "high")
        child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
        edges_df = small_star_df.select(child.alias("high"), col("parent").alias("low"))


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair by linking the larger root to the smaller, and return the fully path-compressed forest."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _parents(edges_df: DataFrame) -> DataFrame:
    """Return the minimum and the count of each node's smaller neighbours."""
    return checkpoint(
        edges_df.groupBy("high").agg(
            F.min("low").alias("parent"), count("*").alias("choices")
        )
    )
