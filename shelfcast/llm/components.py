"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from shelfcast.operators.balance import prepare_skew_lookup
from shelfcast.workspace import scratch_folder, stash


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` with ``right`` within one task, updating ``roots`` in place to each component's smallest node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node as ``node, root``, given edges ``node, parent`` with ``parent < node``.

    Root nodes have no output row. Edges are contracted until convergence, in a number of iterations
    logarithmic in the size of the largest component (Liu and Tarjan, 2019). Each iteration is
    materialized to shared storage and never increases the edge count.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        edges = stash(
            edges.select("node", "parent", lit(True).alias("moved")).distinct(),
            scratch_dir,
        )
        while not edges.filter("moved").isEmpty():
            edges = stash(_contract_edges(edges), scratch_dir)
        return stash(edges.select("node", col("parent").alias("root")))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Shortcut each node's minimum-parent edge to its grandparent, and reattach its other edges to that minimum parent."""
    min_parents_df = prepare_skew_lookup(
        edges.groupBy("node").agg(F.min("parent").alias("lowest")), ["node"]
    )
    joined_df = edges.join(min_parents_df, "node").join(
        min_parents_df.toDF("parent", "grandparent"), "parent", "left"
    )
    is_min_parent = col("parent") == col("lowest")
    src = when(is_min_parent, col("node")).otherwise(col("lowest"))
    dst = coalesce("grandparent", "parent")
    return (
        joined_df.filter(src != dst)
        .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
        .agg(bool_or(~is_min_parent | col("grandparent").isNotNull()).alias("moved"))
    )
