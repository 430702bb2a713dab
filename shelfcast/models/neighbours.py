"""Find each product's nearest neighbours by weekly demand pattern, as peers for estimating seasonality.

Patterns are centred and scaled to unit length, so their dot product is the Pearson correlation.
They are clustered with k-means, and large clusters are split into blocks of bounded size. Each
product probes its nearest blocks, and each block returns only its top candidates. Clusters that
are too distant to contain a neighbour are pruned.

The number of blocks to probe is calibrated: an exact search runs on a sample of products, and all
products are then searched to the depth that the sample needed to reach the target recall.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    lit,
    map_from_entries,
    pandas_udf,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from shelfcast.functions.calendar import week_start
from shelfcast.functions.exact import coalesce_zero, ratio
from shelfcast.functions.literals import array_literal
from shelfcast.operators.balance import join_lookup, ensure_min_partitions
from shelfcast.operators.demand import last_sale_date
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.schemas import DOUBLE, INT, TEXT, schema
from shelfcast.workspace import materialize

NEIGHBOURS_SCHEMA = schema(
    product_id=TEXT, position=INT, neighbour_id=TEXT, correlation=DOUBLE
)


@dataclass(frozen=True)
class _Groups:
    """Each cluster's centroid, block count and radii.

    The outer radius covers all members. The inner radius covers enough members to satisfy a query.
    """

    centres: np.ndarray
    block_counts: np.ndarray
    outer_radii: np.ndarray
    inner_radii: np.ndarray

    def route(self, pattern: np.ndarray, product_hash: int, depth: int) -> np.ndarray:
        """Return up to ``depth`` nearest blocks, pruning clusters by the triangle inequality."""
        distances = np.linalg.norm(self.centres - pattern, axis=1)
        clusters = np.flatnonzero(
            distances - self.outer_radii <= (distances + self.inner_radii).min() + 1e-9
        )
        clusters = clusters[np.argsort(distances[clusters], kind="stable")[:depth]]
        clusters = clusters.repeat(
            np.clip(
                depth - _start_offsets(self.block_counts[clusters]),
                0,
                self.block_counts[clusters],
            )
        )
        # Offset the starting block by the product hash to balance the load across a large cluster's blocks.
        return (
            _start_offsets(self.block_counts)[clusters]
            + (product_hash + np.arange(len(clusters))) % self.block_counts[clusters]
        )


@dataclass(frozen=True)
class _Index:
    """Cluster metadata, and every pattern with its assigned ``block``."""

    groups: _Groups
    members: DataFrame
    block_size: int


def weekly_patterns(sales: DataFrame, weeks: int = 52) -> DataFrame:
    """Return each product's normalised units over the last full ``weeks``, excluding zero-variance products."""
    weeks_back = floor(
        (datediff(week_start(date_add(last_sale_date(sales), 1)), "sale_date") - 1) / 7
    )
    scaled_variance = weeks * F.sum(col("units") * col("units")) - F.sum(
        "units"
    ) * F.sum("units")

    def normalise_week(week: Column) -> Column:
        return ratio(
            weeks * coalesce_zero(col("sold")[week]) - col("total"),
            sqrt(weeks * col("spread")),
        )

    return (
        sales.withColumn("week", weeks_back.cast("int"))
        .where(col("week").between(0, weeks - 1))
        .groupBy("product_id", "week")
        .agg(F.sum("units_sold").alias("units"))
        .groupBy("product_id")
        .agg(
            map_from_entries(collect_list(struct("week", "units"))).alias("sold"),
            F.sum("units").alias("total"),
            scaled_variance.cast("double").alias("spread"),
        )
        .where(col("spread") > 0)
        .select(
            "product_id",
            transform(sequence(lit(0), lit(weeks - 1)), normalise_week).alias(
                "pattern"
            ),
        )
    )


def similar_products(
    patterns: DataFrame,
    top_k: int = 5,
    recall: float = 0.98,
    block_size: int = 2000,
    calibration_size: int = 500,
) -> DataFrame:
    """Find each product's ``top_k`` most correlated neighbours, at approximately the target ``recall``.

    Every product is indexed and searched in the same way. At most ``calibration_size`` products are sampled
    to calibrate the search depth. A ``recall`` of 1 probes every unpruned block, which gives exact results.
    """
    patterns = materialize(patterns)
    num_products = patterns.count()
    if num_products < 2:
        return patterns.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA)
    top_k = min(top_k, num_products - 1)
    index = _build_index(patterns, num_products, top_k, block_size)
    total_blocks = int(index.groups.block_counts.sum())

    sample = materialize(
        patterns.orderBy(xxhash64("product_id"), "product_id").limit(calibration_size)
    )
    true_neighbours = _search(ensure_min_partitions(sample), index, total_blocks, top_k)
    depth = (
        total_blocks
        if recall >= 1
        else 1 + true_neighbours.agg(percentile_approx("depth", recall)).first()[0]
    )

    neighbours = materialize(_search(patterns, index, depth, top_k))
    # Retry products with too few neighbours, doubling the search depth until they have enough.
    while not (
        pending := materialize(patterns.join(neighbours, "product_id", "left_anti"))
    ).isEmpty():
        depth = min(2 * depth, total_blocks)
        neighbours = materialize(
            neighbours.unionByName(_search(pending, index, depth, top_k))
        )
    return neighbours.select(*NEIGHBOURS_SCHEMA.fieldNames())


def _product_hash() -> Column:
    return F.abs(F.hash("product_id").cast("long"))


def _build_index(
    patterns: DataFrame, num_products: int, top_k: int, block_size: int
) -> _Index:
    vectors = patterns.withColumn("features", array_to_vector("pattern"))
    num_clusters = max(2, math.isqrt(num_products))
    model = KMeans(
        k=num_clusters, predictionCol="group", initMode="random", maxIter=5, seed=42
    ).fit(vectors)
    centroids = np.array(model.clusterCenters())
    block_counts = np.ceil(
        np.array(model.summary.clusterSizes[: len(centroids)]) / block_size
    ).astype(int)
    first_block, num_blocks = (
        array_literal(values.tolist(), "int")[col("group")]
        for values in (_start_offsets(block_counts), block_counts)
    )
    centroid = array_literal(centroids.tolist(), "array<double>")[col("group")]
    squared_diffs = zip_with("pattern", centroid, lambda x, y: (x - y) * (x - y))
    radius = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
        "radius"
    )
    block = (first_block + _product_hash() % num_blocks).cast("int").alias("block")
    members = materialize(
        model.transform(vectors).select("product_id", "pattern", block, "group", radius)
    )

    # Take one extra member, because the query product may be one of them.
    inner_boundary = top_n_per_group(members, ["group"], ["radius"], top_k + 1).where(
        col("position") == top_k + 1
    )
    outer_radii = np.full(len(centroids), -np.inf)
    inner_radii = np.full(len(centroids), np.inf)
    for radii, df in (outer_radii, members), (inner_radii, inner_boundary):
        for cluster, max_radius in df.groupBy("group").max("radius").collect():
            radii[cluster] = max_radius
    return _Index(
        _Groups(centroids, block_counts, outer_radii, inner_radii),
        members.drop("group", "radius"),
        block_size,
    )


def _start_offsets(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _search(queries: DataFrame, index: _Index, depth: int, top_k: int) -> DataFrame:
    """Return the ``top_k`` neighbours in each query's ``depth`` nearest blocks, omitting queries with fewer."""
    route = partial(index.groups.route, depth=depth)

    @pandas_udf("array<int>")
    def find_nearest_blocks(
        patterns: pd.Series, product_hashes: pd.Series
    ) -> pd.Series:
        return pd.Series(list(map(route, patterns, product_hashes)))

    def search_block(
        block_queries: pd.DataFrame, members: pd.DataFrame
    ) -> pd.DataFrame:
        if block_queries.empty or members.empty:
            return pd.DataFrame()
        correlations = (
            np.stack(block_queries["pattern"]) @ np.stack(members["pattern"]).T
        )
        # Take one extra candidate, because a product matches itself in its own block.
        num_candidates = min(top_k + 1, len(members))
        top_indices = np.argpartition(-correlations, num_candidates - 1, axis=1)[
            :, :num_candidates
        ]
        return block_queries.loc[
            block_queries.index.repeat(num_candidates), ["product_id", "depth"]
        ].assign(
            neighbour_id=members["product_id"].to_numpy()[top_indices.ravel()],
            correlation=np.take_along_axis(correlations, top_indices, axis=1)
            .clip(-1, 1)
            .ravel(),
        )

    routed = materialize(
        queries.withColumn("blocks", find_nearest_blocks("pattern", _product_hash()))
    )
    probes = routed.select(
        "product_id", "pattern", posexplode("blocks").alias("depth", "block")
    )
    # Salt the probes and replicate hot blocks to limit skew: each replica handles at most about block_size queries.
    replica_counts = probes.groupBy("block").agg(
        ceil(count("*") / index.block_size).alias("copies")
    )
    salted_probes = join_lookup(probes, replica_counts, "block").withColumn(
        "copy", pmod(xxhash64("product_id"), "copies")
    )
    replicated_members = index.members.join(replica_counts, "block").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    # Both sides share lineage, so re-alias their columns with toDF to avoid ambiguous references in cogroup.
    candidates = (
        salted_probes.toDF(*salted_probes.columns)
        .groupBy("block", "copy")
        .cogroup(
            replicated_members.toDF(*replicated_members.columns).groupBy(
                "block", "copy"
            )
        )
        .applyInPandas(
            search_block,
            schema(product_id=TEXT, depth=INT, neighbour_id=TEXT, correlation=DOUBLE),
        )
        .where(col("product_id") != col("neighbour_id"))
    )
    ranked = top_n_per_group(
        candidates,
        ["product_id"],
        [desc("correlation"), "depth", "neighbour_id"],
        top_k,
    )
    return ranked.withColumn(
        "found", count("*").over(Window.partitionBy("product_id"))
    ).where(col("found") == top_k)
