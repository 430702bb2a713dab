"""Store and product embeddings, used to estimate demand for pairs with no sales history.

A series' level, ``ln(1 + mean units)``, is modelled as the store's offset (bias) plus the product's offset
plus the dot product of their vectors, fitted by alternating least squares (ALS). MLlib's ALS has no bias terms
and collects all of a store's products in one task, so each half step is a grouped ridge regression instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    zip_with,
)

from shelfcast.functions.exact import coalesce_zero, ratio
from shelfcast.models.ridge import fit_grouped_ridge
from shelfcast.operators.balance import join_lookup
from shelfcast.operators.ordering import with_group_row_number
from shelfcast.schemas import SERIES_KEY
from shelfcast.workspace import stash


@dataclass(frozen=True)
class Embeddings:
    """An ``offset`` from ``mean_level`` and a ``vector`` per ``store_id`` and per ``product_id``."""

    mean_level: float
    stores: DataFrame
    products: DataFrame

    def estimate(self, pairs_df: DataFrame) -> DataFrame:
        """Add ``predicted_level`` to store-product pairs. Unknown ids are treated as an average store or product."""
        joined_df = pairs_df.join(
            self.stores.toDF("store_id", "store_offset", "store_vector"),
            "store_id",
            "left",
        )
        joined_df = joined_df.join(self.products, "product_id", "left")
        dot_product = aggregate(
            zip_with("store_vector", "vector", lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        level = (
            self.mean_level
            + coalesce_zero("store_offset")
            + coalesce_zero("offset")
            + coalesce_zero(dot_product)
        )
        return joined_df.select(*pairs_df.columns, level.alias("predicted_level"))


def series_levels(daily_df: DataFrame) -> DataFrame:
    """Compute each series' ``level`` as ``ln(1 + mean daily units)``, clipping negative means to 0."""
    mean = ratio(F.sum("units"), count("*"))
    return daily_df.groupBy(*SERIES_KEY).agg(
        log1p(greatest(mean, lit(0.0))).alias("level")
    )


def with_test_flag(levels_df: DataFrame, every_nth: int = 5) -> DataFrame:
    """Set ``is_test`` on every nth product of each store, ordered by id, to evaluate estimates on unseen pairs."""
    numbered_df = with_group_row_number(levels_df, "store_id", ["product_id"], "number")
    return numbered_df.select(
        *levels_df.columns, (col("number") % every_nth == 0).alias("is_test")
    )


def learn_embeddings(
    levels_df: DataFrame,
    rank: int = 2,
    n_iter: int = 5,
    offset_penalty: float = 1.0,
    vector_penalty: float = 3.0,
) -> Embeddings:
    """Fit ``rank``-dimensional embeddings. The L2 penalties shrink stores and products with little data to the mean."""
    levels_df = stash(levels_df.select(*SERIES_KEY, "level"))
    mean_level = levels_df.agg(coalesce_zero(avg("level"))).first()[0]

    def fit_factors(
        group_key: str, join_key: str, fixed_factors_df: DataFrame
    ) -> DataFrame:
        fitted_df = fit_grouped_ridge(
            join_lookup(levels_df, fixed_factors_df, join_key),
            group_key,
            [lit(1.0), *(col("vector")[index] for index in range(rank))],
            col("level") - mean_level - col("offset"),
            [offset_penalty] + [vector_penalty] * rank,
        )
        return fitted_df.select(
            group_key,
            col("coefficients")[0].alias("offset"),
            F.slice("coefficients", 2, rank).alias("vector"),
        )

    def init_factor(index: int) -> Column:
        return F.hash("product_id", lit(index)) / 2.0**31

    products_df = (
        levels_df.select("product_id")
        .distinct()
        .withColumns(
            {"offset": lit(0.0), "vector": array(*map(init_factor, range(rank)))}
        )
    )
    for _ in range(n_iter):
        stores_df = stash(fit_factors("store_id", "product_id", products_df))
        products_df = fit_factors("product_id", "store_id", stores_df)
    return Embeddings(mean_level, stores_df, stash(products_df))
