"""One small ridge regression per group, for any number of groups of any size."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, pandas_udf


def fit_grouped_ridge(
    df: DataFrame,
    group_col: str,
    features: Sequence[Column],
    label: Column,
    penalties: Sequence[float],
) -> DataFrame:
    """Return each group's ``coefficients``, minimising squared error plus a per-coefficient L2 penalty.

    Spark builds the normal equations with map-side partial aggregation, so even a skewed group
    shuffles only a few values. Only the small linear systems are solved in Python.
    """
    num_features = len(features)
    upper = np.triu_indices(num_features)

    @pandas_udf("array<double>")
    def solve(cross_products: pd.Series, moments: pd.Series) -> pd.Series:
        gram = np.zeros((len(cross_products), num_features, num_features))
        gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = np.stack(
            cross_products
        )
        return pd.Series(
            list(
                np.linalg.solve(
                    gram + np.diag(penalties), np.stack(moments)[..., None]
                )[..., 0]
            )
        )

    x = [col(f"x{index}") for index in range(num_features)]
    return (
        df.select(
            group_col,
            label.alias("y"),
            *(feature.alias(f"x{index}") for index, feature in enumerate(features)),
        )
        .groupBy(group_col)
        .agg(
            array(*(F.sum(x[i] * x[j]) for i, j in zip(*upper))).alias("products"),
            array(*(F.sum(feature * col("y")) for feature in x)).alias("moments"),
        )
        .select(group_col, solve("products", "moments").alias("coefficients"))
    )
