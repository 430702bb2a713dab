"""Promotion planning: select the products, dates and discount depths for each store.

A promotion at discount ``d`` is expected to sell ``base x display lift x (1 - d) ^ elasticity``:
the base is the pooled model's forecast with the series' own weekday pattern, the elasticity is the
response to the price itself, and the display lift is the promotion's effect beyond the lower price.
Both are estimated per product. Where data is sparse, product estimates are shrunk toward the category
estimate, and category estimates toward the chain-wide estimate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    when,
)

from shelfcast.functions.exact import coalesce_zero, ratio
from shelfcast.models.pooled import fit_pooled
from shelfcast.operators.balance import join_lookup
from shelfcast.operators.ordering import top_n_per_group
from shelfcast.operators.pricing import price_moments
from shelfcast.schemas import LABEL_COLUMNS, SERIES_KEY
from shelfcast.settings import HORIZON_DAYS
from shelfcast.workspace import materialize, run_concurrently

# Prior weights for shrinkage toward the parent group's estimate: a sum of squared log prices
# for the elasticity, and a number of promoted days for the display lift.
PRIOR_PRICE_SPREAD = 0.5
PRIOR_PROMOTED_DAYS = 10.0


def fit_price_response(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the labels, ``regular_price_inr``, ``elasticity`` and ``display_lift`` of each product with sales.

    The regular price is the list price, falling back to the typical non-promotional price.
    """
    is_promoted = col("on_promotion")

    def promotion_diff(col_name: str) -> Column:
        return F.max(when(is_promoted, col(col_name))) - F.max(
            when(~is_promoted, col(col_name))
        )

    # Effective sample size for the promotion effect; null unless the series has both promoted and regular days.
    contrast_days = when(count("*") == 2, 1 / F.sum(1 / col("observations")))
    stats_df = materialize(
        price_moments(sales_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("price_spread").alias("price_spread"),
            F.sum("co_spread").alias("co_spread"),
            contrast_days.alias("contrast_days"),
            (contrast_days * promotion_diff("log_units")).alias("units_gap"),
            (contrast_days * promotion_diff("log_price")).alias("price_gap"),
            F.max(when(~is_promoted, col("log_price"))).alias("log_price"),
        )
        .groupBy("product_id")
        .agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in (
                    "price_spread",
                    "co_spread",
                    "contrast_days",
                    "units_gap",
                    "price_gap",
                )
            ),
            exp(avg("log_price")).alias("typical_price"),
        )
        .join(products_df, "product_id", "left")
        .withColumn("peer_group", coalesce("category", lit("")))
    )
    elasticity_df = materialize(
        _with_pooled_ratio(
            stats_df,
            "elasticity",
            col("co_spread"),
            col("price_spread"),
            PRIOR_PRICE_SPREAD,
        )
    )
    residual = col("units_gap") - col("elasticity") * col("price_gap")
    list_price = when(col("list_price_inr") > 0, col("list_price_inr"))
    return _with_pooled_ratio(
        elasticity_df, "log_lift", residual, col("contrast_days"), PRIOR_PROMOTED_DAYS
    ).select(
        "product_id",
        *LABEL_COLUMNS,
        coalesce(list_price, col("typical_price").try_cast("decimal(10,2)")).alias(
            "regular_price_inr"
        ),
        "elasticity",
        exp("log_lift").alias("display_lift"),
    )


def _with_pooled_ratio(
    products_df: DataFrame,
    col_name: str,
    total: Column,
    weight: Column,
    prior_weight: float,
) -> DataFrame:
    """Add ``total / weight``, shrunk toward the peer group ratio, which is itself shrunk toward the chain ratio."""

    def shrink(group_total: Column, group_weight: Column, prior_mean: Column) -> Column:
        return (coalesce_zero(group_total) + prior_weight * prior_mean) / (
            coalesce_zero(group_weight) + prior_weight
        )

    chain_ratio = coalesce_zero(
        products_df.agg(ratio(F.sum(total), F.sum(weight))).scalar()
    )
    peers_df = (
        products_df.groupBy("peer_group")
        .agg(F.sum(total).alias("total"), F.sum(weight).alias("evidence"))
        .select(
            "peer_group",
            shrink(col("total"), col("evidence"), chain_ratio).alias(col_name),
        )
    )
    return join_lookup(products_df, peers_df, "peer_group").withColumn(
        col_name, shrink(total, weight, col(col_name))
    )


def promotion_plan(
    sales_df: DataFrame,
    products_df: DataFrame,
    slots_per_store: int = 3,
    discounts_pct: Sequence[int] = (5, 10, 15, 20, 25, 30),
    gross_margin: float = 0.4,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fill each store's promotion slots with the products, dates and discounts that maximize incremental revenue.

    A promotion must not reduce total margin. The sales data has no costs, so unit margin is assumed to be
    ``gross_margin`` times the regular price. ``priority`` ranks a store's promotions, best first.
    """
    model, response_df = run_concurrently(
        sales_df.sparkSession,
        lambda: fit_pooled(sales_df, 1, horizon_days),
        lambda: fit_price_response(sales_df, products_df),
    )
    baseline_df = model.with_own_weekdays(model.over_horizon(model.levels)).select(
        *SERIES_KEY,
        col("forecast_date").alias("promotion_date"),
        (col("level_middle") * col("pattern")).alias("base_units"),
    )
    # Promotion lift is multiplicative, so the highest-demand date is the best at any discount, and the best
    # discount is the same in every store.
    best_dates_df = top_n_per_group(
        baseline_df, SERIES_KEY, [desc("base_units"), "promotion_date"], 1
    ).drop("position")
    price_ratio = 1 - col("discount_pct") / 100
    lift = col("lift")
    offers_df = (
        response_df.withColumn("discount_pct", explode(lit(list(discounts_pct))))
        .withColumn("lift", col("display_lift") * F.pow(price_ratio, "elasticity"))
        .withColumn("revenue_gain", lift * price_ratio - 1)
        .withColumn(
            "margin_gain", lift * (price_ratio - (1 - gross_margin)) - gross_margin
        )
        .filter(col("margin_gain") >= 0)
    )
    best_offers_df = top_n_per_group(
        offers_df, ["product_id"], [desc("revenue_gain"), "discount_pct"], 1
    )
    base_revenue = col("base_units") * col("regular_price_inr")
    promotions_df = join_lookup(best_dates_df, best_offers_df, "product_id").select(
        *SERIES_KEY,
        *LABEL_COLUMNS,
        "promotion_date",
        "discount_pct",
        "regular_price_inr",
        (col("regular_price_inr") * price_ratio)
        .cast("decimal(10,2)")
        .alias("promotion_price_inr"),
        "elasticity",
        "base_units",
        (col("base_units") * lift).alias("promoted_units"),
        (base_revenue * col("revenue_gain")).alias("extra_revenue_inr"),
        (base_revenue * col("margin_gain")).alias("extra_margin_inr"),
    )
    eligible_df = promotions_df.filter(col("extra_revenue_inr") > 0)
    return top_n_per_group(
        eligible_df,
        ["store_id"],
        [desc("extra_revenue_inr"), "product_id"],
        slots_per_store,
        "priority",
    )
