"""Daily stockout probability per store and product, used to prioritise reorders.

Stockouts are autocorrelated, more frequent in some series, and more likely during promotions. One logistic
regression across all series models these effects. Same-day stockout flags and sales are never used as features.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    lag,
    lit,
    log,
    row_number,
    when,
)

from shelfcast.functions.windows import preceding_rows, series_window, trailing_sum
from shelfcast.operators.demand import last_sale_date, series_dates
from shelfcast.schemas import SERIES_DAY_KEY
from shelfcast.workspace import materialize

# Each series' stockout rate is smoothed with a prior of one stockout in this many days.
PRIOR_DAYS = 50


def stockout_cases(sales: DataFrame) -> DataFrame:
    """Build the ``had_stockout`` label and start-of-day features (``signals``) for all but each series' first date."""
    window = series_window()
    stockout = col("stockout").cast("int")
    prev_stockout = lag(stockout).over(window)
    promoted = col("promoted").cast("int")
    history_days = row_number().over(window) - 1
    log_rate_ratio = F.round(
        log(
            (F.sum(stockout).over(preceding_rows(window)) + 1)
            / (history_days / PRIOR_DAYS + 1)
        ),
        1,
    )
    features = [
        prev_stockout,
        prev_stockout
        * (datediff("sale_date", lag("sale_date").over(window)) > 1).cast("int"),
        prev_stockout * promoted,
        prev_stockout * log_rate_ratio,
        promoted,
        log_rate_ratio,
        (trailing_sum(stockout, window, 7) > prev_stockout).cast("int"),
    ]
    return (
        series_dates(sales)
        .select(
            *SERIES_DAY_KEY,
            col("stockout").alias("had_stockout"),
            array(*features).alias("signals"),
            history_days.alias("past"),
        )
        .filter(col("past") > 0)
        .drop("past")
    )


def stockout_risk(sales: DataFrame, scoring_days: int = 28) -> DataFrame:
    """Predict stockout ``risk`` for the last ``scoring_days`` days, using a model trained on earlier dates."""
    examples_df = stockout_cases(sales).withColumn(
        "is_scored", col("sale_date") > date_sub(last_sale_date(sales), scoring_days)
    )
    # The features have low cardinality, so the training examples aggregate to a few thousand weighted rows.
    examples_df = materialize(
        examples_df.groupBy(
            *(when(col("is_scored"), col(name)).alias(name) for name in SERIES_DAY_KEY),
            "had_stockout",
            "signals",
        ).count()
    ).withColumns(
        {
            "features": array_to_vector("signals"),
            "label": col("had_stockout").cast("double"),
        }
    )
    training_df = examples_df.filter(col("sale_date").isNull())
    scoring_df = examples_df.filter(col("sale_date").isNotNull())

    class_counts = dict(
        training_df.groupBy("had_stockout").agg(F.sum("count")).collect()
    )
    if len(class_counts) < 2:
        # The classifier needs both classes, so fall back to Laplace's rule of succession.
        risk = lit((class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2))
    else:
        model = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-5).fit(
            training_df.hint("rebalance", "signals")
        )
        scoring_df = model.transform(scoring_df)
        risk = vector_to_array("probability")[1]
    return scoring_df.select(*SERIES_DAY_KEY, "had_stockout", risk.alias("risk"))
