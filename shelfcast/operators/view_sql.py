"""Spark SQL definitions of the four demand views.

A catalog can only store a view as SQL text, so each view is defined once here, and the DataFrame
operators run the same statements. Each function takes the name of its source table or view.
"""

from shelfcast.settings import VELOCITY_DAYS, AnomalyRule

DAILY_VIEW = "vw_daily_demand"
WEEKLY_VIEW = "vw_weekly_demand"
VELOCITY_VIEW = "vw_product_velocity_30d"
ANOMALY_VIEW = "vw_demand_anomalies"


def daily_demand(sales_table: str) -> str:
    return f"""
        SELECT sale_date, store_id, product_id, product_name, category,
               sum(units_sold) AS total_units,
               sum(revenue_inr) AS total_revenue,
               int(bool_or(on_promotion)) AS had_promotion,
               int(bool_or(stockout_flag)) AS had_stockout
        FROM {sales_table}
        GROUP BY ALL"""


def weekly_demand(sales_table: str) -> str:
    return f"""
        SELECT store_id, product_id, product_name, category, trunc(sale_date, 'week') AS week_start,
               sum(units_sold) AS weekly_units,
               sum(revenue_inr) AS weekly_revenue
        FROM {sales_table}
        GROUP BY ALL"""


def build_demand_rank_sql(totals_table: str) -> str:
    """Build SQL that adds ``demand_rank`` to rows with ``as_of`` and ``units_last_30d``; nulls rank last.

    ``rank()`` would sort all products for a date in a single task. Instead, tied totals are grouped
    and the distinct totals are bucketed into bands 0.4% wide. The rank is derived from the row count
    in higher bands plus the preceding rows in the same band. The column's full range spans fewer
    than 22,000 bands.
    """
    return f"""
        WITH levels AS (
            SELECT as_of, units_last_30d, count(*) AS tied,
                   int(signum(units_last_30d) * floor(256 * log1p(abs(units_last_30d)))) AS band
            FROM {totals_table}
            GROUP BY as_of, units_last_30d
        ), bands AS (
            SELECT as_of, band,
                   sum(sum(tied)) OVER (PARTITION BY as_of ORDER BY band DESC) - sum(tied) AS in_higher_bands
            FROM levels
            GROUP BY as_of, band
        ), ranks AS (
            SELECT l.as_of, l.units_last_30d,
                   1 + b.in_higher_bands - l.tied
                     + sum(l.tied) OVER (PARTITION BY l.as_of, l.band ORDER BY l.units_last_30d DESC) AS place
            FROM levels l JOIN bands b ON l.as_of <=> b.as_of AND l.band <=> b.band
        )
        SELECT t.*, int(r.place) AS demand_rank
        FROM {totals_table} t JOIN ranks r ON t.as_of <=> r.as_of AND t.units_last_30d <=> r.units_last_30d"""


def product_velocity(sales_table: str, lookback_days: int = VELOCITY_DAYS) -> str:
    """Build SQL that ranks products by units sold in the lookback window.

    ``as_of`` is null because a single ranking does not need it. Spark would merge a subquery for it
    with the filter's subquery, which would prevent predicate pushdown.
    """
    return f"""
        WITH totals AS (
            SELECT date(NULL) AS as_of, product_id, product_name, category, sum(units_sold) AS units_last_30d
            FROM {sales_table}
            WHERE sale_date >= (SELECT date_sub(max(sale_date), {lookback_days:d}) FROM {sales_table})
            GROUP BY ALL
        )
        SELECT * EXCEPT (as_of) FROM ({build_demand_rank_sql("totals")})"""


def trailing_average(daily_table: str, rule: AnomalyRule = AnomalyRule()) -> str:
    """Build SQL that adds the trailing mean and anomaly ``kind`` (spike, drop or null) to each daily row.

    The comparison multiplies instead of dividing, so it is exact at the thresholds. The window sum is
    the difference of two running totals, which avoids re-aggregating a sliding frame for every row.
    """
    window_spec = (
        "PARTITION BY store_id, product_id ORDER BY sale_date, product_name, category"
    )
    return f"""
        SELECT * EXCEPT (earlier_units, earlier_rows),
               try_divide(double(earlier_units), earlier_rows) AS trailing_14d_avg,
               CASE WHEN total_units * earlier_rows > {rule.high} * earlier_units THEN 'spike'
                    WHEN total_units * earlier_rows < {rule.low} * earlier_units THEN 'drop'
               END AS kind
        FROM (
            SELECT *, sum(total_units) OVER past - coalesce(sum(total_units) OVER distant, 0) AS earlier_units,
                   count(total_units) OVER past - count(total_units) OVER distant AS earlier_rows
            FROM {daily_table}
            WINDOW past AS ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                   distant AS ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {rule.rows + 1:d} PRECEDING)
        )"""


def demand_anomalies(daily_table: str, rule: AnomalyRule = AnomalyRule()) -> str:
    return f"""
        SELECT sale_date, store_id, product_id, product_name, category, total_units, trailing_14d_avg
        FROM ({trailing_average(daily_table, rule)})
        WHERE kind IS NOT NULL"""
