"""Test queries on small inputs against hand-calculated results, each covering a threshold, a tie or null handling.

Day 0 is Monday, 5 January 2026.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from shelfcast.queries import by_name
from tests.support import (
    day,
    number,
    make_plan,
    make_sale,
    series,
    values,
    write_tables,
)

JANUARY = date(2026, 1, 1)


def make_case(columns, expected, sales=(), plans=(), **tables):
    return (
        columns.split(),
        expected,
        {"retail_sales": sales, "planner_forecasts": plans, **tables},
    )


def make_product_master_row(product_id, category="Drinks", price=None):
    return {
        "product_id": product_id,
        "product_name": "Tea",
        "category": category,
        "list_price_inr": number(price),
    }


CASES = {
    # The cumulative revenue share is exactly 80% before P2 and exactly 95% before P3.
    # The coefficient of variation is 0.5 for weekly totals of 6 and 2, and 1 for totals of 1.5 and 0.
    "abc_xyz_classes": make_case(
        "product_id abc weekly_cv xyz",
        [
            ("P1", "A", 0.5, "X"),
            ("P2", "B", 1, "Y"),
            ("P3", "C", 0, "X"),
            ("P4", "C", None, "Z"),
        ],
        [
            make_sale(0, 6),
            make_sale(7, 2),
            make_sale(0, 1.5, product="P2"),
            make_sale(7, 0.5, product="P3"),
            make_sale(0, None, product="P4"),
        ],
    ),
    # Exactly half of the series (three of six) spike. Sales of exactly 2x or 0.4x the mean are not anomalies.
    "anomaly_causes": make_case(
        "product_id kind cause",
        [
            ("a", "spike", "promotion"),
            *((name, "spike", "store_wide") for name in "bc"),
            ("f", "drop", "stockout"),
        ],
        series([10, 21], product="a", on_promotion=True)
        + series([10, 21], product="b", stockout_flag=True)
        + [
            row
            for name, units in {"c": 21, "d": 20, "e": 4}.items()
            for row in series([10, units], product=name)
        ]
        + series([10, 3], product="f", stockout_flag=True),
    ),
    "approx_top_sellers": make_case(
        "product_id estimated_units month_units",
        [("P1", 986, 1000), ("P2", 10, 1000)],
        [
            make_sale(0, 986),
            make_sale(1, -500),
            *2 * [make_sale(0, 5, product="P2")],
            make_sale(0, 4, product="P3"),
        ],
    ),
    # At the forecast origin (day 13), P1 has exactly the required 14 days of history and P2 is one day short.
    # P1 averages 11 units a day and sells 17 on Mondays.
    "baseline_backtest": make_case(
        "product_id method scored_days mae mae_pct",
        [("P1", "mean_14", 2, 7.5, 60), ("P1", "same_weekday", 2, 4, 32)],
        [
            *series(2 * [17, 10, 10, 10, 10, 10, 10]),
            make_sale(14, 20),
            make_sale(27, 5),
            *series([1] * 20, 1, product="P2"),
        ],
    ),
    "calendar_day_features": make_case(
        "sale_date units lag_7 roll_7_mean",
        [
            (day(0), 14, None, None),
            *((day(n), 0, None, None) for n in range(1, 7)),
            (day(7), 0, 14, 2),
        ],
        [make_sale(0, 7), make_sale(0, 7), make_sale(7, None)],
    ),
    "demand_profile": make_case(
        "sales_rows daily_rows store_count product_count series_count first_date last_date",
        [(4, 3, 2, 1, 2, day(0), day(3))],
        [
            make_sale(),
            make_sale(),
            make_sale(category=None),
            make_sale(3, None, store="s1"),
        ],
    ),
    # Three plans have errors of 1, -1 and 5. The third's deadline is the last sale date; the fourth is still open.
    "error_based_safety_stock": make_case(
        "plans rmse safety_stock fixed_rule_stock",
        [(3, 3, pytest.approx(4.935), 12)],
        [make_sale(1, 6), make_sale(15, 4), make_sale(25, 9)],
        make_plan([1] * 5)
        + make_plan([1] * 5, 10)
        + make_plan([1, None, 1, 1, 1], 20)
        + make_plan([3, None, 5, 4, 4], 21),
    ),
    # One recent day matches all training values and the other exceeds them. Neither affects a lag feature yet.
    "feature_drift": make_case(
        "feature training_rows recent_rows distance outside_rows",
        [
            (name, 60, 2, 0, 0)
            for name in (
                "lag_14",
                "lag_7",
                "on_promotion",
                "roll_14_mean",
                "roll_7_mean",
            )
        ]
        + [("units_sold", 60, 2, 0.5, 1)],
        [*series([3] * 75), make_sale(87, 4), *series([3] * 80, 1, product="P2")],
    ),
    # Day -11 is 25 December. The season ends on day -5, and its baseline period starts on day -39.
    "festive_uplift": make_case(
        "year season category series_count season_daily_units base_daily_units lift",
        [
            (2025, "year_end", None, 1, 5, 0, None),
            (2025, "year_end", "Drinks", 1, 6, 4, 1.5),
        ],
        [
            make_sale(-40, 99),
            make_sale(-39, 4),
            make_sale(-11, 5),
            make_sale(-5, 7),
            make_sale(-4, 99),
            *series([0, 5], -12, product="P2"),
        ],
        product_master=[make_product_master_row("P1")],
    ),
    "forecast_error_by_horizon": make_case(
        "category days_ahead pairs mae bias mae_pct",
        [(None, 1, 2, 3, -1, 30), (None, 3, 1, 1, 1, pytest.approx(1e8))],
        [*series([10, 10, 0], 1), make_sale(1, 10, product="P2")],
        2 * make_plan([12, None, 1, 7]) + make_plan([6], product="P2"),
    ),
    "forecast_horizon": make_case(
        "product_id forecast_date",
        [
            *(("P1", day(n)) for n in range(6, 20)),
            *(("P2", day(n)) for n in range(1, 15)),
        ],
        [make_sale(0), make_sale(5, None), make_sale(0, product="P2")],
    ),
    # Opening stock is 8. Day 14 has demand of 10.5 (2.5 lost) and triggers an order up to the target of 13.
    # The order arrives on day 19, after that day's demand is lost. The days in between close with zero stock,
    # and the open order covers their targets.
    "inventory_replay": make_case(
        "days demand_units lost_units ordered_units short_days avg_stock closing_stock open_units",
        [(6, 11.5, 3.5, 13, 2, 13 / 6, 13, 0)],
        [
            *series([1] * 14 + [10.5, -3]),
            make_sale(19),
            make_sale(25, None),
            *series([1] * 14, product="P2"),
        ],
    ),
    "line_revenue": make_case(
        "units_sold revenue_inr",
        [
            (None, None),
            (-0.5, number("-0.02")),
            (0.5, number("0.02")),
            (1.5, number("0.08")),
        ],
        [
            make_sale(units=units, price=0.05, revenue_inr=number(9))
            for units in (0.5, 1.5, -0.5, None)
        ],
    ),
    "master_mismatches": make_case(
        "id problem sales_rows first_date last_date",
        [
            ("P1", "label_differs", 2, day(1), day(2)),
            ("P2", "never_sold", 0, None, None),
            ("S1", "not_listed", 3, day(0), day(2)),
        ],
        [
            make_sale(0, category=None),
            make_sale(1, category=""),
            make_sale(2, category=None, product_name="TEA"),
        ],
        product_master=[
            make_product_master_row("P1", None),
            make_product_master_row("P2"),
        ],
    ),
    # On day 3 the spellings tie and uppercase sorts first. Rows with a null category are not counted.
    "product_label_history": make_case(
        "version product_name valid_from valid_to",
        [
            (1, "Tea", day(0), day(2)),
            (2, "TEA", day(3), day(8)),
            (3, "Tea", day(9), None),
        ],
        [
            make_sale(0),
            make_sale(3),
            make_sale(3, product_name="TEA"),
            make_sale(3, category=None),
            make_sale(9),
            make_sale(20),
        ],
    ),
    # Days 0 and 56 are exactly 28 days from the promotion. Day 63 (out of range) and day 7 (stockout) are excluded.
    "promotion_uplift": make_case(
        "promoted_days promoted_units baseline_units lift",
        [(1, 30, 12, 2.5)],
        [
            make_sale(0, 10),
            make_sale(7, 1, stockout_flag=True),
            *series([30, 50], 28, on_promotion=True),
            make_sale(56, 14),
            make_sale(63),
        ],
    ),
    # Quantity per store: 2.5 + 3 x 0.5 = 4; 1 + 3 x 0.5 = 2.5, which rounds to 2; 0.2 + 3 x 0.1 rounds to 0.
    "regional_purchase_plan": make_case(
        "region store_count total_quantity order_before value_inr",
        [(None, 2, 6, day(5), 15)],
        plans=make_plan([0.5] * 5)
        + make_plan([0.5] * 2, store="S2")
        + make_plan([0.1] * 2, store="S3")
        + make_plan([None], 7),
        store_master=[{"store_id": "S1", "region": None}],
        product_master=[make_product_master_row("P1", price=2.5)],
    ),
    "reorder_coverage": make_case(
        "issue_date quantity actual_units shortfall is_covered had_stockout",
        [(day(0), 8, 8, 0, True, False), (day(1), 8, 8.25, 0.25, False, True)],
        [
            make_sale(0, 99),
            make_sale(1, 3),
            make_sale(5, 5),
            make_sale(6, 3.25, stockout_flag=True),
        ],
        [row for issue in range(3) for row in make_plan([1] * 5, issue)],
    ),
    "reorder_policy_grid": make_case(
        "lead_days safety_days covered_plans total_quantity shortfall_units",
        [
            (3, 0, 0, 2, 2),
            (3, 1, 0, 2, 2),
            (3, 2, 0, 2, 2),
            (3, 3, 0, 3, 1),
            (3, 5, 1, 4, 0),
        ],
        [make_sale(3, 4), make_sale(4, 50)],
        make_plan([0.5] * 5),
    ),
    "reporting_gaps": make_case(
        "store_id gap_start gap_end gap_days is_open products_before",
        [("S1", day(1), day(1), 1, False, 2), ("S1", day(3), day(5), 3, True, 1)],
        [
            make_sale(0),
            make_sale(0),
            make_sale(0, product="P2"),
            make_sale(2, None),
            make_sale(5, store="S2"),
        ],
    ),
    "revenue_audit": make_case(
        "sale_date status",
        [
            (day(0), "ok"),
            (day(1), "differs"),
            (day(2), "missing"),
            (day(3), "not_computable"),
        ],
        [
            make_sale(n, 0.5, price=0.05, revenue_inr=number(reported))
            for n, reported in enumerate([0.02, 0.03, None])
        ]
        + [make_sale(3, price=None)],
    ),
    "sales_consolidate": make_case(
        "sale_date units_sold on_promotion source_rows repeats_dropped label_conflict",
        [(day(0), 3, True, 3, 1, False), (day(1), None, None, 2, 0, True)],
        [make_sale(), make_sale(), make_sale(0, 2, on_promotion=True)]
        + [
            make_sale(1, None, on_promotion=None, region=region)
            for region in (None, "")
        ],
    ),
    "sales_in_order": make_case(
        "position store_id units_sold",
        [(1, "S10", 1), (2, "S2", None), (3, "S2", 5), (4, "S2", 5), (5, "S1", 1)],
        [
            make_sale(1),
            make_sale(0, 5, "S2"),
            make_sale(0, None, "S2"),
            make_sale(0, 5, "S2"),
            make_sale(0, 1, "S10"),
        ],
    ),
    "sales_rollup": make_case(
        "level category total_units stockout_days product_count",
        sorted(
            [(level, None, 4, 1, 1) for level in ("chain", "region", "store")]
            + [
                (f"{level}category", None, None, 1, 1)
                for level in ("", "region_", "store_")
            ]
            + [
                (f"{level}category", "Drinks", 4, 0, 1)
                for level in ("", "region_", "store_")
            ],
            key=lambda row: row[0],
        ),
        [
            make_sale(0, 2),
            make_sale(0, 2),
            make_sale(1, None, category=None, stockout_flag=True),
        ],
    ),
    "stockout_episodes": make_case(
        "start_date days days_since_previous is_ongoing",
        [(day(0), 2, None, False), (day(3), 1, 2, False), (day(5), 1, 2, True)],
        [
            *(make_sale(n, None, stockout_flag=True) for n in (0, 1, 1, 3, 5)),
            make_sale(1),
            make_sale(4, stockout_flag=None),
        ],
    ),
    "stockout_lost_sales": make_case(
        "sale_date expected_units lost_units unit_price_inr lost_revenue",
        [
            (day(0), None, None, 10, None),
            (day(3), 6, 5, 20, 100),
            (day(4), 6, 0, 20, 0),
        ],
        [
            make_sale(stockout_flag=True),
            *series([4, 8], 1, price=20),
            *series([1, 9], 3, price=None, stockout_flag=True),
        ],
    ),
    "store_movers": make_case(
        "side position product_id units_last_30d last_sold",
        [
            ("fast", 1, "b", 2, day(1)),
            ("fast", 2, "c", 2, day(31)),
            ("fast", 3, "a", 0, day(0)),
        ]
        + [
            ("slow", 1, "d", -1, None),
            ("slow", 2, "a", 0, day(0)),
            ("slow", 3, "b", 2, day(1)),
        ],
        [
            make_sale(0, 50, product="a"),
            make_sale(1, 2, product="b"),
            make_sale(31, 2, product="c"),
            make_sale(9, -1, product="d"),
        ],
    ),
    # Day 4 is the first day of the window ending on Sunday (day 34) and falls outside the next window.
    "velocity_history": make_case(
        "product_id as_of demand_rank previous_rank",
        [("P1", day(6), 1, None), *(("P1", day(n), 1, 1) for n in (13, 20, 27, 34))]
        + [
            ("P2", day(34), 1, None),
            ("P2", day(41), 1, 1),
            ("P3", day(34), 3, None),
            ("P3", day(41), 2, 3),
        ],
        [
            make_sale(4, 5),
            make_sale(34, 5, product="P2"),
            make_sale(34, 4, product="P3"),
            make_sale(41, None),
        ],
    ),
    "year_over_year": make_case(
        "store_id month_start pairs units prior_units growth_ratio",
        [("S1", JANUARY, 1, 6, 4, 1.5), ("S2", JANUARY, 1, 1, 0, None)],
        [
            make_sale(-364, 4),
            make_sale(0, 3),
            make_sale(0, 3),
            make_sale(-363, None),
            make_sale(1, 9),
            make_sale(-364, 0, "S2"),
            make_sale(0, 1, "S2"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since planning dominates the runtime on inputs this small."""

    def run_query(name, data_dir):
        return (
            by_name()[name](spark, write_tables(data_dir, **CASES[name][2]))
            .toArrow()
            .to_pylist()
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_result(results, name):
    columns, expected, _ = CASES[name]
    assert values(results[name].result(), *columns) == expected
