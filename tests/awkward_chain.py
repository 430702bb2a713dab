"""Synthetic retail chain test data that covers every edge case the table schemas allow.

Units are drawn from a few small values, so thresholds and rounding ties are hit often.
"""

import random
from decimal import Decimal

from tests.support import (
    make_correction,
    day,
    make_delivery,
    make_plan,
    record,
    make_sale,
    series,
)

# Synthetic labels that stress CSV handling and sorting. The last two sort differently in UTF-8 and UTF-16.
LABELS = [
    None,
    "",
    " Tea ",
    "TEA",
    "Tea",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
    "चाय",
    "～",
    "🍵",
]
STORES = ["S1", "S2", "s1", " S1", "Ś,3"]
PRODUCTS = [f"P{i}" for i in range(7)] + ["～", "🍵"]
FIRST_DAY, LAST_DAY = -130, 300

# Synthetic CSV records that are deliberately malformed or borderline valid.
EDGE_CASE_RECORDS = [
    "",
    " ",
    "date,store_id,store_name,region,product_id,product_name,category,units_sold,on_promotion,stockout_flag,a,b",
    record() + ",",
    record().rpartition(",")[0],
    record(product_name='"open'),
    record(product_name='11" pan'),
    record(product_name='"shut" early'),
    record(product_name='"a ""b"", c"', category='""', region='""""'),
    record(store_id="", product_id='""', sale_date=""),
    record(store_id="🍵" * 10, product_name="é" * 100, category=" " * 50),
    record(store_id="x" * 11, product_name='"' + '""' * 4000 + '"', region="é" * 51),
    record(store_name="back\\", region='"back\\"', product_name="#1", category="null"),
    *(
        record(sale_date=text)
        for text in [
            "2025-02-29",
            "2024-02-29",
            "2026-1-5",
            "05/01/2026",
            "0000-01-01",
            " 2026-01-05",
            '"2026-01-06"',
        ]
    ),
    *(
        record(units_sold=text)
        for text in [
            "1.",
            ".5",
            "1.234",
            "+1",
            "1e3",
            "१",
            " 1",
            '"1,204"',
            "-0",
            '"7"',
            "NaN",
            "0" * 50 + "1.5",
        ]
    ),
    *(
        record(unit_price_inr=text)
        for text in ["99999999.99", "100000000", "-100000000.00"]
    ),
    *(record(revenue_inr=text) for text in ["-999999999999.99", "1000000000000", ""]),
    *(record(on_promotion=text) for text in ["", "true", "01", "2", '"1"']),
]


def generate_tables():
    rng = random.Random(7)
    sales = _generate_sales(rng)
    return {
        "retail_sales": sales,
        "sales_csv_lines": _generate_deliveries(rng),
        "sales_corrections": _generate_corrections(rng, sales),
        "planner_forecasts": _generate_plans(rng),
        "store_master": [
            {"store_id": store, "store_name": "Corner", "region": region}
            for store, region in [
                ("S1", "North"),
                ("S2", ""),
                ("s1", None),
                (" S1", "north/Î"),
                ("unused", "North"),
            ]
        ],
        "product_master": [
            {
                "product_id": product,
                "product_name": "Tea",
                "category": rng.choice(["Drinks", "", None]),
                "list_price_inr": rng.choice([None, Decimal("9.99"), Decimal("10")]),
            }
            for product in [*PRODUCTS[1:], "unused"]
        ],
    }


def _inject_dirty_value(rng, row):
    """Occasionally replace the value of an unconstrained column with a null or an edge-case label."""
    dirty_values = dict.fromkeys(
        ["store_name", "region", "product_name", "category"], LABELS
    )
    dirty_values |= dict.fromkeys(
        [
            "units_sold",
            "on_promotion",
            "stockout_flag",
            "unit_price_inr",
            "revenue_inr",
        ],
        [None],
    )
    return {
        name: (
            rng.choice(dirty_values[name])
            if name in dirty_values and rng.random() < 0.015
            else value
        )
        for name, value in row.items()
    }


def _generate_sale(rng, offset, store, product):
    units = rng.choice([0, 1, 2, 2, 4, 5, 5, 5, 10, 0.25, -1])
    price = rng.choice([10, 10, 8.5, 0.1, 0])
    flags = {"on_promotion": rng.random() < 0.1, "stockout_flag": rng.random() < 0.1}
    return _inject_dirty_value(
        rng, make_sale(offset, units, store, product, price, **flags)
    )


def _generate_sales(rng):
    rows = []
    for store in STORES:
        for product in PRODUCTS if store == "S1" else rng.sample(PRODUCTS, 3):
            first_day = rng.choice([FIRST_DAY, FIRST_DAY, 100, 270])
            last_day = rng.choice([LAST_DAY, LAST_DAY, 280])
            density = rng.choice([1, 1, 0.9, 0.3])
            for offset in range(first_day, last_day + 1):
                if rng.random() < density:
                    rows += [
                        _generate_sale(rng, offset, store, product)
                        for _ in range(1 + (rng.random() < 0.05))
                    ]
    rows += series([0.1] * 90, LAST_DAY - 89, store="flat")
    rows += series([0] * 90, LAST_DAY - 89, store="zero", region=None)
    rows += series([-2, -1] * 45, LAST_DAY - 89, store="returns", product="back")
    rows += series(
        [3, 4] * 45 + [None] * 20, LAST_DAY - 109, store="fading", product="fades"
    )
    rows += series([None] * 3, LAST_DAY - 2, store="unknown", product="never")
    rows += [
        make_sale(offset, store="patchy") for offset in (3, 4, 6, 40, LAST_DAY - 1)
    ]
    rows += [make_sale(LAST_DAY, 99999999.99, "single", "dear", 9999.99)]
    rows += rng.sample(rows, 50) + [make_sale(LAST_DAY - 20, 0.5, "S1", "P0")] * 1500
    rng.shuffle(rows)
    return rows


def _generate_deliveries(rng):
    def generate_valid_records(count):
        return [
            record(
                rng.randrange(20),
                product_id=rng.choice(PRODUCTS),
                units_sold=str(rng.randrange(9)),
            )
            for _ in range(count)
        ]

    files = [
        generate_valid_records(40),
        generate_valid_records(40),
        [*generate_valid_records(5), "", record(), record()],
        [],
        [*EDGE_CASE_RECORDS, *generate_valid_records(20)],
        *([text] for text in EDGE_CASE_RECORDS),
    ]
    return [
        line
        for i, records in enumerate(files)
        for line in make_delivery(i, records, hour=rng.randrange(3))
    ]


def _generate_corrections(rng, sales):
    sale_keys = [
        ((row["sale_date"] - day(0)).days, row["store_id"], row["product_id"])
        for row in rng.sample(sales, 30)
    ]
    sale_keys += [
        (LAST_DAY, "single", "dear"),
        (LAST_DAY + 1, "S1", "P0"),
        (5, "new", "new"),
    ]
    rows = [
        make_correction(
            correction_id,
            rng.randrange(3),
            _generate_sale(rng, *rng.choice(sale_keys)),
            void=rng.random() < 0.3,
        )
        for correction_id in rng.sample(range(1000), 90)
    ]
    rows += [
        *rng.sample(rows, 10),
        make_correction(
            1000, 9, make_sale(LAST_DAY, None, "single", "dear"), void=True
        ),
    ]
    rng.shuffle(rows)
    return rows


def _generate_plans(rng):
    rows = []
    for store, product in [
        *((store, product) for store in STORES for product in PRODUCTS),
        ("zero", "P1"),
        ("returns", "back"),
    ]:
        for issue_day in range(LAST_DAY - 35, LAST_DAY + 1, 7):
            unit_choices = rng.choice(
                [[None], [2.5], [0, 0.5, 1, 2.5, 5, -1, None], [1.5, 2.5, 12.5]]
            )
            units = [
                rng.choice(unit_choices)
                for _ in range(rng.choice([1, 4, 5, 6, 14, 14]))
            ]
            date_shift = day(0) - day(rng.choice([0, 0, 0, 2]))
            rows += [
                {
                    **_inject_dirty_value(rng, row),
                    "forecast_date": row["forecast_date"] + date_shift,
                    "category": rng.choice(LABELS),
                }
                for row in make_plan(units, issue_day, store, product)
                if rng.random() < 0.95
            ]
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows
