"""Small test tables with a high proportion of edge cases.

All names and malformed text are synthetic. The tables contain nulls in every nullable column,
duplicate rows, negative and very large ids, dates with two ids, ties of all kinds, and timestamps
in the North American daylight saving time gap.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

PRODUCT_IDS = [101] * 8 + [-7, 0, 9, 10, 102, 103, 104, 105, 106, 2**62]
CUSTOMER_IDS = [1] * 6 + list(range(-2, 14))
ORDER_IDS = [5] * 15 + list(range(-3, 60)) + [2**63 - 1]
STORE_SUPPLIER_IDS = [1, 1, 2, 3, 4, 5, -1]
NAMES = [
    "Ann",
    "ann",
    " Ann",
    "",
    "  ",
    "Zoë",
    "Zoë",
    "～",
    "\U0001f600" * 300,
    'A "B", C',
]
GENDERS = ["F", "female", "", "prefers not to say"]
STORES = ["Tech Haven", "Tech Haven", "TECH HAVEN", "Tech Haven ", "Téch Haven"]
SUPPLIERS = ["DJI", "DJI", "dji", " DJI", "DJİ"]
PRICES = [
    "$10",
    "10.00$",
    " $ 2.505\t",
    "-$3",
    "1e1",
    "$1,299.00",
    "NaN",
    "",
    "99999999.99",
    ".5",
]
QUANTITIES = [1, 1, 2, 3, 0, -1, 2**31 - 1, -(2**31)]
SALES = [
    Decimal(text) for text in ("0", "-5", "0.01", "10", "10", "15", "20", "99999999.99")
]
DATE_STRINGS = [
    *(
        "2019-01-05",
        "2019-01-05",
        " 2019-02-28 ",
        "12/31/2019",
        "2020-02-29",
        "1582-10-10",
    ),
    *("2019-02-29", "31/12/2019", "2019-4-7", ""),
]
DATES = [
    dt.date.fromisoformat(text)
    for text in (
        *(
            "2018-01-06",
            "2018-12-28",
            "2018-12-31",
            "2019-01-01",
            "2019-01-05",
            "2019-01-05",
        ),
        *("2019-02-03", "2019-04-01", "2019-09-30", "2019-10-02", "2019-12-31"),
    )
]
EVENT_GAPS_MICROS = [
    0,
    0,
    1,
    1_800_000_000,
    1_800_000_001,
    3_600_000_000,
    3_600_000_001,
    -5,
    90_000_000_000,
]
NUMBER_FIELDS = ["1", "7", "+3", "-0", '"42"', "", '""', "007"] * 4
NUMBER_FIELDS += [" 1", "1.0", "2147483648", "9" * 19]
TEXT_FIELDS = ["plain", " padded ", '"a,b"', '"say ""hi"""', '""""', "", "ü"] * 4
TEXT_FIELDS += ['a"b', '"open', '"x"y']


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the generated rows for each table, keyed by table name."""
    rng = random.Random(seed)

    def make_row(*pools: list) -> tuple:
        return tuple(
            None if rng.random() < 0.08 else rng.choice(pool) for pool in pools
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(all_rows, len(all_rows))

    def make_timestamp() -> dt.datetime:
        return dt.datetime(2020, 3, 7, 22) + dt.timedelta(
            minutes=30 * rng.randrange(14)
        )

    def make_master_row(product_ids: list[int]) -> tuple:
        return make_row(
            product_ids,
            NAMES,
            PRICES,
            STORE_SUPPLIER_IDS,
            SUPPLIERS,
            STORE_SUPPLIER_IDS,
            STORES,
        )

    def make_feed_message(index: int) -> tuple:
        received_at = make_timestamp()
        order_times = [
            received_at - dt.timedelta(microseconds=gap) for gap in EVENT_GAPS_MICROS
        ]
        order_line = make_row(
            order_times,
            ORDER_IDS,
            PRODUCT_IDS,
            CUSTOMER_IDS,
            NAMES,
            GENDERS,
            QUANTITIES,
        )
        return index, received_at, *order_line

    def make_export_line(index: int) -> tuple:
        source, field_types = rng.choice(
            [("transactions", "ntnnttn"), ("master", "nttntnt")]
        )
        text = ",".join(
            rng.choice(NUMBER_FIELDS if t == "n" else TEXT_FIELDS) for t in field_types
        )
        variants = [text] * 12 + [
            text + ",",
            text[:5],
            "",
            " ",
            "Order ID,x",
            "productID,x",
        ]
        return index, source, f"{source}_{index % 3}.csv", *make_row(variants)

    def make_dimension(ids: list[int], *pools: list) -> list[tuple]:
        return [(key, *make_row(*pools)) for key in sorted(set(ids)) if key % 5 != 4]

    date_ids = list(range(len(DATES) + 2)) + [20190228]
    sale_pools = (
        date_ids,
        ORDER_IDS,
        CUSTOMER_IDS,
        PRODUCT_IDS,
        STORE_SUPPLIER_IDS,
        STORE_SUPPLIER_IDS,
        SALES,
    )
    line_pools = (
        ORDER_IDS,
        DATE_STRINGS,
        PRODUCT_IDS,
        CUSTOMER_IDS,
        NAMES,
        GENDERS,
        QUANTITIES,
    )
    tables = {
        "sales_transactions": add_duplicates(
            [make_row(*line_pools) for _ in range(300)]
        ),
        "master_data": add_duplicates(
            [make_master_row(PRODUCT_IDS[5:-4] + [2**62]) for _ in range(50)]
        ),
        "master_updates": add_duplicates(
            [
                (
                    index,
                    make_timestamp(),
                    *make_master_row(PRODUCT_IDS[:10] + [104, 105]),
                )
                for index in range(60)
            ]
        ),
        "transaction_feed": add_duplicates(
            [make_feed_message(index) for index in range(200)]
        ),
        "export_lines": [make_export_line(index) for index in range(300)],
        "sales_fact": [(3 * index - 20, *make_row(*sale_pools)) for index in range(700)]
        + [(5000, 4, 70, 20, 200, 1, 1, None)],
        "date_dimension": [
            *enumerate([None, *DATES]),
            (120191231, dt.date(2019, 6, 1)),
        ],
        "order_dimension": make_dimension(ORDER_IDS + [70, 71]),
        "customer_dimension": make_dimension(CUSTOMER_IDS + [20, 21], NAMES, GENDERS),
        "product_dimension": make_dimension(PRODUCT_IDS + [200, 201], NAMES, SALES),
        "store_dimension": [*zip((1, 2, 3, 5, 6), STORES), (7, None)],
        "supplier_dimension": [*zip((1, 2, 3, 6, 5), SUPPLIERS), (-1, None)],
    }
    corrected_rows = tables["sales_transactions"][80:] + [
        make_row(*line_pools) for _ in range(60)
    ]
    return {
        **tables,
        "sales_transactions_later": add_duplicates(corrected_rows),
        "transaction_deliveries": add_duplicates(
            [
                (*make_row(*line_pools), index % 2 * 7, make_timestamp())
                for index in range(40)
            ]
        ),
        "recent_sales": add_duplicates(
            [
                make_row(PRODUCT_IDS, STORE_SUPPLIER_IDS, DATES[-3:], SALES)
                for _ in range(80)
            ]
        ),
    }
