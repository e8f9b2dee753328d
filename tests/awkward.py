"""Small source tables in which nearly every value is an edge case and nearly every key collides.

All data, including the deliberately corrupted CSV text, is synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from orderflow.sources.schemas import FEEDS, SOURCES

ORDER_IDS = [f"O{i}" for i in range(150)] + [
    "",
    " O1",
    "o1",
    "Ö1",
    "\uff5e",
    "\U0001f600",
    'O,"2"',
    "#3",
]
STORE_IDS = ["S1", "S1", "S1", "S2", "S2", "S3", "s1", "S9", "", None]
PRODUCT_IDS = [
    "P1",
    "P1",
    "P2",
    "P2",
    "P3",
    "P4",
    "P5",
    "P6",
    "P7",
    "P8",
    "p1",
    "P1 ",
    "P404",
    "",
    None,
]
SEQUENCES = [
    1,
    2,
    2,
    2,
    2,
    2,
    3,
    3,
    3,
    5,
    0,
    -1,
    65_535,
    65_536,
    200_000,
    2**40,
    2**63 - 1,
    -(2**63),
]
STATUSES = [
    *["completed"] * 14,
    *[
        "COMPLETED",
        " Completed\u00a0",
        "\u3000completed",
        "completed\t",
        "pending",
        "refunded",
        "Voided ",
        "deleted",
    ],
    *["ÉCHEC", "", "  ", None, 'a "note",\nwith\r\nbreaks\\'],
]
PARSEABLE_TIMES = [
    *[f"2024-05-{day:02} 10:00:00" for day in range(1, 32, 3)],
    *[
        "2024-5-9 7:3:1",
        "05/09/2024 17:03",
        "5/9/2024 7:3",
        " 2024-05-31 23:59:59\t",
        "2024-05-01 00:00:00",
    ],
    *[
        "2024-04-30 23:59:59",
        "06/01/2024 00:00",
        "2024-03-10 02:30:00",
        "2024-02-29 12:00:00",
    ],
]
TIMES = [
    *PARSEABLE_TIMES,
    *[
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
        "0000-01-01 00:00:00",
    ],
    *[
        "2023-02-29 12:00:00",
        "2024-05-09 24:00:00",
        "2024-05-09 17:03:60",
        "13/01/2024 10:00",
        "05/09/24 17:03",
    ],
    *[
        "2024-05-09T17:03:41",
        "2024-05-09 17:03:41.5",
        "2024-05-09 17:03:4Z",
        "2024-05-09  17:03:41",
        "2024-05-09",
    ],
    *[
        "\u00a02024-05-09 17:03:41",
        "\uff12\uff10\uff12\uff14-05-09 17:03:41",
        "05/09/2024 17:03:41",
        "",
        None,
    ],
]
INGEST_TIMES = [
    *(
        datetime(2024, 5, 9, 10) + timedelta(hours=hours)
        for hours in (0, 1, 24, 25, 48, 300)
    ),
    *(datetime(2024, 6, 1) + timedelta(microseconds=offset) for offset in (-1, 0, 1)),
    *[
        datetime(2024, 5, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 6, 29, 8),
        datetime(2024, 6, 30, 8),
    ],
]
PRICES = [
    *[
        "5",
        "5.0",
        "$5.00",
        " 5.00 ",
        "$ 5",
        "5$",
        "+5",
        "0.5e1",
        "5.",
        "4.995",
        "5.004",
    ],
    *["7.25", "15.00", "15.01", "1.66"],
    *[
        "0",
        "-0.004",
        ".005",
        "-0.005",
        "-4",
        "1e-30",
        "9999999999.99",
        "9999999999.995",
        "1e10",
        "1e400",
    ],
    *[
        "1,200.50",
        "n/a",
        "NaN",
        "Infinity",
        "5d",
        "0x10",
        "1_0",
        "5\u00a0",
        "\u0665",
        "$",
        "",
        None,
    ],
]
QUANTITIES = [1, 1, 1, 1, 2, 2, 0, -3, 2**52, None]
DISCOUNTS = [
    None,
    None,
    None,
    Decimal(0),
    Decimal("1.50"),
    Decimal("-2.00"),
    Decimal("9999999999.99"),
]
CATEGORIES = ["Teas", "Teas", "teas", "Teas ", "Café", "Uncategorized", "", None]
NAMES = [
    *["Chai", 'Rub 8", boxed', '"', " padded ", "柚子", "", None],
    *["Two\nlines", "Three\r\nlines\rlong", "back\\slash\\"],
]
MALFORMED_FIELDS = [
    *["two", " 1", "1.5", "1.234", "1e3", "-0", "99999999999", "9" * 20, "TRUE"],
    *["", '""', 'a"b', '"a', '"a"b'],
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for the four source tables and the landing files."""
    rng = random.Random(seed)
    events = [
        event
        for order_id in ORDER_IDS[5:]
        for event in _random_order_events(rng, order_id)
    ]
    events += [
        (*event[:-1], rng.choice(INGEST_TIMES)) for event in rng.sample(events, 30)
    ] + rng.sample(events, 10)
    items = [_random_item(rng, f"L{i}") for i in range(900)]
    items += [
        (f"L{1000 + i}", *item[1:5], item[5] or Decimal(0))
        for i, item in enumerate(items[:40])
    ]
    items += rng.choices(items, k=30)
    products = [
        _random_product(rng, product_id)
        for product_id in rng.choices([*PRODUCT_IDS[:10], "", "P99"], k=24)
    ]
    stores = [
        ("S1", 'One, "the first"', "XA", "T1"),
        ("S2", None, None, "T1"),
        ("S3", "Trois", "XA", None),
    ]
    stores.append(("S4", "Without orders", "XB", "T2"))
    files = [_random_landing_file(rng, i, items) for i in range(60)]
    return dict(zip(SOURCES, (events, items, products, stores)), landing_files=files)


def _random_order_events(rng: random.Random, order_id: str) -> list[tuple]:
    def make_event(sequences: list[int], times: list[str | None], ops: str) -> tuple:
        column_values = (
            STORE_IDS,
            ["C1", "C2", "", None],
            sequences,
            times,
            ops,
            STATUSES,
            INGEST_TIMES,
        )
        return order_id, *(rng.choice(values) for values in column_values)

    create_events = (
        [make_event([1, 1, 1, 2], PARSEABLE_TIMES, "c")] if rng.random() < 0.9 else []
    )
    return create_events + [
        make_event(SEQUENCES, TIMES, "uuuuuuuddcDr") for _ in range(rng.randrange(6))
    ]


def _random_item(rng: random.Random, item_id: str) -> tuple:
    return item_id, *(
        rng.choice(values)
        for values in (ORDER_IDS, PRODUCT_IDS, QUANTITIES, PRICES, DISCOUNTS)
    )


def _random_product(rng: random.Random, product_id: str) -> tuple:
    column_values = (
        NAMES,
        CATEGORIES,
        [Decimal("1.00"), Decimal("7.25"), None],
        [True, False, None],
    )
    return product_id, *(rng.choice(values) for values in column_values)


def _random_landing_file(
    rng: random.Random, file_index: int, existing_items: list[tuple]
) -> tuple:
    feed = rng.choice([*FEEDS, *FEEDS, "stores"])
    if feed == "order_events":
        rows = [
            event[:-1]
            for order_id in rng.sample(ORDER_IDS, 4)
            for event in _random_order_events(rng, order_id)
        ]
    elif feed == "order_items":
        rows = [_random_item(rng, f"L{rng.randrange(2000)}") for _ in range(8)]
        rows += [
            (rng.choice("AZ") + item[0], *item[1:])
            for item in rng.sample(existing_items, 3)
        ]
    else:
        rows = [
            _random_product(rng, rng.choice(["P1", "P2", "P404", "P500"]))
            for _ in range(4)
        ]
    header = FEEDS.get(feed, FEEDS["products"]).names
    header_line = rng.choice(
        [
            *[_csv_line(rng, header)] * 12,
            ",".join(reversed(header)),
            'a,"b',
            "a,,a,b,c",
            "",
        ]
    )
    lines = [
        header_line,
        *(_maybe_corrupt_line(rng, _csv_line(rng, row), header_line) for row in rows),
    ]
    newline = rng.choice(["\n", "\r\n"])
    body = rng.choice(["", "", "\ufeff"]) + newline.join(
        lines[: rng.choice([0, 1, *[None] * 12])]
    )
    file_name = rng.choice(["{}.csv", "_{} a+b%20c.csv", ".{}/ü:[*].gz", "{}~"]).format(
        file_index
    )
    arrival_time = datetime(
        2024, 7, rng.randint(1, 3), microsecond=rng.choice([0, 0, 120])
    )
    return (
        file_name,
        feed,
        arrival_time,
        body + rng.choice([newline, newline, "", "\r"]) if body else body,
    )


def _csv_line(rng: random.Random, values) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = any(char in text for char in ',"') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, values))


def _maybe_corrupt_line(rng: random.Random, line: str, header: str) -> str:
    fields = line.split(",")
    fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
    return rng.choice(
        [*[line] * 14, *[",".join(fields)] * 5, line[:9], line + ",", "", " ", header]
    )
