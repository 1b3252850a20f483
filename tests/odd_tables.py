"""Generate small input tables covering the edge cases the schemas allow.

All data is synthetic, and many records are deliberately malformed. One hot product makes up a
third of the feed, one order line has hundreds of duplicates, two orders contain nearly every
product, one customer buys every product, and some ingestion timestamps are out of order.
"""

import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

PRODUCT_IDS = [-3, 0, *range(1, 330), 2**62]
CUSTOMER_IDS = [-1, 0, *range(1, 70), 2**61]
HOT_PRODUCT_ID = 1
WALK_IN_CUSTOMER_ID = 1
START_DATE = date(2018, 1, 1)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    'nul\x00 and "quote"',
    "#hash",
    "null",
    "Ünï 小型",
    "\U0001f600 wide",
    "～ narrow",
    "long " * 1200,
]
PRICES = ["0.00", "0.01", "-2.50", "1.00", "9.99", "9.99", "25.00", "40.10", "999.00"]

CUSTOMER_LINES = [
    "1,Ada Vale,Female",
    "2,Bo Marsh,Male\r",
    "2,Bo Again,Male",
    "3,Short Row",
    "3,Cy Later,",
    "4,Too,Many,Fields",
    "5,Trailing,Comma,",
    "",
    "\r",
    ",,",
    ",No Id,Male",
    '"006","Quoted, ""Name""",""',
    "\t 7 , Pad$ded $ \t,\x01F\x1f",
    "8, kept ,back\\slash",
    "-9,Negative,Male",
    "#10,Hash,Male",
    "١٢,Other Digits,Male",
    "9223372036854775807,Largest,Male",
    "9223372036854775808,Too Large,Male",
    "000000000000000000000011,Zeros,Male",
    '12,"Only, Two"',
    '13,"' + 'long ""name"", ' * 3000 + '",Other',
    "customer_id,customer_name,gender",
]
PRODUCT_LINES = [
    "1,Desk Lamp,10.00$,1,Glow,1,North",
    '2, Cable ,2.5 $,2,"Wire, Ltd.",1,North\r',
    "3,,$100,1,,2,",
    "4,Credit,-0.50$,3,Paper,3,West",
    "5,Word,n/a,3,Paper,3,West",
    '5,Separator,"1,349.00$",3,Paper,3,West',
    "5,Places,1.005,3,Paper,3,West",
    "5,Exponent,1e3,3,Paper,3,West",
    "5,Bare Point,.5,3,Paper,3,West",
    "5,Eleven Digits,10000000000,3,Paper,3,West",
    "5,Ten Digits,9999999999.99,3,Paper,3,West",
    "6,No Price,$,3,Paper,3,West",
    "6,Missing And Bad,x,,Paper,3,West",
    "1,Second Lamp,11.00,1,Glow,1,North",
]
TRANSACTION_LINES = [
    "1,2019-01-05,1,1,1,D1",
    "1,2019-01-05,2,2,1,",
    "01,2019-01-06,002,9,2,D2\r",
    "2,2019-02-29,1,1,1,D3",
    "2,2020-02-29 23:59:59,1,-1,99,D3",
    "3,05/01/2019,1,1,1,D4",
    "3,2019-1-5,1,1,1,D4",
    "3,2019-01-05x,1,1,1,D4",
    "3,2019-01-05,1,1.5,1,D4",
    "3,2019-01-05,1,2147483648,1,D4",
    "3,2019-01-05,1,-2147483648,1,D4",
    "4,2019-01-05,77,0,1,D5",
    '"5","2019-03-01","3","2$","7","a, b"',
    "6,,1,two,1,D6",
    "6;2019-01-05;1;1;1;D6",
    "6,2019-01-05,1,1,1",
    "6,2019-01-05,4,1,1,D6,",
]


def build(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    tables = {
        "customer_csv": _generate_csv_lines("customers", CUSTOMER_LINES),
        "product_csv": _generate_csv_lines("products", PRODUCT_LINES),
        "transaction_csv": _generate_csv_lines("transactions", TRANSACTION_LINES * 2),
        "transaction_feed": feed,
        "customer_master": [
            _generate_customer(rng, id_) for id_ in CUSTOMER_IDS if id_ % 9 != 5
        ],
        "product_master": [
            _generate_product(rng, id_) for id_ in PRODUCT_IDS if id_ % 17 != 4
        ],
        "customer_updates": _generate_updates(
            rng, _generate_customer, CUSTOMER_IDS, 60
        ),
        "product_updates": _generate_updates(
            rng, _generate_product, [HOT_PRODUCT_ID] * 20 + PRODUCT_IDS[:45], 240
        ),
        "stored_facts": _generate_facts(rng, feed),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_null(rng, value, null_rate=0.03):
    return None if rng.random() < null_rate else value


def _text(rng, default):
    return rng.choice(EDGE_CASE_STRINGS) if rng.random() < 0.25 else default


def _generate_customer(rng, id_):
    return (
        id_,
        _text(rng, f"Customer {id_}"),
        rng.choice(["Female", "Male", "male", "", None]),
    )


def _generate_product(rng, id_):
    null_rate = 0 if id_ == HOT_PRODUCT_ID else 0.03
    supplier = rng.choice(["Maker {}", " maker\t {} ", "MAKER {}"]).format(
        rng.randrange(400)
    )
    return (
        id_,
        _text(rng, f"Garden Lamp Model {rng.randrange(200)}"),
        _maybe_null(
            rng,
            Decimal(rng.choice(PRICES[3:] if id_ == HOT_PRODUCT_ID else PRICES)),
            null_rate,
        ),
        _maybe_null(rng, rng.randrange(-2, 150), null_rate),
        _text(rng, supplier),
        _maybe_null(rng, rng.choice([1, 1, 1, 2, 3, 0, -7]), null_rate),
        _text(rng, "Corner Shop"),
    )


def _random_timestamp(rng, day):
    """Return a coarse-grained timestamp on `day`, so ties and exact half hours are common."""
    offset = timedelta(
        minutes=30 * rng.choice([0, 0, 1, 2, 4, 47]), microseconds=rng.randrange(2)
    )
    return datetime.combine(day, time(), UTC) + offset


def _random_date(rng):
    peak_days, all_days = range(400, 440), range(1096)
    return START_DATE + timedelta(
        days=rng.choice(peak_days if rng.random() < 0.5 else all_days)
    )


def _assign_arrival_numbers(rng, rows):
    """Assign arrival numbers by timestamp (the first field), with a few rows far out of order."""

    def jittered_timestamp(row):
        return row[0] + timedelta(
            days=rng.randrange(-200, 200) if rng.random() < 0.02 else 0
        )

    return [
        (3 * index - 50, *row)
        for index, row in enumerate(sorted(rows, key=jittered_timestamp))
    ]


def _generate_feed(rng):
    rows = []
    for order_id in range(-5, 800):
        day = _random_date(rng)
        customer_id = rng.choice([WALK_IN_CUSTOMER_ID] * 10 + CUSTOMER_IDS)
        group_start = rng.randrange(9) * 5
        product_ids = [
            HOT_PRODUCT_ID,
            *rng.sample(PRODUCT_IDS[group_start : group_start + 5], rng.randrange(5)),
        ]
        if order_id in (100, 600):
            product_ids = PRODUCT_IDS
            customer_id = WALK_IN_CUSTOMER_ID
        for product_id in product_ids:
            is_hot_key = (order_id, product_id) == (7, HOT_PRODUCT_ID)
            num_copies = 300 if is_hot_key else rng.choice([1] * 8 + [2, 3])
            for copy_index in range(num_copies):
                order_date = (
                    _random_date(rng) if copy_index and rng.random() < 0.3 else day
                )
                line_customer_id = (
                    rng.choice(CUSTOMER_IDS) if rng.random() < 0.05 else customer_id
                )
                values = (
                    order_id,
                    order_date,
                    product_id,
                    rng.choice([1, 1, 1, 2, 0, -1, 30]),
                    line_customer_id,
                )
                delay = timedelta(days=rng.choice([0] * 12 + [-1, 1, 7, 8, 300]))
                label = rng.choice(["D1", "d1", "", None, "\U0001f600", "～"])
                nullable_values = (_maybe_null(rng, value, 0.01) for value in values)
                rows.append(
                    (_random_timestamp(rng, day + delay), *nullable_values, label)
                )
    return _assign_arrival_numbers(rng, rows)


def _generate_updates(rng, row_factory, ids, count):
    updated_ids = [_maybe_null(rng, rng.choice(ids)) for _ in range(count)]
    versions = [
        (_random_timestamp(rng, _random_date(rng)), *row_factory(rng, id_))
        for id_ in updated_ids
    ]
    updates = _assign_arrival_numbers(rng, versions)
    return updates + rng.sample(updates, count // 10)


def _generate_facts(rng, feed):
    feed_by_key = {(row[2], row[4]): row for row in feed if None not in row[2:7]}
    history = [
        (0, None, -n, date(2017, 6, 1), 2, 1, n % 12, None) for n in range(10, 50)
    ]
    facts = []
    for _, _, order_id, day, product_id, quantity, customer_id, _ in (
        history + list(feed_by_key.values())[::9]
    ):
        price = Decimal(rng.choice(PRICES))
        total_sale = quantity * price + rng.choice([0, 0, 0, 1])
        product = (
            _text(rng, "Old Name"),
            price,
            1,
            None,
            rng.randrange(3),
            _text(rng, "Old Shop"),
        )
        customer = _generate_customer(rng, customer_id)
        day = _maybe_null(rng, day, 0.1)
        facts.append(
            (order_id, day, product_id, *customer, quantity, *product, total_sale)
        )
    return facts


def _generate_csv_lines(prefix, lines):
    """Distribute lines round-robin across two files, one headerless, and add a header-only file."""
    headers = [
        (1, f"{prefix} b.csv", 1, "﻿ID,NAME\r"),
        (2, f"{prefix}_a.csv", 1, lines[-1]),
        (4, f"{prefix}_empty.csv", 1, "id"),
    ]
    return headers + [
        (10 + 7 * index, headers[index % 2][1], 2 + index // 2, line)
        for index, line in enumerate(lines)
    ]
