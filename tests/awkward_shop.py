"""A small shop dataset of edge cases: nulls, duplicates, ties, boundary values and orphaned foreign keys.

All ids, locations, comments and corrupted values are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from marketlake.sources.catalog import SOURCE_SCHEMAS

STATUSES = [
    *["delivered"] * 22,
    "created",
    "approved",
    "processing",
    "invoiced",
    "shipped",
    "canceled",
    "unavailable",
]
INVALID_STATUSES = ["Delivered", "delivered ", "pending", ""]
STATES = [
    "SP",
    "SP",
    "SP",
    "RJ",
    "MG",
    "ES",
    "BA",
    "AM",
    "DF",
    "RS",
    "PR",
    "sp",
    "RJ ",
    "XX",
    "",
]
ZIPS = [
    "01037",
    "1037",
    " 01037 ",
    "01037-123",
    "20040",
    "69005",
    "88888",
    "7",
    "123456",
    "-123",
    "",
    "abc",
    "20040\n",
]
CITIES = ["são tomé", "são tomé", " SÃO TOMÉ ", "poço d'água", "vila ø ß", "́ ipê", ""]
TRANSLATIONS = [
    ("redes", "hammocks"),
    ("redes_duplas", "hammocks"),
    ("panelas", "pots"),
    ("tintas", "Paints"),
    ("chas", "teas"),
    ("echarpes", "écharpes"),
    ("lanternas", "lanterns"),
    ("teares", "looms"),
    ("sem_produtos", "unused"),
]
CATEGORIES = [
    *(name for name, _ in TRANSLATIONS[:-1]),
    "Redes",
    " redes",
    "",
    "unknown",
]
PRICES = [
    10.01,
    10.02,
    10.02,
    0.29,
    1.15,
    19.99,
    100.0,
    0.0,
    -10.01,
    9000.0,
    9000.01,
    9999.99,
    10000.0,
]
FREIGHTS = [0.0, 10.01, 10.02, 0.07, 499.99, 500.0, -0.01, -10.02]
PAYMENT_TYPES = [
    "credit_card",
    "credit_card",
    "boleto",
    "voucher",
    "debit_card",
    "Credit_Card",
    "not_defined",
    "",
]
SCORES = [*"1234555"] * 3 + [
    " 5",
    "4 ",
    "03",
    "+2",
    "-1",
    "0",
    "6",
    "",
    "4,5",
    "4.0",
    "5\n",
    "\t5",
    "５",
    "2147483648",
]
COMMENTS = [
    "bom",
    "",
    " ",
    "sim, chegou",
    'disse "ok"',
    '"',
    '""',
    "a\nb",
    "a\r\n\r\nb",
    "c:\\",
    '\\"',
    "#1 🙂",
    "\n",
]
LATITUDES = [-33.7, 5.2, -23.55, -3.1, -33.71, 41.0]
LONGITUDES = [-73.9, -34.8, -46.63, -60.02, -34.79, 8.0]
CHANNELS = ["direct", "social_ads", "Social_Ads", " direct", ""]
MALFORMED_VALUES = [
    "3x",
    "2.5",
    "1e3",
    "NaN",
    " 1",
    "12,50",
    "2147483648",
    "2023-02-30 00:00:00",
    "2023-02-01",
    "1.",
    ".5",
]

# In these tables, rows that share a key must be exact duplicates.
KEYED_TABLES = (
    "shop_orders",
    "customers",
    "products",
    "sellers",
    "category_translation",
)


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def id(self, prefix: str, num_known_ids: int):
        """Return a random id that is usually known, but occasionally unknown or null."""
        return self.maybe(
            f"{prefix}{self.randrange(num_known_ids + num_known_ids // 8)}", 0.04
        )

    def time(self, start: datetime, day_offsets: list[int]):
        return self.maybe(
            start
            + timedelta(
                days=self.choice(day_offsets),
                seconds=self.choice([0, 0, 1, 9000, 86399]),
            )
        )

    def address(self) -> tuple:
        return self.pick(ZIPS), self.pick(CITIES), self.pick(STATES)

    def order(self, order_id: str | None, customers: int) -> tuple:
        day = datetime(2023, 3, 12) + timedelta(
            days=self.choice([0, 19, 20, 130, 240, 294, 295, 330, 360])
        )
        status = self.pick(STATUSES + INVALID_STATUSES)
        timestamps = [
            self.time(day, days)
            for days in ([0], [-1, 0, 1], [1, 3, 6], [-1, 0, 5, 9, 10, 10, 11, 60, 61])
        ]
        return (
            order_id,
            self.id("c", customers),
            status,
            *timestamps,
            self.maybe(day + timedelta(days=10)),
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int, orders: int = 400) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    num_customers = orders * 3 // 4
    num_products = orders // 4
    num_sellers = orders // 10
    date_spec = (datetime(2023, 3, 12), [2, 22, 25, 133, 243, 297, 333, 363])

    def make_order_id():
        return rng.id("o", orders)

    def make_size():
        return rng.pick([0, 16, 35, 2_000_000])

    def make_order_item() -> tuple:
        foreign_keys = (rng.id("p", num_products), rng.id("s", num_sellers))
        return (
            make_order_id(),
            rng.pick([1, 1, 2, 3]),
            *foreign_keys,
            rng.time(*date_spec),
            rng.pick(PRICES),
            rng.pick(FREIGHTS),
        )

    def make_payment() -> tuple:
        value = rng.maybe(round(rng.choice(PRICES) + rng.choice(FREIGHTS[:3]), 2))
        return (
            make_order_id(),
            rng.pick([1, 2, 3]),
            rng.pick(PAYMENT_TYPES),
            rng.pick([0, 1, 1, 2, 10]),
            value,
        )

    def make_review() -> tuple:
        text_fields = (rng.pick(SCORES), rng.pick(COMMENTS), rng.pick(COMMENTS))
        return (
            rng.id("r", orders * 2),
            make_order_id(),
            *text_fields,
            rng.time(*date_spec),
            rng.time(*date_spec),
        )

    def make_product(index: int) -> tuple:
        weight = rng.pick([0, 1, 900, 149_999, 150_000])
        return (
            f"p{index}",
            rng.pick(CATEGORIES),
            make_size(),
            make_size(),
            make_size(),
            weight,
            make_size(),
            make_size(),
            make_size(),
        )

    def make_geolocation() -> tuple:
        zip_code, city, state = rng.address()
        return zip_code, rng.pick(LATITUDES), rng.pick(LONGITUDES), city, state

    def make_order_update(update_id: int) -> tuple:
        return (
            update_id,
            datetime(2024, 7, rng.randint(1, 4)),
            *rng.order(make_order_id(), num_customers),
        )

    tables = {
        "shop_orders": [
            rng.order(rng.maybe(f"o{i}", 0.03), num_customers) for i in range(orders)
        ],
        "customers": [
            (f"c{i}", rng.id("u", num_customers // 2), *rng.address())
            for i in range(num_customers)
        ],
        "order_items": [make_order_item() for _ in range(orders * 3)],
        "order_payments": [make_payment() for _ in range(orders * 3 // 2)],
        "order_reviews": [make_review() for _ in range(orders * 3 // 2)],
        "products": [make_product(i) for i in range(num_products)],
        "sellers": [(f"s{i}", *rng.address()) for i in range(num_sellers)],
        "geolocation": [make_geolocation() for _ in range(orders // 2)],
        "order_updates": [make_order_update(i) for i in range(orders)],
    }
    tables = {name: rng.with_repeats(rows) for name, rows in tables.items()} | {
        "category_translation": TRANSLATIONS
    }
    return (
        tables
        | {"csv_files": _generate_csv_files(tables, rng)}
        | _generate_tax_and_marketing_tables(rng, num_customers // 2, date_spec)
    )


def _generate_tax_and_marketing_tables(
    rng: _RandomDataGenerator, num_unique_customers: int, date_spec: tuple
) -> dict[str, list[tuple]]:
    def make_tax_rate(rate_id: int) -> tuple:
        valid_from = date_spec[0] + timedelta(days=rng.choice([-400, 0, 20, 295]))
        return (
            rate_id,
            *rng.choices(STATES[:6], k=2),
            valid_from,
            rng.choice([1700, 1850]),
            rng.choice([700, 1200]),
        )

    channels = [
        (f"u{i}", rng.pick(CHANNELS)) for i in range(5, num_unique_customers + 5)
    ]
    expenses = [
        (i, rng.time(*date_spec), rng.pick([*CHANNELS, "radio"]), rng.pick(PRICES))
        for i in range(60)
    ]
    return {
        "tax_rates": [make_tax_rate(i) for i in range(60)],
        "customer_channels": rng.with_repeats(channels),
        "marketing_spend": rng.with_repeats(expenses),
    }


def _generate_csv_files(
    tables: dict[str, list[tuple]], rng: _RandomDataGenerator
) -> list[tuple]:
    files = [("other_export", "a,b\n1,2,3\n")]
    for dataset, schema in SOURCE_SCHEMAS.items():
        # Corrupt duplicate rows identically so that they remain exact duplicates.
        csv_by_row = {
            row: _generate_csv_record(row, rng, keep_key=dataset in KEYED_TABLES)
            for row in tables[dataset]
        }
        if dataset == "category_translation":
            csv_by_row = {row: ",".join(row) for row in tables[dataset]}
        records = [csv_by_row[row] for row in tables[dataset]]
        for chunk in (records[:3], [], [*records[3:9], "", *records[9:]]):
            line_end = rng.choice(["\n", "\r\n"])
            text = line_end.join(
                [",".join(schema.names), *chunk]
            ) + line_end * rng.randint(0, 2)
            files.append((dataset, rng.choice(["", "﻿"]) + text))
    return [(file_id, dataset, text) for file_id, (dataset, text) in enumerate(files)]


def _generate_csv_record(row: tuple, rng: _RandomDataGenerator, keep_key: bool) -> str:
    fields = ["" if value is None else str(value) for value in row]
    corruption_draw = rng.random()
    if corruption_draw < 0.04:
        fields = fields[: rng.randrange(1, len(fields))]
    elif corruption_draw < 0.08:
        fields.append(rng.choice(COMMENTS))
    elif corruption_draw < 0.2:
        fields[rng.randrange(int(keep_key), len(fields))] = rng.choice(MALFORMED_VALUES)

    def encode_field(field: str) -> str:
        needs_quotes = (
            any(character in field for character in ',"\r\n') or rng.random() < 0.2
        )
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(map(encode_field, fields))
