"""Generate a small marketplace dataset with a high rate of edge cases.

All values are synthetic, and malformed values are intentional. The data includes null, empty,
duplicate and skewed keys, tied ingestion timestamps, and out-of-order and duplicate rows.
"""

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import file_lines
from tillhouse.sources.feeds import FEEDS

EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "12,50",
    "1e3",
    "+1",
    "1.",
    ".5",
    "1234567890",
    "0",
    " 7.5 ",
]
EDGE_CASE_AMOUNTS = [
    *EDGE_CASE_NUMBERS,
    "-3.005",
    "0.005",
    "0.000001",
    "99999.999999",
    "1.1234567",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "INVALID",
    "2018-02-30 10:15:00",
    "2018-7-1",
    "2018-03-01 24:00:00",
    "2018-03-01 10:00",
    " 2018-03-01T10:59:59 ",
    "2017-10-15 00:30:00",
    "2017-10-15",
    "2015-12-31 23:59:59",
    "2025-12-31",
]
CITIES = [
    None,
    "",
    "  ",
    " vila  nova ",
    "SÃO JOÃO D'OESTE-mirim",
    'a "b", c',
    "x\ny",
    "\\N",
]
STATES = [None, "", "VL", "VL", "VL", " vl ", "QR", "tb", "ZZ", "all"]
ZIPS = [None, "", "7", " 12 ", "123", "01234", "1234567", "XXXXX"]
STATUSES = [
    None,
    "",
    " Shipped ",
    "canceled",
    "unavailable",
    "all",
    *["delivered"] * 14,
]
PAYMENT_TYPES = [
    None,
    "",
    " BOLETO",
    "voucher",
    "debit_card",
    "coins",
    *["credit_card"] * 4,
]
CATEGORIES = [None, "", " Livros ", "livros", "jogos", "brinquedos", "sem_nome"]
COMMENTS = [None, "", "  ", "\n", 'bom, "muito"\r\nbom 😀', "x" * 12_000]
STATE_NAMES = [("VL", "Vale"), ("vl", "Alto Vale"), ("qr", "Queira"), ("TB", "Taba")]
TRANSLATIONS = [("livros", "books"), ("jogos", "toys"), ("brinquedos", "toys")]
LOAD_TIMES = [
    datetime(2017, 3, 1, 9),
    datetime(2017, 6, 1),
    datetime(2017, 12, 1),
    datetime(2017, 12, 1, 0, 0, 0, 1),
    datetime(2018, 6, 1),
    datetime(2018, 10, 25, 5, 59),
    datetime(2018, 10, 30, 23, 59, 59, 999_999),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def maybe_edge_case(value, edge_cases):
        return choice(edge_cases) if rng.random() < 0.15 else value

    def make_key(prefix: str, cardinality: int, hot_key_rate: float = 0.0):
        index = 0 if rng.random() < hot_key_rate else rng.randrange(cardinality)
        edge_case_keys = [None, "", f" {prefix}1", f"{prefix.upper()}1"]
        return choice(edge_case_keys) if rng.random() < 0.05 else f"{prefix}{index}"

    def make_amount(max_value: int):
        return maybe_edge_case(
            f"{rng.uniform(0, max_value):.{choice([0, 2, 2, 3])}f}", EDGE_CASE_AMOUNTS
        )

    def make_integer(max_value: int):
        return maybe_edge_case(
            str(rng.randint(1, max_value)),
            [*EDGE_CASE_NUMBERS, "02", "2.0", "1.5", "-1"],
        )

    def make_timestamps(*day_offsets: float) -> list:
        start = datetime(2017, choice([1, 2, 3, 7, 8, 11]), 1) + timedelta(
            days=choice([0, 365])
        )
        timestamps = [
            start + timedelta(days=days + rng.uniform(0, 9)) for days in day_offsets
        ]
        return [
            maybe_edge_case(f"{ts:%Y-%m-%d %H:%M:%S}", EDGE_CASE_TIMESTAMPS)
            for ts in timestamps
        ]

    def make_address() -> list:
        return [choice(ZIPS), choice(CITIES), choice(STATES)]

    def make_order_id(hot_key_rate: float = 0.0):
        return make_key("o", 700, hot_key_rate)

    def make_order_item() -> list:
        ids = [
            make_order_id(0.3),
            make_integer(5),
            make_key("p", 60, 0.3),
            make_key("s", 30, 0.3),
        ]
        return [*ids, *make_timestamps(0), make_amount(300), make_amount(40)]

    row_factories = {
        "orders": lambda: [
            make_order_id(),
            make_key("c", 200, 0.3),
            choice(STATUSES),
            *make_timestamps(0, 1, 5, 15, 18),
        ],
        "order_items": make_order_item,
        "payments": lambda: [
            make_order_id(0.3),
            make_integer(3),
            choice(PAYMENT_TYPES),
            make_integer(12),
            make_amount(900),
        ],
        "reviews": lambda: [
            make_key("r", 900),
            make_order_id(0.3),
            make_integer(5),
            choice(CITIES),
            choice(COMMENTS),
            *make_timestamps(0, 5),
        ],
        "customers": lambda: [
            make_key("c", 180, 0.3),
            maybe_edge_case(make_key("u", 120), [None]),
            *make_address(),
        ],
        "products": lambda: [
            make_key("p", 50),
            choice(CATEGORIES),
            *map(make_integer, (60, 900, 5)),
            *map(make_amount, (12_000, 50, 50, 50)),
        ],
        "sellers": lambda: [make_key("s", 25), *make_address()],
        "geolocation": lambda: [
            choice(ZIPS),
            make_amount(90),
            make_amount(180),
            choice(CITIES),
            choice(STATES),
        ],
    }
    records_by_feed = {
        feed: [
            dict(zip(FEEDS[feed].fields, make_row(), strict=True)) for _ in range(1200)
        ]
        for feed, make_row in row_factories.items()
    }
    landing_lines = _landing_lines(rng, records_by_feed)
    records_by_feed["geolocation"] = _to_json_documents(
        rng, records_by_feed["geolocation"]
    )
    return {
        **{
            f"raw_{feed}": _to_raw_rows(rng, rows)
            for feed, rows in records_by_feed.items()
        },
        "landing_lines": landing_lines,
        "query_history": _generate_query_history(rng),
        "state_names": [
            {"state_code": code, "state_name": name} for code, name in STATE_NAMES
        ],
        "category_translation": [
            {
                "product_category_name": portuguese,
                "product_category_name_english": english,
            }
            for portuguese, english in TRANSLATIONS
        ],
    }


def csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _to_raw_rows(rng: Random, records: list[dict]) -> list[dict]:
    rows = [
        {
            "ingestion_timestamp": rng.choice(LOAD_TIMES),
            "source_file": rng.choice(["a.csv", "B.csv", "é.csv"]),
            "source_row": row_number,
            "file_timestamp": LOAD_TIMES[0],
            **record,
        }
        for row_number, record in enumerate([*records, {}], start=1)
    ]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _to_json_documents(rng: Random, points: list[dict]) -> list[dict]:
    extra_fields = [
        {},
        {"geolocation_accuracy_m": "12.5"},
        {"geolocation_accuracy_m": 7},
        {"Note": None},
    ]
    texts = [json.dumps({**point, **rng.choice(extra_fields)}) for point in points]
    rows = [{"raw_data": text, "checksum": rng.choice([None, "ab"])} for text in texts]
    return rows + [
        {"raw_data": text, "source_file": None} for text in ("", "{}", "7", '{"a": ')
    ]


def _landing_lines(rng: Random, records_by_feed: dict[str, list[dict]]) -> list[dict]:
    lines = file_lines(
        {
            "orders/orders_export_blank.csv": [None, ""],
            "orders/orders_export_header.csv": [csv_line(FEEDS["orders"].fields)],
            "orders/ORDERS_EXPORT.csv": ["a", "1"],
            "notes/orders_export.csv": ["a", "1"],
        }
    )
    for feed, rows in records_by_feed.items():
        fields = list(FEEDS[feed].fields)
        headers = [
            fields,
            fields[::-1],
            [*fields, "a, b", fields[0]],
            fields[1:],
            fields,
        ]
        for file_index, header in enumerate(headers):
            body = [None, ""]
            for row in rng.choices(rows[:100], k=rng.choice([3, 5, 105, 130])):
                values = [*(row.get(name) for name in header[:-1]), "last", "surplus"]
                body.append(
                    csv_line(values[: len(header) + rng.choice([-2, 0, 0, 0, 1])])
                )
            rng.shuffle(body)
            path = f"{feed}/day {file_index}/{feed}_export.csv"
            lines += file_lines(
                {path: ["", csv_line(header), *body]}, LOAD_TIMES[file_index // 2]
            )
    rng.shuffle(lines)
    return lines


def _generate_query_history(rng: Random) -> list[dict]:
    now = datetime(2018, 11, 1)
    boundary_ages = [
        timedelta(0),
        timedelta(minutes=30),
        timedelta(days=7),
        timedelta(days=30),
    ]
    ages = [*boundary_ages * 4, timedelta(hours=-1)]
    ages += [timedelta(days=60 * rng.random()) for _ in range(500)]
    return [
        {
            "query_id": query_id,
            "start_time": now - age,
            "warehouse_name": rng.choice([None, "", "LOAD", "load", "REPORTS"]),
            "warehouse_size": rng.choice([None, "Small", "Large"]),
            "query_tag": rng.choice([None, "", "WAREHOUSE_BUILD", "warehouse_build"]),
            "total_elapsed_time": rng.choice([None, 0, 1500, 90_000]),
            "queued_overload_time": rng.choice([None, 0, 30_000, 70_000]),
            "query_load_percent": rng.choice([None, 0, 12, 29, 30]),
            "credits_used": rng.choice([None, rng.uniform(0, 0.35)]),
        }
        for query_id, age in enumerate(ages)
    ]
