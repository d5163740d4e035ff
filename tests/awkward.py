"""A small edge-case extract with ties, duplicates, nulls, boundary values and malformed text.

All data, including contact details and tracebacks, is synthetic. Values are sampled from
low-cardinality lists, so collisions that are rare in real data occur frequently.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from smeltery.entities import ENTITIES, SALES
from tests.samples import NAN

RETAIL_CONFIG = Path(__file__).parent.parent / "conf" / "retail.yml"

LOAD_TIMESTAMPS = [
    "2022-03-01 02:00:00",
    "2023-02-01 02:00:00",
    "2023-02-01 09:30:00",
    "2024-07-01 00:00:00",
    "2024-10-01 00:00:00",
    "2025-01-06 02:00:00",
]
MONTH_DAYS = [
    (1, 1),
    (1, 2),
    (2, 1),
    (2, 28),
    (5, 2),
    (5, 3),
    (6, 30),
    (7, 1),
    (12, 25),
    (12, 31),
]
DAYS = [
    date(year, *month_day) for year in (2022, 2023, 2024) for month_day in MONTH_DAYS
]
DATE_FORMATS = ["%d/%m/%Y", "%B/%d/%Y", "%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y", "%B %d, %Y"]
UNPARSEABLE_DATES = [
    "",
    "soon",
    "31/02/2024",
    "1/2/2024",
    " 2024-01-01",
    "Mar 07, 2024",
    "2024-01-01\n",
]
AMOUNTS = [
    10.0,
    10.0,
    10.0,
    -10.0,
    0.0,
    2.5,
    0.1,
    0.2,
    1.005,
    20.0,
    80.0,
    80.01,
    1000.0,
    NAN,
]


class _RandomDataGenerator(Random):
    def date_text(self, date_formats=DATE_FORMATS) -> str:
        text = self.choice(DAYS).strftime(self.choice(date_formats))
        return self.choice([text] * 8 + [text.upper(), self.choice(UNPARSEABLE_DATES)])

    def key(self, prefix: str, width: int, cardinality: int) -> str:
        key = f"{prefix}{int(cardinality * self.random() ** 2):0{width}}"
        malformed_keys = [
            key.lower(),
            f" {key}",
            f"{key}\n",
            key.replace("0", "O"),
            key[:-1] + "٣",
            "",
            "😀",
        ]
        return self.choice(malformed_keys) if self.random() < 0.05 else key

    def bronze(self, table_name: str, rows: list[tuple]) -> list[tuple]:
        """Return one to three copies of each row, with occasional nulls and added audit columns."""
        bronze_rows = []
        for row in rows:
            row_with_nulls = [None if self.random() < 0.015 else value for value in row]
            path = f"/landing/feed {self.randrange(3)}/{table_name}.csv"
            for _ in range(self.choice([1, 1, 2, 3])):
                bronze_rows.append(
                    (
                        *row_with_nulls,
                        f"{table_name}.csv",
                        path,
                        self.choice(LOAD_TIMESTAMPS),
                    )
                )
        return bronze_rows


def _generate_sale(rng: _RandomDataGenerator) -> tuple:
    store_id = rng.choice([1, 1, 1, 2, 3, -4, 2**40])
    return (
        rng.choice([rng.key("0RD", 8, 700)] * 5 + [rng.key("0RD", 8, 300_000)]),
        rng.date_text(["%m/%d/%Y"] if store_id == 2 else DATE_FORMATS),
        rng.key("C", 6, 60),
        rng.key("P", 4, 9),
        store_id,
        rng.choice([1, 1, 2, 3, 0, -1]),
        rng.choice([10.0] * 20 + [2.5, NAN]),
        rng.choice([0.0, 0.0, 0.1, 0.25]),
        rng.choice(AMOUNTS),
        rng.choice([f"r{rng.randrange(60)}"] * 9 + ["", "R1", "x" * 3000]),
    )


def _generate_customer(rng: _RandomDataGenerator) -> tuple:
    email = f"a{rng.randrange(300)}@mail.example"
    phone = f"555 01{rng.randrange(300):03}"
    return (
        rng.key("C", 6, 50),
        rng.choice(["Ada Vale", "Åda Vale", "ada vale", "", "Bo", "😀", "\ufffd"]),
        rng.choice([email, f" {email.upper()} ", "unknown"]),
        rng.choice([phone, phone.replace(" ", "-"), "n/a", "123456"]),
        rng.choice(["Northby", "northby", ""]),
        rng.choice(["family", "student", "unknown"]),
        rng.choice(["2022-01-02", "02/01/2022", "13/01/2022", "never"]),
    )


def _generate_product(rng: _RandomDataGenerator) -> tuple:
    attributes = (
        rng.choice(["Bar", "Box"]),
        rng.choice(["Bars", "Nuts, coated", "unknown"]),
        "Own",
    )
    return (
        rng.key("P", 4, 7),
        *attributes,
        rng.choice([9.5, 10.0, 12.0, NAN]),
        rng.date_text(),
    )


def _generate_store(rng: _RandomDataGenerator) -> tuple:
    attributes = rng.choice(["Quay", "Mall"]), rng.choice(["North", "South"]), "kiosk"
    return rng.choice([1, 2, 5, 6, 2**40]), *attributes, rng.date_text()


def _generate_landing_lines() -> list[tuple]:
    header = ",".join(SALES.columns)
    valid_line = "0RD90000001,2025-01-02,C000001,P0001,1,2,2.5,0,5.0,r1"
    files = {
        "/landing/a/sales.csv": [
            header,
            valid_line,
            valid_line,
            "",
            "   ",
            header,
            '0RD90000002,"January 03, 2025",C000002,P0001,+1,2.5,1e1,.5,NaN," r, 2"',
            '"0RD90000003",January 03, 2025,C000002,P0001,1,1,1,0,1,r3',
            '0RD90000004,,"",P0001, 1,3000000000,five,0.,-0.5',
            "#0RD90000005",
            ",,,",
            'ab"c,d"e,\\,"open, to the end',
        ],
        "/landing/50% [off]+é/sales.csv": [
            "Channel,"
            + ",".join(reversed(SALES.columns)).upper()
            + ',"coupon_code",tip.amount',
            "web,r9,7.5,0,2.5,3,2,P0002,C000003,31/01/2025,0RD90000009,SPRING,4",
            ",r1,5.0,0,2.5,2,1,P0001,C000001,02/01/2025,0RD90000001,,4000000000",
        ],
        "/landing/short/sales.csv": ["order_id,revenue", "0RD90000010,1.5"],
        "/landing/bare/sales.csv": [header],
        "/landing/a/Sales.csv": [header, valid_line],
        "/landing/a/sales.csv.tmp": [header, valid_line],
        "/landing/a/customers.csv": [
            "customer_id,customer_name,email,city,segment,join_date,NEWSLETTER",
            'C000001,"Vale, Ada",a@mail.example,Northby,family,02/01/2022,TRUE',
            'C000001,"Vale, Ada",a@mail.example,Northby,family,2022-01-02,true,surplus',
            "C000002,Bo,b@mail.example,Northby,family,never,perhaps",
            "C000003,Cy,,Northby,family,2022-01-02,false",
            "C000004,Di,d@mail.example,Northby,family,2022-01-02",
            "c000005,Ed,e@mail.example,Northby,family,2022-01-02,false",
        ],
        "/landing/a/types.csv": [
            "day,instant,flag,huge,none,day",
            "2024-02-29,2024-02-29,True,9223372036854775808,,2023-02-29",
            "2024-03-01,2024-03-01 23:59:59,FALSE,1,,2024-03-01",
        ],
    }
    return [
        (path, line_number, text)
        for path, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ][::-1]


def _generate_config_entries() -> list[tuple]:
    entries = []
    for entity in ENTITIES:
        fk_formats = {
            column: pattern
            for column, pattern in entity.key_formats.items()
            if column != entity.key
        }
        fk_config = {
            "column_name": list(fk_formats),
            "expected_format": list(fk_formats.values()),
        }
        settings = {
            "bronze_target_schema": "bronze",
            "bronze_table_name": entity.bronze_name,
            "silver_target_schema": "silver",
            "silver_table_name": (
                entity.silver_name if entity.name != "stores" else None
            ),
            "transformation_function": f"transform_{entity.name}",
            "primary_key_column": entity.key,
            "expected_primary_key_format": entity.key_formats.get(entity.key),
            "foreign_key_columns": json.dumps(fk_config),
        }
        entries += [("retail", entity.name, *setting) for setting in settings.items()]
    fk_edge_cases = [
        '{"column_name": ["a", "id", "a", "b"], "expected_format": ["1", "2", "3"]}',
        '{"column_name": "a", "expected_format": "1"}',
        '{"column_name": ["a"]}',
        '{"column_name": ["a"',
        "[]",
        None,
    ]
    for index, fk_json in enumerate(fk_edge_cases):
        entries.append(("other", f"t{index}", "foreign_key_columns", fk_json))
        entries.append(
            ("other", f"t{index}", "primary_key_column", ["id", "", None][index % 3])
        )
    return entries + [
        ("retail", "types", "bronze_target_schema", "bronze"),
        ("retail", "types", "bronze_table_name", "Brand_New"),
    ]


def _generate_logs(rng: _RandomDataGenerator) -> tuple[list[tuple], list[tuple]]:
    midnight = datetime(2024, 11, 2, tzinfo=UTC)
    minute = timedelta(minutes=1)
    frames = 'Traceback (most recent call last):\n  File "a.py", line 1, in <module>\n    go()\n'
    tracebacks = [
        None,
        "",
        frames,
        frames + "😀" * 20_000 + '\n  File "b c.py", line 22, in go\r',
    ]
    messages = [
        None,
        "",
        "no 'x1' in 'y' at 12",
        "no 'z' in '' at 7\nmore",
        "it's 5",
        "m" * 20_000,
    ]
    run_events, error_events = [], []
    for index in range(90):
        run_fields = (
            f"run-{index % 80}",
            rng.choice(["load", "load", "report"]),
            rng.choice("dddp"),
        )
        cluster_id = rng.choice(["c1", "c1", "c2", "", None])
        start = midnight + rng.randrange(-20, 20) * 5 * minute
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            end = rng.choice(
                [None, *(start + n * minute for n in (-1, 0, 5, 10, 10.01, 70))]
            )
            records_before = rng.choice([0, 100, 100, -1])
            records_after = rng.choice([0, 50, 80, 100, "9", 2**70])
            counts = {
                "table": rng.choice(["sales", "it's"]),
                "records_before": records_before,
            }
            details = [repr({**counts, "records_after": records_after})] * 6 + [
                None,
                "{}",
                "{'a': [1]}",
            ]
            status = rng.choice(["SUCCESS"] * 7 + ["FAILED", "FAILURE", "failed"])
            run_event = (
                *run_fields,
                cluster_id,
                start,
                end,
                status,
                None,
                rng.choice(details),
            )
            run_events += [run_event] * rng.choice([1, 1, 2])
        for _ in range(rng.choice([0, 0, 1, 2])):
            time_and_stage = start + rng.choice([0, 0, 5, 10.01]) * minute, rng.choice(
                ["read", "write"]
            )
            error_fields = rng.choice(["KeyError", "", None]), *rng.choices(
                messages, k=2
            )
            context = rng.choice([None, "", "{}", '{"a": 1}'])
            error_event = (
                *run_fields,
                cluster_id,
                *time_and_stage,
                *error_fields,
                *rng.choices(tracebacks, k=3),
                context,
            )
            error_events += [error_event] * rng.choice([1, 1, 2])
    return run_events, error_events


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    calendar_rows = [
        (rng.date_text(), rng.choice(["Q1", "Q2"]), rng.random() < 0.3)
        for _ in range(50)
    ]
    run_events, error_events = _generate_logs(rng)
    return {
        "bronze_sales": rng.bronze("sales", [_generate_sale(rng) for _ in range(700)]),
        "bronze_customers": rng.bronze(
            "customers", [_generate_customer(rng) for _ in range(120)]
        ),
        "bronze_products": rng.bronze(
            "products", [_generate_product(rng) for _ in range(25)]
        ),
        "bronze_stores": rng.bronze(
            "stores", [_generate_store(rng) for _ in range(20)]
        ),
        "bronze_calendar": rng.bronze("calendar", calendar_rows),
        "landing_lines": _generate_landing_lines(),
        "config_files": [
            ("/conf/retail.yml", RETAIL_CONFIG.read_text()),
            ("/example/a.yml", "["),
        ],
        "config_entries": _generate_config_entries(),
        "run_log": run_events,
        "error_events": error_events,
        "erasure_requests": [
            (raw_id, datetime(2024, 12, 1, tzinfo=UTC))
            for raw_id in (
                "C000001",
                "C000001",
                " cOOOOo3\n",
                "C000000",
                "C999999",
                "C1",
                "",
                None,
            )
        ],
    }
