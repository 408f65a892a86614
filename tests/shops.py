"""Source tables for the tests. All people, orders, questions and replies are synthetic."""

import os
import random
import time
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.schemas import SOURCE_TABLES

HEADER = "order_id,customer_id,product_id,quantity,amount,order_date"


def make_order(
    order_id,
    customer_id=1,
    product_id=101,
    quantity=1,
    amount=10.0,
    day="2025-01-10",
    **overrides,
) -> dict:
    values = {
        "order_id": order_id,
        "customer_id": customer_id,
        "product_id": product_id,
        "quantity": quantity,
    }
    dates = {
        "order_date": day and date.fromisoformat(day),
        "created_at": datetime(2025, 6, 1),
    }
    return {**values, "amount": amount, **dates, **overrides}


def delivery(files: Mapping[str, Sequence[dict]]) -> list[dict]:
    return [
        {**row, "file_name": name, "line_no": n}
        for name, rows in files.items()
        for n, row in enumerate(rows, 2)
    ]


def write(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables and return the directory path. Tables not provided are written empty."""
    for name in SOURCE_TABLES:
        write_part_file(folder, name, tables.get(name, []))
    return str(folder)


def write_part_file(folder: Path | str, table_name: str, rows: Sequence[dict]) -> Path:
    """Append a Parquet part file to a source table and return its path."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(SOURCE_TABLES[table_name])
    )
    if table_name == "incremental_orders":
        arrow_table = arrow_table.drop_columns("file_name")
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(arrow_table, part_path)
    return part_path


def backdate(path: Path, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


def write_landing_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files with the given lines to the landing directory and return its path."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines), encoding="utf-8", newline="")
    return str(folder)


SMALL_SHOP = {
    "customers": [
        {
            "customer_id": customer_id,
            "name": f"Customer {customer_id}",
            "segment": segment,
            "country": "Nowhere",
        }
        for customer_id, segment in enumerate(
            ["Consumer", "Corporate", "Consumer", "Small Business", "Corporate"], 1
        )
    ],
    "products": [
        {
            "product_id": product_id,
            "product_name": name,
            "category": "Office",
            "price": 100.0,
        }
        for product_id, name in enumerate(
            ["Laptop", "Keyboard", "Chair", "Desk", "Monitor"], 101
        )
    ],
    "incremental_orders": [
        make_order("1001", 1, 101, 1, 1200.0, "2025-01-10"),
        make_order("1002", 2, 102, 2, 200.0, "2025-01-11"),
        make_order("1003", 3, 103, 1, 350.0, "2025-01-12"),
        make_order("1004", 4, 104, 1, 500.0, "2025-01-13"),
        make_order("1005", 5, 105, 2, 1400.0, "2025-01-14"),
        make_order("1006", 1, 102, 1, 100.0, "2025-01-15"),
        make_order("1007", 3, 101, 1, 1200.0, "2025-01-16"),
        make_order("6", 2, 103, 1, 1200.0, "2026-05-11"),
        make_order("7", 1, 105, 2, 300.0, "2026-05-11"),
    ],
}

# Deliberately malformed files, plus well-formed files covering every layout.
EDGE_CASE_FILES = {
    "a.csv": [
        HEADER,
        "1,1,101,2,10.5,2025-01-10",
        "",
        "1,1,101,2,10.5,2025-01-10",
        ",,,,,",
        "short,2",
    ],
    "b.csv": [
        "\N{ZERO WIDTH NO-BREAK SPACE}order_date,note,amount,quantity,product_id,customer_id,order_id\r",
        '2024-02-29,"a, ""b""",9,2.5,3.5,17.0," x,""y"" "\r',
        "\r",
    ],
    "c.csv": [
        '"order_id","customer_id","product_id","quantity","unit_price","amount","order_date"',
        '"back\\","","-2.5","0","junk","-0.10",""',
        "1,9007199254740993,2,0.4,1,2,2025-01-11",
    ],
    "d.csv": [HEADER],
    "e.csv": [
        HEADER,
        "2,1,1,1,1,2025-01-10,",
        "3,1e3,1,1,1,x",
        "4,1,1,3000000000,1,",
        "5,1,1,1, 1,",
        "6,1,1,1,1,2025-02-30",
        "7,1,1,1,1,2025-1-5",
        "8,1,1,1,1,2025-01-05",
    ],
    "f.csv": [
        "order_id,customer_id,product_id,quantity,total,order_date",
        "9,x,1,1,1,2025-01-10",
    ],
    "g.CSV": [HEADER, "10,1,1,1,1,2025-01-10"],
    "h.csv.tmp": ["half a line"],
    "é.csv": [HEADER, "1,2,2,2,2,2025-01-12", "11,2,2,-2,-2,2025-01-12"],
}


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small source tables with nulls, duplicates, ties, refunds, skewed keys and edge-case strings."""
    rng = random.Random(seed)
    pick = rng.choice
    texts = [
        None,
        "",
        "a",
        "A",
        "a ",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "～",
        "\U0001f600",
        'say "hi",\nthere',
    ]
    start = datetime(2024, 10, 1)

    def random_id() -> int | None:
        return pick([1, 1, 1, None, *range(2, 9)])

    def random_order() -> dict:
        return {
            "order_id": pick(
                [
                    None,
                    "",
                    "007",
                    "7 ",
                    "X",
                    "x",
                    "hot",
                    "hot",
                    *[str(rng.randrange(90))] * 10,
                ]
            ),
            "customer_id": random_id(),
            "product_id": random_id(),
            "unit_price": pick([None, 3.0]),
            "quantity": pick([None, 0, -1, 1, 1, 2, 3]),
            "amount": pick(
                [
                    None,
                    0.0,
                    -10.0,
                    -45.0,
                    10.0,
                    10.0,
                    8.0,
                    0.1,
                    0.2,
                    19.99,
                    0.0004,
                    120.0,
                ]
            ),
            "order_date": pick(
                [None, *[start.date() + timedelta(days=rng.randrange(0, 400, 7))] * 9]
            ),
            "created_at": start
            + timedelta(
                days=24 * rng.randrange(19),
                hours=pick([0, 48, 49]),
                minutes=pick([0, 1]),
            ),
        }

    def random_customer() -> dict:
        return {
            "customer_id": random_id(),
            "name": pick(texts),
            "segment": pick(texts[:5]),
            "country": pick(texts[:2]),
        }

    def random_product() -> dict:
        names = {"product_name": pick(texts), "category": pick(texts[:4])}
        return {"product_id": random_id(), **names, "price": pick([None, 0.0, 5.0])}

    def random_request(index: int) -> dict:
        tools = [
            "top_products",
            "\xa0monthly_revenue\n",
            "anomalies_sales\t",
            "revenue_by_segment",
            "Top_Products",
            "",
        ]
        offset = timedelta(
            days=pick([0, 30]),
            minutes=30 * rng.randrange(12),
            microseconds=pick([0, 0, 1]),
        )
        return {
            "request_id": index * 37 % 101,
            "session_id": pick(["default", "default", "Default", "s1", ""]),
            "asked_at": start + offset,
            "question": pick(
                [
                    "",
                    "PRODUCTIVITY by Segment",
                    "top\nproducts?",
                    "Anomalías",
                    "İ ségment",
                    "how are we",
                ]
            ),
            "planner_reply": pick(
                [None, *[",".join(rng.choices(tools, k=rng.randrange(6)))] * 5]
            ),
            "analyst_status": pick(["ok", "ok", "quota", "error"]),
            "analyst_reply": pick(texts),
        }

    orders = [random_order() for _ in range(300)]
    orders += orders[:10]
    int_id_orders = [
        {**row, "order_id": int(row["order_id"])}
        for row in orders
        if str(row["order_id"]).strip().isdigit()
    ]
    unchanged_customers = [random_customer() for _ in range(6)]
    file_names = [
        "a.csv",
        "B.csv",
        "b.csv",
        "c.csv",
        "é.csv",
        "～.csv",
        "\U0001f600.csv",
    ]
    return {
        "incremental_orders": orders,
        "daily_orders": delivery(
            {
                name: [random_order() for _ in range(rng.randrange(1, 50))]
                for name in file_names
            }
        ),
        "order_file_lines": [
            {"file_name": name, "line_no": line_no, "line": line}
            for name, lines in EDGE_CASE_FILES.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "processed_files": [
            {"file_name": name} for name in ("b.csv", "b.csv", "gone.csv")
        ],
        "customers": [
            {"customer_id": 2, "name": "", "segment": ""},
            *(random_customer() for _ in range(9)),
        ],
        "customer_exports": [
            {**row, "export_date": date(2025, month, 5)}
            for month in (1, 3, 6, 9)
            for row in [
                *rng.sample(unchanged_customers, 5),
                random_customer(),
                random_customer(),
            ]
        ],
        "products": [random_product() for _ in range(9)],
        "order_snapshot": [
            *int_id_orders[::2],
            *int_id_orders[:5],
            *[{**orders[0], "order_id": order_id} for order_id in (None, -5)],
        ],
        "ask_requests": [random_request(index) for index in range(100)],
        "events": [
            {
                "ts": pick(
                    [None, *[start + timedelta(hours=4 * rng.randrange(18))] * 9]
                ),
                "user_id": random_id(),
                "event_type": pick(["view", "view", "click", "purchase", "View", None]),
            }
            for _ in range(300)
        ],
    }
