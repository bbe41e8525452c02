"""Synthetic order data for tests, including intentionally malformed text."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordertide.operators.features import STANDARD_ROLES, add_features
from ordertide.sources import feeds
from ordertide.sources.order_export import STANDARD_HEADER

HEADER = ",".join(STANDARD_HEADER)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_EDGE_CASE_STRINGS = [
    *["Toys", "toys", " Toys", "", "Unknown", "NA", 'a "b", c'],
    *["\xe9", "e\u0301", "\uff5e", "\U0001f600", None],
]
_SPECIAL_CHAR_STRINGS = [
    "\tKite ",
    "\xa0Kite\u3000",
    " ",
    "a\r\nb",
    "a\rb",
    "\\",
    '\\"',
    "#x",
    "\x00",
    "\x1f~",
]
_DATE_TEXTS = [
    *[
        "3/7/2022 9:05",
        "03/07/2022 09:05",
        "2022-03-07T09:05:00",
        "\t2022-3-7",
        "2022-04-30\xa0",
    ],
    *["2/29/2020", "9/11/2022", "2/29/2021", "31/12/2023"],
    *["1/1/2022 24:00", "1/1/2022 9:60", "0/1/2022"],
    *[
        "12/31/1677",
        "1/1/1678",
        "2261-12-31 23:59:59",
        "2262-01-01",
        "2022-03-07 09:05",
        "",
        None,
    ],
    *[
        "2022-03-07 09:05:60",
        "3/7/22",
        "2022-03-07T09:05:00Z",
        "pending",
        "3/17/2022  9:05",
    ],
]
_NUMBER_TEXTS = [
    *[
        "-0",
        "007",
        '"12"',
        "1.005",
        "-0.0",
        "",
        "NA",
        '"NULL"',
        " 5",
        "+5",
        "5.",
        ".5",
        "1e3",
    ],
    *['"12,50"', "3 pcs", "9" * 19, "-", "Infinity", "1.2.3", "\xb2"],
]
_FIELD_TEXTS = [
    *[
        "Toys",
        " Toys\xa0",
        '"a, b"',
        '"say ""hi"""',
        '""',
        '""""',
        "n/a",
        "None ",
        "caf\xe9",
        "\\",
    ],
    *['"a\\"', "\x85", "\x00", '",,"', "#N/A"],
]
_MALFORMED_FIELDS = ['a"b', '"a', '"a"b', ' "a"', '"a" ', '"""', "a\rb", '"a\nb"']
_UPLOAD_HEADERS = [
    " Order Date ,Ship Date,Product Type,MARKET,Sales$,Quantity,Profit",
    '"Date of Order",Ship Mode,"Category, main",Depot Capacity,Net  Amount,\tUnits\xa0,Profit \xa3',
    "#,Order-Date,Product Sales,%,Sales $,Sales %,NA",
    'Booked,Article,"Zo""ne",,Total',
    'Order Date,"Sales',
    " ",
]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_order_line(
    ordered: str | None = "2022-03-01", delay: float | None = 1, **overrides
) -> dict:
    """Build an order line with default values, shipped ``delay`` days after ``ordered``."""
    order_date = ordered and at(ordered)
    has_ship_date = order_date and delay is not None
    return {
        "customer_id": 1,
        "sku_id": 1,
        "order_date": order_date,
        "ship_date": order_date + timedelta(days=delay) if has_ship_date else None,
        "ship_mode": "Ground",
        "product_type": "Toys",
        "product_name": "Kite",
        "market": "East",
        "country": "Eastland",
        "sales": 100,
        "quantity": 1,
        "profit": 10,
        "loaded_at": at("2025-01-01"),
        **overrides,
    }


def update(
    update_id: int, line_id: int, updated_at: str, cancels: bool = False, **overrides
) -> dict:
    update_metadata = {
        "update_id": update_id,
        "updated_at": at(updated_at),
        "is_cancelled": cancels,
    }
    return {
        **update_metadata,
        "line_id": line_id,
        "order_id": line_id,
        **make_order_line(**overrides),
    }


def make_upload(file_id: int, text: str) -> dict:
    return {
        "file_id": file_id,
        "file_name": f"upload_{file_id}.csv",
        "received_at": at("2025-01-01"),
        "content": text.encode("latin-1"),
    }


def make_landing_records(texts: list[str], first_record_no: int = 0) -> list[dict]:
    return [
        {
            "record_no": record_no,
            "file_name": "orders.csv",
            "content": text.encode("latin-1"),
        }
        for record_no, text in enumerate(texts, first_record_no)
    ]


def create_arrow_table(feed: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the feed's schema. Omitted line and order IDs use the row index."""
    columns = {}
    for name, data_type in (
        column.split() for column in feeds.SCHEMAS[feed].split(", ")
    ):
        defaults_to_index = name in ("line_id", "order_id")
        values = [
            row.get(name, index if defaults_to_index else None)
            for index, row in enumerate(rows)
        ]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def create_feed_df(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(feed, rows), feeds.SCHEMAS[feed])


def create_enriched_lines_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of order lines with derived feature columns."""
    return add_features(create_feed_df(spark, "order_history", rows), STANDARD_ROLES)


def write_file(path: Path, feed: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(feed, rows), path)
    return str(path)


def write_feeds(data_dir: Path, **rows_by_feed: list[dict]) -> str:
    """Write each feed as three Parquet files under ``data_dir``. Omitted feeds are written empty."""
    for feed in feeds.SCHEMAS:
        rows = create_arrow_table(feed, rows_by_feed.get(feed, [])).to_pylist()
        for part in range(3):
            path = Path(feeds.feed_path(data_dir, feed)) / f"part-{part}.parquet"
            write_file(path, feed, rows[part::3])
    return str(data_dir)


def generate_edge_case_feeds(seed: int = 7, size: int = 600) -> dict[str, list[dict]]:
    """Generate all feeds with low cardinality to produce many ties, duplicates, nulls and hot keys."""
    rng = random.Random(seed)
    updates = [
        {
            "update_id": update_id,
            "updated_at": at(f"2024-01-0{rng.randint(1, 3)}"),
            "is_cancelled": rng.random() < 0.25,
            "line_id": rng.choice(
                [5, rng.randrange(size), rng.randrange(size + size // 3)]
            ),
            **_generate_edge_case_line(rng),
            **rng.choice([{}, {}, {"product_name": f"New {rng.randrange(9)}"}]),
        }
        for update_id in range(size // 2)
    ]
    csv_lines = [_generate_csv_line(rng, "iiddtttttnnnnnt") for _ in range(size)] + [
        HEADER,
        "",
        " ",
        ",",
    ]
    return {
        "order_history": [_generate_edge_case_line(rng) for _ in range(size)],
        "order_updates": _shuffle_with_duplicates(rng, updates),
        "raw_orders": _shuffle_with_duplicates(rng, _generate_raw_orders(rng, size)),
        "order_csv": make_landing_records(_shuffle_with_duplicates(rng, csv_lines)),
        "partner_files": [
            make_upload(file_id, _generate_upload_text(rng))
            for file_id in range(size // 10)
        ],
        "plan_entries": [
            _generate_plan_entry(rng, entry_id) for entry_id in range(size // 3)
        ],
    }


def _generate_edge_case_line(rng: random.Random) -> dict:
    month_offset = rng.choice([*range(17), 19, 32, 32, 32])
    base_date = datetime(
        2020 + month_offset // 12, month_offset % 12 + 1, rng.choice([1, 3, 11, 28])
    )
    order_date = rng.choice([base_date] * 40 + [at("1969-12-31")]) + rng.choice(
        [
            timedelta(),
            timedelta(hours=9, milliseconds=500),
            timedelta(days=1, microseconds=-1),
        ]
    )
    ship_delay = timedelta(
        rng.choice([-1, 0, 1, 3, 4, 4, 6, 90]), microseconds=rng.randint(-1, 1)
    )
    return {
        "order_id": rng.randrange(150),
        "customer_id": rng.choice([None, 1, 1, -2, rng.randrange(40)]),
        "sku_id": rng.choice([None, 1, 1, 0, rng.randrange(60)]),
        "order_date": rng.choice([order_date] * 9 + [None]),
        "ship_date": rng.choice([order_date + ship_delay] * 9 + [None]),
        "ship_mode": rng.choice(_EDGE_CASE_STRINGS[:2] + [None]),
        "product_type": rng.choice(_EDGE_CASE_STRINGS[:4] + [None]),
        "product_name": rng.choice(_EDGE_CASE_STRINGS),
        "market": rng.choice(_EDGE_CASE_STRINGS[-4:]),
        "country": rng.choice(["", None]),
        "sales": rng.choice(
            [None, 0, 0.07, 10, 10, -10, 12.25, 800, rng.randrange(90000) / 100]
        ),
        "quantity": rng.choice([None, 0, 1, 1, 2, -3, 40, rng.randrange(9)]),
        "profit": rng.choice([None, 0, -1, 1, 2.45, -0.01, rng.randrange(5000) / 100]),
        "loaded_at": at("2025-01-01"),
    }


def _generate_raw_orders(rng: random.Random, size: int) -> list[dict]:
    amounts = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -0.0,
        12.5,
        -3.25,
        1e-9,
    ]
    rows = []
    for line_id in count():
        if len(rows) >= size:
            return rows
        row = {"line_id": line_id, "order_id": line_id // 3}
        row |= {name: rng.choice(_DATE_TEXTS) for name in ("order_date", "ship_date")}
        for name in (
            "ship_mode",
            "product_type",
            "product_name",
            "market",
            "country",
            "note",
        ):
            row[name] = rng.choice(_EDGE_CASE_STRINGS + _SPECIAL_CHAR_STRINGS)
        for name in ("sales", "profit", "discount_rate"):
            row[name] = rng.choice([rng.choice(amounts), rng.randrange(9000) / 100])
        row |= {
            name: rng.choice([None, 0, 1, 2, 7, -4])
            for name in ("quantity", "lead_time")
        }
        swapped = {"market": row["country"], "country": row["market"]}
        variants = [
            {"market": f"{row['market']}\t"},
            {"sales": rng.choice(amounts)},
            swapped,
        ]
        rows += [row, *[row | variant for variant in variants if rng.random() < 0.15]]


def _generate_csv_line(rng: random.Random, type_codes: str) -> str:
    """Generate a CSV line of mostly valid fields: integer (i), number (n), date (d) or text (t)."""
    dates = [text or "" for text in _DATE_TEXTS]
    fields = []
    for type_code in type_codes:
        if type_code in "in":
            use_valid_number = rng.random() < 0.9
            fields.append(
                str(rng.randrange(500))
                if use_valid_number
                else rng.choice(_NUMBER_TEXTS)
            )
        else:
            candidates = dates if type_code == "d" else _FIELD_TEXTS
            fields.append(
                rng.choice(candidates if rng.random() < 0.98 else _MALFORMED_FIELDS)
            )
    field_count = rng.choice(
        [len(type_codes)] * 8 + [rng.randrange(len(type_codes)), len(type_codes) + 1]
    )
    return ",".join([*fields, ""][:field_count])


def _generate_upload_text(rng: random.Random) -> str:
    records = [
        _generate_csv_line(rng, "ddttnnn") for _ in range(rng.choice([0, 1, 4, 25]))
    ]
    lines = [
        *rng.choice([[], [""]]),
        rng.choice(_UPLOAD_HEADERS),
        *_shuffle_with_duplicates(rng, records),
    ]
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    return rng.choice([text] * 6 + [text[:-1], "", "\r\n\n"])


def _generate_plan_entry(rng: random.Random, entry_id: int) -> dict:
    return {
        "entry_id": entry_id,
        "plan_line_id": rng.choice([0, rng.randrange(90)]),
        "issued_at": at(f"2019-12-0{rng.randint(1, 2)}"),
        "plan_year": rng.choice([2020, 2030]),
        "plan_quarter": rng.randint(1, 4),
        "product_type": rng.choice(["Toys", "Aquarium", None]),
        "market": rng.choice(_EDGE_CASE_STRINGS[-2:]),
        "planned_sales": rng.choice([None, 0, 500.25]),
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list) -> list:
    """Return the rows shuffled, with a sample duplicated and the first row repeated many times."""
    rows_with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))
