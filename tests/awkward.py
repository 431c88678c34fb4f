"""Small raw tables full of nulls, repeats, ties and junk, with one hot value in every column.

All values, including the deliberately corrupted ones, are made up for the tests.
"""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.sources.raw import PRODUCT_COLUMNS, SALES_COLUMNS, STORE_COLUMNS

_FILES_PER_TABLE = 3

# The first value of each list is the hot one.
_SALE_VALUES = {
    "transaction_id": [
        "T0",
        None,
        "",
        " ",
        " T1",
        "t1",
        *[f"T{n}" for n in range(1, 90)],
    ],
    "customer_id": [
        "WALK-IN",
        None,
        "",
        "c1",
        "C1 ",
        "\tC1",
        *[f"C{n}" for n in range(9)],
    ],
    "product_id": [
        "P01",
        None,
        "",
        "PO1",
        "p01",
        " P02",
        "P02",
        "P03",
        "P04",
        "P05",
        "P06",
        "P99",
    ],
    "quantity_sold": [
        "1",
        None,
        "",
        "0",
        "-2",
        "+3",
        " 2 ",
        "2",
        "4",
        "two",
        "1.0",
        "2147483648",
    ],
    "price_per_unit": [
        *[
            "10.00",
            None,
            "",
            "0",
            "-10",
            "9.995",
            "1e1",
            ".5",
            "12.",
            "11.25",
            "8.40",
            "1000",
        ],
        *["NaN", "$10", "10,5", "1e16", "99.99", "250"],
    ],
    "transaction_date": [
        *[
            "12/31/23",
            None,
            "2/30/24",
            " 1/5/24",
            "1/5/2024",
            "01/05/24",
            "1/5/24",
            "12/1/23",
        ],
        *["2/29/24", "4/16/24", "4/29/24", "12/31/69", "1/1/70"],
    ],
    "salesperson_id": ["E1", None, "", "E2", " E2", "e3"],
    "payment_method": [
        "Cash",
        None,
        "",
        " Cash",
        "cash",
        "Bank Transfer",
        "Bank Transfer",
    ],
    "store_id": [
        "S01",
        None,
        "",
        "SO1",
        "s01",
        "S02",
        "S02 ",
        "S03",
        "S0 3",
        "S04",
        "S99",
    ],
}
_PRODUCT_VALUES = {
    "product_name": ["Kettle", None, "", "kettle_", "Café", "Café", 'Pan, 12"', "🫖"],
    "product_category": [
        "Kitchen",
        None,
        "",
        "kitchen",
        " Kitchen ",
        "Garden",
        "Ｇarden",
    ],
    "supplier_id": ["U1", None, "", "U2"],
    "orig_price": ["10", None, "0", "-10", "99.995", "99.99", "300", "499.99", "n/a"],
}
_STORES = [
    ["S01", "Harbour", "West", "M1", "Manager One"],
    ["S01", "Harbour", "West", "M1", "Manager One"],
    ["SO1", "Harbour", " Midwest", "M1", "manager one"],
    ["S02", "Mill, North", "Midwest", "M2", None],
    [" S02", None, "Northeast", "M3", "Manager Three"],
    ["S03", "Quay", None, None, None],
    ["S04", "Park", "South", "", ""],
    ["S05", "Idle", "Southeast", "M4", "Manager Four"],
    [None, "Nameless", "west", "M5", "Manager Five"],
    ["", "Blank", "Southwest", "M2", "Manager Two"],
]

_SALES_HEADER = ",".join(SALES_COLUMNS)
_PRODUCT_HEADER = ",".join(PRODUCT_COLUMNS)
_SALE_LINE = "T1,C1,P01,2,10.5,1/5/24,E1,Cash,S01"
# Each call's dataset and mode, followed by its files.
_FEED_REQUESTS = [
    (
        "Store_Data",
        "hourly",
        ["Store ID,region,Store_Name", "S01,West", "  ,,x,y", "", '"S,2", '],
    ),
    ("Store_Data", None, ["store_id,region", "S01,West", "S01,Midwest", "007,"]),
    ("Sales_Data", "realtime", [_SALES_HEADER, _SALE_LINE, "", _SALES_HEADER]),
    ("Product_Data", "batch", [_PRODUCT_HEADER]),
    (
        "Sales_Data",
        "batch",
        [
            _SALES_HEADER,
            *[_SALE_LINE] * 20,
            "",
            '007,"",P02,+03,1.005,2/30/24,,"a ""b"", c",S01',
        ],
        [
            "Price per Unit, Transaction ID ,odd.`name`,,store_id,STORE_ID",
            "-7,008,1.5,x,S09,S01",
        ],
        [_SALES_HEADER],
    ),
    ("Sales_Data", None, [_SALES_HEADER, _SALE_LINE, f"{_SALE_LINE},"]),
    (
        "Product_Data",
        None,
        [_PRODUCT_HEADER, 'P01,"Pan, 12""",K,U1,1e1', 'P01,a\\"b,L,U1,"9'],
    ),
    (
        "Product_Data",
        "realtime",
        ["orig_price,product_id", "5,P02", "6", "7,P03,surplus"],
    ),
    (
        "Sales_Data",
        "realtime",
        [
            "store_id,quantity_sold,store_id",
            "S01,1,S02",
            "S01,1",
            ",,",
            " ",
            'x"y,"1"z',
        ],
        ["", "a line under an empty header"],
    ),
    ("Sales_Data", "realtime"),
    ("sales_data", "batch", [_SALES_HEADER, _SALE_LINE]),
    ("Returns_Data", "Batch"),
]


def tables() -> dict[str, pa.Table]:
    """Every raw table by name, the same on every call."""
    chance = random.Random(7)

    def draw(values: dict[str, list]) -> list:
        return [
            c[0] if chance.random() < 1 / 3 else chance.choice(c)
            for c in values.values()
        ]

    def catalogue(ids: list[str | None]) -> list[list]:
        return [[product_id, *draw(_PRODUCT_VALUES)] for product_id in ids]

    sales = [draw(_SALE_VALUES) for _ in range(500)]
    sales += sales[:40] + [[values[0] for values in _SALE_VALUES.values()]] * 60
    delivered = [draw(_SALE_VALUES) for _ in range(120)] + sales[20:60]
    batches = [chance.choice([2, 7]) for _ in delivered]

    products = catalogue(
        ["P01", "P02", "P02", "P02", "P03", "PO3", "P04", "P05", "P06", None, ""]
    )
    products += [
        products[0],
        *catalogue([f"Q{n}" for n in range(30)]),
        *[products[9]] * 12,
    ]
    relisted = (
        products[:1] + products[4:30] + catalogue(["P02", "P07", "P99", "Q25", "Q26"])
    )

    exports = {
        date(2023, 11, 1): products,
        date(2023, 12, 31): relisted,
        date(2024, 1, 3): products[:20] + catalogue(["P01", "P03"]),
    }
    export_dates = [day for day, listed in exports.items() for _ in listed]
    exported = [row for listed in exports.values() for row in listed]

    files = [
        (number, file)
        for number, call in enumerate(_FEED_REQUESTS)
        for file in call[2:]
    ]
    lines = [
        {
            "file_id": file_id,
            "line_no": 3 * place + 2,
            "request_id": request_id,
            "line_text": line,
        }
        for file_id, (request_id, file) in enumerate(files)
        for place, line in enumerate(file)
    ]
    chance.shuffle(lines)
    calls = [
        {
            "request_id": number,
            "dataset_name": name,
            "source_uri": "inbox",
            "ingestion_mode": mode,
        }
        for number, (name, mode, *_) in enumerate(_FEED_REQUESTS)
    ]
    return {
        "raw_sales": _make_string_table(SALES_COLUMNS, sales),
        "sales_increments": _make_string_table(SALES_COLUMNS, delivered)
        .append_column("batch_no", pa.array(batches, pa.int32()))
        .append_column(
            "received_on", pa.array([date(2024, 5, batch) for batch in batches])
        ),
        "raw_products": _make_string_table(PRODUCT_COLUMNS, products),
        "raw_products_next": _make_string_table(PRODUCT_COLUMNS, relisted),
        "product_exports": _make_string_table(PRODUCT_COLUMNS, exported).append_column(
            "export_date", pa.array(export_dates)
        ),
        "raw_stores": _make_string_table(STORE_COLUMNS, _STORES),
        "ingest_requests": pa.Table.from_pylist(calls),
        "feed_lines": pa.Table.from_pylist(lines),
    }


def write(by_name: dict[str, pa.Table], folder: Path) -> str:
    """Store each table as several files, so that it is read by several tasks."""
    for name, table in by_name.items():
        location = folder / f"{name}.parquet"
        location.mkdir()
        size = len(table) // _FILES_PER_TABLE + 1
        for part in range(_FILES_PER_TABLE):
            pq.write_table(
                table.slice(part * size, size), location / f"part-{part}.parquet"
            )
    return str(folder)


def _make_string_table(columns: list[str], rows: list[list]) -> pa.Table:
    return pa.table(
        [pa.array(values, pa.string()) for values in zip(*rows)], names=columns
    )
