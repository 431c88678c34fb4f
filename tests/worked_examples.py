"""Small synthetic inputs and hand-calculated expected results for each audit and report."""

from datetime import date
from math import log, sqrt
from typing import NamedTuple

from tests.support import product, make_sale, store

JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)
JAN_5, JAN_6 = date(2024, 1, 5), date(2024, 1, 6)

_COLUMN_ALIASES = {
    "who": "customer_id",
    "item": "product_id",
    "units": "quantity_sold",
    "price": "price_per_unit",
    "day": "transaction_date",
    "seller": "salesperson_id",
    "paid": "payment_method",
    "at": "store_id",
}


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]


def make_example_sale(transaction_id: str | None = "T1", **overrides: object) -> dict:
    """Build a sale record, applying ``overrides`` keyed by column alias.

    The default is a cash sale of one unit of P1 for 10, by E1 to C1 in store S1 on 2024-01-05.
    """
    raw_values = {
        alias: None if value is None else str(value)
        for alias, value in overrides.items()
    }
    return make_sale(
        transaction_id,
        **{_COLUMN_ALIASES[alias]: text for alias, text in raw_values.items()}
    )


def make_delivery_rows(batch_no: int, *sales: dict) -> list[dict]:
    return [
        row | {"batch_no": batch_no, "received_on": date(2024, 1, 13)} for row in sales
    ]


def make_export_rows(export_date: date, *products: dict) -> list[dict]:
    return [row | {"export_date": export_date} for row in products]


def make_feed_lines(file_id: int, *lines: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "request_id": 9, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def example(*expected: tuple, **tables: list[dict]) -> Example:
    return Example(tables, list(expected))


_EXPORTS = [
    *make_export_rows(JAN, product(), product("P2"), product("P3", orig_price="0")),
    *make_export_rows(FEB, product(orig_price=" 1e1"), product("P3", orig_price="5")),
    *make_export_rows(
        MAR, product(), product(orig_price="120"), product("P2", orig_price="11")
    ),
]
_KETTLE = ("Kettle", "Kitchen", "U1")
