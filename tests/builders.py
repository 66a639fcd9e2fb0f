"""Small hand-built tables with the declared schemas; unspecified columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hearthbook.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def sale_line(product_id, qty, price, description="item"):
    return {"product_id": product_id, "description": description, "quantity": d(qty),
            "unit_price": d(price)}


ACCOUNT_ROWS = [
    (1, "cash", "asset", "Cash"), (2, "bank", "asset", "Bank"),
    (3, "ar", "asset", "Accounts Receivable"), (4, "inventory", "asset", "Inventory"),
    (5, "ap", "liability", "Accounts Payable"), (6, "credit_card", "liability", "Credit Card"),
    (7, "sales_tax", "liability", "Sales Tax Payable"),
    (8, "sales_income", "income", "Sales Income"), (9, "discounts", "income", "Discounts"),
    (10, "cogs", "expense", "Cost of Goods Sold"),
    (11, "expense_supplies", "expense", "Supplies"), (12, "expense_other", "expense", "Other"),
    (13, None, "expense", "Rent"), (14, None, "income", "Rent"),
]


def accounts(spark):
    return table(spark, "accounts", [dict(zip(["account_id", "system_key", "account_type",
                                               "name"], r)) for r in ACCOUNT_ROWS])
