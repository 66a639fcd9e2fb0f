"""Declared schemas of the back-office tables and a typed reader.

Money is ``decimal(18,2)``, unit prices and costs ``decimal(14,4)``,
quantities ``decimal(14,3)`` and tax rates in percent ``decimal(7,4)``.
Timestamps are UTC instants (``TimestampType`` under a UTC session).
Schemas are declared, never inferred: a file whose schema differs from the
declaration fails the load instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DecimalType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)
PRICE = DecimalType(14, 4)
QTY = DecimalType(14, 3)
RATE = DecimalType(7, 4)


def _s(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


L, S, B, D, TS, I = LongType(), StringType(), BooleanType(), DateType(), TimestampType(), IntegerType()

SALE_LINE = _s(("product_id", L), ("description", S), ("quantity", QTY), ("unit_price", PRICE))
DOC_LINE = _s(("item_id", L), ("description", S), ("quantity", QTY), ("unit_price", PRICE),
              ("subtotal", MONEY))
PO_LINE = _s(("po_item_id", L), ("inventory_item_id", L), ("description", S), ("quantity", QTY),
             ("unit_cost", PRICE), ("received_quantity", QTY))

SCHEMAS: dict[str, StructType] = {
    "accounts": _s(("account_id", L), ("system_key", S), ("account_type", S), ("name", S)),
    "products": _s(("product_id", L), ("name", S), ("category_id", L), ("price", PRICE),
                   ("cost", PRICE), ("barcode", S), ("unit", S), ("image_url", S),
                   ("is_active", B), ("created_at", TS), ("updated_at", TS)),
    "stock_items": _s(("item_id", L), ("name", S), ("category", S), ("unit", S),
                      ("quantity_on_hand", QTY), ("reorder_threshold", QTY), ("unit_cost", PRICE),
                      ("updated_at", TS)),
    "customers": _s(("customer_id", L), ("full_name", S), ("email", S), ("phone", S),
                    ("address", S), ("notes", S), ("loyalty_points", L), ("total_spent", MONEY),
                    ("visit_count", L), ("is_active", B), ("created_at", TS), ("updated_at", TS)),
    "suppliers": _s(("supplier_id", L), ("name", S), ("contact_name", S), ("email", S),
                    ("phone", S), ("address", S), ("payment_terms", S), ("is_active", B),
                    ("created_at", TS)),
    "sale_requests": _s(("seq", L), ("at", TS), ("created_by", L), ("customer_id", L),
                        ("payment_method", S), ("discount_amount", MONEY), ("tax_rate", RATE),
                        ("notes", S), ("items", ArrayType(SALE_LINE, True))),
    "invoices": _s(("invoice_id", L), ("invoice_number", S), ("customer_id", L), ("sale_id", L),
                   ("status", S), ("issue_date", D), ("due_date", D), ("subtotal", MONEY),
                   ("tax_amount", MONEY), ("discount_amount", MONEY), ("total_amount", MONEY),
                   ("amount_paid", MONEY), ("notes", S), ("terms", S), ("created_by", L),
                   ("created_at", TS), ("updated_at", TS), ("items", ArrayType(DOC_LINE, True))),
    "bills": _s(("bill_id", L), ("bill_number", S), ("supplier_id", L), ("po_id", L),
                ("supplier_ref", S), ("status", S), ("issue_date", D), ("due_date", D),
                ("subtotal", MONEY), ("tax_amount", MONEY), ("total_amount", MONEY),
                ("amount_paid", MONEY), ("notes", S), ("created_by", L), ("created_at", TS),
                ("updated_at", TS), ("items", ArrayType(DOC_LINE, True))),
    "purchase_orders": _s(("po_id", L), ("supplier_id", L), ("status", S), ("notes", S),
                          ("created_by", L), ("created_at", TS), ("updated_at", TS),
                          ("lines", ArrayType(PO_LINE, True))),
    "doc_requests": _s(("seq", L), ("at", TS), ("created_by", L), ("kind", S), ("doc_id", L),
                       ("status", S), ("amount_paid", MONEY), ("due_date", D), ("notes", S),
                       ("supplier_ref", S)),
    "stock_moves": _s(("seq", L), ("at", TS), ("created_by", L), ("item_id", L),
                      ("change_amount", QTY), ("reason", S), ("note", S)),
    "expenses": _s(("expense_id", L), ("expense_number", S), ("category", S), ("payee", S),
                   ("supplier_id", L), ("payment_method", S), ("expense_date", D),
                   ("amount", MONEY), ("tax_amount", MONEY), ("total_amount", MONEY),
                   ("reference", S), ("notes", S), ("status", S), ("created_by", L),
                   ("created_at", TS), ("updated_at", TS)),
}

#: What reports, checks and snapshots of a whole data set cover.
TABLE_NAMES = tuple(SCHEMAS)

NEW_LINE = _s(("inventory_item_id", L), ("description", S), ("quantity", QTY), ("unit_price", PRICE))
SCHEMAS |= {
    "users": _s(("user_id", L), ("full_name", S), ("email", S), ("role_name", S), ("is_active", B),
                ("created_at", TS)),
    "staff": _s(("staff_id", L), ("full_name", S), ("position", S), ("department", S), ("phone", S),
                ("email", S), ("hire_date", D), ("employment_type", S), ("salary", MONEY),
                ("hourly_rate", MONEY), ("is_active", B), ("notes", S), ("updated_at", TS),
                ("attendance", ArrayType(_s(
                    ("attendance_id", L), ("date", D), ("clock_in", TS), ("clock_out", TS), ("status", S),
                    ("notes", S)), True)),
                ("shifts", ArrayType(_s(
                    ("shift_id", L), ("shift_date", D), ("start_time", TS), ("end_time", TS), ("title", S),
                    ("notes", S)), True)),
                ("payroll", ArrayType(_s(
                    ("payroll_id", L), ("period_start", D), ("period_end", D), ("basic_salary", MONEY),
                    ("allowances", MONEY), ("deductions", MONEY), ("notes", S), ("status", S),
                    ("paid_at", TS)), True)),
                ("leave_records", ArrayType(_s(
                    ("leave_id", L), ("leave_type", S), ("start_date", D), ("end_date", D), ("days", QTY),
                    ("reason", S), ("status", S), ("created_at", TS)), True)),
                ("documents", ArrayType(_s(
                    ("document_id", L), ("title", S), ("document_type", S), ("file_url", S), ("notes", S),
                    ("uploaded_at", TS)), True))),
    "new_documents": _s(("seq", L), ("at", TS), ("created_by", L), ("kind", S), ("customer_id", L),
                        ("supplier_id", L), ("sale_id", L), ("po_id", L), ("supplier_ref", S),
                        ("category", S), ("payee", S), ("payment_method", S), ("doc_date", D),
                        ("due_date", D), ("amount", MONEY), ("discount_amount", MONEY),
                        ("tax_rate", RATE), ("reference", S), ("notes", S), ("terms", S), ("status", S),
                        ("items", ArrayType(NEW_LINE, True))),
    "master_requests": _s(("seq", L), ("at", TS), ("created_by", L), ("kind", S), ("action", S),
                          ("customer_id", L), ("supplier_id", L), ("product_id", L), ("item_id", L),
                          ("staff_id", L), ("expense_id", L), ("name", S), ("contact_name", S),
                          ("email", S), ("phone", S), ("address", S), ("notes", S), ("payment_terms", S),
                          ("category", S), ("category_id", L), ("unit", S), ("price", PRICE),
                          ("cost", PRICE), ("barcode", S), ("quantity_on_hand", QTY),
                          ("reorder_threshold", QTY), ("position", S), ("salary", MONEY),
                          ("is_active", B), ("user_id", L), ("role_name", S), ("leave_id", L),
                          ("leave_type", S), ("start_date", D), ("end_date", D), ("days", QTY),
                          ("reason", S), ("status", S)),
}


class SchemaMismatch(ValueError):
    """A stored table does not have its declared schema."""


def _strip_nullability(dt: DataType) -> DataType:
    if isinstance(dt, StructType):
        return StructType([StructField(f.name, _strip_nullability(f.dataType), True)
                           for f in dt.fields])
    if isinstance(dt, ArrayType):
        return ArrayType(_strip_nullability(dt.elementType), True)
    return dt


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read one table of a data set folder with its declared schema.

    With ``check`` the Parquet footer schema is compared with the declaration
    first (a metadata read only) and a difference raises ``SchemaMismatch``.
    """
    schema = SCHEMAS[name]
    path = table_path(base, name)
    if check:
        found = _strip_nullability(spark.read.parquet(path).schema)
        if found != _strip_nullability(schema):
            raise SchemaMismatch(f"{name}: stored schema {found.simpleString()} "
                                 f"differs from declared {schema.simpleString()}")
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy, memoised access to the tables of one data set folder."""

    def __init__(self, spark: SparkSession, base: str, check: bool = True):
        # Timestamps are UTC instants; calendar days and times of day are UTC.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.base = base
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, self.check)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def load_tables(spark: SparkSession, base: str, names=TABLE_NAMES) -> DataFrame:
    """Typed scan of every table with its row count as stored (repeats included).

    Counting a Parquet table reads only footers, so this is cheap at any scale.
    """
    rows = None
    for name in names:
        df = read_table(spark, base, name).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        rows = df if rows is None else rows.unionByName(df)
    return rows
