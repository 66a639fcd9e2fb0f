"""Documents made from requests: invoices, bills, expenses and purchase orders.

One log holds the requests for all four kinds.  It is partitioned once; there repeats are
dropped, requests are judged, and the numbers of every kind of document and of their
lines are counted side by side, each after the last one stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dedupe import drop_repeats
from hearthbook.functions.ids import key_bounds, prefix_offsets
from hearthbook.functions.money import MONEY, WORK, percent_of, round_doc
from hearthbook.sources.tables import QTY, RATE, Tables

INVOICE, BILL, EXPENSE, ORDER = KINDS = ("invoice", "bill", "expense", "purchase_order")

DEFAULT_TERMS = "Payment due within 30 days."


def last_numbers(t: Tables, kinds: tuple[str, ...] = KINDS) -> dict[str, int]:
    """The largest stored id of each kind, and of its lines."""
    columns = {INVOICE: ("invoices", "invoice_id", "items.item_id"), BILL: ("bills", "bill_id", "items.item_id"),
               EXPENSE: ("expenses", "expense_id", None), ORDER: ("purchase_orders", "po_id", "lines.po_item_id")}
    last = {}
    for kind in kinds:
        table, key, line = columns[kind]
        last[kind] = t[table].agg(F.max(key)).first()[0] or 0
        if line:
            last[f"{kind}_line"] = t[table].agg(F.max(F.array_max(line))).first()[0] or 0
    return last


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _none(c: str) -> Column:
    """An id that is missing or 0."""
    return F.coalesce(F.col(c), F.lit(0)) == 0


def reject_reason() -> Column:
    """The first rule that a request breaks, null if none."""
    kind = F.col("kind")
    no_items = F.coalesce(F.size("items"), F.lit(0)) <= 0
    bad_line = F.exists("items", lambda x: x.isNull() | x["quantity"].isNull() | x["unit_price"].isNull())
    return (F.when(kind == EXPENSE, F.when(_blank("category"), F.lit("no_category"))
                   .when(F.col("amount").isNull(), F.lit("no_amount")))
            .when((kind == INVOICE) & _none("customer_id"), F.lit("no_customer"))
            .when(kind.isin(BILL, ORDER) & _none("supplier_id"), F.lit("no_supplier"))
            .when(kind.isin(INVOICE, BILL, ORDER) & no_items, F.lit("no_items"))
            .when(kind.isin(INVOICE, BILL) & bad_line, F.lit("bad_line"))
            .when(~F.coalesce(kind.isin(*KINDS), F.lit(False)), F.lit("unknown_kind")))


def numbered_requests(new_documents: DataFrame, last: dict[str, int], kinds: tuple[str, ...] = KINDS,
                      after: int | None = None) -> DataFrame:
    """Distinct requests with ``reason``, or ``doc_id`` and ``last_line`` if that is null.

    ``doc_id`` continues each kind's stored ids without gaps by ascending ``seq``, and
    lines get the ids after ``last_line``.  With ``after``, requests up to that ``seq`` have been
    handled before and are left out.
    """
    bounds = key_bounds(new_documents, "seq")
    requests = new_documents if kinds == KINDS else new_documents.where(F.col("kind").isin(*kinds))
    if after is not None:
        requests = requests.where(F.col("seq") > after)
    weights = {name: f"_{name}" for name in last}

    def judged(rows: DataFrame) -> DataFrame:
        rows = drop_repeats(rows, partitioned=True).withColumn("reason", reject_reason())
        for name, column in weights.items():
            own = F.col("reason").isNull() & (F.col("kind") == name.removesuffix("_line"))
            rows = rows.withColumn(column, F.when(own, F.size("items") if name.endswith("_line") else F.lit(1)).otherwise(0))
        return rows

    found = prefix_offsets(requests, "seq", weights, bounds=bounds, prepare=judged)

    def following(suffix: str, more: int) -> Column:
        chosen = [F.when(F.col("kind") == kind, F.col(f"{kind}{suffix}_before") + F.lit(last[f"{kind}{suffix}"] + more))
                  for kind in kinds if f"{kind}{suffix}" in last]
        return F.when(F.col("reason").isNull(), F.coalesce(*chosen, F.lit(None).cast("long")))

    return found.select(*new_documents.columns, "reason", following("", 1).alias("doc_id"), following("_line", 0).alias("last_line"))


def _of(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where((F.col("kind") == kind) & F.col("reason").isNull())


def _text(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c)).alias(c)


def _id(c: str) -> Column:
    return F.when(F.col(c) != 0, F.col(c)).alias(c)


def _date() -> Column:
    return F.coalesce("doc_date", F.to_date("at"))


def _priced(requests: DataFrame, discount: Column) -> DataFrame:
    """Exact ``_sub``, ``_tax`` and ``_total`` of the lines less a discount."""
    amount = lambda x: x["quantity"] * x["unit_price"]
    rate = F.coalesce("tax_rate", F.lit(0).cast(RATE))
    return (requests.withColumn("_sub", F.aggregate("items", F.lit(0).cast(WORK), lambda sum_, x: (sum_ + amount(x)).cast(WORK)))
            .withColumn("_discount", discount.cast(MONEY))
            .withColumn("_tax", percent_of(F.col("_sub") - F.col("_discount"), rate))
            .withColumn("_total", F.col("_sub") - F.col("_discount") + F.col("_tax")))


def _lines() -> Column:
    """Lines as documents store them."""
    return F.transform("items", lambda x, i: F.struct(
        (F.col("last_line") + i + 1).alias("item_id"), x["description"].alias("description"), x["quantity"].alias("quantity"),
        x["unit_price"].alias("unit_price"), round_doc(x["quantity"] * x["unit_price"]).alias("subtotal"))).alias("items")


def new_invoices(requests: DataFrame) -> DataFrame:
    """Draft invoices: the lines less a discount, taxed after it; each amount is rounded once."""
    priced = _priced(_of(requests, INVOICE), F.coalesce("discount_amount", F.lit(0)))
    return priced.select(
        F.col("doc_id").alias("invoice_id"), "seq", F.format_string("INV-%04d", "doc_id").alias("invoice_number"), "customer_id",
        _id("sale_id"), F.lit("draft").alias("status"), _date().alias("issue_date"), "due_date",
        round_doc(F.col("_sub")).alias("subtotal"), round_doc(F.col("_tax")).alias("tax_amount"),
        F.col("_discount").alias("discount_amount"), round_doc(F.col("_total")).alias("total_amount"),
        F.lit(0).cast(MONEY).alias("amount_paid"), _text("notes"),
        F.when(_blank("terms"), F.lit(DEFAULT_TERMS)).otherwise(F.col("terms")).alias("terms"), "created_by",
        F.col("at").alias("created_at"), F.size("items").alias("line_count"), _lines())


def new_bills(requests: DataFrame) -> DataFrame:
    """Draft bills of suppliers: the taxed lines; each amount is rounded once."""
    return _priced(_of(requests, BILL), F.lit(0)).select(
        F.col("doc_id").alias("bill_id"), "seq", F.format_string("BILL-%04d", "doc_id").alias("bill_number"), "supplier_id",
        _id("po_id"), _text("supplier_ref"), F.lit("draft").alias("status"), _date().alias("issue_date"), "due_date",
        round_doc(F.col("_sub")).alias("subtotal"), round_doc(F.col("_tax")).alias("tax_amount"),
        round_doc(F.col("_total")).alias("total_amount"), F.lit(0).cast(MONEY).alias("amount_paid"), _text("notes"),
        "created_by", F.col("at").alias("created_at"), F.size("items").alias("line_count"), _lines())


def new_expenses(requests: DataFrame) -> DataFrame:
    """Expenses, paid in cash unless the request says otherwise."""
    tax = percent_of(F.col("amount"), F.coalesce("tax_rate", F.lit(0).cast(RATE)))
    return _of(requests, EXPENSE).select(
        F.col("doc_id").alias("expense_id"), "seq", F.format_string("EXP-%04d", "doc_id").alias("expense_number"), "category",
        _text("payee"), _id("supplier_id"),
        F.when(_blank("payment_method"), F.lit("cash")).otherwise(F.col("payment_method")).alias("payment_method"),
        _date().alias("expense_date"), "amount", round_doc(tax).alias("tax_amount"),
        round_doc(F.col("amount") + tax).alias("total_amount"), _text("reference"), _text("notes"),
        F.when(_blank("status"), F.lit("paid")).otherwise(F.col("status")).alias("status"), "created_by",
        F.col("at").alias("created_at"))


def new_order_lines(requests: DataFrame) -> DataFrame:
    """One row per line of the new draft orders, as requested; nothing is received yet."""
    lines = _of(requests, ORDER).select(
        F.col("doc_id").alias("po_id"), "seq", "supplier_id", F.lit("draft").alias("status"), _text("notes"), "created_by",
        F.col("at").alias("created_at"), "last_line", F.posexplode("items").alias("_at", "_line"))
    return lines.select(
        "po_id", (F.col("_at") + 1).alias("line_no"), "seq", "supplier_id", "status", "notes", "created_by", "created_at",
        F.when(F.col("_line.inventory_item_id") != 0, F.col("_line.inventory_item_id")).alias("inventory_item_id"),
        F.col("_line.description").alias("description"), F.col("_line.quantity").alias("quantity"),
        F.col("_line.unit_price").alias("unit_cost"), F.lit(0).cast(QTY).alias("received_quantity"),
        (F.col("last_line") + F.col("_at") + 1).alias("po_item_id"))


def new_orders(requests: DataFrame) -> DataFrame:
    """Headers of the new draft orders."""
    return _of(requests, ORDER).select(
        F.col("doc_id").alias("po_id"), "seq", "supplier_id", F.lit("draft").alias("status"), _text("notes"), "created_by",
        F.col("at").alias("created_at"))
