"""Invoices (receivables) and bills (payables): one implementation for both.

A ``DocKind`` names the table, key, number and party columns of a kind.
Balances, effective status, summaries, per-party windows, creation postings,
payment updates and payment postings are written once over that description.

Open means a stored status that is neither 'paid' nor 'void' (exact), so
drafts are open and a NULL status is not.  Overdue means open with a due date
before ``as_of``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from hearthbook.functions.money import MONEY, balance_due, effective_status, is_open
from hearthbook.functions.scans import previous_value, running_totals
from hearthbook.functions.dedupe import drop_repeats
from hearthbook.operators.ledger import line, post_document_entries, explode_entries


@dataclass(frozen=True)
class DocKind:
    name: str            # 'invoice' or 'bill'
    table: str           # stored table
    key: str             # id column
    number: str          # document number column
    party: str           # customer_id or supplier_id
    party_table: str     # customers or suppliers
    update_kind: str     # doc_requests kind of updates
    delete_kind: str     # doc_requests kind of deletes
    payment_source: str  # source_type of payment entries


INVOICE = DocKind("invoice", "invoices", "invoice_id", "invoice_number", "customer_id",
                  "customers", "invoice_update", "invoice_delete", "invoice_payment")
BILL = DocKind("bill", "bills", "bill_id", "bill_number", "supplier_id",
               "suppliers", "bill_update", "bill_delete", "bill_payment")


def _as_of(as_of) -> Column:
    return F.lit(as_of) if not isinstance(as_of, Column) else as_of


def with_status(docs: DataFrame, as_of) -> DataFrame:
    """Add ``balance_due`` and ``effective_status``."""
    return (docs.withColumn("balance_due", balance_due(F.col("total_amount"), F.col("amount_paid")))
            .withColumn("effective_status",
                        effective_status(F.col("status"), F.col("due_date"), _as_of(as_of))))


def effective_status_all(invoices: DataFrame, bills: DataFrame, as_of) -> DataFrame:
    """Balance due and effective status of every invoice and bill."""
    out = []
    for kind, docs in ((INVOICE, invoices), (BILL, bills)):
        d = with_status(docs, as_of)
        out.append(d.select(F.lit(kind.name).alias("doc_kind"), F.col(kind.key).alias("doc_id"),
                            "status", "due_date", "balance_due", "effective_status"))
    return out[0].unionByName(out[1])


def stored_status_filter(docs: DataFrame, status: str | None) -> DataFrame:
    """Keep documents whose stored status equals ``status`` ('all' or None keeps all)."""
    if status is None or status == "all":
        return docs
    return docs.filter(F.col("status") == F.lit(status))


def list_invoices(invoices: DataFrame, customers: DataFrame, as_of,
                  status: str | None = None) -> DataFrame:
    d = with_status(stored_status_filter(invoices, status), as_of)
    c = customers.select("customer_id", F.col("full_name").alias("customer_name"),
                         F.col("email").alias("customer_email"),
                         F.col("phone").alias("customer_phone"))
    j = d.join(c, "customer_id", "left")
    return j.select("invoice_id", "invoice_number", "status", "effective_status", "issue_date",
                    "due_date", "subtotal", "tax_amount", "discount_amount", "total_amount",
                    "amount_paid", "balance_due", "customer_name", "customer_email",
                    "customer_phone", "created_by", "created_at")


def list_bills(bills: DataFrame, suppliers: DataFrame, purchase_orders: DataFrame, as_of,
               status: str | None = None) -> DataFrame:
    """Bills with supplier contact; ``po_id`` only when it names a stored order."""
    d = with_status(stored_status_filter(bills, status), as_of)
    s = suppliers.select("supplier_id", F.col("name").alias("supplier_name"),
                         F.col("email").alias("supplier_email"),
                         F.col("phone").alias("supplier_phone"))
    po = purchase_orders.select(F.col("po_id").alias("_po"))
    j = d.join(s, "supplier_id", "left").join(po, F.col("po_id") == F.col("_po"), "left")
    return j.select("bill_id", "bill_number", "supplier_id", F.col("_po").alias("po_id"),
                    "supplier_ref", "status", "effective_status", "issue_date", "due_date",
                    "total_amount", "amount_paid", "balance_due", "supplier_name",
                    "supplier_email", "supplier_phone", "created_by", "created_at")


# ---------------------------------------------------------------- party balances


def open_balance(total: Column, paid: Column, status: Column) -> Column:
    return F.when(is_open(status), total - paid).otherwise(F.lit(0))


def other_open_balance(docs: DataFrame, kind: DocKind) -> DataFrame:
    """key, party, other_open_balance: the party's open balance on its other documents.

    Per-party totals are a partial + final aggregate, joined back on the
    party (adaptive execution splits a party that owns many documents).
    """
    d = docs.withColumn("_own", open_balance(F.col("total_amount"), F.col("amount_paid"),
                                             F.col("status")))
    per = d.filter(F.col(kind.party).isNotNull()).groupBy(kind.party) \
        .agg(F.sum("_own").alias("_party_open"))
    j = d.join(per, kind.party, "left")
    other = F.when(F.col(kind.party).isNull(), F.lit(0)) \
        .otherwise(F.coalesce(F.col("_party_open"), F.lit(0)) - F.col("_own"))
    return j.select(kind.key, kind.party, other.cast(MONEY).alias("other_open_balance"))


def other_open_balance_all(invoices: DataFrame, bills: DataFrame) -> DataFrame:
    out = []
    for kind, docs in ((INVOICE, invoices), (BILL, bills)):
        o = other_open_balance(docs, kind)
        out.append(o.select(F.lit(kind.name).alias("doc_kind"), F.col(kind.key).alias("doc_id"),
                            F.col(kind.party).alias("party_id"), "other_open_balance"))
    return out[0].unionByName(out[1])


def party_outstanding(docs: DataFrame, parties: DataFrame, kind: DocKind, name_col: str,
                      out_name: str) -> DataFrame:
    """One row per party: open balance over its documents, 0 when none."""
    per = (docs.filter(is_open(F.col("status")))
           .groupBy(kind.party)
           .agg(F.sum(F.col("total_amount") - F.col("amount_paid")).alias("_o")))
    j = parties.select(kind.party, name_col).join(per, kind.party, "left")
    return j.select(kind.party, name_col,
                    F.coalesce(F.col("_o"), F.lit(0)).cast(MONEY).alias(out_name))


def document_details(docs: DataFrame, parties: DataFrame, kind: DocKind, as_of,
                     party_cols: list[tuple[str, str]]) -> DataFrame:
    """Full documents with party contact, lines ordered by id and other open balance."""
    d = with_status(docs, as_of)
    ob = other_open_balance(docs, kind).select(kind.key, "other_open_balance")
    p = parties.select(kind.party, *[F.col(src).alias(dst) for src, dst in party_cols])
    j = d.join(p, kind.party, "left").join(ob, kind.key, "left")
    return j.select(kind.key, kind.number, kind.party, "effective_status", "balance_due",
                    *[dst for _, dst in party_cols],
                    F.sort_array(F.col("items")).alias("lines"), "other_open_balance")


def summary(docs: DataFrame, as_of: dt.date, total_name: str) -> DataFrame:
    """One row: open count, total, overdue and due within thirty days."""
    a = _as_of(as_of)
    bal = F.col("total_amount") - F.col("amount_paid")
    o = docs.filter(is_open(F.col("status")))
    zero = F.lit(0)
    r = o.agg(F.count(F.lit(1)).alias("open_count"),
              F.sum(bal).alias("_t"),
              F.sum(F.when(F.col("due_date") < a, bal).otherwise(zero)).alias("_o"),
              F.sum(F.when((F.col("due_date") >= a) & (F.col("due_date") < F.date_add(a, 30)),
                           bal).otherwise(zero)).alias("_d"))
    return r.select("open_count",
                    F.coalesce("_t", zero).cast(MONEY).alias(total_name),
                    F.coalesce("_o", zero).cast(MONEY).alias("total_overdue"),
                    F.coalesce("_d", zero).cast(MONEY).alias("due_30_days"))


def recent(docs: DataFrame, kind: DocKind, n: int, columns: list[str]) -> DataFrame:
    """The ``n`` latest documents of every party by created_at, ties by larger id.

    ``row_number() <= n`` right after the window lets Spark apply a group
    limit before the shuffle, so a party with many documents ships only n
    rows per input partition.
    """
    w = Window.partitionBy(kind.party).orderBy(F.col("created_at").desc(), F.col(kind.key).desc())
    r = docs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return r.select(kind.party, F.col("rank").cast(IntegerType()).alias("rank"), *columns,
                    balance_due(F.col("total_amount"), F.col("amount_paid")).alias("balance_due"))


# ---------------------------------------------------------------- creation postings


def invoice_entries(invoices: DataFrame) -> DataFrame:
    """Candidate creation entry of every invoice, as an array of lines."""
    lines = F.array(
        line(F.lit("ar"), F.col("total_amount"), None, "Accounts receivable"),
        line(F.lit("sales_income"), None, F.col("subtotal"), "Sales revenue"),
        line(F.lit("sales_tax"), None, F.col("tax_amount"), "Sales tax"),
        line(F.lit("discounts"), F.col("discount_amount"), None, "Discount given"))
    return invoices.select(
        F.col("invoice_id").alias("source_id"), F.col("issue_date").alias("entry_date"),
        F.concat(F.lit("Invoice "), F.col("invoice_number")).alias("memo"),
        F.lit("invoice").alias("source_type"), "created_by", lines.alias("lines"))


def bill_entries(bills: DataFrame) -> DataFrame:
    """Candidate creation entry of every bill: inventory when it names a PO, else supplies."""
    has_po = F.col("po_id").isNotNull()
    lines = F.array(
        line(F.when(has_po, F.lit("inventory")).otherwise(F.lit("expense_supplies")),
             F.col("total_amount"), None,
             F.when(has_po, F.lit("Inventory received")).otherwise(F.lit("Bill expense"))),
        line(F.lit("ap"), None, F.col("total_amount"), "Accounts payable"))
    return bills.select(
        F.col("bill_id").alias("source_id"), F.col("issue_date").alias("entry_date"),
        F.concat(F.lit("Bill "), F.col("bill_number")).alias("memo"),
        F.lit("bill").alias("source_type"), "created_by", lines.alias("lines"))


def post_creation(entries: DataFrame, accounts: DataFrame):
    """(lines, rejects) of creation entries; rejects are ``(source_id, reason)``."""
    return post_document_entries(entries, accounts, "source_id")


def unbalanced_invoices(invoices: DataFrame) -> DataFrame:
    dr = (F.col("total_amount") + F.col("discount_amount")).cast(MONEY)
    cr = (F.col("subtotal") + F.col("tax_amount")).cast(MONEY)
    d = invoices.select("invoice_id", "invoice_number", dr.alias("total_debit"),
                        cr.alias("total_credit"))
    d = d.withColumn("difference", (F.col("total_debit") - F.col("total_credit")).cast(MONEY))
    return d.filter(F.abs(F.col("difference")) > F.lit(0.01).cast("decimal(3,2)"))


# ---------------------------------------------------------------- payment updates


def distinct_doc_requests(doc_requests: DataFrame) -> DataFrame:
    return drop_repeats(doc_requests)


def split_updates(doc_requests: DataFrame, docs: DataFrame, kind: DocKind):
    """(accepted updates joined with the stored total, rejects (seq, 'not_found'))."""
    req = distinct_doc_requests(doc_requests.filter(F.col("kind") == F.lit(kind.update_kind)))
    stored = docs.select(F.col(kind.key).alias("doc_id"), "total_amount",
                         F.col("amount_paid").alias("_stored_paid"))
    acc = req.join(stored, "doc_id", "inner")
    rejects = req.join(stored.select("doc_id"), "doc_id", "left_anti") \
        .select("seq", F.lit("not_found").alias("reason"))
    return acc, rejects


def status_set_by(status: Column, amount_paid: Column, total: Column) -> Column:
    """The status an update sets, NULL when it leaves the status unchanged."""
    given = status.isNotNull() & (status != F.lit(""))
    return (F.when(given, status)
            .when(amount_paid.isNotNull() & (amount_paid >= total), F.lit("paid"))
            .when(amount_paid.isNotNull() & (amount_paid > 0), F.lit("partial")))


def payment_increments(updates: DataFrame) -> DataFrame:
    """seq, doc_id, previous_paid, amount_paid, increment, posted, at.

    ``previous_paid`` is the amount of the document's previous update that
    carried one, else the stored amount: a decrease is stored but not posted,
    so 40, 100, 60, 100 posts 40, 60, nothing, 40.  The previous amount comes
    from a seq-bucketed scan, so a document with a huge update history is
    still spread over many tasks.
    """
    paid = updates.filter(F.col("amount_paid").isNotNull())
    p = previous_value(paid, "doc_id", "seq", "amount_paid", "_prev")
    p = p.withColumn("previous_paid", F.coalesce("_prev", "_stored_paid").cast(MONEY))
    p = p.withColumn("increment", (F.col("amount_paid") - F.col("previous_paid")).cast(MONEY))
    return p.select("seq", "doc_id", "previous_paid", "amount_paid", "increment",
                    (F.col("increment") > 0).alias("posted"), "at")


def apply_updates(docs: DataFrame, updates: DataFrame, kind: DocKind) -> DataFrame:
    """Every document after all its accepted updates, applied in seq order.

    Each field takes the value of its last update that sets it (``max_by``
    over seq of the non-NULL values), so the fold is one aggregate per
    document rather than a sequential loop.
    """
    u = updates.withColumn("_set_status",
                           status_set_by(F.col("status"), F.col("amount_paid"),
                                         F.col("total_amount")))

    def last(col: str) -> Column:
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("seq")))

    aggs = [last("_set_status").alias("_u_status"), last("amount_paid").alias("_u_paid"),
            last("notes").alias("_u_notes"), last("due_date").alias("_u_due"),
            F.max_by("at", "seq").alias("_u_at")]
    if kind is BILL:
        aggs.append(last("supplier_ref").alias("_u_ref"))
    per = u.groupBy("doc_id").agg(*aggs).withColumnRenamed("doc_id", kind.key)
    j = docs.join(per, kind.key, "left")
    cols = [kind.key,
            F.coalesce("_u_status", "status").alias("status"),
            F.coalesce("_u_paid", "amount_paid").cast(MONEY).alias("amount_paid"),
            F.coalesce("_u_notes", "notes").alias("notes"),
            F.coalesce("_u_due", "due_date").alias("due_date")]
    if kind is BILL:
        cols.append(F.coalesce("_u_ref", "supplier_ref").alias("supplier_ref"))
    cols.append(F.coalesce("_u_at", "updated_at").alias("updated_at"))
    return j.select(*cols)


def payment_journal(increments: DataFrame, docs: DataFrame, kind: DocKind,
                    accounts: DataFrame) -> DataFrame:
    """Two journal lines per positive increment."""
    numbers = docs.select(F.col(kind.key).alias("doc_id"), kind.number)
    p = increments.filter(F.col("posted")).join(numbers, "doc_id", "left")
    inc = F.col("increment")
    if kind is INVOICE:
        lines = F.array(line(F.lit("bank"), inc, None, "Customer payment"),
                        line(F.lit("ar"), None, inc, "A/R settled"))
        memo = F.concat(F.lit("Payment received — "), F.col(kind.number))
    else:
        lines = F.array(line(F.lit("ap"), inc, None, "A/P settled"),
                        line(F.lit("bank"), None, inc, "Supplier payment"))
        memo = F.concat(F.lit("Payment made — "), F.col(kind.number))
    entries = p.select("seq", F.to_date("at").alias("entry_date"), memo.alias("memo"),
                       F.lit(kind.payment_source).alias("source_type"),
                       F.col("doc_id").alias("source_id"), lines.alias("lines"))
    out = explode_entries(entries, accounts)
    return out.select("seq", "line_no", "entry_date", "memo", "source_type", "source_id",
                      "account_id", "system_key", "debit", "credit", "description")


# ---------------------------------------------------------------- statements of account


def customer_statements(invoices: DataFrame, updates: DataFrame) -> DataFrame:
    """Invoices and payments of every customer in date order, with a running balance.

    ``updates`` are the accepted updates of the invoices.  An invoice that ends up 'void'
    drops out with its payments.  A lower paid amount raises the balance again.
    """
    final = apply_updates(invoices, updates, INVOICE).select("invoice_id", F.col("status").alias("_final"))
    kept = invoices.join(final, "invoice_id").where(~F.coalesce(F.col("_final") == "void", F.lit(False)))

    def entries(source: DataFrame, date: Column, kind: str, seq: Column, amount: Column) -> DataFrame:
        return source.select("customer_id", date.alias("entry_date"), F.lit(kind).alias("entry_type"), "invoice_id",
                             seq.cast("long").alias("_seq"), amount.cast(MONEY).alias("amount"))

    paid = payment_increments(updates).select(F.col("doc_id").alias("invoice_id"), "seq", "at", "increment") \
        .join(kept.select("invoice_id", "customer_id"), "invoice_id")
    rows = (entries(kept, F.col("issue_date"), "invoice", F.lit(None), F.col("total_amount"))
            .unionByName(entries(kept, F.to_date("updated_at"), "payment", F.lit(None), -F.col("amount_paid")))
            .unionByName(entries(paid, F.to_date("at"), "payment", F.col("seq"), -F.col("increment")))
            .where("amount <> 0"))
    order = [F.col("entry_type"), F.col("invoice_id"), F.col("_seq").asc_nulls_first()]
    found = running_totals(rows, "customer_id", "entry_date", order, {"line_no": F.lit(1), "balance": F.col("amount")})
    return found.select("customer_id", F.col("line_no").cast("long").alias("line_no"), "entry_date", "entry_type", "invoice_id",
                        "amount", F.col("balance").cast("decimal(28,2)").alias("balance"))
