"""Jobs that make documents from the request log ``new_documents`` and post them.

``create_*`` return the new documents of one kind.  ``run_create_documents`` makes all
kinds in one pass and writes every output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.written import written
from hearthbook.operators import billing as B
from hearthbook.operators import creation as C
from hearthbook.operators import expenses as X
from hearthbook.sources.tables import Tables


def _requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    t = Tables(spark, data_dir)
    last = {name: number for name, number in C.last_numbers(t, (kind,)).items() if name == kind}
    last |= {f"{kind}_line": 0} if kind != C.EXPENSE else {}
    return C.numbered_requests(t.new_documents, last, (kind,))


def create_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """New draft invoices from valid requests, priced and numbered."""
    return C.new_invoices(_requests(spark, data_dir, C.INVOICE)).drop("items")


def create_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """New draft bills from valid requests, priced and numbered."""
    return C.new_bills(_requests(spark, data_dir, C.BILL)).drop("items")


def create_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """New expenses from valid requests, priced and numbered."""
    return C.new_expenses(_requests(spark, data_dir, C.EXPENSE))


def create_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of new draft purchase orders from valid requests."""
    return C.new_order_lines(_requests(spark, data_dir, C.ORDER)).drop("po_item_id")


def creation_outputs(t: Tables, after: int | None = None) -> dict[str, DataFrame]:
    """New documents with their lines, their journal, the rejects, and how far the log was read."""
    requests = written(C.numbered_requests(t.new_documents, C.last_numbers(t), after=after), "new-documents")
    invoices, bills, expenses = C.new_invoices(requests), C.new_bills(requests), C.new_expenses(requests)
    invoice_lines, unbalanced = B.post_creation(B.invoice_entries(invoices), t.accounts)
    bill_lines, _ = B.post_creation(B.bill_entries(bills), t.accounts)
    columns = ["source_type", "source_id", "entry_date", "memo", "line_no", "account_id", "debit", "credit", "description"]
    lines = written(invoice_lines.select(columns).unionByName(bill_lines.select(columns))
                    .unionByName(X.post_expenses(expenses, t.accounts).select(columns)), "new-journal")
    authors = requests.where("reason is null").select(
        F.col("kind").alias("source_type"), F.col("doc_id").alias("source_id"), "created_by")
    heads = lines.where("line_no = 1").select("source_type", "source_id", "entry_date", "memo")
    orders = C.new_order_lines(requests)
    return {
        "new_invoices": invoices, "new_bills": bills, "new_expenses": expenses,
        "new_purchase_orders": C.new_orders(requests), "new_purchase_order_lines": orders,
        "journal_entries": heads.join(authors, ["source_type", "source_id"]),
        "journal_lines": lines.drop("entry_date", "memo"),
        "rejects": requests.where("reason is not null").select("seq", "reason").unionByName(
            invoices.join(unbalanced, F.col("invoice_id") == F.col("source_id")).select("seq", "reason")),
        "progress": requests.agg(F.coalesce(F.max("seq"), F.lit(after).cast("long")).alias("last_seq")),
    }


def run_create_documents(spark: SparkSession, data_dir: str, out_dir: str, after: int | None = None) -> dict:
    """Write every output of the job into the new folder ``out_dir``.

    A later run takes ``last_seq`` from the ``progress`` table as ``after`` and handles only newer
    requests, so nothing is made or posted twice.
    """
    outs = creation_outputs(Tables(spark, data_dir), after)
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outs}


_REQUESTS_SQL = """
WITH requests AS (
  SELECT *, CASE WHEN kind = 'expense' THEN CASE WHEN coalesce(category, '') = '' THEN 'no_category'
                                                 WHEN amount IS NULL THEN 'no_amount' END
                 WHEN kind = 'invoice' AND coalesce(customer_id, 0) = 0 THEN 'no_customer'
                 WHEN kind <> 'invoice' AND coalesce(supplier_id, 0) = 0 THEN 'no_supplier'
                 WHEN coalesce(len(items), 0) = 0 THEN 'no_items'
                 WHEN kind <> 'purchase_order' AND len(list_filter(items, lambda x: x.quantity IS NULL OR x.unit_price IS NULL)) > 0
                 THEN 'bad_line' END AS bad
  FROM (SELECT DISTINCT * FROM new_documents WHERE kind = '{kind}')
), made AS (
  SELECT *, (SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY seq) AS id,
         coalesce(tax_rate, 0) AS rate, coalesce(doc_date, CAST("at" AS DATE)) AS day,
         list_sum(list_transform(items, lambda x: CAST(x.quantity * x.unit_price AS DECIMAL(23,7)))) AS net
  FROM requests WHERE bad IS NULL
)
"""

CREATE_INVOICES_SQL = _REQUESTS_SQL.format(kind="invoice", key="invoice_id", table="invoices") + """
, taxed AS (SELECT *, coalesce(discount_amount, 0) AS less, (net - coalesce(discount_amount, 0)) * rate * 0.01 AS tax FROM made)
SELECT id AS invoice_id, seq, printf('INV-%04d', id) AS invoice_number,
       customer_id, nullif(sale_id, 0) AS sale_id, 'draft' AS status, day AS issue_date, due_date,
       CAST(round(net, 2) AS DECIMAL(18,2)) AS subtotal, CAST(round(tax, 2) AS DECIMAL(18,2)) AS tax_amount,
       CAST(less AS DECIMAL(18,2)) AS discount_amount, CAST(round(net - less + tax, 2) AS DECIMAL(18,2)) AS total_amount,
       CAST(0 AS DECIMAL(18,2)) AS amount_paid, nullif(notes, '') AS notes,
       coalesce(nullif(terms, ''), 'Payment due within 30 days.') AS terms, created_by, "at" AS created_at,
       CAST(len(items) AS INTEGER) AS line_count
FROM taxed
"""

CREATE_BILLS_SQL = _REQUESTS_SQL.format(kind="bill", key="bill_id", table="bills") + """
SELECT id AS bill_id, seq, printf('BILL-%04d', id) AS bill_number,
       supplier_id, nullif(po_id, 0) AS po_id, nullif(supplier_ref, '') AS supplier_ref, 'draft' AS status, day AS issue_date,
       due_date, CAST(round(net, 2) AS DECIMAL(18,2)) AS subtotal, CAST(round(net * rate * 0.01, 2) AS DECIMAL(18,2)) AS tax_amount,
       CAST(round(net + net * rate * 0.01, 2) AS DECIMAL(18,2)) AS total_amount, CAST(0 AS DECIMAL(18,2)) AS amount_paid,
       nullif(notes, '') AS notes, created_by, "at" AS created_at, CAST(len(items) AS INTEGER) AS line_count
FROM made
"""

CREATE_EXPENSES_SQL = _REQUESTS_SQL.format(kind="expense", key="expense_id", table="expenses") + """
SELECT id AS expense_id, seq, printf('EXP-%04d', id) AS expense_number,
       category, nullif(payee, '') AS payee, nullif(supplier_id, 0) AS supplier_id,
       coalesce(nullif(payment_method, ''), 'cash') AS payment_method, day AS expense_date, amount,
       CAST(round(amount * rate * 0.01, 2) AS DECIMAL(18,2)) AS tax_amount,
       CAST(round(amount + amount * rate * 0.01, 2) AS DECIMAL(18,2)) AS total_amount, nullif(reference, '') AS reference,
       nullif(notes, '') AS notes, coalesce(nullif(status, ''), 'paid') AS status, created_by, "at" AS created_at
FROM made
"""

CREATE_PURCHASE_ORDERS_SQL = _REQUESTS_SQL.format(kind="purchase_order", key="po_id", table="purchase_orders") + """
, lines AS (SELECT *, UNNEST(items) AS line, UNNEST(range(1, len(items) + 1)) AS line_no FROM made)
SELECT id AS po_id, CAST(line_no AS INTEGER) AS line_no, seq, supplier_id, 'draft' AS status, nullif(notes, '') AS notes,
       created_by, "at" AS created_at, nullif(line.inventory_item_id, 0) AS inventory_item_id, line.description AS description,
       line.quantity AS quantity, line.unit_price AS unit_cost, CAST(0 AS DECIMAL(14,3)) AS received_quantity
FROM lines
"""
