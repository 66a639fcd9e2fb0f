"""Invoice and bill jobs over a data set folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators import billing as B
from hearthbook.sources.tables import Tables

# Reporting date of receivables and payables.
AS_OF = dt.date(2026, 7, 1)


def effective_status(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Balance due and effective status of every invoice and bill."""
    t = Tables(spark, data_dir)
    return B.effective_status_all(t.invoices, t.bills, as_of)


def list_invoices(spark: SparkSession, data_dir: str, as_of=AS_OF, status=None) -> DataFrame:
    """Invoices with balance, effective status and customer contact."""
    t = Tables(spark, data_dir)
    return B.list_invoices(t.invoices, t.customers, as_of, status)


def list_bills(spark: SparkSession, data_dir: str, as_of=AS_OF, status=None) -> DataFrame:
    """Bills with balance, effective status, supplier contact and purchase order."""
    t = Tables(spark, data_dir)
    return B.list_bills(t.bills, t.suppliers, t.purchase_orders, as_of, status)


def invoice_details(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every invoice in full with customer contact, loyalty and other open balance."""
    t = Tables(spark, data_dir)
    cols = [("full_name", "customer_name"), ("email", "customer_email"),
            ("phone", "customer_phone"), ("address", "customer_address"),
            ("loyalty_points", "loyalty_points"), ("total_spent", "total_spent")]
    return B.document_details(t.invoices, t.customers, B.INVOICE, as_of, cols)


def bill_details(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Every bill in full with supplier contact and other open balance."""
    t = Tables(spark, data_dir)
    cols = [("name", "supplier_name"), ("contact_name", "supplier_contact"),
            ("email", "supplier_email"), ("phone", "supplier_phone"),
            ("address", "supplier_address")]
    return B.document_details(t.bills, t.suppliers, B.BILL, as_of, cols)


def receivables_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Open invoice count, outstanding, overdue and due within thirty days."""
    return B.summary(Tables(spark, data_dir).invoices, as_of, "total_outstanding")


def payables_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Open bill count, total owed, overdue and due within thirty days."""
    return B.summary(Tables(spark, data_dir).bills, as_of, "total_owed")


def customer_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open invoice balance of every customer."""
    t = Tables(spark, data_dir)
    return B.party_outstanding(t.invoices, t.customers, B.INVOICE, "full_name", "outstanding")


def supplier_owed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open bill balance owed to every supplier."""
    t = Tables(spark, data_dir)
    return B.party_outstanding(t.bills, t.suppliers, B.BILL, "name", "owed")


def recent_invoices(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n latest invoices of every customer."""
    cols = ["invoice_id", "invoice_number", "status", "issue_date", "due_date",
            "total_amount", "amount_paid"]
    return B.recent(Tables(spark, data_dir).invoices, B.INVOICE, n, cols)


def recent_bills(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n latest bills of every supplier."""
    cols = ["bill_id", "bill_number", "supplier_ref", "status", "issue_date", "due_date",
            "total_amount", "amount_paid"]
    return B.recent(Tables(spark, data_dir).bills, B.BILL, n, cols)


def other_open_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document's party owes on its other open documents."""
    t = Tables(spark, data_dir)
    return B.other_open_balance_all(t.invoices, t.bills)


def post_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation journal lines of every balanced invoice."""
    t = Tables(spark, data_dir)
    lines, _ = B.post_creation(B.invoice_entries(t.invoices), t.accounts)
    return lines.select("source_id", "line_no", "entry_date", "memo", "source_type",
                        "account_id", "system_key", "debit", "credit", "description")


def invoice_posting_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose creation entry does not balance."""
    t = Tables(spark, data_dir)
    _, rejects = B.post_creation(B.invoice_entries(t.invoices), t.accounts)
    return rejects.withColumnRenamed("source_id", "invoice_id")


def post_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation journal lines of every bill."""
    t = Tables(spark, data_dir)
    lines, _ = B.post_creation(B.bill_entries(t.bills), t.accounts)
    return lines.select("source_id", "line_no", "entry_date", "memo", "source_type",
                        "account_id", "system_key", "debit", "credit", "description")


def unbalanced_invoice_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose stored totals disagree with their parts by more than a cent."""
    return B.unbalanced_invoices(Tables(spark, data_dir).invoices)


def _increments(t: Tables, kind: B.DocKind) -> DataFrame:
    acc, _ = B.split_updates(t.doc_requests, t[kind.table], kind)
    return B.payment_increments(acc)


def payment_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment increments of every update that carries a paid amount."""
    t = Tables(spark, data_dir)
    out = []
    for kind in (B.INVOICE, B.BILL):
        inc = _increments(t, kind)
        out.append(inc.select("seq", F.lit(kind.name).alias("doc_kind"), "doc_id",
                              "previous_paid", "amount_paid", "increment", "posted"))
    return out[0].unionByName(out[1])


def apply_invoice_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices after all their update requests."""
    t = Tables(spark, data_dir)
    acc, _ = B.split_updates(t.doc_requests, t.invoices, B.INVOICE)
    return B.apply_updates(t.invoices, acc, B.INVOICE)


def apply_bill_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills after all their update requests."""
    t = Tables(spark, data_dir)
    acc, _ = B.split_updates(t.doc_requests, t.bills, B.BILL)
    return B.apply_updates(t.bills, acc, B.BILL)


def update_outputs(t: Tables, kind: B.DocKind) -> dict[str, DataFrame]:
    """Every output of the update job of one kind: documents, payment journal, rejects."""
    acc, rejects = B.split_updates(t.doc_requests, t[kind.table], kind)
    inc = B.payment_increments(acc)
    return {
        kind.table: B.apply_updates(t[kind.table], acc, kind),
        f"{kind.payment_source}_journal": B.payment_journal(inc, t[kind.table], kind, t.accounts),
        f"{kind.name}_update_rejects": rejects,
    }


def run_apply_updates(spark: SparkSession, data_dir: str, out_dir: str,
                      kind: B.DocKind) -> dict[str, str]:
    """Apply one kind's updates and write documents, payment journal and rejects."""
    outs = update_outputs(Tables(spark, data_dir), kind)
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outs}


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement of account of every customer, after all invoice updates."""
    t = Tables(spark, data_dir)
    updates, _ = B.split_updates(t.doc_requests, t.invoices, B.INVOICE)
    return B.customer_statements(t.invoices, updates)


def invoice_payment_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines of every positive customer payment."""
    t = Tables(spark, data_dir)
    return B.payment_journal(_increments(t, B.INVOICE), t.invoices, B.INVOICE, t.accounts)


def bill_payment_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines of every positive supplier payment."""
    t = Tables(spark, data_dir)
    return B.payment_journal(_increments(t, B.BILL), t.bills, B.BILL, t.accounts)


# ---------------------------------------------------------------- DuckDB statements

_OVERDUE = """CASE WHEN status IS NOT NULL AND status NOT IN ('paid', 'void')
                    AND due_date < DATE '2026-07-01' THEN 'overdue' ELSE status END"""
_OPEN = "(status IS NOT NULL AND status NOT IN ('paid', 'void'))"

EFFECTIVE_STATUS_SQL = f"""
SELECT 'invoice' AS doc_kind, invoice_id AS doc_id, status, due_date,
       CAST(total_amount - amount_paid AS DECIMAL(18,2)) AS balance_due,
       {_OVERDUE} AS effective_status
FROM invoices
UNION ALL
SELECT 'bill', bill_id, status, due_date, CAST(total_amount - amount_paid AS DECIMAL(18,2)),
       {_OVERDUE}
FROM bills
"""

LIST_INVOICES_SQL = f"""
SELECT i.invoice_id, i.invoice_number, i.status, {_OVERDUE.replace('status', 'i.status')
       .replace('due_date', 'i.due_date')} AS effective_status,
       i.issue_date, i.due_date, i.subtotal, i.tax_amount, i.discount_amount, i.total_amount,
       i.amount_paid, CAST(i.total_amount - i.amount_paid AS DECIMAL(18,2)) AS balance_due,
       c.full_name AS customer_name, c.email AS customer_email, c.phone AS customer_phone,
       i.created_by, i.created_at
FROM invoices i LEFT JOIN customers c ON c.customer_id = i.customer_id
"""

LIST_BILLS_SQL = f"""
SELECT b.bill_id, b.bill_number, b.supplier_id, p.po_id, b.supplier_ref, b.status,
       {_OVERDUE.replace('status', 'b.status').replace('due_date', 'b.due_date')}
         AS effective_status,
       b.issue_date, b.due_date, b.total_amount, b.amount_paid,
       CAST(b.total_amount - b.amount_paid AS DECIMAL(18,2)) AS balance_due,
       s.name AS supplier_name, s.email AS supplier_email, s.phone AS supplier_phone,
       b.created_by, b.created_at
FROM bills b LEFT JOIN suppliers s ON s.supplier_id = b.supplier_id
LEFT JOIN purchase_orders p ON p.po_id = b.po_id
"""


def _summary_sql(table: str, total_name: str) -> str:
    return f"""
SELECT COUNT(*) AS open_count,
  CAST(COALESCE(SUM(total_amount - amount_paid), 0) AS DECIMAL(18,2)) AS {total_name},
  CAST(COALESCE(SUM(CASE WHEN due_date < DATE '2026-07-01'
                         THEN total_amount - amount_paid ELSE 0 END), 0) AS DECIMAL(18,2))
    AS total_overdue,
  CAST(COALESCE(SUM(CASE WHEN due_date >= DATE '2026-07-01'
                          AND due_date < DATE '2026-07-01' + INTERVAL 30 DAY
                         THEN total_amount - amount_paid ELSE 0 END), 0) AS DECIMAL(18,2))
    AS due_30_days
FROM {table} WHERE {_OPEN}
"""


RECEIVABLES_SUMMARY_SQL = _summary_sql("invoices", "total_outstanding")
PAYABLES_SUMMARY_SQL = _summary_sql("bills", "total_owed")

CUSTOMER_OUTSTANDING_SQL = f"""
SELECT c.customer_id, c.full_name,
       CAST(COALESCE(o.v, 0) AS DECIMAL(18,2)) AS outstanding
FROM customers c LEFT JOIN (
  SELECT customer_id, SUM(total_amount - amount_paid) AS v FROM invoices WHERE {_OPEN}
  GROUP BY customer_id) o ON o.customer_id = c.customer_id
"""

SUPPLIER_OWED_SQL = f"""
SELECT s.supplier_id, s.name, CAST(COALESCE(o.v, 0) AS DECIMAL(18,2)) AS owed
FROM suppliers s LEFT JOIN (
  SELECT supplier_id, SUM(total_amount - amount_paid) AS v FROM bills WHERE {_OPEN}
  GROUP BY supplier_id) o ON o.supplier_id = s.supplier_id
"""

RECENT_INVOICES_SQL = """
SELECT customer_id, CAST(rank AS INTEGER) AS rank, invoice_id, invoice_number, status,
       issue_date, due_date, total_amount, amount_paid,
       CAST(total_amount - amount_paid AS DECIMAL(18,2)) AS balance_due
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                                   ORDER BY created_at DESC, invoice_id DESC) AS rank
      FROM invoices) WHERE rank <= 10
"""

RECENT_BILLS_SQL = """
SELECT supplier_id, CAST(rank AS INTEGER) AS rank, bill_id, bill_number, supplier_ref, status,
       issue_date, due_date, total_amount, amount_paid,
       CAST(total_amount - amount_paid AS DECIMAL(18,2)) AS balance_due
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY supplier_id
                                   ORDER BY created_at DESC, bill_id DESC) AS rank
      FROM bills) WHERE rank <= 10
"""

OTHER_OPEN_BALANCE_SQL = f"""
WITH d AS (
  SELECT 'invoice' AS doc_kind, invoice_id AS doc_id, customer_id AS party_id,
         CASE WHEN {_OPEN} THEN total_amount - amount_paid ELSE 0 END AS own FROM invoices
  UNION ALL
  SELECT 'bill', bill_id, supplier_id,
         CASE WHEN {_OPEN} THEN total_amount - amount_paid ELSE 0 END FROM bills
)
SELECT doc_kind, doc_id, party_id,
  CAST(CASE WHEN party_id IS NULL THEN 0
            ELSE SUM(own) OVER (PARTITION BY doc_kind, party_id) - own END AS DECIMAL(18,2))
    AS other_open_balance
FROM d
"""

POST_INVOICES_SQL = """
WITH cand AS (
  SELECT invoice_id, issue_date, invoice_number, created_by,
    [struct_pack(k := 'ar', dr := total_amount, cr := 0::DECIMAL(18,2), d := 'Accounts receivable'),
     struct_pack(k := 'sales_income', dr := 0::DECIMAL(18,2), cr := subtotal, d := 'Sales revenue'),
     struct_pack(k := 'sales_tax', dr := 0::DECIMAL(18,2), cr := tax_amount, d := 'Sales tax'),
     struct_pack(k := 'discounts', dr := discount_amount, cr := 0::DECIMAL(18,2), d := 'Discount given')
    ] AS ls
  FROM invoices
),
kept AS (
  SELECT *, list_filter(ls, lambda x: x.dr <> 0 OR x.cr <> 0) AS nz FROM cand
),
ok AS (
  SELECT * FROM kept
  WHERE len(nz) > 0
    AND abs(list_sum(list_transform(nz, lambda x: x.dr)) - list_sum(list_transform(nz, lambda x: x.cr))) <= 0.01
),
ex AS (
  SELECT invoice_id, issue_date, invoice_number, UNNEST(nz) AS l,
         UNNEST(range(1, len(nz) + 1)) AS line_no
  FROM ok
)
SELECT ex.invoice_id AS source_id, CAST(line_no AS INTEGER) AS line_no, issue_date AS entry_date,
       'Invoice ' || invoice_number AS memo, 'invoice' AS source_type, a.account_id,
       l.k AS system_key, CAST(l.dr AS DECIMAL(18,2)) AS debit, CAST(l.cr AS DECIMAL(18,2)) AS credit,
       l.d AS description
FROM ex LEFT JOIN (SELECT system_key, MIN(account_id) AS account_id FROM accounts
                   WHERE system_key IS NOT NULL GROUP BY 1) a ON a.system_key = l.k
"""

POST_BILLS_SQL = """
WITH ex AS (
  SELECT bill_id, issue_date, bill_number, total_amount,
         CASE WHEN po_id IS NOT NULL THEN 'inventory' ELSE 'expense_supplies' END AS k1,
         CASE WHEN po_id IS NOT NULL THEN 'Inventory received' ELSE 'Bill expense' END AS d1,
         UNNEST([1, 2]) AS line_no
  FROM bills WHERE total_amount <> 0
)
SELECT bill_id AS source_id, CAST(line_no AS INTEGER) AS line_no, issue_date AS entry_date,
       'Bill ' || bill_number AS memo, 'bill' AS source_type, a.account_id,
       CASE WHEN line_no = 1 THEN k1 ELSE 'ap' END AS system_key,
       CAST(CASE WHEN line_no = 1 THEN total_amount ELSE 0 END AS DECIMAL(18,2)) AS debit,
       CAST(CASE WHEN line_no = 2 THEN total_amount ELSE 0 END AS DECIMAL(18,2)) AS credit,
       CASE WHEN line_no = 1 THEN d1 ELSE 'Accounts payable' END AS description
FROM ex LEFT JOIN (SELECT system_key, MIN(account_id) AS account_id FROM accounts
                   WHERE system_key IS NOT NULL GROUP BY 1) a
  ON a.system_key = CASE WHEN line_no = 1 THEN k1 ELSE 'ap' END
"""

UNBALANCED_INVOICE_ENTRIES_SQL = """
SELECT invoice_id, invoice_number,
       CAST(total_amount + discount_amount AS DECIMAL(18,2)) AS total_debit,
       CAST(subtotal + tax_amount AS DECIMAL(18,2)) AS total_credit,
       CAST(total_amount + discount_amount - subtotal - tax_amount AS DECIMAL(18,2)) AS difference
FROM invoices
WHERE abs(total_amount + discount_amount - subtotal - tax_amount) > 0.01
"""


def _updates_cte(table: str, key: str, kind: str) -> str:
    return f"""
req AS (SELECT DISTINCT ON (seq) * FROM doc_requests WHERE kind = '{kind}' ORDER BY seq),
acc AS (
  SELECT r.*, d.total_amount, d.amount_paid AS stored_paid
  FROM req r JOIN {table} d ON d.{key} = r.doc_id
)"""


def _increments_sql(table: str, key: str, kind: str, doc_kind: str) -> str:
    return f"""
SELECT seq, '{doc_kind}' AS doc_kind, doc_id,
       CAST(COALESCE(LAG(amount_paid) OVER (PARTITION BY doc_id ORDER BY seq), stored_paid)
            AS DECIMAL(18,2)) AS previous_paid,
       amount_paid,
       CAST(amount_paid - COALESCE(LAG(amount_paid) OVER (PARTITION BY doc_id ORDER BY seq),
                                   stored_paid) AS DECIMAL(18,2)) AS increment,
       amount_paid - COALESCE(LAG(amount_paid) OVER (PARTITION BY doc_id ORDER BY seq),
                              stored_paid) > 0 AS posted,
       "at"
FROM acc WHERE amount_paid IS NOT NULL"""


PAYMENT_INCREMENTS_SQL = f"""
WITH {_updates_cte('invoices', 'invoice_id', 'invoice_update')},
inv AS ({_increments_sql('invoices', 'invoice_id', 'invoice_update', 'invoice')}),
{_updates_cte('bills', 'bill_id', 'bill_update').replace('req AS', 'breq AS')
  .replace('FROM req r', 'FROM breq r').replace('acc AS', 'bacc AS')},
bil AS ({_increments_sql('bills', 'bill_id', 'bill_update', 'bill').replace('FROM acc', 'FROM bacc')})
SELECT seq, doc_kind, doc_id, previous_paid, amount_paid, increment, posted FROM inv
UNION ALL
SELECT seq, doc_kind, doc_id, previous_paid, amount_paid, increment, posted FROM bil
"""


def _apply_sql(table: str, key: str, kind: str, with_ref: bool) -> str:
    ref_last = (", arg_max(supplier_ref, seq) FILTER (WHERE supplier_ref IS NOT NULL) AS u_ref"
                if with_ref else "")
    ref_col = ", COALESCE(u.u_ref, d.supplier_ref) AS supplier_ref" if with_ref else ""
    return f"""
WITH {_updates_cte(table, key, kind)},
s AS (
  SELECT *, CASE WHEN status IS NOT NULL AND status <> '' THEN status
                 WHEN amount_paid IS NOT NULL AND amount_paid >= total_amount THEN 'paid'
                 WHEN amount_paid IS NOT NULL AND amount_paid > 0 THEN 'partial' END AS set_status
  FROM acc
),
u AS (
  SELECT doc_id,
    arg_max(set_status, seq) FILTER (WHERE set_status IS NOT NULL) AS u_status,
    arg_max(amount_paid, seq) FILTER (WHERE amount_paid IS NOT NULL) AS u_paid,
    arg_max(notes, seq) FILTER (WHERE notes IS NOT NULL) AS u_notes,
    arg_max(due_date, seq) FILTER (WHERE due_date IS NOT NULL) AS u_due,
    arg_max("at", seq) AS u_at {ref_last}
  FROM s GROUP BY doc_id
)
SELECT d.{key}, COALESCE(u.u_status, d.status) AS status,
       CAST(COALESCE(u.u_paid, d.amount_paid) AS DECIMAL(18,2)) AS amount_paid,
       COALESCE(u.u_notes, d.notes) AS notes, COALESCE(u.u_due, d.due_date) AS due_date
       {ref_col}, COALESCE(u.u_at, d.updated_at) AS updated_at
FROM {table} d LEFT JOIN u ON u.doc_id = d.{key}
"""


APPLY_INVOICE_UPDATES_SQL = _apply_sql("invoices", "invoice_id", "invoice_update", False)
APPLY_BILL_UPDATES_SQL = _apply_sql("bills", "bill_id", "bill_update", True)


def _payment_journal_sql(table: str, key: str, number: str, kind: str, doc_kind: str,
                         memo: str, source: str, k1: str, d1: str, k2: str, d2: str) -> str:
    return f"""
WITH {_updates_cte(table, key, kind)},
inc AS ({_increments_sql(table, key, kind, doc_kind)}),
p AS (SELECT inc.*, d.{number} FROM inc JOIN {table} d ON d.{key} = inc.doc_id WHERE posted),
ex AS (SELECT *, UNNEST([1, 2]) AS line_no FROM p),
keys AS (SELECT system_key, MIN(account_id) AS account_id FROM accounts
         WHERE system_key IS NOT NULL GROUP BY 1)
SELECT seq, CAST(line_no AS INTEGER) AS line_no, CAST("at" AS DATE) AS entry_date,
       '{memo}' || {number} AS memo, '{source}' AS source_type, doc_id AS source_id,
       keys.account_id, CASE WHEN line_no = 1 THEN '{k1}' ELSE '{k2}' END AS system_key,
       CAST(CASE WHEN line_no = 1 THEN increment ELSE 0 END AS DECIMAL(18,2)) AS debit,
       CAST(CASE WHEN line_no = 2 THEN increment ELSE 0 END AS DECIMAL(18,2)) AS credit,
       CASE WHEN line_no = 1 THEN '{d1}' ELSE '{d2}' END AS description
FROM ex LEFT JOIN keys ON keys.system_key = CASE WHEN line_no = 1 THEN '{k1}' ELSE '{k2}' END
"""


INVOICE_PAYMENT_JOURNAL_SQL = _payment_journal_sql(
    "invoices", "invoice_id", "invoice_number", "invoice_update", "invoice",
    "Payment received — ", "invoice_payment", "bank", "Customer payment", "ar", "A/R settled")
BILL_PAYMENT_JOURNAL_SQL = _payment_journal_sql(
    "bills", "bill_id", "bill_number", "bill_update", "bill",
    "Payment made — ", "bill_payment", "ap", "A/P settled", "bank", "Supplier payment")


def _details_sql(table: str, key: str, number: str, party: str, party_table: str,
                 party_cols: list[tuple[str, str]]) -> str:
    cols = ", ".join(f"p.{src} AS {dst}" for src, dst in party_cols)
    return f"""
WITH d AS (
  SELECT *, CASE WHEN {_OPEN} THEN total_amount - amount_paid ELSE 0 END AS own FROM {table}
),
o AS (SELECT {party}, SUM(own) AS party_open FROM d WHERE {party} IS NOT NULL GROUP BY 1)
SELECT d.{key}, d.{number}, d.{party},
       {_OVERDUE.replace('status', 'd.status').replace('due_date', 'd.due_date')}
         AS effective_status,
       CAST(d.total_amount - d.amount_paid AS DECIMAL(18,2)) AS balance_due, {cols},
       list_sort(d.items) AS lines,
       CAST(CASE WHEN d.{party} IS NULL THEN 0 ELSE COALESCE(o.party_open, 0) - d.own END
            AS DECIMAL(18,2)) AS other_open_balance
FROM d LEFT JOIN {party_table} p ON p.{party} = d.{party}
LEFT JOIN o ON o.{party} = d.{party}
"""


INVOICE_DETAILS_SQL = _details_sql(
    "invoices", "invoice_id", "invoice_number", "customer_id", "customers",
    [("full_name", "customer_name"), ("email", "customer_email"), ("phone", "customer_phone"),
     ("address", "customer_address"), ("loyalty_points", "loyalty_points"),
     ("total_spent", "total_spent")])
BILL_DETAILS_SQL = _details_sql(
    "bills", "bill_id", "bill_number", "supplier_id", "suppliers",
    [("name", "supplier_name"), ("contact_name", "supplier_contact"), ("email", "supplier_email"),
     ("phone", "supplier_phone"), ("address", "supplier_address")])

CUSTOMER_STATEMENTS_SQL = f"""
WITH kept AS (
  SELECT i.* FROM invoices i JOIN ({APPLY_INVOICE_UPDATES_SQL}) u ON u.invoice_id = i.invoice_id
  WHERE u.status IS DISTINCT FROM 'void'
), steps AS (
  SELECT p.*, r."at" FROM ({PAYMENT_INCREMENTS_SQL}) p JOIN (SELECT DISTINCT seq, "at" FROM doc_requests) r ON r.seq = p.seq
  WHERE doc_kind = 'invoice'
), entries AS (
  SELECT customer_id, issue_date AS entry_date, 'invoice' AS entry_type, invoice_id, NULL AS seq, total_amount AS amount FROM kept
  UNION ALL SELECT customer_id, CAST(updated_at AS DATE), 'payment', invoice_id, NULL, -amount_paid FROM kept
  UNION ALL SELECT customer_id, CAST("at" AS DATE), 'payment', invoice_id, seq, -increment FROM steps JOIN kept ON invoice_id = doc_id
)
SELECT customer_id, row_number() OVER w AS line_no, entry_date, entry_type, invoice_id, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(sum(amount) OVER w AS DECIMAL(28,2)) AS balance
FROM entries WHERE amount <> 0
WINDOW w AS (PARTITION BY customer_id ORDER BY entry_date, entry_type, invoice_id, seq NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
