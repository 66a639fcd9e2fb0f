"""Purchasing, stock and document-request jobs: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.ids import key_bounds, merge_bounds
from hearthbook.operators import inventory as I
from hearthbook.operators import purchasing as P
from hearthbook.operators.ledger import post_document_entries
from hearthbook.sources.tables import Tables


def list_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of known suppliers with total cost and line count."""
    t = Tables(spark, data_dir)
    return P.list_purchase_orders(t.purchase_orders, t.suppliers)


def purchase_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of known suppliers with their lines and stock item names."""
    t = Tables(spark, data_dir)
    return P.purchase_order_details(t.purchase_orders, t.suppliers, t.stock_items)


def purchase_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as rows, numbered by list position."""
    return P.purchase_order_lines(Tables(spark, data_dir).purchase_orders)


def unbilled_purchase_orders(spark: SparkSession, data_dir: str,
                             supplier_id: int | None = None) -> DataFrame:
    """Received orders that no bill names yet."""
    t = Tables(spark, data_dir)
    return P.unbilled_purchase_orders(t.purchase_orders, t.bills, supplier_id)


def validate_doc_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known target and allowed status of every document request."""
    t = Tables(spark, data_dir)
    return P.validate_doc_requests(t.doc_requests, t.invoices, t.bills, t.purchase_orders)


def set_po_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses after the last valid status request of each."""
    t = Tables(spark, data_dir)
    return P.set_po_status(t.purchase_orders, t.doc_requests)


def delete_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of delete requests on invoices, bills and orders."""
    t = Tables(spark, data_dir)
    return P.delete_drafts(t.doc_requests, t.invoices, t.bills, t.purchase_orders)


def bill_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft bills made from order billing requests, one per order."""
    t = Tables(spark, data_dir)
    new, _ = P.bill_purchase_orders(t.doc_requests, t.purchase_orders, t.bills, t.suppliers)
    return new.select("po_id", "bill_id", "supplier_id", "supplier_ref", "issue_date",
                      "due_date", "subtotal", "tax_amount", "total_amount", "amount_paid",
                      "status", "notes", "line_count")


def run_bill_purchase_orders(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the new bills (with copied lines), their journal lines and rejects."""
    t = Tables(spark, data_dir)
    new, rejects = P.bill_purchase_orders(t.doc_requests, t.purchase_orders, t.bills,
                                          t.suppliers)
    lines, _ = post_document_entries(P.bills_from_orders_journal(new), t.accounts, "source_id")
    outs = {"new_bills": P.bills_from_orders_table(new), "journal_lines": lines,
            "rejects": rejects}
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outs}


def _restocks(t: Tables) -> DataFrame:
    receipts, _ = I.receipt_requests(t.doc_requests, t.purchase_orders)
    return I.restocks(receipts, t.purchase_orders)


def receive_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restock rows of every accepted order receipt."""
    return _restocks(Tables(spark, data_dir))


def run_receive_purchase_orders(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write received orders, stock after receipts, restock transactions and rejects."""
    t = Tables(spark, data_dir)
    receipts, rejects = I.receipt_requests(t.doc_requests, t.purchase_orders)
    rs = I.restocks(receipts, t.purchase_orders)
    per = rs.groupBy("item_id").agg(F.sum("change_amount").alias("_d"),
                                    F.max("created_at").alias("_at"))
    stock = t.stock_items.join(per, "item_id", "left").select(*[
        (F.col(c) + F.coalesce("_d", F.lit(0))).cast("decimal(14,3)").alias(c)
        if c == "quantity_on_hand" else
        F.coalesce("_at", c).alias(c) if c == "updated_at" else F.col(c)
        for c in t.stock_items.columns])
    outs = {"purchase_orders": P.receive_purchase_orders(t.purchase_orders, receipts),
            "stock_items": stock, "inventory_transactions": rs, "rejects": rejects}
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outs}


def validate_stock_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and first failing rule of every stock adjustment."""
    t = Tables(spark, data_dir)
    return I.validate_stock_moves(t.stock_moves, t.stock_items)


def adjust_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded stock adjustments in arrival order."""
    t = Tables(spark, data_dir)
    return I.adjust_stock(t.stock_moves, t.stock_items)


def run_adjust_stock(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write verdicts, inventory transactions, stock after and rejects."""
    t = Tables(spark, data_dir)
    verdicts = I.adjust_stock(t.stock_moves, t.stock_items)
    outs = {"verdicts": verdicts,
            "inventory_transactions": I.stock_transactions(t.stock_moves, verdicts),
            "stock_items": I.stock_after(t.stock_items, verdicts, t.stock_moves),
            "rejects": verdicts.filter(~F.col("accepted"))
            .select("seq", F.col("reason_code").alias("reason"))}
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outs}


def _event_bounds(t: Tables) -> tuple:
    """Seq range and size of both request logs (footer statistics of the raw tables)."""
    return merge_bounds(key_bounds(t.stock_moves, "seq"), key_bounds(t.doc_requests, "seq"))


def closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock after receipts and guarded adjustments in one order."""
    t = Tables(spark, data_dir)
    return I.closing_stock(t.stock_items, t.stock_moves, _restocks(t), bounds=_event_bounds(t))


def restock_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to reorder, and from whom it came last."""
    t = Tables(spark, data_dir)
    return P.restock_list(t.stock_items, closing_stock(spark, data_dir), t.purchase_orders, t.suppliers)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock of every item, valued first in, first out."""
    t = Tables(spark, data_dir)
    receipts, _ = I.receipt_requests(t.doc_requests, t.purchase_orders)
    return I.stock_valuation(t.stock_items, closing_stock(spark, data_dir), receipts, t.purchase_orders)


def match_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was ordered, received and billed for every purchase order."""
    t = Tables(spark, data_dir)
    receipts, _ = I.receipt_requests(t.doc_requests, t.purchase_orders)
    new_bills, _ = P.bill_purchase_orders(t.doc_requests, t.purchase_orders, t.bills, t.suppliers)
    return P.match_purchases(t.purchase_orders, receipts, t.bills, new_bills)


def stock_history(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The latest movements of every item."""
    t = Tables(spark, data_dir)
    return I.stock_history(t.stock_moves, t.stock_items, _restocks(t), n, _event_bounds(t))


# ---------------------------------------------------------------- DuckDB statements

_PO_COST = """COALESCE(list_sum(list_transform(lines, lambda l: l.quantity *
                  COALESCE(l.unit_cost, 0::DECIMAL(14,4)))), 0)"""

LIST_PURCHASE_ORDERS_SQL = f"""
SELECT p.po_id, p.supplier_id, s.name AS supplier_name, p.status, p.created_by, p.created_at,
       CAST({_PO_COST} AS DECIMAL(38,7)) AS total_cost, CAST(len(p.lines) AS BIGINT) AS item_count
FROM purchase_orders p JOIN suppliers s ON s.supplier_id = p.supplier_id
"""

PURCHASE_ORDER_LINES_SQL = """
SELECT po_id, CAST(line_no AS INTEGER) AS line_no, l.po_item_id, l.inventory_item_id,
       l.description, l.quantity, l.unit_cost, l.received_quantity
FROM (SELECT po_id, UNNEST(lines) AS l, UNNEST(range(1, len(lines) + 1)) AS line_no
      FROM purchase_orders)
"""

UNBILLED_PURCHASE_ORDERS_SQL = f"""
SELECT po_id, supplier_id, CAST({_PO_COST} AS DECIMAL(38,7)) AS total_cost,
       CAST(len(lines) AS BIGINT) AS item_count, created_at
FROM purchase_orders p
WHERE status = 'received'
  AND NOT EXISTS (SELECT 1 FROM bills b WHERE b.po_id = p.po_id)
"""

VALIDATE_DOC_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM doc_requests ORDER BY seq),
ids AS (
  SELECT 'invoice_' AS p, invoice_id AS id FROM invoices
  UNION ALL SELECT 'bill_', bill_id FROM bills
  UNION ALL SELECT 'po_', po_id FROM purchase_orders
),
v AS (
  SELECT r.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM ids WHERE starts_with(r.kind, ids.p) AND ids.id = r.doc_id)
      THEN 'not_found'
    WHEN r.kind = 'po_status' AND (r.status IS NULL OR r.status NOT IN
         ('draft', 'sent', 'received', 'cancelled')) THEN 'bad_status' END AS reason
  FROM r
)
SELECT seq, kind, doc_id, reason IS NULL AS accepted, reason FROM v
"""

SET_PO_STATUS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM doc_requests WHERE kind = 'po_status' ORDER BY seq),
ok AS (SELECT * FROM r WHERE status IN ('draft', 'sent', 'received', 'cancelled')),
last AS (SELECT doc_id, arg_max(status, seq) AS s, arg_max("at", seq) AS a FROM ok GROUP BY 1)
SELECT p.po_id, COALESCE(last.s, p.status) AS status, COALESCE(last.a, p.updated_at) AS updated_at
FROM purchase_orders p LEFT JOIN last ON last.doc_id = p.po_id
"""

DELETE_DRAFTS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM doc_requests
           WHERE kind IN ('invoice_delete', 'bill_delete', 'po_delete') ORDER BY seq),
docs AS (
  SELECT 'invoice_delete' AS kind, invoice_id AS id, status FROM invoices
  UNION ALL SELECT 'bill_delete', bill_id, status FROM bills
  UNION ALL SELECT 'po_delete', po_id, status FROM purchase_orders
),
j AS (
  SELECT r.seq, r.kind, r.doc_id, d.id IS NOT NULL AS known, d.status = 'draft' AS draft
  FROM r LEFT JOIN docs d ON d.kind = r.kind AND d.id = r.doc_id
),
f AS (
  SELECT *, MIN(seq) FILTER (WHERE known AND draft) OVER (PARTITION BY kind, doc_id) AS first_del
  FROM j
),
v AS (
  SELECT seq, kind, doc_id, CASE
    WHEN NOT known THEN 'not_found'
    WHEN first_del IS NOT NULL AND seq > first_del THEN 'not_found'
    WHEN draft IS NOT TRUE THEN 'not_draft' END AS reason
  FROM f
)
SELECT seq, kind, doc_id, reason IS NULL AS deleted, reason FROM v
"""

RECEIVE_PURCHASE_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM doc_requests WHERE kind = 'po_receipt' ORDER BY seq),
l AS (SELECT po_id, UNNEST(lines) AS x FROM purchase_orders)
SELECT r.seq, l.po_id, l.x.po_item_id AS po_item_id, l.x.inventory_item_id AS item_id,
       l.x.quantity AS change_amount, 'restock' AS reason,
       'Received via PO #' || CAST(l.po_id AS VARCHAR) AS note, r.created_by,
       r."at" AS created_at
FROM r JOIN l ON l.po_id = r.doc_id
WHERE l.x.inventory_item_id IS NOT NULL
"""

VALIDATE_STOCK_MOVES_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) * FROM stock_moves ORDER BY seq),
c AS (
  SELECT m.seq, m.item_id,
    CASE WHEN m.change_amount IS NULL OR m.change_amount = 0 THEN 'bad_change'
         WHEN m.reason IS NULL OR m.reason NOT IN ('restock', 'used_in_production', 'waste',
                                                   'correction') THEN 'bad_reason'
         WHEN s.item_id IS NULL THEN 'not_found' END AS reason_code
  FROM m LEFT JOIN stock_items s ON s.item_id = m.item_id
)
SELECT seq, item_id, reason_code, reason_code IS NULL AS valid FROM c
"""

# The guard as a recursive walk over each item's valid adjustments in seq order.
ADJUST_STOCK_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT ON (seq) * FROM stock_moves ORDER BY seq),
checked AS (
  SELECT m.seq, m.item_id, m.change_amount, s.quantity_on_hand AS opening,
    CASE WHEN m.change_amount IS NULL OR m.change_amount = 0 THEN 'bad_change'
         WHEN m.reason IS NULL OR m.reason NOT IN ('restock', 'used_in_production', 'waste',
                                                   'correction') THEN 'bad_reason'
         WHEN s.item_id IS NULL THEN 'not_found' END AS reason_code
  FROM m LEFT JOIN stock_items s ON s.item_id = m.item_id
),
v AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY seq) AS rn
  FROM checked WHERE reason_code IS NULL
),
walk(item_id, rn, seq, bal, accepted) AS (
  SELECT item_id, 0::BIGINT, NULL::BIGINT, CAST(quantity_on_hand AS DECIMAL(24,3)), true
  FROM stock_items
  UNION ALL
  SELECT v.item_id, v.rn, v.seq,
         CASE WHEN w.bal + v.change_amount >= 0 THEN w.bal + v.change_amount ELSE w.bal END,
         w.bal + v.change_amount >= 0
  FROM walk w JOIN v ON v.item_id = w.item_id AND v.rn = w.rn + 1
)
SELECT c.seq, c.item_id,
       c.reason_code IS NULL AND w.accepted AS accepted,
       CASE WHEN c.reason_code IS NOT NULL THEN c.reason_code
            WHEN NOT w.accepted THEN 'negative_stock' END AS reason_code,
       CASE WHEN c.reason_code IS NULL AND w.accepted THEN CAST(w.bal AS DECIMAL(14,3)) END
         AS balance_after
FROM checked c LEFT JOIN walk w ON w.seq = c.seq
"""

PURCHASE_ORDER_DETAILS_SQL = """
WITH po AS (
  SELECT p.*, s.name AS supplier_name, s.email AS supplier_email, s.phone AS supplier_phone
  FROM purchase_orders p JOIN suppliers s ON s.supplier_id = p.supplier_id
),
l AS (SELECT po_id, UNNEST(lines) AS x FROM po),
n AS (
  SELECT l.po_id, list(struct_pack(po_item_id := x.po_item_id,
                                   inventory_item_id := x.inventory_item_id,
                                   description := x.description, quantity := x.quantity,
                                   unit_cost := x.unit_cost,
                                   received_quantity := x.received_quantity,
                                   item_name := i.name, item_unit := i.unit)) AS ls
  FROM l LEFT JOIN stock_items i ON i.item_id = l.x.inventory_item_id
  GROUP BY l.po_id
)
SELECT po.po_id, po.status, po.supplier_name, po.supplier_email, po.supplier_phone,
       COALESCE(list_sort(n.ls), []) AS lines
FROM po LEFT JOIN n ON n.po_id = po.po_id
"""

BILL_PURCHASE_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM doc_requests WHERE kind = 'po_bill' ORDER BY seq),
known AS (SELECT p.* FROM purchase_orders p
          WHERE p.supplier_id IN (SELECT supplier_id FROM suppliers)),
valid AS (
  SELECT r.*, k.supplier_id, k.lines FROM r JOIN known k ON k.po_id = r.doc_id
  WHERE r.doc_id NOT IN (SELECT po_id FROM bills WHERE po_id IS NOT NULL)
),
win AS (SELECT * FROM valid
        QUALIFY ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY seq) = 1)
SELECT doc_id AS po_id,
       CAST((SELECT MAX(bill_id) FROM bills) + ROW_NUMBER() OVER (ORDER BY seq) AS BIGINT)
         AS bill_id,
       supplier_id, supplier_ref, CAST("at" AS DATE) AS issue_date, due_date,
       CAST(ROUND(COALESCE(list_sum(list_transform(lines, lambda l: l.quantity *
            COALESCE(l.unit_cost, 0::DECIMAL(14,4)))), 0), 2) AS DECIMAL(18,2)) AS subtotal,
       0::DECIMAL(18,2) AS tax_amount,
       CAST(ROUND(COALESCE(list_sum(list_transform(lines, lambda l: l.quantity *
            COALESCE(l.unit_cost, 0::DECIMAL(14,4)))), 0), 2) AS DECIMAL(18,2)) AS total_amount,
       0::DECIMAL(18,2) AS amount_paid, 'draft' AS status,
       'Bill for PO-' || CASE WHEN length(CAST(doc_id AS VARCHAR)) >= 4
                               THEN CAST(doc_id AS VARCHAR)
                               ELSE lpad(CAST(doc_id AS VARCHAR), 4, '0') END AS notes,
       CAST(len(lines) AS INTEGER) AS line_count
FROM win
"""

# Adjustments and receipts in one seq order, walked per item.
_STOCK_WALK = """
WITH RECURSIVE m AS (SELECT DISTINCT ON (seq) * FROM stock_moves ORDER BY seq),
adj AS (
  SELECT m.seq, m.item_id, NULL::BIGINT AS po_item_id, m.change_amount, true AS guarded,
         m.reason, m.note, m.created_by, m."at"
  FROM m JOIN stock_items s ON s.item_id = m.item_id
  WHERE m.change_amount IS NOT NULL AND m.change_amount <> 0
    AND m.reason IN ('restock', 'used_in_production', 'waste', 'correction')
),
rq AS (SELECT DISTINCT ON (seq) * FROM doc_requests WHERE kind = 'po_receipt' ORDER BY seq),
pl AS (SELECT po_id, UNNEST(lines) AS x FROM purchase_orders),
rec AS (
  SELECT rq.seq, pl.x.inventory_item_id AS item_id, pl.x.po_item_id AS po_item_id,
         pl.x.quantity AS change_amount, false AS guarded, 'restock' AS reason,
         'Received via PO #' || CAST(pl.po_id AS VARCHAR) AS note, rq.created_by, rq."at"
  FROM rq JOIN pl ON pl.po_id = rq.doc_id
  WHERE pl.x.inventory_item_id IS NOT NULL
),
ev AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY seq, po_item_id NULLS FIRST) AS rn
  FROM (SELECT * FROM adj UNION ALL
        SELECT * FROM rec WHERE item_id IN (SELECT item_id FROM stock_items))
),
walk(item_id, rn, bal, accepted) AS (
  SELECT item_id, 0::BIGINT, CAST(quantity_on_hand AS DECIMAL(24,3)), true FROM stock_items
  UNION ALL
  SELECT e.item_id, e.rn,
         CASE WHEN NOT e.guarded OR w.bal + e.change_amount >= 0 THEN w.bal + e.change_amount
              ELSE w.bal END,
         NOT e.guarded OR w.bal + e.change_amount >= 0
  FROM walk w JOIN ev e ON e.item_id = w.item_id AND e.rn = w.rn + 1
),
done AS (SELECT e.*, w.accepted FROM ev e JOIN walk w ON w.item_id = e.item_id AND w.rn = e.rn)"""

CLOSING_STOCK_SQL = _STOCK_WALK + """
SELECT s.item_id, s.quantity_on_hand AS opening,
  CAST(COALESCE((SELECT SUM(change_amount) FROM rec WHERE rec.item_id = s.item_id), 0)
       AS DECIMAL(24,3)) AS received,
  CAST(COALESCE((SELECT SUM(change_amount) FROM done
                 WHERE done.item_id = s.item_id AND done.guarded AND done.accepted), 0)
       AS DECIMAL(24,3)) AS adjusted,
  (SELECT COUNT(*) FROM done WHERE done.item_id = s.item_id AND done.guarded
                               AND NOT done.accepted) AS rejected_count,
  CAST(s.quantity_on_hand
       + COALESCE((SELECT SUM(change_amount) FROM rec WHERE rec.item_id = s.item_id), 0)
       + COALESCE((SELECT SUM(change_amount) FROM done
                   WHERE done.item_id = s.item_id AND done.guarded AND done.accepted), 0)
       AS DECIMAL(24,3)) AS closing
FROM stock_items s
"""

STOCK_HISTORY_SQL = _STOCK_WALK + """,
moves AS (
  SELECT item_id, seq, po_item_id, change_amount, reason, note, created_by, "at" AS created_at
  FROM done WHERE accepted AND guarded
  UNION ALL
  SELECT item_id, seq, po_item_id, change_amount, reason, note, created_by, "at" FROM rec
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, seq, po_item_id, change_amount, reason, note,
       created_by, created_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY created_at DESC, seq DESC,
                                   po_item_id DESC NULLS LAST) AS rank FROM moves)
WHERE rank <= 50
"""

RESTOCK_LIST_SQL = f"""
WITH ordered AS (
  SELECT po_id, supplier_id, created_at, UNNEST(lines) AS line, UNNEST(range(len(lines))) AS place
  FROM purchase_orders WHERE status IS DISTINCT FROM 'cancelled'
), latest AS (
  SELECT line.inventory_item_id AS item_id, po_id, supplier_id, line.unit_cost AS last_cost FROM ordered
  QUALIFY row_number() OVER (PARTITION BY line.inventory_item_id ORDER BY created_at DESC, po_id DESC, place) = 1
)
SELECT i.item_id, i.name, CAST(c.closing AS DECIMAL(24,3)) AS closing, i.reorder_threshold,
       CAST(i.reorder_threshold - c.closing AS DECIMAL(24,3)) AS shortage, l.po_id AS last_po_id, l.supplier_id,
       s.name AS supplier_name, l.last_cost
FROM stock_items i JOIN ({CLOSING_STOCK_SQL}) c USING (item_id) LEFT JOIN latest l USING (item_id)
LEFT JOIN suppliers s ON s.supplier_id = l.supplier_id
WHERE c.closing <= i.reorder_threshold
"""

STOCK_VALUATION_SQL = f"""
WITH closing AS ({CLOSING_STOCK_SQL}),
r AS (SELECT DISTINCT seq, doc_id FROM doc_requests WHERE kind = 'po_receipt'),
l AS (SELECT po_id, UNNEST(lines) AS x, UNNEST(range(len(lines))) AS place FROM purchase_orders),
d AS (
  SELECT x.inventory_item_id AS item_id, x.quantity AS quantity, x.unit_cost AS cost,
         sum(x.quantity) OVER (PARTITION BY x.inventory_item_id ORDER BY seq DESC, place DESC ROWS UNBOUNDED PRECEDING) AS reached
  FROM r JOIN l ON po_id = doc_id WHERE x.quantity > 0
), used AS (
  SELECT s.item_id, greatest(0, least(quantity, closing - reached + quantity)) AS used, coalesce(cost, unit_cost, 0) AS cost
  FROM d JOIN stock_items s ON s.item_id = d.item_id JOIN closing c ON c.item_id = s.item_id
), covered AS (SELECT item_id, sum(used) AS covered, sum(used * cost) AS cost FROM used GROUP BY 1)
SELECT s.item_id, s.name, c.closing, CAST(coalesce(covered, 0) AS DECIMAL(24,3)) AS from_deliveries,
       CAST(round(coalesce(cost, 0) + (greatest(closing, 0) - coalesce(covered, 0)) * coalesce(unit_cost, 0), 2) AS DECIMAL(28,2)) AS value
FROM stock_items s JOIN closing c ON c.item_id = s.item_id LEFT JOIN covered v ON v.item_id = s.item_id
"""

MATCH_PURCHASES_SQL = f"""
WITH r AS (SELECT doc_id, count(DISTINCT seq) AS receipts FROM doc_requests WHERE kind = 'po_receipt' GROUP BY 1),
l AS (SELECT po_id, UNNEST(lines) AS x FROM purchase_orders),
v AS (SELECT po_id, sum(x.quantity * x.unit_cost) AS ordered, sum(x.received_quantity * x.unit_cost) AS stored FROM l GROUP BY 1),
b AS (SELECT po_id, supplier_id, subtotal FROM bills WHERE status IS DISTINCT FROM 'void'
      UNION ALL SELECT po_id, supplier_id, subtotal FROM ({BILL_PURCHASE_ORDERS_SQL})),
m AS (
  SELECT p.po_id, p.supplier_id, CAST(round(coalesce(ordered, 0), 2) AS DECIMAL(28,2)) AS ordered,
         CAST(round(coalesce(CASE WHEN receipts > 0 THEN ordered ELSE stored END, 0), 2) AS DECIMAL(28,2)) AS received,
         coalesce(receipts, 0) AS receipts,
         CAST(coalesce((SELECT sum(subtotal) FROM b WHERE b.po_id = p.po_id), 0) AS DECIMAL(28,2)) AS billed,
         (SELECT count(*) FROM b WHERE b.po_id = p.po_id) AS bill_count,
         EXISTS (SELECT 1 FROM b WHERE b.po_id = p.po_id AND b.supplier_id <> p.supplier_id) AS other_supplier
  FROM purchase_orders p LEFT JOIN r ON r.doc_id = p.po_id LEFT JOIN v ON v.po_id = p.po_id
)
SELECT *, CASE WHEN bill_count = 0 THEN 'not_billed' WHEN received = 0 AND billed <> 0 THEN 'not_received'
               WHEN receipts > 1 THEN 'received_twice' WHEN billed > received THEN 'overbilled'
               WHEN billed < received THEN 'underbilled' ELSE 'matched' END AS result
FROM m
"""
