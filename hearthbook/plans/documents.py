"""The whole document-request job over ``doc_requests``.

Invoice and bill updates with their payments, status changes and receipts of purchase
orders, bills made from orders and deletes of drafts apply in arrival order.  A deleted
document also loses its earlier updates, payments and entries; stock that an order
brought stays.

``process_doc_requests`` returns one verdict per distinct request;
``run_process_doc_requests`` writes every output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.written import written
from hearthbook.operators import billing as B
from hearthbook.operators import inventory as I
from hearthbook.operators import purchasing as P
from hearthbook.operators.documents import DELETES, judge_requests
from hearthbook.operators.ledger import post_document_entries
from hearthbook.sources.tables import QTY, Tables

VERDICT_COLS = ["seq", "kind", "doc_id", "accepted", "reason"]


def judged(t: Tables) -> DataFrame:
    return judge_requests(t.doc_requests, t.invoices, t.bills, t.purchase_orders, t.suppliers)


def process_doc_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every distinct document request: seq, kind, doc_id, accepted, reason."""
    found = judged(Tables(spark, data_dir))
    return found.withColumn("accepted", F.col("reason").isNull()).select(VERDICT_COLS)


def document_outputs(t: Tables) -> dict[str, DataFrame]:
    """Every table the document job writes."""
    found = written(judged(t), "judged-requests")
    accepted = found.filter(F.col("reason").isNull()).drop("reason")
    gone = accepted.filter(F.col("kind").isin(*DELETES)).select("kind", "doc_id")

    def removed(kind: str) -> DataFrame:
        return gone.filter(F.col("kind") == kind).select("doc_id")

    outs: dict[str, DataFrame] = {}
    journals = []
    for kind in (B.INVOICE, B.BILL):
        acc = accepted.filter(F.col("kind") == kind.update_kind).join(removed(kind.delete_kind), "doc_id", "left_anti")
        updated = B.apply_updates(t[kind.table], acc, kind)
        full = t[kind.table].drop(*[c for c in updated.columns if c != kind.key]) \
            .join(updated, kind.key)
        outs[kind.table] = full.join(removed(kind.delete_kind)
                                     .withColumnRenamed("doc_id", kind.key), kind.key,
                                     "left_anti").select(*t[kind.table].columns)
        inc = B.payment_increments(acc)
        journals.append(B.payment_journal(inc, t[kind.table], kind, t.accounts)
                        .select("source_type", "source_id", "seq", "line_no", "entry_date",
                                "memo", "account_id", "system_key", "debit", "credit",
                                "description"))
    billed = accepted.filter(F.col("kind") == "po_bill").select("seq", "at", "created_by", "doc_id", "supplier_ref",
                                                                "due_date")
    new = written(P.bills_from_requests(billed, t.purchase_orders, t.bills), "new-bills")
    outs["bills"] = outs["bills"].unionByName(P.bills_from_orders_table(new))
    bill_lines, _ = post_document_entries(P.bills_from_orders_journal(new), t.accounts,
                                          "source_id")
    journals.append(bill_lines.select("source_type", "source_id",
                                      F.lit(None).cast("long").alias("seq"), "line_no",
                                      "entry_date", "memo", "account_id", "system_key", "debit",
                                      "credit", "description"))
    outs["journal_lines_added"] = journals[0].unionByName(journals[1]).unionByName(journals[2])
    removed_sources = [(src, kind) for kind, srcs in
                       (("invoice_delete", ("invoice", "invoice_payment")),
                        ("bill_delete", ("bill", "bill_payment"))) for src in srcs]
    parts = [removed(kind).select(F.lit(src).alias("source_type"),
                                  F.col("doc_id").alias("source_id"))
             for src, kind in removed_sources]
    sources = parts[0]
    for p in parts[1:]:
        sources = sources.unionByName(p)
    outs["journal_sources_removed"] = sources

    receipts = accepted.filter(F.col("kind") == "po_receipt")
    status_req = accepted.filter(F.col("kind") == "po_status")
    moves = (status_req.select("seq", F.col("doc_id").alias("po_id"), "status", "at")
             .unionByName(receipts.select("seq", F.col("doc_id").alias("po_id"),
                                          F.lit("received").alias("status"), "at")))
    last = moves.groupBy("po_id").agg(F.max_by(F.struct("status", "at"), "seq").alias("_u"))
    received = P.receive_purchase_orders(t.purchase_orders, receipts)
    pos = received.join(last, "po_id", "left").select(*[
        F.coalesce("_u.status", "status").alias(c) if c == "status" else
        F.coalesce("_u.at", "updated_at").alias(c) if c == "updated_at" else F.col(c)
        for c in received.columns])
    outs["purchase_orders"] = pos.join(removed("po_delete").withColumnRenamed("doc_id", "po_id"),
                                       "po_id", "left_anti")
    rs = I.restocks(receipts, t.purchase_orders)
    per = rs.groupBy("item_id").agg(F.sum("change_amount").alias("_d"))
    outs["stock_items"] = t.stock_items.join(per, "item_id", "left").select(*[
        (F.col(c) + F.coalesce("_d", F.lit(0))).cast(QTY).alias(c)
        if c == "quantity_on_hand" else F.col(c) for c in t.stock_items.columns])
    outs["inventory_transactions"] = rs
    outs["rejects"] = found.filter(F.col("reason").isNotNull()).select("seq", "reason")
    return outs


def run_process_doc_requests(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    outs = document_outputs(Tables(spark, data_dir))
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outs}
