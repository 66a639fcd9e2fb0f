"""Document requests judged in arrival order, each by what its documents are just before it.

A delete needs a draft, so it depends on the status that earlier updates set.  After it,
every request finds the document gone.  A purchase order can be billed while no bill
names it, so that depends on earlier deletes of its bills.

No loop runs over the requests.  What status a request sets depends on the request and
the stored row alone, so the status before each one is a scan, the first delete that
finds a draft is the moment a document goes, and all other verdicts follow from those moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dedupe import drop_repeats
from hearthbook.functions.ids import key_bounds
from hearthbook.functions.scans import previous_value
from hearthbook.functions.written import written
from hearthbook.operators.billing import status_set_by
from hearthbook.operators.purchasing import PO_STATUSES, kind_table

UPDATES = ["invoice_update", "bill_update"]
DELETES = ["invoice_delete", "bill_delete", "po_delete"]
KINDS = [*UPDATES, *DELETES, "po_status", "po_receipt", "po_bill"]

_NEVER = (1 << 63) - 1


def judge_requests(doc_requests: DataFrame, invoices: DataFrame, bills: DataFrame,
                   purchase_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every distinct request with ``reason``, which is null if it is accepted.

    The first of these that applies: ``unknown_kind``; for ``po_bill``, ``already_billed`` while a
    bill names the order; ``not_found``, the document was never stored or an earlier request
    deleted it, or the supplier of an order to bill is unknown; ``bad_status`` for
    ``po_status``; ``not_draft`` for deletes.  Requests reach only documents that were stored
    before them all, so a bill made here stays.

    Updates also carry ``total_amount`` and ``_stored_paid`` of their document.
    """
    supplied = suppliers.select("supplier_id", F.lit(True).alias("supplied")).distinct()
    no_money = F.lit(None).cast("decimal(18,2)")
    stored = (
        invoices.select(F.lit("invoices").alias("table"), F.col("invoice_id").alias("doc_id"), "status",
                        "total_amount", "amount_paid", F.lit(None).cast("boolean").alias("supplied"))
        .unionByName(bills.select(F.lit("bills").alias("table"), F.col("bill_id").alias("doc_id"), "status",
                                  "total_amount", "amount_paid", F.lit(None).cast("boolean").alias("supplied")))
        .unionByName(purchase_orders.join(supplied, "supplier_id", "left").select(
            F.lit("purchase_orders").alias("table"), F.col("po_id").alias("doc_id"), "status",
            no_money.alias("total_amount"), no_money.alias("amount_paid"), "supplied")))
    stored = stored.withColumnsRenamed({"status": "_stored_status", "amount_paid": "_stored_paid"}) \
        .withColumn("_known", F.lit(True))
    kind, status = F.col("kind"), F.col("status")
    sets = (F.when(kind.isin(*UPDATES), status_set_by(status, F.col("amount_paid"), F.col("total_amount")))
            .when((kind == "po_status") & status.isin(*PO_STATUSES), status)
            .when(kind == "po_receipt", F.lit("received")))
    requests = (drop_repeats(doc_requests).withColumn("table", kind_table(kind))
                .join(stored, ["table", "doc_id"], "left")
                .withColumn("_document", F.concat("table", F.lit(" "), F.col("doc_id").cast("string")))
                .withColumn("_sets", sets))
    requests = previous_value(requests, "_document", "seq", "_sets", "_before", bounds=key_bounds(doc_requests, "seq"))
    draft = F.coalesce(F.coalesce("_before", "_stored_status") == "draft", F.lit(False)) & F.col("_known").isNotNull()
    requests = written(requests.withColumn("_draft", draft).drop("_document", "_sets", "_before", "_stored_status"),
                       "doc-requests")

    gone = (requests.where(kind.isin(*DELETES) & F.col("_draft")).groupBy("table", "doc_id")
            .agg(F.min("seq").alias("_gone_at")))
    requests = requests.join(gone, ["table", "doc_id"], "left")
    missing = F.col("_known").isNull() | F.coalesce(F.col("seq") > F.col("_gone_at"), F.lit(False))
    billing, others = requests.where(kind == "po_bill"), requests.where(~(F.coalesce(kind, F.lit("")) == "po_bill"))
    others = others.withColumn("reason", (
        F.when(~F.coalesce(kind.isin(*KINDS), F.lit(False)), F.lit("unknown_kind"))
        .when(missing, F.lit("not_found"))
        .when((kind == "po_status") & ~F.coalesce(status.isin(*PO_STATUSES), F.lit(False)), F.lit("bad_status"))
        .when(kind.isin(*DELETES) & ~F.col("_draft"), F.lit("not_draft"))))

    bills_gone = gone.where(F.col("table") == "bills").select(F.col("doc_id").alias("bill_id"), "_gone_at")
    billed = (bills.where("po_id is not null").select("bill_id", F.col("po_id").alias("doc_id"))
              .join(bills_gone, "bill_id", "left").groupBy("doc_id")
              .agg(F.max(F.coalesce("_gone_at", F.lit(_NEVER))).alias("_billed_until")))
    billing = billing.join(billed, "doc_id", "left").withColumn("reason", (
        F.when(F.col("seq") < F.col("_billed_until"), F.lit("already_billed"))
        .when(missing | F.col("supplied").isNull(), F.lit("not_found"))))
    first = billing.where("reason is null").groupBy("doc_id").agg(F.min("seq").alias("_billed_at"))
    billing = billing.join(first, "doc_id", "left").withColumn(
        "reason", F.when(F.col("seq") > F.col("_billed_at"), F.lit("already_billed")).otherwise(F.col("reason")))
    columns = [*doc_requests.columns, "total_amount", "_stored_paid", "reason"]
    return others.select(columns).unionByName(billing.select(columns))
