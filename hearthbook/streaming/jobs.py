"""Structured Streaming forms of the sale, stock and payment jobs.

Requests arrive as files of the request tables in ascending ``seq``; each
stream ends equal to its batch job over all the input, and a stop and
restart from the checkpoint changes nothing:

* Repeated deliveries of stock moves and updates are dropped with a streaming
  ``dropDuplicates`` on ``seq``, whose seen-set lives in the checkpointed
  state store.  Sales keep no such set: a micro-batch is compared with the
  stored sales and rejects of those earlier ones whose range of ``seq`` meets
  its own, mostly none.  Nothing is dropped for being late.
* Sales and payments are written in ``foreachBatch`` into a new folder per
  micro-batch attempt (``batch_id=N/attempt=A``); nothing is ever replaced or
  deleted.  A progress record written last commits the attempt (and, for
  sales, holds the range of ``seq`` and the ids used so far, from which the
  next batch continues numbering).  Readers keep only committed attempts, one
  per batch, so a batch replayed after a failure is counted once.
* Stock keeps one state row per item in ``applyInPandasWithState`` (no
  timeout; balances never expire) and folds each item's rows of the
  micro-batch in ``seq`` order.  Payments keep status and paid amount of each
  document alike, many documents to a state row, and fold them together.
"""

from __future__ import annotations

import os
import time
import uuid
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType

from hearthbook.functions.ids import key_bounds
from hearthbook.functions.money import MONEY
from hearthbook.operators import sales as S
from hearthbook.operators.billing import BILL, INVOICE, status_set_by
from hearthbook.operators.inventory import adjustment_reason_code, from_milli, to_milli
from hearthbook.operators.ledger import explode_entries, line
from hearthbook.sources.tables import SCHEMAS

PROGRESS = "_progress"


def request_stream(spark: SparkSession, path: str, kind: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A typed streaming read of request files of one table."""
    r = spark.readStream.schema(SCHEMAS[kind])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def new_attempt() -> str:
    """A fresh, time-ordered name for one attempt at writing a micro-batch."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _write_batch(df: DataFrame, sink: str, name: str, batch_id: int, attempt: str) -> None:
    df.write.parquet(os.path.join(sink, name, f"batch_id={batch_id}", f"attempt={attempt}"))


def _read_all(spark: SparkSession, sink: str, name: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", os.path.join(sink, name)) \
            .parquet(os.path.join(sink, name))
    except AnalysisException as e:
        # Nothing written yet, or a first attempt that left no file; anything else is an error.
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def committed(spark: SparkSession, sink: str) -> DataFrame | None:
    """(batch_id, attempt) of the committed attempt of every micro-batch."""
    prog = _read_all(spark, sink, PROGRESS)
    if prog is None:
        return None
    return prog.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))


def read_sink(spark: SparkSession, sink: str, name: str) -> DataFrame | None:
    """Rows of the committed attempts of one output, without the folder columns."""
    df = _read_all(spark, sink, name)
    done = committed(spark, sink)
    if df is None or done is None:
        return None
    return df.join(F.broadcast(done), ["batch_id", "attempt"], "left_semi") \
        .drop("batch_id", "attempt")


# ---------------------------------------------------------------- sales


class _Before(NamedTuple):
    """What the sale batches before one have left."""

    last_sale_id: int
    last_item_id: int
    overlapping: list  # (batch_id, attempt) of those that hold seqs of the batch's range


def _sales_before(spark: SparkSession, sink: str, batch_id: int, lo, hi) -> _Before:
    prog = _read_all(spark, sink, PROGRESS)
    if prog is None:
        return _Before(0, 0, [])
    done = prog.filter(F.col("batch_id") < batch_id).groupBy("batch_id").agg(
        F.max("attempt").alias("attempt"),
        F.max_by(F.struct("last_sale_id", "last_item_id", "first_seq", "last_seq"), "attempt").alias("p"))
    meets = (F.col("p.first_seq") <= F.lit(hi)) & (F.col("p.last_seq") >= F.lit(lo))
    row = done.agg(F.max("p.last_sale_id").alias("s"), F.max("p.last_item_id").alias("i"),
                   F.collect_list(F.when(meets, F.struct("batch_id", "attempt"))).alias("o")).first()
    return _Before(int(row["s"] or 0), int(row["i"] or 0), row["o"])


def _without_seen(batch: DataFrame, sink: str, overlapping: list, lo, hi) -> DataFrame:
    """The requests that no earlier batch has stored or rejected."""
    if not overlapping:
        return batch
    folders = [os.path.join(sink, name, f"batch_id={b}", f"attempt={a}")
               for b, a in overlapping for name in ("sales", "rejects")]
    seen = batch.sparkSession.read.schema("seq long").parquet(*folders) \
        .filter(F.col("seq").between(lo, hi))
    return batch.join(seen, "seq", "left_anti")


def sale_batch_writer(sink: str, products: DataFrame, accounts: DataFrame):
    """The ``foreachBatch`` function that posts one micro-batch of sale requests."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = new_attempt()
        bounds = key_bounds(batch, "seq")
        lo, hi, _ = bounds
        before = _sales_before(spark, sink, batch_id, lo, hi)
        checked = []

        def keep(requests: DataFrame) -> DataFrame:
            checked.append(requests.persist())
            return requests

        try:
            requests = S.numbered_requests(_without_seen(batch, sink, before.overlapping, lo, hi),
                                           before.last_sale_id, before.last_item_id, bounds, keep)
            numbered = requests.filter(F.col("reason").isNull())
            _write_batch(S.sales_table(numbered), sink, "sales", batch_id, attempt)
            _write_batch(S.sale_items_table(numbered), sink, "sale_items", batch_id, attempt)
            costed = S.with_cogs(numbered.select(*S.JOURNAL_COLUMNS), products)
            _write_batch(S.sale_journal(costed, products, accounts), sink, "journal_lines",
                         batch_id, attempt)
            accepted = checked[0].filter(F.col("reason").isNull())
            _write_batch(S.loyalty_deltas(accepted), sink, "loyalty_deltas", batch_id, attempt)
            _write_batch(checked[0].filter(F.col("reason").isNotNull()).select("seq", "reason"), sink,
                         "rejects", batch_id, attempt)
            new = accepted.agg(F.count(F.lit(1)).alias("sales"), F.sum("line_count").alias("lines")).first()
            progress = spark.range(1).select(
                F.lit(before.last_sale_id + new["sales"]).cast("long").alias("last_sale_id"),
                F.lit(before.last_item_id + (new["lines"] or 0)).cast("long").alias("last_item_id"),
                F.lit(lo).cast("long").alias("first_seq"), F.lit(hi).cast("long").alias("last_seq"))
            _write_batch(progress, sink, PROGRESS, batch_id, attempt)
        finally:
            for df in checked:
                df.unpersist()

    return process


def start_sale_stream(spark: SparkSession, requests_path: str, products: DataFrame,
                      accounts: DataFrame, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the continuous sale job; returns the ``StreamingQuery``."""
    stream = request_stream(spark, requests_path, "sale_requests", max_files_per_trigger)
    w = stream.writeStream.foreachBatch(sale_batch_writer(sink, products, accounts)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def sale_sink_tables(spark: SparkSession, sink: str, customers: DataFrame) -> dict:
    """The accumulated outputs of the sale stream, customers with loyalty applied."""
    out = {}
    for name in ("sales", "sale_items", "journal_lines", "rejects"):
        out[name] = read_sink(spark, sink, name)
    deltas = read_sink(spark, sink, "loyalty_deltas")
    if deltas is not None:
        per = deltas.groupBy("customer_id").agg(
            F.sum("d_points").alias("d_points"), F.sum("d_spent").alias("d_spent"),
            F.sum("d_visits").alias("d_visits"), F.max("d_at").alias("d_at"))
        c = customers.join(per, "customer_id", "left")
        out["customers"] = c.select(
            "customer_id",
            (F.col("loyalty_points") + F.coalesce("d_points", F.lit(0))).cast(LongType())
            .alias("loyalty_points"),
            (F.col("total_spent") + F.coalesce("d_spent", F.lit(0))).cast(MONEY)
            .alias("total_spent"),
            (F.col("visit_count") + F.coalesce("d_visits", F.lit(0))).cast(LongType())
            .alias("visit_count"),
            F.coalesce("d_at", "updated_at").alias("updated_at"))
    return out


# ---------------------------------------------------------------- stock

STOCK_OUT = ("seq long, item_id long, accepted boolean, reason_code string, bal long")
STOCK_STATE = "bal long"


def _stock_state_fn(key, pdfs, state):
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values("seq", kind="stable")
    n = len(pdf)
    accepted = np.zeros(n, dtype=bool)
    bal_out = np.zeros(n, dtype=np.int64)
    codes = pdf["reason_code"].to_numpy(dtype=object).copy()
    valid = pd.isna(pdf["reason_code"]).to_numpy()
    bal = None
    if valid.any():
        if state.exists:
            bal = int(state.get[0])
        else:
            bal = int(pdf.loc[valid, "opening"].iloc[0])
        chg = pdf["chg"].to_numpy()
        for k in range(n):
            if not valid[k]:
                continue
            nb = bal + int(chg[k])
            if nb < 0:
                codes[k] = "negative_stock"
            else:
                bal = nb
                accepted[k] = True
                bal_out[k] = nb
        state.update((bal,))
    yield pd.DataFrame({"seq": pdf["seq"].to_numpy(dtype=np.int64),
                        "item_id": pdf["item_id"].astype("Int64"),
                        "accepted": accepted, "reason_code": codes,
                        "bal": pd.Series(bal_out, dtype="Int64").where(accepted, pd.NA)})


def stock_stream(moves: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Streaming verdicts of stock adjustments, one balance per item in state."""
    deduped = moves.dropDuplicates(["seq"])
    items = stock_items.select("item_id", F.col("quantity_on_hand").alias("opening"),
                               F.lit(True).alias("_known"))
    j = deduped.join(F.broadcast(items), "item_id", "left")
    code = adjustment_reason_code(F.col("change_amount"), F.col("reason"),
                                  F.coalesce(F.col("_known"), F.lit(False)))
    ev = j.select("seq", "item_id", code.alias("reason_code"),
                  F.coalesce(to_milli(F.col("change_amount")), F.lit(0)).alias("chg"),
                  F.coalesce(to_milli(F.col("opening")), F.lit(0)).alias("opening"))
    return ev.groupBy("item_id").applyInPandasWithState(
        _stock_state_fn, STOCK_OUT, STOCK_STATE, "append", GroupStateTimeout.NoTimeout)


def start_stock_stream(spark: SparkSession, moves_path: str, stock_items: DataFrame, sink: str,
                       checkpoint: str, max_files_per_trigger: int | None = None):
    out = stock_stream(request_stream(spark, moves_path, "stock_moves", max_files_per_trigger),
                       stock_items)
    return (out.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def stock_sink_verdicts(spark: SparkSession, sink: str) -> DataFrame:
    v = spark.read.parquet(sink)
    return v.select("seq", "item_id", "accepted", "reason_code",
                    from_milli(F.col("bal")).alias("balance_after"))


# ---------------------------------------------------------------- payments

PAY_OUT = ("seq long, doc_kind string, doc_id long, status string, paid long, "
           "increment long, posted boolean, at timestamp")
PAY_STATE = ("doc_kind array<string>, doc_id array<long>, status array<string>, "
             "paid array<long>")
#: Groups that documents are dealt into; the rows of a group are folded at once.
PAY_GROUPS = 1024
_DOC = ["doc_kind", "doc_id"]


def _pay_state_fn(key, pdfs, state):
    ev = pd.concat(list(pdfs), ignore_index=True).sort_values([*_DOC, "seq"], kind="stable",
                                                              ignore_index=True)
    held = dict(zip(("doc_kind", "doc_id", "status", "paid"),
                    state.get if state.exists else ([], [], [], [])))
    known = pd.DataFrame({"status": pd.Series(held["status"], dtype=object),
                          "paid": pd.Series(held["paid"], dtype="int64")})
    known.index = pd.MultiIndex.from_arrays([pd.Index(held["doc_kind"], dtype=object),
                                             pd.Index(held["doc_id"], dtype="int64")], names=_DOC)
    # The row of each event's document in the state, -1 for a document not seen before.
    at = known.index.get_indexer(pd.MultiIndex.from_frame(ev[_DOC]))
    seen = at >= 0
    status, paid = ev["stored_status"].to_numpy(object).copy(), ev["stored_paid"].to_numpy("int64").copy()
    status[seen], paid[seen] = known["status"].to_numpy()[at[seen]], known["paid"].to_numpy()[at[seen]]

    place = np.arange(len(ev))
    first = ~ev.duplicated(_DOC).to_numpy()
    start = np.maximum.accumulate(np.where(first, place, 0))

    def latest(changed, new, old):
        """Each row's value after it: the document's last change so far, else what it had before."""
        last = np.maximum.accumulate(np.where(changed, place, -1))
        return np.where(last >= start, new[np.maximum(last, 0)], old)

    sets, pays = ev["set_status"].notna().to_numpy(), ev["pays"].to_numpy(bool)
    status_after = latest(sets, ev["set_status"].to_numpy(object), status)
    paid_after = latest(pays, ev["paid_c"].to_numpy("int64"), paid)
    paid_before = np.where(first, paid, np.roll(paid_after, 1))
    increment = paid_after - paid_before
    out = ev[["seq", *_DOC]].assign(
        status=status_after, paid=paid_after,
        increment=pd.Series(increment, dtype="Int64").where(pays, pd.NA),
        posted=pays & (increment > 0), at=ev["at"])
    now = out.loc[~out.duplicated(_DOC, keep="last"), [*_DOC, "status", "paid"]]
    left = known.drop(index=known.index[np.unique(at[seen])]).reset_index()
    now = pd.concat([left, now]) if len(left) else now
    state.update(tuple([None if v is None or v != v else v for v in now[c].tolist()]
                       for c in ("doc_kind", "doc_id", "status", "paid")))
    yield out


def payment_stream(updates: DataFrame, invoices: DataFrame, bills: DataFrame) -> DataFrame:
    """Streaming state changes of invoice and bill updates (unknown documents dropped)."""
    docs = (invoices.select(F.lit("invoice").alias("doc_kind"),
                            F.col("invoice_id").alias("doc_id"), "total_amount",
                            F.col("amount_paid").alias("_sp"), F.col("status").alias("_ss"))
            .unionByName(bills.select(F.lit("bill").alias("doc_kind"),
                                      F.col("bill_id").alias("doc_id"), "total_amount",
                                      F.col("amount_paid").alias("_sp"),
                                      F.col("status").alias("_ss"))))
    u = updates.filter(F.col("kind").isin(INVOICE.update_kind, BILL.update_kind)) \
        .dropDuplicates(["seq"])
    u = u.withColumn("doc_kind", F.when(F.col("kind") == F.lit(INVOICE.update_kind),
                                        F.lit("invoice")).otherwise(F.lit("bill")))
    j = u.join(docs, ["doc_kind", "doc_id"], "inner")
    ev = j.select("seq", "at", "doc_kind", "doc_id",
                  status_set_by(F.col("status"), F.col("amount_paid"), F.col("total_amount"))
                  .alias("set_status"),
                  F.col("amount_paid").isNotNull().alias("pays"),
                  F.coalesce((F.col("amount_paid") * 100).cast(LongType()), F.lit(0)).alias("paid_c"),
                  F.col("_ss").alias("stored_status"),
                  (F.col("_sp") * 100).cast(LongType()).alias("stored_paid"))
    ev = ev.withColumn("part", F.pmod(F.xxhash64("doc_kind", "doc_id"), F.lit(PAY_GROUPS)))
    return ev.groupBy("part").applyInPandasWithState(
        _pay_state_fn, PAY_OUT, PAY_STATE, "append", GroupStateTimeout.NoTimeout)


def payment_batch_writer(sink: str, invoices: DataFrame, bills: DataFrame,
                         accounts: DataFrame):
    """``foreachBatch`` writing state changes and the payment journal of one batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        attempt = new_attempt()
        try:
            _write_batch(batch, sink, "changes", batch_id, attempt)
            journals = []
            for kind, docs in ((INVOICE, invoices), (BILL, bills)):
                numbers = docs.select(F.col(kind.key).alias("doc_id"), kind.number)
                p = batch.filter(F.col("posted") & (F.col("doc_kind") == F.lit(kind.name))) \
                    .join(numbers, "doc_id", "left")
                inc = (F.col("increment").cast("decimal(20,0)") * F.lit(0.01)
                       .cast("decimal(3,2)")).cast(MONEY)
                if kind is INVOICE:
                    ls = F.array(line(F.lit("bank"), inc, None, "Customer payment"),
                                 line(F.lit("ar"), None, inc, "A/R settled"))
                    memo = F.concat(F.lit("Payment received — "), F.col(kind.number))
                else:
                    ls = F.array(line(F.lit("ap"), inc, None, "A/P settled"),
                                 line(F.lit("bank"), None, inc, "Supplier payment"))
                    memo = F.concat(F.lit("Payment made — "), F.col(kind.number))
                entries = p.select(
                    "seq", F.to_date("at").alias("entry_date"), memo.alias("memo"),
                    F.lit(kind.payment_source).alias("source_type"),
                    F.col("doc_id").alias("source_id"), ls.alias("lines"))
                journals.append(explode_entries(entries, accounts).select(
                    "seq", "line_no", "entry_date", "memo", "source_type", "source_id",
                    "account_id", "system_key", "debit", "credit", "description"))
            _write_batch(journals[0].unionByName(journals[1]), sink, "journal_lines", batch_id,
                         attempt)
            _write_batch(batch.sparkSession.createDataFrame([(True,)], "done boolean"), sink,
                         PROGRESS, batch_id, attempt)
        finally:
            batch.unpersist()

    return process


def start_payment_stream(spark: SparkSession, requests_path: str, invoices: DataFrame,
                         bills: DataFrame, accounts: DataFrame, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None):
    stream = request_stream(spark, requests_path, "doc_requests", max_files_per_trigger)
    changes = payment_stream(stream, invoices, bills)
    return (changes.writeStream
            .foreachBatch(payment_batch_writer(sink, invoices, bills, accounts))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def payment_final_state(spark: SparkSession, sink: str, invoices: DataFrame,
                        bills: DataFrame) -> DataFrame:
    """Final status and paid amount of every invoice and bill after the stream."""
    docs = (invoices.select(F.lit("invoice").alias("doc_kind"),
                            F.col("invoice_id").alias("doc_id"), "status", "amount_paid")
            .unionByName(bills.select(F.lit("bill").alias("doc_kind"),
                                      F.col("bill_id").alias("doc_id"), "status",
                                      "amount_paid")))
    ch = read_sink(spark, sink, "changes")
    if ch is None:
        return docs
    last = ch.groupBy("doc_kind", "doc_id").agg(F.max_by(F.struct("status", "paid"), "seq")
                                                 .alias("_l"))
    j = docs.join(last, ["doc_kind", "doc_id"], "left")
    paid = (F.col("_l.paid").cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)"))
    return j.select("doc_kind", "doc_id",
                    F.when(F.col("_l").isNotNull(), F.col("_l.status")).otherwise(F.col("status"))
                    .alias("status"),
                    F.coalesce(paid, F.col("amount_paid")).cast(MONEY).alias("amount_paid"))
