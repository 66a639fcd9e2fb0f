"""Point-of-sale requests: validation, pricing, storage, ledger and loyalty.

Till requests arrive as ``sale_requests`` rows (a header plus an ``items``
array).  A request can be delivered more than once with the same ``seq``; the
copies are identical, so any filter may run before the copies are dropped.

Pricing is per row with higher-order array functions (no shuffle):
line = quantity x unit price, subtotal = sum of lines,
tax = (subtotal - discount) x rate / 100, total = subtotal - discount + tax.
Amounts stay exact until each stored amount is rounded once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from hearthbook.functions.ids import key_bounds, prefix_offsets
from hearthbook.functions.joins import bounded_broadcast, spread_lookup
from hearthbook.functions.money import (
    MONEY, WORK, payment_account_key, percent_of, round_doc, round_ledger,
)
from hearthbook.functions.dedupe import drop_repeats
from hearthbook.operators.ledger import JOURNAL_LINE_FIELDS, explode_entries, line

# ---------------------------------------------------------------- validation


# Columns priced sales carry; reports read only these (``notes`` stays unread).
PRICING_COLUMNS = ["seq", "at", "created_by", "customer_id", "payment_method",
                   "discount_amount", "tax_rate", "items"]
# What totals, per-method and per-day reports need.
REPORT_COLUMNS = ["seq", "at", "payment_method", "discount_amount", "tax_rate", "items"]


def distinct_requests(requests: DataFrame, columns: list[str] | None = None,
                      partitioned: bool = False) -> DataFrame:
    """One row per ``seq``: repeated deliveries of a request count once.

    ``columns`` are selected before the copies are dropped, so a report reads
    only what it uses (the whole-row distinct would otherwise keep every
    column alive).
    """
    return drop_repeats(requests.select(*columns) if columns else requests, partitioned)


def sale_reject_reason(items: Column) -> Column:
    """First failing rule of a sale request, NULL when it is accepted."""
    bad_line = F.exists(items, lambda x: x["quantity"].isNull() | x["unit_price"].isNull())
    return (F.when(items.isNull() | (F.size(items) == 0), F.lit("no_items"))
            .when(bad_line, F.lit("bad_line")))


def validate_sale_requests(requests: DataFrame) -> DataFrame:
    """seq, at, accepted, reason for every distinct request."""
    d = distinct_requests(requests, ["seq", "at", "items"])
    reason = sale_reject_reason(F.col("items"))
    return d.select("seq", "at", reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_requests(requests: DataFrame, columns: list[str] | None = None,
                      partitioned: bool = False) -> DataFrame:
    """Distinct requests that pass validation (all columns unless ``columns`` is given)."""
    d = distinct_requests(requests, columns, partitioned)
    return d.filter(sale_reject_reason(F.col("items")).isNull())


def sale_rejects(requests: DataFrame) -> DataFrame:
    """Quarantine rows ``(seq, reason)`` of rejected requests."""
    d = distinct_requests(requests, ["seq", "items"])
    reason = sale_reject_reason(F.col("items"))
    return d.filter(reason.isNotNull()).select("seq", reason.alias("reason"))


# ---------------------------------------------------------------- pricing


def _line_amount(x: Column) -> Column:
    return x["quantity"] * x["unit_price"]


def stored_payment_method(method: Column) -> Column:
    """NULL or empty becomes 'cash'; anything else is kept exactly as typed."""
    return F.when(method.isNull() | (method == F.lit("")), F.lit("cash")).otherwise(method)


def with_exact_amounts(accepted: DataFrame) -> DataFrame:
    """Add the unrounded ``sub_x``, ``disc_x``, ``tax_x``, ``total_x`` and ``line_count``."""
    zero = F.lit(0).cast(WORK)
    sub = F.aggregate("items", zero, lambda acc, x: (acc + _line_amount(x)).cast(WORK))
    disc = F.coalesce(F.col("discount_amount"), F.lit(0).cast(MONEY))
    rate = F.coalesce(F.col("tax_rate"), F.lit(0).cast("decimal(7,4)"))
    return (accepted
            .withColumn("sub_x", sub)
            .withColumn("disc_x", disc)
            .withColumn("tax_x", percent_of(F.col("sub_x") - F.col("disc_x"), rate))
            .withColumn("total_x", F.col("sub_x") - F.col("disc_x") + F.col("tax_x"))
            .withColumn("line_count", F.size("items").cast(IntegerType())))


def price_sales(requests: DataFrame, columns: list[str] = PRICING_COLUMNS) -> DataFrame:
    """Priced accepted sales, amounts rounded once to cents (halves away from zero).

    ``columns`` limits what is read: a report that needs neither the customer
    nor the cashier passes ``REPORT_COLUMNS``.
    """
    p = with_exact_amounts(accepted_requests(requests, columns))
    keep = [c for c in ("customer_id", "created_by") if c in columns]
    out = p.select(
        "seq", "at", *[c for c in keep if c == "customer_id"],
        stored_payment_method(F.col("payment_method")).alias("payment_method"),
        round_doc(F.col("sub_x")).alias("subtotal"),
        round_doc(F.col("disc_x")).alias("discount_amount"),
        round_doc(F.col("tax_x")).alias("tax_amount"),
        round_doc(F.col("total_x")).alias("total_amount"),
        "line_count", *[c for c in keep if c == "created_by"])
    return out


def in_range(requests: DataFrame, start: dt.datetime | None, end: dt.datetime | None,
             as_of: dt.datetime | None = None) -> DataFrame:
    """Requests whose ``at`` lies in [start, end], both inclusive.

    A missing end is ``as_of`` and a missing start is ``as_of`` minus seven
    days, each defaulted on its own.  The filter runs on the raw scan so it
    reaches the Parquet reader.
    """
    if end is None:
        end = as_of
    if start is None and as_of is not None:
        start = as_of - dt.timedelta(days=7)
    out = requests
    if start is not None:
        out = out.filter(F.col("at") >= F.lit(start))
    if end is not None:
        out = out.filter(F.col("at") <= F.lit(end))
    return out


# ---------------------------------------------------------------- ids and lines


def assign_sale_ids(requests: DataFrame, last_id: int = 0) -> DataFrame:
    """seq, sale_id: accepted sales numbered from ``last_id + 1`` in seq order."""
    out = prefix_offsets(
        requests.select("seq", "items"), "seq", bounds=key_bounds(requests, "seq"),
        prepare=lambda k: accepted_requests(k, partitioned=True).select("seq", "_bucket"))
    return out.select("seq", (F.col("rank_before") + F.lit(last_id + 1)).cast(LongType())
                      .alias("sale_id"))


def with_cogs_in_partition(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``cogs_x`` (unrounded cost of goods) to rows clustered by ``_bucket``.

    Lines are exploded together with their row, costs are broadcast-joined,
    and a window per (bucket, seq) sums them; the window's clustering is
    already given by the bucket partitioning, so nothing is shuffled and the
    rows flow through a single branch of the plan.
    """
    costs = bounded_broadcast(products.filter(F.col("cost").isNotNull())
                              .select(F.col("product_id").alias("_pid"), F.col("cost")
                                      .alias("_cost")))
    e = rows.select("*", F.posexplode("items").alias("_pos", "_x"))
    e = e.join(costs, F.col("_x.product_id") == F.col("_pid"), "left")
    w = Window.partitionBy(*[c for c in ("_bucket", "seq") if c in rows.columns])
    line_cost = (F.col("_x.quantity") * F.col("_cost")).cast(WORK)
    e = e.withColumn("cogs_x", F.sum(line_cost).over(w))
    return e.filter(F.col("_pos") == 0).drop("_pos", "_x", "_pid", "_cost")


def numbered_sales(requests: DataFrame, last_id: int = 0, last_item_id: int = 0,
                   products: DataFrame | None = None) -> DataFrame:
    """Accepted sales with exact amounts, ``sale_id`` and ``first_item_id``.

    Sale lines are numbered consecutively in (sale_id, list position) order,
    which is (seq, position) order because sale ids follow seq.  With
    ``products`` the unrounded cost of goods ``cogs_x`` is added in the same
    partitions (NULL when no line has a known cost).
    """
    def prepare(k: DataFrame) -> DataFrame:
        rows = with_exact_amounts(accepted_requests(k, partitioned=True))
        return with_cogs_in_partition(rows, products) if products is not None else rows

    out = prefix_offsets(requests, "seq", {"lines": "line_count"},
                         bounds=key_bounds(requests, "seq"), prepare=prepare)
    return (out.withColumn("sale_id", (F.col("rank_before") + F.lit(last_id + 1)).cast(LongType()))
            .withColumn("first_item_id",
                        (F.col("lines_before") + F.lit(last_item_id + 1)).cast(LongType()))
            .drop("rank_before", "lines_before"))


def checked_requests(requests: DataFrame) -> DataFrame:
    """Every request once, with its exact amounts and its ``reason`` when it is rejected.

    ``requests`` may be clustered by ``_bucket``; copies are then dropped in place, by the same
    sort that later numbers the sales.
    """
    keys = [c for c in ("_bucket", "seq") if c in requests.columns]
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
    d = requests.withColumn("_copy", copy).filter(F.col("_copy") == 1).drop("_copy")
    return with_exact_amounts(d).withColumn("reason", sale_reject_reason(F.col("items")))


def with_cogs(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales without their ``items`` but with ``cogs_x``, their unrounded cost of goods.

    Each line carries the other columns of its sale, so choose few; lines of a sale are summed up
    where they are, before anything is shuffled.
    """
    kept = [c for c in sales.columns if c != "items"]
    costs = bounded_broadcast(products.filter(F.col("cost").isNotNull()).select("product_id", "cost"))
    lines = sales.select(*kept, F.explode("items").alias("x")) \
        .select(*kept, F.col("x.product_id").alias("product_id"), F.col("x.quantity").alias("q"))
    return lines.join(costs, "product_id", "left").groupBy(*kept).agg(
        F.sum((F.col("q") * F.col("cost")).cast(WORK)).alias("cogs_x"))


def numbered_requests(requests: DataFrame, last_id: int, last_item_id: int, bounds: tuple,
                      keep) -> DataFrame:
    """Checked requests, rejected ones included, with the ids that accepted ones get.

    ``keep`` is called with the checked requests and may cache them; they are read more than once.
    """
    def weighed(k: DataFrame) -> DataFrame:
        accepted = F.col("reason").isNull()
        return keep(checked_requests(k)).withColumn("_sales", accepted.cast("int")) \
            .withColumn("_lines", F.when(accepted, F.col("line_count")).otherwise(0))

    out = prefix_offsets(requests, "seq", {"sales": "_sales", "lines": "_lines"}, bounds=bounds,
                         prepare=weighed)
    return (out.withColumn("sale_id", (F.col("sales_before") + F.lit(last_id + 1)).cast(LongType()))
            .withColumn("first_item_id",
                        (F.col("lines_before") + F.lit(last_item_id + 1)).cast(LongType()))
            .drop("rank_before", "sales_before", "lines_before", "_sales", "_lines"))


def sales_table(numbered: DataFrame) -> DataFrame:
    """The stored ``sales`` rows of numbered sales."""
    return numbered.select(
        "sale_id", "seq", "customer_id",
        round_doc(F.col("sub_x")).alias("subtotal"),
        round_doc(F.col("tax_x")).alias("tax_amount"),
        round_doc(F.col("disc_x")).alias("discount_amount"),
        round_doc(F.col("total_x")).alias("total_amount"),
        stored_payment_method(F.col("payment_method")).alias("payment_method"),
        "notes", "created_by", F.col("at").alias("created_at"))


def sale_items_table(numbered: DataFrame) -> DataFrame:
    """The stored ``sale_items`` rows: one per line, subtotal rounded to cents."""
    e = numbered.select("sale_id", "seq", "first_item_id", F.posexplode("items").alias("pos", "x"))
    return e.select(
        (F.col("first_item_id") + F.col("pos")).cast(LongType()).alias("sale_item_id"),
        "sale_id", "seq",
        F.col("x.product_id").alias("product_id"),
        F.col("x.description").alias("description"),
        F.col("x.quantity").alias("quantity"),
        F.col("x.unit_price").alias("unit_price"),
        round_doc(_line_amount(F.col("x"))).alias("subtotal"))


# ---------------------------------------------------------------- cost of goods


def cogs_exact(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """seq, cogs_x: unrounded sum of quantity x cost over lines with a known cost.

    The catalogue is broadcast when it is small; line rows of one sale sit in
    one input partition, so the partial aggregate collapses them before the
    shuffle on seq.
    """
    costs = products.filter(F.col("cost").isNotNull()).select("product_id", "cost")
    lines = accepted.select("seq", F.explode("items").alias("x")) \
        .select("seq", F.col("x.product_id").alias("product_id"), F.col("x.quantity").alias("q"))
    joined = lines.join(bounded_broadcast(costs), "product_id")
    return joined.groupBy("seq").agg(
        F.sum((F.col("q") * F.col("cost")).cast(WORK)).alias("cogs_x"))


def sale_cogs(requests: DataFrame, products: DataFrame) -> DataFrame:
    """seq, cogs for accepted sales whose rounded cost of goods is positive."""
    c = cogs_exact(accepted_requests(requests, ["seq", "items"]), products)
    c = c.select("seq", round_ledger(F.col("cogs_x")).alias("cogs"))
    return c.filter(F.col("cogs") > 0)


# ---------------------------------------------------------------- journal

# What the journal needs of numbered sales.
JOURNAL_COLUMNS = ["sale_id", "seq", "at", "created_by", "payment_method", "sub_x", "disc_x",
                   "tax_x", "total_x", "items"]


def sale_journal(numbered: DataFrame, products: DataFrame, accounts: DataFrame) -> DataFrame:
    """Journal lines of every numbered sale.

    Candidate lines are built as an array per sale, zero lines are filtered
    out and the rest are numbered by position, all without a shuffle.  Cost
    of goods comes with the numbered sales when they were built with the
    catalogue (``numbered_sales(..., products=...)``), else through a join on
    seq.
    """
    if "cogs_x" in numbered.columns:
        c = round_ledger(F.col("cogs_x"))
        s = numbered.withColumn("cogs", F.when(c > 0, c))
    else:
        cogs = cogs_exact(numbered.select("seq", "items"), products) \
            .select("seq", round_ledger(F.col("cogs_x")).alias("cogs")) \
            .filter(F.col("cogs") > 0)
        s = numbered.join(cogs, "seq", "left")
    total = round_ledger(F.col("total_x"))
    sub = round_ledger(F.col("sub_x"))
    tax = round_ledger(F.col("tax_x"))
    disc = round_ledger(F.col("disc_x"))
    cg = F.coalesce(F.col("cogs"), F.lit(0).cast(MONEY))
    cands = F.array(
        line(payment_account_key(F.col("payment_method")), total, None, "Sale received"),
        line(F.lit("sales_income"), None, sub, "Sales revenue"),
        line(F.lit("sales_tax"), None, tax, "Sales tax collected"),
        line(F.lit("discounts"), disc, None, "Discount given"),
        line(F.lit("cogs"), cg, None, "Cost of goods sold"),
        line(F.lit("inventory"), None, cg, "Inventory reduction"),
    )
    entries = s.select(
        "sale_id", "seq",
        F.to_date("at").alias("entry_date"),
        F.concat(F.lit("POS Sale #"), F.col("sale_id").cast("string")).alias("memo"),
        F.col("created_by"),
        cands.alias("lines"))
    out = explode_entries(entries, accounts)
    return out.select("sale_id", "line_no", "entry_date", "memo", *JOURNAL_LINE_FIELDS)


# ---------------------------------------------------------------- loyalty


def accrue_loyalty(customers: DataFrame, accepted_exact: DataFrame) -> DataFrame:
    """Customers after a batch of priced sales (one row per customer).

    points += floor(total) per sale on the unrounded total; spend += the
    total rounded to cents; visits += 1; updated_at = latest ``at``.  The
    per-customer totals are a partial + final aggregate, so a house account
    that owns many sales does not overload one task.
    """
    per = (accepted_exact.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.sum(F.floor(F.col("total_x")).cast(LongType())).alias("d_points"),
                F.sum(round_doc(F.col("total_x"))).alias("d_spent"),
                F.count(F.lit(1)).alias("d_visits"),
                F.max("at").alias("d_at")))
    c = customers.join(per, "customer_id", "left")
    return c.select(
        "customer_id",
        (F.col("loyalty_points") + F.coalesce("d_points", F.lit(0))).cast(LongType())
        .alias("loyalty_points"),
        (F.col("total_spent") + F.coalesce("d_spent", F.lit(0))).cast(MONEY).alias("total_spent"),
        (F.col("visit_count") + F.coalesce("d_visits", F.lit(0))).cast(LongType())
        .alias("visit_count"),
        F.coalesce("d_at", "updated_at").alias("updated_at"))


def loyalty_deltas(accepted_exact: DataFrame) -> DataFrame:
    """Per-customer increments of one batch (for streaming and incremental use)."""
    return (accepted_exact.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum(F.floor(F.col("total_x")).cast(LongType())).alias("d_points"),
                 F.sum(round_doc(F.col("total_x"))).cast("decimal(28,2)").alias("d_spent"),
                 F.count(F.lit(1)).alias("d_visits"),
                 F.max("at").alias("d_at")))


# ---------------------------------------------------------------- reports


def sales_totals(priced: DataFrame) -> DataFrame:
    """One row: count, revenue, average order, tax and discounts (zeros when empty)."""
    zero = F.lit(0).cast(MONEY)
    a = priced.agg(F.count(F.lit(1)).alias("sale_count"),
                   F.sum("total_amount").alias("rev"),
                   F.sum("tax_amount").alias("tx"),
                   F.sum("discount_amount").alias("dc"))
    return a.select(
        "sale_count",
        F.coalesce(F.col("rev"), zero).cast(MONEY).alias("revenue"),
        F.when(F.col("sale_count") > 0, F.col("rev").cast("double") / F.col("sale_count"))
        .otherwise(F.lit(0.0)).alias("avg_order"),
        F.coalesce(F.col("tx"), zero).cast(MONEY).alias("tax"),
        F.coalesce(F.col("dc"), zero).cast(MONEY).alias("discounts"))


def sales_by_payment(priced: DataFrame) -> DataFrame:
    """Sale count and total per stored payment method."""
    return priced.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("total_amount").cast(MONEY).alias("total"))


def daily_sales(priced: DataFrame) -> DataFrame:
    """Sale count and revenue per UTC day of ``at``; empty days are absent."""
    return priced.groupBy(F.to_date("at").alias("day")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("total_amount").cast(MONEY).alias("revenue"))


def top_items(accepted: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` line descriptions with the largest revenue (before discount and tax)."""
    lines = accepted.select(F.explode("items").alias("x"))
    g = lines.groupBy(F.col("x.description").alias("description")).agg(
        F.sum("x.quantity").cast("decimal(24,3)").alias("qty"),
        F.sum(round_doc(_line_amount(F.col("x")))).cast(MONEY).alias("revenue"))
    return g.orderBy(F.col("revenue").desc(), F.col("description").asc_nulls_last()).limit(k)


def list_sales(priced: DataFrame, customers: DataFrame, payment_method: str | None = None,
               limit: int = 100) -> DataFrame:
    """The ``limit`` newest sales with customer name and line count.

    The top rows are chosen first (a bounded top-k), so only ``limit``
    customer ids are looked up.
    """
    p = priced
    if payment_method is not None:
        p = p.filter(F.col("payment_method") == F.lit(payment_method))
    top = p.orderBy(F.col("at").desc(), F.col("seq").desc()).limit(limit)
    ids = top.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    names = customers.select("customer_id", "full_name").join(F.broadcast(ids), "customer_id",
                                                              "left_semi")
    out = top.join(F.broadcast(names), "customer_id", "left")
    return out.select("seq", "at", F.col("full_name").alias("customer_name"),
                      F.col("created_by").alias("cashier_id"), "payment_method", "subtotal",
                      "tax_amount", "discount_amount", "total_amount",
                      F.col("line_count").cast(LongType()).alias("line_count"))


def sale_lines(numbered: DataFrame) -> Column:
    """The sale's lines as an array ordered by sale_item_id (list order), built in place."""
    return F.transform("items", lambda x, i: F.struct(
        (F.col("first_item_id") + i).cast(LongType()).alias("sale_item_id"),
        x["product_id"].alias("product_id"), x["description"].alias("description"),
        x["quantity"].alias("quantity"), x["unit_price"].alias("unit_price"),
        round_doc(_line_amount(x)).alias("subtotal")))


def sale_details(numbered: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sale with customer name, cashier and its lines ordered by id.

    Lines are rebuilt from the request's own ``items`` array, so no line rows
    are shuffled; only the customer name arrives through a join.  Walk-in sales
    have no customer and a house customer has many, so these are spread.
    """
    names = customers.select("customer_id", F.col("full_name").alias("customer_name"))
    s = spread_lookup(numbered, names, "customer_id", "seq")
    return s.select(
        "sale_id", "seq", "customer_id", "customer_name",
        F.col("created_by").alias("cashier_id"),
        stored_payment_method(F.col("payment_method")).alias("payment_method"),
        round_doc(F.col("total_x")).alias("total_amount"),
        F.col("at").alias("created_at"), sale_lines(numbered).alias("lines"))


def bought_together(accepted: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most sales hold together with it.

    ``share`` is the part of the product's sales that hold the other one too; ``lift`` compares
    that with how often the other one sells in general.
    """
    baskets = accepted.select(F.array_compact(F.array_distinct(F.transform("items", lambda x: x["product_id"]))).alias("basket"))
    holders = baskets.select(F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("sales"))
    pairs = baskets.select(F.explode("basket").alias("a"), "basket") \
        .select("a", F.explode(F.filter("basket", lambda x: x > F.col("a"))).alias("b")) \
        .groupBy("a", "b").agg(F.count("*").alias("together"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_id")),
                                          F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_id")))).alias("p"), "together")
    ranked = both.select("p.*", "together").withColumn("rank", F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("together"), "other_id"))).where(F.col("rank") <= k)
    others = holders.select(F.col("product_id").alias("other_id"), F.col("sales").alias("_other"))
    return ranked.join(holders, "product_id").join(others, "other_id").select(
        "product_id", "rank", "other_id", "together", (F.col("together") / F.col("sales")).alias("share"),
        (F.col("together") * F.lit(accepted.count()).cast("double") / (F.col("sales").cast("double") * F.col("_other"))).alias("lift"))
