"""Prices and costs of products over time, and what sales earned at the cost of their day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.dedupe import drop_repeats
from hearthbook.functions.ids import assign_ids
from hearthbook.functions.joins import bounded_broadcast

VALUES = ["name", "price", "cost", "is_active"]


def product_history(products: DataFrame, master_requests: DataFrame) -> DataFrame:
    """The versions of every product, from the stored one (no ``valid_from``) to the latest or its deletion.

    Edits count at the time they were made, in whatever order they arrived; after a deletion
    none does.  Versions that lasted no time are left out, equal neighbours are one version.
    """
    requests = drop_repeats(master_requests.where("kind = 'product' and action in ('create', 'replace', 'delete')").select(
        "seq", "at", "action", "product_id", *VALUES)).where("action = 'delete' or name <> ''")
    zero = F.lit(0).cast("decimal(14,4)")
    edits = requests.withColumns({"price": F.coalesce("price", zero), "cost": F.coalesce("cost", zero),
                                  "is_active": F.coalesce((F.col("action") == "create") | F.col("is_active"), F.lit(True))})
    top = products.agg(F.max("product_id")).first()[0] or 0
    new = assign_ids(edits.where("action = 'create'").drop("product_id"), "seq", "product_id", top)
    old = edits.where("action <> 'create'").join(products.select("product_id"), "product_id", "left_semi")
    gone = old.where("action = 'delete'").groupBy("product_id").agg(F.min(F.struct("at", "seq")).alias("gone"))
    columns = ["product_id", "at", "seq", *VALUES]
    stored = products.withColumns({"at": F.lit(None).cast("timestamp"), "seq": F.lit(None).cast("long")})
    rows = stored.select(columns).unionByName(old.where("action = 'replace'").select(columns)).join(gone, "product_id", "left") \
        .where("gone is null or at is null or struct(at, seq) < gone") \
        .unionByName(new.select(columns), allowMissingColumns=True)
    order = Window.partitionBy("product_id").orderBy(F.col("at").asc_nulls_first(), F.col("seq").asc_nulls_first())
    until = F.coalesce(F.lead("at").over(order), F.col("gone.at"))
    lasting = rows.withColumn("_until", until).where("at is null or _until is null or at < _until")
    values = F.struct(*VALUES)
    changed = lasting.withColumn("_same", F.lag(values).over(order).eqNullSafe(values) & (F.row_number().over(order) > 1)).where("not _same")
    return changed.select("product_id", F.row_number().over(order).cast("long").alias("version"), F.col("at").alias("valid_from"),
                          until.alias("valid_to"), *VALUES)


def product_margins(accepted: DataFrame, history: DataFrame, first: dt.datetime | None, last: dt.datetime | None) -> DataFrame:
    """Quantity, revenue, cost and profit of every product and month, at the cost valid when each sale was made.

    ``first`` and ``last`` are the times of the first and last sale.  Versions are laid out by
    month, so that a sale is compared only with those of its product and month.
    """
    def month(c) -> Column:
        return F.trunc(F.to_date(c), "month")

    lines = accepted.select("at", month("at").alias("month"), F.explode("items").alias("line")).select(
        "at", "month", F.col("line.product_id").alias("product_id"), F.col("line.quantity").alias("quantity"),
        F.col("line.unit_price").alias("price")).where("product_id is not null")
    begin, end = (F.lit(x).cast("timestamp") for x in (first, last))
    spans = history.select("product_id", "valid_from", "valid_to", F.col("cost").alias("unit_cost"),
                           F.greatest("valid_from", begin).alias("_low"), F.least("valid_to", end).alias("_high")) \
        .where("_low <= _high and unit_cost is not null")
    versions = spans.select("*", F.explode(F.sequence(month("_low"), month("_high"), F.expr("interval 1 month"))).alias("month"))
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("at"))) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    v = bounded_broadcast(versions.drop("_low", "_high")).alias("v")
    priced = lines.alias("l").join(v, (F.col("l.product_id") == F.col("v.product_id")) & (F.col("l.month") == F.col("v.month")) & valid, "left")

    def total(amount, kind: str) -> Column:
        return F.round(F.coalesce(F.sum(amount), F.lit(0)), 2 if kind.endswith("2)") else 3).cast(kind)

    quantity, cost = F.col("quantity"), F.col("unit_cost")
    return priced.groupBy("l.product_id", "l.month").agg(
        total(quantity, "decimal(24,3)").alias("quantity"), total(quantity * F.col("price"), "decimal(28,2)").alias("revenue"),
        total(quantity * cost, "decimal(28,2)").alias("cost"), total(quantity * (F.col("price") - cost), "decimal(28,2)").alias("profit"),
        total(F.when(cost.isNull(), quantity), "decimal(24,3)").alias("uncosted"))
