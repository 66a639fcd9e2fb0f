"""Requests on master data, applied in arrival order: create, replace, delete and patch.

Customers must not share an email.  Whether an email is free depends on earlier edits, and
these on the emails that they asked for.  All requests are first taken for accepted; then
each is judged by what the others leave, until no verdict changes.  As a verdict depends
on earlier requests alone, the result is that of one request after the other, and it takes
as many turns as the longest chain of requests that wait for each other's emails.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from hearthbook.functions.dedupe import drop_repeats
from hearthbook.functions.ids import assign_ids
from hearthbook.functions.scans import previous_value
from hearthbook.functions.written import written

_NEVER = (1 << 63) - 1


class Kind(NamedTuple):
    table: str
    key: str
    #: Stored column: request column, and what a missing, empty or zero value becomes.
    fields: dict[str, tuple[str, object]]
    #: The same for columns that only new records get from a request.
    first: dict[str, tuple[str, object]] = {}
    needed: tuple[str, ...] = ("name",)
    actions: tuple[str, ...] = ("create", "replace", "delete")


KINDS = {
    "customer": Kind("customers", "customer_id", {
        "full_name": ("name", None), "email": ("email", None), "phone": ("phone", None), "address": ("address", None),
        "notes": ("notes", None), "is_active": ("is_active", True)}),
    "supplier": Kind("suppliers", "supplier_id", {
        "name": ("name", None), "contact_name": ("contact_name", None), "email": ("email", None), "phone": ("phone", None),
        "address": ("address", None), "payment_terms": ("payment_terms", None), "is_active": ("is_active", True)}),
    "product": Kind("products", "product_id", {
        "name": ("name", None), "category_id": ("category_id", None), "price": ("price", 0), "cost": ("cost", 0),
        "barcode": ("barcode", None), "unit": ("unit", "pcs"), "is_active": ("is_active", True)}),
    "stock_item": Kind("stock_items", "item_id", {
        "name": ("name", None), "category": ("category", "Ingredient"), "unit": ("unit", None),
        "reorder_threshold": ("reorder_threshold", 0), "unit_cost": ("cost", 0)},
        {"quantity_on_hand": ("quantity_on_hand", 0)}, ("name", "unit")),
    "staff": Kind("staff", "staff_id", {
        "full_name": ("name", None), "position": ("position", None), "phone": ("phone", None), "email": ("email", None),
        "salary": ("salary", None), "notes": ("notes", None), "is_active": ("is_active", None)}, actions=("patch",)),
    "expense": Kind("expenses", "expense_id", {}, needed=(), actions=("delete",)),
}


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c).cast("string") == "")


def judge(master_requests: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """Distinct requests on one kind of record with ``record_id`` and ``reason``, which is null if accepted.

    The first of these that applies: ``missing``, a create or replace without a needed value;
    ``not_found``, no stored record has the id or it is deleted by now; ``email_taken``, another
    customer has exactly this email at that moment.  New records have no id yet.
    """
    kind, action = KINDS[name], F.col("action")
    columns = dict.fromkeys(c for c, _ in [*kind.fields.values(), *kind.first.values()])
    requests = drop_repeats(master_requests.where((F.col("kind") == name) & action.isin(*kind.actions)).select(
        "seq", "at", "action", F.when(action != "create", F.col(kind.key)).alias("record_id"), *columns))
    gone = requests.where(action == "delete").groupBy("record_id").agg(F.min("seq").alias("_gone_at"))
    known = stored.select(F.col(kind.key).alias("record_id"), F.lit(True).alias("_known"))
    requests = requests.join(known, "record_id", "left").join(gone, "record_id", "left")
    missing = F.lit(False)
    for column in kind.needed:
        missing |= _blank(column)
    requests = requests.withColumn("reason", (
        F.when(action.isin("create", "replace") & missing, F.lit("missing"))
        .when((action != "create") & (F.col("_known").isNull() | F.coalesce(F.col("seq") > F.col("_gone_at"), F.lit(False))),
              F.lit("not_found")))).drop("_known")
    if name == "customer":
        requests = written(requests, "customer-requests")
        taken = emails_taken(requests, stored.join(gone, stored[kind.key] == gone["record_id"], "left").select(
            F.col(kind.key).alias("record_id"), "email", "_gone_at"))
        requests = requests.join(taken.withColumn("_taken", F.lit(True)), "seq", "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_taken"), F.lit("email_taken")))).drop("_taken")
    return requests.drop("_gone_at")


def emails_taken(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """``seq`` of the requests that would give a customer the email of another one."""
    edits = requests.where("reason is null and action <> 'delete'").select(
        "seq", F.coalesce("record_id", -F.col("seq")).alias("owner"), F.when(~_blank("email"), F.col("email")).alias("email"), "_gone_at")
    held = stored.where("email <> ''").select(F.lit(-1).cast("long").alias("seq"), F.col("record_id").alias("owner"), "email", "_gone_at")
    every = edits.unionByName(held)
    # Most emails belong to one customer for ever.  Only edits of customers that meet another one matter.
    shared = every.where("email is not null").groupBy("email").agg(F.min("owner").alias("a"), F.max("owner").alias("b")).where("a <> b")
    owners = edits.join(shared, "email", "left_semi").unionByName(held.join(shared, "email", "left_semi")).select("owner").distinct()
    every = written(every.join(owners, "owner", "left_semi"), "email-claims")
    number = every.where("seq >= 0").agg(F.min("seq"), F.max("seq"), F.count("*")).first()
    taken = every.select("seq").where("false")
    if not number[2]:
        return taken
    bounds = (-number[1], 1, number[2])
    before = None
    while True:
        accepted = every.join(taken, "seq", "left_anti").withColumn("_back", -F.col("seq"))
        accepted = previous_value(accepted, "owner", "_back", "seq", "_next", bounds=bounds)
        holds = accepted.where("email is not null").select(
            "email", "seq", "owner", F.least(F.coalesce("_next", F.lit(_NEVER)), F.coalesce("_gone_at", F.lit(_NEVER))).alias("until"))
        asked = every.where("seq >= 0 and email is not null").select("email", "seq", "owner", F.lit(None).cast("long").alias("until"))
        rows = holds.unionByName(asked).join(shared, "email", "left_semi")
        # A request is judged before it holds anything itself.
        taken = written(rows.repartition("email").sortWithinPartitions("email", "seq", F.col("until").asc_nulls_first())
                        .mapInArrow(_overlaps, "seq long"), "emails-taken")
        state = tuple(taken.agg(F.count("*"), F.bit_xor(F.xxhash64("seq"))).first())
        if state == before:
            return taken
        before = state


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Requests that come while another owner holds the email.

    The two owners that hold it longest are all that has to be remembered.
    """
    email, first, second = None, (-1, None), (-1, None)
    for batch in batches:
        taken = []
        for own, seq, owner, until in zip(*(batch.column(c).to_pylist() for c in ("email", "seq", "owner", "until"))):
            if own != email:
                email, first, second = own, (-1, None), (-1, None)
            if until is None:
                if (second if first[1] == owner else first)[0] > seq:
                    taken.append(seq)
            elif owner == first[1]:
                first = max(first, (until, owner))
            elif until > first[0]:
                first, second = (until, owner), first
            elif until > second[0]:
                second = (until, owner)
        yield pa.RecordBatch.from_arrays([pa.array(taken, pa.int64())], ["seq"])


def apply(stored: DataFrame, judged: DataFrame, name: str) -> DataFrame:
    """The stored table once the accepted requests of :func:`judge` are applied; new records follow the largest id."""
    kind, accepted = KINDS[name], judged.where("reason is null")

    def value(column: str, source: str, default: object) -> Column:
        dtype = stored.schema[column].dataType
        given = F.col(source)
        if not isinstance(dtype, BooleanType):
            given = F.when(given != F.lit("" if isinstance(dtype, StringType) else 0), given)
        return F.coalesce(given, F.lit(default)).cast(dtype).alias(column)

    if kind.actions == ("patch",):
        changes = accepted.groupBy("record_id").agg(F.max_by("at", "seq").alias("_at"), *(
            F.max_by(source, F.when(F.col(source).isNotNull(), F.col("seq"))).alias(f"_{column}") for column, (source, _) in kind.fields.items()))
        joined = stored.join(changes, stored[kind.key] == changes["record_id"], "left")
        return joined.select(*(F.coalesce(f"_{c}", c).alias(c) if c in kind.fields else
                               F.coalesce("_at", c).alias(c) if c == "updated_at" else F.col(c) for c in stored.columns))
    fields = [value(column, *rule) for column, rule in kind.fields.items()]
    edits = accepted.where("action = 'replace'").select("record_id", "seq", F.struct("at", *fields).alias("row"))
    last = edits.groupBy("record_id").agg(F.max_by("row", "seq").alias("_row"))
    gone = accepted.where("action = 'delete'").select("record_id")
    kept = stored.join(gone, stored[kind.key] == gone["record_id"], "left_anti")
    kept = kept.join(last, kept[kind.key] == last["record_id"], "left").select(*(
        F.when(F.col("_row").isNotNull(), F.col("_row")["at" if c == "updated_at" else c]).otherwise(F.col(c)).alias(c)
        if c in kind.fields or c == "updated_at" else F.col(c) for c in stored.columns))
    top = stored.agg(F.max(kind.key)).first()[0] or 0
    new = assign_ids(accepted.where("action = 'create'").drop("record_id"), "seq", "_id", top)
    rules = kind.fields | kind.first

    def new_value(column: str) -> Column:
        if column == kind.key:
            return F.col("_id").alias(column)
        if column == "is_active":
            return F.lit(True).alias(column)
        if column in rules:
            return value(column, *rules[column])
        made = {"created_at": F.col("at"), "updated_at": F.col("at")}.get(
            column, F.lit(0) if column in ("loyalty_points", "total_spent", "visit_count") else F.lit(None))
        return made.cast(stored.schema[column].dataType).alias(column)

    return kept.unionByName(new.select(*map(new_value, stored.columns)))
