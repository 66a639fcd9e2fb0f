"""Expenses: search, details, monthly and yearly spend, categories and posting.

Categories are free text compared exactly (case and spaces matter) except
when resolving the ledger account, where the expense account name is matched
ignoring case and an unmatched category falls back to the Other account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from hearthbook.functions.ids import global_positions
from hearthbook.functions.money import MONEY, payment_account_key, text_matches
from hearthbook.operators.ledger import (
    DEFAULT_EXPENSE_CATEGORIES, resolve_categories, system_accounts,
)
from hearthbook.functions.joins import bounded_broadcast

EXPENSE_COLUMNS = ["expense_id", "expense_number", "category", "payee", "supplier_id",
                   "payment_method", "expense_date", "amount", "tax_amount", "total_amount",
                   "reference", "status", "created_by"]


def month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    start = as_of.replace(day=1)
    nxt = (start.replace(year=start.year + 1, month=1) if start.month == 12
           else start.replace(month=start.month + 1))
    return start, nxt


def year_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    return dt.date(as_of.year, 1, 1), dt.date(as_of.year + 1, 1, 1)


def _between(col: Column, lo: dt.date, hi: dt.date) -> Column:
    """Half-open date range; plain comparisons reach the Parquet reader."""
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def search_expenses(expenses: DataFrame, suppliers: DataFrame, category: str | None = None,
                    search: str | None = None, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Expenses by exact category, text in payee/number/reference/notes and date range."""
    e = expenses
    if category is not None and category != "all":
        e = e.filter(F.col("category") == F.lit(category))
    if start is not None:
        e = e.filter(F.col("expense_date") >= F.lit(start))
    if end is not None:
        e = e.filter(F.col("expense_date") <= F.lit(end))
    e = e.filter(text_matches(search, F.col("payee"), F.col("expense_number"),
                              F.col("reference"), F.col("notes")))
    s = suppliers.select("supplier_id", F.col("name").alias("supplier_name"))
    return e.join(s, "supplier_id", "left").select(*EXPENSE_COLUMNS, "supplier_name")


def expense_details(expenses: DataFrame, suppliers: DataFrame) -> DataFrame:
    s = suppliers.select("supplier_id", F.col("name").alias("supplier_name"),
                         F.col("email").alias("supplier_email"),
                         F.col("phone").alias("supplier_phone"))
    j = expenses.join(s, "supplier_id", "left")
    return j.select("expense_id", "expense_number", "category", "payee", "expense_date",
                    "total_amount", "status", "created_by", "supplier_name", "supplier_email",
                    "supplier_phone")


def expense_totals(expenses: DataFrame, as_of: dt.date) -> DataFrame:
    """One row: month spend and count, year spend (every status, dates after as_of too)."""
    m0, m1 = month_bounds(as_of)
    y0, y1 = year_bounds(as_of)
    y = expenses.filter(_between(F.col("expense_date"), y0, y1))
    in_month = _between(F.col("expense_date"), m0, m1)
    zero = F.lit(0)
    r = y.agg(F.sum(F.when(in_month, F.col("total_amount"))).alias("_m"),
              F.count_if(in_month).alias("this_month_count"),
              F.sum("total_amount").alias("_y"))
    return r.select(F.coalesce("_m", zero).cast(MONEY).alias("this_month"),
                    "this_month_count",
                    F.coalesce("_y", zero).cast(MONEY).alias("this_year"))


def expenses_by_category(expenses: DataFrame, as_of: dt.date) -> DataFrame:
    m0, m1 = month_bounds(as_of)
    return (expenses.filter(_between(F.col("expense_date"), m0, m1))
            .groupBy("category")
            .agg(F.sum("total_amount").cast(MONEY).alias("spent"),
                 F.count(F.lit(1)).alias("count")))


def top_expense_category(expenses: DataFrame, as_of: dt.date) -> DataFrame:
    """Exactly one row: the month's largest category, or (NULL, 0)."""
    by_cat = expenses_by_category(expenses, as_of)
    best = by_cat.agg(F.min(F.struct((-F.col("spent")).alias("neg"), "category",
                                     "spent")).alias("b"))
    return best.select(F.col("b.category").alias("top_category"),
                       F.coalesce(F.col("b.spent"), F.lit(0)).cast(MONEY).alias("top_amount"))


def expense_categories(expenses: DataFrame) -> DataFrame:
    """The ten defaults in fixed order, then other categories in use in byte order."""
    spark = expenses.sparkSession
    defaults = spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(DEFAULT_EXPENSE_CATEGORIES)],
        "position int, category string")
    others = (expenses.filter(F.col("category").isNotNull()).select("category").distinct()
              .join(F.broadcast(defaults.select("category")), "category", "left_anti"))
    ranked = global_positions(others, [F.col("category")], "_p")
    extra = ranked.select((F.col("_p") + len(DEFAULT_EXPENSE_CATEGORIES)).cast(IntegerType())
                          .alias("position"), "category")
    return defaults.unionByName(extra)


def resolve_expense_accounts(expenses: DataFrame, accounts: DataFrame) -> DataFrame:
    cats = expenses.select("category").distinct()
    return resolve_categories(cats, accounts).select("category", "account_id", "account_name",
                                                     "matched")


def post_expenses(expenses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Two lines per expense with a non-zero total: category account against payment.

    Categories are resolved once per distinct category and joined back,
    instead of matching every expense row against the chart.  The category
    table is derived from the facts, so it is not counted up front: adaptive
    execution broadcasts it at run time when its shuffle output is small.
    """
    e = expenses.filter(F.col("total_amount") != 0)
    cat_map = resolve_expense_accounts(expenses, accounts) \
        .select("category", F.col("account_id").alias("_cat_account"))
    keys = system_accounts(accounts).select(F.col("system_key").alias("_pk"),
                                            F.col("account_id").alias("_pay_account"))
    e = e.withColumn("_pk", payment_account_key(F.col("payment_method")))
    j = e.join(cat_map, "category", "left").join(bounded_broadcast(keys), "_pk", "left")
    desc1 = F.when(F.col("payee").isNull() | (F.col("payee") == F.lit("")), F.col("category")) \
        .otherwise(F.col("payee"))
    zero = F.lit(0).cast(MONEY)
    lines = F.array(
        F.struct(F.lit(1).alias("line_no"), F.col("_cat_account").alias("account_id"),
                 F.col("total_amount").alias("debit"), zero.alias("credit"),
                 desc1.alias("description")),
        F.struct(F.lit(2).alias("line_no"), F.col("_pay_account").alias("account_id"),
                 zero.alias("debit"), F.col("total_amount").alias("credit"),
                 F.lit("Paid").alias("description")))
    x = j.select("expense_id", "expense_date", "expense_number", "category",
                 F.explode(lines).alias("l"))
    return x.select(
        F.col("expense_id").alias("source_id"),
        F.col("l.line_no").cast(IntegerType()).alias("line_no"),
        F.col("expense_date").alias("entry_date"),
        F.concat(F.lit("Expense "), F.col("expense_number"), F.lit(" — "), F.col("category"))
        .alias("memo"),
        F.lit("expense").alias("source_type"),
        F.col("l.account_id").alias("account_id"),
        F.col("l.debit").cast(MONEY).alias("debit"),
        F.col("l.credit").cast(MONEY).alias("credit"),
        F.col("l.description").alias("description"))


def patch_expenses(expenses: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply partial changes in ``seq`` order; NULL fields keep the old value.

    ``changes``: seq, at, expense_id, and optional category, payee, amount,
    tax_rate, expense_date, reference, notes, status.  Tax and total are
    recomputed only by a change that carries both amount and rate
    (tax = amount x rate / 100, total = amount + tax, rounded to cents); an
    amount alone leaves them stale and a rate alone is ignored.  Unknown ids
    are not applied.  The ledger is not touched.
    """
    from hearthbook.functions.money import percent_of, round_doc

    c = changes.join(expenses.select("expense_id"), "expense_id", "left_semi")
    both = F.col("amount").isNotNull() & F.col("tax_rate").isNotNull()
    c = c.withColumn("_tax", F.when(both, round_doc(percent_of(F.col("amount"),
                                                                F.col("tax_rate")))))
    c = c.withColumn("_total", F.when(both, round_doc(F.col("amount") + F.col("_tax"))))

    def last(col: str) -> Column:
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("seq")))

    fields = ["category", "payee", "amount", "expense_date", "reference", "notes", "status"]
    per = c.groupBy("expense_id").agg(*[last(f).alias(f"_u_{f}") for f in fields],
                                      last("_tax").alias("_u_tax"),
                                      last("_total").alias("_u_total"),
                                      F.max_by("at", "seq").alias("_u_at"))
    j = expenses.join(per, "expense_id", "left")
    out = [F.coalesce(F.col(f"_u_{f}"), F.col(f)).alias(f) if f in fields else F.col(f)
           for f in expenses.columns if f not in ("tax_amount", "total_amount", "updated_at")]
    j = j.select(*out, F.coalesce("_u_tax", "tax_amount").cast(MONEY).alias("tax_amount"),
                 F.coalesce("_u_total", "total_amount").cast(MONEY).alias("total_amount"),
                 F.coalesce("_u_at", "updated_at").alias("updated_at"))
    return j.select(*expenses.columns)
