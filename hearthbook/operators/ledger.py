"""Double-entry posting.

An entry is a header (date, memo, source) with debit/credit lines.  Lines
name their account by system key, by expense category or by explicit id.
Posting rounds each amount to cents (halves toward +infinity), drops lines
that are zero on both sides, resolves accounts and accepts an entry only when
its debits and credits differ by at most one cent.  An entry left with no
line is not posted at all.

Documents build their candidate lines as an array column per row, so zero
filtering, numbering and the balance test happen inside the row; the only
join is the lookup of account ids in the (small) chart of accounts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from hearthbook.functions.joins import bounded_broadcast
from hearthbook.functions.money import MONEY, round_ledger

JOURNAL_LINE_FIELDS = ("account_id", "system_key", "debit", "credit", "description")

# The chart of accounts every posting needs: system key, account type, name.
REQUIRED_SYSTEM_ACCOUNTS = [
    ("cash", "asset", "Cash"),
    ("bank", "asset", "Bank"),
    ("ar", "asset", "Accounts Receivable"),
    ("inventory", "asset", "Inventory"),
    ("ap", "liability", "Accounts Payable"),
    ("credit_card", "liability", "Credit Card"),
    ("sales_tax", "liability", "Sales Tax Payable"),
    ("sales_income", "income", "Sales Income"),
    ("discounts", "income", "Discounts"),
    ("cogs", "expense", "Cost of Goods Sold"),
    ("expense_supplies", "expense", "Supplies"),
    ("expense_other", "expense", "Other"),
]

# Default expense categories, in their fixed display order.
DEFAULT_EXPENSE_CATEGORIES = [
    "Rent", "Utilities", "Supplies", "Payroll", "Marketing",
    "Maintenance", "Transport", "Insurance", "Equipment", "Other",
]

BALANCE_TOLERANCE = Decimal("0.01")


def line(system_key: Column, debit: Column | None, credit: Column | None,
         description: str | Column) -> Column:
    """A candidate journal line; the unused side is 0."""
    zero = F.lit(0).cast(MONEY)
    desc = F.lit(description) if isinstance(description, str) else description
    return F.struct(
        system_key.alias("system_key"),
        (debit if debit is not None else zero).cast(MONEY).alias("debit"),
        (credit if credit is not None else zero).cast(MONEY).alias("credit"),
        desc.cast("string").alias("description"))


def nonzero_lines(lines: Column) -> Column:
    return F.filter(lines, lambda x: (x["debit"] != 0) | (x["credit"] != 0))


def lines_balance(lines: Column) -> Column:
    """True when the array's debits and credits differ by at most one cent."""
    zero = F.lit(0).cast("decimal(28,2)")
    dr = F.aggregate(lines, zero, lambda a, x: (a + x["debit"]).cast("decimal(28,2)"))
    cr = F.aggregate(lines, zero, lambda a, x: (a + x["credit"]).cast("decimal(28,2)"))
    return F.abs(dr - cr) <= F.lit(BALANCE_TOLERANCE)


def system_accounts(accounts: DataFrame) -> DataFrame:
    """system_key -> account_id (lowest id when a key repeats)."""
    return (accounts.filter(F.col("system_key").isNotNull())
            .groupBy("system_key").agg(F.min("account_id").alias("account_id")))


def explode_entries(entries: DataFrame, accounts: DataFrame,
                    lines_col: str = "lines") -> DataFrame:
    """One row per non-zero line, numbered ``line_no`` from 1, with its account id.

    Entries whose lines are all zero give no row.
    """
    kept = entries.withColumn(lines_col, nonzero_lines(F.col(lines_col)))
    e = kept.select(*[c for c in entries.columns if c != lines_col],
                    F.posexplode(lines_col).alias("_pos", "_l"))
    e = e.select(*[c for c in entries.columns if c != lines_col],
                 (F.col("_pos") + 1).cast(IntegerType()).alias("line_no"),
                 F.col("_l.system_key").alias("system_key"),
                 F.col("_l.debit").alias("debit"),
                 F.col("_l.credit").alias("credit"),
                 F.col("_l.description").alias("description"))
    return e.join(bounded_broadcast(system_accounts(accounts)), "system_key", "left")


def post_document_entries(entries: DataFrame, accounts: DataFrame, key: str,
                          lines_col: str = "lines"):
    """Post one candidate entry per document row.

    Returns ``(lines, rejects)``: the posted lines of balanced entries and
    ``(key, reason='unbalanced')`` for the others.  Balance is tested on the
    non-zero lines before anything is exploded.
    """
    kept = entries.withColumn(lines_col, nonzero_lines(F.col(lines_col)))
    ok = lines_balance(F.col(lines_col))
    rejects = kept.filter(~ok).select(key, F.lit("unbalanced").alias("reason"))
    posted = explode_entries(kept.filter(ok), accounts, lines_col)
    return posted, rejects


# ---------------------------------------------------------------- account lookup


def expense_account_names(accounts: DataFrame) -> DataFrame:
    """lower(name) -> lowest expense account id with that name."""
    return (accounts.filter(F.col("account_type") == F.lit("expense"))
            .groupBy(F.lower("name").alias("_lname"))
            .agg(F.min(F.struct("account_id", "name")).alias("_acct")))


def resolve_categories(categories: DataFrame, accounts: DataFrame,
                       category_col: str = "category") -> DataFrame:
    """Map each category to its expense account (case-insensitive name match).

    Adds ``account_id``, ``account_name`` and ``matched``; an unmatched
    category falls back to the ``expense_other`` account.
    """
    names = bounded_broadcast(expense_account_names(accounts))
    fallback = accounts.filter(F.col("system_key") == F.lit("expense_other"))
    other_id = fallback.select(F.min("account_id")).scalar()
    other_name = fallback.select(F.min_by("name", "account_id")).scalar()
    j = categories.join(names, F.lower(F.col(category_col)) == F.col("_lname"), "left")
    return j.select(
        *categories.columns,
        F.coalesce(F.col("_acct.account_id"), other_id).alias("account_id"),
        F.coalesce(F.col("_acct.name"), other_name).alias("account_name"),
        F.col("_acct").isNotNull().alias("matched"))


# ---------------------------------------------------------------- manual entries


def post_entries(entries: DataFrame, accounts: DataFrame):
    """General posting of entries whose lines choose their account freely.

    ``entries`` has ``entry_key`` (unique), ``entry_date``, ``memo``,
    ``source_type`` (NULL means 'manual'), ``source_id``, ``created_by`` and
    ``lines`` = array of struct(account_id, system_key, expense_category,
    debit, credit, description).  The first selector present wins: explicit
    account id (unchecked), system key (unknown is an error), expense category
    (falls back to Other).  A line with no selector is an error.

    Returns ``(headers, lines, rejects)`` with reasons 'unknown_account' and
    'unbalanced'.  Entries whose lines are all zero give nothing.
    """
    zero = F.lit(0).cast(MONEY)
    rounded = entries.withColumn("lines", F.transform("lines", lambda x: F.struct(
        x["account_id"].alias("account_id"), x["system_key"].alias("system_key"),
        x["expense_category"].alias("expense_category"),
        round_ledger(x["debit"]).alias("debit"), round_ledger(x["credit"]).alias("credit"),
        x["description"].alias("description"))))
    rounded = rounded.withColumn("lines", nonzero_lines(F.col("lines")))
    rounded = rounded.filter(F.size("lines") > 0)
    ex = rounded.select("entry_key", F.posexplode("lines").alias("_pos", "_l"))
    ex = ex.select("entry_key", (F.col("_pos") + 1).cast(IntegerType()).alias("line_no"),
                   F.col("_l.account_id").alias("given_id"),
                   F.col("_l.system_key").alias("system_key"),
                   F.col("_l.expense_category").alias("expense_category"),
                   F.coalesce(F.col("_l.debit"), zero).alias("debit"),
                   F.coalesce(F.col("_l.credit"), zero).alias("credit"),
                   F.col("_l.description").alias("description"))
    keys = bounded_broadcast(system_accounts(accounts).withColumnRenamed("account_id", "_key_id"))
    ex = ex.join(keys, "system_key", "left")
    cat = ex.select("entry_key", "line_no", "expense_category") \
        .filter(F.col("given_id").isNull() & F.col("system_key").isNull()
                & F.col("expense_category").isNotNull())
    resolved_cat = resolve_categories(cat, accounts, "expense_category") \
        .select("entry_key", "line_no", F.col("account_id").alias("_cat_id"))
    ex = ex.join(resolved_cat, ["entry_key", "line_no"], "left")
    account_id = (F.when(F.col("given_id").isNotNull(), F.col("given_id"))
                  .when(F.col("system_key").isNotNull(), F.col("_key_id"))
                  .when(F.col("expense_category").isNotNull(), F.col("_cat_id")))
    ex = ex.withColumn("account_id", account_id.cast(LongType()))
    per = ex.groupBy("entry_key").agg(
        F.sum("debit").alias("dr"), F.sum("credit").alias("cr"),
        F.count_if(F.col("account_id").isNull()).alias("unresolved"))
    reason = (F.when(F.col("unresolved") > 0, F.lit("unknown_account"))
              .when(F.abs(F.col("dr") - F.col("cr")) > F.lit(BALANCE_TOLERANCE),
                    F.lit("unbalanced")))
    verdict = per.select("entry_key", reason.alias("reason"))
    rejects = verdict.filter(F.col("reason").isNotNull())
    good = verdict.filter(F.col("reason").isNull()).select("entry_key")
    headers = rounded.join(good, "entry_key", "left_semi").select(
        "entry_key", "entry_date", "memo",
        F.coalesce(F.col("source_type"), F.lit("manual")).alias("source_type"),
        "source_id", "created_by")
    lines = ex.join(good, "entry_key", "left_semi").select(
        "entry_key", "line_no", "account_id", "debit", "credit", "description")
    return headers, lines, rejects


# ---------------------------------------------------------------- balances


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Debits and credits of each account in each month of ``entry_date``."""
    total = [F.sum(c).cast("decimal(28,2)").alias(c) for c in ("debit", "credit")]
    return lines.groupBy("account_id", F.trunc("entry_date", "month").alias("month")).agg(*total)


def trial_balance(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account in every month that has a line, with balances that run on from month to month.

    ``totals`` are monthly totals, several of an account and month add up.  Balances are
    debits less credits for every type of account.
    """
    # One array of months, as many as the calendar has, goes to each account.
    months = totals.agg(F.collect_set("month").alias("months"))
    every = accounts.select("account_id", "account_type", "name").withColumn("month", F.explode(F.lit(months.first()[0]).cast("array<date>")))
    zero = F.lit(0).cast("decimal(28,2)")
    sums = totals.groupBy("account_id", "month").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    found = every.join(sums, ["account_id", "month"], "left").withColumns(
        {c: F.coalesce(c, zero).cast("decimal(28,2)") for c in ("debit", "credit")})
    until = Window.partitionBy("account_id").orderBy("month")
    closing = F.sum(F.col("debit") - F.col("credit")).over(until).cast("decimal(28,2)")
    return found.withColumn("closing", closing).select(
        "account_id", "month", "account_type", "name",
        (F.col("closing") - F.col("debit") + F.col("credit")).cast("decimal(28,2)").alias("opening"), "debit", "credit", "closing")


# ---------------------------------------------------------------- journal maintenance


def remove_entries(journal_entries: DataFrame, journal_lines: DataFrame,
                   sources: DataFrame, entry_key: str = "entry_id"):
    """Delete the entries of given ``(source_type, source_id)`` pairs and their lines.

    No contra entry is made.  Returns ``(entries, lines)`` without them.
    """
    gone = journal_entries.join(sources.select("source_type", "source_id").distinct(),
                                ["source_type", "source_id"], "left_semi").select(entry_key)
    kept_entries = journal_entries.join(gone, entry_key, "left_anti")
    kept_lines = journal_lines.join(gone, entry_key, "left_anti")
    return kept_entries, kept_lines


def unposted_sources(documents: DataFrame, journal_entries: DataFrame) -> DataFrame:
    """``(source_type, source_id)`` of documents that have no entry in the journal."""
    return documents.select("source_type", "source_id").join(
        journal_entries.select("source_type", "source_id"),
        ["source_type", "source_id"], "left_anti")


def seed_accounts(accounts: DataFrame) -> DataFrame:
    """Existing accounts plus one new row per missing required account.

    Required: every system key of the chart, and an expense account named
    after each default category that has no system account of its own.  A key
    is present when some row has it exactly, a category when some expense
    account has that exact name.  New ids continue above the largest id, in
    the order the requirements are listed, so a second run adds nothing.
    """
    spark = accounts.sparkSession
    required = [(i, k, t, n) for i, (k, t, n) in enumerate(REQUIRED_SYSTEM_ACCOUNTS)]
    base = len(required)
    named = {n for _, _, _, n in required}
    required += [(base + i, None, "expense", c)
                 for i, c in enumerate(c for c in DEFAULT_EXPENSE_CATEGORIES if c not in named)]
    req = spark.createDataFrame(
        required, "req_pos int, system_key string, account_type string, name string")
    have_keys = accounts.filter(F.col("system_key").isNotNull()).select("system_key").distinct()
    have_names = accounts.filter(F.col("account_type") == F.lit("expense")) \
        .select(F.col("name").alias("_have_name")).distinct()
    by_key = req.filter(F.col("system_key").isNotNull()).join(have_keys, "system_key", "left_anti")
    by_name = req.filter(F.col("system_key").isNull()).join(
        have_names, F.col("name") == F.col("_have_name"), "left_anti")
    missing = by_key.unionByName(by_name)
    top = accounts.select(F.coalesce(F.max("account_id"), F.lit(0))).scalar()
    # The requirement list is fixed and short, so one ordered window over it is cheap.
    w = Window.orderBy("req_pos")
    new = missing.select(
        (top + F.row_number().over(w)).cast(LongType()).alias("account_id"),
        "system_key", "account_type", "name")
    return accounts.select("account_id", "system_key", "account_type", "name").unionByName(new)
