"""Catch-up posting: entries for the invoices, bills and expenses that a journal lacks.

The journal is a folder with the tables ``journal_entries`` and ``journal_lines``.  Both are
partitioned by source type and by blocks of source ids, so a run over new documents reads only
the blocks that can hold entries of theirs, whatever date those entries have.

Lines are appended before entries, and each table is compared with what it already holds.  A run
that was lost between the two appends is completed by the next one, with nothing written twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.written import written
from hearthbook.operators import billing as B
from hearthbook.operators import expenses as X
from hearthbook.operators.ledger import lines_balance, nonzero_lines
from hearthbook.sources.tables import Tables

IDS_PER_BLOCK = 1_000_000
SOURCE = ["source_type", "source_id"]
PARTITIONS = ["source_type", "block"]
ENTRIES = ("source_id long, entry_date date, memo string, amount decimal(28,2), "
           "source_type string, block long")
LINES = ("source_id long, line_no int, account_id long, debit decimal(18,2), credit decimal(18,2), "
         "description string, source_type string, block long")


def _block() -> Column:
    return F.floor(F.col("source_id") / IDS_PER_BLOCK).cast("long").alias("block")


def expected_entries(invoices: DataFrame, bills: DataFrame, expenses: DataFrame) -> DataFrame:
    """One row per document: the date and total debit of its entry, or the ``fault`` that leaves it without one.

    ``fault`` is 'nothing' where every line is zero, and 'unbalanced'.
    """
    billed = B.invoice_entries(invoices).unionByName(B.bill_entries(bills)).withColumn("lines", nonzero_lines(F.col("lines")))
    total = F.aggregate("lines", F.lit(0).cast("decimal(28,2)"), lambda a, x: (a + x["debit"]).cast("decimal(28,2)"))
    fault = F.when(F.size("lines") == 0, "nothing").when(~lines_balance(F.col("lines")), "unbalanced")
    spent = expenses.select(
        F.lit("expense").alias("source_type"), F.col("expense_id").alias("source_id"), F.col("expense_date").alias("entry_date"),
        F.col("total_amount").cast("decimal(28,2)").alias("amount"), F.when(F.col("total_amount") == 0, "nothing").alias("fault"))
    return billed.select(*SOURCE, "entry_date", total.alias("amount"), fault.alias("fault")).unionByName(spent)


def read_journal(spark: SparkSession, path: str, schema: str, documents: DataFrame) -> DataFrame:
    """The part of a journal table whose blocks can hold ``documents``; a missing table is empty."""
    try:
        table = spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    ranges = documents.groupBy("source_type").agg(F.min(_block()).alias("low"), F.max(_block()).alias("high")).collect()
    touched = [(F.col("source_type") == r.source_type) & F.col("block").between(r.low, r.high) for r in ranges]
    return table.where(reduce(Column.__or__, touched, F.lit(False)))


def _append(table: DataFrame, path: str) -> None:
    # One task writes a block, so a document's lines are in one file: all of them or none.
    table.withColumn("block", _block()).repartition(*PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(path)


def post_missing(invoices: DataFrame, bills: DataFrame, expenses: DataFrame, accounts: DataFrame,
                 journal_dir: str, report_dir: str) -> DataFrame:
    """Append the entries that the journal lacks; return and write what became of every document.

    Any entry of its source type and id counts as a document's entry.  ``report_dir``, a new
    folder, gets the tables ``outcomes`` and ``rejects``.  Outcomes are 'posted' (the journal held the
    entry before), 'added', 'unbalanced' and 'nothing' (all lines are zero).
    """
    spark = accounts.sparkSession
    expected = expected_entries(invoices, bills, expenses)
    held = read_journal(spark, f"{journal_dir}/journal_entries", ENTRIES, expected).groupBy(*SOURCE).agg(
        F.min(F.struct("entry_date", "amount")).alias("held"))
    found = F.col("held").isNotNull()
    outcomes = expected.join(held, SOURCE, "left").select(
        *SOURCE, F.when(found, "posted").otherwise(F.coalesce("fault", F.lit("added"))).alias("outcome"),
        *[F.when(found, F.col(f"held.{c}")).when(F.col("fault").isNull(), F.col(c)).cast(kind).alias(c)
          for c, kind in (("entry_date", "date"), ("amount", "decimal(18,2)"))])
    outcomes.write.parquet(f"{report_dir}/outcomes")
    outcomes = spark.read.schema(outcomes.schema).parquet(f"{report_dir}/outcomes")
    outcomes.where("outcome = 'unbalanced'").select(*SOURCE, F.col("outcome").alias("reason")).write.parquet(f"{report_dir}/rejects")

    def added(documents: DataFrame, kind: str, key: str) -> DataFrame:
        ids = outcomes.where((F.col("outcome") == "added") & (F.col("source_type") == kind))
        return documents.join(ids.select(F.col("source_id").alias(key)), key, "left_semi")

    columns = [*SOURCE, "entry_date", "memo", "line_no", "account_id", "debit", "credit", "description"]
    invoice_lines, _ = B.post_creation(B.invoice_entries(added(invoices, "invoice", "invoice_id")), accounts)
    bill_lines, _ = B.post_creation(B.bill_entries(added(bills, "bill", "bill_id")), accounts)
    lines = written(invoice_lines.select(columns).unionByName(bill_lines.select(columns)).unionByName(
        X.post_expenses(added(expenses, "expense", "expense_id"), accounts).select(columns)), "missing-entries")
    present = read_journal(spark, f"{journal_dir}/journal_lines", LINES, lines)
    _append(lines.drop("entry_date", "memo").join(present, SOURCE, "left_anti"), f"{journal_dir}/journal_lines")
    entries = lines.groupBy(*SOURCE).agg(F.min("entry_date").alias("entry_date"), F.min("memo").alias("memo"),
                                         F.sum("debit").cast("decimal(28,2)").alias("amount"))
    _append(entries, f"{journal_dir}/journal_entries")
    return outcomes


def post_backlog(spark: SparkSession, data_dir: str, journal_dir: str, report_dir: str,
                 since: dt.datetime | None = None) -> DataFrame:
    """Post every stored document that the journal lacks, or only those created from ``since`` on."""
    t = Tables(spark, data_dir)
    recent = F.lit(True) if since is None else F.col("created_at") >= F.lit(since)
    return post_missing(t.invoices.where(recent), t.bills.where(recent), t.expenses.where(recent), t.accounts, journal_dir, report_dir)
