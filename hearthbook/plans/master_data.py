"""Master data jobs over the log ``master_requests``: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.written import written
from hearthbook.operators.master_data import KINDS, apply, judge
from hearthbook.sources.tables import PRICE, QTY, Tables

#: Kinds that are master data; of expenses, only deletes come in the same log.
MASTER = {name: kind for name, kind in KINDS.items() if name != "expense"}


def _common(table: DataFrame, name: str) -> DataFrame:
    """Records of any kind in the same columns; what a kind lacks is null."""
    def column(c: str, dtype) -> Column:
        return (F.col(c) if c in table.columns else F.lit(None)).cast(dtype)

    cost = "unit_cost" if name == "stock_item" else "cost"
    return table.select(
        F.lit(name).alias("kind"), F.col(KINDS[name].key).alias("record_id"),
        F.col("full_name" if "full_name" in table.columns else "name").alias("name"), column("email", "string").alias("email"),
        column("phone", "string").alias("phone"), column("category", "string").alias("category"),
        column("unit", "string").alias("unit"), column("price", PRICE).alias("price"), column(cost, PRICE).alias("cost"),
        column("quantity_on_hand", QTY).alias("quantity_on_hand"), column("is_active", "boolean").alias("is_active"))


def _judged(t: Tables, name: str) -> DataFrame:
    return written(judge(t.master_requests, t[KINDS[name].table], name), f"{name}-requests")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def process_master_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer, supplier, product, stock item and member of staff once all requests are applied."""
    t = Tables(spark, data_dir)
    return _union([_common(apply(t[kind.table], _judged(t, name), name), name) for name, kind in MASTER.items()])


def _edited(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    """Records that an accepted request of one kind made or changed and that are still there."""
    t, found = Tables(spark, data_dir), []
    for name, kind in MASTER.items():
        if action in kind.actions:
            judged, stored = _judged(t, name), t[kind.table]
            after = _common(apply(stored, judged, name), name)
            if action == "create":
                found.append(after.where(F.col("record_id") > F.lit(stored.agg(F.max(kind.key)).first()[0] or 0)))
            else:
                found.append(after.join(judged.where((F.col("action") == action) & F.col("reason").isNull()), "record_id", "left_semi"))
    return _union(found)


def append_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers, suppliers, products and stock items; of customers who ask for one email, the first gets it."""
    return _edited(spark, data_dir, "create")


def replace_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records after full edits, in which missing values fall back to defaults."""
    return _edited(spark, data_dir, "replace")


def patch_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of staff after partial edits, in which missing values keep the old ones."""
    return _edited(spark, data_dir, "patch")


def delete_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request to delete a record found it."""
    t = Tables(spark, data_dir)
    names = [name for name, kind in KINDS.items() if "delete" in kind.actions]
    return _union([judge(t.master_requests, t[KINDS[name].table], name).where("action = 'delete'").select(
        "seq", F.lit(name).alias("kind"), "record_id", F.col("reason").isNull().alias("deleted"), "reason") for name in names])


def run_master_requests(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the five tables once all requests are applied, and the rejects."""
    t = Tables(spark, data_dir)
    judged = {name: _judged(t, name) for name in MASTER}
    outs = {kind.table: apply(t[kind.table], judged[name], name) for name, kind in MASTER.items()}
    outs["rejects"] = _union([j.where("reason is not null").select("seq", "reason") for j in judged.values()])
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outs}
