"""Master data: products, customers and suppliers.

Text search is a case-insensitive "contains" where '%' and '_' in the search
text keep their wildcard meaning; NULL fields never match and an empty
search keeps every row.  Text sorts by bytes, so case matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.groups import components
from hearthbook.functions.ids import global_positions
from hearthbook.functions.joins import bounded_broadcast
from hearthbook.functions.money import text_matches


def resolve_barcodes(products: DataFrame) -> DataFrame:
    """Each distinct barcode with the lowest-id active product carrying it.

    One aggregate per barcode; ``min(struct(id, ...))`` over active rows picks
    the product, and a barcode with no active product keeps NULLs.
    """
    p = products.filter(F.col("barcode").isNotNull())
    active = F.when(F.col("is_active"), F.struct("product_id", "name", "category_id"))
    g = p.groupBy("barcode").agg(F.min(active).alias("m"))
    return g.select("barcode", F.col("m.product_id").alias("product_id"),
                    F.col("m.name").alias("name"), F.col("m.category_id").alias("category_id"))


def search_products(products: DataFrame, search: str | None = None,
                    category_id: int | None = None, active: bool | None = None) -> DataFrame:
    p = products.filter(text_matches(search, F.col("name"), F.col("barcode")))
    if category_id is not None:
        p = p.filter(F.col("category_id") == F.lit(category_id))
    if active is not None:
        p = p.filter(F.col("is_active") == F.lit(active))
    return p.select("product_id", "name", "category_id", "price", "cost", "barcode", "unit",
                    "is_active")


def search_customers(customers: DataFrame, search: str | None = None) -> DataFrame:
    c = customers.filter(text_matches(search, F.col("full_name"), F.col("email"),
                                      F.col("phone")))
    return c.select("customer_id", "full_name", "email", "phone", "loyalty_points",
                    "total_spent", "visit_count", "is_active")


def lookup_customers(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """For each requested id: found flag and the customer's contact, NULL when missing."""
    req = ids.filter(F.col("customer_id").isNotNull()).distinct()
    c = customers.select("customer_id", "full_name", "email", "phone", "address",
                         F.lit(True).alias("_found"))
    j = req.join(c, "customer_id", "left")
    return j.select("customer_id", F.coalesce("_found", F.lit(False)).alias("found"),
                    "full_name", "email", "phone", "address")


def customer_email_conflicts(customers: DataFrame) -> DataFrame:
    """Customers whose exact email an earlier customer already holds.

    The keeper per email is found with one aggregate (``min`` of
    (created_at, id)) and joined back, so a very common email is still
    processed in parallel.
    """
    c = customers.filter(F.col("email").isNotNull()).select("customer_id", "email", "created_at")
    keep = c.groupBy("email").agg(F.min(F.struct("created_at", "customer_id")).alias("k"))
    j = c.join(keep, "email")
    return j.filter(F.col("customer_id") != F.col("k.customer_id")).select(
        "customer_id", "email", F.col("k.customer_id").alias("kept_customer_id"),
        F.lit("duplicate_email").alias("reason"))


def list_suppliers(suppliers: DataFrame) -> DataFrame:
    ranked = global_positions(suppliers, [F.col("name").asc_nulls_last(),
                                          F.col("supplier_id")])
    return ranked.select("supplier_id", "position", "name", "contact_name", "email", "phone",
                         "payment_terms", "is_active")


def list_stock_items(stock_items: DataFrame) -> DataFrame:
    ranked = global_positions(stock_items, [F.col("category").asc_nulls_last(),
                                            F.col("name"), F.col("item_id")])
    return ranked.select("item_id", "position", "name", "category", "unit", "quantity_on_hand",
                         "reorder_threshold", "unit_cost")


# ---------------------------------------------------------------- promotions

PROMOTION_SCHEMA = ("promotion_id long, name string, type string, code string, "
                    "discount_value decimal(18,2), buy_quantity long, get_quantity long, "
                    "apply_to_product_id long, min_order_amount decimal(18,2), "
                    "is_active boolean, expires_at timestamp, created_at timestamp")


def list_promotions(promotions: DataFrame, products: DataFrame) -> DataFrame:
    """Every promotion, active or not, with its product name, newest first."""
    names = products.select(F.col("product_id").alias("apply_to_product_id"),
                            F.col("name").alias("apply_to_product_name"))
    return promotions.join(names, "apply_to_product_id", "left") \
        .select(*promotions.columns, "apply_to_product_name") \
        .orderBy(F.col("created_at").desc(), F.col("promotion_id").desc())


def match_promo_codes(promotions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Match each attempt (attempt_id, code, at) to a usable code promotion.

    Usable: type 'code', active, and no expiry or an expiry strictly after
    the attempt.  Codes compare in upper case; the minimum order is not
    checked.  When several match, the lowest promotion id is taken.  Attempts
    without a match keep NULL promotion columns.  Code promotions are few, so
    they are broadcast after a size check.
    """
    usable = promotions.filter((F.col("type") == F.lit("code")) & F.col("is_active")) \
        .select(F.upper("code").alias("_ucode"), "promotion_id", "name", "discount_value",
                "expires_at")
    cond = ((F.upper(attempts["code"]) == F.col("_ucode"))
            & (F.col("expires_at").isNull() | (F.col("expires_at") > attempts["at"])))
    j = attempts.join(bounded_broadcast(usable), cond, "left")
    best = j.groupBy(*attempts.columns).agg(
        F.min(F.when(F.col("promotion_id").isNotNull(),
                     F.struct("promotion_id", "name", "discount_value"))).alias("_m"))
    return best.select(*attempts.columns, F.col("_m.promotion_id").alias("promotion_id"),
                       F.col("_m.name").alias("promotion_name"),
                       F.col("_m.discount_value").alias("discount_value"))


# ---------------------------------------------------------------- one record per customer


def merge_customers(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """The record that stands for each customer, with the sums over all records of that person.

    Records belong together when they share an email (apart from case and outer spaces) or the
    digits of a phone number (apart from leading zeros), directly or through others.  The
    oldest record is kept, of equally old ones that with the lowest id.
    """
    keys = F.array(F.concat(F.lit("@"), F.nullif(F.lower(F.trim("email")), F.lit(""))),
                   F.concat(F.lit("+"), F.nullif(F.regexp_replace(F.regexp_replace("phone", "[^0-9]", ""), "^0+", ""), F.lit(""))))
    contacts = customers.select("customer_id", F.explode(keys).alias("contact")).where("contact is not null")
    # Everyone is linked to the first holder of a contact, so a shared one gives a link per record, not per pair.
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"), F.count("*").alias("holders")).where("holders > 1")
    groups = components(contacts.join(first, "contact").select(F.col("customer_id").alias("a"), "b"))
    named = invoices.groupBy("customer_id").agg(F.count("*").alias("invoices"))
    people = customers.select("customer_id", "created_at", "loyalty_points", "total_spent", "visit_count") \
        .join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").join(named, "customer_id", "left") \
        .withColumn("person", F.coalesce("component", "customer_id"))
    sums = people.groupBy("person").agg(
        F.min(F.struct("created_at", "customer_id")).alias("kept"), F.count("*").alias("records"),
        F.sum("loyalty_points").alias("loyalty_points"), F.sum("total_spent").cast("decimal(28,2)").alias("total_spent"),
        F.sum("visit_count").alias("visit_count"), F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoice_count"))
    return people.select("customer_id", "person").join(sums, "person").select(
        "customer_id", F.col("kept.customer_id").alias("kept_id"), "records", "loyalty_points", "total_spent", "visit_count", "invoice_count")
