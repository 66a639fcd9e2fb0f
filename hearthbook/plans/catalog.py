"""Master-data jobs over a data set folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.written import written
from hearthbook.operators import catalog as C
from hearthbook.sources.tables import Tables

# Default search texts of the catalogue and customer searches.
PRODUCT_SEARCH = "loaf"
CUSTOMER_SEARCH = "ma"


def resolve_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active product a scan of each barcode returns."""
    return C.resolve_barcodes(Tables(spark, data_dir).products)


def search_products(spark: SparkSession, data_dir: str, search=PRODUCT_SEARCH,
                    category_id=None, active=None) -> DataFrame:
    """Products by text in name or barcode, category and active flag."""
    return C.search_products(Tables(spark, data_dir).products, search, category_id, active)


def search_customers(spark: SparkSession, data_dir: str, search=CUSTOMER_SEARCH) -> DataFrame:
    """Customers whose name, email or phone contains the text."""
    return C.search_customers(Tables(spark, data_dir).customers, search)


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer id that sale requests or invoices name, found or not."""
    t = Tables(spark, data_dir)
    ids = t.sale_requests.select("customer_id").unionByName(t.invoices.select("customer_id"))
    return C.lookup_customers(t.customers, ids)


def customer_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers the unique-email rule would reject."""
    return C.customer_email_conflicts(Tables(spark, data_dir).customers)


def list_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers in name order."""
    return C.list_suppliers(Tables(spark, data_dir).suppliers)


def list_stock_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock items by category, then name."""
    return C.list_stock_items(Tables(spark, data_dir).stock_items)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records that belong to one person, with the record to keep."""
    t = Tables(spark, data_dir)
    return C.merge_customers(t.customers, t.invoices)


def run_merge_customers(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the merged customers, the invoices that now name them, and which record went into which."""
    t = Tables(spark, data_dir)
    merged = written(C.merge_customers(t.customers, t.invoices), "merged-customers")
    sums = ["loyalty_points", "total_spent", "visit_count"]
    kept = merged.where("customer_id = kept_id").select("customer_id", *sums)
    names = merged.select("customer_id", "kept_id")
    outs = {
        "customers": t.customers.drop(*sums).join(kept, "customer_id").select(t.customers.columns),
        "invoices": t.invoices.join(names, "customer_id", "left").withColumn(
            "customer_id", F.coalesce("kept_id", "customer_id")).select(t.invoices.columns),
        "merged": merged,
    }
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outs}


# ---------------------------------------------------------------- DuckDB statements

RESOLVE_BARCODES_SQL = """
SELECT barcode,
       MIN(product_id) FILTER (WHERE is_active) AS product_id,
       arg_min_null(name, product_id) FILTER (WHERE is_active) AS name,
       arg_min_null(category_id, product_id) FILTER (WHERE is_active) AS category_id
FROM products WHERE barcode IS NOT NULL GROUP BY barcode
"""

SEARCH_PRODUCTS_SQL = """
SELECT product_id, name, category_id, price, cost, barcode, unit, is_active FROM products
WHERE COALESCE(name ILIKE '%loaf%', false) OR COALESCE(barcode ILIKE '%loaf%', false)
"""

SEARCH_CUSTOMERS_SQL = """
SELECT customer_id, full_name, email, phone, loyalty_points, total_spent, visit_count, is_active
FROM customers
WHERE COALESCE(full_name ILIKE '%ma%', false) OR COALESCE(email ILIKE '%ma%', false)
   OR COALESCE(phone ILIKE '%ma%', false)
"""

LOOKUP_CUSTOMERS_SQL = """
WITH ids AS (
  SELECT customer_id FROM sale_requests WHERE customer_id IS NOT NULL
  UNION SELECT customer_id FROM invoices WHERE customer_id IS NOT NULL
)
SELECT i.customer_id, c.customer_id IS NOT NULL AS found, c.full_name, c.email, c.phone,
       c.address
FROM ids i LEFT JOIN customers c ON c.customer_id = i.customer_id
"""

CUSTOMER_EMAIL_CONFLICTS_SQL = """
WITH r AS (
  SELECT customer_id, email,
         FIRST_VALUE(customer_id) OVER (PARTITION BY email ORDER BY created_at, customer_id)
           AS kept_customer_id
  FROM customers WHERE email IS NOT NULL
)
SELECT customer_id, email, kept_customer_id, 'duplicate_email' AS reason
FROM r WHERE customer_id <> kept_customer_id
"""

LIST_SUPPLIERS_SQL = """
SELECT supplier_id,
       ROW_NUMBER() OVER (ORDER BY name COLLATE "binary" ASC NULLS LAST, supplier_id) AS position,
       name, contact_name, email, phone, payment_terms, is_active
FROM suppliers
"""

LIST_STOCK_ITEMS_SQL = """
SELECT item_id,
       ROW_NUMBER() OVER (ORDER BY category COLLATE "binary" ASC NULLS LAST,
                          name COLLATE "binary", item_id) AS position,
       name, category, unit, quantity_on_hand, reorder_threshold, unit_cost
FROM stock_items
"""

# Groups are walked record by record along shared contacts.
MERGE_CUSTOMERS_SQL = """
WITH RECURSIVE contacts AS (
  SELECT customer_id, '@' || lower(trim(email)) AS contact FROM customers WHERE trim(email) <> ''
  UNION ALL SELECT customer_id, '+' || digits
  FROM (SELECT customer_id, ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') AS digits FROM customers) WHERE digits <> ''
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b ON a.contact = b.contact AND a.customer_id <> b.customer_id
), reached AS (
  SELECT customer_id, customer_id AS other FROM customers
  UNION SELECT r.customer_id, b FROM reached r JOIN links ON a = other
), named AS (SELECT customer_id, count(*) AS n FROM invoices GROUP BY 1)
SELECT r.customer_id, arg_min(c.customer_id, (c.created_at, c.customer_id)) AS kept_id, count(*) AS records,
       CAST(sum(loyalty_points) AS BIGINT) AS loyalty_points, CAST(sum(total_spent) AS DECIMAL(28,2)) AS total_spent,
       CAST(sum(visit_count) AS BIGINT) AS visit_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS invoice_count
FROM reached r JOIN customers c ON c.customer_id = other LEFT JOIN named i ON i.customer_id = other
GROUP BY 1
"""
