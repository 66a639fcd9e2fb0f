"""Sale jobs over a data set folder: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs with their declared schemas and returns
one result DataFrame.  ``run_post_sales`` also writes every output of the
whole sale job.  The SQL constants state the same results independently, for
DuckDB over the same Parquet tables registered as views under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators import price_history as H
from hearthbook.operators import sales as S
from hearthbook.sources.tables import Tables

UTC = dt.timezone.utc
# Default report window: the whole activity period of the data set.
REPORT_START = dt.datetime(2025, 1, 1, tzinfo=UTC)
REPORT_END = dt.datetime(2026, 7, 1, tzinfo=UTC)


def validate_sale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted flag and first failing rule of every distinct sale request."""
    return S.validate_sale_requests(Tables(spark, data_dir).sale_requests)


def price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded subtotal, discount, tax and total of every accepted sale."""
    return S.price_sales(Tables(spark, data_dir).sale_requests)


def assign_sale_ids(spark: SparkSession, data_dir: str, last_id: int = 0) -> DataFrame:
    """Consecutive sale ids in arrival order after ``last_id``."""
    return S.assign_sale_ids(Tables(spark, data_dir).sale_requests, last_id)


def sale_cogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of goods per accepted sale from current product costs."""
    t = Tables(spark, data_dir)
    return S.sale_cogs(t.sale_requests, t.products)


def _numbered(t: Tables, last_id: int = 0, last_item_id: int = 0) -> DataFrame:
    return S.numbered_sales(t.sale_requests, last_id, last_item_id)


def sale_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines of every accepted sale, cost of goods included."""
    t = Tables(spark, data_dir)
    numbered = S.numbered_sales(t.sale_requests, products=t.products)
    return S.sale_journal(numbered, t.products, t.accounts)


def accrue_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's loyalty counters after the batch of accepted sales."""
    t = Tables(spark, data_dir)
    exact = S.with_exact_amounts(S.accepted_requests(t.sale_requests, S.PRICING_COLUMNS))
    return S.accrue_loyalty(t.customers, exact)


def post_sales(spark: SparkSession, data_dir: str, last_id: int = 0) -> DataFrame:
    """The new sales table of the whole sale job."""
    t = Tables(spark, data_dir)
    return S.sales_table(_numbered(t, last_id))


def sale_outputs(t: Tables, last_id: int = 0, last_item_id: int = 0) -> dict[str, DataFrame]:
    """Every output of the sale job, derived from one accepted set."""
    numbered = S.numbered_sales(t.sale_requests, last_id, last_item_id, products=t.products)
    exact = S.with_exact_amounts(S.accepted_requests(t.sale_requests, S.PRICING_COLUMNS))
    journal = S.sale_journal(numbered, t.products, t.accounts)
    entries = journal.select("sale_id", "entry_date", "memo").dropDuplicates(["sale_id"]) \
        .select(F.lit("sale").alias("source_type"), F.col("sale_id").alias("source_id"),
                "entry_date", "memo")
    lines = journal.select(F.lit("sale").alias("source_type"),
                           F.col("sale_id").alias("source_id"), "line_no", "account_id",
                           "system_key", "debit", "credit", "description")
    return {
        "sales": S.sales_table(numbered),
        "sale_items": S.sale_items_table(numbered),
        "journal_entries": entries,
        "journal_lines": lines,
        "customers": S.accrue_loyalty(t.customers, exact),
        "rejects": S.sale_rejects(t.sale_requests),
    }


def run_post_sales(spark: SparkSession, data_dir: str, out_dir: str, last_id: int = 0) -> dict:
    """Run the whole sale job and write each output as a Parquet dataset in ``out_dir``.

    ``out_dir`` must be a new folder: nothing existing is replaced.  Ids and
    amounts are deterministic, so a rerun into another folder yields the same
    tables with nothing doubled.
    """
    t = Tables(spark, data_dir)
    outs = sale_outputs(t, last_id)
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outs}


def sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with customer name, cashier and ordered lines."""
    t = Tables(spark, data_dir)
    return S.sale_details(_numbered(t), t.customers)


def _priced_in_range(t: Tables, start, end, as_of=None,
                     columns=S.REPORT_COLUMNS) -> DataFrame:
    return S.price_sales(S.in_range(t.sale_requests, start, end, as_of), columns)


def list_sales(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END,
               payment_method: str | None = None, limit: int = 100) -> DataFrame:
    """The newest sales in the window with customer name and line count."""
    t = Tables(spark, data_dir)
    priced = _priced_in_range(t, start, end, columns=S.PRICING_COLUMNS)
    return S.list_sales(priced, t.customers, payment_method, limit)


def sales_totals(spark: SparkSession, data_dir: str, start=REPORT_START,
                 end=REPORT_END) -> DataFrame:
    """Count, revenue, average order, tax and discounts in the window."""
    return S.sales_totals(_priced_in_range(Tables(spark, data_dir), start, end))


def sales_by_payment(spark: SparkSession, data_dir: str, start=REPORT_START,
                     end=REPORT_END) -> DataFrame:
    """Count and total per stored payment method in the window."""
    return S.sales_by_payment(_priced_in_range(Tables(spark, data_dir), start, end))


def daily_sales(spark: SparkSession, data_dir: str, start=REPORT_START,
                end=REPORT_END) -> DataFrame:
    """Count and revenue per day in the window."""
    return S.daily_sales(_priced_in_range(Tables(spark, data_dir), start, end))


def top_items(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END,
              k: int = 5) -> DataFrame:
    """The best-selling line descriptions by revenue in the window."""
    t = Tables(spark, data_dir)
    accepted = S.accepted_requests(S.in_range(t.sale_requests, start, end), ["seq", "items"])
    return S.top_items(accepted, k)


def bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The products most often sold together with each product."""
    return S.bought_together(S.accepted_requests(Tables(spark, data_dir).sale_requests, ["seq", "items"]), k)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name, price and cost each product had from when to when."""
    t = Tables(spark, data_dir)
    return H.product_history(t.products, t.master_requests)


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product earned by month, at the cost that applied when it was sold."""
    t = Tables(spark, data_dir)
    first, last = t.sale_requests.agg(F.min("at"), F.max("at")).first()
    accepted = S.accepted_requests(t.sale_requests, ["seq", "at", "items"])
    return H.product_margins(accepted, product_history(spark, data_dir), first, last)


# ---------------------------------------------------------------- DuckDB statements

# Accepted, priced sales (exact amounts) as common table expressions.
PRICED_SALES_CTE = """
distinct_requests AS (
  SELECT DISTINCT ON (seq) * FROM sale_requests ORDER BY seq
),
verdicts AS (
  SELECT *,
    CASE WHEN items IS NULL OR len(items) = 0 THEN 'no_items'
         WHEN len(list_filter(items, lambda x: x.quantity IS NULL OR x.unit_price IS NULL)) > 0
           THEN 'bad_line' END AS reason
  FROM distinct_requests
),
accepted AS (SELECT * FROM verdicts WHERE reason IS NULL),
exact AS (
  SELECT *,
    CAST(list_sum(list_transform(items, lambda x: x.quantity * x.unit_price)) AS DECIMAL(23,7)) AS sub_x,
    COALESCE(discount_amount, 0::DECIMAL(18,2)) AS disc_x,
    COALESCE(tax_rate, 0::DECIMAL(7,4)) AS rate_x
  FROM accepted
),
priced AS (
  SELECT seq, "at", customer_id, created_by, notes, items,
    CASE WHEN payment_method IS NULL OR payment_method = '' THEN 'cash'
         ELSE payment_method END AS payment_method,
    sub_x, disc_x,
    (sub_x - disc_x) * rate_x * 0.01 AS tax_x,
    sub_x - disc_x + (sub_x - disc_x) * rate_x * 0.01 AS total_x,
    CAST(len(items) AS INTEGER) AS line_count
  FROM exact
),
rounded AS (
  SELECT *, CAST(ROUND(sub_x, 2) AS DECIMAL(18,2)) AS subtotal,
    CAST(ROUND(disc_x, 2) AS DECIMAL(18,2)) AS discount_amount,
    CAST(ROUND(tax_x, 2) AS DECIMAL(18,2)) AS tax_amount,
    CAST(ROUND(total_x, 2) AS DECIMAL(18,2)) AS total_amount
  FROM priced
)"""

REPORT_WINDOW = (""""at" >= TIMESTAMPTZ '2025-01-01 00:00:00+00' """
                 """AND "at" <= TIMESTAMPTZ '2026-07-01 00:00:00+00'""")

VALIDATE_SALE_REQUESTS_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT seq, "at", reason IS NULL AS accepted, reason FROM verdicts
"""

PRICE_SALES_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT seq, "at", customer_id, payment_method, subtotal, discount_amount, tax_amount,
       total_amount, line_count, created_by
FROM rounded
"""

ASSIGN_SALE_IDS_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT seq, CAST(ROW_NUMBER() OVER (ORDER BY seq) AS BIGINT) AS sale_id FROM accepted
"""

DAILY_SALES_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT CAST("at" AS DATE) AS day, COUNT(*) AS sale_count,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue
FROM rounded WHERE {REPORT_WINDOW}
GROUP BY 1
"""

SALES_TOTALS_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT COUNT(*) AS sale_count,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN COUNT(*) > 0 THEN CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) ELSE 0.0 END
         AS avg_order,
       CAST(COALESCE(SUM(tax_amount), 0) AS DECIMAL(18,2)) AS tax,
       CAST(COALESCE(SUM(discount_amount), 0) AS DECIMAL(18,2)) AS discounts
FROM rounded WHERE {REPORT_WINDOW}
"""

SALES_BY_PAYMENT_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT payment_method, COUNT(*) AS sale_count,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total
FROM rounded WHERE {REPORT_WINDOW}
GROUP BY 1
"""

TOP_ITEMS_SQL = f"""
WITH {PRICED_SALES_CTE},
lines AS (SELECT unnest(items) AS x FROM rounded WHERE {REPORT_WINDOW})
SELECT x.description AS description, CAST(SUM(x.quantity) AS DECIMAL(24,3)) AS qty,
       CAST(SUM(ROUND(x.quantity * x.unit_price, 2)) AS DECIMAL(18,2)) AS revenue
FROM lines GROUP BY 1
ORDER BY revenue DESC, description ASC NULLS LAST
LIMIT 5
"""

LIST_SALES_SQL = f"""
WITH {PRICED_SALES_CTE},
top AS (SELECT * FROM rounded WHERE {REPORT_WINDOW} ORDER BY "at" DESC, seq DESC LIMIT 100)
SELECT t.seq, t.at, c.full_name AS customer_name, t.created_by AS cashier_id,
       t.payment_method, t.subtotal, t.tax_amount, t.discount_amount, t.total_amount,
       CAST(t.line_count AS BIGINT) AS line_count
FROM top t LEFT JOIN customers c ON c.customer_id = t.customer_id
"""

SALE_COGS_SQL = f"""
WITH {PRICED_SALES_CTE},
lines AS (SELECT seq, unnest(items) AS x FROM accepted),
c AS (
  SELECT l.seq, SUM(l.x.quantity * p.cost) AS cogs_x
  FROM lines l JOIN products p ON p.product_id = l.x.product_id AND p.cost IS NOT NULL
  GROUP BY l.seq
)
SELECT seq, CAST(FLOOR((cogs_x + 0.005) * 100) / 100 AS DECIMAL(18,2)) AS cogs
FROM c WHERE CAST(FLOOR((cogs_x + 0.005) * 100) / 100 AS DECIMAL(18,2)) > 0
"""

ACCRUE_LOYALTY_SQL = f"""
WITH {PRICED_SALES_CTE},
per AS (
  SELECT customer_id, SUM(CAST(FLOOR(total_x) AS BIGINT)) AS d_points,
         SUM(ROUND(total_x, 2)) AS d_spent, COUNT(*) AS d_visits, MAX("at") AS d_at
  FROM priced WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id,
       CAST(c.loyalty_points + COALESCE(p.d_points, 0) AS BIGINT) AS loyalty_points,
       CAST(c.total_spent + COALESCE(p.d_spent, 0) AS DECIMAL(18,2)) AS total_spent,
       CAST(c.visit_count + COALESCE(p.d_visits, 0) AS BIGINT) AS visit_count,
       COALESCE(p.d_at, c.updated_at) AS updated_at
FROM customers c LEFT JOIN per p ON p.customer_id = c.customer_id
"""

POST_SALES_SQL = f"""
WITH {PRICED_SALES_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY seq) AS BIGINT) AS sale_id, seq, customer_id,
       subtotal, tax_amount, discount_amount, total_amount, payment_method, notes,
       created_by, "at" AS created_at
FROM rounded
"""

SALE_DETAILS_SQL = f"""
WITH {PRICED_SALES_CTE},
numbered AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY seq) AS sale_id,
         COALESCE(SUM(line_count) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING), 0) AS lines_before
  FROM rounded
)
SELECT CAST(n.sale_id AS BIGINT) AS sale_id, n.seq, n.customer_id, c.full_name AS customer_name,
       n.created_by AS cashier_id, n.payment_method, n.total_amount, n."at" AS created_at,
       list_transform(n.items, lambda x, i: struct_pack(
         sale_item_id := CAST(n.lines_before + i AS BIGINT), product_id := x.product_id,
         description := x.description, quantity := x.quantity, unit_price := x.unit_price,
         subtotal := CAST(ROUND(x.quantity * x.unit_price, 2) AS DECIMAL(18,2)))) AS lines
FROM numbered n LEFT JOIN customers c ON c.customer_id = n.customer_id
"""

_LEDGER_ROUND = "CAST(FLOOR(({x} + 0.005) * 100) / 100 AS DECIMAL(18,2))"

SALE_JOURNAL_SQL = f"""
WITH {PRICED_SALES_CTE},
numbered AS (SELECT *, ROW_NUMBER() OVER (ORDER BY seq) AS sale_id FROM priced),
lines AS (SELECT seq, unnest(items) AS x FROM accepted),
cg AS (
  SELECT l.seq, {_LEDGER_ROUND.format(x='SUM(l.x.quantity * p.cost)')} AS cogs
  FROM lines l JOIN products p ON p.product_id = l.x.product_id AND p.cost IS NOT NULL
  GROUP BY l.seq
),
cand AS (
  SELECT n.sale_id, n."at",
    [struct_pack(k := CASE WHEN lower(n.payment_method) IN ('card', 'bank_transfer', 'bank',
                                                            'cheque') THEN 'bank'
                           WHEN lower(n.payment_method) = 'credit_card' THEN 'credit_card'
                           ELSE 'cash' END,
                 dr := {_LEDGER_ROUND.format(x='n.total_x')}, cr := 0::DECIMAL(18,2),
                 d := 'Sale received'),
     struct_pack(k := 'sales_income', dr := 0::DECIMAL(18,2),
                 cr := {_LEDGER_ROUND.format(x='n.sub_x')}, d := 'Sales revenue'),
     struct_pack(k := 'sales_tax', dr := 0::DECIMAL(18,2),
                 cr := {_LEDGER_ROUND.format(x='n.tax_x')}, d := 'Sales tax collected'),
     struct_pack(k := 'discounts', dr := {_LEDGER_ROUND.format(x='n.disc_x')},
                 cr := 0::DECIMAL(18,2), d := 'Discount given'),
     struct_pack(k := 'cogs', dr := COALESCE(CASE WHEN cg.cogs > 0 THEN cg.cogs END,
                                             0::DECIMAL(18,2)),
                 cr := 0::DECIMAL(18,2), d := 'Cost of goods sold'),
     struct_pack(k := 'inventory', dr := 0::DECIMAL(18,2),
                 cr := COALESCE(CASE WHEN cg.cogs > 0 THEN cg.cogs END, 0::DECIMAL(18,2)),
                 d := 'Inventory reduction')] AS ls
  FROM numbered n LEFT JOIN cg ON cg.seq = n.seq
),
nz AS (SELECT sale_id, "at", list_filter(ls, lambda l: l.dr <> 0 OR l.cr <> 0) AS ls FROM cand),
ex AS (SELECT sale_id, "at", UNNEST(ls) AS l, UNNEST(range(1, len(ls) + 1)) AS line_no FROM nz)
SELECT CAST(ex.sale_id AS BIGINT) AS sale_id, CAST(line_no AS INTEGER) AS line_no,
       CAST(ex."at" AS DATE) AS entry_date, 'POS Sale #' || CAST(ex.sale_id AS VARCHAR) AS memo,
       a.account_id, l.k AS system_key, l.dr AS debit, l.cr AS credit, l.d AS description
FROM ex LEFT JOIN (SELECT system_key, MIN(account_id) AS account_id FROM accounts
                   WHERE system_key IS NOT NULL GROUP BY 1) a ON a.system_key = l.k
"""

BOUGHT_TOGETHER_SQL = f"""
WITH ok AS (SELECT seq FROM ({VALIDATE_SALE_REQUESTS_SQL}) WHERE accepted),
lines AS (SELECT seq, UNNEST(items) AS x FROM sale_requests WHERE seq IN (FROM ok)),
b AS (SELECT DISTINCT seq, x.product_id AS product_id FROM lines WHERE x.product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS sales FROM b GROUP BY 1),
pairs AS (SELECT a.product_id, o.product_id AS other_id, count(*) AS together
          FROM b a JOIN b o ON a.seq = o.seq AND a.product_id <> o.product_id GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other_id) AS rank FROM pairs)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, other_id, together, together / n.sales AS share,
       together * (SELECT count(*) FROM ok)::DOUBLE / (n.sales::DOUBLE * o.sales) AS lift
FROM ranked r JOIN n ON n.product_id = r.product_id JOIN n o ON o.product_id = other_id WHERE rank <= 5
"""

PRODUCT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM master_requests WHERE kind = 'product' ORDER BY seq),
new AS (SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY seq) AS product_id, "at", seq, name,
               coalesce(price, 0) AS price, coalesce(cost, 0) AS cost, true AS is_active FROM r WHERE action = 'create' AND name <> ''),
gone AS (SELECT product_id, min(("at", seq)) AS moment, min("at") AS gone_at FROM r WHERE action = 'delete' GROUP BY 1),
rows AS (
  SELECT product_id, NULL AS "at", NULL AS seq, name, price, cost, is_active FROM products
  UNION ALL SELECT product_id, "at", seq, name, coalesce(price, 0), coalesce(cost, 0), coalesce(is_active, true) FROM r
  WHERE action = 'replace' AND name <> '' AND product_id IN (SELECT product_id FROM products)
    AND NOT EXISTS (SELECT 1 FROM gone g WHERE g.product_id = r.product_id AND g.moment < (r."at", r.seq))
  UNION ALL SELECT * FROM new
), spans AS (
  SELECT rows.*, coalesce(lead("at") OVER w, CASE WHEN rows.product_id IN (SELECT product_id FROM products) THEN gone_at END) AS until
  FROM rows LEFT JOIN gone ON gone.product_id = rows.product_id
  WINDOW w AS (PARTITION BY rows.product_id ORDER BY "at" NULLS FIRST, seq NULLS FIRST)
), marked AS (
  SELECT *, coalesce(lag(1) OVER w, 0) = 1 AND (name, price, cost, is_active) IS NOT DISTINCT FROM
            (lag(name) OVER w, lag(price) OVER w, lag(cost) OVER w, lag(is_active) OVER w) AS same
  FROM spans WHERE "at" IS NULL OR until IS NULL OR "at" < until
  WINDOW w AS (PARTITION BY product_id ORDER BY "at" NULLS FIRST, seq NULLS FIRST)
), numbered AS (
  SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY product_id ORDER BY "at" NULLS FIRST, seq NULLS FIRST
                                                        ROWS UNBOUNDED PRECEDING) AS version FROM marked
)
SELECT product_id, CAST(version AS BIGINT) AS version, min("at") FILTER (NOT same) AS valid_from,
       CASE WHEN count(*) = count(until) THEN max(until) END AS valid_to, any_value(name) AS name,
       CAST(any_value(price) AS DECIMAL(14,4)) AS price, CAST(any_value(cost) AS DECIMAL(14,4)) AS cost, any_value(is_active) AS is_active
FROM numbered GROUP BY product_id, version
"""

PRODUCT_MARGINS_SQL = f"""
WITH h AS MATERIALIZED ({PRODUCT_HISTORY_SQL}),
s AS (SELECT DISTINCT ON (seq) "at", items FROM sale_requests
      WHERE seq IN (SELECT seq FROM ({VALIDATE_SALE_REQUESTS_SQL}) WHERE accepted) ORDER BY seq),
l AS (SELECT "at", UNNEST(items) AS x FROM s),
c AS (
  SELECT x.product_id AS product_id, CAST(date_trunc('month', "at") AS DATE) AS month, x.quantity AS q, x.unit_price AS p, h.cost AS c
  FROM l LEFT JOIN h ON h.product_id = x.product_id AND (valid_from IS NULL OR valid_from <= "at") AND (valid_to IS NULL OR "at" < valid_to)
  WHERE x.product_id IS NOT NULL
)
SELECT product_id, month, CAST(sum(q) AS DECIMAL(24,3)) AS quantity, CAST(round(sum(q * p), 2) AS DECIMAL(28,2)) AS revenue,
       CAST(round(coalesce(sum(q * c), 0), 2) AS DECIMAL(28,2)) AS cost, CAST(round(coalesce(sum(q * (p - c)), 0), 2) AS DECIMAL(28,2)) AS profit,
       CAST(coalesce(sum(q) FILTER (c IS NULL), 0) AS DECIMAL(24,3)) AS uncosted
FROM c GROUP BY 1, 2
"""
