"""Every job with a DuckDB statement gives the same rows on the small and odd data sets."""

from __future__ import annotations

import pytest

from compare import diff, duck_connect
from hearthbook.plans import billing, catalog, creation, data_sets, expenses, ledger, people, purchasing, sales

CASES = [
    (sales, ["validate_sale_requests", "price_sales", "assign_sale_ids", "sale_cogs",
             "sale_details", "sale_journal",
             "accrue_loyalty", "post_sales", "list_sales", "sales_totals", "sales_by_payment",
             "daily_sales", "top_items", "bought_together", "product_history", "product_margins"]),
    (billing, ["effective_status", "invoice_details", "bill_details", "list_invoices", "list_bills", "receivables_summary",
               "payables_summary", "customer_outstanding", "supplier_owed", "recent_invoices",
               "recent_bills", "other_open_balance", "post_invoices", "post_bills",
               "unbalanced_invoice_entries", "payment_increments", "apply_invoice_updates",
               "apply_bill_updates", "invoice_payment_journal", "bill_payment_journal", "customer_statements"]),
    (expenses, ["search_expenses", "expense_details", "expense_totals", "expenses_by_category",
                "top_expense_category", "expense_categories", "resolve_expense_accounts",
                "post_expenses"]),
    (catalog, ["resolve_barcodes", "search_products", "search_customers", "lookup_customers",
               "customer_email_conflicts", "list_suppliers", "list_stock_items", "merge_customers"]),
    (purchasing, ["list_purchase_orders", "purchase_order_lines", "unbilled_purchase_orders",
                  "validate_doc_requests", "set_po_status", "delete_drafts",
                  "receive_purchase_orders", "validate_stock_moves", "adjust_stock",
                  "purchase_order_details", "bill_purchase_orders", "closing_stock",
                  "stock_history", "restock_list", "stock_valuation", "match_purchases"]),
    (ledger, ["trial_balance"]),
    (creation, ["create_invoices", "create_bills", "create_expenses", "create_purchase_orders"]),
    (people, ["list_users", "user_permissions", "audit_access", "search_staff", "recent_attendance", "recent_shifts", "net_pay",
              "timesheets"]),
    (data_sets, ["load_tables", "seed_accounts"]),
]

PARAMS = [(mod, name) for mod, names in CASES for name in names]


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck_connect(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck_connect(odd_dir)


@pytest.mark.parametrize("mod,name", PARAMS, ids=[n for _, n in PARAMS])
def test_small(spark, small_dir, small_con, mod, name):
    sql = getattr(mod, f"{name.upper()}_SQL")
    report = diff(getattr(mod, name)(spark, small_dir), small_con, sql)
    assert report is None, report


@pytest.mark.parametrize("mod,name", PARAMS, ids=[n for _, n in PARAMS])
def test_odd(spark, odd_dir, odd_con, mod, name):
    sql = getattr(mod, f"{name.upper()}_SQL")
    report = diff(getattr(mod, name)(spark, odd_dir), odd_con, sql)
    assert report is None, report
