"""Command line: run a report or a whole job over a data set folder.

    python -m hearthbook list
    python -m hearthbook report daily_sales --data /data/backoffice [--show 20]
    python -m hearthbook run post_sales --data /data/backoffice --out /out/run-0107

Reports print their first rows; jobs write every output into a new folder.
"""

from __future__ import annotations

import argparse
import sys

from hearthbook.operators import billing as B
from hearthbook.plans import billing, catalog, creation, data_sets, documents, expenses, ledger, master_data, people, purchasing, sales
from hearthbook.session import get_session

REPORTS = {
    name: getattr(mod, name)
    for mod, names in [
        (sales, ["validate_sale_requests", "price_sales", "daily_sales", "sales_totals",
                 "sales_by_payment", "top_items", "list_sales", "sale_details", "sale_journal",
                 "accrue_loyalty"]),
        (billing, ["list_invoices", "list_bills", "invoice_details", "bill_details",
                   "receivables_summary", "payables_summary", "customer_outstanding",
                   "supplier_owed", "recent_invoices", "recent_bills", "post_invoices",
                   "post_bills", "unbalanced_invoice_entries", "payment_increments"]),
        (expenses, ["search_expenses", "expense_details", "expense_totals",
                    "expenses_by_category", "top_expense_category", "expense_categories",
                    "post_expenses"]),
        (catalog, ["resolve_barcodes", "search_products", "search_customers",
                   "lookup_customers", "customer_email_conflicts", "list_suppliers",
                   "list_stock_items"]),
        (purchasing, ["list_purchase_orders", "purchase_order_details",
                      "unbilled_purchase_orders", "validate_doc_requests", "adjust_stock",
                      "closing_stock", "stock_history", "restock_list"]),
        (data_sets, ["load_tables", "seed_accounts"]),
        (documents, ["process_doc_requests"]),
        (ledger, ["trial_balance"]),
        (master_data, ["process_master_requests"]),
        (creation, ["create_invoices", "create_bills", "create_expenses", "create_purchase_orders"]),
        (people, ["list_users", "user_permissions", "audit_access", "process_user_requests", "process_leave_requests",
                  "search_staff", "recent_attendance", "recent_shifts", "net_pay", "staff_history", "timesheets"]),
    ]
    for name in names
}

JOBS = {
    "post_sales": sales.run_post_sales,
    "invoice_updates": lambda s, d, o: billing.run_apply_updates(s, d, o, B.INVOICE),
    "bill_updates": lambda s, d, o: billing.run_apply_updates(s, d, o, B.BILL),
    "bill_purchase_orders": purchasing.run_bill_purchase_orders,
    "receive_purchase_orders": purchasing.run_receive_purchase_orders,
    "adjust_stock": purchasing.run_adjust_stock,
    "process_doc_requests": documents.run_process_doc_requests,
    "create_documents": creation.run_create_documents,
    "master_requests": master_data.run_master_requests,
    "people_requests": people.run_people_requests,
    "export_snapshot": lambda s, d, o: data_sets.export_snapshot(s, d, o),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hearthbook")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--data", required=True)
    rep.add_argument("--show", type=int, default=20)
    run = sub.add_parser("run")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("reports:", " ".join(sorted(REPORTS)))
        print("jobs:", " ".join(sorted(JOBS)))
        return 0
    spark = get_session()
    if args.command == "report":
        REPORTS[args.name](spark, args.data).show(args.show, truncate=False)
    else:
        result = JOBS[args.name](spark, args.data, args.out)
        print(result if isinstance(result, dict) else f"written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
