"""Requests on master data against a store that applies them one by one; all records are made up."""

from __future__ import annotations

import datetime as dt
import random

from builders import d, table, ts
from hearthbook.operators.master_data import apply, judge


def _request(seq, kind, action, **more):
    return {"seq": seq, "at": ts(2025, 5, 1) + dt.timedelta(minutes=seq), "created_by": 1, "kind": kind, "action": action} | more


def _customer(customer_id, email):
    return {"customer_id": customer_id, "full_name": f"Person {customer_id}", "email": email, "loyalty_points": 5, "total_spent": d(9),
            "visit_count": 1, "is_active": False, "created_at": ts(2025, 1, 1), "updated_at": ts(2025, 1, 1)}


def _run(spark, name, requests, stored):
    judged = judge(table(spark, "master_requests", requests), stored, name).cache()
    return {r.seq: r.reason for r in judged.collect()}, apply(stored, judged, name).collect()


def test_an_email_passes_on_when_its_holder_takes_another(spark):
    stored = table(spark, "customers", [_customer(1, "a@x"), _customer(2, "b@x"), _customer(3, "c@x")])
    reasons, after = _run(spark, "customer", [
        _request(1, "customer", "replace", customer_id=2, name="B", email="a@x"),  # still held
        _request(2, "customer", "replace", customer_id=1, name="A", email="c@x"),  # still held, so a@x stays taken
        _request(3, "customer", "create", name="N", email="a@x"),
        _request(4, "customer", "replace", customer_id=1, name="A", email="A@x"),
        _request(5, "customer", "create", name="N", email="a@x"), _request(6, "customer", "create", name="M", email="a@x"),
        _request(7, "customer", "delete", customer_id=3), _request(8, "customer", "replace", customer_id=2, name="B", email="c@x"),
        _request(9, "customer", "replace", customer_id=2, name="B", email="c@x", phone="1")], stored)
    assert {s for s, r in reasons.items() if r} == {1, 2, 3, 6} and set(reasons.values()) == {None, "email_taken"}
    assert {r.customer_id: (r.full_name, r.email, r.phone, r.is_active, r.loyalty_points) for r in after} == {
        1: ("A", "A@x", None, True, 5), 2: ("B", "c@x", "1", True, 5), 4: ("N", "a@x", None, True, 0)}


def _one_by_one(requests, customers):
    emails, top, reasons = {c["customer_id"]: c["email"] for c in customers}, len(customers), {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        reason, customer, email = None, r.get("customer_id"), r.get("email") or None
        if r["seq"] in reasons:
            continue
        if r["action"] != "delete" and not r.get("name"):
            reason = "missing"
        elif r["action"] != "create" and (customer not in emails or customer > len(customers)):
            reason = "not_found"
        elif r["action"] == "delete":
            del emails[customer]
        elif email and email in [e for c, e in emails.items() if c != customer or r["action"] == "create"]:
            reason = "email_taken"
        else:
            top += r["action"] == "create"
            emails[top if r["action"] == "create" else customer] = email
        reasons[r["seq"]] = reason
    return reasons, emails


def test_chains_of_edits_equal_those_applied_one_by_one(spark):
    rng = random.Random(6)
    emails = [f"{c}@x" for c in "abcdefghijklmnopqrst"] + ["", None]
    customers = [_customer(i, rng.choice(emails[:12])) for i in range(1, 25)]
    requests = [_request(seq, "customer", rng.choice(["replace"] * 5 + ["create", "delete"]), name=rng.choice(["N"] * 9 + [""]),
                         email=rng.choice(emails), customer_id=rng.choice([*range(1, 28), 1, 1, 1, None])) for seq in range(1, 150)]
    reasons, after = _run(spark, "customer", requests + requests[:20], table(spark, "customers", customers))
    want = _one_by_one(requests, customers)
    assert set(want[0].values()) == {None, "missing", "not_found", "email_taken"}
    assert reasons == want[0] and {r.customer_id: r.email or None for r in after} == want[1]


def test_defaults_and_kept_values(spark):
    item = {"item_id": 4, "name": "Salt", "category": "Dry", "unit": "kg", "quantity_on_hand": d(7), "reorder_threshold": d(2),
            "unit_cost": d(3), "updated_at": ts(2025, 1, 1)}
    reasons, after = _run(spark, "stock_item", [
        _request(1, "stock_item", "replace", item_id=4, name="Sea salt", unit="g", quantity_on_hand=d(99)),
        _request(2, "stock_item", "create", name="Rye", unit="kg", quantity_on_hand=d(5), category=""),
        _request(3, "stock_item", "create", name="Rye")], table(spark, "stock_items", [item]))
    assert reasons == {1: None, 2: None, 3: "missing"}
    assert sorted((r.item_id, r.name, r.category, r.quantity_on_hand, r.unit_cost, r.reorder_threshold) for r in after) == [
        (4, "Sea salt", "Ingredient", d(7), d(0), d(0)), (5, "Rye", "Ingredient", d(5), d(0), d(0))]

    staff = table(spark, "staff", [{"staff_id": 1, "full_name": "P", "phone": "1", "is_active": True}])
    reasons, after = _run(spark, "staff", [
        _request(1, "staff", "patch", staff_id=1, phone="2"), _request(2, "staff", "patch", staff_id=1, is_active=False),
        _request(3, "staff", "patch", staff_id=2), _request(4, "staff", "delete", staff_id=1)], staff)
    assert reasons == {1: None, 2: None, 3: "not_found"}
    assert [(r.full_name, r.phone, r.is_active) for r in after] == [("P", "2", False)]
