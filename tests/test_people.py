"""Users, leave and timesheets; all people and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from builders import d, table, ts
from hearthbook.operators import people as P
from hearthbook.operators.access import DEFAULT_ROLES


def _user(user_id, email, role="Baker"):
    return {"user_id": user_id, "full_name": f"Person {user_id}", "email": email, "role_name": role, "is_active": True,
            "created_at": ts(2025, 1, 1)}


def _request(seq, kind, action, **more):
    return {"seq": seq, "at": ts(2025, 5, 1) + dt.timedelta(minutes=seq), "created_by": 1, "kind": kind, "action": action} | more


def _apply(spark, requests, users):
    stored = table(spark, "users", users)
    found = P.user_requests(table(spark, "master_requests", requests), stored).cache()
    after = {r.user_id: (r.full_name, r.email, r.role_name, r.is_active) for r in P.users_after(stored, found).collect()}
    return {r.seq: r.reason for r in found.collect()}, after


def test_an_email_is_freed_and_taken_again(spark):
    create = {"name": "New", "role_name": "Cashier"}
    reasons, after = _apply(spark, [
        _request(1, "user", "create", email="a@x", **create), _request(2, "user", "create", email="A@x", **create),
        _request(3, "user", "delete", user_id=1), _request(4, "user", "create", email="a@x", **create),
        _request(5, "user", "create", email="a@x", **create), _request(6, "user", "role", user_id=1, role_name="CEO"),
        _request(7, "user", "role", user_id=2, role_name="ceo"), _request(8, "user", "status", user_id=2, is_active=False)],
        [_user(1, "a@x"), _user(2, "b@x")])
    assert reasons == {1: "email_taken", 2: None, 3: None, 4: None, 5: "email_taken", 6: "not_found", 7: "unknown_role", 8: None}
    assert after == {2: ("Person 2", "b@x", "Baker", False), 3: ("New", "A@x", "Cashier", True), 4: ("New", "a@x", "Cashier", True)}


def _one_by_one(requests, users):
    present = {u["user_id"]: [u["full_name"], u["email"], u["role_name"], u["is_active"]] for u in users}
    stored, top, reasons = set(present), max(present), {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        action, reason, user = r["action"], None, r.get("user_id")
        if r["seq"] in reasons or action == "odd":
            continue
        needed = {"create": ["name", "email", "role_name"], "role": ["role_name"], "status": ["is_active"], "delete": []}[action]
        if any(r.get(c) in (None, "") for c in needed):
            reason = "missing"
        elif action in ("create", "role") and r["role_name"] not in DEFAULT_ROLES:
            reason = "unknown_role"
        elif action != "create" and user not in stored & set(present):
            reason = "not_found"
        elif action == "create" and r["email"] in [u[1] for u in present.values()]:
            reason = "email_taken"
        elif action == "create":
            top += 1
            present[top] = [r["name"], r["email"], r["role_name"], True]
        elif action == "delete":
            del present[user]
        else:
            present[user][2 if action == "role" else 3] = r["role_name" if action == "role" else "is_active"]
        reasons[r["seq"]] = reason
    return reasons, {k: tuple(v) for k, v in present.items()}


def test_requests_equal_those_applied_one_by_one(spark):
    rng = random.Random(8)
    emails = [f"{c}@x" for c in "abcdefghijklmnop"] + ["", None]
    users = [_user(i, rng.choice(emails[:9])) for i in range(1, 13)]
    requests = [_request(seq, "user", rng.choice(["create", "create", "role", "status", "delete", "odd"]), name=rng.choice(["N", "N", "N", None]),
                         email=rng.choice(emails), role_name=rng.choice(["CEO", "Baker", "Baker", "baker", None]),
                         user_id=rng.choice([*range(1, 16), None]), is_active=rng.choice([True, False, None])) for seq in range(1, 160)]
    want = _one_by_one(requests, users)
    assert set(want[0].values()) == {None, "missing", "unknown_role", "not_found", "email_taken"}
    assert _apply(spark, requests + requests[:20], users) == want


def _member(staff_id, **lists):
    empty = {"attendance": [], "shifts": [], "payroll": [], "leave_records": [], "documents": []}
    return {"staff_id": staff_id, "full_name": f"Person {staff_id}"} | empty | lists


def test_leave_is_filed_and_decided(spark):
    old = {"leave_id": 7, "leave_type": "sick", "status": "approved", "days": d(2)}
    staff = table(spark, "staff", [_member(1, leave_records=[old]), _member(2)])
    ask = {"start_date": dt.date(2025, 6, 1)}
    requests = table(spark, "master_requests", [
        _request(1, "leave", "ask", staff_id=2, leave_type="", days=d(0), reason="", **ask), _request(2, "leave", "ask", staff_id=9, **ask),
        _request(3, "leave", "decide", leave_id=7, status="Rejected"), _request(4, "leave", "decide", leave_id=7, status=None),
        _request(5, "leave", "decide", leave_id=8, status="approved"), _request(6, "leave", "ask", staff_id=1, days=d("0.5"), reason="x", **ask),
        _request(6, "leave", "ask", staff_id=1, days=d("0.5"), reason="x", **ask), _request(7, "leave", "decide"), _request(8, "leave", "odd")])
    records, rejects = P.leave_requests(requests, staff)
    assert {r.leave_id: (r.staff_id, r.leave_type, r.days, r.reason, r.status) for r in records.collect()} == {
        7: (1, "sick", d(2), None, None), 8: (2, "annual", d(1), None, "pending"), 9: (1, None or "annual", d("0.5"), "x", "pending")}
    assert {r.seq: r.reason for r in rejects.collect()} == {2: "not_found", 5: "not_found", 7: "not_found"}


def test_timesheets(spark):
    def clock(day, start, end):
        return {"attendance_id": 1, "date": day, "clock_in": start, "clock_out": end}

    last = dt.date(2025, 1, 31)
    attendance = [clock(last, ts(2025, 1, 31, 22), ts(2025, 2, 1, 6, 0, 18)), clock(last, ts(2025, 1, 31, 5), None),
                  clock(last, ts(2025, 1, 31, 5), ts(2025, 1, 31, 4)), clock(last, None, ts(2025, 1, 31, 4)), clock(None, ts(2025, 1, 1), None)]
    shifts = [{"shift_id": 1, "shift_date": dt.date(2025, 2, 3), "start_time": ts(2025, 2, 3, 8), "end_time": ts(2025, 2, 3, 12, 20)}]
    got = P.timesheets(table(spark, "staff", [_member(1, attendance=attendance, shifts=shifts), _member(2)]))
    assert sorted((r.staff_id, r.month, r.worked_hours, r.planned_hours, r.incomplete) for r in got.collect()) == [
        (1, dt.date(2025, 1, 1), d("8.01"), d(0), 2), (1, dt.date(2025, 2, 1), d(0), d("4.33"), 0)]
