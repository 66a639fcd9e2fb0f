"""Access model: seeding, grant merges, user permission lists, audits and role changes."""

from __future__ import annotations

from builders import ts
from hearthbook.operators import access as A


def _empty(spark):
    return (spark.createDataFrame([], A.ROLES_SCHEMA), spark.createDataFrame([], A.PERMISSIONS_SCHEMA),
            spark.createDataFrame([], A.GRANTS_SCHEMA))


def test_seeding_is_repeatable(spark):
    r, p, g = A.seed_access(*_empty(spark))
    assert (r.count(), p.count(), g.count()) == (6, 10, 31)
    r2, p2, g2 = A.seed_access(r, p, g)
    assert (r2.count(), p2.count(), g2.count()) == (6, 10, 31)
    assert sorted(map(tuple, r2.collect())) == sorted(map(tuple, r.collect()))


def test_merge_skips_unknown_names(spark):
    r, p, g = A.seed_access(*_empty(spark))
    grants = spark.createDataFrame(
        [("Baker", ["process_sales", "no_such_permission"]), ("Ghost", ["process_sales"])],
        "role_name string, permission_names array<string>")
    merged = A.merge_grants(r, p, g, grants)
    assert merged.count() == 32
    assert A.merge_grants(r, p, merged, grants).count() == 32


def _users(spark):
    # Made-up users and addresses for the test.
    return spark.createDataFrame(
        [(1, "A", "a@x", 1, True, ts(2025, 1, 1)), (2, "B", "b@x", 6, True, ts(2025, 1, 2)),
         (3, "C", "c@x", 7, True, ts(2025, 1, 3)), (4, "D", "d@x", 6, False, ts(2025, 1, 4))],
        A.USERS_SCHEMA)


def test_user_permissions_and_listing(spark):
    r, p, g = A.seed_access(*_empty(spark))
    r = r.unionByName(spark.createDataFrame([(7, "Intern")], A.ROLES_SCHEMA))
    got = {x.user_id: (x.role_name, x.permissions)
           for x in A.user_permissions(_users(spark), r, p, g).collect()}
    assert got[2] == ("Cashier", ["process_sales"])
    assert got[3] == ("Intern", [])
    assert len(got[1][1]) == 10 and got[1][1] == sorted(got[1][1])
    assert 4 not in got
    listed = [x.user_id for x in A.list_users(_users(spark), r).collect()]
    assert listed == [4, 3, 2, 1]


def test_audit_rules(spark):
    r, p, g = A.seed_access(*_empty(spark))
    attempts = spark.createDataFrame(
        [("1", "Cashier", "process_sales", False), ("2", "Cashier", "manage_inventory", False),
         ("3", "cashier", "process_sales", False), ("4", "admin", None, True),
         ("5", "Manager", None, True), ("6", "CEO", "manage_settings", False),
         ("7", None, "process_sales", False)],
        "attempt_id string, role_name string, permission_name string, admin_only boolean")
    got = {x.attempt_id: x.allowed for x in A.audit_access(attempts, r, p, g).collect()}
    assert got == {"1": True, "2": False, "3": False, "4": True, "5": False, "6": True,
                   "7": False}


def test_assign_roles(spark):
    r, _, _ = A.seed_access(*_empty(spark))
    changes = spark.createDataFrame(
        [(1, 2, "Baker"), (2, 2, "Manager"), (3, 2, "Chef"), (4, 99, "Baker")],
        "seq long, user_id long, role_name string")
    users, rejects = A.assign_roles(_users(spark), r, changes)
    assert {x.user_id: x.role_id for x in users.collect()}[2] == 4
    assert dict((x.seq, x.reason) for x in rejects.collect()) == {3: "unknown_role",
                                                                 4: "not_found"}
