"""User, access and staff jobs: ``job(spark, data_dir) -> DataFrame``.

Roles, permissions and grants are the default ones; a data set holds users by role name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.written import written
from hearthbook.operators import access as A
from hearthbook.operators import people as P
from hearthbook.operators import staff as ST
from hearthbook.sources.tables import Tables

SEARCH = "ma"


def _users(t: Tables, roles: DataFrame) -> DataFrame:
    """Users with the id of their role; those whose role has another spelling or none drop out."""
    return t.users.join(F.broadcast(roles), "role_name").select(  # six roles
        "user_id", "full_name", "email", "role_id", "is_active", "created_at")


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with their role, newest first."""
    roles, _, _ = A.default_access(spark)
    return A.list_users(_users(Tables(spark, data_dir), roles), roles)


def user_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every active user may do."""
    model = A.default_access(spark)
    return A.user_permissions(_users(Tables(spark, data_dir), model[0]), *model)


def audit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the author of each purchase-order request and stock adjustment was allowed to make it."""
    t = Tables(spark, data_dir)
    orders = t.doc_requests.where(F.col("kind").startswith("po_")).select(
        F.concat(F.lit("doc-"), "seq").alias("attempt_id"), "created_by", F.lit("manage_suppliers").alias("permission_name"))
    moves = t.stock_moves.select(
        F.concat(F.lit("stock-"), "seq").alias("attempt_id"), "created_by", F.lit("manage_inventory").alias("permission_name"))
    who = t.users.select(F.col("user_id").alias("created_by"), "role_name")
    attempts = orders.unionByName(moves).distinct().join(who, "created_by", "left").select(
        "attempt_id", "role_name", "permission_name", F.lit(False).alias("admin_only"))
    return A.audit_access(attempts, *A.default_access(spark))


def process_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users once the requests to create, change and delete them are applied in arrival order."""
    t = Tables(spark, data_dir)
    return P.users_after(t.users, written(P.user_requests(t.master_requests, t.users), "user-requests"))


def assign_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The role that each request gives a new or an existing user, or why it gives none."""
    t = Tables(spark, data_dir)
    roles, _, _ = A.default_access(spark)
    found = P.user_requests(t.master_requests, t.users).where("action in ('create', 'role')")
    return found.join(F.broadcast(roles), "role_name", "left").select(
        "seq", "user_id", "role_name", F.when(F.col("reason").isNull(), F.col("role_id")).alias("role_id"),
        F.col("reason").isNull().alias("accepted"), "reason")


def process_leave_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All leave records once leave is asked for and decided on in arrival order."""
    t = Tables(spark, data_dir)
    return P.leave_requests(t.master_requests, t.staff)[0]


def run_people_requests(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write users and leave records after all requests, and the rejects of both."""
    t = Tables(spark, data_dir)
    requests = written(P.user_requests(t.master_requests, t.users), "user-requests")
    leave, rejects = P.leave_requests(t.master_requests, t.staff)
    outs = {"users": P.users_after(t.users, requests), "leave_records": leave,
            "rejects": requests.where("reason is not null").select("seq", "reason").unionByName(rejects)}
    for name, df in outs.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in outs}


def _records(t: Tables, column: str) -> DataFrame:
    return t.staff.select("staff_id", F.explode(column).alias("record")).select("staff_id", "record.*")


def search_staff(spark: SparkSession, data_dir: str, search: str | None = SEARCH, active: bool | None = None) -> DataFrame:
    """Staff whose name, position or department contains a text, by name."""
    return ST.search_staff(Tables(spark, data_dir).staff, search, active).select(
        "staff_id", "full_name", "position", "department", "phone", "email", "is_active")


def recent_attendance(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The ``n`` latest attendance records of every member of staff."""
    return ST.recent_attendance(_records(Tables(spark, data_dir), "attendance"), n)


def recent_shifts(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    """The ``n`` latest shifts of every member of staff."""
    return ST.recent_shifts(_records(Tables(spark, data_dir), "shifts"), n)


def net_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payroll record with its net pay."""
    return ST.net_pay(_records(Tables(spark, data_dir), "payroll"))


def staff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll, leave and document history of every member of staff, each newest first."""
    t = Tables(spark, data_dir)
    parts = [("payroll", "payroll", "payroll_id", "period_start", "notes"),
             ("leave", "leave_records", "leave_id", "created_at", "leave_type"),
             ("documents", "documents", "document_id", "uploaded_at", "title")]
    histories = [ST.staff_history(_records(t, column), kind, key).select(
        "staff_id", F.lit(kind).alias("history"), "position", F.col(key).alias("record_id"),
        F.col(time).cast("timestamp").alias("at"), F.col(label).alias("label")) for kind, column, key, time, label in parts]
    return histories[0].unionByName(histories[1]).unionByName(histories[2])


def timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours worked and planned by every member of staff in every month."""
    return P.timesheets(Tables(spark, data_dir).staff).select(
        "staff_id", "month", "full_name", "worked_hours", "planned_hours", "incomplete")


_ROLES = ", ".join(f"({i}, '{name}')" for i, name in enumerate(A.DEFAULT_ROLES, 1))
_GRANTS = ", ".join(f"('{role}', '{name}')" for role, names in A.DEFAULT_GRANTS.items() for name in names)
_MODEL = f"roles(role_id, role_name) AS (VALUES {_ROLES}), grants(role_name, permission_name) AS (VALUES {_GRANTS})"

LIST_USERS_SQL = f"""
WITH {_MODEL}
SELECT user_id, full_name, email, is_active, created_at, role_name FROM users JOIN roles USING (role_name)
"""

USER_PERMISSIONS_SQL = f"""
WITH {_MODEL}
SELECT user_id, full_name, email, role_name,
       (SELECT list_sort(list(permission_name)) FROM grants g WHERE g.role_name = u.role_name) AS permissions
FROM users u JOIN roles USING (role_name) WHERE is_active
"""

AUDIT_ACCESS_SQL = f"""
WITH {_MODEL},
attempts AS (
  SELECT DISTINCT 'doc-' || CAST(seq AS VARCHAR) AS attempt_id, created_by, 'manage_suppliers' AS permission_name
  FROM doc_requests WHERE starts_with(kind, 'po_')
  UNION ALL SELECT DISTINCT 'stock-' || CAST(seq AS VARCHAR), created_by, 'manage_inventory' FROM stock_moves
)
SELECT attempt_id, u.role_name, permission_name, false AS admin_only,
       EXISTS (SELECT 1 FROM grants g WHERE g.role_name = u.role_name AND g.permission_name = a.permission_name) AS allowed
FROM attempts a LEFT JOIN users u ON u.user_id = a.created_by
"""

SEARCH_STAFF_SQL = f"""
SELECT staff_id, full_name, position, department, phone, email, is_active FROM staff
WHERE full_name ILIKE '%{SEARCH}%' OR position ILIKE '%{SEARCH}%' OR department ILIKE '%{SEARCH}%'
"""


def _latest_sql(column: str, key: str, date: str) -> str:
    return f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY staff_id ORDER BY "{date}" DESC NULLS LAST, {key} DESC) AS INTEGER) AS rank
  FROM (SELECT staff_id, UNNEST({column}, recursive := true) FROM staff))
WHERE rank <= 60
"""


RECENT_ATTENDANCE_SQL = _latest_sql("attendance", "attendance_id", "date")
RECENT_SHIFTS_SQL = _latest_sql("shifts", "shift_id", "shift_date")

NET_PAY_SQL = """
SELECT *, CAST(coalesce(basic_salary, 0) + coalesce(allowances, 0) - coalesce(deductions, 0) AS DECIMAL(18,2)) AS net_pay
FROM (SELECT staff_id, UNNEST(payroll, recursive := true) FROM staff)
"""

TIMESHEETS_SQL = """
WITH records AS (
  SELECT staff_id, full_name, a.date AS day, a.clock_in AS s, a.clock_out AS e, 1 AS worked
  FROM (SELECT staff_id, full_name, UNNEST(attendance) AS a FROM staff)
  UNION ALL
  SELECT staff_id, full_name, a.shift_date, a.start_time, a.end_time, 0
  FROM (SELECT staff_id, full_name, UNNEST(shifts) AS a FROM staff)
), spans AS (
  SELECT *, CASE WHEN e > s THEN epoch_us(e) - epoch_us(s) ELSE 0 END AS us FROM records WHERE day IS NOT NULL
)
SELECT staff_id, CAST(date_trunc('month', day) AS DATE) AS month, full_name,
       CAST((2 * sum(us * worked) + 36000000) // 72000000 / 100 AS DECIMAL(18,2)) AS worked_hours,
       CAST((2 * sum(us * (1 - worked)) + 36000000) // 72000000 / 100 AS DECIMAL(18,2)) AS planned_hours,
       CAST(count_if(worked = 1 AND s IS NOT NULL AND us = 0) AS BIGINT) AS incomplete
FROM spans GROUP BY ALL
"""
