"""Users, roles, permissions and grants.

A user has one role; a role holds permissions through ``role_permissions``.
An action is allowed when the acting role holds the permission the action
needs, and an administration action (snapshots) also when the role is CEO or
Admin in any letter case.  Seeding adds the default roles, permissions and
grants that are missing and leaves existing rows alone, so it is safe to
repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hearthbook.functions.joins import bounded_broadcast

# Default roles, in seeding order.
DEFAULT_ROLES = ["CEO", "Shareholder", "Admin", "Manager", "Baker", "Cashier"]

# Default permissions, in seeding order.
DEFAULT_PERMISSIONS = [
    "process_sales", "view_financial_reports", "view_shareholder_reports", "manage_inventory",
    "manage_suppliers", "manage_pricing", "manage_users", "manage_staff", "manage_recipes",
    "manage_settings",
]

# Default grants: role -> permissions it holds.
DEFAULT_GRANTS = {
    "CEO": DEFAULT_PERMISSIONS,
    "Shareholder": ["view_financial_reports", "view_shareholder_reports"],
    "Admin": ["process_sales", "view_financial_reports", "manage_inventory", "manage_suppliers",
              "manage_pricing", "manage_users", "manage_staff", "manage_recipes",
              "manage_settings"],
    "Manager": ["process_sales", "view_financial_reports", "manage_inventory",
                "manage_suppliers", "manage_pricing", "manage_staff", "manage_recipes"],
    "Baker": ["manage_inventory", "manage_recipes"],
    "Cashier": ["process_sales"],
}

# Roles allowed every administration action, compared in lower case.
ADMIN_ROLES = ["ceo", "admin"]

ROLES_SCHEMA = "role_id long, role_name string"
PERMISSIONS_SCHEMA = "permission_id long, permission_name string"
GRANTS_SCHEMA = "role_id long, permission_id long"
USERS_SCHEMA = ("user_id long, full_name string, email string, role_id long, is_active boolean, "
                "created_at timestamp")


def insert_missing(table: DataFrame, rows: DataFrame, key: str, id_col: str,
                   order_col: str) -> DataFrame:
    """Add ``rows`` whose ``key`` is absent from ``table``; existing rows stay as they are.

    The first row per key (by ``order_col``) wins; new ids continue after the
    largest id in ``table`` in ``order_col`` order.  Running it again adds
    nothing.  Meant for small reference tables (roles, permissions).
    """
    first = rows.groupBy(key).agg(F.min_by(F.struct(*rows.columns), order_col).alias("_r")) \
        .select("_r.*")
    new = first.join(table.select(key), key, "left_anti")
    top = table.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered = new.withColumn(id_col, (top + F.row_number().over(Window.orderBy(order_col)))
                              .cast(LongType()))
    return table.unionByName(numbered.select(*table.columns))


def seed_access(roles: DataFrame, permissions: DataFrame, role_permissions: DataFrame):
    """Roles, permissions and grants with every missing default added."""
    spark = roles.sparkSession
    want_roles = spark.createDataFrame(
        [(i, n) for i, n in enumerate(DEFAULT_ROLES)], "pos int, role_name string")
    want_perms = spark.createDataFrame(
        [(i, n) for i, n in enumerate(DEFAULT_PERMISSIONS)], "pos int, permission_name string")
    r = insert_missing(roles, want_roles, "role_name", "role_id", "pos")
    p = insert_missing(permissions, want_perms, "permission_name", "permission_id", "pos")
    grants = spark.createDataFrame(
        [(role, perms) for role, perms in DEFAULT_GRANTS.items()],
        "role_name string, permission_names array<string>")
    return r, p, merge_grants(r, p, role_permissions, grants)


def default_access(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The default roles, permissions and grants."""
    return seed_access(*(spark.createDataFrame([], s) for s in (ROLES_SCHEMA, PERMISSIONS_SCHEMA, GRANTS_SCHEMA)))


def merge_grants(roles: DataFrame, permissions: DataFrame, role_permissions: DataFrame,
                 grants: DataFrame) -> DataFrame:
    """Existing grants plus the (role, permission) pairs named in ``grants``.

    ``grants`` has role_name and permission_names (an array).  Unknown role or
    permission names are skipped; pairs already granted are not repeated.
    """
    pairs = grants.select("role_name", F.explode("permission_names").alias("permission_name"))
    ids = (pairs.join(bounded_broadcast(roles.select("role_id", "role_name")), "role_name")
           .join(bounded_broadcast(permissions.select("permission_id", "permission_name")),
                 "permission_name")
           .select("role_id", "permission_id"))
    return role_permissions.select("role_id", "permission_id").unionByName(ids).distinct()


def list_users(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Users with their role name, newest first; a user whose role is unknown drops out."""
    r = bounded_broadcast(roles.select("role_id", "role_name"))
    j = users.join(r, "role_id", "inner")
    return j.select("user_id", "full_name", "email", "is_active", "created_at", "role_name") \
        .orderBy(F.col("created_at").desc(), F.col("user_id").desc())


def role_permission_names(roles: DataFrame, permissions: DataFrame,
                          role_permissions: DataFrame) -> DataFrame:
    """role_name, permission_name for every grant."""
    return (role_permissions.join(roles.select("role_id", "role_name"), "role_id")
            .join(permissions.select("permission_id", "permission_name"), "permission_id")
            .select("role_name", "permission_name").distinct())


def user_permissions(users: DataFrame, roles: DataFrame, permissions: DataFrame,
                     role_permissions: DataFrame) -> DataFrame:
    """Each active user with role name and sorted permission names (empty when none).

    Permission lists are built once per role (a small table) and joined to
    users, so no user-sized group is collected.
    """
    per_role = role_permission_names(roles, permissions, role_permissions) \
        .groupBy("role_name").agg(F.sort_array(F.collect_list("permission_name"))
                                  .alias("permissions"))
    r = roles.select("role_id", "role_name").join(per_role, "role_name", "left")
    j = users.filter(F.col("is_active")).join(bounded_broadcast(r), "role_id", "inner")
    empty = F.array().cast("array<string>")
    return j.select("user_id", "full_name", "email", "role_name",
                    F.coalesce("permissions", empty).alias("permissions"))


def audit_access(attempts: DataFrame, roles: DataFrame, permissions: DataFrame,
                 role_permissions: DataFrame) -> DataFrame:
    """Label each attempt allowed or denied.

    ``attempts`` has attempt_id, role_name (the role recorded on the
    attempt), permission_name (NULL when the action needs none) and
    admin_only.  Allowed: an exact (role, permission) grant exists, or the
    action is admin-only and the lower-cased role is ceo or admin.  An action
    that needs no permission and is not admin-only is allowed.
    """
    grants = bounded_broadcast(
        role_permission_names(roles, permissions, role_permissions)
        .withColumn("_granted", F.lit(True)))
    j = attempts.join(grants, ["role_name", "permission_name"], "left")
    admin = F.coalesce(F.col("admin_only"), F.lit(False))
    is_admin_role = F.coalesce(F.lower("role_name").isin(*ADMIN_ROLES), F.lit(False))
    allowed = (F.when(admin, is_admin_role | F.col("_granted").isNotNull())
               .when(F.col("permission_name").isNull(), F.lit(True))
               .otherwise(F.col("_granted").isNotNull()))
    return j.select(*attempts.columns, allowed.alias("allowed"))


def assign_roles(users: DataFrame, roles: DataFrame, changes: DataFrame):
    """Set each user's role from ``changes`` (seq, user_id, role_name); last valid wins.

    Returns (users, rejects): an unknown role name is rejected 'unknown_role'
    and an unknown user 'not_found'.  Role names match exactly.
    """
    r = bounded_broadcast(roles.select("role_id", "role_name"))
    c = changes.join(r, "role_name", "left")
    known = c.join(users.select("user_id"), "user_id", "left_semi")
    rejects = (c.filter(F.col("role_id").isNull()).select("seq", F.lit("unknown_role")
                                                          .alias("reason"))
               .unionByName(c.filter(F.col("role_id").isNotNull())
                            .join(users.select("user_id"), "user_id", "left_anti")
                            .select("seq", F.lit("not_found").alias("reason"))))
    last = known.filter(F.col("role_id").isNotNull()).groupBy("user_id") \
        .agg(F.max_by("role_id", "seq").alias("_rid"))
    out = users.join(last, "user_id", "left").withColumn(
        "role_id", F.coalesce(F.col("_rid"), F.col("role_id"))).drop("_rid")
    return out.select(*users.columns), rejects
