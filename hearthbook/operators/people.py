"""Requests on users and on leave, applied in arrival order without a loop over them.

A delete always succeeds the first time, so the moment each user goes is known at once.
An email is free when its last stored holder has gone; the first valid request for it then
takes it for good, since requests reach only users that were stored before them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dedupe import drop_repeats
from hearthbook.functions.ids import assign_ids
from hearthbook.functions.written import written
from hearthbook.operators.access import DEFAULT_ROLES
from hearthbook.sources.tables import QTY

_NEVER = (1 << 63) - 1


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _last(value: Column, when: Column) -> Column:
    return F.max_by(F.struct(value.alias("value")), F.when(when, F.col("seq")))["value"]


def user_requests(master_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct request on users with ``reason``, null if accepted; accepted new users have their ``user_id``.

    The first of these that applies: ``missing`` (a needed field), ``unknown_role``, ``not_found`` (the
    user was never stored or is deleted by now) and ``email_taken`` (another user has exactly this
    email at that moment).
    """
    action, seq = F.col("action"), F.col("seq")
    requests = drop_repeats(master_requests.where((F.col("kind") == "user") & action.isin("create", "role", "status", "delete")).select(
        "seq", "at", "action", "user_id", "name", "email", "role_name", "is_active"))
    gone = requests.where(action == "delete").groupBy("user_id").agg(F.min("seq").alias("_gone_at"))
    stored = users.select("user_id", F.col("email").alias("_held")).join(gone, "user_id", "left")
    creates, others = requests.where(action == "create"), requests.where(action != "create")
    role = F.when(~F.col("role_name").isin(*DEFAULT_ROLES), F.lit("unknown_role"))

    others = others.join(stored.withColumn("_known", F.lit(True)).drop("_held"), "user_id", "left").withColumn("reason", F.coalesce(
        F.when((action == "role") & _blank("role_name") | (action == "status") & F.col("is_active").isNull(), F.lit("missing")),
        F.when(action == "role", role),
        F.when(F.col("_known").isNull() | F.coalesce(seq > F.col("_gone_at"), F.lit(False)), F.lit("not_found"))))

    held = stored.groupBy(F.col("_held").alias("email")).agg(F.max(F.coalesce("_gone_at", F.lit(_NEVER))).alias("_held_until"))
    creates = creates.join(held, "email", "left").withColumn("reason", F.coalesce(
        F.when(_blank("name") | _blank("email") | _blank("role_name"), F.lit("missing")), role,
        F.when(seq < F.col("_held_until"), F.lit("email_taken"))))
    creates = written(creates, "user-creates")
    first = creates.where("reason is null").groupBy("email").agg(F.min("seq").alias("_taken_at"))
    creates = creates.join(first, "email", "left").withColumn(
        "reason", F.when(seq > F.col("_taken_at"), F.coalesce("reason", F.lit("email_taken"))).otherwise(F.col("reason")))
    last = users.agg(F.max("user_id")).first()[0] or 0
    columns = [*requests.columns, "reason"]
    new = assign_ids(creates.where("reason is null").select(columns).drop("user_id"), "seq", "user_id", last)
    return others.select(columns).unionByName(creates.where("reason is not null").select(columns)).unionByName(new)


def users_after(users: DataFrame, requests: DataFrame) -> DataFrame:
    """The users once the judged ``requests`` of :func:`user_requests` are applied."""
    accepted, action = requests.where("reason is null"), F.col("action")
    changes = accepted.where(action != "create").groupBy("user_id").agg(
        _last(F.col("role_name"), action == "role").alias("_role"), _last(F.col("is_active"), action == "status").alias("_active"),
        F.max(action == "delete").alias("_gone"))
    kept = users.join(changes, "user_id", "left").where("not coalesce(_gone, false)").select(
        "user_id", "full_name", "email", F.coalesce("_role", "role_name").alias("role_name"),
        F.coalesce("_active", "is_active").alias("is_active"), "created_at")
    return kept.unionByName(accepted.where(action == "create").select(
        "user_id", F.col("name").alias("full_name"), "email", "role_name", F.lit(True).alias("is_active"), F.col("at").alias("created_at")))


def leave_requests(master_requests: DataFrame, staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leave records once all requests are applied, and the rejected requests.

    ``ask`` files a pending record of a known member of staff; ``decide`` sets the status of a
    record that was stored before, and the last decision stands.  Either is ``not_found`` otherwise.
    """
    requests = drop_repeats(master_requests.where("kind = 'leave' and action in ('ask', 'decide')").select(
        "seq", "at", "action", "staff_id", "leave_id", "leave_type", "start_date", "end_date", "days", "reason", "status"))
    asked, decided = requests.where("action = 'ask'"), requests.where("action = 'decide'")
    stored = staff.select("staff_id", F.explode("leave_records").alias("leave")).select("staff_id", "leave.*")
    last = stored.agg(F.max("leave_id")).first()[0] or 0
    new = assign_ids(asked.join(staff.select("staff_id"), "staff_id", "left_semi").drop("leave_id"), "seq", "leave_id", last).select(
        "leave_id", "staff_id", F.when(_blank("leave_type"), F.lit("annual")).otherwise(F.col("leave_type")).alias("leave_type"),
        "start_date", "end_date", F.when(F.coalesce("days", F.lit(0)) == 0, F.lit(1)).otherwise(F.col("days")).cast(QTY).alias("days"),
        F.when(F.col("reason") != "", F.col("reason")).alias("reason"), F.lit("pending").alias("status"), F.col("at").alias("created_at"))
    decisions = decided.groupBy("leave_id").agg(F.max_by(F.struct("status"), "seq").alias("_decision"))
    records = stored.join(decisions, "leave_id", "left").withColumn(
        "status", F.when(F.col("_decision").isNotNull(), F.col("_decision.status")).otherwise(F.col("status"))).select(new.columns)
    rejects = (asked.join(staff.select("staff_id"), "staff_id", "left_anti").select("seq")
               .unionByName(decided.join(stored.select("leave_id"), "leave_id", "left_anti").select("seq"))
               .withColumn("reason", F.lit("not_found")))
    return records.unionByName(new), rejects


def timesheets(staff: DataFrame) -> DataFrame:
    """Hours worked and planned by every member of staff in every month, and clockings left incomplete.

    A record counts in the month of its date, however late it ends, and counts nothing
    unless it ends after it starts.
    """
    def records(column: str, date: str, start: str, end: str) -> DataFrame:
        rows = staff.select("staff_id", "full_name", F.explode(column).alias("r")).where(F.col(f"r.{date}").isNotNull())
        start, end = F.col(f"r.{start}"), F.col(f"r.{end}")
        counts = F.coalesce(end > start, F.lit(False))
        return rows.select("staff_id", "full_name", F.trunc(F.col(f"r.{date}"), "month").alias("month"),
                           F.when(counts, F.unix_micros(end) - F.unix_micros(start)).otherwise(0).alias("time"),
                           (start.isNotNull() & ~counts).cast("long").alias("open"))

    nothing = F.lit(0).cast("long")
    worked = records("attendance", "date", "clock_in", "clock_out").withColumn("planned", nothing)
    planned = records("shifts", "shift_date", "start_time", "end_time").withColumn("planned", F.col("time")) \
        .withColumn("time", nothing).withColumn("open", nothing)

    def hours(c: str) -> Column:  # a hundredth of an hour is 36,000,000 microseconds
        return (F.expr(f"(2 * sum({c}) + 36000000) div 72000000").cast("decimal(18,0)") / 100).cast("decimal(18,2)")

    return worked.unionByName(planned).groupBy("staff_id", "month").agg(
        F.first("full_name").alias("full_name"), hours("time").alias("worked_hours"), hours("planned").alias("planned_hours"),
        F.sum("open").alias("incomplete"))
