"""Staff records: search, net pay, recent attendance and shifts, histories.

Staff records (attendance, shifts, payroll, leave, documents) are rows keyed
by their own id with a ``staff_id``.  Per-staff "latest n" lists use a
row-number window limited right after it (a group limit before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from hearthbook.functions.money import MONEY, text_matches

STAFF_SCHEMA = ("staff_id long, full_name string, position string, department string, "
                "phone string, email string, is_active boolean")
ATTENDANCE_SCHEMA = ("attendance_id long, staff_id long, date date, clock_in string, "
                     "clock_out string, status string, notes string")
SHIFT_SCHEMA = ("shift_id long, staff_id long, shift_date date, start_time string, "
                "end_time string, title string, notes string")
PAYROLL_SCHEMA = ("payroll_id long, staff_id long, period_start date, period_end date, "
                  "basic_salary decimal(18,2), allowances decimal(18,2), "
                  "deductions decimal(18,2), notes string, status string")

# History kinds: record table key, the time column it is ordered by.
HISTORY_ORDER = {"payroll": "period_start", "leave": "created_at", "documents": "uploaded_at"}


def search_staff(staff: DataFrame, search: str | None = None,
                 active: bool | None = None) -> DataFrame:
    """Staff whose name, position or department contains ``search`` (ignoring case)."""
    s = staff.filter(text_matches(search, F.col("full_name"), F.col("position"),
                                  F.col("department")))
    if active is not None:
        s = s.filter(F.col("is_active") == F.lit(active))
    return s.orderBy(F.col("full_name").asc_nulls_last(), F.col("staff_id"))


def net_pay(payroll: DataFrame) -> DataFrame:
    """basic + allowances - deductions, missing parts as 0; may be negative."""
    z = F.lit(0)
    pay = (F.coalesce("basic_salary", z) + F.coalesce("allowances", z)
           - F.coalesce("deductions", z)).cast(MONEY)
    return payroll.withColumn("net_pay", pay)


def latest_per_staff(records: DataFrame, date_col: str, id_col: str, n: int) -> DataFrame:
    """The ``n`` latest records of every staff member by ``date_col`` (ties: larger id)."""
    w = Window.partitionBy("staff_id").orderBy(F.col(date_col).desc(), F.col(id_col).desc())
    r = records.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return r.withColumn("rank", F.col("rank").cast(IntegerType()))


def recent_attendance(attendance: DataFrame, n: int = 60) -> DataFrame:
    return latest_per_staff(attendance, "date", "attendance_id", n)


def recent_shifts(shifts: DataFrame, n: int = 60) -> DataFrame:
    return latest_per_staff(shifts, "shift_date", "shift_id", n)


def staff_history(records: DataFrame, kind: str, id_col: str) -> DataFrame:
    """Full history per staff member, newest first (a missing time sorts first).

    Adds ``position`` = place within the staff member's history, so the order
    survives any later shuffle.
    """
    time_col = HISTORY_ORDER[kind]
    w = Window.partitionBy("staff_id").orderBy(F.col(time_col).desc_nulls_first(),
                                               F.col(id_col).desc())
    return records.withColumn("position", F.row_number().over(w).cast(IntegerType()))
