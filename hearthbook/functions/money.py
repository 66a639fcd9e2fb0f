"""Money, status and text expressions shared by the operators.

Amounts are exact decimals throughout.  Two rounding rules exist:

* documents (sales, bills, sale lines) round to cents with halves away from
  zero, which is what Spark's ``round`` does on decimals;
* ledger lines round to cents with halves toward +infinity
  (``floor(x + 0.005)`` at two decimals), so -0.125 becomes -0.12.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hearthbook.sources.tables import MONEY

# Working precision for sums of quantity x unit price: 16 integer digits and
# 7 decimals keep tax products exact (a wider sum would lose scale when
# multiplied by the rate).
WORK = DecimalType(23, 7)

HALF_CENT = Decimal("0.005")
ONE_HUNDREDTH = Decimal("0.01")


def zero(dtype: DecimalType = MONEY) -> Column:
    return F.lit(0).cast(dtype)


def money(c: Column) -> Column:
    """Cast to the money type."""
    return c.cast(MONEY)


def round_doc(c: Column) -> Column:
    """Round to cents, halves away from zero (stored document amounts)."""
    return F.round(c, 2).cast(MONEY)


def round_ledger(c: Column) -> Column:
    """Round to cents, halves toward +infinity; a missing amount is 0 (ledger lines)."""
    return F.floor(F.coalesce(c, F.lit(0)) + F.lit(HALF_CENT), 2).cast(MONEY)


def percent_of(amount: Column, rate: Column) -> Column:
    """``amount * rate / 100`` computed exactly (rate is in percent)."""
    return amount * rate * F.lit(ONE_HUNDREDTH)


# Payment methods settled through the bank account; credit cards post to a
# liability; everything else, missing or empty, is cash.
BANK_METHODS = ["card", "bank_transfer", "bank", "cheque"]


def payment_account_key(method: Column) -> Column:
    """System key of the account a payment method settles to (case-insensitive)."""
    low = F.lower(method)
    return (F.when(low.isin(*BANK_METHODS), F.lit("bank"))
            .when(low == F.lit("credit_card"), F.lit("credit_card"))
            .otherwise(F.lit("cash")))


def is_open(status: Column) -> Column:
    """A document is open unless paid or void (exact); a NULL status is not open."""
    return F.coalesce(status.isNotNull() & ~status.isin("paid", "void"), F.lit(False))


def effective_status(status: Column, due_date: Column, as_of: Column) -> Column:
    """Stored status, shown as 'overdue' when open and due before ``as_of``."""
    overdue = is_open(status) & F.coalesce(due_date < as_of, F.lit(False))
    return F.when(overdue, F.lit("overdue")).otherwise(status)


def balance_due(total: Column, paid: Column) -> Column:
    return (total - paid).cast(MONEY)


def contains_pattern(search: str) -> str:
    """ILIKE pattern for "contains search", keeping '%' and '_' as wildcards.

    A backslash before an ordinary character is dropped (it would be an
    invalid escape); an escaped wildcard or backslash stays literal.
    """
    out = []
    i = 0
    while i < len(search):
        ch = search[i]
        if ch == "\\" and i + 1 < len(search):
            nxt = search[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append("\\\\" if ch == "\\" else ch)
        i += 1
    return "%" + "".join(out) + "%"


def text_matches(search: str | None, *cols: Column) -> Column:
    """True when ``search`` is absent/empty or any column contains it ignoring case."""
    if not search:
        return F.lit(True)
    pattern = contains_pattern(search)
    cond = None
    for c in cols:
        m = F.coalesce(c.ilike(pattern), F.lit(False))
        cond = m if cond is None else (cond | m)
    return cond


def padded_po(po_id: Column) -> Column:
    """'PO-' + id zero-padded to at least four digits (longer ids are kept whole)."""
    return F.format_string("PO-%04d", po_id)
