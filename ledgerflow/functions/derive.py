"""Derived transaction columns: balance changes and time of day from ``step``.

``step`` is an hour counter starting at 1; hour and day are plain integer
arithmetic on it with no shift by one, so step 24 is hour 0 of day 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def balance_change_orig() -> Column:
    """Sender's new minus old balance, rounded to cents (negative for a debit)."""
    return F.round(F.col("newbalanceOrig") - F.col("oldbalanceOrg"), 2)


def balance_change_dest() -> Column:
    """Recipient's new minus old balance, rounded to cents."""
    return F.round(F.col("newbalanceDest") - F.col("oldbalanceDest"), 2)


def transaction_hour(step: str = "step") -> Column:
    """Remainder of step by 24, taking the sign of step (not ``pmod``)."""
    return F.col(step) % 24


def transaction_day(step: str = "step") -> Column:
    """Floor of step over 24 in real division, as a bigint."""
    return F.floor(F.col(step) / 24)


def derived_columns() -> dict[str, Column]:
    """The four derived columns, in output order."""
    return {
        "balance_change_orig": balance_change_orig(),
        "balance_change_dest": balance_change_dest(),
        "transaction_hour": transaction_hour(),
        "transaction_day": transaction_day(),
    }
