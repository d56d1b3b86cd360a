"""Exact decimal totals and payment status checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, trim

from starloom.functions.columns import ColumnOrName

TOTAL_TYPE = "decimal(20,2)"


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def is_paid(status: ColumnOrName) -> Column:
    """Check whether a payment status is "paid", ignoring case and surrounding spaces."""
    return lower(trim(status)) == "paid"
