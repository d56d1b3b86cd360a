"""Text normalisation and validation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from starloom.functions.columns import ColumnOrName, any_of

MIN_PHONE_DIGITS = 8


def normalise_text(text: ColumnOrName) -> Column:
    """Lowercase text and trim trailing spaces to match a case-insensitive database collation."""
    return lower(rtrim(text))


def too_long(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its maximum length in code points. Never returns null."""
    exceeded = any_of(length(name) > limit for name, limit in max_lengths.items())
    return coalesce(exceeded, lit(False))


def as_text(column: StructField) -> Column:
    """Cast a column to strings that are equal iff the values are, including 0.0 and -0.0."""
    value = col(column.name)
    if isinstance(column.dataType, DoubleType | FloatType):
        value = value + 0.0
    return value.cast("string")


def normalise_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return nullif(lower(trim(email)), lit(""))


def normalise_phone(phone: ColumnOrName) -> Column:
    """Extract a phone number's digits, returning null for placeholders with too few digits."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
