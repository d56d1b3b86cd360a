"""Row-level expressions over multiple columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*column_names: str) -> Column:
    """Check that all the named columns are non-null."""
    return all_of(isnotnull(name) for name in column_names)


def renamed(column_mapping: Mapping[str, str]) -> list[Column]:
    """Build a select list that aliases each old column name to its new name."""
    return [col(old).alias(new) for old, new in column_mapping.items()]


def row_key(key_columns: Iterable[str]) -> Column:
    """Format a single-column or composite key as a comma-separated string."""
    return concat_ws(",", *key_columns)


def first_matching_name(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))


def all_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an alphabetically sorted array."""
    labels = [when(conditions[name], name) for name in sorted(conditions)]
    return array_compact(array(*labels))


def bitmap_position_sql(int_expr: str) -> tuple[str, str]:
    """Return SQL expressions for an integer's 64-bit word index and bit mask in a bitmap.

    This lets ``bit_or`` aggregate up to 64 nearby keys into a single row.
    """
    return f"shiftright({int_expr}, 6)", f"shiftleft(1L, CAST({int_expr} & 63 AS INT))"
