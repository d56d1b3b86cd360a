"""Classes that define a table's schema, keys and merge policy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto
from typing import TypeVar

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

ID = LongType()
INT = IntegerType()
MONEY = DecimalType(10, 2)
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()

AnyTable = TypeVar("AnyTable", bound="Table")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns and key constraints.

    Parquet does not enforce constraints. ``VarcharType`` columns are stored as plain strings;
    ``operators.conform`` checks lengths and ``operators.constraints`` checks keys.
    """

    name: str
    fields: Mapping[str, DataType] = field(repr=False)
    primary_key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: Mapping[str, Table] = field(default_factory=dict, repr=False)

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum length of each varchar column, in code points."""
        return {
            name: dtype.length
            for name, dtype in self.fields.items()
            if isinstance(dtype, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        max_lengths = self.max_lengths
        storage_types = {
            name: TEXT if name in max_lengths else dtype
            for name, dtype in self.fields.items()
        }
        return StructType(
            [StructField(name, dtype) for name, dtype in storage_types.items()]
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class OperationalTable(Table):
    """A normalised table whose last column is an audit timestamp.

    A ``tracked`` table sets the timestamp on every row that a statement affects. An untracked table
    only sets it on inserts that do not supply one.
    """

    tracked: bool = True
    stamp: str = "modifiedon"

    @property
    def feed_name(self) -> str:
        """The table's name in the change feed and in a data directory."""
        return f"oltp_{self.name}"

    @property
    def values(self) -> list[str]:
        """All columns except the primary key and the audit timestamp."""
        return [
            name for name in self.fields if name not in (*self.primary_key, self.stamp)
        ]


class MergePolicy(Enum):
    """How a merge handles existing target rows. New source rows are always inserted."""

    MIRROR = auto()
    """Update matched rows and delete rows missing from the source."""

    UPSERT = auto()
    """Update matched rows and keep rows missing from the source."""

    INSERT_DELETE = auto()
    """Leave matched rows unchanged and delete rows missing from the source."""


@dataclass(frozen=True, eq=False, kw_only=True)
class WarehouseTable(Table):
    """A dimension, fact or bridge table, merged with its source on ``business_key``."""

    business_key: tuple[str, ...]
    policy: MergePolicy

    @property
    def surrogate_key(self) -> str | None:
        """The warehouse-generated key column, if the table has one."""
        return None if self.primary_key == self.business_key else self.primary_key[0]

    @property
    def values(self) -> list[str]:
        """All columns except the primary key and the business key."""
        return [
            name
            for name in self.fields
            if name not in self.primary_key + self.business_key
        ]


def with_ancestors(*tables: AnyTable) -> list[AnyTable]:
    """Return the tables and their transitive foreign key dependencies, parents first."""
    ordered = []
    for table in tables:
        ordered += [*with_ancestors(*table.foreign_keys.values()), table]
    return list(dict.fromkeys(ordered))
