"""Queries that validate primary, unique and foreign keys, since Parquet enforces none of them."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from starloom.functions.columns import any_of, all_not_null
from starloom.model.table import Table
from starloom.operators.frames import Tables, literal_rows, union_all
from starloom.operators.groups import join_groups
from starloom.runtime.parallel import map_concurrently
from starloom.runtime.scratch import materialise

PRIMARY = "primary"
UNIQUE = "unique"
FOREIGN = "foreign"


@dataclass(frozen=True)
class Constraint:
    """A key constraint on a table.

    A primary key is violated by duplicates or nulls, a unique key by duplicates (including
    duplicate nulls), and a foreign key by a non-null value missing from the parent table.
    """

    table: Table
    kind: str
    columns: tuple[str, ...]

    @property
    def target(self) -> "Constraint":
        """The referenced primary key for a foreign key; otherwise this constraint itself."""
        if self.kind != FOREIGN:
            return self
        parent = self.table.foreign_keys[self.columns[0]]
        return Constraint(parent, PRIMARY, parent.primary_key)

    def __str__(self) -> str:
        return f"{self.kind} key {self.table.name}({', '.join(self.columns)})"


def get_constraints(tables: Iterable[Table], *kinds: str) -> list[Constraint]:
    """Return the constraints declared on ``tables``, optionally filtered to the given kinds."""
    constraints = []
    for table in tables:
        if table.primary_key:
            constraints.append(Constraint(table, PRIMARY, table.primary_key))
        constraints += [Constraint(table, UNIQUE, (column,)) for column in table.unique]
        constraints += [
            Constraint(table, FOREIGN, (column,)) for column in table.foreign_keys
        ]
    return [
        constraint
        for constraint in constraints
        if not kinds or constraint.kind in kinds
    ]


def materialise_keys(tables: Tables, table_defs: Sequence[Table]) -> Tables:
    """Materialise the primary and foreign key columns of computed tables for use in joins.

    Each table is then computed only once, and joins against it have a shuffle that Spark can split.
    """

    def materialise_table_keys(table: Table) -> DataFrame:
        key_cols = dict.fromkeys([*table.primary_key, *table.foreign_keys])
        return materialise(tables[table.name].select(*key_cols))

    materialised = map_concurrently(
        tables[table_defs[0].name].sparkSession, table_defs, materialise_table_keys
    )
    return {table.name: df for table, df in materialised.items()}


def find_violating_rows(tables: Tables, constraint: Constraint) -> DataFrame:
    """Return the rows that violate ``constraint``, with all their columns."""
    df = tables[constraint.table.name]
    columns = constraint.columns
    if constraint.kind == FOREIGN:
        non_null_df = df.filter(all_not_null(*columns))
        return join_groups(
            non_null_df, get_parent_keys(tables, constraint), columns, "left_anti"
        )
    is_violation = col("count") > 1
    if constraint.kind == PRIMARY:
        is_violation |= ~all_not_null(*columns)
    return join_groups(
        df, df.groupBy(*columns).count().filter(is_violation), columns, "left_semi"
    )


def find_orphan_rows(tables: Tables, foreign_keys: Sequence[Constraint]) -> DataFrame:
    """Return the rows of one table that violate any of ``foreign_keys``, each row only once."""
    df = joined_df = tables[foreign_keys[0].table.name]
    orphan_conditions = []
    for constraint in foreign_keys:
        (column,) = constraint.columns
        match_col = f"_found_{column}"
        parent_keys_df = get_parent_keys(tables, constraint).withColumn(
            match_col, lit(True)
        )
        joined_df = join_groups(joined_df, parent_keys_df, [column], "left")
        orphan_conditions.append(isnotnull(column) & isnull(match_col))
    return joined_df.filter(any_of(orphan_conditions)).select(*df.columns)


def count_children_per_parent(
    tables: Tables, foreign_keys: Sequence[Constraint]
) -> DataFrame:
    """Count the rows referencing each key of one parent table, as ``parent_key`` and ``children``.

    Deletes do not cascade, so a parent listed in the result cannot be deleted.
    """
    references_df = union_all(
        tables[constraint.table.name].select(
            col(constraint.columns[0]).alias("parent_key")
        )
        for constraint in foreign_keys
    )
    return (
        references_df.dropna().groupBy("parent_key").agg(count("*").alias("children"))
    )


def build_constraint_report(
    spark: SparkSession,
    constraints: Iterable[Constraint],
    violations: Mapping[Constraint, int],
) -> DataFrame:
    """Return one row per constraint with its ``bad_rows`` count, including those that pass."""
    rows = [
        (c.table.name, c.kind, ",".join(c.columns), violations.get(c, 0))
        for c in constraints
    ]
    schema = "table_name string, kind string, column_names string, bad_rows long"
    return literal_rows(spark, rows, schema)


def get_parent_keys(tables: Tables, foreign_key: Constraint) -> DataFrame:
    """Return the parent table's distinct keys, renamed to match the foreign key column."""
    parent = foreign_key.target
    return (
        tables[parent.table.name]
        .select(*parent.columns)
        .toDF(*foreign_key.columns)
        .distinct()
    )
