"""Validate all key constraints of a set of tables together, before they are published."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or
from pyspark.sql.types import IntegralType

from starloom.functions.columns import bitmap_position_sql
from starloom.model.table import Table
from starloom.operators.constraints import (
    FOREIGN,
    UNIQUE,
    Constraint,
    get_constraints,
    get_parent_keys,
    find_violating_rows,
)
from starloom.operators.frames import Tables, union_all


class ConstraintError(Exception):
    """Raised when rows violate key constraints. ``violations`` counts the rows per constraint."""

    def __init__(self, violations: Mapping[Constraint, int]) -> None:
        super().__init__(
            "; ".join(
                f"{count} rows break {constraint}"
                for constraint, count in violations.items()
            )
        )
        self.violations = dict(violations)


def validate_key_constraints(tables: Tables, table_defs: Iterable[Table]) -> None:
    """Raise ``ConstraintError`` if ``tables`` violate any key in ``table_defs``."""
    violations = count_violations(tables, get_constraints(table_defs))
    if violations:
        raise ConstraintError(violations)


def count_violations(
    tables: Tables, constraints: Sequence[Constraint], children: Tables | None = None
) -> dict[Constraint, int]:
    """Return the number of violating rows for each violated constraint.

    All constraints share one scan of each table and one shuffle, with no joins. This first pass
    packs 64 consecutive integer keys into one bitmap row, which is enough to determine exactly
    which constraints hold. Only violated constraints get a second, per-key pass to count rows.

    ``children`` optionally restricts foreign key checks to the given rows of each table.
    """
    violated = _count_violating_rows(tables, children or {}, constraints, packed=True)
    return _count_violating_rows(tables, children or {}, list(violated), packed=False)


def validate_no_new_orphans(
    before: Tables, after: Tables, foreign_keys: Sequence[Constraint]
) -> None:
    """Raise ``ConstraintError`` if a row is missing a parent that existed in ``before``.

    Existing orphans are allowed. Keys must be integers and are compared as bitmaps in one shuffle.
    """

    def select_key_bits(
        key_no: int, tables: Tables, constraint: Constraint, role: str
    ) -> DataFrame:
        word, bit = bitmap_position_sql(*constraint.columns)
        df = tables[constraint.table.name]
        return df.selectExpr(
            f"{key_no} AS key_no", f"{word} AS word", f"{bit} AS {role}"
        )

    bitmap_dfs = []
    for key_no, foreign_key in enumerate(foreign_keys):
        bitmap_dfs += [
            select_key_bits(key_no, after, foreign_key, "needed"),
            select_key_bits(key_no, before, foreign_key.target, "old"),
            select_key_bits(key_no, after, foreign_key.target, "new"),
        ]
    agg_exprs = [bit_or(role).alias(role) for role in ("needed", "old", "new")]
    words_df = union_all(bitmap_dfs).groupBy("key_no", "word").agg(*agg_exprs)
    violated_df = (
        words_df.filter("needed & old & ~coalesce(new, 0) <> 0")
        .select("key_no")
        .distinct()
    )

    def count_new_orphans(foreign_key: Constraint) -> int:
        parents_df = get_parent_keys(before, foreign_key)
        return (
            find_violating_rows(after, foreign_key)
            .join(parents_df, list(foreign_key.columns), "left_semi")
            .count()
        )

    if violations := {
        foreign_keys[key_no]: count_new_orphans(foreign_keys[key_no])
        for (key_no,) in violated_df.collect()
    }:
        raise ConstraintError(violations)


def _count_violating_rows(
    tables: Tables, children: Tables, constraints: Sequence[Constraint], packed: bool
) -> dict[Constraint, int]:
    """Count rows per constraint with a violating key value, or bitmap word if ``packed``.

    Each row emits the key values that it defines or references, and these are aggregated. Partial
    aggregation collapses hot keys before the shuffle.
    """
    if not constraints:
        return {}
    # Group constraints by target key. Role 0 is the key itself; the rest are foreign keys to it.
    by_target = {constraint.target: [constraint.target] for constraint in constraints}
    for constraint in constraints:
        if constraint.kind == FOREIGN:
            by_target[constraint.target].append(constraint)
    constraint_groups = list(by_target.values())

    agg_exprs, violation_exprs = [], []
    for role in range(max(map(len, constraint_groups))):
        agg_exprs += [
            f"count_if(role = {role}) AS rows_{role}",
            f"bit_or(if(role = {role}, bit, 0)) AS bits_{role}",
        ]
        is_violation = (
            f"bits_{role} & ~bits_0 <> 0" if role else "rows_0 > bit_count(bits_0)"
        )
        violation_exprs.append(f"sum(if({is_violation}, rows_{role}, 0))")
    key_values_df = _explode_key_values(tables, children, constraint_groups, packed)
    key_stats_df = key_values_df.groupBy(
        *key_values_df.drop("role", "bit").columns
    ).agg(*map(F.expr, agg_exprs))
    counts = {
        constraint: row_count
        for key_no, *counts_by_role in key_stats_df.groupBy("key_no")
        .agg(*map(F.expr, violation_exprs))
        .collect()
        for constraint, row_count in zip(
            constraint_groups[key_no], counts_by_role, strict=False
        )
    }
    return {
        constraint: counts[constraint]
        for constraint in constraints
        if counts.get(constraint)
    }


def _explode_key_values(
    tables: Tables,
    children: Tables,
    constraint_groups: Sequence[list[Constraint]],
    packed: bool,
) -> DataFrame:
    """Emit ``key_no``, ``role``, the key value and its ``bit`` for each input row and constraint.

    Nulls set no bit, except in unique keys. A null primary key therefore gives more rows than bits,
    and a null foreign key requires no parent. Keys with different schemas share the value columns.
    """
    slots = sorted(
        {slot for group in constraint_groups for slot in _value_slots(group[0])}
    )
    # Spark groups faster on non-nullable columns.
    slot_defaults = {slot: "0" if slot[1] == "bigint" else "NULL" for slot in slots}
    structs_by_source = defaultdict(list)
    for key_no, group in enumerate(constraint_groups):
        key_slots = _value_slots(group[0])
        for role, constraint in enumerate(group):
            key_exprs, bit = [f"`{column}`" for column in constraint.columns], "1L"
            has_null = " OR ".join(f"{expr} IS NULL" for expr in key_exprs)
            if packed and key_slots[0] == (0, "bigint"):
                key_exprs[0], bit = bitmap_position_sql(key_exprs[0])
            if constraint.kind == UNIQUE:
                bit = f"coalesce({bit}, 1L)"
            else:
                bit = f"if({has_null}, 0L, {bit})"
            slot_exprs = slot_defaults | dict(zip(key_slots, key_exprs, strict=True))
            values_sql = ", ".join(
                f"CAST({slot_exprs[slot]} AS {slot[1]}) AS value_{index}"
                for index, slot in enumerate(slots)
            )
            struct_sql = f"struct({key_no} AS key_no, {role} AS role, {bit} AS bit, {values_sql})"
            table_name = constraint.table.name
            structs_by_source[table_name, role > 0 and table_name in children].append(
                struct_sql
            )
    return union_all(
        (children if use_children else tables)[table_name].selectExpr(
            f"inline(array({', '.join(structs)}))"
        )
        for (table_name, use_children), structs in structs_by_source.items()
    )


def _value_slots(constraint: Constraint) -> list[tuple[int, str]]:
    data_types = [
        constraint.table.schema[column].dataType for column in constraint.columns
    ]
    return [
        (
            position,
            (
                "bigint"
                if isinstance(data_type, IntegralType)
                else data_type.simpleString()
            ),
        )
        for position, data_type in enumerate(data_types)
    ]
