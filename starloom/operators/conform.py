"""Conform a DataFrame to a declared table schema, as a database does on insert."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, length, lit, raise_error, when

from starloom.model.table import Table


def conform_to_schema(
    df: DataFrame, table: Table, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return ``df`` with exactly the columns and types of ``table``.

    Missing columns are filled with their default, or null; explicit nulls are preserved. A value
    that cannot be cast or exceeds its maximum length fails the job, regardless of ANSI mode.
    """
    unknown_cols = set(df.columns) - set(table.columns)
    if unknown_cols:
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_cols))}"
        )
    source_types = {field.name: field.dataType for field in df.schema}
    conformed_cols = []
    for field in table.schema:
        name, target_type = field.name, field.dataType
        if name not in source_types:
            value = (defaults or {}).get(name, lit(None)).cast(target_type)
        elif source_types[name] == target_type:
            value = col(name)
        else:
            value = col(name).try_cast(target_type)
            cast_failed = isnotnull(name) & value.isNull()
            value = _raise_if(
                cast_failed,
                f"{table.name}.{name} must fit {target_type.simpleString()}",
                value,
            )
        if max_length := table.max_lengths.get(name):
            message = f"{table.name}.{name} takes at most {max_length} characters"
            value = _raise_if(length(value) > max_length, message, value)
        conformed_cols.append(value.alias(name))
    return df.select(*conformed_cols)


def _raise_if(condition: Column, message: str, value: Column) -> Column:
    return when(condition, raise_error(message)).otherwise(value)
