"""Column expressions and naming helpers shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

Keep = Literal["smallest", "largest"]


def coalesce_text(column_name: str) -> Column:
    return coalesce(col(column_name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def select_survivor(keep: Keep, doc_id: Column, tiebreaker: Column) -> Column:
    """Aggregate a group to the ``id`` and ``tie`` of the row to keep. Null ids rank last."""
    if keep == "smallest":
        return F.min(
            struct(doc_id.isNull(), doc_id.alias("id"), tiebreaker.alias("tie"))
        )
    if keep == "largest":
        return F.max(struct(doc_id.alias("id"), tiebreaker.alias("tie")))
    raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")


def unused_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]
