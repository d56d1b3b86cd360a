"""Helpers for creating, combining and lazily loading DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """A mapping of table names to DataFrames, each loaded on first access."""

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]]) -> None:
        self._openers = {name: cache(loader) for name, loader in loaders.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._openers[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._openers)

    def __len__(self) -> int:
        return len(self._openers)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
