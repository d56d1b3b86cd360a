"""Intermediate tables on shared storage.

A result that is read more than once, or that must not be recomputed, is written as Parquet under
``spark.checkpoint.dir``. It then survives executor loss, and downstream steps get column pruning
and accurate size statistics for join planning.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.runtime.files import FileSystem

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_output_root: ContextVar[str | None] = ContextVar("outputs", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Requires a checkpoint dir except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/starloom"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for an intermediate result."""
    return f"{_scope.get() or get_shared_root(spark)}/{label}-{uuid4().hex}"


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for published tables, exempt from ``scratch_scope`` cleanup."""
    parent = _output_root.get() or f"{get_shared_root(spark)}/published"
    return f"{parent}/{label}-{uuid4().hex}"


@contextmanager
def outputs_in(folder: str) -> Iterator[None]:
    """Use ``folder`` as the default output root for tables published inside the block."""
    token = _output_root.set(folder.rstrip("/"))
    try:
        yield
    finally:
        _output_root.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it exits.

    DataFrames built in the block must be written or collected before it exits.
    """
    root = get_shared_root(spark)
    with FileSystem(spark, root).temporary_folder(root) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialise(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    Later filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "table")
    # Dictionary encoding costs more than it saves on a table that is read once or twice.
    rows.write.option("parquet.enable.dictionary", "false").partitionBy(
        *partition_by
    ).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialise_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``rows`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialise(rows.observe(observation, *metric_columns)), observation.get
