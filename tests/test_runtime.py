from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starloom.runtime.parallel import map_concurrently
from starloom.runtime.scratch import (
    materialise,
    materialise_with_metrics,
    scratch_scope,
    get_shared_root,
)
from starloom.runtime.session import session_settings


def first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    df, metrics = materialise_with_metrics(spark.range(5), top=F.max("id"))
    assert metrics == {"top": 4}
    assert first_input_file(df).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_path = first_input_file(materialise(spark.range(1)))
    with scratch_scope(spark):
        scoped_paths = map_concurrently(
            spark, [1, 2], lambda size: first_input_file(materialise(spark.range(size)))
        )
        assert all(path.exists() for path in scoped_paths.values())
    assert unscoped_path.exists()
    assert not any(path.exists() for path in scoped_paths.values())


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_concurrent_jobs_propagate_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, [1, 0], lambda divisor: 1 / divisor)


def test_session_settings_are_restored_on_exit(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    original_values = [spark.conf.get(key) for key in config_keys]
    with session_settings(spark, dict.fromkeys(config_keys, "77")):
        assert spark.conf.get(config_keys[0]) == "77"
    assert [spark.conf.get(key) for key in config_keys] == original_values
