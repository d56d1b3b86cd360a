import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from starloom.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.corpus import to_multiset


def assert_balanced_contiguous_shards(sharded, n_shards):
    rows = sharded.orderBy("shard", "slot").collect()
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(counts) - min(counts) <= 1
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(rows))


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(frame, axes, bits):
    columns = [f"x{axis}" for axis in range(axes)]
    grid = frame(
        product(range(1 << bits), repeat=axes), ", ".join(f"{x} int" for x in columns)
    )
    path = sorted(
        grid.select(hilbert_index([col(x) for x in columns], bits), *columns).collect()
    )
    assert [point[0] for point in path] == list(range(1 << axes * bits))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(path)
    )


def test_skewed_data_is_sharded_evenly_regardless_of_partitioning(frame, many_tasks):
    rows = [
        (n, "hot" if n % 3 else f"s{n % 7}", 5 if n % 3 else n) for n in range(1003)
    ]
    docs = frame(rows, "doc_id long, source string, size long")
    sharded = assign_shards(docs, ["source", "size"], 8)
    assert_balanced_contiguous_shards(sharded, 8)
    assert to_multiset(sharded) == to_multiset(
        assign_shards(docs.repartition(5), ["source", "size"], 8)
    )


def test_filter_on_either_column_prunes_most_shards(spark, frame, tmp_path):
    rng = random.Random(1)
    rows = [(n, rng.expovariate(1), f"{rng.randrange(1000):03}") for n in range(4000)]
    sharded = assign_shards(
        frame(rows, "doc_id long, x double, y string"), ["x", "y"], 64
    )
    write_shards(sharded, str(tmp_path / "shards"))
    bounds = shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    ).collect()
    assert sum(shard.rows for shard in bounds) == 4000
    assert sum(shard.x.min <= 0.4 <= shard.x.max for shard in bounds) <= 16
    assert sum(shard.y.min <= "700" <= shard.y.max for shard in bounds) <= 16


@pytest.mark.parametrize("shards", [3, 20])
def test_handles_edge_case_rows(odd_docs, shards):
    sharded = assign_shards(odd_docs, ["source", "lang", "n_chars"], shards)
    assert_balanced_contiguous_shards(sharded, shards)
    assert to_multiset(sharded.drop("shard", "slot", "curve_index")) == to_multiset(
        odd_docs.drop("shard")
    )


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, ["source", "n_chars"], 8).count() == 0
