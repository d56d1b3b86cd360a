import pytest

from starloom.model.table import ID, TEXT, MergePolicy, WarehouseTable
from starloom.operators import merge
from starloom.operators.verification import ConstraintError
from tests.compare import collect_sorted_rows

TARGET = [
    (1, 10, "same"),
    (2, 20, "old"),
    (3, 30, "gone"),
    (4, 40, None),
    (5, 50, "set"),
]
SOURCE = [(99, "new"), (10, "same"), (20, "Old"), (40, None), (50, None), (-5, None)]
INSERTED = [(8, -5, None, "inserted"), (9, 99, "new", "inserted")]

EXPECTED = {
    MergePolicy.MIRROR: [
        (1, 10, "same", "unchanged"),
        (2, 20, "Old", "updated"),
        (4, 40, None, "unchanged"),
        (5, 50, None, "updated"),
    ],
    MergePolicy.UPSERT: [
        (1, 10, "same", "matched"),
        (2, 20, "Old", "updated"),
        (3, 30, "gone", "retained"),
        (4, 40, None, "matched"),
        (5, 50, None, "updated"),
    ],
    MergePolicy.INSERT_DELETE: [
        (1, 10, "same", "kept"),
        (2, 20, "old", "kept"),
        (4, 40, None, "kept"),
        (5, 50, "set", "kept"),
    ],
}


def make_warehouse_table(policy: MergePolicy) -> WarehouseTable:
    fields = {"key": ID, "id": ID, "name": TEXT}
    return WarehouseTable(
        "things", fields, ("key",), business_key=("id",), policy=policy
    )


@pytest.fixture
def sides(frame):
    return frame(TARGET, "key long, id long, name string"), frame(
        SOURCE, "id long, name string"
    )


@pytest.mark.parametrize("policy", MergePolicy)
def test_merge_applies_policy_and_is_idempotent(sides, many_tasks, policy):
    target_df, source_df = sides
    plan = merge.plan_merge(
        target_df, source_df, make_warehouse_table(policy), last_key=7
    )
    merged_df = plan.apply(target_df)
    assert (
        collect_sorted_rows(plan.with_actions(merged_df)) == EXPECTED[policy] + INSERTED
    )
    assert plan.matched(len(TARGET)) == 4
    assert not merge.plan_merge(
        merged_df, source_df, make_warehouse_table(policy), last_key=9
    ).changes_anything


@pytest.mark.parametrize("policy", MergePolicy)
@pytest.mark.parametrize(
    "extra", [(10, "same"), (10, "impostor"), (99, "new"), (None, "keyless")]
)
def test_merge_rejects_duplicate_or_null_source_key(sides, frame, policy, extra):
    target_df, source_df = sides
    with pytest.raises(ConstraintError, match=r"things\(id\)"):
        merge.plan_merge(
            target_df,
            source_df.union(frame([extra], source_df.schema)),
            make_warehouse_table(policy),
        )


def test_merge_skips_broadcast_above_key_limit(sides, many_tasks, monkeypatch, capsys):
    target_df, source_df = sides
    plan = merge.plan_merge(
        target_df, source_df, make_warehouse_table(MergePolicy.MIRROR), last_key=7
    )
    broadcast_df = plan.apply(target_df)
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", plan.displaced - 1)
    shuffled_df = plan.apply(target_df)
    shuffled_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)


def test_diff_rows_lists_changed_columns(sides):
    assert collect_sorted_rows(merge.diff_rows(*sides, ["id"], ["name"])) == [
        (-5, "source_only", []),
        (10, "matched", []),
        (20, "matched", ["name"]),
        (30, "target_only", []),
        (40, "matched", []),
        (50, "matched", ["name"]),
        (99, "source_only", []),
    ]
