import pytest

from starloom.operators.changes import DELETED
from starloom.sources import store as stores
from starloom.sources.store import Store
from tests.compare import collect_sorted_rows

ID_NAME_SCHEMA = "id long, name string"


def test_draft_is_isolated_until_published_and_old_versions_are_retained(
    spark, store, frame
):
    store.save(
        a=frame([(1, "old")], ID_NAME_SCHEMA), b=frame([(1, "kept")], ID_NAME_SCHEMA)
    )
    draft = store.draft()
    draft.replace("a", draft["a"].replace("old", "new"))
    draft.state["mark"] = 5
    reader = Store(spark, store.root)
    assert (collect_sorted_rows(reader.current()["a"]), reader.current().state) == (
        [(1, "old")],
        {},
    )

    draft.publish()
    assert (collect_sorted_rows(reader.current()["a"]), reader.current().state) == (
        [(1, "new")],
        {"mark": 5},
    )
    assert collect_sorted_rows(reader.current()["b"]) == [(1, "kept")]
    assert collect_sorted_rows(reader.version(1)["a"]) == [(1, "old")]


def test_second_concurrent_draft_fails_to_publish(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert store.current().number == 1


def test_empty_table_preserves_schema_in_parquet(spark, store, frame):
    draft = store.draft()
    draft.create("a", frame([], "at timestamp_ntz, fee decimal(10,2)").schema)
    files = draft.publish()["a"].inputFiles()
    assert spark.read.parquet(*files).dtypes == [
        ("at", "timestamp_ntz"),
        ("fee", "decimal(10,2)"),
    ]


def test_append_compacts_small_folders_without_losing_rows(store, frame, monkeypatch):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 3)
    draft = store.draft()
    for row_id in range(6):
        draft.append("a", frame([(row_id, "x")], ID_NAME_SCHEMA))
    assert len(draft.entries["a"].folders) <= 3
    assert draft.row_count("a") == 6
    assert collect_sorted_rows(draft["a"]) == [(row_id, "x") for row_id in range(6)]
    with pytest.raises(ValueError, match="cannot append"):
        draft.append("a", frame([], "id string, name string"))


def test_patches_apply_in_order_and_are_compacted_at_threshold(store, frame):
    expected = dict.fromkeys(range(10), "first")
    base_folders = (
        store.save(a=frame(expected.items(), ID_NAME_SCHEMA)).entries["a"].folders
    )
    compacted = []
    for changes in (
        {1: "x", 2: None},
        {},
        {1: None, 2: "back", 20: "new"},
        {20: "y", 99: None},
    ):
        draft = store.draft()
        rows = [(row_id, name, name is None) for row_id, name in changes.items()]
        draft.patch("a", frame(rows, f"{ID_NAME_SCHEMA}, {DELETED} boolean"), ["id"])
        version = draft.publish()
        expected = {
            row_id: name for row_id, name in (expected | changes).items() if name
        }
        assert collect_sorted_rows(version["a"]) == sorted(expected.items())
        compacted.append(version.entries["a"].folders != base_folders)
    assert compacted == [False, False, False, True]
    assert list(version) == ["a"]


def test_replace_partitions_overwrites_only_selected_partitions(store, frame):
    schema = "month int, name string"
    draft = store.draft()
    draft.replace_partitions(
        "a", frame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], schema), "month"
    )
    unchanged_files = [path for path in draft["a"].inputFiles() if "month=1" in path]
    updates = frame([(1, "ignored"), (2, "B"), (None, "D")], schema)
    draft.replace_partitions("a", updates, "month", [2, 3, None])
    assert collect_sorted_rows(draft["a"]) == [(None, "D"), (1, "a"), (2, "B")]
    assert unchanged_files and set(unchanged_files) < set(draft["a"].inputFiles())


def test_unused_folders_excludes_retained_versions_and_active_drafts(store, frame):
    versions = [
        store.save(a=frame([(row_id, "x")], ID_NAME_SCHEMA)) for row_id in range(3)
    ]
    store.draft().replace("a", frame([], ID_NAME_SCHEMA))
    (oldest_folder,) = versions[0].entries["a"].folders
    assert store.unused_folders(keep=2) == [f"{store.root}/{oldest_folder}"]
