"""Find the changes that a database would reject if it applied them sequentially in commit order.

Each constraint is a check on a *counter*: the number of rows that have a key, reference a key, or
hold a unique value. A row's ``claims`` are the counters it contributes to, so a change only updates
the counters that differ between its old and new row. A running sum gives each counter's value
before each change.

A rejected change updates no counters, which can affect whether later changes are valid. All changes
are therefore revalidated against the rejections found so far until a fixed point is reached. Each
result depends only on earlier ones, so the fixed point matches sequential execution. The number of
iterations is the length of the longest chain of cascading rejections, and each iteration reads only
the changes, not the tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from starloom.functions.columns import all_not_null, row_key
from starloom.functions.text import normalise_text, too_long
from starloom.model.operational import OPERATIONAL_TABLES
from starloom.model.table import OperationalTable
from starloom.operators.changes import affects_table, is_delete, is_insert
from starloom.operators.frames import Tables, literal_rows, union_all
from starloom.operators.ordered import (
    with_preceding_max,
    running_sum,
    split_into_ranges,
)
from starloom.runtime.parallel import run_concurrently
from starloom.runtime.scratch import materialise, materialise_with_metrics

# In priority order: a change is rejected with the first reason that applies.
REJECT_REASONS = (
    "null_key",
    "has_children",
    "duplicate_key",
    "too_long",
    "not_unique",
    "no_parent",
)


def find_rejected_changes(snapshot: Tables, feed: DataFrame) -> DataFrame:
    """Return the ``change_id`` and ``reason`` of changes that violate a key or length constraint.

    The snapshot itself is not validated. Unique constraints ignore case and trailing spaces, and
    treat null as a value. Changes are deduplicated, and unknown tables are ignored.
    """
    spark = feed.sparkSession
    change_struct = coalesce(
        *(_change_constraints(table) for table in OPERATIONAL_TABLES)
    ).alias("change")
    changes = materialise(
        feed.select(change_struct).dropna().select("change.*").distinct()
    )
    initial_rows = union_all(
        _get_affected_rows(snapshot, feed, table) for table in OPERATIONAL_TABLES
    )
    histories, initial_counts = run_concurrently(
        spark,
        lambda: split_into_ranges(
            union_all([changes, initial_rows]), ["row"], ["change_id"]
        ),
        lambda: materialise(_initial_counter_values(snapshot, changes)),
    )

    rejected = literal_rows(spark, [], "change_id long, fault int")
    while True:
        assumed_rejected = rejected.select("change_id", lit(True).alias("assumed"))
        violations = _find_violations(
            histories.join(assumed_rejected, "change_id", "left"), initial_counts
        )
        results, metrics = materialise_with_metrics(
            union_all([violations, assumed_rejected])
            .groupBy("change_id")
            .agg(F.min("fault").alias("fault"), F.max("assumed").alias("assumed")),
            altered=count_if(isnull("fault") != isnull("assumed")),
        )
        rejected = results.filter(all_not_null("fault"))
        if not metrics["altered"]:
            return rejected.select(
                "change_id", lit(list(REJECT_REASONS))[col("fault")].alias("reason")
            )


def _find_violations(histories: DataFrame, initial_counts: DataFrame) -> DataFrame:
    """Return every violation of each change, treating changes ``assumed`` rejected as no-ops."""
    is_accepted = isnull("assumed")
    new_counters = col("claims")
    version = when(is_accepted, struct("change_id", "claims"))
    changes = with_preceding_max(histories, ["row"], ["change_id"], version, "old")
    changes = changes.filter(all_not_null("change_id"))
    old_counters = coalesce("old.claims", array())
    row_existed = size(old_counters) > 0

    def build_delta_events(counters: Column, delta: int) -> Column:
        return transform(
            when(is_accepted, counters), lambda counter: _counter_event(counter, delta)
        )

    own_value_count = array_contains(old_counters, col("value")).cast("int")
    events = [
        build_delta_events(array_except(new_counters, old_counters), 1),
        build_delta_events(array_except(old_counters, new_counters), -1),
        transform("parents", lambda parent: _counter_event(parent, test="no_parent")),
        array(
            _counter_event(when(row_existed, col("children")), test="has_children"),
            _counter_event(when(col("inserts"), col("row")), test="duplicate_key"),
            _counter_event(col("value"), test="not_unique", allowed=own_value_count),
        ),
    ]
    exploded_events = changes.select(
        "change_id", inline(flatten(array_compact(array(*events))))
    )
    # A change's checks have a null step, so they sort before its own counter updates.
    order = ["change_id", "step"]
    all_events = union_all([exploded_events.dropna(subset="counter"), initial_counts])
    partitioned_events = split_into_ranges(all_events, ["counter"], order)
    running_counts = running_sum(
        partitioned_events, ["counter"], order, zeroifnull("step"), "level"
    )
    is_parent_check = col("fault") == REJECT_REASONS.index("no_parent")
    is_violation = when(is_parent_check, col("level") == 0).otherwise(
        col("level") > col("allowed")
    )
    return (
        union_all([running_counts.filter(is_violation), histories])
        .select("change_id", "fault")
        .dropna()
    )


def _counter_event(
    counter: Column,
    delta: int | None = None,
    test: str | None = None,
    allowed: Column | int = 0,
) -> Column:
    return struct(
        counter.alias("counter"),
        lit(delta).cast("long").alias("step"),
        lit(test and REJECT_REASONS.index(test)).cast("int").alias("fault"),
        lit(allowed).alias("allowed"),
    )


def _change_constraints(table: OperationalTable) -> Column:
    """Build a struct of the counters a change adds to and checks, plus any row-level violation."""
    is_upsert = ~is_delete()
    parents = [
        _counter_key("row", parent, column)
        for column, parent in table.foreign_keys.items()
    ]
    violation = when(
        ~all_not_null(*table.primary_key), REJECT_REASONS.index("null_key")
    )
    violation = violation.when(
        is_upsert & too_long(table.max_lengths), REJECT_REASONS.index("too_long")
    )
    change = struct(
        "change_id",
        _counter_key("row", table, *table.primary_key).alias("row"),
        violation.alias("fault"),
        is_insert().alias("inserts"),
        when(is_upsert, _row_counter_keys(table)).otherwise(array()).alias("claims"),
        when(is_upsert, _counter_key_array(parents)).alias("parents"),
        when(is_upsert, _unique_value_counter_key(table)).alias("value"),
        when(~is_upsert, _counter_key("children", table, *table.primary_key)).alias(
            "children"
        ),
    )
    return when(col("table_name") == table.feed_name, change)


def _get_affected_rows(
    snapshot: Tables, feed: DataFrame, table: OperationalTable
) -> DataFrame:
    key = list(table.primary_key)
    changed_keys = feed.filter(affects_table(table)).select(*key).distinct()
    df = snapshot[table.name].join(changed_keys, key, "left_semi")
    return df.select(
        _counter_key("row", table, *key).alias("row"),
        _row_counter_keys(table).alias("claims"),
    )


def _initial_counter_values(snapshot: Tables, changes: DataFrame) -> DataFrame:
    """Return the snapshot value of each checked counter, as a delta that precedes all changes."""
    snapshot_counters = union_all(
        snapshot[table.name].select(explode(_row_counter_keys(table)).alias("counter"))
        for table in OPERATIONAL_TABLES
    )
    counters = concat(array("row", "value", "children"), coalesce("parents", array()))
    checked_counters = changes.select(explode(counters).alias("counter"))
    counts = snapshot_counters.groupBy("counter").agg(count("*").alias("step"))
    return counts.join(checked_counters.distinct(), "counter")


def _row_counter_keys(table: OperationalTable) -> Column:
    parents = [
        _counter_key("children", parent, key)
        for key, parent in table.foreign_keys.items()
    ]
    return _counter_key_array(
        [
            _counter_key("row", table, *table.primary_key),
            _unique_value_counter_key(table),
            *parents,
        ]
    )


def _counter_key(kind: str, table: OperationalTable, *key: str) -> Column:
    return when(all_not_null(*key), concat(lit(f"{kind} {table.name} "), row_key(key)))


def _unique_value_counter_key(table: OperationalTable) -> Column:
    if not table.unique:
        return lit(None).cast("string")
    (column,) = table.unique
    return concat_ws(" ", lit(f"value {table.name}"), normalise_text(column))


def _counter_key_array(counters: list[Column]) -> Column:
    return array_compact(array(*counters).cast("array<string>"))
