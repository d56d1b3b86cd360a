"""Infer a normalised schema from a dirty flat table and decompose the table losslessly.

Dirty data breaks exact functional dependencies, so the search accepts approximate ones that hold
for nearly all rows that could violate them. It first tests single columns across the whole table,
then increasingly wide determinants and keys within each relation found so far, until every
candidate contains a smaller key or dependency. Each column is assigned to the determinant with the
lowest storage cost. That is the coarsest valid determinant, so no relation retains a transitive
dependency, as third normal form requires.

Candidates are pruned with a cheap lower bound on their errors, and the rest are measured exactly.
Both steps scan all rows, but collect only one row of counts per candidate.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, struct, xxhash64

from starloom.functions.columns import first_matching_name
from starloom.operators.dependencies import measure_dependencies, screen_dependencies
from starloom.operators.frames import literal_rows, union_all
from starloom.operators.groups import join_groups
from starloom.operators.membership import might_contain_any
from starloom.runtime.parallel import map_concurrently
from starloom.runtime.scratch import materialise
from starloom.sources.store import Store, Version, quarantine_of

ROOT = "root"

# Batch size for screening determinants, which bounds the size of the query plan.
DETERMINANTS_PER_PASS = 200

ColumnNames = tuple[str, ...]


@dataclass(frozen=True)
class Relation:
    """A proposed table: its key and the columns that depend on it. The root has only a key."""

    key: ColumnNames
    values: ColumnNames = ()

    @property
    def name(self) -> str:
        return f"by_{'_and_'.join(self.key)}" if self.values else ROOT

    @property
    def columns(self) -> ColumnNames:
        return self.key + self.values


@dataclass(frozen=True)
class Dependency:
    """An approximate dependency ``key`` -> ``column``, or a candidate key if ``column`` is None.

    ``errors`` counts the violating rows. ``null_rows`` counts the rows excluded from the check
    because of a null in the key. ``cost`` is the number of values needed to store the column under
    that key.
    """

    within: Relation
    key: ColumnNames
    column: str | None
    rows: int
    errors: int
    null_rows: int
    cost: int = 0


ModalRowsProvider = Callable[[Relation], DataFrame]


def propose_normal_form(
    flat_df: DataFrame, store: Store, tolerance: float = 0.05
) -> DataFrame:
    """Publish a lossless decomposition of the deduplicated table and return a report on it.

    A ``table`` row describes a published table. A ``dependency`` row means that ``key_columns``
    determine ``other_columns`` in all but ``error_rows`` of ``row_count`` rows. A ``key`` row means
    that they are a composite key of a table with those columns, with ``error_rows`` duplicates.
    Both exclude rows with a null in the key, which are counted separately in ``null_rows``.
    """
    # Range partitioning co-locates similar rows, so partial aggregation shrinks later shuffles.
    df = materialise(flat_df.repartitionByRange(*flat_df.columns).distinct())
    get_modal_rows = cache(lambda relation: materialise(_get_modal_rows(df, relation)))
    dependencies = discover_dependencies(df, get_modal_rows, tolerance)
    relations = synthesise_relations(df.columns, dependencies)
    version = decompose_losslessly(df, get_modal_rows, relations, store)

    quarantine_name = quarantine_of(ROOT)
    report = [
        ("table", r.name, r.key, r.values, version.row_count(r.name), 0, 0)
        for r in relations
    ]
    report.append(
        (
            "table",
            quarantine_name,
            df.columns,
            [],
            version.row_count(quarantine_name),
            0,
            0,
        )
    )
    for dep in dependencies:
        non_key_columns = [
            column for column in dep.within.columns if column not in dep.key
        ]
        kind, other_columns = (
            ("dependency", [dep.column]) if dep.column else ("key", non_key_columns)
        )
        report.append(
            (kind, None, dep.key, other_columns, dep.rows, dep.errors, dep.null_rows)
        )
    return literal_rows(
        store.spark,
        report,
        "kind string, table_name string, key_columns array<string>, other_columns array<string>, "
        "row_count long, error_rows long, null_rows long",
    )


def discover_dependencies(
    df: DataFrame, get_modal_rows: ModalRowsProvider, tolerance: float
) -> list[Dependency]:
    """Find minimal determinants and candidate keys of any width in a deduplicated DataFrame.

    Wider determinants are more numerous and hold by chance more easily, so they get less tolerance.
    """
    universal_relation = Relation(tuple(df.columns))
    single_column_keys = [(column,) for column in df.columns]
    dependencies = _evaluate_determinants(
        df, universal_relation, single_column_keys, df.columns, tolerance
    )
    for width in count(2):
        results = _search_wider_determinants(
            df, get_modal_rows, dependencies, width, tolerance / width
        )
        if not results:
            return dependencies
        dependencies += chain(*results)


def synthesise_relations(
    columns: Sequence[str], dependencies: Iterable[Dependency]
) -> list[Relation]:
    """Group columns into relations by their lowest-cost acyclic determinant, root first."""
    determinant_by_column: dict[str, ColumnNames] = {}
    for dep in sorted(
        dependencies, key=lambda d: (d.cost, len(d.key), *map(columns.index, d.key))
    ):
        if dep.column and dep.column not in {
            *determinant_by_column,
            *_transitive_determinants(dep.key, determinant_by_column),
        }:
            determinant_by_column[dep.column] = dep.key
    columns_by_key = defaultdict(list)
    for column in columns:
        columns_by_key[determinant_by_column.get(column)].append(column)
    root = Relation(tuple(columns_by_key.pop(None)))
    return [
        root,
        *(
            Relation(key, tuple(dependents))
            for key, dependents in columns_by_key.items()
        ),
    ]


def decompose_losslessly(
    df: DataFrame,
    get_modal_rows: ModalRowsProvider,
    relations: Sequence[Relation],
    store: Store,
) -> Version:
    """Publish each relation with the most frequent values per key, including null keys.

    Rows that match every relation go to the root; the rest are quarantined with all their columns.
    Joining the root to the relations and unioning the quarantine reconstructs ``df`` exactly. Only
    rows that may violate a relation are shuffled for the comparison.
    """
    draft = store.blank_draft()
    root, *lookups = relations
    modal_dfs = map_concurrently(df.sparkSession, lookups, get_modal_rows)
    draft.replace_all(
        {relation.name: modal_dfs[relation].drop("_rows") for relation in lookups}
    )
    may_violate = _may_violate_relation(df, modal_dfs)
    checked_df = df.filter(may_violate)
    for relation in lookups:
        lookup_df = draft[relation.name].withColumn(relation.name, lit(True))
        checked_df = join_groups(checked_df, lookup_df, relation.columns, "left")
    reason = first_matching_name(
        **{relation.name: isnull(relation.name) for relation in lookups}
    )
    screened_df = checked_df.select(*df.columns, reason.alias("reason")).unionByName(
        df.filter(~may_violate).select(*root.key), allowMissingColumns=True
    )
    draft.append_screened(ROOT, screened_df, root.key, screened_df.columns)
    return draft.publish()


def _may_violate_relation(
    df: DataFrame, modal_dfs: Mapping[Relation, DataFrame]
) -> Column:
    """Build a predicate matching every row that violates a relation, plus some false positives.

    A row can violate a relation only if more rows share the hash of its values than the relation's
    modal rows account for. This holds even with hash collisions.
    """
    if not modal_dfs:
        return lit(False)
    hashes = [
        xxhash64(lit(index), *relation.columns)
        for index, relation in enumerate(modal_dfs)
    ]
    count_dfs = [df.select(explode(array(*hashes)).alias("mark"), lit(1).alias("rows"))]
    for row_hash, modal_df in zip(hashes, modal_dfs.values(), strict=True):
        count_dfs.append(modal_df.select(row_hash, -col("_rows")).toDF("mark", "rows"))
    net_counts_df = (
        union_all(count_dfs).groupBy("mark").agg(F.sum("rows").alias("rows"))
    )
    return might_contain_any(net_counts_df.filter("rows > 0").select("mark"), hashes)


def _transitive_determinants(
    columns: Iterable[str], determinant_by_column: Mapping[str, ColumnNames]
) -> set[str]:
    """Return the columns together with their direct and transitive determinants."""
    return set(columns).union(
        *(
            _transitive_determinants(
                determinant_by_column.get(column, ()), determinant_by_column
            )
            for column in columns
        )
    )


def _get_modal_rows(df: DataFrame, relation: Relation) -> DataFrame:
    """Return the most frequent row for each key of the relation, with its count in ``_rows``."""
    counts_df = df.groupBy(*relation.columns).agg(F.count("*").alias("_rows"))
    modal_row = F.max(struct("_rows", *relation.values)).alias("_usual")
    value_columns = [f"_usual.{column}" for column in (*relation.values, "_rows")]
    return (
        counts_df.groupBy(*relation.key)
        .agg(modal_row)
        .select(*relation.key, *value_columns)
    )


def _search_wider_determinants(
    df: DataFrame,
    get_modal_rows: ModalRowsProvider,
    dependencies: Sequence[Dependency],
    width: int,
    tolerance: float,
) -> list[list[Dependency]]:
    """Return the dependencies found in each relation that has candidates of the given width.

    Each relation is searched on its modal rows, so duplicates and dirty rows don't skew the result.
    """
    relations = synthesise_relations(df.columns, dependencies)
    determinant_by_column = {
        column: relation.key for relation in relations for column in relation.values
    }
    entity_keys = [
        column
        for column in df.columns
        if any(column in key for key in determinant_by_column.values())
    ]

    known_dependencies = [{*dep.key, dep.column} for dep in dependencies if dep.column]

    def search_relation(relation: Relation) -> list[Dependency] | None:
        own_columns = relation.values or relation.key
        # Foreign keys may also combine with keys that this relation references transitively.
        transitive_keys = tuple(
            c
            for c in entity_keys
            if c not in own_columns
            and _transitive_determinants([c], determinant_by_column) & {*own_columns}
        )
        known_keys = [
            {*d.key}
            for d in dependencies
            if not d.column and d.within.name == relation.name
        ]
        determinants = [
            key
            for key in combinations(
                sorted(own_columns + transitive_keys, key=df.columns.index), width
            )
            if ({*key} <= {*own_columns} or {*key} <= {*entity_keys})
            and not any(known <= {*key} for known in known_keys + known_dependencies)
            and not any(
                len(_transitive_determinants([column], determinant_by_column) & {*key})
                > 1
                for column in key
            )
        ]
        if not determinants:
            return None
        modal_df = get_modal_rows(
            Relation(relation.key, relation.values + transitive_keys)
        )
        # Exclude entity keys so they aren't stored under columns that happen to identify an entity.
        dependents = [column for column in own_columns if column not in entity_keys]
        return _evaluate_determinants(
            modal_df, relation, determinants, dependents, tolerance
        )

    results = map_concurrently(df.sparkSession, relations, search_relation).values()
    return [result for result in results if result is not None]


def _evaluate_determinants(
    df: DataFrame,
    relation: Relation,
    determinants: Sequence[ColumnNames],
    dependents: Sequence[str],
    tolerance: float,
) -> list[Dependency]:
    """Test each determinant as a candidate key of the relation, and against each dependent."""
    keys_to_screen = list(
        dict.fromkeys([*determinants, *((column,) for column in dependents)])
    )
    total_rows, stats_by_key = df.count(), {}
    for offset in range(0, len(keys_to_screen), DETERMINANTS_PER_PASS):
        stats_by_key |= screen_dependencies(
            df, keys_to_screen[offset : offset + DETERMINANTS_PER_PASS], dependents
        )
    # Skip near-constant columns, which any key trivially determines.
    non_null_counts = {
        column: stats.rows
        for column in dependents
        if (stats := stats_by_key.get((column,)))
        and stats.largest_group < (1 - tolerance) * stats.rows
    }

    dependencies, candidates = [], defaultdict(list)
    for key in (key for key in determinants if key in stats_by_key):
        stats = stats_by_key[key]
        duplicate_count = stats.rows - stats.values
        if duplicate_count <= tolerance * stats.rows:
            dependencies.append(
                Dependency(
                    relation,
                    key,
                    None,
                    stats.rows,
                    duplicate_count,
                    total_rows - stats.rows,
                )
            )
        else:
            for column in non_null_counts:
                if (
                    column not in key
                    and stats.fewest_errors[column] <= tolerance * duplicate_count
                ):
                    candidates[key].append(column)

    for row in sorted(
        measure_dependencies(df, candidates).collect() if candidates else []
    ):
        checked_rows = row.checked_rows
        error_rows = row.rows_to_fix
        if error_rows <= tolerance * (checked_rows - row.key_values):
            cost = (
                row.key_values
                + error_rows
                + max(0, non_null_counts[row.dependent] - checked_rows)
            )
            key = tuple(row.determinant.split(","))
            dependencies.append(
                Dependency(
                    relation,
                    key,
                    row.dependent,
                    checked_rows,
                    error_rows,
                    total_rows - checked_rows,
                    cost,
                )
            )
    return dependencies
