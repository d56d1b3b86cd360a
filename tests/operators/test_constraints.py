from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from pyspark.sql.types import VarcharType

from starloom.model.table import ID, INT, MONEY, Table
from starloom.operators import constraints, verification
from starloom.operators.conform import conform_to_schema
from starloom.operators.constraints import FOREIGN, get_constraints
from starloom.runtime.session import session_settings
from tests.compare import collect_sorted_rows

TEAMS = Table(
    "teams", {"id": ID, "code": VarcharType(3), "fee": MONEY}, ("id",), unique=("code",)
)
GAMES = Table(
    "games",
    {"home": ID, "away": INT},
    ("home", "away"),
    (),
    {"home": TEAMS, "away": TEAMS},
)


@pytest.fixture
def tables(frame):
    teams = [(1, "a"), (2, "a"), (2, "A"), (3, None), (4, None), (None, "z")]
    games = [(1, 2), (1, 2), (1, 3), (1, None), (8, 9), (8, 2)]
    return {
        "teams": frame([(*team, None) for team in teams], TEAMS.schema),
        "games": frame(games, GAMES.schema),
    }


def test_violation_counts_match_violating_rows_for_every_constraint_type(tables):
    keys = get_constraints([TEAMS, GAMES])
    counts = verification.count_violations(tables, keys)
    assert {str(key): count for key, count in counts.items()} == {
        "primary key teams(id)": 3,
        "unique key teams(code)": 4,
        "primary key games(home, away)": 3,
        "foreign key games(home)": 2,
        "foreign key games(away)": 1,
    }
    assert {
        key: constraints.find_violating_rows(tables, key).count() for key in keys
    } == counts


def test_foreign_keys_can_be_checked_alone(tables):
    keys = get_constraints([GAMES], FOREIGN)
    assert list(verification.count_violations(tables, keys)) == keys


def test_orphan_row_with_two_missing_parents_is_reported_once(tables):
    orphans = constraints.find_orphan_rows(tables, get_constraints([GAMES], FOREIGN))
    assert collect_sorted_rows(orphans) == [(8, 2), (8, 9)]


def test_child_counts_include_all_foreign_keys_to_a_parent(tables):
    child_counts = constraints.count_children_per_parent(
        tables, get_constraints([GAMES], FOREIGN)
    )
    assert collect_sorted_rows(child_counts) == [(1, 4), (2, 3), (3, 1), (8, 2), (9, 1)]


def test_validation_error_names_the_violated_constraint(tables, frame):
    message = r"4 rows break unique key teams\(code\)"
    with pytest.raises(verification.ConstraintError, match=message):
        verification.validate_key_constraints(tables, [TEAMS])
    verification.validate_key_constraints(
        {"teams": frame([(1, None, None)], TEAMS.schema)}, [TEAMS]
    )


def test_adjacent_negative_and_extreme_keys_do_not_collide(frame):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    teams = frame([(id_, str(n), None) for n, id_ in enumerate(ids)], TEAMS.schema)
    games = frame([(id_, 0) for id_ in (*ids, 1, -2, 127)], GAMES.schema)
    keys = get_constraints([TEAMS, GAMES])
    counts = verification.count_violations({"teams": teams, "games": games}, keys)
    assert {str(key): count for key, count in counts.items()} == {
        "foreign key games(home)": 3
    }


def test_rejects_new_orphans_but_allows_existing_ones(tables):
    keys = get_constraints([GAMES], FOREIGN)
    after_delete = {**tables, "teams": tables["teams"].filter("id <> 2")}
    with pytest.raises(
        verification.ConstraintError, match=r"^3 rows break [^;]*\(away\)$"
    ):
        verification.validate_no_new_orphans(tables, after_delete, keys)
    verification.validate_no_new_orphans(after_delete, after_delete, keys)


def test_conform_to_schema_casts_and_fills_only_missing_columns(frame):
    df = frame([("1.005", None)], "fee string, code string")
    conformed = conform_to_schema(df, TEAMS, {"id": lit(7), "code": lit("new")})
    assert conformed.dtypes == [
        ("id", "bigint"),
        ("code", "string"),
        ("fee", "decimal(10,2)"),
    ]
    assert collect_sorted_rows(conformed) == [(7, None, Decimal("1.01"))]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "value"), [("code", "four"), ("fee", "100000000"), ("id", "x")]
)
def test_conform_to_schema_rejects_overflow_and_invalid_casts(
    spark, frame, ansi, column, value
):
    with (
        session_settings(spark, {"spark.sql.ansi.enabled": ansi}),
        pytest.raises(PySparkException, match=f"teams.{column}"),
    ):
        conform_to_schema(frame([(value,)], f"{column} string"), TEAMS).collect()


def test_conform_to_schema_rejects_unknown_columns(frame):
    with pytest.raises(ValueError, match="no column colour"):
        conform_to_schema(frame([], "colour string"), TEAMS)
