"""Tests for the physical plan properties that jobs need to scale to full-size data."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col, count, expr, rand, when

from starloom.model.operational import SESSIONS
from starloom.model.warehouse import DIMENSIONS
from starloom.operators.changes import latest_changes
from starloom.operators.groups import with_group_aggregates
from starloom.plans.ingest import queries as ingest
from starloom.plans.normalise import candidates
from starloom.plans.quality import queries as quality
from starloom.plans.reports import people
from starloom.plans.reports import queries as reports
from starloom.plans.tracking import queries as tracking
from starloom.plans.warehouse import queries as warehouse
from starloom.plans.warehouse.load import draft_load
from starloom.plans.warehouse.mart import session_summary
from starloom.plans.warehouse.rows import session_rows
from starloom.runtime.scratch import materialise
from starloom.runtime.session import session_settings
from starloom.sources.inputs import read_export, read_change_feed, read_snapshot


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skew_shows(spark, many_tasks) -> Iterator[None]:
    """Lower the AQE skew thresholds to fit the test data, without forcing skew join splits."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.files.minPartitionNum": "8",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def hot_source(spark, sample_dir):
    """Return the sample snapshot, skewed so one customer has about a third of all sessions."""
    source = read_snapshot(spark, sample_dir)
    customer_id = when(rand(seed=0) < 1 / 3, 1).otherwise(col("customerid"))
    sessions_df = (
        source["sessions"].withColumn("customerid", customer_id).repartition(8)
    )
    return {**source, "sessions": materialise(sessions_df)}


def has_skew_join(plan: str, join_key: str) -> bool:
    return bool(re.search(rf"Join\(skew=true\) \[(coalesce\()?{join_key}", plan))


def test_fact_load_uses_skew_join_on_customer(
    hot_source, store, skew_shows, final_plan
):
    dimensions = draft_load(hot_source, store, DIMENSIONS)
    assert has_skew_join(final_plan(session_rows(hot_source, dimensions)), "customerid")


def test_top_customers_uses_skew_join_on_customer(hot_source, skew_shows, final_plan):
    plan = final_plan(people.top_customers(hot_source))
    assert has_skew_join(plan, "customerid")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_session_summary_uses_skew_join_on_customer(
    hot_source, store, skew_shows, final_plan
):
    assert has_skew_join(
        final_plan(session_summary(draft_load(hot_source, store))), "customer_key"
    )


def test_session_normalisation_uses_skew_join_on_email(
    spark, sample_dir, skew_shows, final_plan
):
    export_df = candidates.with_normalised_column_names(read_export(spark, sample_dir))
    skewed_email = expr(
        "if(pmod(hash(sessionid), 3) = 0, 'desk@example.com', customeremail)"
    )
    export_df = export_df.withColumn("customeremail", skewed_email)
    ids = candidates.assign_entity_ids(export_df, candidates.NATURAL_KEYS)
    assert has_skew_join(
        final_plan(candidates.BUILDERS[SESSIONS](export_df, ids, {})), "customeremail"
    )


def test_group_aggregates_use_skew_join_on_group_key(
    hot_source, skew_shows, final_plan
):
    df = with_group_aggregates(
        hot_source["sessions"], ["customerid"], visits=count("*")
    )
    assert has_skew_join(final_plan(df), "customerid")


def test_session_versions_are_computed_once(spark, sample_dir, many_tasks, final_plan):
    export_df = candidates.with_normalised_column_names(read_export(spark, sample_dir))
    ids = candidates.assign_entity_ids(export_df, candidates.NATURAL_KEYS)
    plan = final_plan(candidates.BUILDERS[SESSIONS](export_df, ids, {}))
    assert "ReusedExchange [sessionid" in plan


def test_change_feed_scan_pushes_down_filter_and_prunes_columns(
    spark, sample_dir, final_plan
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(latest_changes(read_change_feed(spark, sample_dir), SESSIONS))
    assert "EqualTo(table_name,oltp_sessions)" in plan
    assert "partial_max_by" in plan
    assert "customername" not in plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.csv_to_warehouse,
        tracking.apply_tracked_changes,
        warehouse.sync_warehouse,
        warehouse.load_session_mart,
        quality.audit_double_bookings,
        quality.audit_rank_id_shift,
        quality.check_export_orphans,
        reports.staff_monthly_results,
        reports.table_occupancy_daily,
        reports.approx_active_customers,
    ],
)
def test_avoids_cross_joins_single_task_stages_and_python_udfs(
    spark, sample_dir, record, query
):
    with record() as recording:
        query(spark, sample_dir).collect()
    assert recording.plans
    for node in recording.operators():
        assert not re.search(
            "Cartesian|NestedLoop|Python|Arrow|Pandas", node["nodeName"]
        )
        if node["simpleString"].startswith("Exchange SinglePartition"):
            # A global aggregate may shuffle to one partition, since each task emits only one row.
            (stage,) = node["children"]
            assert (
                "keys=[], functions=[partial_" in stage["children"][0]["simpleString"]
            )
