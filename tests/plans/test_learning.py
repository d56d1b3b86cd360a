"""Check that each model beats a simple baseline on held-out rows without data leakage.

Each model is run a second time with its input reordered and the held-out labels removed.
"""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from starloom.model.operational import PAYMENTS, SESSION_SERVICES, SESSIONS, TABLES
from starloom.plans.learning import queries
from starloom.plans.learning.forecast import forecast_demand
from starloom.plans.learning.predictions import (
    predict_return_probability,
    predict_unpaid_risk,
)
from starloom.plans.learning.segments import segment
from starloom.plans.learning.services import (
    find_frequent_bundles,
    recommend_unused_services,
)
from starloom.plans.sql import PAID
from starloom.sources.inputs import read_snapshot
from tests.compare import connect, collect_sorted_rows


@pytest.fixture
def source(spark, large_dir):
    return read_snapshot(spark, large_dir)


@pytest.fixture
def database(large_dir):
    return connect(large_dir)


def before(sessions_df, cutoff: date):
    return sessions_df.where(col("starttime").cast("date") < cutoff).repartition(3)


def to_sorted_pandas(df, *columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(columns), ignore_index=True)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_unpaid_risk(spark, large_dir, source, database):
    scored = to_sorted_pandas(
        queries.predict_unpaid_sessions(spark, large_dir), "sessionid"
    )
    expected = database.sql(f"""
        SELECT sessionid, amountbilled::DOUBLE AS bill,
               NOT EXISTS (FROM oltp_payments WHERE sessionid = s.sessionid AND {PAID}) AS unpaid
        FROM oltp_sessions s
        WHERE starttime >= '2024-12-01' AND endtime IS NOT NULL AND amountbilled > 0
        ORDER BY 1""").df()
    assert scored[["sessionid", "unpaid"]].equals(expected[["sessionid", "unpaid"]])
    assert scored.risk.between(0, 1).all()
    baseline_auc = area_under_curve(expected.bill, expected.unpaid)
    assert area_under_curve(scored.risk, scored.unpaid) > baseline_auc + 0.05

    cutoff = date(2024, 12, 1)
    train_payments_df = source["payments"].join(
        before(source["sessions"], cutoff), "sessionid", "left_semi"
    )
    without_holdout = to_sorted_pandas(
        predict_unpaid_risk(
            source["sessions"].repartition(3), train_payments_df, cutoff
        ),
        "sessionid",
    )
    assert without_holdout.risk.equals(scored.risk)


def test_return_probability(spark, large_dir, source, database):
    scored = to_sorted_pandas(
        queries.predict_customer_return(spark, large_dir), "customerid"
    )
    expected = database.sql("""
        SELECT customerid, count(*) FILTER (starttime < '2024-12-31') AS past_sessions,
               min(DATE '2024-12-31' - starttime::DATE) FILTER (starttime < '2024-12-31'),
               bool_or(starttime >= '2024-12-31' AND starttime < '2025-03-01')
        FROM oltp_sessions WHERE customerid IS NOT NULL
        GROUP BY 1 HAVING past_sessions > 0 ORDER BY 1""")
    assert (
        list(scored.drop(columns="chance").itertuples(index=False))
        == expected.fetchall()
    )
    assert scored.chance.between(0, 1).all()
    baseline_auc = area_under_curve(-scored.recency_days, scored.returned)
    assert area_under_curve(scored.chance, scored.returned) > baseline_auc

    cutoff = date(2024, 12, 31)
    without_holdout = to_sorted_pandas(
        predict_return_probability(before(source["sessions"], cutoff), cutoff),
        "customerid",
    )
    assert without_holdout.chance.equals(scored.chance)


def test_demand_forecast(spark, large_dir, source, database):
    forecast = to_sorted_pandas(
        queries.forecast_daily_sessions(spark, large_dir), "tabletypeid", "full_date"
    )
    expected = database.sql("""
        SELECT tabletypeid, count(*) FILTER (strftime(starttime, '%Y%m') = '202501') / 31
               AS january,
               count(*) FILTER (strftime(starttime, '%Y%m') = '202502') AS february
        FROM oltp_sessions JOIN oltp_tables USING (tablenumber)
        WHERE tabletypeid IS NOT NULL GROUP BY 1""").df().set_index("tabletypeid")
    assert len(forecast) == 28 * len(expected)
    assert (
        forecast.groupby("tabletypeid").actual.sum().to_dict()
        == expected.february.to_dict()
    )
    baseline_mae = (
        (forecast.tabletypeid.map(expected.january) - forecast.actual).abs().mean()
    )
    assert (forecast.forecast - forecast.actual).abs().mean() < 0.7 * baseline_mae

    start_date = date(2025, 2, 1)
    without_holdout_df = forecast_demand(
        before(source["sessions"], start_date), source["tables"], start_date
    )
    assert to_sorted_pandas(
        without_holdout_df, "tabletypeid", "full_date"
    ).forecast.equals(forecast.forecast)


def test_recommendations(spark, large_dir, source, database):
    recommendations = to_sorted_pandas(
        queries.recommend_services(spark, large_dir), "customerid", "place"
    )
    usage = database.sql("""
        SELECT DISTINCT customerid, serviceid, starttime < '2024-12-01' AS early
        FROM oltp_session_services JOIN oltp_sessions USING (sessionid)
        WHERE customerid IS NOT NULL AND starttime IS NOT NULL""").df()
    used_services = usage[usage.early].groupby("customerid").serviceid.agg(set)
    holdout_pairs = set(
        usage[~usage.early][["customerid", "serviceid"]].itertuples(
            index=False, name=None
        )
    )
    user_counts = usage[usage.early].groupby("serviceid").size()
    popularity = user_counts.sort_values(ascending=False, kind="stable")

    assert set(recommendations.customerid) == set(
        used_services.index[used_services.map(len) < len(popularity)]
    )
    baseline_hits = 0
    for customer, rows in recommendations.groupby("customerid"):
        unused_services = [
            service
            for service in popularity.index
            if service not in used_services[customer]
        ]
        assert list(rows.place) == [1, 2, 3][: len(unused_services)]
        assert rows.serviceid.is_unique and set(rows.serviceid) <= set(unused_services)
        assert rows.score.is_monotonic_decreasing
        assert list(rows.taken) == [
            (customer, service) in holdout_pairs for service in rows.serviceid
        ]
        baseline_hits += sum(
            (customer, service) in holdout_pairs for service in unused_services[:3]
        )
    assert recommendations.taken.sum() > 1.05 * baseline_hits

    cutoff = date(2024, 12, 1)
    without_holdout_df = recommend_unused_services(
        before(source["sessions"], cutoff), source["session_services"], cutoff
    )
    assert to_sorted_pandas(without_holdout_df, "customerid", "place").serviceid.equals(
        recommendations.serviceid
    )


def test_recommendations_use_similar_customers_on_small_dataset(frame):
    preferences = {
        customer: [1, 2, 3] if customer % 2 else [4, 5, 6] for customer in range(120)
    }
    usage = [
        (c, s)
        for c, services in preferences.items()
        for s in (*services, 7 + c % 14)
        if (c, s) != (0, 6)
    ]
    sessions = [(customer, customer, datetime(2024, 1, 1)) for customer in preferences]
    recommendations_df = recommend_unused_services(
        frame(sessions, "sessionid long, customerid long, starttime timestamp_ntz"),
        frame(usage, "sessionid long, serviceid long"),
        date(2025, 1, 1),
    )
    # By popularity alone, services 1 to 3 would rank above service 6.
    assert collect_sorted_rows(
        recommendations_df.where("customerid = 0 AND place = 1"), "serviceid"
    ) == [(6,)]


def test_segments(spark, large_dir, source, database):
    customers = to_sorted_pandas(
        queries.segment_customers(spark, large_dir), "customerid"
    )
    expected = database.sql("""
        SELECT customerid, DATE '2025-03-01' - max(starttime)::DATE, count(*),
               coalesce(sum(amountbilled), 0)
        FROM oltp_sessions WHERE customerid IS NOT NULL AND starttime < '2025-03-01'
        GROUP BY 1 ORDER BY 1""")
    assert (
        list(customers.drop(columns="segment").itertuples(index=False))
        == expected.fetchall()
    )

    log_spend = np.log1p(customers.billed.astype(float).clip(lower=0))
    features = np.column_stack(
        [customers.recency_days, np.log1p(customers.sessions), log_spend]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = customers.segment.to_numpy() - 1
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() > 0.97
    assert ((features - centroids[labels]) ** 2).sum() < 0.35 * (features**2).sum()

    rerun_df = segment(source["sessions"].repartition(3), date(2025, 3, 1))
    assert to_sorted_pandas(rerun_df, "customerid").segment.equals(customers.segment)


@pytest.mark.parametrize(
    ("query", "valid"),
    [
        (queries.predict_unpaid_sessions, "risk BETWEEN 0 AND 1"),
        (queries.predict_customer_return, "chance BETWEEN 0 AND 1"),
        (queries.forecast_daily_sessions, "forecast BETWEEN 0 AND 1000"),
        (queries.recommend_services, "score BETWEEN 0 AND 1"),
        (queries.segment_customers, "segment BETWEEN 1 AND 5"),
    ],
)
def test_models_handle_edge_case_rows(spark, awkward_dir, query, valid):
    assert set(collect_sorted_rows(query(spark, awkward_dir).selectExpr(valid))) == {
        (True,)
    }


def test_models_handle_empty_input(frame):
    sessions_df, session_services_df, payments_df, tables_df = (
        frame([], table.schema)
        for table in (SESSIONS, SESSION_SERVICES, PAYMENTS, TABLES)
    )
    cutoff = date(2025, 1, 1)
    assert predict_unpaid_risk(sessions_df, payments_df, cutoff).isEmpty()
    assert predict_return_probability(sessions_df, cutoff).isEmpty()
    assert forecast_demand(sessions_df, tables_df, cutoff).isEmpty()
    assert recommend_unused_services(sessions_df, session_services_df, cutoff).isEmpty()
    assert segment(sessions_df, cutoff).isEmpty()
    assert find_frequent_bundles(session_services_df).isEmpty()
