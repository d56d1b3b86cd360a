"""Check that approximate aggregates stay within their documented error bounds."""

import math

from starloom.model.staging import NATURAL_KEYS
from starloom.plans.quality.queries import approx_hot_keys
from starloom.plans.reports.queries import (
    approx_active_customers,
    approx_bill_percentiles,
)
from starloom.plans.sql import FACTS_CTE
from tests.compare import connect, collect_sorted_rows


def test_active_customers(spark, large_dir):
    exact = connect(large_dir).sql(f"""
        WITH {FACTS_CTE},
        days AS (SELECT tabletypeid, start_date AS day, count(*) AS n FROM facts GROUP BY ALL)
        SELECT tabletypeid, day, n, count(DISTINCT customerid)
        FROM days JOIN facts USING (tabletypeid) WHERE day - start_date BETWEEN 0 AND 29
        GROUP BY ALL ORDER BY ALL""")
    estimates = collect_sorted_rows(approx_active_customers(spark, large_dir))
    for (*actual, estimate), (*expected, exact_count) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert actual == expected
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_bill_percentiles(spark, large_dir):
    exact = connect(large_dir).sql(f"""
        WITH {FACTS_CTE} SELECT tabletypeid, start_month, list(amountbilled ORDER BY amountbilled)
        FROM facts WHERE starttime IS NOT NULL AND amountbilled IS NOT NULL
        GROUP BY ALL ORDER BY ALL""")
    estimates = collect_sorted_rows(approx_bill_percentiles(spark, large_dir))
    for actual, (*group, bills) in zip(estimates, exact.fetchall(), strict=True):
        assert actual[:3] == (*group, len(bills))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * len(bills)))
            assert (
                estimate
                in bills[min_rank - 1 : math.ceil((quantile + 0.005) * len(bills)) + 1]
            )


def test_hot_keys(spark, large_dir):
    database = connect(large_dir)
    [(row_count,)] = database.sql("SELECT count(*) FROM export_rows").fetchall()
    exact = {
        (column, value): count
        for column in NATURAL_KEYS
        for value, count in database.sql(
            f"SELECT {column}::TEXT, count({column}) FROM export_rows GROUP BY 1"
        ).fetchall()
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_hot_keys(spark, large_dir))
    }
    assert {key for key, count in exact.items() if count >= 0.01 * row_count} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact[key] >= 0.005 * row_count
        assert abs(estimate - exact[key]) <= 0.0025 * row_count
