"""Usage reports for the playing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from starloom.operators.frames import Tables
from starloom.operators.intervals import compute_daily_coverage
from starloom.plans.facts import dated_facts

# A HyperLogLog (HLL) sketch with 2**14 registers has a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_occupancy(sessions_df: DataFrame) -> DataFrame:
    """Compute daily occupancy per table, splitting sessions at midnight and merging overlaps."""
    return compute_daily_coverage(
        sessions_df, "tablenumber", "starttime", "endtime"
    ).withColumnsRenamed(
        {
            "intervals": "sessions",
            "covered_seconds": "busy_seconds",
            "peak": "peak_sessions",
        }
    )


def active_customers(source: Tables, window_days: int = 30) -> DataFrame:
    """Estimate distinct customers over the trailing ``window_days`` days, per table type and day.

    Customers are pre-aggregated into small daily HLL sketches, so only the sketches are exploded
    across the window.
    """
    day_offset = col("days_later")
    return (
        dated_facts(source)
        .groupBy("tabletypeid", "start_date")
        .agg(
            count("*").alias("sessions"),
            hll_sketch_agg("customerid", SKETCH_BITS).alias("seen"),
        )
        .withColumn("days_later", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("tabletypeid", date_add("start_date", day_offset).alias("full_date"))
        .agg(
            F.sum(when(day_offset == 0, col("sessions"))).alias("sessions"),
            hll_sketch_estimate(hll_union_agg("seen")).alias(
                f"customers_{window_days}d"
            ),
        )
        .dropna(subset="sessions")
    )


def bill_percentiles(source: Tables) -> DataFrame:
    """Estimate the median and upper percentiles of the billed amount per table type and month."""
    percentiles = percentile_approx(
        "amountbilled", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        dated_facts(source)
        .dropna(subset="amountbilled")
        .groupBy("tabletypeid", "start_month")
        .agg(
            count("*").alias("sessions"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
