"""Forecast daily demand per table type from a smoothed weekly level and weekday seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    when,
    zeroifnull,
)

from starloom.functions.times import date_of
from starloom.runtime.scratch import materialise

# Weekly exponential decay factors. The level changes faster than the weekday seasonality.
LEVEL_DECAY = 0.75
WEEKDAY_DECAY = 0.97

# Session count at which a table type's own seasonality and the global prior have equal weight.
PRIOR_SESSIONS = 1_000


def forecast_demand(
    sessions: DataFrame, tables: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily sessions per table type for ``horizon_days`` days from ``start_date``.

    The forecast uses only sessions before ``start_date``. ``actual`` is each day's observed count.
    """
    daily_counts = materialise(
        sessions.join(tables, "tablenumber")
        .groupBy("tabletypeid", date_of("starttime").alias("full_date"))
        .agg(F.count("*").alias("actual"))
        .dropna()
    )
    days_ago = datediff(lit(start_date), "full_date")
    weeks_ago = floor((days_ago - 1) / 7)
    weekday = F.weekday("full_date")
    history = daily_counts.filter(days_ago > 0)
    decayed_count = col("actual") * F.pow(lit(WEEKDAY_DECAY), weeks_ago)
    weekday_counts = array(
        *(zeroifnull(F.sum(when(weekday == day, decayed_count))) for day in range(7))
    )

    (global_counts,) = history.agg(weekday_counts).first()
    prior_share = lit(
        [(count + 1) / (sum(global_counts) + 7) for count in global_counts]
    )

    # Weeks without sessions add nothing to the weighted sum but still count in the total weight.
    weighted_sum = F.sum(col("actual") * F.pow(lit(LEVEL_DECAY), weeks_ago))
    total_weight = (1 - F.pow(lit(LEVEL_DECAY), ceil(F.max(days_ago) / 7))) / (
        1 - LEVEL_DECAY
    )
    type_stats = history.groupBy("tabletypeid").agg(
        (weighted_sum / total_weight).alias("per_week"),
        weekday_counts.alias("habits"),
        F.sum(decayed_count).alias("evidence"),
    )
    weekday_share = (col("habits")[weekday] + PRIOR_SESSIONS * prior_share[weekday]) / (
        col("evidence") + PRIOR_SESSIONS
    )
    return (
        type_stats.withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("full_date", date_add(lit(start_date), col("ahead")))
        .join(daily_counts, ["tabletypeid", "full_date"], "left")
        .select(
            "tabletypeid",
            "full_date",
            zeroifnull("actual").alias("actual"),
            F.round(col("per_week") * weekday_share, 4).alias("forecast"),
        )
    )
