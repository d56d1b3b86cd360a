"""Operations on half-open time intervals: the start is inclusive and the end is exclusive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from starloom.functions.times import (
    SECONDS_PER_DAY,
    date_of,
    days_spanned,
    second_of_day,
)
from starloom.operators.numbering import number_rows

# The range join uses blocks of 2**4 positions. Long ranges are repartitioned in runs of 2**16 blocks.
_BLOCK_BITS = 4
_RUN_BITS = 16


def find_overlapping_pairs(
    rows: DataFrame, key: str, group: str, start: str, end: str
) -> DataFrame:
    """Return pairs of overlapping intervals within each group, lower ``key`` first.

    Start and end events are numbered in time order. The starts between an interval's own two
    positions identify exactly the later intervals that overlap it, so cost scales with the number
    of rows and actual overlaps, regardless of group size or interval length.
    """
    events = rows.filter(isnotnull(group) & (col(end) > col(start))).selectExpr(
        f"`{key}` AS id",
        f"`{group}`",
        f"`{end}` AS until",
        f"stack(2, `{start}`, true, `{end}`, false) AS (moment, opens)",
    )
    events = number_rows(events, [group, "moment", "opens", "id"], "position")
    ranges_df = (
        events.groupBy(
            col("id").alias("earlier_id"), col("until").alias("earlier_until")
        )
        .agg(
            (F.min("position") + 1).alias("low"), (F.max("position") - 1).alias("high")
        )
        .filter("low <= high")
    )
    first_block = shiftright("low", _BLOCK_BITS)
    last_block = shiftright("high", _BLOCK_BITS)
    runs = sequence(
        shiftright(first_block, _RUN_BITS), shiftright(last_block, _RUN_BITS)
    )
    run_start = shiftleft("run", _RUN_BITS)
    blocks = sequence(
        greatest(first_block, run_start),
        least(last_block, run_start + (1 << _RUN_BITS) - 1),
    )
    range_blocks_df = (
        ranges_df.withColumn("run", explode(runs))
        .repartition("earlier_id", "run")
        .withColumn("block", explode(blocks))
    )
    start_events = events.filter("opens").withColumn(
        "block", shiftright("position", _BLOCK_BITS)
    )
    return (
        range_blocks_df.join(start_events, "block")
        .filter("position BETWEEN low AND high")
        .select(
            least("id", "earlier_id").alias("first_id"),
            greatest("id", "earlier_id").alias("second_id"),
            group,
            col("moment").alias("overlap_start"),
            least("until", "earlier_until").alias("overlap_end"),
        )
    )


def compute_daily_coverage(
    rows: DataFrame, group: str, start: str, end: str
) -> DataFrame:
    """Compute ``intervals``, ``covered_seconds`` and ``peak`` concurrency per group and ``full_date``.

    Timestamps are truncated to whole seconds. Starts and ends are netted per second before the
    sweep, so a window partition holds at most one row per second of the day, whatever the group size.
    """
    day = col("full_date")
    first_day = date_of(start)
    last_day = date_of(end)
    start_second = when(day == first_day, second_of_day(start)).otherwise(0)
    end_second = when(day == last_day, second_of_day(end)).otherwise(SECONDS_PER_DAY)
    deltas_df = (
        rows.filter(isnotnull(group) & (col(end) > col(start)))
        .withColumn("full_date", explode(days_spanned(start, end)))
        .withColumn("full_date", date_from_unix_date(day))
        .select(group, day, start_second.alias("opens"), end_second.alias("closes"))
        .filter("closes > opens")
        .select(group, day, expr("stack(2, opens, 1, closes, -1) AS (second, step)"))
        .groupBy(group, day, "second")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("opened"))
    )
    day_window = Window.partitionBy(group, day).orderBy("second")
    duration = lead("second").over(day_window) - col("second")
    segments_df = deltas_df.withColumns(
        {"open": F.sum("step").over(day_window), "length": duration}
    )
    return segments_df.groupBy(group, day).agg(
        F.sum("opened").alias("intervals"),
        F.sum(when(col("open") > 0, col("length"))).alias("covered_seconds"),
        F.max("open").alias("peak"),
    )
