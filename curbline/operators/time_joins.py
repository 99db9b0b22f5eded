"""Time-based range and as-of joins, computed without generating row pairs.

Both sides are unioned into one timeline per key and scanned with running window functions. Rows with the same
timestamp are pre-aggregated before the shuffle and the timeline is partitioned into short time slices, so each
task's work is bounded by the distinct timestamps in a slice, even for skewed keys.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.times import (
    MICROS_PER_SECOND,
    interval,
    micros_between,
    window_start,
)
from curbline.functions.windows import moving_sum
from curbline.operators.frames import drop_null_rows

# Slice length as a multiple of the tolerance. About one row in fifteen is replicated to an adjacent slice.
_TOLERANCES_PER_SLICE = 30


def count_nearby(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within_seconds: int,
) -> DataFrame:
    """Count the events at most ``within_seconds`` from each key and timestamp in ``probes`` (an aggregated range join).

    Returns ``keys, time_col, match_count, nearest_seconds`` for timestamps with at least one match. Nulls never
    match. Slices are padded at both ends by the tolerance, which may be up to a day, and each timestamp's result
    comes from the slice whose unpadded core contains it.
    """
    core_seconds = max(within_seconds, 1) * _TOLERANCES_PER_SLICE
    sliding_window = F.window(
        time_col,
        f"{core_seconds + 2 * within_seconds} seconds",
        f"{core_seconds} seconds",
    )
    combined = probes.select(*keys, time_col, F.lit(True).alias("probed")).union(
        events.select(*keys, time_col, F.lit(False))
    )
    timeline = (
        drop_null_rows(combined, *keys)
        .select("*", sliding_window["start"].alias("slice"))
        .groupBy(*keys, "slice", time_col)
        .agg(
            F.count_if(~F.col("probed")).alias("events"),
            F.max("probed").alias("probed"),
        )
        .withColumn("offset", micros_between(F.col("slice"), F.col(time_col)))
    )

    tolerance_micros = within_seconds * MICROS_PER_SECOND
    offset = F.col("offset")
    asc_window = Window.partitionBy("slice", *keys).orderBy(offset)
    desc_window = Window.partitionBy("slice", *keys).orderBy(offset.desc())
    event_offset = F.when(F.col("events") > 0, offset)
    nearest_micros = F.least(
        offset - F.max(event_offset).over(asc_window),
        F.min(event_offset).over(desc_window) - offset,
    )
    in_core = (offset >= tolerance_micros) & (
        offset < tolerance_micros + core_seconds * MICROS_PER_SECOND
    )
    return (
        timeline.withColumns(
            {
                "match_count": moving_sum(
                    "events", asc_window, tolerance_micros, tolerance_micros
                ),
                "nearest_seconds": nearest_micros / MICROS_PER_SECOND,
            }
        )
        .filter(F.col("probed") & in_core & (F.col("match_count") > 0))
        .select(*keys, time_col, "match_count", "nearest_seconds")
    )


def time_to_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within_seconds: int,
) -> DataFrame:
    """Compute the wait from each key and timestamp in ``probes`` to the next later event (a forward as-of join).

    Returns ``keys, time_col, probe_count, wait_seconds``; the wait is null if it exceeds ``within_seconds``. Rows
    with a null key or timestamp are dropped. Each slice spans ``within_seconds`` and also receives the first event
    of the next slice.

    ``time_col`` holds wall-clock timestamps. Timestamps compress poorly, so each row carries only its own through
    the shuffle and its slice is derived from that. It is encoded as an interval since the Unix epoch, which makes
    arithmetic cheaper than on a timestamp.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    horizon = interval(timedelta(seconds=within_seconds))
    elapsed = F.col("elapsed")
    boundary = F.col("border")
    is_lookahead = F.col("ahead")
    delay = F.col("delay")
    since_epoch = (F.col(time_col) - epoch).alias("elapsed")
    probes, events = (drop_null_rows(df, *keys, time_col) for df in (probes, events))
    probe_entries = probes.select(
        *keys, since_epoch, F.lit(False).alias("ahead"), F.lit(1).alias("probes")
    )

    # Replicate each event to the previous slice, keyed on the shared boundary so that the copies aggregate to one row.
    original_row = (elapsed, F.lit(False), F.lit(timedelta(0)))
    lookahead_row = (boundary, F.lit(True), elapsed - boundary)
    event_rows = F.stack(F.lit(2), *original_row, *lookahead_row).alias(
        "elapsed", "ahead", "delay"
    )
    events_with_boundary = events.select(
        *keys,
        since_epoch,
        (window_start(time_col, f"{within_seconds} seconds") - epoch).alias("border"),
    )
    timeline = (
        probe_entries.unionByName(
            events_with_boundary.select(*keys, event_rows), allowMissingColumns=True
        )
        .groupBy(*keys, "elapsed", "ahead")
        .agg(F.sum("probes").alias("probe_count"), F.min("delay").alias("delay"))
        .withColumns(
            {
                "elapsed": F.coalesce(elapsed + delay, elapsed),
                "is_event": delay.isNotNull(),
            }
        )
        .drop("delay")
    )

    # Repartition explicitly, because the window's own shuffle would carry the slice number as an extra column.
    partition_keys = [_slice_number(elapsed, horizon) - is_lookahead.cast("int"), *keys]
    later_rows_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(elapsed.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wait_seconds = micros_between(elapsed, F.col("next_at")) / MICROS_PER_SECOND
    return (
        timeline.repartition(*partition_keys)
        .withColumn(
            "next_at", F.min(F.when(F.col("is_event"), elapsed)).over(later_rows_window)
        )
        .filter(F.col("probe_count") > 0)
        .withColumns(
            {
                time_col: epoch + elapsed,
                "wait_seconds": F.when(wait_seconds <= within_seconds, wait_seconds),
            }
        )
        .select(*keys, time_col, "probe_count", "wait_seconds")
    )


def _slice_number(elapsed: Column, slice_length: Column) -> Column:
    """Floor-divide two intervals. Negative values also round down, matching ``window_start`` before 1970."""
    truncated_quotient = F.call_function("div", elapsed, slice_length)
    return truncated_quotient - (elapsed < slice_length * truncated_quotient).cast(
        "int"
    )
