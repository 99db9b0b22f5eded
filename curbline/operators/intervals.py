"""Sweep-line algorithms over time spans. ``spans`` has non-null wall-clock columns ``start`` and ``end``.

A sweep is inherently sequential. Here it runs in parallel within short time buckets, and only one or two rows
per bucket feed a second sweep, whose size is therefore bounded by the time range rather than the data volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.times import interval, window_start
from curbline.sources.workspace import materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def daily_peaks(spans: DataFrame) -> DataFrame:
    """Compute, per ``day``, the maximum concurrency at any span's start (``peak``) and when it first occurs.

    Spans are half-open, ``[start, end)``, and last at most a day. A span that crosses midnight is reopened at
    midnight, which makes the days independent of each other.

    The spans are read twice: per-minute totals identify candidate peak intervals, and only their events are shuffled.
    """
    changes = spans.selectExpr("""stack(3,
            start, 1, true,
            end, -1, false,
            if(date(end) > date(start), cast(date(end) AS timestamp_ntz), NULL), 1, false
        ) AS (at, change, is_start)""")
    candidates = _filter_peak_candidates(changes)
    net_changes = candidates.groupBy("at").agg(
        F.sum("change").alias("change"), F.max("is_start").alias("is_start")
    )

    # Depth is the negated concurrency, so the minimum (depth, at) is the highest concurrency at its earliest time.
    running_change = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    minute_stats = (
        net_changes.select("*", window_start("at", "1 minute").alias("minute"))
        .withColumn(
            "mark",
            F.when(F.col("is_start"), F.struct((-running_change).alias("depth"), "at")),
        )
        .groupBy("minute")
        .agg(F.sum("change").alias("change"), F.min("mark").alias("mark"))
        .withColumn("day", F.col("minute").cast("date"))
    )
    hour_window = Window.partitionBy("day", F.hour("minute")).orderBy("minute")
    opening_concurrency = F.sum("change").over(hour_window) - F.col("change")
    return (
        minute_stats.select(
            "day", (F.col("mark.depth") - opening_concurrency).alias("depth"), "mark.at"
        )
        .filter(F.col("at").isNotNull())
        .groupBy("day")
        .agg(F.min(F.struct("depth", "at")).alias("mark"))
        .select(
            "day",
            (-F.col("mark.depth")).alias("peak"),
            F.col("mark.at").alias("peak_at"),
        )
    )


def _filter_peak_candidates(changes: DataFrame) -> DataFrame:
    """Keep the changes within ``_candidate_peak_intervals``, seeding each interval with its opening concurrency.

    Seeding makes the hours independent. The time range bounds the number of intervals, so they are written as a
    single file; with many files, the footers would be larger than the data.
    """
    peak_intervals = materialize(
        _candidate_peak_intervals(changes).repartition(1), "peak-stretches"
    )
    event_time = F.col("at")

    # Spark's join hash table uses far less memory with an integer key than with a date.
    same_day = F.unix_date(event_time.cast("date")) == F.unix_date("day")
    return (
        changes.join(
            peak_intervals,
            same_day & (event_time >= F.col("since")) & (event_time < F.col("until")),
        )
        .select("at", "change", "is_start")
        .union(peak_intervals.select("since", "opening", F.lit(False)))
    )


def _candidate_peak_intervals(changes: DataFrame) -> DataFrame:
    """Return at most one range of minutes per hour that could contain a daily peak, with its ``opening`` concurrency.

    Concurrency at a minute's last start is at least that minute's closing concurrency, so the highest such value is
    a lower bound on the daily peak. A minute's upper bound is its closing concurrency plus the spans that end in it.
    """
    change = F.col("change")
    is_start = F.col("is_start")
    closing = F.col("closing")
    day = F.col("minute").cast("date")
    day_window = Window.partitionBy("day")

    # The day and hour are added after the shuffle, and the windows and hourly aggregation share a single sort.
    minute_stats = (
        changes.select("*", window_start("at", "1 minute").alias("minute"))
        .groupBy("minute")
        .agg(
            F.sum(change).alias("change"),
            F.count_if(change < 0).alias("ends"),
            F.max(is_start).alias("is_start"),
        )
        .repartition(day)
        .select("*", day.alias("day"), window_start("minute", "1 hour").alias("hour"))
        .withColumn("closing", F.sum(change).over(day_window.orderBy("hour", "minute")))
    )
    interval_start = F.struct(
        F.col("minute").alias("since"), (closing - change).alias("opening")
    )
    return (
        minute_stats.filter(is_start)
        .withColumn("least_peak", F.max(closing).over(day_window))
        .filter(closing + F.col("ends") >= F.col("least_peak"))
        .groupBy("day", "hour")
        .agg(
            F.min(interval_start).alias("beginning"),
            (F.max("minute") + interval(timedelta(minutes=1))).alias("until"),
        )
        .select("day", "beginning.*", "until")
    )


def merge_overlapping(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping spans into chains: ``keys, start, end, span_count``.

    Spans that only share an endpoint are not merged. Keys must not be null, and spans may have any positive length.
    """
    spans_by_start = (
        spans.groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("span_count"))
        .withColumn("day", F.col("start").cast("date"))
    )
    segments = _merge_within_days(
        spans_by_start.join(_max_end_from_prior_days(spans, keys), ["day", *keys]), keys
    )

    # Only a day's first and last segments can merge across days; the rest stay in a per-day partition ("lane").
    is_last_of_day = F.col("start") == F.max("start").over(
        Window.partitionBy("day", *keys)
    )
    partition_key = F.when(F.col("chain").isNotNull() & ~is_last_of_day, F.col("day"))
    return (
        segments.withColumn("lane", partition_key)
        .withColumn(
            "chain",
            F.max("chain").over(Window.partitionBy("lane", *keys).orderBy("start")),
        )
        .groupBy("lane", *keys, "chain")
        .agg(*_span_aggregates())
        .drop("lane", "chain")
    )


def _max_end_from_prior_days(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, per key and day, the latest end of any span that started on an earlier day."""
    prior_days_window = (
        Window.partitionBy(*keys).orderBy("day").rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        spans.groupBy(F.col("start").cast("date").alias("day"), *keys)
        .agg(F.max("end").alias("end"))
        .select("day", *keys, F.max("end").over(prior_days_window).alias("carried"))
    )


def _merge_within_days(spans_by_start: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge spans within each day. ``chain`` is a segment's start, or null if it continues an earlier day's chain."""
    day_window = Window.partitionBy("day", *keys).orderBy("start")
    max_prior_end = F.greatest(
        "carried", F.max("end").over(day_window.rowsBetween(*_PRECEDING_ROWS))
    )
    return (
        spans_by_start.withColumn(
            "chain",
            F.when(
                max_prior_end.isNull() | (F.col("start") >= max_prior_end),
                F.col("start"),
            ),
        )
        .withColumn("chain", F.max("chain").over(day_window))
        .groupBy("day", *keys, "chain")
        .agg(*_span_aggregates())
    )


def activity_spans(
    events: DataFrame, keys: Sequence[str], time_column: str, max_gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and ``max_gap`` tumbling window, which cannot contain a session break."""
    return (
        events.groupBy(
            *keys, F.window(time_column, f"{int(max_gap.total_seconds())} seconds")
        )
        .agg(
            F.min(time_column).alias("start"),
            F.max(time_column).alias("end"),
            F.count("*").alias("span_count"),
        )
        .drop("window")
    )


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge ``activity_spans`` and existing sessions wherever the inactivity gap is at most ``max_gap``."""
    key_window = Window.partitionBy(*keys).orderBy("start")
    gap = F.col("start") - F.max("end").over(key_window.rowsBetween(*_PRECEDING_ROWS))
    return (
        spans.withColumn(
            "session", F.when(gap.isNull() | (gap > interval(max_gap)), F.col("start"))
        )
        .withColumn("session", F.max("session").over(key_window))
        .groupBy(*keys, "session")
        .agg(*_span_aggregates())
        .drop("session")
    )


def _span_aggregates() -> list:
    return [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("span_count").alias("span_count"),
    ]
