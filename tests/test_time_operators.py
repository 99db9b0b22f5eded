"""Test the time-bucketed operators against brute-force pairwise comparisons.

Timestamps lie on a coarse grid with one microsecond of jitter, so many fall on or near a bucket boundary or threshold.
"""

import random
from collections import Counter
from datetime import timedelta

import pytest

from curbline.operators import fleet, intervals, time_joins
from tests.support import assert_rows_equal, at, create_df

EVENTS_SCHEMA = "key int, at timestamp_ntz"
SPANS_SCHEMA = "key int, start timestamp_ntz, end timestamp_ntz"


@pytest.fixture(params=["1969-12-31 22:00", "2021-03-13 23:00"])
def random_events(request):
    rng = random.Random(request.param)

    def generate_events(count: int, step_seconds: int, num_steps: int) -> list[tuple]:
        offsets = (
            timedelta(
                seconds=step_seconds * rng.randrange(num_steps),
                microseconds=rng.choice([0, 0, 0, 1, -1]),
            )
            for _ in range(count)
        )
        return [
            (rng.choice([1, 1, 2]), at(request.param) + offset) for offset in offsets
        ]

    return generate_events


def get_event_offsets_seconds(events: list[tuple], key: int, probe_time) -> list[float]:
    return [
        (event_time - probe_time).total_seconds()
        for event_key, event_time in events
        if event_key == key
    ]


def merge_spans(spans: list[tuple], should_merge) -> list[tuple]:
    """Return the connected components of the spans as (key, start, end, size) tuples."""
    groups = []
    for span in spans:
        connected = [
            group
            for group in groups
            if any(span[0] == other[0] and should_merge(span, other) for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            sum(connected, [span])
        ]
    return [
        (group[0][0], min(s[1] for s in group), max(s[2] for s in group), len(group))
        for group in groups
    ]


@pytest.mark.parametrize("tolerance", [0, 60])
def test_count_nearby(spark, random_events, tolerance):
    probes = random_events(500, 60, 300)
    events = random_events(500, 60, 300)
    gaps_by_probe = {
        probe: [
            abs(gap)
            for gap in get_event_offsets_seconds(events, *probe)
            if abs(gap) <= tolerance
        ]
        for probe in probes
    }
    null_rows = [(None, probes[0][1]), (1, None)]
    input_dfs = create_df(spark, EVENTS_SCHEMA, probes + null_rows), create_df(
        spark, EVENTS_SCHEMA, events + null_rows
    )
    assert_rows_equal(
        time_joins.count_nearby(*input_dfs, ["key"], "at", tolerance),
        [
            (*probe, len(gaps), min(gaps))
            for probe, gaps in gaps_by_probe.items()
            if gaps
        ],
    )


def test_time_to_next_event(spark, random_events):
    probes = random_events(500, 1800, 100)
    events = random_events(80, 1800, 100)
    null_rows = [(None, probes[0][1]), (1, None)]
    input_dfs = create_df(spark, EVENTS_SCHEMA, probes + null_rows), create_df(
        spark, EVENTS_SCHEMA, events + null_rows
    )
    assert_rows_equal(
        time_joins.time_to_next_event(*input_dfs, ["key"], "at", 3600),
        [
            (
                *probe,
                count,
                min(
                    (
                        gap
                        for gap in get_event_offsets_seconds(events, *probe)
                        if 0 < gap <= 3600
                    ),
                    default=None,
                ),
            )
            for probe, count in Counter(probes).items()
        ],
    )


@pytest.mark.parametrize("horizon", [1, 7001, 30 * 86400])
def test_time_to_next_event_with_varying_horizons(spark, random_events, horizon):
    probes = random_events(300, horizon / 4, 200)
    events = random_events(60, horizon / 4, 200)
    assert_rows_equal(
        time_joins.time_to_next_event(
            create_df(spark, EVENTS_SCHEMA, probes),
            create_df(spark, EVENTS_SCHEMA, events),
            ["key"],
            "at",
            horizon,
        ),
        [
            (
                *probe,
                count,
                min(
                    (
                        gap
                        for gap in get_event_offsets_seconds(events, *probe)
                        if 0 < gap <= horizon
                    ),
                    default=None,
                ),
            )
            for probe, count in Counter(probes).items()
        ],
    )


@pytest.mark.parametrize(
    "day", ["0001-01-02", "1969-12-31", "1970-01-01", "9999-12-31"]
)
def test_time_to_next_event_with_duplicates_and_nulls_at_bucket_boundary(spark, day):
    before, boundary, after = (
        at(day) + timedelta(microseconds=offset) for offset in (-1, 0, 1)
    )
    null_rows = [(None, before), (None, after), (1, None), (None, None)]
    probes = [
        (1, before),
        (1, boundary),
        (1, boundary),
        (1, after),
        (2, before),
        (3, before),
    ]
    events = [
        (1, boundary),
        (1, boundary),
        (1, boundary + timedelta(hours=1)),
        (2, after),
        (3, boundary + timedelta(hours=1)),
    ]
    input_dfs = create_df(spark, EVENTS_SCHEMA, probes + null_rows), create_df(
        spark, EVENTS_SCHEMA, events + null_rows
    )
    assert_rows_equal(
        time_joins.time_to_next_event(*input_dfs, ["key"], "at", 3600),
        [
            (1, before, 1, 0.000001),
            (1, boundary, 2, 3600.0),
            (1, after, 1, 3599.999999),
            (2, before, 1, 0.000002),
            (3, before, 1, None),
        ],
    )


def test_time_to_next_event_with_empty_input(spark):
    row = (1, at("2021-01-01"))
    single_row_df = create_df(spark, EVENTS_SCHEMA, [row])
    empty_df = create_df(spark, EVENTS_SCHEMA, [])
    assert_rows_equal(
        time_joins.time_to_next_event(single_row_df, empty_df, ["key"], "at", 3600),
        [(*row, 1, None)],
    )
    assert_rows_equal(
        time_joins.time_to_next_event(empty_df, single_row_df, ["key"], "at", 3600), []
    )


def test_daily_peaks(spark, random_events):
    rng = random.Random(1)
    start_events = random_events(200, 3600, 150) + random_events(200, 20, 500)
    spans = [
        (key, start, start + timedelta(seconds=rng.choice([20, 40, 3600, 86400])))
        for key, start in start_events
    ]
    peaks = {}
    for _, timestamp in sorted(start_events, key=lambda event: event[1]):
        active_count = sum(start <= timestamp < end for _, start, end in spans)
        if active_count > peaks.get(timestamp.date(), (0,))[0]:
            peaks[timestamp.date()] = active_count, timestamp
    assert_rows_equal(
        intervals.daily_peaks(create_df(spark, SPANS_SCHEMA, spans)),
        [(day, *peak) for day, peak in peaks.items()],
    )


@pytest.mark.parametrize(
    ("spans", "peaks"),
    [
        pytest.param([], [], id="no trips"),
        pytest.param(
            [
                (None, "1 10:00"),
                ("1 10:00", None),
                (None, None),
                ("1 10:00", "1 10:00"),
                ("1 10:00", "2 10:00:01"),
            ],
            [],
            id="no usable trips",
        ),
        pytest.param(
            [("1 08:00", "1 09:00")] * 2 + [("1 10:00:10", "1 10:00:20")] * 3,
            [(3, "1 10:00:10")],
            id="repeated trips that end within their minute",
        ),
        pytest.param(
            [("1 08:00:10", "1 08:00:20"), ("1 10:00", "1 11:00")],
            [(1, "1 08:00:10")],
            id="a brief peak that is equalled later",
        ),
        pytest.param(
            [("1 07:00", "1 09:00"), ("1 08:10", "1 08:20")]
            + [("1 08:59:59.999999", "1 09:00")] * 2,
            [(3, "1 08:59:59.999999")],
            id="the last instant of an hour",
        ),
        pytest.param(
            [("1 08:00", "1 08:20")] * 2 + [("1 08:40:10", "1 08:40:20")] * 3,
            [(3, "1 08:40:10")],
            id="drop-offs between two possible peaks",
        ),
        pytest.param(
            [("1 23:00", "2 01:00")] * 3 + [("2 10:00", "3 00:30")],
            [(3, "1 23:00"), (1, "2 10:00")],
            id="more trips at midnight than at any pickup",
        ),
        pytest.param(
            [
                ("1 23:00", "2 00:00:30"),
                ("1 23:30", "2 00:00"),
                ("2 00:00:10", "2 00:00:20"),
            ]
            + [("2 10:00", "2 11:00")] * 2,
            [(2, "1 23:30"), (2, "2 00:00:10")],
            id="a peak in the first minute of a day",
        ),
    ],
)
def test_peak_concurrency_finds_peaks_masked_by_minute_aggregates(spark, spans, peaks):
    def parse_january_time(day_time: str | None):
        return day_time and at(f"2021-01-0{day_time}")

    trips = [
        (parse_january_time(start), parse_january_time(end)) for start, end in spans
    ]
    assert_rows_equal(
        fleet.peak_concurrency(
            create_df(
                spark,
                "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz",
                trips,
            )
        ),
        [
            (parse_january_time(time).date(), peak, parse_january_time(time))
            for peak, time in peaks
        ],
    )


def test_merge_overlapping(spark, random_events):
    rng = random.Random(2)
    duration_hours = [1] * 40 + [2] * 10 + [5] * 5 + [80]
    start_events = random_events(400, 3600, 900)
    spans = [
        (key, start, start + timedelta(hours=rng.choice(duration_hours)))
        for key, start in start_events
    ]
    assert_rows_equal(
        intervals.merge_overlapping(create_df(spark, SPANS_SCHEMA, spans), ["key"]),
        merge_spans(
            spans, lambda left, right: left[1] < right[2] and right[1] < left[2]
        ),
    )


def test_incremental_sessionization_matches_single_batch(spark, random_events):
    gap = timedelta(hours=3)
    events = random_events(300, 3600, 500)
    batch_dfs = create_df(spark, EVENTS_SCHEMA, events[:150]), create_df(
        spark, EVENTS_SCHEMA, events[150:]
    )
    first_df, second_df = (
        intervals.activity_spans(batch_df, ["key"], "at", gap) for batch_df in batch_dfs
    )
    assert_rows_equal(
        intervals.merge_sessions(
            intervals.merge_sessions(first_df, ["key"], gap).union(second_df),
            ["key"],
            gap,
        ),
        merge_spans(
            [(key, time, time) for key, time in events],
            lambda left, right: abs(left[1] - right[1]) <= gap,
        ),
    )
