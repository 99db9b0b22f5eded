"""Small synthetic test tables with a high density of edge cases.

Timestamps cluster around midnight, year boundaries, the daylight saving gap and exact query thresholds.
Values include NaN, infinities and nulls; each trip table is skewed by one heavily duplicated trip; files have
unusual names; and the yellow layouts are mixed within year partitions and even within source files.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from curbline import layouts
from curbline.services import SERVICES
from tests.support import INF, NAN, create_arrow_table, at

EDGE_CASE_TIMESTAMPS = [
    *map(
        at,
        [
            "2021-03-14 02:30",
            "2021-11-07 01:30",
            "2019-12-31 23:59",
            "2020-02-29 00:00",
            "2024-12-31 23:00",
        ],
    ),
    *map(
        at,
        [
            "1969-12-31 23:59",
            "2088-01-24 18:00",
            "2020-03-14 11:00",
            "2024-10-30 08:00",
            "2024-11-02 08:00",
        ],
    ),
]
WEEKLY_TIMESTAMPS = [
    at("2021-03-14 12:00") + timedelta(weeks=week) for week in range(-5, 6)
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    0.5,
    1,
    59,
    60,
    60.000001,
    61,
    120,
    1800,
    3599.5,
    3600,
    3601,
    86400,
    86400.25,
    300000,
    -60,
]
MALFORMED_TIMESTAMPS = [
    *[
        "null",
        "",
        " 2009-01-04 02:52:00",
        "2009-01-04",
        "2009-02-30 00:00:00",
        "2009-1-4 02:52:00",
        "2009",
    ],
    *[
        "2009-01-04 24:00:00",
        "2009-01-04 02:52:60",
        "2009-01-04T02:52:00",
        "2009-01-04 junk",
        "01/04/2009 02:52",
    ],
    *[
        "0000-01-01 00:00:00",
        "2009-01-04\n",
        "2009-01-04 02:52:00\n",
        "2009-01-04 02:52:00.5",
    ],
]
NUMERIC_VALUES = [
    0.0,
    0.25,
    1.0,
    1.25,
    1.254,
    2.0,
    7.5,
    12.0,
    100.0,
    100.5,
    640.0,
    -3.0,
    NAN,
    INF,
    -INF,
]
STRING_VALUES = {
    "base_num": [
        "K1",
        "K1",
        "K1",
        "k1",
        " K1 ",
        "\tK1",
        "K2",
        "",
        "  ",
        "null",
        "k-ü",
        "K-Ü",
        "x" * 1000,
    ],
    "license_num": ["HX1", "HX1", "HX1", "HX2", "hx1", ""],
    "flag": ["Y", "Y", "Y", "y", " Y ", "N", "n", "", " ", "Yes"],
    "payment_type": [
        "Credit",
        " cash ",
        "NO CHARGE",
        "Dispute",
        "3",
        " -7 ",
        "1.5",
        "voucher",
        "",
        "9" * 30,
    ],
}
SOURCE_FILES = [
    *[(2021, "trips_2021-03.parquet")] * 4,
    *[
        (2021, "trips_2021-11.parquet"),
        (2019, "trips_2019-12.parquet"),
        (2020, "trips_2019-12.parquet"),
    ],
    *[(2020, "2020-03 é+b%41=[c]*{d}?#.parquet"), (2020, "~6162")],
    *[
        (2024, "a_2024-12.parquet"),
        (2025, "trips_2025-13.parquet"),
        (2019, "_2020-02 a+b%41=[c]*.parquet"),
    ],
    *[(2019, "día/2088-01.parquet"), (2019, ""), (2008, "trips_1969-12.parquet")],
]
GRID_ORIGIN = (-41.2, 33.1)


def write(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    rng = random.Random(seed)
    trips = {layout: _generate_trips(layout, rng) for layout in layouts.TRIP_LAYOUTS}
    tables = {
        layout.table: create_arrow_table(layout.schema, rows)
        for layout, rows in trips.items()
    }
    tables["hv_reissued_trips"] = create_arrow_table(
        layouts.DOWNLOADS_SCHEMA, _generate_downloads(trips[layouts.HV_TRIPS], rng)
    )
    tables["index_pages"] = create_arrow_table(
        layouts.PAGES_SCHEMA, _generate_pages(rng)
    )
    tables["taxi_zones"] = _build_zones()
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_trips(layout: layouts.TripLayout, rng: random.Random) -> list[dict]:
    rows = [
        _generate_trip(layout, rng)
        for _ in range(900 if layout is layouts.HV_TRIPS else 250)
    ]
    rows += (
        [{}]
        + rng.sample(rows, 40)
        + [_generate_trip(layout, rng, null_share=0)] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return [
        row | dict(zip(("source_year", "source_file"), rng.choice(SOURCE_FILES)))
        for row in rows
    ]


def _generate_trip(
    layout: layouts.TripLayout, rng: random.Random, null_share: float = 0.06
) -> dict:
    pickup = rng.choice(
        rng.choice([EDGE_CASE_TIMESTAMPS, EDGE_CASE_TIMESTAMPS, WEEKLY_TIMESTAMPS])
    ) + timedelta(seconds=rng.choice(OFFSET_SECONDS))

    def generate_value(name: str, dtype: str):
        if name.endswith("datetime"):
            offset = timedelta(seconds=rng.choice(OFFSET_SECONDS))
            timestamp = (
                pickup
                if "pickup" in name
                else pickup + offset if "dropoff" in name else pickup - offset
            )
            timestamp_str = rng.choice(
                [f"{timestamp:%Y-%m-%d %H:%M:%S}"] * 30 + MALFORMED_TIMESTAMPS
            )
            return timestamp_str if dtype == "string" else timestamp
        if "_lon" in name or "_lat" in name:
            coordinate = GRID_ORIGIN["_lat" in name] + rng.uniform(-0.002, 0.022)
            return rng.choice([coordinate] * 20 + [0.0, 0.0, 0.0, 4000.5, NAN, INF])
        if name == "trip_time":
            return rng.choice(
                [-5, 0, 1, 59, 60, 120, 180, 240, 301, 600, 10800, 10801, 2**40]
            )
        if dtype in ("int", "bigint"):
            return rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 0, -1, 999])
        if dtype == "double":
            return rng.choice(NUMERIC_VALUES)
        return rng.choice(
            next(
                (
                    values
                    for suffix, values in STRING_VALUES.items()
                    if name.endswith(suffix)
                ),
                ["1", "VTS", ""],
            )
        )

    dtypes = layouts.column_types(layout.data_schema)
    return {
        name: generate_value(name, dtype)
        for name, dtype in dtypes.items()
        if rng.random() >= null_share
    }


def _generate_downloads(trips: list[dict], rng: random.Random) -> list[dict]:
    versions = [
        (*SOURCE_FILES[0], "2025-05-01"),
        (*SOURCE_FILES[0], "2025-03-01"),
        (*SOURCE_FILES[0], "2025-04-01"),
    ]
    versions += [
        (*SOURCE_FILES[-2], "2025-03-01"),
        (*SOURCE_FILES[-4], "2025-03-01"),
        (2030, "new.parquet", "2025-03-01"),
    ]
    rows = []
    for year, name, fetched_at in versions:
        file_rows = [
            row
            for row in trips
            if (row["source_year"], row["source_file"]) == (year, name)
        ]
        sampled_rows = [row for row in file_rows if rng.random() < 0.8] + rng.sample(
            trips, 10
        )
        rows += [
            row | {"source_year": year, "source_file": name, "fetched_at": fetched_at}
            for row in sampled_rows
        ]
    return rows


def _build_zones() -> pa.Table:
    def build_ring(*vertices):
        return [
            {"lon": GRID_ORIGIN[0] + x / 1000, "lat": GRID_ORIGIN[1] + y / 1000}
            for x, y in vertices
        ]

    concave_ring = build_ring(
        (0, 0), (12, 0), (12, 12), (8, 12), (8, 4), (4, 4), (4, 12), (0, 12)
    )
    self_intersecting_ring = build_ring((12, 0), (20, 10), (20, 0), (12, 10))
    zones = [
        (3, "North", "Twin", "Core", build_ring((2, 2), (18, 3), (17, 19), (1, 18))),
        (1, "North", "Côte, East", "Airport", concave_ring),
        (2, "Unknown", "Twin", "airport", self_intersecting_ring),
        (4, None, None, None, None),
        (5, "South", "Line", "Outer", build_ring((0, 0), (20, 20))),
        (
            0,
            "South",
            "Broken",
            "Outer",
            build_ring((0, 0), (20, 0), (20, 20), (NAN, 20)),
        ),
        (-2, "South", "Gap", "Outer", [*build_ring((0, 0), (20, 0), (20, 20)), None]),
        (7, "South", "Nowhere", "Outer", []),
    ]
    columns = ["location_id", "borough", "zone_name", "service_zone", "boundary"]
    return pa.Table.from_pylist([dict(zip(columns, zone)) for zone in zones])


def _generate_pages(rng: random.Random) -> list[tuple]:
    timestamps = [
        datetime(2024, 1, day, hour, minute)
        for day in (1, 2, 9)
        for hour in (0, 5)
        for minute in (0, 30)
    ]
    urls = ["https://one.example/"] * 4 + [
        "https://ONE.example/",
        "https://two.example/",
    ]
    pages = [generate_random_page(rng) for _ in range(40)] + [
        None,
        "",
        "<h1>503</h1><p>Busy",
    ]
    page_ids = rng.sample(range(-5, 100), len(pages))
    return [
        (page_id, rng.choice(urls), rng.choice(timestamps), page)
        for page_id, page in zip(page_ids, pages)
    ]


def generate_random_page(rng: random.Random) -> str:
    """Generate HTML with mixed quoting and case, inline SVG, tags inside comments and scripts, and unclosed divs."""

    def render_tag(name: str, attributes: dict[str, str | None]) -> str:
        rendered_attrs = []
        for key, value in rng.sample(list(attributes.items()), len(attributes)):
            if value is not None:
                quote = rng.choice(['"', "'", ""] if value.isalnum() else ['"', "'"])
                rendered_attrs.append(
                    f" {rng.choice([key, key.upper()])}={quote}{value}{quote}"
                )
        return f"<{rng.choice([name, name.upper()])}{''.join(rendered_attrs)}>"

    def make_link() -> str:
        titles = [service.title for service in SERVICES] + [
            "Yellow&#32;Taxi Trip Records",
            "yellow taxi",
            "a > b",
            None,
        ]
        names = [
            "trips_2021-03.parquet",
            "b.parquet",
            "c.parquet",
            "d.csv",
            "",
            "e.parquet?a=1&amp;b=2",
            "x/y.parquet",
        ]
        hrefs = [
            f"https://{host}.example/data/{name}" for host in "ab" for name in names
        ]
        href = rng.choice(
            [*hrefs, "", " https://a.example/data/b.parquet ", "/data/b.parquet", None]
        )
        return render_tag("a", {"title": rng.choice(titles), "href": href}) + "file</a>"

    def make_section() -> str:
        classes = rng.choice(
            ["faq-answers"] * 4
            + ["open\tfaq-answers wide", "faq-answers-old", "FAQ-ANSWERS"]
        )
        return render_tag(
            "div",
            {
                "id": f"faq{rng.choice([2021, 2021, 2019, 2013, 2025, 21, 'x'])}",
                "class": classes,
            },
        )

    def make_heading() -> str:
        classes = rng.choice(
            [
                "faq-questions collapsed",
                " faq-questions  collapsed",
                "collapsed faq-questions",
            ]
        )
        start_tag = render_tag(
            "div",
            {
                "data-answer": f"faq{rng.choice([2019, 2021, 1999, 20190])}",
                "class": classes,
            },
        )
        suffixes = [
            "<p>2019</p></div>",
            " \n<div>A &amp; <b>B</b></div>&nbsp; </div>",
            "</div>",
            "",
        ]
        return start_tag + rng.choice(suffixes)

    def make_noise() -> str:
        markup = rng.choice([make_link, make_section, lambda: "</div>"])()
        return rng.choice(
            [
                f"<!-- {markup} -->",
                f"<script>show({markup})</script>",
                "<div>",
                "<abbr href=x>1 < 2",
            ]
        )

    def make_icon() -> str:
        return f"<svg>{rng.choice(['<title/>', '<style />', '<title>a &amp; b</title>'])}<path d='M0 0'/></svg>"

    factories = (
        [make_link] * 8
        + [make_section] * 3
        + [
            make_heading,
            make_icon,
            make_noise,
            make_noise,
            lambda: "</div>",
            lambda: "</DIV >",
        ]
    )
    return "<!DOCTYPE html>" + "".join(rng.choice(factories)() for _ in range(40))
