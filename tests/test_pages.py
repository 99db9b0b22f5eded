"""Test index page parsing and link extraction. All HTML is synthetic, and much of it is deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbline.layouts import PAGES_SCHEMA, TRIP_LAYOUTS
from curbline.operators import html_pages, links
from curbline.plans import pages
from curbline.plans.streams import stream_new_links
from curbline.services import Service
from tests.awkward_tables import generate_random_page
from tests.plain_pages import ParsedPage, load_snapshots
from tests.support import assert_rows_equal, create_df, read_table_rows

SECTION_TAG = '<div class="faq-answers" id="faq2020">'
HEADING_TAG = '<div class="faq-questions collapsed" data-answer="faq2020">'
HTML_FRAGMENTS = [
    "<a href=",
    "</div",
    "<!--",
    "-->",
    "<script>",
    "</script",
    "&#",
    "&#xD800;",
    "9" * 5000,
    *"<>'\"=/ &",
]


@pytest.mark.parametrize(
    ("inside", "hrefs"),
    [
        ("<div><p><a href=a></div><a href=b></div><a href=outside>", ["a", "b"]),
        (f"<a href=a></div>{SECTION_TAG}<a href=second></div>", ["a"]),
        (
            "<a name=top><a href><a href=''><A\nHREF = ' b '/><a/href=c>",
            ["", "", " b ", "c"],
        ),
        ("<a href=first href=second><a data-href=no><area href=no>", ["first"]),
        ("<a title='</div> <a href=no>' href=a><img alt='<a href=no>'>", ["a"]),
        (
            "<a href='?a=1&amp;b=&#50;&copy=3&notation&lt'>",
            ["?a=1&b=2&copy=3&notation<"],
        ),
        (
            "<!-- </div><a href=no> --><!--><a href=a><!-- never closed <a href=no>",
            ["a"],
        ),
        (
            "<SCRIPT>'</scripts><a href=no>'</Script ><textarea><a href=no></textarea><a href=a>",
            ["a"],
        ),
        ("<divider></divider>1 < 2 <3 </ div><a href=a>", ["a"]),
        ("<a href=a><a href='cut > off", ["a"]),
        ("<a href=a><style><a href=no>", ["a"]),
        (
            "<svg><title/><style /><script/></svg><a href=a><MATH><title/></MATH><a href=b>",
            ["a", "b"],
        ),
        ("<svg><svg></svg><title/><title>never closed</svg><a href=a>", ["a"]),
        ("<svg/><svg></svg><title/><a href=no></title><a href=a>", ["a"]),
        (
            '<script><!-- document.write("<script></script><a href=no>") --></script><a href=a>',
            ["a"],
        ),
        (
            "<script><!-- </script><a href=a><script><!--><script></script><a href=b>",
            ["a", "b"],
        ),
        (
            "<script><!--<script>--></script><a href=a><script><!--<script></script></script><a href=b>",
            ["a", "b"],
        ),
        pytest.param(
            f"<a href='&#{'9' * 5000};&#xD800;'>",
            ["\N{REPLACEMENT CHARACTER}" * 2],
            id="no such characters",
        ),
    ],
)
def test_link_extraction_follows_html_parsing_rules(inside, hrefs):
    actual = [
        (position, href)
        for _, position, _, href, _ in html_pages.section_links(SECTION_TAG + inside)
    ]
    assert actual == list(enumerate(hrefs))


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("</div>after", ""),
        (
            " <p>20<b>20</p>\n<div>a &amp;lt; b</div><!-- no -->&nbsp;\t</div>after",
            "2020\na &lt; b\xa0",
        ),
        ("never closed <a href='cut", "never closed"),
        (
            "<textarea>a &amp; <b></textarea><TITLE>&lt;</TITLE><style>&lt;</style></div>",
            "a & <b><&lt;",
        ),
        ("<svg><title/></svg>2020</div>after", "2020"),
    ],
)
def test_heading_includes_all_text_in_div(inside, text):
    assert list(html_pages.year_headings(HEADING_TAG + inside)) == [(2020, text)]


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<a b='",
        "<!--",
        "<script ",
        "<script><!--",
        "<title>",
        "<svg><title/>",
        "<div>",
        "&",
        "<p a=b ",
    ],
)
def test_pathological_pages_are_scanned_in_linear_time(piece):
    start_time = time.process_time()
    assert list(html_pages.section_links(SECTION_TAG + piece * 100_000)) == []
    assert len(list(html_pages.year_headings(HEADING_TAG + piece * 100_000))) == 1
    assert time.process_time() - start_time < 10


@settings(max_examples=200, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_scanner_matches_standard_parser(rng):
    html = generate_random_page(rng)
    assert sorted(link[:4] for link in html_pages.section_links(html)) == sorted(
        ParsedPage(html).links
    )
    assert sorted(html_pages.year_headings(html)) == sorted(ParsedPage(html).headings)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([SECTION_TAG, HEADING_TAG, *HTML_FRAGMENTS])
        | st.text(max_size=3),
        max_size=30,
    )
)
def test_scanner_handles_arbitrary_malformed_html(fragments):
    page = "".join(fragments)
    positions = [position for _, position, *_ in html_pages.section_links(page)]
    assert positions == list(range(len(positions)))
    assert len(list(html_pages.year_headings(page))) <= fragments.count(HEADING_TAG)


def test_manifest_filters_by_given_service_titles_and_years(spark):
    hrefs = ["https://h.example/d/f.parquet", "/short.parquet", "https://h.example/d/"]
    matching_anchors = "".join(f"<a title='Ferry Trips' href={href}>" for href in hrefs)
    html = f"{SECTION_TAG}<a title='Big Ferry Trips' href=x>{matching_anchors}"
    index_pages = create_df(
        spark, PAGES_SCHEMA, [(1, "https://h.example/", "2024-01-01", html)]
    )
    assert links.file_manifest(
        index_pages, [Service("Ferry Trips", 2021, 2024)]
    ).isEmpty()
    assert_rows_equal(
        links.file_manifest(index_pages, [Service("Ferry Trips", 2020, 2020)]).select(
            "position", "file_name", "target_path"
        ),
        [
            (1, "f.parquet", "FerryTrips/2020/f.parquet"),
            (2, None, None),
            (3, "", "FerryTrips/2020/"),
        ],
    )


@pytest.mark.parametrize(
    ("own_limit", "most_bytes"), [(None, 5 << 20), ("8m", 9 << 20)]
)
def test_page_links_limits_arrow_batch_sizes(spark, monkeypatch, own_limit, most_bytes):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if own_limit:
        session.conf.set(config_key, own_limit)
    html = F.concat(
        F.lit(SECTION_TAG + " " * 20_000),
        F.repeat(F.format_string("<a href=%d>", "id"), 100),
    )
    index_pages = (
        session.range(700, numPartitions=1)
        .select("id", F.when(F.col("id") % 7 > 0, html))
        .toDF("page_id", "html")
    )
    oversized_inputs = spark.sparkContext.accumulator(0)
    oversized_outputs = spark.sparkContext.accumulator(0)
    map_in_arrow = type(index_pages).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        def count_oversized_batches(batches):
            for batch in batches:
                oversized_inputs.add(batch.nbytes > most_bytes)
                for output_batch in func([batch]):
                    oversized_outputs.add(len(output_batch["links"].flatten()) > 12_000)
                    yield output_batch

        return map_in_arrow(df, count_oversized_batches, schema)

    monkeypatch.setattr(type(index_pages), "mapInArrow", spy_map_in_arrow)
    counts = links.page_links(index_pages).groupBy("page_id", "href").count()
    assert_rows_equal(
        counts, [(page_id, str(page_id), 100) for page_id in range(700) if page_id % 7]
    )
    assert (oversized_inputs.value, oversized_outputs.value) == (0, 0)
    assert session.conf.get(config_key) == (own_limit or "4m")


def test_year_headings(spark, data_dir):
    expected = [
        (row["page_id"], *heading)
        for row, page in load_snapshots(data_dir)
        for heading in page.headings
    ]
    assert_rows_equal(pages.year_headings(spark, data_dir), expected)


def test_section_links(spark, data_dir):
    expected = [
        (row["page_id"], *link)
        for row, page in load_snapshots(data_dir)
        for link in page.links
    ]
    assert_rows_equal(pages.section_links(spark, data_dir), expected)


def test_file_manifest(spark, data_dir):
    expected = [
        (
            row["page_id"],
            service,
            year,
            position,
            href,
            name,
            None if name is None else f"{service}/{year}/{name}",
        )
        for row, page in load_snapshots(data_dir)
        for service, year, position, href, name in page.wanted_links()
    ]
    assert_rows_equal(pages.file_manifest(spark, data_dir), expected)


def test_pending_downloads(spark, data_dir):
    href_by_file = {
        (service, year, name): href
        for _, page in load_snapshots(data_dir)
        for service, year, _, href, name in reversed(page.wanted_links())
        if name and name.endswith(".parquet")
    }
    downloaded = {
        (layout.service, trip["source_year"], trip["source_file"])
        for layout in TRIP_LAYOUTS
        for trip in read_table_rows(data_dir, layout.table)
    }
    assert_rows_equal(
        pages.pending_downloads(spark, data_dir),
        [(*file, href_by_file[file]) for file in href_by_file.keys() - downloaded],
    )


def test_index_page_changes(spark, data_dir, configure):
    configure("spark.sql.shuffle.partitions", "11")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    latest_by_url, expected = {}, []
    for row, page in load_snapshots(data_dir):
        if current_links := {(year, href) for year, _, _, href in page.links}:
            if row["url"] in latest_by_url:
                previous_id, previous_links = latest_by_url[row["url"]]
                expected += [
                    (
                        row["url"],
                        row["page_id"],
                        previous_id,
                        *link,
                        "added" if link in current_links else "removed",
                    )
                    for link in current_links ^ previous_links
                ]
            latest_by_url[row["url"]] = row["page_id"], current_links
    assert_rows_equal(pages.index_page_changes(spark, data_dir), expected)


def test_download_queue(spark, data_dir):
    links_seen = [
        link for _, page in load_snapshots(data_dir) for link in page.wanted_links()
    ]
    expected = {
        (service, year, href) for service, year, _, href, _ in links_seen if href
    }
    assert_rows_equal(stream_new_links(spark, data_dir), expected)
