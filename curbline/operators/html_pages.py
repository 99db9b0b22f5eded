"""Extract year headings and year-section links from HTML index pages.

This is the only per-row step that runs in Python: the pages are not XML, and no built-in function handles
nested ``div`` elements or decodes entities. Pages arrive in Arrow batches and are scanned once, in linear
time; the regex itself skips everything except ``div`` and ``a`` tags and the boundaries of inline SVG and MathML.

Each task holds only a few megabytes of pages in memory, regardless of input size. To ensure this,
``spark.sql.execution.arrow.maxBytesPerBatch`` is set unless the session already configures it.
"""

import re
import sys
from collections.abc import Callable, Iterator
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from curbline.session import use_small_batches

# Pickle this module by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The publisher's markup for a year's heading and its section of links.
HEADING_CLASSES = ["faq-questions", "collapsed"]
HEADING_YEAR = re.compile(r"faq(20[0-9]{2})")
SECTION_CLASS = "faq-answers"
SECTION_YEAR = re.compile(r"faq([0-9]{4})")

# Cap the buffer, since links and headings take several times more memory as Python objects than in Arrow.
_MAX_BUFFERED_ITEMS = 10_000

_WHITESPACE = "\t\n\f\r "
_TAG_NAME_END = rf"(?=[{_WHITESPACE}/>])"
_ATTRIBUTE_NAME = rf"[^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*"
_EQUALS = rf"[{_WHITESPACE}]*=[{_WHITESPACE}]*"
_VALUE = rf""""[^"]*"?|'[^']*'?|[^{_WHITESPACE}>]*"""
_ATTRIBUTES = rf"(?:[{_WHITESPACE}/]+|{_ATTRIBUTE_NAME}(?:{_EQUALS}(?:{_VALUE}))?)*+"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*>?"
_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII

# After "<!--", a script may contain a nested script whose end tag does not close the outer one.
_SCRIPT_END = rf"</script{_TAG_NAME_END}"
_IN_ESCAPE = rf"(?!-->|{_SCRIPT_END})."
_ESCAPE = rf"<!(?=--)(?:<script{_TAG_NAME_END}(?:{_IN_ESCAPE})*+(?:{_SCRIPT_END})?|{_IN_ESCAPE})*+"
_TEXT_ELEMENTS = "style|title|textarea|xmp|iframe|noembed|noframes"
_DECODED_TEXT_ELEMENTS = ("title", "textarea")
_FOREIGN = "svg|math"


def _markup_pattern(foreign: bool) -> str:
    """Build a regex for any comment, tag or raw text element. In SVG and MathML, such elements may be self-closing."""
    start_tag_suffix = _TAG_NAME_END + _ATTRIBUTES + ("(?<!/)>" if foreign else ">")
    end_tags = f"(?P=element)|{_FOREIGN}" if foreign else "(?P=element)"
    script = rf"<script{start_tag_suffix}(?P<script>(?:[^<]+|{_ESCAPE}|(?!{_SCRIPT_END})<)*+)"
    text_element = rf"<(?P<element>{_TEXT_ELEMENTS}){start_tag_suffix}(?P<text>.*?)(?=</(?:{end_tags}){_TAG_NAME_END}|\Z)"
    return rf"{_COMMENT}|{script}|{text_element}|</?[a-z][^{_WHITESPACE}/>]*{_ATTRIBUTES}>?"


def _tag_pattern(names: str) -> str:
    return rf"<(?P<tag>{names}){_TAG_NAME_END}(?P<attributes>{_ATTRIBUTES})(?P<end>>)?"


# Each list below holds two patterns: one for HTML and one for foreign content (SVG or MathML).
_TARGET_TAGS = f"/?(?:div|{_FOREIGN})|a"
_ANY_MARKUP = [
    re.compile(
        f"{_tag_pattern(f'/?(?:{_FOREIGN})')}|{_markup_pattern(foreign)}", _FLAGS
    )
    for foreign in (False, True)
]
_NEXT_TARGET_TAG = [
    re.compile(
        rf"(?>[^<]+|(?!<(?:{_TARGET_TAGS}){_TAG_NAME_END})(?:{_markup_pattern(foreign)}|<))*(?:{_tag_pattern(_TARGET_TAGS)})?",
        _FLAGS,
    )
    for foreign in (False, True)
]
_ATTRIBUTE = re.compile(rf"({_ATTRIBUTE_NAME})(?:{_EQUALS}({_VALUE}))?")
_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_CLASS = re.compile(rf"[^{_WHITESPACE}]+")


def with_links(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``links``: every ``a`` with an ``href`` in the page's first section for each year.

    ``position`` is the index within the section, and ``is_repeat`` flags an ``href`` already seen in that section.
    """
    ddl_type = "array<struct<year: int, position: int, title: string, href: string, is_repeat: boolean>>"
    return _replace_html(pages, "links", ddl_type, section_links)


def with_headings(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``headings``: the year and the trimmed text of every year heading."""
    return _replace_html(
        pages, "headings", "array<struct<year: int, heading: string>>", year_headings
    )


def _replace_html(
    pages: DataFrame,
    output_column: str,
    ddl_type: str,
    extract: Callable[[str], Iterator],
) -> DataFrame:
    spark_type = DataType.fromDDL(ddl_type)
    arrow_type = to_arrow_type(spark_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, item_count = [], 0
            for page_count, page in enumerate(batch["html"], 1):
                buffer.append(list(extract(page.as_py() or "")))
                item_count += len(buffer[-1])
                if item_count >= _MAX_BUFFERED_ITEMS or page_count == len(batch):
                    chunk = batch.slice(page_count - len(buffer), len(buffer))
                    yield chunk.append_column(
                        output_column, pa.array(buffer, arrow_type)
                    ).drop_columns("html")
                    buffer, item_count = [], 0

    use_small_batches(pages.sparkSession)
    return pages.mapInArrow(
        parse_batches,
        StructType(list(pages.drop("html").schema)).add(output_column, spark_type),
    )


def section_links(page: str) -> Iterator[tuple]:
    """Yield a page's year-section links. An unclosed section extends to the end, including any later sections."""
    depth = 0
    open_sections = []
    link_counts = {}
    seen = set()
    for tag, attributes, _ in _iter_div_and_link_tags(page):
        if tag == "div":
            depth += 1
            year = _parse_year(SECTION_YEAR, attributes.get("id"))
            if (
                year is not None
                and year not in link_counts
                and SECTION_CLASS in _parse_classes(attributes)
            ):
                link_counts[year] = 0
                open_sections.append((depth, year))
        elif tag == "/div":
            if open_sections and open_sections[-1][0] == depth:
                open_sections.pop()
            depth -= 1
        elif (href := attributes.get("href")) is not None:
            for _, year in open_sections:
                yield year, link_counts[year], attributes.get("title"), href, (
                    year,
                    href,
                ) in seen
                link_counts[year] += 1
                seen.add((year, href))


def year_headings(page: str) -> Iterator[tuple[int, str]]:
    """Yield ``(year, text)`` for each year heading on a page."""
    open_divs = []
    for tag, attributes, match in _iter_div_and_link_tags(page):
        if tag == "div":
            is_heading = _parse_classes(attributes) == HEADING_CLASSES
            open_divs.append(
                (
                    is_heading
                    and _parse_year(HEADING_YEAR, attributes.get("data-answer")),
                    match.end(),
                )
            )
        elif tag == "/div" and open_divs:
            year, start = open_divs.pop()
            if year:
                yield year, _extract_text(page[start : match.end()])
    yield from (
        (year, _extract_text(page[start:])) for year, start in open_divs if year
    )


def _iter_div_and_link_tags(
    page: str,
) -> Iterator[tuple[str, dict[str, str], re.Match]]:
    """Yield complete ``div``, ``/div`` and ``a`` tags in document order. Duplicate attributes keep the first value."""
    for match in _scan(page, _NEXT_TARGET_TAG):
        if match["end"] and match["tag"].lower() in ("div", "/div", "a"):
            raw_attributes = reversed(_ATTRIBUTE.findall(match["attributes"]))
            yield match["tag"].lower(), {
                name.lower(): _parse_attribute_value(value)
                for name, value in raw_attributes
            }, match


def _scan(page: str, patterns: list[re.Pattern]) -> Iterator[re.Match]:
    """Yield successive matches, using the second pattern inside ``svg`` or ``math`` and the first elsewhere."""
    position, foreign_depth = 0, 0
    while position < len(page) and (
        match := patterns[foreign_depth > 0].search(page, position)
    ):
        tag = (match["tag"] or "").lower()
        position = match.end()
        if tag in ("svg", "math") and not match["attributes"].endswith("/"):
            foreign_depth += 1
        elif tag in ("/svg", "/math") and foreign_depth:
            foreign_depth -= 1
        yield match


def _parse_attribute_value(raw_value: str) -> str:
    """Unquote and decode an attribute value. Unlike in text, ``&copy=1`` in a query string is not an entity."""
    value = raw_value[1:-1] if raw_value.startswith(('"', "'")) else raw_value
    if "&" not in value:
        return value
    return _ENTITY.sub(
        lambda match: (
            _decode(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]
        ),
        value,
    )


def _extract_text(fragment: str) -> str:
    parts, position = [], 0
    for markup in _scan(fragment, _ANY_MARKUP):
        content = markup["script"] or markup["text"] or ""
        has_entities = (markup["element"] or "").lower() in _DECODED_TEXT_ELEMENTS
        parts += [
            _decode(fragment[position : markup.start()]),
            _decode(content) if has_entities else content,
        ]
        position = markup.end()
    return "".join([*parts, _decode(fragment[position:])]).strip(_WHITESPACE)


def _decode(text: str) -> str:
    """Decode HTML entities, first replacing oversized numeric references that would make ``unescape`` raise."""
    return unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))


def _parse_classes(attributes: dict[str, str]) -> list[str]:
    return _CLASS.findall(attributes.get("class", ""))


def _parse_year(pattern: re.Pattern, value: str | None) -> int | None:
    match = pattern.fullmatch(value or "")
    return int(match[1]) if match else None
