"""Slow reference parser for index pages, built on the standard library's HTML parser."""

import re
from collections import Counter
from html.parser import HTMLParser

from curbline.services import SERVICES
from tests.support import read_table_rows


class ParsedPage(HTMLParser):
    """An index page parsed into ``links`` (year, position, title, href) and ``headings`` (year, text)."""

    def __init__(self, html: str | None):
        super().__init__()
        self.links = []
        self._divs = []
        self._open = []
        self._sections = {}
        self._positions = Counter()
        self.feed(html or "")
        self.close()
        self.headings = [
            (int(div["data-answer"][3:]), div["text"].strip(" \t\n\r\f"))
            for div in self._divs
            if div["classes"] == ["faq-questions", "collapsed"]
            and re.fullmatch(r"faq20\d\d", div["data-answer"])
        ]

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if tag == "div":
            classes = attributes.get("class", "").split()
            div = {
                "id": "",
                "data-answer": "",
                **attributes,
                "classes": classes,
                "text": "",
            }
            self._divs.append(div)
            self._open.append(div)
            if "faq-answers" in div["classes"] and re.fullmatch(r"faq\d{4}", div["id"]):
                self._sections.setdefault(int(div["id"][3:]), div)
        elif tag == "a" and "href" in attributes:
            for year, section in self._sections.items():
                if any(div is section for div in self._open):
                    self.links.append(
                        (
                            year,
                            self._positions[year],
                            attributes.get("title"),
                            attributes["href"],
                        )
                    )
                    self._positions[year] += 1

    def handle_endtag(self, tag):
        if tag == "div" and self._open:
            self._open.pop()

    def handle_data(self, data):
        for div in self._open:
            div["text"] += data

    def wanted_links(self) -> list[tuple]:
        """Return (service, year, position, href, file name) for links matching a service's title and years."""
        return [
            (service.name, year, position, href, (href.split("/")[4:] or [None])[0])
            for year, position, title, href in self.links
            for service in SERVICES
            if title == service.title and year in service.years
        ]


def load_snapshots(data_dir: str) -> list[tuple[dict, ParsedPage]]:
    """Return each ``index_pages`` row with its parsed page, oldest first."""
    rows = sorted(
        read_table_rows(data_dir, "index_pages"),
        key=lambda row: (row["fetched_at"], row["page_id"]),
    )
    return [(row, ParsedPage(row["html"])) for row in rows]
