"""Visible text and links of an HTML page.

The per-page work uses the standard library's ``html.parser`` and ``urllib.parse.urljoin``.
Spark handles everything before (choosing pages) and after (tokens, counts, link joins).
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Elements whose whole content is invisible: their text is dropped and their links ignored.
HIDDEN_ELEMENTS = frozenset({"script", "style", "noscript"})
# Elements that never hold others, so they are never open.
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACES = re.compile(r"\s+")
#: An address with a scheme of its own is not relative to any page and stays as it is written.
_ABSOLUTE = re.compile(r"\s*[A-Za-z][A-Za-z0-9+.-]*:")

PAGE_SCHEMA = StructType(
    [StructField("text", StringType()), StructField("links", ArrayType(StringType()))]
)


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.counts: Counter[str] = Counter()
        self.hidden = -1  # place of the open hidden element in self.open
        self.chunks: list[str] = []
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag not in VOID_ELEMENTS:
            if tag in HIDDEN_ELEMENTS and self.hidden < 0:
                self.hidden = len(self.open)
            self.open.append(tag)
            self.counts[tag] += 1
        if tag == "a" and self.hidden < 0:
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append(value or "")
                    break

    def handle_endtag(self, tag):
        if not self.counts[tag]:
            return  # closes nothing
        closed = ""
        while closed != tag:  # what is still open inside closes with it
            closed = self.open.pop()
            self.counts[closed] -= 1
        if len(self.open) <= self.hidden:
            self.hidden = -1

    def handle_data(self, data):
        if self.hidden < 0:
            self.chunks.append(data)


def parse_page(url: str | None, html: str | None) -> tuple[str, list[str]]:
    """(visible text with white space collapsed, resolved hrefs in document order)."""
    parser = _PageParser()
    parser.feed(html or "")
    parser.close()
    text = _SPACES.sub(" ", "".join(parser.chunks)).strip()
    links = []
    for href in parser.hrefs:
        try:
            links.append(href if _ABSOLUTE.match(href) else urljoin(url or "", href))
        except ValueError:  # not a valid address: it stays as it is written
            links.append(href)
    return text, links


# Arrow would hand a worker thousands of pages at once, whatever their size; a plain UDF gets a few at a time.
_parse_page = F.udf(parse_page, PAGE_SCHEMA, useArrow=False)


def page_struct(url: Column | str, html: Column | str) -> Column:
    """struct<text, links> of the page ``html`` located at ``url``."""
    return _parse_page(url, html)
