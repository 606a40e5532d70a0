"""Parse HTML into a flat array of elements that can be queried with Spark's array functions."""

from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwise.functions.columns import Col

_ELEMENT_SCHEMA = "struct<tag: string, attributes: map<string, string>, last: int, text_start: int, text_bytes: int>"
# HTML elements that never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that start a new scope for list items.
_LIST_TAGS = frozenset("menu nav ol ul".split())


class _FlatHTMLParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.elements = []
        self.text = bytearray()
        self._open = []
        self._open_tags = Counter()
        # Browsers treat `<![...>` as a comment, whereas the standard library parser may raise on it.
        self.feed(html.replace("<![", "<! ["))
        # Calling close() would emit a truncated tag as text.
        if not self.rawdata.startswith("<"):
            self.close()
        while self._open:
            self.handle_endtag(self._open[0]["tag"])

    def handle_starttag(self, tag, attrs):
        open_list_tags = (
            el["tag"]
            for el in reversed(self._open)
            if el["tag"] == "li" or el["tag"] in _LIST_TAGS
        )
        if tag == "a" or (
            tag == "li" and self._open_tags["li"] and next(open_list_tags) == "li"
        ):
            self.handle_endtag(tag)
        attributes = {name: value or "" for name, value in reversed(attrs)}
        self.elements.append(
            {"tag": tag, "attributes": attributes, "text_start": len(self.text)}
        )
        self._open.append(self.elements[-1])
        self._open_tags[tag] += 1
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            element = self._open.pop()
            element.update(
                last=len(self.elements) - 1,
                text_bytes=len(self.text) - element["text_start"],
            )
            self._open_tags[element["tag"]] -= 1

    def handle_data(self, data):
        if self._open and self._open[-1]["tag"] not in ("script", "style"):
            self.text += data.encode()


def parse_html(html: Col) -> Column:
    """Parse HTML into a struct of `elements` in document order and UTF-8 `text`, excluding script and style content.

    An element's descendants extend through index `last`, and its text spans `text_bytes` bytes from `text_start`. Both
    positions are zero-based. An unclosed element ends with its parent or with the page. As in a browser, a link is also
    closed by the next link, and a list item by the next item in its list. Null input is treated as an empty page.
    """
    page_schema = StructType.fromDDL(f"elements array<{_ELEMENT_SCHEMA}>, text binary")

    @arrow_udf(page_schema)
    def parse_pages(pages: pa.Array) -> pa.Array:
        parsers = (_FlatHTMLParser(page or "") for page in pages.to_pylist())
        return pa.array(
            [(parser.elements, bytes(parser.text)) for parser in parsers],
            to_arrow_type(page_schema),
        )

    return parse_pages(html)
