"""Extract records and links from stored HTML pages.

`markup.parse_html` flattens a page into an array of elements. Each selector compiles to a column expression that
filters a list of indices into that array step by step, so matching runs in the JVM and needs no shuffle.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillwise.functions.columns import all_of
from tillwise.operators.relational import unique_column_name
from tillwise.session import parallelism
from tillwise.sources.files import write_versioned_table
from tillwise.sources.markup import parse_html

SITE_RELATIVE_PATTERN = r"^/(?!/)"
_ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*"
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_FIRST_SUFFIX = ":first"


class NestedRecords(NamedTuple):
    """A list of nested records: one per element matching `selector`, with `fields` extracted from its descendants."""

    selector: str
    fields: Mapping[str, str]


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(_WHITESPACE))


def _index_range(first: Column, last: Column) -> Column:
    return when(first <= last, sequence(first, last)).otherwise(
        array().cast("array<int>")
    )


def _matches_selector_step(element: Column, step: str) -> Column:
    """Check whether the element matches the step's tag, "#id" and every ".class"."""
    classes = split(element.attributes["class"], r"(?U)\s+")
    matchers = {
        "": lambda name: element.tag == name.lower(),
        "#": lambda name: element.attributes["id"] == name,
        ".": lambda name: array_contains(classes, name),
    }
    return all_of(
        matchers[prefix](name)
        for prefix, name in re.findall(
            r"([#.]?)([^#.]+)", step.replace(_FIRST_SUFFIX, "")
        )
    )


class _ParsedPage(NamedTuple):
    """Column expressions over a parsed page. A scope is an ascending array of indices into `elements`."""

    elements: Column
    text: Column

    def everything(self) -> Column:
        return _index_range(lit(0), size(self.elements) - 1)

    def inside(self, idx: Column) -> Column:
        return _index_range(idx + 1, self.elements[idx].last)

    def inside_any(self, indices: Column) -> Column:
        """Return the distinct descendants of the elements. An element is outermost if all earlier ones end before it."""
        ends = array_prepend(
            sort_array(transform(indices, lambda idx: self.elements[idx].last)), -1
        )
        outermost = array_compact(
            zip_with(indices, ends, lambda idx, end: when(idx > end, idx))
        )
        return flatten(transform(outermost, self.inside))

    def narrowed(self, scope: Column, step: str) -> Column:
        matched = F.filter(
            scope, lambda idx: _matches_selector_step(self.elements[idx], step)
        )
        return F.slice(matched, 1, 1) if _FIRST_SUFFIX in step else matched

    def matches(self, scope: Column, path: str) -> Column:
        *ancestor_steps, last_step = path.split()
        for step in ancestor_steps:
            scope = self.inside_any(self.narrowed(scope, step))
        return self.narrowed(scope, last_step)

    def text_of(self, idx: Column) -> Column:
        element = self.elements[idx]
        return _trim_whitespace(
            substring(self.text, element.text_start + 1, element.text_bytes).cast(
                "string"
            )
        )

    def attribute_of(self, idx: Column, name: str) -> Column:
        return _trim_whitespace(self.elements[idx].attributes[name.lower()])

    def values(self, scope: Column, spec: str | NestedRecords) -> Column:
        """Return the text, attribute value or nested record of every match in the scope."""
        if isinstance(spec, NestedRecords):
            items = self.matches(scope, spec.selector)
            return transform(
                items, lambda item: struct(*self.fields(self.inside(item), spec.fields))
            )
        path, _, attribute = spec.partition("@")
        if not attribute:
            return transform(self.matches(scope, path), self.text_of)
        return array_compact(
            transform(
                self.matches(scope, path), lambda idx: self.attribute_of(idx, attribute)
            )
        )

    def fields(self, scope: Column, selectors: Mapping[str, str]) -> list[Column]:
        return [
            get(self.values(scope, selector), 0).alias(name)
            for name, selector in selectors.items()
        ]


def extract_html_records(
    pages: DataFrame,
    fields: Mapping[str, str],
    list_fields: Mapping[str, str | NestedRecords] | None = None,
    link_pattern: str = SITE_RELATIVE_PATTERN,
    link_limit: int | None = 15,
) -> DataFrame:
    """Replace the `html` column with trimmed fields and the page's first matching links, made absolute using `url`.

    Selectors use CSS syntax: "tag", "#id" and ".class", optionally preceded by ancestor selectors. An "@name" suffix
    extracts that attribute instead of the text: "#cast li a@title". A field holds the first match, or null if there is
    none; a list field holds all matches, as strings or, with `NestedRecords`, as structs. A step with the ":first"
    suffix selects only its first matching element: "nav:first li".
    """
    page_col = unique_column_name(pages, "_page")
    page = _ParsedPage(col(page_col).elements, col(page_col).text)
    links = F.filter(
        page.matches(page.everything(), "a"),
        lambda idx: page.attribute_of(idx, "href").rlike(link_pattern),
    )
    if link_limit is not None:
        links = F.slice(links, 1, link_limit)
    origin = coalesce(regexp_extract("url", _ORIGIN_PATTERN, 0), lit(""))

    def resolve_url(idx: Column) -> Column:
        href = page.attribute_of(idx, "href")
        return when(href.rlike(SITE_RELATIVE_PATTERN), concat(origin, href)).otherwise(
            href
        )

    repartitioned = pages.repartition(parallelism(pages.sparkSession))
    return repartitioned.withColumn(page_col, parse_html("html")).select(
        *[name for name in pages.columns if name != "html"],
        *page.fields(page.everything(), fields),
        *[
            page.values(page.everything(), spec).alias(name)
            for name, spec in (list_fields or {}).items()
        ],
        transform(links, page.text_of).alias("link_texts"),
        transform(links, resolve_url).alias("link_urls"),
    )


def extract_links(records: DataFrame, key: str = "page_id") -> DataFrame:
    """Explode the links of extracted records into an edge table."""
    links = records.select(
        key, posexplode(arrays_zip("link_texts", "link_urls")).alias("place", "link")
    )
    return links.select(
        key,
        (col("place") + 1).alias("link_no"),
        col("link.link_texts").alias("link_text"),
        col("link.link_urls").alias("link_url"),
    )


def publish_page_records(pages: DataFrame, output_path: str) -> DataFrame:
    """Write each page's title, heading and links, plus a separate links table, as JSON Lines."""
    records = extract_html_records(
        pages.select("page_id", "url", "html"), {"title": "title", "heading": "h1"}
    )
    written = write_versioned_table(records, f"{output_path}/pages", "json")
    write_versioned_table(extract_links(written), f"{output_path}/links", "json")
    return written
