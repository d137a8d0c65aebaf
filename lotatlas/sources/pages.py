"""Extract raw links, text and table cells from landed HTML pages.

Python is used only to extract the matching nodes from each page, in Arrow batches. All downstream processing,
from trimming to resolving links, uses native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lotatlas.sources.markup import (
    Element,
    attributes,
    compile_selectors,
    parse_selector,
)

# Maps the labels in a detail page's table to listing columns.
LABEL_TO_COLUMN = {
    "Cara Penawaran": "auction_type",
    "Jaminan": "collateral",
    "Batas Akhir Jaminan": "collateral_deadline",
    "Batas Akhir Penawaran": "auction_deadline",
    "Penyelenggara": "auction_by",
    "Pelaksanaan": "auction_date",
    "Kode Lot": "auction_code",
}
_STRING_LIST_TYPE = pa.list_(pa.string())


@dataclass(frozen=True)
class SiteLayout:
    """Selectors and patterns for scraping the site. Detail page selectors are scoped to `product_block`."""

    domain: str = "auctions.example"
    product_links: str = "#container-lot .product .product-name a[href]"
    next_link: str = ".pagination li.next a[href]"
    listing_id_pattern: str = "/lot/detail/([0-9]+)/"
    product_block: str = ".product-essential"
    title: str = ".product-name"
    price: str = ".product-price"
    table_rows: str = "table.table tr"
    labels: Mapping[str, str] = field(default_factory=LABEL_TO_COLUMN.copy)


DEFAULT_LAYOUT = SiteLayout()


def _is_loaded(*kinds: str) -> Column:
    return (
        F.col("kind").isin(*kinds)
        & F.col("http_status").between(200, 299)
        & F.col("html").isNotNull()
    )


def _extract_from_html(
    pages: DataFrame,
    selectors: list[str],
    extract_fn: Callable[..., tuple],
    extracted_schema: pa.Schema,
) -> DataFrame:
    """Replace the `html` column with the values that `extract_fn` extracts from the matches of `selectors`."""
    parsed_selectors = [parse_selector(selector) for selector in selectors]

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_page = compile_selectors(parsed_selectors)
        for batch in batches:
            values = [
                extract_fn(*match_page(html))
                for html in batch.column("html").to_pylist()
            ]
            passthrough = batch.drop_columns("html")
            extracted = pa.array(values, pa.struct(extracted_schema)).flatten()
            yield pa.RecordBatch.from_arrays(
                [*passthrough.columns, *extracted],
                [*passthrough.schema.names, *extracted_schema.names],
            )

    output_schema = StructType(
        [*pages.drop("html").schema, *from_arrow_schema(extracted_schema)]
    )
    return pages.mapInArrow(extract_batches, output_schema)


def _extract_links(
    pieces: list[str], products: list[Element], following: list[Element]
) -> tuple:
    def get_hrefs(links: list[Element]) -> list[str]:
        return [
            attrs["href"]
            for link in links
            if "href" in (attrs := attributes(pieces[link.tag]))
        ]

    return get_hrefs(products), get_hrefs(following)[:1]


def _extract_detail_fields(
    pieces: list[str],
    titles: list[Element],
    prices: list[Element],
    rows: list[Element],
    cells: list[Element],
) -> tuple:
    def decode_texts(text_indexes: list[int]) -> list[str]:
        return [unescape(pieces[index]) for index in text_indexes if pieces[index]]

    title_descendants = {descendant for title in titles for descendant in title.inside}
    cell_texts = {cell: "".join(decode_texts(cell.texts)) for cell in cells}
    return (
        decode_texts(
            [
                index
                for title in titles
                if title not in title_descendants
                for index in title.texts
            ]
        ),
        decode_texts(sorted(index for price in prices for index in price.own_texts)),
        [
            [
                cell_texts[descendant]
                for descendant in row.inside
                if descendant in cell_texts
            ]
            for row in rows
        ],
    )


def extract_list_page_hrefs(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return page_id, url and the raw `product_hrefs` and `next_hrefs` (at most one) for each loaded list page."""
    list_pages = pages.where(_is_loaded("start", "index")).select(
        "page_id", "url", "html"
    )
    extracted_schema = pa.schema(
        {"product_hrefs": _STRING_LIST_TYPE, "next_hrefs": _STRING_LIST_TYPE}
    )
    return _extract_from_html(
        list_pages,
        [layout.product_links, layout.next_link],
        _extract_links,
        extracted_schema,
    )


def extract_detail_page_texts(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return page_id, fetched_at, url, `title_texts`, `price_texts` and `table_rows` of cells for each loaded detail page."""
    detail_pages = pages.where(_is_loaded("detail")).select(
        "page_id", "fetched_at", "url", "html"
    )
    selectors = (
        layout.title,
        layout.price,
        layout.table_rows,
        f"{layout.table_rows} td",
    )
    extracted_schema = pa.schema(
        {
            "title_texts": _STRING_LIST_TYPE,
            "price_texts": _STRING_LIST_TYPE,
            "table_rows": pa.list_(_STRING_LIST_TYPE),
        }
    )
    return _extract_from_html(
        detail_pages,
        [f"{layout.product_block} {selector}" for selector in selectors],
        _extract_detail_fields,
        extracted_schema,
    )
