"""Test the crawl queries against a reference implementation built on the standard library's HTML parser."""

import pytest

from lotatlas.plans.listings import queries, steps
from lotatlas.sources.pages import SiteLayout
from lotatlas.sources.store import Store
from lotatlas.sources.tables import REJECTED_PAGES
from tests import plain, rows
from tests.support import assert_same_rows, collect_rows, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.extract_index_links, plain.links),
        (queries.crawl_frontier, plain.frontier),
        (queries.crawl_reach, plain.reach),
        (queries.extract_listing_attributes, plain.attributes),
        (queries.listing_rejects, plain.rejects),
        (queries.listing_price_changes, plain.price_changes),
        (queries.ingest_listings, plain.merged_listings),
    ],
)
def test_query_matches_reference(spark, folder, query, expected):
    assert expected(folder)
    assert_same_rows(collect_rows(query(spark, folder)), expected(folder))


def test_intermediate_steps_match_reference(spark, awkward_dir):
    pages = plain.read_detail_pages(awkward_dir)
    expected_fields = [
        {
            "page_id": page["page_id"],
            "url": page["url"],
            "title": page["listing"]["title"],
        }
        | {"price_texts": page["prices"], "table_rows": page["cells"]}
        for page in pages
    ]
    expected_prices = [
        {
            "page_id": page["page_id"],
            "position": position,
            "text": text,
            "money_text": plain.money(text),
        }
        for page in pages
        for position, text in enumerate(page["prices"], start=1)
    ]
    expected_listings = [
        {"page_id": page["page_id"]} | page["listing"]
        for page in pages
        if not page["fault"]
    ]
    actual_fields = collect_rows(steps.extract_fields(spark, awkward_dir))
    for page in actual_fields:
        page["table_rows"] = [
            [cell.strip() for cell in row] for row in page["table_rows"]
        ]
    assert_same_rows(actual_fields, expected_fields)
    assert_same_rows(
        collect_rows(steps.clean_currency(spark, awkward_dir)), expected_prices
    )
    assert_same_rows(
        collect_rows(steps.pivot_attributes(spark, awkward_dir)), expected_listings
    )


@pytest.mark.parametrize(
    ("step", "field", "column"),
    [
        (steps.clean_dates, "collateral_deadline", "parsed_date"),
        (steps.clean_datetimes, "auction_deadline", "parsed_time"),
    ],
)
def test_deadline_parsing_matches_reference(spark, awkward_dir, step, field, column):
    deadlines = [row for row in plain.attributes(awkward_dir) if row["field"] == field]
    expected = [
        {name: row[name] for name in ("page_id", "position", "value", column)}
        for row in deadlines
    ]
    assert_same_rows(collect_rows(step(spark, awkward_dir)), expected)


def test_rerun_leaves_listings_and_rejected_pages_unchanged(
    spark, awkward_dir, tmp_path
):
    queries.ingest_listings(spark, awkward_dir, tmp_path)
    assert_same_rows(
        collect_rows(queries.ingest_listings(spark, awkward_dir, tmp_path)),
        plain.merged_listings(awkward_dir),
    )
    assert_same_rows(
        collect_rows(Store(spark, tmp_path).read(REJECTED_PAGES)),
        plain.rejects(awkward_dir),
    )


def test_supports_custom_site_layout(spark, tmp_path):
    layout = SiteLayout(
        domain="other.example",
        product_links="main a[href]",
        listing_id_pattern="item=([0-9]+)",
        product_block="#item",
        title="h1",
        price="b.cost",
        table_rows="tr",
        labels={"Code": "auction_code"},
    )
    detail_html = "<div id=item><h1>Ruko</h1><b class=cost>Rp 5.000</b><table><tr><td>Code<td>X1</table></div>"
    pages = [
        rows.crawl_page(
            1,
            "start",
            "https://other.example/",
            "<main><a href='?item=7'>a</a><a href='?item=8'>b</a></main>",
        ),
        rows.crawl_page(2, "detail", "https://other.example/?item=7", detail_html),
    ]
    data_dir = write_tables(tmp_path, crawl_pages=pages)
    (listing,) = collect_rows(queries.ingest_listings(spark, data_dir, layout=layout))
    assert [listing[name] for name in ("id", "title", "price", "auction_code")] == [
        "7",
        "Ruko",
        "5000",
        "X1",
    ]
    assert [
        row["target"]
        for row in collect_rows(queries.crawl_frontier(spark, data_dir, layout=layout))
    ] == ["https://other.example/?item=8"]


def test_extracts_title_price_and_cell_texts(spark, tmp_path):
    html = rows.detail_html(
        "Ruko <b>A</b>", " <del>Rp 9</del> Rp&nbsp;1 ", [[" a  b ", ""], [], ["&amp;"]]
    )
    pages = [
        *[rows.crawl_page(1, "detail", "no id", html)] * 2,
        rows.crawl_page(2, "detail", "blank", ""),
    ]
    texts_df = queries.extract_listing_texts(
        spark, write_tables(tmp_path, crawl_pages=pages)
    )
    assert sorted(map(tuple, texts_df.collect())) == [
        (1, "cell", 1, 1, "a  b"),
        (1, "cell", 1, 2, ""),
        (1, "cell", 3, 1, "&"),
        (1, "price", 1, 1, "Rp\N{NO-BREAK SPACE}1"),
        (1, "title", 1, 1, "RukoA"),
        (2, "title", 1, 1, ""),
    ]
