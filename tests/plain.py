"""Naive pure-Python reference implementations of the jobs that cannot be expressed in SQL."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

from lotatlas.functions.dates import ENGLISH_MONTHS, INDONESIAN_MONTHS
from lotatlas.sources.pages import LABEL_TO_COLUMN
from lotatlas.sources.tables import LISTINGS
from tests.support import run_reference_sql, read_stored_rows


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.descendants()

    def texts(self):
        return [child for child in self.descendants() if isinstance(child, str)]

    def fits(self, simple_selector):
        tag, _, css_class = simple_selector.partition(".")
        matches_tag_or_id = tag in ("", self.tag, f"#{self.attributes.get('id')}")
        return matches_tag_or_id and css_class in (
            "",
            *self.attributes.get("class", "").split(),
        )

    def select(self, selector):
        matches = {self}
        for simple_selector in selector.split():
            candidates = {
                node
                for ancestor in matches
                for node in ancestor.descendants()
                if isinstance(node, Node)
            }
            matches = {node for node in candidates if node.fits(simple_selector)}
        return [node for node in self.descendants() if node in matches]


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node("root")
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        if tag in ("p", "li") and self.current.tag == tag:
            self.current = self.current.parent
        self.current.children.append(Node(tag, attributes, self.current))
        if tag not in ("br", "img", "meta"):
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        self.current = node.parent if node else self.current

    def handle_comment(self, _):
        self.current.children.append(Node("comment"))

    def handle_data(self, text):
        children = self.current.children
        if self.current.tag != "script":
            children.append(
                children.pop() + text
                if children and isinstance(children[-1], str)
                else text
            )


def iter_loaded_pages(folder, *kinds):
    pages = {page["page_id"]: page for page in read_stored_rows(folder, "crawl_pages")}
    for _, page in sorted(pages.items()):
        if (
            page["kind"] in kinds
            and page["html"] is not None
            and page["http_status"] in range(200, 300)
        ):
            yield page, TreeBuilder(page["html"]).root


def links(folder):
    link_rows = []
    for page, root in iter_loaded_pages(folder, "start", "index"):
        product_hrefs, next_hrefs = (
            [
                link.attributes["href"]
                for link in root.select(selector)
                if "href" in link.attributes
            ]
            for selector in (
                "#container-lot .product .product-name a",
                ".pagination li.next a",
            )
        )
        for kind, hrefs in (("product", product_hrefs), ("next", next_hrefs[:1])):
            for position, href in enumerate(hrefs, start=1):
                source = {
                    "page_id": page["page_id"],
                    "link_kind": kind,
                    "position": position,
                    "url": page["url"],
                }
                link_rows.append(
                    source | {"target": urljoin(page["url"], href.strip())}
                )
    return link_rows


def frontier(folder):
    fetched_urls = {
        page["url"].split("#")[0] for page in read_stored_rows(folder, "crawl_pages")
    }
    links_by_target = defaultdict(list)
    for link in links(folder):
        target = link["target"].split("#")[0]
        parts = urlsplit(target)
        if (
            parts.scheme in ("http", "https")
            and f".{parts.hostname}".endswith(".auctions.example")
            and target not in fetched_urls
        ):
            links_by_target[target].append(link)
    return [
        {
            "target": target,
            "kind": (
                "detail"
                if any(link["link_kind"] == "product" for link in inbound_links)
                else "index"
            ),
            "referrers": len({link["url"] for link in inbound_links}),
            "first_page_id": min(link["page_id"] for link in inbound_links),
        }
        for target, inbound_links in links_by_target.items()
    ]


def breadth_first_search(edges, sources):
    """Map each reachable node to its depth and the smallest source node that reaches it at that depth."""
    visited = level = {node: (0, node) for node in sources}
    while level:
        candidates = sorted(
            ((level[src][0] + 1, level[src][1]), dst)
            for src, dst in edges
            if src in level
        )
        level = {
            node: label for label, node in reversed(candidates) if node not in visited
        }
        visited = visited | level
    return visited


def reach(folder):
    pages = read_stored_rows(folder, "crawl_pages")
    edges = {(link["url"], link["target"].split("#")[0]) for link in links(folder)}
    reachable = breadth_first_search(
        edges, {page["url"] for page in pages if page["kind"] == "start"}
    )
    urls = {page["url"] for page in pages}
    return [
        dict(
            zip(("url", "depth", "start_url"), (url, *reachable.get(url, (None, None))))
        )
        for url in urls
    ]


def money(text):
    return text.replace("Rp", "").replace(".", "").strip()


def parse_datetime(text, with_time):
    time_pattern = r" jam (\d\d?):(\d\d?) (?:WIB|WITA|WIT|UTC|GMT)" if with_time else ""
    match = re.fullmatch(
        r"(\d\d?) (\w+) (\d{4})" + time_pattern, " ".join(text.split())
    )
    for month, month_names in enumerate(
        zip(INDONESIAN_MONTHS.split(), ENGLISH_MONTHS.split()), start=1
    ):
        if match and (match[2] == month_names[0] or match[2].lower() == month_names[1]):
            try:
                parsed = datetime(
                    int(match[3]), month, int(match[1]), *map(int, match.groups()[3:])
                )
            except ValueError:
                return None
            return parsed if with_time else parsed.date()
    return None


def parse_detail_page(page, root):
    """Return the page with its raw price strings, table rows, attributes, listing and first validation error."""
    cells = [
        ["".join(cell.texts()).strip() for cell in row.select("td")]
        for row in root.select(".product-essential table.table tr")
    ]
    prices = [
        text
        for node in root.select(".product-essential .product-price")
        for text in node.children
        if isinstance(text, str)
    ]
    titles = [
        text
        for node in root.select(".product-essential .product-name")
        for text in node.texts()
    ]
    id_match = re.search(r"/lot/detail/(\d+)/", page["url"])
    listing = dict.fromkeys(LISTINGS.columns) | {
        "id": id_match and id_match[1],
        "url": page["url"],
    }
    listing["title"] = (
        "".join(re.sub("<[^>]*>", "", text.strip()) for text in titles) or None
    )
    listing["price"] = next(filter(None, map(money, prices)), None)
    attributes = []
    errors = [] if id_match else [(0, None, "no_id")]
    for position, row in enumerate(cells, start=1):
        if len(row) != 2:
            errors.append((1, position, "cell_count"))
            continue
        field, value = LABEL_TO_COLUMN.get(row[0]), row[1]
        parsed_values = {
            "money_text": money(value) if field == "collateral" else None,
            "parsed_date": (
                parse_datetime(value, with_time=False)
                if field == "collateral_deadline"
                else None
            ),
            "parsed_time": (
                parse_datetime(value, with_time=True)
                if field == "auction_deadline"
                else None
            ),
        }
        attributes.append(
            {
                "page_id": page["page_id"],
                "position": position,
                "label": row[0],
                "value": value,
                "field": field,
            }
            | parsed_values
        )
        if field is None:
            errors.append((2, position, "unknown_label"))
        elif field.endswith("deadline") and not any(parsed_values.values()):
            errors.append((3, position, "bad_date"))
        else:
            listing[field] = (
                listing[field]
                or next(
                    (parsed for parsed in parsed_values.values() if parsed is not None),
                    value,
                )
                or None
            )
    return page | {
        "prices": prices,
        "cells": cells,
        "attributes": attributes,
        "listing": listing,
        "fault": min(errors, default=None),
    }


def read_detail_pages(folder):
    return [
        parse_detail_page(page, root)
        for page, root in iter_loaded_pages(folder, "detail")
    ]


def attributes(folder):
    return [row for page in read_detail_pages(folder) for row in page["attributes"]]


def rejects(folder):
    return [
        {
            "page_id": page["page_id"],
            "url": page["url"],
            "reason": page["fault"][2],
            "row_position": page["fault"][1],
        }
        for page in read_detail_pages(folder)
        if page["fault"]
    ]


def merged_listings(folder):
    listings_by_id = {row["id"]: row for row in read_stored_rows(folder, "listings")}
    for listing in (
        page["listing"] for page in read_detail_pages(folder) if not page["fault"]
    ):
        non_null_values = {
            name: value for name, value in listing.items() if value is not None
        }
        listings_by_id[listing["id"]] = (
            listings_by_id.get(listing["id"], listing) | non_null_values
        )
    return list(listings_by_id.values())


def price_changes(folder):
    def parse_price(text):
        return (
            int(text.split(",")[0])
            if re.fullmatch(r"[0-9]{1,18}(,[0-9]+)?", text or "")
            else None
        )

    last_prices = {
        row["id"]: parse_price(row["price"])
        for row in read_stored_rows(folder, "listings")
    }
    changes = []
    for page in sorted(
        read_detail_pages(folder),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    ):
        listing_id = page["listing"]["id"]
        price = parse_price(page["listing"]["price"])
        if listing_id and price is not None:
            if last_prices.get(listing_id) not in (None, price):
                source = {
                    "page_id": page["page_id"],
                    "id": listing_id,
                    "fetched_at": page["fetched_at"],
                }
                changes.append(
                    source | {"old_price": last_prices[listing_id], "new_price": price}
                )
            last_prices[listing_id] = price
    return changes


def simulate_weekly_runs(folder):
    """Simulate 13 weekly runs and return the per-run metrics, final lot details and final geocode ledger."""
    documents, geocodes = (
        sorted(
            run_reference_sql(folder, name).to_pylist(),
            key=lambda row: (row["fetched_at"], row["response_id"]),
        )
        for name in ("decoded_documents", "decoded_answers")
    )
    lots = sorted(
        read_stored_rows(folder, "lots"),
        key=lambda lot: (datetime.max - lot["ingested_at"], lot["lot_id"]),
    )
    details = {row["id"]: row for row in read_stored_rows(folder, "lot_details")}
    columns = list(next(iter(details.values())))
    ledger = defaultdict(
        int,
        {
            row["usage_month"]: row["used"]
            for row in read_stored_rows(folder, "geocode_ledger")
        },
    )
    run_metrics = []
    for run_at in (datetime(2026, 4, 6) + timedelta(weeks=week) for week in range(13)):
        month, processed_lot_ids = f"{run_at:%Y-%m}", {
            row["lot_id"] for row in details.values()
        }
        latest_documents = {
            row["requested_lot_id"]: row
            for row in documents
            if row["fetched_at"] < run_at
        }
        lookup = {
            row["address"]: row
            for row in geocodes
            if row["fetched_at"] < run_at and row["address"].strip()
        }
        pending = [
            latest_documents.get(lot["lot_id"])
            for lot in lots
            if lot["lot_id"] not in processed_lot_ids
        ]
        valid_rows = [row for row in pending if row and not row["error"]]
        used_before = ledger[month]
        for row in valid_rows:
            geocode = lookup.get(row["address"], {})
            is_charged = geocode.get("outcome") == "hit" and ledger[month] < 1000
            ledger[month] += is_charged
            coordinates = {
                axis: geocode[axis] if is_charged else None
                for axis in ("latitude", "longitude")
            }
            details[row["id"]] = {
                name: (row | coordinates | {"ingested_at": run_at})[name]
                for name in columns
            }
        counts = {
            "pending": len(pending),
            "saved": len(valid_rows),
            "failed": len(pending) - len(valid_rows),
        }
        quota_usage = {
            "geocoded": ledger[month] - used_before,
            "used_after": ledger[month],
        }
        run_metrics.append(
            {"run_at": run_at, "details_after": len(details)} | counts | quota_usage
        )
    return (
        run_metrics,
        list(details.values()),
        [
            {"usage_month": month, "used": used}
            for month, used in ledger.items()
            if used
        ],
    )


def get_first_asset(row):
    try:
        assets = json.loads(row["assets_json"])
    except ValueError:
        return {}
    return assets[0] if isinstance(assets, list) and assets else {}


def trigrams(address):
    text = " ".join(
        "".join(char if char.isalnum() else " " for char in address.lower()).split()
    )
    return {text[start : start + 3] for start in range(len(text) - 2)}


def jaccard(left, right):
    intersection_size = len(left & right)
    return (
        intersection_size / (len(left) + len(right) - intersection_size)
        if intersection_size
        else 0.0
    )
