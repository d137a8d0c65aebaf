"""Parse the raw text of the site's detail pages into cleaned, merged listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.algorithms.keyed import join_lookup_table
from lotatlas.functions.columns import evaluate_once
from lotatlas.functions.dates import site_date, site_time
from lotatlas.functions.money import listed_price, without_currency
from lotatlas.functions.text import canonicalize, null_to_empty, empty_to_null, trimmed
from lotatlas.operators.lots import get_latest_details
from lotatlas.sources.pages import DEFAULT_LAYOUT, SiteLayout
from lotatlas.sources.tables import LISTINGS
from lotatlas.workspace import stage

_MERGED_COLUMNS = LISTINGS.columns[1:]
_TABLE_FIELDS = [
    name for name in LISTINGS.columns if name not in ("id", "url", "title", "price")
]
# Table row errors that reject a page, in priority order. If a page has several, the first listed here is reported.
_ROW_ERRORS = ("cell_count", "unknown_label", "bad_date")


def listing_id(layout: SiteLayout = DEFAULT_LAYOUT) -> Column:
    """Extract the listing id from the page URL, or return null if there is no match."""
    return empty_to_null(F.regexp_extract("url", layout.listing_id_pattern, 1))


def page_title() -> Column:
    """Concatenate the title's text nodes after trimming each and stripping HTML tags. Return null if empty."""
    cleaned = F.transform(
        "title_texts", lambda text: F.regexp_replace(trimmed(text), "<[^>]*>", "")
    )
    return empty_to_null(F.array_join(cleaned, ""))


def page_price() -> Column:
    """Return the first price string that is non-empty after stripping the currency."""
    return F.get(F.array_remove(F.transform("price_texts", without_currency), ""), 0)


def _parse_attributes(layout: SiteLayout) -> Column:
    """Parse a page's table rows into an array of structs, cleaning each value according to its field."""
    label_to_field = F.create_map(
        *(F.lit(text) for pair in layout.labels.items() for text in pair)
    )

    def parse_row(cells: Column, index: Column) -> Column:
        label = trimmed(F.get(cells, 0))
        return F.struct(
            (index + 1).alias("position"),
            (F.size(cells) == 2).alias("is_pair"),
            label.alias("label"),
            trimmed(F.get(cells, 1)).alias("value"),
            F.try_element_at(label_to_field, label).alias("field"),
        )

    def add_cleaned_values(row: Column) -> Column:
        return (
            row.withField(
                "money_text",
                F.when(row["field"] == "collateral", without_currency(row["value"])),
            )
            .withField(
                "parsed_date",
                F.when(row["field"] == "collateral_deadline", site_date(row["value"])),
            )
            .withField(
                "parsed_time",
                F.when(row["field"] == "auction_deadline", site_time(row["value"])),
            )
        )

    return F.transform(F.transform("table_rows", parse_row), add_cleaned_values)


def attribute_rows(
    page_texts: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Explode `extract_detail_page_texts` output into one row per label-value pair, including rejected pages."""
    pages = page_texts.select("page_id", "table_rows").distinct()
    return (
        pages.select("page_id", F.inline(_parse_attributes(layout)))
        .filter("is_pair")
        .drop("is_pair")
    )


def text_rows(page_texts: DataFrame) -> DataFrame:
    """Explode `extract_detail_page_texts` output into one row per trimmed title, price string and table cell."""

    def build_entry(
        part: str, index: Column, cell_index: Column, text: Column
    ) -> Column:
        position_columns = (index + 1).alias("position"), (cell_index + 1).alias("cell")
        return F.struct(
            F.lit(part).alias("part"), *position_columns, text.alias("text")
        )

    def build_cell_entries(cells: Column, index: Column) -> Column:
        return F.transform(
            cells,
            lambda text, cell_index: build_entry(
                "cell", index, cell_index, trimmed(text)
            ),
        )

    prices = F.array_remove(F.transform("price_texts", trimmed), "")
    entries = F.concat(
        F.array(build_entry("title", F.lit(0), F.lit(0), F.col("title"))),
        F.transform(
            prices, lambda text, index: build_entry("price", index, F.lit(0), text)
        ),
        F.flatten(F.transform("table_rows", build_cell_entries)),
    )
    pages = page_texts.select(
        "page_id",
        null_to_empty(page_title()).alias("title"),
        "price_texts",
        "table_rows",
    ).distinct()
    return pages.select("page_id", F.inline(entries))


def _row_error(row: Column) -> Column:
    """Return a struct of the error's index in `_ROW_ERRORS` and the row's position, or null if the row is valid."""
    is_deadline = row["field"].isin("collateral_deadline", "auction_deadline")
    is_bad_date = (
        is_deadline & row["parsed_date"].isNull() & row["parsed_time"].isNull()
    )
    error_index = (
        F.when(~row["is_pair"], 0).when(row["field"].isNull(), 1).when(is_bad_date, 2)
    )
    return F.when(
        error_index.isNotNull(),
        F.struct(error_index.alias("number"), row["position"].alias("position")),
    )


def _first_value(field: str) -> Column:
    """Return the first non-empty cleaned value of `field` in a page's attributes."""
    value_keys = {
        "collateral": "money_text",
        "collateral_deadline": "parsed_date",
        "auction_deadline": "parsed_time",
    }
    values = F.filter("attributes", lambda row: row["field"] == field)[
        value_keys.get(field, "value")
    ]
    return F.get(
        F.array_remove(values, "") if LISTINGS.types[field] == "string" else values, 0
    )


def parse_listings(
    page_texts: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse `extract_detail_page_texts` output into listing columns, with `reason` and `row_position` if rejected.

    Each page's table is pivoted within its row, which avoids a shuffle.
    """
    pages = page_texts.withColumn(
        "attributes", evaluate_once(_parse_attributes(layout))
    )
    pages = pages.withColumns(
        {
            "id": listing_id(layout),
            "fault": F.array_min(F.transform("attributes", _row_error)),
        }
    )
    has_id = F.col("id").isNotNull()
    return pages.select(
        "page_id",
        F.when(has_id, F.get(F.lit(list(_ROW_ERRORS)), F.col("fault.number")))
        .otherwise("no_id")
        .alias("reason"),
        F.when(has_id, F.col("fault.position")).alias("row_position"),
        "id",
        "url",
        page_title().alias("title"),
        page_price().alias("price"),
        *(_first_value(field).alias(field) for field in _TABLE_FIELDS),
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Return the deduplicated pages that `parse_listings` rejected."""
    return (
        pages.filter(F.col("reason").isNotNull())
        .select("page_id", "url", "reason", "row_position")
        .distinct()
    )


def offers() -> list[Column]:
    """Wrap each non-null listing value from `parse_listings` in a (page_id, value) struct as a merge candidate."""
    return [
        F.when(
            F.col(name).isNotNull(), F.struct("page_id", F.col(name).alias("value"))
        ).alias(name)
        for name in _MERGED_COLUMNS
    ]


def get_candidate_values(pages: DataFrame) -> DataFrame:
    """Return the listing id and candidate values (see `offers`) for each accepted page."""
    return pages.filter(F.col("reason").isNull()).select("id", *offers())


def get_latest_values(candidates: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each column's non-null candidate with the highest page_id, grouped by id and `extra_keys`."""
    return candidates.groupBy("id", *extra_keys).agg(
        *(F.max(name).alias(name) for name in _MERGED_COLUMNS)
    )


def merge_listings(stored: DataFrame, latest_values: DataFrame) -> DataFrame:
    """Return the listings to upsert from `get_latest_values` output, falling back to `stored` for missing values."""
    joined = latest_values.alias("new").join(stored.alias("old"), "id", "left")
    values = (
        F.coalesce(f"new.{name}.value", f"old.{name}").alias(name)
        for name in _MERGED_COLUMNS
    )
    return joined.select("id", *values)


def price_changes(
    page_texts: DataFrame, stored: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return pages whose parsed price differs from the listing's previous price, starting from the stored one."""
    crawled = page_texts.select(
        listing_id(layout).alias("id"),
        "fetched_at",
        "page_id",
        page_price().alias("price"),
    )
    prices = crawled.unionByName(stored.select("id", "price"), allowMissingColumns=True)
    prices = (
        prices.withColumn("new_price", listed_price("price"))
        .dropna(subset=["id", "new_price"])
        .drop("price")
    )
    measures = {"old_price": ordered.previous("new_price")}
    history = ordered.scan(
        stage(prices, "prices"),
        ["id"],
        ["fetched_at", "page_id"],
        measures,
        distinct=True,
    )
    return history.filter("new_price <> old_price").select(
        "page_id", "id", "fetched_at", "old_price", "new_price"
    )


def reconcile(listings: DataFrame, lots: DataFrame, details: DataFrame) -> DataFrame:
    """Match listings to lots with details by lot code and compare their prices in `verdict`, keeping unmatched rows.

    Uses a left join unioned with the unmatched lots instead of a full outer join, because Spark cannot split
    skewed partitions in a full outer join when one code is a hot key.
    """
    crawled = listings.select(
        F.col("id").alias("listing_id"),
        empty_to_null(canonicalize("auction_code")).alias("code"),
        listed_price("price").alias("listing_price"),
    )
    lot_codes = get_latest_details(
        details, empty_to_null(canonicalize("lot_code")).alias("code")
    )
    api_lots = lot_codes.join(lots.select("lot_id", "reserve_price"), "lot_id")
    unmatched_lots = join_lookup_table(
        api_lots, crawled.select("code").distinct(), ["code"], "left_anti"
    )
    joined = crawled.join(api_lots, "code", "left").unionByName(
        unmatched_lots, allowMissingColumns=True
    )
    verdict = (
        F.when(F.col("lot_id").isNull(), "only_crawled")
        .when(F.col("listing_id").isNull(), "only_api")
        .when(
            F.col("listing_price").isNull() | (F.col("reserve_price") <= 0), "no_price"
        )
        .when(F.col("listing_price") == F.col("reserve_price"), "same_price")
        .otherwise("other_price")
    )
    return joined.select(
        "listing_id",
        "lot_id",
        "code",
        "listing_price",
        "reserve_price",
        verdict.alias("verdict"),
    )
