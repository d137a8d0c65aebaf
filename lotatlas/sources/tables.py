"""Declared schemas for the raw input tables and the store. Schemas are never inferred from files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Table:
    """A Parquet table definition. `schema` is a DDL string with columns separated by ', '; `key` is the upsert key.

    `bucket_by` is the table's most common join key, used as the bucketing column in exports and bucketed stores.
    """

    name: str
    key: tuple[str, ...]
    schema: str
    bucket_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(column.split(" ", 1) for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return list(self.types)

    @property
    def file_name(self) -> str:
        """The name of this table's file or folder."""
        return f"{self.name}.parquet"

    def path_in(self, folder: str) -> str:
        """Return this table's path in a plain data folder. The path may be a single file or a folder of files."""
        return f"{folder}/{self.file_name}"

    def conform(self, rows: DataFrame) -> DataFrame:
        """Project and cast `rows` to this table's schema, filling missing columns with null."""
        input_cols = set(rows.columns)
        source_exprs = {
            name: f"`{name}`" if name in input_cols else "NULL" for name in self.types
        }
        return rows.selectExpr(
            *(
                f"CAST({source_exprs[name]} AS {dtype}) `{name}`"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return self.conform(spark.range(0).select().filter(F.lit(False)))


# Raw tables written by the fetchers. Keys follow arrival order, and rows with the same key are exact duplicates.
CATALOG_FEED = Table(
    "catalog_feed",
    ("record_id",),
    "record_id bigint, seen_at timestamp_ntz, id string, lot_id string, title string, reserve_text string, "
    "deposit_text string, deposit_deadline string, location_name string, office_id string, office_name string, "
    "starts_at string, ends_at string, status string, bid_method string, lot_version bigint",
)
CATALOG_RESPONSES = Table(
    "catalog_responses",
    ("response_id",),
    "response_id bigint, fetched_at timestamp_ntz, run_id bigint, categories array<string>, province_id string, "
    "page int, http_status int, body string",
)
PROVINCE_RESPONSES = Table(
    "province_responses",
    ("response_id",),
    "response_id bigint, fetched_at timestamp_ntz, run_id bigint, http_status int, body string",
)
DETAIL_RESPONSES = Table(
    "detail_responses",
    ("response_id",),
    "response_id bigint, fetched_at timestamp_ntz, requested_lot_id string, http_status int, body string",
)
GEOCODE_RESPONSES = Table(
    "geocode_responses",
    ("response_id",),
    "response_id bigint, fetched_at timestamp_ntz, address string, http_status int, body string",
)
CRAWL_PAGES = Table(
    "crawl_pages",
    ("page_id",),
    "page_id bigint, fetched_at timestamp_ntz, kind string, url string, http_status int, html string",
)

# User requests.
CATALOG_RUNS = Table(
    "catalog_runs",
    ("run_id",),
    "run_id bigint, started_at timestamp_ntz, categories array<string>, provinces array<string>, page_size int, "
    "max_pages int",
)
SEARCH_REQUESTS = Table(
    "search_requests",
    ("search_id",),
    "search_id bigint, keywords array<string>, min_price bigint, max_price bigint, province string, city string",
)

# Store tables.
LOTS = Table(
    "lots",
    ("id",),
    "id string, lot_id string, title string, reserve_price bigint, deposit bigint, deposit_deadline string, "
    "location_name string, office_id string, office_name string, starts_at string, ends_at string, status string, "
    "bid_method string, lot_version bigint, ingested_at timestamp_ntz",
    bucket_by="lot_id",
)
LOT_DETAILS = Table(
    "lot_details",
    ("id",),
    "id string, lot_id string, lot_code string, view_count bigint, seller_name string, seller_org string, "
    "seller_phone string, seller_address string, seller_city string, seller_province string, "
    "organizer_office string, organizer_bank string, organizer_phone string, organizer_address string, "
    "assets_json string, latitude double, longitude double, ingested_at timestamp_ntz",
    bucket_by="lot_id",
)
GEOCODE_LEDGER = Table(
    "geocode_ledger", ("usage_month",), "usage_month string, used bigint"
)
LISTINGS = Table(
    "listings",
    ("id",),
    "id string, url string, title string, price string, collateral string, collateral_deadline date, "
    "auction_type string, auction_deadline timestamp_ntz, auction_code string, auction_by string, "
    "auction_date string",
)
REJECTED_PAGES = Table(
    "rejected_pages",
    ("page_id",),
    "page_id bigint, url string, reason string, row_position int",
)

# The lots table under the name that the map page expects.
CATALOG_LOTS = replace(LOTS, name="catalog_lots")
EXPORTED_NAMES = {table.file_name for table in (LOTS, CATALOG_LOTS, LOT_DETAILS)}
