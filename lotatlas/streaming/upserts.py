"""Streaming upserts into the store's tables.

Spark's state store holds the latest row per key, and each batch writes only the keys whose latest row changed.
`read_current_rows` returns a table as of the last completed batch. Jobs that read the store directly see those
batches only after they are merged, which rewrites the table just as a batch job does.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import upsert
from lotatlas.operators import listings
from lotatlas.operators.details import enrich_coordinates, flatten_details
from lotatlas.operators.geocoding import get_latest_geocodes
from lotatlas.operators.lots import normalize_lots
from lotatlas.plans.results import log
from lotatlas.sources.pages import DEFAULT_LAYOUT, SiteLayout, extract_detail_page_texts
from lotatlas.sources.responses import (
    RECENCY_COLUMNS,
    detail_documents,
    geocode_answers,
)
from lotatlas.sources.store import Store, read_bodies
from lotatlas.sources.tables import (
    CATALOG_FEED,
    CRAWL_PAGES,
    DETAIL_RESPONSES,
    GEOCODE_RESPONSES,
    LISTINGS,
    LOT_DETAILS,
    LOTS,
    REJECTED_PAGES,
    Table,
)
from lotatlas.streaming.outputs import get_last_batch_id, read_latest_rows
from lotatlas.streaming.runner import StreamJob, filter_by_batch_keys
from lotatlas.streaming.state import emit_max_row_updates
from lotatlas.workspace import stage

BAD_DOCUMENTS = Table(
    "bad_documents",
    ("response_id",),
    "response_id bigint, requested_lot_id string, error string",
)
# Column-level provenance for listings: each value with the ID of its source page.
LISTING_SOURCES = Table(
    "listing_sources",
    ("id",),
    ", ".join(
        (
            f"{name} {data_type}"
            if name == "id"
            else f"{name} struct<page_id:bigint,value:{data_type}>"
        )
        for name, data_type in LISTINGS.types.items()
    ),
)


def _get_output_table(table: Table) -> Table:
    return LISTING_SOURCES if table == LISTINGS else table


def _get_first_unmerged_batch_id(store: Store, output_table: Table) -> int:
    return store.mark(f"unmerged/{output_table.name}") or 0


def _has_unmerged_batches(store: Store, output_table: Table) -> bool:
    return _get_first_unmerged_batch_id(store, output_table) <= get_last_batch_id(
        store, output_table
    )


def _read_unmerged_rows(store: Store, table: Table) -> DataFrame:
    """Read the rows written for `table` since the last merge. Listings keep stored values that no page has supplied."""
    output_table = _get_output_table(table)
    updates_df = read_latest_rows(
        store, output_table, _get_first_unmerged_batch_id(store, output_table)
    )
    return (
        listings.merge_listings(store.read(LISTINGS), updates_df)
        if table == LISTINGS
        else updates_df
    )


def read_current_rows(store: Store, table: Table) -> DataFrame:
    """Read a stored table, such as `LOTS` or `LISTINGS`, as of its stream's last completed batch."""
    store.start_empty(table)
    stored_df = store.read(table)
    return (
        upsert(stored_df, _read_unmerged_rows(store, table), table.key)
        if _has_unmerged_batches(store, _get_output_table(table))
        else stored_df
    )


def _merge_batches(job: StreamJob, *tables: Table) -> bool:
    """Merge pending batches into the stored `tables`, and return whether any table was rewritten."""
    stale_tables = [
        table
        for table in tables
        if _has_unmerged_batches(job.store, _get_output_table(table))
    ]
    job.store.start_empty(*stale_tables)
    for table in stale_tables:
        job.store.merge_staged(table, _read_unmerged_rows(job.store, table))
        job.store.note(
            f"unmerged/{_get_output_table(table).name}",
            get_last_batch_id(job.store, _get_output_table(table)) + 1,
        )
    return bool(stale_tables)


def stream_lot_upserts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pacing
) -> DataFrame:
    """Upsert the catalog feed into `lots`, keeping the highest record_id per id regardless of arrival order."""
    job = StreamJob("lots", spark, data_dir, store_dir, **pacing)
    updates_df = normalize_lots(
        emit_max_row_updates(job.read(CATALOG_FEED), ["id"], ["record_id"]),
        ingested_at="seen_at",
    )
    job.run(
        updates_df,
        "update",
        partial(job.write, LOTS),
        partial(_merge_batches, job, LOTS),
    )
    return read_current_rows(job.store, LOTS)


def stream_detail_upserts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pacing
) -> DataFrame:
    """Upsert incoming detail documents into `lot_details`, with coordinates from existing geocoder responses.

    The latest valid response is kept per document id. No worklist or request budget applies. Failed and invalid
    responses are written to `bad_documents`.
    """
    job = StreamJob("details", spark, data_dir, store_dir, **pacing)
    geocodes_df = get_latest_geocodes(
        geocode_answers(read_bodies(spark, data_dir, GEOCODE_RESPONSES))
    )
    geocodes_df = stage(
        geocodes_df.select("address", "latitude", "longitude").orderBy("address"),
        "geocodes",
    )
    documents_df = flatten_details(detail_documents(job.read_bodies(DETAIL_RESPONSES)))
    # Bad responses have no document id, so key them by response_id to keep them distinct.
    latest_df = emit_max_row_updates(
        documents_df,
        ["id", F.when(F.col("id").isNull(), F.col("response_id"))],
        RECENCY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame) -> None:
        observation = Observation()
        batch_df = stage(
            batch_df.observe(observation, F.count("error").alias("bad")), "documents"
        )
        geocoded_df = enrich_coordinates(
            batch_df.filter("error IS NULL"),
            filter_by_batch_keys(geocodes_df, batch_df, "address"),
        )
        job.write(
            LOT_DETAILS, geocoded_df.withColumnRenamed("fetched_at", "ingested_at")
        )
        job.write(BAD_DOCUMENTS, batch_df.filter("error IS NOT NULL"))
        log.info("Skipped %d bad detail responses.", observation.get["bad"])

    job.run(
        latest_df,
        "update",
        process_batch,
        partial(_merge_batches, job, LOT_DETAILS, BAD_DOCUMENTS),
    )
    return read_current_rows(job.store, LOT_DETAILS)


def stream_listing_upserts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    layout: SiteLayout = DEFAULT_LAYOUT,
    **pacing,
) -> DataFrame:
    """Upsert crawled pages into `listings`, and write unparseable pages to `rejected_pages`.

    Each value's source page is tracked, so a late-arriving page fills in missing values without overwriting newer ones.
    """
    job = StreamJob("listings", spark, data_dir, store_dir, **pacing)
    pages_df = listings.parse_listings(
        extract_detail_page_texts(job.read_bodies(CRAWL_PAGES), layout), layout
    )
    # Rejected pages belong to no listing, so key them by the rejection struct to keep them distinct.
    rejection = F.when(
        F.col("reason").isNotNull(), F.struct(*REJECTED_PAGES.columns)
    ).alias("rejection")
    candidates_df = pages_df.dropDuplicates(["page_id"]).select(
        rejection, "id", *listings.offers()
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = stage(batch_df, "winners")
        job.write(LISTING_SOURCES, batch_df.filter("rejection IS NULL"))
        job.write(
            REJECTED_PAGES,
            batch_df.filter("rejection IS NOT NULL").select("rejection.*"),
        )

    latest_df = listings.get_latest_values(candidates_df, "rejection")
    job.run(
        latest_df,
        "update",
        process_batch,
        partial(_merge_batches, job, LISTINGS, REJECTED_PAGES),
    )
    return read_current_rows(job.store, LISTINGS)
