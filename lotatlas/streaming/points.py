"""Maintain the map's points incrementally from three independent input streams.

The pipeline has three stateful stages, each of which emits only changes. The first, keyed by id, tracks the latest
version of each lot and detail, along with the previous version to retract. The second, keyed by address, adds
coordinates to details. The third, keyed by lot_id, joins details to their lots.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.functions.assets import first_address
from lotatlas.functions.columns import ColumnOrName, as_column
from lotatlas.functions.dates import to_micros
from lotatlas.functions.geo import is_located
from lotatlas.functions.text import is_blank
from lotatlas.operators.details import flatten_details
from lotatlas.operators.lots import normalize_lots
from lotatlas.sources.responses import detail_documents, geocode_answers
from lotatlas.sources.store import Store
from lotatlas.sources.tables import (
    CATALOG_FEED,
    DETAIL_RESPONSES,
    GEOCODE_RESPONSES,
    LOT_DETAILS,
    LOTS,
    Table,
)
from lotatlas.streaming.outputs import read_latest_rows
from lotatlas.streaming.runner import StreamJob
from lotatlas.streaming.state import track_member_changes, join_members_with_shared

INITIAL_LOTS = Table(
    "initial_lots",
    ("id",),
    "id string, lot_id string, title string, reserve_price bigint, status string, location_name string",
)
INITIAL_DETAILS = Table(
    "initial_details",
    ("id",),
    "id string, lot_id string, first_address string, latitude double, longitude double",
)
# Details left-joined to their lots. A row is a map point if it has a matching lot and both coordinates.
PAIRED_DETAILS = Table(
    "paired_details",
    ("detail_id",),
    "id string, detail_id string, lot_id string, title string, reserve_price bigint, status string, address string, "
    "lat double, lng double",
)
# Salt each address across this many keys to limit skew, since an address may be just a city name.
ADDRESS_SHARDS = 4096

# Combined schema of lots, details and geocodes. Streamed detail documents have an `address` instead of coordinates.
_VALUE_TYPES = {**INITIAL_LOTS.types, **INITIAL_DETAILS.types, "address": "string"}


def _build_value_struct(*input_cols: str) -> Column:
    fields = (
        (F.col(name) if name in input_cols else F.lit(None).cast(dtype), name)
        for name, dtype in _VALUE_TYPES.items()
    )
    return F.struct(*(field.alias(name) for field, name in fields if name != "id"))


def _build_message(
    key: Column,
    member: ColumnOrName,
    version: ColumnOrName,
    value: Column | None,
    shared: bool,
) -> Column:
    """Build an input row for `track_member_changes`. A None `value` is a tombstone; rows with a null `key` are dropped."""
    return F.struct(
        key.alias("key"),
        as_column(member).alias("member"),
        as_column(version).cast("array<bigint>").alias("version"),
        (F.when(F.lit(False), _build_value_struct()) if value is None else value).alias(
            "value"
        ),
        F.lit(shared).alias("is_shared"),
    )


def _emit_messages(rows: DataFrame, *messages: Column) -> DataFrame:
    return rows.select(F.inline(F.array(*messages))).filter("key IS NOT NULL")


def _key(kind: str, *parts: ColumnOrName) -> Column:
    """Build a composite key prefixed with `kind`. The key is null if any of `parts` is null."""
    return reduce(lambda acc, part: F.concat(acc, F.lit(" "), part), parts, F.lit(kind))


def _has_key_prefix(kind: str) -> Column:
    return F.col("key").startswith(f"{kind} ")


def _shard_id(detail_id: str) -> Column:
    return F.pmod(F.xxhash64(detail_id), F.lit(ADDRESS_SHARDS)).cast("string")


def _build_version_stream(job: StreamJob) -> DataFrame:
    """Union all stored and incoming versions of lots, details and geocodes into one stream.

    Each detail document also subscribes its shard to the geocode for its address, so geocodes are replicated only to
    shards that contain a detail.
    """
    job.store.start_empty(LOTS, LOT_DETAILS)
    details_df = job.store.read(LOT_DETAILS).withColumn(
        "first_address", first_address()
    )
    stored_lots_df, stored_details_df = job.open(
        {INITIAL_LOTS: job.store.read(LOTS), INITIAL_DETAILS: details_df}
    )
    feed_df = normalize_lots(job.read(CATALOG_FEED), "seen_at", "record_id")
    documents_df = detail_documents(job.read_bodies(DETAIL_RESPONSES)).filter(
        "error IS NULL"
    )
    documents_df = flatten_details(
        documents_df.withColumn("first_address", F.get("assets", 0)["alamat"])
    )
    documents_df = documents_df.withColumn(
        "address", F.when(~is_blank("address"), F.col("address"))
    )
    geocodes_df = geocode_answers(job.read_bodies(GEOCODE_RESPONSES))

    min_version = F.array()
    fetch_version = F.array(to_micros("fetched_at"), "response_id")
    lot_key = _key("lot", "id")
    detail_key = _key("detail", "id")
    address_key = _key("address", "address")
    streams = (
        _emit_messages(
            stored_lots_df,
            _build_message(
                lot_key,
                "id",
                min_version,
                _build_value_struct(*INITIAL_LOTS.columns),
                shared=False,
            ),
        ),
        _emit_messages(
            feed_df,
            _build_message(
                lot_key,
                "id",
                F.array("record_id"),
                _build_value_struct(*INITIAL_LOTS.columns),
                shared=False,
            ),
        ),
        _emit_messages(
            stored_details_df,
            _build_message(
                detail_key,
                "id",
                min_version,
                _build_value_struct(*INITIAL_DETAILS.columns),
                shared=False,
            ),
        ),
        _emit_messages(
            documents_df,
            _build_message(
                detail_key,
                "id",
                fetch_version,
                _build_value_struct("lot_id", "first_address", "address"),
                shared=False,
            ),
            _build_message(
                address_key,
                _shard_id("id"),
                min_version,
                _build_value_struct("address"),
                shared=False,
            ),
        ),
        _emit_messages(
            geocodes_df,
            _build_message(
                address_key,
                F.lit("place"),
                fetch_version,
                _build_value_struct("latitude", "longitude"),
                shared=True,
            ),
        ),
    )
    return reduce(DataFrame.union, streams)


def _rekey_by_address(changes_df: DataFrame) -> DataFrame:
    """Rekey changed details from their previous address to the new one, and route geocodes to subscribed shards."""
    new_key, old_key = (
        _key("address", _shard_id("member"), f"{struct_col}.address")
        for struct_col in ("value", "previous")
    )
    subscriber_key = _key("address", "member", "value.address")
    geocode = F.get("shared", 0)
    return _emit_messages(
        changes_df,
        _build_message(
            F.when(_has_key_prefix("detail"), new_key),
            "member",
            "version",
            F.col("value"),
            shared=False,
        ),
        _build_message(
            F.when(_has_key_prefix("detail"), old_key),
            "member",
            "version",
            None,
            shared=False,
        ),
        _build_message(
            F.when(geocode.isNotNull(), subscriber_key),
            geocode["member"],
            geocode["version"],
            geocode["value"],
            shared=True,
        ),
    )


def _rekey_by_lot_id(changes_df: DataFrame, geocoded_df: DataFrame) -> DataFrame:
    """Rekey changed lots and details to their new lot_id. Details with an address are taken from `geocoded_df`."""
    new_key = _key("lot_id", "value.lot_id")
    old_key = _key("lot_id", "previous.lot_id")
    skips_geocoding = _has_key_prefix("detail") & F.col("value.address").isNull()
    geocode = F.col("shared")
    direct_df = _emit_messages(
        changes_df,
        _build_message(
            F.when(_has_key_prefix("lot"), new_key),
            "member",
            "version",
            F.col("value"),
            shared=True,
        ),
        _build_message(
            F.when(_has_key_prefix("lot"), old_key),
            "member",
            "version",
            None,
            shared=True,
        ),
        _build_message(
            F.when(skips_geocoding, new_key),
            "member",
            "version",
            F.col("value"),
            shared=False,
        ),
        _build_message(
            F.when(_has_key_prefix("detail"), old_key),
            "member",
            "version",
            None,
            shared=False,
        ),
    )
    geocoded_value = (
        F.col("value")
        .withField("latitude", geocode.value.latitude)
        .withField("longitude", geocode.value.longitude)
    )
    version = F.concat("version", F.coalesce(geocode["version"], F.array()))
    return direct_df.union(
        _emit_messages(
            geocoded_df,
            _build_message(new_key, "member", version, geocoded_value, shared=False),
        )
    )


def read_live_points(store: Store) -> DataFrame:
    """Return the map's points as of the last committed batch."""
    return read_latest_rows(store, PAIRED_DETAILS).filter(
        F.col("id").isNotNull() & is_located("lat", "lng")
    )


def stream_map_points(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pacing
) -> DataFrame:
    """Maintain the map's points as catalog records, detail documents and geocoder responses arrive.

    The job starts from the stored lots and details. The latest geocode for an address sets, updates or clears the
    coordinates of streamed documents with that address, regardless of arrival order. Invalid responses are skipped.
    """
    job = StreamJob("map_points", spark, data_dir, store_dir, **pacing)
    changes_df = job.relay(
        "winners", track_member_changes(_build_version_stream(job), ["key"])
    )
    rekeyed_df = job.relay(
        "places",
        _rekey_by_lot_id(
            changes_df, join_members_with_shared(_rekey_by_address(changes_df), ["key"])
        ),
        "update",
    )
    joined_df = track_member_changes(rekeyed_df, ["key"]).withColumn(
        "lot", F.explode_outer("shared")
    )
    rows = joined_df.selectExpr(
        *("lot.member AS id", "member AS detail_id", "value.lot_id"),
        *("lot.value.title", "lot.value.reserve_price", "lot.value.status"),
        "coalesce(value.first_address, lot.value.location_name) AS address",
        *("value.latitude AS lat", "value.longitude AS lng"),
    )
    job.run(rows, "append", partial(job.write, PAIRED_DETAILS))
    return read_live_points(job.store)
