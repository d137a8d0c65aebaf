"""Per-lot monitoring streams: price cuts, saved search alerts, presence sessions and detail fetch lag.

Late data can invalidate output already written for a lot. The state holds just enough per lot to detect this, and
the batch then rewrites that lot's rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotatlas.functions.dates import MICROS_PER_HOUR, from_micros, to_micros
from lotatlas.functions.money import amount
from lotatlas.operators import sightings
from lotatlas.operators.history import SIGHTING_ORDER
from lotatlas.operators.search import searched_areas
from lotatlas.sources.responses import is_failed_fetch
from lotatlas.sources.store import read_tables
from lotatlas.sources.tables import (
    CATALOG_FEED,
    DETAIL_RESPONSES,
    LOT_DETAILS,
    SEARCH_REQUESTS,
    Table,
)
from lotatlas.streaming.outputs import read_latest_rows
from lotatlas.streaming.runner import StreamJob
from lotatlas.streaming.state import Rows, fold_by_key, emit_max_row_updates
from lotatlas.workspace import stage

# Records that set a new minimum price for their lot. Rows with a non-null old_price are the alerts.
PRICE_LOWS = Table(
    "price_lows",
    ("lot_id",),
    "record_id bigint, lot_id string, seen_at timestamp_ntz, old_price bigint, new_price bigint, cut_share double",
)
SEARCH_ALERTS = Table(
    "search_alerts",
    ("lot_id", "search_id"),
    "search_id bigint, lot_id string, record_id bigint, seen_at timestamp_ntz, reserve_price bigint",
)
LOT_SPELLS = Table(
    "lot_spells",
    ("lot_id",),
    "lot_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, sightings bigint, last_status string",
)
DETAIL_LAGS = Table(
    "detail_lags",
    ("record_id",),
    "record_id bigint, lot_id string, response_id bigint, lag_seconds bigint",
)


def _find_price_lows(prices: Rows) -> Rows:
    lows = []
    for sighting in sorted(prices, key=itemgetter(*SIGHTING_ORDER)):
        if not lows or sighting["new_price"] < lows[-1]["new_price"]:
            lows.append(sighting)
    return lows


def _add_old_prices(_: Rows, lows: Rows) -> tuple[Rows, Iterable[dict]]:
    old_prices = [None, *(low["new_price"] for low in lows)]
    return lows, (
        low | {"old_price": old_price} for low, old_price in zip(lows, old_prices)
    )


def stream_price_cuts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pacing
) -> DataFrame:
    """Maintain an alert for every sighting of a lot at a new lowest price.

    Late data cannot turn a record that is not a new low into one, so only the lows are kept in state. A
    late record may update or retract some of them.
    """
    job = StreamJob("price_cuts", spark, data_dir, store_dir, **pacing)
    event_time = to_micros("seen_at").alias("seen_at")
    price = amount("reserve_text").alias("new_price")
    prices_df = (
        job.read(CATALOG_FEED)
        .select("lot_id", "record_id", event_time, price)
        .filter("new_price > 0")
    )
    output_schema = "lot_id string, record_id bigint, seen_at bigint, new_price bigint, old_price bigint"
    lows_df = fold_by_key(
        prices_df, ["lot_id"], _find_price_lows, _add_old_prices, output_schema
    ).withColumns(
        {
            "seen_at": from_micros("seen_at"),
            "cut_share": F.expr("(old_price - new_price) / old_price"),
        }
    )
    job.run(lows_df, "append", partial(job.write, PRICE_LOWS))
    return read_latest_rows(job.store, PRICE_LOWS).filter(
        F.col("old_price").isNotNull()
    )


def stream_search_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, **pacing
) -> DataFrame:
    """Maintain one alert per saved search and geocoded lot, based on the lot's first matching record.

    An alert is rewritten only if an earlier record arrives late.
    """
    job = StreamJob("search_alerts", spark, data_dir, store_dir, **pacing)
    requests_df, details_df = read_tables(spark, data_dir, SEARCH_REQUESTS, LOT_DETAILS)
    price = amount("reserve_text").alias("reserve_price")
    records_df = job.read(CATALOG_FEED).select(
        "lot_id", "title", price, *SIGHTING_ORDER
    )
    matches_df = sightings.search_matches(
        records_df, stage(searched_areas(details_df, requests_df), "areas"), requests_df
    )
    alerts_df = emit_max_row_updates(
        matches_df, SEARCH_ALERTS.key, [F.bitwise_not("record_id")]
    )
    job.run(alerts_df, "update", partial(job.write, SEARCH_ALERTS))
    return read_latest_rows(job.store, SEARCH_ALERTS)


def _merge_sessions(gap: int, pieces: Rows) -> Rows:
    """Merge a lot's existing sessions and single sightings into sessions. Sightings may omit `first_seen` and the count."""
    sessions = []
    intervals = (
        {"first_seen": interval["last_seen"], "sightings": 1} | interval
        for interval in pieces
    )
    for interval in sorted(intervals, key=itemgetter("first_seen")):
        if sessions and interval["first_seen"] <= sessions[-1]["last_seen"] + gap:
            merged_fields = {
                "first_seen": sessions[-1]["first_seen"],
                "sightings": sessions[-1]["sightings"] + interval["sightings"],
            }
            interval = (
                max(
                    sessions.pop(), interval, key=itemgetter("last_seen", "last_record")
                )
                | merged_fields
            )
        sessions.append(interval)
    return sessions


def stream_lot_presence(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    gap_hours: int = 168,
    **pacing,
) -> DataFrame:
    """Sessionize each lot's sightings into the periods it was listed. A gap over `gap_hours` means it was withdrawn.

    Spark's session windows emit a session only after the watermark closes it, but here a late record may merge any two
    adjacent sessions. The state therefore holds each lot's list of sessions. Deduplication is keyed by record rather
    than by lot, so a hot lot's record ids are not concentrated in one task.
    """
    job = StreamJob("lot_presence", spark, data_dir, store_dir, **pacing)
    sightings_df = job.read(CATALOG_FEED).select(
        "lot_id",
        to_micros("seen_at").alias("last_seen"),
        F.col("status").alias("last_status"),
        F.col("record_id").alias("last_record"),
    )
    fold = partial(_merge_sessions, gap_hours * MICROS_PER_HOUR)
    deduplicated_df = sightings_df.dropDuplicates(["last_record"])
    output_schema = "lot_id string, first_seen bigint, last_seen bigint, sightings bigint, last_status string"
    sessions_df = fold_by_key(
        deduplicated_df,
        ["lot_id"],
        fold,
        lambda _, sessions: (sessions, sessions),
        output_schema,
    )
    output_df = sessions_df.withColumns(
        {name: from_micros(name) for name in ("first_seen", "last_seen")}
    )
    job.run(output_df, "append", partial(job.write, LOT_SPELLS))
    return read_latest_rows(job.store, LOT_SPELLS)


def stream_detail_lag(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    max_lag_hours: int = 48,
    slot_hours: float = 12,
    **pacing,
) -> DataFrame:
    """Maintain the lag from each catalog sighting to the lot's next detail fetch, reading both as streams.

    Spark's stream-stream join would pair every sighting of a hot lot with every fetch, and needs a watermark to emit
    unmatched sightings. Instead, each lot's state is bucketed into time slots of `slot_hours`. A slot holds its own
    sightings and fetches plus the first fetch after it, and each batch recomputes the lags for the slots it touches.
    Shorter slots split a hot lot further, at the cost of replicating each fetch to more slots.
    """
    job = StreamJob("detail_lag", spark, data_dir, store_dir, **pacing)
    sightings_df = job.read(CATALOG_FEED).selectExpr(
        "record_id", "lot_id", "seen_at AS at"
    )
    successful_df = job.read(DETAIL_RESPONSES).filter(~is_failed_fetch())
    fetches_df = successful_df.selectExpr(
        "response_id", "requested_lot_id AS lot_id", "fetched_at AS at"
    )

    slot_micros = math.ceil(slot_hours * MICROS_PER_HOUR)
    event_slot = to_micros("at") - F.pmod(to_micros("at"), F.lit(slot_micros))
    lookback_micros = F.when(F.col("response_id").isNull(), 0).otherwise(
        math.ceil(max_lag_hours / slot_hours) * slot_micros
    )
    slots = F.sequence(
        event_slot - lookback_micros, event_slot, F.lit(slot_micros).cast("bigint")
    )
    exploded_df = sightings_df.unionByName(
        fetches_df, allowMissingColumns=True
    ).withColumn("slot", F.explode(slots))
    event = F.struct("at", "response_id", "record_id")
    is_event_slot = F.col("slot") == event_slot
    updated_slots_df = exploded_df.groupBy("lot_id", "slot").agg(
        F.collect_set(F.when(is_event_slot, event)).alias("events"),
        F.min(F.when(~is_event_slot, event)).alias("next_fetch"),
        F.count("record_id").alias("sightings"),
    )
    events_df = updated_slots_df.filter("sightings > 0").selectExpr(
        "lot_id", "inline(array_append(events, next_fetch))"
    )

    def process_batch(batch_df: DataFrame) -> None:
        job.write(
            DETAIL_LAGS,
            sightings.match_first_fetches(
                stage(batch_df.dropna(subset="at"), "events"), max_lag_hours
            ),
        )

    job.run(events_df, "update", process_batch)
    return read_latest_rows(job.store, DETAIL_LAGS)
