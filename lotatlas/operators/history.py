"""Reconstruct the history of lots, prices and view counts, which the current-state tables do not retain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.algorithms.keyed import top_n_per_key, get_latest_per_key
from lotatlas.functions.dates import hours, seconds_between
from lotatlas.functions.money import amount, market_value
from lotatlas.functions.text import canonicalize, is_blank, null_to_empty
from lotatlas.sources.responses import RECENCY_COLUMNS
from lotatlas.workspace import stage

# Sort key that puts feed records in event-time order, regardless of arrival order.
SIGHTING_ORDER = ("seen_at", "record_id")
# TAYANG means listed, and BERLANGSUNG means open for bids.
OPEN_STATUSES = ("TAYANG", "BERLANGSUNG")


def _state_changes(
    feed: DataFrame, state: Column, **measures: ordered.WindowMeasure
) -> DataFrame:
    """Return the records where an id's `state` first appears or differs from its previous value, `earlier`."""
    states = feed.select("id", *SIGHTING_ORDER, state.alias("state"))
    measures = {"earlier": ordered.previous("state"), **measures}
    scanned = ordered.scan(states, ["id"], SIGHTING_ORDER, measures, distinct=True)
    return stage(scanned.filter("NOT state <=> earlier"), "changes")


def validity_periods(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of price and status per id, where each period is valid until the next begins."""
    state = F.struct(
        amount("reserve_text").alias("reserve_price"),
        null_to_empty("status").alias("status"),
    )
    changes = _state_changes(
        feed, state, number=ordered.position(), total=ordered.group_total(F.lit(1))
    )
    measures = {
        "period": ordered.position(),
        "next": ordered.following(F.struct("seen_at", "number")),
    }
    return ordered.scan(
        changes.drop("earlier"), ["id"], ["number"], measures
    ).selectExpr(
        "id",
        "CAST(period AS int) AS period",
        "state.*",
        "seen_at AS valid_from",
        "next.seen_at AS valid_to",
        "coalesce(next.number, total + 1) - number AS sightings",
    )


def transition_counts(feed: DataFrame) -> DataFrame:
    """Count transitions and distinct lots per status pair, with the median hours spent in the previous status."""
    changes = _state_changes(feed.filter(~is_blank("status")), canonicalize("status"))
    transitions = ordered.scan(
        changes, ["id"], SIGHTING_ORDER, {"since": ordered.previous("seen_at")}
    )
    transitions = transitions.filter(F.col("earlier").isNotNull()).select(
        "id",
        F.col("earlier").alias("from_status"),
        F.col("state").alias("to_status"),
        (seconds_between("since", "seen_at").cast("double") / 3600).alias("hours"),
    )
    transitions = stage(transitions, "transitions")
    key_cols = ["from_status", "to_status"]
    lot_counts = transitions.groupBy(*key_cols).agg(
        F.count_distinct("id").alias("lots")
    )
    durations = ordered.exact_quantiles(
        transitions, key_cols, "hours", {"median_hours": 0.5}
    )
    return durations.join(lot_counts, key_cols).select(
        *key_cols, F.col("n").alias("transitions"), "lots", "median_hours"
    )


def weekly_stock(
    lots: DataFrame, feed: DataFrame, first_day: date, num_weeks: int
) -> DataFrame:
    """Return weekly snapshots of lot count and value per office and status, beginning at the start of `first_day`.

    Each id is first deduplicated to at most one state per week, so its window partition stays small however many
    records it has. States are aggregated by the range of weeks they span before being exploded to weekly rows.
    """
    first_visible_week = (
        F.floor(F.datediff(F.col("seen_at").cast("date"), F.lit(first_day)) / 7) + 1
    )
    state_cols = ("id", "office_id", "status", "reserve_price")
    feed_states = feed.withColumns(
        {
            "reserve_price": amount("reserve_text"),
            "week": F.greatest(first_visible_week, F.lit(0)),
        }
    )
    feed_states = feed_states.filter(F.col("week") < num_weeks).select(
        *state_cols, "week", *SIGHTING_ORDER
    )
    stored_states = lots.select(*state_cols, F.lit(0).alias("week"))
    states = get_latest_per_key(
        feed_states.unionByName(stored_states, allowMissingColumns=True),
        ["id", "week"],
        SIGHTING_ORDER,
    )

    end_week = F.lead("week", default=num_weeks).over(
        Window.partitionBy("id").orderBy("week")
    )
    intervals = (
        states.withColumn("until", end_week)
        .groupBy(
            "week",
            "until",
            null_to_empty("office_id").alias("office_id"),
            null_to_empty("status").alias("status"),
        )
        .agg(
            F.count("*").alias("lots"),
            F.sum(market_value("reserve_price")).alias("total_reserve"),
        )
    )
    exploded = intervals.withColumn(
        "week", F.explode(F.sequence("week", F.col("until") - 1))
    )
    as_of = F.date_add(F.lit(first_day), (F.col("week") * 7).cast("int")).alias("as_of")
    return exploded.groupBy(as_of, "office_id", "status").agg(
        F.sum("lots").alias("lots"), F.sum("total_reserve").alias("total_reserve")
    )


def find_stale_open_lots(lots: DataFrame, feed: DataFrame, min_days: int) -> DataFrame:
    """Return the lots last seen with an open status at least `min_days` before the latest feed record."""
    state_cols = ("lot_id", "office_id", "status")
    feed_states = feed.select(*state_cols, *SIGHTING_ORDER)
    latest = get_latest_per_key(
        feed_states.unionByName(lots.select(*state_cols, "ingested_at"), True),
        ["lot_id"],
        SIGHTING_ORDER,
    )
    latest = latest.select(
        "lot_id",
        null_to_empty("office_id").alias("office_id"),
        canonicalize("status").alias("status"),
        F.coalesce("seen_at", "ingested_at").alias("last_seen"),
        feed.agg(F.max("seen_at")).scalar().alias("now"),
    )
    with_age = latest.withColumn(
        "days_unseen", F.expr("(now - last_seen) DIV INTERVAL 1 DAY")
    ).drop("now")
    return with_age.filter(
        F.col("status").isin(*OPEN_STATUSES) & (F.col("days_unseen") >= min_days)
    )


def compare_with_catalog(documents: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each document from `decode_valid_documents` with its lot's latest catalog record as of the fetch.

    The as-of join avoids generating row pairs: both sides are unioned and ordered by time within each lot,
    and each document takes the preceding catalog record.
    """
    common_cols = (
        "lot_id",
        amount("reserve_text").alias("price"),
        null_to_empty("status").alias("status"),
    )
    detail_events = stage(
        documents.select(*common_cols, F.col("fetched_at").alias("at"), "response_id"),
        "documents",
    )
    catalog_events = feed.select(
        *common_cols, F.col("seen_at").alias("at"), "record_id"
    )
    events = detail_events.unionByName(catalog_events, allowMissingColumns=True)
    previous_record = ordered.previous(
        F.when(F.col("record_id").isNotNull(), F.struct("record_id", "price", "status"))
    )
    # Catalog records have a null response_id, so they sort before documents with the same timestamp.
    scanned = ordered.scan(
        events,
        ["lot_id"],
        ["at", "response_id", "record_id"],
        {"record": previous_record},
        distinct=True,
    )
    same_price = F.col("price") == F.col("record.price")
    same_status = F.col("status") == F.col("record.status")
    comparison_result = (
        F.when(F.col("record").isNull(), "unseen")
        .when(same_price & same_status, "equal")
        .when(same_status, "price")
        .when(same_price, "status")
        .otherwise("both")
    )
    return scanned.filter(F.col("response_id").isNotNull()).select(
        "response_id",
        "lot_id",
        "record.record_id",
        F.col("price").alias("detail_price"),
        F.col("record.price").alias("catalog_price"),
        comparison_result.alias("verdict"),
    )


def top_lots_by_view_growth(documents: DataFrame, limit: int) -> DataFrame:
    """Return each office's top `limit` lots in `decode_valid_documents` by views gained per day, over at least a day."""
    snapshots = documents.filter(F.col("view_count").isNotNull())
    snapshot = F.struct(
        *RECENCY_COLUMNS,
        F.col("view_count").alias("views"),
        null_to_empty("office_id").alias("office_id"),
    )
    first_and_last = snapshots.groupBy("lot_id").agg(
        F.min(snapshot).alias("a"), F.max(snapshot).alias("b")
    )
    days = seconds_between("a.fetched_at", "b.fetched_at").cast("double") / 86400
    growth = first_and_last.select(
        "b.office_id",
        "lot_id",
        F.expr("b.views - a.views AS gained"),
        days.alias("days"),
    )
    rates = growth.filter("gained > 0 AND days >= 1").withColumn(
        "views_per_day", F.expr("gained / days")
    )
    ranked = top_n_per_key(
        rates, ["office_id"], [F.desc("views_per_day"), "lot_id"], limit
    )
    return ranked.select("office_id", "position", "lot_id", "gained", "views_per_day")


def with_trailing_mean_price(feed: DataFrame, window_hours: int) -> DataFrame:
    """Return each priced record with the mean price of its office over the preceding `window_hours`.

    A sliding window frame would re-aggregate a busy office's entire window for every record. Instead, each
    price is added to a running sum just after its timestamp and subtracted just after its window expires, and
    each record reads that sum once.
    """
    priced = feed.select(
        "office_id", *SIGHTING_ORDER, amount("reserve_text").alias("reserve_price")
    )
    priced = stage(
        priced.filter(~is_blank("office_id") & (F.col("reserve_price") > 0)), "prices"
    )
    with_expiry = priced.withColumn("expiry", F.col("seen_at") + hours(window_hours))
    events_expr = (
        "stack(3, seen_at, 0, 0, seen_at, 1, 1, expiry, 1, -1) AS (at, phase, sign)"
    )
    events = with_expiry.selectExpr(
        "office_id", "record_id", "reserve_price", events_expr
    )
    delta = (F.col("reserve_price") * F.col("sign")).cast("decimal(38,0)")
    measures = {
        "peers": ordered.sum_preceding("sign"),
        "total": ordered.sum_preceding(delta),
    }
    scanned = ordered.scan(
        events, ["office_id"], ["at", "phase", "record_id"], measures, distinct=True
    )
    means = scanned.filter("sign = 0").withColumn(
        "peer_mean", F.try_divide(F.col("total").cast("double"), "peers")
    )
    ratio = F.col("reserve_price") / F.col("peer_mean")
    return means.select(
        "record_id",
        "office_id",
        "reserve_price",
        "peers",
        "peer_mean",
        ratio.alias("ratio"),
    )
