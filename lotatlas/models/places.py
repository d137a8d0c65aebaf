"""Impute missing lot coordinates and cluster geocoded lots into zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import join_lookup_table, disable_broadcast
from lotatlas.algorithms.kmeans import fit_centres, with_nearest_centre
from lotatlas.functions.addresses import parse_address, normalize_address
from lotatlas.functions.assets import first_address
from lotatlas.functions.geo import distance_m, is_valid_coordinate
from lotatlas.functions.text import null_to_empty, empty_to_null, simplified
from lotatlas.models.regression import is_held_out
from lotatlas.operators.maps import median_centres
from lotatlas.workspace import stage

# Columns that form a place key, most specific first. The two-part address keys tolerate a typo in the third part.
_LEVELS = (
    ("village", "district", "city"),
    ("village", "district"),
    ("village", "city"),
    ("district", "city"),
    ("location",),
    ("city",),
    ("office_id",),
    ("organizer",),
    (),
)
_BASELINE_LEVEL = _LEVELS.index(("organizer",))
# About ten metres: finer than any estimate, but coarse enough to aggregate many rows into one value.
_DEGREE_DIGITS = 4


def _place_keys() -> Column:
    """Return an array of hashed place keys indexed by level. A key is null if any of its columns is null."""
    keys = (
        F.when(
            F.concat(F.lit(""), *columns).isNotNull(),
            F.xxhash64(F.lit(level), *columns),
        )
        for level, columns in enumerate(_LEVELS)
    )
    return F.array(*keys)


def estimate_positions(lots_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Estimate each detail's coordinates as the median of the training rows with the most specific matching place key.

    The result contains the detail's `role`, its stored coordinates, the `estimate`, and for comparison a `baseline`
    based only on the organizer's office. Medians keep the estimates robust to geocoding outliers.
    """
    role = (
        F.when(~is_valid_coordinate(), "unlocated")
        .when(is_held_out(), "held_out")
        .otherwise("training")
    )
    parsed_df = details_df.withColumn(
        "normal", normalize_address(first_address())
    ).withColumns(parse_address("normal"))
    parsed_df = parsed_df.withColumns(
        {
            "detail_id": F.col("id"),
            "role": role,
            "organizer": null_to_empty("organizer_office"),
        }
    )
    location = empty_to_null(simplified("location_name"))
    lot_places_df = lots_df.select(
        "lot_id",
        location.alias("location"),
        empty_to_null("office_id").alias("office_id"),
    )
    base_cols = ("detail_id", "role", "latitude", "longitude")
    df = stage(
        parsed_df.join(lot_places_df, "lot_id", "left").select(
            *base_cols, _place_keys().alias("places")
        ),
        "places",
    )

    place_keys_df = df.select(
        *base_cols, F.posexplode("places").alias("level", "place")
    ).dropna(subset="place")
    rounded_coords = {
        axis: F.round(axis, _DEGREE_DIGITS) for axis in ("latitude", "longitude")
    }
    gazetteer_df = median_centres(
        place_keys_df.filter("role = 'training'").withColumns(rounded_coords), "place"
    )
    matched_df = join_lookup_table(
        place_keys_df.select("detail_id", "level", "place"),
        disable_broadcast(gazetteer_df),
        ["place"],
        "inner",
    )
    centre = F.struct(
        F.col("centre_lat").alias("est_lat"), F.col("centre_lng").alias("est_lng")
    )
    estimates_df = matched_df.groupBy("detail_id").agg(
        F.min_by(centre, "level").alias("estimate"),
        F.min_by(
            centre, F.when(F.col("level") >= _BASELINE_LEVEL, F.col("level"))
        ).alias("baseline"),
    )
    return df.select(*base_cols).join(estimates_df, "detail_id", "left")


def position_errors(estimates_df: DataFrame) -> DataFrame:
    """Return the median distance of the estimate and the baseline from the stored coordinates of held-out rows."""

    def median_error(column: str) -> Column:
        error = distance_m(
            "latitude", "longitude", f"{column}.est_lat", f"{column}.est_lng"
        )
        return F.approx_percentile(error, 0.5).alias(f"{column}_error_m")

    held_out_df = estimates_df.filter("role = 'held_out'")
    return held_out_df.agg(
        F.count("*").alias("held_out_rows"),
        median_error("estimate"),
        median_error("baseline"),
    )


def assign_zones(points_df: DataFrame, max_zones: int) -> DataFrame:
    """Assign each point a `zone` using k-means in degrees, with at most `max_zones` zones numbered south to north."""
    points_df = stage(points_df.select("detail_id", "latitude", "longitude"), "points")
    centres = fit_centres(points_df, "latitude", "longitude", max_zones)
    lats, lngs = (
        F.lit([centre[axis] for centre in centres]).cast("array<double>")
        for axis in (0, 1)
    )
    return with_nearest_centre(points_df, "latitude", "longitude", centres).select(
        "detail_id",
        F.col("centre").alias("zone"),
        F.try_element_at(lats, F.col("centre")).alias("centre_lat"),
        F.try_element_at(lngs, F.col("centre")).alias("centre_lng"),
    )
