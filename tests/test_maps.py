"""Test the spatial jobs on dense point sets against brute-force references or expected invariants."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotatlas.algorithms import markers
from lotatlas.plans.maps.queries import (
    browser_marker_clusters,
    lot_hotspots,
    map_cluster_pyramid,
    market_zones,
    sample_map_points,
)
from lotatlas.plans.market.queries import nearest_comparables
from tests import rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    settings,
    run_reference_sql,
    write_tables,
)

DEGREES_PER_METRE = 1 / 111_194.93
ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_points(data_dir, coordinates):
    lots = [rows.lot(f"lot-{i}", reserve_price=i + 1) for i in range(len(coordinates))]
    details = [
        rows.detail(
            f"d-{i}",
            f"lot-{i}",
            [rows.asset(kind="Tanah")],
            latitude=lat,
            longitude=lng,
        )
        for i, (lat, lng) in enumerate(coordinates)
    ]
    return write_tables(data_dir, lots=lots, lot_details=details)


@pytest.mark.usefixtures("as_if_large")
def test_nearest_comparables_match_reference_across_densities(spark, tmp_path):
    rng = random.Random(0)
    coordinates = [
        (-6 + rng.gauss(0, 10**-exponent), 107 + rng.gauss(0, 10**-exponent))
        for exponent in range(1, 8)
        for _ in range(60)
    ]
    data_dir = write_points(tmp_path, coordinates + [(-6.001, 107.001)] * 200)
    assert_matches_sql(
        nearest_comparables(spark, data_dir), data_dir, "nearest_comparables"
    )


def test_hotspots_merge_only_within_distance_threshold(spark, tmp_path):
    """Use three parallel diagonal lines of points, spaced 1999 and 2001 metres apart."""
    coordinates = [
        (
            (across + along) * DEGREES_PER_METRE / math.sqrt(2),
            30 + (across - along) * DEGREES_PER_METRE / math.sqrt(2),
        )
        for across in (0, 1999, 4000)
        for along in range(0, 900, 6)
    ]
    hotspots = collect_by_key(
        lot_hotspots(spark, write_points(tmp_path, coordinates)), "detail_id"
    )
    assert [hotspots[f"d-{i}"]["hotspot_id"] for i in range(450)] == ["d-0"] * 300 + [
        "d-300"
    ] * 150


def reference_cluster_markers(clusters, radius):
    def sort_key(cluster):
        return (
            math.floor(cluster[1] / radius) % 2,
            math.floor(cluster[2] / radius) % 2,
            cluster[0],
        )

    unassigned, merged = sorted(clusters, key=sort_key), []
    while unassigned:
        neighbours = [
            cluster
            for cluster in unassigned
            if math.dist(cluster[1:3], unassigned[0][1:3]) <= radius
        ]
        x, y = np.average(
            [cluster[1:3] for cluster in neighbours],
            axis=0,
            weights=[cluster[3] for cluster in neighbours],
        )
        merged.append(
            (
                unassigned[0][0],
                float(x),
                float(y),
                sum(cluster[3] for cluster in neighbours),
            )
        )
        unassigned = [cluster for cluster in unassigned if cluster not in neighbours]
    return merged


@pytest.mark.parametrize("spacing", [1 / 8, 1 / 400], ids=["spread", "crowded"])
def test_tiled_clustering_matches_single_pass_reference(spark, monkeypatch, spacing):
    monkeypatch.setattr(markers, "_TILE_CELLS", 10)
    rng = random.Random(0)
    grid_points = rng.sample([(x, y) for x in range(600) for y in range(8)], 1500)
    clusters = [
        (f"m{x}-{y}", (x + rng.random() / 2) * spacing, (y + rng.random() / 2) / 8, 1)
        for x, y in grid_points
    ]
    table = pa.Table.from_pylist(
        [dict(zip(("marker", "x", "y"), cluster)) for cluster in clusters]
    )
    actual = collect_rows(
        markers.cluster_markers(spark.createDataFrame(table), 0, 3, radius=1.6)
    )
    expected = []
    for zoom in (3, 2, 1, 0):
        clusters = reference_cluster_markers(clusters, 1.6 / 2**zoom)
        expected += [
            dict(zip(("zoom", "marker", "x", "y", "n"), (zoom, *cluster)))
            for cluster in clusters
        ]
    assert_same_rows(actual, expected)


def test_marker_clusters_cover_all_points_at_every_zoom(spark, awkward_dir):
    clusters = collect_rows(browser_marker_clusters(spark, awkward_dir))
    seed_ids = set(
        run_reference_sql(awkward_dir, "globe_points")["detail_id"].to_pylist()
    )
    point_count = len(seed_ids)
    for zoom in range(16, -1, -1):
        zoom_clusters = [cluster for cluster in clusters if cluster["zoom"] == zoom]
        assert sum(cluster["n"] for cluster in zoom_clusters) == point_count
        assert {cluster["detail_id"] for cluster in zoom_clusters} <= seed_ids
        seed_ids = {cluster["detail_id"] for cluster in zoom_clusters}
    assert len(seed_ids) <= 8


def test_cluster_pyramid_is_partitioned_by_zoom(spark, sample_dir, tmp_path):
    map_cluster_pyramid(spark, sample_dir, str(tmp_path / "pyramid"))
    partition_df = spark.read.parquet(str(tmp_path / "pyramid" / "zoom=10")).select(
        "cell_x", "cell_y", "n", "lat", "lng"
    )
    assert_matches_sql(partition_df, sample_dir, "map_clusters")


def test_sample_covers_all_cells_and_is_weighted_uniform_and_deterministic(
    spark, tmp_path
):
    coordinates = [
        (cell / 10 + 0.05, -0.05) for cell in range(60) for _ in range(20)
    ] + [(-3.0, 3.0)] * 4
    data_dir = write_points(tmp_path, coordinates)
    sample = collect_rows(sample_map_points(spark, data_dir))
    assert Counter((row["cell_x"], row["weight"]) for row in sample) == {
        (-1, 2.0): 600,
        (30, 1.0): 4,
    }
    assert len({row["detail_id"] for row in sample}) == 604
    assert sum(int(row["detail_id"][2:]) % 20 < 10 for row in sample) == pytest.approx(
        300, abs=40
    )
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert_same_rows(collect_rows(sample_map_points(spark, data_dir)), sample)


def test_market_zones_are_compact_converged_and_deterministic(spark, large_dir):
    zones_by_id = collect_by_key(market_zones(spark, large_dir), "detail_id")
    points = run_reference_sql(large_dir, "globe_points").to_pylist()
    points = [
        row
        for row in points
        if -11 <= row["latitude"] <= 6 and 95 <= row["longitude"] <= 141
    ]
    assert zones_by_id.keys() == {row["detail_id"] for row in points}
    coordinates = np.array([(row["latitude"], row["longitude"]) for row in points])
    assignments = np.array(
        [
            [
                zones_by_id[row["detail_id"]][name]
                for name in ("zone", "centre_lat", "centre_lng")
            ]
            for row in points
        ]
    )
    zones = assignments[:, 0]
    squared_errors = ((coordinates - assignments[:, 1:]) ** 2).sum(axis=1)
    assert set(zones) <= set(range(1, 41))
    assert squared_errors == pytest.approx(
        ((coordinates[:, None] - np.unique(assignments[:, 1:], axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert squared_errors.sum() <= 1.05 * sum(
        coordinates[zones == zone].var(axis=0).sum() * (zones == zone).sum()
        for zone in set(zones)
    )
    assert squared_errors.mean() <= 0.01 * coordinates.var(axis=0).sum()
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert (
            collect_by_key(market_zones(spark, large_dir), "detail_id") == zones_by_id
        )


def test_identical_points_form_a_single_zone(spark, tmp_path):
    actual = collect_rows(
        market_zones(spark, write_points(tmp_path, [(-6.2, 106.8)] * 3 + [(50.0, 8.0)]))
    )
    assert [(row["zone"], row["centre_lat"], row["centre_lng"]) for row in actual] == [
        (1, -6.2, 106.8)
    ] * 3
