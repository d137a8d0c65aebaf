"""Tests for map search options and the address parsing behind location search."""

import pytest

from lotatlas.operators.search import Search
from lotatlas.plans.properties.queries import (
    property_place_facets,
    split_property_addresses,
)
from lotatlas.plans.search.queries import (
    load_map_dashboard,
    search_lots,
    search_top_lots,
)
from tests import rows
from tests.support import assert_matches_sql, collect_by_key, write_tables


@pytest.fixture(scope="module")
def small_map(tmp_path_factory):
    coords = {"latitude": 1.0, "longitude": 2.0}
    return write_tables(
        tmp_path_factory.mktemp("map"),
        lots=[
            rows.lot("free", title="Perumahan", reserve_price=0),
            rows.lot("cheap", title="Diskon 50%_ RUKO", reserve_price=10),
            rows.lot("dear", title="Tanah", reserve_price=20),
            rows.lot("unlocated"),
        ],
        lot_details=[
            rows.detail("1", "free", seller_province="ONDIRA", **coords),
            rows.detail(
                "2", "cheap", seller_province="ONDIRA", seller_city="Ma'ruf", **coords
            ),
            rows.detail("3", "dear", **coords),
            rows.detail("4", "dear", **coords),
            rows.detail("5", "unlocated", latitude=1.0),
        ],
        search_requests=[
            {
                "search_id": 1,
                "keywords": [*(f"word {index}" for index in range(30)), "ruko"],
            }
        ],
    )


@pytest.mark.parametrize(
    ("form", "expected"),
    [
        (Search(), ["cheap", "dear", "dear", "free"]),
        (Search(province="", city=""), ["cheap", "dear", "dear", "free"]),
        (Search(["RUMAH", "ruko"]), ["cheap", "free"]),
        (Search(["%_"]), ["cheap"]),
        (Search(max_price=0), ["free"]),
        (Search(min_price=10, max_price=10), ["cheap"]),
        (Search(min_price=20, max_price=10), []),
        (Search(province="ondira"), []),
        (Search(province="ONDIRA", city="Ma'ruf"), ["cheap"]),
    ],
)
def test_search_options(spark, small_map, form, expected):
    assert (
        sorted(row.lot_id for row in search_lots(spark, small_map, form).collect())
        == expected
    )


def test_limit_returns_cheapest_lots(spark, small_map):
    assert [
        row.lot_id for row in search_lots(spark, small_map, Search(), limit=2).collect()
    ] == ["free", "cheap"]


def test_saved_search_supports_many_keywords(spark, small_map):
    assert [row.lot_id for row in search_top_lots(spark, small_map).collect()] == [
        "cheap"
    ]


def test_dashboard_writes_points_and_filter_lists(spark, small_map, tmp_path):
    load_map_dashboard(spark, small_map, str(tmp_path))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "points")), small_map, "load_map_dashboard"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "filters")),
        small_map,
        "seller_location_facets",
    )


def test_address_is_repaired_from_similar_addresses(spark, tmp_path):
    addresses = {
        "whole": "Jl. Satu No. 1, Kel. Maju, Kec. Biru, Kota Asri",
        "second": "Kel. Maju, Kec. Biru, Kota Asri",
        "third": "Desa Maju, Kecamatan Biru, Kota Asri",
        "misspelt": "Jl. Dua No. 2, Desa Maju, Kec. Biru, ota Asri",
        "short": "Kel. Maju, Kota Asri",
        "letter lost": "Kel. Maju, Kec. Bru, Kota Asri",
        "elsewhere": "Kel. Maju, Kab. Lain",
        "blank": " ",
    }
    data_dir = write_tables(
        tmp_path,
        lot_details=[
            rows.detail(name, name, [rows.asset(text)])
            for name, text in addresses.items()
        ],
    )
    actual = collect_by_key(split_property_addresses(spark, data_dir), "detail_id")
    assert {
        name: (row["district"], row["city"], row["repaired"])
        for name, row in actual.items()
    } == {
        **dict.fromkeys(["whole", "second", "third"], ("BIRU", "ASRI", False)),
        "misspelt": ("BIRU", "ASRI", True),
        "short": ("BIRU", "ASRI", True),
        "letter lost": ("BIRU", "ASRI", True),
        "elsewhere": (None, "LAIN", False),
    }
    assert {
        (row.level, row.city, row.district, row.village): row.lots
        for row in property_place_facets(spark, data_dir).collect()
    } == {
        ("city", "ASRI", None, None): 6,
        ("district", "ASRI", "BIRU", None): 6,
        ("village", "ASRI", "BIRU", "MAJU"): 6,
        ("city", "LAIN", None, None): 1,
        ("village", "LAIN", None, "MAJU"): 1,
    }


def test_address_repair_skips_numerals_and_narrow_majorities(spark, tmp_path):
    villages = [
        "SUKAMAJU I",
        *["SUKAMAJU II"] * 4,
        "BLOK 1",
        *["BLOK 12"] * 4,
        "SARI",
        "SARIA",
        "SARIA",
    ]
    assets = [
        rows.asset(f"Desa {village}, Kec. Biru, Kota Asri") for village in villages
    ]
    actual_df = split_property_addresses(
        spark, write_tables(tmp_path, lot_details=[rows.detail("d", "a", assets)])
    )
    assert [row.village for row in actual_df.orderBy("position").collect()] == villages


def test_nearly_all_sample_addresses_are_parsed_completely_and_correctly(
    spark, sample_dir
):
    addresses = (
        split_property_addresses(spark, sample_dir)
        .filter("length(address) > 20")
        .collect()
    )
    assert sum(
        None not in (row.village, row.district, row.city) for row in addresses
    ) >= 0.97 * len(addresses)
    well_formed = [
        row
        for row in addresses
        if not row.repaired and ", Kel. " in row.address and ", Kec. " in row.address
    ]
    assert len(well_formed) >= 100
    for row in well_formed:
        assert {f"KEL. {row.village}", f"KEC. {row.district}"} <= set(
            " ".join(row.address.upper().split()).split(", ")
        )
