"""Edge-case tests for the column functions."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lotatlas.functions import assets, dates, geo, money, text, urls
from lotatlas.functions.addresses import parse_address, normalize_address
from lotatlas.functions.json_text import to_compact_json, is_json
from tests.support import evaluate_column_function


def assert_cases(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


def test_amount_parsing_is_strict(spark):
    invalid = dict.fromkeys(
        [" 12 ", "12\n", "12.5", "1e3", "", "+", "١٢", str(2**63), None], 0
    )
    assert_cases(
        spark,
        money.amount,
        {
            "12": 12,
            "+5": 5,
            "-7": -7,
            "0" * 30 + "1": 1,
            str(-(2**63)): -(2**63),
            **invalid,
        },
    )


def test_parses_site_prices(spark):
    assert_cases(
        spark,
        money.without_currency,
        {
            "Rp 1.250.000": "1250000",
            "Rp.\xa01.000,50 ": "1000,50",
            "R.p": "Rp",
            "Rp": "",
        },
    )
    assert_cases(
        spark,
        money.listed_price,
        {
            "1000,50": 1000,
            "9" * 18: int("9" * 18),
            "1" * 19: None,
            "1,": None,
            "-1": None,
        },
    )


def test_formats_rupiah_labels_without_precision_loss(spark):
    cases = {
        0: "Rp 0",
        999: "Rp 999",
        -7000: "Rp -7.000",
        2**63 - 1: "Rp 9.223.372.036.854.775.807",
    }
    assert_cases(spark, money.rupiah_label, cases, "bigint")


def test_parses_site_dates(spark):
    valid = dict.fromkeys(
        ["5 Mei 2026", "05 may 2026", "5\xa0 Mei\n2026"], date(2026, 5, 5)
    )
    invalid = dict.fromkeys(
        [
            "5 mei 2026",
            "29 Februari 2026",
            "0 Mei 2026",
            "5 Mei 26",
            "5 Mei 0000",
            "5 Mei 2026 x",
            "",
        ]
    )
    assert_cases(
        spark,
        dates.site_date,
        {**valid, "29 Februari 2028": date(2028, 2, 29), **invalid},
    )


def test_parses_site_times_without_timezone_conversion(spark):
    valid = {
        f"6 September 2026 jam 0:5 {zone}": datetime(2026, 9, 6, 0, 5)
        for zone in ("WIB", "WITA", "WIT", "UTC")
    }
    invalid = dict.fromkeys(
        f"5 Mei 2026 jam {time_text}"
        for time_text in ("24:00 WIB", "09:60 WIB", "09:30", "09:30 CET")
    )
    assert_cases(spark, dates.site_time, valid | invalid)


def test_text_functions_handle_unicode_whitespace(spark):
    assert_cases(spark, text.trimmed, {"\xa0\t a b　\n": "a b", "​a": "​a", None: None})
    assert_cases(
        spark, text.is_blank, {None: True, "": True, "\xa0\t": True, "-": False}
    )
    assert_cases(
        spark, text.simplified, {" Jl. ÉMPAT_no.5 ": "jl émpat no 5", "--": ""}
    )


def test_parses_asset_areas(spark):
    invalid = dict.fromkeys(
        ["0", "0,0", "12m2", "12 m²", "1.200,5", "-3", "12\n", "", None]
    )
    assert_cases(
        spark,
        lambda area: assets.area_m2(F.struct(area.alias("luas"))),
        {"120": 120.0, "96,5 m2": 96.5, **invalid},
    )


def test_first_address_reads_only_the_first_asset(spark):
    null_cases = dict.fromkeys(
        [
            "[]",
            "null",
            '[{"alamat":null},{"alamat":"b"}]',
            '{"alamat":"a"}',
            '[{"alamat":"a"}',
            "[null]",
        ]
    )
    assert_cases(
        spark,
        assets.first_address,
        {'[{"alamat":""}]': "", ' [{"alamat":"a\\"b"}] ': 'a"b', **null_cases},
    )


def test_is_json_requires_exactly_one_valid_value(spark):
    valid = dict.fromkeys(
        ["{}", " [1, {}]\n", "null", '"x"', "-1.5e3", '{"a":1,"a":2}'], True
    )
    malformed = [
        "",
        "{} {}",
        "{},{}",
        "{}x",
        "{}]",
        "{}}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '["\t"]',
        '["\\q"]',
        "01",
        None,
    ]
    assert_cases(spark, is_json, valid | dict.fromkeys(malformed, False))


def test_compact_json_uses_minimal_escaping(spark):
    values = ["".join(map(chr, range(32))), "\\u001F \\\x1f", 'é/"🏠\x7f', None]
    expected = [
        json.dumps({"value": value}, ensure_ascii=False, separators=(",", ":"))
        for value in values
    ]
    assert (
        evaluate_column_function(
            spark, lambda value: to_compact_json(F.struct(value)), values
        )
        == expected
    )


def test_resolve_url_matches_rfc_3986_examples(spark):
    paths = {
        **dict.fromkeys(["g", "./g"], "/b/c/g"),
        **dict.fromkeys([".", "./"], "/b/c/"),
        **dict.fromkeys(["/g", "../../g", "../../../../g", "/./g", "/../g"], "/g"),
        **{
            "": "/b/c/d;p?q",
            "?y": "/b/c/d;p?y",
            "?": "/b/c/d;p?",
            "#s": "/b/c/d;p?q#s",
            "#": "/b/c/d;p?q#",
        },
        **{
            "..": "/b/",
            "../..": "/",
            "g.": "/b/c/g.",
            "..g": "/b/c/..g",
            "./g/.": "/b/c/g/",
            "g//h/../i": "/b/c/g//i",
        },
        **{
            "g;x=1/../y": "/b/c/y",
            "g?y/../x": "/b/c/g?y/../x",
            "g#s/../x": "/b/c/g#s/../x",
        },
    }
    external_urls = {
        "g:h": "g:h",
        "//g": "http://g",
        "HTTP://G/x/../y": "HTTP://G/y",
        "http:g": "http:g",
    }
    cases = {href: f"http://a{path}" for href, path in paths.items()} | external_urls
    assert_cases(
        spark, lambda href: urls.resolve_url(F.lit("http://a/b/c/d;p?q#f"), href), cases
    )
    assert_cases(
        spark,
        lambda href: urls.resolve_url(F.lit("http://a"), href),
        {"g": "http://a/g", "?y": "http://a?y"},
    )


def test_is_on_domain_rejects_lookalike_hosts(spark):
    on_domain = [
        "https://auctions.example",
        "HTTP://M.Auctions.Example:8080/x",
        "https://user@auctions.example/",
    ]
    off_domain = [
        "https://myauctions.example/",
        "https://auctions.example.test/",
        "ftp://auctions.example/",
    ]
    cases = dict.fromkeys(on_domain, True) | dict.fromkeys(
        [*off_domain, "https://auctions.example@other.test/"], False
    )
    assert_cases(spark, lambda url: urls.is_on_domain(url, "auctions.example"), cases)


def test_distances_and_mercator_round_trip(spark):
    equator_distances = evaluate_column_function(
        spark,
        lambda lng: geo.distance_m(F.lit(0), F.lit(0), F.lit(0), lng),
        [0.0, 1.0, 180.0],
        "double",
    )
    assert equator_distances == [
        0.0,
        pytest.approx(111_194.93),
        pytest.approx(20_015_086.8),
    ]
    round_trip = evaluate_column_function(
        spark,
        lambda lat: geo.mercator_y_to_latitude(geo.mercator_y(lat)),
        [-6.2, 60.0, 90.0],
        "double",
    )
    assert round_trip == pytest.approx([-6.2, 60.0, geo.MERCATOR_LIMIT])


def test_parses_address_components(spark):
    full_address = ("MAWAR RAYA", "9A", 1, 8, "SUKA MAJU", "CIBIRU", "KOTA", "BANDARA")
    kota_bambu_address = (
        *(None,) * 4,
        "KOTA BAMBU",
        "PALMERAH",
        "KOTA",
        "JAKARTA BARAT",
    )
    cases = {
        "Jl. Mawar Raya No. 9A, RT 01/RW 08, Kel. Suka Maju, Kec. Cibiru, Kota Bandara": full_address,
        "JALAN MAWAR RAYANO.9a RT.1 RW.8\nDESA SUKA MAJU KECAMATAN CIBIRU KOTA BANDARA ": full_address,
        "Kel. Kelapa, Kec. Kotabaru, Kab. Ma'ruf": (
            None,
            None,
            None,
            None,
            "KELAPA",
            "KOTABARU",
            "KABUPATEN",
            "MA'RUF",
        ),
        "-": (None,) * 8,
        "Jl. Sukarno 12": ("SUKARNO 12", *(None,) * 7),
        "Jl. Kota Baru": ("KOTA BARU", *(None,) * 7),
        f"Jl. {'a' * 70} No 3": ("A" * 70, "3", *(None,) * 6),
        "Kel. Kota Bambu, Kec. Palmerah, Kota Jakarta Barat": kota_bambu_address,
        "Jl. Raya Kota Baru No. 1, Kab. Bogor": (
            "RAYA KOTA BARU",
            "1",
            *(None,) * 4,
            "KABUPATEN",
            "BOGOR",
        ),
    }
    parsed = evaluate_column_function(
        spark,
        lambda address: F.struct(*parse_address(normalize_address(address)).values()),
        list(cases),
    )
    assert [tuple(components.values()) for components in parsed] == list(cases.values())


def test_is_json_rejects_input_that_escapes_its_wrapper(spark):
    injections = [
        '],"x":[1',
        '],"closed":true} <html>junk',
        "]}} junk",
        ']},"x":{"y":[1',
        ']},"frame":{"y":[{}',
        ",{}",
    ]
    assert_cases(spark, is_json, {"{}" + injection: False for injection in injections})


def test_malformed_element_does_not_invalidate_asset_list(spark):
    def extract_addresses(assets_json):
        return assets.assets("alamat", "jenisObjek", assets_json=assets_json)["alamat"]

    cases = {
        '[{"id":"a","alamat":"Jl A"},"x"]': ["Jl A", None],
        '[[1],{"alamat":"Jl B","jenisObjek":3},null]': [None, "Jl B", None],
        '["{\\"alamat\\":\\"quoted\\"}"]': [None],
        '{"alamat":"no list"}': None,
    }
    assert_cases(spark, extract_addresses, cases)
