"""Small random tables covering the edge cases that their schemas allow.

The data includes a hot key with a third of the rows, tied timestamps, timestamps on window boundaries, numeric
boundary values, coordinates on the poles and the antimeridian, and duplicate rows. All names, phone numbers and
corrupted bodies are synthetic.
"""

import math
import random
from datetime import date

from tests import rows
from tests.rows import listing_url

LOT_NAMES = [f"lot-{i:x}" for i in range(70)]
TITLES = [
    "Sebidang TANAH",
    "rumah toko",
    "Ruko 2 lantai",
    "100%_murah",
    "",
    "Gudang 🏠",
    "perumahan",
]
STATUSES = [
    "TAYANG",
    "tayang\xa0",
    "BERLANGSUNG",
    "TERJUAL",
    " Terjual",
    "TIDAK LAKU",
    "",
    "\t",
    None,
]
OFFICES = ["o1", "o1", "o1", "o2", "O2", "", " ", None]
PRICES = [
    -(2**63),
    -7000,
    0,
    1,
    900,
    1000,
    1000,
    2500,
    500_000_000,
    3_000_000_000,
    2**63 - 1,
    2**63 - 1,
]
MONEY_TEXTS = [
    *map(str, PRICES),
    "+5",
    "007",
    "-0",
    " 12 ",
    "12\n",
    "12.5",
    "1e3",
    "",
    "\xa0",
    "١٢",
    str(2**63),
]
DATE_TEXTS = [
    "2026-04-14T10:00:00+07:00",
    "2026-04-20 09:00",
    "2025-12-30",
    "2027-01-02",
    "2026-12-31",
    "2026-02-30",
    "-",
    None,
]
ADDRESSES = [
    "Jl. Satu No. 1",
    "JL SATU, NO 1",
    "Jl. Dua No. 2",
    'Jl. "Tiga" \\ 3\n',
    "Kota Émpat",
    "-",
    "?",
    "",
    "\xa0",
]
PLACES = [
    "VALENDRA RAYA",
    "VALENDRA RAYA",
    "valendra raya",
    "Ond'ira",
    " ",
    "",
    None,
    "🏠",
    "Ａ",
]
PROVINCES = ["ONDIRA", "KEPULAUAN ONDIRA", "VALENDRA_RAYA"]
CENTRES = [(-6.2, 106.8), (-6.2, 106.8), (0.0, 0.0), (89.99, 40.0), (12.0, 179.995)]
MALFORMED_BODIES = [None, "", " ", "null", "[]", "{}", "<html>", '{"code":200', "12"]
UUID = "0a1b2c3d-0000-4000-8000-000000000000"


class _RandomDataGenerator(random.Random):
    def lot_name(self):
        return LOT_NAMES[0] if self.random() < 1 / 3 else self.choice(LOT_NAMES)

    def hours(self):
        return self.randrange(-2, 93, self.choice([1, 7])) * 24 + self.choice(
            [0, 0, 0, 0.25, 1, 23.9999]
        )

    def place(self):
        if self.random() < 0.3:
            return self.choice(
                [(None, None)] * 4
                + [
                    (1.0, None),
                    (None, 1.0),
                    (math.nan, 1.0),
                    (106.8, -6.2),
                    (90.0, -180.0),
                ]
            )
        lat, lng = self.choice(CENTRES)
        stddev = self.choice([0, 0.002, 0.02])
        return (
            min(lat + self.gauss(0, stddev), 90.0),
            (lng + self.gauss(0, stddev) + 180) % 360 - 180,
        )

    def assets(self):
        return [
            rows.asset(
                self.choice([*ADDRESSES, None]),
                self.choice(["Tanah", "Tanah", "Rumah", "", None]) or None,
                luas=self.choice(
                    ["120", "96,5 m2", "0.5", "40", "0", "12 ha", "12\n", None]
                ),
                buktiKepemilikan=self.choice(["SHM", "s.h.m", None]),
                buktiKepemilikanNo=self.choice(
                    [
                        f"No. {self.randrange(40)}/x",
                        f"no{self.randrange(40)}X",
                        "000",
                        None,
                    ]
                ),
                unknown=[1],
            )
            for _ in range(self.choice([0, 1, 1, 1, 2, 3]))
        ]

    def record(self, name):
        return rows.record(
            name,
            namaLot=self.choice(TITLES),
            nilaiLimit=self.choice(MONEY_TEXTS),
            status=self.choice(STATUSES),
            namaLokasi=self.choice([*ADDRESSES, None]),
            unitKerjaId=self.choice(OFFICES),
            version=self.choice([None, 0, 3, 2**32 - 1]),
        )

    def spoil(self, response, error_rate):
        """Return a failed or malformed copy of `response` with probability `error_rate`, otherwise the original."""
        if self.random() >= error_rate:
            return response
        body = response["body"]
        corrupted_bodies = [
            *MALFORMED_BODIES,
            body[:-1],
            body + body,
            f"[{body}]",
            body.replace('"OK"', "1"),
            body.replace('"id"', '"x"'),
        ]
        return response | self.choice(
            [
                {"http_status": self.choice([None, 400, 429, 503])},
                {"body": self.choice(corrupted_bodies)},
            ]
        )

    def landed(self, table):
        """Return `table` in random order with some rows duplicated."""
        with_duplicates = table + self.sample(table, len(table) // 8)
        return self.sample(with_duplicates, len(with_duplicates))


def _generate_lots(rng):
    return [
        rows.lot(
            name,
            title=rng.choice(TITLES),
            reserve_price=rng.choice(PRICES),
            deposit=rng.choice(PRICES),
            location_name=rng.choice([*ADDRESSES, None]),
            office_id=rng.choice(OFFICES),
            starts_at=rng.choice(DATE_TEXTS),
            ends_at=rng.choice(DATE_TEXTS),
            status=rng.choice(STATUSES),
            lot_version=rng.choice([0, 2, 2**32 - 1]),
            ingested_at=rows.at(rng.choice([0, 1e-9, -2000, 3792.5])),
        )
        for name in LOT_NAMES[:62]
    ]


def _generate_details(rng):
    table = []
    for i in range(130):
        latitude, longitude = rng.place()
        name = (
            LOT_NAMES[0] if i % 3 == 0 else rng.choice(LOT_NAMES[:45] + LOT_NAMES[66:])
        )
        row = rows.detail(
            f"d-{i}",
            name,
            rng.assets(),
            latitude=latitude,
            longitude=longitude,
            lot_code=rng.choice(["1AB", "1ab ", "CD", f"K{i}", "", None]),
            seller_name=rng.choice(
                [
                    f"Ana {rng.randrange(25)}, S.H.",
                    f"ANA{rng.randrange(25)}",
                    ", SE",
                    None,
                ]
            ),
            seller_org=rng.choice(
                [
                    "PT. Bank Satu",
                    "pt bank satu",
                    "Bänk Dua",
                    f"Koperasi {i % 7}",
                    "-",
                    " ",
                    None,
                ]
            ),
            seller_phone=rng.choice(
                [
                    f"+62 100-5550{rng.randrange(40)}",
                    f"01005550{rng.randrange(40)}",
                    "6212345",
                    None,
                ]
            ),
            seller_province=rng.choice(PLACES),
            seller_city=rng.choice(PLACES),
            ingested_at=rows.at(rng.choice([0, 0, 5, -2000])),
        )
        invalid_json_arrays = [
            "null",
            "",
            "[{",
            '{"alamat":"x"}',
            '"text"',
            row["assets_json"] + "x",
        ]
        table.append(
            row | {"assets_json": rng.choice(invalid_json_arrays)}
            if rng.random() < 0.1
            else row
        )
    return table


def _generate_feed(rng):
    table = []
    for i in range(500):
        name = rng.lot_name()
        row = rows.feed_record(
            i - 5,
            name,
            rng.hours(),
            title=rng.choice(TITLES[:3]),
            reserve_text=rng.choice([rng.choice(MONEY_TEXTS), "1000", "1000"]),
            deposit_text=rng.choice(MONEY_TEXTS),
            office_id=rng.choice(OFFICES),
            status=rng.choice([rng.choice(STATUSES), "TAYANG"]),
            lot_version=rng.choice([None, 0, 1, 2, 3, 2**32 - 1]),
        )
        table.append(row | {"id": f"again-{name}"} if rng.random() < 0.03 else row)
    return rng.landed(table)


def _generate_detail_responses(rng):
    table = []
    for i in range(220):
        requested_lot = rng.lot_name()
        name = requested_lot if rng.random() < 0.8 else rng.choice(LOT_NAMES)
        seller_fields = {
            "seller": rng.choice(
                [None, {}, {"namaOrganisasiPenjual": "Bank", "namaProvinsi": None}]
            )
        }
        content = rng.choice(
            [
                None,
                {},
                *[
                    {
                        "barangs": rng.assets(),
                        "attachments": [None, 1, {}],
                        **seller_fields,
                    }
                ]
                * 5,
            ]
        )
        document_id = rng.choice(
            [
                f"new-{requested_lot}",
                f"new-{requested_lot}",
                f"d-{rng.randrange(130)}",
                "shared",
            ]
        )
        data = rng.record(name) | {
            "id": document_id,
            "content": content,
            "views": rng.choice([None, *range(50)]),
        }
        table.append(
            rng.spoil(
                rows.detail_response(
                    i, data, rng.hours(), requested_lot_id=requested_lot
                ),
                0.25,
            )
        )
    return rng.landed(table)


def _generate_geocode_responses(rng):
    table = []
    for i in range(90):
        coordinates = [
            rng.choice([*CENTRES, (95, 10), (-6.2005, 106.8)])
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ]
        address = rng.choice(
            [ADDRESSES[0], ADDRESSES[0], *ADDRESSES[3:6], *ADDRESSES[7:]]
        )
        status = rng.choice(["OK"] * 8 + ["ok", "ZERO_RESULTS"])
        table.append(
            rng.spoil(
                rows.geocode_response(
                    i, address, *coordinates, hours=rng.hours(), status=status
                ),
                0.2,
            )
        )
    return rng.landed(table)


def _generate_catalog_tables(rng):
    province_filters = [
        [],
        [],
        [],
        ["kepulauan"],
        ["a_r", "\xa0pulau ", "A_R"],
        [UUID],
        ["ondira"],
        ["a%"],
        [""],
        [None],
    ]
    runs = [
        rows.catalog_run(
            run_id, rng.choice(province_filters), max_pages=rng.choice([0, 0, 2, -1])
        )
        for run_id in range(30)
    ]
    province_responses = [
        rng.spoil(
            rows.province_response(
                i, rng.choice([None, *range(30)]), PROVINCES, rng.hours()
            ),
            0.2,
        )
        for i in range(80)
    ]
    pages = []
    for run_id in range(31):
        for province in (None, "p-KEPULAUAN ONDIRA", "p-VALENDRA_RAYA", UUID):
            for page in rng.choice(
                [[1], [1, 2, 3], [0, 1, 1, 2, 3, 4], [1, 2, 3], [1, 3], [2]]
            ):
                records = [
                    rng.record(rng.lot_name())
                    for _ in range(rng.choice([0, 1, 2, 2, 3, 3]))
                ]
                row = rows.catalog_page(
                    len(pages),
                    run_id,
                    page,
                    records,
                    rng.choice([None, 0, 2, 3, 3]),
                    province_id=province,
                )
                overrides = {
                    "categories": rng.choice(
                        [["Tanah"], ["Ruko", "Tanah", "Rumah", "Ruko"]]
                    )
                }
                pages.append(
                    rng.spoil(row | overrides if rng.random() < 0.1 else row, 0.06)
                )
    return {
        "catalog_runs": runs,
        "province_responses": rng.landed(province_responses),
        "catalog_responses": rng.landed(pages),
    }


def _generate_crawl_pages(rng):
    index_urls = [f"https://auctions.example/lot/list?page={i}" for i in range(25)]
    hrefs = [
        "detail/3/rumah",
        " ../lot/./detail/4/rumah#foto",
        "//M.Auctions.Example:80/x",
        "//notauctions.example/",
        "mailto:a",
    ]
    html_table_rows = [
        *[("Jaminan", text) for text in ("Rp 1.000,00", "Rp", "")],
        *[
            ("Batas Akhir Jaminan", text)
            for text in (
                "5&nbsp;Mei  2026",
                "05 MAY 2026",
                "1 Maret 2026",
                "31 Februari 2026",
            )
        ],
        *[
            ("Batas Akhir Penawaran", text)
            for text in ("6 September 2026 jam 0:5 WITA", "5 Mei 2026 jam 24:00 WIB")
        ],
        *[
            ("<b>Kode Lot</b> ", "1ab"),
            ("Penyelenggara", "A &amp; B"),
            ("Pelaksanaan", " "),
            ("Cara Penawaran", "Terbuka"),
        ]
        * 3,
        ("jaminan", "1"),
        ("Jaminan", "1", "2"),
        (),
    ]
    table = []
    for i in range(170):
        if i < 45:
            product_links = [
                rng.choice(
                    [*hrefs, listing_url(rng.randrange(30)), rng.choice(index_urls)]
                )
                for _ in range(2)
            ]
            html = rows.list_html(
                product_links, rng.choice([None, f"?page={rng.randrange(28)}"])
            )
            row = rows.crawl_page(
                i, rng.choice(["start", *["index"] * 6]), rng.choice(index_urls), html
            )
        else:
            title = rng.choice(
                [
                    "",
                    " Rumah <b>tinggal</b>",
                    "&lt;i&gt;Tanah&lt;/i&gt; 1 < 2",
                    "a <!-- b --> c",
                ]
            )
            price = rng.choice(
                [
                    "",
                    "Rp 1.000",
                    "<del>Rp 9</del> Rp.&nbsp;2.500,00",
                    "Hubungi kami",
                    "9" * 19,
                ]
            )
            url = rng.choice(
                [
                    listing_url(0),
                    listing_url(rng.randrange(20)),
                    listing_url(rng.randrange(20)),
                ]
            )
            html = rows.detail_html(
                title, price, rng.sample(html_table_rows, rng.randrange(5))
            )
            row = rows.crawl_page(
                i, "detail", url[:-6] if i % 25 == 0 else url, html, rng.hours()
            )
        invalid_fields = rng.choice(
            [
                {"http_status": None},
                {"http_status": 302},
                {"html": None},
                {"html": "<p>Tutup"},
            ]
        )
        table.append(row | invalid_fields if rng.random() < 0.15 else row)
    return rng.landed(table)


def generate_edge_case_tables(seed):
    """Return generated rows for every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    searches = [
        {
            "search_id": i,
            "keywords": rng.choice(
                [None, [], [None], ["RUKO", None, "tanah"], ["%_"], [""], ["rumah"]]
            ),
            "min_price": rng.choice([None, None, 0, 1000]),
            "max_price": rng.choice([None, None, 0, 2500]),
            "province": rng.choice([None, "", rng.choice(PLACES)]),
            "city": rng.choice([None, "", rng.choice(PLACES)]),
        }
        for i in range(30)
    ]
    listings = [
        {
            "id": str(i),
            "url": listing_url(i),
            "title": rng.choice([*TITLES, None]),
            "price": rng.choice(["1000", "2500,00", "1000,", "9" * 19, None]),
            "collateral_deadline": rng.choice([None, date(2026, 1, 1)]),
            "auction_code": rng.choice(
                ["1ab", "CD", f"k{rng.randrange(130)}", " ", None]
            ),
        }
        for i in range(0, 40, 2)
    ]
    return {
        "lots": _generate_lots(rng),
        "lot_details": _generate_details(rng),
        "catalog_feed": _generate_feed(rng),
        "detail_responses": _generate_detail_responses(rng),
        "geocode_responses": _generate_geocode_responses(rng),
        "geocode_ledger": [
            {"usage_month": "2026-04", "used": 1003},
            {"usage_month": "2026-06", "used": 997},
        ],
        "crawl_pages": _generate_crawl_pages(rng),
        "search_requests": searches,
        "listings": listings,
        **_generate_catalog_tables(rng),
    }
