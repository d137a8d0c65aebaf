"""Factories for test rows and payloads, with defaults for the fields a test does not set."""

import json
from datetime import datetime, timedelta

START_TIME = datetime(2026, 4, 1)


def at(hours=0.0):
    return START_TIME + timedelta(hours=hours)


def lot(name, **values):
    defaults = {
        "id": f"c-{name}",
        "lot_id": name,
        "title": "Tanah",
        "reserve_price": 1000,
        "deposit": 100,
    }
    return defaults | {"lot_version": 1, "ingested_at": at()} | values


def detail(name, lot_id, assets=(), **values):
    defaults = {
        "id": name,
        "lot_id": lot_id,
        "view_count": 0,
        "assets_json": json.dumps(list(assets)),
    }
    return defaults | {"ingested_at": at()} | values


def feed_record(record_id, name, hours=0.0, **values):
    defaults = {
        "record_id": record_id,
        "seen_at": at(hours),
        "id": f"c-{name}",
        "lot_id": name,
        "title": "Tanah",
    }
    return defaults | {"reserve_text": "1000", "deposit_text": "100"} | values


def record(name, **values):
    return {
        "id": f"c-{name}",
        "lotId": name,
        "namaLot": "Tanah",
        "nilaiLimit": "1000",
        "uangJaminan": "100",
    } | values


def asset(address=None, kind=None, **values):
    return {
        "id": "a",
        "alamat": address,
        "jenisObjek": kind and {"id": "k", "nama": kind},
    } | values


def document(name, address=None, **values):
    return record(name, id=f"d-{name}", content={"barangs": [asset(address)]}) | values


def envelope(data, **values):
    return {"code": 200, "message": "OK", "data": data} | values


def response(response_id, body, hours=0.0, **values):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": response_id,
        "fetched_at": at(hours),
        "http_status": 200,
        "body": text,
    } | values


def detail_response(response_id, data, hours=0.0, **values):
    return (
        response(response_id, envelope(data), hours, requested_lot_id=data.get("lotId"))
        | values
    )


def geocode_response(response_id, address, *coordinates, hours=0.0, status="OK"):
    results = [
        {"geometry": {"location": {"lat": lat, "lng": lng}}} for lat, lng in coordinates
    ]
    return response(
        response_id, {"status": status, "results": results}, hours, address=address
    )


def province_response(response_id, run_id, names, hours=0.0):
    data = [{"id": f"p-{name}", "nama": name} for name in names]
    return response(
        response_id,
        {"status": 200, "message": "OK", "data": data},
        hours,
        run_id=run_id,
    )


def catalog_run(run_id, provinces=(), **values):
    defaults = {
        "run_id": run_id,
        "started_at": at(run_id),
        "categories": ["Ruko", "Rumah", "Tanah"],
    }
    return (
        defaults
        | {"provinces": list(provinces), "page_size": 50, "max_pages": 0}
        | values
    )


def catalog_page(response_id, run_id, page, records, total_pages=None, **values):
    request = {"run_id": run_id, "categories": ["Tanah", "Ruko", "Rumah"], "page": page}
    return (
        response(
            response_id,
            envelope(records, totalPage=total_pages, totalItem=7),
            **request,
        )
        | values
    )


def crawl_page(page_id, kind, url, html, hours=0.0, **values):
    defaults = {
        "page_id": page_id,
        "fetched_at": at(hours),
        "kind": kind,
        "url": url,
        "http_status": 200,
    }
    return defaults | {"html": html} | values


def list_html(product_hrefs=(), next_href=None):
    links = "".join(
        f'<div class="product"><h2 class="product-name"><a href="{href}">lot</a></h2></div>'
        for href in product_hrefs
    )
    pager = (
        ""
        if next_href is None
        else f'<ul class="pagination"><li class="next"><a href="{next_href}">next</a></ul>'
    )
    return f'<div id="container-lot">{links}</div>{pager}'


def detail_html(title="", price="", rows=()):
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return (
        f'<div class="product-essential"><div class="product-name"><h1>{title}</h1></div>'
        f'<div class="product-price">{price}</div><table class="table">{rows_html}</table></div>'
    )


def listing_url(listing_id):
    return f"https://auctions.example/lot/detail/{listing_id}/rumah"
