"""Tests that WARC archives round-trip exactly and that the merged capture index matches an in-memory sort."""

import base64
import gzip
import hashlib
import io
import random
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotatlas.llm import capture_index, loser_tree, warc, warc_format
from lotatlas.workspace import stage
from tests.support import collect_by_key, collect_rows

EDGE_CASE_PAGES = [
    (None, None),
    ("", ""),
    ("http://a.example/ é\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\0é"),
    ("https://WWW.a.example:443?b&a#top", "x" * 2_000_000),
]
PAGES = [
    {
        "page_id": i - 2,
        "url": url,
        "html": html,
        "fetched_at": f"2026-09-06 00:0{i % 7}:00",
    }
    for i, (url, html) in enumerate(
        [
            *EDGE_CASE_PAGES,
            *(("http://hot.example/", f"<p>{n % 3}</p>") for n in range(40)),
        ]
    )
]


@given(st.lists(st.lists(st.text("ab", max_size=3)).map(sorted), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree.merge(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "https://user@WWW2.News.Example.org:443/A?y=1&x=2#top",
            "org,example,news)/a?x=2&y=1",
        ),
        ("http://example.org:8080", "org,example:8080)/"),
        ("no url", "no%20url"),
    ],
)
def test_url_key_canonicalises_urls(url, key):
    assert warc_format.url_key(url) == key


def test_truncated_archive_raises_error():
    # Deliberately corrupt the record by dropping its last bytes.
    truncated = warc_format.encode_capture({}, b"payload", is_revisit=False)[:-3]
    with pytest.raises(ValueError, match="ends within"):
        list(warc_format.decode_records(io.BytesIO(truncated)))


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_pages_round_trip_through_archives(spark, tmp_path, min_revisit_bytes):
    archive_dir = tmp_path / "an archive"
    rows = [
        page | {"payload": 1, "original": 2}
        for page in (*PAGES, PAGES[2], PAGES[2] | {"page_id": None})
    ]
    pages_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    pages_df = pages_df.withColumn(
        "fetched_at", pages_df.fetched_at.cast("timestamp_ntz")
    )
    warc.write_archives(
        pages_df.repartition(3),
        str(archive_dir),
        min_revisit_bytes=min_revisit_bytes,
        max_archive_bytes=2000,
    )
    captures_df = stage(
        warc.read_captures(
            warc.list_archives(spark, str(archive_dir)), with_payloads=True
        ),
        "captures",
    )
    with_page_ids_df = captures_df.withColumns(
        {
            "page_id": warc.page_id_of("record_id"),
            "refers_to": warc.page_id_of("refers_to"),
        }
    )
    captures_by_page_id = collect_by_key(with_page_ids_df, "page_id")
    assert captures_df.count() == len(PAGES)
    for page in PAGES:
        capture = captures_by_page_id[page["page_id"]]
        payload = (page["html"] or "").encode()
        response_page_id = max(
            other["page_id"]
            for other in PAGES
            if (other["html"] or "") == (page["html"] or "")
        )
        is_revisit = (
            response_page_id != page["page_id"] and len(payload) >= min_revisit_bytes
        )
        expected = (
            ("revisit", response_page_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        assert (
            capture["record_type"],
            capture["refers_to"],
            capture["payload"],
        ) == expected
        assert capture["payload_bytes"] == len(payload)
        assert (
            base64.b32decode(capture["payload_digest"])
            == hashlib.sha1(payload).digest()
        )
        assert capture["timestamp"] == "".join(filter(str.isdigit, page["fetched_at"]))
        gzip_member = (archive_dir / capture["archive"]).read_bytes()[
            capture["offset"] :
        ][: capture["length"]]
        assert (
            f"WARC-Record-ID: {capture['record_id']}\r\n".encode()
            in gzip.decompress(gzip_member)
        )

    index = collect_rows(
        capture_index.build_capture_index(captures_df, min_range_rows=4).orderBy(
            "position"
        )
    )
    assert [row["position"] for row in index] == list(range(len(PAGES)))
    sort_keys = [(row["url_key"], row["timestamp"]) for row in index]
    assert sort_keys == sorted(
        (row["url_key"], row["timestamp"]) for row in captures_by_page_id.values()
    )
    for _, url_captures in groupby(index, lambda row: row["url_key"]):
        capture_numbers = [
            (row["capture_number"], row["n_captures"]) for row in url_captures
        ]
        assert capture_numbers == [
            (i + 1, len(capture_numbers)) for i in range(len(capture_numbers))
        ]


def test_multi_pass_merge_sorts_many_runs_of_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(capture_index, "BLOCK_LINES", 3)
    rng = random.Random(0)
    lines = ["".join(rng.choices("aé￿😀", k=rng.randrange(5))) for _ in range(900)]
    lines_df = stage(
        spark.createDataFrame(pa.table({"line": [*lines, None]})).repartition(7),
        "lines",
    )
    merged_df = capture_index.merge_sort_lines(
        lines_df.repartition(7), fan_in=2, min_range_rows=100
    )
    assert sorted(map(tuple, merged_df.collect())) == list(enumerate(sorted(lines)))
