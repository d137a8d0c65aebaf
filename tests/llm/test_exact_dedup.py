"""Test exact deduplication against a pure-Python grouping reference."""

import hashlib
import re

from lotatlas.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tests.llm.corpora import documents, collect_by_doc_id, generate_text

LONG_TEXT = generate_text("long", 60_000)
TEXTS = dict(
    enumerate(
        [
            *(
                "a b",
                "a  b",
                "a\t\r\n\v\fb",
                " a b",
                "\na b",
                "a b ",
                "A b",
                "a\N{NO-BREAK SPACE}b",
            ),
            *(None, "", " ", "\n\n"),
            *(LONG_TEXT, LONG_TEXT.replace(" ", "\n"), LONG_TEXT + "!"),
            *["the same hot text"] * 90,
            *(
                f"a shared opening of more than thirty-two bytes {i % 25}"
                for i in range(60)
            ),
            *(generate_text(i, 5) for i in range(100)),
        ][::-1],
        start=-3,
    )
)


def test_finds_duplicate_groups_spanning_multiple_ranges(spark):
    normalized = {
        doc_id: re.sub(r"[ \t-\r]+", " ", text or "") for doc_id, text in TEXTS.items()
    }
    expected = {}
    for doc_id, text in normalized.items():
        group = [other_id for other_id in normalized if normalized[other_id] == text]
        keep_id = min(group)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected[doc_id] = {
            "keep_id": keep_id,
            "group_size": len(group),
            "kept": doc_id == keep_id,
            "text_sha256": digest,
        }
    assert (
        collect_by_doc_id(
            find_duplicate_groups(documents(spark, TEXTS), min_range_rows=5)
        )
        == expected
    )


def test_deduplication_preserves_all_columns(spark):
    docs = documents(spark, {1: "a b", 2: "a  b", 3: None, 4: ""})
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = sorted(
        (row.doc_id, row.text, row["row"]) for row in deduplicated_df.collect()
    )
    assert actual == [(1, "a b", "extra"), (3, None, "extra")]


def test_duplicate_doc_id_resolves_to_max_text(spark):
    docs = documents(spark, {1: "a", 2: "b"}).union(documents(spark, {1: "b"}))
    assert [
        (row.doc_id, row.text) for row in drop_exact_duplicates(docs).collect()
    ] == [(1, "b")]
