"""Helpers for building small synthetic corpora."""

import random
from itertools import combinations

import pyarrow as pa

from tests.support import collect_rows

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
# Input column names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "key",
    "row",
    "size",
    "words",
    "score",
    "kept",
    "node",
    "content",
    "_salt",
    "copies",
    "spans",
)


def words(seed, count):
    """Generate random words from a vocabulary large enough that two texts have almost no overlap."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def generate_zipf_words(seed, count):
    """Sample words from a fixed vocabulary with a Zipf distribution."""
    return random.Random(seed).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=count)


_VOCABULARY = words("vocabulary", 4000)
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]


def documents(spark, texts, sources=None, odd=True):
    """Build a three-partition DataFrame from `texts`, keyed by doc_id, with a null lang and conflicting column names.

    If `odd` is set, add two edge cases: a duplicate of the first row, and a row with its text and a null doc_id.
    """
    pairs = list(texts.items())
    if odd and pairs:
        pairs += [pairs[0], (None, pairs[0][1])]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        "lang": pa.nulls(len(pairs), pa.string()),
        "source": pa.array(
            [(sources or {}).get(doc_id) for doc_id, _ in pairs], pa.string()
        ),
        **{
            name: pa.array(["extra"] * len(pairs), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3, "doc_id")


def collect_by_doc_id(df):
    """Collect `df` into a dict keyed by doc_id, asserting that each doc_id is unique."""
    rows = collect_rows(df)
    rows_by_id = {row.pop("doc_id"): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_connected_components(nodes, is_linked):
    """Map each node to the smallest node in its connected component, using brute-force pairwise comparison."""
    labels = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and is_linked(left, right):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels
