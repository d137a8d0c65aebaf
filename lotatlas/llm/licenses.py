"""License notice detection using MinHash LSH and exact shingle containment. DataFrame operations only.

Documents are split into overlapping word windows, and templates are indexed by every fragment short enough to be
guaranteed to fit inside a window. When a document contains such a fragment, the Jaccard similarity between the window
and the fragment has a known lower bound, which determines the LSH banding. Each collision yields a candidate template
and position, which is verified by computing the exact fraction of the template's shingles found near that position.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotatlas.llm.corpus import (
    join_with_auto_broadcast,
    create_literal_table,
    select_texts,
)
from lotatlas.llm.license_templates import (
    BARE_NAME_PATTERN,
    CATEGORIES,
    TEMPLATES,
    LicenseTemplate,
)
from lotatlas.workspace import stage

SHINGLE_WORDS = 3
WINDOW_WORDS = 8
STRIDE_WORDS = 4
_PIECE_WORDS = WINDOW_WORDS - STRIDE_WORDS + 1
_MAX_HASHES = 64
# Templates with at most this many words are treated as license names and must match in full.
_NAME_WORDS = 12


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters: `bands` bucket keys, each built from `rows` MinHash values."""

    rows: int
    bands: int

    @classmethod
    def reaching(cls, probability: float, similarity: float) -> LshBanding:
        """Return the most selective banding within the hash budget that reaches `probability` at this `similarity`."""

        def with_rows(rows: int) -> LshBanding:
            return cls(
                rows,
                math.ceil(math.log(1 - probability) / math.log(1 - similarity**rows)),
            )

        bandings = (with_rows(rows) for rows in range(8, 1, -1))
        return next(
            (
                banding
                for banding in bandings
                if banding.rows * banding.bands <= _MAX_HASHES
            ),
            with_rows(1),
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share a key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, windows: DataFrame) -> DataFrame:
        """Expand `_build_windows` output to one row per band, replacing the shingle columns with the band's `key`."""
        rng = random.Random(0)
        multipliers = [rng.getrandbits(31) | 1 for _ in range(self.rows * self.bands)]
        shingle_cols = [name for name in windows.columns if name.startswith("shingle")]
        banded = windows.withColumn("band", F.explode(F.lit(list(range(self.bands)))))
        for row in range(self.rows):
            banded = banded.withColumn(
                f"factor{row}", F.get(F.lit(multipliers[row :: self.rows]), "band")
            )
        min_hashes = (
            F.least(
                *(
                    (F.col(name) * F.col(f"factor{row}")).bitwiseAND(0xFFFFFFFF)
                    for name in shingle_cols
                )
            )
            for row in range(self.rows)
        )
        return banded.select(
            *windows.drop(*shingle_cols).columns,
            F.xxhash64("band", *min_hashes).alias("key"),
        )


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _tokenize_document(text_col: str) -> Column:
    lowered = F.lower(text_col)
    with_articles = F.regexp_replace(lowered, BARE_NAME_PATTERN, "the $0")
    return _words(
        F.when(lowered.contains(" licen"), with_articles).otherwise(F.col(text_col))
    )


def _extract_shingles(first_start: Column, last_start: Column) -> Column:
    """Return the distinct shingles of the `words` column that start at 0-based `first_start` through `last_start`."""
    starts = F.sequence(
        F.greatest(first_start, F.lit(0)),
        F.least(last_start, F.size("words") - SHINGLE_WORDS),
    )
    return F.array_distinct(
        F.transform(
            starts, lambda i: F.array_join(F.slice("words", i + 1, SHINGLE_WORDS), " ")
        )
    )


def _build_windows(
    tokenized: DataFrame, id_col: str, width: int, stride: int
) -> DataFrame:
    """Return (`id_col`, `start`) and a column per shingle hash. Trailing windows are padded with their last shingle."""
    max_start = F.greatest(F.size("words") - _PIECE_WORDS, F.lit(0))
    starts = F.when(
        F.size("words") >= SHINGLE_WORDS, F.sequence(F.lit(0), max_start, F.lit(stride))
    )
    windows = tokenized.select(id_col, "words", F.explode(starts).alias("start"))

    def hash_shingle(offset: int) -> Column:
        shingle_start = F.least(
            F.col("start") + offset, F.size("words") - SHINGLE_WORDS
        )
        return F.hash(
            *(F.get("words", shingle_start + i) for i in range(SHINGLE_WORDS))
        ).cast("bigint")

    return windows.select(
        id_col,
        "start",
        *(
            hash_shingle(i).alias(f"shingle{i}")
            for i in range(width - SHINGLE_WORDS + 1)
        ),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, float]:
    """Return the tokenized templates and the minimum Jaccard similarity of a fragment to a window containing it."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    table = create_literal_table(
        spark,
        rows,
        "template int, license string, category string, text string, family string",
    )
    table = (
        table.withColumn("words", _words("text"))
        .withColumn("length", F.size("words"))
        .drop("text")
    )
    if not templates or table.filter(F.col("length") < SHINGLE_WORDS).count():
        raise ValueError(
            f"There must be templates, each of at least {SHINGLE_WORDS} words."
        )
    fragments = _build_windows(table, "template", _PIECE_WORDS, 1).drop(
        "template", "start"
    )
    min_shingles = fragments.agg(
        F.min(F.size(F.array_distinct(F.array(*fragments.columns))))
    ).first()[0]
    return table, min_shingles / (WINDOW_WORDS - SHINGLE_WORDS + 1)


def find_license_matches(
    texts: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_containment: float,
    collision_probability: float,
) -> DataFrame:
    """Return (`doc_id`, `license`, `category`, `containment`, `near_word`) per template match in `select_texts` output."""
    table, min_similarity = _build_template_table(texts.sparkSession, templates)
    banding = LshBanding.reaching(collision_probability, min_similarity)
    # The index is safe to broadcast because the templates are a parameter and do not grow with the corpus.
    index = banding.keys(_build_windows(table, "template", _PIECE_WORDS, 1)).join(
        table, "template"
    )
    index = F.broadcast(index.select("key", "template", "length").distinct())
    tokenized = texts.select("doc_id", _tokenize_document("text").alias("words"))
    windows = _build_windows(tokenized, "doc_id", WINDOW_WORDS, STRIDE_WORDS)
    hits = banding.keys(windows).join(index, "key")

    # Bucket hits by template length so that nearby hits are verified only once.
    positions = hits.groupBy("doc_id", "template", F.expr("start DIV length")).agg(
        F.min("start").alias("near_word")
    )
    positions = positions.groupBy("doc_id").agg(
        F.collect_list(F.struct("template", "near_word")).alias("places")
    )
    candidates = join_with_auto_broadcast(
        texts,
        stage(positions, "license-places"),
        "inner",
        extra_bytes=32 * F.size("places"),
    )
    candidates = candidates.withColumn("words", _tokenize_document("text")).select(
        "doc_id", "words", F.inline("places")
    )
    template_shingles = F.broadcast(
        table.withColumn("wanted", _extract_shingles(F.lit(0), F.col("length"))).drop(
            "words"
        )
    )
    nearby_shingles = _extract_shingles(
        F.expr("near_word - length"), F.expr(f"near_word + 2 * length + {WINDOW_WORDS}")
    )
    containment = F.size(F.array_intersect("wanted", nearby_shingles)) / F.size(
        "wanted"
    )
    scored = candidates.join(template_shingles, "template").withColumn(
        "containment", containment
    )

    best_position = F.min_by(
        "near_word", F.struct(-F.col("containment"), "near_word")
    ).alias("near_word")
    family = F.coalesce("family", F.col("template").cast("string")).alias("family")
    matches = scored.groupBy(
        "doc_id", family, "template", "license", "category", "length"
    )
    matches = matches.agg(F.max("containment").alias("containment"), best_position)
    threshold = F.when(F.col("length") <= _NAME_WORDS, 1).otherwise(min_containment)
    matches = matches.filter(F.col("containment") >= threshold)
    # Matched words add to the score and missing words subtract from it, so the longer of two full matches ranks higher.
    score = (2 * F.col("containment") - 1) * F.col("length")
    ranked = matches.withColumn(
        "is_best", score == F.max(score).over(Window.partitionBy("doc_id", "family"))
    )
    best_matches = ranked.filter("is_best")
    return best_matches.select(
        "doc_id", "license", "category", "containment", "near_word"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    collision_probability: float = 0.999,
) -> DataFrame:
    """Return each document's `licenses`, their most restrictive `category`, and the supporting `matches`.

    A template matches if a single span of the text contains at least `min_containment` of its three-word shingles,
    ignoring case and punctuation. Names and identifiers must match in full. Only the best match in each family is
    kept, including ties. Each verbatim five-word sequence, or an entire shorter template, retrieves the template with
    at least `collision_probability`. Documents with no match, including null and empty texts, get empty arrays and a
    null category. See `lotatlas.llm` for how edge-case rows are handled.
    """
    texts = select_texts(docs)
    category_rank = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    doc_matches = (
        find_license_matches(texts, templates, min_containment, collision_probability)
        .groupBy("doc_id")
        .agg(
            F.max_by("category", category_rank).alias("category"),
            F.sort_array(
                F.collect_set(F.struct("license", "containment", "near_word"))
            ).alias("matches"),
        )
    )
    matches = F.coalesce(
        "matches", F.array().cast(doc_matches.schema["matches"].dataType)
    )
    joined = (
        texts.select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .withColumn("matches", matches)
    )
    return joined.select(
        "doc_id",
        F.array_distinct("matches.license").alias("licenses"),
        "category",
        "matches",
    )
