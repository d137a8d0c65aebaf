"""Group the rare misspellings in a corpus under frequent words at edit distance 1.

Two words at edit distance 1 are equal outside any window that contains their first difference. The vocabulary is
therefore partitioned into blocks of words that are equal outside a window, initially their left or right half. The
window of an oversized block is halved until the block is small enough, and each pair of neighbours shares exactly one
block. Within a block, a `bit_slices` index counts each word's neighbours and finds the most frequent one without
enumerating pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.llm.bit_slices import find_one_edit_neighbours
from lotatlas.llm.corpus import select_texts
from lotatlas.llm.salting import salted_join
from lotatlas.llm.words import blocks
from lotatlas.workspace import scratch, get_shuffle_partitions, stage

# Regex character class for the Latin-1 letters.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
# Larger blocks are split, unless the window is one letter wide, in which case the alphabet bounds the block size.
BLOCK_WORDS = 2048
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

Batches = Iterator[pa.RecordBatch]
_NEIGHBOURS_SCHEMA = "word string, n bigint, n_near bigint, best string, best_n bigint"


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return (`doc_id`, `word`) for every maximal run of at least `min_length` `letters`, with A-Z lowercased.

    Null and empty texts produce no rows. See `lotatlas.llm` for how irregular rows are handled.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letters}{{{max(min_length, 1)},}}+"), 0
    )
    occurrences = select_texts(docs).select("doc_id", F.explode(matches).alias("word"))
    # For ASCII words, `lower` gives the same result as `translate` and is much faster.
    is_ascii = F.octet_length("word") == F.length("word")
    lowercased = F.when(is_ascii, F.lower("word")).otherwise(
        F.translate("word", _UPPER_CASE, _UPPER_CASE.lower())
    )
    return occurrences.withColumn("word", lowercased)


def _split_windows(entries: DataFrame) -> DataFrame:
    """Emit each entry once per half of its window (`start`, `width`), with a `block` key from the text outside it.

    Windows are measured on the longer word of a pair. An entry with `is_short` set represents the shorter word.
    """
    halves = F.expr(
        "stack(2, start, int(width DIV 2), start + int(width DIV 2), width - int(width DIV 2))"
    )
    split_entries = entries.select(
        "word", "n", "is_short", halves.alias("start", "width")
    ).filter("width > 0")
    suffix = F.expr("substring(word, start + width + 1 - int(is_short))")
    return split_entries.withColumn(
        "block", F.concat_ws(" ", "start", "width", F.left("word", "start"), suffix)
    )


def _in_small_blocks(vocabulary: DataFrame) -> DataFrame:
    initial_entries = vocabulary.selectExpr(
        "*", "explode(array(false, true)) AS is_short", "0 AS start"
    )
    entries = _split_windows(
        initial_entries.withColumn("width", F.expr("length(word) + int(is_short)"))
    )
    completed = []
    while True:
        block_sizes = entries.filter("width > 1").groupBy("block").count()
        oversized = stage(
            block_sizes.filter(F.col("count") > BLOCK_WORDS), "crowded-blocks"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, entries)
        completed.append(
            salted_join(entries, oversized, "block", "word", "left_anti", oversized)
        )
        entries = _split_windows(
            stage(
                salted_join(
                    entries, oversized, "block", "word", "left_semi", oversized
                ),
                "crowded-words",
            )
        )


def _run_lengths(values: pa.Array) -> np.ndarray:
    return np.diff(pc.run_end_encode(values).run_ends.to_numpy(), prepend=0)


def _align_batches_to_blocks(batches: Batches) -> Batches:
    """Rebatch entries sorted by width and block so that each batch has a single width and only complete blocks."""
    carryover: list[pa.RecordBatch] = []
    for batch in blocks(batches, "word", max_bytes=4 << 20):
        entries = pa.concat_batches([*carryover, batch])
        last_block_start = len(entries) - _run_lengths(entries["block"])[-1]
        boundaries = [0, *np.cumsum(_run_lengths(entries["width"][:last_block_start]))]
        yield from (
            entries[start:end] for start, end in zip(boundaries, boundaries[1:])
        )
        carryover = [entries[last_block_start:]]
    yield from carryover


def _window_code_points(entries: pa.RecordBatch) -> np.ndarray:
    """Return the code points in each entry's window, one row per entry. 0 marks the end of a word."""
    words = entries["word"].to_pylist()
    code_points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
    terminated_lengths = pc.utf8_length(entries["word"]).to_numpy() + 1
    starts = (
        np.cumsum(terminated_lengths) - terminated_lengths + entries["start"].to_numpy()
    )
    return code_points[starts[:, None] + np.arange(entries["width"][0].as_py())]


def _find_neighbours(batches: Batches) -> Batches:
    """For each entry with neighbours in its block, yield their count and the `best` one, the first in sort order."""
    for entries in _align_batches_to_blocks(batches):
        block_sizes = _run_lengths(entries["block"])
        entries = entries.filter(np.repeat(block_sizes > 1, block_sizes))
        block_sizes = block_sizes[block_sizes > 1]
        if len(entries):
            counts, best_indices = find_one_edit_neighbours(
                _window_code_points(entries),
                entries["is_short"].to_numpy(zero_copy_only=False),
                block_sizes,
            )
            matched = entries.filter(counts > 0)
            best = entries.take(best_indices[counts > 0])
            columns = [
                matched["word"],
                matched["n"],
                counts[counts > 0],
                best["word"],
                best["n"],
            ]
            yield pa.record_batch(columns, ["word", "n", "n_near", "best", "best_n"])


def _with_canonical_forms(vocabulary: DataFrame, min_ratio: float) -> DataFrame:
    """Add the `n_near`, `form` and `form_n` columns to `vocabulary`."""
    # Python time dominates the cost of an entry, so partitions must not be coalesced by data size.
    partitioned = _in_small_blocks(vocabulary).repartition(
        get_shuffle_partitions(vocabulary.sparkSession), "block"
    )
    neighbours = partitioned.sortWithinPartitions(
        "width", "block", F.desc("n"), "word"
    ).mapInArrow(_find_neighbours, _NEIGHBOURS_SCHEMA)
    by_word = neighbours.unionByName(vocabulary, allowMissingColumns=True).groupBy(
        "word", "n"
    )
    word_stats = by_word.agg(
        F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
        F.min_by(
            "best",
            F.when(F.col("best").isNotNull(), F.struct(-F.col("best_n"), "best")),
        ).alias("form"),
        F.max("best_n").alias("form_n"),
    )
    is_dominant = F.col("form_n") >= min_ratio * F.col("n")
    return word_stats.withColumns(
        {name: F.when(is_dominant, F.col(name)) for name in ("form", "form_n")}
    )


def _follow_root_links(words: DataFrame, links: DataFrame) -> tuple[DataFrame, Column]:
    """Look up each word's root in `links` (`word`, `root`) and return the joined rows and the updated root column."""
    next_roots = links.selectExpr("word AS root", "root AS onward")
    return salted_join(words, next_roots, "root", "word", "left"), F.coalesce(
        "onward", "root"
    ).alias("root")


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add `root`, the word at the end of each chain of canonical forms.

    Only forms that have a form of their own need resolving, which is done by pointer jumping. Word counts grow
    geometrically along a chain, so even the longest one takes only a few passes.
    """
    canonical_words = forms.selectExpr("form AS word").dropna().distinct()
    intermediate_forms = forms.dropna(subset="form").join(
        canonical_words, "word", "left_semi"
    )
    links = stage(
        intermediate_forms.selectExpr("word", "form AS root", "true AS has_moved"),
        "form-links",
    )
    while not links.filter("has_moved").isEmpty():
        joined, root = _follow_root_links(links, links)
        links = stage(
            joined.select("word", root, F.col("onward").isNotNull().alias("has_moved")),
            "form-links",
        )
    joined, root = _follow_root_links(
        forms.withColumn("root", F.coalesce("form", "word")), links
    )
    return joined.select("word", "form", root, "n", "n_near", "form_n")


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
) -> DataFrame:
    """Return each vocabulary `word` with its canonical `form`, `root`, count `n`, neighbour count `n_near` and `form_n`.

    `occurrences` has one row per occurrence of a `word`, as returned by `word_occurrences`. The vocabulary consists of
    words with at least `min_length` code points and `min_count` occurrences. Two words are neighbours if they differ by
    one inserted, deleted or substituted code point. A word's form is its most frequent neighbour, with ties broken by
    ascending code point order, provided that neighbour is at least `min_ratio` times as frequent; otherwise it is null.
    Following the chain of forms leads to the root, which has no form.

    Null and empty words and all other columns are ignored. Words are compared in full regardless of length. If there
    are no words, the result is empty.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or chains of forms would not end."
        )
    eligible_words = occurrences.select("word").filter(
        F.length("word") >= max(min_length, 1)
    )
    word_counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
    with scratch(occurrences.sparkSession) as stage_result:
        vocabulary = stage(word_counts.filter(F.col("n") >= min_count), "vocabulary")
        return stage_result(
            _with_roots(stage(_with_canonical_forms(vocabulary, min_ratio), "forms")),
            "spelling-variants",
        )
