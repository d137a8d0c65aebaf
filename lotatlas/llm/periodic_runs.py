"""Detect and collapse periodic word runs, which are common in generated text, spam and broken templates.

Runs never span documents, so this takes one pass over the corpus and no shuffle. See `basic_factors` for the algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.llm.basic_factors import find_runs
from lotatlas.llm.corpus import select_texts
from lotatlas.llm.words import blocks

_COLLAPSED_SCHEMA = (
    "doc_id bigint, n_words bigint, n_dropped bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in `texts` and each text's start offset. The last offset is the word count."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        np.append(0, np.cumsum(is_word))[tokens.offsets.to_numpy()],
    )


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _collapse_batches(
    min_words: int, min_repeats: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words, offsets = _words(block["text"])
        starts, ends, periods = find_runs(
            words.dictionary_encode().indices.to_numpy(), np.diff(offsets)
        )
        is_long = ends - starts >= np.maximum(min_words, min_repeats * periods)
        starts, ends, periods = starts[is_long], ends[is_long], periods[is_long]

        start_counts, end_counts = (
            np.bincount(positions, minlength=len(words) + 1)
            for positions in (starts + periods, ends)
        )
        is_kept = np.cumsum(start_counts - end_counts)[:-1] == 0
        kept_offsets = np.append(0, np.cumsum(is_kept))[offsets]
        run_offsets = np.searchsorted(starts, offsets)
        relative_starts = starts - np.repeat(offsets[:-1], np.diff(run_offsets))
        runs = pa.StructArray.from_arrays(
            [relative_starts, ends - starts, periods], ["start", "length", "period"]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(offsets),
                "n_dropped": np.diff(offsets - kept_offsets),
                "runs": _to_list_array(run_offsets, runs),
                "text": pc.binary_join(
                    _to_list_array(kept_offsets, words.filter(is_kept)),
                    pa.scalar(" ", words.type),
                ),
            }
        )


def collapse_runs(
    docs: DataFrame, min_words: int = 12, min_repeats: float = 2
) -> DataFrame:
    """Return each document's `n_words`, its `runs`, and its `text` after removing `n_dropped` repeated words.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run (`start`, `length`, `period`) is a
    maximal span in which words one period apart are equal, covering at least `min_words` words and `min_repeats`
    periods. The smallest period is reported. All runs are listed, including nested and overlapping ones, sorted by
    start and then period. A word is dropped if it falls after the first period of any run, and the remaining words
    are joined with single spaces.

    Null, empty and blank texts have no words and no runs. A text of n words uses O(n log n) memory in the worst case,
    and O(n) unless it has long repeats. See `lotatlas.llm` for how irregular rows are handled.
    """
    if min_repeats < 2:
        raise ValueError("A run holds its period at least twice.")
    return select_texts(docs).mapInArrow(
        partial(_collapse_batches, min_words, min_repeats), _COLLAPSED_SCHEMA
    )


def longest_run(runs: Column) -> Column:
    """Return the longest of a document's `runs`, or null if there are none. Ties go to the first run."""
    lengths = runs["length"]
    return F.get(
        runs, (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
