"""Detect benchmark contamination in a corpus, including paraphrased items, using latent semantic analysis (LSA).

Documents and benchmark items are split into overlapping passages and weighted by TF-IDF. The vocabulary is limited to
benchmark words, since no other word can make a passage similar to an item. The latent space comes from a randomised
SVD of all passages, with the benchmark and the corpus weighted equally. Candidates are retrieved by cosine similarity
in that space, then verified by their longest common subsequence (LCS) with the item and by the item's answer. Long
exact n-gram matches are looked up directly, since they are leaks however little they add to the cosine similarity.

The corpus is tokenised once and never shuffled. The whole benchmark shares one latent space, and its items are sent
to the executors in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms import ordered
from lotatlas.llm.corpus import deduplicate_by_key, select_texts, without
from lotatlas.llm.latent import TfIdf, corpus_gram_product, right_singular_vectors
from lotatlas.llm.words import GOLDEN_RATIO_64, Words, blocks, enumerate_groups
from lotatlas.workspace import scratch, stage

# Number of benchmark passage words searched per corpus scan. Keeps the index within about 200 MB.
BLOCK_WORDS = 2_000_000
# Number of word hash bits that identify a term, and the maximum number of term columns in the latent space.
_TERM_BITS = 24
_LATENT_TERMS = 1 << 15
# Terms in more than this fraction of the passages do not help retrieval. Verification still counts them.
_COMMON_SHARE = 0.1
# A term must exceed this passage frequency to count as common, so that a tiny corpus does not lose all its terms.
_COMMON_PASSAGES = 100
# Number of trailing words used as the answer when an item has no explicit one.
_ANSWER_WORDS = 4
# Batch size for both corpus passages and item passages when computing cosine similarities.
_SEARCH_BATCH_ROWS = 2048

Batches = Iterator[pa.RecordBatch]
_MATCH_SCHEMA = "doc_id bigint, item_id bigint, overlap double, cosine double, has_answer boolean, first_word bigint"
_MATCH_ARROW_SCHEMA = pa.schema(
    zip(
        ["doc_id", "item_id", "overlap", "cosine", "has_answer", "first_word"],
        [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.int64()],
    )
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Parameters and thresholds for leak detection.

    `overlap` is the fraction of an item passage's IDF weight covered by its weighted LCS with the text around a
    candidate. A document leaks the item if the overlap reaches `min_overlap`, or `min_overlap_with_answer` if that
    text also contains the answer. An exact match of `min_run_words` consecutive words is a leak regardless of overlap
    and cosine similarity. An item shorter than `min_item_words` must match in full and be too rare to match by chance:
    its IDF weight must exceed twice the logarithm of the passage count, which requires at least three words.
    """

    passage_words: int = 64
    rank: int = 256
    passes: int = 1
    min_cosine: float = 0.4
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    min_item_words: int = 6
    min_run_words: int = 13

    def __post_init__(self) -> None:
        if not 0 < self.min_run_words <= self.passage_words // 2 + 1:
            raise ValueError(
                "A run must have from 1 to passage_words // 2 + 1 words, so that some passage holds it."
            )


def _split_passages(
    counts: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of half-overlapping passages, for concatenated texts of `counts` words."""
    stride = words // 2
    text_idx, passage_idx = enumerate_groups(
        (np.maximum(counts - words, 0) + stride - 1) // stride + (counts > 0)
    )
    text_starts = (np.cumsum(counts) - counts)[text_idx]
    ends = text_starts + np.minimum(passage_idx * stride + words, counts[text_idx])
    return text_idx, np.maximum(ends - words, text_starts), ends


def weighted_lcs(item: np.ndarray, text: np.ndarray, weights: np.ndarray) -> float:
    """Return the maximum total weight of a common subsequence of two term sequences."""
    match_weights = (item[:, None] == text) * weights[text]
    scores = np.zeros(len(text) + 1)
    for row in match_weights[match_weights.any(axis=1)]:
        scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], scores[:-1] + row))
    return scores[-1]


def _hash_ngrams(sequence: np.ndarray, words: int) -> np.ndarray:
    """Hash every n-gram of length `words` in a term sequence."""
    hashes = np.zeros(max(len(sequence) - words + 1, 0), np.uint64)
    for offset in range(words):
        hashes += sequence[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


@dataclass(frozen=True)
class _NgramIndex:
    """Sorted `hashes` of the n-grams of length `words` in selected item passages, with their passages in `holders`."""

    words: int
    hashes: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(
        cls,
        sequence: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        mask: np.ndarray,
        words: int,
    ) -> _NgramIndex:
        passage_idx, offsets = enumerate_groups(
            np.maximum(ends - starts - words + 1, 0) * mask
        )
        hashes = _hash_ngrams(sequence, words)[starts[passage_idx] + offsets]
        order = np.argsort(hashes)
        return cls(words, hashes[order], passage_idx[order])

    def quotes(
        self, sequence: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a (passage, item passage) row per n-gram match, using the last passage that contains the n-gram."""
        hashes = _hash_ngrams(sequence, self.words)
        lower_bounds = np.searchsorted(self.hashes, hashes)
        hits = np.flatnonzero(self.hashes.take(lower_bounds, mode="clip") == hashes)
        passages = np.searchsorted(starts, hits, "right") - 1
        match_counts = (
            np.searchsorted(self.hashes, hashes[hits], "right") - lower_bounds[hits]
        )
        hit_idx, offsets = enumerate_groups(
            match_counts * (hits + self.words <= ends[passages])
        )
        return np.column_stack(
            [passages[hit_idx], self.holders[lower_bounds[hits][hit_idx] + offsets]]
        )


def _term_keys(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - _TERM_BITS)).astype(np.int32)


def _build_item_passages(search: LeakSearchConfig, batches: Batches) -> Batches:
    for block in blocks(batches):
        words, answers = (
            Words.of_letters(block[name], split_ideographs=True)
            for name in ("text", "answer")
        )
        keys = _term_keys(words)
        text_ends = np.cumsum(words.counts)
        answer_keys = np.split(_term_keys(answers), np.cumsum(answers.counts))
        rows = []
        for item, start, end in zip(
            *_split_passages(words.counts, search.passage_words)
        ):
            trailing_keys = keys[
                text_ends[item]
                - min(_ANSWER_WORDS, words.counts[item]) : text_ends[item]
            ]
            answer = answer_keys[item] if len(answer_keys[item]) else trailing_keys
            rows.append((block["item_id"][item].as_py(), keys[start:end], answer))
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["item_id", "words", "answer"]
            )


def _encode_texts(vocabulary: pa.Array, batches: Batches) -> Batches:
    """Encode each text as a sequence of term IDs, using 0 for out-of-vocabulary words."""
    for block in blocks(batches):
        words = Words.of_letters(block["text"], split_ideographs=True)
        sequences = np.split(
            _lookup_term_ids(_term_keys(words), vocabulary),
            np.cumsum(words.counts)[:-1],
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "terms": [terms.tobytes() for terms in sequences],
            }
        )


def _lookup_term_ids(keys: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    return (pc.index_in(keys, vocabulary).fill_null(-1).to_numpy() + 1).astype(
        np.min_scalar_type(len(vocabulary))
    )


def _iter_sequences(
    batches: Batches, terms: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document IDs, word counts and concatenated term sequences of each block of encoded texts."""
    dtype = np.min_scalar_type(terms - 1)
    for block in blocks(batches, "terms"):
        counts = (
            pc.binary_length(block["terms"]).to_numpy().astype(np.int64)
            // dtype.itemsize
        )
        yield block["doc_id"].to_numpy(), counts, np.frombuffer(
            b"".join(block["terms"].to_pylist()), dtype
        )


def _iter_tfidf_passages(
    words: int, idf: np.ndarray, batches: Batches
) -> Iterator[TfIdf]:
    for _, counts, sequence in _iter_sequences(batches, len(idf)):
        yield TfIdf.of(sequence, *_split_passages(counts, words)[1:], idf)


def _count_passage_frequencies(
    encoded: DataFrame, terms: int, words: int
) -> np.ndarray:
    """Count the corpus passages that contain each term. Index 0 holds the total passage count."""

    def count_partition(batches: Batches) -> Batches:
        frequencies = np.zeros(terms, np.int64)
        for passages in _iter_tfidf_passages(words, np.sign(np.arange(terms)), batches):
            frequencies += np.bincount(passages.terms, minlength=terms)
            frequencies[0] += passages.count
        yield pa.record_batch(
            {"term": np.flatnonzero(frequencies), "n": frequencies[frequencies > 0]}
        )

    totals = (
        encoded.mapInArrow(count_partition, "term bigint, n bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["term"].to_numpy(), totals["n"].to_numpy(), terms)


@dataclass(frozen=True)
class _ItemBlock:
    """A block of item passages. `sequence` holds all passage terms, then all answers, with offsets in `bounds`."""

    item_ids: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, vocabulary: pa.Array) -> _ItemBlock:
        key_lists = pa.chunked_array([*block["words"].chunks, *block["answer"].chunks])
        bounds = np.append(0, np.cumsum(pc.list_value_length(key_lists).to_numpy()))
        return cls(
            block["item_id"].to_numpy(),
            _lookup_term_ids(pc.list_flatten(key_lists).to_numpy(), vocabulary),
            bounds,
        )

    @property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of the passages."""
        return (
            self.bounds[: len(self.item_ids)],
            self.bounds[1 : len(self.item_ids) + 1],
        )

    def terms(self, item: int) -> np.ndarray:
        return self.sequence[self.bounds[item] : self.bounds[item + 1]]

    def answer(self, item: int) -> np.ndarray:
        return self.terms(len(self.item_ids) + item)


@dataclass(frozen=True)
class _LatentSpace:
    """IDF weights for verification and retrieval, the latent `basis`, and the weight threshold for chance matches."""

    idf: np.ndarray
    retrieval_idf: np.ndarray
    basis: np.ndarray
    chance_weight: float

    def embed(
        self, sequence: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return (
            TfIdf.of(sequence, starts, ends, self.retrieval_idf)
            .folded(len(self.basis))
            .embed(self.basis)
        )


@dataclass(frozen=True)
class _ItemIndex:
    """Search index over a block of `items`.

    `reworded` lists the passages long enough for paraphrase matching, and `points` holds their embeddings. `runs`
    holds the n-gram indexes for exact matching.
    """

    search: LeakSearchConfig
    space: _LatentSpace
    items: _ItemBlock
    reworded: np.ndarray
    points: np.ndarray
    runs: list[_NgramIndex]

    @classmethod
    def of(
        cls, search: LeakSearchConfig, space: _LatentSpace, items: _ItemBlock
    ) -> _ItemIndex:
        starts, ends = items.spans
        is_short = ends - starts < search.min_item_words
        weights = np.diff(
            np.append(0, np.cumsum(space.idf[items.sequence]))[[0, *ends]]
        )
        ngram_sizes = np.where(
            is_short,
            (ends - starts) * (weights > space.chance_weight),
            search.min_run_words,
        )
        distinct_sizes = np.unique(
            ngram_sizes[(0 < ngram_sizes) & (ngram_sizes <= ends - starts)]
        ).tolist()
        ngram_indexes = [
            _NgramIndex.of(items.sequence, starts, ends, ngram_sizes == n, n)
            for n in distinct_sizes
        ]
        embeddings = space.embed(items.sequence, starts[~is_short], ends[~is_short])
        return cls(
            search,
            space,
            items,
            np.flatnonzero(~is_short),
            embeddings.astype(np.float16),
            ngram_indexes,
        )

    def _candidates(
        self, sequence: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (passage, item passage, cosine, is n-gram match) for pairs sharing an n-gram or reaching `min_cosine`."""
        for ngram_index in self.runs:
            passages, items = np.unique(
                ngram_index.quotes(sequence, starts, ends), axis=0
            ).T
            passage_embeddings = self.space.embed(
                sequence, starts[passages], ends[passages]
            )
            item_embeddings = self.space.embed(
                self.items.sequence, *(offsets[items] for offsets in self.items.spans)
            )
            yield from zip(
                passages.tolist(),
                items.tolist(),
                (passage_embeddings * item_embeddings).sum(axis=1).tolist(),
                repeat(True),
            )
        for passage_offset in range(0, len(starts), _SEARCH_BATCH_ROWS):
            batch = slice(passage_offset, passage_offset + _SEARCH_BATCH_ROWS)
            low = starts[passage_offset]
            high = ends[batch][-1]
            embeddings = self.space.embed(
                sequence[low:high], starts[batch] - low, ends[batch] - low
            )
            for item_offset in range(0, len(self.points), _SEARCH_BATCH_ROWS):
                cosines = (
                    embeddings
                    @ self.points[item_offset : item_offset + _SEARCH_BATCH_ROWS]
                    .astype(np.float32)
                    .T
                )
                passage, item = np.nonzero(cosines >= self.search.min_cosine)
                columns = (
                    passage + passage_offset,
                    self.reworded[item + item_offset],
                    cosines[passage, item],
                )
                yield from zip(*(column.tolist() for column in columns), repeat(False))

    def _verify(
        self, item: int, context: np.ndarray, is_ngram_match: bool
    ) -> tuple[float, bool] | None:
        """Return (overlap, has_answer) if `context` leaks the item, else None. An n-gram match is always a leak."""
        terms = self.items.terms(item)
        answer = self.items.answer(item)
        search = self.search
        weights = self.space.idf[terms]
        in_context = np.zeros(len(self.space.idf), bool)
        in_context[context] = True
        min_weight = (
            min(search.min_overlap, search.min_overlap_with_answer) * weights.sum()
        )
        if not is_ngram_match and weights @ in_context[terms] < min_weight:
            return None
        overlap = min(weighted_lcs(terms, context, self.space.idf) / weights.sum(), 1.0)
        answer_starts = np.flatnonzero(context == answer[0])
        has_answer = any(
            np.array_equal(context[start : start + len(answer)], answer)
            for start in answer_starts
        )
        threshold = search.min_overlap_with_answer if has_answer else search.min_overlap
        return (overlap, has_answer) if is_ngram_match or overlap >= threshold else None

    def matches(self, batches: Batches) -> Batches:
        """Yield the verified matches in batches of encoded texts."""
        for doc_ids, counts, sequence in _iter_sequences(batches, len(self.space.idf)):
            text_idx, starts, ends = _split_passages(counts, self.search.passage_words)
            bounds = np.append(0, np.cumsum(counts))
            rows = []
            for passage, item, cosine, is_ngram_match in self._candidates(
                sequence, starts, ends
            ):
                doc = text_idx[passage]
                margin = len(self.items.terms(item)) // 2 + len(self.items.answer(item))
                low = max(starts[passage] - margin, bounds[doc])
                high = min(ends[passage] + margin, bounds[doc + 1])
                if result := self._verify(item, sequence[low:high], is_ngram_match):
                    first_word = starts[passage] - bounds[doc]
                    rows.append(
                        (
                            doc_ids[doc],
                            self.items.item_ids[item],
                            result[0],
                            cosine,
                            result[1],
                            first_word,
                        )
                    )
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows))), _MATCH_ARROW_SCHEMA)


def _fit_latent_space(
    encoded: DataFrame,
    item_blocks: Callable[[], Iterator[_ItemBlock]],
    terms: int,
    search: LeakSearchConfig,
) -> _LatentSpace:
    """Compute IDF weights from the `encoded` corpus and fit the latent space to the corpus and item passages."""
    frequencies = _count_passage_frequencies(encoded, terms, search.passage_words)
    idf = np.log((frequencies[0] + 2) / (frequencies + 1))
    is_rare = frequencies <= max(_COMMON_SHARE * frequencies[0], _COMMON_PASSAGES)
    is_retrieval_term, item_count = is_rare.copy(), 0
    # A heavily leaked item makes its own words common, so keep the rarer half of any passage with few rare terms.
    for items in item_blocks():
        item_count += len(items.item_ids)
        for term_ids in map(items.terms, range(len(items.item_ids))):
            if 4 * is_rare[term_ids].sum() < len(term_ids):
                is_retrieval_term[
                    term_ids[frequencies[term_ids] <= np.median(frequencies[term_ids])]
                ] = True
    is_retrieval_term[0] = False
    retrieval_idf = idf * is_retrieval_term
    num_columns = min(terms, _LATENT_TERMS)

    def vectorize_passages(batches: Batches) -> Iterator[TfIdf]:
        return (
            tfidf.folded(num_columns)
            for tfidf in _iter_tfidf_passages(
                search.passage_words, retrieval_idf, batches
            )
        )

    def item_gram_product(dense: np.ndarray) -> np.ndarray:
        tfidf_blocks = (
            TfIdf.of(items.sequence, *items.spans, retrieval_idf).folded(num_columns)
            for items in item_blocks()
        )
        return sum(tfidf.gram_times(dense) for tfidf in tfidf_blocks)

    def combined_gram_product(dense: np.ndarray) -> np.ndarray:
        corpus_weight = np.float32(item_count / max(frequencies[0], 1))
        return item_gram_product(dense) + corpus_weight * corpus_gram_product(
            encoded, vectorize_passages, dense
        )

    basis = right_singular_vectors(
        combined_gram_product,
        item_gram_product,
        num_columns,
        search.rank,
        search.passes,
    )
    return _LatentSpace(
        idf, retrieval_idf, basis, chance_weight=2 * np.log(frequencies[0] + 2)
    )


def _find_matches(
    texts: DataFrame, passages: DataFrame, search: LeakSearchConfig
) -> Iterator[DataFrame]:
    """Yield a staged DataFrame of the matches in `texts` for each block of item `passages`."""
    block_ids = [
        row.block
        for row in passages.select("block").distinct().orderBy("block").collect()
    ]
    if not block_ids:
        return
    keys = (
        passages.select(F.explode(F.concat("words", "answer")).alias("key"))
        .distinct()
        .toArrow()
    )
    vocabulary = keys["key"].combine_chunks().sort()

    @lru_cache(maxsize=1)
    def load_block(block_id: int) -> _ItemBlock:
        return _ItemBlock.of(
            passages.filter(F.col("block") == block_id).toArrow().sort_by("earlier"),
            vocabulary,
        )

    encoded = stage(
        texts.mapInArrow(
            partial(_encode_texts, vocabulary), "doc_id bigint, terms binary"
        ),
        "term-sequences",
    )
    space = _fit_latent_space(
        encoded, partial(map, load_block, block_ids), len(vocabulary) + 1, search
    )
    for items in map(load_block, block_ids):
        yield stage(
            encoded.mapInArrow(
                _ItemIndex.of(search, space, items).matches, _MATCH_SCHEMA
            ),
            "matches",
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return a row per document and leaked item, with `overlap`, `cosine`, `has_answer` and the passage's `first_word`.

    `benchmark` has an integer `item_id`, a `text` and optionally an `answer`. Case and punctuation are ignored.
    Items with no ID or no words are skipped, and duplicate items count once. A single matching passage or long exact
    n-gram is enough to flag a long item. See `lotatlas.llm` for how irregular input rows are handled.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    text, answer = (
        F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))
        for column in (F.col("text"), answer)
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text.alias("text"), answer.alias("answer")
    )
    with scratch(spark) as persist:
        build_passages = partial(_build_item_passages, search)
        passage_schema = "item_id bigint, words array<int>, answer array<int>"
        passages = items.filter("item_id IS NOT NULL").mapInArrow(
            build_passages, passage_schema
        )
        prefix_sums = {
            "earlier": ordered.sum_preceding(F.size("words") + F.size("answer"))
        }
        passages = ordered.scan(
            stage(passages.distinct(), "item-passages"),
            [],
            passages.columns,
            prefix_sums,
        )
        passages = stage(
            passages.withColumn("block", F.floor(F.col("earlier") / BLOCK_WORDS)),
            "item-blocks",
        )

        match_dfs = [
            spark.createDataFrame(_MATCH_ARROW_SCHEMA.empty_table()),
            *_find_matches(texts, passages, search),
        ]
        best_match = F.max(
            F.struct("overlap", "cosine", "has_answer", "first_word")
        ).alias("best")
        leaks = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("doc_id", "item_id")
            .agg(best_match)
        )
        return persist(leaks.select("doc_id", "item_id", "best.*"), "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`."""
    docs = deduplicate_by_key(docs)
    return without(docs, find_leaks(docs, benchmark, search))
