"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending frequency. Two similar sets must share at least one shingle in their minimal prefixes,
plus one more for each shingle by which both prefixes are extended (Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012). Each document uses the prefix length with the lowest estimated cost of candidate generation and
verification.

The join only includes documents that have a shared shingle in their minimal prefix according to
`compute_shingle_stats`, and identical sets are deduplicated first. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.llm import linking
from lotatlas.llm.corpus import (
    join_with_auto_broadcast,
    deduplicate_by_key,
    select_texts,
    without,
)
from lotatlas.llm.salting import salted_join, salted_shuffle_join
from lotatlas.llm.shingles import compute_shingle_stats, shingle_table
from lotatlas.llm.words import enumerate_groups
from lotatlas.workspace import scratch, stage

# Maximum number of matches an extended prefix can require. Affects performance only, not the result.
_MAX_MATCHES = 16
# Approximate cost of verifying one shingle of a candidate, relative to shuffling and counting one posting.
_VERIFY_COST = 0.25
_POSTINGS_SCHEMA = "key long, node long, size long, unshared long, position long, extension long, is_indexed boolean"


def choose_prefix_extension(
    other_doc_counts: np.ndarray, min_prefix_length: int
) -> int:
    """Return the cheapest prefix extension, given the number of other documents with each shingle, rarest first.

    A prefix that requires k matches scans all postings of its shingles, and at most 1/k of them become candidates.
    """
    postings = np.cumsum(other_doc_counts)[
        min_prefix_length - 1 : min_prefix_length - 1 + _MAX_MATCHES
    ]
    candidates = postings / np.arange(1, len(postings) + 1)
    return int(np.argmin(postings + candidates * len(other_doc_counts) * _VERIFY_COST))


def _rebatch_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `node` so that no node is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        nodes = batch["node"].to_numpy()
        if last_node_start := np.searchsorted(nodes, nodes[-1]):
            yield pa.Table.from_batches([*pending, batch[:last_node_start]])
            pending = []
        pending.append(batch[last_node_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _build_prefix_postings(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one posting for each shared shingle in a document's prefix.

    A set probes with its whole prefix. It is only probed by sets at least as large, which need a greater overlap, so
    only a shorter prefix is marked `is_indexed`. The `extension` is chosen from that indexed prefix, so a set with
    enough rare shingles is never extended into the frequent ones.
    """
    for table in _rebatch_by_node(batches):
        table = table.sort_by(
            [(name, "ascending") for name in ("node", "count", "key")]
        )
        doc_freqs = table["count"].to_numpy()
        keys = table["key"].to_numpy()
        nodes, starts, counts = np.unique(
            table["node"].to_numpy(), return_index=True, return_counts=True
        )
        sizes = table["size"].to_numpy()[starts]
        unshared = sizes - counts
        lengths = np.zeros((len(nodes), 3), np.int64)
        for row, size in enumerate(sizes.tolist()):
            other_doc_counts = np.append(
                np.zeros(unshared[row]),
                doc_freqs[starts[row] : starts[row] + counts[row]] - 1,
            )
            min_lengths = (
                size - ceil(threshold * size) + 1,
                size - ceil(2 * threshold / (1 + threshold) * size) + 1,
            )
            lengths[row] = *min_lengths, choose_prefix_extension(
                other_doc_counts, min_lengths[1]
            )
        probe_length, index_length, extension = lengths.T
        row, offset = enumerate_groups(
            np.clip(probe_length + extension - unshared, 0, counts)
        )
        yield pa.record_batch(
            {
                "key": keys[starts[row] + offset],
                "node": nodes[row],
                "size": sizes[row],
                "unshared": unshared[row],
                "position": unshared[row] + offset,
                "extension": extension[row],
                "is_indexed": unshared[row] + offset < (index_length + extension)[row],
            }
        )


class _JaccardSelfJoin:
    """Staged tables for one self-join: the `members` of identical sets, the candidate `sets` and their `postings`."""

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1.")
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = select_texts(docs)
        shingle_stats = stage(compute_shingle_stats(texts, shingle_words), "census")
        classes = shingle_stats.filter("n_shingles > 0").groupBy("fingerprint")
        classes = classes.agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("count")
        )
        classes = stage(classes.filter("count > 1"), "identical-sets")
        members = salted_join(
            shingle_stats, classes, "fingerprint", "doc_id", "left", counts=classes
        )
        class_id = F.coalesce("class_id", "doc_id").alias("class_id")
        self.members = stage(
            members.select("doc_id", "n_shingles", "n_shared", class_id), "members"
        )

        representatives = self.members.filter("n_shingles > 0 AND doc_id = class_id")
        can_match = self._reaches(F.col("n_shared"), F.col("n_shingles"))
        candidate_texts = join_with_auto_broadcast(
            texts, representatives.filter(can_match).select("doc_id"), "left_semi"
        )
        self.sets = stage(
            shingle_table(candidate_texts, shingle_words).withColumnRenamed(
                "doc_id", "node"
            ),
            "shingle-sets",
        )
        self.postings = stage(self._postings(), "prefixes")

    def _reaches(self, intersection: Column, union: Column) -> Column:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _postings(self) -> DataFrame:
        tokens = self.sets.select("node", "size", F.explode("shingles").alias("key"))
        shared_counts = stage(
            tokens.groupBy("key").count().filter("count > 1"), "shingle-counts"
        )
        shared_tokens = salted_shuffle_join(
            tokens, shared_counts, "key", "node", counts=shared_counts
        )
        sorted_tokens = shared_tokens.repartition("node").sortWithinPartitions("node")
        return sorted_tokens.mapInArrow(
            partial(_build_prefix_postings, self.threshold), _POSTINGS_SCHEMA
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the `candidates` (`src`, `dst`) that meet the threshold, with their `similarity`."""
        joined = candidates = stage(candidates, "candidates")
        for side, other_side in (("src", "dst"), ("dst", "src")):
            sets = self.sets.select(
                F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")
            )
            candidate_sets = join_with_auto_broadcast(
                sets, candidates.select(side), "left_semi", side
            )
            joined = salted_join(
                joined,
                candidate_sets,
                side,
                other_side,
                counts=candidates.groupBy(side).count(),
            )
        # Explode a single-element array so the optimiser does not recompute the intersection in the filter.
        overlap = F.explode(
            F.array(F.size(F.array_intersect("src_set", "dst_set")).cast("bigint"))
        )
        intersection = F.col("common")
        union = F.size("src_set") + F.size("dst_set") - F.col("common")
        edges = joined.withColumn("common", overlap).filter(
            self._reaches(intersection, union)
        )
        return edges.select("src", "dst", (intersection / union).alias("similarity"))

    def hub_links(self) -> DataFrame:
        """Return verified edges from sets to hubs.

        A shingle's hub is its most representative set: the one with the fewest unshared shingles. Each set is compared
        with up to two of its shingles' hubs: the most representative and the most frequent.
        """
        postings = self.postings.select("key", "node", "unshared")
        hubs = postings.groupBy("key").agg(
            F.min(F.struct("unshared", "node")).alias("hub"),
            F.count("*").alias("count"),
        )
        hubs = stage(hubs.filter("count > 1"), "hubs")
        by_node = (
            salted_shuffle_join(postings, hubs, "key", "node", counts=hubs)
            .filter("node <> hub.node")
            .groupBy("node")
        )
        candidates = by_node.agg(
            F.array(F.min("hub")["node"], F.mode("hub.node", deterministic=True)).alias(
                "hubs"
            )
        )
        return self._verified(
            candidates.selectExpr("node AS src", "explode(array_distinct(hubs)) AS dst")
        )

    def links_across(self, postings: DataFrame) -> DataFrame:
        """Return all edges between sets whose `postings` have different `component` values.

        Positional filter: if two sets must share n shingles, the first k occur before the last n - k shingles of either
        set. A pair derives k from the smaller of its two extensions, and later matches are not generated or counted.
        """

        def is_match(probe: Column, indexed: Column) -> Column:
            is_ordered = F.struct(probe["size"], probe["node"]) > F.struct(
                indexed["size"], indexed["node"]
            )
            remaining = F.least(
                probe["size"] - probe["position"], indexed["size"] - indexed["position"]
            )
            max_overlap = F.least(
                remaining + F.least(probe["extension"], indexed["extension"]),
                indexed["size"],
            )
            return is_ordered & self._reaches(
                max_overlap, probe["size"] + indexed["size"] - max_overlap
            )

        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = F.expr(
            f"(size - position + extension) * {numerator + denominator} DIV {numerator} - size"
        )
        indexed_size = F.when(F.col("is_indexed"), F.col("size"))
        matches = linking.pairs_across(
            postings, is_match, indexed_size, max_match_size
        ).selectExpr(
            "probe.node AS src",
            "held.node AS dst",
            "least(probe.extension, held.extension) + 1 AS required",
        )
        pairs = matches.groupBy(*matches.columns).count()
        return self._verified(pairs.filter("count >= required").select("src", "dst"))


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Returns edges (`src`, `dst`, `similarity`) between classes, and members (`doc_id`, `n_shingles`, `class_id`).
    The `class_id` is the smallest `doc_id` with the same set. Sets are defined as in `similar_groups`, which is much
    cheaper for large clusters of near duplicates, since their edge count grows quadratically.
    """
    with scratch(docs.sparkSession) as persist:
        join = _JaccardSelfJoin(docs, shingle_words, threshold)
        edges = join.links_across(join.postings.withColumn("component", F.col("node")))
        return persist(edges, "similar-pairs"), persist(
            join.members.drop("n_shared"), "set-members"
        )


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each document's `n_shingles`, near-duplicate `component_id` and identical-set `class_id`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct sequences of
    `shingle_words` words, or a single shingle of all its words if it has fewer. Two documents are connected if their
    Jaccard similarity is at least `threshold`, and `component_id` is the smallest `doc_id` in the connected component.
    Documents without words match nothing. See `lotatlas.llm` for how invalid or duplicate rows are handled.
    """
    with scratch(docs.sparkSession) as persist:
        join = _JaccardSelfJoin(docs, shingle_words, threshold)
        components = linking.build_components(
            join.postings, join.hub_links(), join.links_across
        )
        labels = components.groupBy("component").agg(
            F.min("node").alias("least"), F.count("*").alias("count")
        )
        labelled = salted_join(
            components, labels, "component", "node", counts=labels
        ).selectExpr("node AS class_id", "least")
        assignments = salted_join(
            join.members, stage(labelled, "group-names"), "class_id", "doc_id", "left"
        )
        component_id = F.coalesce("least", "class_id").alias("component_id")
        return persist(
            assignments.select("doc_id", "n_shingles", component_id, "class_id"),
            "similar-groups",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep only the document with the smallest `doc_id` in each component from `similar_groups`."""
    docs = deduplicate_by_key(docs)
    return without(
        docs,
        similar_groups(docs, shingle_words, threshold).filter("doc_id <> component_id"),
    )
