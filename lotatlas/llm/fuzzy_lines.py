"""Remove duplicate and near-duplicate lines from a corpus of any size, using only DataFrame operations.

Each line gets `block_simhash` fingerprints of all its words. Lines that match on some pigeonhole blocks and are close
in both Hamming distance and length are verified by edit distance, and the first occurrence in each connected component
is kept. The blocks in a blocking key always cover several words, so unrelated lines rarely collide, and only the
lines that do collide are read a second time.

The words of a long line are distributed across several fingerprints, in proportion to its edit budget. A line with
only a few words gets a second word-level fingerprint and a character-level one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.algorithms.bloom import maybe_wanted
from lotatlas.algorithms.keyed import disable_broadcast
from lotatlas.llm import linking
from lotatlas.llm.corpus import join_with_auto_broadcast, select_texts
from lotatlas.llm.key_matches import central_hubs, shared_keys
from lotatlas.llm.line_search import LineSearchConfig
from lotatlas.llm.salting import salted_join, salted_shuffle_join
from lotatlas.workspace import scratch, stage

# Limits on a line's payload in a tile: the maximum text length, and the number of fingerprints whose keys it carries.
_MAX_TILED_LINE_LENGTH = 10_000
_MAX_TILED_FINGERPRINTS = 6
_KEYED_FINGERPRINT_BYTES = 400


def line_fingerprints(texts: DataFrame, search: LineSearchConfig) -> DataFrame:
    """Fingerprint each line that has words, returning `doc_id`, `line_no`, `length`, `part` and `print`.

    `print` is the fingerprint and `part` its index. `node` is a hash of the normalised line, and `is_lead` is true
    for one row per line.
    """
    lines = F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    return search.fingerprints(texts.select("doc_id", lines))


def _read_normalized_lines(
    candidates: DataFrame, texts: DataFrame, search: LineSearchConfig
) -> DataFrame:
    """Return the normalised `line` for each `node` in `candidates`, read from its `first` occurrence."""
    line_refs = F.collect_set(F.struct("first.line_no", "node")).alias("wanted")
    refs_by_doc = stage(
        candidates.groupBy("first.doc_id").agg(line_refs), "wanted-lines"
    )
    source_docs = join_with_auto_broadcast(
        texts, refs_by_doc, "inner", extra_bytes=32 * F.size("wanted")
    )
    split_docs = source_docs.select(F.split("text", "\n").alias("lines"), "wanted")
    lines = split_docs.select("lines", F.inline("wanted"))
    return lines.select(
        "node", search.normal_forms(F.get("lines", "line_no")).alias("line")
    )


def _verified(
    pairs: DataFrame, lines: DataFrame, search: LineSearchConfig
) -> DataFrame:
    """Return the distinct `pairs` (`src`, `dst`) whose `lines` are similar."""
    pairs = stage(pairs.distinct(), "line-pairs")
    with_lines = join_with_auto_broadcast(
        pairs,
        lines.toDF("src", "src_line"),
        "inner",
        "src",
        extra_bytes=F.octet_length("src_line"),
    )
    dst_lines = lines.toDF("dst", "dst_line")
    with_lines = salted_shuffle_join(
        with_lines, dst_lines, "dst", "src", counts=pairs.groupBy("dst").count()
    )
    return with_lines.filter(
        search.are_similar(F.col("src_line"), F.col("dst_line"))
    ).select("src", "dst")


def _find_hub_edges(
    hubs: DataFrame, candidates: DataFrame, lines: DataFrame, search: LineSearchConfig
) -> DataFrame:
    """Return edges (`src`, `dst`) from lines to their keys' `hubs`. Text is joined only for close fingerprints."""
    pairs = hubs.filter("item <> hub")
    src, dst = (
        candidates.selectExpr(
            f"item AS {key}",
            f"node AS {endpoint}",
            f"struct(length, print) AS {endpoint}_print",
        )
        for key, endpoint in (("item", "src"), ("hub", "dst"))
    )
    hub_counts = pairs.groupBy("hub").count()
    with_fingerprints = salted_join(
        join_with_auto_broadcast(pairs, src, "inner", "item"),
        dst,
        "hub",
        "src",
        counts=hub_counts,
    )
    close_pairs = with_fingerprints.filter(
        search.are_close(F.col("src_print"), F.col("dst_print"))
    )
    return _verified(close_pairs.select("src", "dst"), lines, search)


def _collect_first_fingerprints(postings: DataFrame) -> DataFrame:
    """Collect each `node`'s first few fingerprints into `prints`, ordered by `part`, with their `keys` in `postings`."""
    with_keys = postings.groupBy("node", "part", "length", "print").agg(
        F.collect_list("key").alias("keys")
    )
    fingerprints = F.sort_array(
        F.collect_list(F.struct("part", "length", "print", "keys"))
    )
    return with_keys.groupBy("node").agg(
        F.slice(fingerprints, 1, _MAX_TILED_FINGERPRINTS).alias("prints")
    )


def _is_already_compared(
    probe: Column, build: Column, search: LineSearchConfig
) -> Column:
    """Check whether two postings' `prints` show that their lines are close under an earlier `part` or `key`."""

    def collides_earlier(left: Column, right: Column) -> Column:
        is_earlier = (left.part < probe.part) | (
            F.array_min(F.array_intersect(left.keys, right.keys)) < probe.key
        )
        shares_key = (
            (left.part == right.part)
            & (left.part <= probe.part)
            & F.arrays_overlap(left.keys, right.keys)
        )
        return shares_key & is_earlier & search.are_close(left, right)

    return F.exists(
        probe.prints,
        lambda left: F.exists(
            build.prints, lambda right: collides_earlier(left, right)
        ),
    )


def _find_cross_component_edges(
    lines: DataFrame, search: LineSearchConfig, placed: DataFrame
) -> DataFrame:
    """Find edges between different components, given the postings in `placed` with their component assignments.

    Two lines are compared in the first tile where they collide, and only the resulting edge is emitted. Comparisons
    are still quadratic in the number of dissimilar lines that share a passage, but those pairs are never materialised.
    A pair that cannot be checked in its tile, because a text or the earlier keys are missing, is staged and verified
    afterwards.
    """
    cross_component_postings, assign_tiles = linking.plan_cross_component_tiles(placed)
    fingerprints = stage(
        _collect_first_fingerprints(cross_component_postings), "first-prints"
    )
    lines = stage(
        maybe_wanted(lines, fingerprints, "node", fingerprints.count()),
        "contested-lines",
    )
    tiles = assign_tiles(
        join_with_auto_broadcast(
            cross_component_postings,
            fingerprints,
            "inner",
            "node",
            extra_bytes=_KEYED_FINGERPRINT_BYTES * F.size("prints"),
        )
    )
    posting = F.struct(
        "node", "component", "in_largest", "part", "key", "length", "print", "prints"
    )
    probe_df = tiles.filter("probes").select(
        F.col("tile").alias("probe_tile"), posting.alias("probe")
    )
    build_df = tiles.filter("NOT probes").select(
        F.col("tile").alias("held_tile"), posting.alias("held")
    )
    probe, build = F.col("probe"), F.col("held")
    is_eligible = (probe.component != build.component) & (
        build.in_largest | (probe.node > build.node)
    )
    is_same_tile = F.col("probe_tile") == F.col("held_tile")
    join_condition = (
        is_same_tile
        & is_eligible
        & search.are_close(probe, build)
        & ~_is_already_compared(probe, build, search)
    )

    def attach_lines(side: str, side_df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Join line text only to the postings that need a comparison, to avoid copying it for each of a line's keys."""
        matched = side_df.join(
            disable_broadcast(other_df), join_condition, "left_semi"
        ).withColumn("node", F.col(side).node)
        short_lines = lines.filter(F.length("line") <= _MAX_TILED_LINE_LENGTH)
        has_earlier_keys = F.col(side).part <= F.array_max(F.col(side).prints.part)
        with_lines = join_with_auto_broadcast(
            matched, short_lines, "left", "node", extra_bytes=F.octet_length("line")
        )
        return with_lines.select(
            *side_df.columns,
            F.when(has_earlier_keys, F.col("line")).alias(f"{side}_line"),
        )

    pairs = attach_lines("probe", probe_df, build_df).join(
        disable_broadcast(attach_lines("held", build_df, probe_df)), join_condition
    )
    is_deferred = F.expr("probe_line IS NULL OR held_line IS NULL")
    similar_or_deferred = pairs.filter(
        is_deferred | search.are_similar(F.col("probe_line"), F.col("held_line"))
    )
    src = F.greatest(probe.node, build.node).alias("src")
    dst = F.least(probe.node, build.node).alias("dst")
    tile_edges = stage(
        similar_or_deferred.select(src, dst, is_deferred.alias("is_deferred")),
        "tile-links",
    )
    edges, deferred = (
        tile_edges.filter(condition).select("src", "dst")
        for condition in ("NOT is_deferred", "is_deferred")
    )
    return (
        edges if deferred.isEmpty() else edges.union(_verified(deferred, lines, search))
    )


def _group_similar_lines(
    fingerprints: DataFrame, texts: DataFrame, search: LineSearchConfig
) -> DataFrame:
    """Return the `node`, `component` and `first` occurrence of each distinct line that has a near-duplicate."""
    items = fingerprints.withColumn("item", F.expr("node ^ part"))
    postings = stage(
        shared_keys(search.keys(items).select("key", "item")), "line-postings"
    )
    large_bucket_postings = stage(
        postings.filter("NOT is_pair").select("key", "item", "count"),
        "crowded-postings",
    )
    hubs = stage(
        postings.filter("is_pair")
        .select("item", "hub")
        .union(central_hubs(large_bucket_postings))
        .distinct(),
        "line-hubs",
    )
    prefiltered = maybe_wanted(items, hubs, "item", hubs.count())
    occurrence = F.struct(
        F.struct("doc_id", "line_no").alias("first"), "node", "length", "print"
    )
    distinct_items = (
        prefiltered.groupBy("item")
        .agg(F.min(occurrence).alias("occurrence"))
        .select("item", "occurrence.*")
    )
    candidates = stage(
        join_with_auto_broadcast(
            distinct_items, hubs.select("item"), "left_semi", "item"
        ),
        "met-fingerprints",
    )
    lines = stage(_read_normalized_lines(candidates, texts, search), "met-lines")

    with_fingerprints = join_with_auto_broadcast(
        large_bucket_postings, candidates.drop("first"), "inner", "item"
    )
    with_fingerprints = with_fingerprints.withColumn(
        "part", F.expr("item ^ node")
    ).drop("item", "count")
    components = linking.build_components(
        with_fingerprints,
        _find_hub_edges(hubs, candidates, lines, search),
        partial(_find_cross_component_edges, lines, search),
    )
    return join_with_auto_broadcast(
        candidates.select("node", "first").distinct(), components, "inner", "node"
    )


def find_duplicate_occurrences(
    occurrences: DataFrame, components: DataFrame
) -> DataFrame:
    """Return, per `doc_id`, the `removed` line numbers: those whose duplicate group has an earlier occurrence.

    `occurrences` has `doc_id`, `line_no` and `node`. `components` has the `component` and `first` occurrence of each
    node that has a near-duplicate. Both inputs should already be staged.
    """
    first = F.min(F.struct("doc_id", "line_no")).alias("first")
    exact_duplicates = (
        occurrences.groupBy("node")
        .agg(first, F.count("*").alias("count"))
        .filter("count > 1")
    )
    component_stats = components.groupBy("component").agg(
        F.min("first").alias("first"), F.count("*").alias("count")
    )
    near_duplicates = salted_join(
        components.select("node", "component"),
        component_stats,
        "component",
        "node",
        counts=component_stats,
    )
    all_duplicates = near_duplicates.select("node", "first").unionByName(
        exact_duplicates, allowMissingColumns=True
    )
    first_occurrences = all_duplicates.groupBy("node").agg(
        F.min("first").alias("first"), F.max("count").alias("count")
    )
    first_occurrences = stage(first_occurrences, "kept-lines")
    with_first = salted_join(
        occurrences, first_occurrences, "node", "doc_id", counts=first_occurrences
    )
    later_occurrences = with_first.filter(
        F.struct("doc_id", "line_no") != F.col("first")
    )
    return later_occurrences.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )


def drop_lines(texts: DataFrame, removed: DataFrame) -> DataFrame:
    """Drop the `removed` lines, returning each document's remaining `text`, original `n_lines` and `removed_lines`.

    `removed` is the staged output of `find_duplicate_occurrences`.
    """
    joined = join_with_auto_broadcast(
        texts, removed, extra_bytes=4 * F.size("removed")
    ).withColumn("lines", F.split("text", "\n"))
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    remaining_text = F.array_join(
        F.transform(kept_line_numbers, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return joined.select(
        "doc_id",
        F.coalesce(remaining_text, "text").alias("text"),
        F.size("lines").alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )


def remove_similar_lines(
    docs: DataFrame, search: LineSearchConfig = LineSearchConfig()
) -> DataFrame:
    """Deduplicate lines, returning each document's remaining `text`, original `n_lines` and 0-based `removed_lines`.

    Texts are split on line feeds, and `search` defines which lines match. Each connected component keeps the
    occurrence with the smallest (`doc_id`, line number), so duplicates within a document are removed too. Lines that
    are equal after normalisation always match and there are no false positives, but a similar pair is missed if its
    differences affect every block, for example when most of its words have typos.

    Lines without words are always kept. A null or empty text counts as one empty line. See `lotatlas.llm` for how
    irregular input rows are handled.
    """
    texts = select_texts(docs)
    with scratch(docs.sparkSession) as persist:
        fingerprints = stage(line_fingerprints(texts, search), "line-fingerprints")
        components = stage(
            _group_similar_lines(fingerprints, texts, search), "linked-lines"
        )
        occurrences = fingerprints.filter("is_lead").select("doc_id", "line_no", "node")
        removed = persist(
            find_duplicate_occurrences(occurrences, components), "removed-lines"
        )
    return drop_lines(texts, removed)
