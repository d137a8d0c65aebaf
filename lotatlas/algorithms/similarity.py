"""Similarity join that matches each query text to a near-duplicate reference text.

Similarity is the Jaccard index of the character trigram sets. MinHash LSH bands put similar texts
into the same buckets. Texts with long common substrings, such as addresses in one village, produce oversized
buckets; those are split by additional hashes until they are small (Bawa, Condie and Ganesan, "LSH forest",
2005), so the cost stays roughly linear. Unmatched queries are then compared with every shard of their deepest
buckets. Every candidate pair is verified by computing the exact similarity of the full texts.

In exact mode, a prefix filter (Xiao, Wang, Lin and Yu, 2008) finds any matches that LSH missed. The LSH matches
keep the prefixes short, since a match can only be replaced by a text that is at least as similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotatlas.algorithms.keyed import (
    top_n_per_key,
    get_latest_per_key,
    join_lookup_table,
    disable_broadcast,
)
from lotatlas.workspace import stage

# Texts with a similarity of 0.8 collide in at least one band with probability 1 - (1 - 0.8**6)**16 > 0.99.
_NUM_BANDS = 16
# Number of hashes per band in the bucket key, initially and after each split.
_DEPTHS = (6, 8, 11, 16, 24)
_BUCKET_SIZE = 64
# One bit of each hash also goes into a 1-bit MinHash sketch, which estimates similarity to within about 0.04.
_SKETCH_COLUMNS = tuple(
    f"sketch_{word}" for word in range(_NUM_BANDS * _DEPTHS[-1] // 64)
)
_SKETCH_TOLERANCE = 0.08
# Five standard deviations of the estimate, used in the final pass over unmatched texts.
_WIDE_TOLERANCE = 0.2
_TEXT_BATCH_SIZE = 1000
# Prevents floating-point rounding from dropping a pair that lies exactly on a bound.
_EPSILON = 1e-9


def _extract_trigrams(texts: list[str]) -> pa.ListArray:
    """Return each text's trigrams, losslessly packed into integers. Texts must have at least three characters."""
    ends = np.cumsum([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    starts = np.delete(
        np.arange(len(code_points)), np.concatenate([ends - 1, ends - 2])
    )
    offsets = np.append(0, ends) - 2 * np.arange(len(texts) + 1)
    packed = (
        code_points[starts] << 42
        | code_points[starts + 1] << 21
        | code_points[starts + 2]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), packed)


def _min_hashes(trigrams: pa.ListArray) -> np.ndarray:
    """Return the MinHash signatures of the trigram lists as an array indexed by [text, hash function]."""
    unique_trigrams, inverse_indices = np.unique(
        trigrams.values.to_numpy(), return_inverse=True
    )
    multipliers_a, multipliers_b = (
        np.random.default_rng(0).integers(
            2**64, size=(2, _NUM_BANDS * _DEPTHS[-1]), dtype=np.uint64
        )
        | 1
    )
    mixed = unique_trigrams.astype(np.uint64)[:, None] * multipliers_a
    hashes = ((mixed ^ mixed >> 32) * multipliers_b >> 32).astype(np.uint32)
    return np.array(
        [
            hashes[indices].min(axis=0)
            for indices in np.split(inverse_indices, trigrams.offsets.to_numpy()[1:-1])
        ]
    )


def _add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append `trigrams`, the sketch columns and `steps`, the XOR of the hashes added at each band and depth."""
    chunks = (
        batch.slice(n, _TEXT_BATCH_SIZE)
        for batch in batches
        for n in range(0, len(batch), _TEXT_BATCH_SIZE)
    )
    for chunk in chunks:
        trigrams = _extract_trigrams(chunk.column("text").to_pylist())
        signatures = _min_hashes(trigrams)
        steps = np.bitwise_xor.reduceat(
            signatures.reshape(len(chunk), _NUM_BANDS, -1), (0, *_DEPTHS[:-1]), axis=2
        )
        offsets = np.arange(len(chunk) + 1, dtype=np.int32) * steps[0].size
        signature_cols = {
            "trigrams": trigrams,
            "steps": pa.ListArray.from_arrays(offsets, steps.ravel().view(np.int32)),
            **dict(
                zip(
                    _SKETCH_COLUMNS,
                    np.packbits(signatures & 1, axis=1).view(np.int64).T,
                )
            ),
        }
        yield pa.record_batch(
            {**dict(zip(chunk.schema.names, chunk.columns)), **signature_cols}
        )


def _build_lsh_buckets(signatures_df: DataFrame) -> DataFrame:
    """Assign texts to LSH buckets per `band` and `depth`, keeping buckets with both query and reference texts.

    An oversized bucket is split in two ways: by additional hashes, which groups a text with its closest matches,
    and into `shards` of about _BUCKET_SIZE reference texts, which handles a text that is equally similar to all of them.
    """
    bands_df = signatures_df.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(_NUM_BANDS - 1)))
    )
    step_cols = (
        F.get("steps", F.col("band") * len(_DEPTHS) + n).alias(f"step_{n}")
        for n in range(len(_DEPTHS))
    )
    pending_df = bands_df.select(
        "text_id",
        "known",
        *_SKETCH_COLUMNS,
        "band",
        F.col("band").alias("bucket"),
        *step_cols,
    )
    bucket_dfs = []
    for depth in range(len(_DEPTHS)):
        entries_df = pending_df.withColumn(
            "bucket", F.xxhash64("bucket", f"step_{depth}")
        ).drop(f"step_{depth}", "size")
        sizes_df = entries_df.groupBy("bucket").agg(
            F.count_if("known").alias("size"), F.bool_and("known").alias("idle")
        )
        active_buckets_df = sizes_df.filter("size > 0 AND NOT idle").drop("idle")
        sized_df = stage(
            join_lookup_table(
                entries_df, disable_broadcast(active_buckets_df), ["bucket"], "inner"
            ),
            "buckets",
        )
        num_shards = F.ceil(F.col("size") / _BUCKET_SIZE)
        shard = F.pmod(F.xxhash64("bucket", "text_id"), num_shards)
        members_df = sized_df.select(
            "bucket", "band", "text_id", "known", "size", *_SKETCH_COLUMNS
        )
        bucket_dfs.append(
            members_df.withColumns(
                {"depth": F.lit(depth), "shards": num_shards, "shard": shard}
            )
        )
        pending_df = sized_df.filter(F.col("size") > _BUCKET_SIZE)
        if pending_df.isEmpty():
            break
    return reduce(DataFrame.union, bucket_dfs)


def _find_lsh_candidates(
    query_df: DataFrame, reference_df: DataFrame, min_estimate: float
) -> DataFrame:
    """Return (`text_id`, `known_id`, `estimate`) for same-shard pairs whose sketch estimate reaches `min_estimate`."""
    pairs = query_df.alias("a").join(reference_df.alias("b"), ["bucket", "shard"])
    hamming_distance = reduce(
        add, (F.expr(f"bit_count(a.{name} ^ b.{name})") for name in _SKETCH_COLUMNS)
    )
    estimate = 1 - 2 * hamming_distance / (64 * len(_SKETCH_COLUMNS))
    candidates_df = pairs.select(
        "a.text_id", F.col("b.text_id").alias("known_id"), estimate.alias("estimate")
    )
    return candidates_df.filter(F.col("estimate") >= min_estimate)


def _select_best_matches(
    pairs: DataFrame, signatures_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the most similar reference text for each query text in `pairs`, if it meets the threshold."""
    query_df = signatures_df.filter("NOT known").select("text_id", "text", "trigrams")
    reference_df = signatures_df.filter("known").selectExpr(
        "text_id AS known_id", "text AS known_text", "trigrams AS others"
    )
    candidates_df = pairs.select("text_id", "known_id").distinct()
    candidates_df = candidates_df.join(
        disable_broadcast(reference_df), "known_id"
    ).join(disable_broadcast(query_df), "text_id")
    scored_df = candidates_df.withColumn(
        "shared", F.size(F.array_intersect("trigrams", "others"))
    ).selectExpr(
        "text_id",
        "text",
        "known_text",
        "shared / (size(trigrams) + size(others) - shared) AS similarity",
    )
    best_df = top_n_per_key(
        scored_df, ["text"], [F.desc("similarity"), "known_text"], 1
    )
    return best_df.filter(F.col("similarity") >= threshold).drop("position")


def _build_prefixes(
    signatures_df: DataFrame, matches_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each text's rarest trigrams and their index (`place`), enough for any match at its `bound` to share one."""
    trigrams_df = signatures_df.select(
        "text_id", "known", F.explode("trigrams").alias("trigram")
    )
    counted_df = join_lookup_table(
        trigrams_df,
        stage(trigrams_df.groupBy("trigram").count(), "trigram-counts"),
        ["trigram"],
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "trigram")))["trigram"]
    ranked_df = counted_df.groupBy("text_id", "known").agg(
        rarest_first.alias("ranked"), F.count("*").alias("size")
    )
    lower_bound = (
        F.coalesce(F.when(~F.col("known"), F.col("similarity")), F.lit(threshold))
        - _EPSILON
    )
    bounded_df = ranked_df.join(
        matches_df.select("text_id", "similarity"), "text_id", "left"
    ).withColumn("bound", lower_bound)
    prefix = F.expr("slice(ranked, 1, int(size - ceil(bound * size) + 1))")
    return bounded_df.select(
        "text_id",
        "known",
        "size",
        "bound",
        F.posexplode(prefix).alias("place", "trigram"),
    )


def _find_prefix_candidates(prefixes_df: DataFrame) -> DataFrame:
    """Return (`text_id`, `known_id`) for pairs with enough trigrams left after a shared one to reach the bound.

    The join is salted to avoid skew on common trigrams: reference texts are sharded and queries replicated per shard.
    """
    shard_counts_df = (
        prefixes_df.filter("known")
        .groupBy("trigram")
        .agg(F.ceil(F.count("*") / _BUCKET_SIZE).alias("shards"))
    )
    sized_df = join_lookup_table(
        prefixes_df, stage(shard_counts_df, "trigram-shards"), ["trigram"], "inner"
    )
    reference_df = sized_df.filter("known").withColumn(
        "shard", F.pmod("text_id", "shards")
    )
    query_df = sized_df.filter("NOT known").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    pairs = (
        disable_broadcast(query_df)
        .alias("a")
        .join(reference_df.alias("b"), ["trigram", "shard"])
    )
    pairs = pairs.withColumn(
        "most_shared", F.expr("least(a.size - a.place, b.size - b.place)")
    )
    candidates_df = pairs.filter(
        "most_shared >= a.bound * (a.size + b.size - most_shared)"
    )
    return candidates_df.selectExpr("a.text_id", "b.text_id AS known_id")


def find_most_similar_texts(
    query_df: DataFrame, reference_df: DataFrame, threshold: float, exact: bool = False
) -> DataFrame:
    """Return (`text`, `known_text`, `similarity`) for each query text with a reference match at or above `threshold`.

    Both inputs need a `text` column. The default search is approximate but deterministic: it can miss matches, mostly
    near the threshold, but reported similarities are always exact. With `exact`, no match is missed and the most similar
    text is returned, with ties broken lexicographically. Its cost can grow with the product of the two input sizes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    combined_df = query_df.select("text", F.lit(False).alias("known")).union(
        reference_df.select("text", F.lit(True))
    )
    texts_df = (
        combined_df.filter(F.length("text") >= 3)
        .distinct()
        .withColumn("text_id", F.xxhash64("text"))
    )
    signature_schema = ", ".join(
        [
            "trigrams array<bigint>",
            "steps array<int>",
            *(f"{name} bigint" for name in _SKETCH_COLUMNS),
        ]
    )
    signatures_df = texts_df.mapInArrow(
        _add_signatures,
        f"text string, known boolean, text_id bigint, {signature_schema}",
    )
    signatures_df = stage(
        signatures_df.withColumn("trigrams", F.array_distinct("trigrams")), "signed"
    )

    buckets_df = _build_lsh_buckets(signatures_df)
    query_buckets_df = buckets_df.filter("NOT known")
    reference_buckets_df = buckets_df.filter("known")
    candidates_df = _find_lsh_candidates(
        query_buckets_df, reference_buckets_df, threshold - _SKETCH_TOLERANCE
    )
    # Each text belongs to a bounded number of bounded-size shards, so the window partitions stay small.
    candidates_df = candidates_df.withColumn(
        "lead",
        F.max("estimate").over(Window.partitionBy("text_id")) - F.col("estimate"),
    )
    matches_df = stage(
        _select_best_matches(
            candidates_df.filter(F.col("lead") <= _SKETCH_TOLERANCE),
            signatures_df,
            threshold,
        ),
        "matches",
    )
    if exact:
        prefix_candidates_df = _find_prefix_candidates(
            stage(_build_prefixes(signatures_df, matches_df, threshold), "prefixes")
        )
        return _select_best_matches(
            prefix_candidates_df, signatures_df, threshold
        ).drop("text_id")

    deepest_unmatched_df = get_latest_per_key(
        query_buckets_df.join(matches_df, "text_id", "left_anti"),
        ["text_id", "band"],
        ["depth"],
    )
    replicated_df = disable_broadcast(
        deepest_unmatched_df.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
    )
    fallback_matches_df = _select_best_matches(
        _find_lsh_candidates(
            replicated_df, reference_buckets_df, threshold - _WIDE_TOLERANCE
        ),
        signatures_df,
        threshold,
    )
    return matches_df.union(fallback_matches_df).drop("text_id")
