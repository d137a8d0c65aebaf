"""Near-duplicate line removal for small corpora with many typos, such as OCR output. DataFrame operations only.

The cost is quadratic in the corpus size, and digits are ignored. Use `fuzzy_lines` for all other cases.

Two distinct lines form a candidate pair if their word SimHashes match on pigeonhole blocks, or if they share a
sampled character n-gram at a similar position. The blocks find lines with nearly the same words. The n-grams find
lines with many typos or changed words, which SimHash cannot distinguish from unrelated lines. Candidates are verified
by edit distance alone, and only the first occurrence in each connected component is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.llm import linking, simhash
from lotatlas.llm.corpus import join_with_auto_broadcast, select_texts
from lotatlas.llm.fuzzy_lines import find_duplicate_occurrences, drop_lines
from lotatlas.llm.salting import salted_join
from lotatlas.workspace import scratch, spread, stage

# Approximate n-grams sampled per line and size. Even at the largest size, a tenth are unaffected by scattered edits.
_NUM_SAMPLED_NGRAMS = 32
# Lines that allow more edits also have a longer unedited span, so the n-gram size increases at these edit counts.
_NGRAM_STEPS = (3, 6, 10, 18, 36)
_CHUNK_WORDS = 16
# Up to this length, the bounded edit distance is cheaper than computing it chunk by chunk.
_SHORT_LINE_LENGTH = 1000


def tokenize_line(line: Column) -> Column:
    """Split a line into lowercase runs of letters, ignoring digits, punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{M}]+"), 0)


def hash_words(line: Column) -> Column:
    """Hash the tokens of `tokenize_line`. The regex matches only separators, which is cheaper than a match per word."""
    cleaned = F.regexp_replace(F.lower(line), r"[^\p{L} \p{M}] ?", " ")
    return F.array_remove(
        F.transform(F.split(cleaned, " "), lambda word: F.xxhash64(word)),
        F.xxhash64(F.lit("")),
    )


def line_fingerprints(texts: DataFrame) -> DataFrame:
    """Return (`doc_id`, `line_no`, `node`, `fingerprint`) per line with words. `node` hashes the normalized line."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    tokenized = lines.select(
        "doc_id", "line_no", hash_words(F.col("line")).alias("words")
    )
    keyed = tokenized.withColumns(
        {"node": F.xxhash64("words"), "words": F.array_distinct("words")}
    )
    return simhash.fingerprints(keyed, "words")


def _max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between two similar lines, given the `length` of the longer one."""
    return F.floor(length * (1 - min_similarity) + 1e-9).cast("int")


def _is_similar(left_line: Column, right_line: Column, min_similarity: float) -> Column:
    """Check whether two normalized lines are within the edit distance allowed for the longer one."""
    length = F.greatest(F.length(left_line), F.length(right_line))
    max_edits = _max_edit_distance(length, min_similarity)

    def chunk_distance(left: Column, right: Column) -> Column:
        return F.when(left == right, 0).otherwise(
            F.levenshtein(F.ifnull(left, F.lit("")), F.ifnull(right, F.lit("")))
        )

    # The sum of per-chunk distances is a linear-time upper bound, so most long lines skip the full computation.
    chunks = (
        F.regexp_extract_all(line, F.lit(f"(?:[^ ]+ ?){{1,{_CHUNK_WORDS}}}"), 0)
        for line in (left_line, right_line)
    )
    upper_bound = F.aggregate(
        F.zip_with(*chunks, chunk_distance), F.lit(0), lambda acc, x: acc + x
    )
    is_fast_match = (length > _SHORT_LINE_LENGTH) & (upper_bound <= max_edits)
    return is_fast_match | (
        F.call_function("levenshtein", left_line, right_line, max_edits) >= 0
    )


def _normalize_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (`node`, `line`) for each of the distinct `lines`, with its tokens joined by spaces."""
    line_refs = lines.groupBy("first.doc_id").agg(
        F.collect_list(F.struct("node", "first.line_no")).alias("wanted")
    )
    source_docs = join_with_auto_broadcast(
        texts,
        stage(line_refs, "wanted-lines"),
        "inner",
        extra_bytes=32 * F.size("wanted"),
    )
    raw_lines = source_docs.select(
        F.split("text", "\n").alias("lines"), "wanted"
    ).select(
        F.inline(
            F.transform(
                "wanted", lambda ref: ref.withField("line", F.get("lines", ref.line_no))
            )
        )
    )
    return raw_lines.select(
        "node", F.array_join(tokenize_line(F.col("line")), " ").alias("line")
    )


def _build_ngram_keys(normalized_lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return (`key`, `node`, `at`, `length`) for the lowest-hash character n-grams, which similar lines tend to share.

    The longer line of a pair determines the n-gram size, so each line also emits the sizes its longer matches would use.
    """

    def get_size_step(length: Column) -> Column:
        return sum(
            (_max_edit_distance(length, min_similarity) >= edits).cast("int")
            for edits in _NGRAM_STEPS
        )

    # Repeated words add few new n-grams, so they should not lower the sampling rate.
    distinct_length = F.length(
        F.array_join(F.array_distinct(F.split("line", " ")), " ")
    )
    # A fixed-width encoding allows slicing at any offset without scanning from the start of the line.
    characters = F.encode(F.concat(F.lit(" "), "line", F.lit(" ")), "UTF-32")
    encoded = normalized_lines.select(
        "node",
        F.length("line").alias("length"),
        characters.alias("characters"),
        ((_NUM_SAMPLED_NGRAMS / distinct_length - 0.5) * 2.0**64).alias("max_key"),
    )
    steps = F.sequence(
        get_size_step(F.col("length")), get_size_step(F.col("length") / min_similarity)
    )
    # The n-gram size ranges from half to twice the mean distance between edits.
    ngram_size = (F.floor((0.5 + 0.3 * F.col("step")) / (1 - min_similarity)) + 1).cast(
        "int"
    )
    with_sizes = encoded.withColumn("step", F.explode(steps)).withColumn(
        "size", ngram_size
    )
    max_offset = F.greatest(
        F.expr("length(characters) DIV 4 - size").cast("int"), F.lit(0)
    )
    # Reference `max_key` in the explode, otherwise it would be recomputed for every position.
    with_offsets = with_sizes.withColumn(
        "at",
        F.explode(
            F.when(F.col("max_key").isNotNull(), F.sequence(F.lit(0), max_offset))
        ),
    )
    ngrams = with_offsets.withColumn(
        "key", F.xxhash64(F.expr("substring(characters, 4 * at + 1, 4 * size)"))
    )
    return ngrams.filter("key <= max_key").select("key", "node", "at", "length")


def _verified(
    pairs: DataFrame, normalized_lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Filter the candidate `pairs` (`src`, `dst`) to those whose normalized lines are similar."""
    pairs = stage(pairs.distinct(), "line-pairs")
    if pairs.isEmpty():
        return pairs
    nodes = pairs.select("src").union(pairs.select("dst")).toDF("node").distinct()
    candidate_lines = stage(
        join_with_auto_broadcast(normalized_lines, nodes, "left_semi", "node"),
        "compared-lines",
    )
    joined = spread(pairs)
    for side, other_side in (("src", "dst"), ("dst", "src")):
        joined = salted_join(
            joined,
            candidate_lines.toDF(side, f"{side}_line"),
            side,
            other_side,
            counts=pairs.groupBy(side).count(),
        )
    return joined.filter(
        _is_similar(F.col("src_line"), F.col("dst_line"), min_similarity)
    ).select("src", "dst")


def _group_similar_lines(
    lines: DataFrame, texts: DataFrame, masks: list[int], min_similarity: float
) -> DataFrame:
    """Return (`node`, `component`) for the distinct `lines` that match at least one other line."""
    normalized_lines = stage(_normalize_lines(lines, texts), "normal-lines")
    masked = lines.select("node", "fingerprint", F.explode(F.lit(masks)).alias("mask"))
    # SimHash blocks have no position in the line, so all lines that share one pass the position filter.
    keyed = masked.selectExpr(
        "fingerprint & mask AS key", "node", "0 AS at", "0 AS length"
    )
    if min_similarity < 1:
        keyed = keyed.union(_build_ngram_keys(normalized_lines, min_similarity))
    shared_keys = stage(
        keyed.groupBy("key").count().filter("count > 1"), "crowded-keys"
    )
    grouped = salted_join(
        keyed, shared_keys, "key", "node", "left_semi", shared_keys
    ).groupBy("key", "node", "length")
    # An n-gram repeated within a line gets a single posting with its first and last positions.
    postings = stage(
        grouped.agg(F.min("at").alias("first_at"), F.max("at").alias("last_at")),
        "line-postings",
    )

    def is_candidate(probe: Column, indexed: Column) -> Column:
        """Check whether the allowed edits cover the length differences before and after the shared key."""
        shift = F.greatest(
            probe.first_at - indexed.last_at,
            F.least(probe.last_at - indexed.first_at, F.lit(0)),
        )
        lower_bound = F.abs(shift) + F.abs(probe.length - indexed.length - shift)
        max_edits = _max_edit_distance(
            F.greatest(probe.length, indexed.length), min_similarity
        )
        return (probe.node > indexed.node) & (lower_bound <= max_edits)

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        return _verified(
            candidates.selectExpr("probe.node AS src", "held.node AS dst"),
            normalized_lines,
            min_similarity,
        )

    probes = postings.withColumn(
        "probe", F.struct("node", "first_at", "last_at", "length")
    )
    hubs = probes.groupBy("key").agg(F.min("probe").alias("held"))
    hub_pairs = salted_join(probes, hubs, "key", "node", counts=shared_keys).filter(
        is_candidate(F.col("probe"), F.col("held"))
    )
    return linking.build_components(
        postings,
        verify_pairs(hub_pairs),
        lambda labeled: verify_pairs(linking.pairs_across(labeled, is_candidate)),
    )


def _find_duplicate_occurrences(
    texts: DataFrame, masks: list[int], min_similarity: float
) -> DataFrame:
    """Return the `removed` lines per `doc_id`: every occurrence except the first in each duplicate group."""
    occurrences = stage(line_fingerprints(texts), "line-fingerprints")
    position = F.struct("doc_id", "line_no")
    lines = occurrences.groupBy("node").agg(
        F.min("fingerprint").alias("fingerprint"),
        F.min(position).alias("first"),
        F.count("*").alias("count"),
    )
    lines = stage(lines, "distinct-lines")
    components = _group_similar_lines(lines, texts, masks, min_similarity)
    linked_lines = join_with_auto_broadcast(
        lines.select("node", "first"), components, "inner", "node"
    )
    return find_duplicate_occurrences(occurrences, stage(linked_lines, "linked-lines"))


def remove_repeated_lines(
    docs: DataFrame,
    blocks: int = 4,
    equal_blocks: int = 2,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return each document's deduplicated `text`, its original `n_lines`, and the 0-based `removed_lines`.

    Lines are split on line feeds and normalized with `tokenize_line`. Two lines match if
    1 - edit distance / longer length is at least `min_similarity`. They are only compared if their fingerprints agree
    on `equal_blocks` of `blocks` or if they share a sampled n-gram, so false negatives are possible, mainly for pairs
    with many evenly spread edits. The matching blocks should total more bits than log2 of the number of distinct
    lines: the default of 32 bits suits a few billion lines, and 4 of 6 blocks a few trillion.

    The occurrence with the lowest (`doc_id`, line number) in each connected component is kept, so duplicates within a
    document are also removed. Lines without letters are always kept. A null or empty text counts as one empty line.
    See `lotatlas.llm` for how edge-case rows are handled.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1.")
    texts = select_texts(docs)
    masks = simhash.pigeonhole_masks(blocks, equal_blocks)
    with scratch(docs.sparkSession) as persist:
        duplicates = persist(
            _find_duplicate_occurrences(texts, masks, min_similarity), "removed-lines"
        )
    return drop_lines(texts, duplicates)
