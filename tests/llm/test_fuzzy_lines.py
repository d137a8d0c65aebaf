"""Test block SimHash line deduplication against an edit distance reference. The mutated lines are synthetic."""

import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotatlas import workspace
from lotatlas.llm import block_simhash, fuzzy_lines, key_matches
from lotatlas.llm.edit_distance import are_within
from lotatlas.llm.fuzzy_lines import line_fingerprints, remove_similar_lines
from lotatlas.llm.line_search import LineSearchConfig
from lotatlas.llm.queries import deduplicated_lines
from lotatlas.llm.words import mix
from tests.llm.corpora import (
    documents,
    reference_connected_components,
    generate_zipf_words,
    collect_by_doc_id,
    generate_text,
    words,
)
from tests.llm.test_line_dedup import with_changed_word, add_typos
from tests.support import collect_rows, read_stored_rows


def edit_distance(left, right):
    """Compute the Levenshtein distance using Myers's bit-vector algorithm."""
    char_masks = defaultdict(int)
    full_mask = (1 << len(left)) - 1
    for i, character in enumerate(left):
        char_masks[character] |= 1 << i
    v_pos, v_neg = full_mask, 0
    for character in right:
        match_mask = char_masks[character] | v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def is_similar(left, right):
    max_edits = 15 * max(len(left), len(right)) // 100
    return (
        abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def normal_forms(texts):
    lines = (
        (doc_id, *line)
        for doc_id, text in texts.items()
        for line in enumerate((text or "").split("\n"))
    )
    normalized = {
        (doc_id, line_no): " ".join(re.findall(r"[^\W_]+", line.lower()))
        for doc_id, line_no, line in lines
    }
    return {line_id: line for line_id, line in sorted(normalized.items()) if line}


def get_removed_lines(result):
    return {
        (doc_id, line_no)
        for doc_id, row in result.items()
        for line_no in row["removed_lines"]
    }


def evaluate_rows(spark, function, *columns):
    """Evaluate the Spark expression `function` on the given columns of values and return the results in input order."""
    column_names = [f"column{i}" for i in range(len(columns))]
    df = spark.createDataFrame(
        pa.table(
            [np.arange(len(columns[0])), *map(list, columns)], ["row", *column_names]
        )
    )
    return [
        value
        for _, value in sorted(
            df.repartition(3)
            .select("row", function(*map(F.col, column_names)))
            .collect()
        )
    ]


def encode_feature(data, weight):
    return (
        xxh64_intdigest(data, 42) % (1 << block_simhash.FEATURE_BITS)
        & ~block_simhash.MAX_WEIGHT
        | weight
    )


def test_fingerprint_bits_are_majority_vote_within_each_block(spark):
    lines = [generate_text(length, length) for length in range(8, 50)]
    actual = collect_rows(
        line_fingerprints(
            documents(spark, dict(enumerate(lines)), odd=False), LineSearchConfig()
        )
    )
    assert sorted(row["doc_id"] for row in actual) == [0, *range(len(lines))]
    vote_bits = [9 + 6 * lane + shift for lane in range(8) for shift in range(4)]
    for row in actual:
        features = [
            encode_feature(word.encode(), 1 + len(word) // 3)
            for word in set(lines[row["doc_id"]].split())
        ]
        if not row["is_lead"]:
            features = [
                encode_feature(
                    value.to_bytes(8, "little"), value & block_simhash.MAX_WEIGHT
                )
                for value in features
            ]
        assert len(row["print"]) == block_simhash.NUM_BLOCKS
        for block, bits in enumerate(row["print"]):
            block_features = [
                value
                for value in features
                if value * block_simhash.NUM_BLOCKS >> block_simhash.FEATURE_BITS
                == block
            ]
            majority_bits = [
                bit
                for bit in vote_bits
                if 2 * sum(value >> bit & 1 for value in block_features)
                > len(block_features)
            ]
            weight = sum(value & block_simhash.MAX_WEIGHT for value in block_features)
            assert bits == sum(32 << bit for bit in majority_bits) + weight


@pytest.mark.parametrize("in_word", ["LMN", "LM"])
def test_normalization_matches_per_character_reference(spark, in_word):
    rng = random.Random(0)
    alphabet = "aZ7 \t\r\0_-éÉßẞ\u212a\u0301\u00a0—。长Ж٣😀𐐀"
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    cleaned = (
        "".join(
            char if unicodedata.category(char)[0] in in_word else " " for char in line
        )
        for line in lines
    )
    expected = [" ".join(line.lower().split()) for line in cleaned]
    assert (
        evaluate_rows(
            spark, LineSearchConfig(fold_digits="N" not in in_word).normal_forms, lines
        )
        == expected
    )


def test_normalization_lowercases_per_character_and_splits_on_invalid_utf8(spark):
    # The invalid UTF-8 bytes are synthetic.
    lines = [
        "İZMİR ΟΔΟΣ".encode(),
        b"One\xfftwo\xe9 three\xc3",
        ("aж" * 100_000).encode(),
    ]
    actual = evaluate_rows(
        spark, lambda line: LineSearchConfig().normal_forms(line.cast("string")), lines
    )
    assert actual == ["izmir οδοσ", "one two three", "aж" * 100_000]


def test_verification_accepts_exactly_the_similar_pairs(spark):
    rng = random.Random(0)
    lines = [
        " ".join(generate_zipf_words(seed, rng.randint(3, 60))) for seed in range(2000)
    ]
    pairs = [
        (
            line,
            with_changed_word(
                add_typos(line, rng, rng.randint(0, len(line) // 5)), rng
            ),
        )
        for line in lines
    ]
    predictions = evaluate_rows(spark, LineSearchConfig().are_similar, *zip(*pairs))
    confusion_matrix = Counter(
        (is_similar(*pair), prediction) for pair, prediction in zip(pairs, predictions)
    )
    assert confusion_matrix.keys() == {(False, False), (True, True)}


@pytest.mark.parametrize("alphabet", ["ab", "abcdé 长😀"])
def test_edit_distance_threshold_is_exact(spark, alphabet):
    rng, pairs = random.Random(0), []
    for _ in range(1500):
        original, filler = (
            "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))
            for length_limit in (150, 12)
        )
        start, end = sorted(rng.choices(range(len(original) + 1), k=2))
        variants = (
            filler,
            filler + original[:end],
            original[start:] + filler,
            original[:start] + filler + original[end:],
            original[::-1],
        )
        pairs.append((original, rng.choice(variants)))
    distances = np.array([edit_distance(*pair) for pair in pairs])
    assert evaluate_rows(spark, are_within, *zip(*pairs), distances) == [True] * len(
        pairs
    )
    assert evaluate_rows(spark, are_within, *zip(*pairs), distances - 1) == [
        False
    ] * len(pairs)


@pytest.mark.parametrize("alphabet", ["ab", "abcdéè 长镜😀😁"])
def test_edit_distance_threshold_is_exact_when_aligning_long_texts(spark, alphabet):
    rng, pairs = random.Random(0), []
    for _ in range(600):
        original = mutated = "".join(rng.choices(alphabet, k=rng.randrange(100, 700)))
        for _ in range(rng.randrange(6)):
            offset = rng.randrange(len(mutated) + 1)
            filler = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 5, 60])))
            mutated = (
                mutated[:offset]
                + filler
                + mutated[offset + rng.choice([0, 1, 5, 60]) :]
            )
        pairs.append((original, mutated))
    distances = np.array([edit_distance(*pair) for pair in pairs])
    assert evaluate_rows(spark, are_within, *zip(*pairs), distances) == [True] * len(
        pairs
    )
    assert evaluate_rows(spark, are_within, *zip(*pairs), distances - 1) == [
        False
    ] * len(pairs)


def test_shared_keys_are_found_within_and_across_blocks(spark):
    rng = random.Random(0)
    hashes = mix(np.arange(1, 900, dtype=np.uint64)).view(np.int64).tolist()
    entries = [
        (rng.choice(hashes) if item % 3 else hashes[0], item)
        for item in range(-600, 600)
    ]
    table = pa.table(
        list(map(list, zip(*entries, *rng.sample(entries, 300)))), ["key", "item"]
    )
    actual = key_matches.shared_keys(
        spark.createDataFrame(table).repartition(8)
    ).collect()
    key_counts = Counter(key for key, _ in entries)
    assert {(row.key, row.item) for row in actual} == {
        (key, item) for key, item in entries if key_counts[key] > 1
    }
    hubs = {(row.key, row.item): row.hub for row in sorted(actual, reverse=True)}
    min_item_by_key = dict(sorted(entries, reverse=True))
    assert all(hubs[row.key, row.hub] == min_item_by_key[row.key] for row in actual)
    assert {key_counts[row.key] for row in actual if row.is_pair} == {2}


def test_recall_on_sample_documents_against_brute_force(spark, sample_dir):
    normalized = normal_forms(
        {
            row["doc_id"]: row["text"]
            for row in read_stored_rows(sample_dir, "documents")
        }
    )
    first_occurrences = {
        line: line_id for line_id, line in reversed(normalized.items())
    }
    lines = sorted(first_occurrences, key=len)
    lengths = np.array(list(map(len, lines)))
    ngram_counts = np.zeros((len(lines), 1 << 13), np.float32)
    ngram_ids = defaultdict(lambda: len(ngram_ids) % ngram_counts.shape[1])
    for row, line in enumerate(lines):
        np.add.at(
            ngram_counts[row],
            [ngram_ids[line[i : i + 4]] for i in range(len(line) - 3)],
            1,
        )
    # An edit changes at most four 4-grams of the longer line, so this filter has no false negatives.
    overlaps = ngram_counts @ np.sign(ngram_counts).T
    max_edits = (15 * lengths // 100)[:, None]
    is_candidate = (overlaps >= lengths[:, None] - 3 - 4 * max_edits) & (
        lengths[:, None] - lengths <= max_edits
    )
    pairs = (
        (lines[longer], lines[shorter])
        for longer, shorter in np.argwhere(np.tril(is_candidate, -1))
    )
    edges = {
        frozenset(map(first_occurrences.get, pair))
        for pair in pairs
        if is_similar(*pair)
    }
    component_ids = reference_connected_components(
        sorted(set().union(*edges)), lambda *pair: frozenset(pair) in edges
    )
    fuzzy = {line_id for line_id in component_ids if component_ids[line_id] != line_id}
    exact = normalized.keys() - first_occurrences.values()

    removed = get_removed_lines(
        collect_by_doc_id(deduplicated_lines(spark, sample_dir))
    )
    assert exact <= removed <= exact | fuzzy
    assert len(removed - exact) >= 0.9 * len(fuzzy) > 100, (
        len(removed - exact),
        len(fuzzy),
    )


def test_detects_single_typo_or_word_edit_at_every_length(spark):
    rng = random.Random(0)
    texts = {}
    expected_by_length = defaultdict(list)
    for length in (2, 4, 6, 10, 20, 30, 70, 200) * 100:
        line = generate_text(f"line {len(texts)}", length)
        mutated = (
            add_typos(line, rng, 1)
            if len(texts) // 8 % 2
            else with_changed_word(line, rng)
        )
        if mutated != line and is_similar(line, mutated):
            expected_by_length[length].append((len(texts), 1))
        texts[len(texts)] = line if mutated == line else f"{line}\n{mutated}"
    removed = get_removed_lines(
        collect_by_doc_id(remove_similar_lines(documents(spark, texts)))
    )
    recalls = {
        length: len(removed.intersection(line_ids)) / len(line_ids)
        for length, line_ids in expected_by_length.items()
    }
    assert (
        removed <= set().union(*expected_by_length.values())
        and min(recalls.values()) >= 0.9
    ), recalls


def test_keeps_first_occurrence_of_each_duplicate_group(spark, salted):
    rng, lines = random.Random(0), []
    for cluster in range(4):
        base = words(cluster, 70)
        lines += [
            " ".join(rng.sample(base, len(base))),
            " ".join(["an", "opening", *base]),
        ]
        for seed in range(16):
            base = list(base if seed % 3 else words(cluster, 70))
            base[rng.randrange(len(base))] = generate_text(f"{cluster} {seed}", 1)
            lines.append(" ".join(base))
    lines += ["Page 1 of 9", "PAGE  2 of 9!", "", "--- 42 ---", "* * *"] * 9
    lines += [generate_text(seed, 8) for seed in range(9, 30)]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::30]) for doc_id in range(30)} | {
        30: None,
        31: "",
        32: "\n\n",
    }
    normalized = normal_forms(texts)
    component_ids = reference_connected_components(
        list(normalized), lambda *line_ids: is_similar(*map(normalized.get, line_ids))
    )
    expected_removed = {
        line_id
        for line_id, component_id in component_ids.items()
        if line_id != component_id
    }
    actual = collect_by_doc_id(remove_similar_lines(documents(spark, texts)))
    assert get_removed_lines(actual) == expected_removed
    for doc_id, text in texts.items():
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_no, line in enumerate(doc_lines)
            if (doc_id, line_no) not in expected_removed
        ]
        assert (actual[doc_id]["text"], actual[doc_id]["n_lines"]) == (
            "\n".join(retained_lines),
            len(doc_lines),
        )


def test_shared_passage_does_not_materialize_all_pairs(spark, monkeypatch):
    pair_counts, original_save = [], workspace.save

    def save_spy(df, folder):
        saved_df = original_save(df, folder)
        if {"src", "dst"} <= set(saved_df.columns):
            pair_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(workspace, "save", save_spy)
    rng = random.Random(0)
    lines = [
        f"{generate_text(seed, 20)} {generate_text('passage', 50)}"
        for seed in range(300)
    ]
    texts = dict(enumerate([*lines, *(add_typos(line, rng, 1) for line in lines[:20])]))
    removed = get_removed_lines(
        collect_by_doc_id(remove_similar_lines(documents(spark, texts)))
    )
    assert removed == {(doc_id, 0) for doc_id in range(len(lines), len(texts))}
    assert max(pair_counts) <= 8 * len(texts)


def test_similar_pair_with_close_fingerprints_yields_one_edge_across_keys(
    spark, salted
):
    near = [0] * block_simhash.NUM_BLOCKS
    far = [-1] * block_simhash.NUM_BLOCKS
    # Per cluster: (words per line, index of the first close fingerprint out of nine).
    clusters = [(30, 0), (30, 3), (30, 7), (30, 9), (2000, 0)]
    lines, postings, expected = [], [], []
    for cluster, (word_count, first_close) in enumerate(clusters):
        line = generate_text(cluster, word_count)
        for member, text in enumerate([line, f"{line} more", line[::-1]]):
            node = 3 * cluster + member
            lines.append({"node": node, "line": text})
            for key in range(18):
                part = key // 2
                posting = {
                    "key": 100 * cluster - key,
                    "node": node,
                    "component": node,
                    "part": part,
                    "length": len(text),
                }
                postings.append(
                    posting
                    | {"print": far if member == 1 and part < first_close else near}
                )
        expected += [(3 * cluster + 1, 3 * cluster)] * (first_close < 9)
    lines, postings = (
        spark.createDataFrame(pa.Table.from_pylist(rows)) for rows in (lines, postings)
    )
    assert (
        sorted(
            map(
                tuple,
                fuzzy_lines._find_cross_component_edges(
                    lines, LineSearchConfig(), postings
                ).collect(),
            )
        )
        == expected
    )


def test_edit_distance_counts_code_points_between_common_prefix_and_suffix(spark):
    infix_pairs = [
        ("", ""),
        ("", "a"),
        ("é长ж", "è镜"),
        ("😀", "😁"),
        ("😀", "x"),
        ("\ufffd", "?"),
        ("ab" * 150, "ba" * 150),
    ]
    pairs = [
        tuple(f"{affix}{infix}{affix}" for infix in pair)
        for pair in infix_pairs
        for affix in ("", "a", "aé长" * 200)
    ]
    distances = np.array([edit_distance(*pair) for pair in pairs])
    assert evaluate_rows(spark, are_within, *zip(*pairs), distances) == [True] * len(
        pairs
    )
    assert evaluate_rows(spark, are_within, *zip(*pairs), distances - 1) == [
        False
    ] * len(pairs)


@pytest.mark.parametrize("fold_digits", [False, True])
def test_handles_numeric_short_unspaced_and_very_long_lines(spark, fold_digits):
    long_words = words("long", 40_000)
    numeric_pairs = [
        ("Dose: 5 mg", "Dose: 500 mg"),
        ("Total 2023: 1,200", "Total 2024: 9,870"),
    ]
    duplicate_pairs = [
        ("contact", "conact"),
        ("read more", "readmore"),
        ("长江是亚洲最长的河流", "长江是亚州最长的河流"),
        tuple(
            "".join(chr(0x4E00 + 7 * i) for i in range(start, 300)) for start in (0, 5)
        ),
        (
            " ".join(long_words),
            " ".join(
                [
                    "three",
                    "more",
                    "words",
                    *long_words[:20_000],
                    *long_words[20_001:],
                    "last",
                ]
            ),
        ),
    ]
    docs = documents(
        spark, dict(enumerate(map("\n".join, numeric_pairs + duplicate_pairs)))
    )
    removed = get_removed_lines(
        collect_by_doc_id(
            remove_similar_lines(docs, LineSearchConfig(fold_digits=fold_digits))
        )
    )
    assert removed == {
        (doc_id, 1)
        for doc_id in range(
            0 if fold_digits else len(numeric_pairs),
            len(numeric_pairs + duplicate_pairs),
        )
    }


def test_preserves_lines_in_texts_without_words(spark):
    texts = {1: None, 2: "", 3: "* * *\n* * *", 4: "\n—\n"}
    actual = collect_by_doc_id(remove_similar_lines(documents(spark, texts)))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == texts | {1: ""}
    assert remove_similar_lines(documents(spark, {})).isEmpty()
