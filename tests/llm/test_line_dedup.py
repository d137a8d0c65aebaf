"""Test fuzzy line deduplication against a brute-force comparison of all lines."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotatlas.llm import simhash
from lotatlas.llm.line_dedup import (
    line_fingerprints,
    remove_repeated_lines,
    hash_words,
    tokenize_line,
)
from tests.llm.corpora import (
    documents,
    reference_connected_components,
    collect_by_doc_id,
    generate_text,
    words,
)


def edit_distance(left, right):
    code_points = np.array(list(map(ord, right)))
    offsets = np.arange(len(right) + 1)
    row = offsets
    for character in left:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def is_similar(left, right):
    max_edits = 15 * max(len(left), len(right)) // 100
    return (
        abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def add_typos(line, dice, count):
    characters = list(line)
    for i in dice.sample(range(len(line)), count):
        letter = dice.choice(string.ascii_lowercase)
        characters[i] = dice.choice(["", letter, letter + line[i]])
    return " ".join("".join(characters).split())


def with_changed_word(line, dice):
    tokens = line.split()
    new_word = generate_text(f"new {dice.random()}", 1)
    i = dice.randrange(len(tokens))
    tokens[i : i + 1] = dice.choice([[], [new_word], [new_word, tokens[i]]])
    return " ".join(tokens)


def with_most_changed_words(line, dice):
    mutated = line
    while is_similar(line, candidate := with_changed_word(mutated, dice)):
        mutated = candidate
    return mutated


# The mutated lines are synthetic.
LINE_MUTATIONS = {
    "one typo": lambda line, dice: add_typos(line, dice, 1),
    "one word": with_changed_word,
    "most typos": lambda line, dice: add_typos(line, dice, 15 * len(line) // 100),
    "most words": with_most_changed_words,
}


def measure_recall(spark, lengths, pairs):
    """Return the fraction of similar pairs whose second line is removed, by mutation type and word count."""
    rng = random.Random(0)
    texts = {}
    expected_by_case = {}
    for mutation_type, mutate in LINE_MUTATIONS.items():
        for length in lengths * pairs:
            line = generate_text(f"line {len(texts)}", length)
            mutated = mutate(line, rng)
            if mutated != line and is_similar(line, mutated):
                expected_by_case.setdefault((mutation_type, length), []).append(
                    len(texts)
                )
            texts[len(texts)] = line if mutated == line else f"{line}\n{mutated}"
    actual = collect_by_doc_id(remove_repeated_lines(documents(spark, texts)))
    deduplicated_ids = {
        doc_id for doc_id, row in actual.items() if row["removed_lines"]
    }
    assert deduplicated_ids <= {
        doc_id for doc_ids in expected_by_case.values() for doc_id in doc_ids
    }
    return {
        case: len(deduplicated_ids.intersection(doc_ids)) / len(doc_ids)
        for case, doc_ids in expected_by_case.items()
    }


def reference_fingerprints(spark, lines):
    vocabulary_df = spark.createDataFrame(
        pa.table({"word": sorted({word for line in lines for word in line.split()})})
    )
    hashes = dict(vocabulary_df.select("word", F.xxhash64("word")).collect())

    def compute_fingerprint(tokens):
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(hashes[word] >> bit & 1 for word in tokens) > len(tokens)
        )

    return {line: compute_fingerprint(set(line.split())) for line in lines}


@pytest.mark.parametrize(("blocks", "equal_blocks"), [(4, 1), (4, 2), (6, 3), (9, 6)])
def test_fingerprints_within_hamming_distance_share_a_key(blocks, equal_blocks):
    masks = simhash.pigeonhole_masks(blocks, equal_blocks)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(
            1 << bit for bit in rng.sample(range(64), blocks - equal_blocks)
        )
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_word_hashes_match_hashes_of_normalized_tokens(spark):
    rng = random.Random(0)
    # The random lines are synthetic.
    lines = [
        "".join(rng.choices("aBİß中𝐀\u0301   \t\r\u00a0.,7😀", k=length % 12))
        for length in range(3000)
    ]
    expected_hashes = F.transform(
        tokenize_line(F.col("line")), lambda word: F.xxhash64(word)
    )
    assert (
        spark.createDataFrame(pa.table({"line": lines}))
        .filter(hash_words(F.col("line")) == expected_hashes)
        .count()
        == 3000
    )


def test_fingerprints_are_bitwise_majority_of_word_hashes(spark):
    lines = [generate_text(length, length) for length in range(1, 80)]
    actual = line_fingerprints(
        documents(spark, dict(enumerate(lines)), odd=False)
    ).collect()
    assert {
        lines[row.doc_id]: row.fingerprint % 2**64 for row in actual
    } == reference_fingerprints(spark, lines)


def test_recall_against_edit_distance_reference(spark):
    recalls = measure_recall(spark, lengths=(10, 20, 30, 70), pairs=100)
    assert len(recalls) == 16 and min(recalls.values()) >= 0.9, recalls


def test_deduplicates_short_unspaced_and_repetitive_lines(spark):
    # The misspelled lines are synthetic.
    pairs = [
        ("contact", "conact"),
        ("read more", "readmore"),
        ("长江是亚洲最长的河流", "长江是亚州最长的河流"),
        ("buy now " * 300, "buy now " * 300 + "while stocks last"),
    ]
    actual = collect_by_doc_id(
        remove_repeated_lines(documents(spark, dict(enumerate(map("\n".join, pairs)))))
    )
    assert [row["removed_lines"] for row in actual.values()] == [[1]] * len(pairs)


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
    lines += [
        *["Page 1 of 9", "PAGE  2 of 9!", "", "--- 42 ---"] * 9,
        *(generate_text(f"own {seed}", 8) for seed in range(20)),
    ]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::30]) for doc_id in range(30)} | {
        30: None,
        31: "",
        32: "\n\n",
    }

    normalized = {
        (doc_id, line_no): " ".join(re.findall("[a-z]+", line.lower()))
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
    }

    def has_edge(*line_ids):
        return is_similar(*map(normalized.get, line_ids))

    component_ids = reference_connected_components(
        [line_id for line_id, line in normalized.items() if line], has_edge
    )
    expected_removed = {
        line_id
        for line_id, component_id in component_ids.items()
        if line_id != component_id
    }
    assert (
        sum(
            normalized[line_id] != normalized[component_ids[line_id]]
            for line_id in expected_removed
        )
        >= 20
    )
    actual = collect_by_doc_id(remove_repeated_lines(documents(spark, texts)))
    assert {
        (doc_id, line_no)
        for doc_id, row in actual.items()
        for line_no in row["removed_lines"]
    } == expected_removed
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


def test_deduplicates_very_long_line_with_one_changed_word(spark):
    line = generate_text("long", 40_000)
    actual = collect_by_doc_id(
        remove_repeated_lines(
            documents(spark, {1: f"{line} yes", 2: f"kept\n{line} no"})
        )
    )
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
        1: f"{line} yes",
        2: "kept",
    }
