"""Tests for surrogate assignment against a Python reference and with exhausted formats. All PII is synthetic."""

import hmac
import random
import re
import struct
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotatlas.llm import crowded_formats
from lotatlas.llm.pii import assign_surrogates, pseudonymise
from lotatlas.llm.surrogates import (
    MAX_FORMAT_PRESERVING_ATTEMPTS,
    entity_format,
    format_size,
    nth_format_value,
)
from lotatlas.workspace import stage
from tests.llm.corpora import documents, collect_by_doc_id, generate_text

SECRET_KEY = "a key for the test"
DIGITS = "0123456789"
VOWELS = "aeiou"
CONSONANTS = "bcdfghjklmnprstvwz"


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def reference_proposal(kind, value, attempt):
    seed = xxh64_intdigest(
        hmac.digest(SECRET_KEY.encode(), f"{kind} {attempt} {value}".encode(), "sha256")
        .hex()
        .encode(),
        42,
    )

    def substitute_char(position, character):
        alphabet = next(
            (
                letters
                for letters in (DIGITS, VOWELS, CONSONANTS)
                if character in letters
            ),
            character,
        )
        (signed_hash,) = struct.unpack(
            "q", struct.pack("Q", xxh64_intdigest(struct.pack("<i", position), seed))
        )
        return alphabet[signed_hash % len(alphabet)]

    def substitute_all(characters):
        return "".join(substitute_char(*pair) for pair in enumerate(characters))

    if kind == "ipv4":
        return ".".join(substitute_all(value.split(".")))
    if kind == "card":
        return next(
            filter(
                passes_luhn,
                (
                    value[0] + substitute_all(value[1:-1]) + check_digit
                    for check_digit in DIGITS
                ),
            )
        )
    if kind == "email":
        return substitute_all(value.removesuffix(".example")) + ".example"
    return substitute_all(value)


def reference_surrogates(entities):
    assigned, used = {}, set(entities)
    for attempt in range(MAX_FORMAT_PRESERVING_ATTEMPTS):
        for kind, value in sorted(set(entities) - assigned.keys()):
            if (kind, proposal := reference_proposal(kind, value, attempt)) not in used:
                used.add((kind, proposal))
                assigned[kind, value] = proposal
    return assigned


def test_pseudonymised_texts_match_reference(spark):
    rng = random.Random(0)
    templates = {
        "ipv4": "#.#.#.#",
        "card": "4" + "#" * 15,
        "national_id": "000-##-####",
        "phone": "555#######",
    }
    templates["email"] = "ana.b##@mail.example"
    entities = [
        (kind, re.sub("#", lambda _: rng.choice(DIGITS), template))
        for kind, template in templates.items()
        for _ in range(200)
    ]
    assigned = reference_surrogates(entities)
    assert any(
        surrogate != reference_proposal(*entity, 0)
        for entity, surrogate in assigned.items()
    )
    entities_by_doc = {
        doc_id: entities[doc_id::100] + rng.choices(entities, k=doc_id % 7)
        for doc_id in range(100)
    }

    def format_mention(doc_id, kind, value):
        if kind == "phone":
            return "-. "[doc_id % 3].join([value[:3], value[3:6], value[6:]])
        if kind == "card":
            return ["", " ", "-"][doc_id % 3].join(re.findall("....", value))
        return value.upper() if doc_id % 2 else value

    def build_text(doc_id, get_value):
        mentions = (
            format_mention(doc_id, entity[0], get_value(entity))
            for entity in entities_by_doc[doc_id]
        )
        return f", {generate_text(doc_id, 3)} ".join(mentions)

    docs = documents(
        spark,
        {
            doc_id: build_text(doc_id, lambda entity: entity[1])
            for doc_id in entities_by_doc
        },
    )
    assert collect_by_doc_id(pseudonymise(docs, SECRET_KEY)) == {
        doc_id: {
            "text": build_text(doc_id, assigned.get),
            "n_replaced": len(doc_entities),
            "kinds": sorted(templates),
        }
        for doc_id, doc_entities in entities_by_doc.items()
    }


def test_preserves_format_until_its_values_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr(crowded_formats, "STRIP_VALUES", 700)
    rng = random.Random(0)
    ip_addresses = [".".join(digits) for digits in product(DIGITS, repeat=4)]
    emails = [
        f"{local_part}@{domain}.example"
        for local_part, domain in product(CONSONANTS, VOWELS)
    ]
    originals = {
        "ipv4": set(rng.sample(ip_addresses, 5000)),
        "email": set(rng.sample(emails, 50)),
    }
    entity_rows = [
        {"kind": kind, "value": value, "role": ""}
        for kind, values in originals.items()
        for value in values
    ]
    assigned = assign_surrogates(
        stage(spark.createDataFrame(pa.Table.from_pylist(entity_rows)), "entities"),
        SECRET_KEY,
    ).collect()
    surrogates = {
        kind: [row.surrogate for row in assigned if row.kind == kind]
        for kind in originals
    }

    assert sorted(surrogates["ipv4"]) == sorted(set(ip_addresses) - originals["ipv4"])
    assert len(surrogates["email"]) == len(set(surrogates["email"])) == 50
    assert set(surrogates["email"]) & set(emails) == set(emails) - originals["email"]


def test_format_values_are_distinct_and_valid(spark):
    formats = {
        ("card", "4111111111111111"): (10**14, r"4\d{15}"),
        ("iban", "de00123456780000"): (10**12, r"de\d{14}"),
        ("ipv4", "203.0.113.57"): (
            156 * 10 * 156 * 90,
            r"[12]\d\d\.\d\.[12]\d\d\.[1-9]\d",
        ),
        ("phone", "+49305550123"): (10**9, r"\+49\d{9}"),
        ("name", "петрова"): (13**3 * 5, "[а-я]{4}ова"),
        ("secret", "0a" * 32): (2**50, r"(\d[a-f]){32}"),
    }
    kinds, values = zip(*formats)
    entities_df = spark.createDataFrame(pa.table({"kind": kinds, "value": values}))
    entities_df = entities_df.withColumn(
        "places", entity_format(F.col("kind"), F.col("value"))
    )
    size = format_size(F.col("places"))
    last_values = F.transform(
        F.sequence(size - 500, size - 1),
        lambda n: nth_format_value(F.col("kind"), F.col("places"), n),
    )
    for kind, value, size, candidates in entities_df.select(
        "kind", "value", size, last_values
    ).collect():
        assert size == formats[kind, value][0] and len(set(candidates)) == 500
        assert all(
            re.fullmatch(formats[kind, value][1], candidate) for candidate in candidates
        )
        if kind == "card":
            assert all(map(passes_luhn, candidates))
        if kind == "iban":
            assert {int(f"{iban[4:]}1314{iban[2:4]}") % 97 for iban in candidates} == {
                1
            }
