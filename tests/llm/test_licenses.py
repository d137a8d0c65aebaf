"""Test license detection on verbatim, modified and fragmented notices."""

import re

import pytest

from lotatlas.llm.license_templates import TEMPLATES, LicenseTemplate
from lotatlas.llm.licenses import LshBanding, scan_licenses
from lotatlas.llm.queries import document_licenses
from tests.llm.corpora import documents, collect_by_doc_id, generate_text
from tests.support import read_stored_rows

MIT_GRANT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
).split()


@pytest.mark.parametrize("similarity", [1 / 6, 1 / 3, 1 / 2, 0.9])
def test_banding_uses_fewest_bands_for_target_collision_probability(similarity):
    banding = LshBanding.reaching(0.999, similarity)
    assert banding.collision_probability(similarity) >= 0.999
    assert (
        LshBanding(banding.rows, banding.bands - 1).collision_probability(similarity)
        < 0.999
    )


def test_every_template_is_found_at_every_offset(spark):
    cases = dict(
        enumerate((template, offset) for template in TEMPLATES for offset in range(6))
    )
    texts = {
        doc_id: f"{generate_text(doc_id, offset)} {template.text} {generate_text(-doc_id, doc_id % 7)}"
        for doc_id, (template, offset) in cases.items()
    }
    actual = collect_by_doc_id(scan_licenses(documents(spark, texts)))
    assert {
        doc_id: (row["licenses"], row["category"]) for doc_id, row in actual.items()
    } == {
        doc_id: ([template.license], template.category)
        for doc_id, (template, _) in cases.items()
    }


def test_match_requires_sufficient_containment(spark):
    fragmented_text = " ".join(
        f"{' '.join(MIT_GRANT[i : i + 12])} {generate_text(i, 200)}"
        for i in range(0, len(MIT_GRANT), 10)
    )
    expected = {
        " ".join(MIT_GRANT)
        .replace("sublicense", "rent")
        .upper()
        .replace(" ", "\n * "): ["MIT"],
        f"{generate_text('long', 50_000)}\nUnder the MIT License. All rights reserved.": [
            "All-Rights-Reserved",
            "MIT",
        ],
        " ".join(MIT_GRANT[:30]): [],
        fragmented_text: [],
        "GNU General Public License, version 9": [],
        **dict.fromkeys([None, "", "MIT", "rights reserved"], []),
    }
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, dict(enumerate(expected))))
    )
    assert [actual[doc_id]["licenses"] for doc_id in range(len(actual))] == list(
        expected.values()
    )
    # The grant has 49 words, so 47 shingles, and the changed word is in three of them.
    assert actual[0]["matches"][0]["containment"] == 44 / 47
    assert (actual[1]["category"], actual[2]["category"]) == ("proprietary", None)


def test_detects_common_headings_spdx_identifiers_and_license_variants(spark):
    bsd_text = next(template.text for template in TEMPLATES if template.family == "BSD")
    numbered_bsd_text = bsd_text.replace("met: ", "met: 1. ").replace(
        "disclaimer. ", "disclaimer. 2. "
    )
    third_clause = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    )
    expected = {
        "# MIT License\n\nCopyright": ["MIT"],
        "Please submit license plates.": [],
        "Apache License 2.0": ["Apache-2.0"],
        "Mozilla Public License Version 2.0": ["MPL-2.0"],
        "BSD 3-Clause License": ["BSD-3-Clause"],
        "Licensed under GPLv3": ["GPL-3.0"],
        "CC BY-ND 4.0, photo CC BY-SA 2.0": ["CC-BY-ND-4.0", "CC-BY-SA-2.0"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": ["GPL-2.0"],
        "GNU Lesser General Public License, version 9": [],
        numbered_bsd_text: ["BSD-2-Clause"],
        f"{numbered_bsd_text} {third_clause}": ["BSD-3-Clause"],
        " ".join(
            template.text
            for template in TEMPLATES
            if template.family and template.license[0] == "G"
        ): ["GPL-2.0", "GPL-3.0"],
    }
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, dict(enumerate(expected))))
    )
    assert {
        text: actual[doc_id]["licenses"] for doc_id, text in enumerate(expected)
    } == expected


def test_recall_against_brute_force_containment(spark, sample_dir):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(words, words[1:], words[2:]))

    template_shingles = [
        (template.license, get_shingles(template.text)) for template in TEMPLATES
    ]
    doc_shingles = {
        row["doc_id"]: get_shingles(row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    }
    expected = {
        (doc_id, name)
        for doc_id in doc_shingles
        for name, shingles in template_shingles
        if len(shingles & doc_shingles[doc_id]) > 0.8 * len(shingles)
    }
    actual = collect_by_doc_id(document_licenses(spark, sample_dir))
    assert (
        {(doc_id, name) for doc_id, row in actual.items() for name in row["licenses"]}
        == expected
        != set()
    )


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            documents(spark, {}), [LicenseTemplate("MIT", "permissive", "MIT License")]
        )
