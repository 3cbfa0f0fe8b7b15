import random
import re

import pytest

from clickledger.llm import queries
from clickledger.llm.license_templates import LICENSE_TEMPLATES
from clickledger.llm.licenses import find_licenses
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    generate_text,
    load_shared_documents,
)
from tests.support import get_data_dir


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def scan(spark, texts, *args):
    return sorted(find_licenses(corpus(spark, enumerate(texts)), *args).collect())


def test_each_template_matches_its_own_license_at_any_offset(spark):
    cases = [
        (name, text, n)
        for name, texts in LICENSE_TEMPLATES.items()
        for text in texts
        for n in (0, 1, 7, 63, 130)
    ]
    texts = [
        f"é{generate_text(n, n)}. {template.upper()}\n{generate_text(-n, n % 3)}"
        for _, template, n in cases
    ]
    for (name, template, _), text, row in zip(
        cases, texts, scan(spark, texts), strict=True
    ):
        assert [
            (m.license, text[m.start : m.end], m.containment) for m in row.matches
        ] == [(name, template.upper().rstrip("."), 1.0)]


def test_retrieval_matches_brute_force(spark):
    rng = random.Random(5)
    # Synthetic license templates of varying lengths.
    templates = {
        f"made-up-{n}": [" ".join(f"term{n}x{k}" for k in range(n))]
        for n in (6, 7, 12, 19, 30, 55, 120, 400)
    }
    sampled_templates = [rng.choice(list(templates.values()))[0] for _ in range(400)]
    texts = [
        f"{generate_text(n, rng.randrange(200))} {apply_random_edits(text, rng.randrange(2 + len(text) // 100), n)} {generate_text(-n, 9)}"
        for n, text in enumerate(sampled_templates)
    ]
    expected = [
        [
            name
            for name, [template] in templates.items()
            if len(shingles(template) & shingles(text)) / len(shingles(template)) >= 0.8
        ]
        for text in texts
    ]
    assert [row.licenses for row in scan(spark, texts, templates)] == expected
    assert 100 < sum(map(bool, expected)) < 380


def test_reports_all_notices_and_ignores_near_misses(spark):
    long_text = f"All rights reserved. {generate_text(1, 50_000)} Released under the MIT License; all rights reserved"
    texts = [
        long_text,
        "GNU General Public License, version 7",
        "all rights",
        "reserved",
        None,
    ]
    rows = sorted(
        find_licenses(corpus(spark, enumerate(texts), partitions=1)).collect()
    )
    assert [len(row.matches) for row in rows] == [3, 0, 0, 0, 0]
    assert rows[0].licenses == ["LicenseRef-All-Rights-Reserved", "MIT"]


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError):
        scan(spark, [], {"short": ["two words"]})


def test_query_finds_notices_in_shared_documents(spark):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    shingles_by_id = {
        document["doc_id"]: shingles(document["text"])
        for document in load_shared_documents()
    }
    expected = {
        i: [
            name for name, phrase in phrases.items() if shingles(phrase) <= doc_shingles
        ]
        for i, doc_shingles in shingles_by_id.items()
    }
    rows = queries.license_notices(spark, get_data_dir("sf0.01")).collect()
    assert {row.doc_id: row.licenses for row in rows} == expected
    assert any(expected.values())


def test_spdx_identifier_matches_only_its_own_license(spark):
    names = sorted(LICENSE_TEMPLATES)
    texts = [
        f"// SPDX-License-Identifier: {name}\n{generate_text(name, 30)}"
        for name in names
    ]
    rows = scan(spark, texts)
    assert [row.licenses for row in rows] == [[name] for name in names]
