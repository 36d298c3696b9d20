"""Test the licence scan against brute-force matching of every passage with every template."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import inline

from feedmart.llm import queries
from feedmart.llm.licence_templates import (
    COMMON_TEMPLATES,
    LicenceTemplate,
    read_templates,
)
from feedmart.llm.licences import scan_licences
from tests.helpers import sort_rows, rows
from tests.llm.corpus import documents, edited, words


def collect_licences(scanned_df) -> list[tuple]:
    return rows(scanned_df.select("doc_id", inline("licences")))


def brute_force_licence_matches(
    lines: list[list[str]], templates: list[LicenceTemplate]
) -> list[tuple]:
    candidates = []
    covered_positions = set()
    matches = []
    tokens = [word for line in lines for word in line]
    line_nums = [line_num for line_num, line in enumerate(lines) for _ in line] + [None]
    template_bigrams = [
        (licence, list(pairwise(text.split()))) for licence, text in templates
    ]
    for first, last in combinations(range(len(tokens)), 2):
        bigrams = list(pairwise(tokens[first : last + 1]))
        ends_line = line_nums[last] != line_nums[last + 1]
        for licence, template in template_bigrams:
            if bigrams[0] in template and (
                ends_line
                or bigrams[-1] == template[-1]
                or len(bigrams) >= len(template)
            ):
                dice = (
                    2
                    * (Counter(bigrams) & Counter(template)).total()
                    / (len(bigrams) + len(template))
                )
                candidates += [(-dice, -len(bigrams), licence, first, last)] * (
                    dice >= 0.6
                )
    for negative_dice, _, licence, first, last in sorted(candidates):
        if covered_positions.isdisjoint(range(first, last + 1)):
            covered_positions.update(range(first, last + 1))
            matches.append((licence, -negative_dice, line_nums[first], line_nums[last]))
    return matches


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(11)
    templates = [
        LicenceTemplate(f"L{size}", " ".join(words(rng, size, 5)))
        for size in (2, 4, 9, 25)
    ]
    texts = [[words(rng, rng.randint(1, 6), 6) for _ in range(9)] for _ in range(150)]
    records = [
        (doc_id, "\n".join(map(" ".join, lines))) for doc_id, lines in enumerate(texts)
    ]
    expected = [
        (n, *x)
        for n, text in enumerate(texts)
        for x in brute_force_licence_matches(text, templates)
    ]
    assert len(expected) > 30
    scanned_df = scan_licences(documents(spark, records), templates, 0.6)
    assert collect_licences(scanned_df) == sort_rows(expected)


def test_each_template_matches_only_its_own_licence(spark):
    records = [
        (doc_id, template.text) for doc_id, template in enumerate(COMMON_TEMPLATES)
    ]
    actual = collect_licences(scan_licences(documents(spark, records)))
    assert [row[1:3] for row in actual] == [
        (licence, 1) for licence, _ in COMMON_TEMPLATES
    ]


def test_distinguishes_full_licence_versions_loaded_from_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_templates(tmp_path)
    rng = random.Random(16)
    original = words(rng, 1500)
    versions = {"Own-1.0": original, "Own-1.1": edited(rng, original, 60)}
    records = [(0, " ".join(original[:700]))]
    for doc_id, (name, tokens) in enumerate(versions.items(), 1):
        (tmp_path / f"{name}.txt").write_text(" ".join(tokens))
        variant = edited(rng, tokens, 10)
        lines = [
            " ".join(["#", *variant[start : start + 15]])
            for start in range(0, 1500, 15)
        ]
        records.append((doc_id, "\n".join(["a title", *lines, "some code"])))
    actual = collect_licences(
        scan_licences(documents(spark, records), read_templates(tmp_path))
    )
    assert [(*row[:2], *row[3:]) for row in actual] == [
        (1, "Own-1.0", 1, 100),
        (2, "Own-1.1", 1, 100),
    ]


def test_detects_licences_in_sample_corpus(spark, sample_dir, sample_documents):
    markers = {
        "MIT": "MIT L",
        "Apache-2.0": "Apache",
        "GPL-3.0": "GNU",
        "CC-BY-NC-4.0": "BY-NC",
    }
    markers["all-rights-reserved"] = "rights reserved"
    assert sorted(
        set(rows(queries.licence_scan(spark, sample_dir), "doc_id", "licence"))
    ) == [
        (row["doc_id"], licence)
        for row in sample_documents
        for licence in sorted(
            name for name, marker in markers.items() if marker in row["text"]
        )
        or [None]
    ]


def test_detects_notices_inside_longer_sentences(spark):
    # Synthetic licence notices.
    records = [
        (1, "This project is licensed under the MIT License."),
        (2, "Copyright 2024 Acme, all rights reserved."),
        (
            3,
            "Code is released under the ISC License and the art is licensed under CC BY 4.0 too",
        ),
        (
            4,
            "It is all licensed under the Apache License, Version 2 unless a file says otherwise.",
        ),
        (5, "This work is licensed under the terms that its buyer has signed."),
        (6, "They gave up all"),
        (7, "rights reserved for members."),
    ]
    assert collect_licences(scan_licences(documents(spark, records))) == [
        (1, "MIT", 1, 0, 0),
        (2, "all-rights-reserved", 1, 0, 0),
        (3, "CC-BY-4.0", 1, 0, 0),
        (3, "ISC", 1, 0, 0),
        (4, "Apache-2.0", 5 / 6, 0, 0),
    ]


def test_handles_edge_case_rows(spark):
    # Synthetic licence notices.
    records = [
        (1, None),
        (2, ""),
        (3, "The licence plate was hidden under the snow at MIT."),
        (4, "/*\n * RELEASED under the\n * MIT licence\n */"),
        *[(5, "Hello there. All rights reserved! Goodbye.")] * 2,
        (
            6,
            "nothing to see\n" * 200_000
            + "This page is released under the ISC License",
        ),
        (7, "nothing to see\n" * 200_000 + "It's released under the ISC License"),
        (None, "SPDX-License-Identifier: GPL-2.0"),
    ]
    assert collect_licences(scan_licences(documents(spark, records))) == [
        (4, "MIT", 1, 1, 2),
        *[(5, "all-rights-reserved", 1, 0, 0)] * 2,
        (6, "ISC", 1, 200_000, 200_000),
        (7, "ISC", 1, 200_000, 200_000),
        (None, "GPL-2.0", 1, 0, 0),
    ]
    assert collect_licences(scan_licences(documents(spark, [(1, None)]))) == []
    assert rows(scan_licences(documents(spark, []))) == []
