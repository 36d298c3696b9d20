"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
from fractions import Fraction

import pytest

from feedmart.llm.line_dedup import deduplicate_lines
from tests.helpers import sort_rows, rows
from tests.llm.corpus import documents, edited, words

RESULT_COLUMNS = ("doc_id", "text", "lines_kept", "lines_removed")


def brute_force_line_dedup(records: list[tuple], threshold: str) -> list[tuple]:
    numer, denom = Fraction(threshold).as_integer_ratio()
    seen, result = [], []
    for doc_id, text in sorted(records):
        output_lines = []
        num_kept = 0
        lines = text.split("\n")
        for line in lines:
            tokens = set(line.encode().split())
            if not any(
                len(tokens & prev) * denom >= len(tokens | prev) * numer
                for prev in seen
            ):
                output_lines.append(line)
                num_kept += bool(tokens)
            seen += [tokens] if tokens else []
        result.append(
            (doc_id, "\n".join(output_lines), num_kept, len(lines) - len(output_lines))
        )
    return result


@pytest.mark.parametrize("threshold, counters", [("0.8", 2**20), ("0.55", 3)])
def test_similarity_join_matches_brute_force(spark, threshold, counters):
    rng = random.Random(1)
    sizes = [*range(1, 25), 60, 150, 400, 900]
    originals = [words(rng, size, 30 + 3 * size) for size in sizes * 3]
    lines = [
        " ".join(
            edited(rng, tokens, rng.randint(0, 1 + len(tokens) // 4))[
                rng.randint(0, 1) :
            ]
        )
        for tokens in rng.choices(originals, k=700)
    ]
    records = [(i - 20, "\n".join(lines[i::90])) for i in range(90)]
    result = deduplicate_lines(documents(spark, records), float(threshold), counters)
    assert rows(result, *RESULT_COLUMNS) == brute_force_line_dedup(records, threshold)


def test_splitting_skewed_group_preserves_all_matches(spark, as_if_large):
    rng = random.Random(2)
    tokens = [f"t{i}" for i in range(16)]
    records = [
        (n, " ".join(rng.sample(tokens, rng.randint(8, 12)))) for n in range(2500)
    ]
    result = deduplicate_lines(documents(spark, records))
    assert rows(result, *RESULT_COLUMNS) == brute_force_line_dedup(records, "0.8")


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"n{i}" for i in range(200_000))
    records = [
        (1, "a b c d\n\n \t\nd c\tb a a\r\nA b c d"),
        (2, "a b c d e"),
        (3, "a b c d e f\nown\n"),
        (4, None),
        (5, ""),
        *[(6, "twice\ntwice")] * 2,
        (7, "first text\nown"),
        (7, "own\nsecond text"),
        (None, "nameless"),
        (8, f"{long_line}\n{long_line} more"),
    ]
    result = deduplicate_lines(documents(spark, records))
    assert rows(result, *RESULT_COLUMNS, "kept") == sort_rows(
        (*row, "clash")
        for row in [
            (1, "a b c d\n\n \t\nA b c d", 2, 1),
            (2, "", 0, 1),
            (3, "own\n", 1, 1),
            (4, None, 0, 0),
            (5, "", 0, 0),
            *[(6, "twice", 1, 1)] * 2,
            (7, "first text", 1, 1),
            (7, "second text", 1, 1),
            (8, long_line, 1, 1),
        ]
    )


@pytest.mark.parametrize("content", [[], [(1, None), (2, " \n")]])
def test_empty_or_blank_input_is_unchanged(spark, content):
    assert (
        rows(deduplicate_lines(documents(spark, content)), "doc_id", "text") == content
    )
