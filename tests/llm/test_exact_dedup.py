"""Test chunk-based exact deduplication against direct text comparison in SQL."""

import random

import duckdb
import pytest

from feedmart.definitions import definition
from feedmart.llm import queries
from feedmart.llm.exact_dedup import content_chunks, exact_duplicates
from tests.helpers import assert_same_rows, get_physical_plan, rows
from tests.llm.corpus import documents

SENTENCES = [f"Sentence {number}." for number in range(3000)]
PROSE = " ".join(SENTENCES)


def reference_exact_dedup(docs_df) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        return conn.sql(definition("exact_dedup")).fetchall()


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = reference_exact_dedup(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert_same_rows(queries.exact_dedup(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_handles_edge_case_rows_and_hash_collisions(spark, as_if_large, hash_bits):
    shuffled = " ".join(random.Random(4).sample(SENTENCES, len(SENTENCES)))
    texts = [
        None,
        "",
        " ",
        "\n\t",
        ".",
        "..",
        "a b",
        "a\nb",
        "a \x0b\x0c\r b",
        "a\xa0b",
        " a b",
    ]
    texts += [
        "A b",
        "a b.",
        "a.b",
        "b.a",
        PROSE,
        PROSE.replace(" ", "\n"),
        PROSE + "!",
        shuffled,
    ]
    texts += ["é" * 500_000, "é" * 500_000, "é" * 499_999 + "è"]
    df = documents(
        spark, [*enumerate(texts), (6, "a b"), (6, "c"), (None, "a b"), (None, "d")]
    )
    assert_same_rows(
        exact_duplicates(df, hash_bits).collect(), reference_exact_dedup(df)
    )


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    chunks_df = content_chunks(
        documents(spark, [(1, PROSE), (2, "New. Start " + PROSE)])
    )
    actual = rows(chunks_df, "doc_id", "position", "chunk")
    original, shifted = (
        [chunk for key, _, chunk in actual if key == doc_id] for doc_id in (1, 2)
    )
    assert b"".join(original).decode() == PROSE
    assert len(original) > 100 and len(set(original) - set(shifted)) <= 2
    assert "Python" not in get_physical_plan(chunks_df)


def test_handles_empty_input(spark):
    assert rows(exact_duplicates(documents(spark, []))) == []
