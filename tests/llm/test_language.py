"""Test language ID: Viterbi decoding against a reference, and accuracy on held-out documents."""

from zlib import crc32

import numpy as np
import pytest

from feedmart.llm import queries
from feedmart.llm.arrays import sizes_to_offsets
from feedmart.llm.language import fit_language_model, identify_languages
from feedmart.llm.viterbi import decode_spans
from tests.helpers import rows
from tests.llm.corpus import documents, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic training sentences.
SAMPLES = {
    "de": "der kleine Hund schläft unter dem Tisch und träumt von einer großen Wurst",
    "en": "the little dog sleeps under the table and dreams of a very big sausage",
    "ja": "小さな犬がテーブルの下で眠っている",
    "ru": "маленькая собака спит под столом и видит во сне большую колбасу",
}


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (doc_id, text, lang) for doc_id, (lang, text) in enumerate(SAMPLES.items())
    ]
    invalid = [(7, "no label", None), (8, None, "xx"), (9, "undetermined", "und")]
    return fit_language_model(table(spark, LABELLED_SCHEMA, records + invalid))


@pytest.mark.parametrize("penalty", [0, 3, 25, 10**4])
def test_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(10)
    offsets = sizes_to_offsets(np.array([0, 1, 63, 64, 65, 0, 1500, 128, 2]))
    scores = rng.integers(-9, 1, (50, 3), np.int32)
    word_ids = rng.integers(0, 50, offsets[-1])
    span_starts, span_labels = decode_spans(scores, word_ids, offsets, penalty)
    labels = np.repeat(span_labels, np.diff([*span_starts, len(word_ids)]))
    for start, end in zip(offsets, offsets[1:]):
        best_scores = np.zeros(3, int)
        for word_id in word_ids[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + scores[word_id]
            )
        path = labels[start:end]
        emission_score = scores[word_ids[start:end], path].sum()
        assert (
            emission_score - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def test_accuracy_on_held_out_documents(spark, sample_dir, sample_documents):
    result = queries.language_id(spark, sample_dir).orderBy("doc_id").collect()
    held_out = [crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in sample_documents]
    assert [row.held_out for row in result] == held_out
    is_correct = [
        actual.lang_pred == row["lang"] for actual, row in zip(result, sample_documents)
    ]
    assert np.mean(is_correct, where=held_out) > 0.98
    assert all(0 <= row.score <= 1 for row in result)


def test_splits_multilingual_text_into_spans_ignoring_loanwords(spark, model):
    english = f"{SAMPLES['en']} Wurst {SAMPLES['en']}"
    parts = [
        (english, "en"),
        (SAMPLES["de"].title(), "de"),
        ("собака", "ru"),
        ("犬が", "ja"),
    ]
    text = "😀 " + ". ".join(part for part, _ in parts)
    language = identify_languages(documents(spark, [(1, text)]), model).first().language
    assert [
        (text[span.start : span.end], span.lang) for span in language.spans
    ] == parts
    assert language.lang == "en" and 0.5 < language.score < 0.7


def test_handles_edge_case_rows(spark, model):
    records = [
        (1, None),
        (2, ""),
        (3, "12 ½ ́ !"),
        (4, "αβγ"),
        (5, "спит"),
        (5, "спит"),
    ]
    records += [(6, "the dog " * 50 + "собака " * 300_000), (None, "犬")]
    result = identify_languages(documents(spark, records), model)
    actual = rows(result, "doc_id", "language.lang", "language.score")
    assert [(doc_id, lang, round(score, 2)) for doc_id, lang, score in actual] == [
        *[(doc_id, "und", 0) for doc_id in (1, 2, 3)],
        (4, "de", 0),
        *[(doc_id, "ru", 1) for doc_id in (5, 5, 6)],
        (None, "ja", 1),
    ]
    null_text_df = identify_languages(documents(spark, [(1, None)]), model)
    assert rows(null_text_df, "language.lang") == [("und",)]
    assert rows(identify_languages(documents(spark, []), model)) == []


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(table(spark, LABELLED_SCHEMA, []))
    result = identify_languages(documents(spark, [(1, "some words")]), empty_model)
    assert rows(result, "language.lang", "language.score") == [("und", 0)]
