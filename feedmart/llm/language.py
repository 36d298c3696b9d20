"""Span-level language identification.

Each word's script determines its candidate languages, which are scored by naive Bayes over
character n-grams. Viterbi decoding then labels the words with a penalty for each language switch,
so a loanword takes the language of its sentence while a quoted paragraph gets its own span.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    floor,
    greatest,
    lit,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from feedmart.llm import arrays
from feedmart.llm.scripts import SCRIPT_COUNT, Alphabet, ScriptWords, code_points
from feedmart.llm.tasks import (
    CHUNK_BYTES,
    ddl_to_arrow_schema,
    map_texts,
    sanitize_utf8,
    share,
    make_text_udf,
)
from feedmart.llm.viterbi import decode_spans

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_HASH_BITS = 17
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_MAX_NGRAM_LENGTH = 4
# Scores are fixed-point integers with this many units per nat.
_UNITS_PER_NAT = 64
# Cap on the evidence, in nats, that a single word contributes against a language.
_MAX_EVIDENCE = 6
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02

_RESULT_SCHEMA = (
    "lang string, score double, letters long, "
    "spans array<struct<start: long, end: long, lang: string, confidence: double>>"
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language log-probabilities of hashed n-grams, and candidate languages for each script."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    candidates: np.ndarray
    alphabet: Alphabet


def fit_language_model(
    labelled: DataFrame, documents_per_language: int = 5000
) -> LanguageModel:
    """Train a model on the full ``text`` of rows whose ``lang`` is neither null nor ``und``.

    Samples up to ``documents_per_language`` rows per language by ``doc_id`` hash. The lowest hash
    bucket is always included, even if it exceeds that limit. Duplicate rows are counted each time,
    and rows without text contribute no features. The model size per language is fixed.
    """
    training_rows = labelled.filter(col("lang") != UNDETERMINED).select(
        "doc_id", "lang", "text"
    )
    alphabet = Alphabet()
    broadcast_alphabet = share(labelled.sparkSession, alphabet)

    def count_features(batch):
        return _feature_counts(batch, broadcast_alphabet.value)

    sample = _sample_per_language(training_rows, documents_per_language).select(
        "lang", sanitize_utf8("text").alias("text")
    )
    partial_counts = map_texts(
        sample, count_features, "lang string, feature int, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = totals["lang"].unique().sort()
    counts = np.zeros((_NGRAM_BUCKETS + SCRIPT_COUNT, len(languages)), np.float32)
    language_idx = pc.index_in(totals["lang"], languages).to_numpy()
    counts[totals["feature"].to_numpy(), language_idx] = totals["n"].to_numpy()
    ngram_freqs, script_freqs = (
        block / block.sum(axis=0) for block in np.split(counts, [_NGRAM_BUCKETS])
    )
    # Smooth relative frequencies, not counts, to avoid favouring languages with little training data.
    ngram_scores = np.log(0.99 * ngram_freqs + 0.01 / _NGRAM_BUCKETS)
    candidates = script_freqs >= _MIN_SCRIPT_SHARE
    return LanguageModel(
        tuple(languages.to_pylist()), ngram_scores, candidates, alphabet
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 16.0
) -> DataFrame:
    """Add or replace the ``language`` struct using only each row's full ``text``, with no shuffle.

    Each entry in ``spans`` has ``start`` and ``end`` offsets in code points, a ``lang`` and a
    ``confidence``. The document's ``lang`` is the one with the highest confidence-weighted letter
    count, and ``score`` is that count divided by ``letters``. Each language switch costs
    ``switch_penalty`` nats.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Letters in an unsupported script count towards no language. Ties are broken
    alphabetically. There is no length limit, and duplicate rows get the same result.
    """
    broadcast_model = share(documents.sparkSession, model)
    result_type = pa.struct(ddl_to_arrow_schema(_RESULT_SCHEMA))
    penalty = round(switch_penalty * _UNITS_PER_NAT)

    def label_spans(texts):
        return _identify_batch(texts, broadcast_model.value, penalty).cast(result_type)

    # Decoding stores one score per word and language, so use smaller chunks for more languages.
    chunk_bytes = CHUNK_BYTES * 8 // max(8, len(model.languages))
    identify_udf = make_text_udf(label_spans, _RESULT_SCHEMA, chunk_bytes)
    return documents.withColumn("language", identify_udf(sanitize_utf8("text")))


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows per language without shuffling any text.

    Builds a histogram of ID hashes with about 1,000 log-scale buckets. The buckets narrow towards
    0, which gives an accurate cutoff regardless of how many rows a language has.
    """
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 2) + 1
    bucketed = df.withColumn("grade", floor(16 * log2(id_hash)))
    running_total = F.sum("count").over(Window.partitionBy("lang").orderBy("grade"))
    histogram = (
        bucketed.groupBy("lang", "grade").count().withColumn("running", running_total)
    )
    sampled_buckets = histogram.filter(
        col("running") <= greatest(lit(sample_size), "count")
    )
    cutoffs = (
        sampled_buckets.groupBy("lang").agg(F.max("grade")).take(MAX_LANGUAGES + 1)
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not cutoffs:
        return df
    cutoff_by_lang = create_map(*(lit(value) for pair in cutoffs for value in pair))
    return bucketed.filter(col("grade") <= cutoff_by_lang[col("lang")])


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n, hash the n-grams ending at each character of a word and at its terminator."""
    chars, bounds = code_points(words)
    chars = np.insert(chars, bounds[1:], 0)
    offsets = bounds + np.arange(len(bounds))
    position_in_word = arrays.expand_ranges(0, np.diff(offsets))[1]
    running_hash = np.zeros(len(chars), np.uint32)
    ngrams = []
    for lag in range(_MAX_NGRAM_LENGTH):
        lagged_chars = np.where(position_in_word >= lag, np.roll(chars, lag), 0)
        running_hash = (running_hash + lagged_chars + np.uint32(1)) * np.uint32(
            0x9E3779B1
        )
        ngrams.append(running_hash >> np.uint32(32 - _NGRAM_HASH_BITS))
    return ngrams, offsets


def _feature_counts(batch: pa.RecordBatch, alphabet: Alphabet) -> list[np.ndarray]:
    """Count each language's n-grams and words per script. Script feature IDs follow n-gram IDs."""
    results = []
    for language in batch["lang"].unique():
        words = alphabet.words(batch["text"].filter(pc.equal(batch["lang"], language)))
        word_counts = np.bincount(words.code, minlength=len(words.spellings))
        ngrams, offsets = _hash_ngrams(words.spellings)
        ngram_counts = sum(
            np.bincount(x, np.repeat(word_counts, np.diff(offsets)), _NGRAM_BUCKETS)
            for x in ngrams
        )
        counts = np.append(
            ngram_counts, np.bincount(words.script, word_counts, SCRIPT_COUNT)
        )
        feature_ids = np.flatnonzero(counts)
        results.append(
            (
                np.full(len(feature_ids), language.as_py(), object),
                feature_ids,
                counts[feature_ids],
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _word_scores(words: ScriptWords, model: LanguageModel, penalty: int) -> np.ndarray:
    """Score each distinct word in every language, relative to its best candidate language."""
    ngrams, offsets = _hash_ngrams(words.spellings)
    char_scores = sum(model.gram_scores.take(ngram, axis=0) for ngram in ngrams)
    # A word's n-grams overlap, so average their log-likelihoods over n.
    log_likelihoods = np.add.reduceat(char_scores, offsets[:-1]) / _MAX_NGRAM_LENGTH
    is_candidate = model.candidates[words.script]
    best_score = np.where(is_candidate, log_likelihoods, -np.inf).max(
        axis=1, keepdims=True
    )
    scores = np.rint(
        np.clip(log_likelihoods - best_score, -_MAX_EVIDENCE, 0) * _UNITS_PER_NAT
    ).astype(np.int32)
    # This costs more than switching to a candidate and back, so the decoder never selects it.
    excluded_score = -2 * penalty - _MAX_EVIDENCE * _UNITS_PER_NAT
    return np.where(
        ~is_candidate & is_candidate.any(axis=1, keepdims=True), excluded_score, scores
    )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: int
) -> pa.StructArray:
    words = model.alphabet.words(texts)
    languages = pa.array(model.languages or [UNDETERMINED])
    scores = np.zeros((len(words.spellings), 1), np.int32)
    if model.languages:
        scores = _word_scores(words, model, penalty)
    span_starts, labels = decode_spans(scores, words.code, words.offsets, penalty)
    span_bounds = np.append(span_starts, len(words.code))

    span_scores = (
        np.add.reduceat(scores.take(words.code, axis=0), span_starts, dtype=np.int64)
        / _UNITS_PER_NAT
    )
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(span_starts)), labels] / likelihoods.sum(
        axis=1
    )
    spans = pa.StructArray.from_arrays(
        [
            words.start[span_starts],
            words.end[span_bounds[1:] - 1],
            languages.take(labels),
            confidence,
        ],
        ["start", "end", "lang", "confidence"],
    )

    span_offsets = np.searchsorted(span_starts, words.offsets)
    supported_letters = words.letters * model.candidates.any(axis=1)[words.script]
    weighted_letters = np.zeros((len(texts), len(languages)))
    np.add.at(
        weighted_letters,
        (arrays.expand_ranges(0, np.diff(span_offsets))[0], labels),
        arrays.segment_sums(supported_letters[words.code], span_bounds) * confidence,
    )
    letter_counts = arrays.segment_sums(words.letters[words.code], words.offsets)
    return pa.StructArray.from_arrays(
        [
            pc.if_else(
                letter_counts > 0,
                languages.take(weighted_letters.argmax(axis=1)),
                UNDETERMINED,
            ),
            weighted_letters.max(axis=1) / np.maximum(letter_counts, 1),
            letter_counts,
            pa.ListArray.from_arrays(span_offsets, spans),
        ],
        ["lang", "score", "letters", "spans"],
    )
