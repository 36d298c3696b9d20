"""Predict a post's dominant reaction sentiment from its text alone.

The model is naive Bayes over the distinct words and emoji in the full text. It uses uniform class
priors because most posts are positive and the minority classes are the ones worth detecting.

Counts are grouped by word. MLlib's implementation groups them by class, which leaves five tasks to
sum a dense vector from every input partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    floor,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    transform,
)

from feedmart.functions.engagement import SENTIMENTS, dominant_sentiment
from feedmart.sources.store import Snapshot, TableStore

# Matches an ideograph, a symbol such as an emoji, or a run of other letters and digits.
_TOKEN_PATTERN = r"[\p{IsHan}\p{So}]|[\p{L}\p{M}\p{N}&&\P{IsHan}]+"
# Words are hashed into this many buckets, which keeps the model small enough to broadcast.
_HASH_BUCKETS = 2**18
# Additive smoothing: the pseudo-count per word, split across classes in proportion to their size.
_PRIOR_WORD_COUNT = 20
# Sum log-likelihoods as fixed-point integers so that identical texts get identical scores.
_EVIDENCE_SCALE = 1_000_000
_WORD_COUNTS_TABLE = "sentiment_word_counts"


def received_sentiment() -> Column:
    """Return the sentiment of a post's most frequent reaction."""
    return dominant_sentiment("{}_reactions")


@dataclass(frozen=True)
class SentimentModel:
    """Per-word ``counts`` for the five sentiments, with totals for each observed sentiment."""

    words: DataFrame
    totals: dict[str, int]

    @classmethod
    def fit(cls, posts: DataFrame, store: TableStore) -> SentimentModel:
        """Fit on posts that have reactions and save the model to ``store``."""
        sentiment = col("sentiment")
        counts = array([count_if(sentiment == label) for label in SENTIMENTS]).alias(
            "counts"
        )
        tokens_df = posts.withColumn("sentiment", received_sentiment()).select(
            sentiment, _word()
        )
        return cls.load(
            store.publish({_WORD_COUNTS_TABLE: tokens_df.groupBy("word").agg(counts)})
        )

    @classmethod
    def load(cls, stored: Snapshot) -> SentimentModel:
        """Load the model committed by :meth:`fit`."""
        sum_aggs = [F.sum(col("counts")[i]) for i in range(len(SENTIMENTS))]
        totals = zip(SENTIMENTS, stored[_WORD_COUNTS_TABLE].agg(*sum_aggs).first())
        return cls(
            stored[_WORD_COUNTS_TABLE],
            {label: total for label, total in totals if total},
        )

    def predict(self, posts: DataFrame) -> DataFrame:
        """Replace ``post_text`` with ``predicted_sentiment``. Input rows must be distinct.

        A model fitted on an empty dataset always predicts ``Positive``.
        """
        other_cols = posts.drop("post_text").columns
        if not self.totals:
            return posts.select(
                *other_cols, lit(SENTIMENTS[0]).alias("predicted_sentiment")
            )
        log_likelihoods = array([self._evidence(label) for label in self.totals]).alias(
            "evidence"
        )
        scores = array([F.sum(col("evidence")[i]) for i in range(len(self.totals))])
        best_position = array_position(scores, array_max(scores)).cast("int")
        return (
            posts.select(*other_cols, _word())
            .join(broadcast(self.words.select("word", log_likelihoods)), "word")
            .groupBy(other_cols)
            .agg(
                element_at(lit(list(self.totals)), best_position).alias(
                    "predicted_sentiment"
                )
            )
        )

    def _evidence(self, sentiment: str) -> Column:
        frequency = col("counts")[SENTIMENTS.index(sentiment)] / self.totals[sentiment]
        smoothed = frequency + _PRIOR_WORD_COUNT / sum(self.totals.values())
        return floor(log(smoothed) * _EVIDENCE_SCALE)


def _word() -> Column:
    """Explode text into a hash per distinct token, adding an empty token so no post is dropped."""
    text = lower(coalesce("post_text", lit("")))
    tokens = array_union(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), lit([""]))
    buckets = transform(tokens, lambda token: pmod(F.hash(token), lit(_HASH_BUCKETS)))
    return explode(buckets).alias("word")
