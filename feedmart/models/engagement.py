"""Predict post engagement from features available at publish time.

A ridge regression combines target-encoded author and tag features with post length and publish
time. The encoding statistics stay in tables, so the regression has about a dozen inputs at any scale.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    greatest,
    hour,
    isnotnull,
    lit,
    log1p,
    sin,
    weekday,
    when,
)

from feedmart.functions import engagement
from feedmart.functions.conversions import coalesce_zero
from feedmart.marts.build import tagged_posts
from feedmart.operators.frames import alias_columns
from feedmart.operators.skew import lookup_join
from feedmart.session import run_actions_concurrently
from feedmart.sources.scratch import Scratch, materialize
from feedmart.sources.store import Snapshot, TableStore

# Smooth each target encoding by adding this many pseudo-observations at the global mean.
_AUTHOR_PRIOR_POSTS = 2
_TAG_PRIOR_POSTS = 20
_RIDGE_REG_PARAM = 0.001

_AUTHOR_STATS_TABLE = "author_track_records"
_TAG_STATS_TABLE = "tag_track_records"


def log_score() -> Column:
    """Return the log-scaled engagement score, which keeps viral posts from dominating the fit."""
    return log1p(greatest(engagement.engagement_score(), lit(0)))


@dataclass(frozen=True)
class EngagementStats:
    """Post count (``posts``) and log score sum (``total``) per author and tag, and the global mean."""

    authors: DataFrame
    tags: DataFrame
    mean: float

    def with_features(self, posts: DataFrame, post_tags: DataFrame) -> DataFrame:
        """Add a ``features`` column to ``posts``. ``post_tags`` has one row per post and tag.

        Encodings are leave-one-out: a post's own ``outcome``, if any, is excluded. Otherwise
        target leakage would make the model overweight the author and tag features.
        """
        tag_effects = (
            lookup_join(post_tags, self.tags, "tag", "left")
            .groupBy("post_id")
            .agg(
                *alias_columns(
                    tag_effect=avg(self._effect(_TAG_PRIOR_POSTS)), tags=count("*")
                )
            )
        )
        timestamp = col("post_timestamp")
        length = col("length")
        hour_angle = hour(timestamp) * (2 * math.pi / 24)
        features = [
            self._effect(_AUTHOR_PRIOR_POSTS),
            coalesce_zero("tag_effect"),
            log1p(coalesce_zero("tags")),
            log1p(length),
            engagement.length_category(length) == engagement.SHORT_POST,
            engagement.length_category(length) == engagement.LONG_POST,
            *(
                trig_fn(hour_angle * harmonic)
                for trig_fn in (sin, cos)
                for harmonic in (1, 2)
            ),
            weekday(timestamp.cast("date")) >= 5,
        ]
        return (
            lookup_join(posts, self.authors, "user_id", "left")
            .join(tag_effects, "post_id", "left")
            .select(
                *posts.columns,
                array([f.cast("double") for f in features]).alias("features"),
            )
        )

    def _effect(self, prior_posts: int) -> Column:
        post_count = coalesce_zero("posts") - isnotnull("outcome").cast("int")
        score_sum = coalesce_zero("total") - coalesce_zero("outcome")
        effect = (score_sum - post_count * self.mean) / (post_count + prior_posts)
        return when(post_count > 0, effect).otherwise(0.0)


@dataclass(frozen=True)
class EngagementModel:
    """Author and tag statistics with the fitted regression coefficients."""

    records: EngagementStats
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, posts: DataFrame, post_tags: DataFrame, store: TableStore
    ) -> EngagementModel:
        """Fit on timestamped posts and save to ``store``. With no posts, the model predicts 0."""
        txn = store.begin()
        with Scratch(store.spark, "training") as scratch:
            examples = _select_publish_time_features(posts, log_score())
            examples, mean = scratch.save_measured(examples, avg("outcome"))
            example_tags = scratch.save(tagged_posts(post_tags, examples, "outcome"))
            stats_aggs = alias_columns(posts=count("*"), total=F.sum("outcome"))
            run_actions_concurrently(
                store.spark,
                lambda: txn.replace(
                    _AUTHOR_STATS_TABLE, examples.groupBy("user_id").agg(*stats_aggs)
                ),
                lambda: txn.replace(
                    _TAG_STATS_TABLE, example_tags.groupBy("tag").agg(*stats_aggs)
                ),
            )
            params = {"mean": 0.0, "weights": [], "intercept": 0.0}
            if mean is not None:
                stats = EngagementStats(
                    txn[_AUTHOR_STATS_TABLE], txn[_TAG_STATS_TABLE], mean
                )
                train_df = stats.with_features(examples, example_tags).select(
                    "features", "outcome"
                )
                params = {"mean": mean, **_fit_regression(scratch.save(train_df))}
        return cls.load(txn.commit(engagement_model=params))

    @classmethod
    def load(cls, stored: Snapshot) -> EngagementModel:
        """Load the model committed by :meth:`fit`."""
        params = stored.notes["engagement_model"]
        stats = EngagementStats(
            stored[_AUTHOR_STATS_TABLE], stored[_TAG_STATS_TABLE], params["mean"]
        )
        return cls(stats, params["weights"], params["intercept"])

    def predict(
        self, posts: DataFrame, post_tags: DataFrame, *extra_cols: Column
    ) -> DataFrame:
        """Return ``post_id``, ``extra_cols`` and ``predicted_log_score`` for timestamped posts."""
        unscored = _select_publish_time_features(
            posts, lit(None).cast("double"), *extra_cols
        )
        unscored_tags = tagged_posts(post_tags, unscored, "outcome")
        terms = (weight * col("features")[i] for i, weight in enumerate(self.weights))
        return self.records.with_features(unscored, materialize(unscored_tags)).select(
            *posts.select("post_id", *extra_cols).columns,
            sum(terms, lit(self.intercept)).alias("predicted_log_score"),
        )


def _fit_regression(train_df: DataFrame) -> dict:
    vector_df = train_df.withColumn("features", array_to_vector(col("features")))
    model = LinearRegression(
        labelCol="outcome", solver="normal", regParam=_RIDGE_REG_PARAM
    ).fit(vector_df)
    return {
        "weights": model.coefficients.toArray().tolist(),
        "intercept": model.intercept,
    }


def _select_publish_time_features(
    posts: DataFrame, outcome: Column, *extra_cols: Column
) -> DataFrame:
    derived_cols = alias_columns(
        length=coalesce_zero(F.length("post_text")), outcome=outcome
    )
    return posts.select(
        "post_id", "user_id", "post_timestamp", *derived_cols, *extra_cols
    )
