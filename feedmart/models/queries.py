"""Model queries over the staging tables in a data directory.

Predictive models train only on posts before ``cutoff``. Later posts are held out so that
predictions can be compared with actual outcomes. Posts without a timestamp are in neither set. If
``output`` is given, the fitted model is saved there and can be loaded to score new posts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedmart.models import segments, suggestions, topics
from feedmart.models.engagement import EngagementModel, log_score
from feedmart.models.sentiment import SentimentModel, received_sentiment
from feedmart.sources.store import TableStore
from feedmart.sources.tables import Tables

DEFAULT_CUTOFF = date(2024, 3, 1)


def predict_post_engagement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return held-out posts' actual log scores with predictions from author, tags, length and time."""
    tables = Tables(spark, data_dir)
    train_df, test_df = _split(tables.posts, cutoff)
    model = EngagementModel.fit(train_df, tables.post_tags, TableStore(spark, output))
    return model.predict(
        test_df, tables.post_tags, log_score().alias("actual_log_score")
    )


def predict_post_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each held-out post's actual reaction sentiment with the prediction from its text."""
    posts_with_reactions = Tables(spark, data_dir).posts.filter(
        col("total_reactions") > 0
    )
    train_df, test_df = _split(posts_with_reactions, cutoff)
    actual = received_sentiment().alias("actual_sentiment")
    model = SentimentModel.fit(train_df, TableStore(spark, output))
    return model.predict(test_df.select("post_id", actual, "post_text"))


def segment_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creators into six segments by the distribution of reactions they receive."""
    return segments.with_segments(
        segments.compute_reaction_shares(Tables(spark, data_dir).posts)
    )


def recommend_tags(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the top ten hashtag recommendations for each creator."""
    tables = Tables(spark, data_dir)
    train_df, _ = _split(tables.posts, cutoff)
    return suggestions.suggest_tags(train_df, tables.post_tags)


def discover_tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hashtags that meet the minimum post count into topics by co-occurrence."""
    return topics.assign_tag_topics(Tables(spark, data_dir).post_tags)


def _split(posts: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("post_timestamp") < lit(cutoff).cast("timestamp_ntz")
    return posts.filter(is_before_cutoff), posts.filter(~is_before_cutoff)
