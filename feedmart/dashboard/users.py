"""Filter and panel metrics for the user tab, computed from the user mart."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    rint,
    struct,
    try_divide,
)

from feedmart.functions.conversions import coalesce_zero
from feedmart.functions.engagement import NO_SENTIMENT, SENTIMENTS
from feedmart.operators.frames import alias_columns
from feedmart.operators.ordering import top_rows
from feedmart.operators.skew import null_safe_isin

PROFILE_COLUMNS = ("user_id", "username", "name", "age", "gender")


@dataclass(frozen=True)
class UserFilter:
    """Filter on gender and an inclusive age range. A None entry in ``genders`` matches nulls.

    Both criteria are optional. Users with a null age are excluded even when no range is set.
    """

    genders: Collection[str | None] | None = None
    ages: tuple[int, int] | None = None

    def apply(self, user_mart: DataFrame) -> DataFrame:
        """Return the users that match the filter."""
        predicate = (
            isnotnull("age") if self.ages is None else col("age").between(*self.ages)
        )
        if self.genders is not None:
            predicate &= null_safe_isin(col("gender"), list(self.genders))
        return user_mart.filter(predicate)


DEFAULT_FILTER = UserFilter()


def filter_choices(users: DataFrame) -> DataFrame:
    """Return one row per gender, each with the minimum and maximum age across all users."""
    age_range = users.agg(
        struct(*alias_columns(min_age=F.min("age"), max_age=F.max("age")))
    )
    genders = users.select("gender").distinct()
    return genders.withColumn("ages", age_range.scalar()).select("gender", "ages.*")


def kpis(user_mart: DataFrame) -> DataFrame:
    """Return one row of KPIs. Posts per user is rounded half-even to one decimal place."""
    user_count = F.count("*")
    post_count = coalesce_zero(F.sum("total_posts"))
    return user_mart.agg(
        *alias_columns(
            total_users=user_count,
            total_posts=post_count,
            total_engagement_score=coalesce_zero(F.sum("total_engagement_score")),
            avg_posts_per_user=rint(try_divide(post_count, user_count) * 10) / 10,
        )
    )


def sentiment_shares(user_mart: DataFrame) -> DataFrame:
    """Return the count and share of users per observed dominant sentiment, largest first."""
    sentiment_aggs = []
    for sentiment in (*SENTIMENTS, NO_SENTIMENT):
        count = count_if(col("dominant_sentiment") == sentiment)
        share = try_divide(count, F.count("*"))
        sentiment_aggs.append(
            struct(
                alias_columns(
                    dominant_sentiment=lit(sentiment),
                    user_count=count,
                    user_share=share,
                )
            )
        )
    return (
        user_mart.agg(array(sentiment_aggs).alias("slices"))
        .select(inline("slices"))
        .filter(col("user_count") > 0)
        .orderBy(desc("user_count"), "dominant_sentiment")
    )


def top_creators(user_mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top users by total engagement score, breaking ties by lowest ``user_id``."""
    scores = user_mart.select(
        "user_id", "username", "total_posts", "total_engagement_score"
    )
    return top_rows(scores, [desc("total_engagement_score"), "user_id"], limit)


def age_engagement_points(user_mart: DataFrame) -> DataFrame:
    """Return the age and average engagement score of each user with at least one post."""
    authors = user_mart.filter(col("total_posts") > 0)
    return authors.select(*PROFILE_COLUMNS, "total_posts", "avg_engagement_per_post")
