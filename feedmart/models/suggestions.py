"""Recommend hashtags that a creator has not used but that are popular in their topics.

Tags are grouped into topics by co-occurrence. Each use of a topic adds to its tags' scores
(``votes``) in proportion to their author counts, so the model has one row per tag regardless of how
many tags a post has. Globally popular tags fill any remaining slots.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
)

from feedmart.functions.conversions import coalesce_zero
from feedmart.marts.build import tagged_posts
from feedmart.operators.communities import find_communities
from feedmart.operators.frames import alias_columns
from feedmart.operators.ordering import top_rows_per_group, with_global_row_number
from feedmart.operators.skew import SALT, HotKeys, lookup_join
from feedmart.sources.scratch import Scratch

_PLACES_PER_ROW = 4096


def suggest_tags(
    posts: DataFrame, post_tags: DataFrame, limit: int = 10, prior_authors: int = 100
) -> DataFrame:
    """Recommend up to ``limit`` tags that are new to each author of a tagged post.

    ``prior_authors`` is added to the denominator of a tag's share of its topic, which downweights
    topics based on only a few posts.
    """
    scratch = Scratch(posts.sparkSession, "suggestions")
    tag_uses = scratch.save(
        tagged_posts(post_tags, posts.filter(isnotnull("user_id")), "user_id")
    )
    topics = find_communities(
        tag_uses.select(alias_columns(basket="post_id", item="tag")), scratch
    )
    topics = topics.select(
        alias_columns(tag="item", topic=concat(lit("topic "), "label"))
    )
    user_tags = scratch.save(
        tag_uses.groupBy("user_id", "tag").agg(count("*").alias("uses"))
    )

    # Add a fallback topic containing every tag. Its candidates score zero, so they rank last.
    fallback = user_tags.withColumns({"topic": lit("all"), "uses": lit(0)})
    user_topic_tags = scratch.save(
        lookup_join(user_tags, topics, "tag").unionByName(fallback)
    )
    candidates = _select_candidate_tags(user_topic_tags, limit, prior_authors, scratch)
    # Co-locate each author's candidates so that only the top ones reach the next shuffle.
    unused_tags = (
        HotKeys.find(user_tags, "user_id")
        .gather(
            candidates.unionByName(user_tags, allowMissingColumns=True),
            "user_id",
            "tag",
        )
        .groupBy("user_id", SALT, "tag")
        .agg(
            *alias_columns(
                votes=F.max("votes"), authors=F.max("authors"), uses=F.sum("uses")
            )
        )
        .filter(isnull("uses"))
    )
    top_tags = top_rows_per_group(
        unused_tags, "user_id", [desc("votes"), desc("authors"), "tag"], limit
    )
    return top_tags.select("user_id", "rank_no", "tag")


def _select_candidate_tags(
    user_tags: DataFrame, limit: int, prior_authors: int, scratch: Scratch
) -> DataFrame:
    """Select enough top tags per author and topic to include ``limit`` unused ones.

    Each rank range spans ``limit`` more tags than the author has used in the topic. Its last tag
    sets a score threshold: ``limit`` unused tags score at least as high, so lower-scoring tags from
    any topic can be pruned. Long ranges are expanded in chunks across multiple tasks.
    """
    author_counts = scratch.save(
        user_tags.groupBy("topic", "tag").agg(count("*").alias("authors"))
    )
    ranking = scratch.save(
        with_global_row_number(
            author_counts, ["topic", desc("authors"), "tag"], "place"
        )
    )
    topic_stats = ranking.groupBy("topic").agg(
        *alias_columns(start=F.min("place"), end=F.max("place")),
        *alias_columns(all_authors=F.sum("authors"), most_authors=F.max("authors")),
    )
    user_topics = user_tags.groupBy("user_id", "topic").agg(
        *alias_columns(n=count("*"), uses=F.sum("uses"))
    )
    rank_ranges = scratch.save(
        lookup_join(user_topics, topic_stats, "topic", skewed_like=user_tags).select(
            *("user_id", "start", "end", "most_authors"),
            (col("start") + col("n") + limit - 1).alias("place"),
            (col("uses") / (col("all_authors") + prior_authors)).alias("vote"),
        )
    )
    score = col("vote") * col("authors")
    min_score = coalesce_zero("floor")
    full_ranges = rank_ranges.filter("place <= end AND vote > 0").select(
        "user_id", "place", "vote"
    )
    thresholds = (
        lookup_join(full_ranges, ranking, "place")
        .groupBy("user_id")
        .agg(F.max(score).alias("floor"))
    )
    eligible_ranges = lookup_join(
        rank_ranges, scratch.save(thresholds), "user_id", "left"
    ).filter(col("vote") * col("most_authors") >= min_score)
    chunk_start = col("first")
    range_end = least("place", "end")
    candidate_ranks = (
        scratch.save(eligible_ranges)
        .withColumn(
            "first", explode(sequence("start", range_end, lit(_PLACES_PER_ROW)))
        )
        .repartition("user_id", "first")
        .select(
            *("user_id", "vote", "floor"),
            explode(
                sequence(
                    chunk_start, least(chunk_start + _PLACES_PER_ROW - 1, range_end)
                )
            ).alias("place"),
        )
    )
    candidates = lookup_join(candidate_ranks, ranking, "place").filter(
        score >= min_score
    )
    return candidates.select("user_id", "tag", "authors", score.alias("votes"))
