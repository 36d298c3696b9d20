"""Group hashtags into topics using community detection on tag co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from feedmart.operators.communities import find_communities
from feedmart.operators.frames import alias_columns
from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import Scratch


def assign_tag_topics(post_tags: DataFrame, min_posts: int = 5) -> DataFrame:
    """Assign a ``topic`` to each tag with at least ``min_posts`` posts.

    Topics are named after their most used tag. Every shared post counts equally toward a pair of
    tags, regardless of how many other tags it has. An isolated tag forms its own topic.
    """
    scratch = Scratch(post_tags.sparkSession, "topics")
    tag_counts = post_tags.groupBy("tag").agg(count("*").alias("total_posts"))
    frequent_tags = scratch.save(tag_counts.filter(col("total_posts") >= min_posts))
    tag_uses = lookup_join(post_tags, frequent_tags.select("tag"), "tag", "left_semi")
    baskets = scratch.save(tag_uses.select(alias_columns(basket="post_id", item="tag")))
    communities = find_communities(baskets, scratch)

    members = frequent_tags.join(
        communities.withColumnRenamed("item", "tag"), "tag", "left"
    )
    top_tag = F.min(struct(-col("total_posts"), "tag"))["tag"].alias("busiest")
    topic_names = members.groupBy("label").agg(top_tag)
    return lookup_join(members, scratch.save(topic_names), "label", "left").select(
        "tag", "total_posts", coalesce("busiest", "tag").alias("topic")
    )
