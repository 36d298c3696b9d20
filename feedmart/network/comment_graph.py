"""Analyses of the directed graph with an edge from each commenter to the post's author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    struct,
)

from feedmart.functions.engagement import engagement_score
from feedmart.operators import graphs
from feedmart.operators.frames import alias_columns
from feedmart.operators.page_rank import page_rank
from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import materialize


def comments_between_users(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Return ``post_id``, ``commenter`` and ``author`` per comment between distinct non-null users."""
    commenters = comments.select("post_id", col("comment_user_id").alias("commenter"))
    authors = posts.select("post_id", col("user_id").alias("author"))
    return lookup_join(
        commenters.filter(isnotnull("commenter")),
        authors.filter(isnotnull("author")),
        "post_id",
    ).filter(col("commenter") != col("author"))


def summarize_audiences(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each author's comment, commenter and returning commenter counts, and top commenter.

    A returning commenter has commented on at least two of the author's posts.
    """
    commenter_stats = (
        comments_between_users(comments, posts)
        .groupBy("author", "commenter")
        .agg(
            *alias_columns(
                written=count("*"), came_back=F.min("post_id") != F.max("post_id")
            )
        )
    )
    top_commenter = F.min(struct(-col("written"), "commenter"))["commenter"]
    return commenter_stats.groupBy(col("author").alias("user_id")).agg(
        *alias_columns(
            comments_received=F.sum("written"),
            commenters=count("*"),
            returning_commenters=count_if("came_back"),
            top_commenter_id=top_commenter,
            top_commenter_comments=F.max("written"),
        )
    )


def compute_influence(
    comments: DataFrame, posts: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for each user in the graph, weighting edges by comment count."""
    edges = (
        comments_between_users(comments, posts)
        .groupBy(alias_columns(source="commenter", target="author"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations).select(
        alias_columns(user_id="vertex", comments_received="weight_in", influence="rank")
    )


def find_mutual_groups(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each user's degree and connected component in the graph of reciprocal comments."""
    is_forward = col("commenter") < col("author")
    endpoints = alias_columns(
        source=least("commenter", "author"), target=greatest("commenter", "author")
    )
    mutual_pairs = (
        comments_between_users(comments, posts)
        .groupBy(endpoints)
        .agg((F.min(is_forward) != F.max(is_forward)).alias("both_ways"))
        .filter("both_ways")
    )
    edges = materialize(graphs.add_reverse_edges(mutual_pairs.drop("both_ways")))
    degrees = edges.groupBy(col("source").alias("vertex")).count()
    return degrees.join(graphs.connected_components(edges), "vertex").select(
        alias_columns(
            user_id="vertex", ties="count", group_id="component", group_size="size"
        )
    )


def compute_reach(
    comments: DataFrame, posts: DataFrame, num_creators: int = 10
) -> DataFrame:
    """Find all users reachable from the top-scoring creators along author-to-commenter edges."""
    top_creators = (
        posts.filter(isnotnull("user_id"))
        .groupBy(col("user_id").alias("vertex"))
        .agg(F.sum(engagement_score()).alias("score"))
        .orderBy(desc("score"), "vertex")
        .limit(num_creators)
    )
    edges = comments_between_users(comments, posts).select(
        alias_columns(source="author", target="commenter")
    )
    return graphs.multi_source_bfs(edges.distinct(), top_creators).select(
        alias_columns(user_id="vertex", hops="hops", nearest_creator_id="start")
    )
