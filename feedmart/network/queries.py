"""Comment graph queries over the staging tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.network import comment_graph
from feedmart.sources.tables import Tables


def creator_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each creator's audience: unique commenters, returning commenters and top commenter."""
    tables = Tables(spark, data_dir)
    return comment_graph.summarize_audiences(tables.comments, tables.posts)


def creator_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by PageRank, so that comments from influential users count more."""
    tables = Tables(spark, data_dir)
    return comment_graph.compute_influence(tables.comments, tables.posts)


def mutual_comment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who comment on each other's posts, such as friends or engagement rings."""
    tables = Tables(spark, data_dir)
    return comment_graph.find_mutual_groups(tables.comments, tables.posts)


def top_creator_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable user's distance in hops from the nearest of the top ten creators."""
    tables = Tables(spark, data_dir)
    return comment_graph.compute_reach(tables.comments, tables.posts)
