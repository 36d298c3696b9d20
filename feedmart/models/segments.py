"""K-means segmentation of creators by audience reactions."""

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit

from feedmart.functions.engagement import REACTION_SENTIMENTS, reaction_total_aggs
from feedmart.sources.scratch import Scratch


def compute_reaction_shares(posts: DataFrame) -> DataFrame:
    """Compute the share of each reaction type for every author with at least one reaction."""
    counts = {reaction: col(f"total_{reaction}") for reaction in REACTION_SENTIMENTS}
    total = reduce(operator.add, counts.values())
    return (
        posts.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(*reaction_total_aggs())
        .filter(total > 0)
        .select(
            "user_id",
            *((n / total).alias(f"{reaction}_share") for reaction, n in counts.items()),
        )
    )


def with_segments(
    shares_df: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Add a zero-based k-means ``segment`` for each author. Authors are weighted equally."""
    shares = array(shares_df.drop("user_id").columns)
    scratch = Scratch(shares_df.sparkSession, "segments")
    shares_df, has_variation = scratch.save_measured(
        shares_df, F.min(shares) != F.max(shares)
    )
    if not has_variation:
        return shares_df.withColumn("segment", lit(0))
    features_df = shares_df.withColumn("features", array_to_vector(shares))
    model = KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
