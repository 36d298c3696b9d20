"""Business rules for scoring, averaging and labelling engagement."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, when

# Maps each reaction to its sentiment. Order matters: the earlier reaction wins a tie.
REACTION_SENTIMENTS = {
    "love": "Positive",
    "like": "Positive",
    "haha": "Funny / Sarcasm",
    "wow": "Surprise / Shock",
    "sad": "Sad / Empathetic",
    "angry": "Negative",
}
SENTIMENTS = tuple(dict.fromkeys(REACTION_SENTIMENTS.values()))
# Labels used when there are no reactions.
NO_REACTION = "None"
NO_SENTIMENT = "No Engagement"

# Post length categories.
SHORT_POST = "Short (< 50 chars)"
MEDIUM_POST = "Medium (50-150 chars)"
LONG_POST = "Long (> 150 chars)"

UNKNOWN_LOCATION = "Unknown"

# Post columns used to compute the engagement score.
SCORED_COUNTERS = ("shares", "total_reactions", "comments_count")
# Aggregate column names: the post count, followed by the sums of SCORED_COUNTERS.
POST_TOTALS = ("total_posts", "total_shares", "total_reactions", "total_comments")
# Per-post reaction count columns, in report order.
REPORTED_REACTION_COLUMNS = tuple(
    f"{reaction}_reactions"
    for reaction in ("love", "wow", "angry", "haha", "sad", "like")
)


def engagement_score(
    reactions: str = "total_reactions",
    shares: str = "shares",
    comments: str = "comments_count",
) -> Column:
    """Compute the engagement score as a long: 2 per reaction, 3 per share and 1 per comment.

    The score is linear, so it applies to both per-post counts and group totals.
    """
    return (
        2 * _col_as_long(reactions) + 3 * _col_as_long(shares) + _col_as_long(comments)
    )


def slot_score(reactions: str = "total_reactions", shares: str = "shares") -> Column:
    """Compute the score used to compare posting slots: 1 per reaction and 2 per share."""
    return _col_as_long(reactions) + 2 * _col_as_long(shares)


def rounded_mean(total: Column, count: Column) -> Column:
    """Round ``total / count`` half away from zero to two decimals. Return 0 if ``count`` is 0.

    Uses decimal division because a floating-point quotient can fall just below the rounding
    midpoint. For example, 41/40 must round to 1.03.
    """
    mean = F.round(try_divide(total.cast("decimal(20,0)"), count), 2)
    return coalesce(mean.cast("double"), lit(0.0))


def length_category(char_count: Column) -> Column:
    """Map a character count to a length category. A null count is categorized as long."""
    return (
        when(char_count < 50, SHORT_POST)
        .when(char_count <= 150, MEDIUM_POST)
        .otherwise(LONG_POST)
    )


def reported_location() -> Column:
    """Return the post location for reporting, replacing null with ``Unknown``."""
    return coalesce("location", lit(UNKNOWN_LOCATION)).alias("location")


def dominant_reaction(column_template: str = "total_{}") -> Column:
    """Return the name of the most frequent reaction.

    ``column_template`` is the format string for the six reaction count column names.
    """
    labels = {reaction: reaction.capitalize() for reaction in REACTION_SENTIMENTS}
    return _argmax_label(column_template, labels, NO_REACTION)


def dominant_sentiment(column_template: str = "total_{}") -> Column:
    """Return the sentiment of the most frequent reaction.

    ``column_template`` is the format string for the six reaction count column names.
    """
    return _argmax_label(column_template, REACTION_SENTIMENTS, NO_SENTIMENT)


def post_totals() -> list[Column]:
    """Return aggregate expressions for post count and total shares, reactions and comments."""
    aggs = [F.count("*"), *map(F.sum, SCORED_COUNTERS)]
    return [agg.alias(name) for agg, name in zip(aggs, POST_TOTALS)]


def signed_post_totals(sign: int) -> list[Column]:
    """Return a post's deltas to :func:`post_totals`. ``sign`` is +1 to add or -1 to retract."""
    values = [lit(1).cast("long"), *map(_col_as_long, SCORED_COUNTERS)]
    return [(sign * value).alias(name) for value, name in zip(values, POST_TOTALS)]


def reaction_total_aggs() -> list[Column]:
    """Return a sum expression per reaction type: ``total_love``, ``total_like``, etc."""
    return [
        F.sum(f"{reaction}_reactions").alias(f"total_{reaction}")
        for reaction in REACTION_SENTIMENTS
    ]


def total_score() -> Column:
    """Compute a group's total engagement score from the :func:`post_totals` columns."""
    return engagement_score("total_reactions", "total_shares", "total_comments")


def avg_score_per_post() -> Column:
    """Compute a group's rounded average score per post from the :func:`post_totals` columns."""
    return rounded_mean(total_score(), col("total_posts"))


def _col_as_long(name: str) -> Column:
    return col(name).cast("long")


def _argmax_label(
    column_template: str, labels: dict[str, str], no_reactions_label: str
) -> Column:
    counts = {reaction: col(column_template.format(reaction)) for reaction in labels}
    max_count = greatest(*counts.values())
    label = when(col("total_reactions") == 0, no_reactions_label)
    for reaction, count in counts.items():
        label = label.when(count == max_count, labels[reaction])
    return label
