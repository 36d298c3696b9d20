"""Detection of likely duplicate values and accounts that the marts count separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
)

from feedmart.operators.frames import alias_columns
from feedmart.operators.graphs import add_reverse_edges, connected_components
from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import materialize


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Return each variant ``spelling`` with its post count and the most common ``usual_spelling``.

    Matching ignores case, spaces, a leading ``#`` and the Unicode encoding of accents.
    """
    normalized = regexp_replace(column, r"\A *#| ", "")
    spellings = (
        df.filter(isnotnull(column))
        .groupBy(column)
        .count()
        .select(
            alias_columns(
                word=collate(normalized, "UNICODE_CI"),
                spelling=column,
                total_posts="count",
            )
        )
    )
    most_common = F.min(struct(-col("total_posts"), "spelling"))["spelling"]
    canonical = spellings.groupBy("word").agg(most_common.alias("usual_spelling"))
    return (
        spellings.join(canonical, "word")
        .filter(col("spelling") != col("usual_spelling"))
        .select(
            lit(column).alias("column_name"),
            "spelling",
            "total_posts",
            "usual_spelling",
        )
    )


def find_linked_accounts(users: DataFrame) -> DataFrame:
    """Group accounts transitively linked by a shared email or username, ignoring case.

    Each account is linked only to the lowest id with the same value, so the edge count stays
    linear even if millions of accounts share a placeholder email.
    """
    normalized_cols = [
        lower(trim(field)).alias(field) for field in ("email", "username")
    ]
    match_keys = (
        users.select(col("user_id").alias("source"), *normalized_cols)
        .unpivot("source", None, "field", "value")
        .filter(col("value") != "")
    )
    shared_keys = (
        match_keys.groupBy("value", "field")
        .agg(*alias_columns(target=F.min("source"), accounts=count("*")))
        .filter(col("accounts") > 1)
    )
    links = lookup_join(match_keys, shared_keys, ["value", "field"]).select(
        "source", "target"
    )
    edges = materialize(add_reverse_edges(links.filter(col("source") != col("target"))))
    return connected_components(edges).toDF("user_id", "group_id", "group_size")
