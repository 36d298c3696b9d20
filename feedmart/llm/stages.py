"""Pipeline stages that apply the operators to a documents table, preserving all its columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, max_by, struct

from feedmart.llm.language import LanguageModel, identify_languages
from feedmart.llm.line_dedup import deduplicate_lines
from feedmart.llm.near_dedup import LshConfig, cluster_near_duplicates


def keep_matching_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to documents with at least a ``min_score`` fraction of text in one of ``languages``.

    ``languages`` defaults to all of the model's languages, so text that mixes two of them passes.
    Texts that are null or have no letters are always dropped. If the model has no languages, only
    those texts are dropped.

    The score is relative to the model's own languages. It rejects scripts that none of them uses,
    but rarely rejects an unknown language or random letters in a known script.
    """
    language = col("language")
    is_accepted = language["letters"] > 0
    if model.languages:
        allowed_languages = list(model.languages if languages is None else languages)
        is_accepted &= (language["score"] >= min_score) & language["lang"].isin(
            allowed_languages
        )
    return (
        identify_languages(_wrap_row_in_struct(documents, "text"), model)
        .filter(is_accepted)
        .select("row.*")
    )


def remove_duplicate_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines that duplicate earlier ones, and recompute ``n_chars`` if present.

    Documents that lose all their words are dropped. Those that had no words are left unchanged.
    """
    wrapped = documents.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    cleaned = deduplicate_lines(wrapped, threshold)
    cleaned = cleaned.filter((col("lines_kept") > 0) | (col("lines_removed") == 0))
    columns = {name: col("row")[name] for name in documents.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = length("text").cast(documents.schema["n_chars"].dataType)
    return cleaned.select([value.alias(name) for name, value in columns.items()])


def remove_near_duplicates(
    documents: DataFrame, lsh_config: LshConfig = LshConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, unchanged.

    If several rows share that id, keep the one whose text sorts last.
    """
    representatives = cluster_near_duplicates(documents, lsh_config).filter("kept")
    candidates = _wrap_row_in_struct(documents, "doc_id").join(
        representatives, "doc_id", "left_semi"
    )
    selected_row = max_by("row", coalesce("row.text", lit(""))).alias("row")
    return candidates.groupBy("doc_id").agg(selected_row).select("row.*")


def _wrap_row_in_struct(documents: DataFrame, column: str) -> DataFrame:
    """Select ``column`` and a ``row`` struct of all columns, avoiding operator name collisions."""
    return documents.select(column, struct("*").alias("row"))
