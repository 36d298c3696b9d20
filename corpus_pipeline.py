"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See the operators in :mod:`feedmart.llm` for how null,
empty and duplicate rows are handled. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from feedmart.llm import stages
from feedmart.llm.language import fit_language_model
from feedmart.llm.packing import assemble_sequences, pack, tokenize_and_split
from feedmart.llm.queries import TOKENIZER_FILE
from feedmart.llm.tasks import workspace
from feedmart.llm.tokens import resolve_tokenizer_path
from feedmart.session import build_session
from feedmart.sources.folders import Folder
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import table_path


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop low-scoring documents."""
    return stages.keep_matching_languages(docs, fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become empty."""
    return stages.remove_duplicate_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return stages.remove_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids`` and assign each a position in a sequence."""
    chunks = tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER_FILE)
    ).withColumn("ids_crc32", crc32("ids"))
    packed = pack(chunks)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per assembled sequence."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new or empty folder for the sequences")
    args = parser.parse_args(argv)
    spark = build_session()
    if Folder(spark, args.output).names():
        parser.error(f"{args.output} is not empty")
    assemble_sequences(run(spark, args.data)).write.parquet(args.output, mode="append")


if __name__ == "__main__":
    main()
