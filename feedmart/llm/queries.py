"""Queries that run each operator on a full table in a data directory. Large outputs are hashed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline_outer, length, lit, sha2, to_json

from feedmart.llm import bpe, search
from feedmart.llm.exact_dedup import exact_duplicates
from feedmart.llm.language import fit_language_model, identify_languages
from feedmart.llm.licences import scan_licences
from feedmart.llm.line_dedup import deduplicate_lines
from feedmart.llm.near_dedup import cluster_near_duplicates
from feedmart.llm.packing import pack, tokenize_and_split
from feedmart.llm.sharding import shard_documents
from feedmart.llm.tokens import TOKEN_ID_DTYPE, resolve_tokenizer_path
from feedmart.llm.url_filter import ALLOW, BLOCK, filter_pages
from feedmart.operators.frames import literal_dataframe, alias_columns
from feedmart.sources.scratch import materialize
from feedmart.sources.tables import table_path

# The same vocabulary in two formats.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Crawl policy rules, as (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(_texts(spark, data_dir))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 1,024-token sequences as possible."""
    pieces = tokenize_and_split(
        _texts(spark, data_dir), resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's licence statements, or one row of nulls if it has none."""
    return scan_licences(_texts(spark, data_dir)).select(
        "doc_id", inline_outer("licences")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(_texts(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(
        _read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(_texts(spark, data_dir), model).select(
        alias_columns(
            doc_id="doc_id",
            held_out=held_out,
            lang_pred="language.lang",
            score="language.score",
            spans=to_json("language.spans"),
        )
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = search.quantise(_read_table(spark, data_dir, "embeddings"))
    index = materialize(search.build_index(vectors))
    return search.search_top_k(index, vectors.filter(col("vec_id") % 20 == 0), k=20)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical up to whitespace and flag the one to keep per group."""
    return exact_duplicates(_texts(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and the decoded text."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return bpe.round_trip(_texts(spark, data_dir), vocabulary).select(
        alias_columns(
            doc_id="doc_id",
            n_tokens=(length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long"),
            ids_sha256=sha2("ids", 256),
            decoded_sha256=sha2("decoded", 256),
        )
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into 16 shards of nearly equal byte size, co-locating identical texts.

    ``law`` is the balancing metric. ``grown_shard`` is null, as adding a shard could move any row.
    """
    return shard_documents(_texts(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by applying the crawl policy to its URL and aliases."""
    rules = literal_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_pages(_read_table(spark, data_dir, "pages"), rules)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")
