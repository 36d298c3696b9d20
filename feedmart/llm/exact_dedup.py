"""Exact document deduplication by content-defined chunking, using only built-in Spark functions.

Text is shuffled once, as each task's distinct chunks, to detect hash collisions. After that, each
document is represented by its fingerprint (the ``recipe`` column): the list of its chunk IDs, which
is about 1/40 the size of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedmart.llm.tasks import workspace
from feedmart.operators.frames import alias_columns
from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
_SENTENCES_PER_CHUNK = 16
_MAX_CHUNK_BYTES = 8192


def exact_duplicates(documents: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Group documents whose ``text`` is identical after collapsing whitespace to single spaces.

    Returns ``doc_id``, ``keep_id`` (the group's smallest ID), ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalised text. Chunks are compared byte for byte, so neither hash
    collisions nor the choice of ``hash_bits`` affects the result.

    Null text is treated as empty, and there is no length limit. Rows with the same ID and
    normalised text count as one document and produce one output row. Null IDs sort last.
    """
    chunks = content_chunks(documents)
    chunks = chunks.withColumn(
        "hash", shiftrightunsigned(xxhash64("chunk"), 64 - hash_bits)
    )
    with workspace(documents.sparkSession, "recipes") as scratch:
        fingerprints = materialize(
            _document_fingerprints(chunks, scratch.save(_find_hash_collisions(chunks)))
        )
        groups = fingerprints.groupBy("recipe_hash", "recipe").agg(
            *alias_columns(keep_id=F.min("doc_id"), group_size=count("*"))
        )
        groups = materialize(groups.filter(col("group_size") > 1))
    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(fingerprints, groups, ["recipe_hash", "recipe"], "left").select(
        alias_columns(
            doc_id="doc_id",
            keep_id=keep_id,
            group_size=coalesce("group_size", lit(1)),
            kept=keep_id.eqNullSafe(col("doc_id")),
            text_sha256="text_sha256",
        )
    )


def content_chunks(documents: DataFrame) -> DataFrame:
    """Normalise each text and split it into content-defined chunks.

    Returns ``doc_id``, ``text_sha256``, ``position`` and the binary ``chunk``. Sentence hashes
    determine the boundaries, so an edit changes only the chunks it touches, and a passage is split
    the same way in every text that contains it. Every text produces at least one chunk.
    """
    normalised = regexp_replace(coalesce("text", lit("")), _IRREGULAR_SPACE, " ")
    texts = documents.select("doc_id", normalised.alias("text")).select(
        "doc_id",
        *alias_columns(text_sha256=sha2("text", 256), sentences=split("text", r"\."))
    )
    num_sentences = size("sentences")

    def get_sentence(index: Column) -> Column:
        return element_at("sentences", index)

    def is_chunk_boundary(index: Column) -> Column:
        return (index == num_sentences) | (
            xxhash64(get_sentence(index)) % _SENTENCES_PER_CHUNK == 0
        )

    def build_chunk(end: Column, position: Column) -> Column:
        start = coalesce(get("ends", position - 1), lit(0)) + 1
        body = concat_ws(".", transform(sequence(start, end), get_sentence))
        return concat(body, when(end < num_sentences, ".").otherwise("")).cast("binary")

    def split_oversized_chunk(chunk: Column) -> Column:
        last_byte = greatest(length(chunk), lit(1))
        starts = sequence(lit(1), last_byte, lit(_MAX_CHUNK_BYTES))
        return transform(
            starts, lambda start: substring(chunk, start, _MAX_CHUNK_BYTES)
        )

    texts = texts.withColumn(
        "ends", F.filter(sequence(lit(1), num_sentences), is_chunk_boundary)
    )
    chunks = flatten(transform(transform("ends", build_chunk), split_oversized_chunk))
    return texts.select(
        "doc_id", "text_sha256", posexplode(chunks).alias("position", "chunk")
    )


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Assign a ``variant`` index to distinct chunks that share a ``hash``, omitting the first."""
    chunks_by_hash = chunks.groupBy("hash").agg(collect_set("chunk").alias("chunks"))
    variants = posexplode(sort_array("chunks")).alias("variant", "chunk")
    collisions = chunks_by_hash.filter(size("chunks") > 1).select("hash", variants)
    return collisions.filter(col("variant") > 0)


def _document_fingerprints(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Build each document's fingerprint from the (hash, variant) pairs that uniquely identify chunks."""
    resolved_chunks = lookup_join(chunks, collisions, ["hash", "chunk"], "left")
    chunk_ref = struct("position", "hash", coalesce("variant", lit(0)).alias("variant"))
    refs_by_document = resolved_chunks.groupBy("doc_id", "text_sha256").agg(
        sort_array(collect_set(chunk_ref)).alias("steps")
    )
    fingerprint = struct(col("steps.hash"), col("steps.variant"))
    return refs_by_document.select(
        "doc_id",
        "text_sha256",
        *alias_columns(recipe=fingerprint, recipe_hash=xxhash64(fingerprint))
    )
