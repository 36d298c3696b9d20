"""Near-duplicate clustering with BagMinHash, LSH banding and weighted Jaccard verification.

Documents whose signatures match on a whole band share a bucket. Buckets are split into tiles of
bounded size, and all comparisons run within a tile: first on signatures, then on the texts of the
few documents that remain in a candidate pair. A tile emits only the edges that merge separate
components, so candidate pairs are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from feedmart.llm import arrays
from feedmart.llm.bag_minhash import ShingleBags, shingle_bags, minhash_signatures
from feedmart.llm.components import components
from feedmart.llm.jaccard import JaccardBounds
from feedmart.llm.tasks import (
    map_groups,
    map_texts,
    sanitize_utf8,
    text_chunk_slices,
    workspace,
)
from feedmart.operators.frames import alias_columns
from feedmart.operators.prefilter import prefilter_by_keys
from feedmart.operators.skew import lookup_join
from feedmart.sources.scratch import Scratch, materialize

_BAG_KEY = ["bag_a", "bag_b"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SIGNATURE_SCHEMA = (
    "doc_id long, text_hash long, bag_a long, bag_b long, weight long, signature binary"
)
# Within a tile, documents with the same ``label`` are already connected. Those on ``side`` 0 are
# compared with each other, and those on side 1 with those on side -1. A pair is only checked in
# the first ``chances`` bands on which it matches.
_TILE_SCHEMA = (
    "tile long, band int, side int, chances int, label long, "
    "doc_id long, text_hash long, weight long, signature binary"
)
_TILE_COLUMNS = [column.split()[0] for column in _TILE_SCHEMA.split(", ")]

_PAIRS_PER_BATCH = 2**15
# Skip verification when a pair's signature match count is more than this many standard deviations
# below the count expected at the threshold.
_MAX_STD_DEVIATIONS = 4.5


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares a bucket with probability ``1 - (1 - s**rows)**bands``. With
    the defaults, that is 0.99995 at the threshold. The two tile sizes bound a task's memory and do
    not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    tile_documents: int = 2048
    tile_shingles: int = 2**21


def cluster_near_duplicates(
    documents: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Assign each ``doc_id`` to a near-duplicate cluster, identified by its smallest id.

    Returns ``doc_id``, ``class_id`` and ``kept``, which is true when the two ids are equal. Two
    texts share an edge if the weighted Jaccard similarity of their lower-cased word shingle
    multisets reaches the threshold. Clusters are the connected components of that graph.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts form one
    cluster. Text length is unlimited. Rows with the same id are treated as one document, which can
    match on any of its texts. Rows with a null id are dropped.
    """
    texts = documents.filter(col("doc_id").isNotNull()).select(
        alias_columns(
            doc_id=col("doc_id").cast("long"), text_hash=xxhash64("text"), text="text"
        )
    )
    with workspace(documents.sparkSession, "near-copies") as scratch:
        signatures = scratch.save(_compute_signatures(texts, config))
        duplicates = scratch.save(_find_exact_duplicates(signatures))
        distinct = signatures.filter(col("weight") > 0).join(
            duplicates, _DOCUMENT_KEY, "left_anti"
        )
        distinct = scratch.save(distinct.drop(*_BAG_KEY).distinct())
        edge_finder = _EdgeFinder(distinct, texts, config, scratch)
        clusters = edge_finder.classes(duplicates.select("doc_id", "original")).toDF(
            "doc_id", "class_id"
        )

        ids = signatures.select("doc_id").distinct().join(clusters, "doc_id", "left")
        class_id = coalesce("class_id", "doc_id")
        return materialize(
            ids.select(
                "doc_id",
                *alias_columns(class_id=class_id, kept=class_id == col("doc_id")),
            )
        )


def _compute_signatures(texts: DataFrame, config: LshConfig) -> DataFrame:
    num_hashes = config.bands * config.rows

    def hash_batch(batch):
        bags = shingle_bags(batch["text"], config.shingle_words)
        signatures = arrays.from_bytes(
            minhash_signatures(bags, num_hashes),
            np.arange(len(batch) + 1) * 2 * num_hashes,
        )
        return (
            batch["doc_id"],
            batch["text_hash"],
            *bags.fingerprints(),
            bags.weights(),
            signatures,
        )

    return map_texts(
        texts.withColumn("text", sanitize_utf8("text")), hash_batch, _SIGNATURE_SCHEMA
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map documents with identical shingle multisets to the lowest-id one, their ``original``."""
    originals = signatures.groupBy(_BAG_KEY).agg(
        *alias_columns(original=F.min("doc_id"), last=F.max("doc_id"))
    )
    originals = originals.filter(col("original") < col("last")).drop("last")
    duplicates = lookup_join(
        signatures.select(*_BAG_KEY, *_DOCUMENT_KEY), originals, _BAG_KEY
    )
    return duplicates.filter(col("doc_id") != col("original")).drop(*_BAG_KEY)


class _EdgeFinder:
    """Finds candidate edges from materialised ``signatures`` and verifies them on ``texts``."""

    def __init__(
        self,
        signatures: DataFrame,
        texts: DataFrame,
        config: LshConfig,
        scratch: Scratch,
    ):
        self._signed = signatures
        self._texts = texts
        self._banding = config
        self._scratch = scratch

    def classes(self, known_edges: DataFrame) -> DataFrame:
        """Return the connected components of ``known_edges`` and all verified edges."""
        is_split = col("pieces") > 1
        members, split_count = self._scratch.save_measured(
            self._members(), count_if(is_split)
        )
        tile_columns = {
            "tile": xxhash64("bucket", _salt("pieces")),
            "label": col("doc_id"),
            "side": lit(0),
            # Each band salts a large bucket differently, so a second connects the first's tiles.
            "chances": when(is_split, 2).otherwise(1),
        }
        edges = self._links(members.withColumns(tile_columns))
        clusters = components(known_edges.union(edges), self._scratch)
        if not split_count:
            return clusters
        edges = self._links(self._across_pieces(members.filter(is_split), clusters))
        return components(clusters.union(edges), self._scratch)

    def _members(self) -> DataFrame:
        """Return the documents in each ``bucket`` of two or more, with its number of ``pieces``."""
        band_bytes = 2 * self._banding.rows
        band = explode(sequence(lit(0), lit(self._banding.bands - 1)))
        band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
        banded = self._signed.withColumn("band", band).withColumn(
            "bucket", xxhash64("band", band_values)
        )
        buckets = banded.groupBy("bucket").agg(
            *alias_columns(size=count("*"), pieces=self._pieces())
        )
        shared_buckets = self._scratch.save(
            buckets.filter(col("size") > 1).drop("size")
        )
        prefiltered = prefilter_by_keys(
            banded.drop("signature"), shared_buckets, ["bucket"]
        )
        return lookup_join(self._scratch.save(prefiltered), shared_buckets, "bucket")

    def _pieces(self) -> Column:
        by_count = count("*") / self._banding.tile_documents
        by_weight = F.sum("weight") / self._banding.tile_shingles
        return least(ceil(greatest(by_count, by_weight)), count("*"))

    def _across_pieces(self, members: DataFrame, clusters: DataFrame) -> DataFrame:
        """Build tiles comparing a whole split bucket with members outside its largest cluster."""
        members = self._scratch.save(
            members.join(clusters.toDF("doc_id", "label"), "doc_id", "left").withColumn(
                "label", coalesce("label", "doc_id")
            )
        )
        sizes = members.groupBy("bucket", "label").count()
        largest_cluster = F.max(struct("count", "label"))["label"].alias("label")
        remaining = lookup_join(
            members,
            sizes.groupBy("bucket").agg(largest_cluster),
            ["bucket", "label"],
            "left_anti",
        )
        remaining = self._scratch.save(remaining)
        part_counts = self._scratch.save(
            remaining.groupBy("bucket").agg(self._pieces().alias("parts"))
        )

        def assign_tiles(
            df: DataFrame, side: int, piece: Column, part: Column
        ) -> DataFrame:
            salted = lookup_join(df, part_counts, "bucket").select(
                "*", *alias_columns(piece=piece, part=part)
            )
            tile = xxhash64("bucket", "piece", "part")
            return salted.withColumns(
                {"tile": tile, "side": lit(side), "chances": lit(1)}
            )

        member_tiles = assign_tiles(
            members, 1, _salt("pieces"), _explode_salts("parts")
        )
        return member_tiles.unionByName(
            assign_tiles(remaining, -1, _explode_salts("pieces"), _salt("parts"))
        )

    def _links(self, tiled: DataFrame) -> DataFrame:
        config = self._banding

        def filter_candidates(tiles):
            yield tiles.filter(_has_candidate(tiles, config)).columns

        def verify_edges(tiles):
            tile_offsets = arrays.run_offsets(tiles["tile"].to_numpy())
            shingle_offsets = arrays.sizes_to_offsets(tiles["weight"].to_numpy())[
                tile_offsets
            ]
            for chunk in arrays.chunk_slices(shingle_offsets, config.tile_shingles):
                yield _verified_edges(
                    tiles[tile_offsets[chunk.start] : tile_offsets[chunk.stop]], config
                )

        signatures = (
            tiled.drop("weight").join(self._signed, _DOCUMENT_KEY).select(_TILE_COLUMNS)
        )
        candidates = self._scratch.save(
            map_groups(signatures, "tile", filter_candidates, _TILE_SCHEMA)
        )
        texts = prefilter_by_keys(self._texts, candidates, ["doc_id"]).dropDuplicates(
            _DOCUMENT_KEY
        )
        with_text = candidates.join(texts, _DOCUMENT_KEY).withColumn(
            "text", sanitize_utf8("text")
        )
        return map_groups(with_text, "tile", verify_edges, "doc_id long, original long")


def _salt(pieces: str) -> Column:
    return pmod(xxhash64("doc_id", "bucket"), col(pieces))


def _explode_salts(pieces: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(pieces) - 1))


def _candidate_pairs(
    tiles: pa.RecordBatch, config: LshConfig, group_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of candidate pairs as row indices, with their signature match counts.

    Rows with the same value in ``group_ids`` are not compared. The caller may update ``group_ids``
    in place between batches.
    """
    tile, band, side, max_attempts, label, weight = (
        tiles[name].to_numpy()
        for name in ("tile", "band", "side", "chances", "label", "weight")
    )
    signatures = (
        arrays.to_bytes(tiles["signature"])[0].view("<u2").reshape(len(tiles), -1)
    )
    expected = signatures.shape[1] * config.threshold
    min_matches = expected - _MAX_STD_DEVIATIONS * math.sqrt(
        expected * (1 - config.threshold)
    )
    jaccard = JaccardBounds(config.threshold)

    offsets = arrays.run_offsets(tile)
    next_row = np.arange(1, len(tiles) + 1)
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - next_row
    for chunk in arrays.chunk_slices(
        arrays.sizes_to_offsets(pair_counts), _PAIRS_PER_BATCH
    ):
        left, right = arrays.expand_ranges(next_row[chunk], pair_counts[chunk])
        left += chunk.start
        groups_differ = group_ids[left] != group_ids[right]
        left = left[groups_differ]
        right = right[groups_differ]
        min_weight = np.minimum(weight[left], weight[right])
        total_weight = weight[left] + weight[right]
        eligible = (side[left] == -side[right]) & (label[left] != label[right])
        eligible &= jaccard.reached(min_weight, total_weight)
        left, right = left[eligible], right[eligible]

        matches = signatures[left] == signatures[right]
        match_counts = np.count_nonzero(matches, axis=1)
        similar = np.flatnonzero(match_counts >= min_matches)
        shared_bands = (
            matches[similar].reshape(-1, config.bands, config.rows).all(axis=2)
        )
        earlier_bands = shared_bands & (
            np.arange(config.bands) < band[left[similar], None]
        )
        selected = similar[
            np.count_nonzero(earlier_bands, axis=1) < max_attempts[left[similar]]
        ]
        yield np.stack(
            [left[selected], right[selected], match_counts[selected]]
        ).astype(np.int32)


def _has_candidate(tiles: pa.RecordBatch, config: LshConfig) -> np.ndarray:
    """Return a mask of the rows that belong to at least one candidate pair."""
    group_ids = np.arange(1, len(tiles) + 1)
    for left, right, _ in _candidate_pairs(tiles, config, group_ids):
        group_ids[left] = group_ids[right] = 0
    return group_ids == 0


def _verified_edges(tiles: pa.RecordBatch, config: LshConfig) -> list[np.ndarray]:
    """Verify pairs, most similar first, and link each label to the smallest in its component."""
    texts = tiles["text"]
    bag_chunks = [
        shingle_bags(texts[chunk], config.shingle_words)
        for chunk in text_chunk_slices(texts)
    ]
    bags = ShingleBags(
        np.concatenate([chunk.shingle for chunk in bag_chunks]),
        np.concatenate([chunk.count for chunk in bag_chunks]),
        arrays.sizes_to_offsets(
            np.concatenate([np.diff(chunk.offsets) for chunk in bag_chunks])
        ),
    )
    jaccard = JaccardBounds(config.threshold)
    weight = tiles["weight"].to_pylist()
    labels, first_row, group_ids = np.unique(
        tiles["label"].to_numpy(), return_index=True, return_inverse=True
    )
    members: list[list[int]] = [[] for _ in labels]
    for row, group_id in enumerate(group_ids.tolist()):
        members[group_id].append(row)

    for pairs in _candidate_pairs(tiles, config, group_ids):
        for left, right, _ in pairs[:, np.argsort(-pairs[2])].T.tolist():
            if group_ids[left] != group_ids[right] and jaccard.reached(
                bags.overlap(left, right), weight[left] + weight[right]
            ):
                smaller, larger = sorted(
                    (members[group_ids[left]], members[group_ids[right]]), key=len
                )
                group_ids[smaller] = group_ids[larger[0]]
                larger += smaller
    min_labels = labels.copy()
    np.minimum.at(min_labels, group_ids[first_row], labels)
    min_labels = min_labels[group_ids[first_row]]
    return [labels[labels != min_labels], min_labels[labels != min_labels]]
