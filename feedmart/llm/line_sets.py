"""Frequency-ordered token sets and candidate filters for the line similarity join."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    least,
    posexplode,
    shiftright,
    struct,
)

from feedmart.llm import arrays
from feedmart.llm.jaccard import JaccardBounds
from feedmart.llm.tasks import map_groups, map_texts, share, text_chunk_slices
from feedmart.operators.frames import alias_columns
from feedmart.session import shuffle_partitions

# Each token flips one bit in its line's bitmap, so the Hamming distance between two bitmaps is a
# lower bound on the number of tokens that differ between the lines.
_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2")
_TOKEN_SET_SCHEMA = (
    "doc_id long, line long, size long, set_a long, set_b long, prefix array<int>, "
    + (", ".join(f"{name} long" for name in _BITMAP_COLUMNS))
)
_CANDIDATE_SCHEMA = (
    "doc_id long, line long, differing long, earlier_doc_id long, earlier_line long, "
    "has_others boolean"
)

# Counters and postings are small and numerous, so they are packed into binary blocks for shuffling.
_COUNTER_BLOCK_SCHEMA = "first long, counts binary"
_COUNTERS_PER_BLOCK = 2**9
_POSTING_DTYPE = np.dtype(
    [(name, "<i8") for name in ("doc_id", "line", *_BITMAP_COLUMNS)]
    + [(name, "<i4") for name in ("size", "position", "token")]
)
_POSTINGS_PER_BUCKET = 2**16

_COUNT_CHUNK_BYTES = 2**17
_PAIRS_PER_BATCH = 2**17
# Stop searching after this many candidates; the best of them is almost always a true match.
_CANDIDATE_LIMIT = 64


def token_counts(documents: DataFrame, num_counters: int) -> np.ndarray:
    """Estimate corpus-wide token frequencies using a fixed number of hashed counters.

    Hash collisions inflate the counts. This affects only performance, since the join is exact as
    long as all lines use the same token order.
    """

    def count_tokens(batches):
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch["text"], _COUNT_CHUNK_BYTES):
                data, offsets = arrays.to_bytes(batch["text"][chunk_slice])
                np.add.at(
                    counts,
                    _counter_index(
                        data, *arrays.word_bounds(data, offsets), num_counters
                    ),
                    1,
                )
        block_starts = np.arange(0, num_counters, _COUNTERS_PER_BLOCK)
        blocks = arrays.from_bytes(
            counts, np.append(block_starts, num_counters) * counts.itemsize
        )
        yield pa.record_batch(
            {"first": block_starts, "counts": blocks.cast(pa.binary())}
        )

    def merge_counts(batches):
        totals = {}
        for batch in batches:
            for start, block in zip(
                batch["first"].to_pylist(), arrays.as_list(batch["counts"])
            ):
                totals[start] = totals.get(start, 0) + np.frombuffer(block, np.int64)
        if totals:
            blocks = [block.tobytes() for block in totals.values()]
            yield pa.record_batch({"first": list(totals), "counts": blocks})

    partial_counts = documents.select("text").mapInArrow(
        count_tokens, _COUNTER_BLOCK_SCHEMA
    )
    counts = np.zeros(num_counters, np.float32)
    for start, block in (
        partial_counts.repartition("first")
        .mapInArrow(merge_counts, _COUNTER_BLOCK_SCHEMA)
        .collect()
    ):
        counts[start : start + _COUNTERS_PER_BLOCK] = np.frombuffer(block, np.int64)
    return counts


def distinct_token_sets(
    documents: DataFrame, counts: np.ndarray, jaccard: JaccardBounds
) -> DataFrame:
    """Return the earliest line per distinct token set, with its ``size``, ``prefix`` and bitmap.

    The prefix contains enough of the rarest tokens to guarantee that matching lines share one.
    Line numbers start at the document's ``first_line``.
    """
    broadcast_counts = share(documents.sparkSession, counts)

    def compute_features(batch):
        return _compute_set_features(batch, broadcast_counts.value, jaccard)

    # Each task deduplicates before the shuffle, so frequent lines add little shuffle data.
    row_number = F.row_number().over(
        Window.partitionBy("set_a", "set_b").orderBy("doc_id", "line")
    )
    lines = map_texts(documents, compute_features, _TOKEN_SET_SCHEMA).withColumn(
        "place", row_number
    )
    return lines.filter(col("place") == 1).drop("place", "set_a", "set_b")


def postings(token_sets: DataFrame) -> DataFrame:
    """Explode each line's prefix into one row per ``token``, with its ``position`` in the prefix."""
    return token_sets.select("*", posexplode("prefix").alias("position", "token")).drop(
        "prefix"
    )


def is_candidate_pair(later: Column, earlier: Column, jaccard: JaccardBounds) -> Column:
    """Check whether two posting structs for a token pass the length, positional and bitmap filters.

    Matching lines always pass on their first shared token.
    """
    size_sum = later["size"] + earlier["size"]
    hamming_distance = sum(
        bit_count(later[name].bitwiseXOR(earlier[name])) for name in _BITMAP_COLUMNS
    )
    remaining_tokens = [side["size"] - side["position"] for side in (later, earlier)]
    is_ordered = (earlier["doc_id"] < later["doc_id"]) | (
        (earlier["doc_id"] == later["doc_id"]) & (earlier["line"] < later["line"])
    )
    return is_ordered & jaccard.reached(
        least(*remaining_tokens, shiftright(size_sum - hamming_distance, 1)), size_sum
    )


def find_best_candidates(
    token_sets: DataFrame,
    num_postings: int,
    salts_per_token: Mapping[int, int],
    jaccard: JaccardBounds,
) -> DataFrame:
    """Return each line's best candidate, if any, among earlier lines that share a prefix token.

    ``has_others`` indicates whether other lines also passed the filters. The search for a posting
    stops once it has enough candidates, so a cluster of near-duplicates takes linear time.

    Postings are partitioned by token into small buckets, sized using ``num_postings``. Hot tokens
    are first salted according to ``salts_per_token``, and only postings with the same salt are
    compared.
    """
    num_buckets = max(
        num_postings // _POSTINGS_PER_BUCKET,
        8 * shuffle_partitions(token_sets.sparkSession),
    )
    hot_tokens = pa.array(list(salts_per_token), pa.int32())
    salt_counts = np.array([*salts_per_token.values(), 1], np.uint64)

    def bucket_postings(batches):
        return (
            _partition_postings(batch, hot_tokens, salt_counts, num_buckets)
            for batch in batches
        )

    def select_candidates(batch):
        yield _select_best_candidates(
            arrays.to_bytes(batch["postings"])[0].view(_POSTING_DTYPE), jaccard
        )

    posting_blocks = token_sets.mapInArrow(bucket_postings, "lot long, postings binary")
    candidate = struct("differing", "earlier_doc_id", "earlier_line")
    has_others = bool_or("has_others") | (F.min(candidate) != F.max(candidate))
    return (
        map_groups(posting_blocks, "lot", select_candidates, _CANDIDATE_SCHEMA)
        .groupBy("doc_id", "line")
        .agg(*alias_columns(best=F.min(candidate), has_others=has_others))
        .select(
            "doc_id", "line", "best.earlier_doc_id", "best.earlier_line", "has_others"
        )
    )


def _counter_index(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, num_counters: int
) -> np.ndarray:
    return (arrays.fast_word_hashes(data, start, end) * num_counters) >> 32


def _ranked_tokens(lines: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each token's line index and rank in the batch (rarest first), plus two hashes per rank."""
    data, offsets = arrays.to_bytes(lines)
    start, end = arrays.word_bounds(data, offsets)
    token_to_line = np.repeat(
        np.arange(len(lines)), np.diff(np.searchsorted(start, offsets))
    )
    token_hashes = arrays.word_hashes(data, start, end)
    hash_order = np.argsort(token_hashes)
    run_offsets = arrays.run_offsets(token_hashes[hash_order])
    token_hashes, start, end = (
        column[hash_order[run_offsets[:-1]]] for column in (token_hashes, start, end)
    )

    # Quantise frequencies into bins a few percent wide to sort in linear time. Hashes break ties.
    frequencies = counts[_counter_index(data, start, end, len(counts))]
    frequency_order = np.argsort(
        (frequencies.view(np.uint32) >> 18).astype(np.uint16), kind="stable"
    )
    rank = np.empty_like(frequency_order)
    rank[frequency_order] = np.arange(len(rank))
    hash_pairs = np.stack(
        [token_hashes, arrays.word_hashes(data, start, end, seed=1)]
    ).view(np.int64)
    return (
        token_to_line[hash_order],
        np.repeat(rank, np.diff(run_offsets)),
        hash_pairs.take(frequency_order, axis=1),
    )


def _compute_set_features(
    batch: pa.RecordBatch, counts: np.ndarray, jaccard: JaccardBounds
) -> list:
    lines, line_to_text, line_numbers = arrays.split_lines(batch["text"])
    token_to_line, rank, hash_pairs = _ranked_tokens(lines, counts)
    line_token_keys = np.sort((token_to_line << 32) | rank)
    line_token_keys = line_token_keys[arrays.starts_run(line_token_keys)]
    token_ranks = line_token_keys & 0xFFFFFFFF
    offsets = arrays.run_offsets(line_token_keys >> 32)
    starts, set_sizes = offsets[:-1], np.diff(offsets)
    line_idx = line_token_keys[starts] >> 32

    prefix_sizes = set_sizes - jaccard.smallest_partner(set_sizes) + 1
    # Tokens whose 32-bit hashes collide share a posting list, which only adds extra candidates.
    prefix_tokens = hash_pairs[0].astype(np.int32)[
        token_ranks[arrays.expand_ranges(starts, prefix_sizes)[1]]
    ]
    column_idx, bit_idx = np.divmod(hash_pairs[1] % (64 * len(_BITMAP_COLUMNS)), 64)
    bit_masks = [
        np.where(column_idx == index, 1 << bit_idx, 0)
        for index in range(len(_BITMAP_COLUMNS))
    ]
    return [
        batch["doc_id"].take(line_to_text[line_idx]),
        batch["first_line"].to_numpy()[line_to_text[line_idx]] + line_numbers[line_idx],
        set_sizes,
        *(np.add.reduceat(hashes[token_ranks], starts) for hashes in hash_pairs),
        pa.ListArray.from_arrays(arrays.sizes_to_offsets(prefix_sizes), prefix_tokens),
        *(np.bitwise_xor.reduceat(mask[token_ranks], starts) for mask in bit_masks),
    ]


def _partition_postings(
    lines: pa.RecordBatch,
    hot_tokens: pa.Array,
    salt_counts: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Pack postings into one block per bucket. The last ``salt_counts`` entry is for non-hot tokens."""
    line_records = np.zeros(len(lines), _POSTING_DTYPE)
    for name in ("doc_id", "line", "size", *_BITMAP_COLUMNS):
        line_records[name] = lines[name].to_numpy()
    line_idx, position = arrays.expand_ranges(
        0, lines["prefix"].value_lengths().to_numpy()
    )
    tokens = lines["prefix"].flatten()
    num_salts = salt_counts[pc.index_in(tokens, hot_tokens).fill_null(-1).to_numpy()]
    salt = (
        arrays.splitmix64(line_records["doc_id"] + line_records["line"])[line_idx]
        % num_salts
    )
    tokens = tokens.to_numpy() ^ salt.astype(np.int32)

    bucket_ids, order = _sort_with_indices(
        tokens.view(np.uint32) % np.uint32(num_buckets)
    )
    sorted_postings = line_records.take(line_idx[order])
    bucket_offsets = arrays.run_offsets(bucket_ids)
    sorted_postings["position"], sorted_postings["token"] = (
        position[order],
        tokens[order],
    )
    blocks = arrays.from_bytes(
        sorted_postings.view(np.uint8), bucket_offsets * _POSTING_DTYPE.itemsize
    )
    return pa.record_batch(
        {"lot": bucket_ids[bucket_offsets[:-1]], "postings": blocks.cast(pa.binary())}
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort((keys.astype(np.int64) << 31) | np.arange(len(keys)))
    return packed >> 31, packed & (2**31 - 1)


def _select_best_candidates(batch: np.ndarray, jaccard: JaccardBounds) -> list:
    # Sort by token and set size so that the candidates allowed by the length filter and the
    # probe posting's position form a contiguous range.
    batch = batch.take(
        np.argsort((batch["token"].astype(np.int64) << 32) + batch["size"])
    )
    token_base = np.cumsum(arrays.starts_run(batch["token"])) << 40
    doc_id, line, size, *bitmap = (
        batch[name].astype(np.int64)
        for name in ("doc_id", "line", "size", *_BITMAP_COLUMNS)
    )
    remaining_tokens = size - batch["position"]
    next_candidate = np.searchsorted(
        token_base + size, token_base + jaccard.smallest_partner(size)
    )
    end = np.searchsorted(
        token_base + size,
        token_base + jaccard.largest_partner(size, remaining_tokens),
        "right",
    )

    candidate_counts = np.zeros(len(batch), np.int64)
    best = np.full(len(batch), np.iinfo(np.int64).max)
    while len(
        active := np.flatnonzero(
            (next_candidate < end) & (candidate_counts < _CANDIDATE_LIMIT)
        )
    ):
        pair_counts = np.minimum(
            (end - next_candidate)[active], 1 + _PAIRS_PER_BATCH // len(active)
        )
        active_idx, candidate = arrays.expand_ranges(
            next_candidate[active], pair_counts
        )
        next_candidate[active] += pair_counts
        probe = active[active_idx]

        can_match = jaccard.reached(
            remaining_tokens[candidate], size[probe] + size[candidate]
        )
        probe, candidate = probe[can_match], candidate[can_match]
        size_sum = size[probe] + size[candidate]
        hamming_distance = sum(
            np.bitwise_count((x[probe] ^ x[candidate]).view(np.uint64)) for x in bitmap
        )
        same_document = doc_id[candidate] == doc_id[probe]
        is_earlier = np.where(
            same_document,
            line[candidate] < line[probe],
            doc_id[candidate] < doc_id[probe],
        )
        passed = is_earlier & jaccard.reached(
            (size_sum - hamming_distance) // 2, size_sum
        )
        np.add.at(candidate_counts, probe[passed], 1)
        np.minimum.at(
            best,
            probe[passed],
            (hamming_distance[passed].astype(np.int64) << 32) | candidate[passed],
        )

    probe = np.flatnonzero(candidate_counts)
    hamming_distance, candidate = best[probe] >> 32, best[probe] & 0xFFFFFFFF
    return [
        doc_id[probe],
        line[probe],
        hamming_distance,
        doc_id[candidate],
        line[candidate],
        candidate_counts[probe] > 1,
    ]
