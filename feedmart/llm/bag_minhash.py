"""Word shingle multisets and their BagMinHash signatures (Ertl, 2018).

Weights are counts, so the discrete weight levels are 1, 2, 3 and so on. Each level of each shingle
has its own Poisson process of rate 1, and each point is assigned to one signature slot. A slot
keeps the earliest point among the levels present in a text. Two texts match in a slot if and only
if the earliest point across both comes from a level they share. The probability of a match is
their weighted Jaccard similarity.

Levels are not enumerated individually. A range of levels is treated as one higher-rate process,
which is bisected only if its first point is early enough to affect the signature.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm import arrays
from feedmart.llm.tasks import CHUNK_ROWS

# Reserve the high bits for the text index, so that a single sort orders a whole chunk.
_SHINGLE_BITS = 63 - (CHUNK_ROWS - 1).bit_length()
# Times are integer ticks, so a point's arrival time does not depend on summation order.
_TICKS_PER_UNIT = 2**40
_INFINITE_TIME = np.iinfo(np.int64).max
# Keep batches small: even the shortest text draws about eight points per slot.
_TEXTS_PER_BATCH = 64


class ShingleBags(NamedTuple):
    """The distinct shingles of each text, sorted by hash, with their counts."""

    shingle: np.ndarray
    count: np.ndarray
    offsets: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the number of shingles in each text, including duplicates."""
        return arrays.segment_sums(self.count, self.offsets)

    def fingerprints(self) -> list[np.ndarray]:
        """Return two 64-bit hashes per text. Equal multisets have equal hashes."""
        hashes = (arrays.splitmix64(self.shingle), arrays.splitmix64(~self.shingle))
        return [
            arrays.segment_sums(x.view(np.int64) * self.count, self.offsets)
            for x in hashes
        ]

    def overlap(self, left_idx: int, right_idx: int) -> int:
        """Return the multiset intersection size of two texts. Both must have shingles."""
        left, right = (
            slice(self.offsets[i], self.offsets[i + 1]) for i in (left_idx, right_idx)
        )
        left_hashes = self.shingle[left]
        right_hashes = self.shingle[right]
        pos = left_hashes[:-1].searchsorted(right_hashes)
        return int(
            np.minimum(self.count[left][pos], self.count[right])
            @ (left_hashes[pos] == right_hashes)
        )


def shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Build lowercase ``width``-word shingles for a chunk of texts. A shorter text is one shingle."""
    data, text_offsets = arrays.to_bytes(pc.utf8_lower(texts))
    word_starts, word_ends = arrays.word_bounds(data, text_offsets)
    num_words = np.diff(np.searchsorted(word_starts, text_offsets))

    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = arrays.sizes_to_offsets(num_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.expand_ranges(starts[:-1], num_words)[1]] = arrays.word_hashes(
        data, word_starts, word_ends
    )
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[shift : shift - width]
    text_idx, pos = arrays.expand_ranges(
        starts[:-1], np.maximum(num_words - width + 1, num_words > 0)
    )

    keys = (hashes[pos] >> np.uint64(64 - _SHINGLE_BITS)).view(np.int64) | (
        text_idx << _SHINGLE_BITS
    )
    keys.sort()
    runs = arrays.run_offsets(keys)
    keys = keys[runs[:-1]]
    offsets = np.searchsorted(keys >> _SHINGLE_BITS, np.arange(len(texts) + 1))
    return ShingleBags(keys & (2**_SHINGLE_BITS - 1), np.diff(runs), offsets)


def minhash_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return a row of 16-bit values per text. The fraction of matching slots estimates similarity."""
    weights = bags.weights()
    min_times = np.full((len(weights), num_slots), _INFINITE_TIME)
    # About 95% of texts fill every slot within this horizon. The rest retry with a longer one.
    horizon = (
        _TICKS_PER_UNIT * num_slots * (math.log(num_slots) + 3) / np.maximum(weights, 1)
    ).astype(np.int64)
    for start in range(0, len(weights), _TEXTS_PER_BATCH):
        pending = start + np.flatnonzero(weights[start : start + _TEXTS_PER_BATCH])
        while len(pending):
            range_idx, pos = arrays.expand_ranges(
                bags.offsets[pending], np.diff(bags.offsets)[pending]
            )
            levels = _levels_within_horizon(
                pending[range_idx], bags.shingle[pos], bags.count[pos], horizon
            )
            _record_points(min_times, *levels, horizon)
            pending = pending[min_times[pending].max(axis=1) > horizon[pending]]
            horizon[pending] += horizon[pending] // 2
    return (arrays.splitmix64(min_times) >> np.uint64(48)).astype("<u2")


def _levels_within_horizon(text_idx, shingle, count, horizon) -> list[np.ndarray]:
    """Return the text index, seed and first arrival time of levels with a point within the horizon."""
    # Most shingles occur once, so the top of the hierarchy is pre-split into level 1 and
    # the ranges (1, 2], (2, 4], (4, 8] and so on.
    seed = arrays.splitmix64(shingle)
    time = _waiting_time(seed)
    in_horizon = time <= horizon[text_idx]
    levels = [(text_idx[in_horizon], seed[in_horizon], time[in_horizon])]

    repeated = np.flatnonzero(count > 1)
    range_idx, exponent = arrays.expand_ranges(0, np.frexp(count[repeated] - 1)[1])
    shingle_idx, low, high = repeated[range_idx], 1 << exponent, 2 << exponent
    time = _waiting_time(_level_seed(shingle[shingle_idx], low, high)) // (high - low)
    while len(shingle_idx):
        is_active = (time <= horizon[text_idx[shingle_idx]]) & (
            low < count[shingle_idx]
        )
        seed = _level_seed(shingle[shingle_idx], low, high)
        is_leaf, needs_split = is_active & (high - low == 1), is_active & (
            high - low > 1
        )
        levels.append((text_idx[shingle_idx[is_leaf]], seed[is_leaf], time[is_leaf]))

        # Assign the first point to a random half. The other half's first point arrives later.
        shingle_idx, low, high, time, seed = (
            x[needs_split] for x in (shingle_idx, low, high, time, seed)
        )
        half = (high - low) // 2
        in_upper = (seed & np.uint64(1)).astype(np.int64)
        chosen_low = low + in_upper * half
        other_low = low + (1 - in_upper) * half
        other_time = (
            time
            + _waiting_time(
                _level_seed(shingle[shingle_idx], other_low, other_low + half)
            )
            // half
        )
        shingle_idx, time = np.tile(shingle_idx, 2), np.concatenate([time, other_time])
        low = np.concatenate([chosen_low, other_low])
        high = low + np.tile(half, 2)
    return [np.concatenate(column) for column in zip(*levels)]


def _record_points(min_times, text_idx, seed, time, horizon) -> None:
    """Generate each level's points up to the horizon, updating ``min_times`` in place."""
    num_slots = min_times.shape[1]

    def update_slots(rows, random_bits, times):
        slots = ((random_bits.view(np.int64) & 0xFFFFFF) * num_slots) >> 24
        np.minimum.at(min_times.reshape(-1), rows * num_slots + slots, times)

    update_slots(text_idx, seed, time)
    counter = seed.view(np.int64)
    while len(text_idx):
        num_draws = (horizon[text_idx] - time) // _TICKS_PER_UNIT + 1
        level_idx, draw_ids = arrays.expand_ranges(counter, num_draws)
        random_bits = arrays.splitmix64(draw_ids)
        elapsed = arrays.sizes_to_offsets(_waiting_time(random_bits))
        offsets = arrays.sizes_to_offsets(num_draws)
        times = elapsed[1:] + (time - elapsed[offsets[:-1]])[level_idx]
        update_slots(text_idx[level_idx], random_bits, times)
        time = times[offsets[1:] - 1]
        in_horizon = time <= horizon[text_idx]
        text_idx = text_idx[in_horizon]
        time = time[in_horizon]
        counter = (counter + num_draws)[in_horizon]


def _level_seed(shingle: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return arrays.splitmix64(
        shingle.view(np.uint64) ^ arrays.splitmix64((low << 32) + high)
    )


def _waiting_time(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 random bits to exponential waiting times of rate 1, in ticks."""
    uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
    return (np.log(uniform) * -_TICKS_PER_UNIT).astype(np.int64)
