"""A fixed-capacity cache of per-word results, backed by flat arrays.

An entry uses a quarter of the memory it would in a dictionary, and lookups are vectorised over a
whole batch of words.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm import arrays

_BYTES_PER_STRING = 16
# Longer words are not cached: they rarely repeat and would displace many words that do.
_MAX_WORD_BYTES = 32


class WordCache:
    """Cache of byte strings for up to ``capacity`` words, at 48 bytes per word. Cleared when full.

    Lookups compare the stored word too, so a hash collision never returns the wrong result.
    """

    def __init__(self, capacity: int):
        self._entry_in_slot = np.full(2 * capacity, -1, np.int32)
        self._words = _ByteStringBuffer(capacity)
        self._results = _ByteStringBuffer(capacity)

    def lookup(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return results for the distinct ``words``, calling ``compute`` on the cache misses."""
        data, offsets = arrays.to_bytes(words)
        slots = (
            arrays.fast_word_hashes(data, offsets[:-1], offsets[1:])
            * len(self._entry_in_slot)
        ) >> 32
        indices = self._entry_in_slot[slots]
        indices = pa.array(indices, mask=indices < 0)
        is_miss = pc.not_equal(self._words.take(indices), words).fill_null(True)
        results = pc.replace_with_mask(
            self._results.take(indices), is_miss, compute(words.filter(is_miss))
        )
        should_cache = is_miss.to_numpy(zero_copy_only=False) & (
            np.diff(offsets) <= _MAX_WORD_BYTES
        )
        self._remember(
            slots[should_cache],
            words.filter(should_cache),
            results.filter(should_cache),
        )
        return results

    def _remember(self, slots: np.ndarray, words: pa.Array, results: pa.Array) -> None:
        if self._words.has_room(words) and self._results.has_room(results):
            self._entry_in_slot[slots] = self._words.count + np.arange(len(words))
            self._words.extend(words)
            self._results.extend(results)
        else:
            self._entry_in_slot.fill(-1)
            self._words.count = self._results.count = 0


class _ByteStringBuffer:
    """A preallocated buffer of byte strings that supports in-place appends."""

    def __init__(self, capacity: int):
        self.count = 0
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._data = np.empty(capacity * _BYTES_PER_STRING, np.uint8)

    def take(self, indices: pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        stored = pa.Array.from_buffers(pa.binary(), self.count, buffers)
        return stored.take(indices).cast(pa.large_binary())

    def has_room(self, strings: pa.Array) -> bool:
        required_bytes = int(self._offsets[self.count]) + len(
            arrays.to_bytes(strings)[0]
        )
        return self.count + len(strings) < len(self._offsets) and required_bytes <= len(
            self._data
        )

    def extend(self, strings: pa.Array) -> None:
        data, offsets = arrays.to_bytes(strings)
        used_bytes = int(self._offsets[self.count])
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(strings)
