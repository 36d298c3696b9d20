"""NumPy and Arrow helpers for code that runs on executors.

Nested lists use Arrow's flat layout: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in order: ``code`` indexes ``distinct``, ``owner`` indexes the texts."""

    distinct: pa.Array
    code: np.ndarray
    owner: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. A null text produces no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_idx = pc.list_parent_indices(word_lists).to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    is_nonempty = codes != pc.index(encoded.dictionary, "").as_py()
    return EncodedWords(encoded.dictionary, codes[is_nonempty], text_idx[is_nonempty])


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all lines, with each line's text index and zero-based line number."""
    line_lists = pc.split_pattern(texts, "\n")
    text_idx = pc.list_parent_indices(line_lists).to_numpy()
    return (
        line_lists.flatten(),
        text_idx,
        np.arange(len(text_idx)) - line_lists.offsets.to_numpy()[text_idx],
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per string or binary value, with shape ``(2, n)``."""
    digests = b"".join(map(xxhash.xxh3_128_digest, as_list(values.cast(pa.binary()))))
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words in each text, split on ASCII whitespace."""
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def fast_word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a fast 32-bit hash of each byte range from its length and first and last eight bytes."""
    head, tail, lengths = _head_tail_length(data, starts, ends)
    combined = head * np.uint64(0xBF58476D1CE4E5B9) + tail + lengths
    return ((combined * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).view(np.int64)


def word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each full byte range. Each ``seed`` gives an independent hash.

    Nearly all words fit in 16 bytes and take the vectorized path. Longer ones need an xxhash call each.
    """
    head, tail, lengths = _head_tail_length(data, starts, ends)
    hashes = splitmix64(
        splitmix64(head + lengths * splitmix64(np.array([seed], np.uint64))) + tail
    )
    long_idx = np.flatnonzero(lengths > 16)
    buffer = memoryview(data)
    bounds = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    hashes[long_idx] = [
        xxhash.xxh3_64_intdigest(buffer[start:end], seed) for start, end in bounds
    ]
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 output function, which is a bijection."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive lists to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers modulo 2**64. An empty list sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and value of each element."""
    offsets = sizes_to_offsets(sizes)
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_idx]


def starts_run(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(starts_run(values)), len(values))


def chunk_slices(
    offsets: np.ndarray, max_size: int, max_lists: int | None = None
) -> Iterator[slice]:
    """Yield slices of lists with at most ``max_size`` elements. An oversized list gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        num_lists = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start
        )
        stop = start + max(1, min(num_lists, max_lists or num_lists))
        yield slice(start, stop)
        start = stop


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches already sorted by ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_run_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_run_start:
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def _head_tail_length(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first eight bytes, last eight bytes and length of each byte range as uint64."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), 0, (1,)
    )
    lengths = (ends - starts).view(np.uint64)
    mask = ~(~np.uint64(0) << np.minimum(lengths << np.uint64(3), np.uint64(64)))
    return (
        uint64_view[starts] & mask,
        uint64_view[np.maximum(starts, ends - 8)] & mask,
        lengths,
    )
