"""Batched Viterbi decoding of word sequences with a constant penalty for switching labels."""

import numpy as np

from feedmart.llm import arrays

_LANE_WORDS = 64


def decode_spans(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span on each text's highest-scoring path, in order.

    Word ``i`` has the integer score ``scores[word_ids[i], label]``. ``offsets`` delimits the texts.
    """
    lengths = np.diff(offsets)
    lane_offsets = arrays.sizes_to_offsets(-(-lengths // _LANE_WORDS))
    text_starts = lane_offsets[:-1] * _LANE_WORDS
    # Pad each text to a whole number of lanes with a word that scores the same for all labels.
    padded = np.full(lane_offsets[-1] * _LANE_WORDS, len(scores))
    padded[arrays.expand_ranges(text_starts, lengths)[1]] = word_ids
    label_scores = np.ascontiguousarray(np.pad(scores, ((0, 1), (0, 0))).T)
    relative_scores = _forward_pass(
        label_scores, padded.reshape(-1, _LANE_WORDS), lane_offsets, penalty
    )

    # Backtrack: a span starts just after the last word where its label trailed the best label by
    # more than the penalty, so that switching scored higher.
    switches = np.append(-1, np.flatnonzero(relative_scores < -penalty))
    active_texts = np.flatnonzero(lengths)
    span_ends = text_starts[active_texts] + lengths[active_texts] - 1
    start_labels = np.full(len(word_ids), -1)
    while len(active_texts):
        labels = relative_scores[:, span_ends].argmax(axis=0)
        row_offsets = labels * len(padded)
        span_ends = (
            switches[np.searchsorted(switches, row_offsets + span_ends) - 1]
            - row_offsets
        )
        words_before = np.maximum(span_ends + 1 - text_starts[active_texts], 0)
        start_labels[offsets[active_texts] + words_before] = labels
        active_texts = active_texts[words_before > 0]
        span_ends = span_ends[words_before > 0]
    span_starts = np.flatnonzero(start_labels >= 0)
    return span_starts, start_labels[span_starts]


def _forward_pass(
    label_scores, lanes: np.ndarray, lane_offsets: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each label and word, relative to that word's best label.

    Lanes (fixed-size blocks of words) are processed in parallel, each initially as if it started a
    text. A lane is recomputed if its initial state differs from the previous lane's final state.
    The effect of the initial state fades quickly, so this converges in a few passes and exactly
    matches a sequential forward pass.
    """
    relative_scores = np.empty((len(label_scores), *lanes.shape), np.int32)
    initial_states = np.zeros((len(label_scores), len(lanes) + 1), np.int32)
    is_continuation = np.ones(len(lanes) + 1, bool)
    is_continuation[lane_offsets] = False
    stale_lanes = np.arange(len(lanes))
    while len(stale_lanes):
        state, states = initial_states[:, stale_lanes], []
        for word_ids in lanes[stale_lanes].T:
            state = np.maximum(state, -penalty) + label_scores.take(word_ids, axis=1)
            state -= state.max(axis=0)
            states.append(state)
        relative_scores[:, stale_lanes] = np.stack(states, axis=2)
        state = np.maximum(state, -penalty)
        changed = is_continuation[stale_lanes + 1] & (
            initial_states[:, stale_lanes + 1] != state
        ).any(axis=0)
        stale_lanes = stale_lanes[changed] + 1
        initial_states[:, stale_lanes] = state[:, changed]
    return relative_scores.reshape(len(label_scores), -1)
