"""Viterbi decoding with a fixed penalty for switching labels.

To vectorize long texts with numpy, the word sequence is split into chunks that are processed in
lockstep. Each chunk starts from a guessed state and is then recomputed from the previous chunk's
actual final state until it converges with its earlier result (Maleki et al., "Parallelizing Dynamic
Programming Through Rank Convergence", 2014). Scores are integers, so the result exactly matches
sequential decoding.
"""

from collections.abc import Callable

import numpy as np

_CHUNK_LENGTH = 128

_StepFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def viterbi_decode(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the labels that maximize the total score minus ``penalty`` per switch within a text.

    Args:
        scores: Score matrix with one row per label and one column per word.
        is_text_start: Whether each word is the first of its text.
        penalty: Cost of a label switch. Ties prefer the current label, then the lowest one.
    """
    if not len(is_text_start):
        return np.zeros(0, np.int32)

    def forward_step(
        path_scores: np.ndarray, emissions: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        next_scores = (
            np.maximum(path_scores, np.where(is_start, 0, -penalty).astype(np.int32))
            + emissions
        )
        return next_scores - next_scores.max(axis=0)

    def backtrack_step(
        label: np.ndarray, path_scores: np.ndarray, is_end: np.ndarray
    ) -> np.ndarray:
        keep_label = ~is_end & (
            np.take_along_axis(path_scores, label, axis=0) >= -penalty
        )
        return np.where(keep_label, label, path_scores.argmax(axis=0))

    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = _scan(forward_step, scores, is_text_start, len(scores))
    is_text_end = np.append(is_text_start[1:], True)
    return _scan(backtrack_step, path_scores[:, ::-1], is_text_end[::-1], 1)[0, ::-1]


def _scan(
    step_fn: _StepFunction, inputs: np.ndarray, resets: np.ndarray, state_size: int
) -> np.ndarray:
    """Return every state of ``state = step_fn(state, inputs[:, i], resets[i])``, one per column."""
    num_steps = len(resets)
    num_chunks = -(-num_steps // _CHUNK_LENGTH)
    padding = (0, num_chunks * _CHUNK_LENGTH - num_steps)
    inputs = (
        np.pad(inputs, ((0, 0), padding))
        .reshape(-1, num_chunks, _CHUNK_LENGTH)
        .transpose(2, 0, 1)
        .copy()
    )
    resets = np.pad(resets, padding).reshape(num_chunks, _CHUNK_LENGTH).T.copy()

    states = np.empty((_CHUNK_LENGTH, state_size, num_chunks), np.int32)
    state = np.zeros((state_size, num_chunks), np.int32)
    for position in range(_CHUNK_LENGTH):
        state = states[position] = step_fn(state, inputs[position], resets[position])

    active_chunks = np.arange(num_chunks)
    while (active_chunks := active_chunks[active_chunks < num_chunks - 1] + 1).size:
        state = states[-1][:, active_chunks - 1]
        for position in range(_CHUNK_LENGTH):
            state = step_fn(
                state,
                inputs[position][:, active_chunks],
                resets[position, active_chunks],
            )
            changed = (state != states[position][:, active_chunks]).any(axis=0)
            active_chunks = active_chunks[changed]
            state = state[:, changed]
            states[position][:, active_chunks] = state
            if not active_chunks.size:
                break
    return states.transpose(1, 2, 0).reshape(state_size, -1)[:, :num_steps]
