"""A hidden Markov model with Viterbi decoding for sequences too long for a single task.

A long sequence is split into chunks. Each chunk is summarized by its best score for every pair of
preceding state and last state. The summaries alone determine the states at the chunk boundaries,
after which the chunks are decoded in parallel. The result is an optimal path for the full sequence.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from hoopcast.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Transition (`moves[from, to]`) and emission (`emits[symbol, state]`) log probabilities.

    The last row of `moves` is the initial state distribution. `counted` is a 0/1 mask of the states
    whose visits are counted along the path.
    """

    moves: np.ndarray
    emits: np.ndarray
    counted: np.ndarray

    def decode(
        self, symbols: Sequence[int], prev_state: int = -1, last_state: int = -1
    ) -> list[int]:
        """Return the Viterbi path after `prev_state` that ends in `last_state`; -1 means unset."""
        return self.decode_all(
            [symbols], np.array([prev_state]), np.array([last_state])
        )[0].tolist()

    def decode_all(
        self,
        sequences: Sequence[Sequence[int]],
        prev_states: np.ndarray,
        last_states: np.ndarray,
    ) -> list[np.ndarray]:
        """Run a vectorized `decode` over a batch of sequences, which must all be non-empty."""
        symbols = np.concatenate(sequences)
        offsets = lengths_to_offsets(map(len, sequences))
        lengths = np.diff(offsets)
        # Sort longest first, so the sequences still active at each step are a prefix of the batch.
        order = np.argsort(-lengths)
        starts = offsets[order]
        n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max())).tolist()

        incoming_transitions = np.ascontiguousarray(self.moves[:-1].T)
        scores = self.moves[prev_states[order]] + self.emits[symbols[starts]]
        backpointers = np.zeros(
            (len(symbols), len(incoming_transitions)),
            np.min_scalar_type(len(incoming_transitions)),
        )
        for step, n in enumerate(n_active[1:], 1):
            positions = starts[:n] + step
            candidate_scores = scores[:n, None, :] + incoming_transitions
            backpointers[positions] = candidate_scores.argmax(axis=2)
            scores[:n] = candidate_scores.max(axis=2) + self.emits[symbols[positions]]

        states = np.where(
            last_states[order] < 0, scores.argmax(axis=1), last_states[order]
        )
        paths = np.empty(len(symbols), np.int32)
        for step, n in reversed(list(enumerate(n_active))):
            positions = starts[:n] + step
            paths[positions] = states[:n]
            states[:n] = backpointers[positions, states[:n]]
        return np.split(paths, offsets[1:-1])

    def summarize(self, symbols: Sequence[int]) -> np.ndarray:
        """Return the best path's score and visit count for each (preceding, last) state pair."""
        scores = self.moves + self.emits[symbols[0]]
        counts = np.broadcast_to(self.counted, scores.shape)
        for symbol in symbols[1:]:
            candidate_scores = (
                scores[:, :, None] + (self.moves + self.emits[symbol])[:-1]
            )
            counts = (
                np.take_along_axis(counts, candidate_scores.argmax(axis=1), 1)
                + self.counted
            )
            scores = candidate_scores.max(axis=1)
        return np.stack([scores, counts])

    def link(self, summaries: Sequence[np.ndarray]) -> list[tuple[int, int, int]]:
        """Return (preceding state, last state, prior visit count) for each consecutive chunk."""
        tables = [summary.reshape(2, *self.moves.shape) for summary in summaries]
        boundaries, prev_state, count = [], -1, 0
        for (_, counts), last_state in zip(
            tables, _viterbi_path(scores for scores, _ in tables)
        ):
            boundaries.append((prev_state, last_state, count))
            prev_state, count = last_state, count + int(counts[prev_state, last_state])
        return boundaries


def log_probabilities(counts: np.ndarray, axis: int, smoothing: float) -> np.ndarray:
    """Return smoothed log probabilities along `axis`, quantized so that their sums are exact.

    Ties between paths are then independent of summation order, so every pass breaks them alike.
    """
    probabilities = (counts + smoothing) / (counts + smoothing).sum(
        axis=axis, keepdims=True
    )
    return np.round(np.log(probabilities) * 1024) / 1024


def _viterbi_path(steps: Iterable[np.ndarray]) -> list[int]:
    """Return the path from the start with the highest total `step[from, to]`. Needs >= 1 step."""
    steps = iter(steps)
    scores, backpointers = next(steps)[-1], []
    for step in steps:
        candidate_scores = scores[:, None] + step[:-1]
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0)
    path = [int(scores.argmax())]
    for pointers in reversed(backpointers):
        path.append(int(pointers[path[-1]]))
    return path[::-1]
