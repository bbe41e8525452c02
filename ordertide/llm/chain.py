"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

The concatenated sequences are split into equal-length lanes that are processed in parallel. Each
lane starts from the previous lane's final message, so passes repeat until these boundary messages
converge. The influence of earlier positions decays quickly, so two or three passes are enough, and
a single million-word text costs no more than many short ones.
"""

import numpy as np

_LANE_LENGTH = 64
_TOLERANCE = 1e-5


class ChainPosterior:
    """The posterior distribution over labellings for a batch of sequences.

    ``scores[label, position]`` and ``transitions[label, next_label]`` are log potentials.
    ``is_first`` marks the start of each sequence and must include position 0.
    """

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
    ):
        self._is_first = is_first
        self._evidence = np.exp(scores - scores.max(axis=0), dtype=np.float32)
        self._moves = np.exp(transitions - transitions.max(), dtype=np.float32)
        self._past = _forward_messages(self._evidence, self._moves, is_first)
        is_last = np.roll(is_first, -1)
        self._future = _forward_messages(
            self._evidence[:, ::-1], self._moves.T, is_last[::-1]
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._past * self._evidence * self._future
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_positions = np.flatnonzero(~self._is_first)
        forward = (self._past * self._evidence)[:, next_positions - 1]
        backward = (self._evidence * self._future)[:, next_positions]
        normalisers = (np.einsum("ab,ap->bp", self._moves, forward) * backward).sum(
            axis=0
        )
        return self._moves * np.einsum("ap,bp->ab", forward / normalisers, backward)


def _forward_messages(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, up to a scale factor."""
    num_labels, length = emissions.shape
    padding = -length % _LANE_LENGTH
    num_lanes = (length + padding) // _LANE_LENGTH
    padded = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    step_emissions = (
        padded.reshape(num_labels, num_lanes, _LANE_LENGTH).transpose(2, 0, 1).copy()
    )
    reset_mask = (
        np.pad(is_first, (0, padding)).reshape(num_lanes, _LANE_LENGTH).T.copy()
    )
    messages = np.empty_like(step_emissions)
    incoming = np.ones((num_labels, num_lanes), np.float32)
    # Each pass makes at least one more lane exact, which bounds the number of passes.
    for _ in range(num_lanes):
        message = incoming
        for step in range(_LANE_LENGTH):
            messages[step] = np.where(reset_mask[step], 1, message)
            belief = messages[step] * step_emissions[step]
            message = np.einsum("ab,ap->bp", transitions, belief / belief.sum(axis=0))
        previous = incoming
        incoming = np.roll(message, 1, axis=1)
        if np.allclose(previous, incoming, rtol=_TOLERANCE, atol=0):
            break
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
