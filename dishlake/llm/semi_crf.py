"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into labelled segments. Label 0 is "outside" and covers single tokens with
an emission score of zero. A segment with any other label is scored as a whole from its features,
and each transition between labels has its own weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# One entry per token: the start indices of the candidate segments that end at that token, and a row
# of feature ids for each candidate.
Lattice = Iterable[tuple[np.ndarray, np.ndarray]]
# Start token, end token (exclusive) and label.
Segment = tuple[int, int, int]

_LOG_ZERO = -1e30


@dataclass(frozen=True)
class SemiCrf:
    """Semi-CRF with ``weights`` by feature and entity label, and label-to-label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Lattice, Sequence[Segment]]],
        feature_count: int,
        entity_label_count: int,
        epochs: int = 3,
        learning_rate: float = 0.5,
    ) -> SemiCrf:
        """Fit a model by maximising the likelihood of the labelled segments with AdaGrad."""
        model = cls(
            np.zeros((feature_count, entity_label_count)),
            np.zeros((entity_label_count + 1,) * 2),
        )
        sq_grads = np.full_like(model.weights, 0.1), np.full_like(
            model.transitions, 0.1
        )
        order = np.random.default_rng(0).permutation(len(examples) * epochs)
        for lattice, segments in (examples[i % len(examples)] for i in order):
            active_ids, weight_grad, transition_grad = model.gradient(lattice, segments)
            sq_grads[0][active_ids] += weight_grad**2
            sq_grads[1][:] += transition_grad**2
            model.weights[active_ids] += (
                learning_rate * weight_grad / np.sqrt(sq_grads[0][active_ids])
            )
            model.transitions[:] += (
                learning_rate * transition_grad / np.sqrt(sq_grads[1])
            )
        return model

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Return the entity segments on the Viterbi path, choosing spans and labels jointly."""
        best = self._at_start()
        entry_scores = []
        prev_labels = []
        best_starts = []
        for token, (starts, features) in enumerate(lattice):
            transition_scores = best[:, None] + self.transitions
            entry_scores.append(transition_scores.max(axis=0))
            prev_labels.append(transition_scores.argmax(axis=0).tolist())
            best = self._at_start() + entry_scores[token][0]
            best_starts.append([token])
            if len(starts):
                scores = self._scores(entry_scores, starts, features)
                best[1:] = scores.max(axis=0)
                best_starts[token] += starts[scores.argmax(axis=0)].tolist()

        segments = []
        end = len(best_starts)
        label = int((best + self.transitions[:, 0]).argmax())
        while end:
            start = best_starts[end - 1][label]
            if label:
                segments.append((start, end, label))
            end, label = start, prev_labels[start][label]
        return segments[::-1]

    def gradient(
        self, lattice: Lattice, segments: Sequence[Segment]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return active feature ids and log-likelihood gradients for their weights and transitions.

        The gradient is the observed counts minus the expected counts. The forward pass sums over
        all segmentations, and the backward pass computes the marginal probabilities.
        """
        lattice = list(lattice)
        forward, entry_scores = [self._at_start()], []
        for token, (starts, features) in enumerate(lattice):
            entry_scores.append(
                np.logaddexp.reduce(forward[token][:, None] + self.transitions)
            )
            forward.append(self._at_start() + entry_scores[token][0])
            if len(starts):
                forward[-1][1:] = np.logaddexp.reduce(
                    self._scores(entry_scores, starts, features)
                )

        final_scores = forward[-1] + self.transitions[:, 0]
        end_probs = np.exp(final_scores - np.logaddexp.reduce(final_scores))
        transition_grad = _transition_counts(
            segments, len(lattice), len(self.transitions)
        )
        transition_grad[:, 0] -= end_probs
        true_segments = {end - 1: (start, label) for start, end, label in segments}
        start_probs = np.zeros((len(lattice), len(self.transitions)))
        active_ids = np.unique(
            np.concatenate([features.ravel() for _, features in lattice])
        )
        weight_grad = np.zeros((len(active_ids), self.weights.shape[1]))
        for token, (starts, features) in reversed(list(enumerate(lattice))):
            start_probs[token, 0] = end_probs[0]
            if len(starts):
                scores = self._scores(entry_scores, starts, features)
                residuals = end_probs[1:] * np.exp(scores - forward[token + 1][1:])
                start_probs[starts, 1:] += residuals
                if token in true_segments:
                    start, label = true_segments[token]
                    residuals[starts == start, label - 1] -= 1
                np.subtract.at(
                    weight_grad,
                    np.searchsorted(active_ids, features),
                    residuals[:, None],
                )
            prev_probs = np.exp(
                forward[token][:, None] + self.transitions - entry_scores[token]
            )
            transition_probs = prev_probs * start_probs[token]
            transition_grad -= transition_probs
            end_probs = transition_probs.sum(axis=1)
        return active_ids, weight_grad, transition_grad

    def _at_start(self) -> np.ndarray:
        scores = np.full(len(self.transitions), _LOG_ZERO)
        scores[0] = 0
        return scores

    def _scores(
        self, entry_scores: list, starts: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        prefix_scores = np.array([entry_scores[start] for start in starts.tolist()])
        return prefix_scores[:, 1:] + self.weights[features].sum(axis=1)


def _transition_counts(
    segments: Sequence[Segment], token_count: int, label_count: int
) -> np.ndarray:
    path, prev_end = [0], 0
    for start, end, label in segments:
        path += [0] * (start - prev_end) + [label]
        prev_end = end
    counts = np.zeros((label_count, label_count))
    for transition in pairwise(path + [0] * (token_count - prev_end + 1)):
        counts[transition] += 1
    return counts
