"""A semi-Markov conditional random field, after Sarawagi and Cohen (2004).

A labelling divides a token sequence into segments. An entity is a segment of bounded length whose
score comes from segment-level features. Every other token is a single-token segment with label 0
and score 0. Adjacent segments add a transition score for their pair of labels.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from roadledger.llm.span_features import CandidateSpans

OUTSIDE_LABEL = 0


class Segment(NamedTuple):
    """A labelled token span from ``first`` (inclusive) to ``stop`` (exclusive)."""

    stop: int
    first: int
    label: int


class TrainingBatch(NamedTuple):
    """A batch of short training sequences, each at most ``tokens`` tokens long.

    For each of the ``candidates``, ``sequence`` holds its sequence index and ``labels`` its gold
    label, which is 0 unless it exactly matches an entity. Positions are relative to the sequence.
    """

    candidates: CandidateSpans
    sequence: np.ndarray
    labels: np.ndarray
    tokens: int


class _Path(NamedTuple):
    """The highest-scoring Viterbi path that ends with the entity ``last``."""

    score: float
    last: Segment | None = None
    earlier: "_Path | None" = None


class SemiCrf(NamedTuple):
    """A model with ``weights`` per feature and entity label (from 1), and label ``transitions``.

    The transition between two outside tokens is fixed at 0, so tokens between entities do not
    affect the score and decoding can skip them.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[TrainingBatch],
        num_features: int,
        num_types: int,
        epochs: int,
        lr: float = 0.4,
    ) -> "SemiCrf":
        """Maximise the conditional likelihood of the gold labellings using AdaGrad."""
        model = cls(
            np.zeros((num_features, num_types), np.float32),
            np.zeros((num_types + 1, num_types + 1)),
        )
        grad_sq_sum = cls(*(np.full_like(array, 0.1) for array in model))
        for batch in list(batches) * epochs:
            score_grad, transition_grad = model.gradients(batch)
            is_active = (
                np.bincount(batch.candidates.features.ravel(), minlength=num_features)
                > 0
            )
            active = np.flatnonzero(is_active)
            active_index = np.cumsum(is_active) - 1
            # Skip negligible gradients: most candidates are classified confidently early on.
            rows, labels = np.nonzero(np.abs(score_grad) > 1e-4)
            indices = (
                active_index[batch.candidates.features[rows]] * num_types
                + labels[:, None]
            )
            errors = np.repeat(score_grad[rows, labels], indices.shape[1])
            weight_grad = np.bincount(
                indices.ravel(), errors, len(active) * num_types
            ).reshape(-1, num_types)
            grad_sq_sum.weights[active] += weight_grad**2
            grad_sq_sum.transitions[:] += transition_grad**2
            model.weights[active] -= (
                lr * weight_grad / np.sqrt(grad_sq_sum.weights[active])
            )
            model.transitions[:] -= (
                lr * transition_grad / np.sqrt(grad_sq_sum.transitions)
            )
        return model

    def scores(self, candidates: CandidateSpans) -> np.ndarray:
        """Return the score of each candidate for each entity label."""
        return sum(
            self.weights.take(column, axis=0) for column in candidates.features.T
        )

    def gradients(self, batch: TrainingBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for ``scores`` and ``transitions``.

        Each is an expected count, from the forward-backward algorithm, minus the observed count.
        """
        (first, length, _), sequence, labels, seq_len = batch
        max_span = length.max(initial=1)
        batch_size = sequence.max(initial=0) + 1
        exp_transitions = np.exp(self.transitions)
        num_labels = len(self.transitions)
        exp_scores = np.exp(self.scores(batch.candidates).astype(float))
        factors = np.zeros((seq_len, max_span, batch_size, num_labels))
        factors[:, 0, :, OUTSIDE_LABEL] = 1
        factors[first, length - 1, sequence, 1:] = exp_scores

        # Forward (alpha) and backward (beta) sums, indexed by position and the label ending there.
        alpha, beta = np.zeros((2, seq_len + max_span + 1, batch_size, num_labels))
        alpha[0, :, OUTSIDE_LABEL], beta[seq_len] = 1, exp_transitions[:, OUTSIDE_LABEL]
        alpha_start, beta_start = np.zeros((2, seq_len + 1, batch_size, num_labels))
        beta_start[seq_len, :, OUTSIDE_LABEL] = 1
        for t in range(seq_len):
            alpha_start[t] = alpha[t] @ exp_transitions
            alpha[t + 1 : t + 1 + max_span] += alpha_start[t] * factors[t]
        for t in reversed(range(seq_len)):
            beta_start[t] = (factors[t] * beta[t + 1 : t + 1 + max_span]).sum(axis=0)
            beta[t] = beta_start[t] @ exp_transitions.T
        normaliser = beta[0, :, :1]

        score_grad = (
            alpha_start[first, sequence, 1:]
            * exp_scores
            * beta[first + length, sequence, 1:]
        )
        score_grad /= normaliser[sequence]
        transition_grad = exp_transitions * np.einsum(
            "tli,tlj->ij", alpha[: seq_len + 1] / normaliser, beta_start
        )

        gold = np.flatnonzero(labels)
        score_grad[gold, labels[gold] - 1] -= 1
        from_labels, to_labels = np.zeros((2, seq_len + 1, batch_size), int)
        to_labels[first[gold], sequence[gold]] = labels[gold]
        from_labels[first[gold] + length[gold], sequence[gold]] = labels[gold]
        np.subtract.at(transition_grad, (from_labels, to_labels), 1)
        transition_grad[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
        return score_grad, transition_grad

    def decode(self, candidates: Iterable[CandidateSpans]) -> list[Segment]:
        """Return the entities of the best labelling, in order, using the Viterbi algorithm."""
        # ``outside_paths[n]`` is the best path that is outside any entity just after ``stops[n]``.
        stops = [-1]
        outside_paths = [_Path(0.0)]
        paths_by_stop = {}
        for stop, group in groupby(
            sorted(self._contenders(candidates)), lambda x: x[0].stop
        ):
            best: dict[int, _Path] = {}
            for segment, score in group:
                incoming = {
                    OUTSIDE_LABEL: outside_paths[bisect_left(stops, segment.first) - 1]
                }
                for label, prev_path in (
                    incoming | paths_by_stop.get(segment.first, {})
                ).items():
                    total = (
                        prev_path.score + self.transitions[label, segment.label] + score
                    )
                    if segment.label not in best or total > best[segment.label].score:
                        best[segment.label] = _Path(total, segment, prev_path)
            outgoing = (
                path._replace(score=path.score + self.transitions[label, OUTSIDE_LABEL])
                for label, path in best.items()
            )
            outside_paths.append(
                max(outside_paths[-1], *outgoing, key=lambda path: path.score)
            )
            stops.append(stop)
            paths_by_stop[stop] = best
        entities, path = [], outside_paths[-1]
        while path.last:
            entities.append(path.last)
            path = path.earlier
        return entities[::-1]

    def _contenders(
        self, candidates: Iterable[CandidateSpans]
    ) -> Iterable[tuple[Segment, float]]:
        """Yield scored segments, pruning those that cannot beat the outside label in any context."""
        gain_in = (self.transitions - self.transitions[:, :1]).max(axis=0)
        gain_out = (self.transitions - self.transitions[:1]).max(axis=1)
        for batch in candidates:
            scores = self.scores(batch)
            for row, kind in np.argwhere(
                scores + (gain_in + gain_out)[1:] > 0
            ).tolist():
                first = int(batch.first[row])
                yield Segment(first + int(batch.length[row]), first, kind + 1), scores[
                    row, kind
                ]
