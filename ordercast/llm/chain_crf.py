"""Binary linear-chain conditional random field (CRF), vectorised over many sequences.

The score of a labelling is the sum of the log-odds of its positive (good) items, plus ``coupling``
for each adjacent pair with the same label. An item's log-odds is the sum of the weights for its own
feature codes and those of both neighbours. With two labels, each forward or backward message is
also a single log-odds value.
"""

from dataclasses import dataclass

import numpy as np

from ordercast.llm.learning import minimise_lbfgs, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """Binary CRF with one row of ``weights`` each for the current, previous and next item's codes.

    In all methods, ``codes`` has one row per item; sequence ``i`` is ``offsets[i]:offsets[i + 1]``.
    """

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        codes: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        basis: np.ndarray,
        ridge: float,
    ) -> "ChainCrf":
        """Fit the CRF by MAP estimation under a Gaussian prior with precision ``ridge``.

        The prior applies to one parameter per row of ``basis``, which maps it to per-code weights.
        """
        left = _indices_with_successor(offsets)
        n_codes = basis.shape[1]
        n_agreements = np.count_nonzero(labels[left] == labels[left + 1])
        feature_codes = np.asfortranarray(codes, np.intp)

        def unpack(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[:-1].reshape(3, -1) @ basis, parameters[-1])

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            crf = unpack(parameters)
            unary, forward, backward = crf._messages(feature_codes, offsets)
            transition = np.zeros(len(unary))
            transition[left] = crf.coupling
            nll = (
                np.logaddexp(forward, transition).sum()
                - unary @ labels
                - crf.coupling * n_agreements
            )

            errors = np.zeros((3, len(unary)))
            errors[0] = sigmoid(forward + backward - unary) - labels
            errors[1, left], errors[2, left + 1] = errors[0, left + 1], errors[0, left]
            weight_grads = [
                sum(np.bincount(c, error, n_codes) for c in feature_codes.T)
                for error in errors
            ]
            alpha, beta = forward[left], backward[left + 1]
            agree_logits = (
                crf.coupling + np.logaddexp(alpha + beta, 0) - np.logaddexp(alpha, beta)
            )
            gradient = np.append(
                weight_grads @ basis.T, sigmoid(agree_logits).sum() - n_agreements
            )
            return (
                nll + ridge * parameters @ parameters / 2,
                gradient + ridge * parameters,
            )

        return unpack(
            minimise_lbfgs(compute_loss_and_gradient, np.zeros(3 * len(basis) + 1))
        )

    def marginals(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of the positive label, given its sequence."""
        unary, forward, backward = self._messages(codes, offsets)
        return sigmoid(forward + backward - unary)

    def _messages(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run forward-backward and return each item's unary, forward and backward log-odds."""
        unary, to_next, to_previous = (
            sum(row[column] for column in codes.T) for row in self.weights
        )
        left = _indices_with_successor(offsets)
        unary[left + 1] += to_next[left]
        unary[left] += to_previous[left + 1]
        forward, backward = unary.copy(), unary.copy()
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        for step in range(1, np.diff(offsets).max(initial=0)):
            is_active = last_idx - first_idx >= step
            first_idx = first_idx[is_active]
            last_idx = last_idx[is_active]
            forward[first_idx + step] += self._passed_on(forward[first_idx + step - 1])
            backward[last_idx - step] += self._passed_on(backward[last_idx - step + 1])
        return unary, forward, backward

    def _passed_on(self, log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + self.coupling, 0) - np.logaddexp(
            log_odds, self.coupling
        )


def _indices_with_successor(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of items that are not last in their sequence."""
    is_interior = np.ones(offsets[-1] + 1, bool)
    is_interior[offsets] = False
    return np.flatnonzero(is_interior) - 1
