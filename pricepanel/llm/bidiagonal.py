"""Singular values and right singular vectors of a small square matrix, using the qd algorithms.

Householder reflections reduce the matrix to bidiagonal form. The dqds iteration (Fernando and
Parlett, 1994) computes its singular values to nearly full relative accuracy, because it only
multiplies, divides and adds positive numbers. A twisted factorisation (Dhillon and Parlett, 2004)
then gives each singular vector. The Gram matrix is never formed, as that would square the
condition number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = float(np.finfo(float).eps)

# A norm below this after orthogonalisation against earlier vectors indicates a repeated value.
_SEPARATION_RATIO = 0.99

_INVERSE_ITERATIONS = 4


@dataclass(frozen=True)
class Bidiagonal:
    """The upper bidiagonal ``B`` and orthogonal ``right`` factors of ``U @ B @ right.T``."""

    diagonal: np.ndarray
    above: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Bidiagonal:
        """Bidiagonalise a square matrix with alternating left and right Householder reflections."""
        reduced = matrix.astype(float)
        right = np.eye(len(matrix))
        for i in range(len(matrix) - 1):
            _apply_householder(reduced[i:, i:], _householder_vector(reduced[i:, i]))
            reflector = _householder_vector(reduced[i, i + 1 :])
            _apply_householder(reduced[i:, i + 1 :].T, reflector)
            _apply_householder(right[:, i + 1 :].T, reflector)
        # Entries this small are rounding error from the reflections.
        reduced[np.abs(reduced) <= EPSILON * np.abs(reduced).max(initial=0)] = 0
        return cls(reduced.diagonal().copy(), reduced.diagonal(1).copy(), right)

    def squared_values(self) -> np.ndarray:
        """Return all squared singular values in descending order."""
        eigenvalues: list[float] = []
        blocks = [((self.diagonal**2).tolist(), (self.above**2).tolist(), 0.0)]
        while blocks:
            q, e, total_shift = blocks.pop()
            if e:
                blocks += _dqds_split(q, e, total_shift)
            else:
                eigenvalues += [value + total_shift for value in q]
        return np.sort(eigenvalues)[::-1]

    def right_vectors(self, squared_values: np.ndarray) -> np.ndarray:
        """Return orthonormal right singular vectors for the leading, positive ``squared_values``.

        Each vector is a column. Repeated values yield the same twisted vector, so all but the first
        use inverse iteration with the same factorisation, orthogonalised against earlier vectors.
        """
        vectors = np.zeros((len(squared_values), len(self.diagonal)))
        for i, value in enumerate(squared_values.tolist()):
            twisted = _TwistedFactorization(self, value)
            rhs = np.arange(len(self.diagonal)) == twisted.twist
            vector = _orthogonalize(vectors[:i], twisted.solve(rhs))
            if np.linalg.norm(vector) < _SEPARATION_RATIO:
                # Perturb the shift so all directions of the eigenspace grow at about the same rate.
                twisted = _TwistedFactorization(self, value * (1 + 64 * EPSILON))
                vector = np.random.default_rng(i).normal(size=len(vector))
                for _ in range(_INVERSE_ITERATIONS):
                    vector = _orthogonalize(vectors[:i], twisted.solve(vector))
            vectors[i] = vector / np.linalg.norm(vector)
        return self.right @ vectors.T


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit normal that reflects ``vector`` onto the first axis, or zero if it is zero."""
    normal = vector.copy()
    normal[0] += np.copysign(np.linalg.norm(vector), vector[0])
    return normal / (np.linalg.norm(normal) or 1)


def _apply_householder(columns: np.ndarray, normal: np.ndarray) -> None:
    columns -= np.outer(2 * normal, normal @ columns)


def _dqds_split(
    q: list[float], e: list[float], total_shift: float
) -> list[tuple[list, list, float]]:
    """Run dqds steps on the squared entries until an entry of ``e`` is negligible, then split there.

    Each shift is a fraction of an ``upper_bound`` on the smallest eigenvalue. The fraction grows
    while steps succeed. A failed step has overshot, so its shift becomes the new upper bound.
    """
    upper_bound, fraction = min(q), 0.0
    while min(e) > EPSILON**2 * total_shift:
        shift = fraction * upper_bound
        if step := _dqds_step(q, e, shift):
            q, e, min_pivot = step
            total_shift += shift
            upper_bound = min_pivot
            fraction = 1 - (1 - fraction) / 16
        else:
            upper_bound, fraction = shift, 0.5
    split = e.index(min(e))
    return [
        (q[: split + 1], e[:split], total_shift),
        (q[split + 1 :], e[split + 1 :], total_shift),
    ]


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list, float] | None:
    """Run one dqds step, which reduces the eigenvalues by ``shift``.

    Return the new ``q``, the new ``e`` and the minimum pivot, or None if a pivot is negative.
    """
    new_q, new_e = [], []
    min_pivot = pivot = q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + e_i)
        ratio = q_next / new_q[-1]
        new_e.append(e_i * ratio)
        pivot = pivot * ratio - shift
        min_pivot = min(min_pivot, pivot)
    return ([*new_q, pivot], new_e, min_pivot) if pivot >= 0 else None


class _TwistedFactorization:
    """Factorisation of ``B.T @ B - shift``, eliminating from both ends to the most singular row."""

    def __init__(self, matrix: Bidiagonal, shift: float) -> None:
        q = (matrix.diagonal**2).tolist()
        e = (matrix.above**2).tolist()
        tiny = EPSILON**2 * shift
        forward, backward = [-shift], [q[-1] - shift]
        for q_i, e_i in zip(q, e):
            forward.append(e_i * forward[-1] / (q_i + forward[-1] or tiny) - shift)
        for q_i, e_i in zip(q[-2::-1], e[::-1]):
            backward.append(q_i * backward[-1] / (e_i + backward[-1] or tiny) - shift)
        forward = np.array(forward)
        backward = np.array(backward[::-1])
        gamma = forward + backward + shift
        self.twist = twist = int(np.abs(gamma).argmin())
        pivots = np.concatenate(
            [(q + forward)[:twist], [gamma[twist]], (e + backward[1:])[twist:]]
        )
        self._pivots = np.where(pivots == 0, tiny, pivots)
        off_diagonal = matrix.diagonal[:-1] * matrix.above
        self._factors = (off_diagonal / np.delete(self._pivots, twist)).tolist()

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the factorised system for ``rhs`` and normalise the solution to unit length."""
        elimination_order = [(i, i + 1) for i in range(self.twist)]
        elimination_order += [(i, i - 1) for i in range(len(rhs) - 1, self.twist, -1)]
        values = rhs.astype(float).tolist()
        for outer, inner in elimination_order:
            values[inner] -= self._factors[min(outer, inner)] * values[outer]
        values = (values / self._pivots).tolist()
        for outer, inner in reversed(elimination_order):
            values[outer] -= self._factors[min(outer, inner)] * values[inner]
        return values / np.linalg.norm(values)


def _orthogonalize(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Orthogonalise ``vector`` against orthonormal rows. A second pass corrects rounding error."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector
