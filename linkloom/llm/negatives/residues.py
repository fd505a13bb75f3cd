"""Exact integer matrix multiplication using float32 products in a residue number system.

A float32 represents every integer up to 2^24 exactly, so the product of two matrices of small
residues is exact regardless of summation order. Each product gives the scores modulo one prime, and
with enough primes the Chinese remainder theorem determines each score uniquely.
"""

from __future__ import annotations

import math

import numpy as np

_MAX_EXACT_FLOAT32_INT = 1 << 24
# Longer vectors are multiplied in slices, so that enough primes remain for any 64-bit score.
_MAX_SLICE = 4096


def choose_primes(width: int, bound: float) -> list[int]:
    """Return the fewest primes that cover scores in [-bound, bound] for sums of ``width`` terms."""
    primes: list[int] = []
    for candidate in range(2 * math.isqrt(_MAX_EXACT_FLOAT32_INT // width) + 1, 2, -2):
        if all(candidate % factor for factor in range(3, math.isqrt(candidate) + 1, 2)):
            primes.append(candidate)
            if math.prod(primes) > 2 * bound:
                return primes
    raise ValueError(f"no primes reach scores of {bound} over {width} components")


class ResidueProduct:
    """Exact inner products between the rows of two int64 matrices. Each must fit in an int64."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        width = max(left.shape[1], 1)
        bound = math.prod(
            np.linalg.norm(matrix, axis=1).max() for matrix in (left, right)
        )
        self.primes = choose_primes(min(width, _MAX_SLICE), bound * 1.000001)
        self._slices = [
            slice(start, start + _MAX_SLICE) for start in range(0, width, _MAX_SLICE)
        ]
        self._residues = [
            [
                _symmetric_mod(matrix % prime, prime).astype(np.float32)
                for matrix in (left, right)
            ]
            for prime in self.primes
        ]

    def block(self, rows: slice, columns: slice) -> np.ndarray:
        """Return the inner products between the rows of ``left[rows]`` and ``right[columns]``."""
        # Garner's algorithm for Chinese remaindering: score = d0 + p0 * (d1 + p1 * (d2 + ...)).
        # Digits centred on zero make the result signed.
        digits: list[np.ndarray] = []
        for prime, (left, right) in zip(self.primes, self._residues):
            digit = 0
            for dim_slice in self._slices:
                product = left[rows, dim_slice] @ right[columns, dim_slice].T
                digit = _symmetric_mod(product.astype(np.int32) + digit, prime)
            for prev_prime, prev_digit in zip(self.primes, digits):
                digit = _symmetric_mod(
                    (digit - prev_digit) * pow(prev_prime, -1, prime), prime
                )
            digits.append(digit)
        scores = digits.pop().astype(np.int64)
        for prime, digit in reversed(list(zip(self.primes, digits))):
            scores = scores * prime + digit
        return scores


def _symmetric_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Return ``values`` modulo ``prime``, using the residues closest to zero."""
    return values - (values + prime // 2) // prime * prime
