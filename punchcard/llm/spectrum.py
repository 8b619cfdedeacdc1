"""Eigendecomposition of an integer scatter matrix using its exact characteristic polynomial.

Roots are isolated in exact arithmetic, so repeated and zero eigenvalues are detected reliably and
small eigenvalues keep the same relative accuracy as large ones. The cost depends on the number of
dimensions, not the number of vectors. Matrices are NumPy arrays of Python integers, and
polynomials are lists of coefficients in descending order of degree.
"""

import math
import random
from collections.abc import Iterable, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np

# Root precision in bits. Roots that agree to half this precision share one eigenspace.
_ROOT_BITS = 192
_ITERATIONS = 3


def choose_moduli(scatter: np.ndarray) -> list[int]:
    """Return primes below 2^31 whose product exceeds twice any coefficient of the polynomial."""
    # Eigenvalues are non-negative, so the coefficients are largest when all eigenvalues are equal.
    bound = 2 * (2 + scatter.trace() // len(scatter)) ** len(scatter)
    divisors = np.arange(3, math.isqrt(2**31) + 1, 2)
    primes, candidate = [], 2**31 - 1
    while bound:
        if (candidate % divisors).all():
            primes.append(candidate)
            bound //= candidate
        candidate -= 2
    return primes


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo a prime using Hessenberg reduction."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    # Row k holds the polynomial of the leading k x k submatrix, in ascending order of degree.
    minors = np.zeros((size + 1, size + 1), np.int64)
    minors[0, 0] = 1
    subdiag_products = np.zeros(0, np.int64)
    for k in range(size):
        subdiag_products = np.append(subdiag_products * hessenberg[k, k - 1] % prime, 1)
        cofactors = subdiag_products * hessenberg[: k + 1, k] % prime
        expansion = (cofactors[:, None] * minors[: k + 1] % prime).sum(axis=0)
        minors[k + 1] = (np.roll(minors[k], 1) - expansion) % prime
    return minors[size, ::-1]


def chinese_remainder(remainders: Iterable[tuple[int, Sequence[int]]]) -> list[int]:
    """Return the integers of smallest magnitude with the given remainders modulo each prime."""
    values, product = 0, 1
    for prime, residues in remainders:
        steps = (np.array(residues, object) - values) * pow(product, -1, prime) % prime
        values, product = values + product * steps, product * prime
    return [value - product if 2 * value > product else value for value in values]


def largest_roots(polynomial: Sequence[int], count: int) -> list[tuple[Fraction, int]]:
    """Return the largest positive roots as ``(root, multiplicity)`` pairs in descending order.

    Multiplicities are capped so that they sum to at most ``count``. All roots must be real and
    non-negative. Descartes' rule of signs then gives the exact number of roots above any point,
    so they can be isolated by bisection.
    """
    polynomial = list(polynomial)
    while not polynomial[-1]:
        polynomial.pop()
    degree, roots = len(polynomial) - 1, []
    upper_bound = (
        Fraction(2 ** abs(polynomial[1]).bit_length()) if degree else Fraction(0)
    )
    # Each interval is (low, high], stored with the number of roots above each endpoint.
    intervals = [(Fraction(0), degree, upper_bound, 0)]
    while intervals:
        low, n_above_low, high, n_above_high = intervals.pop()
        multiplicity = min(n_above_low, count) - n_above_high
        if multiplicity <= 0:
            continue
        if n_above_low - n_above_high > 1 and not _is_within_tolerance(
            low, high, _ROOT_BITS
        ):
            mid = (low + high) / 2
            n_above = _count_roots_above(polynomial, mid)
            intervals += [
                (low, n_above_low, mid, n_above),
                (mid, n_above, high, n_above_high),
            ]
            continue
        root = _refine_root(polynomial, low, high, (-1) ** n_above_high)
        if roots and _is_within_tolerance(root, roots[-1][0], _ROOT_BITS // 2):
            multiplicity += roots.pop()[1]
        roots.append((root, multiplicity))
    return roots


def null_space(scatter: np.ndarray, root: Fraction, count: int) -> np.ndarray:
    """Return ``count`` orthonormal row vectors in the null space of ``scatter - root * I``.

    Uses inverse iteration. The entry of greatest magnitude in each row is positive.
    """
    size = len(scatter)
    rng = random.Random(0)
    basis = []
    range_bits = math.ceil(scatter.trace() / root).bit_length()
    with localcontext(prec=(2 * _ROOT_BITS + range_bits) // 3):
        # Perturb the root so the matrix is invertible and its inverse amplifies only the null space.
        perturbed_root = root + root / 2**_ROOT_BITS
        shift = Decimal(perturbed_root.numerator) / perturbed_root.denominator
        lu, permutation = _lu_factor(scatter - shift * np.identity(size, object))
        for _ in range(count):
            vector = np.array([Decimal(rng.gauss()) for _ in range(size)])
            for _ in range(_ITERATIONS):
                vector = _lu_solve(lu, vector[permutation])
                for basis_vector in basis:
                    vector -= basis_vector * basis_vector.dot(vector)
                vector /= vector.dot(vector).sqrt()
            basis.append(vector)
    rows = np.array(basis, float)
    return rows * np.sign(rows[range(count), np.abs(rows).argmax(axis=1)])[:, None]


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce to upper Hessenberg form in place, preserving the characteristic polynomial."""
    for row in range(1, len(matrix) - 1):
        nonzero_offsets = np.flatnonzero(matrix[row:, row - 1])
        if len(nonzero_offsets):
            pivot = row + nonzero_offsets[0]
            matrix[[row, pivot]] = matrix[[pivot, row]]
            matrix[:, [row, pivot]] = matrix[:, [pivot, row]]
            factors = (
                matrix[row + 1 :, row - 1]
                * pow(int(matrix[row, row - 1]), -1, prime)
                % prime
            )
            matrix[row + 1 :] = (
                matrix[row + 1 :] - np.outer(factors, matrix[row])
            ) % prime
            column_update = (matrix[:, row + 1 :] * factors % prime).sum(axis=1)
            matrix[:, row] = (matrix[:, row] + column_update) % prime
    return matrix


def _is_within_tolerance(low: Fraction, high: Fraction, bits: int) -> bool:
    return (high - low) * 2**bits <= low


def _scale_roots(polynomial: list[int], point: Fraction) -> list[int]:
    """Scale the polynomial's roots by the denominator of ``point``, which must be a power of two."""
    bits = point.denominator.bit_length() - 1
    return [coefficient << bits * index for index, coefficient in enumerate(polynomial)]


def _synthetic_divide(polynomial: list[int], point: int) -> list[int]:
    """Divide by ``x - point`` and return the quotient followed by the value at ``point``."""
    return list(
        accumulate(polynomial, lambda acc, coefficient: acc * point + coefficient)
    )


def _count_roots_above(polynomial: list[int], point: Fraction) -> int:
    quotient = _scale_roots(polynomial, point)
    signs = []
    while quotient:
        *quotient, value = _synthetic_divide(quotient, point.numerator)
        if value:
            signs.append(value > 0)
    return sum(sign != next_sign for sign, next_sign in pairwise(signs))


def _refine_root(
    polynomial: list[int], low: Fraction, high: Fraction, sign_above: int
) -> Fraction:
    while not _is_within_tolerance(low, high, _ROOT_BITS):
        mid = (low + high) / 2
        value = _synthetic_divide(_scale_roots(polynomial, mid), mid.numerator)[-1]
        low, high = (low, mid) if value * sign_above >= 0 else (mid, high)
    return high


def _lu_factor(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L and U factors packed into one matrix, and the row permutation from pivoting."""
    perm = np.arange(len(matrix))
    for k in range(len(matrix)):
        pivot = k + np.abs(matrix[k:, k]).argmax()
        matrix[[k, pivot]], perm[[k, pivot]] = matrix[[pivot, k]], perm[[pivot, k]]
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])
    return matrix, perm


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for k in range(len(vector)):
        vector[k + 1 :] -= lu[k + 1 :, k] * vector[k]
    for k in reversed(range(len(vector))):
        vector[k] /= lu[k, k]
        vector[:k] -= lu[:k, k] * vector[k]
    return vector
