"""PCA whitening of embeddings, fitted using exact integer arithmetic.

The integer moments of all vectors are summed in one pass, so the fit is independent of partitioning
and row order. Executors compute the scatter matrix's characteristic polynomial modulo each prime,
the driver reconstructs the polynomial and isolates its roots, and executors compute the
eigenvectors for each root. The data collected to the driver scales with the number of dimensions,
not the number of rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    covar_pop,
    floor,
    forall,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from punchcard.llm import spectrum

# With these sizes, the sum of limb products over one block of rows is exact in double precision.
_LIMB_BITS = 20
_BLOCK_ROWS = 4096

_MAX_ABS_VALUE = 2**61


class WhiteningModel(NamedTuple):
    """A model fitted on ``n`` vectors, with their sums and one ``components`` row per variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    explained: list[float]

    def whitened(self, vector: Column) -> Column:
        """Centre a vector, project it onto the components and scale it to unit variance.

        Returns null if the vector is null, contains a null or has the wrong number of dimensions.
        """
        mean_floors = np.array([total // self.n for total in self.sums], np.int64)
        mean_fractions = np.array([total % self.n / self.n for total in self.sums])
        projection = self.components.T / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            values = vectors.flatten().to_numpy()
            centred = (
                values.reshape(len(vectors) - vectors.null_count, len(mean_floors))
                - mean_floors
            )
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            offsets = pa.array(
                np.append(0, is_valid.cumsum()) * projection.shape[1], pa.int32()
            )
            projected = np.einsum(
                "rd,dc->rc", centred - mean_fractions, projection
            ).ravel()
            return pa.ListArray.from_arrays(offsets, projected, mask=vectors.is_null())

        return project(
            when(_has_no_nulls(vector) & (size(vector) == len(mean_floors)), vector)
        )

    def deviation(self, vector: Column) -> Column:
        """Return the exact squared norm of ``n * vector - sums``, or null on 64-bit overflow."""
        mean_floors = lit([total // self.n for total in self.sums]).cast(
            "array<bigint>"
        )
        remainders = lit([total % self.n for total in self.sums]).cast("array<bigint>")
        scaled = zip_with(
            vector, mean_floors, lambda x, mean: try_multiply(x - mean, lit(self.n))
        )
        return aggregate(
            zip_with(
                scaled, remainders, lambda x, remainder: try_subtract(x, remainder)
            ),
            lit(0).cast("bigint"),
            lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
        )


def quantise_embedding(embedding: Column, scale: int, offset: int = 0) -> Column:
    """Quantise each element ``x`` to the 64-bit integer ``floor(scale * x) + offset``.

    Returns null if the embedding is null, or if any element is null, non-finite or larger than 2^61
    in magnitude after scaling.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    in_range = forall(scaled, lambda x: F.abs(x) <= float(_MAX_ABS_VALUE))
    return when(in_range, transform(scaled, lambda x: floor(x) + offset))


def fit_whitening(df: DataFrame, column: str, n_components: int) -> WhiteningModel:
    """Fit the leading principal components of an integer vector column, without sampling.

    Vectors that are null, empty or contain a null are excluded. Only vectors of the most common
    length (the larger on a tie) are used, since the others belong to a different vector space.
    Duplicate rows are all counted, and other columns are ignored. Repeated eigenvalues get an
    orthonormal basis of their eigenspace. Zero-variance directions cannot be whitened, so the model
    may have fewer than ``n_components``: none if the input is empty or all vectors are identical.
    """
    vectors_df = df.select(col(column).cast("array<bigint>").alias("x"))
    vectors_df = vectors_df.where(_has_no_nulls(col("x")) & (size("x") > 0))
    length_counts_df = vectors_df.groupBy(size("x").alias("width")).count()
    n_dims = length_counts_df.agg(F.max(struct("count", "width"))["width"]).first()[0]
    if n_dims is None:
        return WhiteningModel(0, [], np.zeros((0, 0)), [], [])

    moments = _compute_moment_matrix(vectors_df.where(size("x") == n_dims), n_dims)
    n, sums = moments[0, 0], moments[0, 1:]
    # Equivalent to centring first, but stays in integers: the result is n^2 times the covariance.
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    spark = df.sparkSession
    roots = spectrum.largest_roots(
        characteristic_polynomial(spark, scatter), n_components
    )
    eigenvalues = [root for root, multiplicity in roots for _ in range(multiplicity)]
    return WhiteningModel(
        n,
        sums.tolist(),
        _compute_components(spark, scatter, roots),
        [float(eigenvalue / n**2) for eigenvalue in eigenvalues],
        [float(eigenvalue / scatter.trace()) for eigenvalue in eigenvalues],
    )


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Compute the exact coefficients for an integer scatter matrix, in parallel over the primes."""
    primes = spectrum.choose_moduli(scatter)

    def compute_residues(index: int) -> np.ndarray:
        return spectrum.characteristic_polynomial_mod(scatter, primes[index])

    return spectrum.chinese_remainder(
        zip(primes, _parallel_map(spark, compute_residues, len(primes), "bigint"))
    )


def identity_error(df: DataFrame, column: str, n_components: int) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    if not n_components:
        return 0.0
    exploded_df = df.select(
        col(column).alias("all"), posexplode(column).alias("place", "own")
    )
    covariances = array(*(covar_pop("own", col("all")[k]) for k in range(n_components)))
    matrix = [
        row
        for _, row in sorted(exploded_df.groupBy("place").agg(covariances).collect())
    ]
    return float(np.abs(np.array(matrix or 0.0) - np.identity(n_components)).max())


def _has_no_nulls(vector: Column) -> Column:
    return forall(vector, lambda x: x.isNotNull())


def _compute_moment_matrix(vectors_df: DataFrame, n_dims: int) -> np.ndarray:
    """Sum the outer products of the vectors after prepending a 1 to each."""
    matrix_size = n_dims + 1

    def sum_partition_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            vectors = batch["x"].flatten().to_numpy().reshape(-1, n_dims)
            for start in range(0, len(vectors), _BLOCK_ROWS):
                limbs = _split_into_limbs(
                    np.insert(vectors[start : start + _BLOCK_ROWS], 0, 1, axis=1)
                )
                for (shift, left), (other_shift, right) in product(limbs, limbs):
                    totals[shift + other_shift] += (
                        (left.T @ right).astype(np.int64).astype(object)
                    )
        for shift, total in totals.items():
            values = pa.array(total.ravel().tolist(), pa.decimal128(38))
            cells = np.arange(matrix_size * matrix_size)
            yield pa.record_batch(
                {"cell": cells, "shift": cells * 0 + shift, "total": values}
            )

    partial_sums_df = vectors_df.mapInArrow(
        sum_partition_moments, "cell bigint, shift bigint, total decimal(38,0)"
    )
    moments = np.zeros(matrix_size * matrix_size, object)
    for cell, shift, total in (
        partial_sums_df.groupBy("cell", "shift").sum("total").collect()
    ):
        moments[cell] += int(total) << shift
    return moments.reshape(matrix_size, matrix_size)


def _split_into_limbs(matrix: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Split an integer matrix into ``(shift, limb)`` pairs.

    Each limb holds small integer-valued doubles, and summing ``limb * 2**shift`` gives the input.
    """
    magnitudes = np.abs(matrix)
    signs = np.sign(matrix).astype(float)
    shifts = range(0, int(magnitudes.max()).bit_length(), _LIMB_BITS)
    return [
        (shift, signs * (magnitudes >> shift & 2**_LIMB_BITS - 1)) for shift in shifts
    ]


def _compute_components(
    spark: SparkSession, scatter: np.ndarray, roots: list[tuple[Fraction, int]]
) -> np.ndarray:
    def compute_eigenspace(index: int) -> np.ndarray:
        return spectrum.null_space(scatter, *roots[index]).ravel()

    eigenspaces = _parallel_map(spark, compute_eigenspace, len(roots), "double")
    return np.array([x for basis in eigenspaces for x in basis]).reshape(
        -1, len(scatter)
    )


def _parallel_map(
    spark: SparkSession, func, count: int, element_type: str
) -> list[list]:
    """Run ``func`` on the executors for each index in ``range(count)``, preserving order."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            yield pa.record_batch({"id": [index], "values": [func(index).tolist()]})

    n_partitions = max(
        min(math.ceil(count / 2), spark.sparkContext.defaultParallelism), 1
    )
    indices_df = spark.range(count, numPartitions=n_partitions)
    results_df = indices_df.mapInArrow(
        map_partition, f"id bigint, values array<{element_type}>"
    )
    return [values for _, values in sorted(results_df.collect())]
