import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from punchcard.llm import queries, spectrum, whitening
from punchcard.sources.literals import literal_table
from tests.llm.corpora import collect_sorted_rows, stored


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    identity = np.identity(len(matrix), object)
    coefficients, power = [1], 0 * identity
    for k in range(1, len(matrix) + 1):
        power = matrix.dot(power + coefficients[-1] * identity)
        coefficients.append(-power.trace() // k)
    return coefficients


def make_vectors_df(spark, vectors):
    rows = [(n, vector, "clash", "clash") for n, vector in enumerate(vectors)]
    schema = "id int, v array<bigint>, x string, width string"
    return literal_table(spark, rows, schema).repartition(3)


def run_whitening_query(spark, folder, rows):
    df = literal_table(spark, rows, "vec_id bigint, embedding array<float>")
    df.withColumn("vector", lit("clash")).write.parquet(
        str(folder / "embeddings.parquet")
    )
    return queries.whitened_embeddings(spark, folder)


@pytest.mark.parametrize(
    "rows, width, density", [(1, 1, 1), (3, 7, 1), (30, 12, 1), (9, 12, 0.15)]
)
def test_characteristic_polynomial_is_exact(spark, rows, width, density):
    rng = np.random.default_rng(width)
    shape = (rows, width)
    entries = rng.integers(-(2**40), 2**40, shape) * (rng.random(shape) < density)
    scatter = entries.astype(object).T.dot(entries.astype(object))
    assert whitening.characteristic_polynomial(
        spark, scatter
    ) == reference_characteristic_polynomial(scatter)


def test_largest_roots_handles_repeated_zero_and_nearly_equal_roots():
    roots = [10**25 + 1, 10**25, 8, 8, 8, 3, 3, 0, 0]
    polynomial = reference_characteristic_polynomial(np.diag(np.array(roots, object)))
    assert spectrum.largest_roots(polynomial, 20) == [
        (10**25 + 1, 1),
        (10**25, 1),
        (8, 3),
        (3, 2),
    ]
    assert spectrum.largest_roots(polynomial, 4)[-1] == (8, 2)
    assert spectrum.largest_roots([1, 0, 0], 2) == []
    ((root, _),) = spectrum.largest_roots([1, -4, 2], 1)
    assert abs((root - 2) ** 2 - 2) < Fraction(1, 10**50)


def test_query_matches_numpy_eigendecomposition(spark, data_dir):
    ids, embeddings = zip(
        *sorted(stored(data_dir / "sf0.01", "embeddings", "vec_id", "embedding"))
    )
    x = np.floor(1024 * np.array(embeddings)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, :-9:-1]

    result_df = queries.whitened_embeddings(spark, data_dir / "sf0.01").orderBy(
        "vec_id", "component"
    )
    columns = result_df.toArrow().to_pydict()
    actual = {name: np.reshape(column, (-1, 8)) for name, column in columns.items()}
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 9)
    ).all()
    assert (actual["n"] == len(x)).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign(actual["whitened"][0] * expected[0])
    np.testing.assert_allclose(actual["whitened"], expected * signs, rtol=0, atol=1e-10)
    np.testing.assert_allclose(
        actual["explained"][-1], variances[:-9:-1] / variances.sum(), 1e-12
    )
    assert actual["identity_error"].max() < 1e-13


@pytest.mark.parametrize(
    "vectors, variances",
    [
        (
            [[1, 0, 0], [-1, 0, 0], [0, 1, 0], [0, -1, 0], [0, 0, 1], [0, 0, -1]],
            [1 / 3] * 3,
        ),
        ([[5, 5, 9], [7, 7, 9], [7, 7, 9], [5, 5, 9]], [2]),
        ([[2**60 + a, b - 2**60] for a in (-3, 3) for b in (-1, 1)], [9, 1]),
        ([[a, b] for a in (-(2**59), 2**59) for b in (-1, 1)], [2.0**118, 1]),
        ([[4, 4]] * 5, []),
        ([], []),
    ],
)
def test_whitening_handles_equal_eigenvalues_zero_variance_and_large_values(
    spark, vectors, variances
):
    df = make_vectors_df(spark, vectors)
    model = whitening.fit_whitening(df, "v", 8)
    assert model.variances == variances and model.n == len(vectors)
    whitened_df = df.withColumn("w", model.whitened(col("v")))
    assert whitening.identity_error(whitened_df, "w", len(variances)) < 1e-14
    assert {len(w) for w, in collect_sorted_rows(whitened_df, "w")} <= {len(variances)}


def test_fit_is_independent_of_row_order_and_partitioning(spark):
    vectors = np.random.default_rng(1).integers(-(10**7), 10**7, (15_000, 5)).tolist()
    model = whitening.fit_whitening(make_vectors_df(spark, vectors), "v", 3)
    reordered_model = whitening.fit_whitening(
        make_vectors_df(spark, vectors[::-1]).coalesce(1), "v", 3
    )
    assert (
        model.variances == reordered_model.variances
        and (model.components == reordered_model.components).all()
    )
    assert model.sums == np.sum(vectors, axis=0).tolist()


def test_drops_invalid_vectors_and_counts_duplicate_rows(spark, tmp_path):
    valid_rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (None, [1.0, 0.0]), (4, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [3e38, 0.0],
    ]
    result_df = run_whitening_query(
        spark, tmp_path, valid_rows + list(enumerate(invalid_vectors, 10))
    )
    assert collect_sorted_rows(result_df, "*") == [
        (vec_id, 1, 4, 2048**2, 2 * vector[0] - 1, 1.0, 0.0)
        for vec_id, vector in sorted(valid_rows, key=repr)
    ]


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    result_df = run_whitening_query(spark, tmp_path, [(1, [-1e12]), (2, [1e12])])
    assert collect_sorted_rows(result_df, "deviation", F.round("whitened", 12)) == [
        (None, -1.0),
        (None, 1.0),
    ]


def test_null_and_empty_embeddings_return_no_rows(spark, tmp_path):
    assert run_whitening_query(spark, tmp_path, [(1, None), (2, [])]).count() == 0
