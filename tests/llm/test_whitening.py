import math
from dataclasses import astuple

import numpy as np
import pytest

from feedmill.llm.jobs import whiten_embeddings
from feedmill.llm.whitening import eigen
from feedmill.llm.whitening.eigen import eigenpairs, refine_eigenvectors
from feedmill.llm.whitening.storage import load_whitening, save_whitening
from feedmill.llm.whitening.transform import Whitening
from tests.llm.corpus import explain_plan, with_clashing_columns
from tests.llm.test_neighbours import table
from tests.support.tables import collect_rows

SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "closer than single precision sees": np.array(
        [3, 1 + 2e-9, 1 + 1e-9, 1, 0.5 + 1e-11, 0.5, 0.1]
    ),
    "clusters within a cluster": np.append(
        1 + np.array([0, 1e-12, 1e-7, 1e-7 + 1e-12, 1e-4]), [-5, 9]
    ),
    "equal": np.array([2.0, 2, 2, 1, 1, 0, 0]),
    "graded": 10.0 ** -np.arange(14),
    "huge": np.array([1e300, 2e300, 3e300]),
    "all equal": np.ones(6),
    "single": np.array([4.0]),
    "wide": np.random.default_rng(0).chisquare(2, 400),
}


def matrix_with_eigenvalues(values):
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(values), len(values)))
    ).Q
    matrix = basis * values @ basis.T
    return matrix / 2 + matrix.T / 2


def whiten_with_svd(train_vectors, vectors, components):
    """Whiten `vectors` using the SVD of the centred training vectors. The sign of each component is arbitrary."""
    origin = train_vectors[0]
    shifted = train_vectors - train_vectors[0]
    _, singular_values, axes = np.linalg.svd(
        shifted - shifted.mean(axis=0), full_matrices=False
    )
    return (
        (vectors - origin - shifted.mean(axis=0))
        @ axes.T
        / singular_values
        * len(train_vectors) ** 0.5
    )[:, :components]


def assert_close_up_to_sign(actual, expected, tolerance):
    assert (
        np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()
        < tolerance
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_float64_precision_with_float32_solver(name, monkeypatch):
    original_eigh, dtypes = np.linalg.eigh, set()
    monkeypatch.setattr(
        eigen.np.linalg,
        "eigh",
        lambda matrix: dtypes.add(matrix.dtype.name) or original_eigh(matrix),
    )
    matrix = matrix_with_eigenvalues(SPECTRA[name])
    scale = np.abs(SPECTRA[name]).max()
    values, vectors = eigenpairs(matrix)
    assert dtypes <= {"float32"}
    assert np.abs(values - np.sort(SPECTRA[name])[::-1]).max() < 1e-14 * scale
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_refinement_converges_quadratically_and_reports_unresolved_clusters():
    matrix = matrix_with_eigenvalues(SPECTRA["apart"])
    exact = np.linalg.eigh(matrix).eigenvectors
    refined, clusters = refine_eigenvectors(
        matrix, exact.astype(np.float32).astype(np.float64)
    )
    assert np.abs(refined - exact).max() < 1e-12 and not clusters
    matrix = matrix_with_eigenvalues(SPECTRA["closer than single precision sees"])
    _, clusters = refine_eigenvectors(
        matrix,
        np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64),
    )
    assert [sorted(columns) for columns in clusters] == [[1, 2], [3, 4, 5]]


def test_job_matches_svd_reference(spark, sample):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(sample["embeddings"], key=lambda row: row["vec_id"])
        ]
    )
    whitened_df = whiten_embeddings(spark, sample.folder)
    actual = np.array(
        [
            vector
            for _, vector in sorted(
                collect_rows(whitened_df.select("vec_id", "whitened"))
            )
        ]
    )
    assert_close_up_to_sign(
        actual, whiten_with_svd(np.unique(vectors, axis=0), vectors, 64), 1e-10
    )
    assert "Exchange" not in explain_plan(whitened_df)


@pytest.mark.parametrize("distinct", [True, False])
def test_fit_is_accurate_with_large_offset_and_duplicates(spark, distinct):
    vectors = (
        np.random.default_rng(2).integers(-9, 9, (900, 12)) * np.arange(1.0, 13) + 1e13
    )
    vectors[::3] = vectors[0]
    embeddings = table(spark, enumerate(vectors.tolist())).repartition(5)
    whitening = Whitening.fit(embeddings, components=4, distinct=distinct)
    train_vectors = np.unique(vectors, axis=0) if distinct else vectors
    actual = np.array(
        [row[2] for row in sorted(collect_rows(whitening.apply(embeddings)))]
    )
    assert_close_up_to_sign(actual, whiten_with_svd(train_vectors, vectors, 4), 1e-11)
    variances = np.linalg.eigvalsh(np.cov((train_vectors - 1e13).T))[::-1]
    assert whitening.explained == pytest.approx(
        variances[:4] / variances.sum(), rel=1e-12
    )
    assert (
        whitening.moments.count == len(train_vectors)
        and 0 < whitening.identity_error < 1e-12
    )


def test_invalid_vectors_become_null_and_zero_variance_components_are_dropped(spark):
    valid_rows = [(1, [0.0, 7.0, 0.0]), (None, [2.0, 7.0, 0.0]), (1, [-0.0, 7.0, 0.0])]
    invalid = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, math.inf, 1.0],
        [-math.inf, 1.0, 1.0],
        [5.0],
    ]
    embeddings = with_clashing_columns(
        table(spark, [*valid_rows, *enumerate(invalid)]), "whitened"
    )
    whitened_df = Whitening.fit(embeddings, components=16).apply(embeddings)
    assert whitened_df.columns == embeddings.columns
    assert [row.whitened for row in whitened_df.collect()] == [
        [-1.0],
        [1.0],
        [-1.0],
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None)], [None]), ([(1, [0.1, 3.0])] * 3, [[]] * 3)],
)
def test_fewer_than_two_distinct_vectors(spark, rows, expected):
    whitening = Whitening.fit(table(spark, rows), distinct=False)
    assert [
        row.whitened for row in whitening.apply(table(spark, rows)).collect()
    ] == expected
    assert whitening.identity_error == 0 and not len(whitening.explained)


@pytest.mark.parametrize("components", [3, 8])
def test_reconstruction_error_equals_variance_of_dropped_components(spark, components):
    vectors = np.random.default_rng(3).normal(50, np.arange(1, 9), (200, 8))
    embeddings = with_clashing_columns(
        table(spark, [*enumerate(vectors.tolist()), (200, None)]), "restored"
    )
    whitening = Whitening.fit(embeddings, components)
    *restored, null_result = (
        row.restored
        for row in whitening.restore(whitening.apply(embeddings))
        .sort("vec_id")
        .collect()
    )
    dropped_variance = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[
        : 8 - components
    ].sum()
    assert ((restored - vectors) ** 2).sum(axis=1).mean() == pytest.approx(
        dropped_variance, rel=1e-10, abs=1e-22
    )
    assert null_result is None


@pytest.mark.parametrize("count", [0, 1, 60])
def test_saved_model_round_trips_exactly_and_cannot_be_overwritten(
    spark, tmp_path, count
):
    embeddings = table(
        spark, enumerate(np.random.default_rng(4).normal(1e9, 1, (60, 20)).tolist())
    )
    fitted = Whitening.fit(embeddings.filter(f"vec_id < {count}"), components=5)
    path = str(tmp_path / "fit [1]")
    with pytest.raises(FileNotFoundError):
        load_whitening(spark, path)
    save_whitening(spark, fitted, path)
    loaded = load_whitening(spark, path)
    np.testing.assert_equal(astuple(loaded), astuple(fitted))
    assert loaded.apply(embeddings).collect() == fitted.apply(embeddings).collect()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_whitening(spark, fitted, path)
