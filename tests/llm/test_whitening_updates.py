import math

import numpy as np
import pytest

from feedmill.llm.whitening.transform import Whitening
from feedmill.llm.whitening.updates import drift, update_whitening, compute_moments
from tests.llm.corpus import with_clashing_columns
from tests.llm.test_neighbours import table
from tests.llm.test_whitening import assert_close_up_to_sign, whiten_with_svd

RNG = np.random.default_rng(0)
INITIAL_VECTORS = RNG.normal(size=(300, 6)) * np.arange(1, 7) + 1e9
UPDATE_VECTORS = RNG.normal(size=(100, 6)) * np.arange(9, 3, -1) + 1e9 + 5
INVALID_VECTORS = [None, [], [1.0], [math.nan] * 6, [math.inf] * 6, [None] * 6]


def embeddings(spark, vectors):
    return with_clashing_columns(table(spark, list(enumerate(vectors))))


@pytest.fixture(scope="module")
def fitted(spark):
    return Whitening.fit(embeddings(spark, INITIAL_VECTORS.tolist()), components=4)


@pytest.fixture(scope="module")
def later(spark, fitted):
    return compute_moments(
        embeddings(
            spark,
            [*UPDATE_VECTORS.tolist(), *UPDATE_VECTORS[:30].tolist(), *INVALID_VECTORS],
        ),
        fitted,
    )


def test_incremental_update_matches_full_refit(spark, fitted, later):
    all_vectors = np.vstack([INITIAL_VECTORS, UPDATE_VECTORS])
    whitening = update_whitening(fitted, later)
    rows = (
        whitening.apply(embeddings(spark, all_vectors.tolist()))
        .orderBy("vec_id")
        .collect()
    )
    actual = np.array([row.whitened for row in rows])
    assert_close_up_to_sign(actual, whiten_with_svd(all_vectors, all_vectors, 4), 1e-11)
    assert whitening.moments.count == 400 and whitening.identity_error < 1e-13
    assert len(update_whitening(fitted, later, components=6).variances) == 6


def test_drift_matches_mean_and_covariance_error_of_whitened_batch(fitted, later):
    whitened = whiten_with_svd(INITIAL_VECTORS, UPDATE_VECTORS, 4)
    expected = (
        np.abs(whitened.mean(axis=0)).max(),
        np.abs(np.cov(whitened.T, bias=True) - np.eye(4)).max(),
    )
    assert drift(fitted, later) == pytest.approx(expected, abs=1e-10)
    assert max(drift(fitted, fitted.moments)) < 1e-13


def test_update_without_valid_vectors_is_noop(spark, fitted):
    for vectors in ([], INVALID_VECTORS):
        empty_moments = compute_moments(
            embeddings(spark, vectors), fitted, distinct=False
        )
        assert (
            drift(fitted, empty_moments) == (0, 0)
            and update_whitening(fitted, empty_moments) is fitted
        )
