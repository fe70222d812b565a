import numpy as np
import pytest


def assert_gradients_match_finite_differences(weights, loss_and_gradients):
    """Check each array's gradient against a central difference along a random direction over its nonzero entries."""
    weights = {name: array.astype(np.float64) for name, array in weights.items()}
    gradients = loss_and_gradients(weights)[1]
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        # Keep the step small enough that no argmax changes.
        step = (
            1e-8
            * np.random.default_rng(0).normal(size=gradient.shape)
            * (gradient != 0)
        )
        loss_plus, loss_minus = (
            loss_and_gradients(weights | {name: weights[name] + sign * step})[0]
            for sign in (1, -1)
        )
        assert gradient.any() and (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name
