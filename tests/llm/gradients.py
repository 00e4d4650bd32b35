"""Numerical checks for analytic gradients."""

import numpy as np
import pytest


def assert_gradients_match(loss_fn, weights, gradients, eps=1e-6):
    """Check each gradient against a central finite difference along a random direction."""
    for name, gradient in gradients.items():
        direction = np.random.default_rng(0).normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss_fn(weights | {name: weights[name] + step * direction})
            for step in (eps, -eps)
        )
        assert (loss_plus - loss_minus) / (2 * eps) == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        ), name
