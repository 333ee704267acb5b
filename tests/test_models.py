"""Network layers against finite differences, and data-parallel fits on planted signals."""

import numpy as np
import pytest

from panelcast.models import layers as L
from panelcast.models.network import Network, Optimizer
from panelcast.models.training import  predict


def test_optimizers_reduce_a_quadratic():
    for opt in (Optimizer("adam", 0.1), Optimizer("sgd", 0.1), Optimizer("rmsprop", 0.05)):
        p = {"w": np.array([3.0, -2.0])}
        s = opt.init_state(p)
        for _ in range(200):
            opt.step(p, {"w": 2 * p["w"]}, s)
        assert np.abs(p["w"]).max() < 0.1, opt.kind


def test_recurrent_states_keep_the_values_of_a_gate_side_by_side():
    # Made-up sequences: two models, six samples, five steps of two values.
    x = np.random.default_rng(9).normal(size=(2, 6, 5, 2))
    layer = L.Recurrent(3)
    params, _ = layer.build(np.random.default_rng(1), (1, 5, 2))
    out, ((_, states, _),) = layer.forward({k: np.stack([v, v]) for k, v in params.items()}, x, None)
    assert out.shape == (2, 6, 5, 3) and states.shape == (6, 2, 3, 6)
    np.testing.assert_array_equal(states[1:].transpose(1, 3, 0, 2), out)
