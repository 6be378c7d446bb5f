import subprocess
import sys
from functools import partial

import numpy as np
import pytest
from pyspark import cloudpickle

from stayspark.learning.network import AdamW, Network
from tests import brute_force

FEATURES = np.array([[2.0, 1], [0, 1], [1, 3]])
LABELS = np.array([2.5, 2.5, 1.5])
FIXED_WEIGHT_NETWORK = Network((2, 2, 1), np.array([1, -1, 0.5, 0.5, 0, -1, 2, 1, 0.5]))


def test_network_matches_hand_computed_values():
    assert FIXED_WEIGHT_NETWORK.predict(FEATURES, np.asarray).tolist() == [
        3.0,
        0.5,
        1.5,
    ]
    loss, gradient = FIXED_WEIGHT_NETWORK.gradient(FEATURES, LABELS, "mse")
    assert (loss, *gradient[-3:]) == pytest.approx((4.25, 1 / 3, 1 / 6, -1))
    optimizer = AdamW.fresh(FIXED_WEIGHT_NETWORK, np.float64)
    optimizer.step(gradient, rate=0.001, decay=0)
    assert optimizer.network.parameters[-3:] == pytest.approx([1.999, 0.999, 0.501])


def test_initial_weights_are_seeded_and_scaled_by_fan_in():
    network = Network.random((40, 256, 256, 128, 64, 1), seed=1)
    assert network.parameters.size == 256 * 40 + 107_265
    assert np.array_equal(
        network.parameters, Network.random(network.widths, seed=1).parameters
    )
    for weights, bias in network.layers():
        assert (
            0.9
            < np.abs(np.append(weights, bias)).max() * weights.shape[1] ** 0.5
            <= 1.000001
        )


@pytest.mark.parametrize("dropout", [0.0, 0.4])
@pytest.mark.parametrize("loss", ["mse", "mae", "huber"])
def test_gradients_match_finite_differences(loss, dropout):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(30, 4))
    labels = rng.normal(size=30)
    network = Network.random((4, 6, 5, 1), seed=2).astype(np.float64)

    def evaluate(delta):
        perturbed = Network(network.widths, network.parameters + delta)
        return perturbed.gradient(
            features, labels, loss, dropout, np.random.default_rng(9)
        )

    deltas = 1e-6 * np.eye(network.parameters.size)
    numerical_gradient = [
        (evaluate(delta)[0] - evaluate(-delta)[0]) / 2e-6 / 30 for delta in deltas
    ]
    assert evaluate(0)[1] == pytest.approx(numerical_gradient, abs=1e-7)


def test_dropout_applies_rate_and_rescales_activations():
    identity_network = Network((1, 1, 1), np.array([1.0, 0, 1, 0]))
    ones = np.ones((100_000, 1))
    rng = np.random.default_rng(0)
    total_losses = [
        identity_network.gradient(ones, 0 * ones[:, 0], loss, 0.2, rng)[0]
        for loss in ("mae", "mse")
    ]
    assert total_losses == pytest.approx([100_000, 100_000 / 0.8], rel=0.01)


def test_adamw_matches_reference_update():
    rng = np.random.default_rng(0)
    optimizer = AdamW.fresh(FIXED_WEIGHT_NETWORK, np.float64)
    weights = FIXED_WEIGHT_NETWORK.parameters.copy()
    moments = [0, 0]
    for step in range(1, 200):
        gradient = rng.normal(size=weights.size) * np.logspace(-12, 4, weights.size)
        optimizer.step(gradient, 0.01, 0.1)
        brute_force.adamw_step(weights, gradient, moments, step, 0.01, 0.1)
    assert optimizer.network.parameters == pytest.approx(weights, rel=1e-10)


def test_moments_never_become_subnormal_with_zero_gradients():
    optimizer = AdamW.fresh(FIXED_WEIGHT_NETWORK)
    for step in range(1200):
        optimizer.step(np.full(9, step == 0, np.float32), 0.001, 0)
        assert not 0 < optimizer.moments[0, 0] < np.finfo(np.float32).smallest_normal


def test_pickled_network_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        partial(FIXED_WEIGHT_NETWORK.predict, FEATURES, np.asarray)
    )
    script = "import pickle, sys; sys.modules['stayspark'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )
