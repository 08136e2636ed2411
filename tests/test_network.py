"""Tests for the forward and backward passes against reference equations and finite differences."""

import tracemalloc
from unittest import mock

import numpy as np
import pytest

from tests import plain
from tickertide.forecasting.inference import predict_segment_outputs
from tickertide.forecasting.network import Architecture, Model, Network
from tickertide.forecasting.shards import INFERENCE_BATCH_SIZE
from tickertide.forecasting.store import to_tensor_rows

ARCHITECTURES = [
    Architecture(
        inputs=3,
        lstm_units=(4, 3),
        dropout=(0.3, 0.2),
        dense_units=(2, 1),
        time_steps=5,
    ),
    Architecture(inputs=2, lstm_units=(3, 3, 3), dropout=(0, 0.2, 0), dense_units=(1,)),
]


def make_random_case(shape, samples=6):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(samples, shape.time_steps, shape.inputs))
    return rng.normal(scale=0.7, size=shape.parameters), x, rng.normal(size=samples)


def get_named_tensors(model):
    return {
        name: values.reshape(num_rows, -1)
        for name, num_rows, _, values in to_tensor_rows(model)
    }


@pytest.mark.parametrize("shape", ARCHITECTURES)
def test_predict_matches_reference_and_is_stateless_across_batches(shape):
    weights, x, _ = make_random_case(shape)
    expected = plain.compute_network_outputs(
        get_named_tensors(Model(shape, weights)), x
    )
    network = Network(shape, weights)
    for batch in (slice(0, 3), slice(3, 6), slice(0, 1), slice(None)):
        np.testing.assert_allclose(
            network.predict(x[batch]), expected[batch], atol=1e-12
        )


@pytest.mark.parametrize("shape", ARCHITECTURES)
def test_gradient_under_dropout_matches_finite_differences(shape):
    weights, x, y = make_random_case(shape)
    initial_weights = weights.copy()
    network = Network(shape, weights)

    def evaluate(perturbation):
        weights[:] = initial_weights + perturbation
        return network.loss_and_gradient(x, y, np.random.default_rng(1))

    expected = [
        (evaluate(step)[0] - evaluate(-step)[0]) / 2e-6
        for step in 1e-6 * np.eye(len(initial_weights))
    ]
    np.testing.assert_allclose(evaluate(0)[1], expected, atol=1e-7)


def test_large_inputs_produce_finite_outputs():
    weights, x, _ = make_random_case(ARCHITECTURES[0])
    assert np.isfinite(Network(ARCHITECTURES[0], weights).predict(x * 1e12)).all()


def test_float64_avoids_tanh_and_is_accurate_for_saturated_gates():
    weights, x, _ = make_random_case(ARCHITECTURES[0])
    x *= np.logspace(-3, 4, len(x))[:, None, None]
    with np.errstate(over="ignore"):
        expected = plain.compute_network_outputs(
            get_named_tensors(Model(ARCHITECTURES[0], weights)), x
        )
    with mock.patch.object(np, "tanh", side_effect=AssertionError), np.errstate(
        over="raise"
    ):
        actual = Network(ARCHITECTURES[0], weights).predict(x)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


def test_weight_initialization():
    model = Model.untrained(Architecture(inputs=12))
    tensors = get_named_tensors(model)
    assert model.weights.size == 32_673
    recurrent = tensors["lstm2_recurrent"]
    np.testing.assert_allclose(recurrent @ recurrent.T, np.eye(32), atol=1e-12)
    assert tensors["lstm2_bias"].tolist() == [[0] * 32 + [1] * 32 + [0] * 64]


@pytest.mark.parametrize("layout", [{"dropout": (0.2,)}, {"dense_units": (4,)}])
def test_rejects_invalid_architectures(layout):
    with pytest.raises(ValueError):
        Architecture(**layout)


def test_rejects_network_too_large_to_broadcast():
    with pytest.raises(ValueError, match="too many"):
        predict_segment_outputs(
            Model(Architecture(lstm_units=(2000, 2000)), np.empty(0))
        )


def test_first_layer_skips_input_gradient():
    weights, x, y = make_random_case(ARCHITECTURES[0])
    network = Network(ARCHITECTURES[0], weights)
    network.loss_and_gradient(x, y, np.random.default_rng(1))
    assert [layer._d_operands.any() for layer in network._layers] == [False, True]


def test_backward_treats_omitted_output_gradients_as_zero():
    weights, x, y = make_random_case(ARCHITECTURES[0])
    network = Network(ARCHITECTURES[0], weights)
    network.loss_and_gradient(x, y, np.random.default_rng(1))
    layer = network._layers[-1]
    d_outputs = np.zeros_like(layer._outputs)
    d_outputs[-1] = np.random.default_rng(2).normal(size=d_outputs[-1].shape)
    expected, actual = np.empty((2, *layer._matrix.shape))
    d_inputs = layer.backward(d_outputs, expected, to_inputs=True).copy()
    np.testing.assert_array_equal(
        layer.backward(d_outputs[-1:], actual, to_inputs=True), d_inputs
    )
    np.testing.assert_array_equal(actual, expected)


def test_dropout_between_layers_allocates_mask_without_copying_outputs():
    shape = Architecture(time_steps=200)
    weights, x, y = (
        values.astype(np.float32) for values in make_random_case(shape, samples=32)
    )
    network = Network(shape, weights / 10)
    network.loss_and_gradient(x, y, np.random.default_rng(1))
    tracemalloc.start()
    try:
        network.loss_and_gradient(x, y, np.random.default_rng(1))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    mask_bytes = shape.time_steps * shape.lstm_units[0] * len(x) * weights.itemsize
    assert peak_bytes < 1.5 * mask_bytes


def test_float64_matmuls_stay_within_openblas_copy_threshold():
    shape = Architecture()
    weights, x, _ = make_random_case(shape, samples=INFERENCE_BATCH_SIZE)
    model = Model(shape, weights / 10)
    with mock.patch.object(np, "matmul", wraps=np.matmul) as matmul:
        actual = Network(shape, model.weights).predict(x)
    np.testing.assert_allclose(
        actual, plain.compute_network_outputs(get_named_tensors(model), x), atol=1e-12
    )
    # OpenBLAS copies the operands when a matrix product exceeds one million multiplications.
    operands = [call.args for call in matmul.call_args_list]
    assert max(left.shape[-2] * right.size for left, right in operands) <= 1_000_000
