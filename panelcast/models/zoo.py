"""The network shapes the modelling jobs fit.

Classifier and binary heads end in logits: the softmax or sigmoid is applied
once, inside the cross-entropy loss and when probabilities are reported.
"""

from __future__ import annotations

from panelcast.models import layers as L
from panelcast.models.network import Network


def tanh_binary(n_features: int) -> Network:
    """Dense 64 tanh, dense 128 tanh, one logit (sigmoid in the loss)."""
    return Network([L.Dense(64, "tanh"), L.Dense(128, "tanh"), L.Dense(1)], (n_features,))


def batchnorm_swish_regressor(n_features: int, width: int = 8, blocks: int = 3) -> Network:
    """``blocks`` x (dense ``width``, batch normalisation, swish), then dense 1."""
    layers: list[L.Layer] = []
    for _ in range(blocks):
        layers += [L.Dense(width), L.BatchNorm(), L.Activation("swish")]
    return Network(layers + [L.Dense(1)], (n_features,))


def dense_classifier(n_inputs: int, hidden: tuple[int, ...], classes: int, activation: str = "relu") -> Network:
    """Dense hidden layers with one activation, then ``classes`` logits."""
    layers: list[L.Layer] = [L.Dense(h, activation) for h in hidden]
    return Network(layers + [L.Dense(classes)], (n_inputs,))


def recurrent_all_steps(steps: int, features: int, hidden: int = 8, depth: int = 2, cell: str = "lstm",
                        relu: bool = False, sigmoid: bool = False) -> Network:
    """Stacked recurrent layers; every step's output flattened, optional ReLU, linear to 1,
    optional sigmoid."""
    layers: list[L.Layer] = [L.Recurrent(hidden, cell) for _ in range(depth)] + [L.Flatten()]
    if relu:
        layers.append(L.Activation("relu"))
    layers.append(L.Dense(1))
    if sigmoid:
        layers.append(L.Activation("sigmoid"))
    return Network(layers, (steps, features))


def recurrent_last_step(steps: int, features: int, hidden: int = 10, bidirectional: bool = False) -> Network:
    """One LSTM (two-way when asked) read at the last position, linear to 1."""
    return Network([L.Recurrent(hidden, "lstm", bidirectional, last=True), L.LastStep(), L.Dense(1)], (steps, features))


def recurrent_dense_head(steps: int, features: int, hidden: int, outputs: int) -> Network:
    """LSTM final state, ReLU, dense 128 ReLU, then ``outputs`` values (logits for classes)."""
    return Network([L.Recurrent(hidden, last=True), L.LastStep(), L.Activation("relu"), L.Dense(128, "relu"),
                    L.Dense(outputs)], (steps, features))


def stacked_dropout_lstm(steps: int, features: int, units: tuple[int, int] = (128, 32),
                         dropout: float = 0.3) -> Network:
    """Two LSTMs with input dropout, linear dense 50, dense 1."""
    return Network([L.Dropout(dropout), L.Recurrent(units[0]), L.Dropout(dropout), L.Recurrent(units[1], last=True),
                    L.LastStep(), L.Dense(50), L.Dense(1)], (steps, features))


def small_cnn(side: int = 28, classes: int = 10) -> Network:
    """3x3 ReLU convolutions of 32, 64, 64 filters with 2x2 pooling after the first two,
    dense 64 ReLU, then ``classes`` logits."""
    return Network([L.Reshape((side, side, 1)), L.Conv2D(32), L.MaxPool2D(), L.Conv2D(64), L.MaxPool2D(),
                    L.Conv2D(64), L.Flatten(), L.Dense(64, "relu"), L.Dense(classes)], (side * side,))
