"""A network as a list of layers, with losses and optimizers.

A ``Network`` is a description (layers and the per-sample input shape); its
state is a plain dict of named NumPy arrays, so the state can be flattened into
one vector, shipped to tasks, averaged across shards and stored as a weights
table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelcast.models.layers import Context, Layer


class Network:
    """Layers applied in order to samples of shape ``input_shape`` (without the batch axis)."""

    def __init__(self, layers: list[Layer], input_shape: tuple[int, ...]):
        self.layers = layers
        self.input_shape = tuple(input_shape)
        self.width = 0  # values that all layers make of one sample
        self._shapes: dict[str, tuple[int, ...]] = {}
        self._buffers: set[str] = set()
        self._layer_names: list[dict[str, str]] = []
        probe = np.random.default_rng(0)
        shape: tuple[int, ...] = (1,) + self.input_shape
        for idx, layer in enumerate(layers):
            params, shape = layer.build(probe, shape)
            names = {k: f"l{idx}_{type(layer).__name__.lower()}_{k}" for k in params}
            self._layer_names.append(names)
            for k, v in params.items():
                self._shapes[names[k]] = v.shape
                if k in layer.buffers:
                    self._buffers.add(names[k])
            self.width += int(np.prod(shape))
        self.output_shape = shape[1:]
        # Trained tensors come first in a flattened model, running statistics after them.
        self.order = sorted(self._shapes, key=lambda k: (k in self._buffers, k))
        sizes = {k: int(np.prod(v)) for k, v in self._shapes.items()}
        self.size = sum(sizes.values())
        # A value passes through about eight operations, each as costly as a product with a parameter.
        self.work = self.size + 8 * self.width
        self.trained = self.size - sum(sizes[k] for k in self._buffers)

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return dict(self._shapes)

    @property
    def buffers(self) -> set[str]:
        return set(self._buffers)

    def init(self, seed: int) -> dict[str, np.ndarray]:
        rng = np.random.default_rng(seed)
        out: dict[str, np.ndarray] = {}
        shape: tuple[int, ...] = (1,) + self.input_shape
        for layer, names in zip(self.layers, self._layer_names):
            params, shape = layer.build(rng, shape)
            out.update({names[k]: v.astype(np.float64) for k, v in params.items()})
        return out

    def tensors(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Named views of flattened models, one in each row of ``flat``."""
        out, at = {}, 0
        for k in self.order:
            size = int(np.prod(self._shapes[k]))
            out[k] = flat[:, at:at + size].reshape(len(flat), *self._shapes[k])
            at += size
        return out

    def _local(self, params, names):
        return {k: params[full] for k, full in names.items()}

    def forward_all(self, params, x, train: bool = False, rngs: list[np.random.Generator] | None = None):
        """Run several models at once: the first axis of all parameters and of ``x`` is the model."""
        ctx = Context(train=train, rngs=rngs or [np.random.default_rng(0) for _ in x])
        caches = []
        a = x.reshape(x.shape[:2] + self.input_shape)
        for layer, names in zip(self.layers, self._layer_names):
            a, cache = layer.forward(self._local(params, names), a, ctx)
            caches.append(cache)
        updates = {}
        for layer, names in zip(self.layers, self._layer_names):
            for k, v in ctx.updates.get(id(layer), {}).items():
                updates[names[k]] = v
        return a, caches, updates

    def backward_all(self, params, caches, dout):
        grads: dict[str, np.ndarray] = {}
        first = next((n for n, names in enumerate(self._layer_names) if names), len(self.layers))
        d = dout
        for n in range(len(self.layers) - 1, first - 1, -1):
            names = self._layer_names[n]
            d, g = self.layers[n].backward(self._local(params, names), caches[n], d, n > first)
            grads.update({names[k]: v for k, v in g.items()})
        return grads

    def forward(self, params, x, train: bool = False, rng: np.random.Generator | None = None):
        out, caches, updates = self.forward_all({k: v[None] for k, v in params.items()}, x[None], train, rng and [rng])
        return out[0], caches, {k: v[0] for k, v in updates.items()}

    def backward(self, params, caches, dout):
        grads = self.backward_all({k: v[None] for k, v in params.items()}, caches, dout[None])
        return {k: v[0] for k, v in grads.items()}

    def predict(self, params, x, batch: int = 4096) -> np.ndarray:
        outs = [self.forward(params, x[i:i + batch])[0] for i in range(0, len(x), batch)]
        if not outs:
            return np.zeros((0,) + self.output_shape)
        return np.concatenate(outs, axis=0)


# ---------------------------------------------------------------- losses

def losses_and_grads(kind: str, out: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each model (first axis), the mean loss over its batch and the gradient with respect to ``out``.

    mse           mean over all elements of (out - y)^2
    bce_logits    binary cross-entropy of sigmoid(out) against y in {0, 1}
    ce_logits     softmax cross-entropy of out (N, C) against integer labels y
    """
    m, n = out.shape[:2]
    if kind == "mse":
        diff = out - y.reshape(out.shape)
        return (diff * diff).reshape(m, -1).mean(axis=1), 2.0 * diff / (diff.size // m)
    if kind == "bce_logits":
        z = out.reshape(m, -1)
        t = y.reshape(m, -1)
        loss = np.maximum(z, 0) - z * t + np.log1p(np.exp(-np.abs(z)))
        p = 0.5 * (1 + np.tanh(0.5 * z))
        return loss.mean(axis=1), ((p - t) / n).reshape(out.shape)
    if kind == "ce_logits":
        labels = y.reshape(m, n, 1).astype(np.int64)
        z = out - out.max(axis=2, keepdims=True)
        e = np.exp(z)
        total = e.sum(axis=2, keepdims=True)
        loss = np.log(total) - np.take_along_axis(z, labels, 2)
        p = e / total
        np.put_along_axis(p, labels, np.take_along_axis(p, labels, 2) - 1.0, 2)
        return loss.reshape(m, n).mean(axis=1), p / n
    raise ValueError(f"unknown loss {kind!r}")


def loss_and_grad(kind: str, out: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """The same for one model, without the first axis."""
    losses, grads = losses_and_grads(kind, out[None], y[None])
    return float(losses[0]), grads[0]


# ---------------------------------------------------------------- optimizers

@dataclass(frozen=True)
class Optimizer:
    """Update rule: 'adam' (Kingma and Ba, 2015), 'rmsprop' or 'sgd'."""

    kind: str = "adam"
    lr: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    rho: float = 0.9
    eps: float = 1e-7

    def init_state(self, params: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        state = {"t": np.zeros(1)}
        if self.kind == "adam":
            state.update({f"m:{k}": np.zeros_like(v) for k, v in params.items()})
            state.update({f"v:{k}": np.zeros_like(v) for k, v in params.items()})
        elif self.kind == "rmsprop":
            state.update({f"v:{k}": np.zeros_like(v) for k, v in params.items()})
        return state

    def step(self, params, grads, state) -> None:
        """Update ``params`` and ``state`` in place from ``grads``; models that share them are at the same step."""
        state["t"] = state["t"] + 1
        t = float(state["t"].flat[0])
        for k, g in grads.items():
            if self.kind == "sgd":
                params[k] -= self.lr * g
                continue
            v = state[f"v:{k}"]
            decay = self.rho if self.kind == "rmsprop" else self.beta2
            change = g * g
            change *= 1 - decay
            v *= decay
            v += change
            np.sqrt(v, out=change)
            if self.kind == "rmsprop":
                change += self.eps
                params[k] -= self.lr * g / change
            else:
                m = state[f"m:{k}"]
                m *= self.beta1
                m += (1 - self.beta1) * g
                # Both moments start at zero; the corrections for that are taken out of the division.
                root = (1 - self.beta2 ** t) ** 0.5
                change += self.eps * root
                np.divide(m, change, out=change)
                change *= self.lr * root / (1 - self.beta1 ** t)
                params[k] -= change
