"""NumPy forward and backward passes for the layers the model jobs use.

These run inside Spark tasks on one shard of samples at a time (see
``training``); they are the per-task arithmetic of a data-parallel fit, not a
general tensor library. A layer runs several models of one shape at once, each on
its own batch: the first axis of every array and parameter is the model, the second
one of ``x``, ``y`` and their gradients the sample.

* ``forward(params, x, ctx)`` returns ``(y, cache)``
* ``backward(params, cache, dy, inner)`` returns ``(dx, grads)``; ``dx`` may be None unless ``inner``

Arithmetic follows the type of the samples and parameters. Layers return arrays in which the
values of one feature lie side by side for all samples, which makes narrow layers much faster.

``ctx`` carries the training flag, a random generator per model (dropout) and a dict
that collects running-statistic updates (batch normalisation). Parameter names
are prefixed per layer by ``Network``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Context:
    train: bool
    rngs: list[np.random.Generator]  # one for each model
    updates: dict = field(default_factory=dict)


def _glorot(rng: np.random.Generator, fan_in: int, fan_out: int, shape) -> np.ndarray:
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=shape)


# ---------------------------------------------------------------- activations

def _act(name: str, z: np.ndarray) -> np.ndarray:
    if name == "linear":
        return z
    if name == "relu":
        return np.maximum(z, 0.0)
    if name == "tanh":
        return np.tanh(z)
    if name == "sigmoid":
        return 0.5 * (1.0 + np.tanh(0.5 * z))
    if name == "swish":
        return z * 0.5 * (1.0 + np.tanh(0.5 * z))
    raise ValueError(f"unknown activation {name!r}")


def _act_grad(name: str, z: np.ndarray, a: np.ndarray, da: np.ndarray) -> np.ndarray:
    if name == "linear":
        return da
    if name == "relu":
        return da * (z > 0)
    if name == "tanh":
        slope = a * a
        np.subtract(1.0, slope, out=slope)
        slope *= da
        return slope
    if name == "sigmoid":
        return da * a * (1.0 - a)
    if name == "swish":
        s = 0.5 * (1.0 + np.tanh(0.5 * z))
        return da * (s + z * s * (1.0 - s))
    raise ValueError(f"unknown activation {name!r}")


class Layer:
    """Base layer: no parameters, identity shape."""

    buffers: tuple[str, ...] = ()

    def build(self, rng: np.random.Generator, in_shape: tuple[int, ...]):
        return {}, in_shape

    def forward(self, p, x, ctx):
        raise NotImplementedError

    def backward(self, p, cache, dy, inner=True):
        raise NotImplementedError


class Activation(Layer):
    def __init__(self, name: str):
        self.name = name

    def forward(self, p, x, ctx):
        a = _act(self.name, x)
        return a, (x, a)

    def backward(self, p, cache, dy, inner=True):
        x, a = cache
        return _act_grad(self.name, x, a, dy), {}


class Dense(Layer):
    """Affine map of the last axis followed by an activation."""

    def __init__(self, units: int, activation: str = "linear"):
        self.units = units
        self.activation = activation

    def build(self, rng, in_shape):
        d = in_shape[-1]
        return ({"w": _glorot(rng, d, self.units, (d, self.units)), "b": np.zeros(self.units)},
                in_shape[:-1] + (self.units,))

    def forward(self, p, x, ctx):
        flat = x.reshape(len(x), -1, x.shape[-1])
        z = (p["w"].swapaxes(1, 2) @ flat.swapaxes(1, 2)).swapaxes(1, 2)
        z += p["b"][:, None]
        a = _act(self.activation, z)
        return a.reshape(x.shape[:-1] + (self.units,)), (x.shape, flat, z, a)

    def backward(self, p, cache, dy, inner=True):
        shape, x, z, a = cache
        dz = _act_grad(self.activation, z, a, dy.reshape(a.shape))
        dx = (p["w"] @ dz.swapaxes(1, 2)).swapaxes(1, 2).reshape(shape) if inner else None
        return dx, {"w": x.swapaxes(1, 2) @ dz, "b": dz.sum(axis=1)}


class BatchNorm(Layer):
    """Batch normalisation over the batch axis with running averages for scoring."""

    buffers = ("mean", "var")

    def __init__(self, momentum: float = 0.99, eps: float = 1e-3):
        self.momentum = momentum
        self.eps = eps

    def build(self, rng, in_shape):
        d = in_shape[-1]
        return ({"gamma": np.ones(d), "beta": np.zeros(d), "mean": np.zeros(d), "var": np.ones(d)}, in_shape)

    def forward(self, p, x, ctx):
        if ctx.train:
            mu, var = x.mean(axis=1), x.var(axis=1)
            m = self.momentum
            ctx.updates[id(self)] = {"mean": m * p["mean"] + (1 - m) * mu, "var": m * p["var"] + (1 - m) * var}
        else:
            mu, var = p["mean"], p["var"]
        inv = 1.0 / np.sqrt(var + self.eps)[:, None]
        xh = (x - mu[:, None]) * inv
        return p["gamma"][:, None] * xh + p["beta"][:, None], (xh, inv, ctx.train)

    def backward(self, p, cache, dy, inner=True):
        xh, inv, train = cache
        grads = {"gamma": (dy * xh).sum(axis=1), "beta": dy.sum(axis=1)}
        dxh = dy * p["gamma"][:, None]
        if not train:
            return dxh * inv, grads
        n = dy.shape[1]
        dx = inv / n * (n * dxh - dxh.sum(axis=1, keepdims=True) - xh * (dxh * xh).sum(axis=1, keepdims=True))
        return dx, grads


class Dropout(Layer):
    """Inverted dropout; for (N, T, F) input one mask per sample and feature,
    shared by every step, as recurrent input dropout is usually applied."""

    def __init__(self, rate: float):
        self.rate = rate

    def forward(self, p, x, ctx):
        if not ctx.train or self.rate <= 0:
            return x, None
        shape = (x.shape[1], 1, x.shape[3]) if x.ndim == 4 else x.shape[1:]
        kept = np.stack([rng.random(shape, x.dtype) for rng in ctx.rngs]) >= self.rate
        mask = kept * x.dtype.type(1.0 / (1.0 - self.rate))
        return x * mask, mask

    def backward(self, p, cache, dy, inner=True):
        return (dy if cache is None else dy * cache), {}


class Flatten(Layer):
    def build(self, rng, in_shape):
        return {}, (in_shape[0], int(np.prod(in_shape[1:])))

    def forward(self, p, x, ctx):
        return x.reshape(*x.shape[:2], -1), x.shape

    def backward(self, p, cache, dy, inner=True):
        return dy.reshape(cache), {}


class LastStep(Layer):
    """The output at the last position of a sequence: (N, T, H) -> (N, H)."""

    def build(self, rng, in_shape):
        return {}, (in_shape[0], in_shape[-1])

    def forward(self, p, x, ctx):
        return x[:, :, -1], x.shape

    def backward(self, p, cache, dy, inner=True):
        dx = np.zeros(cache, dy.dtype)
        dx[:, :, -1] = dy
        return dx, {}


class Recurrent(Layer):
    """Tanh RNN or LSTM over (N, T, F), returning every step's output (N, T, H).

    With ``bidirectional`` a second cell reads the sequence backwards and its
    outputs are aligned to the same positions and concatenated, so position t
    holds [forward state after t, backward state after reading T-1 down to t].
    State starts at zero for every sample. LSTM gates are ordered i, f, g, o.
    With ``last`` only the last position is returned, for which the second cell
    has read a single step.
    """

    def __init__(self, units: int, cell: str = "lstm", bidirectional: bool = False, last: bool = False):
        if cell not in ("lstm", "rnn"):
            raise ValueError(cell)
        self.units = units
        self.cell = cell
        self.bidirectional = bidirectional
        self.last = last

    def build(self, rng, in_shape):
        f, h = in_shape[-1], self.units
        g = 4 if self.cell == "lstm" else 1
        params = {}
        for d in (["fw", "bw"] if self.bidirectional else ["fw"]):
            params[f"{d}_w"] = _glorot(rng, f, g * h, (f, g * h))
            params[f"{d}_u"] = _glorot(rng, h, g * h, (h, g * h))
            b = np.zeros(g * h)
            if self.cell == "lstm":
                b[h:2 * h] = 1.0  # forget-gate bias of one
            params[f"{d}_b"] = b
        dirs = 2 if self.bidirectional else 1
        return params, (*in_shape[:-2], 1 if self.last else in_shape[-2], dirs * h)

    def _run(self, w, u, b, x):
        """States after every step of ``x`` (steps first, samples last), and what the way back needs.

        With the samples last, the values of one gate lie side by side.
        """
        h_dim, lstm = self.units, self.cell == "lstm"
        # A sigmoid is 0.5 tanh(0.5 z) + 0.5; gate g is a plain tanh.
        factor = np.ones(w.shape[-1], w.dtype)
        if lstm:
            factor[:2 * h_dim] = factor[3 * h_dim:] = 0.5
        u = np.ascontiguousarray((u * factor).swapaxes(1, 2))
        acts = np.ascontiguousarray((w * factor).swapaxes(1, 2)) @ x
        acts += (b * factor)[..., None]
        # Position t + 1 holds the state after step t.
        hs = np.zeros((len(x) + 1, x.shape[1], h_dim, x.shape[3]), acts.dtype)
        if not lstm:
            for t, z in enumerate(acts):
                if t:
                    z += u @ hs[t]
                np.tanh(z, out=hs[t + 1])
            return hs, (hs[1:], None, None)
        cs, tcs = np.zeros_like(hs), np.empty_like(hs[1:])
        for t, z in enumerate(acts):
            if t:
                z += u @ hs[t]
            np.tanh(z, out=z)
            for gates in (z[:, :2 * h_dim], z[:, 3 * h_dim:]):
                gates *= 0.5
                gates += 0.5
            i, f, g, o = (z[:, k * h_dim:(k + 1) * h_dim] for k in range(4))
            np.multiply(i, g, out=cs[t + 1])
            if t:
                cs[t + 1] += f * cs[t]
            np.tanh(cs[t + 1], out=tcs[t])
            np.multiply(o, tcs[t], out=hs[t + 1])
        return hs, (acts, cs, tcs)

    def _back(self, w, u, x, hs, cache, dy, inner):
        """``dy`` has the gradient of the last len(dy) states."""
        acts, cs, tcs = cache
        h_dim, steps = self.units, len(x)
        dz = np.empty_like(acts)
        dh = dc = None
        for t in range(steps - 1, -1, -1):
            given = t - steps + len(dy)
            if given >= 0:
                dh = dy[given] if dh is None else dh + dy[given]
            a, d = acts[t], dz[t]
            if self.cell == "lstm":
                i, f, g, o = (a[:, k * h_dim:(k + 1) * h_dim] for k in range(4))
                # The slope of a sigmoid is a - a * a, that of a tanh 1 - a * a.
                np.multiply(a, a, out=d)
                np.subtract(a, d, out=d)
                d_g = d[:, 2 * h_dim:3 * h_dim]
                d_g += 1.0
                d_g -= g
                through = tcs[t] * tcs[t]
                np.subtract(1.0, through, out=through)
                through *= o
                through *= dh
                dc = through if dc is None else np.add(dc, through, out=dc)
                for k, (left, right) in enumerate(((dc, g), (dc, cs[t]), (dc, i), (dh, tcs[t]))):
                    d[:, k * h_dim:(k + 1) * h_dim] *= left * right
                dc *= f
            else:
                np.multiply(a, a, out=d)
                np.subtract(1.0, d, out=d)
                d *= dh
            if t:
                dh = u @ d
        du = (hs[1:-1] @ dz[1:].swapaxes(2, 3)).sum(axis=0)
        dw = (x @ dz.swapaxes(2, 3)).sum(axis=0)
        return w @ dz if inner else None, dw, du, dz.sum(axis=(0, 3))

    def forward(self, p, x, ctx):
        x = np.ascontiguousarray(x.transpose(2, 0, 3, 1))
        hs, cache = self._run(p["fw_w"], p["fw_u"], p["fw_b"], x)
        out, kept = hs[-1:] if self.last else hs[1:], [(x, hs, cache)]
        if self.bidirectional:
            xr = x[-1:] if self.last else x[::-1]
            hs, cache = self._run(p["bw_w"], p["bw_u"], p["bw_b"], xr)
            out = np.concatenate([out, hs[:0:-1]], axis=2)
            kept.append((xr, hs, cache))
        return out.transpose(1, 3, 0, 2), kept

    def backward(self, p, cache, dy, inner=True):
        h, dy = self.units, np.ascontiguousarray(dy.transpose(2, 0, 3, 1))
        x, hs, kept = cache[0]
        dx, dw, du, db = self._back(p["fw_w"], p["fw_u"], x, hs, kept, dy[:, :, :h], inner)
        grads = {"fw_w": dw, "fw_u": du, "fw_b": db}
        if self.bidirectional:
            xr, hs, kept = cache[1]
            dxr, dw, du, db = self._back(p["bw_w"], p["bw_u"], xr, hs, kept, dy[::-1, :, h:], inner)
            grads.update({"bw_w": dw, "bw_u": du, "bw_b": db})
            if inner:
                dx[-len(dxr):] += dxr[::-1]
        return dx.transpose(1, 3, 0, 2) if inner else None, grads


class Conv2D(Layer):
    """Valid 2-D convolution with stride 1 over (N, H, W, C), then an activation."""

    def __init__(self, filters: int, kernel: int = 3, activation: str = "relu"):
        self.filters = filters
        self.kernel = kernel
        self.activation = activation

    def build(self, rng, in_shape):
        _, hgt, wid, ch = in_shape
        k = self.kernel
        fan_in, fan_out = k * k * ch, k * k * self.filters
        return ({"w": _glorot(rng, fan_in, fan_out, (k * k * ch, self.filters)), "b": np.zeros(self.filters)},
                (in_shape[0], hgt - k + 1, wid - k + 1, self.filters))

    def forward(self, p, x, ctx):
        k = self.kernel
        win = np.lib.stride_tricks.sliding_window_view(x, (k, k), axis=(2, 3))  # M, N, OH, OW, C, k, k
        cols = win.transpose(0, 1, 2, 3, 5, 6, 4).reshape(len(x), -1, k * k * x.shape[-1])
        z = cols @ p["w"]
        z += p["b"][:, None]
        z = z.reshape(*win.shape[:4], -1)
        a = _act(self.activation, z)
        return a, (x.shape, cols, z, a)

    def backward(self, p, cache, dy, inner=True):
        shape, cols, z, a = cache
        k = self.kernel
        dz = _act_grad(self.activation, z, a, dy)
        oh, ow, f = dz.shape[2:]
        dz2 = dz.reshape(len(dz), -1, f)
        grads = {"w": cols.swapaxes(1, 2) @ dz2, "b": dz2.sum(axis=1)}
        if not inner:
            return None, grads
        dcols = (dz2 @ p["w"].swapaxes(1, 2)).reshape(*dz.shape[:4], k, k, shape[4])
        dx = np.zeros(shape, dz.dtype)
        for i in range(k):
            for j in range(k):
                dx[:, :, i:i + oh, j:j + ow] += dcols[:, :, :, :, i, j]
        return dx, grads


class MaxPool2D(Layer):
    """2 x 2 max pooling with stride 2 over (N, H, W, C); odd edges are dropped."""

    def build(self, rng, in_shape):
        n, hgt, wid, ch = in_shape
        return {}, (n, hgt // 2, wid // 2, ch)

    def forward(self, p, x, ctx):
        m, n, hgt, wid, ch = x.shape
        h2, w2 = hgt // 2, wid // 2
        blocks = x[:, :, :2 * h2, :2 * w2].reshape(m, n, h2, 2, w2, 2, ch)
        out = blocks.max(axis=(3, 5))
        mask = blocks == out[:, :, :, None, :, None]
        mask = mask / mask.sum(axis=(3, 5), keepdims=True, dtype=x.dtype)
        return out, (x.shape, mask)

    def backward(self, p, cache, dy, inner=True):
        shape, mask = cache
        m, n, h2, _, w2, _, ch = mask.shape
        dx = np.zeros(shape, dy.dtype)
        dx[:, :, :2 * h2, :2 * w2] = (mask * dy[:, :, :, None, :, None]).reshape(m, n, 2 * h2, 2 * w2, ch)
        return dx, {}


class Reshape(Layer):
    """Flat samples to a fixed per-sample shape."""

    def __init__(self, shape: tuple[int, ...]):
        self.shape = tuple(shape)

    def build(self, rng, in_shape):
        return {}, (in_shape[0],) + self.shape

    def forward(self, p, x, ctx):
        return x.reshape(x.shape[:2] + self.shape), x.shape

    def backward(self, p, cache, dy, inner=True):
        return dy.reshape(cache), {}
