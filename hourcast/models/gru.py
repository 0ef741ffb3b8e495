"""A small recurrent forecaster in NumPy: area embedding, GRU, dense head.

Per step the network reads 11 channels (five calendar sines, five cosines,
the scaled count) joined with an embedding of the area code; a GRU layer
(tanh, hard-sigmoid gates, reset gate applied before the recurrent product)
keeps only its last state, followed by dropout, a ReLU dense layer and a
linear output. The weights are a few thousand numbers, so training runs on
the executors, one shard per task, and the driver only averages weights.

Inference uses an explicit multiply-and-sum instead of BLAS matrix products,
so a window's prediction is the same bit for bit whatever batch it is in.
"""

from __future__ import annotations

import math

import numpy as np

N_CHANNELS = 11


def embedding_width(n_areas: int) -> int:
    return int(math.ceil(n_areas ** 0.25)) + 1


def hard_sigmoid(x):
    return np.clip(0.2 * x + 0.5, 0.0, 1.0)


def _glorot(rng, shape):
    fan_in, fan_out = (shape[0], shape[1]) if len(shape) == 2 else (shape[0], shape[0])
    limit = math.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=shape)


def _orthogonal(rng, rows, cols):
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q if rows >= cols else q.T


def init_params(n_areas: int, units: int = 16, dense_units: int = 8, seed: int = 0) -> dict:
    """Fresh weights: Glorot kernels, orthogonal recurrent kernel, small embedding."""
    rng = np.random.default_rng(seed)
    emb_w = embedding_width(n_areas)
    d_in = N_CHANNELS + emb_w
    return {
        "embedding": rng.uniform(-0.05, 0.05, size=(n_areas + 1, emb_w)),
        "kernel": _glorot(rng, (d_in, 3 * units)),
        "recurrent": _orthogonal(rng, units, 3 * units),
        "bias": np.zeros(3 * units),
        "dense_w": _glorot(rng, (units, dense_units)),
        "dense_b": _glorot(rng, (dense_units,)),
        "out_w": _glorot(rng, (dense_units, 1)),
        "out_b": np.zeros(1),
    }


def area_index(codes: np.ndarray, n_areas: int) -> np.ndarray:
    """Embedding row of each area code; codes outside [0, n_areas) share the last row."""
    codes = np.asarray(codes, dtype=np.int64)
    return np.where((codes >= 0) & (codes < n_areas), codes, n_areas)


def _inputs(params, x, codes):
    emb = params["embedding"][codes]
    return np.concatenate([x, emb], axis=-1)


def _dot_exact(a, w):
    """``a @ w`` as an explicit sum over the inner axis, independent of batch size."""
    total = a[:, :1] * w[0]
    for inner in range(1, len(w)):
        total += a[:, inner:inner + 1] * w[inner]
    return total


def forward(params: dict, x: np.ndarray, codes: np.ndarray, train: bool = False, dropout: float = 0.0,
            rng=None, exact: bool = False):
    """Predict scaled targets for a batch.

    x: (B, W, 11) channels; codes: (B, W) embedding rows. Returns (pred, cache).
    """
    dot = _dot_exact if exact else (lambda a, w: a @ w)
    inp = _inputs(params, x, codes)
    b, steps, _ = inp.shape
    units = params["recurrent"].shape[0]
    k, u, bias = params["kernel"], params["recurrent"], params["bias"]
    h = np.zeros((b, units))
    cache = {"inp": inp, "codes": codes, "steps": []}
    projected = None if exact else (inp.reshape(b * steps, -1) @ k).reshape(b, steps, -1)
    for t in range(steps):
        xt = (dot(inp[:, t, :], k) if exact else projected[:, t]) + bias
        hu = dot(h, u[:, :2 * units])
        az = xt[:, :units] + hu[:, :units]
        ar = xt[:, units:2 * units] + hu[:, units:]
        z, r = hard_sigmoid(az), hard_sigmoid(ar)
        rh = r * h
        ah = xt[:, 2 * units:] + dot(rh, u[:, 2 * units:])
        hh = np.tanh(ah)
        h_new = z * h + (1.0 - z) * hh
        if train:
            cache["steps"].append((h, az, ar, z, r, rh, hh))
        h = h_new
    if train and dropout > 0:
        mask = (rng.random(h.shape) >= dropout) / (1.0 - dropout)
    else:
        mask = None
    hd = h * mask if mask is not None else h
    a1 = dot(hd, params["dense_w"]) + params["dense_b"]
    d1 = np.maximum(a1, 0.0)
    pred = (dot(d1, params["out_w"]) + params["out_b"])[:, 0]
    cache.update(h_last=h, mask=mask, hd=hd, a1=a1, d1=d1)
    return pred, cache


def backward(params: dict, cache: dict, dpred: np.ndarray) -> dict:
    """Gradients of a scalar loss given d loss / d pred."""
    units = params["recurrent"].shape[0]
    k, u = params["kernel"], params["recurrent"]
    g = {name: np.zeros_like(v) for name, v in params.items()}
    dy = dpred[:, None]
    g["out_w"] = cache["d1"].T @ dy
    g["out_b"] = dy.sum(axis=0)
    dd1 = dy @ params["out_w"].T
    da1 = dd1 * (cache["a1"] > 0)
    g["dense_w"] = cache["hd"].T @ da1
    g["dense_b"] = da1.sum(axis=0)
    dh = da1 @ params["dense_w"].T
    if cache["mask"] is not None:
        dh = dh * cache["mask"]
    inp = cache["inp"]
    dgate = np.empty((*inp.shape[:2], 3 * units))
    for t in range(len(cache["steps"]) - 1, -1, -1):
        h_prev, az, ar, z, r, rh, hh = cache["steps"][t]
        dz = dh * (h_prev - hh)
        dhh = dh * (1.0 - z)
        dh_prev = dh * z
        dah = dhh * (1.0 - hh * hh)
        g["recurrent"][:, 2 * units:] += rh.T @ dah
        drh = dah @ u[:, 2 * units:].T
        dr = drh * h_prev
        dh_prev += drh * r
        daz = dz * (0.2 * ((az > -2.5) & (az < 2.5)))
        dar = dr * (0.2 * ((ar > -2.5) & (ar < 2.5)))
        dgates = np.concatenate([daz, dar], axis=1)
        g["recurrent"][:, :2 * units] += h_prev.T @ dgates
        dh_prev += dgates @ u[:, :2 * units].T
        dgate[:, t, :2 * units], dgate[:, t, 2 * units:] = dgates, dah
        dh = dh_prev
    dgate = dgate.reshape(-1, 3 * units)
    g["kernel"] = inp.reshape(len(dgate), -1).T @ dgate
    g["bias"] = dgate.sum(axis=0)
    np.add.at(g["embedding"], cache["codes"].ravel(), dgate @ k[N_CHANNELS:].T)
    return g


def mse_loss_grad(pred: np.ndarray, target: np.ndarray):
    diff = pred - target
    return float(np.mean(diff * diff)), 2.0 * diff / len(diff)


class Adam:
    """Adam with the usual defaults (beta1 0.9, beta2 0.999, eps 1e-7)."""

    def __init__(self, params: dict, lr: float = 5e-4, beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-7):
        self.lr, self.b1, self.b2, self.eps = lr, beta1, beta2, eps
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}
        self.t = 0

    def step(self, params: dict, grads: dict) -> None:
        self.t += 1
        lr_t = self.lr * math.sqrt(1 - self.b2 ** self.t) / (1 - self.b1 ** self.t)
        for name in params:
            self.m[name] = self.b1 * self.m[name] + (1 - self.b1) * grads[name]
            self.v[name] = self.b2 * self.v[name] + (1 - self.b2) * grads[name] ** 2
            params[name] -= lr_t * self.m[name] / (np.sqrt(self.v[name]) + self.eps)


def flatten(params: dict) -> tuple[np.ndarray, list]:
    """All weights as one vector, plus the (name, shape) layout to rebuild them."""
    layout = [(name, params[name].shape) for name in sorted(params)]
    return np.concatenate([params[name].ravel() for name, _ in layout]), layout


def unflatten(vector: np.ndarray, layout: list) -> dict:
    out, pos = {}, 0
    for name, shape in layout:
        size = int(np.prod(shape)) if len(shape) else 1
        out[name] = np.array(vector[pos:pos + size], dtype=np.float64).reshape(shape)
        pos += size
    return out


def train_pass(params: dict, x: np.ndarray, codes: np.ndarray, target: np.ndarray, batch_size: int,
               lr: float, dropout: float, seed: int) -> tuple[dict, float, int]:
    """One pass over local data in minibatches with a fresh Adam; returns (params, loss sum, batches)."""
    params = {k: v.copy() for k, v in params.items()}
    opt = Adam(params, lr)
    rng = np.random.default_rng(seed)
    loss_sum, n_batches = 0.0, 0
    for lo in range(0, len(target), batch_size):
        sl = slice(lo, lo + batch_size)
        pred, cache = forward(params, x[sl], codes[sl], train=True, dropout=dropout, rng=rng)
        loss, dpred = mse_loss_grad(pred, target[sl])
        opt.step(params, backward(params, cache, dpred))
        loss_sum += loss * len(target[sl])
        n_batches += 1
    return params, loss_sum, n_batches


def predict(params: dict, x: np.ndarray, codes: np.ndarray, batch_size: int = 512, exact: bool = True) -> np.ndarray:
    """Scaled predictions, computed in batches (the last one partial).

    ``exact`` makes each prediction independent of its batch, bit for bit;
    without it BLAS products are used, which is faster for monitoring losses.
    """
    out = np.empty(len(x))
    for lo in range(0, len(x), batch_size):
        out[lo:lo + batch_size] = forward(params, x[lo:lo + batch_size], codes[lo:lo + batch_size], exact=exact)[0]
    return out
