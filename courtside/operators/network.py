"""The home-win network: dense ReLU layers with a sigmoid output, trained on Spark.

Training is data-parallel with periodic weight averaging: the training rows
are hash-partitioned into shards and checkpointed once. Each epoch the
weights and Adam moments are broadcast; every shard runs mini-batches of 32
over its rows in a per-epoch hash order (in ``mapInPandas``, NumPy on the
executor, streaming Arrow batches so a shard never has to fit in one frame);
the shards' weights and moments are then averaged, weighted by row count, with
MLlib's ``Summarizer`` in a grouped aggregation. Only the averaged parameter
vector (about 175k numbers for the default shape) returns to the driver.

Longer training silences many hidden units: no row makes them fire, so they get
no gradient. ``ActiveUnits`` leaves them out of a step while their weights
can't change, which gives the same weights for less work.

Initialisation and optimiser follow the usual Keras defaults: Glorot-uniform
weights, zero biases, Adam with learning rate 0.001, betas 0.9 and 0.999 and
epsilon 1e-7; loss is binary cross-entropy with probabilities clipped to
[1e-7, 1 - 1e-7]. Optional dropout and L2 weight penalty give the
regularised variant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = [4, 512, 256, 128, 64, 1]
CLIP = 1e-7
BLOCK = 65536
#: Rows whose hidden layers are held at once when scoring.
SCORED_ROWS = 1024
#: Parameters updated at once, so that what Adam reads and writes stays in the processor's cache.
CACHED = 16384
#: A smaller momentum can't change a weight. It would only sink into denormal numbers, which are slow to compute with.
UNSEEN = 1e-30
#: Steps between two searches for silent units.
SEARCH_STEPS = 500


@dataclass
class TrainConfig:
    layers: list[int] = field(default_factory=lambda: list(LAYERS))
    epochs: int = 10
    batch_size: int = 32
    learning_rate: float = 0.001
    beta_1: float = 0.9
    beta_2: float = 0.999
    epsilon: float = 1e-7
    seed: int = 42
    shards: int | None = None
    rows_per_shard: int = 1_000_000
    dropout: float = 0.0
    l2: float = 0.0


def init_params(layers: Sequence[int], seed: int) -> list[np.ndarray]:
    """Glorot-uniform weights and zero biases, as a flat list [W1, b1, W2, b2, ...]."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        limit = math.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-limit, limit, size=(fan_in, fan_out)))
        params.append(np.zeros(fan_out))
    return params


def shapes_of(layers: Sequence[int]) -> list[tuple[int, ...]]:
    out = []
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        out += [(fan_in, fan_out), (fan_out,)]
    return out


def flatten(params: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(vec: np.ndarray, layers: Sequence[int]) -> list[np.ndarray]:
    out, at = [], 0
    for shape in shapes_of(layers):
        size = int(np.prod(shape))
        out.append(np.asarray(vec[at:at + size], dtype=np.float64).reshape(shape))
        at += size
    return out


def forward(params: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Home-win probability for each row of ``x``, ``SCORED_ROWS`` at a time so that hidden layers stay small."""
    return np.concatenate([_forward(params, x[at:at + SCORED_ROWS]) for at in range(0, max(len(x), 1), SCORED_ROWS)])


def _forward(params: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        a = h @ params[2 * i] + params[2 * i + 1]
        h = np.maximum(a, 0.0) if i < n_layers - 1 else a
    return 1.0 / (1.0 + np.exp(-h[:, 0]))


def hidden_layers(params: Sequence[np.ndarray], x: np.ndarray,
                  keep: Sequence[np.ndarray] | None = None) -> list[np.ndarray]:
    """``x`` and what each hidden layer makes of it, times the layer's dropout factors ``keep`` if given."""
    acts = [x]
    for i in range(len(params) // 2 - 1):
        h = acts[-1] @ params[2 * i]
        h += params[2 * i + 1]
        np.maximum(h, 0.0, out=h)
        if keep:
            h *= keep[i]
        acts.append(h)
    return acts


def gradients(params: Sequence[np.ndarray], x: np.ndarray, y: np.ndarray,
              keep: Sequence[np.ndarray] | None = None, l2: float = 0.0,
              out: list[np.ndarray] | None = None,
              acts: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy (plus L2 penalty) of one mini-batch, written to ``out`` if given.

    ``acts`` are the batch's ``hidden_layers``, where they are known already.
    """
    acts = acts or hidden_layers(params, x, keep)
    a = acts[-1] @ params[-2] + params[-1]
    p = 1.0 / (1.0 + np.exp(-a[:, 0]))
    delta = ((p - y) / len(y))[:, None]
    grads = out if out is not None else [np.empty_like(p) for p in params]
    for i in reversed(range(len(params) // 2)):
        np.matmul(acts[i].T, delta, out=grads[2 * i])
        np.sum(delta, axis=0, out=grads[2 * i + 1])
        if l2 > 0.0:
            grads[2 * i] += 2.0 * l2 * params[2 * i]
        if i > 0:
            delta = delta @ params[2 * i].T
            if keep:
                delta *= keep[i - 1]
            delta *= acts[i] > 0
    return grads


def adam_step(vec: np.ndarray, m: np.ndarray, v: np.ndarray, g: np.ndarray, step: int, cfg: TrainConfig) -> None:
    """Update parameters ``vec`` and moments ``m`` and ``v`` in place by gradient ``g``, which is overwritten.

    The moments are decayed sums, not means: what makes them means is part of two constants, which saves passes.
    """
    scale = math.sqrt(1 - cfg.beta_2)
    alpha = cfg.learning_rate * math.sqrt(1 - cfg.beta_2 ** step) / (1 - cfg.beta_1 ** step) * (1 - cfg.beta_1) / scale
    epsilon = cfg.epsilon / scale
    for at in range(0, vec.size, CACHED):
        p_, m_, v_, g_ = (a[at:at + CACHED] for a in (vec, m, v, g))
        m_ *= cfg.beta_1
        m_ += g_
        v_ *= cfg.beta_2
        g_ *= g_
        v_ += g_
        np.sqrt(v_, out=g_)
        g_ += epsilon
        np.divide(m_, g_, out=g_)
        g_ *= alpha
        p_ -= g_


class ActiveUnits:
    """A network in training whose steps leave out silent units.

    A hidden unit is silent when no row makes it fire and its momentum has died away: then neither its own weights
    nor those it feeds can change. Its sum is still taken for every batch, and it is back in the step in which it fires.
    """

    def __init__(self, vec: np.ndarray, m: np.ndarray, v: np.ndarray, step: int, cfg: TrainConfig):
        self.full = [vec.copy(), m.copy(), v.copy()]
        self.cfg, self.step, self.merged_at = cfg, step, step
        self.places = [p.astype(np.int64) for p in unflatten(np.arange(vec.size), cfg.layers)]
        self.at = np.empty(0, dtype=np.int64)
        self.part = [a[self.at] for a in self.full]
        self._find_silent()

    def merge(self) -> list[np.ndarray]:
        """Parameters and moments of all units; those left out have no gradient, so only their ``v`` shrinks."""
        self.full[2] *= self.cfg.beta_2 ** (self.step - self.merged_at)
        for whole, part in zip(self.full, self.part):
            whole[self.at] = part
        self.merged_at = self.step
        return self.full

    def _find_silent(self) -> None:
        vec, m, v = self.merge()
        m[np.abs(m) < UNSEEN] = 0.0
        v[v < UNSEEN ** 2] = 0.0
        moving = unflatten((m != 0.0) | (2.0 * self.cfg.l2 * np.abs(vec) >= UNSEEN), self.cfg.layers)
        self.active = [np.ones(n, dtype=bool) for n in self.cfg.layers]
        for i in range(1, len(self.active) - 1):
            weights, biases, fed = moving[2 * i - 2:2 * i + 1]
            self.active[i] = weights.any(axis=0) | (biases != 0) | fed.any(axis=1)
        self._take_active()

    def _take_active(self) -> None:
        params, chosen, self.silent = unflatten(self.full[0], self.cfg.layers), [], {}
        for i, (ins, outs) in enumerate(zip(self.active, self.active[1:])):
            chosen += [self.places[2 * i][np.ix_(ins, outs)].ravel(), self.places[2 * i + 1][outs]]
            if not outs.all():
                self.silent[i] = params[2 * i][np.ix_(ins, ~outs)], -params[2 * i + 1][~outs]
        self.at = np.concatenate(chosen)
        self.part = [a[self.at] for a in self.full]
        self.grad = np.empty(self.at.size)
        widths = [int(a.sum()) for a in self.active]
        self.params, self.grads = unflatten(self.part[0], widths), unflatten(self.grad, widths)  # views

    def _wake(self, acts: list[np.ndarray]) -> bool:
        """Take back silent units that this batch makes fire; False if there are none."""
        fired = {i: (acts[i] @ w > threshold).any(axis=0) for i, (w, threshold) in self.silent.items()}
        if not any(f.any() for f in fired.values()):
            return False
        self.merge()
        for i, f in fired.items():
            active = self.active[i + 1]
            active[~active] = f
        self._take_active()
        return True

    def train(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        """One step on a mini-batch."""
        cfg, drawn, keep = self.cfg, [], None
        if cfg.dropout > 0.0:
            drawn = [(rng.random((len(x), n)) >= cfg.dropout) / (1.0 - cfg.dropout) for n in cfg.layers[1:-1]]
        while True:
            keep = [k if a.all() else np.compress(a, k, axis=1) for k, a in zip(drawn, self.active[1:])]
            acts = hidden_layers(self.params, x, keep)
            if not self._wake(acts):
                break
        gradients(self.params, x, y, keep, cfg.l2, self.grads, acts)
        self.step += 1
        adam_step(*self.part, self.grad, self.step, cfg)
        if self.step % SEARCH_STEPS == 0:
            self._find_silent()


def cross_entropy(p: np.ndarray, y: np.ndarray) -> float:
    q = np.clip(p, CLIP, 1 - CLIP)
    return float(-np.mean(y * np.log(q) + (1 - y) * np.log(1 - q)))


def _shard_epoch(state, cfg: TrainConfig, feature_cols: list[str], label_col: str,
                 epoch: int):
    """The per-shard work of one epoch, run by ``mapInPandas``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = ActiveUnits(*state.value, cfg)
        rng = np.random.default_rng([cfg.seed, epoch])
        first, seen = network.step, 0
        carry_x = np.empty((0, len(feature_cols)))
        carry_y = np.empty(0)

        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feature_cols].to_numpy(dtype=np.float64)
            y = pdf[label_col].to_numpy(dtype=np.float64)
            seen += len(y)
            carry_x = np.concatenate([carry_x, x])
            carry_y = np.concatenate([carry_y, y])
            full = (len(carry_y) // cfg.batch_size) * cfg.batch_size
            for s in range(0, full, cfg.batch_size):
                network.train(carry_x[s:s + cfg.batch_size], carry_y[s:s + cfg.batch_size], rng)
            carry_x, carry_y = carry_x[full:], carry_y[full:]
        if len(carry_y):
            network.train(carry_x, carry_y, rng)
        if seen == 0:
            return
        out = np.concatenate(network.merge())
        blocks = [out[i:i + BLOCK] for i in range(0, out.size, BLOCK)]
        yield pd.DataFrame({
            "block": np.arange(len(blocks), dtype=np.int32),
            "n": np.full(len(blocks), seen, dtype=np.int64),
            "steps": np.full(len(blocks), network.step - first, dtype=np.int64),
            "values": blocks,
        })

    return run


_SHARD_OUT = T.StructType([
    T.StructField("block", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("steps", T.LongType()),
    T.StructField("values", T.ArrayType(T.DoubleType()))])


def _average(shard_out: DataFrame, n_total: int) -> tuple[np.ndarray, float]:
    """Row-weighted mean of the shards' parameter blocks, computed on the cluster."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    vecs = shard_out.select("block", "n", "steps", array_to_vector("values").alias("v"))
    agg = vecs.groupBy("block").agg(
        Summarizer.mean(F.col("v"), F.col("n").cast("double")).alias("mean"),
        (F.sum(F.col("steps") * F.col("n")) / F.sum("n")).alias("steps"))
    rows = sorted(agg.collect(), key=lambda r: r.block)
    vec = np.concatenate([r["mean"].toArray() for r in rows])
    return vec, float(rows[0]["steps"]) if rows else 0.0


@dataclass
class EpochStats:
    epoch: int
    params: list[np.ndarray]


def train_network(spark: SparkSession, train: DataFrame, feature_cols: Sequence[str],
                  label_col: str, key_col: str, cfg: TrainConfig | None = None,
                  on_epoch=None) -> list[np.ndarray]:
    """Train on the scaled feature columns of ``train``; returns the parameters.

    ``on_epoch(epoch, params)`` is called after each epoch (for history).
    """
    cfg = cfg or TrainConfig()
    feature_cols = list(feature_cols)
    rows = train.select(*feature_cols, F.col(label_col).cast("double").alias(label_col),
                        F.col(key_col).cast("string").alias("_key"))
    n_total = rows.count()
    shards = cfg.shards or max(8, math.ceil(n_total / cfg.rows_per_shard))
    sharded = rows.repartition(shards, "_key").checkpoint(eager=True)

    params = init_params(cfg.layers, cfg.seed)
    vec = flatten(params)
    m = np.zeros_like(vec)
    v = np.zeros_like(vec)
    t = 0.0
    sc = spark.sparkContext
    for epoch in range(1, cfg.epochs + 1):
        state = sc.broadcast((vec, m, v, int(round(t))))
        ordered = sharded.sortWithinPartitions(F.xxhash64("_key", F.lit(epoch), F.lit(cfg.seed)))
        out = ordered.mapInPandas(_shard_epoch(state, cfg, feature_cols, label_col, epoch),
                                  _SHARD_OUT)
        merged, steps = _average(out, n_total)
        state.unpersist()
        size = vec.size
        vec, m, v = merged[:size], merged[size:2 * size], merged[2 * size:]
        t += steps
        if on_epoch is not None:
            on_epoch(epoch, unflatten(vec, cfg.layers))
    return unflatten(vec, cfg.layers)


def probability_column(spark: SparkSession, params: Sequence[np.ndarray],
                       z_cols: Sequence[Column]) -> Column:
    """A column with the network's probability for the given scaled features.

    The weights travel once per executor as a broadcast variable; scoring runs
    in an Arrow-batched pandas UDF. Rows with a NULL feature get NULL.
    """
    bc = spark.sparkContext.broadcast([np.asarray(p) for p in params])

    @F.pandas_udf(T.DoubleType())
    def score(feats: pd.DataFrame) -> pd.Series:
        x = feats.to_numpy(dtype=np.float64, na_value=np.nan)
        ok = ~np.isnan(x).any(axis=1)
        p = np.full(len(x), np.nan)
        if ok.any():
            p[ok] = forward(bc.value, x[ok])
        return pd.Series(p)

    complete = F.lit(True)
    for c in z_cols:
        complete = complete & c.isNotNull()
    packed = F.struct(*[c.alias(f"z{i}") for i, c in enumerate(z_cols)])
    return F.when(complete, score(packed))
