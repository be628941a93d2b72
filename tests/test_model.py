import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators.model import HomeWinModel
from courtside.operators.network import (ActiveUnits, TrainConfig, adam_step, cross_entropy, flatten, forward,
                                         gradients, init_params, train_network, unflatten)
from courtside.operators.scaler import Scaler, fit_scaler


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = init_params([4, 5, 3, 1], seed=1)
    params = [p + 0.1 * rng.standard_normal(p.shape) for p in params]
    x = rng.standard_normal((7, 4))
    y = (rng.random(7) > 0.5).astype(float)
    grads = gradients(params, x, y)
    eps = 1e-6
    for k, p in enumerate(params):
        for idx in list(np.ndindex(p.shape))[:6]:
            up = [q.copy() for q in params]
            dn = [q.copy() for q in params]
            up[k][idx] += eps
            dn[k][idx] -= eps
            num = (cross_entropy(forward(up, x), y) - cross_entropy(forward(dn, x), y)) / (2 * eps)
            assert grads[k][idx] == pytest.approx(num, rel=1e-4, abs=1e-7)


def test_fixed_network_forward():
    # the 4-2-1 network: h1 = relu(.5z1 - .4z2 - .3z3 + .2z4 + .1), h2 = relu(-.2z1 + .3z2 + .4z3 - .5z4)
    w1 = np.array([[0.5, -0.2], [-0.4, 0.3], [-0.3, 0.4], [0.2, -0.5]])
    params = [w1, np.array([0.1, 0.0]), np.array([[0.9], [-0.8]]), np.array([0.3])]
    z = np.array([[1.0, -1.0, 0.5, 2.0]])
    h1 = max(0.0, 0.5 * 1 - 0.4 * -1 - 0.3 * 0.5 + 0.2 * 2 + 0.1)
    h2 = max(0.0, -0.2 * 1 + 0.3 * -1 + 0.4 * 0.5 - 0.5 * 2)
    want = 1 / (1 + np.exp(-(0.9 * h1 - 0.8 * h2 + 0.3)))
    assert forward(params, z)[0] == pytest.approx(want)


def test_scaler_golden(spark):
    df = spark.createDataFrame([(90.0, 5.0), (100.0, 5.0), (110.0, 5.0), (120.0, 5.0)], "a double, b double")
    sc = fit_scaler(df, ["a", "b"])
    assert sc.means[0] == pytest.approx(105)
    assert sc.stds[0] == pytest.approx(11.180340, abs=1e-6)
    assert sc.scales[1] == 1.0
    out = spark.createDataFrame([(130.0, 5.0)], "a double, b double").select(*sc.z(["a", "b"])).first()
    assert out[0] == pytest.approx(2.236068, abs=1e-6)
    assert out[1] == 0.0


def _separable(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, 4))
    y = (x[:, 0] - 0.5 * x[:, 2] > 0).astype(int)
    rows = [(f"k{i}", *map(float, x[i]), int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "game_id string, z1 double, z2 double, z3 double, z4 double, y int")


def test_training_lowers_loss_and_learns(spark):
    df = _separable(spark)
    cfg = TrainConfig(layers=[4, 16, 8, 1], epochs=6, shards=2, learning_rate=0.01)
    losses = []
    cols = ["z1", "z2", "z3", "z4"]
    local = df.toPandas()
    x, y = local[cols].to_numpy(), local["y"].to_numpy().astype(float)

    def on_epoch(epoch, params):
        losses.append(cross_entropy(forward(params, x), y))

    params = train_network(spark, df, cols, "y", "game_id", cfg, on_epoch)
    assert len(losses) == 6
    assert losses[-1] < losses[0]
    acc = ((forward(params, x) > 0.5) == (y == 1)).mean()
    assert acc > 0.85


def test_training_is_reproducible(spark):
    df = _separable(spark, n=200)
    cfg = TrainConfig(layers=[4, 8, 1], epochs=2, shards=2)
    a = train_network(spark, df, ["z1", "z2", "z3", "z4"], "y", "game_id", cfg)
    b = train_network(spark, df, ["z1", "z2", "z3", "z4"], "y", "game_id", cfg)
    for p, q in zip(a, b):
        assert np.allclose(p, q, atol=1e-12)


@pytest.mark.parametrize("dropout, l2", [(0.0, 0.0), (0.2, 1e-4)])
def test_steps_without_silent_units_give_the_same_weights(dropout, l2):
    cfg = TrainConfig(layers=[4, 12, 8, 1], dropout=dropout, l2=l2)
    start = init_params(cfg.layers, seed=2)
    start[1][:5] = -50.0  # these units fire for very large rows only
    vec = flatten(start)
    m, v, grad = np.zeros_like(vec), np.zeros_like(vec), np.empty_like(vec)
    network = ActiveUnits(vec, m, v, 0, cfg)
    params, grads = unflatten(vec, cfg.layers), unflatten(grad, cfg.layers)
    rng, same, data = (np.random.default_rng(seed) for seed in (1, 1, 0))
    widths = []
    for step in range(1, 9001):
        x = data.standard_normal((8, 4)) * (1000.0 if step == 600 else 1.0)  # wakes them once
        y = (x[:, 0] > 0).astype(float)
        network.train(x, y, rng)
        keep = [(same.random((8, n)) >= dropout) / (1 - dropout) for n in cfg.layers[1:-1]] if dropout else None
        gradients(params, x, y, keep, l2, grads)
        adam_step(vec, m, v, grad, step, cfg)
        widths.append(int(network.active[1].sum()))
    if not l2:
        assert widths[598] <= 7 < widths[599] and widths[-1] < widths[599]
    weights, momentum, squares = network.merge()
    assert np.allclose(weights, vec, rtol=0, atol=1e-9)
    assert np.allclose(squares, v, rtol=1e-6, atol=1e-15)
    assert not ((momentum != 0) & (np.abs(momentum) < np.finfo(float).tiny)).any()  # such numbers slow every step


def test_adam_follows_its_published_form():
    cfg, rng = TrainConfig(), np.random.default_rng(4)
    vec = rng.standard_normal(9)
    weights, mean, square = vec.copy(), np.zeros(9), np.zeros(9)
    sums, square_sums = np.zeros(9), np.zeros(9)
    for step in range(1, 200):
        g = rng.standard_normal(9) * 10.0 ** rng.integers(-9, 2)
        mean = cfg.beta_1 * mean + (1 - cfg.beta_1) * g
        square = cfg.beta_2 * square + (1 - cfg.beta_2) * g * g
        rate = cfg.learning_rate * np.sqrt(1 - cfg.beta_2 ** step) / (1 - cfg.beta_1 ** step)
        weights -= rate * mean / (np.sqrt(square) + cfg.epsilon)
        adam_step(vec, sums, square_sums, g, step, cfg)
    assert np.allclose(vec, weights, rtol=0, atol=1e-13)
    assert np.allclose(sums * (1 - cfg.beta_1), mean) and np.allclose(square_sums * (1 - cfg.beta_2), square)


def test_a_network_without_silent_units_looks_for_none():
    cfg = TrainConfig(layers=[4, 12, 8, 1], dropout=0.2, l2=1e-4)
    vec = flatten(init_params(cfg.layers, seed=2))
    network = ActiveUnits(vec, np.zeros_like(vec), np.zeros_like(vec), 0, cfg)
    data = np.random.default_rng(0)
    network.train(data.standard_normal((32, 4)), np.ones(32), data)
    assert all(a.all() for a in network.active) and len(network.silent) == 0


def test_model_save_load_scores_identically(spark, scratch):
    params = init_params([4, 6, 1], seed=5)
    model = HomeWinModel(Scaler(["a", "b", "c", "d"], 10, [1.0, 2.0, 3.0, 4.0], [1.0, 0.0, 2.0, 3.0]),
                         params)
    path = f"{scratch}/model"
    model.save(spark, path)
    loaded = HomeWinModel.load(spark.newSession(), path)
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0), (0.5, None, 1.0, 2.0), (9.0, 8.0, 7.0, 6.0)],
                               "a double, b double, c double, d double")
    rows = df.select(model.probability(spark).alias("p1"), loaded.probability(spark).alias("p2")).collect()
    assert rows[1].p1 is None and rows[1].p2 is None
    for r in (rows[0], rows[2]):
        assert abs(r.p1 - r.p2) < 1e-12
        assert 0.0 <= r.p1 <= 1.0
    assert loaded.scaler.scales == model.scaler.scales
