import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtside.functions.columns import expected_values
from courtside.operators import metrics
from courtside.operators.windows import global_row_number

# label, probability; 0.5 counts as class 0
GOLDEN = [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.5), (0, 0.4), (1, 0.3), (0, 0.2), (0, 0.1)]


def test_metric_goldens(spark):
    df = spark.createDataFrame(GOLDEN, "y int, p double")
    r = metrics.classification_report(df, "y", "p").first()
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 2, 3)
    assert r.accuracy == pytest.approx(0.625)
    assert r.precision == pytest.approx(2 / 3)
    assert r.recall == pytest.approx(0.5)
    assert r.f1 == pytest.approx(0.571429, abs=1e-6)
    assert r.roc_auc == pytest.approx(0.78125)
    assert r.log_loss == pytest.approx(0.550307, abs=1e-6)


def test_auc_is_null_with_one_class_and_zero_denominators(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "y int, p double")
    r = metrics.classification_report(df, "y", "p").first()
    assert r.roc_auc is None
    assert r.precision == 0.0 and r.f1 == 0.0


def _brute_auc(ys, ps):
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y != 1]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_exact_auc_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    ps = np.round(rng.random(500), 2)  # many ties
    ys = (rng.random(500) < ps).astype(int)
    groups = rng.integers(0, 3, 500)
    df = spark.createDataFrame([(int(g), int(y), float(p)) for g, y, p in zip(groups, ys, ps)],
                               "g int, y int, p double")
    counts = metrics.score_counts(df, "y", "p", ["g"])
    for buckets in (1, 7, None):
        got = {r.g: r.roc_auc for r in metrics.auc_from_counts(counts, ["g"], buckets).collect()}
        for g in range(3):
            m = groups == g
            assert got[g] == pytest.approx(_brute_auc(ys[m], ps[m]), abs=1e-12)
    binned = metrics.binned_roc_auc(df, "y", "p").first().roc_auc
    assert binned == pytest.approx(_brute_auc(ys, ps), abs=0.005)


def test_global_row_number_matches_single_window(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    got = global_row_number(df, ["k", "id"], partitions=5)
    want = df.withColumn("position", F.row_number().over(Window.orderBy("k", "id")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


@pytest.mark.parametrize("p,o1,o2,ev1,ev2", [
    (0.4675, 2.35, 1.64, 9.8625, -12.67),
    (0.5, 2.0, 2.0, 0.0, 0.0),
    (1.0, 1.5, 3.0, 50.0, -100.0),
])
def test_expected_value_goldens(spark, p, o1, o2, ev1, ev2):
    df = spark.createDataFrame([(p, o1, o2)], "p double, o1 double, o2 double")
    win, e1, e2 = expected_values(F.col("p"), F.col("o1"), F.col("o2"))
    r = df.select(win.alias("w"), e1.alias("e1"), e2.alias("e2")).first()
    assert r.w == pytest.approx(100 * p)
    assert r.e1 == pytest.approx(ev1, abs=1e-9)
    assert r.e2 == pytest.approx(ev2, abs=1e-9)


def test_grouped_row_number_matches_window(spark):
    df = spark.range(0, 2000).select((F.col("id") % 3).alias("g"),
                                     (F.col("id") * 7919 % 2000).alias("k"))
    got = global_row_number(df, ["k"], partitions=6, partition_cols=["g"])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
