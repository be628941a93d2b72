"""Classification metrics for home-win scores, computed on the cluster.

Every metric is computed from one table of counts: positives and negatives
per group and distinct score, built in a single pass over the scored rows
(with map-side partial aggregation) and checkpointed, so the scored input is
evaluated once however many metrics are derived. Counts, accuracy,
precision, recall, F1 and log loss are sums over that table. The exact ROC
AUC never gathers the scores in one task: the distinct scores are spread over
quantile buckets, and the number of negatives below each score is a prefix
sum within its bucket plus the bucket's offset from a small table of bucket
totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-7


def predicted_class(p: Column) -> Column:
    """1 when the probability is strictly above 0.5, else 0 (NULL stays NULL)."""
    return F.when(p.isNull(), F.lit(None)).when(p > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("int")


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def score_counts(df: DataFrame, label: str, p: str, groups: Sequence[str] = (),
                 materialise: bool = True) -> DataFrame:
    """Positives (_pos) and negatives (_neg) per group and distinct score (_s)."""
    counts = (df.where(F.col(p).isNotNull() & F.col(label).isNotNull())
              .groupBy(*groups, F.col(p).alias("_s"))
              .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                   F.count_if(F.col(label) != 1).alias("_neg")))
    return counts.checkpoint(eager=True) if materialise else counts


def confusion_from_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per group: n, tp, fp, fn, tn and the summed clipped cross-entropy."""
    s, pos, neg = F.col("_s"), F.col("_pos"), F.col("_neg")
    q = F.least(F.greatest(s, F.lit(EPS)), F.lit(1 - EPS))
    ce = -(pos * F.log(q) + neg * F.log(F.lit(1.0) - q))
    hit = s > 0.5
    return counts.groupBy(*groups).agg(
        F.sum(pos + neg).cast("bigint").alias("n"),
        F.sum(F.when(hit, pos).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(hit, neg).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(hit, 0).otherwise(pos)).cast("bigint").alias("fn"),
        F.sum(F.when(hit, 0).otherwise(neg)).cast("bigint").alias("tn"),
        F.sum(ce).alias("ce_sum"))


def confusion(df: DataFrame, label: str, p: str, groups: Sequence[str] = ()) -> DataFrame:
    return confusion_from_counts(score_counts(df, label, p, groups, materialise=False), groups)


def rates(conf: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, f1 (class 1; 0 on a zero denominator) and log loss."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return conf.withColumns({
        "accuracy": _ratio(tp + tn, F.col("n")),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
        "log_loss": F.try_divide(F.col("ce_sum"), F.col("n").cast("double")),
    })


def auc_from_counts(counts: DataFrame, groups: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC per group from the score-count table (see module notes).

    A group's scores are split into ``buckets`` ranges, by default as many as the session has
    shuffle partitions.
    """
    groups = list(groups)
    buckets = buckets or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*groups).agg(
        F.percentile_approx("_s", fractions or [0.5], 100 * buckets).alias("_bounds"))
    if groups:
        counted = counts.join(bounds, groups, "left")
    else:
        counted = counts.crossJoin(F.broadcast(bounds))
    counted = counted.withColumn(
        "_b", F.size(F.filter("_bounds", lambda x: x < F.col("_s")))).drop("_bounds")
    per_bucket = counted.groupBy(*groups, "_b").agg(F.sum("_neg").alias("_bn"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*groups, "_b",
                                F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    keyed = counted.join(offsets, groups + ["_b"], "inner")
    within = Window.partitionBy(*groups, "_b").orderBy("_s").rowsBetween(
        Window.unboundedPreceding, -1)
    below = F.col("_off") + F.coalesce(F.sum("_neg").over(within), F.lit(0))
    credit = F.col("_pos").cast("double") * (below + F.col("_neg") / F.lit(2.0))
    summed = keyed.select(*groups, "_pos", "_neg", credit.alias("_c")) \
        .groupBy(*groups).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                              F.sum("_c").alias("_num"))
    if not groups:
        empty = counts.sparkSession.createDataFrame([(0, 0, 0.0)], "n_pos long, n_neg long, _num double")
        summed = summed.unionByName(empty).agg(F.sum("n_pos").alias("n_pos"),
                                               F.sum("n_neg").alias("n_neg"),
                                               F.sum("_num").alias("_num"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return summed.select(*groups,
                         F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                         F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
                         auc.alias("roc_auc"))


def exact_roc_auc(df: DataFrame, label: str, p: str, groups: Sequence[str] = (),
                  buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC per group, ties counting half; NULL when a class is absent.

    Output columns: the groups, n_pos, n_neg, roc_auc.
    """
    return auc_from_counts(score_counts(df, label, p, groups), groups, buckets)


def binned_roc_auc(df: DataFrame, label: str, p: str, bins: int = 20000) -> DataFrame:
    """Approximate ROC AUC from a fixed number of equal-width score bins on [0, 1].

    Pairs in the same bin count half, so the error is at most half the share
    of positive-negative pairs that share a bin. The bin table has at most
    ``bins`` rows whatever the input size.
    """
    b = F.least(F.floor(F.col(p) * bins), F.lit(bins - 1)).cast("int")
    hist = (df.where(F.col(p).isNotNull() & F.col(label).isNotNull())
            .groupBy(b.alias("_b"))
            .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                 F.count_if(F.col(label) != 1).alias("_neg")))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    credit = F.col("_pos").cast("double") * (
        F.coalesce(F.sum("_neg").over(before), F.lit(0)) + F.col("_neg") / F.lit(2.0))
    summed = hist.select("_pos", "_neg", credit.alias("_c")).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum("_c").alias("_num"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return summed.select(F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                         F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
                         auc.alias("roc_auc"))


def classification_report(df: DataFrame, label: str, p: str,
                          groups: Sequence[str] = ()) -> DataFrame:
    """Counts, rates, log loss and exact AUC per group (fractions, not percent)."""
    groups = list(groups)
    counts = score_counts(df, label, p, groups)
    conf = rates(confusion_from_counts(counts, groups))
    auc = auc_from_counts(counts, groups).select(*groups, "roc_auc")
    if groups:
        return conf.join(auc, groups, "left")
    return conf.crossJoin(auc)


def percent(c: str) -> Column:
    return F.round(F.col(c) * 100.0, 2).alias(c)
