"""Feature standardisation fitted on training rows only.

mean and population standard deviation (divide by n) per feature; a feature
with zero deviation is divided by 1, so it scales to 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.features import FEATURES


@dataclass
class Scaler:
    features: list[str]
    n: int
    means: list[float]
    stds: list[float]

    @property
    def scales(self) -> list[float]:
        return [s if s and s > 0 else 1.0 for s in self.stds]

    def z(self, cols: Sequence[str] | None = None) -> list[Column]:
        """Scaled feature columns, in feature order, named z_<feature>."""
        cols = list(cols or self.features)
        return [((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"z_{f}")
                for c, f, m, s in zip(cols, self.features, self.means, self.scales)]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i + 1, self.n, m, s, sc) for i, (f, m, s, sc)
                in enumerate(zip(self.features, self.means, self.stds, self.scales))]
        return spark.createDataFrame(
            rows, "feature string, position int, n bigint, mean double, std double, scale double")

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r.position)
        return cls([r.feature for r in rows], int(rows[0].n) if rows else 0,
                   [float(r.mean) for r in rows], [float(r.std) for r in rows])


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Fit on the cluster in one aggregation; only 2 x len(features) numbers return."""
    features = list(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).collect()[0]
    return Scaler(features, int(row["n"]),
                  [float(row[f"m_{f}"]) if row[f"m_{f}"] is not None else 0.0 for f in features],
                  [float(row[f"s_{f}"]) if row[f"s_{f}"] is not None else 0.0 for f in features])
