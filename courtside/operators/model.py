"""The saved home-win model: scaler statistics plus network weights, as Parquet.

Each save writes a new version folder holding ``scaler`` (one row per
feature: mean, std, scale) and ``weights`` (one row per weight matrix or bias
vector, values row-major) and publishes it with a commit marker; loading
reads the latest committed version. A later run scores without training and
without any pickled objects, and a save never touches an earlier version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.features import FEATURES
from courtside.operators.metrics import predicted_class
from courtside.operators.network import probability_column
from courtside.operators.scaler import Scaler
from courtside.sources import commits

WEIGHTS_SCHEMA = "position int, rows int, cols int, values array<double>"


@dataclass
class HomeWinModel:
    scaler: Scaler
    params: list[np.ndarray]

    def probability(self, spark: SparkSession, cols: Sequence[str] | None = None) -> Column:
        """Probability of a home win from the raw feature columns (NULL if any is NULL)."""
        z = self.scaler.z(cols)
        return probability_column(spark, self.params, z)

    def score(self, spark: SparkSession, df: DataFrame, cols: Sequence[str] | None = None,
              p: str = "p") -> DataFrame:
        out = df.withColumn(p, self.probability(spark, cols))
        return out.withColumn("predicted", predicted_class(F.col(p)))

    def save(self, spark: SparkSession, path: str) -> None:
        version = commits.new_version()
        folder = f"{path}/data/{version}"
        self.scaler.table(spark).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/scaler")
        rows = []
        for i, w in enumerate(self.params):
            arr = np.asarray(w, dtype=np.float64)
            r, c = (arr.shape[0], arr.shape[1]) if arr.ndim == 2 else (1, arr.shape[0])
            rows.append((i, int(r), int(c), arr.ravel().tolist()))
        spark.createDataFrame(rows, WEIGHTS_SCHEMA).coalesce(1) \
            .write.mode("errorifexists").parquet(f"{folder}/weights")
        commits.write_marker(spark, f"{path}/_commits/{version}", {"kind": "full"})

    @staticmethod
    def latest(spark: SparkSession, path: str) -> str | None:
        """Folder of the latest committed version under ``path``, or None."""
        markers = commits.list_markers(spark, f"{path}/_commits")
        return f"{path}/data/{markers[-1][0]}" if markers else None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HomeWinModel":
        folder = cls.latest(spark, path)
        if folder is None:
            raise FileNotFoundError(f"no saved model under {path}")
        scaler = Scaler.from_table(spark.read.parquet(f"{folder}/scaler"))
        rows = sorted(spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/weights").collect(),
                      key=lambda r: r.position)
        params = []
        for r in rows:
            arr = np.asarray(r["values"], dtype=np.float64)
            params.append(arr.reshape(r.rows, r.cols) if r.position % 2 == 0 else arr)
        return cls(scaler, params)


def default_features() -> list[str]:
    return list(FEATURES)
