"""Reading and writing the Parquet tables.

A data folder holds one ``<name>.parquet`` file or folder per table. Writes go
to a separate warehouse folder; a job never overwrites the data it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.sources import commits
from courtside.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system and is a folder."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table with its explicit schema."""
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_table_or_empty(spark: SparkSession, folder: str, name: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """As :func:`read_table`, but a missing table reads as empty."""
    schema = schema or SCHEMAS[name]
    if path_exists(spark, table_path(folder, name)):
        return read_table(spark, folder, name, schema)
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name.

    Columns the target lacks raise an error; target columns missing from
    ``df`` become typed NULLs; every column is cast to its target type.
    """
    have = {c.lower(): c for c in df.columns}
    targets = {f.name.lower() for f in schema.fields}
    unknown = sorted(set(have) - targets)
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    cols = []
    for f in schema.fields:
        if f.name.lower() in have:
            cols.append(F.col(have[f.name.lower()]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Warehouse:
    """Tables of one deployment: reads fall back to a seed folder, writes stay here.

    ``seed`` is the folder holding the tables as delivered (read-only);
    ``root`` is where this deployment writes its tables. Each table is a set
    of versions published by commit markers (see ``courtside.sources.commits``):
    a replace adds a full version, an append adds a version holding only the
    new rows. The current table is the last full version (or the seed's table
    when there is none) plus every append committed after it.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _state(self, name: str) -> tuple[str | None, list[str]]:
        """(last full version or None, appends after it)."""
        full, appends = None, []
        for version, marker in commits.list_markers(self.spark, f"{self.path(name)}/_commits"):
            if marker.get("kind") == "full":
                full, appends = version, []
            else:
                appends.append(version)
        return full, appends

    def exists(self, name: str) -> bool:
        full, appends = self._state(name)
        return full is not None or bool(appends)

    def has(self, name: str) -> bool:
        """Whether the table exists here or among the tables as delivered."""
        return self.exists(name) or (self.seed is not None
                                     and path_exists(self.spark, table_path(self.seed, name)))

    def _data(self, name: str, version: str) -> str:
        return f"{self.path(name)}/data/{version}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current table: last full version (else the seed's) plus later appends."""
        schema = schema or SCHEMAS.get(name)
        full, appends = self._state(name)
        if full is not None:
            base = self.spark.read.schema(schema).parquet(self._data(name, full)) \
                if schema is not None else self.spark.read.parquet(self._data(name, full))
        elif self.seed is not None and path_exists(self.spark, table_path(self.seed, name)):
            base = read_table(self.spark, self.seed, name, schema)
        elif schema is not None:
            base = self.spark.createDataFrame([], schema)
        else:
            raise FileNotFoundError(name)
        if appends:
            paths = [self._data(name, v) for v in appends]
            added = self.spark.read.schema(base.schema).parquet(*paths)
            base = base.unionByName(added)
        return base

    def _publish(self, name: str, df: DataFrame, kind: str) -> None:
        version = commits.new_version()
        df.write.mode("errorifexists").parquet(self._data(name, version))
        commits.write_marker(self.spark, f"{self.path(name)}/_commits/{version}", {"kind": kind})

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the whole table and return it as read back.

        The new version is written beside the old one and made current by its
        commit marker, so a plan reading the old table never sees it change.
        """
        self._publish(name, df, "full")
        return self.read(name, df.schema)

    def append(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> None:
        """Append rows by column name (unknown columns fail, missing ones are NULL).

        The rows become visible together when their commit marker is written,
        so a failed append leaves no partial batch.
        """
        schema = schema or SCHEMAS.get(name) or df.schema
        self._publish(name, conform(df, schema), "append")
