"""Sources, sinks and run helpers shared by the streaming jobs.

Sources are file streams over Parquet folders with explicit schemas. Sinks
written from ``foreachBatch`` put each micro-batch in its own folder
``batch_id=<n>/attempt=<id>`` and publish it with a commit marker
``_commits/batch_id=<n>``. A batch replayed after a restart finds its marker
and writes nothing, and an attempt that died before its marker is never
read, so with the checkpointed source offsets every batch counts exactly
once and nothing is ever overwritten. Tables that are upserted keep every
batch's changed rows and resolve the current row per key at read time (the
greatest batch wins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtside.sources import commits
from courtside.sources.schemas import SCHEMAS
from courtside.sources.tables import is_folder, table_path


def stream_table(spark: SparkSession, folder: str, name: str,
                 schema: T.StructType | None = None, files_per_trigger: int | None = None,
                 file_pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of a table.

    ``folder`` either holds the table's files or, with ``file_pattern`` (such
    as 'api_responses.parquet'), is a data folder whose matching files are
    read.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def stream_data_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream one table of a data folder: ``<data_dir>/<name>.parquet``, one file or a folder of files."""
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return stream_table(spark, path, name)
    return stream_table(spark, data_dir, name, file_pattern=f"{name}.parquet")


def write_batch(df: DataFrame, folder: str, batch_id: int,
                partition_by: Sequence[str] = (), payload: dict | None = None) -> bool:
    """Write one micro-batch's rows and publish them; False if already published."""
    spark = df.sparkSession
    marker = f"{folder}/_commits/batch_id={batch_id}"
    if commits.exists(spark, marker):
        return False
    attempt = commits.new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/batch_id={batch_id}/attempt={attempt}")
    commits.write_marker(spark, marker, {"attempt": attempt, **(payload or {})})
    return True


def committed_batches(spark: SparkSession, folder: str) -> list[tuple[int, str, dict]]:
    """(batch_id, data path, marker payload) of every published batch, in batch order."""
    out = []
    for name, payload in commits.list_markers(spark, f"{folder}/_commits"):
        batch_id = int(name.split("=", 1)[1])
        out.append((batch_id, f"{folder}/batch_id={batch_id}/attempt={payload['attempt']}",
                    payload))
    return sorted(out)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType,
                 partition_fields: Sequence[T.StructField] = ()) -> DataFrame:
    """All published batches of a sink, with their ``batch_id``; empty if none yet."""
    full = T.StructType(list(schema.fields) + list(partition_fields)
                        + [T.StructField("batch_id", T.LongType()),
                           T.StructField("attempt", T.StringType())])
    paths = [p for _, p, _ in committed_batches(spark, folder)]
    if not paths:
        return spark.createDataFrame([], full).drop("attempt")
    return spark.read.schema(full).option("basePath", folder).parquet(*paths).drop("attempt")


def latest_by_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row from the greatest batch for each key."""
    cols = [c for c in batches.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r")
    return batches.groupBy(*keys).agg(best).select(*keys, "_r.*")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
