"""Shared pieces of the streaming jobs: file sources and per-batch delta folders.

Every job writes its micro-batch output under ``<root>/<table>/batch_id=<n>``
with overwrite, so when Spark replays an unfinished batch after a restart
it rewrites the same folder and each batch lands exactly once.  Readers
union the stored table with all committed delta folders.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, folder: str, stem: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files ``<folder>/<stem>*.parquet`` in arrival order."""
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(folder, f"{stem}*.parquet"))


def write_delta(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, table, f"batch_id={batch_id}"))


def read_delta(spark: SparkSession, root: str, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The rows that one batch wrote."""
    return spark.read.schema(schema).parquet(os.path.join(root, table, f"batch_id={batch_id}"))


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The rows under ``path``, or None where the folder does not exist yet; other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """As ``read_written``, but an empty table where the folder does not exist yet."""
    rows = read_written(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def read_deltas(spark: SparkSession, root: str, table: str, schema: T.StructType,
                before: int | None = None) -> DataFrame:
    """All delta rows of ``table`` (optionally only batches before ``before``), without the batch id."""
    path = os.path.join(root, table)
    df = read_if_written(spark, path, T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    if before is not None:
        df = df.where(df["batch_id"] < before)
    return df.select(*schema.fieldNames())


def run_available(query_builder, checkpoint: str):
    """Start a streaming write over everything available now and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
