"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every shoplens session runs with: naive clock times in UTC, AQE for
# runtime re-planning (partition coalescing, skew splitting, broadcast
# conversion) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # See plain_unions.
    "spark.sql.unionOutputPartitioning": "false",
}

OUTPUT_DIR_KEY = "shoplens.output.dir"


def build_session(master: str | None = None, app_name: str = "shoplens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the shoplens defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def plain_unions(spark: SparkSession) -> Iterator[None]:
    """Run jobs whose unions do not claim the partitioning that their inputs share.

    Spark puts equal partitions of such inputs side by side.  Adaptive
    execution may have merged those of one input and not of the other by then,
    and the job fails with "Can't zip RDDs with unequal numbers of partitions".
    Sessions from ``build_session`` are safe; jobs that join and unite the same
    tables many times use this in any other.
    """
    key = "spark.sql.unionOutputPartitioning"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    ``spark.checkpoint.dir`` names it on a cluster.  Where that is unset, the
    folder the context was given by ``setCheckpointDir`` is used, else a
    folder inside the warehouse, which every executor can reach as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shoplens_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write snapshots, rejects and reports.

    ``shoplens.output.dir`` wins; otherwise a ``shoplens-output`` folder
    inside the shared checkpoint folder.
    """
    path = spark.conf.get(OUTPUT_DIR_KEY, None)
    if path:
        return path
    return os.path.join(checkpoint_dir(spark), "shoplens-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never write over each other."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint in the shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Like ``materialize`` this cuts the lineage and survives lost executors,
    but the rows are computed once, stored by column and compressed, and
    later reads can prune columns and push filters.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
