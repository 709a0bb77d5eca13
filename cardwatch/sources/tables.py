"""Reading the input tables and publishing derived tables as versions.

A derived table is never rewritten in place. Each publication writes a new
version folder ``<table>/v=<stamp>-<id>`` and readers pick a version, so a
running stream keeps reading the files it started on while a refresh
publishes the next version, and no job deletes a folder it did not make.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan arrives in fewer splits than that.

    A table stored as a few large row groups is read by a few tasks; the
    per-row work after the scan (JSON parsing, hashing) would then use a few
    cores of the cluster. Large inputs arrive in many splits and pass through
    untouched, so this costs a shuffle only where the input is small.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def new_version_name() -> str:
    """A version name that sorts by publication time."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time() % 1:.6f}"[1:] + "-" + uuid.uuid4().hex[:8]


def publish(df: DataFrame, table_path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return the version's folder."""
    path = f"{table_path.rstrip('/')}/v={new_version_name()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish_and_read(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as a new Parquet version and return that version read back.

    Reading the written version cuts the lineage: later steps start from the
    files on shared storage instead of recomputing the plan.
    """
    path = publish(df, table_path, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)


def current_version(spark: SparkSession, table_path: str) -> str:
    """Folder of the newest published version of a table."""
    latest = spark.read.parquet(table_path).select(F.max("v")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no published version under {table_path}")
    return f"{table_path.rstrip('/')}/v={latest}"


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest published version of a table."""
    return spark.read.parquet(current_version(spark, table_path))
