"""Locating Parquet tables, work folders and intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of at most so many characters are sent to every executor.
BROADCAST_CHARACTERS = 32_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for intermediate data that all executors can reach.

    It lies below the checkpoint folder that the session names
    (``spark.checkpoint.dir``), or below the warehouse folder where none is set.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return f"{base.rstrip('/')}/framewise-{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new work folder and read it back.

    Later steps start from the written files: nothing upstream runs twice, and
    a lost executor loses no finished work.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame, limit: int = BROADCAST_CHARACTERS) -> bool:
    """Whether a written table has at most ``limit`` characters, measured."""
    return (df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_CHARACTERS) -> DataFrame:
    """Mark a written table for a broadcast join if its measured size is at most ``limit`` characters.

    A larger one is returned as it is, and Spark joins it by shuffling both sides.
    """
    return F.broadcast(df) if is_small(df, limit) else df
