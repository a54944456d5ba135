"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path nobody uses yet, in the folder that all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``frame``, written once as Parquet and read back."""
    path = new_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def cut_lineage(frame: DataFrame) -> DataFrame:
    """The rows of ``frame`` from a reliable checkpoint; for narrow tables of iterations."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
