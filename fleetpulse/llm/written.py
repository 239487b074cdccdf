"""Intermediate results kept as Parquet tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import new_run_dir


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Writes the frame and reads it back, so that later steps survive the loss of an executor
    without computing it again."""
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
