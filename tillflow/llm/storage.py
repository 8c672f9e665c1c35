"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.session import new_run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps survive lost executors without repeating the
    work, and Spark knows the table's real size when it chooses a join.
    """
    path = new_run_dir(df.sparkSession, f"llm/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
