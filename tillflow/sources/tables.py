"""Readers for the point-of-sale relations.

Each relation is read from ``<location>/<name>.parquet`` (a file or a folder of
parquet parts) with its fixed schema. Column pruning and filter pushdown are left
to Catalyst: callers select what they need and the scan reads only that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def pos_source_scan(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one POS relation with its declared schema."""
    schema = schemas.BY_NAME[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


def pos_source_stream(spark: SparkSession, location: str, name: str, batch_size: int | None = None) -> DataFrame:
    """Read one POS relation as a file stream with its declared schema.

    The relation is a folder of parquet files that keep arriving, or a single file. The
    path is given as a pattern because Spark takes a plain path to be a folder. A batch takes
    files up to ``batch_size`` bytes in all, one at least.
    """
    reader = spark.readStream.schema(schemas.BY_NAME[name])
    if batch_size:
        reader = reader.option("maxBytesPerTrigger", str(batch_size))
    return reader.parquet(f"{location.rstrip('/')}/{name}.parque[t]")


class Sources:
    """Lazy access to all relations below one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.BY_NAME:
            return pos_source_scan(self.spark, self.location, name)
        raise AttributeError(name)
