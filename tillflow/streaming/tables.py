"""Plain Parquet tables that jobs rewrite: whole ones behind a pointer, and ones whose partitions are replaced."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tillflow.session import new_run_dir


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A table without rows. Spark makes it while it plans, so it starts no Python workers, as local data would."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``; empty before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return empty(spark, schema)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back, so that nothing before it runs again."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` to a new folder below ``root`` and then make it the current one, so readers never see half of it."""
    folder = f"{root}/{time.time_ns():020d}"
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{root}/current")


def published(spark: SparkSession, root: str, name: str, schema: StructType | str) -> DataFrame:
    """The table ``name`` that was published last below ``root``; empty before the first time."""
    folder = read_or_empty(spark, f"{root}/current", "folder string").agg(F.max("folder")).first()[0]
    return spark.createDataFrame([], schema) if folder is None else spark.read.schema(schema).parquet(f"{folder}/{name}")


def replace_partitions(df: DataFrame, path: str, *columns: str) -> DataFrame:
    """Replace the partitions of the table at ``path`` that ``df`` has rows of, leave the others, and return those rows.

    ``df`` may be made from that table, so it is written elsewhere first. Stopped half-way and
    repeated, the job writes the same partitions again.
    """
    rows = written(df, "staged")
    (rows.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))
    return rows
