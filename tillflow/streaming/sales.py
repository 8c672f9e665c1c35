"""Structured Streaming totals over arriving sale-line and tender files.

One query keeps sums and row counts per report group, another one the distinct transactions. Each
reduces a batch of files to few narrow rows, stored in a folder of their own. The results of the
business dates that the batch touches are then made anew from these rows, and replace those dates in
a table partitioned by date. So late files for earlier dates count, a transaction spread over several
files counts once, and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.columns import K
from tillflow.streaming.tables import read_or_empty, replace_partitions

M28 = "decimal(28,4)"


def _schema(group: list[str], values: dict[str, str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in {**dict.fromkeys(group, "string"), **values}.items())


def _start(rows: DataFrame, root: str, name: str, reduced: Callable[[DataFrame], DataFrame], schema: str,
           total: Callable[[DataFrame], DataFrame], available_now: bool) -> StreamingQuery:
    """Store each batch of ``rows`` as ``reduced``, and keep the ``total`` of all that is stored in ``<root>/<name>``."""
    spark = rows.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        part = f"{root}/{name}_by_batch/batch={batch_id}"
        reduced(batch).withColumn("day", F.coalesce("fecha_pos", F.lit("none"))).hint("rebalance", "day") \
            .write.mode("overwrite").partitionBy("day").parquet(part)
        days = read_or_empty(spark, part, f"{schema}, day string").select("day").distinct()
        stored = read_or_empty(spark, f"{root}/{name}_by_batch", f"{schema}, day string").join(F.broadcast(days), "day", "left_semi")
        replace_partitions(total(stored.drop("day", "batch")), f"{root}/{name}", "fecha_pos")

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoints/{name}")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def group_totals_streams(spark: SparkSession, rows: DataFrame, group: list[str], sums: dict[str, str],
                         root: str, rows_name: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two queries keeping per-group sums/rows and distinct-K counts under ``root``."""
    keys = [*group, *[c for c in K if c not in group]]
    values = {rows_name: "bigint", **dict.fromkeys(sums, M28)}
    return [
        _start(rows.select(*group, *sums.values()), root, "totals",
               lambda batch: batch.groupBy(*group).agg(F.count(F.lit(1)).alias(rows_name),
                                                       *[F.sum(src).cast(M28).alias(name) for name, src in sums.items()]),
               _schema(group, values),
               lambda stored: stored.groupBy(*group).agg(*[F.sum(name).cast(t).alias(name) for name, t in values.items()]), available_now),
        _start(rows.select(*keys), root, "transactions", lambda batch: batch.distinct(), _schema(keys, {}),
               lambda stored: stored.distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("transactions")), available_now),
    ]


def read_group_totals(spark: SparkSession, root: str, group: list[str], sums: list[str], rows_name: str) -> DataFrame:
    """Join the totals and the distinct transactions into one table."""
    values = {"totals": {rows_name: "bigint", **dict.fromkeys(sums, M28)}, "transactions": {"transactions": "bigint"}}
    totals, transactions = (read_or_empty(spark, f"{root}/{name}", _schema(group, columns)) for name, columns in values.items())
    return totals.join(transactions, group, "full")
