"""Gapless places in an order, found without bringing a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.streaming.tables import written


def with_places(rows: DataFrame, group: str, order: str, name: str = "place") -> DataFrame:
    """``rows`` written once, with each one's place in its group from 0, by ``order`` (unique in the group).

    Rows are dealt out in ranges of the order. A place is the number of the group's rows in earlier
    ranges plus the place within the range; only the counts per range are ever added up together.
    """
    dealt = written(rows.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()), "places")
    counts = dealt.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_range")) - F.col("_n")
    starts = counts.select(F.col(group).alias("_group"), F.col("_range").alias("_of"), before.alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(order)) - 1
    placed = dealt.withColumn("_within", within).join(
        F.broadcast(starts), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
    return written(placed.select(*rows.columns, (F.col("_before") + F.col("_within")).alias(name)), "places")
