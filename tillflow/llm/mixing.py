"""Mixing sources to target weights by exact budgets over hash-random order.

Each source's rows are put in the order of a hash of their key, which is as good as
shuffling them and the same in every run. Running sums of sizes along that order show
where the source's budget ends. The order is cut into equal ranges of the hash, so
the sums come from small totals per range, and only the range in which a budget ends
is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import written
from tillflow.llm.text import WORD_PATTERN


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn. They divide
    ``share`` of all sizes by weight, but none gets over ``most`` times its own size; what
    is left over goes to the others by weight. With sources ordered by the weight unit at
    which they fill up, that is one running sum: all before the first that doesn't fill are full.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    limited = totals.withColumn("_weight", weight).withColumn("_limit", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    others = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    unit = limited.withColumn("_unit", F.greatest(left, F.lit(0.0)) / others)
    open_unit = F.min(F.when(F.col("_unit") * F.col("_weight") < F.col("_limit"), F.struct(
        F.col("_limit") / F.col("_weight"), F.col("_unit")))).over(everything)["_unit"]
    return unit.select("source", "source_size", F.least(
        F.col("_limit"), F.coalesce(open_unit * F.col("_weight"), F.col("_limit"))).alias("target"))


def mix_sources(rows: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, ranges: int = 1024
                ) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to ``rows``.

    ``copies`` says how often the mix takes a row: once per full pass over its source that
    the target holds, and once more if its place in the hash order lies within what
    remains. The row at the cut is taken if that ends nearer to the target. Rows with equal
    keys share one place and one fate; rows without size are never taken. An empty table
    gives an empty result. Columns of the added names are replaced.
    """
    order = F.xxhash64(F.col(key), F.lit(20))
    span = F.shiftrightunsigned(order, 32).cast("long") * F.lit(ranges) / F.lit(2**32)
    sized = rows.drop("size", "source_size", "target", "copies")
    names = sized.columns
    narrow = written(sized.select(F.col(source).alias("source"), order.alias("_order"), size.alias("size"),
                                  F.floor(span).cast("int").alias("_range")), "mixing")
    per_range = narrow.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    totals = per_range.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = written(source_targets(totals, weights, share, most), "mixing")

    # What remains after full passes, and the range of the hash in which it ends.
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    wanted = targets.select(F.col("source").alias("_source"), "source_size", "target", passes.alias("_passes"),
                            (F.col("target") - passes * F.col("source_size")).alias("_rest"))
    along = Window.partitionBy("source").orderBy("_range")
    reached = per_range.withColumn("_end", F.sum("_size").over(along))
    cut = (reached.join(wanted, F.col("source").eqNullSafe(F.col("_source")))
           .where((F.col("_end") - F.col("_size") <= F.col("_rest")) & (F.col("_end") > F.col("_rest")))
           .select("_source", F.col("_range").alias("_cut"), (F.col("_end") - F.col("_size")).alias("_start"), "_rest"))
    inside = narrow.join(cut, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_cut")))
    places = inside.groupBy("source", "_cut", "_start", "_rest", "_order").agg(F.sum("size").alias("_here"))
    upto = F.col("_start") + F.sum("_here").over(Window.partitionBy("source").orderBy("_order"))
    last = (places.withColumn("_upto", upto).groupBy("source", "_cut").agg(F.max(F.when(
        F.col("_upto") - F.col("_here") / 2 <= F.col("_rest"), F.col("_order"))).alias("_last"))
        .withColumnRenamed("source", "_of"))
    ends = written(wanted.join(last, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of", "_rest"), "mixing")

    held = sized.select("*", size.alias("size"), order.alias("_order"), F.floor(span).cast("int").alias("_range"))
    once_more = (F.col("_range") < F.col("_cut")) | ((F.col("_range") == F.col("_cut")) & (F.col("_order") <= F.col("_last")))
    copies = F.when(F.col("size") > 0, F.col("_passes") + F.coalesce(once_more, F.lit(False)).cast("int")).otherwise(0)
    return held.join(ends, F.col(source).eqNullSafe(F.col("_source"))).select(
        *names, "size", "source_size", "target", copies.alias("copies"))
