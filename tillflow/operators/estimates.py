"""Sketch-based estimates and the audit sample.

Distinct customers use HyperLogLog sketches merged map-side, so only one
small sketch per (date, store) and task is shuffled. Ticket percentiles use
Spark's Greenwald-Khanna summaries, which return actual ticket values within the
requested rank error. The audit sample ranks only a thin random slice of each
store's transactions, never all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.columns import K, strip_leading_zeros
from tillflow.session import new_run_dir


def approx_distinct_customers_daily(payments: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per business date and store, from sketches of 2**``lg_k`` cells.

    Small groups come out exact. Ids get a prefix, as sketches skip empty text.
    """
    customer = strip_leading_zeros(F.col("numero_cliente"))
    return (payments.groupBy("fecha_pos", "almacen_pos")
            .agg(F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("c"), customer), F.lit(lg_k)))).cast("double").alias("customers_estimate")))


def approx_ticket_percentiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: exact ticket count and p50/p90/p99 of the transaction totals, rank error below n / accuracy."""
    tickets = payments.groupBy(*K).agg(F.sum("valor").cast("decimal(28,4)").alias("ticket"))
    q = F.percentile_approx("ticket", [0.5, 0.9, 0.99], accuracy)
    return (tickets.groupBy("almacen_pos")
            .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
            .select("almacen_pos", "transactions",
                    *[F.col("_q")[i].cast("decimal(28,4)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def audit_sample(invoiceable: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * n) random invoiceable transactions of each store with n of them.

    Every key gets a seeded draw (a hash, so a retried task draws the same), and a store's lowest draws
    are its sample. Draws are counted in 1024 equal ranges per store. The counts tell which ranges the sample
    fills, so only keys of those are ranked, each range on its own. Keys and draws are written once.
    """
    draw = F.pmod(F.xxhash64(*[F.col(c) for c in K], F.lit(seed)), F.lit(2_147_483_647))
    run = new_run_dir(invoiceable.sparkSession, "audit_sample")
    invoiceable.select(*K).distinct().select(*K, draw.alias("_u"), F.shiftright(draw, 21).alias("_range")).write.parquet(run)
    keys = invoiceable.sparkSession.read.parquet(run)
    store = Window.partitionBy("almacen_pos")
    counts = keys.groupBy("almacen_pos", "_range").agg(F.count(F.lit(1)).alias("_n"))
    filled = counts.select("almacen_pos", "_range", F.ceil(F.sum("_n").over(store) * F.lit(fraction)).alias("_m"),
                           (F.sum("_n").over(store.orderBy("_range")) - F.col("_n")).alias("_before")).where("_before < _m")
    place = F.row_number().over(Window.partitionBy("almacen_pos", "_range").orderBy("_u", *K))
    return (keys.join(filled, ["almacen_pos", "_range"]).withColumn("_place", place)
            .where("_before + _place <= _m").select(*K))
