"""Alerts about things that should have happened by now, raised while a log streams in.

Each batch stores the few facts of its documents or sales. Those that have new facts, or whose deadline
has passed since the last batch, are judged anew from all of their facts, by the log's own clock:
the greatest time in any row read so far. Rows may come in any order and as late as they like.
One that shows an alert to be wrong withdraws it, so in the end the same alerts stand however the
log was split. The feed only grows: each row raises or withdraws one alert. A replayed batch
writes its own folders again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.functions.columns import K, with_key
from tillflow.operators import documents as dc
from tillflow.streaming.tables import read_or_empty

DAY_US = 24 * 3600 * 1_000_000
_STUCK = "id_transaccion long, seq long, since long, estado short"
_UNNUMBERED = ", ".join(f"{k} string" for k in K) + ", since long, tenders long, paid decimal(28,4)"


def _stuck(facts: DataFrame) -> DataFrame:
    """Changes that leave a document waiting, if its next change does not come in time, with that deadline as ``due``."""
    following = F.lead("at").over(Window.partitionBy("id_transaccion").orderBy("seq"))
    return (facts.withColumn("due", F.col("at") + DAY_US).withColumn("_next", following)
            .where("waits and (_next is null or _next > due)")
            .select("id_transaccion", "seq", F.col("at").alias("since"), "estado", "due"))


def _unnumbered(facts: DataFrame) -> DataFrame:
    """Paid sales without a fiscal serial by their deadline ``due``, and the tenders until then."""
    tender = ~F.col("serial")
    first = F.min(F.when(tender, F.col("at"))).over(Window.partitionBy(*K))
    in_time = facts.withColumn("since", first).where(F.col("at") <= F.col("since") + DAY_US)
    return (in_time.groupBy(*K, "since").agg(
        F.count_if(tender).alias("tenders"), F.sum(F.when(tender, F.coalesce("valor", F.lit(0)))).cast("decimal(28,4)").alias("paid"),
        F.bool_or("serial").alias("_numbered")).where("not _numbered")
        .select(*K, "since", "tenders", "paid", (F.col("since") + DAY_US).alias("due")))


def _alert_feed(rows: DataFrame, keys: list[str], judge: Callable[[DataFrame], DataFrame], alert: str, clock: str,
                relevant: str, root: str, available_now: bool) -> StreamingQuery:
    """Add the alerts that ``judge`` finds to ``<root>/alerts``; every row moves the ``clock``, only ``relevant`` ones count."""
    spark = rows.sparkSession
    timed = rows.withColumn("at", F.unix_micros(F.col(clock).cast("timestamp"))).drop(clock)
    facts_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in timed.schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        def store(name: str, df: DataFrame) -> None:
            df.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")

        def stored(name: str, schema: str) -> tuple[DataFrame, DataFrame]:
            table = read_or_empty(spark, f"{root}/{name}", f"{schema}, batch long")
            return table.where(F.col("batch") < batch_id).drop("batch"), table.where(F.col("batch") == batch_id).drop("batch")

        store("facts", batch.where(relevant))
        store("clock", batch.agg(F.max("at").alias("at")))
        then, now = (F.lit(x.agg(F.max("at")).first()[0]).cast("long") for x in stored("clock", "at long"))
        now = F.greatest(then, now)
        earlier, new = stored("facts", facts_schema)
        overdue = stored("cases", f"{alert}, due long")[0].where((F.col("due") >= then) & (F.col("due") < now))
        touched = new.select(*keys).union(overdue.select(*keys)).distinct()

        def of_touched(df: DataFrame) -> DataFrame:
            return df.join(touched, reduce(lambda a, b: a & b, [df[k].eqNullSafe(touched[k]) for k in keys]), "left_semi")

        facts = new if batch_id == 0 else new.union(of_touched(earlier))
        store("cases", judge(facts.repartition(*keys).dropDuplicates([*keys, "seq"])))
        cases = stored("cases", f"{alert}, due long")[1].where(F.col("due") < now).drop("due")
        before = of_touched(_standing(spark, root, alert, batch_id))
        store("alerts", cases.subtract(before).withColumn("stands", F.lit(True))
              .union(before.subtract(cases).withColumn("stands", F.lit(False))))

    writer = timed.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoints/alerts")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _standing(spark: SparkSession, root: str, alert: str, before: int | None = None) -> DataFrame:
    """The alerts that stand, after all batches or ``before`` one: those raised later than withdrawn."""
    feed = read_or_empty(spark, f"{root}/alerts", f"{alert}, stands boolean, batch long")
    if before is not None:
        feed = feed.where(F.col("batch") < before)
    columns = [c for c in feed.columns if c not in ("stands", "batch")]
    return feed.groupBy(*columns).agg(F.max_by("stands", "batch").alias("stands")).where("stands").select(*columns)


def _time(column: str, later: int = 0):
    return F.timestamp_micros(F.col(column) + later).cast("timestamp_ntz")


def stuck_document_stream(changes: DataFrame, root: str, cfg: InvoiceConfig = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Announce every document that waits in status 0 or 2 for more than a day. ``changes`` may be checked already."""
    checked = dc.classify_changes(changes, cfg).withColumn("waits", F.expr("op != 'DELETE' and estado in (0, 2)"))
    return _alert_feed(checked.select("seq", "id_transaccion", "commit_ts", "estado", "reason", F.coalesce("waits", F.lit(False)).alias("waits")),
                       ["id_transaccion"], _stuck, _STUCK, "commit_ts", "reason is null", root, available_now)


def stuck_documents(spark: SparkSession, root: str) -> DataFrame:
    """The alerts about waiting documents that stand below ``root``."""
    return _standing(spark, root, _STUCK).select("seq", "id_transaccion", "estado", _time("since").alias("waiting_since"), _time("since", DAY_US).alias("alert_at"))


def unnumbered_sale_stream(arrivals: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Announce every paid sale that has no fiscal serial a day after its first tender."""
    keyed = with_key(arrivals.withColumnsRenamed({"terminal": "_till", "transaccion": "_txn"}), "_till", "_txn")
    return _alert_feed(keyed.select(*K, "seq", "arrived_at", "source", "valor", (F.col("source") == "SERIAL").alias("serial")),
                       K, _unnumbered, _UNNUMBERED, "arrived_at", "source in ('TENDER', 'SERIAL')", root, available_now)


def unnumbered_sales(spark: SparkSession, root: str) -> DataFrame:
    """The alerts about sales without a serial that stand below ``root``."""
    return _standing(spark, root, _UNNUMBERED).select(*K, _time("since").alias("first_tender_at"), _time("since", DAY_US).alias("alert_at"), "tenders", "paid")
