"""Structured Streaming jobs over the XML document change log.

Each job reads the change log as a checkpointed file stream. The audit log and
the notification feed only grow: every batch writes the rows that earlier ones lack (per seq, and
per commit and document) to a folder of its own, so a change redelivered
in a later micro-batch or replayed after a restart is written once. The current
document table is two plain tables: every batch's checked changes in a folder of its
own, and a narrow index of each document's winning change (greatest seq; deletions
stay in it, so a late, smaller seq cannot revive a document). Both can be written again
by a replayed batch without any effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tillflow import schemas
from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.operators import documents as dc
from tillflow.streaming.changelog import TEXTS_AT_ONCE
from tillflow.streaming.tables import read_or_empty, replace_partitions

_BUCKETS = 64
_CHANGES = StructType([*schemas.DOCUMENT_CHANGES.fields, StructField("reason", StringType()), StructField("valid", BooleanType())])
_WINNERS = "id_transaccion long, change struct<seq: long, op: string, estado: smallint>, bucket int"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def _append_new(rows: DataFrame, keys: list[str], sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append ``rows`` to the table ``sink``, each of its ``keys`` once over all batches."""
    spark = rows.sparkSession
    stored = StructType([*rows.schema.fields, StructField("batch", LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            known = read_or_empty(spark, sink, stored).where(F.col("batch") < batch_id)
            batch = batch.join(known.select(*keys), keys, "left_anti")
        batch.dropDuplicates(keys).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return _trigger(rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now).start()


def audit_log_stream(changes: DataFrame, sink: str, checkpoint: str, cfg: InvoiceConfig = DEFAULT,
                     available_now: bool = True) -> StreamingQuery:
    """Append one audit row per valid insert or update, exactly once per seq."""
    return _append_new(dc.audit_rows(dc.valid_changes(changes, cfg)), ["seq"], sink, checkpoint, available_now)


def notification_stream(changes: DataFrame, sink: str, checkpoint: str, cfg: InvoiceConfig = DEFAULT,
                        available_now: bool = True) -> StreamingQuery:
    """Append one notification per distinct (commit, document), across batches and restarts."""
    return _append_new(dc.notification_rows(dc.valid_changes(changes, cfg), cfg), ["commit_id", "payload"], sink, checkpoint, available_now)


def state_stream(spark: SparkSession, changes: DataFrame, root: str, checkpoint: str, cfg: InvoiceConfig = DEFAULT,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the document table below ``root`` current.

    A batch writes its changes once, rejected ones apart with their reason, and rewrites only
    the parts of the index that its documents fall into. No text is read or moved to find the winners.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        part = f"{root}/changes/batch={batch_id}"
        batch.sparkSession.conf.set(*TEXTS_AT_ONCE)
        dc.classify_changes(batch, cfg).withColumn("valid", F.col("reason").isNull()) \
            .write.mode("overwrite").partitionBy("valid").parquet(part)
        incoming = read_or_empty(spark, part, _CHANGES).filter("valid").groupBy("id_transaccion").agg(
            F.max(F.struct("seq", "op", "estado")).alias("change")).withColumn(
            "bucket", F.pmod(F.xxhash64("id_transaccion"), F.lit(_BUCKETS)).cast("int"))
        stored = read_or_empty(spark, f"{root}/winners", _WINNERS).join(incoming.select("bucket").distinct(), "bucket", "left_semi")
        replace_partitions(incoming.unionByName(stored).groupBy("id_transaccion", "bucket").agg(F.max("change").alias("change")),
                           f"{root}/winners", "bucket")

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def _live(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/winners", _WINNERS).filter("change.op != 'DELETE'").select("change.*")


def live_documents(spark: SparkSession, root: str) -> DataFrame:
    """The current document table that ``state_stream`` keeps below ``root``."""
    changes = read_or_empty(spark, f"{root}/changes", _CHANGES).filter("valid")
    return dc.once_per_seq(changes.join(_live(spark, root), "seq", "left_semi")).select(*dc.DOC_COLUMNS)


def live_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live documents per status, from the index alone."""
    return dc.document_status_counts(_live(spark, root))
