"""The checked change log: every change of the XML document log is judged once, when it is loaded.

The check parses each XML text, which is the dearest step of every document report. So it runs
while the log is loaded, and its verdicts stay in a table without the texts. Reports read
that table; those that return texts fetch just the rows they need from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillflow import schemas
from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.operators import documents as dc
from tillflow.session import checkpoint_root, new_run_dir
from tillflow.sources.tables import pos_source_scan, pos_source_stream
from tillflow.streaming.tables import read_or_empty, written

CHECKED = StructType([f for f in schemas.DOCUMENT_CHANGES.fields if f.name != "xml_texto"]
                     + [StructField("reason", StringType())])
# The check gets its texts in batches of this size, however long they are. Set in the session of one stream only.
TEXTS_AT_ONCE = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
_STORED = StructType([*CHECKED.fields, StructField("batch", LongType())])


def read_checked_log(spark: SparkSession, store: str) -> DataFrame:
    """The checked changes in ``store``, one row per change, with ``reason`` (null for valid ones)."""
    return read_or_empty(spark, f"{store}/changes", _STORED).drop("batch")


def checked_log_stream(spark: SparkSession, store: str) -> DataFrame:
    """The checked changes in ``store`` as a stream that follows ``check_stream``. A repeated batch may show a change twice."""
    return spark.readStream.schema(CHECKED).option("recursiveFileLookup", "true").parquet(f"{store}/changes")


def check_stream(spark: SparkSession, changes: DataFrame, store: str, cfg: InvoiceConfig = DEFAULT,
                 available_now: bool = True) -> StreamingQuery:
    """Add the changes that ``store`` lacks to its table, as their files arrive.

    Only new files are read. Of their changes, those stored by an earlier batch are dropped before
    any text is parsed. A repeated batch writes its own folder again.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set(*TEXTS_AT_ONCE)
        known = read_or_empty(spark, f"{store}/changes", _STORED).where(F.col("batch") != batch_id)
        if not known.isEmpty():
            # Few changes come again. Once written, their number is known to Spark, which then moves no texts to leave them out.
            again = written(batch.select("seq").distinct().join(known.select("seq"), "seq", "left_semi"), "checked_again")
            batch = batch.join(again, "seq", "left_anti")
        dc.once_per_seq(dc.classify_changes(batch, cfg).select(*CHECKED.names)) \
            .write.mode("overwrite").parquet(f"{store}/changes/batch={batch_id}")

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", f"{store}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def load_checked_log(spark: SparkSession, location: str, store: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Check all changes at ``location`` that ``store`` lacks; returns the whole checked log."""
    check_stream(spark, pos_source_stream(spark, location, "document_changes"), store, cfg).awaitTermination()
    return read_checked_log(spark, store)


def checked_log(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT, store: str | None = None) -> DataFrame:
    """The checked log that ``store`` holds, or the one of the files now at ``location``.

    Without a ``store``, the log is checked by the first call and kept below the session's
    checkpoint root. Later calls find it by the files' paths, sizes and times, and by the rules in ``cfg``.
    """
    if store is None:
        file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
        files = pos_source_scan(spark, location, "document_changes").select(F.xxhash64(*file).alias("f")).distinct()
        n, mark = files.agg(F.count("*"), F.bit_xor("f")).first()
        rules = f"{cfg.prefix_max}-{cfg.number_max}-{cfg.short_field_max}"
        known = f"{checkpoint_root(spark)}/tillflow/checked_logs/{n}-{mark or 0}-{rules}"
        store = read_or_empty(spark, known, "store string").agg(F.min("store")).first()[0]
        if store is None:
            store = new_run_dir(spark, "checked_log")
            load_checked_log(spark, location, store, cfg)
            spark.range(1).select(F.lit(store).alias("store")).coalesce(1).write.mode("append").parquet(known)
    return read_checked_log(spark, store)
