"""Streaming and incremental jobs end equal to their batch forms, across restarts and any file split."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import builders
import oracle
from test_documents import change
from tillflow.plans import reporting
from tillflow.sources.tables import pos_source_stream
from tillflow.streaming import changelog
from tillflow.streaming import sales as ss
from tillflow.functions.columns import with_key
from tillflow.streaming.tables import read_or_empty


def _split(df, folder, parts):
    for i in range(parts):
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part={i}")


def test_daily_totals_stream_equals_batch(spark, data_dir, scratch):
    location = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(f"{location}/pos_lines.parquet")
    source = f"{scratch}/pos_lines"
    _split(lines, source, 3)
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(source)
    rows = with_key(stream.withColumn("_t", F.col("term")).withColumn("_x", F.col("trx")), "_t", "_x")
    group = ["fecha_pos", "almacen_pos"]
    sums = {"gross": "precio", "discounts": "descuento", "vat": "iva", "net": "neto"}
    for q in ss.group_totals_streams(spark, rows, group, sums, f"{scratch}/out", "line_rows"):
        q.awaitTermination()
    got = ss.read_group_totals(spark, f"{scratch}/out", group, list(sums), "line_rows").select(
        *group, "transactions", "line_rows", "gross", "discounts", "vat", "net")
    want = reporting.daily_store_sales(spark, location)
    assert oracle.spark_rows(got) == oracle.spark_rows(want.select(*got.columns))


def _split_by_date(df, folder, parts):
    """Files in business-date order, as tills export them: each file holds a run of consecutive dates."""
    dates = sorted(r.fecha_pos for r in df.select("fecha_pos").distinct().collect())
    size = -(-len(dates) // parts)
    for i in range(parts):
        chunk = dates[i * size:(i + 1) * size]
        df.filter(F.col("fecha_pos").isin(chunk)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


def test_tender_totals_stream_equals_batch(spark, data_dir, scratch):
    location = os.path.join(data_dir, "odd")
    pays = spark.read.parquet(f"{location}/pos_payments.parquet")
    source = f"{scratch}/pos_payments"
    _split(pays, source, 3)
    stream = spark.readStream.schema(pays.schema).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(source)
    rows = with_key(stream.withColumn("_t", F.col("terminal")).withColumn("_x", F.col("transaccion")), "_t", "_x")
    group = ["fecha_pos", "almacen_pos", "medio_pago"]
    for q in ss.group_totals_streams(spark, rows, group, {"amount": "valor"}, f"{scratch}/out", "entries"):
        q.awaitTermination()
    got = ss.read_group_totals(spark, f"{scratch}/out", group, ["amount"], "entries").select(*group, "entries", "amount", "transactions")
    want = reporting.tender_mix_daily(spark, location)
    assert oracle.spark_rows(got) == oracle.spark_rows(want.select(*got.columns))


def test_totals_need_no_task_per_piece_of_kept_state(spark, scratch):
    """A sale spread over two deliveries counts once, and the stream keeps its rows in tables, not in streaming state."""
    found = []
    for amount in (100, 50):
        builders.frame(spark, "pos_lines", [builders.line("000000000001", 1, amount, 0, 0, amount, 0, "10")]) \
            .write.mode("append").parquet(f"{scratch}/pos_lines.parquet")
        rows = with_key(pos_source_stream(spark, scratch, "pos_lines").withColumnsRenamed({"term": "_t", "trx": "_x"}), "_t", "_x")
        queries = ss.group_totals_streams(spark, rows, ["fecha_pos", "almacen_pos"], {"gross": "precio"}, f"{scratch}/out", "line_rows")
        for q in queries:
            q.awaitTermination()
            assert q.lastProgress["stateOperators"] == []
        table = ss.read_group_totals(spark, f"{scratch}/out", ["fecha_pos", "almacen_pos"], ["gross"], "line_rows")
        found.append(table.select("transactions", "line_rows", F.col("gross").cast("int")).collect())
    assert found == [[(1, 1, 100)], [(1, 2, 150)]]


def _deliver(spark, location, rows):
    """Add a file of changes, all made up for the test."""
    builders.frame(spark, "document_changes", rows).coalesce(1).write.mode("append").parquet(f"{location}/document_changes.parquet")


def test_changes_that_come_again_are_left_out_without_moving_texts(spark, tmp_path, monkeypatch):
    """Only the few repeated changes travel to the new ones, however many those are."""
    plans, classify = [], changelog.dc.classify_changes

    def seen(batch, cfg):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        return classify(batch, cfg)

    monkeypatch.setattr(changelog.dc, "classify_changes", seen)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        for first in (0, 2990):
            _deliver(spark, tmp_path, [change(seq, seq, "INSERT", seq) for seq in range(first, first + 3000)])
            found = changelog.load_checked_log(spark, str(tmp_path), f"{tmp_path}/store")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found.count() == found.select("seq").distinct().count() == 5990
    assert len(plans) == 2 and "BroadcastHashJoin" in plans[1] and "SortMergeJoin" not in plans[1]


def test_long_texts_are_checked_a_few_at_a_time(spark, tmp_path, monkeypatch):
    def few(col):
        @F.arrow_udf("boolean")
        def judged(texts: pa.Array) -> pa.Array:
            return pa.array([len(texts) < 40] * len(texts), pa.bool_())
        return judged(col)

    monkeypatch.setattr(changelog.dc, "well_formed_xml", few)
    _deliver(spark, tmp_path, [change(seq, seq, "INSERT", seq, xml=f"<a>{'x' * 200_000}</a>") for seq in range(60)])
    assert changelog.load_checked_log(spark, str(tmp_path), f"{tmp_path}/store").where("reason is null").count() == 60


def test_a_table_not_written_yet_starts_no_python_workers(spark, tmp_path):
    schema = "id long, change struct<seq: long, op: string>, at timestamp_ntz"
    missing = read_or_empty(spark, f"{tmp_path}/none", schema)
    assert missing.schema == StructType.fromDDL(schema) and missing.isEmpty()
    assert "ExistingRDD" not in missing._jdf.queryExecution().executedPlan().toString()
