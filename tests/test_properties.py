"""Invariants: input order and partitioning do not matter, a scan plus its reversal changes nothing,
and the header table carries the same values as the JSON documents."""

import json
import os

import pytest
from pyspark.sql import functions as F

import builders
import oracle
from tillflow.operators import lines as ln
from tillflow.plans import invoicing


@pytest.fixture(scope="module")
def location(data_dir):
    return os.path.join(data_dir, "odd")


def test_order_and_partitioning_do_not_matter(spark, location):
    raw = spark.read.parquet(f"{location}/pos_lines.parquet")
    shuffled = raw.repartition(7).orderBy(F.xxhash64(*raw.columns))
    a = oracle.spark_rows(ln.line_consolidation(raw).drop("terminal", "transaccion"))
    b = oracle.spark_rows(ln.line_consolidation(shuffled).drop("terminal", "transaccion"))
    assert a == b


def test_scan_and_reversal_change_nothing(spark, tmp_path):
    tables = builders.worked_invoice_tables()
    base = str(tmp_path / "base")
    builders.write_tables(spark, base, tables)
    extra = dict(tables)
    extra["pos_lines"] = tables["pos_lines"] + [
        builders.line("000000000002", 1, 5000, 0, 0, 5000, 0, "19"),
        builders.line("000000000002", -1, -5000, 0, 0, -5000, 0, "19"),
        builders.line("000000000009", 1, 700, 0, 0, 700, 0, "10"),
        builders.line("000000000009", -1, -700, 0, 0, -700, 0, "10"),
    ]
    more = str(tmp_path / "more")
    builders.write_tables(spark, more, extra)
    first = invoicing.invoice_json_batch(spark, base).first().json_texto
    second = invoicing.invoice_json_batch(spark, more).first().json_texto
    assert json.loads(first) == json.loads(second)


def test_document_store_ids_continue_in_order(spark, data_dir):
    from tillflow.plans import documents
    loc = os.path.join(data_dir, "sf0.001")
    rows = documents.json_document_store_append(spark, loc).collect()
    stored_max = spark.read.parquet(f"{loc}/json_documents.parquet").agg(F.max("id_transaccion")).first()[0]
    ordered = sorted(rows, key=lambda r: (r.fecha_pos, r.tienda_pos, r.terminal, r.transaccion))
    assert [r.id_transaccion for r in ordered] == list(range(stored_max + 1, stored_max + 1 + len(rows)))
    assert all(json.loads(r.json_texto) for r in rows)
    assert all(len(r.terminal) == 4 and len(r.transaccion) == 4 for r in rows)


def test_requested_transactions_equal_their_slice_of_the_bulk_run(spark, data_dir):
    loc = os.path.join(data_dir, "sf0.001")
    bulk = {tuple(r[:4]): r.json_texto for r in invoicing.invoice_json_batch(spark, loc).collect()}
    picked = sorted(bulk)[::7]
    requests = spark.createDataFrame([(d, s, str(int(t)), str(int(x))) for d, s, t, x in picked],
                                     "fecha_pos string, almacen_pos string, terminal string, transaccion string")
    some = {tuple(r[:4]): r.json_texto for r in invoicing.invoice_json_batch(spark, loc, requests=requests).collect()}
    assert some == {k: bulk[k] for k in picked}
