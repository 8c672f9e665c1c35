"""Alert streams against a plain reading of whole logs, with late rows, repeats, any split and restarts; all rows are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest

import builders
from test_documents import  change, reason
from tillflow.sources.tables import pos_source_stream
from tillflow.streaming import alerts

DAY = dt.timedelta(hours=24)


def _stream_in_parts(spark, tmp_path, name, rows, parts, job):
    """Deliver ``rows`` in ``parts`` files, running ``job`` again after each; returns its last result and all sizes."""
    random.Random(5).shuffle(rows)
    folder, sizes = tmp_path / f"{name}.parquet", []
    for k in range(parts):
        some = rows[k::parts] + rows[:2]
        builders.frame(spark, name, some).coalesce(1).write.mode("append").parquet(str(folder))
        found = job(spark, str(tmp_path), state=str(tmp_path / "state")).collect()
        sizes.append(len(found))
    return found, sizes


def test_a_late_serial_withdraws_an_alert_without_streaming_state(spark, tmp_path):
    """Sales are judged in bulk, from the facts that each batch stored; no sale needs calls to a state of its own."""
    start, found = dt.datetime(2026, 7, 1), []
    sale = dict(fecha_pos="20260701", almacen_pos="01", terminal="001")
    deliveries = [[(1, "TENDER", 0, "0001"), (2, "TENDER", 30, "0002")], [(3, "LINE", 25, "0003")], [(4, "SERIAL", 5, "0001"), (5, "LINE", 60, "0003")]]
    for rows in deliveries:
        rows = [dict(sale, seq=seq, source=source, arrived_at=start + dt.timedelta(hours=h), transaccion=txn, valor=Decimal(7)) for seq, source, h, txn in rows]
        builders.frame(spark, "till_arrivals", rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/till_arrivals.parquet")
        query = alerts.unnumbered_sale_stream(pos_source_stream(spark, str(tmp_path), "till_arrivals"), f"{tmp_path}/out")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
        found.append([x.transaccion for x in alerts.unnumbered_sales(spark, f"{tmp_path}/out").collect()])
    assert found == [["0001"], ["0001"], ["0002"]]


def test_waiting_documents_need_no_streaming_state(spark, tmp_path):
    """An alert stands once the log's clock has passed its deadline, even if the document has no new change."""
    found = []
    for row in (change(1, 1, "INSERT", 1, minutes=0), change(2, 2, "INSERT", 2, estado=1, minutes=24 * 60 + 1)):
        builders.frame(spark, "document_changes", [row]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/document_changes.parquet")
        query = alerts.stuck_document_stream(pos_source_stream(spark, str(tmp_path), "document_changes"), f"{tmp_path}/out")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
        found.append([x.seq for x in alerts.stuck_documents(spark, f"{tmp_path}/out").collect()])
    assert found == [[], [1]]
