"""Document reports on the small change log of ``test_documents``, the XML check, and jobs that continue."""

import xml.etree.ElementTree as ET
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders
from test_documents import CHANGES, GOOD, T0, brute_state, change, reason
from tillflow import schemas
from tillflow.operators import documents as dc
from tillflow.plans import documents


def _log(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.DOCUMENT_CHANGES.fields) for r in rows],
                                 schemas.DOCUMENT_CHANGES)


def _write(spark, folder, rows):
    _log(spark, rows).write.mode("overwrite").parquet(f"{folder}/document_changes.parquet")
    return str(folder)


# Made-up histories: rejected before acceptance, deleted and created again, and a repeated status.
MORE = [change(20, 20, "INSERT", 20, minutes=20), change(21, 21, "UPDATE", 20, estado=7, obs="rechazo", minutes=30),
        change(22, 22, "UPDATE", 20, estado=7, obs="otro", minutes=35), change(23, 23, "UPDATE", 20, estado=1, minutes=50),
        change(24, 24, "DELETE", 20, minutes=60), change(25, 25, "INSERT", 20, estado=1, minutes=70),
        change(26, 26, "INSERT", 21, estado=2, minutes=5000)]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("log"), CHANGES + MORE + MORE[:2])


def test_xml_check_agrees_with_a_standard_parser(spark):
    texts = [GOOD, "<a>x</a><a>y</a>", "<a>1</a> junk </a>", "<a/><!-- after -->", "<!DOCTYPE a><a/>",
             "<?one x?><?two y?><a/>", "<!-- two\nlines -->\n<a/>", '<a b="1 > 0"/>', "<año>1</año>", "<a>&x;</a>",
             '<?xml version="1.0" encoding="ISO-8859-1"?><a>é</a>', "<a><b></a></b>", "", " ", "text", None]

    def parses(text):
        try:
            return ET.fromstring(text) is not None
        except (ET.ParseError, TypeError):
            return False

    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r.ok for r in df.coalesce(1).select(dc.well_formed_xml(F.col("x")).alias("ok")).collect()]
    assert got == [parses(t) for t in texts] and 5 < sum(got) < len(got)


def test_reports_of_live_documents(spark, location):
    live = brute_state(CHANGES + MORE)
    assert sum(r.documents for r in documents.document_status_daily(spark, location).collect()) == len(live)
    (numbers,) = documents.duplicate_document_numbers(spark, location).collect()
    (codes,) = documents.cufe_reuse(spark, location).collect()
    assert numbers.ids == codes.ids == sorted(live) and codes.documents == len(live)
    pending = documents.documents_pending(spark, location).collect()
    assert {r.id_transaccion for r in pending} == {k for k, v in live.items() if v["estado"] in (0, 2) and k != 21}
    as_of = documents.document_state_as_of(spark, location, datetime(2026, 7, 1, 8, 35)).collect()
    assert {r.id_transaccion: r.estado for r in as_of}[20] == 7


def test_time_to_accept_and_reasons(spark, location):
    accepted = {r.id_transaccion: r for r in documents.document_time_to_accept(spark, location).collect()}
    assert set(accepted) == {10, 20}
    assert (accepted[20].seconds, accepted[20].rejections_before) == (1800, 2)
    assert (accepted[10].seconds, accepted[10].rejections_before) == (120, 0)
    reasons = {r.observaciones: (r.changes, r.documents) for r in documents.document_rejection_reasons(spark, location).collect()}
    assert reasons == {"rechazo": (2, 2), "otro": (1, 1)}


def test_status_periods(spark, location):
    rows = sorted(r for r in documents.document_status_periods(spark, location).collect() if r.id_transaccion == 20)
    assert [(r.start_seq, r.estado, r.seconds, r.changes) for r in rows] == [
        (20, 0, 600, 1), (21, 7, 1200, 2), (23, 1, 600, 1), (25, 1, None, 1)]
    assert rows[0].started_at == T0.replace(minute=20) and rows[-1].ended_at is None


def test_a_second_report_parses_no_text(spark, location):
    documents.document_change_rejects(spark, location)
    for job in (documents.document_status_daily, documents.cufe_reuse, documents.duplicate_document_numbers,
                documents.document_time_to_accept, documents.document_status_periods, documents.documents_pending,
                documents.document_notifications, documents.document_audit_log, documents.document_state_as_of):
        plan = job(spark, location)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan
        assert job in (documents.document_audit_log, documents.document_state_as_of) or "xml_texto" not in plan


def test_checked_log_is_the_same_in_any_split(spark, tmp_path):
    rows, store = CHANGES + MORE, str(tmp_path / "store")
    for k, part in enumerate([rows[9:], rows[:3], [], rows[2:12], rows[:5]]):
        _log(spark, part).coalesce(1).write.parquet(str(tmp_path / "document_changes.parquet" / f"part{k}"))
        # Spark's file stream reads a folder's own files.
        for file in (tmp_path / "document_changes.parquet" / f"part{k}").glob("*.parquet"):
            file.rename(tmp_path / "document_changes.parquet" / f"{k}-{file.name}")
        found = documents.checked_change_log_load(spark, str(tmp_path), store=store).collect()
    assert len(found) == len({r["seq"] for r in rows})
    assert {r.seq: r.reason for r in found} == {r["seq"]: reason(r) for r in rows}
    again = documents.document_change_rejects(spark, "no such folder", checked=store).collect()
    assert {r.seq for r in again} == {r["seq"] for r in rows if reason(r)}


def test_document_table_is_replaced(spark, tmp_path):
    store = str(tmp_path / "store")
    first = documents.xml_document_current_state(spark, _write(spark, tmp_path / "a", CHANGES), store=store)
    assert {r.id_transaccion for r in first.collect()} == set(brute_state(CHANGES))
    second = documents.xml_document_current_state(spark, _write(spark, tmp_path / "b", MORE), store=store)
    assert {r.id_transaccion: r.estado for r in second.collect()} == {20: 1, 21: 2}
    assert reason(MORE[0]) is None


def test_stored_invoice_lines(spark):
    # Made-up stored invoices: numbers as text and as numbers, missing keys, and broken JSON.
    texts = ['[{"lines": [{"lineId": "1", "invoicedQuantityValue": "2.005", "priceAmountValue": 7.5, "taxes": '
             '[{"taxSchemeId": "01", "taxPercent": "19"}, {"taxSchemeId": "22"}]}, {"lineId": 2, "priceAmountValue": "x"}]}]',
             "[{}]", "[{", None, '[{"lines": []}, {"lines": [{"lineId": "9"}]}]']
    docs = spark.createDataFrame([(k, t, None, "01") for k, t in enumerate(texts)],
                                 "id_transaccion long, json_texto string, fecha_pos timestamp_ntz, tienda_pos string")
    a, b = sorted(dc.stored_invoice_lines(docs).collect(), key=lambda r: r.position)
    assert (a.id_transaccion, a.position, a.line_id, a.quantity, a.price) == (0, 1, "1", Decimal("2.01"), Decimal("7.50"))
    assert (a.tax_scheme, a.tax_percent, b.line_id, b.price, b.tax_scheme) == ("01", Decimal("19.00"), "2", None, None)
