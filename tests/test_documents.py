"""Document lifecycle jobs against a brute-force reading of the same rules, batch and streaming."""

import datetime as dt
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

import builders
from tillflow import schemas
from tillflow.operators import documents as dc
from tillflow.sources.tables import pos_source_stream
from tillflow.streaming import documents as sd

# Made-up invoice XML for the tests; the truncated one is corrupted on purpose.
GOOD = '<?xml version="1.0" encoding="UTF-8"?><Invoice xmlns="urn:x"><ID>1</ID></Invoice>'
TRUNCATED = '<?xml version="1.0" encoding="UTF-8"?><Invoice xmlns="urn:x"><ID>1</ID'
T0 = dt.datetime(2026, 7, 1, 8, 0, 0)


def change(seq, commit, op, doc_id, estado=0, xml=GOOD, prefijo="FE01", numero="0000000001", obs=None,
           cufe="ab" * 48, minutes=None):
    ts = T0 + dt.timedelta(minutes=seq if minutes is None else minutes)
    return dict(seq=seq, commit_id=commit, commit_ts=ts, op=op, id_transaccion=doc_id, prefijo=prefijo,
                numero=numero, xml_texto=xml, xml_cufe=cufe, xml_qr="qr", fecha_pos=dt.datetime(2026, 7, 1),
                transaccion="0001", terminal="0001", tienda_pos="01", estado=estado, observaciones=obs,
                fecha_proceso=ts)


CHANGES = [
    change(1, 1, "INSERT", 10),
    change(2, 2, "UPDATE", 10, estado=2),
    change(2, 2, "UPDATE", 10, estado=2),            # redelivered copy
    change(3, 3, "UPDATE", 10, estado=1),
    change(4, 3, "UPDATE", 10, estado=1),            # same commit, repeated status 1
    change(6, 5, "UPDATE", 11, estado=7, obs="rechazo"),   # arrives before its insert
    change(5, 4, "INSERT", 11),
    change(7, 6, "INSERT", 12),
    change(8, 7, "DELETE", 12),
    change(9, 8, "UPDATE", 13, estado=2, xml=TRUNCATED),
    change(10, 8, "INSERT", 13, prefijo="FE0001"),
    change(11, 9, "INSERT", 14, numero=None),
    change(12, 9, "update", 14),
    change(13, 10, "INSERT", 15, xml=None),
    change(14, 10, "INSERT", 16, cufe="ab" * 48),
    change(15, 11, "UPDATE", 13, estado=1),
]


def reason(r):
    if r["op"] not in ("INSERT", "UPDATE", "DELETE"):
        return "op"
    if r["op"] == "DELETE":
        return "null" if r["id_transaccion"] is None else None
    if any(r[c] is None for c in dc.REQUIRED):
        return "null"
    if len(r["prefijo"]) > 4 or len(r["numero"]) > 10 or any(len(r[c]) > 4 for c in
                                                             ("transaccion", "terminal", "tienda_pos")):
        return "length"
    try:
        ET.fromstring(r["xml_texto"])
    except ET.ParseError:
        return "xml"
    return None


def brute_state(rows):
    best = {}
    for r in rows:
        if reason(r) is None and (r["id_transaccion"] not in best or r["seq"] > best[r["id_transaccion"]]["seq"]):
            best[r["id_transaccion"]] = r
    return {k: v for k, v in best.items() if v["op"] != "DELETE"}


@pytest.fixture(scope="module")
def log(spark):
    schema = schemas.DOCUMENT_CHANGES
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in CHANGES], schema)


def test_rejects(log):
    got = {(r.seq, r.reason) for r in dc.document_change_rejects(log).collect()}
    want = {(r["seq"], reason(r)) for r in CHANGES if reason(r)}
    assert got == want


def test_current_state(log):
    got = {r.id_transaccion: (r.estado, r.prefijo) for r in dc.xml_document_current_state(log).collect()}
    want = {k: (v["estado"], v["prefijo"]) for k, v in brute_state(CHANGES).items()}
    assert got == want


def test_audit_log(log):
    got = sorted((r.seq, r.fecha_proceso) for r in dc.document_audit_log(log).collect())
    want = sorted({(r["seq"], r["commit_ts"]) for r in CHANGES
                   if reason(r) is None and r["op"] in ("INSERT", "UPDATE")})
    assert got == want


def test_notifications(log):
    got = sorted((r.commit_id, r.payload) for r in dc.document_notifications(log).collect())
    want = sorted({(r["commit_id"], str(r["id_transaccion"])) for r in CHANGES if reason(r) is None and (
        r["op"] == "INSERT" or (r["op"] == "UPDATE" and r["estado"] in (1, 7)))})
    assert got == want


def test_well_formed_xml(spark):
    samples = {GOOD: True, TRUNCATED: False, "<a><b>1</a></b>": False, "<a/>": True, "plain text": False,
               "<a>x</a><b/>": False, "": False}
    df = spark.createDataFrame([(k,) for k in samples], "x string")
    got = {r.x: r.ok for r in df.select("x", dc.well_formed_xml(df["x"]).alias("ok")).collect()}
    assert got == samples


def _write_parts(spark, log, folder, groups, start=0):
    for i, seqs in enumerate(groups, start):
        log.filter(log.seq.isin(seqs)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


def _stream(spark, folder):
    return spark.readStream.schema(schemas.DOCUMENT_CHANGES).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(folder)


def test_streams_equal_batch_across_restart(spark, log, scratch):
    source = f"{scratch}/changes"
    groups = [[6, 15, 9], [1, 2, 3, 4], [5, 7, 8, 2], [10, 11, 12, 13, 14]]
    _write_parts(spark, log, source, groups[:2])
    for restart in range(2):
        sd.audit_log_stream(_stream(spark, source), f"{scratch}/audit", f"{scratch}/ck_audit").awaitTermination()
        sd.notification_stream(_stream(spark, source), f"{scratch}/notes", f"{scratch}/ck_notes").awaitTermination()
        sd.state_stream(spark, _stream(spark, source), f"{scratch}/state", f"{scratch}/ck_state").awaitTermination()
        if restart == 0:
            _write_parts(spark, log, source, groups[2:], start=2)
    audit = sorted(r.seq for r in spark.read.parquet(f"{scratch}/audit").collect())
    assert audit == sorted(r.seq for r in dc.document_audit_log(log).collect())
    notes = sorted((r.commit_id, r.payload) for r in spark.read.parquet(f"{scratch}/notes").collect())
    assert notes == sorted((r.commit_id, r.payload) for r in dc.document_notifications(log).collect())
    live = {r.id_transaccion: r.estado for r in sd.live_documents(spark, f"{scratch}/state").collect()}
    assert live == {k: v["estado"] for k, v in brute_state(CHANGES).items()}
    counts = {r.estado: r.documents for r in sd.live_status_counts(spark, f"{scratch}/state").collect()}
    assert counts == Counter(live.values())


@pytest.mark.parametrize("start,rows", [(sd.audit_log_stream, [1, 2, 3]), (sd.notification_stream, [1, 2, 3])])
def test_redelivered_changes_are_left_out_without_streaming_state(spark, scratch, start, rows):
    """What was written before is looked up in the sink itself, so no batch starts tasks for all of the kept state."""
    for seqs in ([1, 2, 2], [2, 3, 1]):
        builders.frame(spark, "document_changes", [change(n, n, "INSERT", n) for n in seqs]) \
            .write.mode("append").parquet(f"{scratch}/document_changes.parquet")
        query = start(pos_source_stream(spark, scratch, "document_changes"), f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    found = spark.read.parquet(f"{scratch}/out")
    key = "seq" if "seq" in found.columns else "commit_id"
    assert sorted(x[0] for x in found.select(key).collect()) == rows
