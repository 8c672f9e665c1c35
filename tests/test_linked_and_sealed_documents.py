"""Links, seals, packets, the acceptance curve and resubmission against plain versions, on rows made up for the tests."""

import datetime as dt
import json
import random
from hashlib import sha256

import builders
from test_documents import change
from tillflow.operators import documents as dc
from tillflow.operators import links, packets, seals
from tillflow.plans import documents


def _stored(k, text="[{}]", day=1, txn="0001", number=None):
    return dict(id_transaccion=k, prefijo="FE01", consecutivo=number or f"{k:010d}", json_texto=text, fecha_pos=dt.datetime(2026, 7, day),
                transaccion=txn, terminal="0001", tienda_pos="01")


def test_members_of_a_long_chain_are_one_group(spark):
    r, pairs = random.Random(1), [(k, f"k{k}") for k in range(60)] + [(k + 1, f"k{k}") for k in range(60)]
    pairs += [(100 + k, "hub") for k in range(50)] + [(200, "alone"), (201, None)]
    r.shuffle(pairs)
    found = links.groups_by_shared_keys(spark.createDataFrame(pairs, "member long, key string")).collect()
    assert {x.member: x["first"] for x in found} == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 150), 100)}


def test_documents_linked_by_number_sale_and_code(spark, tmp_path):
    changes = [change(1, 1, "INSERT", 1, numero="0000000007", cufe="a" * 96), change(2, 2, "INSERT", 2, numero="X", cufe="a" * 96),
               change(3, 3, "INSERT", 3, numero="Y", cufe=None), change(4, 4, "INSERT", 4, numero="Z", cufe=None),
               change(5, 5, "DELETE", 4)]
    for row, txn in zip(changes, ["0009", "0008", "0005", "0003", "0003"]):
        row["transaccion"] = txn
    stored = [_stored(7, txn="0070"), _stored(8, txn="5"), _stored(9, txn="0003"), _stored(10, txn="0100")]
    builders.write_tables(spark, str(tmp_path), {"document_changes": changes, "json_documents": stored})
    found = {tuple(x)[:2]: tuple(x)[2:] for x in documents.linked_documents(spark, str(tmp_path)).collect()}
    chain, sale = ("JSON", 7, 3), ("JSON", 8, 2)
    assert found == {("JSON", 7): chain, ("XML", 1): chain, ("XML", 2): chain, ("JSON", 8): sale, ("XML", 3): sale,
                     ("JSON", 9): ("JSON", 9, 1), ("JSON", 10): ("JSON", 10, 1)}


def _root(leaves):
    while len(leaves) > 1:
        leaves = [sha256(b"\x01" + b"".join(leaves[k:k + 2])).digest() if k + 1 < len(leaves) else leaves[k]
                  for k in range(0, len(leaves), 2)]
    return leaves[0].hex()


def test_a_changed_row_breaks_the_seal(spark, tmp_path):
    rows = [change(k, k, "INSERT", k, minutes=0 if k < 2600 else 1440, obs=None if k % 3 else f"ñandú {k}") for k in range(1, 2621)]
    rows = [row for row in rows if row["seq"] != 77]
    random.Random(2).shuffle(rows)
    builders.write_tables(spark, str(tmp_path), {"document_changes": rows})
    days = documents.audit_log_daily_seal(spark, str(tmp_path), store=str(tmp_path / "seals")).orderBy("audit_date").collect()

    def text(row):
        values = [row["commit_ts"].strftime("%Y-%m-%d %H:%M:%S.%f") if c == "fecha_proceso" else row[c] for c in dc.AUDIT_COLUMNS]
        return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)

    texts = {row["seq"]: text(row) for row in sorted(rows, key=lambda x: x["seq"])}
    want = [[sha256(b"\x00" + t.encode()).digest() for k, t in texts.items() if (k < 2600) == first] for first in (True, False)]
    assert [(d.audit_rows, d.root) for d in days] == [(len(x), _root(x)) for x in want]
    for seq, day in ((1, 0), (1500, 0), (2599, 0), (2610, 1)):
        proof = seals.row_proof(spark, str(tmp_path / "seals"), seq)
        assert seals.proof_holds(texts[seq], proof, days[day].root)
        assert not seals.proof_holds(texts[seq].replace("FE01", "FE02"), proof, days[day].root)


def _packed(sizes, most, most_bytes):
    packets_, count, total = [], most, 0
    for size in sizes:
        if count == most or total + size > most_bytes:
            packets_, count, total = [*packets_, 0], 0, 0
        packets_[-1], count, total = packets_[-1] + 1, count + 1, total + size
    return packets_


def test_packets_equal_filling_one_after_the_other(spark):
    r = random.Random(6)
    sizes = {day: [r.choice([0, 1, 5, 9, 40, 200]) for _ in range(n)] for day, n in ((1, 237), (2, 1), (3, 60), (4, 21))}
    rows = [_stored(1000 * day + k, "é" * (s // 2) + "x" * (s % 2), day) for day, all_ in sizes.items() for k, s in enumerate(all_)]
    r.shuffle(rows)
    table = builders.frame(spark, "json_documents", rows)
    for most, most_bytes, block in ((5, 100, 20), (7, 30, 7), (50, 250, 1000)):
        found = packets.packet_manifest(packets.pack_invoices(table, most, most_bytes, block)).orderBy("fecha_pos", "packet").collect()
        for day, all_ in sizes.items():
            mine = [x for x in found if x.fecha_pos.day == day]
            assert [x.invoices for x in mine] == _packed(all_, most, most_bytes) and [x.packet for x in mine] == list(range(1, len(mine) + 1))
            assert sum(x.bytes for x in mine) == sum(all_) and mine[0].first_id == 1000 * day


def test_written_packets_hold_every_invoice_once(spark, tmp_path):
    builders.write_tables(spark, str(tmp_path), {"json_documents": [_stored(k, json.dumps([k])) for k in range(120)]})
    manifest = documents.invoice_submission_packets(spark, str(tmp_path), output=str(tmp_path / "out")).orderBy("packet").collect()
    assert [(x.packet, x.invoices, x.first_id, x.last_id) for x in manifest] == [(1, 50, 0, 49), (2, 50, 50, 99), (3, 20, 100, 119)]
    sent = spark.read.parquet(str(tmp_path / "out" / "invoices"))
    assert sorted(json.loads(x.json_texto)[0] for x in sent.collect()) == list(range(120))


def test_acceptance_curve_counts_open_documents(spark, tmp_path):
    # Accepted after 1 and 3 hours, deleted after 2, open for 5 and for 0 hours, and one that was never inserted.
    steps = [(1, "INSERT", 0, 0), (1, "UPDATE", 1, 60), (2, "INSERT", 0, 0), (2, "UPDATE", 7, 100), (2, "UPDATE", 1, 199),
             (3, "INSERT", 0, 0), (3, "DELETE", 0, 120), (3, "UPDATE", 1, 130), (4, "INSERT", 0, 0), (5, "INSERT", 0, 300), (6, "UPDATE", 1, 10)]
    rows = [change(k, k, op, document, estado=estado, minutes=at) for k, (document, op, estado, at) in enumerate(steps)]
    builders.write_tables(spark, str(tmp_path), {"document_changes": rows})
    found = documents.document_acceptance_curve(spark, str(tmp_path)).orderBy("hours").collect()
    assert [(x.hours, x.at_risk, x.accepted) for x in found] == [(1, 4, 1), (3, 2, 1)]
    assert [round(x.open_share, 12) for x in found] == [0.75, 0.375]


def test_no_documents(spark, tmp_path):
    builders.write_tables(spark, str(tmp_path), {"document_changes": [], "json_documents": []})
    for job in (documents.linked_documents, documents.audit_log_daily_seal, documents.document_acceptance_curve,
                documents.invoice_submission_packets, documents.checked_change_log_load):
        assert job(spark, str(tmp_path)).isEmpty()
