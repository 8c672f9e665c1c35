"""Daily seals of the audit log: one hash per day that any later change to one of its rows would alter.

The hashes of a day's rows, in order, are joined pairwise up to a single root. Ten levels of
that tree are done at a time: each run of 1,024 neighbours is joined on its own, which gives the
same nodes as going level by level. The nodes in between are kept, so that the proof for one row
only needs the runs that lead from it to the root.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.sequences import with_places
from tillflow.streaming.tables import read_or_empty

_LEVELS = 10
_NODES = "audit_date date, place long, hash binary, seq long, height int"


def row_text(audit: DataFrame) -> Column:
    """All fields of an audit row, each with its length in bytes, so that no two rows read alike; null is '-'."""
    stamp = F.date_format("fecha_proceso", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    fields = [stamp if c == "fecha_proceso" else F.col(c).cast("string") for c in audit.columns]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields])


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _joined(nodes: Column) -> Column:
    """One level up: neighbours joined in pairs; an odd last one stays."""
    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), lambda i: F.when(
        i + 1 < F.size(nodes), _digest(F.lit(b"\x01"), F.get(nodes, i), F.get(nodes, i + 1))).otherwise(F.get(nodes, i)))


def seal_days(audit: DataFrame, store: str) -> DataFrame:
    """(``audit_date``, ``audit_rows``, ``root``) of every day of ``audit``; all hashes are kept in ``store``.

    ``audit`` has one row per ``seq``. Only hashes are put in order, not the rows' texts.
    """
    spark = audit.sparkSession
    hashed = audit.select(F.to_date("fecha_proceso").alias("audit_date"), "seq",
                          _digest(F.lit(b"\x00"), row_text(audit).cast("binary")).alias("hash"))
    nodes = with_places(hashed, "audit_date", "seq").select("audit_date", "place", "hash", "seq")
    days = nodes.groupBy("audit_date").agg(F.count("*").alias("audit_rows"))
    height = 0
    while True:
        path = f"{store}/nodes/height={height}"
        nodes.write.parquet(path)
        nodes = spark.read.schema(nodes.schema).parquet(path)
        if nodes.where("place > 0").isEmpty():
            return days.join(nodes, "audit_date").select("audit_date", "audit_rows", F.lower(F.hex("hash")).alias("root"))
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda x: x["hash"])
        top = F.reduce(F.sequence(F.lit(1), F.lit(_LEVELS)), F.col("_run"), lambda found, _: _joined(found))
        nodes = (nodes.groupBy("audit_date", F.shiftright("place", _LEVELS).alias("place")).agg(run.alias("_run"))
                 .select("audit_date", "place", F.get(top, F.lit(0)).alias("hash"), F.lit(None).cast("long").alias("seq")))
        height += _LEVELS


def _join(left: bytes, right: bytes) -> bytes:
    return sha256(b"\x01" + left + right).digest()


def row_proof(spark: SparkSession, store: str, seq: int) -> list[tuple[str, str]]:
    """The neighbours to join with the hash of row ``seq``, from its own up to its day's root, each with its side.

    Reads at most 1,024 hashes for every ten levels of the tree.
    """
    stored = read_or_empty(spark, f"{store}/nodes", _NODES)
    row = stored.where((F.col("height") == 0) & (F.col("seq") == seq)).first()
    if row is None:
        raise KeyError(f"no audit row {seq} was sealed")
    day, place, height, proof = stored.where(F.col("audit_date") == F.lit(row.audit_date)), row.place, 0, []
    top = day.agg(F.max("height")).first()[0]
    while height < top:
        run = day.where((F.col("height") == height) & (F.shiftright("place", _LEVELS) == place >> _LEVELS)).orderBy("place")
        nodes, at = [bytes(x.hash) for x in run.select("hash").collect()], place % 2**_LEVELS
        for _ in range(_LEVELS):
            if at ^ 1 < len(nodes):
                proof.append(("left" if at % 2 else "right", nodes[at ^ 1].hex()))
            nodes = [_join(*nodes[k:k + 2]) if k + 1 < len(nodes) else nodes[k] for k in range(0, len(nodes), 2)]
            at //= 2
        place, height = place >> _LEVELS, height + _LEVELS
    return proof


def proof_holds(text: str, proof: list[tuple[str, str]], root: str) -> bool:
    """Whether a row that reads ``text`` (see ``row_text``) is part of the day sealed by ``root``."""
    found = sha256(b"\x00" + text.encode()).digest()
    for side, neighbour in proof:
        found = _join(bytes.fromhex(neighbour), found) if side == "left" else _join(found, bytes.fromhex(neighbour))
    return found.hex() == root
