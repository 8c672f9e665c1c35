"""Documents that belong together because they share a number, a sale or a code, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.streaming.tables import written


def groups_by_shared_keys(held: DataFrame) -> DataFrame:
    """(``member``, ``first``) for every member of ``held`` (``member``, ``key``) that shares a key with another.

    ``first`` is the smallest member that a chain of shared keys reaches. Every round hands the smallest
    member known so far from members to their keys and back, and then skips ahead to what that one
    knows itself, so long chains close after few rounds. It ends once all members of every key agree.
    """
    held = held.dropna().distinct()
    shared = held.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    held = written(held.join(shared, "key"), "links")
    known = held.select("member", F.col("member").alias("first")).distinct()
    while True:
        known = written(known, "links")
        keys = written(held.join(known, "member").groupBy("key").agg(
            F.min("first").alias("first"), F.max("first").alias("_last")), "links")
        if keys.where("first < _last").isEmpty():
            return known
        nearest = held.join(keys, "key").groupBy("member").agg(F.min("first").alias("first"))
        ahead = known.select(F.col("member").alias("first"), F.col("first").alias("_ahead"))
        known = nearest.join(ahead, "first").select("member", F.col("_ahead").alias("first"))


def linked_documents(json_documents: DataFrame, live: DataFrame) -> DataFrame:
    """Group stored JSON invoices and live XML documents by fiscal number, sale or CUFE.

    A group is named after its first member, JSON invoices before XML documents, then by id.
    Tills and transactions compare as numbers. A document without links is a group of one.
    """
    common = ["id_transaccion", "prefijo", "fecha_pos", "tienda_pos", "terminal", "transaccion"]
    documents = json_documents.select(F.lit("JSON").alias("source"), *common, F.col("consecutivo").alias("number"),
                                      F.lit(None).cast("string").alias("xml_cufe")).unionByName(
        live.select(F.lit("XML").alias("source"), *common, F.col("numero").alias("number"), "xml_cufe"))
    # Parts that may hold any text come with their length, so no two keys read alike.
    keys = [F.concat(F.lit("n"), F.length("prefijo"), F.lit(":"), "prefijo", "number"),
            F.concat(F.lit("s"), F.col("fecha_pos").cast("string"), F.lit(" "), F.col("terminal").try_cast("bigint"), F.lit(" "),
                     F.col("transaccion").try_cast("bigint"), F.lit(" "), "tienda_pos"),
            F.concat(F.lit("c"), "xml_cufe")]
    member = F.struct("source", "id_transaccion")
    linked = groups_by_shared_keys(documents.select(member.alias("member"), F.explode(F.array(*keys)).alias("key")))
    sizes = linked.groupBy("first").agg(F.count("*").alias("members"))
    named = linked.join(sizes, "first").select(F.col("member").alias("_m"), "first", "members")
    return documents.select("source", "id_transaccion").join(
        named, (F.col("source") == F.col("_m.source")) & (F.col("id_transaccion") == F.col("_m.id_transaccion")), "left").select(
        "source", "id_transaccion", F.coalesce("first.source", "source").alias("group_source"),
        F.coalesce("first.id_transaccion", "id_transaccion").alias("group_id"), F.coalesce("members", F.lit(1)).cast("bigint").alias("members"))
