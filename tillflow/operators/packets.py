"""Packing stored invoices, in order, into submission packets of limited count and size.

Where a packet ends depends on where it began, and so on all packets before it. But a packet
holds few invoices, so it can begin at few places of a block of invoices: those that the last
packet of the block before can reach. Every block works out, on its own, where the packets lead
from each of these places. Following them from block to block then takes one small step each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.sequences import with_places
from tillflow.streaming.tables import written


def _next_starts(sizes: np.ndarray, most: int, most_bytes: int) -> np.ndarray:
    """For a packet that begins at each invoice, the place of the first one that it doesn't take."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    full = np.searchsorted(total, total[:-1] + most_bytes, side="right") - 1
    places = np.arange(len(sizes))
    return np.minimum(np.maximum(full, places + 1), places + most)


def pack_invoices(json_documents: DataFrame, most: int = 50, most_bytes: int = 250_000, block: int = 50_000) -> DataFrame:
    """(``fecha_pos``, ``id_transaccion``, ``size``, ``packet``) of every stored invoice.

    Each business date is packed on its own in ascending id: a packet takes invoices until one
    would break a limit. An invoice that is too large alone gets a packet of its own. ``size`` counts UTF-8 bytes.
    """
    sized = json_documents.select("fecha_pos", "id_transaccion",
                                  F.coalesce(F.octet_length("json_texto"), F.lit(0)).cast("long").alias("size"))
    placed = with_places(sized, "fecha_pos", "id_transaccion").withColumn("block", F.floor(F.col("place") / block))
    # A packet may run on into the next block, so each block also sees the invoices that follow it.
    ahead = placed.where((F.col("place") % block < most) & (F.col("block") > 0)).withColumn("block", F.col("block") - 1)
    seen = placed.unionByName(ahead)

    def outcomes(rows: pd.DataFrame) -> pd.DataFrame:
        """Per place where a packet may begin: the packets from there, and where the next block's first one begins."""
        rows = rows.sort_values("place")
        own = int((rows["place"] // block == rows["block"].iloc[0]).sum())
        following = _next_starts(rows["size"].to_numpy(), most, most_bytes)
        leads, packets = np.arange(len(rows) + most), np.zeros(len(rows) + most, np.int64)
        for k in range(own - 1, -1, -1):
            leads[k], packets[k] = leads[following[k]], packets[following[k]] + 1
        entries = min(most, own)
        return pd.DataFrame({"fecha_pos": rows["fecha_pos"].iloc[0], "block": rows["block"].iloc[0],
                             "leads": [(leads[:entries] - own).tolist()], "packets": [packets[:entries].tolist()]})

    blocks = seen.groupBy("fecha_pos", "block").applyInPandas(
        outcomes, "fecha_pos timestamp_ntz, block long, leads array<long>, packets array<long>")

    def follow(found: pd.DataFrame) -> pd.DataFrame:
        """Where a date's packets enter each block, and how many began before it."""
        found, at, packets, entries = found.sort_values("block"), 0, 0, []
        for leads, counts in zip(found["leads"], found["packets"]):
            entries.append((at, packets))
            if at < len(leads):  # only the last block can be shorter than that
                at, packets = leads[at], packets + counts[at]
        return found[["fecha_pos", "block"]].assign(at=[a for a, _ in entries], packets=[p for _, p in entries])

    # A date has one small row per block here.
    entries = written(blocks.groupBy("fecha_pos").applyInPandas(
        follow, "fecha_pos timestamp_ntz, block long, at long, packets long"), "packets")

    def number(rows: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        rows, (at, packet) = rows.sort_values("place"), entry[["at", "packets"]].iloc[0]
        following = _next_starts(rows["size"].to_numpy(), most, most_bytes)
        begins = np.zeros(len(rows), np.int64)
        while at < len(rows):
            begins[at] = 1
            at = following[at]
        return rows.assign(packet=packet + np.cumsum(begins))[["fecha_pos", "id_transaccion", "size", "packet"]]

    return placed.groupBy("fecha_pos", "block").cogroup(entries.groupBy("fecha_pos", "block")).applyInPandas(
        number, "fecha_pos timestamp_ntz, id_transaccion long, size long, packet long")


def packet_manifest(packed: DataFrame) -> DataFrame:
    """One row per packet: how many invoices and bytes it holds, and its first and last id."""
    return packed.groupBy("fecha_pos", "packet").agg(
        F.count("*").alias("invoices"), F.sum("size").alias("bytes"), F.min("id_transaccion").alias("first_id"),
        F.max("id_transaccion").alias("last_id"))
