"""Column expressions shared by the invoicing operators.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction key K as every operator outputs it.
K = ["fecha_pos", "almacen_pos", "terminal", "transaccion"]


def padded_number(col: str | Column, width: int) -> Column:
    """A digit string read as a number and printed with at least ``width`` digits.

    '1', '001' and '0001' all give the same value, so the sources' different key
    widths match; a value that is not a number gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.try_cast("bigint").cast("string")
    return F.when(text.isNull(), F.lit(None).cast("string")) \
        .when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def with_key(df, till: str, txn: str):
    """Add the normalised key columns ``terminal`` (3 digits) and ``transaccion`` (4 digits)."""
    cols = [c for c in df.columns if c not in (till, txn, "terminal", "transaccion")]
    return df.select(
        *[F.col(c) for c in cols],
        padded_number(till, 3).alias("terminal"),
        padded_number(txn, 4).alias("transaccion"),
    )


def spread_by_key(rows, most: int = 200_000):
    """``rows`` partitioned on K, about ``most`` to a task, so that the sorts after it stay in memory.

    Rows grow several times when they are unpacked, so the size of the shuffle is no guide to
    that. With few rows Spark chooses the number of partitions.
    """
    spark, parts = rows.sparkSession, math.ceil(rows.count() / most)
    if parts <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*K)
    return rows.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *K)


def last_chars(col: Column, n: int) -> Column:
    """The last ``n`` characters (all of them when shorter); null stays null."""
    return F.when(F.length(col) <= n, col).otherwise(F.substring(col, -n, n))


def fmt2(col: Column) -> Column:
    """An amount printed with exactly two decimals, no separators, rounded half away from zero."""
    return F.round(col.cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string")


def strip_leading_zeros(col: Column) -> Column:
    """A document number without leading zeros; all zeros give '' and null stays null."""
    return F.regexp_replace(col, "^0+", "")


def iso_date(yyyymmdd: Column) -> Column:
    """'yyyyMMdd' text as 'yyyy-MM-dd' text, by position."""
    return F.concat_ws("-", F.substring(yyyymmdd, 1, 4), F.substring(yyyymmdd, 5, 2), F.substring(yyyymmdd, 7, 2))


def tender_number(col: str | Column) -> Column:
    """A tender code read as a number, for comparisons such as 'tender in (81, 82, 84)'."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")


def backout(amount: Column, rate: Column) -> Column:
    """``round(amount / (1 + rate / 100), 2)`` computed exactly in decimals.

    The quotient ``amount * 100 / (100 + rate)`` keeps 11 fractional digits, enough
    to round to cents without double rounding for rates with two decimals.
    """
    num = amount.cast("decimal(24,4)") * F.lit(100)
    den = (F.lit(100) + rate.cast("decimal(5,2)")).cast("decimal(6,2)")
    return F.round(F.try_divide(num, den), 2).cast("decimal(18,2)")


def txn_select(df, till: str, txn: str, requests=None):
    """Rows of a POS relation whose normalised transaction key is in ``requests`` (all rows when None).

    ``requests`` holds ``fecha_pos``, ``almacen_pos``, ``terminal`` and
    ``transaccion`` in any digit width; both sides are normalised before the
    semi-join, so '1', '001' and '0001' name the same till. The relation keeps its
    own columns and spelling.
    """
    if requests is None:
        return df
    wanted = requests.select("fecha_pos", "almacen_pos", padded_number("terminal", 3).alias("_t"),
                             padded_number("transaccion", 4).alias("_x")).distinct()
    keyed = df.withColumn("_t", padded_number(till, 3)).withColumn("_x", padded_number(txn, 4))
    return keyed.join(wanted, ["fecha_pos", "almacen_pos", "_t", "_x"], "left_semi").drop("_t", "_x")
