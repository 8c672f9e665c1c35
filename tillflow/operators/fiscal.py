"""Fiscal serial and store operators: invoice ids, the numbering note, the store profile,
and the serial audits (missing, repeated, out of range, gaps)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.functions.columns import K, last_chars, with_key


def keyed_fiscal(fiscal_serials: DataFrame) -> DataFrame:
    """Fiscal rows with the normalised key; the raw till and transaction columns are kept."""
    df = fiscal_serials.withColumn("_till", F.col("nro_terminal")).withColumn("_txn", F.col("nro_transaccion"))
    return with_key(df, "_till", "_txn")


def fiscal_numbering(fiscal: DataFrame) -> DataFrame:
    """Per fiscal row: invoice id (prefix + last 7 serial characters), scheme id and the authorisation note."""
    pre = F.col("prefijo")

    def bound(c):
        return last_chars(F.concat(F.lit("00000"), F.col(c)), 7)

    note = F.concat(F.lit("AUTORIZACION DE NUMERACION~DE FACTURACION No."), F.col("resolucion"),
                    F.lit("~RANGO "), pre, bound("rango_ini"), F.lit(" - "), pre, bound("rango_fin"),
                    F.lit("~VIGENCIA: "), F.col("fecha_ini"), F.lit(" HASTA "), F.col("fecha_fin"))
    return fiscal.select(*K, "consecutivo_fiscal",
                         F.concat(pre, last_chars(F.col("consecutivo_fiscal"), 7)).alias("invoice_id"),
                         pre.alias("scheme_id"), note.alias("resolution_notes"))


def store_number(almacen_pos) -> F.Column:
    """The 3-digit store number of a POS store code: last 3 characters of '0000' + code."""
    return F.substring(F.concat(F.lit("0000"), almacen_pos), -3, 3)


def store_profile(keys: DataFrame, stores: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Per K whose store is known: 3-digit store id and profile ('2' for test stores, else '1')."""
    dim = stores.select(F.col("numero").alias("_numero"),
                        F.when(F.col("prefijo") == F.lit(cfg.test_store_prefix), F.lit(cfg.test_profile))
                        .otherwise(F.lit(cfg.production_profile)).alias("profile_execution_id"))
    k = keys.select(*K).distinct()
    return (k.join(dim, store_number(F.col("almacen_pos")) == F.col("_numero"), "inner")
            .select(*K, last_chars(F.concat(F.lit("000"), F.col("_numero")), 3).alias("id_tienda"),
                    "profile_execution_id"))


def numbering_range_outlook(fiscal: DataFrame) -> DataFrame:
    """Per numbering authorisation: serials left, and days until they run out at the pace so far or expire.

    Serials outside the authorised range don't count, and of several that one transaction
    got only the smallest does. Days count from the table's last business date.
    """
    authorisation = ["prefijo", "resolucion", "rango_ini", "rango_fin", "fecha_fin"]
    rows = fiscal.select(
        *K, F.try_to_date("fecha_pos", "yyyyMMdd").alias("_day"), F.col("consecutivo_fiscal").try_cast("bigint").alias("_serial"),
        "prefijo", "resolucion", F.col("rango_ini").try_cast("bigint").alias("rango_ini"),
        F.col("rango_fin").try_cast("bigint").alias("rango_fin"), F.try_to_date("fecha_fin", "yyyy-MM-dd").alias("fecha_fin"))
    last_day = F.lit(rows.agg(F.max("_day")).first()[0]).cast("date")
    counted = (rows.filter(F.col("_serial").between(F.col("rango_ini"), F.col("rango_fin")))
               .groupBy(*authorisation, *K).agg(F.min("_serial").alias("_serial"), F.min("_day").alias("_day")))
    per_serial = counted.groupBy(*authorisation, "_serial").agg(F.min("_day").alias("_day"))
    return (per_serial.groupBy(*authorisation)
            .agg(F.count(F.lit(1)).alias("issued"), F.max("_serial").alias("last_serial"), F.min("_day").alias("_first"))
            .withColumn("remaining", F.col("rango_fin") - F.col("last_serial"))
            .withColumn("_days", F.date_diff(last_day, F.col("_first")) + 1)
            .withColumn("days_to_range_end", F.expr("(remaining * _days) div issued"))
            .withColumn("days_to_expiry", F.date_diff(F.col("fecha_fin"), last_day).cast("bigint"))
            .withColumn("days_left", F.least("days_to_range_end", "days_to_expiry")).drop("_first", "_days"))


def sales_without_fiscal_serial(payments: DataFrame, fiscal: DataFrame) -> DataFrame:
    """Paid transactions without any fiscal serial: they cannot be invoiced."""
    paid = payments.groupBy(*K).agg(F.count(F.lit(1)).alias("entries"),
                                    F.sum("valor").cast("decimal(28,4)").alias("paid"))
    return paid.join(fiscal.select(*K).distinct(), K, "left_anti")


def duplicate_fiscal_serials(fiscal: DataFrame) -> DataFrame:
    """Transactions holding two or more fiscal serial rows, with their distinct prefixed serials."""
    return (fiscal.groupBy(*K)
            .agg(F.count(F.lit(1)).alias("serial_rows"),
                 F.sort_array(F.collect_set(F.concat("prefijo", "consecutivo_fiscal"))).alias("serials"))
            .filter(F.col("serial_rows") >= 2))


def fiscal_serial_out_of_range(fiscal_serials: DataFrame) -> DataFrame:
    """Serials outside their authorised number range ('range'), else outside the validity dates ('validity')."""
    serial = F.col("consecutivo_fiscal").try_cast("bigint")
    low, high = F.col("rango_ini").try_cast("bigint"), F.col("rango_fin").try_cast("bigint")
    day = F.try_to_date(F.col("fecha_pos"), "yyyyMMdd")
    start, end = F.try_to_date(F.col("fecha_ini"), "yyyy-MM-dd"), \
        F.try_to_date(F.col("fecha_fin"), "yyyy-MM-dd")
    reason = (F.when((serial < low) | (serial > high), F.lit("range"))
              .when((day < start) | (day > end), F.lit("validity")))
    return (fiscal_serials.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("fecha_pos", "almacen_pos", "nro_terminal", "nro_transaccion", "prefijo",
                    "consecutivo_fiscal", "resolucion", "reason"))


def fiscal_serial_gaps(fiscal_serials: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Runs of unissued serials between consecutive issued ones, per prefix.

    A prefix may hold most serials, so the successor of each serial is found inside
    fixed-width serial buckets (many tasks per prefix); pairs that straddle buckets
    are closed on the per-bucket minimum and maximum, a table of a few rows per
    bucket.
    """
    serials = (fiscal_serials
               .select("prefijo", F.col("consecutivo_fiscal").try_cast("bigint").alias("serial"))
               .filter(F.col("serial").isNotNull() & F.col("prefijo").isNotNull())
               .distinct()
               .withColumn("bucket", F.floor(F.col("serial") / F.lit(bucket_width))))
    inner = Window.partitionBy("prefijo", "bucket").orderBy("serial")
    within = (serials.withColumn("next_serial", F.lead("serial").over(inner))
              .filter(F.col("next_serial").isNotNull())
              .select("prefijo", "serial", "next_serial"))
    edges = serials.groupBy("prefijo", "bucket").agg(F.min("serial").alias("lo"), F.max("serial").alias("hi"))
    across = (edges.withColumn("next_serial", F.lead("lo").over(Window.partitionBy("prefijo").orderBy("bucket")))
              .filter(F.col("next_serial").isNotNull())
              .select("prefijo", F.col("hi").alias("serial"), "next_serial"))
    pairs = within.unionByName(across)
    return (pairs.filter(F.col("next_serial") > F.col("serial") + 1)
            .select("prefijo", (F.col("serial") + 1).alias("gap_start"),
                    (F.col("next_serial") - 1).alias("gap_end"),
                    (F.col("next_serial") - F.col("serial") - 1).alias("missing")))


_LEVELS = 62


def numbering_authorisation_conflicts(fiscal_serials: DataFrame) -> DataFrame:
    """Pairs of numbering authorisations of one prefix that share numbers and days, and what they share.

    Two ranges overlap when the later first number lies in the other range. To find it by equality,
    each range is cut into a few blocks whose sizes are powers of two, and each first number
    is looked up in the block of every size that holds it. Ranges that don't meet are never paired.
    """
    number = ["rango_ini", "rango_fin"]
    found = fiscal_serials.select(
        "prefijo", *[F.col(c).try_cast("bigint").alias(c) for c in number], "resolucion",
        *[F.col(c).try_cast("date").alias(c) for c in ("fecha_ini", "fecha_fin")]).distinct().where(
        "rango_ini <= rango_fin and fecha_ini <= fecha_fin")
    row = F.struct("rango_ini", "rango_fin", "resolucion", "fecha_ini", "fecha_fin")
    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("level")
    # At each size, what is left of a range starts at block _from and ends before _to; an odd end is a block of the cut.
    cut = found.select("prefijo", row.alias("a"), levels).withColumns({
        "_from": F.expr("shiftright(a.rango_ini - 1, level) + 1"), "_to": F.expr("shiftright(a.rango_fin + 1, level)")}).withColumn(
        "block", F.explode(F.expr("""array_compact(array(
            if(_from % 2 != 0 and _from < _to, _from, null), if(_to % 2 != 0 and _from + abs(_from % 2) < _to, _to - 1, null)))""")))
    starts = found.select("prefijo", row.alias("b"), levels).withColumn("block", F.expr("shiftright(b.rango_ini, level)"))
    pairs = cut.join(starts, ["prefijo", "level", "block"]).where(
        "a < b and a.fecha_ini <= b.fecha_fin and b.fecha_ini <= a.fecha_fin")
    return pairs.select(
        "prefijo", F.least("a.resolucion", "b.resolucion").alias("resolucion_1"),
        F.greatest("a.resolucion", "b.resolucion").alias("resolucion_2"),
        F.col("b.rango_ini").alias("first_number"), F.least("a.rango_fin", "b.rango_fin").alias("last_number"),
        F.greatest("a.fecha_ini", "b.fecha_ini").alias("first_day"), F.least("a.fecha_fin", "b.fecha_fin").alias("last_day"))
