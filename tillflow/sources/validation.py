"""Format and balance checks of the till exports.

Each check adds a ``reason`` column naming the first broken rule (null for a clean
row); ``split_clean`` writes clean rows partitioned by business date and the
quarantined rows with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(col: str, n: int) -> Column:
    return F.coalesce(F.col(col).rlike(f"^[0-9]{{{n}}}\\z"), F.lit(False))


def _calendar_date(col: str) -> Column:
    parsed = F.try_to_date(F.col(col), "yyyyMMdd")
    return _digits(col, 8) & F.coalesce(F.date_format(parsed, "yyyyMMdd") == F.col(col), F.lit(False))


def pos_lines_reason() -> Column:
    key = _digits("almacen_pos", 2) & _digits("term", 3) & _digits("trx", 4)
    balanced = F.coalesce((F.col("precio") - F.col("descuento")) == (F.col("neto") + F.col("iva")), F.lit(False))
    return (F.when(~_calendar_date("fecha_pos"), F.lit("date"))
            .when(~key, F.lit("key"))
            .when(~_digits("indicat3", 2), F.lit("indicator"))
            .when(~balanced, F.lit("balance")))


def pos_payments_reason() -> Column:
    key = _digits("almacen_pos", 2) & _digits("terminal", 4) & _digits("transaccion", 4)
    return (F.when(~_calendar_date("fecha_pos"), F.lit("date"))
            .when(~key, F.lit("key"))
            .when(~_digits("medio_pago", 2), F.lit("tender"))
            .when(~_digits("numero_cliente", 12), F.lit("customer"))
            .when(F.coalesce(F.col("cuotas") < 0, F.lit(True)), F.lit("cuotas")))


def classify(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("reason", reason)


def split_clean(classified: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows partitioned by business date, and quarantined rows with their reason.

    The classified input is scanned twice (once per output); both writes are
    plain appends of whole files, so a failed task is simply retried.
    """
    (classified.filter(F.col("reason").isNull()).drop("reason")
     .hint("rebalance", "fecha_pos").write.mode("overwrite").partitionBy("fecha_pos").parquet(clean_path))
    classified.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
