"""Tender operators: the invoice header, real-tender breakdown, the payments array and
the two invoice-level allowances.

Tenders are partitioned on K once; the header, breakdown and allowance
aggregates all group by K (plus columns), so they reuse that exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.functions.columns import K, iso_date, last_chars, strip_leading_zeros, tender_number, with_key


def keyed_payments(pos_payments: DataFrame, partition: bool = True) -> DataFrame:
    """Tender entries with the normalised key (terminal 3 digits, transaccion 4), partitioned on K."""
    df = pos_payments.withColumnRenamed("terminal", "_till").withColumnRenamed("transaccion", "_txn")
    df = with_key(df, "_till", "_txn")
    return df.repartition(*K) if partition else df


def customer_of(numero_cliente) -> F.Column:
    return strip_leading_zeros(numero_cliente)


def payment_header(payments: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """One header row per K, timestamp, cleaned customer and hour-minute.

    ``paid`` is the rounded tender total, ``expense`` and ``change`` the rounded sums
    of the expense-discount and change-voucher pseudo-tenders (0 when absent).
    """
    tender = tender_number("medio_pago")
    expense = F.coalesce(tender.isin(*cfg.expense_tenders), F.lit(False))
    voucher = F.coalesce(tender == cfg.voucher_tender, F.lit(False))
    df = payments.withColumn("customer", customer_of(F.col("numero_cliente")))
    return (df.groupBy(*K, "fecha_hora", "customer", "hora_pos")
            .agg(F.sum("valor").alias("_paid"),
                 F.sum(F.when(expense, F.col("valor")).otherwise(F.lit(0))).alias("_expense"),
                 F.sum(F.when(voucher, F.col("valor")).otherwise(F.lit(0))).alias("_change"),
                 F.max("cuotas").alias("instalments"))
            .select(*K, "fecha_hora", "customer", "hora_pos",
                    iso_date(F.col("fecha_pos")).alias("fecha"),
                    F.concat(F.substring("hora_pos", 1, 2), F.lit(":"), F.substring("hora_pos", 3, 2),
                             F.lit(":00" + cfg.utc_offset)).alias("hora"),
                    F.concat(last_chars(F.col("fecha_pos"), 6), F.col("terminal"), F.col("transaccion"),
                             F.col("almacen_pos")).alias("header_id"),
                    F.round("_paid", 0).cast("decimal(18,0)").alias("paid"),
                    F.round("_expense", 0).cast("decimal(18,0)").alias("expense"),
                    F.round("_change", 0).cast("decimal(18,0)").alias("change"),
                    F.col("instalments").cast("int").alias("instalments")))


def payment_breakdown(payments: DataFrame, payment_methods: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Real tenders summed per K and method, numbered 1..n by tender code as a number.

    Pseudo-tenders (81-84) and tenders missing from the method table are dropped.
    """
    tender = tender_number("medio_pago")
    pseudo = (*cfg.expense_tenders, cfg.voucher_tender)
    real = payments.filter(~F.coalesce(tender.isin(*pseudo), F.lit(False)))
    methods = payment_methods.select(F.col("tipovariedad").alias("medio_pago"), F.col("descripcion").alias("method_name"))
    sums = (real.join(methods, "medio_pago", "inner")
            .groupBy(*K, "medio_pago", "method_name")
            .agg(F.sum("valor").cast("decimal(28,4)").alias("amount")))
    w = Window.partitionBy(*K).orderBy(tender_number("medio_pago").asc_nulls_last(), F.col("medio_pago"))
    return sums.select(*K, "medio_pago", "amount", "method_name",
                       iso_date(F.col("fecha_pos")).alias("due_date"),
                       F.row_number().over(w).alias("payment_means_id"))


def payment_means(breakdown: DataFrame) -> DataFrame:
    """Per K, the invoice's ``payments`` array in ``paymentMeansId`` order; amounts do not appear."""
    element = F.struct(F.col("payment_means_id").cast("string").alias("paymentMeansId"),
                       F.col("medio_pago").alias("paymentMeansCode"),
                       F.col("due_date").alias("paymentDueDate"),
                       F.col("method_name").alias("paymentID"))
    return (breakdown.groupBy(*K)
            .agg(F.sort_array(F.collect_list(F.struct(F.col("payment_means_id").alias("n"), element.alias("e"))))
                 .alias("_p"))
            .select(*K, F.transform("_p", lambda x: x["e"]).alias("payments")))


def pseudo_tender_maxima(payments: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Per K with tenders: the largest single expense-discount entry and the largest voucher entry."""
    tender = tender_number("medio_pago")
    expense = F.coalesce(tender.isin(*cfg.expense_tenders), F.lit(False))
    voucher = F.coalesce(tender == cfg.voucher_tender, F.lit(False))
    return payments.groupBy(*K).agg(F.max(F.when(expense, F.col("valor"))).alias("max_expense"),
                                    F.max(F.when(voucher, F.col("valor"))).alias("max_voucher"))


def allowance_base_from_lines(lines: DataFrame, paid_keys: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Allowance base per K with own lines and a tender or mandate line: gross of the lowest own class
    plus mandate gross, from consolidated lines in two aggregations that keep the lines' K partitioning."""
    from tillflow.operators.lines import is_mandate, is_own, line_class
    own = is_own(F.col("indicat3"), cfg)
    mandate = is_mandate(F.col("indicat3"), cfg)
    per_class = (lines.filter(own | mandate)
                 .groupBy(*K, mandate.alias("_m"), line_class(F.col("indicat3")).alias("_c"))
                 .agg(F.sum("gross").alias("_g")))
    per_k = per_class.groupBy(*K).agg(
        F.min(F.when(~F.col("_m"), F.struct("_c", "_g"))).alias("_o"),
        F.sum(F.when(F.col("_m"), F.col("_g"))).alias("_mg"))
    with_paid = per_k.join(paid_keys.withColumn("_paid", F.lit(True)), K, "left")
    return (with_paid.filter(F.col("_o").isNotNull() & (F.col("_mg").isNotNull() | F.col("_paid").isNotNull()))
            .select(*K, (F.col("_o._g") + F.coalesce(F.col("_mg"), F.lit(0))).cast("decimal(18,2)")
                    .alias("base_amount_value")))


def _allowance(base: DataFrame, maxima: DataFrame, column: str, cfg: InvoiceConfig, voucher: bool) -> DataFrame:
    top = F.col(column)
    positive = F.coalesce(top > 0, F.lit(False))
    amount = F.when(positive, F.round(top, 2)).otherwise(F.lit(0)).cast("decimal(18,2)")
    base_col = F.col("base_amount_value")
    multiplier = F.when(~positive, F.lit(0)).otherwise(
        F.round(F.try_divide(top.cast("decimal(24,4)") * 100, base_col.cast("decimal(24,4)")), 0))
    if voucher:
        ident = F.when(positive, F.lit(cfg.voucher_entry_id)).otherwise(F.lit(cfg.voucher_default_id))
        reason_code, reason = cfg.voucher_reason_code, cfg.voucher_reason
    else:
        ident = F.lit(cfg.expense_allowance_id)
        reason_code, reason = cfg.expense_reason_code, cfg.expense_reason
    return (base.join(maxima.select(*K, column), K, "left")
            .select(*K, amount.alias("amount_value"), base_col.alias("base_amount_value"),
                    ident.alias("id_allowance_charge"), F.lit(cfg.charge_indicator).alias("charge_indicator"),
                    F.lit(reason_code).alias("reason_code"), F.lit(reason).alias("reason"),
                    multiplier.cast("decimal(18,2)").alias("multiplier_factor_numeric"),
                    F.lit(cfg.currency).alias("amount_currency"), F.lit(cfg.currency).alias("base_currency")))


def expense_discount(base: DataFrame, maxima: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The first invoice allowance: the largest positive expense-discount entry, else a zero allowance."""
    return _allowance(base, maxima, "max_expense", cfg, voucher=False)


def change_voucher(base: DataFrame, maxima: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The second invoice allowance: the largest positive voucher entry (id '02'), else the default (id '2')."""
    return _allowance(base, maxima, "max_voucher", cfg, voucher=True)
