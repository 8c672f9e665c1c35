"""Bulk lookups: tender-code translation, customer eligibility and catalogue checks.

Each takes every key seen at the tills at once, instead of one key per call, and
answers with joins against de-duplicated dimension keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.functions.columns import K, strip_leading_zeros
from tillflow.operators.fiscal import store_number


def payment_code_mapping(codes: DataFrame, payment_methods: DataFrame, authority_codes: DataFrame,
                         cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Translate POS tender codes to authority payment-means codes.

    A code missing from the method table maps to the fallback authority row
    ('ZZZ'); a known code maps through its method's authority code, and gives no
    row when that code is null or unknown to the authority table.
    """
    methods = payment_methods.select(F.col("tipovariedad").alias("medio_pago"),
                                     F.lit(True).alias("_known"), "codigo_dian")
    authority = authority_codes.select("codigo", "descripcion")
    target = F.when(F.col("_known").isNull(), F.lit(cfg.fallback_authority_code)).otherwise(F.col("codigo_dian"))
    return (codes.select("medio_pago").filter(F.col("medio_pago").isNotNull()).distinct()
            .join(methods, "medio_pago", "left")
            .withColumn("_target", target)
            .join(authority, F.col("_target") == F.col("codigo"), "inner")
            .select("medio_pago", "codigo", "descripcion"))


def registry_ids(known_customers: DataFrame, new_customers: DataFrame) -> DataFrame:
    """The distinct document numbers present in either customer registry (exact text)."""
    return (known_customers.select(F.col("cedula").alias("documento"))
            .unionByName(new_customers.select(F.col("numero_documento").alias("documento")))
            .filter(F.col("documento").isNotNull()).distinct())


def customer_eligibility(ids: DataFrame, known_customers: DataFrame, new_customers: DataFrame,
                         cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """For every distinct ``documento`` in ``ids``: eligible when it is in either registry.

    ``mensaje`` is '<id>: APTO F.E.' or '<id>: NO APTO F.E.'.
    """
    registry = registry_ids(known_customers, new_customers).withColumn("_in", F.lit(True))
    apto = F.coalesce(F.col("_in"), F.lit(False))
    return (ids.select("documento").filter(F.col("documento").isNotNull()).distinct()
            .join(registry, "documento", "left")
            .select("documento", apto.alias("apto"),
                    F.concat(F.col("documento"),
                             F.when(apto, F.lit(cfg.eligible_suffix)).otherwise(F.lit(cfg.not_eligible_suffix)))
                    .alias("mensaje")))


def till_customer_ids(pos_payments: DataFrame) -> DataFrame:
    """Customer ids seen at the tills: leading zeros removed, all-zero and null ids skipped."""
    ids = pos_payments.select(strip_leading_zeros(F.col("numero_cliente")).alias("documento"))
    return ids.filter(F.col("documento").isNotNull() & (F.col("documento") != ""))


def customer_registry_union(known_customers: DataFrame, new_customers: DataFrame) -> DataFrame:
    """One row per id in either registry, with membership flags and row counts."""
    stacked = (known_customers.select(F.col("cedula").alias("documento"), F.lit(1).alias("k"), F.lit(0).alias("n"))
               .unionByName(new_customers.select(F.col("numero_documento").alias("documento"),
                                                 F.lit(0).alias("k"), F.lit(1).alias("n")))
               .filter(F.col("documento").isNotNull()))
    return (stacked.groupBy("documento")
            .agg(F.sum("k").cast("bigint").alias("known_rows"), F.sum("n").cast("bigint").alias("new_rows"))
            .select("documento", (F.col("known_rows") > 0).alias("in_known"), (F.col("new_rows") > 0).alias("in_new"),
                    "known_rows", "new_rows"))


def unknown_tender_codes(payments: DataFrame, payment_methods: DataFrame, cfg: InvoiceConfig = DEFAULT
                         ) -> DataFrame:
    """Tender codes used at the tills that are missing from the method table, with their volume."""
    methods = payment_methods.select(F.col("tipovariedad").alias("medio_pago"))
    unknown = payments.join(methods, "medio_pago", "left_anti")
    per_key = (unknown.groupBy("medio_pago", *K)
               .agg(F.count(F.lit(1)).alias("entries"), F.sum("valor").alias("amount"),
                    F.min("fecha_pos").alias("first_date"), F.max("fecha_pos").alias("last_date")))
    return (per_key.groupBy("medio_pago")
            .agg(F.sum("entries").cast("bigint").alias("entries"),
                 F.sum("amount").cast("decimal(28,4)").alias("amount"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))


def unmapped_payment_methods(payment_methods: DataFrame, authority_codes: DataFrame, pos_payments: DataFrame,
                             cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Methods whose authority code is null or unknown, with their tender volume (0 when unused)."""
    authority = authority_codes.select(F.col("codigo").alias("codigo_dian"))
    unmapped = payment_methods.join(authority, "codigo_dian", "left_anti")
    volume = (pos_payments.groupBy(F.col("medio_pago").alias("tipovariedad"))
              .agg(F.count(F.lit(1)).alias("entries"), F.sum("valor").alias("amount")))
    return (unmapped.join(volume, "tipovariedad", "left")
            .select("tipovariedad", "descripcion", "codigo_dian",
                    F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
                    F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(28,4)").alias("amount")))


def unknown_product_codes(lines: DataFrame, products: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Sold codes without a catalogue entry (case and trailing spaces ignored), with their volume."""
    catalogue = products.select(F.upper(F.rtrim("prd_code")).alias("_code")).distinct()
    per_key = lines.groupBy("codigo", "fecha_pos", "almacen_pos", "term", "trx").agg(F.count(F.lit(1)).alias("line_rows"), F.sum("neto").alias("net"))
    per_code = (per_key.groupBy("codigo")
                .agg(F.sum("line_rows").cast("bigint").alias("line_rows"),
                     F.sum("net").cast("decimal(28,4)").alias("net"),
                     F.count(F.lit(1)).alias("transactions")))
    return per_code.join(catalogue, F.upper(F.rtrim("codigo")) == F.col("_code"), "left_anti")


def _shortened(code: Column) -> Column:
    """The code itself and the code without each one of its characters."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(code)), lambda i: F.concat(
        F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code)))))


def unknown_product_suggestions(lines: DataFrame, products: DataFrame) -> DataFrame:
    """For every sold code that the catalogue lacks: the catalogue codes that one edit turns into it.

    An edit inserts, deletes or replaces one character; case and trailing spaces don't count.
    Two codes that close have a spelling in common once each may drop a character, so candidates are
    found by an equality join on those spellings and then checked. No code is compared with the whole catalogue.
    """
    catalogue = products.select("prd_code", F.upper(F.rtrim("prd_code")).alias("_known"))
    unknown = lines.select("codigo").distinct().withColumn("_sold", F.upper(F.rtrim("codigo"))).join(
        catalogue, F.col("_sold") == F.col("_known"), "left_anti")
    near = (unknown.withColumn("_part", F.explode(_shortened(F.col("_sold"))))
            .join(catalogue.withColumn("_part", F.explode(_shortened(F.col("_known")))), "_part")
            .where(F.levenshtein("_sold", "_known") == 1).groupBy(F.col("codigo").alias("_codigo"))
            .agg(F.sort_array(F.collect_set("prd_code")).alias("candidates")))
    return unknown.join(near, F.col("codigo") == F.col("_codigo"), "left").select(
        "codigo", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"))


def unknown_store_sales(lines: DataFrame, payments: DataFrame, stores: DataFrame, cfg: InvoiceConfig = DEFAULT
                        ) -> DataFrame:
    """Sales of stores missing from the store table (they get no invoice)."""
    known = stores.select(F.col("numero").alias("_numero"))
    zero = F.lit(0).cast("decimal(18,4)")
    stacked = (lines.select(*K, F.lit(1).alias("line_rows"), (F.col("precio") - F.col("descuento")).alias("amt"),
                            zero.alias("paid"))
               .unionByName(payments.select(*K, F.lit(0).alias("line_rows"), zero.alias("amt"), F.col("valor")
                                            .alias("paid"))))
    unknown = stacked.join(known, store_number(F.col("almacen_pos")) == F.col("_numero"), "left_anti")
    per_key = unknown.groupBy(*K).agg(F.sum("line_rows").alias("line_rows"), F.sum("amt").alias("amt"),
                                      F.sum("paid").alias("paid"))
    return (per_key.groupBy("almacen_pos")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("line_rows").cast("bigint").alias("line_rows"),
                 F.sum("amt").alias("_amt"), F.sum("paid").cast("decimal(28,4)").alias("paid"))
            .select("almacen_pos", "transactions", "line_rows",
                    F.when(F.col("line_rows") > 0, F.col("_amt")).cast("decimal(28,4)").alias("line_amount"),
                    "paid"))
