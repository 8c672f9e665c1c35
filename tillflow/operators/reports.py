"""Sales, tax and tender reports over the raw POS rows.

Counts of distinct transactions are taken in two aggregation steps: first per
report group and K (partial sums combined before the shuffle), then per report
group. A hot group (a busy store, the bag item, the cash tender) is therefore
spread over many tasks in the first step and only one small row per K reaches
the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.functions.columns import K, strip_leading_zeros
from tillflow.operators.fiscal import store_number
from tillflow.operators.lines import ITEM_GROUP, is_mandate, is_vat_excluded

M28 = "decimal(28,4)"


def _sums(**named: Column) -> list[Column]:
    return [F.sum(c).alias(n) for n, c in named.items()]


def grouped_with_transactions(df: DataFrame, group: list[str], sums: dict[str, Column],
                              rows_name: str | None = "line_rows") -> DataFrame:
    """Per ``group``: number of distinct K, row count and the given sums (cast to decimal(28,4))."""
    first = [F.count(F.lit(1)).alias("_rows"), *_sums(**sums)]
    per_key = df.groupBy(*group, *K).agg(*first)
    second = [F.count(F.lit(1)).alias("transactions")]
    if rows_name:
        second.append(F.sum("_rows").cast("bigint").alias(rows_name))
    second += [F.sum(n).cast(M28).alias(n) for n in sums]
    return per_key.groupBy(*group).agg(*second)


def daily_store_sales(lines: DataFrame) -> DataFrame:
    """Per business date and store: transactions, rows, gross, discounts, VAT and net (raw rows)."""
    return grouped_with_transactions(lines, ["fecha_pos", "almacen_pos"], {
        "gross": F.col("precio"), "discounts": F.col("descuento"), "vat": F.col("iva"), "net": F.col("neto")})


def vat_by_rate_daily(lines: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Per date, store and rate: taxable base and VAT of non-bag rows, and the bag tax apart."""
    bag = F.col("codigo") == F.lit(cfg.bag_code)
    return (lines.groupBy("fecha_pos", "almacen_pos", "porcentaje")
            .agg(F.sum(F.when(~bag, F.col("neto"))).cast(M28).alias("taxable_base"),
                 F.sum(F.when(~bag, F.col("iva"))).cast(M28).alias("vat"),
                 F.coalesce(F.sum(F.when(bag, F.col("neto"))), F.lit(0)).cast(M28).alias("bag_tax")))


def mandate_sales_daily(lines: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Third-party sales per date and store (bag item excluded), for settlement with the goods' owners."""
    mnd = lines.filter(is_mandate(F.col("indicat3"), cfg) & (F.col("codigo") != F.lit(cfg.bag_code)))
    return grouped_with_transactions(mnd, ["fecha_pos", "almacen_pos"], {
        "amount": F.col("precio") - F.col("descuento"), "net": F.col("neto"), "vat": F.col("iva")})


def bag_tax_monthly(lines: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Bag units and bag tax per month and store, for the consumption-tax return."""
    bags = lines.filter(F.col("codigo") == F.lit(cfg.bag_code)).withColumn("month", F.substring("fecha_pos", 1, 6))
    return grouped_with_transactions(bags, ["month", "almacen_pos"],
                                     {"bags": F.col("cantidad"), "bag_tax": F.col("precio")}, rows_name=None)


def vat_free_day_sales(lines: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """VAT-excluded sales per date against the date's total net sales."""
    excluded = is_vat_excluded(F.col("indicat3"), cfg)
    per_key = (lines.groupBy("fecha_pos", *K)
               .agg(F.sum(F.when(excluded, 1).otherwise(0)).alias("_rows"),
                    F.sum(F.when(excluded, F.col("neto")).otherwise(0)).alias("_net"),
                    F.sum("neto").alias("_day")))
    per_day = (per_key.groupBy("fecha_pos")
               .agg(F.sum("_rows").cast("bigint").alias("excluded_rows"),
                    F.sum("_net").cast(M28).alias("excluded_net"),
                    F.sum("_day").cast(M28).alias("day_net"),
                    F.sum(F.when(F.col("_rows") > 0, 1).otherwise(0)).cast("bigint").alias("transactions")))
    return (per_day.filter(F.col("excluded_rows") > 0)
            .withColumn("excluded_share", F.when(F.col("day_net") != 0,
                                                 F.col("excluded_net").cast("double") / F.col("day_net")
                                                 .cast("double"))))


def tender_mix_daily(payments: DataFrame) -> DataFrame:
    """Tender volumes per date, store and tender code, pseudo-tenders included."""
    return grouped_with_transactions(payments, ["fecha_pos", "almacen_pos", "medio_pago"],
                                     {"amount": F.col("valor")}, rows_name="entries") \
        .select("fecha_pos", "almacen_pos", "medio_pago", "entries", "amount", "transactions")


def payment_line_mismatch(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Transactions whose tendered total differs from their sale lines' price minus discount."""
    zero = F.lit(0).cast("decimal(18,4)")
    stacked = (lines.select(*K, F.lit(1).alias("l"), F.lit(0).alias("p"),
                            (F.col("precio") - F.col("descuento")).alias("amt"), zero.alias("paid"))
               .unionByName(payments.select(*K, F.lit(0).alias("l"), F.lit(1).alias("p"), zero.alias("amt"),
                                            F.col("valor").alias("paid"))))
    per_key = stacked.groupBy(*K).agg(F.sum("l").alias("l"), F.sum("p").alias("p"),
                                      F.sum("amt").cast(M28).alias("line_amount"),
                                      F.sum("paid").cast(M28).alias("paid"))
    return (per_key.filter(F.col("paid") != F.col("line_amount"))
            .select(*K, (F.col("l") > 0).alias("has_lines"), (F.col("p") > 0).alias("has_payments"),
                    "line_amount", "paid", (F.col("paid") - F.col("line_amount")).cast(M28).alias("difference")))


def reversal_summary(lines: DataFrame) -> DataFrame:
    """Voided scans per date and store: reversal rows, reversed value and items cancelled outright."""
    rev = F.col("cantidad") < 0
    groups = (lines.groupBy(*ITEM_GROUP)
              .agg(F.sum(F.when(rev, 1).otherwise(0)).alias("_rows"),
                   F.sum(F.when(rev, F.col("precio")).otherwise(0)).alias("_amt"),
                   F.sum("neto").alias("_net")))
    per_key = (groups.groupBy(*K)
               .agg(F.sum("_rows").alias("_rows"), F.sum("_amt").alias("_amt"),
                    F.sum(F.when(F.col("_net") == 0, 1).otherwise(0)).alias("_cancelled")))
    return (per_key.groupBy("fecha_pos", "almacen_pos")
            .agg(F.sum("_rows").cast("bigint").alias("reversal_rows"),
                 F.sum("_amt").cast(M28).alias("reversed_amount"),
                 F.sum("_cancelled").cast("bigint").alias("cancelled_items"),
                 F.sum(F.when(F.col("_rows") > 0, 1).otherwise(0)).cast("bigint").alias("transactions_with_voids"))
            .filter((F.col("reversal_rows") > 0) | (F.col("cancelled_items") > 0)))


def top_products_by_store(lines: DataFrame, products: DataFrame, top: int = 10, spread: int = 16,
                          cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Each store's ``top`` products by net sales, ranked 1..top (ties by code).

    The ranking runs in two steps: the best ``top`` per store and code-hash bucket,
    then per store over at most ``spread * top`` candidates, so a store selling a
    huge assortment never ranks all of it in one task.
    """
    per_code = lines.groupBy("almacen_pos", "codigo").agg(F.sum("neto").cast(M28).alias("net"),
                                                           F.sum("cantidad").cast(M28).alias("units"))
    order = [F.col("net").desc(), F.col("codigo").asc()]
    bucketed = per_code.withColumn("_b", F.pmod(F.xxhash64("codigo"), F.lit(spread)))
    first = (bucketed.withColumn("_r", F.row_number().over(Window.partitionBy("almacen_pos", "_b").orderBy(*order)))
             .filter(F.col("_r") <= top))
    ranked = (first.withColumn("rank", F.row_number().over(Window.partitionBy("almacen_pos").orderBy(*order)))
              .filter(F.col("rank") <= top))
    catalogue = products.select(F.upper(F.rtrim("prd_code")).alias("_code"),
                                F.col("prd_desc").alias("description"))
    return (ranked.join(catalogue, F.upper(F.rtrim("codigo")) == F.col("_code"), "left")
            .select("almacen_pos", F.col("rank").cast("int"), "codigo", "net", "units", "description"))


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Per store and hour of day: transactions, net and average net per transaction."""
    df = lines.withColumn("hour", F.substring("hora_pos", 1, 2))
    out = grouped_with_transactions(df, ["almacen_pos", "hour"], {"net": F.col("neto")}, rows_name=None)
    return out.select("almacen_pos", "hour", "transactions", "net",
                      (F.col("net").cast("double") / F.col("transactions")).alias("avg_net_per_transaction"))


def basket_size_histogram(consolidated: DataFrame) -> DataFrame:
    """How many transactions have each number of consolidated lines."""
    sizes = consolidated.groupBy(*K).agg(F.count(F.lit(1)).alias("basket_size"))
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("transactions"))


def identified(customer: Column, cfg: InvoiceConfig = DEFAULT) -> Column:
    return customer.isNotNull() & (customer != "") & (customer != F.lit(cfg.generic_customer))


def customer_purchase_summary(payments: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Per identified customer: transactions, amount paid, stores visited, first and last dates."""
    df = payments.withColumn("customer", strip_leading_zeros(F.col("numero_cliente")))
    df = df.filter(identified(F.col("customer"), cfg))
    per_key = df.groupBy("customer", *K).agg(F.sum("valor").alias("paid"))
    return (per_key.groupBy("customer")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("paid").cast(M28).alias("paid"),
                 F.countDistinct("almacen_pos").alias("stores"),
                 F.min("fecha_pos").alias("first_date"), F.max("fecha_pos").alias("last_date")))


def generic_consumer_share(payments: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Share of each store's daily transactions billed to the generic consumer or to nobody."""
    raw = F.col("numero_cliente")
    generic = F.coalesce(raw == F.lit(cfg.generic_customer), F.lit(False))
    nobody = raw.isNull() | (strip_leading_zeros(raw) == "")
    per_key = payments.groupBy(*K).agg(F.max(generic.cast("int")).alias("_g"), F.min(nobody.cast("int")).alias("_n"))
    return (per_key.groupBy("fecha_pos", "almacen_pos")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(F.col("_g")).cast("bigint").alias("generic"),
                 F.sum(F.when((F.col("_g") == 0) & (F.col("_n") == 1), 1).otherwise(0)).cast("bigint")
                 .alias("anonymous"))
            .withColumn("generic_share", F.col("generic").cast("double") / F.col("transactions")))


def instalment_credit_summary(payments: DataFrame) -> DataFrame:
    """Credit sales (instalments > 0) per tender and number of instalments."""
    credit = payments.filter(F.col("cuotas") > 0)
    return grouped_with_transactions(credit, ["medio_pago", "cuotas"], {"amount": F.col("valor")},
                                     rows_name="entries") \
        .select("medio_pago", "cuotas", "entries", "transactions", "amount")


def eligible_sales_share(payments: DataFrame, registry: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Per store: identified (transaction, customer) pairs, those eligible for e-invoicing and their amount."""
    df = payments.withColumn("customer", strip_leading_zeros(F.col("numero_cliente")))
    df = df.filter(identified(F.col("customer"), cfg))
    pairs = df.groupBy(*K, "customer").agg(F.sum("valor").alias("paid"))
    reg = registry.select(F.col("documento").alias("customer"), F.lit(1).alias("_e"))
    joined = pairs.join(reg, "customer", "left")
    return (joined.groupBy("almacen_pos")
            .agg(F.count(F.lit(1)).alias("identified"),
                 F.sum(F.coalesce(F.col("_e"), F.lit(0))).cast("bigint").alias("eligible"),
                 F.coalesce(F.sum(F.when(F.col("_e") == 1, F.col("paid"))), F.lit(0)).cast(M28)
                 .alias("eligible_paid")))


def business_date_mismatch(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Transactions with a row whose clock date differs from its business date."""
    def rows(df):
        day = F.try_to_date(F.col("fecha_pos"), "yyyyMMdd")
        bad = F.coalesce(F.to_date(F.col("fecha_hora")) != day, F.lit(False))
        return df.select(*K, "fecha_hora", bad.cast("int").alias("_bad"))

    stacked = rows(lines).unionByName(rows(payments))
    return (stacked.groupBy(*K)
            .agg(F.min("fecha_hora").alias("min_fecha_hora"), F.max("fecha_hora").alias("max_fecha_hora"),
                 F.sum("_bad").cast("bigint").alias("mismatched_rows"))
            .filter(F.col("mismatched_rows") > 0))


def discount_by_family(lines: DataFrame) -> DataFrame:
    """Line discounts per product family and VAT rate."""
    return (lines.groupBy("family", "porcentaje")
            .agg(F.sum(F.when(F.col("descuento") != 0, 1).otherwise(0)).cast("bigint").alias("discounted_rows"),
                 F.sum("descuento").cast(M28).alias("discount"), F.sum("precio").cast(M28).alias("gross"))
            .withColumn("discount_rate", F.when(F.col("gross") != 0,
                                                F.col("discount").cast("double") / F.col("gross").cast("double"))))


def customer_tax_report(lines: DataFrame, payments: DataFrame, fiscal: DataFrame, stores: DataFrame,
                        cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Per year and customer: invoiced transactions, taxable base and VAT, and the bag tax apart.

    A transaction counts in full for every customer on its tenders, and once however
    many tenders or serials it has. The generic consumer has the number that invoices print.
    """
    customer = strip_leading_zeros(F.col("numero_cliente"))
    customer = F.when(customer == cfg.generic_customer, F.lit(cfg.generic_customer_printed)).otherwise(customer)
    invoiced = (payments.select(*K, customer.alias("customer")).distinct()
                .join(fiscal.select(*K).distinct(), K, "left_semi")
                .join(stores, store_number(F.col("almacen_pos")) == F.col("numero"), "left_semi"))
    bag = F.col("codigo") == cfg.bag_code
    amounts = {"taxable_base": F.when(~bag, F.col("neto")), "vat": F.when(~bag, F.col("iva")), "bag_tax": F.when(bag, F.col("neto"))}
    per_key = lines.groupBy(*K).agg(*[F.sum(v).alias(n) for n, v in amounts.items()])
    return (invoiced.join(per_key, K, "left").groupBy(F.substring("fecha_pos", 1, 4).alias("year"), "customer")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 *[F.coalesce(F.sum(n), F.lit(0)).cast(M28).alias(n) for n in amounts]))
