"""Sale-line operators: consolidation, VAT back-out, product lookup, numbering and
the 41-field invoice lines.

Lines are hash-partitioned on the transaction key K once, before consolidation;
the consolidation aggregate, the numbering window and every later per-K
aggregation reuse that partitioning, so sale lines cross the network once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.functions.columns import K, backout, spread_by_key, with_key

# Columns that identify one consolidated line besides the raw key spelling.
LINE_GROUP = ["fecha_pos", "almacen_pos", "term", "trx", "codigo", "remision", "fecha_hora", "rec1", "family",
              "hora_pos", "porcentaje", "desc_iva"]
# The same with the till and transaction as numbers, whatever their spelling.
ITEM_GROUP = [*K, *LINE_GROUP[4:]]


def keyed_lines(pos_lines: DataFrame, partition: bool = True) -> DataFrame:
    """Sale lines with the normalised key, hash-partitioned on K."""
    df = with_key(pos_lines.withColumn("_term", F.col("term")).withColumn("_trx", F.col("trx")), "_term", "_trx")
    return spread_by_key(df) if partition else df


def line_consolidation(pos_lines: DataFrame, partitioned: bool = False, as_spelled: bool = True) -> DataFrame:
    """Merge repeated scans and reversals of an item; drop items whose raw net sums to zero.

    ``cantidad``, ``precio`` and ``descuento`` are plain sums, ``iva`` and ``neto``
    sums of per-row amounts rounded to cents, ``indicat3`` the smallest indicator.
    The output keeps the raw key columns and adds the normalised ``terminal`` and
    ``transaccion``. With ``as_spelled=False`` a till spelled '1' and '001' is one till,
    and the raw key columns are left out.
    """
    df = pos_lines if partitioned else keyed_lines(pos_lines)
    out = (df.groupBy(*(LINE_GROUP + ["terminal", "transaccion"] if as_spelled else ITEM_GROUP))
           .agg(F.sum("cantidad").cast("decimal(28,4)").alias("cantidad"),
                F.sum("precio").cast("decimal(28,4)").alias("precio"),
                F.sum("descuento").cast("decimal(28,4)").alias("descuento"),
                F.sum(F.round("iva", 2)).cast("decimal(28,2)").alias("iva"),
                F.sum(F.round("neto", 2)).cast("decimal(28,2)").alias("neto"),
                F.min("indicat3").alias("indicat3"),
                F.sum("neto").alias("_raw_net"))
           .filter(F.col("_raw_net") != 0)
           .drop("_raw_net"))
    return out


def line_tax_backout(lines: DataFrame) -> DataFrame:
    """Add ``gross`` and ``disc``: price and discount without VAT, rounded to cents."""
    return lines.withColumn("gross", backout(F.col("precio"), F.col("porcentaje"))) \
        .withColumn("disc", backout(F.col("descuento"), F.col("porcentaje")))


def _fold(code: Column) -> Column:
    """Product-code comparison key: case-insensitive, trailing spaces ignored."""
    return F.upper(F.rtrim(code))


def line_product_lookup(lines: DataFrame, products: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Attach ``description``, the first 18 characters of the matching product's text.

    Codes match ignoring letter case and trailing spaces; lines without a match keep
    a null description. Spark broadcasts the catalogue while it is small.
    """
    catalogue = products.select(_fold(F.col("prd_code")).alias("_code"),
                                F.substring("prd_desc", 1, 18).alias("description"))
    return lines.join(catalogue, _fold(F.col("codigo")) == F.col("_code"), "left").drop("_code")


def line_numbering(lines: DataFrame, transaction: list[str] = K) -> DataFrame:
    """Number each transaction's lines 1..n by product code, own and third-party lines together.

    Ties break by rate, timestamp, hour, the opaque labels and the description,
    ascending with nulls first, so the numbering is deterministic.
    """
    order = ["codigo", "porcentaje", "fecha_hora", "hora_pos", "remision", "rec1", "family", "desc_iva"]
    if "description" in lines.columns:
        order.append("description")
    w = Window.partitionBy(*transaction).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return lines.withColumn("line_number", F.row_number().over(w))


def prepared_lines(pos_lines: DataFrame, products: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Consolidated, VAT-backed-out, described and numbered lines, partitioned on K."""
    lines = line_consolidation(pos_lines)
    lines = line_tax_backout(lines)
    lines = line_product_lookup(lines, products, cfg)
    return line_numbering(lines)


def line_class(indicator: Column) -> Column:
    """First indicator character when it is a digit, else null."""
    first = F.substring(indicator, 1, 1)
    return F.when(first.rlike("^[0-9]$"), first)


def is_own(indicator: Column, cfg: InvoiceConfig = DEFAULT) -> Column:
    cls = line_class(indicator)
    return cls.isNotNull() & (cls != F.lit(cfg.mandate_class))


def is_mandate(indicator: Column, cfg: InvoiceConfig = DEFAULT) -> Column:
    return F.coalesce(line_class(indicator) == F.lit(cfg.mandate_class), F.lit(False))


def is_vat_excluded(indicator: Column, cfg: InvoiceConfig = DEFAULT) -> Column:
    return F.coalesce(F.substring(indicator, -1, 1) == F.lit(cfg.vat_excluded_mark), F.lit(False))


# Field order of one invoice line: 21 line fields, 11 tax fields, 9 allowance fields.
LINE_FIELDS = [
    "lineSchemeId", "lineId", "invoicedQuantityValue", "lineExtensionAmountInvoiceLineCurrencyCode",
    "lineExtensionAmountInvoiceLineValue", "taxAmountTaxTotalInvoiceLineCurrencyCode",
    "taxAmountTaxTotalInvoiceLineValue", "roundingAmountTaxTotalInvoiceLineCurrencyCode",
    "roundingAmountTaxTotalInvoiceLineValue", "idStandardItemIdentificationValue", "lineItemDescription",
    "priceAmountCurrencyCode", "priceAmountValue", "unitCode", "baseQuantityValue", "subtotal",
    "subtotalConImpuesto", "mndtSubtotal", "mndtSubtotalConImpuesto",
    "priceAmountAlertnativeConditionPriceCurrencyCode", "priceAmountAlertnativeConditionPriceValue",
]
TAX_FIELDS = [
    "taxableAmountCurrency", "taxableAmountValue", "taxAmountCurrency", "taxAmountValue", "taxSchemeId",
    "taxSchemeName", "taxPercent", "baseUnitMeasureUnitCode", "baseUnitMeasureValue", "perUnitAmoutCurrencyCode",
    "perUnitAmoutValue",
]
ALLOWANCE_FIELDS = [
    "amountValue", "amountAllowanceChargeCurrencyCode", "idAllowanceCharge", "chargeIndicator",
    "allowaneChargeReasonCode", "allowaneChargeReason", "multiplierFactorNumeric",
    "baseAmountAllowanceChargeCurrencyCode", "baseAmountValue",
]
INVOICE_LINE_FIELDS = LINE_FIELDS + TAX_FIELDS + ALLOWANCE_FIELDS
# The columns of a prepared line that those fields are made of.
LINE_FACTS = ["codigo", "line_number", "description", "cantidad", "precio", "descuento", "iva", "neto", "gross", "disc", "porcentaje"]


def _q(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fmt(x: str) -> str:
    """SQL for an amount printed with two decimals, rounded half away from zero."""
    return f"CAST(CAST(ROUND(CAST({x} AS DECIMAL(38,6)), 2) AS DECIMAL(38,2)) AS STRING)"


def _invoice_line_sql(mandate: bool, cfg: InvoiceConfig, row: str = "") -> dict[str, str]:
    """SQL expressions of the 41 invoice-line fields of one line kind.

    Written as SQL text so each field is one expression handed to the engine,
    however many functions it nests. ``row`` stands before each column, as for a struct ('x.').
    """
    codigo, number, description, cantidad, precio, descuento, iva, neto, gross, disc, rate = (row + c for c in LINE_FACTS)
    bag = f"({codigo} = {_q(cfg.bag_code)})"
    cop = _q(cfg.currency)
    zero, empty = "'0.00'", "''"

    def iff(cond: str, yes: str, no: str) -> str:
        return f"CASE WHEN {cond} THEN {yes} ELSE {no} END"

    if mandate:
        extension = iff(bag, zero, _fmt(neto))
        line_tax = iff(bag, _fmt(neto), _fmt(f"ROUND({iva}, 0)"))
        price_value = iff(bag, zero, _fmt(gross))
        subtotal, subtotal_tax = zero, zero
        m_subtotal = _fmt(f"ROUND({precio} - {descuento} - {iva}, 0)")
        m_subtotal_tax = _fmt(f"ROUND({neto} + {iva}, 0)")
        alt_currency, alt_value = iff(bag, cop, empty), iff(bag, _fmt(neto), empty)
        taxable = iff(bag, zero, _fmt(f"ROUND({neto}, 0)"))
    else:
        extension, line_tax, price_value = _fmt(neto), _fmt(iva), _fmt(gross)
        subtotal, subtotal_tax = _fmt(f"{precio} - {descuento} - {iva}"), _fmt(f"{neto} + {iva}")
        m_subtotal, m_subtotal_tax = zero, zero
        alt_currency, alt_value = cop, zero
        taxable = _fmt(neto)
    percent = f"ROUND(try_divide(CAST({disc} AS DECIMAL(24,4)) * 100, CAST({gross} AS DECIMAL(24,4))), 2)"
    return {
        "lineSchemeId": "'1'" if mandate else "'0'",
        "lineId": f"CAST({number} AS STRING)",
        "invoicedQuantityValue": _fmt(cantidad),
        "lineExtensionAmountInvoiceLineCurrencyCode": cop,
        "lineExtensionAmountInvoiceLineValue": extension,
        "taxAmountTaxTotalInvoiceLineCurrencyCode": cop,
        "taxAmountTaxTotalInvoiceLineValue": line_tax,
        "roundingAmountTaxTotalInvoiceLineCurrencyCode": cop,
        "roundingAmountTaxTotalInvoiceLineValue": zero,
        "idStandardItemIdentificationValue": codigo,
        "lineItemDescription": description,
        "priceAmountCurrencyCode": cop,
        "priceAmountValue": price_value,
        "unitCode": _q(cfg.unit_code),
        "baseQuantityValue": _fmt(cantidad),
        "subtotal": subtotal,
        "subtotalConImpuesto": subtotal_tax,
        "mndtSubtotal": m_subtotal,
        "mndtSubtotalConImpuesto": m_subtotal_tax,
        "priceAmountAlertnativeConditionPriceCurrencyCode": alt_currency,
        "priceAmountAlertnativeConditionPriceValue": alt_value,
        "taxableAmountCurrency": cop,
        "taxableAmountValue": taxable,
        "taxAmountCurrency": cop,
        "taxAmountValue": line_tax,
        "taxSchemeId": iff(bag, _q(cfg.bag_scheme_id), _q(cfg.vat_scheme_id)),
        "taxSchemeName": iff(bag, _q(cfg.bag_scheme_name), _q(cfg.vat_scheme_name)),
        "taxPercent": _fmt(f"ROUND({rate}, 0)"),
        "baseUnitMeasureUnitCode": iff(bag, _q(cfg.bag_unit_code), empty),
        "baseUnitMeasureValue": iff(bag, _fmt(cantidad), empty),
        "perUnitAmoutCurrencyCode": iff(bag, cop, empty),
        "perUnitAmoutValue": iff(bag, _fmt(precio), empty),
        "amountValue": _fmt(disc),
        "amountAllowanceChargeCurrencyCode": cop,
        "idAllowanceCharge": _q(cfg.line_allowance_id),
        "chargeIndicator": _q(cfg.charge_indicator),
        "allowaneChargeReasonCode": _q(cfg.line_allowance_reason_code),
        "allowaneChargeReason": _q(cfg.line_allowance_reason),
        "multiplierFactorNumeric": _fmt(percent),
        "baseAmountAllowanceChargeCurrencyCode": cop,
        "baseAmountValue": _fmt(gross),
    }


def _kind_sql(cfg: InvoiceConfig) -> tuple[str, str]:
    first = "substring(indicat3, 1, 1)"
    own = f"COALESCE({first} RLIKE '^[0-9]$' AND {first} <> {_q(cfg.mandate_class)}, FALSE)"
    mandate = f"COALESCE({first} = {_q(cfg.mandate_class)}, FALSE)"
    return own, mandate


def _invoice_lines(lines: DataFrame, mandate: bool, cfg: InvoiceConfig) -> DataFrame:
    fields = _invoice_line_sql(mandate, cfg)
    own, mnd = _kind_sql(cfg)
    return lines.filter(F.expr(mnd if mandate else own)).select(
        *K, "line_number", *[F.expr(fields[name]).alias(name) for name in INVOICE_LINE_FIELDS])


def own_invoice_lines(lines: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The 41 string fields of every own-goods line (indicator starting with a digit other than 4)."""
    return _invoice_lines(lines, False, cfg)


def mandate_invoice_lines(lines: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The 41 string fields of every third-party line, with whole-peso rounding and the bag-item rules."""
    return _invoice_lines(lines, True, cfg)


def line_json_sql(mandate: bool, cfg: InvoiceConfig, row: str) -> str:
    """SQL of one line as JSON text, with its single tax and allowance element; ``row`` is a struct with LINE_FACTS."""
    sql = _invoice_line_sql(mandate, cfg, f"{row}.")
    for name in LINE_FIELDS:
        if name.startswith("priceAmountAlertnative"):
            sql[name] = f"CASE WHEN {row}.codigo = {_q(cfg.bag_code)} THEN {sql[name]} END"

    def struct(names: list[str], more: str = "") -> str:
        return "named_struct(" + ", ".join(f"'{n}', {sql[n]}" for n in names) + more + ")"

    return "to_json(" + struct(LINE_FIELDS, f", 'taxes', array({struct(TAX_FIELDS)}), "
                                            f"'allowanceCharges', array({struct(ALLOWANCE_FIELDS)})") + ")"


def invoice_lines(lines: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Own and third-party invoice lines in one schema, in one pass over the lines.

    Lines whose indicator starts with neither kind (null or not a digit) are left out.
    """
    own_f, mnd_f = _invoice_line_sql(False, cfg), _invoice_line_sql(True, cfg)
    own, mnd = _kind_sql(cfg)

    def field(name: str) -> str:
        if own_f[name] == mnd_f[name]:
            return own_f[name]
        return f"CASE WHEN {mnd} THEN {mnd_f[name]} ELSE {own_f[name]} END"

    return lines.filter(F.expr(f"{own} OR {mnd}")).select(
        *K, "line_number", *[F.expr(field(name)).alias(name) for name in INVOICE_LINE_FIELDS])


def invoice_nested_lines(inv_lines: DataFrame, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Per K, the ordered ``lines`` array; each line holds one ``taxes`` and one ``allowanceCharges`` element.

    Lines are ordered by ``lineId`` as text (1, 10, 11, 2, ...), and the
    alternative-price fields appear only on bag-item lines.
    """
    bag = F.col("idStandardItemIdentificationValue") == F.lit(cfg.bag_code)
    fields = []
    for name in LINE_FIELDS:
        c = F.col(name)
        if name.startswith("priceAmountAlertnative"):
            c = F.when(bag, c)
        fields.append(c.alias(name))
    line = F.struct(*fields,
                    F.array(F.struct(*[F.col(n) for n in TAX_FIELDS])).alias("taxes"),
                    F.array(F.struct(*[F.col(n) for n in ALLOWANCE_FIELDS])).alias("allowanceCharges"))
    return (inv_lines.groupBy(*K)
            .agg(F.sort_array(F.collect_list(F.struct(F.col("lineId").alias("_id"), line.alias("_l")))).alias("_s"),
                 F.count(F.lit(1)).alias("line_count"))
            .select(*K, F.transform("_s", lambda x: x["_l"]).alias("lines"), "line_count"))
