"""Invoice jobs: each reads the POS relations below ``location`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.functions.columns import K, txn_select
from tillflow.operators import fiscal as fis
from tillflow.operators import invoice as inv
from tillflow.operators import lines as ln
from tillflow.operators import payments as pay
from tillflow.operators import totals as tot
from tillflow.session import new_run_dir
from tillflow.sources.tables import Sources

LINE_OUT = ln.LINE_GROUP


def line_consolidation(spark: SparkSession, location: str) -> DataFrame:
    """Consolidated sale lines: repeated scans merged, items netting to zero dropped."""
    lines = ln.line_consolidation(Sources(spark, location).pos_lines)
    return lines.select(*LINE_OUT, "cantidad", "precio", "descuento", "iva", "neto", "indicat3")


def line_tax_backout(spark: SparkSession, location: str) -> DataFrame:
    """Consolidated lines with price and discount net of VAT."""
    lines = ln.line_tax_backout(ln.line_consolidation(Sources(spark, location).pos_lines))
    return lines.select(*LINE_OUT, "gross", "disc")


def line_product_lookup(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Consolidated lines with their 18-character product description."""
    src = Sources(spark, location)
    lines = ln.line_product_lookup(ln.line_consolidation(src.pos_lines), src.products, cfg)
    return lines.select(*LINE_OUT, "description")


def line_numbering(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Consolidated lines numbered per transaction by product code."""
    src = Sources(spark, location)
    lines = ln.line_product_lookup(ln.line_consolidation(src.pos_lines), src.products, cfg)
    lines = ln.line_numbering(lines, [*K, "term", "trx"])  # a transaction as spelled, in the lines' partitioning
    return lines.select(*LINE_OUT, F.col("line_number").cast("int"))


def own_totals(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Eight own-goods totals per transaction and own class."""
    lines = ln.line_tax_backout(ln.line_consolidation(Sources(spark, location).pos_lines))
    return tot.own_totals(lines, cfg)


def mandate_totals(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Eight third-party totals per transaction, with the filler row for paid transactions."""
    src = Sources(spark, location)
    lines = ln.line_tax_backout(ln.line_consolidation(src.pos_lines))
    keys = pay.keyed_payments(src.pos_payments).select(*K)
    return tot.mandate_totals(lines, keys, cfg)


def tax_summary(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Taxable base and tax per transaction and VAT rate."""
    lines = ln.line_consolidation(Sources(spark, location).pos_lines)
    return tot.tax_summary(lines, cfg)


def _prepared(spark: SparkSession, location: str, cfg: InvoiceConfig) -> DataFrame:
    src = Sources(spark, location)
    return ln.prepared_lines(src.pos_lines, src.products, cfg)


def own_invoice_lines(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The 41-field invoice line of every own-goods line."""
    return ln.own_invoice_lines(_prepared(spark, location, cfg), cfg)


def mandate_invoice_lines(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The 41-field invoice line of every third-party line."""
    return ln.mandate_invoice_lines(_prepared(spark, location, cfg), cfg)


def invoice_lines(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Own and third-party invoice lines in one schema."""
    return ln.invoice_lines(_prepared(spark, location, cfg), cfg)


def invoice_nested_lines(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Each transaction's ordered ``lines`` array, also as JSON text."""
    nested = ln.invoice_nested_lines(ln.invoice_lines(_prepared(spark, location, cfg), cfg), cfg)
    return nested.select(*K, "line_count", "lines", F.to_json("lines").alias("lines_json"))


def payment_header(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Invoice header values summarised from each transaction's tenders."""
    return pay.payment_header(pay.keyed_payments(Sources(spark, location).pos_payments), cfg)


def payment_breakdown(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Real tenders per transaction and method, numbered."""
    src = Sources(spark, location)
    return pay.payment_breakdown(pay.keyed_payments(src.pos_payments), src.payment_methods, cfg)


def payment_means(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Each transaction's ``payments`` array."""
    src = Sources(spark, location)
    return pay.payment_means(pay.payment_breakdown(pay.keyed_payments(src.pos_payments), src.payment_methods, cfg))


def _allowance_inputs(spark: SparkSession, location: str, cfg: InvoiceConfig):
    """Allowance bases and the largest pseudo-tender entries, per K.

    The consolidated lines are summed once per K and line kind/class, then once
    per K (both steps reuse the lines' K partitioning), instead of computing own
    and mandate totals separately.
    """
    src = Sources(spark, location)
    lines = ln.line_tax_backout(ln.line_consolidation(src.pos_lines, as_spelled=False))
    payments = pay.keyed_payments(src.pos_payments)
    base = pay.allowance_base_from_lines(lines, payments.select(*K).distinct(), cfg)
    return base, pay.pseudo_tender_maxima(payments, cfg)


def expense_discount(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The expense-discount allowance of each transaction with own goods."""
    return pay.expense_discount(*_allowance_inputs(spark, location, cfg), cfg)


def change_voucher(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The change-voucher allowance of each transaction with own goods."""
    return pay.change_voucher(*_allowance_inputs(spark, location, cfg), cfg)


def fiscal_numbering(spark: SparkSession, location: str) -> DataFrame:
    """Invoice id and numbering note of every fiscal serial."""
    return fis.fiscal_numbering(fis.keyed_fiscal(Sources(spark, location).fiscal_serials))


def store_profile(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Store id and test/production profile of each paid transaction."""
    src = Sources(spark, location)
    return fis.store_profile(pay.keyed_payments(src.pos_payments), src.stores, cfg)


def invoice_monetary_totals(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Combined tax, base, inclusive, payable and allowance totals per document object."""
    return inv.invoice_monetary_totals(inv.parts_from_sources(Sources(spark, location), cfg), cfg)


def invoice_header(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """The 50 scalar header fields per document object."""
    return inv.invoice_header(inv.parts_from_sources(Sources(spark, location), cfg), cfg)


def requested_facts(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT,
                    requests: DataFrame | None = None) -> DataFrame:
    """What the invoices of all transactions, or of those in ``requests``, are made of."""
    src = Sources(spark, location)
    parts = inv.build_parts(txn_select(src.pos_lines, "term", "trx", requests),
                            txn_select(src.pos_payments, "terminal", "transaccion", requests),
                            txn_select(src.fiscal_serials, "nro_terminal", "nro_transaccion", requests),
                            src.products, src.stores, src.payment_methods, cfg)
    return inv.invoice_facts(parts, cfg)


def invoice_documents(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT,
                      requests: DataFrame | None = None) -> DataFrame:
    """Every invoiceable transaction's electronic invoice as nested JSON text.

    With ``requests`` (a DataFrame of transaction keys), only those transactions
    are invoiced: the three facts are semi-joined to the keys before anything
    else. Nothing is written.
    """
    return inv.invoice_text(requested_facts(spark, location, cfg, requests), cfg)


def invoice_json_batch(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT,
                       requests: DataFrame | None = None, output: str | None = None) -> DataFrame:
    """Write every invoiceable transaction's JSON invoice by business date, and return what was written.

    ``output`` is the folder to write to (a new one by default); business dates already
    there are replaced when they have new invoices. See ``invoice_documents``.
    """
    invoices = inv.invoice_text(inv.arranged(requested_facts(spark, location, cfg, requests)), cfg)
    output = output or new_run_dir(spark, "invoice_json_batch")
    inv.write_by_date(invoices, output)
    return spark.read.schema(invoices.schema).parquet(output).select(*invoices.columns)


def invoice_json_batch_fixed(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT,
                             output: str | None = None) -> DataFrame:
    """Write every JSON invoice by business date and return it with key values read back from the written text."""
    return inv.invoice_key_values(invoice_json_batch(spark, location, cfg, output=output))


def transaction_keys(spark: SparkSession, location: str) -> DataFrame:
    """Every normalised transaction key found in any source, with each source's row count.

    The three sources are stacked and counted in one aggregation (partial counts
    are combined before the shuffle), instead of two full outer joins.
    """
    src = Sources(spark, location)
    lines = ln.keyed_lines(src.pos_lines, partition=False)
    payments = pay.keyed_payments(src.pos_payments, partition=False)
    fiscal = fis.keyed_fiscal(src.fiscal_serials)

    def tagged(df, which):
        return df.select(*K, *[F.lit(1 if w == which else 0).cast("bigint").alias(w)
                               for w in ("line_rows", "payment_rows", "fiscal_rows")])

    stacked = tagged(lines, "line_rows").unionByName(tagged(payments, "payment_rows")) \
        .unionByName(tagged(fiscal, "fiscal_rows"))
    return stacked.groupBy(*K).agg(*[F.sum(c).alias(c) for c in ("line_rows", "payment_rows", "fiscal_rows")])
