"""Lookup, catalogue, sales, tax, tender and fiscal-audit jobs over the POS relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.config import DEFAULT, InvoiceConfig
from tillflow.operators import fiscal as fis
from tillflow.operators import lines as ln
from tillflow.operators import lookups as lk
from tillflow.operators import payments as pay
from tillflow.operators import reports as rp
from tillflow.sources.tables import Sources


def _lines(src: Sources) -> DataFrame:
    return ln.keyed_lines(src.pos_lines, partition=False)


def _payments(src: Sources) -> DataFrame:
    return pay.keyed_payments(src.pos_payments, partition=False)


def payment_code_mapping(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Authority payment-means code of every tender code seen at the tills."""
    src = Sources(spark, location)
    return lk.payment_code_mapping(src.pos_payments, src.payment_methods, src.authority_codes, cfg)


def customer_eligibility(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """E-invoice eligibility of every customer seen at the tills."""
    src = Sources(spark, location)
    return lk.customer_eligibility(lk.till_customer_ids(src.pos_payments), src.known_customers, src.new_customers, cfg)


def customer_registry_union(spark: SparkSession, location: str) -> DataFrame:
    """The two customer registries merged, with the source of each id."""
    src = Sources(spark, location)
    return lk.customer_registry_union(src.known_customers, src.new_customers)


def unknown_tender_codes(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Tender codes missing from the payment-method table, with their volume."""
    src = Sources(spark, location)
    return lk.unknown_tender_codes(_payments(src), src.payment_methods, cfg)


def unmapped_payment_methods(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Payment methods without a valid authority code, with their tender volume."""
    src = Sources(spark, location)
    return lk.unmapped_payment_methods(src.payment_methods, src.authority_codes, src.pos_payments, cfg)


def unknown_product_codes(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Sold product codes that match no catalogue entry."""
    src = Sources(spark, location)
    return lk.unknown_product_codes(_lines(src), src.products, cfg)


def unknown_product_suggestions(spark: SparkSession, location: str) -> DataFrame:
    """Likely catalogue codes for every sold product code that the catalogue lacks."""
    src = Sources(spark, location)
    return lk.unknown_product_suggestions(src.pos_lines, src.products)


def unknown_store_sales(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Sales of stores missing from the store table."""
    src = Sources(spark, location)
    return lk.unknown_store_sales(_lines(src), _payments(src), src.stores, cfg)


def daily_store_sales(spark: SparkSession, location: str) -> DataFrame:
    """Each store's daily transactions, gross, discounts, VAT and net."""
    return rp.daily_store_sales(_lines(Sources(spark, location)))


def vat_by_rate_daily(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Taxable base and VAT per store, day and rate, with the bag tax apart."""
    return rp.vat_by_rate_daily(Sources(spark, location).pos_lines, cfg)


def mandate_sales_daily(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Third-party sales per store and day."""
    return rp.mandate_sales_daily(_lines(Sources(spark, location)), cfg)


def bag_tax_monthly(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Bag units and bag tax per store and month."""
    return rp.bag_tax_monthly(_lines(Sources(spark, location)), cfg)


def vat_free_day_sales(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """VAT-excluded sales against each day's total net sales."""
    return rp.vat_free_day_sales(_lines(Sources(spark, location)), cfg)


def tender_mix_daily(spark: SparkSession, location: str) -> DataFrame:
    """Tender volumes per store, day and tender code."""
    return rp.tender_mix_daily(_payments(Sources(spark, location)))


def payment_line_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Transactions whose tenders disagree with their sale lines."""
    src = Sources(spark, location)
    return rp.payment_line_mismatch(_lines(src), _payments(src))


def sales_without_fiscal_serial(spark: SparkSession, location: str) -> DataFrame:
    """Paid transactions without a fiscal serial."""
    src = Sources(spark, location)
    return fis.sales_without_fiscal_serial(_payments(src), fis.keyed_fiscal(src.fiscal_serials))


def duplicate_fiscal_serials(spark: SparkSession, location: str) -> DataFrame:
    """Transactions with more than one fiscal serial."""
    return fis.duplicate_fiscal_serials(fis.keyed_fiscal(Sources(spark, location).fiscal_serials))


def fiscal_serial_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Gaps in each prefix's fiscal numbering."""
    return fis.fiscal_serial_gaps(Sources(spark, location).fiscal_serials)


def numbering_authorisation_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Numbering authorisations of one prefix that allow the same numbers on the same days."""
    return fis.numbering_authorisation_conflicts(Sources(spark, location).fiscal_serials)


def fiscal_serial_out_of_range(spark: SparkSession, location: str) -> DataFrame:
    """Fiscal serials outside their authorised range or validity dates."""
    return fis.fiscal_serial_out_of_range(Sources(spark, location).fiscal_serials)


def numbering_range_outlook(spark: SparkSession, location: str) -> DataFrame:
    """How soon each numbering authorisation runs out of serials or expires."""
    return fis.numbering_range_outlook(fis.keyed_fiscal(Sources(spark, location).fiscal_serials))


def customer_tax_report(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Each customer's invoiced purchases, taxable base and VAT per year."""
    src = Sources(spark, location)
    return rp.customer_tax_report(_lines(src), _payments(src), fis.keyed_fiscal(src.fiscal_serials), src.stores, cfg)


def reversal_summary(spark: SparkSession, location: str) -> DataFrame:
    """Voided scans per store and day."""
    return rp.reversal_summary(_lines(Sources(spark, location)))


def top_products_by_store(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Each store's ten best-selling products by net sales."""
    src = Sources(spark, location)
    return rp.top_products_by_store(src.pos_lines, src.products, cfg=cfg)


def hourly_sales_profile(spark: SparkSession, location: str) -> DataFrame:
    """Sales by store and hour of day."""
    return rp.hourly_sales_profile(_lines(Sources(spark, location)))


def basket_size_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Number of transactions per count of consolidated lines."""
    return rp.basket_size_histogram(ln.line_consolidation(Sources(spark, location).pos_lines, as_spelled=False))


def customer_purchase_summary(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Visits, amount paid, stores and first and last dates of each identified customer."""
    return rp.customer_purchase_summary(_payments(Sources(spark, location)), cfg)


def generic_consumer_share(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Share of daily transactions billed to the generic consumer or to nobody."""
    return rp.generic_consumer_share(_payments(Sources(spark, location)), cfg)


def instalment_credit_summary(spark: SparkSession, location: str) -> DataFrame:
    """Credit sales by tender and number of instalments."""
    return rp.instalment_credit_summary(_payments(Sources(spark, location)))


def eligible_sales_share(spark: SparkSession, location: str, cfg: InvoiceConfig = DEFAULT) -> DataFrame:
    """Per store, identified customers' transactions that may be invoiced electronically."""
    src = Sources(spark, location)
    return rp.eligible_sales_share(_payments(src), lk.registry_ids(src.known_customers, src.new_customers), cfg)


def business_date_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Transactions with rows stamped on another calendar day than their business date."""
    src = Sources(spark, location)
    return rp.business_date_mismatch(_lines(src), _payments(src))


def discount_by_family(spark: SparkSession, location: str) -> DataFrame:
    """Line discounts per product family and VAT rate."""
    return rp.discount_by_family(Sources(spark, location).pos_lines)
