"""Business codes of point-of-sale e-invoicing, gathered in one frozen object.

Every operator takes an ``InvoiceConfig`` (defaulting to ``DEFAULT``) so a
deployment with other codes changes values here, not code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class InvoiceConfig:
    # Product code of the plastic-bag consumption-tax item.
    bag_code: str = "108046853797"
    # Tender codes that are not real payments: expense discounts and the change voucher.
    expense_tenders: tuple[int, ...] = (81, 82, 84)
    voucher_tender: int = 83
    # First indicator character of a third-party (mandate) line; last character of a VAT-excluded line.
    mandate_class: str = "4"
    vat_excluded_mark: str = "9"
    # Generic consumer document as stored at the tills, and as printed on the invoice.
    generic_customer: str = "999999999999"
    generic_customer_printed: str = "222222222222"
    # Store prefix of the test profile; profile ids for test and production.
    test_store_prefix: str = "SE"
    test_profile: str = "2"
    production_profile: str = "1"
    # Fixed invoice values: currency, UTC offset, unit code, invoice type, validity times.
    currency: str = "COP"
    utc_offset: str = "-05:00"
    unit_code: str = "ZZ"
    invoice_type: str = "01"
    start_time: str = "00:01:00-05:00"
    end_time: str = "23:59:59-05:00"
    # Tax schemes: VAT, and the bag consumption tax with its unit code.
    vat_scheme_id: str = "01"
    vat_scheme_name: str = "IVA"
    bag_scheme_id: str = "22"
    bag_scheme_name: str = "INC Bolsas"
    bag_unit_code: str = "94"
    # Per-line product discount allowance.
    line_allowance_id: str = "1"
    line_allowance_reason_code: str = "9999DCTO01"
    line_allowance_reason: str = "Descuento producto"
    # Invoice-level allowances: expense discount and change voucher.
    expense_allowance_id: str = "1"
    expense_reason_code: str = "02"
    expense_reason: str = "DESCUENTOS AL GASTO"
    voucher_default_id: str = "2"
    voucher_entry_id: str = "02"
    voucher_reason_code: str = "01"
    voucher_reason: str = "BONO POR CAMBIO"
    charge_indicator: str = "false"
    # Fallback authority tender code for tenders missing from the method table.
    fallback_authority_code: str = "ZZZ"
    # Eligibility messages.
    eligible_suffix: str = ": APTO F.E."
    not_eligible_suffix: str = ": NO APTO F.E."
    # Document statuses whose update is announced, and the notification channel.
    announced_statuses: tuple[int, ...] = (1, 7)
    notification_channel: str = "new_document"
    # Column length limits of the document tables.
    prefix_max: int = 4
    number_max: int = 10
    short_field_max: int = 4


DEFAULT = InvoiceConfig()
