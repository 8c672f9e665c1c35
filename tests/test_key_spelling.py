"""Tills and transactions compare as numbers: '1' and '001' are one till."""

from decimal import Decimal

from builders import dimensions, line, payment, serial, write_tables
from tillflow.plans import invoicing, reporting


def test_spellings_of_one_till_meet(spark, tmp_path):
    here = str(tmp_path)
    write_tables(spark, here, {
        "pos_lines": [line("000000000001", 1, 11900, 0, 19, 10000, 1900, "10", term="001", trx="0011"),
                      line("000000000001", -1, -11900, 0, 19, -10000, -1900, "10", term="1", trx="11"),
                      line("000000000002", 1, 500, 0, 0, 500, 0, "10", term="1", trx="11"),
                      line("000000000009", 1, 100, 0, 0, 100, 0, "10", term="001", trx="0011"),
                      line("000000000009", 1, 100, 0, 0, 100, 0, "10", term="1", trx="11")],
        "pos_payments": [payment("11", 700), payment("81", 35)], "fiscal_serials": [serial()], **dimensions()})
    (r,) = reporting.reversal_summary(spark, here).collect()
    assert (r.reversal_rows, r.cancelled_items, r.transactions_with_voids) == (1, 1, 1)
    assert [tuple(r) for r in reporting.basket_size_histogram(spark, here).collect()] == [(2, 1)]
    (r,) = invoicing.expense_discount(spark, here).collect()
    assert (r.base_amount_value, r.amount_value) == (Decimal("700.00"), Decimal("35.00"))
    (r,) = invoicing.change_voucher(spark, here).collect()
    assert (r.base_amount_value, r.id_allowance_charge) == (Decimal("700.00"), "2")
    # Numbering and the catalogue check go by the spelling in the export.
    numbers = sorted((r.term, r.codigo, r.line_number) for r in invoicing.line_numbering(spark, here).collect())
    assert numbers == [("001", "000000000001", 1), ("001", "000000000009", 2), ("1", "000000000001", 1),
                       ("1", "000000000002", 2), ("1", "000000000009", 3)]
    (r,) = reporting.unknown_product_codes(spark, here).collect()
    assert (r.codigo, r.line_rows, r.transactions) == ("000000000009", 2, 2)
