"""The invoice's building blocks agree with the finished invoices, and streamed jobs with their batch forms."""

import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest

import builders
import oracle
from tillflow.functions.columns import K
from tillflow.plans import documents, invoicing


@pytest.fixture(scope="module")
def location(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def invoices(spark, location):
    """Per transaction, the objects of its invoice."""
    return {tuple(r[k] for k in K): json.loads(r.json_texto) for r in invoicing.invoice_documents(spark, location).collect()}


def _by_transaction(rows):
    out = defaultdict(list)
    for row in rows:
        out[tuple(row[k] for k in K)].append(row)
    return out


def test_lines_are_those_of_the_invoices(spark, location, invoices):
    lines = _by_transaction(invoicing.invoice_lines(spark, location).collect())
    halves = invoicing.own_invoice_lines(spark, location).unionByName(invoicing.mandate_invoice_lines(spark, location))
    assert {k: sorted(v) for k, v in _by_transaction(halves.collect()).items()} == {k: sorted(v) for k, v in lines.items()}
    nested = {tuple(r[k] for k in K): r for r in invoicing.invoice_nested_lines(spark, location).collect()}
    for key, objects in invoices.items():
        want = objects[0].get("lines", [])
        assert len(lines[key]) == len(want) == (nested[key].line_count if key in nested else 0)
        assert not want or json.loads(nested[key].lines_json) == want
        for row, line in zip(sorted(lines[key], key=lambda r: r.lineId), want):
            flat = {**line, **line["taxes"][0], **line["allowanceCharges"][0]}
            assert {n: v for n, v in row.asDict().items() if n in flat} == {n: v for n, v in flat.items() if n not in ("taxes", "allowanceCharges")}


def test_totals_are_those_of_the_invoices(spark, location, invoices):
    names = {"tax_amount": "taxAmountValue", "line_extension_amount": "lineExtensionAmountValue",
             "tax_exclusive_amount": "taxExclusiveAmountValue", "tax_inclusive_amount": "taxInclusiveAmountValue",
             "payable_amount": "payableAmountValue", "allowance_total_amount": "allowanceTotalAmountValue"}
    parts = {"gross": "valortotal_total_bruto", "discounts": "valortotal_descuentos", "subtotal": "valortotal_subtotal",
             "vat": "valortotal_iva", "to_pay": "valortotal_total_a_pagar"}

    def read(objects, fields):
        return sorted(tuple(Decimal(o[f]) for f in fields) for o in objects if fields[0] in o)

    totals = _by_transaction(invoicing.invoice_monetary_totals(spark, location).collect())
    own = _by_transaction(invoicing.own_totals(spark, location).collect())
    mandate = _by_transaction(invoicing.mandate_totals(spark, location).collect())
    for key, objects in invoices.items():
        assert sorted(tuple(r[n] for n in names) for r in totals[key] if r.tax_amount is not None) == read(objects, list(names.values()))
        assert {tuple(r[n] for n in parts) for r in own[key]} == set(read(objects, list(parts.values())))
        (third,) = mandate[key]
        assert {tuple(third[n] for n in parts)} == set(read(objects, [f"mndt_{f}" for f in parts.values()]))
