"""The hand-calculated example invoice, asserted field by field."""

import json

import pytest

import builders
from tillflow.plans import invoicing, reporting


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    loc = str(tmp_path_factory.mktemp("worked"))
    builders.write_tables(spark, loc, builders.worked_invoice_tables())
    return loc


@pytest.fixture(scope="module")
def document(spark, location):
    rows = invoicing.invoice_json_batch(spark, location).collect()
    assert len(rows) == 1
    objects = json.loads(rows[0].json_texto)
    assert len(objects) == 1
    return objects[0]


def test_header_totals(document):
    d = document
    assert d["lineCountNumeric"] == 4 and d["customizationID"] == "11"
    assert (d["valortotal_total_bruto"], d["valortotal_descuentos"], d["valortotal_subtotal"], d["valortotal_iva"],
            d["valortotal_total_a_pagar"]) == ("25000.00", "2000.00", "23000.00", "3420.00", "26420.00")
    assert (d["mndt_valortotal_total_bruto"], d["mndt_valortotal_descuentos"], d["mndt_valortotal_subtotal"],
            d["mndt_valortotal_iva"], d["mndt_valortotal_total_a_pagar"]) == (
        "1072.38", "0.00", "1072.38", "47.62", "1120.00")
    assert d["taxAmountValue"] == "3467.62"
    assert d["lineExtensionAmountValue"] == "23952.38" and d["taxExclusiveAmountValue"] == "18952.38"
    assert d["taxInclusiveAmountValue"] == "27540.00" and d["payableAmountValue"] == "26690.00"
    assert d["allowanceTotalAmountValue"] == "550.00" and d["otros_descuentos"] == "550.00"
    assert d["idTienda"] == "001" and d["idCaja"] == "001" and d["idTransaccion"] == "0011"
    assert d["documentoCliente"] == "12345678" and d["profileExecutionID"] == "1"
    assert d["invoiceId"] == "FE010000123"
    assert d["resolucionNotes"] == ("AUTORIZACION DE NUMERACION~DE FACTURACION No.18760000001~RANGO FE01000001"
                                    " - FE015000000~VIGENCIA: 2023-01-01 HASTA 2024-12-31")
    assert d["issueDate"] == "2023-02-09" and d["issueTime"] == "10:15:00-05:00" and d["plazo"] == "0"


def test_key_order(document):
    keys = list(document)
    assert keys[0] == "idTienda" and keys[-1] == "allowanceTotalAmountValue"
    assert keys.index("invoiceCurrencyCode") + 1 == keys.index("lines")
    assert keys[keys.index("lines"):keys.index("lines") + 4] == ["lines", "payments", "totalTaxes", "allowanceCharge"]
    assert len(keys) == 54


def test_tax_summary(document):
    got = [(t["taxPercent"], t["taxableAmountValue"], t["taxAmountValue"]) for t in document["totalTaxes"]]
    assert got == [("0.00", "5000.00", "120.00"), ("5.00", "952.38", "47.62"), ("19.00", "18000.00", "3420.00")]


def test_allowances(document):
    got = [(a["idAllowanceCharge"], a["amountValue"], a["baseAmountValue"], a["multiplierFactorNumeric"])
           for a in document["allowanceCharge"]]
    assert got == [("1", 500.0, 26072.38, 2.0), ("02", 50.0, 26072.38, 0.0)]


def test_lines(document):
    lines = {line["lineId"]: line for line in document["lines"]}
    assert sorted(lines) == ["1", "2", "3", "4"]
    third, bag = lines["3"], lines["4"]
    assert third["lineExtensionAmountInvoiceLineValue"] == "952.38"
    assert third["taxes"][0]["taxableAmountValue"] == "952.00" and third["taxes"][0]["taxAmountValue"] == "48.00"
    assert bag["lineExtensionAmountInvoiceLineValue"] == "0.00" and bag["taxes"][0]["taxAmountValue"] == "120.00"
    assert bag["taxes"][0]["taxSchemeId"] == "22" and bag["priceAmountAlertnativeConditionPriceValue"] == "120.00"
    assert "priceAmountAlertnativeConditionPriceValue" not in third
    assert lines["1"]["lineItemDescription"] == "ARROZ BLANCO PREMI"
    assert [p["paymentMeansCode"] for p in document["payments"]] == ["11"]


def test_lines_sorted_as_text(spark, tmp_path):
    rows = [builders.line(f"{i:012d}", 1, 100, 0, 0, 100, 0, "10") for i in range(1, 12)]
    tables = {"pos_lines": rows, "pos_payments": [builders.payment("11", 1100)],
              "fiscal_serials": [builders.serial()], **builders.dimensions()}
    builders.write_tables(spark, str(tmp_path), tables)
    doc = json.loads(invoicing.invoice_json_batch(spark, str(tmp_path)).first().json_texto)[0]
    assert [line["lineId"] for line in doc["lines"]] == ["1", "10", "11", "2", "3", "4", "5", "6", "7", "8", "9"]


def test_mandate_only_sale_drops_combined_totals(spark, tmp_path):
    tables = {"pos_lines": [builders.line("000000000003", 1, 1000, 0, 5, "952.38", "47.62", "40")],
              "pos_payments": [builders.payment("11", 1000)], "fiscal_serials": [builders.serial()],
              **builders.dimensions()}
    builders.write_tables(spark, str(tmp_path), tables)
    doc = json.loads(invoicing.invoice_json_batch(spark, str(tmp_path)).first().json_texto)[0]
    assert "payableAmountValue" not in doc and "allowanceCharge" not in doc
    assert doc["customizationID"] == "11" and doc["lineCountNumeric"] == 1


def test_lookups(spark, location):
    mapping = {(r.medio_pago, r.codigo) for r in reporting.payment_code_mapping(spark, location).collect()}
    assert ("11", "10") in mapping and ("82", "ZZZ") in mapping
    assert not any(code == "14" for code, _ in mapping)
