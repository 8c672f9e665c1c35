"""Tender-code translation and customer eligibility on small made-up inputs."""

import builders
from tillflow.operators import lookups as lk


def test_payment_code_mapping_cases(spark):
    dims = builders.dimensions()
    pays = builders.frame(spark, "pos_payments", [builders.payment(code, 1) for code in ("11", "15", "14", "11")])
    methods = builders.frame(spark, "payment_methods", dims["payment_methods"])
    authority = builders.frame(spark, "authority_codes", dims["authority_codes"])
    got = sorted(tuple(r) for r in lk.payment_code_mapping(pays, methods, authority).collect())
    assert got == [("11", "10", "Efectivo"), ("15", "ZZZ", "Otro")]


def test_customer_eligibility_cases(spark):
    known = builders.frame(spark, "known_customers", [
        dict(cedula="123", tipo_documento="CC", fecha_alta=builders.TS),
        dict(cedula="123", tipo_documento="CC", fecha_alta=builders.TS),
        dict(cedula=" 456", tipo_documento="CC", fecha_alta=builders.TS)])
    new = builders.frame(spark, "new_customers", [
        dict(numero_documento="789", fecha_creacion=builders.TS, tienda="01"),
        dict(numero_documento="123", fecha_creacion=builders.TS, tienda="02")])
    pays = builders.frame(spark, "pos_payments", [
        builders.payment("11", 1, cliente=c) for c in ("000000000123", "000000000456", "000000000789",
                                                       "000000000000", None, "999999999999")])
    got = {r.documento: (r.apto, r.mensaje) for r in
           lk.customer_eligibility(lk.till_customer_ids(pays), known, new).collect()}
    assert got == {"123": (True, "123: APTO F.E."), "456": (False, "456: NO APTO F.E."),
                   "789": (True, "789: APTO F.E."), "999999999999": (False, "999999999999: NO APTO F.E.")}
    union = {r.documento: (r.in_known, r.in_new, r.known_rows, r.new_rows)
             for r in lk.customer_registry_union(known, new).collect()}
    assert union == {"123": (True, True, 2, 1), " 456": (True, False, 1, 0), "789": (False, True, 0, 1)}
