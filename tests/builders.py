"""Small hand-built POS tables for tests; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillflow import schemas

D = Decimal
TS = dt.datetime(2023, 2, 9, 10, 15, 0)


def line(codigo, cantidad, precio, descuento, porcentaje, neto, iva, indicat3, fecha="20230209", store="01",
         term="001", trx="0011", **extra):
    row = dict(fecha_pos=fecha, almacen_pos=store, term=term, trx=trx, codigo=codigo, cantidad=D(str(cantidad)),
               precio=D(str(precio)), descuento=D(str(descuento)), iva=D(str(iva)), neto=D(str(neto)),
               porcentaje=D(str(porcentaje)), indicat3=indicat3, fecha_hora=TS, hora_pos="1015", remision="0",
               rec1="0", family="100", desc_iva="IVA")
    row.update(extra)
    return row


def payment(medio, valor, fecha="20230209", store="01", terminal="0001", txn="0011", cliente="000012345678",
            cuotas=0, **extra):
    row = dict(fecha_pos=fecha, almacen_pos=store, terminal=terminal, transaccion=txn, medio_pago=medio,
               valor=D(str(valor)), numero_cliente=cliente, cuotas=cuotas, fecha_hora=TS, hora_pos="1015")
    row.update(extra)
    return row


def serial(consecutivo="0000000123", fecha="20230209", store="01", terminal="0001", txn="0011", prefijo="FE01"):
    return dict(fecha_pos=fecha, almacen_pos=store, nro_terminal=terminal, nro_transaccion=txn,
                consecutivo_fiscal=consecutivo, prefijo=prefijo, resolucion="18760000001", fecha_ini="2023-01-01",
                fecha_fin="2024-12-31", rango_ini="1", rango_fin="5000000")


def frame(spark, name, rows):
    schema = schemas.BY_NAME[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def write_tables(spark, location, tables: dict[str, list[dict]]):
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{location}/{name}.parquet")


def dimensions():
    return {
        "products": [dict(prd_code="000000000001", prd_desc="ARROZ BLANCO PREMIUM 1000 G"),
                     dict(prd_code="000000000002", prd_desc="leche entera"),
                     dict(prd_code="000000000003", prd_desc="REVISTA"),
                     dict(prd_code="108046853797", prd_desc="BOLSA PLASTICA")],
        "stores": [dict(numero="001", prefijo="PR", nombre="TIENDA UNO", ciudad="CIUDAD")],
        "payment_methods": [dict(tipovariedad="11", descripcion="EFECTIVO", codigo_dian="10"),
                            dict(tipovariedad="14", descripcion="PUNTOS", codigo_dian=None),
                            dict(tipovariedad="81", descripcion="DESCUENTO GASTO", codigo_dian="ZZZ"),
                            dict(tipovariedad="83", descripcion="BONO CAMBIO", codigo_dian="ZZZ")],
        "authority_codes": [dict(codigo="10", descripcion="Efectivo"), dict(codigo="ZZZ", descripcion="Otro")],
    }


def worked_invoice_tables():
    """The worked example: two own classes' worth of goods, a mandate line, a bag and a voided item."""
    lines = [
        line("000000000001", 1, 11900, 1190, 19, 9000, 1710, "10"),
        line("000000000001", 1, 11900, 1190, 19, 9000, 1710, "10"),
        line("000000000002", 1, 5000, 0, 0, 5000, 0, "19"),
        line("000000000003", 1, 1000, 0, 5, "952.38", "47.62", "40"),
        line("000000000004", 1, 3000, 0, 0, 3000, 0, "10"),
        line("000000000004", -1, -3000, 0, 0, -3000, 0, "10"),
        line("108046853797", 2, 120, 0, 0, 120, 0, "40"),
    ]
    payments = [payment("11", 26690), payment("81", 500), payment("82", 300), payment("83", 50)]
    return {"pos_lines": lines, "pos_payments": payments, "fiscal_serials": [serial()], **dimensions()}
