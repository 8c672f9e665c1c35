"""Fixed schemas of the point-of-sale exports, dimensions and document tables.

Sources are read with these schemas (never inferred), so a drifted export fails
loudly or yields nulls instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, IntegerType, LongType, ShortType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(18, 4)
RATE = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()

POS_LINES = _schema(
    ("fecha_pos", S), ("almacen_pos", S), ("term", S), ("trx", S), ("codigo", S),
    ("cantidad", MONEY), ("precio", MONEY), ("descuento", MONEY), ("iva", MONEY), ("neto", MONEY),
    ("porcentaje", RATE), ("indicat3", S), ("fecha_hora", TimestampNTZType()), ("hora_pos", S),
    ("remision", S), ("rec1", S), ("family", S), ("desc_iva", S),
)

POS_PAYMENTS = _schema(
    ("fecha_pos", S), ("almacen_pos", S), ("terminal", S), ("transaccion", S), ("medio_pago", S),
    ("valor", MONEY), ("numero_cliente", S), ("cuotas", IntegerType()), ("fecha_hora", TimestampNTZType()),
    ("hora_pos", S),
)

FISCAL_SERIALS = _schema(
    ("fecha_pos", S), ("almacen_pos", S), ("nro_terminal", S), ("nro_transaccion", S),
    ("consecutivo_fiscal", S), ("prefijo", S), ("resolucion", S), ("fecha_ini", S), ("fecha_fin", S),
    ("rango_ini", S), ("rango_fin", S),
)

PRODUCTS = _schema(("prd_code", S), ("prd_desc", S))
STORES = _schema(("numero", S), ("prefijo", S), ("nombre", S), ("ciudad", S))
PAYMENT_METHODS = _schema(("tipovariedad", S), ("descripcion", S), ("codigo_dian", S))
AUTHORITY_CODES = _schema(("codigo", S), ("descripcion", S))
KNOWN_CUSTOMERS = _schema(("cedula", S), ("tipo_documento", S), ("fecha_alta", TimestampNTZType()))
NEW_CUSTOMERS = _schema(("numero_documento", S), ("fecha_creacion", TimestampNTZType()), ("tienda", S))

XML_DOCUMENT_COLUMNS = (
    ("id_transaccion", LongType()), ("prefijo", S), ("numero", S), ("xml_texto", S), ("xml_cufe", S),
    ("xml_qr", S), ("fecha_pos", TimestampNTZType()), ("transaccion", S), ("terminal", S),
    ("tienda_pos", S), ("estado", ShortType()), ("observaciones", S), ("fecha_proceso", TimestampNTZType()),
)

DOCUMENT_CHANGES = _schema(
    ("seq", LongType()), ("commit_id", LongType()), ("commit_ts", TimestampNTZType()), ("op", S),
    *XML_DOCUMENT_COLUMNS,
)

XML_DOCUMENTS = _schema(*XML_DOCUMENT_COLUMNS)

JSON_DOCUMENTS = _schema(
    ("id_transaccion", LongType()), ("prefijo", S), ("consecutivo", S), ("json_texto", S),
    ("fecha_pos", TimestampNTZType()), ("transaccion", S), ("terminal", S), ("tienda_pos", S),
)

TILL_ARRIVALS = _schema(
    ("seq", LongType()), ("arrived_at", TimestampNTZType()), ("source", S), ("fecha_pos", S), ("almacen_pos", S),
    ("terminal", S), ("transaccion", S), ("valor", DecimalType(18, 4)),
)
INVOICE_EMISSIONS = _schema(("fecha_pos", S), ("emitted_at", TimestampNTZType()))

BY_NAME: dict[str, StructType] = {
    "pos_lines": POS_LINES,
    "pos_payments": POS_PAYMENTS,
    "fiscal_serials": FISCAL_SERIALS,
    "products": PRODUCTS,
    "stores": STORES,
    "payment_methods": PAYMENT_METHODS,
    "authority_codes": AUTHORITY_CODES,
    "known_customers": KNOWN_CUSTOMERS,
    "new_customers": NEW_CUSTOMERS,
    "document_changes": DOCUMENT_CHANGES,
    "json_documents": JSON_DOCUMENTS,
    "till_arrivals": TILL_ARRIVALS,
    "invoice_emissions": INVOICE_EMISSIONS,
}
