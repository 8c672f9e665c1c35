"""Reference SQL (DuckDB dialect) for the export validation and stored-invoice jobs.

The XML document jobs have none: they need an XML well-formedness check, which
the SQL engine lacks; tests check them against a brute-force reading instead.
"""

from __future__ import annotations


def _digits(col: str, n: int) -> str:
    return f"COALESCE(regexp_full_match({col}, '[0-9]{{{n}}}'), FALSE)"


_DATE = ("(" + _digits("fecha_pos", 8) + " AND COALESCE(strftime(try_strptime(fecha_pos, '%Y%m%d'), '%Y%m%d')"
         " = fecha_pos, FALSE))")

POS_LINES_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN NOT {_DATE} THEN 'date'
    WHEN NOT ({_digits('almacen_pos', 2)} AND {_digits('term', 3)} AND {_digits('trx', 4)}) THEN 'key'
    WHEN NOT {_digits('indicat3', 2)} THEN 'indicator'
    WHEN NOT COALESCE(precio - descuento = neto + iva, FALSE) THEN 'balance'
  END AS reason
  FROM pos_lines
) WHERE reason IS NOT NULL"""

POS_PAYMENTS_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN NOT {_DATE} THEN 'date'
    WHEN NOT ({_digits('almacen_pos', 2)} AND {_digits('terminal', 4)} AND {_digits('transaccion', 4)}) THEN 'key'
    WHEN NOT {_digits('medio_pago', 2)} THEN 'tender'
    WHEN NOT {_digits('numero_cliente', 12)} THEN 'customer'
    WHEN cuotas IS NULL OR cuotas < 0 THEN 'cuotas'
  END AS reason
  FROM pos_payments
) WHERE reason IS NOT NULL"""

STORED_INVOICE_DAILY_TOTALS_SQL = """
WITH j AS (
  SELECT fecha_pos, tienda_pos, prefijo, consecutivo,
         CASE WHEN json_valid(json_texto)
              THEN TRY_CAST(json_extract_string(json_texto, '$[0].payableAmountValue') AS DECIMAL(28,2)) END AS payable,
         CASE WHEN json_valid(json_texto)
              THEN TRY_CAST(json_extract_string(json_texto, '$[0].lineCountNumeric') AS BIGINT) END AS lines
  FROM json_documents
)
SELECT fecha_pos, tienda_pos, COUNT(*) AS documents, CAST(SUM(payable) AS DECIMAL(28,2)) AS payable,
       CAST(SUM(lines) AS BIGINT) AS lines, COUNT(DISTINCT (prefijo, consecutivo)) AS distinct_invoices
FROM j GROUP BY fecha_pos, tienda_pos"""

STORED_INVOICE_DUPLICATES_SQL = """
SELECT prefijo, consecutivo, COUNT(*) AS copies, MIN(id_transaccion) AS min_id, MAX(id_transaccion) AS max_id,
       COUNT(DISTINCT json_texto) = 1 AS same_json
FROM json_documents GROUP BY prefijo, consecutivo HAVING COUNT(*) >= 2"""

BY_QUERY = {
    "pos_lines_validation": POS_LINES_VALIDATION_SQL,
    "pos_payments_validation": POS_PAYMENTS_VALIDATION_SQL,
    "stored_invoice_daily_totals": STORED_INVOICE_DAILY_TOTALS_SQL,
    "stored_invoice_duplicates": STORED_INVOICE_DUPLICATES_SQL,
}
