"""Reference SQL (DuckDB dialect) stating what the invoice jobs return.

Each constant is a plain query over the POS relations registered as views under
their own names. Tests run it beside the Spark job and compare the results.
Cents are rounded with integer arithmetic, because DuckDB divides decimals as
doubles.
"""

from __future__ import annotations

BAG = "'108046853797'"


def _pad(col: str, width: int) -> str:
    return f"lpad(CAST(TRY_CAST({col} AS BIGINT) AS VARCHAR), {width}, '0')"


def _backout(amount: str) -> str:
    """round(amount / (1 + porcentaje / 100), 2) with integers: P * 100 / Q in cents."""
    p = f"CAST({amount} * 10000 AS HUGEINT)"
    q = "CAST((100 + porcentaje) * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({p}) * ((2 * abs({p}) * 100 + {q}) // (2 * {q})) AS DECIMAL(38,0)) * 0.01"
            f" AS DECIMAL(18,2))")


def _iso(col: str) -> str:
    return f"substr({col}, 1, 4) || '-' || substr({col}, 5, 2) || '-' || substr({col}, 7, 2)"


KEY = "fecha_pos, almacen_pos, terminal, transaccion"

CONSOLIDATED_CTES = f"""
raw_lines AS (
  SELECT *, {_pad('term', 3)} AS terminal, {_pad('trx', 4)} AS transaccion FROM pos_lines
),
cl AS (
  SELECT fecha_pos, almacen_pos, term, trx, terminal, transaccion, codigo, remision, fecha_hora, rec1, family,
         hora_pos, porcentaje, desc_iva,
         CAST(SUM(cantidad) AS DECIMAL(28,4)) AS cantidad, CAST(SUM(precio) AS DECIMAL(28,4)) AS precio,
         CAST(SUM(descuento) AS DECIMAL(28,4)) AS descuento, CAST(SUM(ROUND(iva, 2)) AS DECIMAL(28,2)) AS iva,
         CAST(SUM(ROUND(neto, 2)) AS DECIMAL(28,2)) AS neto, MIN(indicat3) AS indicat3
  FROM raw_lines
  GROUP BY fecha_pos, almacen_pos, term, trx, terminal, transaccion, codigo, remision, fecha_hora, rec1, family,
           hora_pos, porcentaje, desc_iva
  HAVING SUM(neto) <> 0
),
cg AS (
  SELECT *, {_backout('precio')} AS gross, {_backout('descuento')} AS disc,
         CASE WHEN regexp_full_match(substr(indicat3, 1, 1), '[0-9]') THEN substr(indicat3, 1, 1) END AS cls
  FROM cl
)"""

PAYMENT_CTES = f"""
pk AS (
  SELECT *, {_pad('terminal', 3)} AS t3, {_pad('transaccion', 4)} AS x4,
         regexp_replace(numero_cliente, '^0+', '') AS customer, TRY_CAST(medio_pago AS INTEGER) AS tn
  FROM pos_payments
)"""

LINE_COLUMNS = ("fecha_pos, almacen_pos, term, trx, codigo, remision, fecha_hora, rec1, family, hora_pos, "
                "porcentaje, desc_iva")

LINE_CONSOLIDATION_SQL = f"""WITH {CONSOLIDATED_CTES}
SELECT {LINE_COLUMNS}, cantidad, precio, descuento, iva, neto, indicat3 FROM cl"""

LINE_TAX_BACKOUT_SQL = f"""WITH {CONSOLIDATED_CTES}
SELECT {LINE_COLUMNS}, gross, disc FROM cg"""

LINE_PRODUCT_LOOKUP_SQL = f"""WITH {CONSOLIDATED_CTES}
SELECT {', '.join('cl.' + c.strip() for c in LINE_COLUMNS.split(','))}, substr(p.prd_desc, 1, 18) AS description
FROM cl LEFT JOIN products p ON upper(rtrim(p.prd_code)) = upper(rtrim(cl.codigo))"""

LINE_NUMBERING_SQL = f"""WITH {CONSOLIDATED_CTES},
d AS (
  SELECT cl.*, substr(p.prd_desc, 1, 18) AS description
  FROM cl LEFT JOIN products p ON upper(rtrim(p.prd_code)) = upper(rtrim(cl.codigo))
)
SELECT {LINE_COLUMNS},
       CAST(ROW_NUMBER() OVER (PARTITION BY {KEY} ORDER BY codigo ASC NULLS FIRST, porcentaje ASC NULLS FIRST,
            fecha_hora ASC NULLS FIRST, hora_pos ASC NULLS FIRST, remision ASC NULLS FIRST, rec1 ASC NULLS FIRST,
            family ASC NULLS FIRST, desc_iva ASC NULLS FIRST, description ASC NULLS FIRST) AS INTEGER) AS line_number
FROM d"""

_TOTALS = """COUNT(*) AS lines, CAST(SUM(gross) AS DECIMAL(18,2)) AS gross, CAST(SUM(disc) AS DECIMAL(18,2)) AS discounts,
       CAST(SUM(gross) - SUM(disc) AS DECIMAL(18,2)) AS subtotal, CAST(ROUND(SUM(iva), 2) AS DECIMAL(18,2)) AS vat,
       CAST(ROUND(SUM(gross) - SUM(disc) + SUM(iva), 2) AS DECIMAL(18,2)) AS to_pay"""

OWN_TOTALS_SQL = f"""WITH {CONSOLIDATED_CTES}
SELECT {KEY}, cls AS own_class, {_TOTALS},
       CAST(ROUND(SUM(neto), 2) AS DECIMAL(18,2)) AS base_total,
       CAST(ROUND(SUM(CASE WHEN right(indicat3, 1) = '9' THEN 0 ELSE neto END), 2) AS DECIMAL(18,2)) AS base_taxable
FROM cg WHERE cls IS NOT NULL AND cls <> '4'
GROUP BY {KEY}, cls"""

_MANDATE_CTES = f"""
m AS (
  SELECT {KEY}, {_TOTALS},
         CAST(COALESCE(ROUND(SUM(CASE WHEN codigo <> {BAG} THEN neto END), 2), 0) AS DECIMAL(18,2)) AS base_total,
         CAST(COALESCE(ROUND(SUM(CASE WHEN codigo <> {BAG} THEN neto END), 2), 0) AS DECIMAL(18,2)) AS base_taxable
  FROM cg WHERE cls = '4' GROUP BY {KEY}
),
paid_keys AS (SELECT DISTINCT fecha_pos, almacen_pos, t3 AS terminal, x4 AS transaccion FROM pk),
mf AS (
  SELECT * FROM m
  UNION ALL
  SELECT k.fecha_pos, k.almacen_pos, k.terminal, k.transaccion, 1, 0.00, 0.00, 0.00, 0.00, 0.00, 0.00, 0.00
  FROM paid_keys k ANTI JOIN m USING (fecha_pos, almacen_pos, terminal, transaccion)
)"""

MANDATE_TOTALS_SQL = f"""WITH {CONSOLIDATED_CTES}, {PAYMENT_CTES}, {_MANDATE_CTES}
SELECT {KEY}, CAST(lines AS BIGINT) AS lines, CAST(gross AS DECIMAL(18,2)) AS gross,
       CAST(discounts AS DECIMAL(18,2)) AS discounts, CAST(subtotal AS DECIMAL(18,2)) AS subtotal,
       CAST(vat AS DECIMAL(18,2)) AS vat, CAST(to_pay AS DECIMAL(18,2)) AS to_pay,
       CAST(base_total AS DECIMAL(18,2)) AS base_total, CAST(base_taxable AS DECIMAL(18,2)) AS base_taxable
FROM mf"""

TAX_SUMMARY_SQL = f"""WITH {CONSOLIDATED_CTES}
SELECT {KEY}, porcentaje,
       CAST(SUM(CASE WHEN codigo = {BAG} THEN 0 ELSE neto END) AS DECIMAL(18,2)) AS taxable_amount,
       CAST(SUM(CASE WHEN codigo = {BAG} THEN neto ELSE iva END) AS DECIMAL(18,2)) AS tax_amount,
       CAST(porcentaje AS VARCHAR) AS tax_percent, '01' AS tax_scheme_id, 'IVA' AS tax_scheme_name
FROM cg GROUP BY {KEY}, porcentaje"""

PAYMENT_HEADER_SQL = f"""WITH {PAYMENT_CTES}
SELECT fecha_pos, almacen_pos, t3 AS terminal, x4 AS transaccion, fecha_hora, customer, hora_pos,
       {_iso('fecha_pos')} AS fecha,
       substr(hora_pos, 1, 2) || ':' || substr(hora_pos, 3, 2) || ':00-05:00' AS hora,
       right(fecha_pos, 6) || t3 || x4 || almacen_pos AS header_id,
       CAST(ROUND(SUM(valor), 0) AS DECIMAL(18,0)) AS paid,
       CAST(ROUND(SUM(CASE WHEN tn IN (81, 82, 84) THEN valor ELSE 0 END), 0) AS DECIMAL(18,0)) AS expense,
       CAST(ROUND(SUM(CASE WHEN tn = 83 THEN valor ELSE 0 END), 0) AS DECIMAL(18,0)) AS change,
       CAST(MAX(cuotas) AS INTEGER) AS instalments
FROM pk GROUP BY fecha_pos, almacen_pos, t3, x4, fecha_hora, customer, hora_pos"""

_BREAKDOWN_CTE = f"""
bd AS (
  SELECT fecha_pos, almacen_pos, t3 AS terminal, x4 AS transaccion, medio_pago,
         CAST(SUM(valor) AS DECIMAL(28,4)) AS amount, pm.descripcion AS method_name, {_iso('fecha_pos')} AS due_date,
         CAST(ROW_NUMBER() OVER (PARTITION BY fecha_pos, almacen_pos, t3, x4
              ORDER BY TRY_CAST(medio_pago AS INTEGER) NULLS LAST, medio_pago) AS INTEGER) AS payment_means_id
  FROM pk JOIN payment_methods pm ON pk.medio_pago = pm.tipovariedad
  WHERE COALESCE(tn NOT IN (81, 82, 83, 84), TRUE)
  GROUP BY fecha_pos, almacen_pos, t3, x4, medio_pago, pm.descripcion
)"""

PAYMENT_BREAKDOWN_SQL = f"""WITH {PAYMENT_CTES}, {_BREAKDOWN_CTE}
SELECT * FROM bd"""

PAYMENT_MEANS_SQL = f"""WITH {PAYMENT_CTES}, {_BREAKDOWN_CTE}
SELECT {KEY},
       list(struct_pack(paymentMeansId := CAST(payment_means_id AS VARCHAR), paymentMeansCode := medio_pago,
                        paymentDueDate := due_date, paymentID := method_name) ORDER BY payment_means_id) AS payments
FROM bd GROUP BY {KEY}"""


def _allowance_sql(tenders: str, ident: str, reason_code: str, reason: str) -> str:
    pm = "CAST(mx * 10000 AS HUGEINT)"
    b = "CAST(base_amount_value * 100 AS HUGEINT)"
    pct = f"sign({pm}) * sign({b}) * ((2 * abs({pm}) + abs({b})) // (2 * abs({b})))"
    return f"""WITH {CONSOLIDATED_CTES}, {PAYMENT_CTES}, {_MANDATE_CTES},
own AS (
  SELECT {KEY}, cls, CAST(SUM(gross) AS DECIMAL(18,2)) AS gross
  FROM cg WHERE cls IS NOT NULL AND cls <> '4' GROUP BY {KEY}, cls
),
lowest AS (SELECT {KEY}, arg_min(gross, cls) AS own_gross FROM own GROUP BY {KEY}),
base AS (
  SELECT lowest.fecha_pos, lowest.almacen_pos, lowest.terminal, lowest.transaccion,
         CAST(own_gross + mf.gross AS DECIMAL(18,2)) AS base_amount_value
  FROM lowest JOIN mf USING (fecha_pos, almacen_pos, terminal, transaccion)
),
mx AS (
  SELECT fecha_pos, almacen_pos, t3 AS terminal, x4 AS transaccion,
         MAX(CASE WHEN tn IN ({tenders}) THEN valor END) AS mx
  FROM pk GROUP BY fecha_pos, almacen_pos, t3, x4
)
SELECT base.fecha_pos, base.almacen_pos, base.terminal, base.transaccion,
       CAST(CASE WHEN mx > 0 THEN ROUND(mx, 2) ELSE 0 END AS DECIMAL(18,2)) AS amount_value,
       base_amount_value, {ident} AS id_allowance_charge, 'false' AS charge_indicator,
       '{reason_code}' AS reason_code, '{reason}' AS reason,
       CAST(CASE WHEN NOT COALESCE(mx > 0, FALSE) THEN 0 WHEN base_amount_value = 0 THEN NULL ELSE {pct} END
            AS DECIMAL(18,2)) AS multiplier_factor_numeric,
       'COP' AS amount_currency, 'COP' AS base_currency
FROM base LEFT JOIN mx USING (fecha_pos, almacen_pos, terminal, transaccion)"""


EXPENSE_DISCOUNT_SQL = _allowance_sql("81, 82, 84", "'1'", "02", "DESCUENTOS AL GASTO")
CHANGE_VOUCHER_SQL = _allowance_sql("83", "CASE WHEN COALESCE(mx > 0, FALSE) THEN '02' ELSE '2' END", "01",
                                    "BONO POR CAMBIO")

FISCAL_NUMBERING_SQL = f"""
SELECT fecha_pos, almacen_pos, {_pad('nro_terminal', 3)} AS terminal, {_pad('nro_transaccion', 4)} AS transaccion,
       consecutivo_fiscal, prefijo || right(consecutivo_fiscal, 7) AS invoice_id, prefijo AS scheme_id,
       'AUTORIZACION DE NUMERACION~DE FACTURACION No.' || resolucion || '~RANGO ' || prefijo
       || right('00000' || rango_ini, 7) || ' - ' || prefijo || right('00000' || rango_fin, 7)
       || '~VIGENCIA: ' || fecha_ini || ' HASTA ' || fecha_fin AS resolution_notes
FROM fiscal_serials"""

STORE_PROFILE_SQL = f"""WITH {PAYMENT_CTES}
SELECT DISTINCT pk.fecha_pos, pk.almacen_pos, t3 AS terminal, x4 AS transaccion,
       right('000' || s.numero, 3) AS id_tienda, CASE WHEN s.prefijo = 'SE' THEN '2' ELSE '1' END AS profile_execution_id
FROM pk JOIN stores s ON right('0000' || pk.almacen_pos, 3) = s.numero"""

TRANSACTION_KEYS_SQL = f"""
WITH l AS (
  SELECT fecha_pos, almacen_pos, {_pad('term', 3)} AS terminal, {_pad('trx', 4)} AS transaccion, COUNT(*) AS n
  FROM pos_lines GROUP BY ALL
), p AS (
  SELECT fecha_pos, almacen_pos, {_pad('terminal', 3)} AS terminal, {_pad('transaccion', 4)} AS transaccion,
         COUNT(*) AS n
  FROM pos_payments GROUP BY ALL
), f AS (
  SELECT fecha_pos, almacen_pos, {_pad('nro_terminal', 3)} AS terminal, {_pad('nro_transaccion', 4)} AS transaccion,
         COUNT(*) AS n
  FROM fiscal_serials GROUP BY ALL
), k AS (
  SELECT fecha_pos, almacen_pos, terminal, transaccion FROM l UNION
  SELECT fecha_pos, almacen_pos, terminal, transaccion FROM p UNION
  SELECT fecha_pos, almacen_pos, terminal, transaccion FROM f
)
SELECT k.fecha_pos, k.almacen_pos, k.terminal, k.transaccion,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS line_rows, CAST(COALESCE(p.n, 0) AS BIGINT) AS payment_rows,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS fiscal_rows
FROM k
LEFT JOIN l ON k.fecha_pos IS NOT DISTINCT FROM l.fecha_pos AND k.almacen_pos IS NOT DISTINCT FROM l.almacen_pos
  AND k.terminal IS NOT DISTINCT FROM l.terminal AND k.transaccion IS NOT DISTINCT FROM l.transaccion
LEFT JOIN p ON k.fecha_pos IS NOT DISTINCT FROM p.fecha_pos AND k.almacen_pos IS NOT DISTINCT FROM p.almacen_pos
  AND k.terminal IS NOT DISTINCT FROM p.terminal AND k.transaccion IS NOT DISTINCT FROM p.transaccion
LEFT JOIN f ON k.fecha_pos IS NOT DISTINCT FROM f.fecha_pos AND k.almacen_pos IS NOT DISTINCT FROM f.almacen_pos
  AND k.terminal IS NOT DISTINCT FROM f.terminal AND k.transaccion IS NOT DISTINCT FROM f.transaccion"""

BY_QUERY = {
    "line_consolidation": LINE_CONSOLIDATION_SQL,
    "line_tax_backout": LINE_TAX_BACKOUT_SQL,
    "line_product_lookup": LINE_PRODUCT_LOOKUP_SQL,
    "line_numbering": LINE_NUMBERING_SQL,
    "own_totals": OWN_TOTALS_SQL,
    "mandate_totals": MANDATE_TOTALS_SQL,
    "tax_summary": TAX_SUMMARY_SQL,
    "payment_header": PAYMENT_HEADER_SQL,
    "payment_breakdown": PAYMENT_BREAKDOWN_SQL,
    "payment_means": PAYMENT_MEANS_SQL,
    "expense_discount": EXPENSE_DISCOUNT_SQL,
    "change_voucher": CHANGE_VOUCHER_SQL,
    "fiscal_numbering": FISCAL_NUMBERING_SQL,
    "store_profile": STORE_PROFILE_SQL,
    "transaction_keys": TRANSACTION_KEYS_SQL,
}
