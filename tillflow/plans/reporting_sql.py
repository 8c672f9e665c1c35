"""Reference SQL (DuckDB dialect) stating what the lookup, report and fiscal-audit jobs return."""

from __future__ import annotations

from tillflow.plans.invoicing_sql import BAG, CONSOLIDATED_CTES, _pad

LK = f"""lk AS (
  SELECT *, {_pad('term', 3)} AS terminal, {_pad('trx', 4)} AS transaccion FROM pos_lines
)"""
PK = f"""pk AS (
  SELECT * EXCLUDE (terminal, transaccion), {_pad('terminal', 3)} AS terminal, {_pad('transaccion', 4)} AS transaccion,
         regexp_replace(numero_cliente, '^0+', '') AS customer
  FROM pos_payments
)"""
FK = f"""fk AS (
  SELECT *, {_pad('nro_terminal', 3)} AS terminal, {_pad('nro_transaccion', 4)} AS transaccion FROM fiscal_serials
)"""
KEY = "fecha_pos, almacen_pos, terminal, transaccion"
M = "DECIMAL(28,4)"
REG = """reg AS (
  SELECT cedula AS documento FROM known_customers WHERE cedula IS NOT NULL
  UNION SELECT numero_documento FROM new_customers WHERE numero_documento IS NOT NULL
)"""

PAYMENT_CODE_MAPPING_SQL = """
WITH codes AS (SELECT DISTINCT medio_pago FROM pos_payments WHERE medio_pago IS NOT NULL)
SELECT c.medio_pago, a.codigo, a.descripcion
FROM codes c JOIN authority_codes a ON a.codigo = 'ZZZ'
WHERE NOT EXISTS (SELECT 1 FROM payment_methods m WHERE m.tipovariedad = c.medio_pago)
UNION ALL
SELECT c.medio_pago, a.codigo, a.descripcion
FROM codes c JOIN payment_methods m ON m.tipovariedad = c.medio_pago JOIN authority_codes a ON a.codigo = m.codigo_dian"""

CUSTOMER_ELIGIBILITY_SQL = f"""
WITH ids AS (
  SELECT DISTINCT regexp_replace(numero_cliente, '^0+', '') AS documento FROM pos_payments
  WHERE numero_cliente IS NOT NULL AND regexp_replace(numero_cliente, '^0+', '') <> ''
), {REG}
SELECT documento, documento IN (SELECT documento FROM reg) AS apto,
       documento || CASE WHEN documento IN (SELECT documento FROM reg) THEN ': APTO F.E.' ELSE ': NO APTO F.E.' END
       AS mensaje
FROM ids"""

CUSTOMER_REGISTRY_UNION_SQL = """
WITH s AS (
  SELECT cedula AS documento, 1 AS k, 0 AS n FROM known_customers WHERE cedula IS NOT NULL
  UNION ALL SELECT numero_documento, 0, 1 FROM new_customers WHERE numero_documento IS NOT NULL
)
SELECT documento, SUM(k) > 0 AS in_known, SUM(n) > 0 AS in_new, CAST(SUM(k) AS BIGINT) AS known_rows,
       CAST(SUM(n) AS BIGINT) AS new_rows
FROM s GROUP BY documento"""

UNKNOWN_TENDER_CODES_SQL = f"""WITH {PK}
SELECT medio_pago, COUNT(*) AS entries, CAST(SUM(valor) AS {M}) AS amount,
       COUNT(DISTINCT ({KEY})) AS transactions, MIN(fecha_pos) AS first_date, MAX(fecha_pos) AS last_date
FROM pk WHERE medio_pago NOT IN (SELECT tipovariedad FROM payment_methods WHERE tipovariedad IS NOT NULL)
GROUP BY medio_pago"""

UNMAPPED_PAYMENT_METHODS_SQL = f"""
SELECT m.tipovariedad, m.descripcion, m.codigo_dian,
       CAST((SELECT COUNT(*) FROM pos_payments p WHERE p.medio_pago = m.tipovariedad) AS BIGINT) AS entries,
       CAST(COALESCE((SELECT SUM(valor) FROM pos_payments p WHERE p.medio_pago = m.tipovariedad), 0) AS {M}) AS amount
FROM payment_methods m
WHERE m.codigo_dian IS NULL OR m.codigo_dian NOT IN (SELECT codigo FROM authority_codes)"""

UNKNOWN_PRODUCT_CODES_SQL = f"""WITH {LK}
SELECT codigo, COUNT(*) AS line_rows, CAST(SUM(neto) AS {M}) AS net, COUNT(DISTINCT ({KEY})) AS transactions
FROM lk
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE upper(rtrim(p.prd_code)) = upper(rtrim(lk.codigo)))
GROUP BY codigo"""

UNKNOWN_STORE_SALES_SQL = f"""WITH {LK}, {PK},
s AS (
  SELECT {KEY}, 1 AS l, precio - descuento AS amt, 0 AS paid FROM lk
  UNION ALL SELECT {KEY}, 0, 0, valor FROM pk
)
SELECT almacen_pos, COUNT(DISTINCT ({KEY})) AS transactions, CAST(SUM(l) AS BIGINT) AS line_rows,
       CAST(CASE WHEN SUM(l) > 0 THEN SUM(amt) END AS {M}) AS line_amount, CAST(SUM(paid) AS {M}) AS paid
FROM s WHERE right('0000' || almacen_pos, 3) NOT IN (SELECT numero FROM stores)
GROUP BY almacen_pos"""

DAILY_STORE_SALES_SQL = f"""WITH {LK}
SELECT fecha_pos, almacen_pos, COUNT(DISTINCT (terminal, transaccion)) AS transactions, COUNT(*) AS line_rows,
       CAST(SUM(precio) AS {M}) AS gross, CAST(SUM(descuento) AS {M}) AS discounts, CAST(SUM(iva) AS {M}) AS vat,
       CAST(SUM(neto) AS {M}) AS net
FROM lk GROUP BY fecha_pos, almacen_pos"""

VAT_BY_RATE_DAILY_SQL = f"""
SELECT fecha_pos, almacen_pos, porcentaje,
       CAST(SUM(CASE WHEN codigo <> {BAG} THEN neto END) AS {M}) AS taxable_base,
       CAST(SUM(CASE WHEN codigo <> {BAG} THEN iva END) AS {M}) AS vat,
       CAST(COALESCE(SUM(CASE WHEN codigo = {BAG} THEN neto END), 0) AS {M}) AS bag_tax
FROM pos_lines GROUP BY fecha_pos, almacen_pos, porcentaje"""

MANDATE_SALES_DAILY_SQL = f"""WITH {LK}
SELECT fecha_pos, almacen_pos, COUNT(DISTINCT (terminal, transaccion)) AS transactions, COUNT(*) AS line_rows,
       CAST(SUM(precio - descuento) AS {M}) AS amount, CAST(SUM(neto) AS {M}) AS net, CAST(SUM(iva) AS {M}) AS vat
FROM lk WHERE substr(indicat3, 1, 1) = '4' AND codigo <> {BAG}
GROUP BY fecha_pos, almacen_pos"""

BAG_TAX_MONTHLY_SQL = f"""WITH {LK}
SELECT substr(fecha_pos, 1, 6) AS month, almacen_pos, CAST(SUM(cantidad) AS {M}) AS bags,
       CAST(SUM(precio) AS {M}) AS bag_tax, COUNT(DISTINCT ({KEY})) AS transactions
FROM lk WHERE codigo = {BAG} GROUP BY 1, 2"""

VAT_FREE_DAY_SALES_SQL = f"""WITH {LK},
d AS (SELECT fecha_pos, SUM(neto) AS day_net FROM lk GROUP BY fecha_pos),
e AS (
  SELECT fecha_pos, COUNT(*) AS excluded_rows, SUM(neto) AS excluded_net,
         COUNT(DISTINCT (almacen_pos, terminal, transaccion)) AS transactions
  FROM lk WHERE right(indicat3, 1) = '9' GROUP BY fecha_pos
)
SELECT e.fecha_pos, e.excluded_rows, CAST(e.excluded_net AS {M}) AS excluded_net, CAST(d.day_net AS {M}) AS day_net,
       e.transactions,
       CASE WHEN d.day_net <> 0 THEN CAST(e.excluded_net AS DOUBLE) / CAST(d.day_net AS DOUBLE) END AS excluded_share
FROM e JOIN d USING (fecha_pos)"""

TENDER_MIX_DAILY_SQL = f"""WITH {PK}
SELECT fecha_pos, almacen_pos, medio_pago, COUNT(*) AS entries, CAST(SUM(valor) AS {M}) AS amount,
       COUNT(DISTINCT (terminal, transaccion)) AS transactions
FROM pk GROUP BY fecha_pos, almacen_pos, medio_pago"""

PAYMENT_LINE_MISMATCH_SQL = f"""WITH {LK}, {PK},
s AS (
  SELECT {KEY}, 1 AS l, 0 AS p, precio - descuento AS amt, 0 AS paid FROM lk
  UNION ALL SELECT {KEY}, 0, 1, 0, valor FROM pk
), g AS (
  SELECT {KEY}, SUM(l) AS l, SUM(p) AS p, CAST(SUM(amt) AS {M}) AS line_amount, CAST(SUM(paid) AS {M}) AS paid
  FROM s GROUP BY {KEY}
)
SELECT {KEY}, l > 0 AS has_lines, p > 0 AS has_payments, line_amount, paid,
       CAST(paid - line_amount AS {M}) AS difference
FROM g WHERE paid <> line_amount"""

SALES_WITHOUT_FISCAL_SERIAL_SQL = f"""WITH {PK}, {FK}
SELECT {KEY}, COUNT(*) AS entries, CAST(SUM(valor) AS {M}) AS paid
FROM pk ANTI JOIN fk USING (fecha_pos, almacen_pos, terminal, transaccion)
GROUP BY {KEY}"""

DUPLICATE_FISCAL_SERIALS_SQL = f"""WITH {FK}
SELECT {KEY}, COUNT(*) AS serial_rows, list_sort(list(DISTINCT prefijo || consecutivo_fiscal)) AS serials
FROM fk GROUP BY {KEY} HAVING COUNT(*) >= 2"""

FISCAL_SERIAL_GAPS_SQL = """
WITH s AS (
  SELECT DISTINCT prefijo, TRY_CAST(consecutivo_fiscal AS BIGINT) AS serial FROM fiscal_serials
  WHERE prefijo IS NOT NULL AND TRY_CAST(consecutivo_fiscal AS BIGINT) IS NOT NULL
), n AS (
  SELECT prefijo, serial, lead(serial) OVER (PARTITION BY prefijo ORDER BY serial) AS nxt FROM s
)
SELECT prefijo, serial + 1 AS gap_start, nxt - 1 AS gap_end, nxt - serial - 1 AS missing
FROM n WHERE nxt > serial + 1"""

FISCAL_SERIAL_OUT_OF_RANGE_SQL = """
WITH f AS (
  SELECT *, TRY_CAST(consecutivo_fiscal AS BIGINT) AS s, TRY_CAST(rango_ini AS BIGINT) AS lo,
         TRY_CAST(rango_fin AS BIGINT) AS hi, try_strptime(fecha_pos, '%Y%m%d')::DATE AS d,
         TRY_CAST(fecha_ini AS DATE) AS d0, TRY_CAST(fecha_fin AS DATE) AS d1
  FROM fiscal_serials
), r AS (
  SELECT *, CASE WHEN s < lo OR s > hi THEN 'range' WHEN d < d0 OR d > d1 THEN 'validity' END AS reason FROM f
)
SELECT fecha_pos, almacen_pos, nro_terminal, nro_transaccion, prefijo, consecutivo_fiscal, resolucion, reason
FROM r WHERE reason IS NOT NULL"""

REVERSAL_SUMMARY_SQL = f"""WITH {LK},
g AS (
  SELECT fecha_pos, almacen_pos, SUM(neto) AS net
  FROM lk GROUP BY fecha_pos, almacen_pos, terminal, transaccion, term, trx, codigo, remision, fecha_hora, rec1,
                   family, hora_pos, porcentaje, desc_iva
), c AS (
  SELECT fecha_pos, almacen_pos, COUNT(*) AS cancelled_items FROM g WHERE net = 0 GROUP BY 1, 2
), r AS (
  SELECT fecha_pos, almacen_pos, COUNT(*) AS reversal_rows, SUM(precio) AS reversed_amount,
         COUNT(DISTINCT (terminal, transaccion)) AS transactions_with_voids
  FROM lk WHERE cantidad < 0 GROUP BY 1, 2
)
SELECT fecha_pos, almacen_pos, CAST(COALESCE(reversal_rows, 0) AS BIGINT) AS reversal_rows,
       CAST(COALESCE(reversed_amount, 0) AS {M}) AS reversed_amount,
       CAST(COALESCE(cancelled_items, 0) AS BIGINT) AS cancelled_items,
       CAST(COALESCE(transactions_with_voids, 0) AS BIGINT) AS transactions_with_voids
FROM r FULL JOIN c USING (fecha_pos, almacen_pos)"""

TOP_PRODUCTS_BY_STORE_SQL = f"""
WITH g AS (
  SELECT almacen_pos, codigo, CAST(SUM(neto) AS {M}) AS net, CAST(SUM(cantidad) AS {M}) AS units
  FROM pos_lines GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY almacen_pos ORDER BY net DESC, codigo ASC) AS rank FROM g
)
SELECT almacen_pos, CAST(rank AS INTEGER) AS rank, codigo, net, units, p.prd_desc AS description
FROM r LEFT JOIN products p ON upper(rtrim(p.prd_code)) = upper(rtrim(r.codigo))
WHERE rank <= 10"""

HOURLY_SALES_PROFILE_SQL = f"""WITH {LK}
SELECT almacen_pos, substr(hora_pos, 1, 2) AS hour, COUNT(DISTINCT (fecha_pos, terminal, transaccion)) AS transactions,
       CAST(SUM(neto) AS {M}) AS net,
       CAST(SUM(neto) AS DOUBLE) / COUNT(DISTINCT (fecha_pos, terminal, transaccion)) AS avg_net_per_transaction
FROM lk GROUP BY 1, 2"""

BASKET_SIZE_HISTOGRAM_SQL = f"""WITH {CONSOLIDATED_CTES},
b AS (SELECT {KEY}, COUNT(*) AS basket_size FROM cl GROUP BY {KEY})
SELECT basket_size, COUNT(*) AS transactions FROM b GROUP BY basket_size"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""WITH {PK}
SELECT customer, COUNT(DISTINCT ({KEY})) AS transactions, CAST(SUM(valor) AS {M}) AS paid,
       COUNT(DISTINCT almacen_pos) AS stores, MIN(fecha_pos) AS first_date, MAX(fecha_pos) AS last_date
FROM pk WHERE customer IS NOT NULL AND customer <> '' AND customer <> '999999999999'
GROUP BY customer"""

GENERIC_CONSUMER_SHARE_SQL = f"""WITH {PK},
k AS (
  SELECT {KEY}, bool_or(COALESCE(numero_cliente = '999999999999', FALSE)) AS g,
         bool_and(numero_cliente IS NULL OR customer = '') AS n
  FROM pk GROUP BY {KEY}
)
SELECT fecha_pos, almacen_pos, COUNT(*) AS transactions, CAST(SUM(CASE WHEN g THEN 1 ELSE 0 END) AS BIGINT) AS generic,
       CAST(SUM(CASE WHEN NOT g AND n THEN 1 ELSE 0 END) AS BIGINT) AS anonymous,
       SUM(CASE WHEN g THEN 1 ELSE 0 END) / COUNT(*) AS generic_share
FROM k GROUP BY fecha_pos, almacen_pos"""

INSTALMENT_CREDIT_SUMMARY_SQL = f"""WITH {PK}
SELECT medio_pago, cuotas, COUNT(*) AS entries, COUNT(DISTINCT ({KEY})) AS transactions,
       CAST(SUM(valor) AS {M}) AS amount
FROM pk WHERE cuotas > 0 GROUP BY medio_pago, cuotas"""

ELIGIBLE_SALES_SHARE_SQL = f"""WITH {PK}, {REG},
pairs AS (
  SELECT {KEY}, customer, SUM(valor) AS paid FROM pk
  WHERE customer IS NOT NULL AND customer <> '' AND customer <> '999999999999'
  GROUP BY {KEY}, customer
)
SELECT almacen_pos, COUNT(*) AS identified,
       CAST(SUM(CASE WHEN customer IN (SELECT documento FROM reg) THEN 1 ELSE 0 END) AS BIGINT) AS eligible,
       CAST(COALESCE(SUM(CASE WHEN customer IN (SELECT documento FROM reg) THEN paid END), 0) AS {M}) AS eligible_paid
FROM pairs GROUP BY almacen_pos"""

BUSINESS_DATE_MISMATCH_SQL = f"""WITH {LK}, {PK},
s AS (
  SELECT {KEY}, fecha_hora FROM lk UNION ALL SELECT {KEY}, fecha_hora FROM pk
)
SELECT {KEY}, MIN(fecha_hora) AS min_fecha_hora, MAX(fecha_hora) AS max_fecha_hora,
       CAST(SUM(CASE WHEN CAST(fecha_hora AS DATE) <> try_strptime(fecha_pos, '%Y%m%d')::DATE THEN 1 ELSE 0 END)
            AS BIGINT) AS mismatched_rows
FROM s GROUP BY {KEY}
HAVING SUM(CASE WHEN CAST(fecha_hora AS DATE) <> try_strptime(fecha_pos, '%Y%m%d')::DATE THEN 1 ELSE 0 END) > 0"""

DISCOUNT_BY_FAMILY_SQL = f"""
SELECT family, porcentaje, CAST(SUM(CASE WHEN descuento <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS discounted_rows,
       CAST(SUM(descuento) AS {M}) AS discount, CAST(SUM(precio) AS {M}) AS gross,
       CASE WHEN SUM(precio) <> 0 THEN CAST(SUM(descuento) AS DOUBLE) / CAST(SUM(precio) AS DOUBLE) END AS discount_rate
FROM pos_lines GROUP BY family, porcentaje"""

NUMBERING_RANGE_OUTLOOK_SQL = """
WITH f AS (
  SELECT *, TRY_CAST(consecutivo_fiscal AS BIGINT) AS serial, TRY_CAST(rango_ini AS BIGINT) AS lo,
         TRY_CAST(rango_fin AS BIGINT) AS hi, CAST(try_strptime(fecha_pos, '%Y%m%d') AS DATE) AS day,
         CAST(try_strptime(fecha_fin, '%Y-%m-%d') AS DATE) AS expiry
  FROM fiscal_serials
), one AS (
  SELECT prefijo, resolucion, lo, hi, expiry, MIN(serial) AS serial, MIN(day) AS day
  FROM f WHERE serial BETWEEN lo AND hi
  GROUP BY prefijo, resolucion, lo, hi, expiry, fecha_pos, almacen_pos, TRY_CAST(nro_terminal AS BIGINT),
           TRY_CAST(nro_transaccion AS BIGINT)
), a AS (
  SELECT prefijo, resolucion, lo, hi, expiry, COUNT(DISTINCT serial) AS issued, MAX(serial) AS last_serial,
         (SELECT MAX(day) FROM f) AS as_of, MIN(day) AS first_day
  FROM one GROUP BY ALL
), d AS (
  SELECT *, hi - last_serial AS remaining, ((hi - last_serial) * (as_of - first_day + 1)) // issued AS to_end,
         CAST(expiry - as_of AS BIGINT) AS to_expiry
  FROM a
)
SELECT prefijo, resolucion, lo AS rango_ini, hi AS rango_fin, expiry AS fecha_fin, issued, last_serial, remaining,
       to_end AS days_to_range_end, to_expiry AS days_to_expiry, LEAST(to_end, to_expiry) AS days_left
FROM d"""

CUSTOMER_TAX_REPORT_SQL = """
WITH p AS (
  SELECT DISTINCT fecha_pos, almacen_pos, TRY_CAST(terminal AS BIGINT) AS till, TRY_CAST(transaccion AS BIGINT) AS txn,
         CASE WHEN numero_cliente = '999999999999' THEN '222222222222' ELSE LTRIM(numero_cliente, '0') END AS customer
  FROM pos_payments
), invoiced AS (
  SELECT * FROM p
  WHERE right('0000' || almacen_pos, 3) IN (SELECT numero FROM stores)
    AND EXISTS (SELECT 1 FROM fiscal_serials f WHERE f.fecha_pos = p.fecha_pos AND f.almacen_pos = p.almacen_pos
                AND TRY_CAST(f.nro_terminal AS BIGINT) = p.till AND TRY_CAST(f.nro_transaccion AS BIGINT) = p.txn)
), l AS (
  SELECT fecha_pos, almacen_pos, TRY_CAST(term AS BIGINT) AS till, TRY_CAST(trx AS BIGINT) AS txn,
         SUM(neto) FILTER (codigo <> '108046853797') AS base, SUM(iva) FILTER (codigo <> '108046853797') AS vat,
         SUM(neto) FILTER (codigo = '108046853797') AS bag
  FROM pos_lines GROUP BY ALL
)
SELECT left(fecha_pos, 4) AS year, customer, COUNT(*) AS invoices,
       CAST(COALESCE(SUM(base), 0) AS DECIMAL(28,4)) AS taxable_base, CAST(COALESCE(SUM(vat), 0) AS DECIMAL(28,4)) AS vat,
       CAST(COALESCE(SUM(bag), 0) AS DECIMAL(28,4)) AS bag_tax
FROM invoiced LEFT JOIN l USING (fecha_pos, almacen_pos, till, txn) GROUP BY ALL"""

UNKNOWN_PRODUCT_SUGGESTIONS_SQL = """
WITH catalogue AS (SELECT prd_code, upper(rtrim(prd_code, ' ')) AS known FROM products),
     sold AS (SELECT DISTINCT codigo, upper(rtrim(codigo, ' ')) AS written FROM pos_lines)
SELECT codigo, coalesce(list(prd_code ORDER BY prd_code) FILTER (prd_code IS NOT NULL), []) AS candidates
FROM sold LEFT JOIN catalogue ON levenshtein(written, known) = 1
WHERE written NOT IN (SELECT known FROM catalogue)
GROUP BY codigo
"""

NUMBERING_AUTHORISATION_CONFLICTS_SQL = """
WITH authorisation AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT DISTINCT prefijo, resolucion, rango_ini::BIGINT AS lo, rango_fin::BIGINT AS hi,
               fecha_ini::DATE AS since, fecha_fin::DATE AS until FROM fiscal_serials))
SELECT a.prefijo, least(a.resolucion, b.resolucion) AS resolucion_1, greatest(a.resolucion, b.resolucion) AS resolucion_2,
       greatest(a.lo, b.lo) AS first_number, least(a.hi, b.hi) AS last_number,
       greatest(a.since, b.since) AS first_day, least(a.until, b.until) AS last_day
FROM authorisation a JOIN authorisation b ON a.prefijo = b.prefijo AND a.id < b.id
WHERE greatest(a.lo, b.lo) <= least(a.hi, b.hi) AND greatest(a.since, b.since) <= least(a.until, b.until)
"""

BY_QUERY = {
    "unknown_product_suggestions": UNKNOWN_PRODUCT_SUGGESTIONS_SQL,
    "numbering_authorisation_conflicts": NUMBERING_AUTHORISATION_CONFLICTS_SQL,
    "payment_code_mapping": PAYMENT_CODE_MAPPING_SQL,
    "customer_eligibility": CUSTOMER_ELIGIBILITY_SQL,
    "customer_registry_union": CUSTOMER_REGISTRY_UNION_SQL,
    "unknown_tender_codes": UNKNOWN_TENDER_CODES_SQL,
    "unmapped_payment_methods": UNMAPPED_PAYMENT_METHODS_SQL,
    "unknown_product_codes": UNKNOWN_PRODUCT_CODES_SQL,
    "unknown_store_sales": UNKNOWN_STORE_SALES_SQL,
    "daily_store_sales": DAILY_STORE_SALES_SQL,
    "vat_by_rate_daily": VAT_BY_RATE_DAILY_SQL,
    "mandate_sales_daily": MANDATE_SALES_DAILY_SQL,
    "bag_tax_monthly": BAG_TAX_MONTHLY_SQL,
    "vat_free_day_sales": VAT_FREE_DAY_SALES_SQL,
    "tender_mix_daily": TENDER_MIX_DAILY_SQL,
    "payment_line_mismatch": PAYMENT_LINE_MISMATCH_SQL,
    "sales_without_fiscal_serial": SALES_WITHOUT_FISCAL_SERIAL_SQL,
    "duplicate_fiscal_serials": DUPLICATE_FISCAL_SERIALS_SQL,
    "fiscal_serial_gaps": FISCAL_SERIAL_GAPS_SQL,
    "fiscal_serial_out_of_range": FISCAL_SERIAL_OUT_OF_RANGE_SQL,
    "reversal_summary": REVERSAL_SUMMARY_SQL,
    "top_products_by_store": TOP_PRODUCTS_BY_STORE_SQL,
    "hourly_sales_profile": HOURLY_SALES_PROFILE_SQL,
    "basket_size_histogram": BASKET_SIZE_HISTOGRAM_SQL,
    "customer_purchase_summary": CUSTOMER_PURCHASE_SUMMARY_SQL,
    "generic_consumer_share": GENERIC_CONSUMER_SHARE_SQL,
    "instalment_credit_summary": INSTALMENT_CREDIT_SUMMARY_SQL,
    "eligible_sales_share": ELIGIBLE_SALES_SHARE_SQL,
    "business_date_mismatch": BUSINESS_DATE_MISMATCH_SQL,
    "discount_by_family": DISCOUNT_BY_FAMILY_SQL,
    "numbering_range_outlook": NUMBERING_RANGE_OUTLOOK_SQL,
    "customer_tax_report": CUSTOMER_TAX_REPORT_SQL,
}
