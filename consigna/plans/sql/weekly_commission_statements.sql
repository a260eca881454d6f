-- Statement lines of every Monday-to-Sunday week: settlement lines except logistics and returns.
SELECT date_trunc('week', rr_dt)::DATE AS week_start, rrd_id, barcode, quantity AS qty,
  retail_amount::DOUBLE AS rate, retail_commission::DOUBLE AS award
FROM (SELECT DISTINCT ON (rrd_id) * FROM settlement_lines)
WHERE supplier_oper_name IS NULL OR supplier_oper_name NOT IN ('Логистика', 'Возврат')
