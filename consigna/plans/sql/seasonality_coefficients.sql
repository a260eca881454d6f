-- Per sold barcode: units in August 2022 (a) and July 2022 (b), and a / b (1 when either is 0).
WITH lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines
  WHERE supplier_oper_name = 'Продажа' AND barcode IS NOT NULL AND trim(barcode) <> ''
), u AS (
  SELECT barcode,
    COALESCE(SUM(quantity) FILTER (WHERE sale_dt >= TIMESTAMP '2022-08-01' AND sale_dt <= TIMESTAMP '2022-08-31'), 0)::BIGINT AS units_a,
    COALESCE(SUM(quantity) FILTER (WHERE sale_dt >= TIMESTAMP '2022-07-01' AND sale_dt <= TIMESTAMP '2022-07-31'), 0)::BIGINT AS units_b
  FROM lines GROUP BY barcode
)
SELECT barcode, units_a, units_b,
  CASE WHEN units_a = 0 OR units_b = 0 THEN 1.0 ELSE units_a / units_b END::DOUBLE AS coefficient
FROM u
