-- Sold and returned units per article and month of sale, and the returned share of sold units.
WITH lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines WHERE supplier_oper_name IN ('Продажа', 'Возврат')
), k AS (
  SELECT COALESCE(split_part(sa_name, '/', 1), 'unknown') AS article,
         date_trunc('month', sale_dt::DATE)::DATE AS month, supplier_oper_name, quantity
  FROM lines
), agg AS (
  SELECT article, month,
    COALESCE(SUM(quantity) FILTER (WHERE supplier_oper_name = 'Продажа'), 0)::BIGINT AS sold_units,
    COALESCE(SUM(quantity) FILTER (WHERE supplier_oper_name = 'Возврат'), 0)::BIGINT AS returned_units
  FROM k GROUP BY article, month
)
SELECT article, month, sold_units, returned_units,
  CASE WHEN sold_units <> 0 THEN returned_units::DOUBLE / sold_units END AS return_rate
FROM agg
