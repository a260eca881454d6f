-- Monthly sale revenue, commission, payout, units and logistics cost over 2022.
WITH periods AS (
  SELECT d::DATE AS period_start, (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS period_end
  FROM generate_series(DATE '2022-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) t(d)
), lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines
)
SELECT p.period_start,
  COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Продажа' THEN l.retail_price_withdisc_rub END), 0)::DOUBLE AS sales_amount,
  COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Продажа' THEN l.retail_commission END), 0)::DOUBLE AS amount_commission_wb,
  COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Продажа' THEN l.for_pay END), 0)::DOUBLE AS supplier_remuneration,
  COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Продажа' THEN l.quantity END), 0)::BIGINT AS total_qty,
  COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Логистика' THEN l.delivery_rub END), 0)::DOUBLE AS amount_logistics
FROM periods p
LEFT JOIN lines l ON l.sale_dt >= p.period_start::TIMESTAMP AND l.sale_dt <= p.period_end::TIMESTAMP
GROUP BY p.period_start
