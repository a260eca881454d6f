-- Monthly net profit per normalised brand over 2022: payout less logistics less cost of goods
-- (sale units times the month's average item cost), with sale times over whole days.
WITH periods AS (
  SELECT d::DATE AS period_start, (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS period_end
  FROM generate_series(DATE '2022-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) t(d)
), lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines
  WHERE supplier_oper_name IN ('Продажа', 'Логистика')
    AND sale_dt >= TIMESTAMP '2022-01-01 00:00:00' AND sale_dt < TIMESTAMP '2023-01-01 00:00:00'
), item_of AS (
  SELECT barcode, MIN(parent) AS item_code FROM item_barcodes
  WHERE trim(barcode) <> '' AND parent IS NOT NULL GROUP BY barcode
), cost AS (
  SELECT p.period_start, v.item_code, AVG(v.valuation_rate::DOUBLE) AS avg_cost
  FROM periods p JOIN valuation_ledger v
    ON v.creation BETWEEN p.period_start::TIMESTAMP AND p.period_end::TIMESTAMP
   AND v.modified BETWEEN p.period_start::TIMESTAMP AND p.period_end::TIMESTAMP
  WHERE v.warehouse = 'Основной - СТ' AND v.company = 'ТК Северная Торговля'
  GROUP BY 1, 2
), tagged AS (
  SELECT p.period_start, lower(trim(replace(l.brand_name, chr(160), ' '))) AS brand, l.*,
         COALESCE(c.avg_cost, 0) AS unit_cost
  FROM lines l
  JOIN periods p ON l.sale_dt::DATE BETWEEN p.period_start AND p.period_end
  LEFT JOIN item_of b ON b.barcode = l.barcode
  LEFT JOIN cost c ON c.item_code = b.item_code AND c.period_start = p.period_start
), per AS (
  SELECT period_start, brand,
    COALESCE(SUM(retail_price_withdisc_rub) FILTER (WHERE supplier_oper_name = 'Продажа'), 0)::DOUBLE AS revenue,
    COALESCE(SUM(for_pay) FILTER (WHERE supplier_oper_name = 'Продажа'), 0)::DOUBLE AS payout,
    COALESCE(SUM(delivery_rub) FILTER (WHERE supplier_oper_name = 'Логистика'), 0)::DOUBLE AS logistics,
    COALESCE(SUM(quantity * unit_cost) FILTER (WHERE supplier_oper_name = 'Продажа'), 0)::DOUBLE AS cost_of_goods
  FROM tagged GROUP BY 1, 2
)
SELECT period_start AS month, brand, revenue, payout, logistics, cost_of_goods,
  payout - logistics - cost_of_goods AS net_profit,
  CASE WHEN revenue <> 0 THEN (payout - logistics - cost_of_goods) / revenue END AS margin
FROM per
