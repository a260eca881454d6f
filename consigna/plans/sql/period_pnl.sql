-- Monthly profit and loss over 2022 with first-day snapshot storage and per-line cost of goods.
WITH periods AS (
  SELECT d::DATE AS period_start, (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS period_end,
         strftime(d, '%b %Y') AS label
  FROM generate_series(DATE '2022-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) t(d)
), lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines
), item_of AS (
  SELECT barcode, MIN(parent) AS item_code FROM item_barcodes WHERE trim(barcode) <> '' GROUP BY barcode
), sales AS (
  SELECT p.period_start,
    COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Продажа' THEN l.retail_price_withdisc_rub END), 0)::DOUBLE AS s,
    COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Продажа' THEN l.retail_commission END), 0)::DOUBLE AS com,
    COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Продажа' THEN l.for_pay END), 0)::DOUBLE AS pay,
    COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Продажа' THEN l.quantity END), 0)::BIGINT AS qty,
    COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Логистика' THEN l.delivery_rub END), 0)::DOUBLE AS logi,
    COALESCE(SUM(CASE WHEN l.supplier_oper_name = 'Продажа' THEN
      COALESCE((SELECT AVG(v.valuation_rate::DOUBLE) FROM valuation_ledger v
                WHERE v.item_code = b.item_code AND v.warehouse = 'Основной - СТ'
                  AND v.company = 'ТК Северная Торговля'
                  AND v.creation BETWEEN p.period_start::TIMESTAMP AND p.period_end::TIMESTAMP
                  AND v.modified BETWEEN p.period_start::TIMESTAMP AND p.period_end::TIMESTAMP), 0) END), 0)::DOUBLE AS pur
  FROM periods p
  LEFT JOIN lines l ON l.sale_dt >= p.period_start::TIMESTAMP AND l.sale_dt <= p.period_end::TIMESTAMP
  LEFT JOIN item_of b ON b.barcode = l.barcode
  GROUP BY p.period_start
), newest AS (
  SELECT last_change_date, MAX(extract_date) AS extract_date FROM stock_snapshots GROUP BY 1
), stock AS (
  SELECT DISTINCT s.* FROM stock_snapshots s JOIN newest n USING (last_change_date, extract_date)
), tariff AS (
  SELECT subject, CASE WHEN COUNT(*) = 1 THEN MIN(cost_storage) END AS rate FROM subject_tariffs GROUP BY subject
), storage AS (
  SELECT p.period_start, COALESCE(SUM(s.quantity_full * COALESCE(t.rate::DOUBLE, 0.03)), 0)::DOUBLE AS st
  FROM periods p LEFT JOIN stock s ON s.last_change_date = p.period_start
  LEFT JOIN tariff t ON t.subject = s.subject
  GROUP BY p.period_start
), m AS (
  SELECT p.period_start, p.label, s.s, s.com, s.logi, g.st, s.pay, s.s - s.com - s.logi - g.st AS calc,
         s.pur, s.pay - s.pur AS np, s.s - s.com - s.logi - g.st - s.pur AS cnp, s.qty
  FROM periods p JOIN sales s USING (period_start) JOIN storage g USING (period_start)
)
SELECT period_start, label,
  s AS sales_amount, com AS amount_commission_wb, CASE WHEN s = 0 THEN com ELSE com / s END AS commission_percent_wb,
  logi AS amount_logistics, CASE WHEN s = 0 THEN logi ELSE logi / s END AS logistics_percent_wb,
  st AS cost_storage, CASE WHEN s = 0 THEN st ELSE st / s END AS storage_percent_wb,
  pay AS supplier_remuneration, calc AS calculated_supplier_remuneration,
  pur AS amount_purchases, CASE WHEN s = 0 THEN pur ELSE pur / s END AS purchase_percent,
  np AS net_profit, CASE WHEN s = 0 THEN np ELSE np / s END AS net_profit_percent,
  cnp AS calculated_net_profit, CASE WHEN s = 0 THEN cnp ELSE cnp / s END AS calculated_net_profit_percent,
  qty AS total_qty
FROM m
