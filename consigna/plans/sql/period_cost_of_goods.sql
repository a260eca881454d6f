-- Monthly cost of goods sold over 2022 from each month's average item cost.
WITH periods AS (
  SELECT d::DATE AS period_start, (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS period_end
  FROM generate_series(DATE '2022-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) t(d)
), lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines WHERE supplier_oper_name = 'Продажа'
), item_of AS (
  SELECT barcode, MIN(parent) AS item_code FROM item_barcodes WHERE trim(barcode) <> '' GROUP BY barcode
), costed AS (
  SELECT p.period_start, l.quantity,
    COALESCE((SELECT AVG(v.valuation_rate::DOUBLE) FROM valuation_ledger v
              WHERE v.item_code = b.item_code AND v.warehouse = 'Основной - СТ'
                AND v.company = 'ТК Северная Торговля'
                AND v.creation BETWEEN p.period_start::TIMESTAMP AND p.period_end::TIMESTAMP
                AND v.modified BETWEEN p.period_start::TIMESTAMP AND p.period_end::TIMESTAMP), 0) AS cost
  FROM periods p
  JOIN lines l ON l.sale_dt >= p.period_start::TIMESTAMP AND l.sale_dt <= p.period_end::TIMESTAMP
  LEFT JOIN item_of b ON b.barcode = l.barcode
)
SELECT p.period_start,
  COALESCE(SUM(c.cost), 0)::DOUBLE AS amount_purchases,
  COALESCE(SUM(c.cost * c.quantity), 0)::DOUBLE AS corrected_purchases
FROM periods p LEFT JOIN costed c USING (period_start)
GROUP BY p.period_start
