-- Mean valuation rate of every ledger item in every month of 2022 (0 without qualifying rows).
WITH periods AS (
  SELECT d::DATE AS period_start, (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS period_end
  FROM generate_series(DATE '2022-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) t(d)
), items AS (SELECT DISTINCT item_code FROM valuation_ledger)
SELECT i.item_code, p.period_start,
  COALESCE((SELECT AVG(v.valuation_rate::DOUBLE) FROM valuation_ledger v
            WHERE v.item_code = i.item_code AND v.warehouse = 'Основной - СТ'
              AND v.company = 'ТК Северная Торговля'
              AND v.creation BETWEEN p.period_start::TIMESTAMP AND p.period_end::TIMESTAMP
              AND v.modified BETWEEN p.period_start::TIMESTAMP AND p.period_end::TIMESTAMP), 0)::DOUBLE AS avg_cost
FROM items i CROSS JOIN periods p
