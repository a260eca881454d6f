-- Monthly storage charged in submitted commission statements lying wholly inside the month, 2022.
WITH periods AS (
  SELECT d::DATE AS period_start, (d + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS period_end
  FROM generate_series(DATE '2022-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) t(d)
)
SELECT p.period_start, COALESCE(SUM(COALESCE(h.amount_storage, 0)), 0)::DOUBLE AS cost_storage
FROM periods p
LEFT JOIN trade_headers h ON h.doc_type = 'Commission Agent Report' AND h.docstatus = 1
  AND h.agreement_type = 'Commission'
  AND h.start_date BETWEEN p.period_start AND p.period_end
  AND h.end_date BETWEEN p.period_start AND p.period_end
GROUP BY p.period_start
