WITH q AS (
  SELECT h.company, l.item_group, year(h.posting_date - INTERVAL 3 MONTH) AS fiscal_year,
    CASE WHEN month(h.posting_date) >= 4 THEN (month(h.posting_date) - 1) // 3 ELSE 4 END AS quarter,
    COALESCE(SUM(l.stock_qty), 0)::DOUBLE AS qty, COALESCE(SUM(l.base_net_amount), 0)::DOUBLE AS amount
  FROM trade_lines l JOIN trade_headers h ON h.name = l.parent
  WHERE h.doc_type = 'Sales Invoice' AND h.docstatus = 1 AND h.posting_date IS NOT NULL GROUP BY ALL
)
SELECT a.company, a.item_group, a.fiscal_year::INT AS fiscal_year, a.quarter::INT AS quarter, a.qty, a.amount, b.amount AS previous_amount
FROM q a LEFT JOIN q b ON b.company = a.company AND b.item_group IS NOT DISTINCT FROM a.item_group
  AND b.quarter = a.quarter AND b.fiscal_year = a.fiscal_year - 1
