-- Commission statements that are closed or billed by submitted sales invoices, with those invoices.
WITH billed AS (
  SELECT l.sales_order AS statement, list_sort(list(DISTINCT i.name)) AS invoices
  FROM trade_lines l JOIN trade_headers i ON i.name = l.parent
  WHERE i.doc_type = 'Sales Invoice' AND i.docstatus = 1 GROUP BY l.sales_order
)
SELECT s.name AS statement, COALESCE(s.status = 'Closed', FALSE) AS closed,
  COALESCE(b.invoices, []::VARCHAR[]) AS invoices
FROM trade_headers s LEFT JOIN billed b ON b.statement = s.name
WHERE s.doc_type = 'Commission Agent Report' AND (s.status = 'Closed' OR b.statement IS NOT NULL)
