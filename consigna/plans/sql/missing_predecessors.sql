-- Non-commission, non-return sales invoice lines lacking a required order or delivery link.
WITH x AS (
  SELECT h.name AS invoice, l.name AS line, l.sales_order, l.delivery_note, h.is_pos, h.update_stock
  FROM trade_lines l JOIN trade_headers h ON h.name = l.parent
  WHERE h.doc_type = 'Sales Invoice' AND NOT h.is_return AND COALESCE(h.agreement_type, '') <> 'Commission'
)
SELECT invoice, line, 'order' AS rule FROM x
WHERE (sales_order IS NULL OR trim(sales_order) = '') AND NOT COALESCE(is_pos, FALSE)
UNION ALL
SELECT invoice, line, 'delivery' AS rule FROM x
WHERE (delivery_note IS NULL OR trim(delivery_note) = '') AND NOT COALESCE(update_stock, FALSE)
