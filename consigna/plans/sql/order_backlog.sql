-- Per sales order line: quantity left to procure, and whether it can still be delivered or billed.
WITH x AS (
  SELECT l.*, h.docstatus, h.status AS order_status, h.per_billed, h.skip_delivery_note,
    h.docstatus = 1 AND h.status NOT IN ('Closed', 'On Hold') AS live
  FROM trade_lines l JOIN trade_headers h ON h.name = l.parent WHERE h.doc_type = 'Sales Order'
)
SELECT name AS line, parent AS sales_order, item_code,
  (CASE WHEN conversion_factor = 0 THEN NULL
        WHEN (stock_qty - COALESCE(ordered_qty, 0)) / conversion_factor > 0 THEN (stock_qty - COALESCE(ordered_qty, 0)) / conversion_factor
        ELSE 0 END)::DOUBLE AS to_procure,
  COALESCE(live AND qty > COALESCE(delivered_qty, 0) AND NOT COALESCE(delivered_by_supplier, FALSE)
           AND NOT COALESCE(skip_delivery_note, FALSE), FALSE) AS deliverable,
  COALESCE(live AND per_billed < 99.99, FALSE) AS billable
FROM x
