-- What is left of every consigned order line on 2023-12-31, oldest lots used first.
WITH l AS (
  SELECT l.*, h.doc_type, h.is_return, h.customer, h.transaction_date FROM trade_lines l JOIN trade_headers h ON h.name = l.parent
  WHERE h.docstatus = 1 AND h.agreement_type = 'Commission' AND h.transaction_date <= DATE '2023-12-31'
), used AS (
  SELECT item_code, GREATEST(0, COALESCE(SUM(qty) FILTER (doc_type = 'Commission Agent Report'), 0)
    + abs(COALESCE(SUM(qty) FILTER (doc_type = 'Delivery Note' AND is_return), 0)) - COALESCE(SUM(qty) FILTER (doc_type = 'Sales Order' AND qty < 0), 0)) AS u
  FROM l GROUP BY 1
), lot AS (
  SELECT *, SUM(qty) OVER (PARTITION BY item_code ORDER BY transaction_date, parent, idx, name ROWS UNBOUNDED PRECEDING) AS upto
  FROM l WHERE doc_type = 'Sales Order' AND qty > 0
), rest AS (
  SELECT lot.*, LEAST(qty, GREATEST(upto - u, 0))::DOUBLE AS r FROM lot JOIN used USING (item_code)
)
SELECT name AS line, parent AS sales_order, item_code, customer, qty::DOUBLE AS qty, r AS remaining_qty, base_amount::DOUBLE * r / qty::DOUBLE AS remaining_value,
  (DATE '2023-12-31' - transaction_date)::INT AS age_days
FROM rest
