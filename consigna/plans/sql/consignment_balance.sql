-- Per item handed to the commission agent up to 2023-06-30: handed, reported sold, proceeds, returned, remaining.
WITH h AS (
  SELECT * FROM trade_headers
  WHERE docstatus = 1 AND agreement_type = 'Commission' AND transaction_date <= DATE '2023-06-30'
), so AS (
  SELECT l.item_code, MIN(h.customer) AS customer, MIN(l.item_name) AS item_name, MIN(l.uom) AS stock_uom,
         SUM(l.qty) AS handed_qty
  FROM h JOIN trade_lines l ON l.parent = h.name WHERE h.doc_type = 'Sales Order' GROUP BY l.item_code
), car AS (
  SELECT l.item_code, SUM(l.qty) AS sales_qty, SUM(l.amount) - SUM(COALESCE(l.award, 0)) AS sales_amount
  FROM h JOIN trade_lines l ON l.parent = h.name WHERE h.doc_type = 'Commission Agent Report' GROUP BY l.item_code
), dn AS (
  SELECT l.item_code, SUM(l.qty) AS return_qty, abs(SUM(l.qty)) AS abs_qty
  FROM h JOIN trade_lines l ON l.parent = h.name WHERE h.doc_type = 'Delivery Note' AND h.is_return GROUP BY l.item_code
)
SELECT so.item_code, so.customer, so.item_name, so.stock_uom, so.handed_qty::DOUBLE AS handed_qty,
  COALESCE(car.sales_qty, 0)::DOUBLE AS sales_qty, COALESCE(car.sales_amount, 0)::DOUBLE AS sales_amount,
  COALESCE(dn.return_qty, 0)::DOUBLE AS return_qty,
  (so.handed_qty - COALESCE(car.sales_qty, 0) - COALESCE(dn.return_qty, 0))::DOUBLE AS remainder_qty,
  (so.handed_qty - COALESCE(car.sales_qty, 0) - COALESCE(dn.abs_qty, 0))::DOUBLE AS corrected_remainder
FROM so LEFT JOIN car USING (item_code) LEFT JOIN dn USING (item_code)
