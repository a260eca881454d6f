-- 2022 sales order trend by customer: a subtotal row per customer, then its rows per item.
WITH f AS (
  SELECT h.customer, l.item_code, l.stock_qty, l.base_net_amount
  FROM trade_headers h JOIN trade_lines l ON l.parent = h.name
  WHERE h.doc_type = 'Sales Order' AND h.docstatus = 1 AND h.company = 'ТК Северная Торговля'
    AND h.status <> 'Closed' AND h.transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
)
SELECT customer, NULL::VARCHAR AS item_code, SUM(stock_qty)::DOUBLE AS qty, SUM(base_net_amount)::DOUBLE AS amount
FROM f GROUP BY customer
UNION ALL
SELECT customer, item_code, SUM(stock_qty)::DOUBLE, SUM(base_net_amount)::DOUBLE FROM f GROUP BY customer, item_code
