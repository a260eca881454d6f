-- Quarterly quantity and amount of submitted 2022 sales invoices per item, with totals.
WITH f AS (
  SELECT l.item_code, l.item_name, l.stock_qty, l.base_net_amount, h.posting_date AS d
  FROM trade_headers h JOIN trade_lines l ON l.parent = h.name
  WHERE h.doc_type = 'Sales Invoice' AND h.docstatus = 1 AND h.company = 'ТК Северная Торговля'
    AND h.posting_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
)
SELECT item_code, MIN(item_name) AS item_name,
  SUM(stock_qty) FILTER (WHERE d BETWEEN DATE '2022-01-01' AND DATE '2022-03-31')::DOUBLE AS qty_q1,
  SUM(base_net_amount) FILTER (WHERE d BETWEEN DATE '2022-01-01' AND DATE '2022-03-31')::DOUBLE AS amt_q1,
  SUM(stock_qty) FILTER (WHERE d BETWEEN DATE '2022-04-01' AND DATE '2022-06-30')::DOUBLE AS qty_q2,
  SUM(base_net_amount) FILTER (WHERE d BETWEEN DATE '2022-04-01' AND DATE '2022-06-30')::DOUBLE AS amt_q2,
  SUM(stock_qty) FILTER (WHERE d BETWEEN DATE '2022-07-01' AND DATE '2022-09-30')::DOUBLE AS qty_q3,
  SUM(base_net_amount) FILTER (WHERE d BETWEEN DATE '2022-07-01' AND DATE '2022-09-30')::DOUBLE AS amt_q3,
  SUM(stock_qty) FILTER (WHERE d BETWEEN DATE '2022-10-01' AND DATE '2022-12-31')::DOUBLE AS qty_q4,
  SUM(base_net_amount) FILTER (WHERE d BETWEEN DATE '2022-10-01' AND DATE '2022-12-31')::DOUBLE AS amt_q4,
  SUM(stock_qty)::DOUBLE AS total_qty, SUM(base_net_amount)::DOUBLE AS total_amount
FROM f GROUP BY item_code
