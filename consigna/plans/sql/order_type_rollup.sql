-- 2022 sales order value per order type under the root 'Order Types'.
WITH types AS (
  SELECT DISTINCT order_type AS name FROM trade_headers
  WHERE doc_type = 'Sales Order' AND order_type IS NOT NULL AND trim(order_type) <> ''
), v AS (
  SELECT order_type, SUM(base_net_total) AS v FROM trade_headers
  WHERE doc_type = 'Sales Order' AND docstatus = 1
    AND transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
  GROUP BY order_type
), rows AS (
  SELECT t.name, 'Order Types' AS parent, COALESCE(v.v, 0)::DOUBLE AS value FROM types t LEFT JOIN v ON v.order_type = t.name
)
SELECT 'Order Types' AS name, NULL::VARCHAR AS parent, COALESCE(SUM(value), 0)::DOUBLE AS value FROM rows
UNION ALL SELECT * FROM rows
