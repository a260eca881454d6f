-- 2022 sales order value per territory including all its descendants, in tree order.
WITH t AS (SELECT * FROM group_tree WHERE tree_type = 'Territory'),
own AS (
  SELECT territory, SUM(base_net_total) AS v FROM trade_headers
  WHERE doc_type = 'Sales Order' AND docstatus = 1
    AND transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
  GROUP BY territory
)
SELECT a.name, a.parent,
  (SELECT COUNT(*) FROM t p WHERE p.lft < a.lft AND p.rgt > a.rgt)::INTEGER AS depth,
  a.lft,
  COALESCE((SELECT SUM(o.v) FROM t d JOIN own o ON o.territory = d.name WHERE d.lft BETWEEN a.lft AND a.rgt), 0)::DOUBLE AS value
FROM t a
