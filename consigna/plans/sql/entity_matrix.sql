-- Net value of submitted 2022 sales orders per customer and month, with a total.
SELECT customer,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 1), 0)::DOUBLE AS m01,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 2), 0)::DOUBLE AS m02,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 3), 0)::DOUBLE AS m03,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 4), 0)::DOUBLE AS m04,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 5), 0)::DOUBLE AS m05,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 6), 0)::DOUBLE AS m06,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 7), 0)::DOUBLE AS m07,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 8), 0)::DOUBLE AS m08,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 9), 0)::DOUBLE AS m09,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 10), 0)::DOUBLE AS m10,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 11), 0)::DOUBLE AS m11,
  COALESCE(SUM(base_net_total) FILTER (WHERE month(transaction_date) = 12), 0)::DOUBLE AS m12,
  COALESCE(SUM(base_net_total), 0)::DOUBLE AS total
FROM trade_headers
WHERE doc_type = 'Sales Order' AND docstatus = 1 AND company = 'ТК Северная Торговля'
  AND transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
GROUP BY customer
