-- Share of order lines (latest state) cancelled, per subject and month of order.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY odid ORDER BY last_change_date_and_time DESC, is_cancel DESC) AS rn
    FROM order_feed) WHERE rn = 1
)
SELECT subject, date_trunc('month', date)::DATE AS month, COUNT(*)::BIGINT AS orders,
  COUNT(*) FILTER (WHERE is_cancel)::BIGINT AS cancelled,
  (COUNT(*) FILTER (WHERE is_cancel) / COUNT(*))::DOUBLE AS rate
FROM latest GROUP BY 1, 2
