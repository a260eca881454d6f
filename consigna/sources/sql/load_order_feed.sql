-- Stored orders after a load: the latest state of every order line, a cancellation winning a tie.
SELECT odid, last_change_date_and_time, date, nm_id, is_cancel, CASE WHEN is_cancel THEN cancel_dt END AS cancel_dt,
  total_price FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY odid ORDER BY last_change_date_and_time DESC, is_cancel DESC) AS rn
  FROM order_feed) WHERE rn = 1
