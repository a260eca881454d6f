WITH o AS (
  SELECT DISTINCT ON (odid) odid, date, is_cancel FROM order_feed ORDER BY odid, last_change_date_and_time DESC, is_cancel DESC
), s AS (
  SELECT DISTINCT ON (sale_id) * FROM sale_feed ORDER BY sale_id, last_change_date_and_time DESC, is_storno DESC
), counted AS (
  SELECT * FROM s WHERE is_storno <> 1 AND odid IS NOT NULL
)
SELECT odid, CASE WHEN odid IN (SELECT odid FROM counted WHERE sale_id LIKE 'R%') THEN 'returned'
    WHEN odid IN (SELECT odid FROM counted) THEN 'sold' WHEN is_cancel THEN 'cancelled' ELSE 'open' END AS outcome,
  o.date AS order_time, (SELECT MIN(date) FROM counted c WHERE c.odid = k.odid AND sale_id NOT LIKE 'R%') AS first_sale_time,
  COALESCE((SELECT SUM(for_pay) FROM counted c WHERE c.odid = k.odid), 0)::DOUBLE AS payout
FROM (SELECT odid FROM o UNION SELECT odid FROM counted) k LEFT JOIN o USING (odid)
