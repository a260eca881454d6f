-- Stored sales after a load: the newest version of every sale, a reversal winning a tie.
SELECT sale_id, last_change_date, last_change_date_and_time, nm_id, barcode, for_pay, is_storno, quantity FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY last_change_date_and_time DESC, is_storno DESC) AS rn
  FROM sale_feed) WHERE rn = 1
