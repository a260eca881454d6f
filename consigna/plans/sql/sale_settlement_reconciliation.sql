-- Units per barcode and month: sales feed (latest version, sales only) against settled SALE lines.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY last_change_date_and_time DESC, is_storno DESC) AS rn
    FROM sale_feed) WHERE rn = 1
), feed AS (
  SELECT barcode, date_trunc('month', date)::DATE AS month, SUM(quantity) AS feed_units
  FROM latest WHERE sale_id LIKE 'S%' AND is_storno = 0 AND barcode IS NOT NULL GROUP BY 1, 2
), settled AS (
  SELECT barcode, date_trunc('month', sale_dt)::DATE AS month, SUM(quantity) AS settled_units
  FROM (SELECT DISTINCT ON (rrd_id) * FROM settlement_lines WHERE supplier_oper_name = 'Продажа')
  WHERE barcode IS NOT NULL GROUP BY 1, 2
)
SELECT barcode, month, COALESCE(feed_units, 0)::BIGINT AS feed_units, COALESCE(settled_units, 0)::BIGINT AS settled_units,
  (COALESCE(feed_units, 0) - COALESCE(settled_units, 0))::BIGINT AS diff
FROM feed FULL JOIN settled USING (barcode, month)
