-- Days of stock left per barcode on 2023-12-31 from the current position and the sale units of the
-- 28 days ending that day.
WITH rows AS (
  SELECT DISTINCT * FROM stock_snapshots
  WHERE barcode IS NOT NULL AND trim(barcode) <> '' AND last_change_date <= DATE '2023-12-31'
), newest AS (
  SELECT barcode, warehouse_name, MAX(last_change_date) AS d FROM rows GROUP BY 1, 2
), newest_extract AS (
  SELECT r.barcode, r.warehouse_name, r.last_change_date AS d, MAX(r.extract_date) AS e
  FROM rows r JOIN newest n ON n.barcode = r.barcode AND n.warehouse_name = r.warehouse_name AND n.d = r.last_change_date
  GROUP BY 1, 2, 3
), held AS (
  SELECT r.barcode, SUM(r.quantity) AS stock_units
  FROM rows r JOIN newest_extract n ON n.barcode = r.barcode AND n.warehouse_name = r.warehouse_name
    AND n.d = r.last_change_date AND n.e = r.extract_date
  GROUP BY 1
), sold AS (
  SELECT barcode, SUM(quantity) AS sold_units
  FROM (SELECT DISTINCT ON (rrd_id) * FROM settlement_lines
        WHERE supplier_oper_name = 'Продажа' AND trim(barcode) <> ''
          AND sale_dt >= TIMESTAMP '2023-12-04 00:00:00' AND sale_dt < TIMESTAMP '2024-01-01 00:00:00')
  GROUP BY 1
), j AS (
  SELECT COALESCE(h.barcode, s.barcode) AS barcode, COALESCE(h.stock_units, 0)::BIGINT AS stock_units,
         COALESCE(s.sold_units, 0)::BIGINT AS sold_units
  FROM held h FULL OUTER JOIN sold s ON s.barcode = h.barcode
)
SELECT barcode, stock_units, sold_units, sold_units / 28.0 AS daily_units,
  CASE WHEN sold_units > 0 THEN stock_units / (sold_units / 28.0) END AS cover_days
FROM j
