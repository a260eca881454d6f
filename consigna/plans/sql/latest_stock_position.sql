-- Current stock per barcode and warehouse from the newest day and extract of each pair.
WITH rows AS (SELECT DISTINCT * FROM stock_snapshots WHERE barcode IS NOT NULL),
newest AS (
  SELECT barcode, warehouse_name, MAX(last_change_date) AS d FROM rows GROUP BY 1, 2
), newest_extract AS (
  SELECT r.barcode, r.warehouse_name, r.last_change_date AS d, MAX(r.extract_date) AS e
  FROM rows r JOIN newest n ON n.barcode = r.barcode AND n.warehouse_name = r.warehouse_name AND n.d = r.last_change_date
  GROUP BY 1, 2, 3
)
SELECT r.barcode, r.warehouse_name, MIN(r.last_change_date) AS as_of, SUM(r.quantity)::BIGINT AS quantity,
  SUM(r.quantity_full)::BIGINT AS quantity_full
FROM rows r JOIN newest_extract n ON n.barcode = r.barcode AND n.warehouse_name = r.warehouse_name
  AND n.d = r.last_change_date AND n.e = r.extract_date
GROUP BY 1, 2
