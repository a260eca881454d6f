-- Item code and name of every settlement line by exact barcode, '0' where unknown.
WITH lines AS (SELECT DISTINCT ON (rrd_id) rrd_id, barcode FROM settlement_lines),
item_of AS (
  SELECT barcode, MIN(parent) AS item_code FROM item_barcodes WHERE trim(barcode) <> '' GROUP BY barcode
), names AS (SELECT item_code, MIN(item_name) AS item_name FROM catalog_items GROUP BY item_code)
SELECT l.rrd_id, l.barcode, COALESCE(b.item_code, '0') AS item_code, COALESCE(n.item_name, '0') AS item_name
FROM lines l LEFT JOIN item_of b ON b.barcode = l.barcode LEFT JOIN names n ON n.item_code = b.item_code
