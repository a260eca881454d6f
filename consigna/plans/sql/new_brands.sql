-- Brand names of new variants missing from the catalogue's brands.
WITH lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines
  WHERE barcode IS NOT NULL AND trim(barcode) <> '' AND sa_name IS NOT NULL
), first AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY barcode ORDER BY rr_dt, rrd_id) AS rn FROM lines
    WHERE barcode NOT IN (SELECT barcode FROM item_barcodes WHERE barcode IS NOT NULL)) WHERE rn = 1
), v AS (
  SELECT barcode, rr_dt, rrd_id, subject_name, brand_name, split_part(sa_name, '/', 1) AS article,
    split_part(sa_name, '/', 1) || '-' || split_part(sa_name, '/', 2) || '-' || COALESCE(ts_name, '') AS item_code
  FROM first
), nv AS (
SELECT barcode, brand_name, item_code, subject_name || '-' || item_code AS item_name, article AS variant_of,
  item_code NOT IN (SELECT item_code FROM catalog_items)
    AND ROW_NUMBER() OVER (PARTITION BY item_code ORDER BY rr_dt, rrd_id) = 1 AS is_new_item
FROM v
)
SELECT DISTINCT brand_name AS brand FROM nv
WHERE brand_name IS NOT NULL AND trim(brand_name) <> ''
  AND brand_name NOT IN (SELECT brand FROM catalog_items WHERE brand IS NOT NULL)
