-- Per sellable item: smallest barcode, units sold in the 30 days to 2023-07-03, stock on 2023-06-03.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id ORDER BY last_change_date_and_time DESC, is_storno DESC) AS rn
    FROM sale_feed) WHERE rn = 1
), newest AS (
  SELECT last_change_date, MAX(extract_date) AS extract_date FROM stock_snapshots GROUP BY 1
), stock AS (
  SELECT DISTINCT s.* FROM stock_snapshots s JOIN newest n USING (last_change_date, extract_date)
  WHERE s.last_change_date = DATE '2023-06-03'
), links AS (
  SELECT DISTINCT parent AS item_code, barcode FROM item_barcodes WHERE barcode IS NOT NULL
)
SELECT i.item_code, i.item_name, i.stock_uom,
  (SELECT MIN(barcode) FROM links k WHERE k.item_code = i.item_code) AS barcode,
  COALESCE((SELECT SUM(s.quantity) FROM latest s JOIN links k ON k.barcode = s.barcode
            WHERE k.item_code = i.item_code
              AND s.date >= TIMESTAMP '2023-06-03 00:00:00' AND s.date <= TIMESTAMP '2023-07-03 00:00:00'), 0)::BIGINT AS sales_qty,
  COALESCE((SELECT SUM(s.quantity) FROM stock s JOIN links k ON k.barcode = s.barcode
            WHERE k.item_code = i.item_code), 0)::BIGINT AS remainder_qty
FROM catalog_items i WHERE NOT i.has_variants
