-- Units to buy per item as of 2023-07-03: lookback 30, cycle 30, lead 14 (targets 2023-08-16, 2023-09-29).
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
), demand AS (
  SELECT i.item_code, i.item_name, i.stock_uom,
    (SELECT MIN(barcode) FROM links k WHERE k.item_code = i.item_code) AS barcode,
    COALESCE((SELECT SUM(s.quantity) FROM latest s JOIN links k ON k.barcode = s.barcode
              WHERE k.item_code = i.item_code
                AND s.date >= TIMESTAMP '2023-06-03 00:00:00' AND s.date <= TIMESTAMP '2023-07-03 00:00:00'), 0)::BIGINT AS sales_qty,
    COALESCE((SELECT SUM(s.quantity) FROM stock s JOIN links k ON k.barcode = s.barcode
              WHERE k.item_code = i.item_code), 0)::BIGINT AS remainder_qty
  FROM catalog_items i WHERE NOT i.has_variants
), lines AS (
  SELECT DISTINCT ON (rrd_id) * FROM settlement_lines WHERE supplier_oper_name = 'Продажа'
), m AS (
  SELECT barcode,
    COALESCE(SUM(quantity) FILTER (WHERE sale_dt >= TIMESTAMP '2022-08-01' AND sale_dt <= TIMESTAMP '2022-08-31'), 0) AS a1,
    COALESCE(SUM(quantity) FILTER (WHERE sale_dt >= TIMESTAMP '2022-07-01' AND sale_dt <= TIMESTAMP '2022-07-31'), 0) AS b1,
    COALESCE(SUM(quantity) FILTER (WHERE sale_dt >= TIMESTAMP '2022-09-01' AND sale_dt <= TIMESTAMP '2022-09-30'), 0) AS a2
  FROM lines GROUP BY barcode
), k AS (
  SELECT d.*, CASE WHEN COALESCE(m.a1, 0) = 0 OR COALESCE(m.b1, 0) = 0 THEN 1.0 ELSE m.a1 / m.b1 END AS k1,
              CASE WHEN COALESCE(m.a2, 0) = 0 OR COALESCE(m.a1, 0) = 0 THEN 1.0 ELSE m.a2 / m.a1 END AS k2
  FROM demand d LEFT JOIN m ON m.barcode = d.barcode
)
SELECT item_code, item_name, stock_uom, barcode, sales_qty, remainder_qty,
  CASE WHEN barcode IS NULL THEN 0.0
       ELSE sales_qty / 30.0 * (k1 + k2) / 2 * 30 - (remainder_qty - sales_qty / 30.0 * 14) END::DOUBLE AS purchase_goods
FROM k
